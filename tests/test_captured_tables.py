"""Jobs over decoded topics against plain Python over the same messages."""

from collections import Counter, defaultdict

import pyarrow.parquet as pq
import pytest

from helpers import norm, spark_rows
from tidemark.functions import avro
from tidemark.plans import captured_tables

CUSTOMERS = "dbserver1.inventory.customers"
ORDERS = "dbserver1.inventory.orders"
PRODUCTS = "dbserver1.inventory.products"
FIELDS = ("id", "first_name", "last_name", "email", "__op", "__source_ts_ms", "__lsn")


class Plain:
    """Messages of a folder read one by one."""

    def __init__(self, folder):
        self.schemas = {r["schema_id"]: avro.parse_schema(r["schema_json"]) for r in pq.read_table(f"{folder}/schema_registry.parquet").to_pylist()}
        self.readers = {i: avro.compile_reader(s, s) for i, s in self.schemas.items()}
        self.messages = pq.read_table(f"{folder}/topic_messages.parquet").to_pylist()
        self.relayed = pq.read_table(f"{folder}/relayed_messages.parquet").to_pylist()
        self.commits = pq.read_table(f"{folder}/offset_commits.parquet").to_pylist()

    def record(self, value):
        if value is None or len(value) <= 5 or value[0] != 0:
            return None
        writer = int.from_bytes(value[1:5], "big", signed=True)
        if writer not in self.schemas:
            return None
        try:
            values = self.readers[writer](value, 5)[0]
        except (avro.AvroDataError, IndexError):
            return None
        return dict(zip([f["name"] for f in self.schemas[writer]["fields"]], values))

    def records(self, topic):
        """(partition, offset) -> record of one topic."""
        found = {(m["partition"], m["offset"]): self.record(m["value"]) for m in self.messages if m["topic"] == topic}
        return {k: r for k, r in found.items() if r is not None}


@pytest.fixture(scope="module", params=["sf0001", "odd"])
def case(request):
    folder = request.getfixturevalue(request.param)
    return folder, Plain(folder)


def _current(records):
    last = {}
    for place, r in records.items():
        if r["__lsn"] is not None and ((r["__lsn"], *place) > last.get(r["id"], ((-1,), None))[0]):
            last[r["id"]] = ((r["__lsn"], *place), r)
    return {i: r for i, (_, r) in last.items() if r["__op"] != "d"}


def test_daily_product_sales(spark, case):
    folder, plain = case
    products, sales = _current(plain.records(PRODUCTS)), defaultdict(list)
    for r in _current(plain.records(ORDERS)).values():
        sales[r["order_date"], r["product_id"]].append(r["quantity"])
    got = {(r[0], r[1]): tuple(r)[2:] for r in captured_tables.daily_product_sales(spark, folder).collect()}
    assert len(got) == len(sales)
    total = 0
    for (day, product), row in got.items():
        named = products.get(product, {})
        assert row[:2] == (named.get("name"), named.get("category"))
        total += row[2]
    assert total == sum(map(len, sales.values()))
    assert Counter((p, r[2], r[3]) for (_, p), r in got.items()) == Counter((p, len(q), sum(q)) for (_, p), q in sales.items())


def test_orders_with_customer_as_of(spark, case):
    folder, plain = case
    history = defaultdict(list)
    for place, r in plain.records(CUSTOMERS).items():
        if r["__lsn"] is not None:
            history[r["id"]].append(((r["__lsn"], *place), r))
    want = Counter()
    for (partition, offset), o in plain.records(ORDERS).items():
        before = [] if o["__lsn"] is None else [x for x in history[o["purchaser"]] if x[0][0] <= o["__lsn"]]
        c = max(before, key=lambda x: x[0])[1] if before else {}
        c = {} if c.get("__op") == "d" else c
        want[(partition, offset, o["id"], o["purchaser"], o["product_id"], o["quantity"], o["__lsn"],
              c.get("__lsn"), c.get("first_name"), c.get("last_name"), c.get("email"))] += 1
    assert spark_rows(captured_tables.orders_with_customer_as_of(spark, folder)) == want


def test_dropped_message_log_holds_all_that_give_no_record(spark, case, tmp_path):
    folder, plain = case
    want = Counter(
        tuple(norm(m.get(c)) for c in ("topic", "partition", "offset", "message_id", "timestamp", "value"))
        for m in plain.messages + plain.relayed if plain.record(m["value"]) is None)
    for _ in range(2):  # a restart adds nothing
        log = captured_tables.dropped_message_log(spark, folder, out=str(tmp_path / "log"))
        assert spark_rows(log.drop("error")) == want
    kinds = {r[0] for r in log.select("error").distinct().collect()}
    assert kinds <= {"null_value", "too_short", "bad_magic", "unknown_schema", "bad_body"}

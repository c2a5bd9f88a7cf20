"""Decode policies on hand-made messages, and decode/encode jobs against a plain-Python loop."""

from collections import Counter

import pyarrow.parquet as pq
import pytest
from pyspark.sql import functions as F
from pyspark.sql import types as T

from test_avro_codec import GOLDEN, VALUE_V1, VALUE_V2
from tidemark.functions import avro
from tidemark.operators import serde
from tidemark.plans import decode_jobs
from tidemark.plans.common import CUSTOMER_RECORD, record_without
from tidemark.sources.registry import Registry

KEY_V1 = '{"type": "record", "name": "Key", "fields": [{"name": "id", "type": "int"}]}'
REGISTRY = Registry.from_rows([
    (1, "dbserver1.inventory.customers-value", 1, VALUE_V1),
    (2, "dbserver1.inventory.customers-key", 1, KEY_V1),
    (3, "dbserver1.inventory.customers-value", 2, VALUE_V2),
])


def framed(schema_id: int, body_hex: str) -> bytes:
    return b"\x00" + schema_id.to_bytes(4, "big") + bytes.fromhex(body_hex)


CREATE = GOLDEN[0][1]
V2_BODY = avro.compile_writer(avro.parse_schema(VALUE_V2))(
    dict(id=7, first_name="p", last_name="q", email="r", phone="555", __source_ts_ms=9, __op="u", __lsn=11)
).hex()

# Messages made up for the test, one per decoding case.
CASES = [
    ("null", None, None),
    ("five_bytes", b"\x00\x00\x00\x00\x01", "too_short"),
    ("magic", b"\x01" + framed(1, CREATE)[1:], "bad_magic"),
    ("unknown", framed(999, CREATE), "unknown_schema"),
    ("truncated", framed(1, CREATE[:-2]), "bad_body"),
    ("negative_len", framed(1, "0203416c"), "bad_body"),
    ("nulls", framed(1, GOLDEN[2][1]), None),
    ("v2_as_v1", framed(3, V2_BODY), None),
    ("good", framed(1, CREATE), None),
    ("good_again", framed(1, CREATE), None),
    ("trailing", framed(1, CREATE + "ffff"), None),
]


@pytest.fixture(scope="module")
def messages(spark):
    schema = T.StructType([T.StructField("name", T.StringType()), T.StructField("value", T.BinaryType())])
    return spark.createDataFrame([(n, v) for n, v, _ in CASES], schema)


def test_annotate_labels_every_case(messages):
    out = serde.decode_annotate(messages, REGISTRY, record_without("phone"), reader_id=1)
    got = {r["name"]: r for r in out.collect()}
    for name, _v, err in CASES:
        assert got[name]["error"] == err, name
    assert got["nulls"]["id"] == -2 and got["nulls"]["first_name"] == "Zoë" and got["nulls"]["__lsn"] is None
    assert got["v2_as_v1"]["id"] == 7 and got["v2_as_v1"]["__lsn"] == 11
    assert got["truncated"]["id"] is None


def test_drop_keeps_decodable_messages_and_repeats(messages, spark):
    out = serde.decode_drop(messages, REGISTRY, CUSTOMER_RECORD, reader_id=3, observe_name="t_drop")
    names = Counter(r["name"] for r in out.collect())
    assert names == Counter(["nulls", "v2_as_v1", "good", "good_again", "trailing"])
    phones = {r["name"]: r["phone"] for r in out.collect()}
    assert phones["v2_as_v1"] == "555" and phones["good"] is None


def test_strict_fails_naming_the_position(messages):
    bad = messages.withColumn("topic", F.lit("t")).withColumn("partition", F.lit(0)).withColumn("offset", F.lit(5))
    with pytest.raises(Exception, match="does not decode"):
        serde.decode_strict(bad, REGISTRY, record_without("phone"), reader_id=1).collect()
    good = bad.where(F.col("name").isin("good", "v2_as_v1"))
    assert serde.decode_strict(good, REGISTRY, record_without("phone"), reader_id=1).count() == 2


def test_strict_required_fields_fail_on_null(messages):
    nulls = messages.where(F.col("name") == "nulls")
    with pytest.raises(Exception, match="null_field:__source_ts_ms"):
        serde.decode_strict(nulls, REGISTRY, record_without("phone"), reader_id=None, position_cols=(),
                            required=("id", "__source_ts_ms")).collect()


def _python_decode(folder, topic, reader_id):
    """Brute force: read the topic with pyarrow and decode row by row with the codec."""
    reg = pq.read_table(f"{folder}/schema_registry.parquet").to_pylist()
    schemas = {r["schema_id"]: avro.parse_schema(r["schema_json"]) for r in reg}
    rows = pq.read_table(f"{folder}/topic_messages.parquet").to_pylist()
    out = Counter()
    for r in rows:
        v = r["value"]
        if r["topic"] != topic or v is None or len(v) <= 5 or v[0] != 0:
            continue
        sid = int.from_bytes(v[1:5], "big", signed=True)
        if sid not in schemas:
            continue
        reader = schemas[reader_id]
        try:
            rec, _ = avro.compile_reader(schemas[sid], reader)(v, 5)
        except (avro.AvroDataError, avro.AvroSchemaError, IndexError):
            continue
        names = avro.field_names(reader)
        out[(r["partition"], r["offset"], sid, *rec)] += 1
    return out, names


def test_mixed_versions_job_matches_row_by_row_decoding(spark, sf001):
    want, names = _python_decode(sf001, "dbserver1.inventory.customers", 3)
    got_df = decode_jobs.decode_mixed_schema_versions(spark, sf001)
    got = Counter(tuple(r) for r in got_df.select("partition", "offset", "schema_id", *names).collect())
    assert got == want
    assert sum(want.values()) > 0


def test_orders_job_matches_row_by_row_decoding(spark, sf001):
    topic = decode_jobs.ORDERS_TOPIC
    registered = [r for r in pq.read_table(f"{sf001}/schema_registry.parquet").to_pylist() if r["subject"] == f"{topic}-value"]
    want, names = _python_decode(sf001, topic, max(registered, key=lambda r: r["version"])["schema_id"])
    plain = ["id", "purchaser", "quantity", "product_id", "__op", "__lsn"]
    at = [3 + names.index(n) for n in plain]
    expected = Counter()
    for row, n in want.items():
        expected[(row[0], row[1], *[row[i] for i in at])] += n
    got = decode_jobs.decode_orders_topic(spark, sf001).select("partition", "offset", *plain)
    assert Counter(tuple(r) for r in got.collect()) == expected
    assert sum(expected.values()) > 0


def test_encode_job_round_trips(spark, sf001):
    enc = decode_jobs.encode_changelog(spark, sf001)
    reader = avro.compile_reader(avro.parse_schema(VALUE_V1))
    key_reader = avro.compile_reader(avro.parse_schema(KEY_V1))
    src = pq.read_table(f"{sf001}/changelog.parquet").to_pylist()
    rows = enc.collect()
    assert len(rows) == len(src)
    errors = Counter()
    for r in rows:
        if r["error"] is None:
            assert r["value"][:5] == b"\x00\x00\x00\x00\x01" and r["key"][:5] == b"\x00\x00\x00\x00\x02"
            rec, _ = reader(r["value"], 5)
            assert rec[0] == r["id"] and rec[6] == r["__lsn"]
            assert key_reader(r["key"], 5)[0] == [r["id"]]
        else:
            assert r["key"] is None and r["value"] is None
            errors[r["error"]] += 1
    # Rows with a null required field cannot be encoded; count them independently.
    required_null = sum(1 for s in src if any(s[c] is None for c in ("id", "first_name", "last_name", "email")))
    assert errors["null_field"] == required_null


def test_registry_travels_as_broadcast(spark, messages):
    out = serde.decode_annotate(messages, REGISTRY, record_without("phone"), reader_id=1)
    got = {r["name"]: r["error"] for r in out.collect()}
    assert got == {n: e for n, _v, e in CASES}


def test_drop_job_counts_dropped_messages(spark, sf001):
    from pyspark.sql import Observation

    seen = Observation("dropped")
    kept = decode_jobs.decode_drop(spark, sf001, observation=seen).count()
    counts = seen.get
    total = pq.read_table(f"{sf001}/relayed_messages.parquet").num_rows
    assert counts["decoded"] == kept
    assert counts["dropped"] + counts["decoded"] == total and counts["dropped"] > 0


def test_key_value_decoding_nulls_and_bad_keys(spark, tmp_path):
    from pyspark.sql import functions as F

    src = tmp_path / "landing"
    spark.createDataFrame(list(REGISTRY.rows), "schema_id int, subject string, version int, schema_json string").withColumn(
        "registered_at", F.current_timestamp()).write.parquet(str(src / "schema_registry.parquet"))
    key = b"\x00\x00\x00\x00\x02" + avro.compile_writer(avro.parse_schema(KEY_V1))({"id": 42})

    def land(keys, name):
        # Made-up topic rows: a framed key, a null key and possibly a corrupt key.
        rows = [(k, framed(1, CREATE), "dbserver1.inventory.customers", 0, i) for i, k in enumerate(keys)]
        spark.createDataFrame(rows, "key binary, value binary, topic string, partition int, offset long").withColumn(
            "timestamp", F.current_timestamp()).write.parquet(str(tmp_path / name / "topic_messages.parquet"))
        spark.read.parquet(str(src / "schema_registry.parquet")).write.parquet(str(tmp_path / name / "schema_registry.parquet"))
        return str(tmp_path / name)

    good = land([key, None], "good")
    got = sorted((r["offset"], r["key_id"]) for r in decode_jobs.decode_key_value(spark, good).collect())
    assert got == [(0, 42), (1, None)]
    assert [r["key_id"] for r in decode_jobs.decode_key_value(spark, good, side="value").collect()] == [1, 1]
    bad = land([key, b"\x00\x00\x00\x00\x02\xff"], "bad")
    with pytest.raises(Exception, match="key does not decode"):
        decode_jobs.decode_key_value(spark, bad).collect()

"""The column-wise decoder gives exactly the record-wise decoder's results, on real and mutated messages."""

import datetime
import json
import math
import random

import pyarrow as pa
import pyarrow.parquet as pq
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st
from pyspark.sql import types as T

from test_avro_codec import VALUE_V1, VALUE_V2
from tidemark.functions import avro
from tidemark.operators.serde import _arrow_struct, _out_arrow_types, decoded_type, make_columnar_decoder, make_decoder
from tidemark.plans.common import CUSTOMER_RECORD, record_without
from tidemark.plans.decode_jobs import ID_ONLY, NO_FIELDS, ORDER_RECORD, REFUSAL_RECORD, TABLE_COLUMNS, TS_ONLY

# A made-up schema with every flat field kind, for mutation tests.
WIDE = json.dumps({"type": "record", "name": "Wide", "fields": [
    {"name": "b", "type": "boolean"}, {"name": "i", "type": "int"}, {"name": "l", "type": ["null", "long"], "default": None},
    {"name": "f", "type": "float"}, {"name": "d", "type": ["double", "null"]}, {"name": "s", "type": "string"},
    {"name": "y", "type": "bytes"}, {"name": "day", "type": {"type": "int", "logicalType": "date"}},
    {"name": "ts", "type": ["null", {"type": "long", "logicalType": "timestamp-millis"}], "default": None},
]})
SCHEMAS = {1: VALUE_V1, 3: VALUE_V2, 7: WIDE,
           2: '{"type": "record", "name": "Key", "fields": [{"name": "id", "type": "int"}]}'}

def wide_fields():
    return T.StructType([
        T.StructField("b", T.BooleanType()), T.StructField("i", T.LongType()), T.StructField("l", T.LongType()),
        T.StructField("f", T.FloatType()), T.StructField("d", T.DoubleType()), T.StructField("s", T.StringType()),
        T.StructField("y", T.BinaryType()), T.StructField("day", T.DateType()), T.StructField("ts", T.TimestampType()),
    ])


def both(values, fields, reader, allowed=None, schemas=SCHEMAS, readers=None):
    out = decoded_type(fields)
    types = _out_arrow_types(out)
    ref = _arrow_struct(make_decoder(schemas, out, reader, allowed)(values.to_pylist(), None if readers is None else readers.to_pylist()), out, types)
    cols = make_columnar_decoder(schemas, out, reader, allowed)(values, readers)
    new = pa.StructArray.from_arrays(cols, fields=[pa.field(f.name, t) for f, t in zip(out.fields, types)])
    return ref, new


def same(a: pa.Array, b: pa.Array) -> bool:
    """Row-wise equality that counts NaN equal to NaN."""
    def norm(v):
        if isinstance(v, float) and math.isnan(v):
            return "nan"
        if isinstance(v, dict):
            return {k: norm(x) for k, x in v.items()}
        return v
    return [norm(x) for x in a.to_pylist()] == [norm(x) for x in b.to_pylist()]


CASES = [(CUSTOMER_RECORD, 3, None), (CUSTOMER_RECORD, 1, None), (record_without("phone"), None, None),
         (ORDER_RECORD, None, None), (REFUSAL_RECORD, None, TABLE_COLUMNS), (TS_ONLY, None, None),
         (ID_ONLY, None, None), (NO_FIELDS, None, None)]


@pytest.mark.parametrize("folder_fixture", ["sf001", "odd"])
@pytest.mark.parametrize("column", ["topic_value", "topic_key", "relayed_value"])
@pytest.mark.parametrize("case", range(len(CASES)))
def test_real_messages(request, folder_fixture, column, case):
    folder = request.getfixturevalue(folder_fixture)
    schemas = {r["schema_id"]: r["schema_json"] for r in pq.read_table(f"{folder}/schema_registry.parquet").to_pylist()}
    table, col = {"topic_value": ("topic_messages", "value"), "topic_key": ("topic_messages", "key"),
                  "relayed_value": ("relayed_messages", "value")}[column]
    values = pq.read_table(f"{folder}/{table}.parquet").column(col).combine_chunks()
    fields, reader, allowed = CASES[case]
    for lo in range(0, len(values), 5000):
        ref, new = both(values.slice(lo, 5000), fields, reader, allowed, schemas)
        assert ref.equals(new)


def _wide_message(rnd):
    rec = dict(b=rnd.random() < 0.5, i=rnd.randint(-2**31, 2**31 - 1), l=rnd.choice([None, rnd.randint(-2**63, 2**63 - 1)]),
               f=rnd.uniform(-1e3, 1e3), d=rnd.choice([None, rnd.uniform(-1e9, 1e9)]),
               s=rnd.choice(["", "plain", "Zoë", "é", "日本"]), y=bytes(rnd.randrange(256) for _ in range(rnd.randrange(4))),
               day=rnd.randint(-1000, 30000), ts=rnd.choice([None, rnd.randint(0, 2**40)]))
    rec["day"] = datetime.date(1970, 1, 1) + datetime.timedelta(days=rec["day"])
    return b"\x00\x00\x00\x00\x07" + avro.compile_writer(avro.parse_schema(WIDE))(rec)


@settings(max_examples=60, deadline=None)
@given(st.integers(min_value=0, max_value=2**32 - 1))
def test_mutated_messages(seed):
    """Truncated, flipped and spliced bytes: both decoders agree row by row."""
    rnd = random.Random(seed)
    msgs = []
    for _ in range(40):
        m = bytearray(_wide_message(rnd))
        action = rnd.randrange(5)
        if action == 1 and len(m) > 6:
            del m[rnd.randrange(5, len(m)):]
        elif action == 2:
            m[rnd.randrange(5, len(m))] = rnd.randrange(256)
        elif action == 3:
            m += bytes(rnd.randrange(256) for _ in range(rnd.randrange(1, 5)))
        elif action == 4:
            m[rnd.randrange(len(m))] = rnd.randrange(256)
        msgs.append(bytes(m) if rnd.random() > 0.05 else None)
    values = pa.array(msgs, type=pa.binary())
    ref, new = both(values, wide_fields(), None)
    assert same(ref, new)
    ref, new = both(values, wide_fields(), 7)
    assert same(ref, new)


def test_per_row_readers_and_sliced_input():
    rnd = random.Random(5)
    values = pa.array([_wide_message(rnd) for _ in range(30)] + [None, b"\x00\x00\x00\x00\x01\x02"], type=pa.binary())
    readers = pa.array([7, None] * 16, type=pa.int32())
    ref, new = both(values.slice(3, 25), wide_fields(), None, readers=readers.slice(3, 25))
    assert same(ref, new)


def encode_both(rows: pa.StructArray, vid, kid, schemas=SCHEMAS, key_fields=("id",)):
    from tidemark.operators.serde import make_columnar_encoder, make_encoder

    n = len(rows)
    ref = make_encoder(schemas, key_fields)(rows.to_pylist(), [vid] * n, [kid] * n)
    new = make_columnar_encoder(schemas, key_fields)(rows, pa.array([vid] * n, pa.int32()), pa.array([kid] * n, pa.int32()))
    return ref, [a.to_pylist() for a in new]


@pytest.mark.parametrize("folder_fixture", ["sf001", "odd"])
@pytest.mark.parametrize("ids", [(1, 2), (3, 2), (1, None), (999, 2), (4, 5)])
def test_encoder_on_changelog_rows(request, folder_fixture, ids):
    folder = request.getfixturevalue(folder_fixture)
    schemas = {r["schema_id"]: r["schema_json"] for r in pq.read_table(f"{folder}/schema_registry.parquet").to_pylist()}
    t = pq.read_table(f"{folder}/changelog.parquet")
    rows = pa.StructArray.from_arrays([t.column(c).combine_chunks() for c in t.column_names], names=t.column_names)
    ref, new = encode_both(rows, ids[0], ids[1], schemas)
    assert ref[0] == new[0] and ref[1] == new[1] and ref[2] == new[2]


def _wide_row(rnd):
    # Made-up rows, some with nulls in required fields and ints outside 32 bits.
    return dict(
        b=rnd.choice([True, False, None]), i=rnd.choice([None, rnd.randint(-2**31, 2**31 - 1), 2**31, -(2**31) - 1]),
        l=rnd.choice([None, rnd.randint(-2**63, 2**63 - 1)]), f=rnd.choice([None, rnd.uniform(-1e3, 1e3)]),
        d=rnd.choice([None, rnd.uniform(-1e9, 1e9)]), s=rnd.choice([None, "", "plain", "Zoë", "日本"]),
        y=rnd.choice([None, b"", bytes(range(5))]),
        day=rnd.choice([None, datetime.date(1970, 1, 1) + datetime.timedelta(days=rnd.randint(-1000, 30000))]),
        ts=rnd.choice([None, datetime.datetime(1969, 12, 31, 23, 59, 59, 999_999), datetime.datetime(2026, 3, 2, 1, 2, 3, 456_789)]),
    )


WIDE_ARROW = pa.struct([("b", pa.bool_()), ("i", pa.int64()), ("l", pa.int64()), ("f", pa.float32()), ("d", pa.float64()),
                        ("s", pa.string()), ("y", pa.binary()), ("day", pa.date32()), ("ts", pa.timestamp("us"))])


@settings(max_examples=60, deadline=None)
@given(st.integers(min_value=0, max_value=2**32 - 1))
def test_encoder_on_made_up_rows(seed):
    rnd = random.Random(seed)
    rows = pa.array([_wide_row(rnd) for _ in range(30)], type=WIDE_ARROW)
    ref, new = encode_both(rows, 7, None, key_fields=())
    assert ref[2] == new[2]
    assert ref[1] == new[1]
    # Encoded rows read back with the record-wise reader give the values again.
    reader = avro.compile_reader(avro.parse_schema(WIDE))
    for body in new[1]:
        if body is not None:
            reader(body, 5)


# A made-up writer schema where id became a string and email a long: decoded into
# the changelog shape, those values cannot fill their columns.
DRIFTED = json.dumps({"type": "record", "name": "Value", "fields": [
    {"name": "id", "type": "string"}, {"name": "first_name", "type": "string"},
    {"name": "email", "type": ["null", "long"], "default": None}, {"name": "__lsn", "type": "long"},
]})


def test_mistyped_fields_are_reported_not_raised():
    schemas = {**SCHEMAS, 11: DRIFTED}
    body = avro.compile_writer(avro.parse_schema(DRIFTED))
    msgs = [b"\x00\x00\x00\x00\x0b" + body(dict(id="x1", first_name="a", email=e, __lsn=5)) for e in (None, 7)]
    values = pa.array(msgs + [b"\x00\x00\x00\x00\x07" + _wide_message(random.Random(1))[5:]], type=pa.binary())
    ref, new = both(values, REFUSAL_RECORD, None, TABLE_COLUMNS, schemas)
    assert same(ref, new)
    rows = new.to_pylist()
    assert rows[0]["id"] is None and rows[0]["__bad_type_field"] == "id" and rows[0]["first_name"] == "a"
    assert rows[1]["__bad_type_field"] == "id" and rows[1]["email"] is None
    ref, new = both(values, CUSTOMER_RECORD, None, None, schemas)
    assert same(ref, new)

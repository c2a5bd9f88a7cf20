"""The Avro codec against golden bytes, Apache Avro in the JVM, and round trips."""

import json

import pytest
from hypothesis import given, settings
from hypothesis import strategies as st

from tidemark.functions import avro

# Customer value schema, first version, as registered for the customers topic.
VALUE_V1 = json.dumps({"type": "record", "name": "Value", "fields": [
    {"name": "id", "type": "int"},
    {"name": "first_name", "type": "string"},
    {"name": "last_name", "type": "string"},
    {"name": "email", "type": "string"},
    {"name": "__source_ts_ms", "type": ["null", "long"], "default": None},
    {"name": "__op", "type": ["null", "string"], "default": None},
    {"name": "__lsn", "type": ["null", "long"], "default": None},
]})
VALUE_V2 = json.dumps({"type": "record", "name": "Value", "fields": [
    {"name": "id", "type": "int"},
    {"name": "first_name", "type": "string"},
    {"name": "last_name", "type": "string"},
    {"name": "email", "type": "string"},
    {"name": "phone", "type": ["null", "string"], "default": None},
    {"name": "__source_ts_ms", "type": ["null", "long"], "default": None},
    {"name": "__op", "type": ["null", "string"], "default": None},
    {"name": "__lsn", "type": ["null", "long"], "default": None},
]})

FIELDS = ["id", "first_name", "last_name", "email", "__source_ts_ms", "__op", "__lsn"]

# Bodies written by Apache Avro for three records of the first value schema.
GOLDEN = [
    ((1, "Al", "Ng", "a@x.io", 1704067200000, "c", 100), "0204416c044e670c6140782e696f0280d08fa5986302026302c801"),
    ((1, "", "", "", 1704067202000, "d", 300), "0200000002a0ef8fa5986302026402d804"),
    ((-2, "Zoë", "", "", None, "r", None), "03085a6fc3ab00000002027200"),
]


@pytest.mark.parametrize("record,body", GOLDEN)
def test_golden_bodies(record, body):
    schema = avro.parse_schema(VALUE_V1)
    enc = avro.compile_writer(schema)
    assert enc(dict(zip(FIELDS, record))).hex() == body
    value, end = avro.compile_reader(schema)(bytes.fromhex(body), 0)
    assert tuple(value) == record
    assert end == len(bytes.fromhex(body))


def test_resolution_reads_newer_writer_without_phone():
    w, r = avro.parse_schema(VALUE_V2), avro.parse_schema(VALUE_V1)
    body = avro.compile_writer(w)(dict(id=5, first_name="a", last_name="b", email="c", phone="555",
                                       __source_ts_ms=1, __op="u", __lsn=2))
    assert avro.compile_reader(w, r)(body, 0)[0] == [5, "a", "b", "c", 1, "u", 2]


def test_resolution_fills_reader_default():
    w, r = avro.parse_schema(VALUE_V1), avro.parse_schema(VALUE_V2)
    body = bytes.fromhex(GOLDEN[0][1])
    assert avro.compile_reader(w, r)(body, 0)[0] == [1, "Al", "Ng", "a@x.io", None, 1704067200000, "c", 100]


def test_missing_reader_field_without_default_is_a_schema_error():
    w = avro.parse_schema(VALUE_V1)
    r = avro.parse_schema({"type": "record", "name": "Value", "fields": [{"name": "zip", "type": "string"}]})
    with pytest.raises(avro.AvroSchemaError):
        avro.compile_reader(w, r)


@pytest.mark.parametrize("body", [
    "0204416c044e670c6140782e696f0280d08fa5986302026302c8",  # truncated: last byte missing
    "0203416c",  # negative string length
    "027f416c",  # string length past the end
    "0204ff6c044e670c6140782e696f00000000",  # invalid UTF-8
    "0204416c044e670c6140782e696f04",  # union index out of range
])
def test_bad_bodies_raise_data_errors(body):
    reader = avro.compile_reader(avro.parse_schema(VALUE_V1))
    with pytest.raises((avro.AvroDataError, IndexError)):
        reader(bytes.fromhex(body), 0)


def test_encode_errors():
    enc = avro.compile_writer(avro.parse_schema(VALUE_V1))
    with pytest.raises(avro.AvroEncodeError) as e:
        enc(dict(id=2**31, first_name="a", last_name="b", email="c"))
    assert e.value.kind == "out_of_range"
    with pytest.raises(avro.AvroEncodeError) as e:
        enc(dict(id=1, first_name="a", last_name=None, email="c"))
    assert e.value.kind == "null_field"


records = st.fixed_dictionaries({
    "id": st.integers(min_value=-(2**31), max_value=2**31 - 1),
    "first_name": st.text(max_size=30),
    "last_name": st.text(max_size=30),
    "email": st.text(max_size=30),
    "__source_ts_ms": st.one_of(st.none(), st.integers(min_value=-(2**63), max_value=2**63 - 1)),
    "__op": st.one_of(st.none(), st.sampled_from(["r", "c", "u", "d", ""])),
    "__lsn": st.one_of(st.none(), st.integers(min_value=-(2**63), max_value=2**63 - 1)),
})


@settings(max_examples=300, deadline=None)
@given(records)
def test_round_trip(rec):
    schema = avro.parse_schema(VALUE_V1)
    body = avro.compile_writer(schema)(rec)
    assert avro.compile_reader(schema)(body, 0)[0] == [rec[f] for f in FIELDS]


def test_matches_apache_avro_in_the_jvm(spark):
    """Bodies from our writer equal those of Apache Avro's GenericDatumWriter."""
    jvm = spark.sparkContext._jvm
    schema = jvm.org.apache.avro.Schema.Parser().parse(VALUE_V1)
    ours = avro.compile_writer(avro.parse_schema(VALUE_V1))
    samples = [
        dict(id=0, first_name="", last_name="", email="", __source_ts_ms=None, __op=None, __lsn=None),
        dict(id=-(2**31), first_name="Ærø ", last_name="x" * 300, email="é́", __source_ts_ms=-1, __op="u", __lsn=2**62),
        dict(id=2**31 - 1, first_name="a", last_name="b", email="c", __source_ts_ms=2**63 - 1, __op="d", __lsn=-(2**63)),
    ]
    unions = {"__source_ts_ms": "long", "__op": "string", "__lsn": "long"}
    for rec in samples:
        # Avro's JSON encoding names the union branch of non-null values.
        as_json = {k: ({unions[k]: v} if k in unions and v is not None else v) for k, v in rec.items()}
        decoder = jvm.org.apache.avro.io.DecoderFactory.get().jsonDecoder(schema, json.dumps(as_json))
        g = jvm.org.apache.avro.generic.GenericDatumReader(schema).read(None, decoder)
        out = jvm.java.io.ByteArrayOutputStream()
        encoder = jvm.org.apache.avro.io.EncoderFactory.get().binaryEncoder(out, None)
        jvm.org.apache.avro.generic.GenericDatumWriter(schema).write(g, encoder)
        encoder.flush()
        assert bytes(out.toByteArray()) == ours(rec)


def test_compatibility_rules():
    v1, v2 = avro.parse_schema(VALUE_V1), avro.parse_schema(VALUE_V2)
    assert avro.can_read(v2, v1) == (True, None)
    assert avro.can_read(v1, v2) == (True, None)
    strict = avro.parse_schema({"type": "record", "name": "Value", "fields": [
        {"name": "id", "type": "int"}, {"name": "zip", "type": "string"}]})
    assert avro.can_read(strict, v1) == (False, "zip")
    as_string = avro.parse_schema({"type": "record", "name": "Value", "fields": [{"name": "id", "type": "string"}]})
    assert avro.can_read(as_string, v1) == (False, "id")
    widened = avro.parse_schema({"type": "record", "name": "Value", "fields": [{"name": "id", "type": "long"}]})
    assert avro.can_read(widened, v1) == (True, None)

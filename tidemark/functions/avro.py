"""Avro binary encoding and decoding, written from the Avro 1.x specification.

Spark's own ``from_avro``/``to_avro`` need the ``spark-avro`` package. Where it is
missing, the serde operators run this codec inside Arrow-batched UDFs, one batch
at a time on the executors. Only the per-record work lives here: schemas are
parsed once per task, and a reader is compiled once per (writer, reader) pair.

The codec covers the types of the Avro specification that map onto Spark SQL
types: null, boolean, int, long, float, double, bytes, string, record, enum,
array, map, fixed, unions of null and one type, and the logical types date,
timestamp-millis, timestamp-micros and decimal.
"""

from __future__ import annotations

import datetime as _dt
import decimal
import json
import struct
from typing import Any, Callable

PRIMITIVES = ("null", "boolean", "int", "long", "float", "double", "bytes", "string")
INT_MIN, INT_MAX = -(2**31), 2**31 - 1
LONG_MIN, LONG_MAX = -(2**63), 2**63 - 1
_EPOCH_DATE = _dt.date(1970, 1, 1)
_EPOCH_TS = _dt.datetime(1970, 1, 1)
# Dates and timestamps from year 1 to year 9999, the range of Spark's date and
# timestamp types: days and microseconds since 1970-01-01.
MIN_DAYS, MAX_DAYS = -719_162, 2_932_896
MIN_MICROS, MAX_MICROS = -62_135_596_800_000_000, 253_402_300_799_999_999



def _unpack_f(buf, pos):
    return struct.unpack_from("<f", buf, pos)


def _unpack_d(buf, pos):
    return struct.unpack_from("<d", buf, pos)


def _pack_f(v):
    return struct.pack("<f", v)


def _pack_d(v):
    return struct.pack("<d", v)


class AvroSchemaError(ValueError):
    """The schema text is not a schema this codec supports."""


class AvroDataError(ValueError):
    """A body does not parse under its writer schema (the 'bad_body' case)."""


class AvroEncodeError(ValueError):
    """A value cannot be written under the schema; ``kind`` names the reason."""

    def __init__(self, kind: str, field: str):
        super().__init__(f"{kind}: {field}")
        self.kind = kind
        self.field = field


class _Missing:
    pass


MISSING = _Missing()


# --------------------------------------------------------------------------- schema


def parse_schema(text: str | dict | list) -> Any:
    """Parse schema JSON into plain dicts with named references resolved."""
    obj = json.loads(text) if isinstance(text, str) else text
    return _parse(obj, {}, None)


def _fullname(name: str, namespace: str | None) -> str:
    if "." in name or not namespace:
        return name
    return f"{namespace}.{name}"


def _parse(obj, names: dict, namespace):
    if isinstance(obj, str):
        if obj in PRIMITIVES:
            return {"type": obj}
        full = _fullname(obj, namespace)
        if full in names:
            return names[full]
        if obj in names:
            return names[obj]
        raise AvroSchemaError(f"unknown type name {obj!r}")
    if isinstance(obj, list):
        return {"type": "union", "branches": [_parse(b, names, namespace) for b in obj]}
    if not isinstance(obj, dict) or "type" not in obj:
        raise AvroSchemaError(f"not a schema: {obj!r}")
    t = obj["type"]
    if isinstance(t, (dict, list)):
        return _parse(t, names, namespace)
    if t in PRIMITIVES:
        out = {"type": t}
        if "logicalType" in obj:
            out["logicalType"] = obj["logicalType"]
            for k in ("precision", "scale"):
                if k in obj:
                    out[k] = obj[k]
        return out
    if t in ("record", "error", "enum", "fixed"):
        ns = obj.get("namespace", namespace)
        full = _fullname(obj["name"], ns)
        ns = full.rpartition(".")[0] or None
        node = {"type": "record" if t == "error" else t, "name": full}
        names[full] = node
        if t in ("record", "error"):
            node["fields"] = []
            for f in obj["fields"]:
                field = {"name": f["name"], "type": _parse(f["type"], names, ns)}
                if "default" in f:
                    field["default"] = f["default"]
                node["fields"].append(field)
        elif t == "enum":
            node["symbols"] = list(obj["symbols"])
            if "default" in obj:
                node["default"] = obj["default"]
        else:
            node["size"] = int(obj["size"])
            if "logicalType" in obj:
                node["logicalType"] = obj["logicalType"]
                for k in ("precision", "scale"):
                    if k in obj:
                        node[k] = obj[k]
        return node
    if t == "array":
        return {"type": "array", "items": _parse(obj["items"], names, namespace)}
    if t == "map":
        return {"type": "map", "values": _parse(obj["values"], names, namespace)}
    raise AvroSchemaError(f"unknown type {t!r}")


def field_names(schema) -> list[str]:
    """Field names of a record schema, in order."""
    return [f["name"] for f in schema["fields"]]


def nullable_inner(schema):
    """For a union of null and one type, return (True, that type); else (False, schema)."""
    if schema["type"] == "union":
        others = [b for b in schema["branches"] if b["type"] != "null"]
        if len(others) == 1 and len(schema["branches"]) == 2:
            return True, others[0]
        if not others:
            return True, {"type": "null"}
    return False, schema


# ----------------------------------------------------------------------- Spark types


def spark_type(schema, _seen: frozenset = frozenset()):
    """Spark SQL type for an Avro schema, as Spark's Avro support documents it."""
    from pyspark.sql import types as T

    t = schema["type"]
    lt = schema.get("logicalType")
    if t == "null":
        return T.NullType()
    if t == "boolean":
        return T.BooleanType()
    if t == "int":
        return T.DateType() if lt == "date" else T.IntegerType()
    if t == "long":
        if lt in ("timestamp-millis", "timestamp-micros"):
            return T.TimestampType()
        return T.LongType()
    if t == "float":
        return T.FloatType()
    if t == "double":
        return T.DoubleType()
    if t in ("bytes", "fixed"):
        if lt == "decimal":
            return T.DecimalType(int(schema["precision"]), int(schema.get("scale", 0)))
        return T.BinaryType()
    if t in ("string", "enum"):
        return T.StringType()
    if t == "array":
        return T.ArrayType(spark_type(schema["items"], _seen), True)
    if t == "map":
        return T.MapType(T.StringType(), spark_type(schema["values"], _seen), True)
    if t == "record":
        if schema["name"] in _seen:
            raise AvroSchemaError(f"recursive record {schema['name']} has no Spark type")
        seen = _seen | {schema["name"]}
        return T.StructType(
            [T.StructField(f["name"], spark_type(f["type"], seen), True) for f in schema["fields"]]
        )
    if t == "union":
        ok, inner = nullable_inner(schema)
        if ok:
            return spark_type(inner, _seen)
        raise AvroSchemaError("only unions of null and one type map to a Spark column")
    raise AvroSchemaError(f"no Spark type for {t}")


# -------------------------------------------------------------------------- reading


def _read_long(buf: bytes, pos: int, limit: int = 10) -> tuple[int, int]:
    b = buf[pos]  # IndexError when past the end
    if b < 0x80:
        return (b >> 1) ^ -(b & 1), pos + 1
    n = b & 0x7F
    shift = 7
    pos += 1
    count = 1
    while True:
        b = buf[pos]
        pos += 1
        count += 1
        if count > limit:
            raise AvroDataError("varint too long")
        n |= (b & 0x7F) << shift
        if b < 0x80:
            break
        shift += 7
    v = (n >> 1) ^ -(n & 1)
    if v < LONG_MIN or v > LONG_MAX:
        raise AvroDataError("long out of range")
    return v, pos


def _read_int(buf, pos):
    v, pos = _read_long(buf, pos, 5)
    if v < INT_MIN or v > INT_MAX:
        raise AvroDataError("int out of range")
    return v, pos


def _read_len(buf, pos):
    n, pos = _read_long(buf, pos)
    if n < 0 or pos + n > len(buf):
        raise AvroDataError("length negative or past the end")
    return n, pos


def _reader_for_writer(schema) -> Callable:
    """Decoder that reads a value written with ``schema`` and returns it as is."""
    return _resolve(schema, schema, {})


def _promote(wt: str, rt: str) -> bool:
    return (
        wt == rt
        or (wt == "int" and rt in ("long", "float", "double"))
        or (wt == "long" and rt in ("float", "double"))
        or (wt == "float" and rt == "double")
        or (wt == "string" and rt == "bytes")
        or (wt == "bytes" and rt == "string")
    )


def _matches(writer, reader) -> bool:
    wt, rt = writer["type"], reader["type"]
    if wt in ("record", "enum", "fixed") and rt == wt:
        return writer["name"].rpartition(".")[2] == reader["name"].rpartition(".")[2]
    if wt == "array" and rt == "array":
        return True
    if wt == "map" and rt == "map":
        return True
    if wt in PRIMITIVES and rt in PRIMITIVES:
        return _promote(wt, rt)
    return False


def _convert_logical(reader, fn):
    lt = reader.get("logicalType")
    t = reader["type"]
    if lt == "date" and t == "int":
        def read_date(buf, pos):
            v, pos = fn(buf, pos)
            if v < MIN_DAYS or v > MAX_DAYS:
                raise AvroDataError("date out of range")
            return _EPOCH_DATE + _dt.timedelta(days=v), pos
        return read_date
    if lt in ("timestamp-millis", "timestamp-micros") and t == "long":
        unit = 1000 if lt == "timestamp-millis" else 1
        def read_ts(buf, pos):
            v, pos = fn(buf, pos)
            if v * unit < MIN_MICROS or v * unit > MAX_MICROS:
                raise AvroDataError("timestamp out of range")
            return _EPOCH_TS + _dt.timedelta(microseconds=v * unit), pos
        return read_ts
    if lt == "decimal" and t in ("bytes", "fixed"):
        scale = int(reader.get("scale", 0))
        def read_dec(buf, pos):
            v, pos = fn(buf, pos)
            return decimal.Decimal(int.from_bytes(v, "big", signed=True)).scaleb(-scale), pos
        return read_dec
    return fn


def _resolve(writer, reader, memo) -> Callable:
    key = (id(writer), id(reader))
    if key in memo:
        holder = memo[key]
        return lambda buf, pos: holder[0](buf, pos)
    holder: list = [None]
    memo[key] = holder
    fn = _resolve_inner(writer, reader, memo)
    holder[0] = fn
    return fn


def _resolve_inner(writer, reader, memo) -> Callable:
    wt, rt = writer["type"], reader["type"]
    if wt == "union":
        branches = [
            _resolve_or_fail(b, reader, memo) for b in writer["branches"]
        ]
        nb = len(branches)

        def read_wunion(buf, pos):
            i, pos = _read_long(buf, pos)
            if i < 0 or i >= nb:
                raise AvroDataError("bad union index")
            return branches[i](buf, pos)

        return read_wunion
    if rt == "union":
        for b in reader["branches"]:
            if _matches(writer, b):
                return _resolve(writer, b, memo)
        raise AvroSchemaError(f"no union branch reads {wt}")
    if not _matches(writer, reader):
        raise AvroSchemaError(f"{wt} cannot be read as {rt}")
    if wt == "null":
        return lambda buf, pos: (None, pos)
    if wt == "boolean":
        def read_bool(buf, pos):
            b = buf[pos]
            if b > 1:
                raise AvroDataError("bad boolean")
            return b == 1, pos + 1
        return read_bool
    if wt == "int":
        base = _read_int
        if rt == "float" or rt == "double":
            return lambda buf, pos: (lambda v: (float(v[0]), v[1]))(base(buf, pos))
        return _convert_logical(reader, base)
    if wt == "long":
        if rt in ("float", "double"):
            return lambda buf, pos: (lambda v: (float(v[0]), v[1]))(_read_long(buf, pos))
        return _convert_logical(reader, _read_long)
    if wt == "float":
        def read_float(buf, pos):
            if pos + 4 > len(buf):
                raise AvroDataError("past the end")
            return _unpack_f(buf, pos)[0], pos + 4
        return read_float
    if wt == "double":
        def read_double(buf, pos):
            if pos + 8 > len(buf):
                raise AvroDataError("past the end")
            return _unpack_d(buf, pos)[0], pos + 8
        return read_double
    if wt in ("string", "bytes"):
        as_text = rt == "string"

        def read_blob(buf, pos):
            n, pos = _read_len(buf, pos)
            raw = buf[pos:pos + n]
            if as_text:
                try:
                    return raw.decode("utf-8"), pos + n
                except UnicodeDecodeError as e:
                    raise AvroDataError("invalid UTF-8") from e
            return bytes(raw), pos + n

        return _convert_logical(reader, read_blob)
    if wt == "fixed":
        size = writer["size"]
        if reader["size"] != size:
            raise AvroSchemaError("fixed sizes differ")

        def read_fixed(buf, pos):
            if pos + size > len(buf):
                raise AvroDataError("past the end")
            return bytes(buf[pos:pos + size]), pos + size

        return _convert_logical(reader, read_fixed)
    if wt == "enum":
        wsyms = writer["symbols"]
        rsyms = set(reader["symbols"])
        default = reader.get("default")

        def read_enum(buf, pos):
            i, pos = _read_int(buf, pos)
            if i < 0 or i >= len(wsyms):
                raise AvroDataError("bad enum index")
            s = wsyms[i]
            if s not in rsyms:
                if default is None:
                    raise AvroDataError(f"enum symbol {s} unknown to reader")
                s = default
            return s, pos

        return read_enum
    if wt == "array":
        item = _resolve(writer["items"], reader["items"], memo)

        def read_array(buf, pos):
            out = []
            while True:
                n, pos = _read_long(buf, pos)
                if n == 0:
                    return out, pos
                if n < 0:
                    n = -n
                    _, pos = _read_long(buf, pos)
                if n > len(buf) - pos + 1:
                    raise AvroDataError("block count past the end")
                for _ in range(n):
                    v, pos = item(buf, pos)
                    out.append(v)

        return read_array
    if wt == "map":
        val = _resolve(writer["values"], reader["values"], memo)
        key = _resolve({"type": "string"}, {"type": "string"}, memo)

        def read_map(buf, pos):
            out = {}
            while True:
                n, pos = _read_long(buf, pos)
                if n == 0:
                    return out, pos
                if n < 0:
                    n = -n
                    _, pos = _read_long(buf, pos)
                if n > len(buf) - pos + 1:
                    raise AvroDataError("block count past the end")
                for _ in range(n):
                    k, pos = key(buf, pos)
                    v, pos = val(buf, pos)
                    out[k] = v

        return read_map
    if wt == "record":
        return _record_reader(writer, reader, memo)
    raise AvroSchemaError(f"cannot read {wt}")


def _resolve_or_fail(writer_branch, reader, memo):
    try:
        return _resolve(writer_branch, reader, memo)
    except AvroSchemaError as e:
        msg = str(e)

        def fail(buf, pos):
            raise AvroDataError(msg)

        return fail


def _record_reader(writer, reader, memo):
    rnames = [f["name"] for f in reader["fields"]]
    rindex = {n: i for i, n in enumerate(rnames)}
    wnames = {f["name"] for f in writer["fields"]}
    steps = []
    for f in writer["fields"]:
        if f["name"] in rindex:
            rf = reader["fields"][rindex[f["name"]]]
            steps.append((rindex[f["name"]], _resolve(f["type"], rf["type"], memo)))
        else:
            steps.append((-1, _resolve(f["type"], f["type"], memo)))
    defaults = []
    for i, rf in enumerate(reader["fields"]):
        if rf["name"] not in wnames:
            if "default" not in rf:
                raise AvroSchemaError(f"reader field {rf['name']} has no default")
            defaults.append((i, default_value(rf["type"], rf["default"])))
    width = len(rnames)

    def read_record(buf, pos):
        out = [None] * width
        for i, fn in steps:
            v, pos = fn(buf, pos)
            if i >= 0:
                out[i] = v
        for i, v in defaults:
            out[i] = v
        return out, pos

    return read_record


def default_value(schema, value):
    """Python value of a field default given in the schema's JSON form."""
    t = schema["type"]
    if t == "union":
        return default_value(schema["branches"][0], value)
    if value is None:
        return None
    if t in ("bytes", "fixed") and isinstance(value, str):
        return value.encode("latin-1")
    if t == "int" and schema.get("logicalType") == "date":
        return _EPOCH_DATE + _dt.timedelta(days=int(value))
    if t == "record":
        return [default_value(f["type"], value.get(f["name"], f.get("default"))) for f in schema["fields"]]
    return value


def compile_reader(writer, reader=None) -> Callable[[bytes, int], tuple]:
    """Reader for bodies written with ``writer``, shaped by ``reader`` (default: writer).

    Raises AvroSchemaError when the two schemas cannot be resolved; the returned
    function raises AvroDataError when one body does not parse. For records the
    value is a list in reader field order.
    """
    return _resolve(writer, reader if reader is not None else writer, {})


# -------------------------------------------------------------------------- writing


def _write_long(out: bytearray, n: int):
    n = (n << 1) ^ (n >> 63)
    while n > 0x7F:
        out.append((n & 0x7F) | 0x80)
        n >>= 7
    out.append(n)


def _writer(schema, path: str, memo) -> Callable[[bytearray, Any], None]:
    t = schema["type"]
    lt = schema.get("logicalType")
    if t == "null":
        def w_null(out, v):
            if v is not None:
                raise AvroEncodeError("out_of_range", path)
        return w_null
    if t == "boolean":
        def w_bool(out, v):
            if v is None:
                raise AvroEncodeError("null_field", path)
            out.append(1 if v else 0)
        return w_bool
    if t in ("int", "long"):
        lo, hi = (INT_MIN, INT_MAX) if t == "int" else (LONG_MIN, LONG_MAX)
        is_date = t == "int" and lt == "date"
        ts_unit = {"timestamp-millis": 1000, "timestamp-micros": 1}.get(lt) if t == "long" else None

        def w_int(out, v):
            if v is None:
                raise AvroEncodeError("null_field", path)
            if is_date and isinstance(v, _dt.date):
                v = (v - _EPOCH_DATE).days
            elif ts_unit and isinstance(v, _dt.datetime):
                if v.tzinfo is not None:
                    v = v.astimezone(_dt.timezone.utc).replace(tzinfo=None)
                d = v - _EPOCH_TS
                v = (d.days * 86_400_000_000 + d.seconds * 1_000_000 + d.microseconds) // ts_unit
            if isinstance(v, bool) or not isinstance(v, int):
                try:
                    v = int(v)
                except (TypeError, ValueError):
                    raise AvroEncodeError("out_of_range", path) from None
            if v < lo or v > hi:
                raise AvroEncodeError("out_of_range", path)
            _write_long(out, v)

        return w_int
    if t in ("float", "double"):
        pack = _pack_f if t == "float" else _pack_d

        def w_float(out, v):
            if v is None:
                raise AvroEncodeError("null_field", path)
            out += pack(float(v))

        return w_float
    if t in ("string", "bytes", "enum", "fixed"):
        symbols = schema.get("symbols")
        size = schema.get("size")

        def w_blob(out, v):
            if v is None:
                raise AvroEncodeError("null_field", path)
            if symbols is not None:
                try:
                    _write_long(out, symbols.index(v))
                except ValueError:
                    raise AvroEncodeError("out_of_range", path) from None
                return
            raw = v.encode("utf-8") if isinstance(v, str) else bytes(v)
            if size is not None:
                if len(raw) != size:
                    raise AvroEncodeError("out_of_range", path)
            else:
                _write_long(out, len(raw))
            out += raw

        return w_blob
    if t == "array":
        item = _writer(schema["items"], path, memo)

        def w_array(out, v):
            if v is None:
                raise AvroEncodeError("null_field", path)
            if len(v):
                _write_long(out, len(v))
                for x in v:
                    item(out, x)
            out.append(0)

        return w_array
    if t == "map":
        val = _writer(schema["values"], path, memo)
        key = _writer({"type": "string"}, path, memo)

        def w_map(out, v):
            if v is None:
                raise AvroEncodeError("null_field", path)
            items = list(v.items()) if isinstance(v, dict) else list(v)
            if items:
                _write_long(out, len(items))
                for k, x in items:
                    key(out, k)
                    val(out, x)
            out.append(0)

        return w_map
    if t == "union":
        branches = schema["branches"]
        null_index = next((i for i, b in enumerate(branches) if b["type"] == "null"), None)
        others = [(i, _writer(b, path, memo)) for i, b in enumerate(branches) if b["type"] != "null"]

        def w_union(out, v):
            if v is None:
                if null_index is None:
                    raise AvroEncodeError("null_field", path)
                _write_long(out, null_index)
                return
            last = None
            for i, fn in others:
                trial = bytearray()
                try:
                    fn(trial, v)
                except (AvroEncodeError, TypeError, ValueError, AttributeError) as e:
                    last = e
                    continue
                _write_long(out, i)
                out += trial
                return
            if isinstance(last, AvroEncodeError):
                raise last
            raise AvroEncodeError("out_of_range", path)

        return w_union
    if t == "record":
        return _record_writer(schema, path, memo)
    raise AvroSchemaError(f"cannot write {t}")


def _record_writer(schema, path, memo):
    fields = []
    for f in schema["fields"]:
        name = f["name"]
        fpath = f"{path}.{name}" if path else name
        has_default = "default" in f
        default = default_value(f["type"], f["default"]) if has_default else None
        fields.append((name, has_default, default, _writer(f["type"], fpath, memo), fpath))

    def w_record(out, v):
        if v is None:
            raise AvroEncodeError("null_field", path or "record")
        get = v.get if isinstance(v, dict) else (lambda k, d=MISSING: getattr(v, k, d))
        for name, has_default, default, fn, fpath in fields:
            x = get(name, MISSING)
            if x is MISSING:
                if not has_default:
                    raise AvroEncodeError("null_field", fpath)
                x = default
            fn(out, x)

    return w_record


def compile_writer(schema) -> Callable[[Any], bytes]:
    """Encoder from a Python value (a dict for records) to an Avro body."""
    fn = _writer(schema, "", {})

    def encode(value) -> bytes:
        out = bytearray()
        fn(out, value)
        return bytes(out)

    return encode


# -------------------------------------------------------------------- compatibility


def can_read(reader, writer) -> tuple[bool, str | None]:
    """Whether data written with ``writer`` can be read with ``reader`` by Avro resolution.

    Returns (True, None) or (False, name of the first failing field).
    """
    return _can_read(reader, writer, "", set())


def _can_read(reader, writer, path, seen):
    rt, wt = reader["type"], writer["type"]
    if wt == "union":
        for b in writer["branches"]:
            ok, why = _can_read(reader, b, path, seen)
            if not ok:
                return ok, why
        return True, None
    if rt == "union":
        for b in reader["branches"]:
            if _can_read(b, writer, path, seen)[0]:
                return True, None
        return False, path or None
    if rt in PRIMITIVES and wt in PRIMITIVES:
        return (True, None) if _promote(wt, rt) else (False, path or None)
    if rt != wt:
        return False, path or None
    if rt == "array":
        return _can_read(reader["items"], writer["items"], path, seen)
    if rt == "map":
        return _can_read(reader["values"], writer["values"], path, seen)
    if rt == "fixed":
        return (True, None) if reader["size"] == writer["size"] else (False, path or None)
    if rt == "enum":
        missing = set(writer["symbols"]) - set(reader["symbols"])
        return (True, None) if not missing or "default" in reader else (False, path or None)
    if rt == "record":
        key = (id(reader), id(writer))
        if key in seen:
            return True, None
        seen = seen | {key}
        wfields = {f["name"]: f for f in writer["fields"]}
        for rf in reader["fields"]:
            name = f"{path}.{rf['name']}" if path else rf["name"]
            if rf["name"] not in wfields:
                if "default" not in rf:
                    return False, name
                continue
            ok, why = _can_read(rf["type"], wfields[rf["name"]]["type"], name, seen)
            if not ok:
                return False, why
        return True, None
    return False, path or None

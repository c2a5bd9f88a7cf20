"""Schema-registry framed Avro: frame headers, encoding and decoding as DataFrame operators.

A framed message is byte 0x00, the writer schema id as a 4-byte big-endian signed
integer, then the Avro binary body. Header logic runs as built-in Spark
expressions; bodies go through Arrow-batched UDFs that run the codec of
``tidemark.functions.avro`` on the executors. Decode UDFs are marked
nondeterministic so that Catalyst evaluates them once even when a filter and a
projection both read the result; filters on topic and position should therefore
be applied before decoding, so that they still reach the scan.

Decoding yields a struct with an ``error`` field and the reader's fields. Error
labels, in the order they are checked:

* ``null_value``: the value is null
* ``too_short``: 5 bytes or fewer
* ``bad_magic``: the first byte is not 0
* ``unknown_schema``: the id in bytes 2-5 is not in the registry
* ``bad_body``: the body does not parse under the writer schema, or the reader
  has a field without default that the writer lacks
"""

from __future__ import annotations

from typing import Iterable

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T
from pyspark.sql.pandas.types import to_arrow_type

from tidemark.functions import avro, avro_columnar
from tidemark.sources.registry import Registry

# ----------------------------------------------------------------------- headers


def frame_schema_id(value: Column | str) -> Column:
    """Writer schema id of a framed value: bytes 2-5 as a big-endian signed int.

    Null when the value is null, shorter than 5 bytes or does not start with 0.
    """
    v = F.col(value) if isinstance(value, str) else value
    unsigned = F.conv(F.hex(F.substring(v, 2, 4)), 16, 10).cast("bigint")
    signed = F.when(unsigned >= F.lit(2**31), unsigned - F.lit(2**32)).otherwise(unsigned)
    return F.when(
        (F.length(v) >= 5) & (F.substring(v, 1, 1) == F.lit(bytes([0]))), signed.cast("int")
    )


def frame_header(schema_id: Column | int) -> Column:
    """The 5-byte frame header for a schema id column or constant."""
    sid = F.lit(schema_id) if isinstance(schema_id, int) else schema_id
    return F.unhex(F.concat(F.lit("00"), F.lpad(F.hex(sid.cast("int")), 8, "0")))


# ---------------------------------------------------------------------- decoding


def _out_arrow_types(out_type: T.StructType):
    return [to_arrow_type(f.dataType) for f in out_type.fields]


def _arrow_struct(columns, out_type: T.StructType, arrow_types) -> pa.Array:
    arrays = [pa.array(col, type=t) for col, t in zip(columns, arrow_types)]
    return pa.StructArray.from_arrays(arrays, fields=[pa.field(f.name, t) for f, t in zip(out_type.fields, arrow_types)])


def _nested_to_arrow(schema):
    """Converter from decoded values (records as lists) to Arrow-ready Python values."""
    t = schema["type"]
    if t == "union":
        ok, inner = avro.nullable_inner(schema)
        if ok:
            conv = _nested_to_arrow(inner)
            if conv is None:
                return None
            return lambda v: None if v is None else conv(v)
        return None
    if t == "record":
        subs = [(f["name"], _nested_to_arrow(f["type"])) for f in schema["fields"]]
        return lambda v: {n: (c(x) if c else x) for (n, c), x in zip(subs, v)}
    if t == "array":
        c = _nested_to_arrow(schema["items"])
        return None if c is None else (lambda v: [c(x) for x in v])
    if t == "map":
        c = _nested_to_arrow(schema["values"])
        return None if c is None else (lambda v: {k: c(x) for k, x in v.items()})
    return None


UNKNOWN_FIELD = "__unknown_field"
BAD_TYPE_FIELD = "__bad_type_field"
MARKER_FIELDS = (UNKNOWN_FIELD, BAD_TYPE_FIELD)


def fits_spark_type(avro_type, spark_type: T.DataType) -> bool:
    """Whether values of an Avro field type can fill a column of a Spark type."""
    _nullable, inner = avro.nullable_inner(avro_type)
    t, lt = inner["type"], inner.get("logicalType")
    if t == "null":
        return True
    if isinstance(spark_type, T.LongType):
        return t in ("int", "long") and lt is None
    if isinstance(spark_type, T.IntegerType):
        return t == "int" and lt is None
    if isinstance(spark_type, (T.DoubleType, T.FloatType)):
        return t in ("int", "long", "float", "double") and lt is None
    if isinstance(spark_type, T.StringType):
        return t in ("string", "enum")
    if isinstance(spark_type, T.BinaryType):
        return t in ("bytes", "fixed") and lt is None
    if isinstance(spark_type, T.BooleanType):
        return t == "boolean"
    if isinstance(spark_type, T.DateType):
        return t == "int" and lt == "date"
    if isinstance(spark_type, T.TimestampType):
        return t == "long" and lt in ("timestamp-millis", "timestamp-micros")
    if isinstance(spark_type, T.DecimalType):
        return lt == "decimal"
    return True


def make_decoder(schemas_by_id: dict[int, str], out_type: T.StructType, default_reader: int | None, allowed=None):
    """Build the batch decode function used inside the Arrow UDF.

    ``out_type`` starts with ``error`` (string) and ``schema_id`` (int); the other
    fields are filled by name from the record read with the reader schema. The
    reader is ``default_reader`` unless a per-row reader id is given; None means
    read each message with its own writer schema. With ``allowed`` set, an output
    field named ``__unknown_field`` receives the first field of the record (in
    reader order) that holds a value and is not in ``allowed``.
    """
    names = [f.name for f in out_type.fields[2:]]
    out_types = [f.dataType for f in out_type.fields[2:]]
    allowed = None if allowed is None else frozenset(allowed)
    parsed: dict[int, object] = {}
    plans: dict[tuple, object] = {}

    def schema(i):
        if i not in parsed:
            parsed[i] = avro.parse_schema(schemas_by_id[i])
        return parsed[i]

    def plan(writer_id, reader_id):
        key = (writer_id, reader_id)
        if key not in plans:
            try:
                w = schema(writer_id)
                r = w if reader_id is None else schema(reader_id)
                reader = avro.compile_reader(w, r)
                rnames = avro.field_names(r) if r["type"] == "record" else []
                convs = {f["name"]: _nested_to_arrow(f["type"]) for f in r.get("fields", [])}
                ftypes = {f["name"]: f["type"] for f in r.get("fields", [])}
                index, mistyped = [], []
                for n, t in zip(names, out_types):
                    if n not in rnames or n in MARKER_FIELDS:
                        index.append((-1, None))
                    elif fits_spark_type(ftypes[n], t):
                        index.append((rnames.index(n), convs.get(n)))
                    else:
                        index.append((-1, None))
                        mistyped.append((rnames.index(n), n))
                extra = [] if allowed is None else [(i, n) for i, n in enumerate(rnames) if n not in allowed]
                plans[key] = (reader, index, extra, mistyped)
            except avro.AvroSchemaError:
                plans[key] = None
        return plans[key]

    width = len(names)
    unknown_pos = names.index(UNKNOWN_FIELD) if UNKNOWN_FIELD in names else None
    bad_type_pos = names.index(BAD_TYPE_FIELD) if BAD_TYPE_FIELD in names else None

    def decode(values: list, readers: list | None):
        errors, sids = [], []
        cols = [[] for _ in range(width)]
        for n, v in enumerate(values):
            err, sid, rec, index = None, None, None, None
            if v is None:
                err = "null_value"
            elif len(v) <= 5:
                err = "too_short"
            elif v[0] != 0:
                err = "bad_magic"
            else:
                sid = int.from_bytes(v[1:5], "big", signed=True)
                rid = default_reader if readers is None else readers[n]
                if sid not in schemas_by_id or (rid is not None and rid not in schemas_by_id):
                    err = "unknown_schema"
                else:
                    p = plan(sid, rid)
                    if p is None:
                        err = "bad_body"
                    else:
                        try:
                            rec, _ = p[0](v, 5)
                            index = p[1]
                            extra = p[2]
                            mistyped = p[3]
                        except (avro.AvroDataError, IndexError):
                            err = "bad_body"
            errors.append(err)
            sids.append(sid)
            if rec is None:
                for c in cols:
                    c.append(None)
            else:
                for c, (i, conv) in zip(cols, index):
                    if i < 0:
                        c.append(None)
                    else:
                        x = rec[i]
                        c.append(conv(x) if conv is not None and x is not None else x)
                if unknown_pos is not None:
                    cols[unknown_pos][-1] = next((nm for i, nm in extra if rec[i] is not None), None)
                if bad_type_pos is not None:
                    cols[bad_type_pos][-1] = next((nm for i, nm in mistyped if rec[i] is not None), None)
        return [errors, sids] + cols

    return decode


def _ship_schemas(schemas: dict[int, str]):
    """A zero-argument getter for the id-to-schema map inside tasks.

    The map is a broadcast variable, which each executor fetches once.
    """
    from pyspark import SparkContext

    shared = SparkContext._active_spark_context.broadcast(schemas)
    return lambda: shared.value


_ERROR_LABELS = (None, "null_value", "too_short", "bad_magic", "unknown_schema", "bad_body")
_PROMOTIONS = {
    ("int", "long"), ("int", "float"), ("int", "double"), ("long", "float"), ("long", "double"),
    ("float", "double"), ("string", "bytes"), ("bytes", "string"),
}


def _columnar_reader_map(writer, reader, names, out_types):
    """For flat writer and reader records: per output name, where its values come from.

    Entries are ("writer", field name, reader logical type, writer nullable, reader nullable),
    ("default", value) or ("absent",). Returns None when the pair needs the
    record-by-record decoder.
    """
    wfields = {f["name"]: f for f in writer["fields"]}
    rfields = {f["name"]: f for f in reader["fields"]} if reader["type"] == "record" else None
    if rfields is None:
        return None
    out = []
    for n, t in zip(names, out_types):
        if n not in rfields or n in MARKER_FIELDS:
            out.append(("absent",))
            continue
        rf = rfields[n]
        if not fits_spark_type(rf["type"], t):
            if n not in wfields:
                return None
            out.append(("mistyped", n))
            continue
        r_null, r_inner = avro.nullable_inner(rf["type"])
        if r_inner["type"] not in avro_columnar.FIXED_TYPES or (rf["type"]["type"] == "union" and not r_null):
            return None
        if n not in wfields:
            out.append(("default", avro.default_value(rf["type"], rf["default"])))
            continue
        w_null, w_inner = avro.nullable_inner(wfields[n]["type"])
        wk, rk = w_inner["type"], r_inner["type"]
        if wk != rk and (wk, rk) not in _PROMOTIONS:
            return None
        if (w_inner.get("logicalType") or None) != (r_inner.get("logicalType") or None):
            return None
        out.append(("writer", n, r_inner.get("logicalType"), w_null, r_null))
    return out


def make_columnar_decoder(schemas_by_id: dict[int, str], out_type: T.StructType, default_reader: int | None, allowed=None):
    """Batch decoder over Arrow arrays: column-wise for flat records, record-wise otherwise.

    Same output as :func:`make_decoder`, returned as one Arrow array per field of
    ``out_type``.
    """
    names = [f.name for f in out_type.fields[2:]]
    arrow_types = _out_arrow_types(out_type)
    out_arrow = arrow_types[2:]
    record_wise = make_decoder(schemas_by_id, out_type, default_reader, allowed)
    allowed_set = None if allowed is None else frozenset(allowed)
    parsed: dict[int, object] = {}
    plans: dict[tuple, object] = {}

    def schema(i):
        if i not in parsed:
            parsed[i] = avro.parse_schema(schemas_by_id[i])
        return parsed[i]

    def plan(wid, rid):
        key = (wid, rid)
        if key not in plans:
            w = schema(wid)
            r = w if rid is None else schema(rid)
            try:
                avro.compile_reader(w, r)
            except avro.AvroSchemaError:
                plans[key] = "bad"
                return plans[key]
            fields = avro_columnar.writer_plan(w)
            mapping = None if fields is None else _columnar_reader_map(w, r, names, [f.dataType for f in out_type.fields[2:]])
            if mapping is None:
                plans[key] = None
                return None
            extra = []
            if allowed_set is not None:
                extra = [f.name for f in fields if f.name not in allowed_set and (rid is None or f.name in names)]
            # Fields read as text are checked for valid UTF-8: the reader's type decides,
            # and fields only the writer has are read with the writer's type.
            rtypes = {}
            for f in r.get("fields", []):
                rtypes[f["name"]] = avro.nullable_inner(f["type"])[1]["type"]
            text = [f.name for f in fields if rtypes.get(f.name, f.kind) == "string" and f.kind in ("string", "bytes")]
            plans[key] = (fields, mapping, extra, text)
        return plans[key]

    def decode(values: pa.Array, readers: pa.Array | None) -> list[pa.Array]:
        data, starts, ends, nulls = avro_columnar.binary_buffers(values)
        n = len(values)
        code = np.zeros(n, dtype=np.int8)
        length = ends - starts
        code[nulls] = 1
        code[(code == 0) & (length <= 5)] = 2
        rest = np.nonzero(code == 0)[0]
        first = data[starts[rest]]
        code[rest[first != 0]] = 3
        header = np.nonzero(code == 0)[0]
        sid = np.zeros(n, dtype=np.int64)
        if len(header):
            b = [data[starts[header] + k].astype(np.int64) for k in range(1, 5)]
            u = (b[0] << 24) | (b[1] << 16) | (b[2] << 8) | b[3]
            sid[header] = np.where(u >= 2**31, u - 2**32, u)
        has_sid = np.zeros(n, dtype=bool)
        has_sid[header] = True
        if readers is None:
            rid = np.full(n, -1 if default_reader is None else default_reader, dtype=np.int64)
        else:
            r = readers.to_numpy(zero_copy_only=False)
            rid = np.array([-1 if x is None or x != x else int(x) for x in r], dtype=np.int64)
        known = np.array(sorted(schemas_by_id), dtype=np.int64)
        unknown = ~np.isin(sid, known) | ((rid != -1) & ~np.isin(rid, known))
        code[header[unknown[header]]] = 4

        order, chunks, unknown_names, bad_names = [], [[] for _ in names], [], []
        todo = np.nonzero(code == 0)[0]
        # Group rows by (writer id, reader id) with one 1-D key.
        group_key = (sid[todo] << 32) + (rid[todo] + 1)
        leftover = []
        for gk in np.unique(group_key):
            rows = todo[group_key == gk]
            w_id, r_id = sid[rows[0]], rid[rows[0]]
            p = plan(int(w_id), None if r_id == -1 else int(r_id))
            if p == "bad":
                code[rows] = 5
                continue
            if p is None:
                leftover.append(rows)
                continue
            fields, mapping, extra, text = p
            ok, cols = avro_columnar.decode_group(data, starts[rows] + 5, ends[rows], fields)
            for name in text:
                ok &= ~avro_columnar.string_problems(cols[name], data)
            for m in mapping:
                if m[0] == "writer" and m[3] and not m[4]:
                    # A null from the writer cannot fill a reader field that is not nullable.
                    ok &= cols[m[1]].valid
            for c in cols.values():
                c.valid &= ok
            code[rows[~ok]] = 5
            good = rows[ok]
            if not len(good):
                continue
            order.append(good)
            sel = np.nonzero(ok)[0]
            for j, (m, t) in enumerate(zip(mapping, out_arrow)):
                if m[0] == "writer":
                    col = cols[m[1]]
                    col.logical = m[2]
                    chunks[j].append(avro_columnar.to_arrow(col, data, t).take(pa.array(sel)))
                elif m[0] == "default":
                    chunks[j].append(pa.array([m[1]] * len(sel), type=t))
                else:
                    chunks[j].append(pa.nulls(len(sel), type=t))
            mistyped = [m[1] for m in mapping if m[0] == "mistyped"]
            first_bad = np.full(len(sel), None, dtype=object)
            flagged = np.zeros(len(sel), dtype=bool)
            for name in mistyped:
                hit = cols[name].valid[sel] & ~flagged
                first_bad[hit] = name
                flagged |= hit
            bad_names.append(first_bad)
            if allowed_set is not None:
                first = np.full(len(sel), None, dtype=object)
                named = np.zeros(len(sel), dtype=bool)
                for name in extra:
                    hit = cols[name].valid[sel] & ~named
                    first[hit] = name
                    named |= hit
                unknown_names.append(first)
            else:
                unknown_names.append(np.full(len(sel), None, dtype=object))
        # Rows the column-wise path does not cover go through the record decoder.
        if leftover:
            rows = np.concatenate(leftover)
            sub = values.take(pa.array(rows))
            sub_readers = None if readers is None else readers.take(pa.array(rows))
            res = record_wise(sub.to_pylist(), None if sub_readers is None else sub_readers.to_pylist())
            errs = res[0]
            for k, e in enumerate(errs):
                if e is not None:
                    code[rows[k]] = _ERROR_LABELS.index(e)
            keep = np.array([e is None for e in errs], dtype=bool)
            if keep.any():
                order.append(rows[keep])
                kept = np.nonzero(keep)[0]
                for j, t in enumerate(out_arrow):
                    chunks[j].append(pa.array([res[2 + j][k] for k in kept], type=t))
                unknown_names.append(np.array([res[2 + names.index(UNKNOWN_FIELD)][k] for k in kept] if UNKNOWN_FIELD in names else [None] * len(kept), dtype=object))
                bad_names.append(np.array([res[2 + names.index(BAD_TYPE_FIELD)][k] for k in kept] if BAD_TYPE_FIELD in names else [None] * len(kept), dtype=object))
        failed = np.nonzero(code != 0)[0]
        order.append(failed)
        for j, t in enumerate(out_arrow):
            chunks[j].append(pa.nulls(len(failed), type=t))
        unknown_names.append(np.full(len(failed), None, dtype=object))
        bad_names.append(np.full(len(failed), None, dtype=object))

        idx = np.concatenate(order)
        perm = np.empty(n, dtype=np.int64)
        perm[idx] = np.arange(n)
        take = pa.array(perm)
        cols_out = [pa.concat_arrays(c).take(take) for c in chunks]
        if UNKNOWN_FIELD in names:
            j = names.index(UNKNOWN_FIELD)
            cols_out[j] = pa.array(np.concatenate(unknown_names)[perm].tolist(), type=out_arrow[j])
        if BAD_TYPE_FIELD in names:
            j = names.index(BAD_TYPE_FIELD)
            cols_out[j] = pa.array(np.concatenate(bad_names)[perm].tolist(), type=out_arrow[j])
        errors = pa.array([_ERROR_LABELS[c] for c in code.tolist()], type=pa.string())
        sids = pa.array(sid, type=pa.int64(), mask=~has_sid).cast(pa.int32())
        return [errors, sids] + cols_out

    return decode


def decoded_type(fields: T.StructType) -> T.StructType:
    """The decode result type: error label, writer schema id, then the requested fields."""
    return T.StructType(
        [T.StructField("error", T.StringType(), True), T.StructField("schema_id", T.IntegerType(), True)]
        + [T.StructField(f.name, f.dataType, True) for f in fields.fields]
    )


def reader_fields(registry: Registry, reader_id: int) -> T.StructType:
    """Spark struct type of a registered record schema."""
    sch = registry.by_id(reader_id)
    if sch is None:
        raise KeyError(f"schema id {reader_id} is not registered")
    return avro.spark_type(avro.parse_schema(sch))


def decode_column(
    value: Column | str,
    registry: Registry,
    fields: T.StructType,
    reader_id: int | None = None,
    reader_id_col: Column | None = None,
    allowed: tuple | None = None,
) -> Column:
    """Column expression decoding framed values into struct<error, schema_id, fields...>.

    ``fields`` names the output columns and their Spark types. Each is taken by name
    from the record read with the reader schema (``reader_id``, a per-row
    ``reader_id_col``, or, when both are None, each message's writer schema).
    """
    out_type = decoded_type(fields)
    arrow_types = _out_arrow_types(out_type)
    schemas = _ship_schemas(registry.schemas_by_id())
    per_row = reader_id_col is not None

    compiled: dict = {}  # the decoder, built once per Python worker on first use

    def run(values: pa.Array, readers: pa.Array | None = None) -> pa.Array:
        if "decode" not in compiled:
            compiled["decode"] = make_columnar_decoder(schemas(), out_type, reader_id, allowed)
        cols = compiled["decode"](values, readers)
        return pa.StructArray.from_arrays(
            cols, fields=[pa.field(f.name, t) for f, t in zip(out_type.fields, arrow_types)]
        )

    v = F.col(value) if isinstance(value, str) else value
    if per_row:
        def run2(values: pa.Array, readers: pa.Array) -> pa.Array:
            return run(values, readers)

        udf = F.arrow_udf(run2, out_type).asNondeterministic()
        return udf(v, reader_id_col.cast("int"))

    def run1(values: pa.Array) -> pa.Array:
        return run(values)

    udf = F.arrow_udf(run1, out_type).asNondeterministic()
    return udf(v)


def decode(
    df: DataFrame,
    registry: Registry,
    fields: T.StructType,
    value_col: str = "value",
    reader_id: int | None = None,
    reader_id_col: Column | None = None,
    out: str = "decoded",
    allowed: tuple | None = None,
) -> DataFrame:
    """Add a struct column ``out`` holding error, schema_id and the decoded fields."""
    return df.withColumn(out, decode_column(value_col, registry, fields, reader_id, reader_id_col, allowed))


def decode_annotate(df, registry, fields, value_col="value", reader_id=None, reader_id_col=None) -> DataFrame:
    """Every message stays, with an ``error`` label (null for null values) and its fields."""
    d = decode(df, registry, fields, value_col, reader_id, reader_id_col, out="__d")
    err = F.when(F.col("__d.error") != "null_value", F.col("__d.error"))
    return d.select(
        *[c for c in df.columns],
        err.alias("error"),
        *[F.col(f"__d.{f.name}").alias(f.name) for f in fields.fields],
    )


def decode_drop(df, registry, fields, value_col="value", reader_id=None, reader_id_col=None, observe_name=None):
    """Messages that decode, with their fields; the rest are dropped.

    The dropped and decoded counts are published through ``DataFrame.observe``
    (metrics ``dropped`` and ``decoded``) when ``observe_name`` is given: a name,
    seen by query listeners, or a ``pyspark.sql.Observation`` whose ``get`` returns
    the counts once the result has been computed.
    """
    d = decode(df, registry, fields, value_col, reader_id, reader_id_col, out="__d")
    if observe_name is not None:
        d = d.observe(
            observe_name,
            F.count(F.when(F.col("__d.error").isNotNull(), 1)).alias("dropped"),
            F.count(F.when(F.col("__d.error").isNull(), 1)).alias("decoded"),
        )
    return d.where(F.col("__d.error").isNull()).select(
        *df.columns, *[F.col(f"__d.{f.name}").alias(f.name) for f in fields.fields]
    )


class DecodeFailure(RuntimeError):
    pass


def decode_strict(df, registry, fields, value_col="value", reader_id=None, position_cols=("topic", "partition", "offset"), required=()):
    """Messages with their fields; any message that does not decode fails the query.

    The check sits in a filter so that column pruning cannot remove it. The error
    names the message position and the error label. ``required`` fields must be
    non-null as well.
    """
    d = decode(df, registry, fields, value_col, reader_id, out="__d")
    pos = [F.coalesce(F.col(c).cast("string"), F.lit("null")) for c in position_cols if c in df.columns]
    bad = F.col("__d.error")
    for name in required:
        bad = F.coalesce(bad, F.when(F.col(f"__d.{name}").isNull(), F.lit(f"null_field:{name}")))
    message = F.concat(F.lit("message does not decode ("), bad, F.lit(") at "), F.concat_ws("/", *pos))
    checked = d.where(F.when(bad.isNull(), F.lit(True)).otherwise(F.raise_error(message).cast("boolean")))
    return checked.select(*df.columns, *[F.col(f"__d.{f.name}").alias(f.name) for f in fields.fields])


# ---------------------------------------------------------------------- encoding


ENCODED_TYPE = T.StructType(
    [
        T.StructField("key", T.BinaryType(), True),
        T.StructField("value", T.BinaryType(), True),
        T.StructField("error", T.StringType(), True),
    ]
)


def make_encoder(schemas_by_id: dict[int, str], key_fields: tuple[str, ...]):
    """Batch encoder from rows (dicts) and schema ids to framed key and value bytes."""
    writers: dict[int, object] = {}

    def writer(i):
        if i not in writers:
            writers[i] = avro.compile_writer(avro.parse_schema(schemas_by_id[i]))
        return writers[i]

    def encode(rows: list, value_ids: list, key_ids: list):
        keys, values, errors = [], [], []
        for row, vid, kid in zip(rows, value_ids, key_ids):
            if vid is None or vid not in schemas_by_id or (kid is not None and kid not in schemas_by_id):
                keys.append(None)
                values.append(None)
                errors.append("no_subject")
                continue
            try:
                value = b"\x00" + vid.to_bytes(4, "big", signed=True) + writer(vid)(row)
                key = None
                if kid is not None:
                    key = b"\x00" + kid.to_bytes(4, "big", signed=True) + writer(kid)({k: row.get(k) for k in key_fields})
            except avro.AvroEncodeError as e:
                keys.append(None)
                values.append(None)
                errors.append(e.kind)
                continue
            keys.append(key)
            values.append(value)
            errors.append(None)
        return keys, values, errors

    return encode


def make_columnar_encoder(schemas_by_id: dict[int, str], key_fields: tuple[str, ...]):
    """Batch encoder over Arrow arrays: column-wise for flat records, record-wise otherwise.

    Same output as :func:`make_encoder`, as three Arrow arrays (key, value, error).
    """
    record_wise = make_encoder(schemas_by_id, key_fields)
    plans: dict[int, object] = {}
    labels = {avro_columnar.NULL_FIELD: "null_field", avro_columnar.OUT_OF_RANGE: "out_of_range"}

    def plan(i):
        if i not in plans:
            plans[i] = avro_columnar.encode_plan(avro.parse_schema(schemas_by_id[i]))
        return plans[i]

    def header(schema_id: int, m: int) -> np.ndarray:
        return np.tile(np.frombuffer(b"\x00" + int(schema_id).to_bytes(4, "big", signed=True), dtype=np.uint8), (m, 1))

    def encode(rows: pa.StructArray, vids: pa.Array, kids: pa.Array) -> list[pa.Array]:
        n = len(rows)
        v = np.array([-1 if x is None else int(x) for x in vids.to_pylist()], dtype=np.int64)
        k = np.array([-1 if x is None else int(x) for x in kids.to_pylist()], dtype=np.int64)
        known = np.array(sorted(schemas_by_id), dtype=np.int64)
        no_subject = (v == -1) | ~np.isin(v, known) | ((k != -1) & ~np.isin(k, known))
        errors = np.full(n, None, dtype=object)
        errors[no_subject] = "no_subject"
        order, keys, values = [np.nonzero(no_subject)[0]], [pa.nulls(int(no_subject.sum()), pa.binary())], []
        values.append(pa.nulls(int(no_subject.sum()), pa.binary()))
        todo = np.nonzero(~no_subject)[0]
        group_key = (v[todo] << 32) + (k[todo] + 1)
        for gk in np.unique(group_key):
            idx = todo[group_key == gk]
            vid, kid = int(v[idx[0]]), int(k[idx[0]])
            sub = rows.take(pa.array(idx))
            vplan = plan(vid)
            kplan = plan(kid) if kid != -1 else None
            done = None
            if vplan is not None and (kid == -1 or kplan is not None):
                venc = avro_columnar.encode_rows(sub, vplan, None)
                kenc = None
                if kid != -1:
                    names = [sub.type.field(i).name for i in range(sub.type.num_fields)]
                    kcols = [sub.field(f) if f in names else pa.nulls(len(sub)) for f in key_fields]
                    krows = pa.StructArray.from_arrays(kcols, names=list(key_fields))
                    kenc = avro_columnar.encode_rows(krows, kplan, None)
                if venc is not None and (kid == -1 or kenc is not None):
                    err = venc[0].copy()
                    if kenc is not None:
                        err = np.where(err == 0, kenc[0], err)
                    ok = err == 0
                    val = venc[1](header(vid, len(idx)), ok)
                    key = kenc[1](header(kid, len(idx)), ok) if kenc is not None else pa.nulls(len(idx), pa.binary())
                    errors[idx] = [labels.get(int(e)) for e in err]
                    done = (key, val)
            if done is None:
                kb, vb, eb = record_wise(sub.to_pylist(), [vid] * len(idx), [None if kid == -1 else kid] * len(idx))
                errors[idx] = eb
                done = (pa.array(kb, pa.binary()), pa.array(vb, pa.binary()))
            order.append(idx)
            keys.append(done[0])
            values.append(done[1])
        perm = np.empty(n, dtype=np.int64)
        perm[np.concatenate(order)] = np.arange(n)
        take = pa.array(perm)
        return [
            pa.concat_arrays(keys).take(take),
            pa.concat_arrays(values).take(take),
            pa.array(errors.tolist(), type=pa.string()),
        ]

    return encode


def encode_column(
    fields: Iterable[str],
    registry: Registry,
    value_id: Column | int,
    key_id: Column | int | None,
    key_fields: tuple[str, ...] = ("id",),
) -> Column:
    """Column expression encoding the named columns as framed Avro key and value.

    The value record is filled by name from the columns (fields the columns lack take
    their schema default); the key record from ``key_fields``. Result:
    struct<key, value, error> where error is 'null_field', 'out_of_range' or
    'no_subject' and then key and value are null.
    """
    schemas = _ship_schemas(registry.schemas_by_id())
    arrow_types = _out_arrow_types(ENCODED_TYPE)
    fields = list(fields)

    compiled: dict = {}  # the encoder, built once per Python worker on first use

    def run(rows: pa.Array, vids: pa.Array, kids: pa.Array) -> pa.Array:
        if "encode" not in compiled:
            compiled["encode"] = make_columnar_encoder(schemas(), tuple(key_fields))
        cols = compiled["encode"](rows, vids, kids)
        return pa.StructArray.from_arrays(
            cols, fields=[pa.field(f.name, t) for f, t in zip(ENCODED_TYPE.fields, arrow_types)]
        )

    udf = F.arrow_udf(run, ENCODED_TYPE)
    vid = F.lit(value_id) if isinstance(value_id, int) else value_id
    kid = F.lit(key_id) if isinstance(key_id, int) or key_id is None else key_id
    return udf(F.struct(*[F.col(c) for c in fields]), vid.cast("int"), kid.cast("int"))


def encode(df, registry, fields, value_id, key_id, key_fields=("id",), out="encoded") -> DataFrame:
    """Add a struct column with framed key, framed value and error for each row."""
    return df.withColumn(out, encode_column(fields, registry, value_id, key_id, key_fields))

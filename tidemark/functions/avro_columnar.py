"""Column-at-a-time Avro decoding of flat records over an Arrow batch, with NumPy.

Avro binary is sequential within a message, but every message of one writer
schema has the same field sequence. So the batch is grouped by writer schema and
each field is read for all messages of the group at once: a vector of read
positions advances field by field, varints are assembled seven bits per step
across all rows, and strings become Arrow arrays by gathering their byte ranges.
A row that runs past its message, carries a bad union index, an over-long varint
or invalid UTF-8 is marked bad and stops advancing.

Only flat records are handled here: fields of primitive type (optionally in a
union with null) and the logical types date and timestamp-millis/-micros. A plan
for any other schema returns None, and the caller decodes those rows record by
record. Results are identical to :mod:`tidemark.functions.avro`, which remains
the reference implementation.
"""

from __future__ import annotations

import numpy as np
import pyarrow as pa
from pyarrow import compute as pc

from tidemark.functions import avro

FIXED_TYPES = ("null", "boolean", "int", "long", "float", "double", "string", "bytes")


class FieldPlan:
    """How to read one writer field: its branches and where its value goes."""

    __slots__ = ("name", "kind", "null_index", "branches", "logical")

    def __init__(self, name, kind, null_index, branches, logical):
        self.name = name
        self.kind = kind  # primitive type of the non-null branch
        self.null_index = null_index  # union index of null, or None when not a union
        self.branches = branches  # number of union branches, 0 when not a union
        self.logical = logical


def _field_plan(field) -> FieldPlan | None:
    t = field["type"]
    if t["type"] == "union":
        br = t["branches"]
        kinds = [b["type"] for b in br]
        if len(br) != 2 or "null" not in kinds:
            return None
        inner = br[1 - kinds.index("null")]
        if inner["type"] not in FIXED_TYPES or inner["type"] == "null":
            return None
        return FieldPlan(field["name"], inner["type"], kinds.index("null"), 2, inner.get("logicalType"))
    if t["type"] not in FIXED_TYPES:
        return None
    return FieldPlan(field["name"], t["type"], None, 0, t.get("logicalType"))


def writer_plan(writer) -> list[FieldPlan] | None:
    """Field plans for a flat writer record, or None when the schema is not flat."""
    if writer["type"] != "record":
        return None
    plans = [_field_plan(f) for f in writer["fields"]]
    if any(p is None for p in plans):
        return None
    for p in plans:
        if p.logical not in (None, "date", "timestamp-millis", "timestamp-micros"):
            return None
    return plans


def _zigzag(u: np.ndarray) -> np.ndarray:
    return (u >> np.uint64(1)).astype(np.int64) ^ -(u & np.uint64(1)).astype(np.int64)


def read_varints(data: np.ndarray, pos: np.ndarray, end: np.ndarray, ok: np.ndarray, rows: np.ndarray, limit: int):
    """Read one zigzag varint at ``pos[rows]``; mark rows that fail; advance positions.

    Returns the decoded int64 values for ``rows`` (undefined where failed).
    """
    n = len(rows)
    acc = np.zeros(n, dtype=np.uint64)
    active = np.ones(n, dtype=bool)
    p = pos[rows].copy()
    e = end[rows]
    high = np.zeros(n, dtype=bool)  # bits beyond 64 were set
    for step in range(limit):
        idx = np.nonzero(active)[0]
        if len(idx) == 0:
            break
        inside = p[idx] < e[idx]
        if not inside.all():
            gone = idx[~inside]
            ok[rows[gone]] = False
            active[gone] = False
            idx = idx[inside]
        b = data[p[idx]].astype(np.uint64)
        shift = np.uint64(7 * step)
        chunk = b & np.uint64(0x7F)
        if step == 9:
            high[idx] |= chunk > np.uint64(1)
        acc[idx] |= chunk << shift
        p[idx] += 1
        finished = (b & np.uint64(0x80)) == 0
        active[idx[finished]] = False
    # Still reading after `limit` bytes: over-long varint.
    over = np.nonzero(active)[0]
    ok[rows[over]] = False
    ok[rows[high]] = False
    pos[rows] = p
    return _zigzag(acc)


def _read_fixed(data, pos, end, ok, rows, width, dtype):
    p = pos[rows]
    fits = p + width <= end[rows]
    ok[rows[~fits]] = False
    good = rows[fits]
    vals = np.zeros(len(rows), dtype=dtype)
    if len(good):
        gp = pos[good]
        idx = gp[:, None] + np.arange(width)[None, :]
        raw = data[idx].reshape(len(good), width).copy()
        vals[fits] = raw.view(dtype).reshape(len(good))
    pos[good] += width
    return vals


class Column:
    """Decoded values of one field for the rows of a group (values, validity, kind)."""

    __slots__ = ("kind", "values", "valid", "starts", "lengths", "logical", "_bytes")

    def __init__(self, kind, logical):
        self.kind = kind
        self.logical = logical
        self.values = None
        self.valid = None
        self.starts = None
        self.lengths = None
        self._bytes = None

    def binary(self, data: np.ndarray) -> pa.Array:
        """The column's byte ranges as an Arrow large_binary array (built once)."""
        if self._bytes is None:
            offsets, buf = gather_bytes(data, self.starts, self.lengths, self.valid)
            validity = pa.array(self.valid, type=pa.bool_()).buffers()[1]
            self._bytes = pa.LargeBinaryArray.from_buffers(
                pa.large_binary(), len(self.valid), [validity, pa.py_buffer(offsets), pa.py_buffer(buf)],
                null_count=int((~self.valid).sum()),
            )
        return self._bytes


def decode_group(data: np.ndarray, starts: np.ndarray, ends: np.ndarray, plans: list[FieldPlan]):
    """Decode all rows of one writer schema. Returns (ok mask, {field name: Column})."""
    n = len(starts)
    pos = starts.astype(np.int64).copy()
    end = ends.astype(np.int64)
    ok = np.ones(n, dtype=bool)
    cols: dict[str, Column] = {}
    for fp in plans:
        col = Column(fp.kind, fp.logical)
        present = ok.copy()
        if fp.null_index is not None:
            rows = np.nonzero(ok)[0]
            branch = read_varints(data, pos, end, ok, rows, 10)
            bad = (branch < 0) | (branch >= fp.branches)
            ok[rows[bad]] = False
            present = np.zeros(n, dtype=bool)
            present[rows[~bad & (branch != fp.null_index)]] = True
            present &= ok
        rows = np.nonzero(present)[0]
        if fp.kind == "null":
            values = None
        elif fp.kind in ("int", "long"):
            limit = 5 if fp.kind == "int" else 10
            v = read_varints(data, pos, end, ok, rows, limit)
            if fp.kind == "int":
                out_of_range = (v < avro.INT_MIN) | (v > avro.INT_MAX)
                ok[rows[out_of_range]] = False
            if fp.logical == "date":
                ok[rows[(v < avro.MIN_DAYS) | (v > avro.MAX_DAYS)]] = False
            elif fp.logical in ("timestamp-millis", "timestamp-micros"):
                unit = 1000 if fp.logical == "timestamp-millis" else 1
                ok[rows[(v < avro.MIN_MICROS // unit) | (v > avro.MAX_MICROS // unit)]] = False
            values = np.zeros(n, dtype=np.int64)
            values[rows] = v
        elif fp.kind == "boolean":
            p = pos[rows]
            inside = p < end[rows]
            ok[rows[~inside]] = False
            b = np.zeros(len(rows), dtype=np.uint8)
            b[inside] = data[p[inside]]
            ok[rows[b > 1]] = False
            pos[rows[inside]] += 1
            values = np.zeros(n, dtype=bool)
            values[rows] = b == 1
        elif fp.kind in ("float", "double"):
            width, dtype = (4, np.dtype("<f4")) if fp.kind == "float" else (8, np.dtype("<f8"))
            values = np.zeros(n, dtype=dtype)
            values[rows] = _read_fixed(data, pos, end, ok, rows, width, dtype)
        else:  # string, bytes
            length = read_varints(data, pos, end, ok, rows, 10)
            p = pos[rows]
            fits = (length >= 0) & (p + np.maximum(length, 0) <= end[rows])
            ok[rows[~fits]] = False
            length = np.where(fits, length, 0)
            col.starts = np.zeros(n, dtype=np.int64)
            col.lengths = np.zeros(n, dtype=np.int64)
            col.starts[rows] = p
            col.lengths[rows] = length
            pos[rows] = p + length
            values = None
        col.values = values
        col.valid = present
        cols[fp.name] = col
    for col in cols.values():
        col.valid &= ok
    return ok, cols


def gather_bytes(data: np.ndarray, starts: np.ndarray, lengths: np.ndarray, valid: np.ndarray):
    """Arrow offsets and data buffer holding each valid row's byte range."""
    lengths = np.where(valid, lengths, 0)
    offsets = np.zeros(len(lengths) + 1, dtype=np.int64)
    np.cumsum(lengths, out=offsets[1:])
    total = int(offsets[-1])
    if total:
        rel = np.arange(total, dtype=np.int64) - np.repeat(offsets[:-1], lengths)
        buf = data[np.repeat(starts, lengths) + rel]
    else:
        buf = np.zeros(0, dtype=np.uint8)
    return offsets, buf


def invalid_utf8_rows(offsets: np.ndarray, buf: np.ndarray, valid: np.ndarray) -> np.ndarray:
    """Rows whose bytes are not valid UTF-8 (only rows with non-ASCII bytes are checked)."""
    n = len(valid)
    if len(buf) == 0:
        return np.zeros(n, dtype=bool)
    high = (buf >= 0x80).astype(np.int64)
    csum = np.zeros(len(buf) + 1, dtype=np.int64)
    np.cumsum(high, out=csum[1:])
    has_high = (csum[offsets[1:]] - csum[offsets[:-1]]) > 0
    bad = np.zeros(n, dtype=bool)
    for i in np.nonzero(has_high & valid)[0]:
        try:
            bytes(buf[offsets[i]:offsets[i + 1]]).decode("utf-8")
        except UnicodeDecodeError:
            bad[i] = True
    return bad


def to_arrow(col: Column, data: np.ndarray, as_type: pa.DataType) -> pa.Array:
    """Arrow array of a decoded column, converted to the requested output type."""
    mask = ~col.valid
    if col.kind == "null":
        return pa.nulls(len(mask), type=as_type)
    if col.kind in ("string", "bytes"):
        binary = col.binary(data)
        if int((~col.valid).sum()) != binary.null_count:
            # Validity narrowed after the bytes were gathered.
            binary = pc.if_else(pa.array(col.valid), binary, pa.scalar(None, pa.large_binary()))
        if pa.types.is_string(as_type) or pa.types.is_large_string(as_type):
            return binary.cast(pa.large_string()).cast(as_type)
        return binary.cast(as_type)
    if col.logical == "date":
        arr = pa.array(col.values.astype(np.int32), type=pa.int32(), mask=mask)
        return arr.view(pa.date32()).cast(as_type) if pa.types.is_date(as_type) else arr.cast(as_type)
    if col.logical in ("timestamp-millis", "timestamp-micros"):
        unit = 1000 if col.logical == "timestamp-millis" else 1
        arr = pa.array(col.values * unit, type=pa.int64(), mask=mask)
        return arr.view(pa.timestamp("us")).cast(as_type) if pa.types.is_timestamp(as_type) else arr.cast(as_type)
    return pa.array(col.values, mask=mask).cast(as_type)


def string_problems(col: Column, data: np.ndarray) -> np.ndarray:
    """Rows of a string column whose bytes are not valid UTF-8.

    Arrow validates the whole column at once; only when that fails are the rows
    with non-ASCII bytes checked one by one.
    """
    binary = col.binary(data)
    try:
        binary.cast(pa.large_string())
        return np.zeros(len(col.valid), dtype=bool)
    except pa.ArrowInvalid:
        offsets, buf = gather_bytes(data, col.starts, col.lengths, col.valid)
        return invalid_utf8_rows(offsets, buf, col.valid)


def binary_buffers(values: pa.Array):
    """(data bytes as uint8, start offsets, end offsets, null mask) of a binary array."""
    if pa.types.is_large_binary(values.type):
        off_dtype = np.int64
    else:
        values = values.cast(pa.binary()) if not pa.types.is_binary(values.type) else values
        off_dtype = np.int32
    bufs = values.buffers()
    n = len(values)
    offsets = np.frombuffer(bufs[1], dtype=off_dtype, count=values.offset + n + 1)[values.offset:].astype(np.int64)
    data = np.frombuffer(bufs[2], dtype=np.uint8) if bufs[2] is not None else np.zeros(0, dtype=np.uint8)
    nulls = values.is_null().to_numpy(zero_copy_only=False)
    return data, offsets[:-1], offsets[1:], nulls


# ------------------------------------------------------------------- encoding


def zigzag_varint_sizes(z: np.ndarray) -> np.ndarray:
    """Bytes each zigzag-encoded (uint64) value takes as a varint."""
    sizes = np.ones(len(z), dtype=np.int64)
    rest = z >> np.uint64(7)
    while rest.any():
        more = rest != 0
        sizes += more
        rest = rest >> np.uint64(7)
    return sizes


def to_zigzag(v: np.ndarray) -> np.ndarray:
    v = v.astype(np.int64)
    return ((v << np.int64(1)) ^ (v >> np.int64(63))).astype(np.uint64)


class Piece:
    """Bytes one field adds to each row: a varint, a fixed run, or a byte range."""

    __slots__ = ("sizes", "write")

    def __init__(self, sizes, write):
        self.sizes = sizes
        self.write = write


def varint_piece(z: np.ndarray, rows_mask: np.ndarray) -> Piece:
    """A zigzag varint for rows in ``rows_mask`` (others add nothing)."""
    sizes = np.where(rows_mask, zigzag_varint_sizes(z), 0)

    def write(out: np.ndarray, at: np.ndarray):
        left = z.copy()
        for k in range(10):
            live = sizes > k
            if not live.any():
                break
            more = sizes > k + 1
            byte = (left & np.uint64(0x7F)) | np.where(more, np.uint64(0x80), np.uint64(0))
            out[at[live] + k] = byte[live].astype(np.uint8)
            left = left >> np.uint64(7)

    return Piece(sizes, write)


def bytes_piece(src: np.ndarray, starts: np.ndarray, lengths: np.ndarray, rows_mask: np.ndarray) -> Piece:
    """Byte ranges of ``src`` copied for rows in ``rows_mask``."""
    lengths = np.where(rows_mask, lengths, 0)

    def write(out: np.ndarray, at: np.ndarray):
        total = int(lengths.sum())
        if not total:
            return
        offs = np.zeros(len(lengths) + 1, dtype=np.int64)
        np.cumsum(lengths, out=offs[1:])
        rel = np.arange(total, dtype=np.int64) - np.repeat(offs[:-1], lengths)
        out[np.repeat(at, lengths) + rel] = src[np.repeat(starts, lengths) + rel]

    return Piece(lengths, write)


def constant_piece(raw: bytes, rows_mask: np.ndarray) -> Piece:
    buf = np.frombuffer(raw, dtype=np.uint8)
    sizes = np.where(rows_mask, len(raw), 0)

    def write(out: np.ndarray, at: np.ndarray):
        if len(raw):
            live = np.nonzero(rows_mask)[0]
            idx = at[live][:, None] + np.arange(len(raw))[None, :]
            out[idx] = buf[None, :]

    return Piece(sizes, write)


def assemble(n: int, header: np.ndarray | None, pieces: list[Piece], keep: np.ndarray) -> pa.Array:
    """Binary array whose row i is header[i] followed by every piece's bytes; null where not kept.

    Pieces must add nothing for rows that are not kept.
    """
    head = 0 if header is None else header.shape[1]
    sizes = np.where(keep, head, 0).astype(np.int64)
    for p in pieces:
        sizes += np.where(keep, p.sizes, 0)
    offsets = np.zeros(n + 1, dtype=np.int64)
    np.cumsum(sizes, out=offsets[1:])
    out = np.zeros(int(offsets[-1]), dtype=np.uint8)
    at = offsets[:-1].copy()
    rows = np.nonzero(keep)[0]
    if head and len(rows):
        out[at[rows][:, None] + np.arange(head)[None, :]] = header[rows]
    at = at + np.where(keep, head, 0)
    for p in pieces:
        p.write(out, np.where(keep, at, 0))
        at = at + np.where(keep, p.sizes, 0)
    validity = pa.array(keep, type=pa.bool_()).buffers()[1]
    return pa.LargeBinaryArray.from_buffers(
        pa.large_binary(), n, [validity, pa.py_buffer(offsets), pa.py_buffer(out)], null_count=int((~keep).sum())
    ).cast(pa.binary())


NULL_FIELD, OUT_OF_RANGE = 1, 2


def _ints(arr: pa.Array) -> np.ndarray:
    return arr.fill_null(0).to_numpy(zero_copy_only=False).astype(np.int64)


def encode_plan(schema) -> list | None:
    """(name, kind, null_index, logical, has_default, default) per field of a flat record, or None."""
    if schema["type"] != "record":
        return None
    out = []
    for f in schema["fields"]:
        fp = _field_plan(f)
        if fp is None or fp.kind == "null" or fp.logical not in (None, "date", "timestamp-millis", "timestamp-micros"):
            return None
        out.append((f["name"], fp, "default" in f, avro.default_value(f["type"], f.get("default")) if "default" in f else None, f["type"]))
    return out


def encode_rows(rows: pa.StructArray, plan: list, keep: np.ndarray):
    """Error codes per row (0, NULL_FIELD, OUT_OF_RANGE) and a builder for the bodies.

    Returns None when a source column has a type this path does not convert.
    """
    n = len(rows)
    names = [rows.type.field(i).name for i in range(rows.type.num_fields)]
    err = np.zeros(n, dtype=np.int8)
    fields = []
    for name, fp, has_default, default, ftype in plan:
        if name not in names:
            if not has_default:
                err[(err == 0)] = NULL_FIELD
                fields.append(("const", b""))
                continue
            fields.append(("const", avro.compile_writer(ftype)(default)))
            continue
        arr = rows.field(name)
        t = arr.type
        nulls = arr.is_null().to_numpy(zero_copy_only=False)
        if fp.null_index is None:
            err[(err == 0) & nulls] = NULL_FIELD
        kind = fp.kind
        if kind in ("int", "long"):
            if fp.logical == "date":
                if not pa.types.is_date32(t):
                    return None
                vals = _ints(arr.cast(pa.int32()))
            elif fp.logical in ("timestamp-millis", "timestamp-micros"):
                if not pa.types.is_timestamp(t):
                    return None
                micros = _ints(arr.cast(pa.timestamp("us", tz=t.tz)).cast(pa.int64()))
                vals = np.floor_divide(micros, 1000) if fp.logical == "timestamp-millis" else micros
            elif pa.types.is_integer(t) and not pa.types.is_uint64(t):
                vals = _ints(arr)
            else:
                return None
            if kind == "int":
                err[(err == 0) & ~nulls & ((vals < avro.INT_MIN) | (vals > avro.INT_MAX))] = OUT_OF_RANGE
            fields.append(("int", fp, nulls, vals))
        elif kind in ("string", "bytes"):
            if not (pa.types.is_string(t) or pa.types.is_large_string(t) or pa.types.is_binary(t) or pa.types.is_large_binary(t)):
                return None
            fields.append(("blob", fp, nulls, arr))
        elif kind == "boolean":
            if not pa.types.is_boolean(t):
                return None
            fields.append(("bool", fp, nulls, arr.fill_null(False).to_numpy(zero_copy_only=False)))
        elif kind in ("float", "double"):
            if not (pa.types.is_floating(t) or pa.types.is_integer(t)):
                return None
            dtype = np.dtype("<f4") if kind == "float" else np.dtype("<f8")
            fields.append(("real", fp, nulls, arr.cast(pa.float64()).fill_null(0).to_numpy(zero_copy_only=False).astype(dtype)))
        else:
            return None

    def build(header: np.ndarray, ok: np.ndarray) -> pa.Array:
        pieces = []
        for f in fields:
            if f[0] == "const":
                pieces.append(constant_piece(f[1], ok))
                continue
            tag, fp, nulls, vals = f
            present = ok & ~nulls
            if fp.null_index is not None:
                idx = np.where(nulls, fp.null_index, 1 - fp.null_index).astype(np.int64)
                pieces.append(varint_piece(to_zigzag(idx), ok))
            if tag == "int":
                pieces.append(varint_piece(to_zigzag(vals), present))
            elif tag == "bool":
                pieces.append(varint_piece(np.where(vals, 1, 0).astype(np.uint64), present))
            elif tag == "real":
                raw = vals.view(np.uint8)
                width = vals.dtype.itemsize
                pieces.append(bytes_piece(raw, np.arange(n, dtype=np.int64) * width, np.full(n, width, np.int64), present))
            else:
                data, starts, ends, _ = binary_buffers(vals.cast(pa.large_binary()))
                lengths = ends - starts
                pieces.append(varint_piece(to_zigzag(lengths), present))
                pieces.append(bytes_piece(data, starts, lengths, present))
        return assemble(n, header, pieces, ok)

    return err, build

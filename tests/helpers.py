"""Row normalisation and multiset comparison shared by the tests."""

from __future__ import annotations

import datetime as dt
import decimal
from collections import Counter

import duckdb
import pyarrow.parquet as pq

from tidemark.functions import avro

TABLES = (
    "schema_registry", "cdc_envelopes", "topic_messages", "relayed_messages",
    "customer_versions", "offset_commits", "changelog",
)


def norm(v):
    if isinstance(v, dt.datetime):
        if v.tzinfo is not None:
            v = v.astimezone(dt.timezone.utc).replace(tzinfo=None)
        return ("ts", v.isoformat())
    if isinstance(v, dt.date):
        return ("date", v.isoformat())
    if isinstance(v, (bytes, bytearray, memoryview)):
        return ("bin", bytes(v).hex())
    if isinstance(v, float):
        return round(v, 6)
    if isinstance(v, decimal.Decimal):
        return round(float(v), 6)
    if isinstance(v, dict):
        return tuple(norm(x) for x in v.values())
    if hasattr(v, "asDict"):
        return tuple(norm(x) for x in v)
    if isinstance(v, (list, tuple)):
        return tuple(norm(x) for x in v)
    return v


def spark_rows(df) -> Counter:
    return Counter(tuple(norm(x) for x in r) for r in df.collect())


def duck_rows(folder: str, sql: str) -> Counter:
    con = duckdb.connect()
    con.execute("SET TimeZone = 'UTC'")
    for t in TABLES:
        con.execute(f"CREATE VIEW {t} AS SELECT * FROM read_parquet('{folder}/{t}.parquet')")
    return Counter(tuple(norm(x) for x in r) for r in con.execute(sql).fetchall())


def diff(a: Counter, b: Counter, limit: int = 5) -> str:
    only_a = list((a - b).elements())[:limit]
    only_b = list((b - a).elements())[:limit]
    return f"only in job: {only_a}\nonly in SQL: {only_b}"


def rows_of(folder, name):
    return pq.read_table(f"{folder}/{name}.parquet").to_pylist()


def reader(folder):
    """A function that reads one framed value with the schemas of a folder, or gives None."""
    schemas = {r["schema_id"]: avro.parse_schema(r["schema_json"]) for r in rows_of(folder, "schema_registry")}
    read = {i: avro.compile_reader(s, s) for i, s in schemas.items()}

    def record(value, known=schemas):
        writer = int.from_bytes(value[1:5], "big", signed=True) if value and len(value) > 5 and value[0] == 0 else None
        if writer not in schemas or writer not in known:
            return None
        try:
            return dict(zip([f["name"] for f in schemas[writer]["fields"]], read[writer](value, 5)[0]))
        except (avro.AvroDataError, IndexError):
            return None
    return record

"""Loads that wait for schemas, replays of rejects, and chunked snapshots, against plain Python over the same rows."""

import datetime as dt

import pytest
from pyspark.sql import functions as F

from helpers import norm, reader, rows_of
from tidemark.plans import chunked_snapshot

FIELDS = ("id", "first_name", "last_name", "email", "__op", "__source_ts_ms", "__lsn")
CUSTOMERS = "dbserver1.inventory.customers"


def since(folder):
    first = {}
    for r in rows_of(folder, "schema_registry"):
        first[r["schema_id"]] = min(first.get(r["schema_id"], r["registered_at"]), r["registered_at"])
    return first


def in_pieces(spark, folder, tmp_path, name, pieces=3):
    """A folder with the registry and the table ``name`` dealt to several files."""
    spark.read.parquet(f"{folder}/{name}.parquet").repartition(pieces).write.parquet(str(tmp_path / f"{name}.parquet"))
    spark.read.parquet(f"{folder}/schema_registry.parquet").write.parquet(str(tmp_path / "schema_registry.parquet"))
    return str(tmp_path)


def test_chunks_and_changes_give_the_newest_rows(spark, sf0001, tmp_path):
    record, last = reader(sf0001), {}
    for m in rows_of(sf0001, "clean_messages"):
        r = record(m["value"])
        last[r["id"]] = max(last.get(r["id"], ((-1,), None)), ((r["__lsn"], m["partition"], m["offset"]), r), key=lambda x: x[0])
    names = ("first_name", "last_name", "email")
    expected = {c["id"]: (*(c[x] for x in names), c["phone"], "r", c["high_lsn"]) for c in rows_of(sf0001, "snapshot_chunks")}
    low = {c["id"]: c["low_lsn"] for c in rows_of(sf0001, "snapshot_chunks")}
    for i, ((lsn, *_), r) in last.items():
        if lsn > low.get(i, -1):
            expected[i] = (*(r[x] for x in names), r.get("phone"), r["__op"], lsn)
    expected = {(i, *r) for i, r in expected.items() if r[4] != "d"}
    once = chunked_snapshot.snapshot_during_changes(spark, sf0001, str(tmp_path / "once")).collect()
    assert len(once) == len(expected) and {tuple(r) for r in once} == expected
    # Half of the messages arrive after the first run; some of them are older than what it saw.
    folder = in_pieces(spark, sf0001, tmp_path, "snapshot_chunks")
    messages = spark.read.parquet(f"{sf0001}/clean_messages.parquet")
    landed = str(tmp_path / "clean_messages.parquet")
    for part in (1, 0, 1):
        messages.where(F.col("offset") % 2 == part).repartition(2).write.mode("append").parquet(landed)
        found = chunked_snapshot.snapshot_during_changes(spark, folder, str(tmp_path / "twice"), max_files_per_trigger=1)
    assert {tuple(norm(x) for x in r) for r in found.collect()} == {tuple(norm(x) for x in r) for r in expected}

"""Approximate reports against exact answers, and decode reports against row-by-row Python."""

import json
from collections import Counter, defaultdict

import pyarrow.parquet as pq
import pytest
from pyspark.sql import functions as F

from tidemark.functions import avro
from tidemark.operators import stats
from tidemark.plans import changelog_jobs, decode_jobs

CUSTOMERS = "dbserver1.inventory.customers"


def _changelog(folder):
    return pq.read_table(f"{folder}/changelog.parquet").to_pylist()


@pytest.mark.parametrize("folder_fixture", ["sf001", "odd"])
def test_approx_distinct_within_five_percent(spark, request, folder_fixture):
    folder = request.getfixturevalue(folder_fixture)
    rows, ids = Counter(), defaultdict(set)
    for r in _changelog(folder):
        if r["__source_ts_ms"] is None or r["id"] is None:
            continue
        h = r["__source_ts_ms"] - r["__source_ts_ms"] % 3_600_000
        rows[h] += 1
        ids[h].add(r["id"])
    got = {r["hour_start_ms"]: r for r in changelog_jobs.approx_distinct_keys_per_window(spark, folder).collect()}
    assert set(got) == set(rows)
    for h, r in got.items():
        assert r["rows"] == rows[h]
        assert r["distinct_ids"] <= r["rows"]
        assert abs(r["distinct_ids"] - len(ids[h])) <= 0.05 * len(ids[h])


@pytest.mark.parametrize("folder_fixture", ["sf001", "odd"])
def test_heavy_hitters_meet_share_bounds(spark, request, folder_fixture):
    folder = request.getfixturevalue(folder_fixture)
    counts = Counter(r["id"] for r in _changelog(folder) if r["id"] is not None)
    n = sum(counts.values())
    got = {r["id"]: r["approx_changes"] for r in changelog_jobs.approx_top_changed_keys(spark, folder).collect()}
    for k, c in counts.items():
        if c >= 0.01 * n:
            assert k in got
        if c < 0.009 * n:
            assert k not in got
    for k, c in got.items():
        assert abs(c - counts[k]) <= 0.001 * n


def test_heavy_hitters_with_many_keys_per_partition(spark):
    """More distinct keys than counters: the summary must still find the hot key."""
    df = spark.range(0, 200_000, numPartitions=4).select(
        F.when(F.col("id") % 3 == 0, F.lit(-1)).otherwise(F.col("id")).alias("id")
    )
    got = {r["id"]: r["approx_changes"] for r in stats.heavy_hitters(df, error_share=0.001).collect()}
    assert set(got) == {-1}
    assert abs(got[-1] - 66_667) <= 0.001 * 200_000


def _latencies(folder):
    reg = {r["schema_id"]: avro.parse_schema(r["schema_json"]) for r in pq.read_table(f"{folder}/schema_registry.parquet").to_pylist()}
    seen, out = set(), defaultdict(list)
    for r in pq.read_table(f"{folder}/topic_messages.parquet").to_pylist():
        pos = (r["topic"], r["partition"], r["offset"])
        v = r["value"]
        if r["topic"] != CUSTOMERS or pos in seen:
            continue
        seen.add(pos)
        if v is None or len(v) <= 5 or v[0] != 0:
            continue
        sid = int.from_bytes(v[1:5], "big", signed=True)
        if sid not in reg:
            continue
        try:
            rec, _ = avro.compile_reader(reg[sid])(v, 5)
        except (avro.AvroDataError, IndexError):
            continue
        names = avro.field_names(reg[sid])
        ts = rec[names.index("__source_ts_ms")] if "__source_ts_ms" in names else None
        if ts is None:
            continue
        t = r["timestamp"]
        ms = int(t.timestamp() * 1000) if t.microsecond % 1000 == 0 else int(t.timestamp() * 1_000_000) // 1000
        hour = t.replace(minute=0, second=0, microsecond=0, tzinfo=None)
        out[hour].append(ms - ts)
    return out


def test_latency_stats_and_quantiles(spark, sf001):
    lat = _latencies(sf001)
    exact = {r["hour_start"]: r for r in decode_jobs.replication_latency_stats(spark, sf001).collect()}
    assert set(exact) == set(lat)
    for h, r in exact.items():
        xs = lat[h]
        assert (r["messages"], r["min_ms"], r["max_ms"]) == (len(xs), min(xs), max(xs))
        assert r["avg_ms"] == pytest.approx(sum(xs) / len(xs))
    for r in decode_jobs.approx_latency_quantiles(spark, sf001).collect():
        xs = lat[r["hour_start"]]
        assert r["messages"] == len(xs)
        for q, v in ((0.5, r["p50_ms"]), (0.95, r["p95_ms"]), (0.99, r["p99_ms"])):
            assert v in xs
            assert sum(x <= v for x in xs) / len(xs) >= q - 0.01
            assert sum(x < v for x in xs) / len(xs) <= q + 0.01


def test_decode_error_summary_matches_python(spark, sf001):
    reg_rows = pq.read_table(f"{sf001}/schema_registry.parquet").to_pylist()
    schemas = {r["schema_id"]: avro.parse_schema(r["schema_json"]) for r in reg_rows}
    latest = {}
    for r in reg_rows:
        if r["subject"].endswith("-value"):
            t = r["subject"][:-6]
            if t not in latest or r["version"] > latest[t][0]:
                latest[t] = (r["version"], r["schema_id"])
    want, seen = Counter(), set()
    for r in pq.read_table(f"{sf001}/topic_messages.parquet").to_pylist():
        pos = (r["topic"], r["partition"], r["offset"])
        if pos in seen:
            continue
        seen.add(pos)
        v = r["value"]
        if v is None:
            err = "null_value"
        elif len(v) <= 5:
            err = "too_short"
        elif v[0] != 0:
            err = "bad_magic"
        else:
            sid = int.from_bytes(v[1:5], "big", signed=True)
            if sid not in schemas:
                err = "unknown_schema"
            else:
                reader = schemas[latest[r["topic"]][1]] if r["topic"] in latest else schemas[sid]
                try:
                    avro.compile_reader(schemas[sid], reader)(v, 5)
                    err = None
                except (avro.AvroDataError, avro.AvroSchemaError, IndexError):
                    err = "bad_body"
        if err:
            want[(r["topic"], r["partition"], err)] += 1
    got = {(r["topic"], r["partition"], r["error"]): r["messages"] for r in decode_jobs.decode_error_summary(spark, sf001).collect()}
    assert got == dict(want)


def test_format_json_parses_back(spark, sf001):
    src = Counter(tuple(r.values()) for r in pq.read_table(f"{sf001}/changelog.parquet").select(
        ["id", "first_name", "last_name", "email", "__op", "__source_ts_ms", "__lsn"]).to_pylist())
    for pretty in (True, False):
        rows = changelog_jobs.format_json(spark, sf001, pretty=pretty).collect()
        parsed = Counter(tuple(json.loads(r["json"]).values()) for r in rows)
        assert parsed == src
        if not pretty:
            assert all("\n" not in r["json"] for r in rows)


def test_schema_lookup_by_subject_and_version_agrees_with_id(spark, sf001):
    from tidemark.plans import topic_jobs
    from tidemark.plans.common import Tables

    reg = Tables(spark, sf001).registry()
    rows = topic_jobs.schema_resolve(spark, sf001).where("subject IS NOT NULL").select(
        "schema_id", "subject", "version", "schema_json").distinct().collect()
    assert rows
    for r in rows:
        assert reg.by_subject_version(r["subject"], r["version"]) == (r["schema_id"], r["schema_json"])
        assert reg.by_id(r["schema_id"]) == r["schema_json"]


def test_load_completeness_matches_python(spark, sf001):
    reg = {r["schema_id"]: avro.parse_schema(r["schema_json"]) for r in pq.read_table(f"{sf001}/schema_registry.parquet").to_pylist()}
    reader = reg[3]
    names = avro.field_names(reader)
    topic_side, seen = set(), set()
    for r in pq.read_table(f"{sf001}/topic_messages.parquet").to_pylist():
        pos = (r["topic"], r["partition"], r["offset"])
        v = r["value"]
        if r["topic"] != CUSTOMERS or pos in seen:
            continue
        seen.add(pos)
        if v is None or len(v) <= 5 or v[0] != 0:
            continue
        sid = int.from_bytes(v[1:5], "big", signed=True)
        if sid not in reg:
            continue
        try:
            rec, _ = avro.compile_reader(reg[sid], reader)(v, 5)
        except (avro.AvroDataError, avro.AvroSchemaError, IndexError):
            continue
        topic_side.add(tuple(rec[names.index(k)] for k in ("id", "__lsn", "__op")))
    table_side = {(r["id"], r["__lsn"], r["__op"]) for r in _changelog(sf001)}
    want = {(*k, "missing_in_changelog") for k in topic_side - table_side} | {(*k, "not_in_topic") for k in table_side - topic_side}
    got = {tuple(r) for r in decode_jobs.load_completeness_check(spark, sf001).collect()}
    assert got == want


def _decode_topic(folder, reader_for_topic):
    """Row-by-row decode of stored messages (one per position) with each topic's reader."""
    reg = {r["schema_id"]: avro.parse_schema(r["schema_json"]) for r in pq.read_table(f"{folder}/schema_registry.parquet").to_pylist()}
    seen, out = set(), []
    for r in pq.read_table(f"{folder}/topic_messages.parquet").to_pylist():
        pos = (r["topic"], r["partition"], r["offset"])
        if pos in seen:
            continue
        seen.add(pos)
        v = r["value"]
        rid = reader_for_topic(r["topic"])
        if rid is None or v is None or len(v) <= 5 or v[0] != 0:
            continue
        sid = int.from_bytes(v[1:5], "big", signed=True)
        if sid not in reg:
            continue
        try:
            rec, _ = avro.compile_reader(reg[sid], reg[rid])(v, 5)
        except (avro.AvroDataError, avro.AvroSchemaError, IndexError):
            continue
        out.append((r, dict(zip(avro.field_names(reg[rid]), rec))))
    return out


def test_streaming_state_matches_row_by_row_rebuild(spark, sf001):
    from tidemark.streaming import jobs

    rank = {"r": 0, "c": 1, "u": 2, "d": 3}
    best = {}
    for msg, rec in _decode_topic(sf001, lambda t: 3 if t == CUSTOMERS else None):
        if rec["__lsn"] is None:
            continue
        op = rec["__op"]
        key = (rec["__lsn"], -1 if op is None else rank.get(op, 4), msg["partition"], msg["offset"])
        if rec["id"] not in best or key > best[rec["id"]][0]:
            best[rec["id"]] = (key, rec)
    want = {(i, r["first_name"], r["last_name"], r["email"], r["phone"], r["__lsn"])
            for i, (_k, r) in best.items() if r["__op"] != "d"}
    got = {tuple(r) for r in jobs.streaming_current_state(spark, sf001).select(
        "id", "first_name", "last_name", "email", "phone", "__lsn").collect()}
    assert got == want and want


def test_hours_and_days_are_utc_in_any_session_zone(spark, sf0001):
    from tidemark.plans import changelog_jobs, topic_jobs

    base_hours = {tuple(r) for r in topic_jobs.message_throughput(spark, sf0001).collect()}
    base_days = {tuple(r) for r in changelog_jobs.changelog_partitioned_by_day(spark, sf0001).collect()}
    spark.conf.set("spark.sql.session.timeZone", "America/Los_Angeles")
    try:
        hours = {tuple(r) for r in topic_jobs.message_throughput(spark, sf0001).collect()}
        days = {tuple(r) for r in changelog_jobs.changelog_partitioned_by_day(spark, sf0001).collect()}
    finally:
        spark.conf.set("spark.sql.session.timeZone", "UTC")
    assert hours == base_hours
    assert days == base_days


def test_resume_latest_matches_python(spark, sf001, tmp_path):
    from tidemark.plans import topic_jobs

    group = "changelog-writer"
    commits = pq.read_table(f"{sf001}/offset_commits.parquet").to_pylist()
    msgs = [r for r in pq.read_table(f"{sf001}/topic_messages.parquet").to_pylist() if r["topic"] == CUSTOMERS]
    last = {}
    for c in commits:
        if c["group_id"] == group and c["topic"] == CUSTOMERS:
            key = (c["commit_time"], c["committed_offset"])
            if c["partition"] not in last or key > last[c["partition"]]:
                last[c["partition"]] = key
    highest = {}
    for m in msgs:
        highest[m["partition"]] = max(highest.get(m["partition"], -1), m["offset"])
    start = {p: (last[p][1] if p in last else highest[p] + 1) for p in highest}
    want = Counter((m["partition"], m["offset"]) for m in msgs if m["offset"] >= start[m["partition"]])
    got = Counter((r["partition"], r["offset"]) for r in topic_jobs.topic_scan_resume(
        spark, sf001, reset="latest", out=str(tmp_path / "resume")).collect())
    assert got == want


def test_registry_compatibility(spark, sf001):
    from tidemark.operators.registry_checks import compatibility
    from tidemark.plans import topic_jobs

    got = {(r["subject"], r["version"]): (r["compatible"], r["reason"]) for r in topic_jobs.registry_compatibility_check(spark, sf001).collect()}
    assert got[("dbserver1.inventory.customers-value", 2)] == (True, None)
    # A made-up registry whose second version adds a field without default and retypes one.
    v1 = '{"type": "record", "name": "V", "fields": [{"name": "id", "type": "int"}, {"name": "n", "type": "string"}]}'
    v2 = '{"type": "record", "name": "V", "fields": [{"name": "id", "type": "long"}, {"name": "zip", "type": "string"}]}'
    v3 = '{"type": "record", "name": "V", "fields": [{"name": "id", "type": "string"}]}'
    reg = spark.createDataFrame([(1, "s", 1, v1), (2, "s", 2, v2), (3, "s", 3, v3)], "schema_id int, subject string, version int, schema_json string")
    res = {r["version"]: (r["compatible"], r["reason"]) for r in compatibility(reg).collect()}
    assert res == {2: (False, "zip"), 3: (False, "id")}

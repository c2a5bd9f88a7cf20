"""Sinks and streams: restarts add nothing, reruns replace, one file per window, schema checks."""

import os
from collections import Counter

import pyarrow.parquet as pq
import pytest

from tidemark.plans import changelog_jobs, topic_jobs
from tidemark.session import local_path


def _count(df):
    return Counter(tuple(r) for r in df.collect())


def test_topic_scan_restart_adds_nothing(spark, sf0001, tmp_path):
    out = str(tmp_path / "scan")
    first = _count(topic_jobs.topic_scan(spark, sf0001, out=out))
    again = _count(topic_jobs.topic_scan(spark, sf0001, out=out))
    assert first == again and sum(first.values()) > 0


def test_dedup_landed_restart_keeps_positions(spark, sf0001, tmp_path):
    out = str(tmp_path / "landed")
    first = topic_jobs.dedup_landed_messages(spark, sf0001, out=out)
    n = first.count()
    assert n == first.select("topic", "partition", "offset").distinct().count()
    assert topic_jobs.dedup_landed_messages(spark, sf0001, out=out).count() == n


def test_partitioned_by_day_rerun_replaces(spark, sf0001, tmp_path):
    once = _count(changelog_jobs.changelog_partitioned_by_day(spark, sf0001, out=str(tmp_path / "d1")))
    twice = _count(changelog_jobs.changelog_partitioned_by_day(spark, sf0001, out=str(tmp_path / "d2"), runs=2))
    assert once == twice


def test_window_files_one_file_per_window(spark, sf0001, tmp_path):
    out = str(tmp_path / "windows")
    back = changelog_jobs.windowed_text_sink(spark, sf0001, out=out)
    rows = back.collect()
    assert len(rows) == pq.read_table(f"{sf0001}/changelog.parquet").num_rows
    base = os.path.join(local_path(out), "windows")
    folders = [d for d in os.listdir(base) if d.startswith("window_start=")]
    for d in folders:
        files = [f for f in os.listdir(os.path.join(base, d)) if f.endswith(".txt")]
        assert len(files) == 1, d
    windows = {r["window_start"] for r in rows if r["window_start"] is not None}
    assert len(folders) == len(windows)
    untimed = sum(1 for r in pq.read_table(f"{sf0001}/changelog.parquet").to_pylist() if r["__source_ts_ms"] is None)
    assert sum(1 for r in rows if r["window_start"] is None) == untimed
    no_window = [f for f in os.listdir(os.path.join(local_path(out), "no_window")) if f.endswith(".txt")]
    assert len(no_window) == 1
    assert spark.read.parquet(os.path.join(out, "summary")).first()[0] == untimed


def _processes_started() -> int:
    with open("/proc/stat") as f:
        return next(int(line.split()[1]) for line in f if line.startswith("processes"))


def test_typed_row_fails_on_nulls(spark, sf0001):
    with pytest.raises(Exception, match="null value in column"):
        changelog_jobs.typed_row(spark, sf0001).collect()


def test_resume_checkpoint_wins_on_restart(spark, sf0001, tmp_path):
    out = str(tmp_path / "resume")
    first = _count(topic_jobs.topic_scan_resume(spark, sf0001, out=out))
    # A second run on the same checkpoint reads nothing new, whatever the commits say.
    again = _count(topic_jobs.topic_scan_resume(spark, sf0001, reset="latest", out=out))
    assert first == again and sum(first.values()) > 0


def test_capture_diff_swap_law(spark, sf0001):
    from tidemark.plans import envelopes

    fwd = envelopes.version_diff(spark, sf0001, 1, 2).where("NOT tombstone").collect()
    back = envelopes.version_diff(spark, sf0001, 2, 1).where("NOT tombstone").collect()
    f = {r["id"]: r["op"] for r in fwd}
    b = {r["id"]: r["op"] for r in back}
    swap = {"c": "d", "d": "c", "u": "u"}
    assert {k: swap[v] for k, v in f.items()} == b


def test_continuous_trigger_returns_running_query(spark, sf0001, tmp_path):
    from tidemark.sources.tables import read_topic
    from tidemark.streaming import streams

    src = read_topic(spark, f"{sf0001}/topic_messages.parquet", streaming=True)
    q = streams.run_to_files(src, str(tmp_path / "data"), str(tmp_path / "cp"), trigger={"processingTime": "1 second"})
    try:
        assert q.isActive
        q.processAllAvailable()
    finally:
        q.stop()
    assert spark.read.parquet(str(tmp_path / "data")).count() == pq.read_table(f"{sf0001}/topic_messages.parquet").num_rows


def test_route_writes_one_folder_per_topic(spark, sf0001, tmp_path):
    from tidemark.plans import envelopes

    out = str(tmp_path / "routed")
    rows = envelopes.route_envelopes(spark, sf0001, out=out).collect()
    folders = sorted(d for d in os.listdir(local_path(out)) if d.startswith("topic="))
    topics = sorted({r["topic"] for r in rows}, key=lambda t: (t is None, t or ""))
    assert [f[len("topic="):] for f in folders if f != "topic=__HIVE_DEFAULT_PARTITION__"] == [t for t in topics if t is not None]


def test_validation_splits_ok_and_quarantined_envelopes(spark, odd, tmp_path):
    from tidemark.plans import envelopes

    out = str(tmp_path / "validated")
    status = envelopes.validate_envelopes(spark, odd, out=out)
    counts = {r["status"]: r["count"] for r in status.groupBy("status").count().collect()}
    ok = spark.read.parquet(os.path.join(out, "ok"))
    quarantine = spark.read.parquet(os.path.join(out, "quarantine"))
    assert ok.count() == counts.get("ok", 0)
    assert quarantine.count() == sum(v for k, v in counts.items() if k != "ok")
    assert {"key", "value", "status"} <= set(quarantine.columns)
    assert "__deleted" not in ok.columns and {"__source_ts_ms", "__op", "__lsn"} <= set(ok.columns)


def test_resume_repeats_an_uncommitted_first_batch(spark, sf0001, tmp_path):
    """A planned but uncommitted first batch begins at the saved positions again."""
    import shutil

    from tidemark.plans import topic_jobs

    first = topic_jobs.topic_scan_resume(spark, sf0001, out=str(tmp_path / "a"))
    expected = sorted((r["partition"], r["offset"]) for r in first.collect())
    # What a crash before the first commit leaves: the plan of the batch and the start positions.
    shutil.copytree(tmp_path / "a" / "checkpoint", tmp_path / "b" / "checkpoint", ignore=shutil.ignore_patterns("commits"))
    shutil.copytree(tmp_path / "a" / "start", tmp_path / "b" / "start")
    again = topic_jobs.topic_scan_resume(spark, sf0001, out=str(tmp_path / "b"))
    assert sorted((r["partition"], r["offset"]) for r in again.collect()) == expected

"""Watermarked streams on made-up changelog files, read one file per micro-batch."""

import os

from tidemark.streaming import jobs

COLUMNS = "id long, first_name string, last_name string, email string, __op string, __source_ts_ms long, __lsn long"


def _write_batches(spark, folder, batches):
    path = os.path.join(folder, "changelog.parquet")
    for rows in batches:
        spark.createDataFrame(rows, COLUMNS).coalesce(1).write.mode("append").parquet(path)


def test_change_counts_close_windows_and_drop_late_rows(spark, tmp_path):
    src = str(tmp_path / "landing")
    # Made-up changes; times in ms. The row at 10 s arrives after rows at 100 s, so it
    # is more than the one-minute delay behind the watermark and is dropped.
    _write_batches(spark, src, [
        [(1, "a", "b", "c", "c", 0, 1), (2, "a", "b", "c", "u", 1_000, 2), (3, "a", "b", "c", "u", 100_000, 3)],
        [(4, "a", "b", "c", "u", 10_000, 4), (5, "a", "b", "c", "d", 200_000, 5)],
        [(6, "a", "b", "c", "u", 400_000, 6)],
    ])
    out = jobs.streaming_change_counts_watermark(spark, src, out=str(tmp_path / "out"), max_files_per_trigger=1)
    got = {(r["window_start_ms"], r["__op"]): r["changes"] for r in out.collect()}
    assert got.get((0, "c")) == 1 and got.get((0, "u")) == 1
    assert (10_000, "u") not in got
    # Windows whose end the watermark (latest time minus one minute) has not passed stay open.
    assert (400_000, "u") not in got


def test_change_counts_restart_adds_nothing(spark, tmp_path):
    src = str(tmp_path / "landing")
    _write_batches(spark, src, [
        [(1, "a", "b", "c", "c", 0, 1), (2, "a", "b", "c", "u", 100_000, 2)],
        [(3, "a", "b", "c", "u", 300_000, 3)],
    ])
    out = str(tmp_path / "out")
    first = sorted(tuple(r) for r in jobs.streaming_change_counts_watermark(spark, src, out=out, max_files_per_trigger=1).collect())
    again = sorted(tuple(r) for r in jobs.streaming_change_counts_watermark(spark, src, out=out, max_files_per_trigger=1).collect())
    assert first == again == [(0, "c", 1), (100_000, "u", 1)]


def test_dedup_within_watermark_drops_close_redeliveries(spark, tmp_path):
    from pyspark.sql import functions as F

    from test_avro_codec import VALUE_V1
    from tidemark.operators import serde
    from tidemark.sources.registry import Registry

    src = tmp_path / "landing"
    reg = Registry.from_rows([(1, "dbserver1.inventory.customers-value", 1, VALUE_V1)])
    spark.createDataFrame(list(reg.rows), "schema_id int, subject string, version int, schema_json string").withColumn(
        "registered_at", F.current_timestamp()).write.parquet(str(src / "schema_registry.parquet"))
    # Made-up events: event 1 delivered twice a second apart, event 2 once, and a later
    # event that moves the watermark; a third copy of event 1 arrives an hour later.
    events = [(1, 1_000, "u", 0), (1, 1_000, "u", 1), (2, 2_000, "u", 2), (9, 9_000, "u", 3_600),
              (8, 8_000, "u", 3_700), (1, 1_000, "u", 7_200)]
    df = spark.createDataFrame(
        [(i, "n", "l", "e", op, lsn, lsn, sec) for i, lsn, op, sec in events],
        "id long, first_name string, last_name string, email string, __op string, __source_ts_ms long, __lsn long, sec long")
    enc = serde.encode(df, reg, ["id", "first_name", "last_name", "email", "__op", "__source_ts_ms", "__lsn"], 1, None)
    msgs = enc.selectExpr("encoded.key as key", "encoded.value as value", "'dbserver1.inventory.customers' as topic",
                          "0 as partition", "sec as offset", "timestamp_seconds(sec) as timestamp", "sec")
    topic = str(src / "topic_messages.parquet")
    # Spark forgets expired keys after a micro-batch's input, so one batch sits between
    # the batch that moves the watermark and the late copy.
    for group in ([0, 1, 2], [3_600], [3_700], [7_200]):
        msgs.where(F.col("sec").isin(group)).drop("sec").coalesce(1).write.mode("append").parquet(topic)
    out = jobs.dedup_within_watermark(spark, str(src), delay="10 minutes", out=str(tmp_path / "out"), max_files_per_trigger=1)
    got = sorted((r["id"], r["offset"]) for r in out.collect())
    # One of the two copies a second apart is kept; the copy two hours later arrives
    # after the key was forgotten and passes.
    assert got in ([(1, 0), (1, 7_200), (2, 2), (8, 3_700), (9, 3_600)], [(1, 1), (1, 7_200), (2, 2), (8, 3_700), (9, 3_600)])


def test_streaming_state_folds_new_batches_across_runs(spark, tmp_path):
    from pyspark.sql import functions as F

    from test_avro_codec import VALUE_V1
    from tidemark.operators import serde
    from tidemark.sources.registry import Registry

    src = tmp_path / "landing"
    reg = Registry.from_rows([(1, "dbserver1.inventory.customers-value", 1, VALUE_V1)])
    spark.createDataFrame(list(reg.rows), "schema_id int, subject string, version int, schema_json string").withColumn(
        "registered_at", F.current_timestamp()).write.parquet(str(src / "schema_registry.parquet"))
    topic = str(src / "topic_messages.parquet")

    def land(changes, first_offset):
        # Made-up changes for ids 1 and 2, appended to the landed topic copy.
        df = spark.createDataFrame(changes, "id long, email string, __op string, __lsn long").selectExpr(
            "id", "'f' as first_name", "'l' as last_name", "email", "__op", "__lsn as __source_ts_ms", "__lsn")
        enc = serde.encode(df, reg, ["id", "first_name", "last_name", "email", "__op", "__source_ts_ms", "__lsn"], 1, None)
        enc.selectExpr("encoded.key as key", "encoded.value as value", "'dbserver1.inventory.customers' as topic",
                       "0 as partition", f"__lsn + {first_offset} as offset", "current_timestamp() as timestamp"
                       ).coalesce(1).write.mode("append").parquet(topic)

    out = str(tmp_path / "state")
    land([(1, "a", "c", 10), (2, "b", "c", 11)], 0)
    first = sorted((r["id"], r["email"]) for r in jobs.streaming_current_state(spark, str(src), out=out).collect())
    assert first == [(1, "a"), (2, "b")]
    land([(1, "a2", "u", 20), (2, "b", "d", 21)], 100)
    second = sorted((r["id"], r["email"], r["__lsn"]) for r in jobs.streaming_current_state(spark, str(src), out=out).collect())
    assert second == [(1, "a2", 20)]
    # A run with nothing new returns the same state.
    assert sorted((r["id"], r["email"], r["__lsn"]) for r in jobs.streaming_current_state(spark, str(src), out=out).collect()) == second

"""Stateful streaming jobs: upsert state from a topic, watermarked dedup and windowed counts."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from tidemark.operators import serde
from tidemark.operators.changelog import op_rank, window_start_ms
from tidemark.plans.common import CHANGELOG_FIELDS, CUSTOMERS_TOPIC, CUSTOMER_RECORD, VALUE_SUFFIX, Tables
from tidemark.sinks import files
from tidemark.sources.tables import read_topic, stream_glob
from tidemark.session import join, path_exists, run_dir
from tidemark.streaming import streams

STATE_FIELDS = ["id", "first_name", "last_name", "email", "phone", "__lsn"]


def _decoded_customer_stream(t: Tables, dedupe: bool = True, max_files_per_trigger: int | None = None) -> DataFrame:
    reg = t.registry()
    reader = reg.latest_id(CUSTOMERS_TOPIC + VALUE_SUFFIX)
    src = read_topic(t.spark, t.path("topic_messages"), CUSTOMERS_TOPIC, streaming=True, max_files_per_trigger=max_files_per_trigger)
    if dedupe:
        src = src.dropDuplicates(["topic", "partition", "offset"])
    return serde.decode_drop(src, reg, CUSTOMER_RECORD, reader_id=reader)


def streaming_current_state(spark: SparkSession, folder: str, out: str | None = None) -> DataFrame:
    """Keep the customers table's current contents from its topic, applying upserts and deletes.

    A streaming aggregation holds each id's winning record (greatest position;
    ties by op, partition, offset) in the state store; every micro-batch emits the
    ids it changed, which are written to ``updates/batch_id=N``. At the end of a
    run the new batches are folded into a compacted latest row per id, and the
    state is that table without deletes.
    """
    t = Tables(spark, folder)
    out = out or run_dir(spark, "streaming_state")
    # Copies of a message cannot change an id's winner, so no positions are remembered.
    decoded = _decoded_customer_stream(t, dedupe=False).where(F.col("id").isNotNull() & F.col("__lsn").isNotNull())
    win = F.struct(
        F.col("__lsn").alias("lsn"), op_rank().alias("rank"), F.col("partition").alias("partition"),
        F.col("offset").alias("offset"), *[F.col(c).alias(c) for c in ("first_name", "last_name", "email", "phone", "__op")],
    )
    agg = decoded.groupBy("id").agg(F.max(win).alias("w"))

    def write_batch(batch: DataFrame, batch_id: int) -> None:
        files.overwrite_partitions(batch.withColumn("batch_id", F.lit(batch_id).cast("bigint")), join(out, "updates"), ["batch_id"])

    streams.run_foreach_batch(agg, write_batch, join(out, "checkpoint"), output_mode="update")
    latest = compact_latest(spark, join(out, "updates"), join(out, "latest"))
    state = latest.where(~F.coalesce(F.col("w.__op") == "d", F.lit(False))).select(
        "id", "w.first_name", "w.last_name", "w.email", "w.phone", F.col("w.lsn").alias("__lsn")
    )
    return state


def compact_latest(spark: SparkSession, updates_path: str, latest_path: str) -> DataFrame:
    """Fold new update batches into the compacted latest row per id (deletes kept).

    The aggregation emits each changed id's winner so far, so an id's newest
    emitted row is its current winner. ``latest/through_batch=N`` holds that row
    per id for all batches up to N; a run reads the newest version plus the
    update batches after N and writes the next version, so its cost follows the
    number of ids and new updates, not the whole history.
    """
    if not path_exists(spark, updates_path):
        return spark.createDataFrame([], "id long, batch_id long, w struct<lsn:long,rank:int,partition:int,offset:long,first_name:string,last_name:string,email:string,phone:string,__op:string>")
    through = -1
    previous = None
    if path_exists(spark, latest_path):
        versions = spark.read.parquet(latest_path).select("through_batch").distinct().collect()
        if versions:
            through = max(r[0] for r in versions)
            previous = spark.read.parquet(latest_path).where(F.col("through_batch") == through).drop("through_batch")
    updates = spark.read.parquet(updates_path)
    newest = updates.agg(F.max("batch_id")).first()[0]
    if newest is None or newest <= through:
        return previous
    fresh = updates.where(F.col("batch_id") > through).select("id", "batch_id", "w")
    rows = fresh if previous is None else previous.unionByName(fresh)
    folded = rows.groupBy("id").agg(F.max(F.struct("batch_id", "w")).alias("u")).select("id", "u.batch_id", "u.w")
    folded.write.mode("overwrite").parquet(join(latest_path, f"through_batch={newest}"))
    return spark.read.parquet(latest_path).where(F.col("through_batch") == newest).drop("through_batch")


def dedup_within_watermark(
    spark: SparkSession, folder: str, delay: str = "10 minutes", out: str | None = None, max_files_per_trigger: int | None = None
) -> DataFrame:
    """Drop redelivered change events (same id, position and op) within a delay.

    Each micro-batch keeps one of its copies of an event and drops events that earlier
    batches put out less than ``delay`` before or after it in message time. No event is
    dropped for being late, and nothing is held but the output itself, of which only
    that stretch of time is read.
    """
    t = Tables(spark, folder)
    out = out or run_dir(spark, "dedup_watermark")
    decoded = _decoded_customer_stream(t, dedupe=False, max_files_per_trigger=max_files_per_trigger).where(F.col("id").isNotNull())
    cols = ["topic", "partition", "offset", "timestamp", *[f.name for f in CUSTOMER_RECORD.fields]]
    event = ["id", "__lsn", "__op"]
    data, width = join(out, "data"), F.expr(f"INTERVAL {delay}")
    shape = T.StructType([*decoded.select(*cols).schema.fields, T.StructField("batch_id", T.LongType())])

    def write_batch(batch: DataFrame, batch_id: int) -> None:
        first = F.min(F.struct("timestamp", "topic", "partition", "offset", *[c for c in cols[4:] if c not in event])).alias("first")
        stored = join(out, "batches", str(batch_id))
        batch.groupBy(*event).agg(first).select(*event, "first.*").select(*cols).write.mode("overwrite").parquet(stored)
        fresh = spark.read.schema(shape).parquet(stored).drop("batch_id")
        if path_exists(spark, data):
            span = fresh.agg((F.min("timestamp") - width).alias("a"), (F.max("timestamp") + width).alias("b")).first()
            seen = spark.read.schema(shape).parquet(data).where((F.col("batch_id") < batch_id) & F.col("timestamp").between(span["a"], span["b"]))
            seen = seen.select(F.col("timestamp").alias("_at"), *[F.col(c).alias(f"_{c}") for c in event])
            same = [F.col(c).eqNullSafe(F.col(f"_{c}")) for c in event]
            near = F.col("timestamp").between(F.col("_at") - width, F.col("_at") + width)
            fresh = fresh.join(seen, [*same, near], "left_anti")
        files.overwrite_partitions(fresh.withColumn("batch_id", F.lit(batch_id).cast("bigint")), data, ["batch_id"])

    streams.run_foreach_batch(decoded.select(*cols), write_batch, join(out, "checkpoint"))
    if not path_exists(spark, data):
        return spark.createDataFrame([], decoded.select(*cols).schema)
    return spark.read.schema(shape).parquet(data).select(*cols)


CHANGELOG_STREAM_SCHEMA = T.StructType(
    [
        T.StructField("id", T.LongType(), True),
        T.StructField("first_name", T.StringType(), True),
        T.StructField("last_name", T.StringType(), True),
        T.StructField("email", T.StringType(), True),
        T.StructField("__op", T.StringType(), True),
        T.StructField("__source_ts_ms", T.LongType(), True),
        T.StructField("__lsn", T.LongType(), True),
    ]
)


def streaming_change_counts_watermark(
    spark: SparkSession,
    folder: str,
    size_ms: int = 2000,
    delay_ms: int = 60_000,
    out: str | None = None,
    max_files_per_trigger: int | None = None,
) -> DataFrame:
    """Count changes per window of source time and op as a stream, behind a watermark.

    The watermark is the greatest source time seen so far minus ``delay_ms``. A row
    older than the watermark at the start of its micro-batch is dropped (and
    counted in ``metrics/``); Spark's own watermarked aggregation only promises
    that such rows *may* be dropped, so the rule is applied here explicitly. Each
    micro-batch adds its partial counts to the open windows, and windows whose end
    the new watermark has passed are appended to ``data/``. Open windows and the
    watermark are small tables under ``state/``, versioned by batch id, so a
    replayed micro-batch reads the state before it and replaces its own output.
    Rows without a source time cannot be placed and are skipped.
    """
    t = Tables(spark, folder)
    out = out or run_dir(spark, "change_counts_stream")
    reader = spark.readStream.schema(CHANGELOG_STREAM_SCHEMA)
    if max_files_per_trigger:
        reader = reader.option("maxFilesPerTrigger", str(max_files_per_trigger))
    src = reader.parquet(stream_glob(t.path("changelog"))).where(F.col("__source_ts_ms").isNotNull())
    wm_path, open_path, data_path = join(out, "state", "watermark"), join(out, "state", "open"), join(out, "data")

    def previous(path: str, columns: str, batch_id: int) -> DataFrame | None:
        if not path_exists(spark, path):
            return None
        return spark.read.schema(f"{columns}, batch_id long").parquet(path).where(F.col("batch_id") == batch_id - 1).drop("batch_id")

    def write_batch(batch: DataFrame, batch_id: int) -> None:
        tag = F.lit(batch_id).cast("bigint").alias("batch_id")
        prior_wm = previous(wm_path, "watermark_ms long, late_rows long", batch_id)
        wm = None if prior_wm is None else prior_wm.agg(F.max("watermark_ms")).first()[0]
        rows = batch.select("__op", "__source_ts_ms")
        late = F.lit(False) if wm is None else F.col("__source_ts_ms") < F.lit(wm)
        stats = rows.agg(
            F.max("__source_ts_ms").alias("max_ts"), F.count(F.when(late, 1)).alias("late")
        ).first()
        partial = rows.where(~late).groupBy(
            window_start_ms("__source_ts_ms", size_ms).alias("window_start_ms"), "__op"
        ).agg(F.count(F.lit(1)).alias("changes"))
        prior_open = previous(open_path, "window_start_ms long, __op string, changes long", batch_id)
        if prior_open is not None:
            partial = partial.unionByName(prior_open)
        merged = partial.groupBy("window_start_ms", "__op").agg(F.sum("changes").alias("changes")).persist()
        try:
            candidates = [v for v in (wm, None if stats["max_ts"] is None else stats["max_ts"] - delay_ms) if v is not None]
            new_wm = max(candidates) if candidates else None
            closes = F.lit(False) if new_wm is None else (F.col("window_start_ms") + F.lit(size_ms)) <= F.lit(new_wm)
            files.overwrite_partitions(merged.where(closes).select("*", tag), data_path, ["batch_id"])
            files.overwrite_partitions(merged.where(~closes).select("*", tag), open_path, ["batch_id"])
            spark.createDataFrame(
                [(new_wm, int(stats["late"]), batch_id)], "watermark_ms bigint, late_rows bigint, batch_id bigint"
            ).write.mode("overwrite").option("partitionOverwriteMode", "dynamic").partitionBy("batch_id").parquet(wm_path)
        finally:
            merged.unpersist()

    streams.run_foreach_batch(src, write_batch, join(out, "checkpoint"))
    if not path_exists(spark, data_path):
        return spark.createDataFrame([], "window_start_ms bigint, __op string, changes bigint")
    return spark.read.parquet(data_path).select("window_start_ms", "__op", F.col("changes").cast("bigint").alias("changes"))


def dedup_redelivered_stream(spark: SparkSession, folder: str, out: str | None = None) -> DataFrame:
    """Distinct changelog rows as a stream that compares each batch with the rows it wrote before."""
    t = Tables(spark, folder)
    out = out or run_dir(spark, "dedup_changelog_stream")
    src = spark.readStream.schema(CHANGELOG_STREAM_SCHEMA).parquet(stream_glob(t.path("changelog")))
    return streams.run_first_copies(src, join(out, "data"), join(out, "checkpoint"), CHANGELOG_FIELDS, "__lsn")

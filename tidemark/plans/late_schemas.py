"""Messages that arrive before their schema is registered: wait for it, or load them later.

A producer may use a new schema before the registry that this side reads has it. Such
messages are good, they only cannot be read yet. ``load_with_schema_wait`` holds them for a
limited time. ``replay_dead_letters`` goes through what an earlier load had to set aside.
"""

from __future__ import annotations

from datetime import datetime, timedelta, timezone

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from tidemark.operators import serde
from tidemark.operators.serde import frame_schema_id
from tidemark.plans.common import CHANGELOG_FIELDS, CUSTOMER_RECORD, CUSTOMERS_TOPIC, Tables
from tidemark.plans.pipelines import load_with_dead_letters
from tidemark.session import discard, finished_runs, join, path_exists, run_dir
from tidemark.sources.registry import Registry, load_registry
from tidemark.sources.tables import read_topic
from tidemark.streaming import streams

POSITION = ["topic", "partition", "offset"]
_CHANGELOG_RECORD = T.StructType([f for f in CUSTOMER_RECORD.fields if f.name in CHANGELOG_FIELDS])
_LOADED = T.StructType([
    T.StructField("topic", T.StringType()), T.StructField("partition", T.IntegerType()), T.StructField("offset", T.LongType()),
    T.StructField("waited_ms", T.LongType()), *[CUSTOMER_RECORD[c] for c in CHANGELOG_FIELDS]])


def _tried(messages: DataFrame, registry: Registry) -> DataFrame:
    """``messages`` with ``error`` (null if all seven changelog fields are there) and these fields."""
    decoded = serde.decode(messages, registry, _CHANGELOG_RECORD, out="__d")
    nulls = [F.when(F.col(f"__d.{c}").isNull(), F.lit(f"null_field:{c}")) for c in CHANGELOG_FIELDS]
    return decoded.select(*messages.columns, F.coalesce("__d.error", *nulls).alias("error"), *[f"__d.{c}" for c in CHANGELOG_FIELDS])


def load_when_known(stream: DataFrame, registry_table, out: str, limit: timedelta = timedelta(hours=12), trigger: dict | None = None):
    """Load a stream of topic messages, each once its schema is registered.

    ``registry_table`` gives the registry as a DataFrame and is called for each micro-batch. A
    message may load up to ``limit`` after its timestamp. ``table/`` under ``out`` gets the
    changelog rows, ``loaded/`` also their positions and how long they waited, ``rejected/``
    position, raw value and reason. Messages that still wait when a micro-batch ends are
    written to ``waiting/``, from where the next one takes them. The newest message of a micro-batch tells
    the time, so a message of unknown schema is given up once others are ``limit`` younger.
    With a ``trigger`` the running query is returned.
    """
    spark = stream.sparkSession
    columns = [*POSITION, "timestamp", "value"]
    most = int(limit / timedelta(microseconds=1))

    def write_batch(batch: DataFrame, batch_id: int) -> None:
        rows = streams.first_copies(batch.select(*columns), batch_id, join(out, "positions"), POSITION, "offset").withColumn("new", F.lit(True))
        held = join(out, "waiting", f"batch_id={batch_id - 1}")
        if path_exists(spark, held):
            rows = rows.unionByName(spark.read.parquet(held).select(*columns, F.lit(False).alias("new")))
        registry = registry_table()
        now = F.lit(batch.agg(F.max(F.unix_micros("timestamp"))).first()[0])
        since = registry.groupBy(F.col("schema_id").alias("__known")).agg(F.min(F.unix_micros("registered_at")).alias("__since"))
        # One row for each registered schema.
        rows = rows.withColumn("__id", frame_schema_id("value")).join(F.broadcast(since), F.col("__id") == F.col("__known"), "left")
        sent = F.unix_micros("timestamp")
        wait = F.greatest(F.col("__since") - sent, F.lit(0))
        late = F.when(F.col("__id").isNotNull() & F.coalesce(wait > most, now - sent > most), F.lit("schema_too_late"))
        staged = run_dir(spark, "staged_batch")
        tried = _tried(rows.select(*columns, "new", F.floor(wait / 1000).alias("waited_ms"), late.alias("late"),
                                   (F.col("__id").isNotNull() & F.col("__since").isNull() & late.isNull()).alias("waits")), load_registry(registry))
        tried.withColumn("error", F.coalesce("late", "error")).write.parquet(staged)
        done = spark.read.parquet(staged)
        loaded = done.where("not waits and error is null")
        for part, name in (
            (loaded.select(*CHANGELOG_FIELDS), "table"),
            (loaded.select(*_LOADED.names), "loaded"),
            (done.where("not waits and error is not null").select(*POSITION, "value", F.col("error").alias("reason")), "rejected"),
            (done.where("waits").select(*columns), "waiting"),
            (done.where("new").select(*POSITION), "positions"),
        ):
            part.write.mode("overwrite").parquet(join(out, name, f"batch_id={batch_id}"))
        discard(spark, staged)

    return streams.run_foreach_batch(stream, write_batch, join(out, "checkpoint"), trigger=trigger)


def load_with_schema_wait(
    spark: SparkSession, folder: str, limit: timedelta = timedelta(hours=12), out: str | None = None, max_files_per_trigger: int | None = 100,
) -> DataFrame:
    """Load the customers topic; messages whose schema is not registered yet wait for it up to ``limit``."""
    t = Tables(spark, folder)
    out = out or run_dir(spark, "schema_wait")
    src = read_topic(spark, t.path("clean_messages"), CUSTOMERS_TOPIC, streaming=True, max_files_per_trigger=max_files_per_trigger)
    load_when_known(src, lambda: t.table("schema_registry"), out, limit)
    path = join(out, "loaded")
    return spark.read.schema(_LOADED).parquet(path).select(*_LOADED.names) if path_exists(spark, path) else spark.createDataFrame([], _LOADED)


def replayed_messages(spark: SparkSession, out: str) -> DataFrame:
    """Position and fields of all dead letters under ``out`` that a replay loaded."""
    shape = T.StructType([f for f in _LOADED.fields if f.name != "waited_ms"])
    runs = finished_runs(spark, join(out, "replayed"), "run")
    return spark.read.schema(shape).parquet(*runs) if runs else spark.createDataFrame([], shape)


def open_rejects(spark: SparkSession, out: str) -> DataFrame:
    """The dead letters under ``out`` that no replay has loaded yet: topic, partition, offset, value."""
    shape = "topic string, partition int, offset long, value binary"
    path = join(out, "dead_letter")
    dead = spark.read.schema(shape).parquet(path).select(*POSITION, "value") if path_exists(spark, path) else spark.createDataFrame([], shape)
    return dead.join(replayed_messages(spark, out), POSITION, "left_anti")


def replay_dead_letters(spark: SparkSession, registry: Registry, out: str) -> None:
    """Try the open rejects of a dead-letter load again, and append those that load now to its ``table/``.

    Each replay first records what it loads under ``replayed/``. What is recorded but not in the table,
    because a replay broke off between the two, is appended by the next one.
    """
    runs = join(out, "replayed")
    loads = _tried(open_rejects(spark, out), registry).where("error is null").select(*POSITION, *CHANGELOG_FIELDS)
    loads.write.mode("overwrite").parquet(join(runs, f"run={len(finished_runs(spark, runs, 'run'))}"))
    for k, path in enumerate(finished_runs(spark, runs, "run")):
        # Replays count down from -1 among the table's micro-batches.
        part = join(out, "table", f"batch_id={-1 - k}")
        if not path_exists(spark, join(part, "_SUCCESS")):
            spark.read.parquet(path).select(*CHANGELOG_FIELDS).write.mode("overwrite").parquet(part)


def replay_rejected_messages(
    spark: SparkSession, folder: str, cut: datetime = datetime(2026, 3, 5, tzinfo=timezone.utc), out: str | None = None,
) -> DataFrame:
    """Load the customers topic as the registry stood at ``cut``, then replay the rejects with all of it.

    One row for each message that the first load rejected: partition, offset, whether it is
    replayed, and its fields if so.
    """
    t = Tables(spark, folder)
    out = out or run_dir(spark, "replay_rejected")
    src = read_topic(spark, t.path("topic_messages"), CUSTOMERS_TOPIC, streaming=True)
    load_with_dead_letters(src, lambda: load_registry(t.table("schema_registry").where(F.col("registered_at") <= F.lit(cut))), out)
    replay_dead_letters(spark, t.registry(), out)
    loaded = replayed_messages(spark, out).select("partition", "offset", F.lit(True).alias("replayed"), *CHANGELOG_FIELDS)
    return loaded.unionByName(open_rejects(spark, out).select("partition", "offset", F.lit(False).alias("replayed")), allowMissingColumns=True)

"""Structured Streaming building blocks: runs to completion, resumable starts, stateful dedup.

By default queries run with ``trigger(availableNow=True)``: they process
everything present when they start, in micro-batches, then stop, which serves
scheduled catch-up runs. Passing ``trigger={"processingTime": "..."}`` starts a
continuous query instead and returns it running.
Every query has a checkpoint folder; restarting on the same checkpoint resumes
from the committed positions and the file sinks' commit logs keep appends
exactly-once.
"""

from __future__ import annotations

from typing import Callable

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T
from pyspark.sql.streaming import StreamingQuery

from tidemark.session import join, path_exists
from tidemark.sinks.files import overwrite_partitions


def await_done(query: StreamingQuery) -> None:
    """Wait for an availableNow query; re-raise its failure."""
    query.awaitTermination()
    exc = query.exception()
    if exc is not None:
        raise exc


def _start(writer, trigger: dict | None, path: str | None = None) -> StreamingQuery:
    """Start with ``trigger`` (for example ``{"processingTime": "2 seconds"}``) and return the
    running query; without one, process everything available now and wait for it."""
    if trigger:
        return writer.trigger(**trigger).start(path) if path else writer.trigger(**trigger).start()
    q = writer.trigger(availableNow=True).start(path) if path else writer.trigger(availableNow=True).start()
    await_done(q)
    return q


def run_to_files(
    stream: DataFrame,
    path: str,
    checkpoint: str,
    fmt: str = "parquet",
    partition_by: list[str] | None = None,
    name: str | None = None,
    trigger: dict | None = None,
) -> StreamingQuery:
    """Append a stream to a file sink (exactly once through the sink's commit log)."""
    w = stream.writeStream.format(fmt).outputMode("append").option("checkpointLocation", checkpoint)
    if partition_by:
        w = w.partitionBy(*partition_by)
    if name:
        w = w.queryName(name)
    return _start(w, trigger, path)


def run_foreach_batch(
    stream: DataFrame,
    handler: Callable[[DataFrame, int], None],
    checkpoint: str,
    output_mode: str = "append",
    trigger: dict | None = None,
) -> StreamingQuery:
    """Run a stream through a foreachBatch handler."""
    w = stream.writeStream.outputMode(output_mode).option("checkpointLocation", checkpoint).foreachBatch(handler)
    return _start(w, trigger)


def first_copies(batch: DataFrame, batch_id: int, earlier: str, keys: list[str], along: str) -> DataFrame:
    """One row per ``keys`` of a micro-batch, without those that earlier micro-batches had.

    ``earlier`` is a folder of ``batch_id`` partitions that holds the keys of what was taken.
    Only the stretch of ``along``, one of the keys, that the batch covers is read from it, so
    nothing is held in memory between batches. Rows equal in ``keys`` must be copies.
    """
    spark = batch.sparkSession
    rows = batch.dropDuplicates(keys)
    if not path_exists(spark, earlier):
        return rows
    span = batch.agg(F.min(along).alias("low"), F.max(along).alias("high")).first()
    shape = T.StructType([*batch.select(*keys).schema.fields, T.StructField("batch_id", T.LongType())])
    near = F.col(along).isNull() | F.col(along).between(span["low"], span["high"])
    taken = spark.read.schema(shape).parquet(earlier).where((F.col("batch_id") < batch_id) & near)
    taken = taken.select(*[F.col(c).alias(f"_{c}") for c in keys])
    return rows.join(taken, [F.col(c).eqNullSafe(F.col(f"_{c}")) for c in keys], "left_anti")


def run_first_copies(stream: DataFrame, path: str, checkpoint: str, keys: list[str], along: str) -> DataFrame:
    """Append a stream to a table, one row per ``keys`` over all runs, and return the table."""
    spark = stream.sparkSession

    def write_batch(batch: DataFrame, batch_id: int) -> None:
        fresh = first_copies(batch, batch_id, path, keys, along)
        overwrite_partitions(fresh.withColumn("batch_id", F.lit(batch_id).cast("long")), path, ["batch_id"])

    run_foreach_batch(stream, write_batch, checkpoint)
    if not path_exists(spark, path):
        return spark.createDataFrame([], stream.schema)
    return spark.read.schema(stream.schema).parquet(path).select(*stream.columns)


def start_positions(
    messages: DataFrame, commits: DataFrame | None = None, reset: str = "earliest", within_log: bool = False
) -> DataFrame:
    """Per partition of the messages, the offset to start from.

    The group's latest commit (greater offset on equal times) wins even when it
    moved backwards; partitions without a commit (or all of them, when
    ``commits`` is None) start at their lowest offset (earliest) or after their
    highest (latest). With ``within_log``, so do partitions whose commit lies before
    their first offset or beyond their end.
    """
    if reset not in ("earliest", "latest"):
        raise ValueError("reset must be 'earliest' or 'latest'")
    bounds = messages.groupBy("topic", "partition").agg(F.min("offset").alias("__lo"), F.max("offset").alias("__hi"))
    fallback = F.col("__lo") if reset == "earliest" else F.col("__hi") + 1
    if commits is None:
        return bounds.select("topic", "partition", fallback.alias("start_offset"))
    last = commits.groupBy("topic", "partition").agg(
        F.max(F.struct("commit_time", "committed_offset")).alias("__c")
    )
    j = bounds.join(last, ["topic", "partition"], "left")
    committed = F.col("__c.committed_offset")
    if within_log:
        committed = F.when(committed.between(F.col("__lo"), F.col("__hi") + 1), committed)
    return j.select("topic", "partition", F.coalesce(committed, fallback).alias("start_offset"))


def from_saved_start(stream: DataFrame, path: str, starts: Callable[[], DataFrame]) -> DataFrame:
    """The stream from the start positions under ``path``, which the first run takes from ``starts``.

    They are saved before the stream starts and hold for every run, so a first micro-batch
    that is planned but not committed begins at the same positions when it is run again.
    Partitions that appear later are read whole.
    """
    spark = stream.sparkSession
    if not path_exists(spark, join(path, "_SUCCESS")):
        starts().write.mode("overwrite").parquet(path)
    saved = spark.read.parquet(path)
    return stream.join(F.broadcast(saved), ["topic", "partition"], "left").where(
        F.col("start_offset").isNull() | (F.col("offset") >= F.col("start_offset"))
    ).select(*stream.columns)


def resume_from_commits(messages: DataFrame, commits: DataFrame, reset: str = "earliest") -> DataFrame:
    """Messages at or after each partition's start position.

    The start table has one row per partition, so joining it to the messages is a
    broadcast of a table that grows with partitions, not with data.
    """
    starts = start_positions(messages, commits, reset)
    j = messages.join(F.broadcast(starts), ["topic", "partition"], "inner")
    return j.where(F.col("offset") >= F.col("start_offset")).select(*messages.columns)

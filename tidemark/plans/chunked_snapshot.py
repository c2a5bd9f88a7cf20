"""Copy a table in chunks while it changes, and keep the copy up to date from its topic.

A table too large to lock is read chunk by chunk. The log position is noted before and after
each read, so a chunk holds at least all changes up to the low mark and none above the high
one. A change above the low mark may or may not be in the chunk; applying it again does no
harm, since it carries the whole row. Older ones are left out.

Each row keeps the position up to which it is current. That makes every merge repeatable: changes
in any order, seen twice or merged again after a stop give the same table. Deleted rows stay
in the stored table as such, so an old change that arrives again does not bring them back.
"""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tidemark.operators import serde
from tidemark.plans.common import CUSTOMER_RECORD, CUSTOMERS_TOPIC, Tables
from tidemark.session import finished_runs, join, path_exists, run_dir
from tidemark.sources.registry import Registry
from tidemark.sources.tables import read_topic
from tidemark.streaming import streams

ROW = ["first_name", "last_name", "email", "phone", "__op", "__lsn"]
_PLACE = "struct<lsn:bigint,partition:int,offset:bigint>"


def chunk_rows(chunks: DataFrame) -> DataFrame:
    """Rows of a chunked copy as snapshot rows, current up to the low mark of their chunk."""
    # No message of the low mark itself is newer.
    low = F.struct(F.col("low_lsn").alias("lsn"), F.lit(2**31 - 1).alias("partition"), F.lit(2**63 - 1).alias("offset")).cast(_PLACE)
    return chunks.select("id", "first_name", "last_name", "email", "phone", F.lit("r").alias("__op"), F.col("high_lsn").alias("__lsn"), low.alias("current_to"))


def last_changes(records: DataFrame) -> DataFrame:
    """The newest record of each id; busy ids are combined before the shuffle."""
    place = F.struct(F.col("__lsn").alias("lsn"), "partition", "offset").cast(_PLACE)
    last = records.groupBy("id").agg(F.max(F.struct(place.alias("current_to"), *ROW)).alias("last"))
    return last.select("id", *[f"last.{c}" for c in ROW], "last.current_to")


def merged(table: DataFrame, changes: DataFrame) -> DataFrame:
    """``table`` with the rows of ``changes`` (one for each id) that are newer."""
    rows = table.select("id", F.struct(*ROW, "current_to").alias("old")).join(changes.select("id", F.struct(*ROW, "current_to").alias("new")), "id", "full")
    newer = F.col("old").isNull() | (F.col("new.current_to") > F.col("old.current_to"))
    return rows.select("id", F.when(newer & F.col("new").isNotNull(), F.col("new")).otherwise(F.col("old")).alias("row")).select("id", "row.*")


def merge_stream(stream: DataFrame, chunks: DataFrame, registry: Callable[[], Registry], out: str) -> None:
    """Read a stream of customer messages to its end and merge it with the copy, or with what earlier runs made of it.

    Micro-batches only write their newest change of each id to ``changes/``. The table is written once a run, as the
    next version under ``table/``. A message that does not decode or lacks id, operation or log position stops the run.
    """
    spark = stream.sparkSession

    def write_batch(batch: DataFrame, batch_id: int) -> None:
        records = serde.decode_strict(batch, registry(), CUSTOMER_RECORD, required=("id", "__op", "__lsn"))
        last_changes(records).write.mode("overwrite").parquet(join(out, "changes", f"batch_id={batch_id}"))

    streams.run_foreach_batch(stream, write_batch, join(out, "checkpoint"))
    versions = finished_runs(spark, join(out, "table"), "version")
    table = spark.read.parquet(versions[-1]) if versions else chunk_rows(chunks).withColumn("through", F.lit(-1).cast("long"))
    through = table.agg(F.max("through")).first()[0]
    changes, upto = join(out, "changes"), -1 if through is None else through
    if path_exists(spark, changes):
        new = spark.read.parquet(changes).where(F.col("batch_id") > upto)
        upto = max(upto, new.agg(F.max("batch_id")).first()[0] or 0)
        newest = new.groupBy("id").agg(F.max(F.struct("current_to", *ROW)).alias("last")).select("id", "last.*")
        table = merged(table, newest)
    table.select("id", *ROW, "current_to", F.lit(upto).cast("long").alias("through")).write.mode("overwrite").parquet(
        join(out, "table", f"version={len(versions)}"))


def snapshot_during_changes(spark: SparkSession, folder: str, out: str | None = None, max_files_per_trigger: int | None = 100) -> DataFrame:
    """The customers table, copied in chunks while it changed, in its newest form.

    Later runs on the same ``out`` apply the messages that have arrived since.
    """
    t = Tables(spark, folder)
    out = out or run_dir(spark, "chunked_snapshot")
    src = read_topic(spark, t.path("clean_messages"), CUSTOMERS_TOPIC, streaming=True, max_files_per_trigger=max_files_per_trigger)
    merge_stream(src, t.table("snapshot_chunks"), t.registry, out)
    newest = spark.read.parquet(finished_runs(spark, join(out, "table"), "version")[-1])
    return newest.where("__op != 'd'").select("id", *ROW)

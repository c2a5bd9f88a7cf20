"""Mirror topics to another cluster, and take consumer groups along.

A mirror has offsets of its own, which run from 0 without gaps. A group's old position
therefore means nothing there. Both are told in one pass over each partition's log: a
message gets the number of messages before it, and a group's position the same.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tidemark.operators import topics
from tidemark.operators.sequence import prior_sums
from tidemark.plans.common import Tables
from tidemark.session import finished_runs, join, run_dir
from tidemark.sources.tables import read_topic

PLACE = ["topic", "partition"]


def copied_messages(spark: SparkSession, out: str) -> DataFrame:
    """All messages of a mirror: topic, partition, offset, source_offset, key, value, timestamp."""
    return spark.read.option("basePath", join(out, "topics")).parquet(*finished_runs(spark, join(out, "topics"), "copy")).select(
        *PLACE, "offset", "source_offset", "key", "value", "timestamp")


def copy_new_messages(messages: DataFrame, out: str) -> None:
    """Copy what ``messages`` holds beyond the end of each copied partition, with offsets that go on from there.

    A run writes a folder of its own. One that broke off is not counted and is replaced by the next run.
    """
    spark = messages.sparkSession
    finished = finished_runs(spark, join(out, "topics"), "copy")
    new = topics.dedupe_positions(messages)
    if finished:
        ends = copied_messages(spark, out).groupBy(*PLACE).agg(F.max("source_offset").alias("__copied"), (F.max("offset") + 1).alias("__next"))
        # One row for each partition of a topic.
        new = new.join(F.broadcast(ends), PLACE, "left").where("__copied is null or offset > __copied")
    else:
        new = new.withColumn("__next", F.lit(0).cast("long"))
    numbered = prior_sums(new.withColumnRenamed("offset", "source_offset").withColumn("__one", F.lit(1)), PLACE, ["source_offset"], "__one", "__place")
    numbered.select(*PLACE, (F.col("__place") + F.coalesce("__next", F.lit(0))).alias("offset"), "source_offset", "key", "value", "timestamp").write.mode(
        "overwrite").partitionBy("topic").parquet(join(out, "topics", f"copy={len(finished)}"))


def moved_positions(copied: DataFrame, commits: DataFrame) -> DataFrame:
    """Each group's latest position in the offsets of a mirror: group_id, topic, partition, committed_offset."""
    old = topics.committed_positions(commits).select(*PLACE, F.col("committed_offset").alias("at"), "group_id", F.lit(0).alias("weight"))
    log = copied.select(*PLACE, F.col("source_offset").alias("at"), F.lit(None).cast("string").alias("group_id"), F.lit(1).alias("weight"))
    # A position stands before the message of the same offset, which is still to be read.
    found = prior_sums(log.unionByName(old), PLACE, ["at", "weight", "group_id"], "weight", "committed_offset")
    return found.where("weight = 0").select("group_id", *PLACE, "committed_offset")


def mirror_topics(spark: SparkSession, folder: str, out: str | None = None) -> DataFrame:
    """Copy all topics with gapless offsets and write every group's position in the copy.

    ``topics/`` under ``out`` gets the messages, one folder a run and topic, and ``commits/`` the
    positions as of the last run. Later runs on the same ``out`` copy only what is new.
    """
    t = Tables(spark, folder)
    out = out or run_dir(spark, "mirror")
    copy_new_messages(read_topic(spark, t.path("topic_messages")), out)
    copied = copied_messages(spark, out)
    moved_positions(copied, t.table("offset_commits")).write.mode("overwrite").parquet(join(out, "commits"))
    return copied

"""Audits of landed topic copies and consumer positions.

A landed copy may hold stretches written twice; rows sharing (topic, partition,
offset) are identical, so :func:`dedupe_positions` keeps one. Everything else is
aggregation (combined map-side, so one busy partition holding a tenth of the
messages is reduced inside each task) or the hot-key-safe neighbour operator for
comparisons along a partition's offsets.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tidemark.operators.sequence import ordered_neighbors
from tidemark.operators.serde import frame_schema_id

POSITION = ("topic", "partition", "offset")


def dedupe_positions(df: DataFrame) -> DataFrame:
    """One row per (topic, partition, offset).

    Rows that share a position are copies of one record, so a plain ``distinct``
    gives one row per position; it runs as a hash aggregate with map-side
    combining, where keeping "any row per position" would need a sort-based one.
    """
    return df.distinct()


def offset_gaps(df: DataFrame) -> DataFrame:
    """Maximal runs of absent offsets between a partition's smallest and greatest offset."""
    pos = df.select(*POSITION).distinct()
    nb = ordered_neighbors(pos, ["topic", "partition"], ["offset"], prev_cols=["offset"])
    gaps = nb.where(F.col("prev_offset").isNotNull() & (F.col("offset") - F.col("prev_offset") > 1))
    return gaps.select(
        "topic",
        "partition",
        (F.col("prev_offset") + 1).alias("gap_start"),
        (F.col("offset") - 1).alias("gap_end"),
        (F.col("offset") - F.col("prev_offset") - 1).alias("missing"),
    )


def committed_positions(commits: DataFrame) -> DataFrame:
    """Each group's position per partition: its latest commit (greater offset on equal times)."""
    last = commits.groupBy("group_id", "topic", "partition").agg(
        F.max(F.struct("commit_time", "committed_offset")).alias("__c")
    )
    return last.select(
        "group_id", "topic", "partition",
        F.col("__c.committed_offset").alias("committed_offset"),
        F.col("__c.commit_time").alias("commit_time"),
    )


def log_end_offsets(messages: DataFrame) -> DataFrame:
    """Per partition, the offset after the highest one stored."""
    return messages.groupBy("topic", "partition").agg((F.max("offset") + 1).alias("log_end"))


def consumer_lag(commits: DataFrame, messages: DataFrame) -> DataFrame:
    """Committed position, log end and lag per group, topic and partition."""
    pos = committed_positions(commits)
    ends = log_end_offsets(messages)
    j = pos.join(ends, ["topic", "partition"], "left")
    return j.select(
        "group_id", "topic", "partition", "committed_offset", "commit_time", "log_end",
        (F.col("log_end") - F.col("committed_offset")).alias("lag"),
    )


def offset_rewinds(commits: DataFrame) -> DataFrame:
    """Commits whose offset is below the commit just before them in the same group and partition."""
    rows = commits.distinct()
    nb = ordered_neighbors(
        rows, ["group_id", "topic", "partition"], ["commit_time", "committed_offset"], prev_cols=["committed_offset"]
    )
    back = nb.where(F.col("committed_offset") < F.col("prev_committed_offset"))
    return back.select(
        "group_id", "topic", "partition", "commit_time", "committed_offset",
        F.col("prev_committed_offset").alias("previous_offset"),
        (F.col("prev_committed_offset") - F.col("committed_offset")).alias("reread"),
    )


def hour_start(ts: Column | str = "timestamp") -> Column:
    """A timestamp floored to its UTC hour, whatever the session time zone."""
    us = F.unix_micros(F.col(ts) if isinstance(ts, str) else ts)
    return F.timestamp_micros(us - F.pmod(us, F.lit(3_600_000_000)))


def message_throughput(df: DataFrame) -> DataFrame:
    """Messages, bytes and tombstones per topic, partition and hour."""
    size = F.coalesce(F.length("key"), F.lit(0)) + F.coalesce(F.length("value"), F.lit(0))
    # Copies are removed from the lengths, so message bodies are never shuffled.
    rows = dedupe_positions(df.select(*POSITION, "timestamp", size.alias("size"), F.col("value").isNull().alias("empty")))
    return rows.groupBy("topic", "partition", hour_start().alias("hour_start")).agg(
        F.count(F.lit(1)).alias("messages"),
        F.sum(F.col("size").cast("bigint")).alias("bytes"),
        F.count(F.when(F.col("empty"), 1)).alias("tombstones"),
    )


def late_messages(df: DataFrame, delay_ms: int = 60_000) -> DataFrame:
    """Messages more than ``delay_ms`` behind the latest timestamp at lower offsets."""
    rows = dedupe_positions(df.select(*POSITION, "timestamp"))
    nb = ordered_neighbors(rows, ["topic", "partition"], ["offset"], prior_max_cols=["timestamp"])
    lateness = (F.unix_micros(F.col("prior_max_timestamp")) - F.unix_micros(F.col("timestamp"))) / 1000
    out = nb.withColumn("lateness_ms", F.floor(lateness).cast("bigint"))
    return out.where(
        (F.unix_micros(F.col("prior_max_timestamp")) - F.unix_micros(F.col("timestamp"))) > F.lit(delay_ms * 1000)
    ).select(*POSITION, "timestamp", "lateness_ms")


def producer_retry_duplicates(df: DataFrame) -> DataFrame:
    """Groups of offsets in one partition holding the same key and value bytes."""
    rows = dedupe_positions(df)
    g = rows.groupBy("topic", "partition", "key", "value").agg(
        F.count(F.lit(1)).alias("copies"), F.min("offset").alias("first_offset"), F.max("offset").alias("last_offset")
    )
    return g.where(F.col("copies") >= 2)


def compact(df: DataFrame) -> DataFrame:
    """What a log-compacted topic keeps: the latest record per key; tombstoned keys go. Copies cannot change it."""
    rows = df.where(F.col("key").isNotNull())
    last = rows.groupBy("topic", "partition", "key").agg(F.max(F.struct("offset", "value", "timestamp")).alias("__l"))
    return last.where(F.col("__l.value").isNotNull()).select(
        "key", F.col("__l.value").alias("value"), "topic", "partition",
        F.col("__l.offset").alias("offset"), F.col("__l.timestamp").alias("timestamp"),
    )


def redelivery_report(messages: DataFrame) -> DataFrame:
    """Message ids seen more than once, with copies and earliest time."""
    g = messages.groupBy("message_id").agg(F.count(F.lit(1)).alias("copies"), F.min("timestamp").alias("first_ts"))
    return g.where(F.col("copies") >= 2)


def resolve_subjects(df: DataFrame, registry_df: DataFrame, id_col: str = "schema_id", topic_col: str = "topic") -> DataFrame:
    """Attach subject, version and schema_json for a schema id.

    When several subjects share an id, ``<topic>-value`` wins, else the smallest
    subject. Two left joins against registry-sized tables, both broadcast.
    """
    exact = (
        registry_df.groupBy("schema_id", "subject")
        .agg(F.min(F.struct("version", "schema_json")).alias("__e"))
        .select(
            F.col("schema_id").alias("__eid"), F.col("subject").alias("__esubject"),
            F.col("__e.version").alias("__eversion"), F.col("__e.schema_json").alias("__ejson"),
        )
    )
    smallest = registry_df.groupBy("schema_id").agg(F.min(F.struct("subject", "version", "schema_json")).alias("__m")).select(
        F.col("schema_id").alias("__mid"), "__m"
    )
    j = df.join(
        F.broadcast(exact),
        (F.col(id_col) == F.col("__eid")) & (F.col("__esubject") == F.concat(F.col(topic_col), F.lit("-value"))),
        "left",
    ).join(F.broadcast(smallest), F.col(id_col) == F.col("__mid"), "left")
    use_exact = F.col("__esubject").isNotNull()
    return j.select(
        *df.columns,
        F.when(use_exact, F.col("__esubject")).otherwise(F.col("__m.subject")).alias("subject"),
        F.when(use_exact, F.col("__eversion")).otherwise(F.col("__m.version")).alias("version"),
        F.when(use_exact, F.col("__ejson")).otherwise(F.col("__m.schema_json")).alias("schema_json"),
    )


def schema_resolve(df: DataFrame, registry_df: DataFrame) -> DataFrame:
    """Writer schema id and its registry entry for every message."""
    rows = df.select(*POSITION, frame_schema_id("value").alias("schema_id"))
    return resolve_subjects(rows, registry_df)


def schema_usage(df: DataFrame, registry_df: DataFrame) -> DataFrame:
    """Messages and time span per topic and writer schema id."""
    rows = dedupe_positions(df.select(*POSITION, "timestamp", frame_schema_id("value").alias("schema_id")))
    g = rows.groupBy("topic", "schema_id").agg(
        F.count(F.lit(1)).alias("messages"), F.min("timestamp").alias("first_ts"), F.max("timestamp").alias("last_ts")
    )
    return resolve_subjects(g, registry_df).drop("schema_json")

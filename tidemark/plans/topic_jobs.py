"""Jobs over landed topic copies, consumer commits and the value-only message stream."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tidemark.operators import rows, topics
from tidemark.plans.common import CUSTOMERS_TOPIC, Tables
from tidemark.sinks import files
from tidemark.sources.tables import TOPIC_COLUMNS, read_messages, read_topic
from tidemark.session import join, run_dir
from tidemark.streaming import streams


def _topic(spark: SparkSession, folder: str, topic: str | None = None) -> DataFrame:
    return read_topic(spark, Tables(spark, folder).path("topic_messages"), topic)


def topic_scan(spark: SparkSession, folder: str, topic: str = CUSTOMERS_TOPIC, out: str | None = None) -> DataFrame:
    """Stream one topic from its earliest offset into a copy, checkpointing positions."""
    out = out or run_dir(spark, "topic_scan")
    src = read_topic(spark, Tables(spark, folder).path("topic_messages"), topic, streaming=True)
    streams.run_to_files(src, join(out, "data"), join(out, "checkpoint"))
    return spark.read.parquet(join(out, "data")).select(*TOPIC_COLUMNS)


def topic_scan_resume(
    spark: SparkSession,
    folder: str,
    group: str = "changelog-writer",
    topic: str = CUSTOMERS_TOPIC,
    reset: str = "earliest",
    out: str | None = None,
) -> DataFrame:
    """Stream a topic from a consumer group's committed positions onwards.

    On the first run each partition starts at the group's latest commit, or at the
    earliest or latest offset where it has none. Once the query has a checkpoint,
    the checkpoint decides what is new and the commits are no longer consulted.
    """
    t = Tables(spark, folder)
    out = out or run_dir(spark, "topic_scan_resume")
    checkpoint = join(out, "checkpoint")
    src = read_topic(spark, t.path("topic_messages"), topic, streaming=True)
    commits = t.table("offset_commits").where((F.col("group_id") == group) & (F.col("topic") == topic))
    src = streams.from_saved_start(
        src, join(out, "start"), lambda: streams.start_positions(_topic(spark, folder, topic), commits, reset))
    streams.run_to_files(src, join(out, "data"), checkpoint)
    return spark.read.parquet(join(out, "data")).select(*TOPIC_COLUMNS)


def message_scan(spark: SparkSession, folder: str) -> DataFrame:
    """The value-only message stream as message id, value bytes and publish time, redeliveries included."""
    return read_messages(spark, Tables(spark, folder).path("relayed_messages"))


def project_payload(spark: SparkSession, folder: str, topic: str = CUSTOMERS_TOPIC, value_only: bool = False) -> DataFrame:
    """Key and value bytes of one topic's messages (value only on request), transport columns dropped."""
    df = _topic(spark, folder, topic)
    return df.select("value") if value_only else df.select("key", "value")


def filter_null_payload(spark: SparkSession, folder: str) -> DataFrame:
    """Relayed messages that carry a body; empty bodies stay, only null ones go."""
    return message_scan(spark, folder).where(F.col("value").isNotNull())


def fixed_window(spark: SparkSession, folder: str, size_ms: int = 2000) -> DataFrame:
    """Every message with the start and end (epoch ms) of its fixed window of message time."""
    df = _topic(spark, folder).select("topic", "partition", "offset", "timestamp")
    return rows.fixed_window(df, "timestamp", size_ms)


def schema_resolve(spark: SparkSession, folder: str) -> DataFrame:
    """Each message's writer schema id from its frame header, with subject, version and schema text."""
    t = Tables(spark, folder)
    return topics.schema_resolve(_topic(spark, folder), t.registry_df())


def schema_usage(spark: SparkSession, folder: str) -> DataFrame:
    """Per topic and writer schema: messages and the time span they cover, with subject and version."""
    t = Tables(spark, folder)
    return topics.schema_usage(_topic(spark, folder), t.registry_df())


def message_throughput(spark: SparkSession, folder: str) -> DataFrame:
    """Messages, bytes and tombstones per topic, partition and hour, one row per stored position counted."""
    return topics.message_throughput(_topic(spark, folder))


def offset_gaps(spark: SparkSession, folder: str) -> DataFrame:
    """Runs of missing offsets inside each partition of a landed topic copy."""
    return topics.offset_gaps(_topic(spark, folder))


def consumer_lag(spark: SparkSession, folder: str) -> DataFrame:
    """Each consumer group's committed position per partition and how far it is behind the log end."""
    t = Tables(spark, folder)
    return topics.consumer_lag(t.table("offset_commits"), _topic(spark, folder))


def offset_rewinds(spark: SparkSession, folder: str) -> DataFrame:
    """Commits that moved a consumer group backwards, with how many messages will be read again."""
    return topics.offset_rewinds(Tables(spark, folder).table("offset_commits"))


def late_messages(spark: SparkSession, folder: str, delay_ms: int = 60_000) -> DataFrame:
    """Messages whose time lags the latest time at lower offsets of their partition by more than a delay."""
    return topics.late_messages(_topic(spark, folder), delay_ms)


def producer_retry_duplicates(spark: SparkSession, folder: str) -> DataFrame:
    """Records written more than once at different offsets of one partition."""
    return topics.producer_retry_duplicates(_topic(spark, folder))


def dedup_landed_messages(spark: SparkSession, folder: str, out: str | None = None) -> DataFrame:
    """One row per topic position, as a stream that compares each batch with the rows it wrote before."""
    out = out or run_dir(spark, "dedup_landed")
    src = read_topic(spark, Tables(spark, folder).path("topic_messages"), streaming=True)
    return streams.run_first_copies(src, join(out, "data"), join(out, "checkpoint"), ["topic", "partition", "offset"], "offset")


def topic_compaction(spark: SparkSession, folder: str, out: str | None = None) -> DataFrame:
    """Keep the latest record per key and remove tombstoned keys; write the compacted copy."""
    out = out or run_dir(spark, "compacted_topic")
    files.publish(topics.compact(_topic(spark, folder)), out)
    return spark.read.parquet(out).select(*TOPIC_COLUMNS)


def relayed_redelivery_report(spark: SparkSession, folder: str) -> DataFrame:
    """Message ids the value-only service delivered more than once, with copies and first time."""
    return topics.redelivery_report(message_scan(spark, folder))


def topic_publish(spark: SparkSession, folder: str, out: str | None = None) -> DataFrame:
    """Publish every non-null value, unchanged, to a destination topic of the same name."""
    out = out or run_dir(spark, "published_topics")
    src = _topic(spark, folder).where(F.col("value").isNotNull()).select("topic", "value", "timestamp")
    files.publish(src, out)
    return spark.read.parquet(out).select("topic", "value", "timestamp")


def registry_compatibility_check(spark: SparkSession, folder: str) -> DataFrame:
    """Whether each schema version can read data written with the version before it."""
    from tidemark.operators.registry_checks import compatibility

    return compatibility(Tables(spark, folder).registry_df())


def relay_completeness_check(spark: SparkSession, folder: str, topic: str = CUSTOMERS_TOPIC) -> DataFrame:
    """Values the relay lost or delivered more often than the topic holds them.

    Published: the topic's non-null values, one per stored position. Relayed: the
    value-only copies, one per message id (redeliveries of a message count once).
    One row per value whose two counts differ, with status 'lost' or 'extra'.
    Both sides are reduced to one row per value before they meet.
    """
    published = (
        topics.dedupe_positions(_topic(spark, folder, topic))
        .where(F.col("value").isNotNull())
        .groupBy("value").agg(F.count(F.lit(1)).alias("published"))
    )
    relayed = (
        message_scan(spark, folder).where(F.col("value").isNotNull())
        .select("message_id", "value").distinct()
        .groupBy("value").agg(F.count(F.lit(1)).alias("relayed"))
    )
    j = published.join(relayed, "value", "full_outer").select(
        "value", F.coalesce("published", F.lit(0)).alias("published"), F.coalesce("relayed", F.lit(0)).alias("relayed")
    )
    status = F.when(F.col("relayed") < F.col("published"), "lost").when(F.col("relayed") > F.col("published"), "extra")
    return j.withColumn("status", status).where(F.col("status").isNotNull())


# Reference SQL (DuckDB) for the jobs above; tests compare each job with its statement.

_CUSTOMERS = "'dbserver1.inventory.customers'"
_DISTINCT_POSITIONS = 'SELECT DISTINCT key, value, topic, "partition", "offset", timestamp FROM topic_messages'
_SCHEMA_ID = (
    "CASE WHEN octet_length(value) >= 5 AND substr(hex(value), 1, 2) = '00' THEN "
    "CAST(CASE WHEN ('0x' || substr(hex(value), 3, 8))::BIGINT >= 2147483648 "
    "THEN ('0x' || substr(hex(value), 3, 8))::BIGINT - 4294967296 "
    "ELSE ('0x' || substr(hex(value), 3, 8))::BIGINT END AS INTEGER) END"
)
_PICK_SUBJECT = """
  LEFT JOIN (SELECT schema_id, subject, min(version) AS version, min(schema_json) AS schema_json
             FROM schema_registry GROUP BY ALL) e ON e.schema_id = m.schema_id AND e.subject = m.topic || '-value'
  LEFT JOIN (SELECT schema_id, arg_min(subject, subject) AS subject, arg_min(version, subject) AS version,
                    arg_min(schema_json, subject) AS schema_json
             FROM (SELECT schema_id, subject, min(version) AS version, min(schema_json) AS schema_json FROM schema_registry GROUP BY ALL)
             GROUP BY schema_id) s ON s.schema_id = m.schema_id"""

TOPIC_SCAN_SQL = f'SELECT key, value, topic, "partition", "offset", timestamp FROM topic_messages WHERE topic = {_CUSTOMERS}'
PROJECT_PAYLOAD_SQL = f"SELECT key, value FROM topic_messages WHERE topic = {_CUSTOMERS}"
MESSAGE_SCAN_SQL = "SELECT message_id, value, timestamp FROM relayed_messages"
FILTER_NULL_PAYLOAD_SQL = "SELECT message_id, value, timestamp FROM relayed_messages WHERE value IS NOT NULL"
TOPIC_PUBLISH_SQL = "SELECT topic, value, timestamp FROM topic_messages WHERE value IS NOT NULL"

FIXED_WINDOW_SQL = """
SELECT topic, "partition", "offset", timestamp,
       (epoch_us(timestamp) - (((epoch_us(timestamp) % 2000000) + 2000000) % 2000000)) // 1000 AS window_start_ms,
       (epoch_us(timestamp) - (((epoch_us(timestamp) % 2000000) + 2000000) % 2000000)) // 1000 + 2000 AS window_end_ms
FROM topic_messages"""

SCHEMA_RESOLVE_SQL = f"""
WITH m AS (SELECT topic, "partition", "offset", {_SCHEMA_ID} AS schema_id FROM topic_messages)
SELECT m.topic, m."partition", m."offset", m.schema_id,
       CASE WHEN e.subject IS NOT NULL THEN e.subject ELSE s.subject END AS subject,
       CASE WHEN e.subject IS NOT NULL THEN e.version ELSE s.version END AS version,
       CASE WHEN e.subject IS NOT NULL THEN e.schema_json ELSE s.schema_json END AS schema_json
FROM m {_PICK_SUBJECT}"""

SCHEMA_USAGE_SQL = f"""
WITH m AS (SELECT topic, {_SCHEMA_ID} AS schema_id, count(*) AS messages, min(timestamp) AS first_ts, max(timestamp) AS last_ts
           FROM ({_DISTINCT_POSITIONS}) GROUP BY ALL)
SELECT m.topic, m.schema_id, m.messages, m.first_ts, m.last_ts,
       CASE WHEN e.subject IS NOT NULL THEN e.subject ELSE s.subject END AS subject,
       CASE WHEN e.subject IS NOT NULL THEN e.version ELSE s.version END AS version
FROM m {_PICK_SUBJECT}"""

MESSAGE_THROUGHPUT_SQL = f"""
SELECT topic, "partition",
       to_timestamp((epoch_us(timestamp) - (((epoch_us(timestamp) % 3600000000) + 3600000000) % 3600000000)) // 1000000) AS hour_start,
       count(*) AS messages,
       CAST(sum(coalesce(octet_length(key), 0) + coalesce(octet_length(value), 0)) AS BIGINT) AS bytes,
       count(*) FILTER (WHERE value IS NULL) AS tombstones
FROM ({_DISTINCT_POSITIONS}) GROUP BY ALL"""

OFFSET_GAPS_SQL = """
WITH p AS (SELECT DISTINCT topic, "partition", "offset" FROM topic_messages),
l AS (SELECT *, lag("offset") OVER (PARTITION BY topic, "partition" ORDER BY "offset") AS prev FROM p)
SELECT topic, "partition", prev + 1 AS gap_start, "offset" - 1 AS gap_end, "offset" - prev - 1 AS missing
FROM l WHERE prev IS NOT NULL AND "offset" - prev > 1"""

CONSUMER_LAG_SQL = """
WITH c AS (SELECT *, row_number() OVER (PARTITION BY group_id, topic, "partition"
                                        ORDER BY commit_time DESC, committed_offset DESC) AS rn FROM offset_commits),
e AS (SELECT topic, "partition", max("offset") + 1 AS log_end FROM topic_messages GROUP BY ALL)
SELECT c.group_id, c.topic, c."partition", c.committed_offset, c.commit_time, e.log_end,
       e.log_end - c.committed_offset AS lag
FROM c LEFT JOIN e ON c.topic = e.topic AND c."partition" = e."partition" WHERE c.rn = 1"""

OFFSET_REWINDS_SQL = """
WITH d AS (SELECT DISTINCT * FROM offset_commits),
l AS (SELECT *, lag(committed_offset) OVER (PARTITION BY group_id, topic, "partition"
                                             ORDER BY commit_time, committed_offset) AS previous_offset FROM d)
SELECT group_id, topic, "partition", commit_time, committed_offset, previous_offset,
       previous_offset - committed_offset AS reread
FROM l WHERE committed_offset < previous_offset"""

LATE_MESSAGES_SQL = f"""
WITH d AS ({_DISTINCT_POSITIONS}),
m AS (SELECT *, max(timestamp) OVER (PARTITION BY topic, "partition" ORDER BY "offset"
                                     ROWS BETWEEN UNBOUNDED PRECEDING AND 1 PRECEDING) AS prior FROM d)
SELECT topic, "partition", "offset", timestamp, (epoch_us(prior) - epoch_us(timestamp)) // 1000 AS lateness_ms
FROM m WHERE epoch_us(prior) - epoch_us(timestamp) > 60000000"""

PRODUCER_RETRY_DUPLICATES_SQL = f"""
SELECT topic, "partition", key, value, count(*) AS copies, min("offset") AS first_offset, max("offset") AS last_offset
FROM ({_DISTINCT_POSITIONS}) GROUP BY topic, "partition", key, value HAVING count(*) >= 2"""

DEDUP_LANDED_MESSAGES_SQL = _DISTINCT_POSITIONS

TOPIC_COMPACTION_SQL = f"""
WITH d AS ({_DISTINCT_POSITIONS}),
r AS (SELECT *, row_number() OVER (PARTITION BY topic, "partition", key ORDER BY "offset" DESC) AS rn
      FROM d WHERE key IS NOT NULL)
SELECT key, value, topic, "partition", "offset", timestamp FROM r WHERE rn = 1 AND value IS NOT NULL"""

RELAYED_REDELIVERY_REPORT_SQL = """
SELECT message_id, count(*) AS copies, min(timestamp) AS first_ts FROM relayed_messages
GROUP BY message_id HAVING count(*) >= 2"""

TOPIC_SCAN_RESUME_SQL = f"""
WITH m AS (SELECT * FROM topic_messages WHERE topic = {_CUSTOMERS}),
c AS (SELECT "partition", arg_max(committed_offset, (commit_time, committed_offset)) AS start_offset
      FROM offset_commits WHERE group_id = 'changelog-writer' AND topic = {_CUSTOMERS} GROUP BY ALL),
b AS (SELECT "partition", min("offset") AS lo FROM m GROUP BY ALL),
s AS (SELECT b."partition", coalesce(c.start_offset, b.lo) AS start_offset FROM b LEFT JOIN c ON b."partition" = c."partition")
SELECT m.key, m.value, m.topic, m."partition", m."offset", m.timestamp
FROM m JOIN s ON m."partition" = s."partition" WHERE m."offset" >= s.start_offset"""

RELAY_COMPLETENESS_CHECK_SQL = f"""
WITH p AS (SELECT value, count(*) AS published FROM ({_DISTINCT_POSITIONS})
           WHERE topic = {_CUSTOMERS} AND value IS NOT NULL GROUP BY value),
r AS (SELECT value, count(*) AS relayed FROM (SELECT DISTINCT message_id, value FROM relayed_messages WHERE value IS NOT NULL)
      GROUP BY value),
j AS (SELECT coalesce(p.value, r.value) AS value, coalesce(published, 0) AS published, coalesce(relayed, 0) AS relayed
      FROM p FULL OUTER JOIN r ON p.value = r.value)
SELECT *, CASE WHEN relayed < published THEN 'lost' ELSE 'extra' END AS status FROM j WHERE relayed <> published"""

"""Reading the captured data: landed tables, topic copies and value-only message streams.

Tables live in a folder as ``<name>.parquet`` (a file or a directory of part
files). A topic copy has the columns Spark's Kafka source returns:
key, value, topic, partition, offset, timestamp. Topic folders written by
``tidemark.sinks.topics`` are partitioned by ``topic=<name>`` so that selecting one
topic prunes the others at the scan.
"""

from __future__ import annotations

import os

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

TOPIC_SCHEMA = T.StructType(
    [
        T.StructField("key", T.BinaryType(), True),
        T.StructField("value", T.BinaryType(), True),
        T.StructField("topic", T.StringType(), True),
        T.StructField("partition", T.IntegerType(), True),
        T.StructField("offset", T.LongType(), True),
        T.StructField("timestamp", T.TimestampType(), True),
    ]
)

MESSAGE_SCHEMA = T.StructType(
    [
        T.StructField("message_id", T.StringType(), True),
        T.StructField("value", T.BinaryType(), True),
        T.StructField("timestamp", T.TimestampType(), True),
    ]
)

TOPIC_COLUMNS = [f.name for f in TOPIC_SCHEMA.fields]


def table_path(folder: str, name: str) -> str:
    """Path of a landed table in a folder."""
    return os.path.join(folder, f"{name}.parquet")


def read_table(spark: SparkSession, folder: str, name: str) -> DataFrame:
    """Read a landed table by name."""
    return spark.read.parquet(table_path(folder, name))


def stream_glob(path: str) -> str:
    """A glob that matches exactly ``path``.

    Spark's file stream source wants a directory or a glob; a single landed file
    is turned into a one-file glob by bracketing its last character.
    """
    path = path.rstrip("/")
    if os.path.isdir(path) or not path:
        return path
    return f"{path[:-1]}[{path[-1]}]"


def read_topic(
    spark: SparkSession,
    path: str,
    topic: str | None = None,
    streaming: bool = False,
    max_files_per_trigger: int | None = None,
    partitioned: bool = False,
) -> DataFrame:
    """Read a topic copy (all six Kafka columns), optionally one topic only.

    Batch reads push the topic filter into the Parquet scan (or prune the
    ``topic=`` partition). Streaming reads use the file source with the fixed
    message schema, so new files are picked up once and positions are kept in the
    query's checkpoint.
    """
    if streaming and partitioned:
        # A topic folder written partitioned by topic: stream the one topic's folder.
        if topic is None:
            raise ValueError("streaming a partitioned topic folder needs a topic")
        reader = spark.readStream.schema(T.StructType([f for f in TOPIC_SCHEMA.fields if f.name != "topic"]))
        if max_files_per_trigger:
            reader = reader.option("maxFilesPerTrigger", str(max_files_per_trigger))
        df = reader.parquet(path.rstrip("/") + f"/topic={topic}").withColumn("topic", F.lit(topic))
    elif streaming:
        reader = spark.readStream.schema(TOPIC_SCHEMA)
        if max_files_per_trigger:
            reader = reader.option("maxFilesPerTrigger", str(max_files_per_trigger))
        df = reader.parquet(stream_glob(path))
    else:
        df = spark.read.parquet(path)
    df = df.select(*[F.col(c).cast(TOPIC_SCHEMA[c].dataType) for c in TOPIC_COLUMNS])
    if topic is not None:
        df = df.where(F.col("topic") == F.lit(topic))
    return df


def read_kafka(
    spark: SparkSession, bootstrap_servers: str, topic: str, starting_offsets: str = "earliest", streaming: bool = True,
    max_offsets_per_trigger: int | None = None,
) -> DataFrame:
    """Read a live Kafka topic with Spark's Kafka source (needs the spark-sql-kafka package).

    The stream fits every load that takes a stream of topic messages. Set
    ``max_offsets_per_trigger`` so that a backlog is loaded in limited micro-batches.
    """
    reader = spark.readStream if streaming else spark.read
    if streaming and max_offsets_per_trigger:
        reader = reader.option("maxOffsetsPerTrigger", str(max_offsets_per_trigger))
    return (
        reader.format("kafka")
        .option("kafka.bootstrap.servers", bootstrap_servers)
        .option("subscribe", topic)
        .option("startingOffsets", starting_offsets)
        .load()
        .select(*TOPIC_COLUMNS)
    )


def read_messages(spark: SparkSession, path: str, streaming: bool = False, max_files_per_trigger: int | None = None) -> DataFrame:
    """Read the value-only message stream as (message_id, value, timestamp)."""
    if streaming:
        reader = spark.readStream.schema(MESSAGE_SCHEMA)
        if max_files_per_trigger:
            reader = reader.option("maxFilesPerTrigger", str(max_files_per_trigger))
        df = reader.parquet(stream_glob(path))
    else:
        df = spark.read.parquet(path)
    return df.select(*[F.col(f.name).cast(f.dataType) for f in MESSAGE_SCHEMA.fields])


def read_jdbc_table(
    spark: SparkSession,
    url: str,
    table: str,
    partition_column: str,
    lower_bound: int,
    upper_bound: int,
    num_partitions: int,
    properties: dict | None = None,
) -> DataFrame:
    """Read a source table over JDBC in ``num_partitions`` parallel range scans.

    The snapshot of a captured table is a full read; splitting it on a numeric key
    keeps each task's range query small. The JDBC driver must be on the classpath.
    """
    return spark.read.jdbc(
        url,
        table,
        column=partition_column,
        lowerBound=lower_bound,
        upperBound=upper_bound,
        numPartitions=num_partitions,
        properties=properties or {},
    )

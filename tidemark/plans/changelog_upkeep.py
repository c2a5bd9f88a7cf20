"""Keep the changelog and its exports in shape over the years: retention, new columns, consistent exports."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from tidemark.operators import serde
from tidemark.operators.changelog import is_delete, op_rank
from tidemark.plans.common import CHANGELOG_FIELDS, CUSTOMER_RECORD, VALUE_SUFFIX, Tables, midpoint
from tidemark.session import join, run_dir
from tidemark.sources.tables import read_topic

_KEYED = T.StructType([CUSTOMER_RECORD[c] for c in ("id", "__lsn", "__op")])


def changelog_retention(spark: SparkSession, folder: str, position: int | None = None, out: str | None = None) -> DataFrame:
    """The changelog with all changes after a log position, and before it only the last state of each row.

    Rows deleted by then leave nothing. The table's contents at any later position can still be
    rebuilt. Rows without an id or a position stay. The default position lies midway.
    The result is written as a new table at ``out``.
    """
    changes = Tables(spark, folder).table("changelog").select(*CHANGELOG_FIELDS)
    position = midpoint(changes, "__lsn") if position is None else position
    old = F.coalesce((F.col("__lsn") <= F.lit(position).cast("long")) & F.col("id").isNotNull(), F.lit(False))
    # The greatest row is the same with copies as without, so only recent rows are made distinct.
    last = changes.where(old).groupBy("id").agg(F.max(F.struct(
        "__lsn", op_rank().alias("rank"), "first_name", "last_name", "email", "__source_ts_ms", "__op")).alias("last"))
    kept = last.select("id", "last.*").where(~is_delete()).select(*CHANGELOG_FIELDS)
    out = out or run_dir(spark, "retained_changelog")
    changes.where(~old).distinct().unionByName(kept).write.parquet(out)
    return spark.read.parquet(out)


def changelog_backfill_column(spark: SparkSession, folder: str, column: str = "phone", out: str | None = None) -> DataFrame:
    """The changelog with a column that the source table gained later, filled from the messages it was loaded from.

    A change finds its message by id, log position and operation. A null in the changelog or a message that does not
    decode stops the job before anything is written.
    """
    t = Tables(spark, folder)
    record = T.StructType([*_KEYED.fields, CUSTOMER_RECORD[column]])
    messages = t.table("clean_messages").select("topic", "partition", "offset", "value")
    found = serde.decode_strict(messages, t.registry(), record).groupBy(*_KEYED.names).agg(
        F.max(F.struct("partition", "offset", column)).alias("newest"))
    empty = [F.when(F.col(c).isNull(), F.lit(f"the changelog has a row without {c}")) for c in CHANGELOG_FIELDS]
    whole = F.when(F.coalesce(*empty).isNull(), F.lit(True)).otherwise(F.raise_error(F.coalesce(*empty)).cast("boolean"))
    changes = t.table("clean_changelog").select(*CHANGELOG_FIELDS).where(whole)
    out = out or run_dir(spark, "backfilled_changelog")
    changes.join(found, _KEYED.names, "left").select(*CHANGELOG_FIELDS, F.col(f"newest.{column}").alias(column)).write.parquet(out)
    return spark.read.parquet(out)


def consistent_table_export(spark: SparkSession, folder: str, out: str | None = None) -> DataFrame:
    """All captured tables as they stood at the last log position that every topic has reached.

    ``tables/<topic>`` under ``out`` gets the rows with the fields of the topic's newest schema, ``position/`` the common
    position. Returned is where each row's current record stands: topic, id, __lsn, partition, offset.
    """
    t = Tables(spark, folder)
    out = out or run_dir(spark, "table_export")
    messages = read_topic(spark, t.path("topic_messages")).select("topic", "partition", "offset", "value")
    records = join(out, "records")
    (serde.decode_drop(messages, t.registry(), _KEYED).drop("value").where("id is not null and __lsn is not null").write.parquet(records))
    known = spark.read.parquet(records)
    ends = known.groupBy("topic").agg(F.max("__lsn").alias("end"))
    ends.agg(F.min("end").alias("__lsn")).write.parquet(join(out, "position"))
    common = spark.read.parquet(join(out, "position")).first()[0]
    last = known.where(F.col("__lsn") <= F.lit(common).cast("long")).groupBy("topic", "id").agg(
        F.max(F.struct("__lsn", "partition", "offset", "__op")).alias("last"))
    last.select("topic", "id", "last.*").where(~is_delete()).drop("__op").write.parquet(join(out, "current"))
    current = spark.read.parquet(join(out, "current"))
    # Topics are as many as the registry has subjects.
    for topic, schema in sorted(t.registry().latest_ids(VALUE_SUFFIX).items()):
        rows = messages.where(F.col("topic") == topic).distinct().join(current, ["topic", "partition", "offset"], "left_semi")
        serde.decode_drop(rows, t.registry(), serde.reader_fields(t.registry(), schema), reader_id=schema).drop(
            "topic", "partition", "offset", "value").write.parquet(join(out, "tables", topic))
    return current

"""Jobs that encode changelog rows or decode topic messages under the three error policies.

Topic selection and position de-duplication run before decoding, so the topic
filter reaches the Parquet scan and each stored message is decoded once.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from tidemark.operators import serde, stats, topics
from tidemark.plans.common import (
    CHANGELOG_FIELDS,
    CUSTOMERS_TOPIC,
    CUSTOMER_RECORD,
    ORDERS_TOPIC,
    VALUE_SUFFIX,
    Tables,
    record_without,
)
from tidemark.sources.tables import read_messages, read_topic
from tidemark.session import join, run_dir

POSITION = ["topic", "partition", "offset"]
TS_ONLY = T.StructType([T.StructField("__source_ts_ms", T.LongType(), True)])
ID_ONLY = T.StructType([T.StructField("id", T.LongType(), True)])
NO_FIELDS = T.StructType([])


def _topic(t: Tables, topic: str | None) -> DataFrame:
    return read_topic(t.spark, t.path("topic_messages"), topic)


def encode_changelog(spark: SparkSession, folder: str, value_schema_id: int = 1, key_schema_id: int = 2) -> DataFrame:
    """Changelog rows as framed Avro key and value; rows that cannot be written get an error."""
    t = Tables(spark, folder)
    rows = t.table("changelog").select(*CHANGELOG_FIELDS)
    enc = serde.encode(rows, t.registry(), CHANGELOG_FIELDS, value_schema_id, key_schema_id)
    return enc.select("id", "__lsn", "encoded.key", "encoded.value", "encoded.error")


def decode_strict(spark: SparkSession, folder: str, topic: str = CUSTOMERS_TOPIC, reader_id: int = 1) -> DataFrame:
    """Decode a topic with one reader schema; the query fails on the first bad message."""
    t = Tables(spark, folder)
    reg = t.registry()
    fields = _reader_fields(reg, reader_id)
    msgs = _topic(t, topic).select(*POSITION, "value")
    return serde.decode_strict(msgs, reg, fields, reader_id=reader_id).drop("value")


def _reader_fields(reg, reader_id: int) -> T.StructType:
    """Reader schema fields as output columns, with Avro ints widened to bigint."""
    f = serde.reader_fields(reg, reader_id)
    return T.StructType(
        [T.StructField(x.name, T.LongType() if isinstance(x.dataType, T.IntegerType) else x.dataType, True) for x in f.fields]
    )


def decode_drop(spark: SparkSession, folder: str, observation=None) -> DataFrame:
    """Decode relayed values with the newest customer schema; failures are dropped and counted.

    The counts go to ``observation`` (a ``pyspark.sql.Observation``) when given, else
    to observed metrics named ``decode_drop`` that query listeners receive.
    """
    t = Tables(spark, folder)
    reg = t.registry()
    reader = reg.latest_id(CUSTOMERS_TOPIC + VALUE_SUFFIX)
    msgs = read_messages(spark, t.path("relayed_messages"))
    return serde.decode_drop(
        msgs, reg, CUSTOMER_RECORD, reader_id=reader, observe_name=observation or "decode_drop"
    ).drop("value")


def decode_annotate(spark: SparkSession, folder: str, topic: str = CUSTOMERS_TOPIC, reader_id: int = 1) -> DataFrame:
    """Every message with its raw value, an error label and the decoded fields."""
    t = Tables(spark, folder)
    msgs = _topic(t, topic).select(*POSITION, "value")
    return serde.decode_annotate(msgs, t.registry(), record_without("phone"), reader_id=reader_id)


def decode_key_value(spark: SparkSession, folder: str, topic: str = CUSTOMERS_TOPIC, side: str = "key") -> DataFrame:
    """The id field of the key (or value) decoded with its own schema; null stays null.

    A non-null input that does not decode fails the query.
    """
    if side not in ("key", "value"):
        raise ValueError("side must be 'key' or 'value'")
    t = Tables(spark, folder)
    msgs = _topic(t, topic).select(*POSITION, side)
    d = serde.decode(msgs, t.registry(), ID_ONLY, value_col=side, out="__d")
    bad = F.col(side).isNotNull() & F.col("__d.error").isNotNull()
    msg = F.concat(F.lit(f"{side} does not decode ("), F.col("__d.error"), F.lit(") at "),
                   F.concat_ws("/", *[F.col(c).cast("string") for c in POSITION]))
    checked = d.where(F.when(bad, F.raise_error(msg).cast("boolean")).otherwise(F.lit(True)))
    return checked.select(*POSITION, F.col("__d.id").alias("key_id"))


def decode_mixed_schema_versions(spark: SparkSession, folder: str) -> DataFrame:
    """Customer values of every writer version read with the newest schema; bad ones dropped."""
    t = Tables(spark, folder)
    reg = t.registry()
    reader = reg.latest_id(CUSTOMERS_TOPIC + VALUE_SUFFIX)
    msgs = _topic(t, CUSTOMERS_TOPIC).select(*POSITION, "value")
    d = serde.decode(msgs, reg, CUSTOMER_RECORD, reader_id=reader, out="__d")
    return d.where(F.col("__d.error").isNull()).select(
        *POSITION, F.col("__d.schema_id").alias("schema_id"), *[F.col(f"__d.{f.name}").alias(f.name) for f in CUSTOMER_RECORD.fields]
    )


ORDER_RECORD = T.StructType(
    [
        T.StructField("id", T.LongType(), True),
        T.StructField("order_date", T.DateType(), True),
        T.StructField("purchaser", T.LongType(), True),
        T.StructField("quantity", T.IntegerType(), True),
        T.StructField("product_id", T.LongType(), True),
        T.StructField("__source_ts_ms", T.LongType(), True),
        T.StructField("__op", T.StringType(), True),
        T.StructField("__lsn", T.LongType(), True),
    ]
)


def decode_orders_topic(spark: SparkSession, folder: str) -> DataFrame:
    """The orders topic decoded with its newest value schema into typed order change rows; bad messages dropped."""
    t = Tables(spark, folder)
    reg = t.registry()
    reader = reg.latest_id(ORDERS_TOPIC + VALUE_SUFFIX)
    msgs = _topic(t, ORDERS_TOPIC).select(*POSITION, "value")
    return serde.decode_drop(msgs, reg, ORDER_RECORD, reader_id=reader).drop("value")


def reader_by_topic(reg, topic_col: str = "topic") -> F.Column:
    """Per-row reader id: the newest '<topic>-value' schema, null when the topic has none."""
    ids = reg.latest_ids(VALUE_SUFFIX)
    if not ids:
        return F.lit(None).cast("int")
    pairs = []
    for topic, sid in sorted(ids.items()):
        pairs += [F.lit(topic), F.lit(sid)]
    return F.create_map(*pairs)[F.col(topic_col)]


def decode_error_summary(spark: SparkSession, folder: str) -> DataFrame:
    """Messages per topic, partition and decoding error kind (decoded messages not counted)."""
    t = Tables(spark, folder)
    reg = t.registry()
    msgs = _topic(t, None).select(*POSITION, "value")
    d = serde.decode(msgs, reg, NO_FIELDS, reader_id_col=reader_by_topic(reg), out="__d")
    errs = topics.dedupe_positions(d.where(F.col("__d.error").isNotNull()).select(*POSITION, F.col("__d.error").alias("error")))
    return errs.groupBy("topic", "partition", "error").agg(F.count(F.lit(1)).alias("messages"))


def key_value_consistency(spark: SparkSession, folder: str) -> DataFrame:
    """Customer messages whose key is missing, undecodable or names another row than the value."""
    t = Tables(spark, folder)
    reg = t.registry()
    msgs = _topic(t, CUSTOMERS_TOPIC).select(*POSITION, "key", "value")
    d = serde.decode(msgs, reg, ID_ONLY, value_col="value", out="__v")
    d = d.where(F.col("__v.error").isNull())
    d = serde.decode(d, reg, ID_ONLY, value_col="key", out="__k")
    status = (
        F.when(F.col("key").isNull(), F.lit("missing_key"))
        .when(F.col("__k.error").isNotNull(), F.lit("bad_key"))
        .when(~F.col("__k.id").eqNullSafe(F.col("__v.id")), F.lit("mismatch"))
    )
    out = d.select(*POSITION, F.col("__k.id").alias("key_id"), F.col("__v.id").alias("value_id"), status.alias("status"))
    return topics.dedupe_positions(out.where(F.col("status").isNotNull()))


def _decoded_source_times(t: Tables) -> DataFrame:
    msgs = _topic(t, CUSTOMERS_TOPIC).select(*POSITION, "timestamp", "value")
    d = serde.decode(msgs, t.registry(), TS_ONLY, out="__d")
    times = d.where(F.col("__d.error").isNull()).select(*POSITION, "timestamp", F.col("__d.__source_ts_ms").alias("__source_ts_ms"))
    return topics.dedupe_positions(times).select("timestamp", "__source_ts_ms")


def replication_latency_stats(spark: SparkSession, folder: str) -> DataFrame:
    """Per hour of message time: count, min, max and mean of topic time minus source commit time."""
    return stats.latency_stats(_decoded_source_times(Tables(spark, folder)))


def approx_latency_quantiles(spark: SparkSession, folder: str) -> DataFrame:
    """Per hour of message time: p50, p95 and p99 of the commit-to-topic latency with bounded rank error."""
    return stats.latency_quantiles(_decoded_source_times(Tables(spark, folder)))


TABLE_COLUMNS = ("id", "first_name", "last_name", "email", "__op", "__source_ts_ms", "__lsn")
REFUSAL_RECORD = T.StructType(
    CUSTOMER_RECORD.fields
    + [T.StructField(serde.UNKNOWN_FIELD, T.StringType(), True), T.StructField(serde.BAD_TYPE_FIELD, T.StringType(), True)]
)


def refusal_reason(decoded: str = "__d") -> F.Column:
    """Why the changelog table refuses a decoded record, or null when it accepts it.

    A field the table lacks that holds a value comes first ('unknown_field:<name>'),
    then a table field whose value has another type ('bad_type:<name>').
    """
    unknown = F.col(f"{decoded}.{serde.UNKNOWN_FIELD}")
    mistyped = F.col(f"{decoded}.{serde.BAD_TYPE_FIELD}")
    return F.coalesce(
        F.when(unknown.isNotNull(), F.concat(F.lit("unknown_field:"), unknown)),
        F.when(mistyped.isNotNull(), F.concat(F.lit("bad_type:"), mistyped)),
    )


def decode_with_refusals(msgs: DataFrame, reg) -> DataFrame:
    """Decode values with their writer schemas and mark records the changelog table refuses.

    A record is refused when it holds a value in a field the table lacks (the reason
    names the first such field in writer order) or a table field holds a value of
    another type.
    """
    d = serde.decode(msgs, reg, REFUSAL_RECORD, out="__d", allowed=TABLE_COLUMNS)
    return d.where(F.col("__d.error").isNull()).select(
        *msgs.columns,
        *[F.col(f"__d.{c}").alias(c) for c in TABLE_COLUMNS],
        refusal_reason("__d").alias("reason"),
    )


def rejected_rows_sink(spark: SparkSession, folder: str, out: str | None = None) -> DataFrame:
    """Decoded relayed records the changelog table refuses, written to a side folder with a reason.

    Accepted records go to the table folder next to it; accepted plus refused equals
    the decoded messages.
    """
    t = Tables(spark, folder)
    msgs = read_messages(spark, t.path("relayed_messages"))
    decoded = decode_with_refusals(msgs, t.registry()).drop("value")
    out = out or run_dir(spark, "rejected_rows")
    decoded.persist()
    try:
        decoded.where(F.col("reason").isNull()).select(*TABLE_COLUMNS).write.mode("append").parquet(join(out, "table"))
        decoded.where(F.col("reason").isNotNull()).select("message_id", "timestamp", *TABLE_COLUMNS, "reason").write.mode(
            "append"
        ).parquet(join(out, "rejected"))
    finally:
        decoded.unpersist()
    return spark.read.parquet(join(out, "rejected")).select("message_id", "id", "reason")


def load_completeness_check(spark: SparkSession, folder: str) -> DataFrame:
    """Changes the topic carries that never reached the changelog table, and the reverse.

    A change is (id, __lsn, __op). Topic side: customer messages, one per stored
    position, that decode with the newest value schema. Table side: the changelog.
    Each side is made distinct before a null-safe full outer join on the three
    columns; status is 'missing_in_changelog' or 'not_in_topic'.
    """
    t = Tables(spark, folder)
    reg = t.registry()
    reader = reg.latest_id(CUSTOMERS_TOPIC + VALUE_SUFFIX)
    keys = ["id", "__lsn", "__op"]
    msgs = _topic(t, CUSTOMERS_TOPIC).select("value")
    fields = T.StructType([f for f in CUSTOMER_RECORD.fields if f.name in keys])
    d = serde.decode(msgs, reg, fields, reader_id=reader, out="__d")
    topic_side = d.where(F.col("__d.error").isNull()).select(*[F.col(f"__d.{k}").alias(k) for k in keys]).distinct()
    table_side = t.table("changelog").select(*keys).distinct()
    a = topic_side.withColumn("__in_topic", F.lit(True))
    b = table_side.select(*[F.col(k).alias(f"__t{k}") for k in keys]).withColumn("__in_table", F.lit(True))
    j = a.join(b, [F.col(k).eqNullSafe(F.col(f"__t{k}")) for k in keys], "full_outer")
    status = F.when(F.col("__in_table").isNull(), "missing_in_changelog").when(F.col("__in_topic").isNull(), "not_in_topic")
    return j.where(status.isNotNull()).select(
        *[F.coalesce(F.col(k), F.col(f"__t{k}")).alias(k) for k in keys], status.alias("status")
    )

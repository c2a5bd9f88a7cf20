"""Jobs that use the captured tables together, or mend and audit what was captured.

Messages are decoded with the schema they were written with; those that do not decode are
skipped, except where a job is about them.
"""

from __future__ import annotations

from functools import reduce
from operator import and_

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from tidemark.operators import serde
from tidemark.operators.sequence import ordered_neighbors
from tidemark.plans.common import CHANGELOG_FIELDS, CUSTOMER_RECORD, CUSTOMERS_TOPIC, ORDERS_TOPIC, Tables
from tidemark.plans.decode_jobs import NO_FIELDS, ORDER_RECORD, reader_by_topic
from tidemark.session import join, run_dir
from tidemark.sources.tables import read_messages, read_topic
from tidemark.streaming import streams

PRODUCTS_TOPIC = "dbserver1.inventory.products"
PRODUCT_RECORD = T.StructType(
    [
        T.StructField("id", T.LongType(), True),
        T.StructField("name", T.StringType(), True),
        T.StructField("category", T.StringType(), True),
        T.StructField("__op", T.StringType(), True),
        T.StructField("__lsn", T.LongType(), True),
    ]
)
PERSONAL = ("first_name", "last_name", "email")
IMAGE = (*PERSONAL, "phone")


def _decoded(t: Tables, topic: str, record: T.StructType) -> DataFrame:
    """Partition, offset and record of every message of a topic that decodes, copies included."""
    msgs = read_topic(t.spark, t.path("topic_messages"), topic).select("partition", "offset", "value")
    return serde.decode_drop(msgs, t.registry(), record).drop("value")


def _current(changes: DataFrame) -> DataFrame:
    """The latest record of each id, without deleted ids. Copies of a message cannot change it."""
    rest = [c for c in changes.columns if c not in ("id", "__lsn", "partition", "offset")]
    last = changes.where(F.col("__lsn").isNotNull()).groupBy("id").agg(
        F.max(F.struct("__lsn", "partition", "offset", *rest)).alias("last"))
    return last.where(~F.col("last.__op").eqNullSafe("d")).select("id", *[F.col(f"last.{c}").alias(c) for c in rest])


def daily_product_sales(spark: SparkSession, folder: str) -> DataFrame:
    """Orders and units per order date and product, among the orders that exist now.

    Orders are summed before they meet the products, so a best-seller is one row a day in
    the join. Products that do not exist leave name and category null.
    """
    t = Tables(spark, folder)
    sales = _current(_decoded(t, ORDERS_TOPIC, ORDER_RECORD)).groupBy("order_date", "product_id").agg(
        F.count(F.lit(1)).alias("orders"), F.sum("quantity").alias("units"))
    products = _current(_decoded(t, PRODUCTS_TOPIC, PRODUCT_RECORD)).select(
        F.col("id").alias("product_id"), F.col("name").alias("product_name"), "category")
    return sales.join(products, "product_id", "left").select(
        "order_date", "product_id", "product_name", "category", "orders", "units")


def orders_with_customer_as_of(spark: SparkSession, folder: str) -> DataFrame:
    """Each order change with its customer as that customer stood at the order's log position.

    Orders and customer changes are put in one sequence by customer and log position, where
    an order takes the last customer record before it. A customer with very many orders or
    changes spans several ranges of that sequence. Deleted and unknown customers leave the
    customer's columns null.
    """
    t = Tables(spark, folder)
    orders = _decoded(t, ORDERS_TOPIC, ORDER_RECORD).distinct().select(
        F.col("purchaser").alias("customer_id"), F.col("__lsn").alias("at"), F.lit(1).alias("side"), "partition", "offset",
        F.struct(F.col("id").alias("order_id"), "product_id", "quantity").alias("order"))
    customers = _decoded(t, CUSTOMERS_TOPIC, CUSTOMER_RECORD).where(F.col("id").isNotNull() & F.col("__lsn").isNotNull()).select(
        F.col("id").alias("customer_id"), F.col("__lsn").alias("at"), F.lit(0).alias("side"), "partition", "offset",
        F.struct(F.col("__lsn").alias("customer_lsn"), "__op", *PERSONAL).alias("customer"))
    both = orders.unionByName(customers, allowMissingColumns=True)
    placed = ordered_neighbors(both, ["customer_id"], ["at", "side", "partition", "offset"], prior_last_cols=["customer"])
    stood = F.col("at").isNotNull() & ~F.col("prior_last_customer.__op").eqNullSafe("d")
    return placed.where(F.col("side") == 1).select(
        "partition", "offset", "order.order_id", F.col("customer_id").alias("purchaser"), "order.product_id", "order.quantity",
        F.col("at").alias("__lsn"),
        *[F.when(stood, F.col(f"prior_last_customer.{c}")).alias(c) for c in ("customer_lsn", *PERSONAL)])


def erase_deleted_customers(spark: SparkSession, folder: str, out: str | None = None) -> DataFrame:
    """The changelog without names and addresses of customers whose latest change is a delete.

    Every row stays, with its id, operation and positions. The result is written as a new
    table at ``out``, which must not exist yet; the table it was made from is not touched.
    """
    changes = Tables(spark, folder).table("changelog").select(*CHANGELOG_FIELDS)
    latest = changes.where(F.col("id").isNotNull() & F.col("__lsn").isNotNull()).groupBy("id").agg(
        F.max(F.struct("__lsn", F.col("__op").eqNullSafe("d").alias("deleted"))).alias("latest"))
    deleted = latest.where("latest.deleted").select("id", F.lit(True).alias("deleted"))
    kept = [F.when(F.col("deleted").isNull(), F.col(c)).alias(c) if c in PERSONAL else F.col(c) for c in CHANGELOG_FIELDS]
    out = out or run_dir(spark, "erased_changelog")
    changes.join(deleted, "id", "left").select(*kept).write.parquet(out)
    return spark.read.parquet(out)


def changelog_gap_by_key(spark: SparkSession, folder: str) -> DataFrame:
    """Per row, the log positions between which a change went missing.

    Two neighbouring positions of a row are a gap when old images were captured at the later
    one and none of them is a new image of the earlier one. An old image that holds only the
    key agrees with any new image.
    """
    changes = Tables(spark, folder).table("cdc_envelopes").select(
        F.col("key.id").alias("id"), F.col("value.source.lsn").alias("lsn"), F.col("value.before").alias("before"),
        F.col("value.after").alias("after")).where(F.col("id").isNotNull() & F.col("lsn").isNotNull())
    any_image = F.struct(F.lit(True).alias("any"), *[F.lit(None).cast("string").alias(c) for c in IMAGE])

    def image(side: str) -> F.Column:
        return F.struct(F.lit(False).alias("any"), *[F.col(f"{side}.{c}").alias(c) for c in IMAGE])

    key_only = reduce(and_, [F.col(f"before.{c}").eqNullSafe("") for c in PERSONAL])
    old = changes.where(F.col("before").isNotNull()).select(
        "id", F.col("lsn").alias("to_lsn"), F.when(key_only, any_image).otherwise(image("before")).alias("image")).distinct()
    new = changes.where(F.col("after").isNotNull()).select(
        "id", F.col("lsn").alias("from_lsn"), F.explode(F.array(any_image, image("after"))).alias("image")).distinct()
    positions = ordered_neighbors(changes.select("id", "lsn").distinct(), ["id"], ["lsn"], prev_cols=["lsn"])
    pairs = positions.where("__has_prev").select("id", F.col("prev_lsn").alias("from_lsn"), F.col("lsn").alias("to_lsn"))
    seen = pairs.join(old, ["id", "to_lsn"]).join(new.withColumn("fits", F.lit(True)), ["id", "from_lsn", "image"], "left")
    return seen.groupBy("id", "from_lsn", "to_lsn").agg(F.count("fits").alias("fits")).where("fits = 0").drop("fits")


def dropped_message_log(spark: SparkSession, folder: str, out: str | None = None) -> DataFrame:
    """A lasting log of messages that give no record, with the reason and the raw payload.

    Both the topics and the value-only messages are followed as streams. The log is appended
    to by the file sink, so a restart on the same ``out`` adds only what is new.
    """
    t = Tables(spark, folder)
    out = out or run_dir(spark, "dropped_messages")
    registry = t.registry()
    topic = read_topic(spark, t.path("topic_messages"), streaming=True).select(
        "topic", "partition", "offset", F.lit(None).cast("string").alias("message_id"), "timestamp", "value",
        F.col("topic").alias("subject"))
    relayed = read_messages(spark, t.path("relayed_messages"), streaming=True).select(
        F.lit(None).cast("string").alias("topic"), F.lit(None).cast("int").alias("partition"), F.lit(None).cast("long").alias("offset"),
        "message_id", "timestamp", "value", F.lit(CUSTOMERS_TOPIC).alias("subject"))
    messages = topic.unionByName(relayed)
    tried = serde.decode(messages, registry, NO_FIELDS, reader_id_col=reader_by_topic(registry, "subject"), out="tried")
    columns = ["topic", "partition", "offset", "message_id", "timestamp", "error", "value"]
    streams.run_to_files(
        tried.withColumn("error", F.col("tried.error")).where(F.col("error").isNotNull()).select(*columns),
        join(out, "log"), join(out, "checkpoint"))
    return spark.read.parquet(join(out, "log")).select(*columns)


# Reference SQL (DuckDB); tests compare each job with its statement.

ERASE_DELETED_CUSTOMERS_SQL = """
WITH latest AS (SELECT id, max(__lsn) AS lsn FROM changelog GROUP BY id),
gone AS (SELECT DISTINCT c.id FROM changelog c JOIN latest l ON c.id = l.id AND c.__lsn = l.lsn WHERE c.__op = 'd')
SELECT c.id, CASE WHEN g.id IS NULL THEN first_name END AS first_name, CASE WHEN g.id IS NULL THEN last_name END AS last_name,
       CASE WHEN g.id IS NULL THEN email END AS email, __op, __source_ts_ms, __lsn
FROM changelog c LEFT JOIN gone g ON c.id = g.id"""

CHANGELOG_GAP_BY_KEY_SQL = """
WITH e AS (SELECT key.id AS id, value.source.lsn AS lsn, value.before AS b, value.after AS a FROM cdc_envelopes
           WHERE value IS NOT NULL AND key.id IS NOT NULL AND value.source.lsn IS NOT NULL),
p AS (SELECT id, lsn AS to_lsn, lag(lsn) OVER (PARTITION BY id ORDER BY lsn) AS from_lsn FROM (SELECT DISTINCT id, lsn FROM e))
SELECT p.id, from_lsn, to_lsn FROM p
WHERE from_lsn IS NOT NULL AND EXISTS (SELECT 1 FROM e WHERE e.id = p.id AND e.lsn = p.to_lsn AND e.b IS NOT NULL)
  AND NOT EXISTS (
    SELECT 1 FROM e o JOIN e n ON o.id = n.id WHERE o.id = p.id AND o.lsn = p.to_lsn AND n.lsn = p.from_lsn
      AND o.b IS NOT NULL AND n.a IS NOT NULL
      AND (coalesce(o.b.first_name = '' AND o.b.last_name = '' AND o.b.email = '', false)
           OR (o.b.first_name IS NOT DISTINCT FROM n.a.first_name AND o.b.last_name IS NOT DISTINCT FROM n.a.last_name
               AND o.b.email IS NOT DISTINCT FROM n.a.email AND o.b.phone IS NOT DISTINCT FROM n.a.phone)))"""

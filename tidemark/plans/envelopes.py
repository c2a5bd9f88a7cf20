"""Jobs over change envelopes and table versions: flattening, validation, diffs, snapshots.

Each job takes the Spark session and the folder holding the landed tables and
returns a DataFrame. Jobs that also write (routed events, quarantine, flattened
rows) do so under a fresh folder of the session's shared output root.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tidemark.operators import capture, envelope, range_digests
from tidemark.operators.changelog import op_rank
from tidemark.operators.sequence import ordered_neighbors
from tidemark.plans.common import Tables
from tidemark.session import join, path_exists, run_dir

ROW = list(envelope.ROW_FIELDS)


def flatten_envelopes(spark: SparkSession, folder: str) -> DataFrame:
    """Change envelopes to flat changelog rows (the connector's unwrap chain)."""
    env = Tables(spark, folder).table("cdc_envelopes")
    return envelope.flatten(env).select(*ROW, "__source_ts_ms", "__op", "__lsn")


def unwrap_envelopes(spark: SparkSession, folder: str) -> DataFrame:
    """The after image of every envelope that has one."""
    return envelope.unwrap(Tables(spark, folder).table("cdc_envelopes"))


def drop_tombstone_envelopes(spark: SparkSession, folder: str) -> DataFrame:
    """Envelopes without the tombstones that follow deletes: key, op and position of each."""
    env = envelope.drop_tombstones(Tables(spark, folder).table("cdc_envelopes"))
    return env.select(F.col("key.id").alias("id"), F.col("value.op").alias("op"), F.col("value.source.lsn").alias("lsn"))


def rewrite_delete_envelopes(spark: SparkSession, folder: str) -> DataFrame:
    """Each envelope's row image (the old one for deletes) with the '__deleted' marker."""
    env = envelope.drop_tombstones(Tables(spark, folder).table("cdc_envelopes"))
    return envelope.rewrite_deletes(env).select(*ROW, "__deleted")


def add_envelope_metadata(spark: SparkSession, folder: str) -> DataFrame:
    """Source time, operation and log position of each envelope, as the row's metadata columns."""
    return envelope.add_metadata(Tables(spark, folder).table("cdc_envelopes"))


def drop_marker_fields(spark: SparkSession, folder: str, names: tuple[str, ...] = ("__deleted",)) -> DataFrame:
    """Rewritten rows with the named fields (by default the delete marker) removed."""
    env = envelope.drop_tombstones(Tables(spark, folder).table("cdc_envelopes"))
    rows = envelope.rewrite_deletes(env).drop("__envelope")
    return envelope.drop_fields(rows, names)


def route_envelopes(spark: SparkSession, folder: str, out: str | None = None) -> DataFrame:
    """Name each event's topic server.schema.table and write events partitioned by topic."""
    env = envelope.drop_tombstones(Tables(spark, folder).table("cdc_envelopes"))
    routed = env.select(
        F.col("key.id").alias("id"),
        F.col("value.op").alias("op"),
        F.col("value.source.lsn").alias("lsn"),
        envelope.route_topic(env).alias("topic"),
        "key",
        "value",
    )
    out = out or run_dir(spark, "routed_events")
    routed.write.mode("append").partitionBy("topic").parquet(out)
    back = spark.read.parquet(out)
    return back.select("id", "op", "lsn", "topic")


def validate_envelopes(spark: SparkSession, folder: str, out: str | None = None) -> DataFrame:
    """Check envelopes before flattening: good ones flattened on, bad ones quarantined.

    Writes ``ok/`` (flattened rows) and ``quarantine/`` (envelopes unchanged, with
    status) under ``out``; returns the status of every non-tombstone envelope.
    """
    env = envelope.drop_tombstones(Tables(spark, folder).table("cdc_envelopes"))
    checked = env.withColumn("status", envelope.validation_status())
    out = out or run_dir(spark, "envelope_validation")
    checked.persist()
    try:
        envelope.flatten(checked.where(F.col("status") == "ok"), drop_tombstones_first=False).write.mode(
            "append"
        ).parquet(join(out, "ok"))
        checked.where(F.col("status") != "ok").write.mode("append").parquet(join(out, "quarantine"))
        result = checked.select(
            F.col("key.id").alias("id"), F.col("value.op").alias("op"),
            F.col("value.source.lsn").alias("lsn"), "status",
        )
        return _reread_status(spark, out, result)
    finally:
        checked.unpersist()


def _reread_status(spark: SparkSession, out: str, result: DataFrame) -> DataFrame:
    path = join(out, "status")
    result.write.mode("append").parquet(path)
    return spark.read.parquet(path)


def changed_columns(spark: SparkSession, folder: str) -> DataFrame:
    """For updates carrying both images, the columns whose values differ, in column order."""
    env = Tables(spark, folder).table("cdc_envelopes")
    upd = env.where(
        F.col("value").isNotNull() & (F.col("value.op") == "u")
        & F.col("value.before").isNotNull() & F.col("value.after").isNotNull()
    )
    names = ["first_name", "last_name", "email", "phone"]
    flags = F.array(
        *[F.when(~F.col(f"value.before.{c}").eqNullSafe(F.col(f"value.after.{c}")), F.lit(c)) for c in names]
    )
    return upd.select(
        F.col("key.id").alias("id"),
        F.col("value.source.lsn").alias("lsn"),
        F.filter(flags, lambda x: x.isNotNull()).alias("changed"),
    )


def before_image_breaks(spark: SparkSession, folder: str) -> DataFrame:
    """Changes whose before image differs from the previous change's after image.

    Per key, ordered by log position, the last earlier non-null after image is
    carried forward (hot keys are split across tasks by the neighbour operator).
    """
    env = Tables(spark, folder).table("cdc_envelopes").where(F.col("value").isNotNull())
    names = ["first_name", "last_name", "email", "phone"]
    names_all = ["id", *names]
    # One envelope per (id, lsn, op); where stored copies differ, the smallest by
    # (before present, before fields, after present, after fields) is kept.
    pick = F.struct(
        F.col("value.before").isNotNull().alias("b"),
        *[F.col(f"value.before.{c}").alias(f"b_{c}") for c in names_all],
        F.col("value.after").isNotNull().alias("a"),
        *[F.col(f"value.after.{c}").alias(f"a_{c}") for c in names_all],
        F.col("value.before").alias("before"),
        F.col("value.after").alias("after"),
    )
    one = env.groupBy(
        F.col("key.id").alias("id"), F.col("value.source.lsn").alias("lsn"), F.col("value.op").alias("op")
    ).agg(F.min(pick).alias("__e"))
    rows = one.select(
        "id", "lsn", "op",
        op_rank(F.col("op")).alias("__rank"),
        F.col("__e.before").alias("before"),
        F.when(F.col("__e.after").isNotNull(), F.struct(F.col("__e.after").alias("img"), F.col("lsn").alias("lsn"))).alias("__after"),
    )
    nb = ordered_neighbors(rows, ["id"], ["lsn", "__rank"], prior_last_cols=["__after"])
    key_only = (F.col("before.first_name") == "") & (F.col("before.last_name") == "") & (F.col("before.email") == "")
    checked = nb.where(F.col("before").isNotNull() & ~F.coalesce(key_only, F.lit(False)) & F.col("prior_last___after").isNotNull())
    diffs = F.array(
        *[F.when(~F.col(f"before.{c}").eqNullSafe(F.col(f"prior_last___after.img.{c}")), F.lit(c)) for c in names]
    )
    out = checked.select(
        "id", "lsn", "op",
        F.col("prior_last___after.lsn").alias("prev_lsn"),
        F.filter(diffs, lambda x: x.isNotNull()).alias("columns"),
    )
    return out.where(F.size("columns") > 0)


def envelope_snapshot(spark: SparkSession, folder: str, version: int = 1, lsn: int = 0) -> DataFrame:
    """Every row of one table version as an 'r' event with an empty before image."""
    v = Tables(spark, folder).table("customer_versions").where(F.col("version") == version)
    return capture.snapshot(v, lsn=lsn)


def version_diff(spark: SparkSession, folder: str, old_version: int = 1, new_version: int = 2, lsn: int | None = None) -> DataFrame:
    """Create, update and delete events (and tombstones) between two table versions."""
    versions = Tables(spark, folder).table("customer_versions")
    old = versions.where(F.col("version") == old_version)
    new = versions.where(F.col("version") == new_version)
    ts = new.agg(F.max(F.unix_millis("taken_at"))).first()[0]
    return capture.diff(old, new, ts_ms=ts, lsn=new_version if lsn is None else lsn)


def successive_version_diffs(spark: SparkSession, folder: str, out: str | None = None) -> DataFrame:
    """The changes from each table version to the next one: version, then the events of ``version_diff``.

    For tables without a readable log, of which full copies are taken now and then. The
    digests of each copy are kept under ``out``, so every copy is digested once, also over
    several runs, and only ranges of keys with changes are joined. A version never changes.
    """
    out = out or run_dir(spark, "version_digests")
    versions = Tables(spark, folder).table("customer_versions")
    # One row for each copy ever taken.
    taken = versions.groupBy("version").agg(F.max(F.unix_millis("taken_at")).alias("ts")).orderBy("version").collect()
    events, last = None, None
    for number, ts in taken:
        copy, path = versions.where(F.col("version") == number), join(out, f"version={number}")
        if not path_exists(spark, join(path, "_SUCCESS")):
            range_digests.range_digests(copy, capture.CUSTOMER_COLUMNS, "id").write.mode("overwrite").parquet(path)
        digests = spark.read.parquet(path)
        if last:
            ranges = range_digests.differing_ranges(last[1], digests)
            old, new = (range_digests.in_key_ranges(rows, ranges, "id") for rows in (last[0], copy))
            step = capture.diff(old, new, ts_ms=ts, lsn=number).select(F.lit(number).alias("version"), "*")
            events = events.unionByName(step) if events else step
        last = copy, digests
    if events is None:
        return capture.diff(versions.limit(0), versions.limit(0)).select(F.lit(None).cast("int").alias("version"), "*")
    return events


# Reference SQL (DuckDB) for the jobs above; tests compare each job with its statement.

_IMAGE = "CASE WHEN value.op = 'd' THEN value.before ELSE value.after END"
_ROW = (
    "CASE WHEN img IS NULL THEN key.id ELSE img.id END AS id, img.first_name AS first_name, "
    "img.last_name AS last_name, img.email AS email, img.phone AS phone"
)

CDC_FLATTEN_SQL = f"""
SELECT {_ROW}, value.source.ts_ms AS __source_ts_ms, value.op AS __op, value.source.lsn AS __lsn
FROM (SELECT key, value, {_IMAGE} AS img FROM cdc_envelopes WHERE value IS NOT NULL)"""

DROP_FIELDS_SQL = f"SELECT {_ROW} FROM (SELECT key, {_IMAGE} AS img FROM cdc_envelopes WHERE value IS NOT NULL)"

CDC_REWRITE_DELETES_SQL = f"""
SELECT {_ROW}, CASE WHEN op = 'd' THEN 'true' ELSE 'false' END AS __deleted
FROM (SELECT key, value.op AS op, {_IMAGE} AS img FROM cdc_envelopes WHERE value IS NOT NULL)"""

CDC_UNWRAP_SQL = """
SELECT value.after.id AS id, value.after.first_name AS first_name, value.after.last_name AS last_name,
       value.after.email AS email, value.after.phone AS phone
FROM cdc_envelopes WHERE value IS NOT NULL AND value.after IS NOT NULL"""

CDC_DROP_TOMBSTONES_SQL = "SELECT key.id AS id, value.op AS op, value.source.lsn AS lsn FROM cdc_envelopes WHERE value IS NOT NULL"

CDC_ADD_METADATA_SQL = """
SELECT key.id AS id, value.source.ts_ms AS __source_ts_ms, value.op AS __op, value.source.lsn AS __lsn
FROM cdc_envelopes WHERE value IS NOT NULL"""

CDC_ROUTE_SQL = """
SELECT key.id AS id, value.op AS op, value.source.lsn AS lsn,
       value.source.name || '.' || value.source.schema || '.' || value.source.table AS topic
FROM cdc_envelopes WHERE value IS NOT NULL"""

ENVELOPE_VALIDATION_QUARANTINE_SQL = f"""
SELECT key.id AS id, value.op AS op, value.source.lsn AS lsn,
  CASE WHEN value.op IS NULL OR value.op NOT IN ('r', 'c', 'u', 'd') THEN 'bad_op'
       WHEN value.op IN ('r', 'c', 'u') AND value.after IS NULL THEN 'missing_after'
       WHEN value.op = 'd' AND value.before IS NULL THEN 'missing_before'
       WHEN ({_IMAGE}).id IS DISTINCT FROM key.id THEN 'key_mismatch'
       WHEN value.source.lsn IS NULL THEN 'missing_lsn'
       WHEN value.source.ts_ms IS NULL THEN 'missing_ts'
       ELSE 'ok' END AS status
FROM cdc_envelopes WHERE value IS NOT NULL"""

CHANGED_COLUMNS_SQL = """
SELECT key.id AS id, value.source.lsn AS lsn,
  list_filter([
    CASE WHEN value.before.first_name IS DISTINCT FROM value.after.first_name THEN 'first_name' END,
    CASE WHEN value.before.last_name IS DISTINCT FROM value.after.last_name THEN 'last_name' END,
    CASE WHEN value.before.email IS DISTINCT FROM value.after.email THEN 'email' END,
    CASE WHEN value.before.phone IS DISTINCT FROM value.after.phone THEN 'phone' END], lambda x: x IS NOT NULL) AS changed
FROM cdc_envelopes
WHERE value IS NOT NULL AND value.op = 'u' AND value.before IS NOT NULL AND value.after IS NOT NULL"""

_OP_RANK_ENV = "CASE WHEN op IS NULL THEN -1 WHEN op = 'r' THEN 0 WHEN op = 'c' THEN 1 WHEN op = 'u' THEN 2 WHEN op = 'd' THEN 3 ELSE 4 END"

BEFORE_IMAGE_BREAKS_SQL = f"""
WITH e AS (
  SELECT key.id AS id, value.source.lsn AS lsn, value.op AS op, value.before AS before, value.after AS after,
         row_number() OVER (PARTITION BY key.id, value.source.lsn, value.op ORDER BY
           value.before IS NOT NULL, value.before.id NULLS FIRST, value.before.first_name NULLS FIRST, value.before.last_name NULLS FIRST,
           value.before.email NULLS FIRST, value.before.phone NULLS FIRST,
           value.after IS NOT NULL, value.after.id NULLS FIRST, value.after.first_name NULLS FIRST, value.after.last_name NULLS FIRST,
           value.after.email NULLS FIRST, value.after.phone NULLS FIRST) AS rn
  FROM cdc_envelopes WHERE value IS NOT NULL),
u AS (SELECT * FROM e WHERE rn = 1),
w AS (
  SELECT *,
    last_value(CASE WHEN after IS NOT NULL THEN {{'img': after, 'lsn': lsn}} END IGNORE NULLS)
      OVER (PARTITION BY id ORDER BY lsn, {_OP_RANK_ENV} ROWS BETWEEN UNBOUNDED PRECEDING AND 1 PRECEDING) AS prev
  FROM u),
c AS (
  SELECT id, lsn, op, prev.lsn AS prev_lsn,
    list_filter([
      CASE WHEN before.first_name IS DISTINCT FROM prev.img.first_name THEN 'first_name' END,
      CASE WHEN before.last_name IS DISTINCT FROM prev.img.last_name THEN 'last_name' END,
      CASE WHEN before.email IS DISTINCT FROM prev.img.email THEN 'email' END,
      CASE WHEN before.phone IS DISTINCT FROM prev.img.phone THEN 'phone' END], lambda x: x IS NOT NULL) AS columns
  FROM w
  WHERE before IS NOT NULL AND prev IS NOT NULL
    AND NOT coalesce(before.first_name = '' AND before.last_name = '' AND before.email = '', false))
SELECT * FROM c WHERE len(columns) > 0"""

CDC_SNAPSHOT_SQL = """
SELECT id, 'r' AS op,
  CAST(NULL AS STRUCT(id BIGINT, first_name VARCHAR, last_name VARCHAR, email VARCHAR, phone VARCHAR)) AS before,
  {'id': id, 'first_name': first_name, 'last_name': last_name, 'email': email, 'phone': phone} AS after,
  epoch_us(taken_at) // 1000 AS ts_ms, CAST(0 AS BIGINT) AS lsn
FROM customer_versions WHERE version = 1"""

CDC_CAPTURE_DIFF_SQL = """
WITH o AS (SELECT * FROM customer_versions WHERE version = 1),
n AS (SELECT * FROM customer_versions WHERE version = 2),
t AS (SELECT epoch_us(max(taken_at)) // 1000 AS ts FROM n),
j AS (
  SELECT coalesce(n.id, o.id) AS id,
    CASE WHEN o.id IS NULL THEN 'c' WHEN n.id IS NULL THEN 'd'
         WHEN o.first_name IS DISTINCT FROM n.first_name OR o.last_name IS DISTINCT FROM n.last_name
           OR o.email IS DISTINCT FROM n.email OR o.phone IS DISTINCT FROM n.phone THEN 'u' END AS op,
    CASE WHEN o.id IS NOT NULL AND n.id IS NOT NULL OR n.id IS NULL
         THEN {'id': o.id, 'first_name': o.first_name, 'last_name': o.last_name, 'email': o.email, 'phone': o.phone} END AS before,
    CASE WHEN n.id IS NOT NULL
         THEN {'id': n.id, 'first_name': n.first_name, 'last_name': n.last_name, 'email': n.email, 'phone': n.phone} END AS after
  FROM o FULL OUTER JOIN n ON o.id = n.id),
e AS (SELECT id, false AS tombstone, op, CASE WHEN op = 'c' THEN NULL ELSE before END AS before,
             CASE WHEN op = 'd' THEN NULL ELSE after END AS after, t.ts AS ts_ms, CAST(2 AS BIGINT) AS lsn
      FROM j, t WHERE op IS NOT NULL)
SELECT * FROM e
UNION ALL
SELECT id, true, NULL, NULL, NULL, ts_ms, lsn FROM e WHERE op = 'd'"""

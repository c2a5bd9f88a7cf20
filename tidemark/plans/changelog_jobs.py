"""Jobs over the append-only changelog table: state rebuilds, audits and reports.

Positions and times that a job takes as a parameter default to points inside the
data (the midpoint of the log positions or source times present), so that a run
without arguments exercises both sides of the cut.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tidemark.operators import changelog as cl
from tidemark.operators import rows, stats
from tidemark.plans.common import CHANGELOG_FIELDS, Tables, midpoint
from tidemark.sinks import files
from tidemark.session import join, run_dir


def _changelog(spark: SparkSession, folder: str) -> DataFrame:
    return Tables(spark, folder).table("changelog").select(*CHANGELOG_FIELDS)


def current_state(spark: SparkSession, folder: str) -> DataFrame:
    """The captured table's current contents rebuilt from its changelog."""
    return cl.state(_changelog(spark, folder))


def state_as_of_lsn(spark: SparkSession, folder: str, position: int | None = None) -> DataFrame:
    """The table's contents as of a log position (default: midway through the positions present)."""
    df = _changelog(spark, folder)
    if position is None:
        position = midpoint(cl.usable(df), "__lsn")
    return cl.state_as_of_lsn(df, position)


def state_as_of_time(spark: SparkSession, folder: str, ts_ms: int | None = None) -> DataFrame:
    """The table's contents as of a source time in epoch ms, still ordered by log position."""
    df = _changelog(spark, folder)
    if ts_ms is None:
        ts_ms = midpoint(cl.usable(df).where(F.col("__source_ts_ms").isNotNull()), "__source_ts_ms")
    return cl.state_as_of_time(df, ts_ms)


def version_history(spark: SparkSession, folder: str) -> DataFrame:
    """Every version of every key with the positions and times it was valid between; deletes are versions too."""
    return cl.version_history(_changelog(spark, folder))


def dedup_redelivered(spark: SparkSession, folder: str, out: str | None = None) -> DataFrame:
    """Distinct changelog rows: batches appended twice count once.

    Runs as a stream over the changelog folder; the rows seen so far live in the
    query's checkpointed state, so a restart only adds rows never seen before.
    For a one-off batch answer, ``operators.changelog.dedup_changes`` is the same
    result without state.
    """
    from tidemark.streaming.jobs import dedup_redelivered_stream

    return dedup_redelivered_stream(spark, folder, out)


def net_changes_between_lsns(spark: SparkSession, folder: str, start_lsn: int | None = None, end_lsn: int | None = None) -> DataFrame:
    """One net create, update or delete per key for the changes in (start_lsn, end_lsn]."""
    df = _changelog(spark, folder)
    if start_lsn is None:
        start_lsn = midpoint(cl.usable(df), "__lsn", 1, 3)
    if end_lsn is None:
        end_lsn = midpoint(cl.usable(df), "__lsn", 2, 3)
    return cl.net_changes(df, start_lsn, end_lsn)


def deleted_keys(spark: SparkSession, folder: str) -> DataFrame:
    """Keys whose latest change is a delete, with the delete's position, time and email."""
    return cl.deleted_keys(_changelog(spark, folder))


def recreated_keys(spark: SparkSession, folder: str) -> DataFrame:
    """Keys created again after a delete, how often, and their first delete position."""
    return cl.recreated_keys(_changelog(spark, folder))


def lsn_order_violations(spark: SparkSession, folder: str) -> DataFrame:
    """Changes whose source time is below a time already seen at a lower log position of the key."""
    return cl.lsn_order_violations(_changelog(spark, folder))


def top_changed_keys(spark: SparkSession, folder: str, k: int = 10) -> DataFrame:
    """The k keys with the most distinct changes, ranked; ties go to the smaller key."""
    return cl.top_changed_keys(_changelog(spark, folder), k)


def change_counts_per_window(spark: SparkSession, folder: str, size_ms: int = 2000) -> DataFrame:
    """Distinct changes per fixed window of source time (two seconds by default) and operation."""
    return cl.change_counts_per_window(_changelog(spark, folder), size_ms)


def approx_distinct_keys_per_window(spark: SparkSession, folder: str) -> DataFrame:
    """Rows and an estimate of distinct keys per hour of source time, within a few percent."""
    return stats.approx_distinct_per_hour(_changelog(spark, folder))


def approx_top_changed_keys(spark: SparkSession, folder: str) -> DataFrame:
    """Keys that hold at least 1% of all changelog rows, with approximate counts, in one pass."""
    return stats.heavy_hitters(_changelog(spark, folder))


def _version(spark: SparkSession, folder: str, version: int) -> DataFrame:
    return Tables(spark, folder).table("customer_versions").where(F.col("version") == version)


def merge_changes_into_state(spark: SparkSession, folder: str, base_version: int = 1, out: str | None = None) -> DataFrame:
    """Apply the changelog after a version's time onto that version; write the merged table.

    The merged table is written to a fresh folder (overwrite of its own run
    folder), so rerunning with the same changes yields the same table.
    """
    base = _version(spark, folder, base_version)
    taken = base.agg(F.max(F.unix_millis("taken_at"))).first()[0]
    merged = cl.merge_into_state(_changelog(spark, folder), base, taken)
    out = out or run_dir(spark, "merged_state")
    merged.write.mode("overwrite").parquet(out)
    return spark.read.parquet(out)


def reconcile_state_with_version(spark: SparkSession, folder: str, version: int = 3) -> DataFrame:
    """Keys where the state rebuilt from the changelog and a full table copy disagree."""
    state = cl.state(_changelog(spark, folder))
    return cl.reconcile(state, _version(spark, folder, version))


def snapshot_completeness_check(spark: SparkSession, folder: str, version: int = 1) -> DataFrame:
    """Keys the changelog's snapshot rows miss, or have in excess, against the copy taken at snapshot time."""
    return cl.snapshot_completeness(_changelog(spark, folder), _version(spark, folder, version))


def changelog_partitioned_by_day(spark: SparkSession, folder: str, out: str | None = None, runs: int = 1) -> DataFrame:
    """Rewrite the changelog partitioned by UTC day of source time; reruns replace days."""
    out = out or run_dir(spark, "changelog_by_day")
    df = _changelog(spark, folder)
    for _ in range(runs):
        files.write_by_day(df, out)
    back = spark.read.parquet(out)
    return back.select(*CHANGELOG_FIELDS, F.col("day").cast("date").alias("day"))


def typed_row(spark: SparkSession, folder: str) -> DataFrame:
    """The seven declared columns with their types; fails on a null in any of them."""
    return rows.typed_strict(Tables(spark, folder).table("changelog"), rows.CHANGELOG_SCHEMA)


def format_json(spark: SparkSession, folder: str, pretty: bool = True) -> DataFrame:
    """Each changelog row as a JSON object of its seven columns, pretty-printed or compact."""
    df = _changelog(spark, folder)
    return df.select("id", rows.as_json(df, CHANGELOG_FIELDS, pretty).alias("json"))


def table_append(spark: SparkSession, folder: str, out: str | None = None, schema: str = rows.CHANGELOG_SCHEMA_TEXT) -> DataFrame:
    """Create the changelog table from its declared schema if missing and append to it."""
    out = out or run_dir(spark, "changelog_table")
    files.append_table(Tables(spark, folder).table("changelog"), out, schema)
    return files.read_table_folder(spark, out, schema)


def windowed_text_sink(
    spark: SparkSession, folder: str, out: str | None = None, time_col: str = "__source_ts_ms", size_ms: int = 2000
) -> DataFrame:
    """Each row as a JSON line in one file per window of its time.

    Layout under ``out``: ``windows/window_start=<ms>/`` holds one file per window;
    ``no_window/`` holds the rows without a time in one file; ``summary/`` records
    how many rows had no time. Read back, rows without a time have a null window.
    """
    from pyspark.sql import Observation

    df = _changelog(spark, folder)
    lines = df.select(
        cl.window_start_ms(time_col, size_ms).alias("window_start"),
        rows.as_json(df, CHANGELOG_FIELDS, pretty=False).alias("line"),
    )
    out = out or run_dir(spark, "window_files")
    files.write_window_files(lines.where(F.col("window_start").isNotNull()), join(out, "windows"), "window_start", "line", replace=True)
    seen = Observation("rows_without_time")
    untimed = lines.where(F.col("window_start").isNull()).observe(seen, F.count(F.lit(1)).alias("rows"))
    # Rows without a time share one file; repartition keeps the scan and formatting parallel.
    untimed.select("line").repartition(1).write.mode("overwrite").text(join(out, "no_window"))
    missing = seen.get.get("rows", 0)
    spark.createDataFrame([(int(missing),)], "rows_without_time bigint").coalesce(1).write.mode("overwrite").parquet(join(out, "summary"))
    timed = files.read_window_files(spark, join(out, "windows"), "window_start", "line")
    untimed_back = spark.read.text(join(out, "no_window")).select(F.lit(None).cast("bigint").alias("window_start"), F.col("value").alias("line"))
    return timed.unionByName(untimed_back)


# Reference SQL (DuckDB) for the jobs above; tests compare each job with its statement.

_OP_RANK = "CASE WHEN __op IS NULL THEN -1 WHEN __op = 'r' THEN 0 WHEN __op = 'c' THEN 1 WHEN __op = 'u' THEN 2 WHEN __op = 'd' THEN 3 ELSE 4 END"
_ORDER_ASC = f"__lsn, {_OP_RANK}, first_name NULLS FIRST, last_name NULLS FIRST, email NULLS FIRST, __source_ts_ms NULLS FIRST"
_ORDER_DESC = f"__lsn DESC, {_OP_RANK} DESC, first_name DESC NULLS LAST, last_name DESC NULLS LAST, email DESC NULLS LAST, __source_ts_ms DESC NULLS LAST"
_USABLE = (
    "SELECT DISTINCT id, first_name, last_name, email, __op, __source_ts_ms, __lsn FROM changelog "
    "WHERE id IS NOT NULL AND __lsn IS NOT NULL"
)
_LSN_MID = "(SELECT min(__lsn) + ((max(__lsn) - min(__lsn)) * {num}) // {den} FROM changelog WHERE id IS NOT NULL AND __lsn IS NOT NULL)"


def _state_sql(where: str = "TRUE") -> str:
    return f"""
WITH d AS ({_USABLE}), f AS (SELECT * FROM d WHERE {where}),
r AS (SELECT *, row_number() OVER (PARTITION BY id ORDER BY {_ORDER_DESC}) AS rn FROM f)
SELECT id, first_name, last_name, email, __source_ts_ms, __lsn FROM r
WHERE rn = 1 AND (__op IS NULL OR __op <> 'd')"""


CURRENT_STATE_SQL = _state_sql()
STATE_AS_OF_LSN_SQL = _state_sql("__lsn <= " + _LSN_MID.format(num=1, den=2))
STATE_AS_OF_TIME_SQL = _state_sql(
    "__source_ts_ms IS NOT NULL AND __source_ts_ms <= (SELECT min(__source_ts_ms) + (max(__source_ts_ms) - min(__source_ts_ms)) // 2 "
    "FROM changelog WHERE id IS NOT NULL AND __lsn IS NOT NULL AND __source_ts_ms IS NOT NULL)"
)

DEDUP_REDELIVERED_SQL = "SELECT DISTINCT id, first_name, last_name, email, __op, __source_ts_ms, __lsn FROM changelog"

VERSION_HISTORY_SQL = f"""
WITH d AS ({_USABLE}),
p AS (SELECT *, row_number() OVER (PARTITION BY id, __lsn ORDER BY {_ORDER_DESC}) AS rn FROM d),
v AS (SELECT * FROM p WHERE rn = 1)
SELECT id, __lsn, __op, first_name, last_name, email, __source_ts_ms AS valid_from_ms,
       lead(__lsn) OVER w AS valid_to_lsn, lead(__source_ts_ms) OVER w AS valid_to_ms,
       (lead(__lsn) OVER w IS NULL AND (__op IS NULL OR __op <> 'd')) AS is_current
FROM v WINDOW w AS (PARTITION BY id ORDER BY __lsn)"""

NET_CHANGES_BETWEEN_LSNS_SQL = f"""
WITH d AS ({_USABLE}),
bounds AS (SELECT {_LSN_MID.format(num=1, den=3)} AS a, {_LSN_MID.format(num=2, den=3)} AS b),
sa AS (SELECT * FROM (SELECT d.*, row_number() OVER (PARTITION BY id ORDER BY {_ORDER_DESC}) AS rn
       FROM d, bounds WHERE __lsn <= bounds.a) WHERE rn = 1),
sb AS (SELECT * FROM (SELECT d.*, row_number() OVER (PARTITION BY id ORDER BY {_ORDER_DESC}) AS rn
       FROM d, bounds WHERE __lsn <= bounds.b) WHERE rn = 1),
touched AS (SELECT DISTINCT id FROM d, bounds WHERE __lsn > bounds.a AND __lsn <= bounds.b),
j AS (
  SELECT t.id,
         sa.id IS NOT NULL AND (sa.__op IS NULL OR sa.__op <> 'd') AS pa,
         sb.id IS NOT NULL AND (sb.__op IS NULL OR sb.__op <> 'd') AS pb,
         sa.first_name AS af, sa.last_name AS al, sa.email AS ae,
         sb.first_name AS bf, sb.last_name AS bl, sb.email AS be
  FROM touched t LEFT JOIN sa ON sa.id = t.id LEFT JOIN sb ON sb.id = t.id),
o AS (
  SELECT *, CASE WHEN NOT pa AND pb THEN 'c' WHEN pa AND NOT pb THEN 'd'
                 WHEN pa AND pb AND (af IS DISTINCT FROM bf OR al IS DISTINCT FROM bl OR ae IS DISTINCT FROM be) THEN 'u' END AS op
  FROM j)
SELECT id, op, CASE WHEN op = 'd' THEN af ELSE bf END AS first_name,
       CASE WHEN op = 'd' THEN al ELSE bl END AS last_name,
       CASE WHEN op = 'd' THEN ae ELSE be END AS email
FROM o WHERE op IS NOT NULL"""

DELETED_KEYS_SQL = f"""
WITH d AS ({_USABLE}),
r AS (SELECT *, row_number() OVER (PARTITION BY id ORDER BY {_ORDER_DESC}) AS rn FROM d)
SELECT id, __lsn AS deleted_lsn, __source_ts_ms AS deleted_ts_ms, email FROM r WHERE rn = 1 AND __op = 'd'"""

RECREATED_KEYS_SQL = f"""
WITH d AS ({_USABLE}),
r AS (SELECT *, max(CASE WHEN __op = 'd' THEN 1 ELSE 0 END) OVER (PARTITION BY id ORDER BY {_ORDER_ASC}
          ROWS BETWEEN UNBOUNDED PRECEDING AND 1 PRECEDING) AS seen_d FROM d)
SELECT id, count(*) FILTER (WHERE __op = 'c' AND seen_d = 1) AS recreations,
       min(__lsn) FILTER (WHERE __op = 'd') AS first_delete_lsn
FROM r GROUP BY id HAVING count(*) FILTER (WHERE __op = 'c' AND seen_d = 1) >= 1"""

LSN_ORDER_VIOLATIONS_SQL = """
WITH d AS (SELECT DISTINCT id, first_name, last_name, email, __op, __source_ts_ms, __lsn FROM changelog
           WHERE id IS NOT NULL AND __lsn IS NOT NULL AND __source_ts_ms IS NOT NULL),
r AS (SELECT *, max(__source_ts_ms) OVER (PARTITION BY id ORDER BY __lsn
          RANGE BETWEEN UNBOUNDED PRECEDING AND 1 PRECEDING) AS max_prior_ts_ms FROM d)
SELECT id, __lsn, __source_ts_ms, max_prior_ts_ms FROM r WHERE __source_ts_ms < max_prior_ts_ms"""

TOP_CHANGED_KEYS_SQL = """
WITH c AS (SELECT id, count(*) AS changes FROM
           (SELECT DISTINCT id, first_name, last_name, email, __op, __source_ts_ms, __lsn FROM changelog WHERE id IS NOT NULL)
           GROUP BY id)
SELECT CAST(row_number() OVER (ORDER BY changes DESC, id) AS INTEGER) AS rank, id, changes
FROM c ORDER BY changes DESC, id LIMIT 10"""

CHANGE_COUNTS_PER_WINDOW_SQL = """
SELECT __source_ts_ms - (((__source_ts_ms % 2000) + 2000) % 2000) AS window_start_ms, __op, count(*) AS changes
FROM (SELECT DISTINCT id, first_name, last_name, email, __op, __source_ts_ms, __lsn FROM changelog)
GROUP BY ALL"""

MERGE_CHANGES_INTO_STATE_SQL = f"""
WITH base AS (SELECT * FROM customer_versions WHERE version = 1),
t AS (SELECT epoch_us(max(taken_at)) // 1000 AS ts FROM base),
d AS ({_USABLE}),
c AS (SELECT * FROM (SELECT d.*, row_number() OVER (PARTITION BY id ORDER BY {_ORDER_DESC}) AS rn
      FROM d, t WHERE __source_ts_ms IS NOT NULL AND __source_ts_ms > t.ts) WHERE rn = 1)
SELECT coalesce(b.id, c.id) AS id,
       CASE WHEN c.id IS NOT NULL THEN c.first_name ELSE b.first_name END AS first_name,
       CASE WHEN c.id IS NOT NULL THEN c.last_name ELSE b.last_name END AS last_name,
       CASE WHEN c.id IS NOT NULL THEN c.email ELSE b.email END AS email,
       b.phone AS phone
FROM base b FULL OUTER JOIN c ON b.id = c.id
WHERE NOT (c.id IS NOT NULL AND coalesce(c.__op = 'd', false))"""

RECONCILE_STATE_WITH_VERSION_SQL = f"""
WITH s AS ({CURRENT_STATE_SQL}),
v AS (SELECT id, first_name, last_name, email FROM customer_versions WHERE version = 3),
j AS (SELECT coalesce(s.id, v.id) AS id,
        CASE WHEN v.id IS NULL THEN 'only_in_state' WHEN s.id IS NULL THEN 'only_in_version'
             WHEN s.first_name IS DISTINCT FROM v.first_name OR s.last_name IS DISTINCT FROM v.last_name
                  OR s.email IS DISTINCT FROM v.email THEN 'different' END AS status,
        s.email AS state_email, v.email AS version_email
      FROM s FULL OUTER JOIN v ON s.id = v.id)
SELECT * FROM j WHERE status IS NOT NULL"""

SNAPSHOT_COMPLETENESS_CHECK_SQL = """
WITH s AS (SELECT DISTINCT id FROM changelog WHERE __op = 'r' AND id IS NOT NULL),
v AS (SELECT DISTINCT id FROM customer_versions WHERE version = 1)
SELECT coalesce(s.id, v.id) AS id, CASE WHEN s.id IS NULL THEN 'missing_snapshot' ELSE 'extra_snapshot' END AS status
FROM s FULL OUTER JOIN v ON s.id = v.id WHERE s.id IS NULL OR v.id IS NULL"""

CHANGELOG_PARTITIONED_BY_DAY_SQL = """
SELECT id, first_name, last_name, email, __op, __source_ts_ms, __lsn,
       CAST(make_timestamp(__source_ts_ms * 1000) AS DATE) AS day
FROM changelog"""

TABLE_APPEND_SQL = "SELECT id, first_name, last_name, email, __op, __source_ts_ms, __lsn FROM changelog"

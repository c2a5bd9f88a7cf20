"""Rebuilding and auditing table state from an append-only changelog.

The changelog holds one row per change: the row's columns plus ``__op``,
``__source_ts_ms`` and ``__lsn``. The order of a key's changes is ``__lsn``,
then op (r < c < u < d), then the text columns ascending (nulls first), then the
source time. "Latest row per key" is a ``max`` over a struct in that order: an
ordinary aggregate, so Spark combines it map-side and a key that holds a third
of all rows is reduced inside each task before anything is shuffled. Ordered
comparisons between neighbouring changes use :mod:`tidemark.operators.sequence`,
which splits hot keys across tasks.

Exact duplicate rows (a batch appended twice) never change a latest-row result,
so the state operators skip the distinct step; counting operators do not.
"""

from __future__ import annotations

from typing import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tidemark.operators.sequence import ordered_neighbors

CHANGELOG_COLUMNS = ("id", "first_name", "last_name", "email", "__op", "__source_ts_ms", "__lsn")
TEXT_COLUMNS = ("first_name", "last_name", "email")


def op_rank(op: Column | str = "__op") -> Column:
    """Order of operations at one log position: r < c < u < d; null first, others last."""
    o = F.col(op) if isinstance(op, str) else op
    return (
        F.when(o.isNull(), -1)
        .when(o == "r", 0)
        .when(o == "c", 1)
        .when(o == "u", 2)
        .when(o == "d", 3)
        .otherwise(4)
    )


def is_delete(op: Column | str = "__op") -> Column:
    """True for the delete operation; false for every other value, null included."""
    o = F.col(op) if isinstance(op, str) else op
    return F.coalesce(o == "d", F.lit(False))


def order_struct(payload: Sequence[str] = ()) -> Column:
    """Struct whose natural ordering is the change order; ``payload`` fields ride along."""
    return F.struct(
        F.col("__lsn").alias("lsn"),
        op_rank().alias("op_rank"),
        *[F.col(c).alias(c) for c in TEXT_COLUMNS],
        F.col("__source_ts_ms").alias("ts"),
        *[F.col(c).alias(f"p_{c}") for c in payload],
    )


def usable(df: DataFrame, key: str = "id") -> DataFrame:
    """Rows that can be placed in a key's history: non-null key and log position."""
    return df.where(F.col(key).isNotNull() & F.col("__lsn").isNotNull())


def distinct_changes(df: DataFrame, columns: Sequence[str] = CHANGELOG_COLUMNS) -> DataFrame:
    """Exact copies count once; null equals null."""
    return df.select(*columns).distinct()


def latest_per_key(df: DataFrame, key: str = "id", extra: Sequence[str] = ()) -> DataFrame:
    """Each key's last change in change order, with its columns."""
    last = usable(df, key).groupBy(key).agg(F.max(order_struct(("__op", *extra))).alias("__last"))
    return last.select(
        key,
        *[F.col(f"__last.{c}").alias(c) for c in TEXT_COLUMNS],
        F.col("__last.ts").alias("__source_ts_ms"),
        F.col("__last.lsn").alias("__lsn"),
        F.col("__last.p___op").alias("__op"),
        *[F.col(f"__last.p_{c}").alias(c) for c in extra],
    )


def state(df: DataFrame, key: str = "id") -> DataFrame:
    """Current contents: each key's last change unless it is a delete."""
    last = latest_per_key(df, key)
    return last.where(~is_delete("__op")).select(key, *TEXT_COLUMNS, "__source_ts_ms", "__lsn")


def state_as_of_lsn(df: DataFrame, position: int, key: str = "id") -> DataFrame:
    """Contents as of a log position: the state of the changes at or below it."""
    return state(df.where(F.col("__lsn") <= F.lit(position)), key)


def state_as_of_time(df: DataFrame, ts_ms: int, key: str = "id") -> DataFrame:
    """Contents as of a source time; still ordered by log position, not by time."""
    return state(df.where(F.col("__source_ts_ms").isNotNull() & (F.col("__source_ts_ms") <= F.lit(ts_ms))), key)


def deleted_keys(df: DataFrame, key: str = "id") -> DataFrame:
    """Keys whose last change is a delete."""
    last = latest_per_key(df, key)
    return last.where(is_delete("__op")).select(
        key,
        F.col("__lsn").alias("deleted_lsn"),
        F.col("__source_ts_ms").alias("deleted_ts_ms"),
        "email",
    )


def with_order_columns(df: DataFrame) -> DataFrame:
    """Add the operation rank used to order changes at one log position."""
    return df.withColumn("__op_rank", op_rank())


ORDER_COLUMNS = ("__lsn", "__op_rank", "first_name", "last_name", "email", "__source_ts_ms")


def version_history(df: DataFrame, key: str = "id") -> DataFrame:
    """Every version of every key with the positions and times it was valid between.

    Several changes at one log position collapse to the last of them (a partial
    aggregate per (key, position)); the next version is found with the hot-key-safe
    neighbour operator.
    """
    per_pos = (
        usable(df, key)
        .groupBy(key, "__lsn")
        .agg(F.max(order_struct(("__op",))).alias("__last"))
        .select(
            key,
            "__lsn",
            F.col("__last.p___op").alias("__op"),
            *[F.col(f"__last.{c}").alias(c) for c in TEXT_COLUMNS],
            F.col("__last.ts").alias("__source_ts_ms"),
        )
    )
    nb = ordered_neighbors(per_pos, [key], ["__lsn"], next_cols=["__lsn", "__source_ts_ms"])
    return nb.select(
        key,
        "__lsn",
        "__op",
        *TEXT_COLUMNS,
        F.col("__source_ts_ms").alias("valid_from_ms"),
        F.col("next___lsn").alias("valid_to_lsn"),
        F.col("next___source_ts_ms").alias("valid_to_ms"),
        ((~F.col("__has_next")) & ~is_delete("__op")).alias("is_current"),
    )


def net_changes(df: DataFrame, start_lsn: int, end_lsn: int, key: str = "id") -> DataFrame:
    """One net insert, update or delete per key for the changes in (start, end].

    A single aggregation per key gives the state at both positions and whether
    anything happened in between.
    """
    rows = usable(df, key)
    s = order_struct(("__op",))
    agg = rows.groupBy(key).agg(
        F.max(F.when(F.col("__lsn") <= F.lit(start_lsn), s)).alias("a"),
        F.max(F.when(F.col("__lsn") <= F.lit(end_lsn), s)).alias("b"),
        F.max((F.col("__lsn") > F.lit(start_lsn)) & (F.col("__lsn") <= F.lit(end_lsn))).alias("touched"),
    )
    present_a = F.col("a").isNotNull() & ~is_delete(F.col("a.p___op"))
    present_b = F.col("b").isNotNull() & ~is_delete(F.col("b.p___op"))
    differ = F.lit(False)
    for c in TEXT_COLUMNS:
        differ = differ | ~F.col(f"a.{c}").eqNullSafe(F.col(f"b.{c}"))
    op = (
        F.when(~present_a & present_b, F.lit("c"))
        .when(present_a & ~present_b, F.lit("d"))
        .when(present_a & present_b & differ, F.lit("u"))
    )
    out = agg.where(F.col("touched")).withColumn("op", op).where(F.col("op").isNotNull())
    src = F.when(F.col("op") == "d", F.col("a")).otherwise(F.col("b"))
    return out.select(key, "op", *[src[c].alias(c) for c in TEXT_COLUMNS])


def recreated_keys(df: DataFrame, key: str = "id") -> DataFrame:
    """Keys deleted and later created again, with how often and the first delete."""
    rows = with_order_columns(usable(distinct_changes(df), key)).withColumn(
        "__is_d", is_delete("__op").cast("int")
    )
    nb = ordered_neighbors(rows, [key], list(ORDER_COLUMNS), prior_max_cols=["__is_d"])
    agg = nb.groupBy(key).agg(
        F.count(F.when((F.col("__op") == "c") & (F.col("prior_max___is_d") == 1), 1)).alias("recreations"),
        F.min(F.when(is_delete("__op"), F.col("__lsn"))).alias("first_delete_lsn"),
    )
    return agg.where(F.col("recreations") >= 1).select(key, "recreations", "first_delete_lsn")


def lsn_order_violations(df: DataFrame, key: str = "id") -> DataFrame:
    """Changes whose source time is below the greatest time at a strictly lower position."""
    rows = distinct_changes(df).where(
        F.col(key).isNotNull() & F.col("__lsn").isNotNull() & F.col("__source_ts_ms").isNotNull()
    )
    per_pos = rows.groupBy(key, "__lsn").agg(F.max("__source_ts_ms").alias("__pos_max"))
    nb = ordered_neighbors(per_pos, [key], ["__lsn"], prior_max_cols=["__pos_max"]).where(
        F.col("prior_max___pos_max").isNotNull()
    )
    joined = rows.join(nb.select(key, "__lsn", F.col("prior_max___pos_max").alias("max_prior_ts_ms")), [key, "__lsn"])
    return joined.where(F.col("__source_ts_ms") < F.col("max_prior_ts_ms")).select(
        key, "__lsn", "__source_ts_ms", "max_prior_ts_ms"
    )


def top_changed_keys(df: DataFrame, k: int = 10, key: str = "id") -> DataFrame:
    """The k keys with the most distinct changes; ties go to the smaller key."""
    counts = distinct_changes(df).where(F.col(key).isNotNull()).groupBy(key).agg(F.count(F.lit(1)).alias("changes"))
    top = counts.orderBy(F.col("changes").desc(), F.col(key).asc()).limit(k)
    from pyspark.sql import Window

    w = Window.orderBy(F.col("changes").desc(), F.col(key).asc())
    return top.select(F.row_number().over(w).cast("int").alias("rank"), key, "changes")


def window_start_ms(ts_ms: Column | str, size_ms: int) -> Column:
    """Start of the fixed window holding an epoch-ms time, flooring below zero too."""
    t = F.col(ts_ms) if isinstance(ts_ms, str) else ts_ms
    return t - F.pmod(t, F.lit(size_ms).cast("bigint"))


def change_counts_per_window(df: DataFrame, size_ms: int = 2000) -> DataFrame:
    """Distinct changes per fixed window of source time and operation."""
    rows = distinct_changes(df)
    return (
        rows.groupBy(window_start_ms("__source_ts_ms", size_ms).alias("window_start_ms"), "__op")
        .agg(F.count(F.lit(1)).alias("changes"))
    )


def merge_into_state(changes: DataFrame, base: DataFrame, base_ts_ms: Column | int, key: str = "id", keep: Sequence[str] = ("phone",)) -> DataFrame:
    """Apply changes after a base copy's time onto that copy (upserts and deletes).

    The last change per key decides; ``keep`` columns come from the base row (null
    for new keys). Both sides have one row per key by the time they meet, so the
    full outer join is free of skew.
    """
    ts = F.lit(base_ts_ms) if isinstance(base_ts_ms, int) else base_ts_ms
    later = changes.where(F.col("__source_ts_ms").isNotNull() & (F.col("__source_ts_ms") > ts))
    last = latest_per_key(later, key).select(
        key,
        F.struct(*[F.col(c) for c in TEXT_COLUMNS], F.col("__op")).alias("__chg"),
    )
    b = base.select(key, F.struct(*[F.col(c) for c in (*TEXT_COLUMNS, *keep)]).alias("__base"))
    j = b.join(last, key, "full_outer")
    has_chg = F.col("__chg").isNotNull()
    out = j.where(~(has_chg & is_delete(F.col("__chg.__op")))).where(has_chg | F.col("__base").isNotNull())
    return out.select(
        key,
        *[F.when(has_chg, F.col(f"__chg.{c}")).otherwise(F.col(f"__base.{c}")).alias(c) for c in TEXT_COLUMNS],
        *[F.col(f"__base.{c}").alias(c) for c in keep],
    )


def reconcile(state_df: DataFrame, version_df: DataFrame, key: str = "id") -> DataFrame:
    """Every key where rebuilt state and a table copy disagree."""
    s = state_df.select(key, F.struct(*TEXT_COLUMNS).alias("s"))
    v = version_df.select(key, F.struct(*TEXT_COLUMNS).alias("v"))
    j = s.join(v, key, "full_outer")
    differ = F.lit(False)
    for c in TEXT_COLUMNS:
        differ = differ | ~F.col(f"s.{c}").eqNullSafe(F.col(f"v.{c}"))
    status = (
        F.when(F.col("v").isNull(), F.lit("only_in_state"))
        .when(F.col("s").isNull(), F.lit("only_in_version"))
        .when(differ, F.lit("different"))
    )
    return j.withColumn("status", status).where(F.col("status").isNotNull()).select(
        key, "status", F.col("s.email").alias("state_email"), F.col("v.email").alias("version_email")
    )


def snapshot_completeness(changelog: DataFrame, version_df: DataFrame, key: str = "id") -> DataFrame:
    """Keys in exactly one of: the changelog's snapshot rows, the table copy."""
    snap = changelog.where((F.col("__op") == "r") & F.col(key).isNotNull()).select(key).distinct().withColumn("__in_snap", F.lit(True))
    ver = version_df.select(key).distinct().withColumn("__in_ver", F.lit(True))
    j = snap.join(ver, key, "full_outer")
    status = F.when(F.col("__in_snap").isNull(), F.lit("missing_snapshot")).when(F.col("__in_ver").isNull(), F.lit("extra_snapshot"))
    return j.withColumn("status", status).where(F.col("status").isNotNull()).select(key, "status")


def dedup_changes(df: DataFrame) -> DataFrame:
    """Distinct rows over the seven changelog columns (null equals null)."""
    return distinct_changes(df)

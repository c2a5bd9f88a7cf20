"""Ordered per-key operations (previous row, next row, running max) that tolerate hot keys.

``Window.partitionBy(key)`` puts every row of a key into one task, so one key that
holds a third of the data would stall a job on one executor. Here all rows are cut
into ranges of similar row counts, whatever their keys:

1. A range shuffle over the key and the order columns takes its boundaries from a
   sample of the rows, so a busy key spans many ranges and small keys share one. The
   ranges are written once, which fixes each row's range for all later steps.
2. Window functions run per (range, key), so no task holds more than a range of a key.
3. Only the first and the last key of a range can go on in its neighbours. For these,
   at most two for each range, a summary (first and last row, maximum, last non-null
   value) gives what flows in from the ranges before and after.

Equal order values keep an arbitrary but fixed order, so callers make the order
columns unique within a key where that matters.
"""

from __future__ import annotations

from typing import Sequence

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from tidemark.session import run_dir

RANGE = "__range"


def in_ranges(df: DataFrame, columns: Sequence[str]) -> DataFrame:
    """``df`` in order of ``columns``, cut into ranges of similar row counts numbered by ``__range``.

    There are as many ranges as the session has shuffle partitions.
    """
    spark = df.sparkSession
    ranges = int(spark.conf.get("spark.sql.shuffle.partitions"))
    path = run_dir(spark, "ranges")
    df.repartitionByRange(ranges, *columns).withColumn(RANGE, F.spark_partition_id()).write.parquet(path)
    return spark.read.parquet(path)


def ordered_neighbors(
    df: DataFrame,
    group_cols: Sequence[str],
    order_cols: Sequence[str],
    prev_cols: Sequence[str] = (),
    next_cols: Sequence[str] = (),
    prior_max_cols: Sequence[str] = (),
    prior_last_cols: Sequence[str] = (),
) -> DataFrame:
    """Add neighbour columns computed in (group, order) order within each group.

    * ``prev_<c>``: c of the previous row of the group (null for the first row)
    * ``next_<c>``: c of the next row of the group (null for the last row)
    * ``prior_max_<c>``: max of c over the group's earlier rows
    * ``prior_last_<c>``: last non-null c over the group's earlier rows
    * ``__has_prev`` / ``__has_next``: whether such a row exists
    """
    group_cols = list(group_cols)
    order_cols = list(order_cols)
    ranged = in_ranges(df, [*group_cols, *order_cols])

    part = [*group_cols, RANGE]
    w = Window.partitionBy(*part).orderBy(*order_cols)
    whole = w.rowsBetween(Window.unboundedPreceding, Window.unboundedFollowing)
    prior = w.rowsBetween(Window.unboundedPreceding, -1)
    local = ranged.select(
        "*",
        F.row_number().over(w).alias("__rn"),
        F.count(F.lit(1)).over(whole).alias("__cnt"),
        *[F.lag(c).over(w).alias(f"prev_{c}") for c in prev_cols],
        *[F.lead(c).over(w).alias(f"next_{c}") for c in next_cols],
        *[F.max(c).over(prior).alias(f"prior_max_{c}") for c in prior_max_cols],
        *[F.last(c, ignorenulls=True).over(prior).alias(f"prior_last_{c}") for c in prior_last_cols],
    )

    # The outer keys of each range; their table has one row for each range.
    key = F.struct(*[F.col(c) for c in group_cols])
    outer = ranged.groupBy(RANGE).agg(F.min(key).alias("__low"), F.max(key).alias("__high"))
    edges = ranged.join(F.broadcast(outer), RANGE).where(key.eqNullSafe(F.col("__low")) | key.eqNullSafe(F.col("__high")))
    okey = F.struct(*[F.col(c) for c in order_cols])
    edge_cols = sorted(set(prev_cols) | set(next_cols))
    aggs = [F.min(okey).alias("__omin")]
    if edge_cols:
        aggs.append(F.min(F.struct(okey.alias("__ord"), *[F.col(c).alias(c) for c in edge_cols])).alias("__first"))
        aggs.append(F.max(F.struct(okey.alias("__ord"), *[F.col(c).alias(c) for c in edge_cols])).alias("__last"))
    aggs += [F.max(c).alias(f"__pmax_{c}") for c in prior_max_cols]
    aggs += [
        F.max(F.when(F.col(c).isNotNull(), F.struct(okey.alias("__ord"), F.col(c).alias("v")))).alias(f"__plastnn_{c}")
        for c in prior_last_cols
    ]
    pieces = edges.groupBy(*part).agg(*aggs)

    pw = Window.partitionBy(*group_cols).orderBy(RANGE)
    pprior = pw.rowsBetween(Window.unboundedPreceding, -1)
    carries = pieces.select(
        *part,
        F.lag(RANGE).over(pw).isNotNull().alias("__carry_has_prev"),
        F.lead(RANGE).over(pw).isNotNull().alias("__carry_has_next"),
        *[F.lag(F.col("__last")[c]).over(pw).alias(f"__carry_prev_{c}") for c in prev_cols],
        *[F.lead(F.col("__first")[c]).over(pw).alias(f"__carry_next_{c}") for c in next_cols],
        *[F.max(f"__pmax_{c}").over(pprior).alias(f"__carry_max_{c}") for c in prior_max_cols],
        *[F.last(F.col(f"__plastnn_{c}")["v"], ignorenulls=True).over(pprior).alias(f"__carry_last_{c}") for c in prior_last_cols],
    )

    cond = [F.col(c).eqNullSafe(F.col(f"__c_{c}")) for c in part]
    renamed = carries.select(*[F.col(c).alias(f"__c_{c}") for c in part], *[c for c in carries.columns if c not in part])
    # At most two rows for each range.
    joined = local.join(F.broadcast(renamed), cond, "left")
    first = F.col("__rn") == 1
    last = F.col("__rn") == F.col("__cnt")
    has_prev_piece = F.coalesce(F.col("__carry_has_prev"), F.lit(False))
    has_next_piece = F.coalesce(F.col("__carry_has_next"), F.lit(False))
    return joined.select(
        *df.columns,
        *[F.when(first & has_prev_piece, F.col(f"__carry_prev_{c}")).otherwise(F.col(f"prev_{c}")).alias(f"prev_{c}") for c in prev_cols],
        *[F.when(last & has_next_piece, F.col(f"__carry_next_{c}")).otherwise(F.col(f"next_{c}")).alias(f"next_{c}") for c in next_cols],
        *[F.greatest(F.col(f"prior_max_{c}"), F.col(f"__carry_max_{c}")).alias(f"prior_max_{c}") for c in prior_max_cols],
        *[F.coalesce(F.col(f"prior_last_{c}"), F.col(f"__carry_last_{c}")).alias(f"prior_last_{c}") for c in prior_last_cols],
        ((~first) | has_prev_piece).alias("__has_prev"),
        ((~last) | has_next_piece).alias("__has_next"),
    )


def prior_sums(df: DataFrame, group_cols: Sequence[str], order_cols: Sequence[str], weight: str, name: str) -> DataFrame:
    """Add ``name``, the sum of ``weight`` over the group's earlier rows (0 for the first one).

    With a weight of 1 this numbers each group's rows from 0 without gaps. Rows of weight 0
    learn how many rows stand before them without being counted.
    """
    part = [*group_cols, RANGE]
    ranged = in_ranges(df, [*group_cols, *order_cols])
    earlier = Window.partitionBy(*part).orderBy(*order_cols).rowsBetween(Window.unboundedPreceding, -1)
    before = Window.partitionBy(*group_cols).orderBy(RANGE).rowsBetween(Window.unboundedPreceding, -1)
    # What flows into a range: one row for each range that goes on with its predecessor's group.
    carried = (ranged.groupBy(*part).agg(F.sum(weight).alias("__sum"))
               .select(*[F.col(c).alias(f"__c_{c}") for c in part], F.sum("__sum").over(before).alias("__carried")).where("__carried is not null"))
    same = [F.col(c).eqNullSafe(F.col(f"__c_{c}")) for c in part]
    return ranged.join(F.broadcast(carried), same, "left").select(
        *df.columns, (F.coalesce(F.sum(weight).over(earlier), F.lit(0)) + F.coalesce("__carried", F.lit(0))).alias(name))

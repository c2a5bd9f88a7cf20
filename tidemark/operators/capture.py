"""Change events derived from table copies: the initial snapshot and a diff of two versions.

A capture connector reads the database log; where only table copies exist, the
same envelopes come from a snapshot (every row as an 'r' event) and from a full
outer join of two versions on the key (creates, updates, deletes, and a
tombstone per delete). Comparison is exact and null-safe on every column.
"""

from __future__ import annotations

from typing import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

CUSTOMER_COLUMNS = ("id", "first_name", "last_name", "email", "phone")


def _image(prefix: str, columns: Sequence[str]) -> Column:
    return F.struct(*[F.col(f"{prefix}{c}").alias(c) for c in columns])


def snapshot(df: DataFrame, columns: Sequence[str] = CUSTOMER_COLUMNS, key: str = "id", lsn: int = 0, ts_col: str = "taken_at") -> DataFrame:
    """One 'r' event per row: before null, after the row, ts_ms the copy time."""
    after = F.struct(*[F.col(c).alias(c) for c in columns])
    return df.select(
        F.col(key).alias(key),
        F.lit("r").alias("op"),
        F.lit(None).cast(after_type(df, columns)).alias("before"),
        after.alias("after"),
        F.unix_millis(F.col(ts_col)).alias("ts_ms"),
        F.lit(lsn).cast("bigint").alias("lsn"),
    )


def after_type(df: DataFrame, columns: Sequence[str]) -> T.StructType:
    """Struct type of a row image built from the given columns."""
    return T.StructType([T.StructField(c, df.schema[c].dataType, True) for c in columns])


def diff(
    old: DataFrame,
    new: DataFrame,
    columns: Sequence[str] = CUSTOMER_COLUMNS,
    key: str = "id",
    ts_ms: Column | int | None = None,
    lsn: int = 0,
    tombstones: bool = True,
) -> DataFrame:
    """Create, update and delete events between two versions keyed by ``key``.

    Both sides have one row per key, so the full outer join is balanced. Each delete
    is followed by a tombstone row (op, before and after null, tombstone true)
    carrying the same time and position.
    """
    o = old.select(*[F.col(c).alias(f"o_{c}") for c in columns])
    n = new.select(*[F.col(c).alias(f"n_{c}") for c in columns])
    j = o.join(n, F.col(f"o_{key}") == F.col(f"n_{key}"), "full_outer")
    in_old = F.col(f"o_{key}").isNotNull()
    in_new = F.col(f"n_{key}").isNotNull()
    same = F.lit(True)
    for c in columns:
        same = same & F.col(f"o_{c}").eqNullSafe(F.col(f"n_{c}"))
    op = F.when(in_new & ~in_old, "c").when(in_old & ~in_new, "d").when(~same, "u")
    ts = F.lit(ts_ms) if isinstance(ts_ms, int) or ts_ms is None else ts_ms
    events = j.withColumn("op", op).where(F.col("op").isNotNull()).select(
        F.coalesce(F.col(f"n_{key}"), F.col(f"o_{key}")).alias(key),
        F.lit(False).alias("tombstone"),
        "op",
        F.when(in_old & (F.col("op") != "c"), _image("o_", columns)).alias("before"),
        F.when(in_new & (F.col("op") != "d"), _image("n_", columns)).alias("after"),
        ts.cast("bigint").alias("ts_ms"),
        F.lit(lsn).cast("bigint").alias("lsn"),
    )
    if not tombstones:
        return events
    tomb = events.where(F.col("op") == "d").select(
        key,
        F.lit(True).alias("tombstone"),
        F.lit(None).cast("string").alias("op"),
        F.lit(None).cast(events.schema["before"].dataType).alias("before"),
        F.lit(None).cast(events.schema["after"].dataType).alias("after"),
        "ts_ms",
        "lsn",
    )
    return events.unionByName(tomb)


def to_envelopes(events: DataFrame, server: str, schema: str, table: str, key: str = "id") -> DataFrame:
    """Shape events as connector envelopes: key struct and value struct (null for tombstones)."""
    source = F.struct(
        F.lit(server).alias("name"),
        F.lit(schema).alias("schema"),
        F.lit(table).alias("table"),
        F.col("ts_ms").alias("ts_ms"),
        F.col("lsn").alias("lsn"),
    )
    value = F.struct(
        F.col("before").alias("before"), F.col("after").alias("after"), source.alias("source"),
        F.col("op").alias("op"), F.col("ts_ms").alias("ts_ms"),
    )
    is_tomb = F.col("tombstone") if "tombstone" in events.columns else F.lit(False)
    return events.select(
        F.struct(F.col(key).alias(key)).alias("key"),
        F.when(~is_tomb, value).alias("value"),
    )

"""Latency statistics and sketches over the changelog and decoded topics.

Exact statistics are plain grouped aggregates. The approximate ones bound their
memory per group independently of the data: quantiles use Spark's Greenwald-Khanna
``percentile_approx``, distinct counts its HyperLogLog++ ``approx_count_distinct``,
and heavy hitters a Misra-Gries summary computed per partition and merged by a
grouped sum.
"""

from __future__ import annotations

from typing import Iterator

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tidemark.operators.topics import hour_start
from tidemark.session import shared_root


def latency_ms(ts_col: str = "timestamp", source_ts_col: str = "__source_ts_ms"):
    """Message time in epoch ms minus the change's source time in ms."""
    return F.unix_millis(F.col(ts_col)) - F.col(source_ts_col)


def latency_stats(decoded: DataFrame) -> DataFrame:
    """Per hour: count, min, max and mean commit-to-topic latency."""
    rows = decoded.where(F.col("__source_ts_ms").isNotNull()).select(
        hour_start().alias("hour_start"), latency_ms().alias("latency_ms")
    )
    return rows.groupBy("hour_start").agg(
        F.count(F.lit(1)).alias("messages"),
        F.min("latency_ms").alias("min_ms"),
        F.max("latency_ms").alias("max_ms"),
        F.avg("latency_ms").alias("avg_ms"),
    )


def latency_quantiles(decoded: DataFrame, accuracy: int = 10_000) -> DataFrame:
    """Per-hour p50, p95 and p99 with rank error about 1/accuracy; values come from the data."""
    rows = decoded.where(F.col("__source_ts_ms").isNotNull()).select(
        hour_start().alias("hour_start"), latency_ms().alias("latency_ms")
    )
    q = rows.groupBy("hour_start").agg(
        F.count(F.lit(1)).alias("messages"),
        F.percentile_approx("latency_ms", [0.5, 0.95, 0.99], accuracy).alias("__q"),
    )
    return q.select(
        "hour_start", "messages",
        F.col("__q")[0].cast("bigint").alias("p50_ms"),
        F.col("__q")[1].cast("bigint").alias("p95_ms"),
        F.col("__q")[2].cast("bigint").alias("p99_ms"),
    )


def approx_distinct_per_hour(df: DataFrame, key: str = "id", ts_ms: str = "__source_ts_ms", rsd: float = 0.01) -> DataFrame:
    """Rows and an HLL++ estimate of distinct keys per hour (never above the row count)."""
    rows = df.where(F.col(ts_ms).isNotNull() & F.col(key).isNotNull())
    hour = (F.col(ts_ms) - F.pmod(F.col(ts_ms), F.lit(3_600_000))).alias("hour_start_ms")
    g = rows.groupBy(hour).agg(
        F.count(F.lit(1)).alias("rows"), F.approx_count_distinct(key, rsd).alias("__est")
    )
    return g.select("hour_start_ms", "rows", F.least(F.col("__est"), F.col("rows")).alias("distinct_ids"))


def _prune(keys: np.ndarray, counts: np.ndarray, counters: int):
    """Keep at most ``counters`` keys by subtracting the (counters+1)-th largest count.

    This is the merge step of Misra-Gries summaries: every estimate drops by at
    most n / (counters + 1), and summaries merged this way keep that bound.
    """
    if len(keys) <= counters:
        return keys, counts
    cut = np.partition(counts, len(counts) - counters - 1)[len(counts) - counters - 1]
    keep = counts > cut
    return keys[keep], counts[keep] - cut


def _misra_gries(counters: int):
    def summarise(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        keys = np.zeros(0, dtype=np.int64)
        counts = np.zeros(0, dtype=np.int64)
        seen = 0
        for b in batches:
            k = b["k"].to_numpy(dtype=np.int64)
            seen += len(k)
            u, c = np.unique(k, return_counts=True)
            merged, inverse = np.unique(np.concatenate([keys, u]), return_inverse=True)
            sums = np.bincount(inverse, weights=np.concatenate([counts, c]), minlength=len(merged)).astype(np.int64)
            keys, counts = _prune(merged, sums, counters)
        if seen:
            # The partition's row count travels under the null key, which no counted row has.
            yield pd.DataFrame({
                "k": pd.array([*keys.tolist(), None], dtype="Int64"),
                "c": np.append(counts, seen).astype(np.int64),
            })

    return summarise


def heavy_hitters(df: DataFrame, key: str = "id", min_share: float = 0.01, error_share: float = 0.0005) -> DataFrame:
    """Keys holding at least ``min_share`` of rows, with counts within ``error_share`` of N.

    One pass over the data: each partition builds a Misra-Gries summary of at most
    1/error_share counters and counts its rows, and the summaries are merged by a
    grouped sum, so the shuffle carries summaries rather than one row per key.
    Each merged count is at most N*error_share below the true count, so keys are
    reported when their estimate reaches min_share - error_share of N, the row
    count.
    """
    counters = int(np.ceil(1.0 / error_share))
    rows = df.where(F.col(key).isNotNull()).select(F.col(key).cast("bigint").alias("k"))
    summ = rows.mapInPandas(_misra_gries(counters), "k long, c long")
    # The merged summaries hold at most `counters` rows per input partition; they
    # are written once with a reliable checkpoint so that reading N back does not
    # run the pass over the data a second time.
    shared_root(df.sparkSession)
    merged = summ.groupBy("k").agg(F.sum("c").alias("c")).checkpoint(eager=True)
    total_row = merged.where(F.col("k").isNull()).select("c").first()
    total = 0 if total_row is None else int(total_row[0])
    thresh = F.lit((min_share - error_share) * total)
    return merged.where(F.col("k").isNotNull() & (F.col("c") > 0) & (F.col("c") >= thresh)).select(
        F.col("k").alias(key), F.col("c").alias("approx_changes")
    )

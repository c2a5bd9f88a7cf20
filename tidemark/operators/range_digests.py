"""Find which ranges of keys differ between two copies of a table, without moving equal rows.

Successive copies of a table are mostly equal, yet a full join shuffles all their rows. Here
each copy is read once and reduced to digests, one for each range of neighbouring keys. The
digests are rolled up to wide ranges and compared; narrower ones are compared only inside the
wide ranges that differ. What is left names the few ranges whose rows need a join.

The digests of a copy can be kept, so the next copy is compared with them and only the new one
is read whole. Integer keys are ranged by value, others by hash. Rows without a key belong to no
range. Two different ranges pass as equal only if their row counts, hash sums and the XOR of
a second hash all agree by chance.
"""

from __future__ import annotations

from typing import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

from tidemark.session import run_dir

#: A digest covers 2**KEY_BITS neighbouring keys.
KEY_BITS = 8
#: Digests are compared in groups of 2**n neighbours, for each n in turn.
LEVELS = (16, 8, 0)


def key_range(rows: DataFrame, key: str) -> Column:
    """The number of the range that a row's key lies in."""
    whole = isinstance(rows.schema[key].dataType, T.IntegralType)
    return F.shiftright(F.col(key).cast("long") if whole else F.xxhash64(key), KEY_BITS)


def range_digests(rows: DataFrame, columns: Sequence[str], key: str) -> DataFrame:
    """One row for each range of keys: range, n, total, mixed."""
    # A hash skips nulls, so their places are hashed as well.
    nulls = F.concat(*[F.col(c).isNull().cast("int").cast("string") for c in columns])
    digest = lambda seed: F.xxhash64(F.lit(seed), nulls, *columns)
    return rows.where(F.col(key).isNotNull()).groupBy(key_range(rows, key).alias("range")).agg(
        F.count(F.lit(1)).alias("n"), F.sum(digest(1).cast("decimal(20,0)")).cast("decimal(38,0)").alias("total"), F.bit_xor(digest(2)).alias("mixed"))


def differing_ranges(old: DataFrame, new: DataFrame) -> DataFrame:
    """The ranges (``range``) whose digests differ or that only one side has.

    Both sides are read once a level, so they should be stored tables.
    """
    spark = old.sparkSession
    found, wider = None, 0
    for bits in LEVELS:
        sides = []
        for side in (old, new):
            if found is not None:
                near = found.select(F.col("range").alias("__wide"))
                side = side.join(near, F.shiftright("range", wider) == F.col("__wide"), "left_semi")
            sides.append(side.groupBy(F.shiftright("range", bits).alias("range")).agg(
                F.struct(F.sum("n"), F.sum("total"), F.bit_xor("mixed")).alias("digest")))
        a, b = sides
        differs = ~F.col("a.digest").eqNullSafe(F.col("b.digest"))
        path = run_dir(spark, "differing_ranges")
        a.alias("a").join(b.alias("b"), "range", "full_outer").where(differs).select("range").write.parquet(path)
        found, wider = spark.read.parquet(path), bits
    return found


def in_key_ranges(rows: DataFrame, ranges: DataFrame, key: str) -> DataFrame:
    """The rows whose keys lie in ``ranges``, a stored table; Spark sends it to all tasks if it is small."""
    return rows.join(ranges.select(F.col("range").alias("__range")), key_range(rows, key) == F.col("__range"), "left_semi")

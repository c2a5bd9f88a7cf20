"""Comparing table copies by digests of key ranges finds the same changes as a full join."""

import pytest
from pyspark.sql import functions as F

from tidemark.operators import capture
from tidemark.operators.range_digests import differing_ranges, in_key_ranges, range_digests
from tidemark.plans import envelopes

from helpers import diff, spark_rows

COLUMNS = ("id", "name", "city")


def stored(df, path):
    df.write.parquet(str(path))
    return df.sparkSession.read.parquet(str(path))


@pytest.mark.parametrize("kind", ["long", "string"])
def test_only_changed_ranges_are_joined(spark, tmp_path, kind):
    base = spark.range(-3000, 200_000, 7).select(F.col("id").cast(kind), F.lit("a").alias("name"), F.lit(None).cast("string").alias("city"))
    # One row has its null in another column, one is new, one is gone.
    swapped = F.col("id") == F.lit(4000).cast(kind)
    new = base.where(F.col("id") != F.lit(-3000).cast(kind)).select(
        "id", F.when(~swapped, F.col("name")).alias("name"), F.when(swapped, F.lit("a")).alias("city"))
    new = new.unionByName(spark.createDataFrame([(10**12, "b", "c")], "id long, name string, city string").withColumn("id", F.col("id").cast(kind)))
    sides = [stored(range_digests(x, COLUMNS, "id"), tmp_path / f"{i}") for i, x in enumerate((base, new))]
    found = differing_ranges(*sides)
    assert found.count() == 3 and found.distinct().count() == 3
    near = [in_key_ranges(x, found, "id") for x in (base, new)]
    assert near[0].count() < 200
    changes, whole = (spark_rows(capture.diff(a, b, COLUMNS)) for a, b in (near, (base, new)))
    assert changes == whole and sum(whole.values()) == 4
    assert differing_ranges(sides[0], sides[0]).count() == 0
    assert differing_ranges(sides[0].limit(0), sides[0]).count() == sides[0].count()


def test_successive_versions_match_full_diffs(spark, sf001, tmp_path):
    out = str(tmp_path / "digests")
    found = envelopes.successive_version_diffs(spark, sf001, out)
    for version in (2, 3):
        mine = spark_rows(found.where(F.col("version") == version).drop("version"))
        full = spark_rows(envelopes.version_diff(spark, sf001, version - 1, version))
        assert mine == full and full, diff(mine, full)
    # A second run takes the digests that the first one kept.
    assert spark_rows(envelopes.successive_version_diffs(spark, sf001, out)) == spark_rows(found)

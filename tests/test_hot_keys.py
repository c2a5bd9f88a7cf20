"""Ordered per-key jobs give the same rows when keys are split over many ranges."""

import pytest
from pyspark.sql import Row

from helpers import diff, duck_rows, spark_rows
from tidemark.operators import changelog as cl
from tidemark.operators import topics
from tidemark.operators.sequence import RANGE, in_ranges
from tidemark.plans.reference_sql import CHECKED_JOBS

SEQUENCE_JOBS = ["version_history", "recreated_keys", "lsn_order_violations", "offset_gaps",
                 "late_messages", "offset_rewinds", "before_image_breaks"]


@pytest.fixture()
def many_ranges(spark):
    before = spark.conf.get("spark.sql.shuffle.partitions")
    spark.conf.set("spark.sql.shuffle.partitions", "40")
    yield
    spark.conf.set("spark.sql.shuffle.partitions", before)


@pytest.mark.parametrize("name", SEQUENCE_JOBS)
def test_split_hot_keys_match_reference(spark, sf001, many_ranges, name):
    job, sql = CHECKED_JOBS[name]
    got = spark_rows(job(spark, sf001))
    want = duck_rows(sf001, sql)
    assert got == want, diff(got, want)


def test_late_messages_with_short_delay(spark, sf001, many_ranges):
    from tidemark.plans.topic_jobs import LATE_MESSAGES_SQL, late_messages

    got = spark_rows(late_messages(spark, sf001, delay_ms=5_000))
    want = duck_rows(sf001, LATE_MESSAGES_SQL.replace("> 60000000", "> 5000000"))
    assert got == want and sum(want.values()) > 0


def test_lsn_order_violations_on_made_up_rows(spark):
    # Made-up changes: key 1 goes back in time at lsn 30 and again at 50 (ties at 40 excluded).
    rows = [
        Row(id=1, first_name="a", last_name="b", email="e", __op="c", __source_ts_ms=100, __lsn=10),
        Row(id=1, first_name="a", last_name="b", email="e", __op="u", __source_ts_ms=300, __lsn=20),
        Row(id=1, first_name="a", last_name="b", email="f", __op="u", __source_ts_ms=200, __lsn=30),
        Row(id=1, first_name="a", last_name="b", email="g", __op="u", __source_ts_ms=400, __lsn=40),
        Row(id=1, first_name="a", last_name="b", email="h", __op="u", __source_ts_ms=350, __lsn=40),
        Row(id=1, first_name="a", last_name="b", email="h", __op="d", __source_ts_ms=310, __lsn=50),
        Row(id=2, first_name="x", last_name="y", email="z", __op="c", __source_ts_ms=None, __lsn=5),
    ]
    df = spark.createDataFrame(rows)
    got = sorted(tuple(r) for r in cl.lsn_order_violations(df).collect())
    assert got == [(1, 30, 200, 300), (1, 50, 310, 400)]


def test_offset_gaps_on_made_up_rows(spark, many_ranges):
    # Made-up positions with gaps 3-4 and 7-9 in partition 0, and a repeated row.
    pos = [0, 1, 2, 5, 6, 10, 10] + list(range(100, 200))
    rows = [Row(topic="t", partition=0, offset=o) for o in pos] + [Row(topic="t", partition=1, offset=7)]
    got = sorted(tuple(r) for r in topics.offset_gaps(spark.createDataFrame(rows)).collect())
    assert got == [("t", 0, 3, 4, 2), ("t", 0, 7, 9, 3), ("t", 0, 11, 99, 89)]


def test_an_outlying_position_does_not_unbalance_ranges(spark, many_ranges):
    # Made-up positions: one key, evenly spaced but for a single far one.
    df = spark.range(20_000).selectExpr("'k' AS g", "if(id = 19999, 1000000000000, id) AS o")
    sizes = [r["count"] for r in in_ranges(df, ["g", "o"]).groupBy(RANGE).count().collect()]
    assert max(sizes) <= 2 * 20_000 / 40


def test_operator_matches_plain_windows(spark, many_ranges):
    import random

    from pyspark.sql import Window
    from pyspark.sql import functions as F

    from tidemark.operators.sequence import ordered_neighbors

    # Made-up rows: key 'a' holds about 40% of them, some keys and values are null.
    rnd = random.Random(7)
    rows = [(rnd.choice(["a"] * 4 + ["b", "c", None]), i, rnd.choice([None, rnd.randint(0, 99)])) for i in range(1500)]
    df = spark.createDataFrame(rows, "g string, o int, v int")
    got = ordered_neighbors(df, ["g"], ["o"], prev_cols=["v"], next_cols=["v"], prior_max_cols=["v"],
                            prior_last_cols=["v"])
    w = Window.partitionBy("g").orderBy("o")
    before = w.rowsBetween(Window.unboundedPreceding, -1)
    want = df.select(
        "*", F.lag("v").over(w).alias("prev_v"), F.lead("v").over(w).alias("next_v"),
        F.max("v").over(before).alias("prior_max_v"), F.last("v", True).over(before).alias("prior_last_v"),
        F.lag("o").over(w).isNotNull().alias("__has_prev"), F.lead("o").over(w).isNotNull().alias("__has_next"),
    )
    cols = ["g", "o", "v", "prev_v", "next_v", "prior_max_v", "prior_last_v", "__has_prev", "__has_next"]
    key = lambda r: (r[0] is None, r[0] or "", r[1])
    assert sorted(map(tuple, got.select(cols).collect()), key=key) == sorted(map(tuple, want.select(cols).collect()), key=key)

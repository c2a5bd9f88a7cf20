"""Mix sources to target weights by weighted fair queueing, without moving any text.

Each document of a source gets a place in a fixed shuffle and, from the tokens before
it, a virtual finish time: the source's cumulative tokens divided by its target. Taking
documents by finish time serves all sources at rates in proportion to their targets, and
the mix ends where the total budget is used up. A source whose target exceeds its size
is served a second time around. Since every source is served in its own order, the whole
mix is told by one row for each source: how often all of it is taken, and up to which
place once more.

Null texts have size 0; null sources form one source, last in order. Rows with the same
document id share a place and are taken together. Sources of size 0 have target 0. Equal
finish times are taken or left together. An
empty table gives an empty mix.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from tidemark.session import run_dir

#: Source weights, in the order of the sources' names and repeating.
WEIGHTS = (5, 2, 1)
#: Tokens of the mix for each token of the input.
SHARE = 1.5
#: Times a source may be taken at most.
MOST_COPIES = 2
#: Documents in one piece of a source's shuffle, about.
PIECE_ROWS = 20_000
#: Slices into which virtual time is cut at once while the end of the mix is sought.
TIME_SLICES = 4096


def word_count(text: Column) -> Column:
    """Words of a text: runs of characters other than space, tab and line ends. Null: 0."""
    return F.coalesce(F.regexp_count(text, F.lit(r"[^\x20\x09-\x0D]+")), F.lit(0)).cast("long")


def targets(sizes: DataFrame, weights=WEIGHTS, share: float = SHARE, most_copies: int = MOST_COPIES) -> DataFrame:
    """Each source's token target: source, source_size, target.

    ``share`` of all tokens is dealt by weight. No target exceeds ``most_copies`` times its
    source; the excess goes to the others by weight. Sources that reach their limit are
    those with the lowest limit for their weight, so with sources in that order, the level
    (tokens for one unit of weight) is found from running sums.
    """
    sources = sizes.groupBy("source").agg(F.sum("size").alias("source_size"))
    everything = Window.partitionBy()
    by_name = Window.orderBy(F.col("source").asc_nulls_last())
    turn = (F.row_number().over(by_name) - 1) % len(weights)
    weighed = sources.select(
        "source", "source_size",
        F.element_at(F.array(*[F.lit(float(w)) for w in weights]), (turn + 1).cast("int")).alias("weight"),
        (F.lit(float(most_copies)) * F.col("source_size")).alias("limit"),
    )
    filling = Window.orderBy(F.col("limit") / F.col("weight"), F.col("source").asc_nulls_last())
    earlier = filling.rowsBetween(Window.unboundedPreceding, -1)
    budget = F.lit(min(share, float(most_copies))) * F.sum("source_size").over(everything)
    rest = F.sum("weight").over(everything) - F.coalesce(F.sum("weight").over(earlier), F.lit(0.0))
    level = (budget - F.coalesce(F.sum("limit").over(earlier), F.lit(0.0))) / rest
    levelled = weighed.withColumn("level", level).withColumn("fits", F.col("limit") / F.col("weight") >= F.col("level"))
    # The first source that stays below its limit sets the level for itself and all after it.
    final = F.min(F.when(F.col("fits"), F.struct(F.col("limit") / F.col("weight"), "level"))).over(everything)["level"]
    return levelled.select(
        "source", "source_size",
        F.least(F.col("limit"), F.coalesce(final * F.col("weight"), F.col("limit"))).alias("target"),
    )


def place(doc_id: Column, seed: int) -> Column:
    """A document's place in the shuffle of its source."""
    return F.xxhash64(F.lit(seed), doc_id)


def _end_of_mix(queue: DataFrame, budget: float | None) -> float | None:
    """The first finish time with which the queue passes the budget, or None if it stays within it.

    Virtual time is cut into slices, then the slice in which the budget is passed is cut
    again, until a single finish time is left. So no task ever sorts a slice's documents.
    """
    low, high = queue.agg(F.min("finish"), F.max("finish")).first()
    before = 0
    while low is not None:
        number = F.floor((F.col("finish") - low) / ((high - low) or 1.0) * TIME_SLICES)
        slices = (queue.filter(F.col("finish").between(low, high)).groupBy(number.alias("slice"))
                  .agg(F.sum("size").alias("n"), F.min("finish").alias("low"), F.max("finish").alias("high")))
        running = slices.select("low", "high", "n", (F.sum("n").over(Window.orderBy("slice")) + before).alias("upto"))
        last = running.filter(F.col("upto") > budget + 0.5).orderBy("upto").first()
        if last is None:
            return None
        low, high, before = last["low"], last["high"], last["upto"] - last["n"]
        if low == high:
            return low
    return None


def mixing_plan(docs: DataFrame, seed: int = 17, **shares) -> DataFrame:
    """One row for each source: source, source_size, target, full_copies, last_place.

    ``docs`` has doc_id, source and size. All of a source is taken ``full_copies`` times, and
    documents up to ``last_place`` once more. Running sums are taken in two steps, over pieces
    of the shuffle and inside them, so a source of any size is spread over many tasks.
    """
    spark = docs.sparkSession
    goals = targets(docs, **shares)
    path = run_dir(spark, "mix_targets")
    goals.write.parquet(path)
    goals = spark.read.parquet(path)
    rows = docs.groupBy().agg(F.count("*").alias("n")).first()["n"]
    pieces = max(1, rows // PIECE_ROWS)
    placed = docs.filter("size > 0").select("source", "size", place(F.col("doc_id"), seed).alias("place"))
    piece = F.floor((F.col("place") / F.lit(2.0 ** 64) + 0.5) * pieces)
    placed = placed.withColumn("piece", piece)
    before = Window.partitionBy("source").orderBy("piece").rowsBetween(Window.unboundedPreceding, -1)
    totals = placed.groupBy("source", "piece").agg(F.sum("size").alias("n")).select(
        F.col("source").alias("s"), F.col("piece").alias("p"), F.coalesce(F.sum("n").over(before), F.lit(0)).alias("earlier"))
    inside = Window.partitionBy("source", "piece").orderBy("place").rangeBetween(Window.unboundedPreceding, 0)
    served = (placed.withColumn("served", F.sum("size").over(inside))
              .join(totals, F.col("source").eqNullSafe(F.col("s")) & (F.col("piece") == F.col("p")))
              .select("source", "size", "place", (F.col("served") + F.col("earlier")).alias("served")))
    most = shares.get("most_copies", MOST_COPIES)
    goal = goals.select(F.col("source").alias("s"), "source_size", "target")
    queue = (served.join(goal, F.col("source").eqNullSafe(F.col("s")))
             .withColumn("copy", F.explode(F.sequence(F.lit(0), F.lit(most - 1))))
             .select("source", "size", "place", "copy",
                     ((F.col("copy") * F.col("source_size") + F.col("served")) / F.col("target")).alias("finish")))
    path = run_dir(spark, "mix_queue")
    queue.write.parquet(path)
    queue = spark.read.parquet(path)

    budget = goals.agg(F.sum("target")).first()[0]
    end = _end_of_mix(queue, budget)
    taken = queue if end is None else queue.filter(F.col("finish") < end)
    cut = (taken.groupBy("source").agg(F.max(F.struct("copy", "place")).alias("last"))
           .select(F.col("source").alias("s"), "last"))
    return goals.join(cut, F.col("source").eqNullSafe(F.col("s")), "left").select(
        "source", "source_size", "target",
        F.coalesce(F.col("last.copy"), F.lit(0)).alias("full_copies"), F.col("last.place").alias("last_place"))


def with_copies(docs: DataFrame, plan: DataFrame, seed: int = 17) -> DataFrame:
    """``docs`` with source_size, target and copies: how often the mix takes each document.

    The plan has one row for each source; it is written first, so that Spark knows its
    size and sends it to all tasks only if it is small.
    """
    spark = docs.sparkSession
    path = run_dir(spark, "mix_plan")
    plan.write.parquet(path)
    cuts = spark.read.parquet(path).withColumnsRenamed({"source": "_source", "source_size": "_size", "target": "_target"})
    again = F.coalesce(place(F.col("doc_id"), seed) <= F.col("last_place"), F.lit(False)).cast("int")
    kept = [F.col(c) for c in docs.columns if c not in ("source_size", "target", "copies")]
    return (docs.join(cuts, F.col("source").eqNullSafe(F.col("_source")), "left")
            .select(*kept, F.col("_size").alias("source_size"), F.col("_target").alias("target"),
                    (F.col("full_copies") + again).alias("copies")))


def mixed(docs: DataFrame, seed: int = 17, **shares) -> DataFrame:
    """The mix itself: the rows of ``docs`` (doc_id, source, text), repeated as often as taken."""
    spark = docs.sparkSession
    path = run_dir(spark, "mix_sizes")
    docs.select("doc_id", "source", word_count(F.col("text")).alias("size")).write.parquet(path)
    plan = mixing_plan(spark.read.parquet(path), seed, **shares)
    # The row travels as one column, so its own names cannot clash with those of the mix.
    rows = docs.select("doc_id", "source", F.struct("*").alias("_row"))
    return (with_copies(rows, plan, seed).filter("copies > 0")
            .select("_row", F.explode(F.sequence(F.lit(1), F.col("copies")))).select("_row.*"))

"""How document filters overlap, step by step, in every order they could run in.

Filters that run one after another hide each other's work: what the first one removes, the
second never sees. The audit tells for each order and step how many documents a filter
removes there, and how many it would have removed had it come first.

Documents are judged once by all filters and counted by the set of filters they fail. Each
such set, at most 32 for a part of the corpus, is followed through the 120 orders by folds
over a constant array of orders. That gives 600 counts a set, which are summed element by
element. So the cost after the first pass doesn't depend on the number of documents.

Null texts count as empty, null sources as the empty string. A document without an id counts as
the first of its copies. Rows that repeat with the same id are counted as often as they stand there, and none of them
is a copy of the other. Labels that repeat an id count as set if one of them is. An empty
table gives no rows.
"""

from __future__ import annotations

from itertools import permutations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tidemark.session import run_dir

#: A short, B repetitive, C many capitals, D symbols, E copy of an earlier document.
FILTERS = "ABCDE"
MIN_WORDS = 200
MIN_DISTINCT_PERCENT = 50
MAX_CAPITALS_PERCENT = 2
SYMBOLS = "[#$%&*|]"
_SPACE = r"[\x20\x09-\x0D]+"


def _failed_by_text(text: Column, words: Column, different: Column) -> Column:
    """The letters of the filters that the text alone decides."""
    return F.concat(
        F.when(words < MIN_WORDS, "A").otherwise(""),
        F.when(100 * different < MIN_DISTINCT_PERCENT * words, "B").otherwise(""),
        F.when(100 * F.regexp_count(text, F.lit("[A-Z]")) > MAX_CAPITALS_PERCENT * F.length(text), "C").otherwise(""),
        F.when(text.rlike(SYMBOLS), "D").otherwise(""))


def judged(docs: DataFrame) -> DataFrame:
    """Each row of ``docs`` (doc_id, text, source) as doc_id, part and ``failed``, the letters of the filters it fails."""
    spark = docs.sparkSession
    split = docs.select("doc_id", F.coalesce("source", F.lit("")).alias("part"), F.coalesce("text", F.lit("")).alias("text")).withColumn(
        "words", F.split("text", _SPACE))
    # White space at an end of the text leaves an empty string there.
    blank = F.array_contains("words", "").cast("int")
    ends = (F.element_at("words", 1) == "").cast("int") + ((F.size("words") > 1) & (F.element_at("words", -1) == "")).cast("int")
    counted = split.select("doc_id", "part", "text", (F.size("words") - ends).alias("n"), (F.size(F.array_distinct("words")) - blank).alias("different"))
    path = run_dir(spark, "judged_documents")
    counted.select("doc_id", "part", _failed_by_text(F.col("text"), F.col("n"), F.col("different")).alias("failed"),
                   F.unhex(F.sha2("text", 256)).alias("digest")).write.parquet(path)
    rows = spark.read.parquet(path)
    # Copies are combined before they are shuffled, and the join also goes by the id, so no group of copies fills a task.
    first = rows.groupBy("digest").agg(F.min(F.struct("doc_id")).alias("first")).select(F.col("digest").alias("known"), F.col("first.doc_id").alias("first_id"))
    found = rows.join(first, (F.col("digest") == F.col("known")) & F.col("doc_id").eqNullSafe(F.col("first_id")), "left")
    return found.select("doc_id", "part", F.concat("failed", F.when(F.col("known").isNull(), "E").otherwise("")).alias("failed"))


def _followed(order: Column) -> Column:
    """What happens at each step of ``order`` to the documents of one row (failed, docs, good, toxic)."""
    nobody = F.lit(0).cast("long")

    def step(name: Column, gone: Column) -> Column:
        fails = F.contains(F.col("failed"), name)
        here = fails & ~gone
        count = lambda when, n="docs": F.when(when, F.col(n)).otherwise(nobody)
        return F.struct(
            name.alias("name"), count(~fails & ~gone).alias("kept"), count(here).alias("removed"), count(fails & gone).alias("redundant"),
            count(F.col("failed") == name).alias("unique_fails"), count(here, "good").alias("good_lost"), count(here, "toxic").alias("toxic_lost"))

    steps = "array<struct<name:string," + ",".join(f"{c}:bigint" for c in COUNTS) + ">>"
    start = F.struct(F.lit(False).alias("gone"), F.array().cast(steps).alias("steps"))
    names = F.transform(F.sequence(F.lit(1), F.length(order)), lambda i: F.substring(order, i, F.lit(1)))
    return F.aggregate(names, start, lambda a, name: F.struct(
        (a["gone"] | F.contains(F.col("failed"), name)).alias("gone"),
        F.concat(a["steps"], F.array(step(name, a["gone"]))).alias("steps")), lambda a: a["steps"])


COUNTS = ("kept", "removed", "redundant", "unique_fails", "good_lost", "toxic_lost")


def interactions(cells: DataFrame, filters: str = FILTERS) -> DataFrame:
    """One row for each part, order of ``filters`` and step.

    ``cells`` (part, failed, docs, good, toxic) counts the documents of a part that fail the same filters: all of
    them, those labelled good, and those labelled toxic.
    """
    orders = F.split(F.lit(",".join("".join(p) for p in permutations(filters))), ",")
    followed = cells.select("part", F.flatten(F.transform(orders, _followed)).alias("steps"))
    # At most 2^5 arrays in a part.
    add = lambda a, b: F.struct(a["name"].alias("name"), *[(a[c] + b[c]).alias(c) for c in COUNTS])
    merged = followed.groupBy("part").agg(F.collect_list("steps").alias("cells")).select("part", F.aggregate(
        F.slice("cells", F.lit(2), F.size("cells")), F.element_at("cells", 1), lambda a, b: F.zip_with(a, b, add)).alias("steps"))
    # A filter's removals over all orders, wherever it stands.
    removals = lambda x: F.aggregate("steps", F.lit(0).cast("long"), lambda a, s: a + F.when(s["name"] == x, s["removed"]).otherwise(0))
    ever = F.map_from_arrays(F.array(*map(F.lit, filters)), F.array(*map(removals, filters)))
    size = len(filters)
    return (merged.select("part", ever.alias("ever"), F.posexplode("steps").alias("at", "s"))
            .select("part", F.get(orders, F.floor(F.col("at") / size).cast("int")).alias("filter_order"), (F.col("at") % size + 1).cast("int").alias("step"),
                    *[F.col(f"s.{c}").alias(c) for c in COUNTS], F.element_at("ever", F.col("s.name")).alias("shapley")))


def audit(docs: DataFrame, labels: DataFrame) -> DataFrame:
    """The audit of ``docs`` (doc_id, text, source), with ``labels`` (doc_id, quality, toxic) for some of them."""
    marked = lambda c: F.max(F.coalesce(F.col(c) == 1, F.lit(False)).cast("long")).alias(c)
    marks = labels.groupBy("doc_id").agg(marked("quality"), marked("toxic"))
    cells = judged(docs).join(marks, "doc_id", "left").groupBy("part", "failed").agg(
        F.count("*").alias("docs"), F.coalesce(F.sum("quality"), F.lit(0)).alias("good"), F.coalesce(F.sum("toxic"), F.lit(0)).alias("toxic"))
    return interactions(cells)

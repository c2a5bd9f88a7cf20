"""Find benchmark passages in documents, also where single words were replaced.

Fixed masks select some of a dozen consecutive words and ignore the others. Hashes of the
selected words are joined between documents and benchmark; a replaced word spoils only
the masks that select it. Around every hit the aligned words of both sides are compared,
and the hit counts if some run of 13 aligned words agrees in at least 80 % of them.

Before the join, documents drop all hashes that a bit table of limited size rules out, so
only likely hits are shuffled. Every mask selects two neighbouring words somewhere. Such pairs have
a table of their own, and a mask is only tried where its pair is known. Words are runs of letters and digits in lower case.

Scripts written without spaces count each character as a word. A benchmark item with fewer
words than the shortest mask spans is found where all its words stand in a row. Answers such as
"yes" or "option B" would match everywhere, so items of one or two words are found only where
they are the whole text. Items of up to 12 words are always found when copied word for word,
but not with every choice of replaced words.

Null texts have no words. A document is reported once for each item, however often it repeats; repeated
document ids are reported together. Empty tables give an empty result.
"""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

#: 1: the word at this place is part of the hash.
#: With any two of 13 words replaced, some mask still fits between them.
MASKS = ("11010111", "1011001101")
#: Words compared before a hit, and from its first word on.
BEFORE = 8
ONWARD = 20
OVERLAP = 13
SIMILARITY = 0.8
#: Items of so few words only count as a whole text.
WHOLE_TEXT_WORDS = 2
#: Most 64-bit words of a bit table (2 MB); a power of two.
TABLE_WORDS = 1 << 18
_UNSPACED = r"[\p{IsHan}\p{IsHiragana}\p{IsKatakana}\p{IsThai}\p{IsLao}\p{IsKhmer}\p{IsMyanmar}]"


def _hashes(text: Column) -> Column:
    """Hashes of a text's words, in order."""
    # Texts in ASCII need no search for other scripts.
    spaced = F.when((F.octet_length(text) > F.char_length(text)) & text.rlike(_UNSPACED), F.regexp_replace(text, f"({_UNSPACED})", " $1 ")).otherwise(text)
    found = F.filter(F.split(F.lower(spaced), r"[^\p{L}\p{N}]+"), lambda w: w != "")
    return F.coalesce(F.transform(found, lambda w: F.xxhash64(w)), F.array().cast("array<bigint>"))


def _seed(words: Column, at: Column, mask: str) -> Column:
    return F.xxhash64(F.lit(mask), *[F.get(words, at + i) for i, x in enumerate(mask) if x == "1"])


def _pairs(words: Column) -> Column:
    """Each word's hash mixed with the next one's."""
    return F.zip_with(words, F.slice(words, F.lit(2), F.size(words)), lambda a, b: F.shiftleft(a, 1).bitwiseXOR(b))


def _starts(words: Column, mask: str) -> Column:
    n = F.size(words) - len(mask)
    return F.when(n >= 0, F.sequence(F.lit(0), n)).otherwise(F.array().cast("array<int>"))


def _context(words: Column, at: Column) -> tuple[Column, Column]:
    """The words around a hit, and how many of them stand before it."""
    before = F.least(at, F.lit(BEFORE))
    return F.slice(words, at - before + 1, before + ONWARD), before


def _test_for(seeds: DataFrame) -> Callable[[Column], Column]:
    """A test whether a seed may be one of ``seeds``, by a table in which each of these sets one bit.

    The table has two 64-bit words for each seed, at most TABLE_WORDS. It is a constant of the
    plan, since a column would be copied into every document's row. Each use writes it into the
    plan once more, so use the test in few places.
    """
    spark = seeds.sparkSession
    size = min(TABLE_WORDS, 1 << (2 * seeds.distinct().count()).bit_length())
    slot = lambda seed: seed.bitwiseAND(F.lit(size - 1))
    bit = lambda seed: F.shiftrightunsigned(seed, 58).cast("int")
    slots = seeds.groupBy(slot(F.col("seed")).alias("slot")).agg(
        F.bit_or(F.call_function("shiftleft", F.lit(1).cast("long"), bit(F.col("seed")))).alias("bits"))
    every = spark.range(size).join(slots, F.col("id") == F.col("slot"), "left")
    bits = every.agg(F.array_join(F.transform(
        F.array_sort(F.collect_list(F.struct("id", F.coalesce("bits", F.lit(0)).alias("bits")))), lambda x: x["bits"]), ",")).first()[0]
    table = F.split(F.lit(bits), ",").cast("array<bigint>")
    return lambda seed: F.getbit(F.get(table, slot(seed).cast("int")), bit(seed)) == 1


def contaminated(docs: DataFrame, benchmark: DataFrame) -> DataFrame:
    """Pairs of ``docs`` (doc_id, text) and ``benchmark`` (item_id, text) that share a passage.

    doc_id, item_id, passages (places of the document that match), matched (most words that
    agree around one place).
    """
    items = benchmark.select("item_id", _hashes(F.col("text")).alias("item_words"))
    # Shorter items have a mask of their own length that selects all words.
    shortest = min(map(len, MASKS))
    sizes = items.select(F.size("item_words").alias("n")).filter(F.col("n").between(1, shortest - 1)).distinct().collect()
    short = ["1" * r["n"] for r in sizes]
    masks = [*MASKS, *sorted(short)]
    fits = lambda mask: F.size("item_words") == len(mask) if mask in short else F.lit(True)
    seeds = [items.filter(fits(mask)).select("item_id", "item_words", F.lit(mask).alias("mask"), F.explode(_starts(F.col("item_words"), mask)).alias("item_at"))
             .withColumn("seed", _seed(F.col("item_words"), F.col("item_at"), mask)) for mask in masks]
    known = seeds[0]
    for more in seeds[1:]:
        known = known.unionByName(more)
    item_part, item_before = _context(F.col("item_words"), F.col("item_at"))
    known = known.select("item_id", "mask", "seed", item_part.alias("item_part"), item_before.alias("item_before"),
                         F.size("item_words").alias("item_size"))
    is_seed = _test_for(known.select("seed"))
    is_pair = _test_for(items.select(F.explode(_pairs(F.col("item_words"))).alias("seed")).dropna())

    # A filter on the words here would make Spark hash every text twice.
    hashed = docs.select("doc_id", _hashes(F.col("text")).alias("words"))
    places = F.filter(F.transform(_pairs(F.col("words")), lambda pair, at: F.when(is_pair(pair), at)), lambda at: at.isNotNull())

    def seeds_at_places(mask: str) -> Column:
        n = F.size("words")
        if len(mask) <= WHOLE_TEXT_WORDS:
            starts = F.when(n == len(mask), F.array(F.lit(0))).otherwise(F.array().cast("array<int>"))
        else:
            starts = F.filter(F.transform("places", lambda at: at - mask.index("11")), lambda at: (at >= 0) & (at <= n - len(mask)))
        return F.transform(starts, lambda at: F.struct(F.lit(mask).alias("mask"), at.alias("at"), _seed(F.col("words"), at, mask).alias("seed")))

    # Each seed is made once and then only looked up.
    likely = F.filter(F.concat(*[seeds_at_places(mask) for mask in masks]), lambda x: is_seed(x["seed"]))
    part, before = _context(F.col("words"), F.col("hit.at"))
    hits = (hashed.withColumn("places", places)
            .select("doc_id", "words", F.explode(likely).alias("hit"))
            .select("doc_id", "hit.at", "hit.mask", "hit.seed", part.alias("part"), before.alias("before")))

    # Both contexts are cut to begin at the same aligned word; missing words at the end don't agree.
    shift = F.least("before", "item_before")
    cut = lambda words, before: F.slice(words, before - shift + 1, shift + ONWARD)
    same = F.zip_with(cut(F.col("part"), F.col("before")), cut(F.col("item_part"), F.col("item_before")),
                      lambda a, b: F.coalesce((a == b), F.lit(False)).cast("int"))
    needed = F.least(F.lit(OVERLAP), F.col("item_size"))
    count = lambda x: F.aggregate(x, F.lit(0), lambda a, b: a + b)
    best = F.array_max(F.transform(F.sequence(F.lit(1), F.greatest(F.size("same") - needed + 1, F.lit(1))),
                                   lambda i: count(F.slice("same", i, needed))))
    return (hits.join(known, ["seed", "mask"])
            .select("doc_id", "item_id", "at", same.alias("same"), "item_size")
            .select("doc_id", "item_id", "at", best.alias("matched"), needed.alias("needed"))
            .filter(F.col("matched") >= F.ceil(F.col("needed") * SIMILARITY))
            .groupBy("doc_id", "item_id")
            .agg(F.countDistinct("at").alias("passages"), F.max("matched").alias("matched")))

"""Judge documents by how well a language model of trusted text predicts them.

The model is an interpolated modified Kneser-Ney model of characters, five long. Every byte
is folded into one of 32 symbols first: letters without case, white space, digits,
punctuation, and the bytes of other letters by their value. Counts cover all trusted text.
Context totals, discounts and lower orders come from joins and groupings of the counts.

Documents meet the counts in shards. A shard holds all grams whose predicted symbol follows
certain three symbols, so it can price them alone; only the shares of the three lowest orders
(2^15 for a language) are sent to every task. Each document sends every shard the grams it
holds with their numbers, packed with those of its neighbours, and gets back a sum of bits.

A document's perplexity is compared with a quantile of the perplexities of trusted
documents in the same language, with a margin. A model predicts the texts it was made from
better than any new one, so trusted texts are dealt into parts by a hash, which keeps copies
together, and each part is judged by a model of the others.

The mean over a text hides single bad words, and repeated words are easy to predict. So two
more scores have limits of their own from the same trusted texts: the share of symbols that
repeat what stood just before, and the worst few symbols in a row. The second limit also costs
good documents. It is used only in languages where it rejects more documents known to be bad
than trusted ones.

Null and empty texts have perplexity null and are not kept. Null languages form one
language. A language without trusted text has no model; its documents have perplexity null
and are kept, since nothing speaks against them. With all trusted text in one part, a
language has a model but no threshold, and its documents are kept as well.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark import TaskContext
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tidemark.llm.id_joins import join_ids
from tidemark.llm.text_bytes import joined, pieces
from tidemark.session import run_dir

ORDER = 5
SYMBOL_BITS = 5
#: The lowest orders, which every task holds.
LOW_ORDER = 3
#: Parts of the 2^15 contexts of three symbols, 2^4; a task prices one at a time (2^21 grams).
SHARD_BITS = 4
#: Documents that share one copy of the model; more of them are dealt to more copies.
SHARING = 100_000
#: Documents whose grams are packed together; their numbers take a byte.
TOGETHER = 256
#: An odd factor, which deals contexts evenly to shards, and its inverse modulo 2^15.
_DEAL = 20077
_DEAL_INVERSE = pow(_DEAL, -1, 1 << 15)
_LOCAL_BITS = 25 - SHARD_BITS
#: Parts of the trusted texts; one character names the part that a model leaves out.
PARTS = 5
_WHOLE = "-"
QUANTILE = 0.995
MARGIN = 1.05
#: Symbols in a row that are scored together, and the quantile of their limit.
WINDOW = 8
WINDOW_QUANTILE = 0.98
#: How many symbols back a repetition is looked for.
BACK = 32


def _symbols() -> np.ndarray:
    table = np.full(256, 28, np.uint32)
    table[[9, 10, 11, 12, 13, 32]] = 0
    table[ord("0"):ord("9") + 1] = 27
    for k in range(26):
        table[[ord("a") + k, ord("A") + k]] = k + 1
    table[128:] = 29 + np.arange(128) % 3
    return table


def _grams(data: np.ndarray, offsets: np.ndarray) -> np.ndarray:
    """Each byte's symbol with the ones before it; before a text stands white space."""
    symbols = _symbols()[data]
    grams = symbols.copy()
    starts = offsets[:-1][offsets[:-1] < offsets[1:]]
    sizes = np.diff(offsets)[offsets[:-1] < offsets[1:]]
    for k in range(1, ORDER):
        before = np.zeros_like(symbols)
        before[k:] = symbols[:-k]
        for j in range(k):
            before[starts[sizes > j] + j] = 0
        grams |= before << (SYMBOL_BITS * k)
    return grams


def _count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        for part in pieces(batch, "text"):
            data, offsets = joined(part["text"])
            grams = _grams(data, offsets)
            langs = part["lang"].to_pylist()
            for lang in sorted(set(langs)):
                seen, n = np.unique(grams[np.repeat(np.array([x == lang for x in langs]), np.diff(offsets))], return_counts=True)
                yield pa.RecordBatch.from_arrays(
                    [pa.array([lang] * len(seen), pa.string()), pa.array(seen.astype(np.int64)), pa.array(n)], names=["lang", "gram", "n"])


def fit(trusted: DataFrame, in_parts: bool = False) -> DataFrame:
    """The model as rows: lang, size (symbols), gram, p (discounted share) and, for contexts, rest (weight of
    the next lower order).

    With ``in_parts``, lang begins with the number of the text's part. Each language then has a model of all
    its texts, whose name begins with ``_WHOLE``, and for each part one of the others.
    """
    spark = trusted.sparkSession
    mask = lambda size: F.call_function("shiftleft", F.lit(1).cast("long"), (size * SYMBOL_BITS).cast("int")) - 1
    counted = trusted.mapInArrow(_count, "lang string, gram long, n long").groupBy("lang", "gram").agg(F.sum("n").alias("n"))
    if in_parts:
        names = F.array(F.lit(_WHOLE), *[F.lit(str(k)) for k in range(PARTS)])
        others = F.filter(names, lambda x: x != F.substring("lang", 1, 1))
        counted = counted.select(F.explode(F.transform(others, lambda x: F.concat(x, _language()))).alias("lang"), "gram", "n")
    endings = (counted.withColumn("size", F.explode(F.sequence(F.lit(1), F.lit(ORDER))))
               .groupBy("lang", "size", F.col("gram").bitwiseAND(mask(F.col("size"))).alias("gram")).agg(F.sum("n").alias("n")))
    # Lower orders count in how many different contexts a gram was seen.
    full = F.explode(F.when(F.col("size") == ORDER, F.array(F.struct("size", "gram", "n"), _shorter(mask))).otherwise(F.array(_shorter(mask))))
    path = run_dir(spark, "gram_counts")
    (endings.select("lang", full.alias("x")).filter("x.size > 0").groupBy("lang", "x.size", "x.gram").agg(F.sum("x.n").alias("n"))
     .write.parquet(path))
    levels = spark.read.parquet(path)

    of_counts = levels.groupBy("lang", "size").agg(*[F.sum((F.col("n") == k).cast("double")).alias(f"n{k}") for k in (1, 2, 3, 4)])
    y = F.try_divide(F.col("n1"), F.col("n1") + 2 * F.col("n2"))
    discount = lambda k: F.coalesce(F.greatest(F.lit(0.0), F.least(F.lit(float(k)), k - (k + 1) * y * F.try_divide(F.col(f"n{k + 1}"), F.col(f"n{k}")))), F.lit(0.5))
    discounts = of_counts.select("lang", "size", *[discount(k).alias(f"d{k}") for k in (1, 2, 3)])
    taken = F.when(F.col("n") == 1, F.col("d1")).when(F.col("n") == 2, F.col("d2")).otherwise(F.col("d3"))
    # Discounts are five rows for a language. At most 32 grams share a context.
    contexts = (levels.join(F.broadcast(discounts), ["lang", "size"]).withColumn("taken", taken)
                .groupBy("lang", "size", F.shiftright("gram", SYMBOL_BITS).alias("context"))
                .agg(F.sum("n").alias("total"), F.sum("taken").alias("freed"), F.collect_list(F.struct("gram", "n", "taken")).alias("grams")))
    nothing = F.lit(None).cast("double")
    rows = F.concat(
        F.transform("grams", lambda x: F.struct(x["gram"].alias("gram"), ((x["n"] - x["taken"]) / F.col("total")).alias("p"), nothing.alias("rest"))),
        F.array(F.struct(F.col("context").alias("gram"), nothing.alias("p"), (F.col("freed") / F.col("total")).alias("rest"))))
    return contexts.select("lang", "size", F.explode(rows).alias("x")).select("lang", "size", "x.*")


def _language() -> Column:
    """The language in a model's name."""
    return F.expr("substring(lang, 2)")


def _shorter(mask) -> Column:
    """A gram without its first symbol, seen in one more context."""
    size = F.col("size") - 1
    return F.struct(size.alias("size"), F.col("gram").bitwiseAND(mask(size)).alias("gram"), F.lit(1).cast("long").alias("n"))


def low_shares(model: pd.DataFrame) -> dict[str, np.ndarray]:
    """For each language the share of every gram of three symbols."""
    shares = {}
    for lang, rows in model.groupby("lang"):
        p = np.full(1, 1.0 / (1 << SYMBOL_BITS))
        for size in range(1, LOW_ORDER + 1):
            mine = rows[rows["size"] == size]
            grams = np.arange(1 << (SYMBOL_BITS * size))
            rest = np.ones(1 << (SYMBOL_BITS * (size - 1)))
            contexts = mine[mine["rest"].notna()]
            rest[contexts["gram"].to_numpy()] = contexts["rest"]
            lower = p[grams & ((1 << (SYMBOL_BITS * (size - 1))) - 1)] if size > 1 else p[0]
            p = rest[grams >> SYMBOL_BITS] * lower
            seen = mine[mine["p"].notna()]
            p[seen["gram"].to_numpy()] += seen["p"].to_numpy()
        shares[lang] = p.astype(np.float32)
    return shares


def _place(grams: np.ndarray) -> np.ndarray:
    """Grams reordered: the dealt three symbols before the last, the symbol before them, the last."""
    grams = grams.astype(np.int64)
    return ((((grams >> 5) & 0x7FFF) * _DEAL & 0x7FFF) << 10) | ((grams >> 20) << 5) | (grams & 31)


def shard_bits(low: np.ndarray, shard: int, size: np.ndarray, gram: np.ndarray, p: np.ndarray, rest: np.ndarray) -> np.ndarray:
    """The cost in bits of every gram of a shard, by place, from its rows of the model."""
    contexts = 1 << (_LOCAL_BITS - 10)
    dealt = (shard * contexts + np.arange(contexts)) * _DEAL_INVERSE & 0x7FFF
    context = np.isnan(p)
    at = _place(np.where(context, gram << SYMBOL_BITS, gram)) & ((1 << _LOCAL_BITS) - 1)
    shares = low.reshape(-1, 32)[dealt & 0x3FF]
    for order, rows in ((4, (contexts, 32)), (5, (contexts, 32, 32))):
        free, seen = np.ones(rows[:-1]), np.zeros(rows)
        here = (size == order) & context
        free[(at[here] >> 10, at[here] >> 5 & 31)[:order - 3]] = rest[here]
        here = (size == order) & ~context
        seen[(at[here] >> 10, *[at[here] >> 5 & 31] * (order - 4), at[here] & 31)] = p[here]
        shares = free[..., None] * (shares if order == 4 else shares[:, None, :]) + seen
    return -np.log2(np.maximum(shares, 1e-12)).ravel().astype(np.float32)


def repeated_share(grams: np.ndarray, offsets: np.ndarray) -> np.ndarray:
    """For each text the share of its grams that also ended at one of the ``BACK`` symbols before."""
    sizes = np.diff(offsets)
    place = np.minimum(np.arange(len(grams)) - np.repeat(offsets[:-1], sizes), BACK).astype(np.uint8)
    again = np.zeros(len(grams), bool)
    for k in range(1, BACK + 1):
        again[k:] |= (grams[k:] == grams[:-k]) & (place[k:] >= k)
    sums = np.concatenate([[0], np.cumsum(again)])
    return (sums[offsets[1:]] - sums[offsets[:-1]]) / np.maximum(sizes, 1)


def worst_window(grams: np.ndarray, offsets: np.ndarray, langs: list[str], low: dict[str, np.ndarray]) -> np.ndarray:
    """For each text the most bits a symbol that ``WINDOW`` symbols in a row cost under the low orders; NaN without a model."""
    sizes, worst = np.diff(offsets), np.full(len(langs), np.nan)
    names = sorted(set(langs) & low.keys())
    if not len(grams) or not names:
        return worst
    # Whole numbers, so that sums don't depend on the texts before.
    costs = np.stack([np.rint(-1024 * np.log2(np.maximum(low[x], 1e-12))).astype(np.int32) for x in names])
    number = {x: k for k, x in enumerate(names)}
    which = np.repeat(np.array([number.get(x, 0) for x in langs]), sizes)
    sums = np.concatenate([[0], np.cumsum(costs[which, grams & 0x7FFF], dtype=np.int64)])
    first = np.maximum(np.arange(1, len(grams) + 1) - WINDOW, np.repeat(offsets[:-1], sizes))
    filled = sizes > 0
    worst[filled] = np.maximum.reduceat(sums[1:] - sums[first], offsets[:-1][filled]) / (1024 * WINDOW)
    worst[[x not in number for x in langs]] = np.nan
    return worst


def _packed(values: np.ndarray) -> bytes:
    """32-bit numbers, compressed with their bytes of equal weight together."""
    return pa.compress(np.ascontiguousarray(values.astype("<u4").view(np.uint8).reshape(-1, 4).T), codec="zstd", asbytes=True)


def _unpacked(packed: bytes, n: int) -> np.ndarray:
    planes = np.frombuffer(pa.decompress(packed, decompressed_size=4 * n, codec="zstd"), np.uint8).reshape(4, n)
    return np.ascontiguousarray(planes.T).view("<u4").ravel()


_ASKED = pa.schema([
    ("lang", pa.string()), ("shard", pa.int32()), ("block", pa.int64()), ("docs", pa.int32()), ("ids", pa.list_(pa.int64())),
    ("sizes", pa.list_(pa.int64())), ("repeated", pa.list_(pa.float32())), ("worst", pa.list_(pa.float32())), ("n", pa.int64()), ("grams", pa.binary()), ("counts", pa.binary())])


def _ask(batches: Iterator[pa.RecordBatch], low: dict[str, np.ndarray]) -> Iterator[pa.RecordBatch]:
    """For each block of documents of one language and each shard: the grams of each document, with their numbers."""
    block = TaskContext.get().partitionId() << 32
    for batch in batches:
        for part in pieces(batch, "text"):
            data, offsets = joined(part["text"])
            sizes, ids = np.diff(offsets), part["doc_id"].to_pylist()
            grams, langs = _grams(data, offsets), part["lang"].to_pylist()
            repeated, worst = repeated_share(grams, offsets), worst_window(grams, offsets, langs, low)
            members: list[tuple[str, list[int]]] = []
            by_lang: dict[str, list[int]] = {}
            for k, lang in enumerate(langs):
                by_lang.setdefault(lang, []).append(k)
            for lang, mine in by_lang.items():
                members += [(lang, mine[i:i + TOGETHER]) for i in range(0, len(mine), TOGETHER)]
            number = np.zeros(len(sizes), np.int64)
            for g, (_, mine) in enumerate(members):
                number[mine] = (g << 33) + np.arange(len(mine))
            keys = np.repeat(number, sizes) + (_place(grams) << 8)
            keys.sort()
            first = np.flatnonzero(np.concatenate([[True], keys[1:] != keys[:-1]])) if len(keys) else np.zeros(0, np.int64)
            counts, keys = np.diff(np.append(first, len(keys))), keys[first]
            shards = 1 << SHARD_BITS
            edges = np.searchsorted(keys, np.arange(len(members) * shards + 1) << (_LOCAL_BITS + 8))
            rows = []
            for g, (lang, mine) in enumerate(members):
                for shard in range(shards):
                    a, b = edges[g * shards + shard:][:2]
                    if a == b and shard:
                        continue
                    local = keys[a:b] & ((1 << (_LOCAL_BITS + 8)) - 1)
                    # The first shard also carries which documents these are.
                    rows.append((lang, shard, block, len(mine), None if shard else [ids[k] for k in mine],
                                 None if shard else sizes[mine].tolist(),
                                 None if shard else repeated[mine].tolist(), None if shard else worst[mine].tolist(), int(b - a), _packed(np.diff(local, prepend=0)), _packed(counts[a:b])))
                block += 1
            if rows:
                yield pa.RecordBatch.from_arrays([pa.array(x, f.type) for x, f in zip(zip(*rows), _ASKED)], schema=_ASKED)


_IS_CONTEXT = 1 << 26
_IS_LONGEST = 1 << 25


def _packed_shard(key: tuple, rows: pa.Table) -> pa.Table:
    """All rows of the model for one language and shard (2^21 grams at most) as a single one."""
    column = lambda c: rows[c].to_numpy()
    context = np.isnan(column("p").astype(float))
    keys = column("gram") | np.where(context, _IS_CONTEXT, 0) | np.where(column("size") == ORDER, _IS_LONGEST, 0)
    values = np.where(context, column("rest"), column("p")).astype("<f4").view("<u4")
    return pa.table({"lang": [key[0].as_py()], "shard": pa.array([key[1].as_py()], pa.int32()), "n": [len(keys)],
                     "grams": [_packed(keys)], "counts": [_packed(values)]})


def _unpacked_shard(row: dict) -> tuple[np.ndarray, np.ndarray, np.ndarray, np.ndarray]:
    """size, gram, p and rest of the model's rows."""
    keys, values = _unpacked(row["grams"], row["n"]).astype(np.int64), _unpacked(row["counts"], row["n"]).view("<f4")
    context = (keys & _IS_CONTEXT) > 0
    return (np.where(keys & _IS_LONGEST, ORDER, ORDER - 1), keys & (_IS_LONGEST - 1),
            np.where(context, np.nan, values), np.where(context, values, np.nan))


def perplexities(docs: DataFrame, model: DataFrame) -> DataFrame:
    """Scores of ``docs`` (doc_id, text, lang).

    doc_id, lang, written (whether there is text), perplexity (for each symbol), repeated and worst (see
    ``repeated_share`` and ``worst_window``).
    """
    low = docs.sparkSession.sparkContext.broadcast(low_shares(model.filter(F.col("size") <= LOW_ORDER).toPandas()))

    def answer(batches):
        key, held, bits = None, None, None
        for batch in batches:
            found = []
            is_model = batch["block"].is_null().to_numpy(zero_copy_only=False)
            langs, shards = batch["lang"].to_pylist(), batch["shard"].to_numpy()
            change = [i for i in range(1, len(langs)) if (langs[i], shards[i], is_model[i]) != (langs[i - 1], shards[i - 1], is_model[i - 1])]
            for a, b in zip([0, *change], [*change, len(langs)]):
                if a == b:
                    continue
                if key != (langs[a], shards[a]):
                    key, held, bits = (langs[a], shards[a]), None, None
                part = batch.slice(a, b - a)
                if is_model[a]:
                    held = part.select(["n", "grams", "counts"]).to_pylist()[0]
                    continue
                if bits is None and key[0] in low.value:
                    rows = _unpacked_shard(held) if held else [np.zeros(0, int)] * 2 + [np.zeros(0)] * 2
                    bits = shard_bits(low.value[key[0]], int(key[1]), *rows)
                for row in part.select(["block", "lang", "docs", "ids", "sizes", "repeated", "worst", "n", "grams", "counts"]).to_pylist():
                    n = row["n"]
                    if bits is None:
                        total = np.full(row["docs"], np.nan)
                    else:
                        local = np.cumsum(_unpacked(row["grams"], n), dtype=np.int64)
                        total = np.bincount(local & 255, bits[local >> 8] * _unpacked(row["counts"], n), row["docs"])
                    found.append((row["block"], row["lang"], row["ids"], row["sizes"], row["repeated"], row["worst"], total.astype(np.float32)))
            if found:
                types = (pa.int64(), pa.string(), pa.list_(pa.int64()), pa.list_(pa.int64()), *[pa.list_(pa.float32())] * 3)
                yield pa.RecordBatch.from_arrays([pa.array(x, t) for x, t in zip(zip(*found), types)], names=["block", "lang", "ids", "sizes", "repeated", "worst", "bits"])

    copies = 1 + docs.count() // SHARING
    asked = (docs.select(F.col("doc_id").cast("long"), "text", F.coalesce("lang", F.lit("")).alias("lang"))
             .mapInArrow(lambda batches: _ask(batches, low.value), "lang string, shard int, block long, docs int, ids array<long>, "
                         "sizes array<long>, repeated array<float>, worst array<float>, n long, grams binary, counts binary")
             .withColumn("part", (F.col("block") % copies).cast("int")))
    before = F.when(F.col("p").isNull(), F.col("gram")).otherwise(F.shiftright("gram", SYMBOL_BITS)).bitwiseAND(F.lit(0x7FFF))
    shard = F.shiftright((before * _DEAL).bitwiseAND(F.lit(0x7FFF)), 15 - SHARD_BITS).cast("int")
    known = (model.filter(F.col("size") > LOW_ORDER).withColumn("shard", shard).groupBy("lang", "shard")
             .applyInArrow(_packed_shard, "lang string, shard int, n long, grams binary, counts binary")
             .withColumn("part", F.explode(F.sequence(F.lit(0), F.lit(copies - 1)))))
    # In each shard the model comes first.
    answers = (known.unionByName(asked, allowMissingColumns=True).repartition("lang", "shard", "part")
               .sortWithinPartitions("lang", "shard", F.col("block").asc_nulls_first())
               .mapInArrow(answer, "block long, lang string, ids array<long>, sizes array<long>, repeated array<float>, worst array<float>, bits array<float>"))
    total = F.aggregate(F.array_sort("parts"), F.array_repeat(F.lit(0.0), F.size("ids")), lambda a, b: F.zip_with(a, b, lambda x, y: x + y))
    return (answers.groupBy("block", "lang")
            .agg(*[F.first(x, True).alias(x) for x in ("ids", "sizes", "repeated", "worst")], F.collect_list("bits").alias("parts"))
            .select("lang", F.explode(F.arrays_zip("ids", "sizes", "repeated", "worst", total.alias("bits"))).alias("d"))
            .select(F.col("d.ids").alias("doc_id"), "lang", (F.col("d.sizes") > 0).alias("written"),
                    F.when((F.col("d.sizes") > 0) & ~F.isnan("d.bits"), F.pow(F.lit(2.0), F.col("d.bits") / F.col("d.sizes"))).alias("perplexity"),
                    "d.repeated", F.nanvl("d.worst", F.lit(None).cast("float")).alias("worst")))


def judged(docs: DataFrame, trusted_ids: DataFrame, quantile: float = QUANTILE, margin: float = MARGIN,
           distrusted_ids: DataFrame | None = None) -> DataFrame:
    """Each document's perplexity, its language's threshold, and whether it is kept.

    ``trusted_ids`` (doc_id) names the trusted documents, ``distrusted_ids`` (doc_id) some that are known to be bad.
    """
    spark = docs.sparkSession
    trusted_ids = trusted_ids.select("doc_id").distinct()
    lang = F.coalesce("lang", F.lit(""))
    part = F.pmod(F.xxhash64("text"), F.lit(PARTS)).cast("string")
    trusted = join_ids(docs, trusted_ids, "left_semi").select("doc_id", "text", F.concat(part, lang).alias("lang"))
    others = join_ids(docs, trusted_ids, "left_anti").select("doc_id", "text", F.concat(F.lit(_WHOLE), lang).alias("lang"))
    path = run_dir(spark, "perplexities")
    model_path = run_dir(spark, "quality_model")
    fit(trusted.select("text", "lang"), in_parts=True).write.parquet(model_path)
    perplexities(trusted.unionByName(others), spark.read.parquet(model_path)).write.parquet(path)
    scored = spark.read.parquet(path).withColumn("trusted", F.substring("lang", 1, 1) != _WHOLE).withColumn("lang", _language())
    limit = lambda score: F.percentile_approx(score, quantile, 10_000) * margin
    # One row for a language, here and below.
    limits = (scored.filter("trusted and perplexity is not null").groupBy("lang")
              .agg(limit("perplexity").alias("threshold"), limit("repeated").alias("most_repeated"),
                   F.percentile_approx("worst", WINDOW_QUANTILE, 10_000).alias("worst_limit")))
    limited = scored.join(F.broadcast(limits), "lang", "left")
    within = lambda score, most: F.coalesce(F.col(score) <= F.col(most), F.lit(True))
    passed = F.col("written") & within("perplexity", "threshold") & within("repeated", "most_repeated")
    caught = passed & ~within("worst", "worst_limit")
    if distrusted_ids is not None:
        known = limited.filter(caught).join(distrusted_ids.select("doc_id").distinct().withColumn("bad", F.lit(1)), "doc_id", "left")
        used = (known.groupBy("lang").agg(F.sum(F.coalesce("bad", F.lit(0))).alias("bad"), F.sum(F.col("trusted").cast("int")).alias("good"))
                .filter("bad > good").select("lang", F.lit(True).alias("used")))
        limited = limited.join(F.broadcast(used), "lang", "left")
        passed = passed & ~(caught & F.col("used").isNotNull())
    return limited.select(
        "doc_id", F.when(F.col("lang") != "", F.col("lang")).alias("lang"), "perplexity", "threshold", passed.alias("keep"))

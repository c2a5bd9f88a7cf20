"""Language identification by prediction with partial matching.

For each language a tree of byte contexts up to three bytes long holds how often each
byte followed each context. A byte costs its code length under the longest context that
has seen it; every longer context that has not adds the cost of an escape. The trees are
frozen after training, so a text's length in bits under a language is one exact sum, and
the language that codes the text in the fewest bits, its share of the training texts
counted in, is the answer.

Texts are coded in lower case. A null text, or one without a letter, is ``und`` with
score 0. Texts without a language are not learned from. Without any training text, all
texts are ``und``.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pandas as pd
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from tidemark.session import run_dir

ORDER = 3
#: Training texts and bytes taken for each language at most.
SAMPLE_TEXTS = 1_000
SAMPLE_BYTES = 1_000_000
PIECE_CHARS = 1 << 18
UNKNOWN = "und"
#: A text that costs more than its plain bytes is in none of the learned languages.
FOREIGN_BITS = 8.0


def _grams(texts: list[str]) -> tuple[np.ndarray, np.ndarray]:
    """Each byte of the lower-case texts with the three before it (zeros before a text), and text offsets."""
    raw = [b"\0\0\0" + t.lower().encode("utf-8", "replace") for t in texts]
    data = np.frombuffer(b"".join(raw), np.uint8).astype(np.uint32)
    sizes = np.fromiter(map(len, raw), np.int64, len(raw))
    grams = (data[:-3] << 24) | (data[1:-2] << 16) | (data[2:-1] << 8) | data[3:]
    body = np.ones(len(data), bool)
    heads = np.cumsum(sizes) - sizes
    for k in range(3):
        body[heads + k] = False
    return grams[body[3:]], np.concatenate([[0], np.cumsum(sizes - 3)])


def train(texts: list[str]) -> list[tuple[np.ndarray, np.ndarray, np.ndarray, np.ndarray]]:
    """For contexts of 3, 2, 1 and 0 bytes: seen grams with their bits, contexts with their escape bits."""
    grams, _ = _grams(texts)
    tree = []
    for k in range(ORDER, -1, -1):
        seen, counts = np.unique(grams & np.uint32((1 << (8 * k + 8)) - 1), return_counts=True)
        contexts, at = np.unique(seen >> 8, return_inverse=True)
        followers = np.bincount(at)
        total = np.bincount(at, weights=counts) + followers
        tree.append((seen, np.log2(total[at] / counts), contexts, np.log2(total / followers)))
    return tree


def _found(table: np.ndarray, keys: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    at = np.minimum(np.searchsorted(table, keys), len(table) - 1)
    return table[at] == keys, at


def code_bits(tree, grams: np.ndarray) -> np.ndarray:
    """The exact code length of each gram's last byte after the bytes before it."""
    bits = np.zeros(len(grams))
    left = np.arange(len(grams))
    for k, (seen, cost, contexts, escape) in zip(range(ORDER, -1, -1), tree):
        if not len(left) or not len(seen):
            continue
        keys = grams[left] & np.uint32((1 << (8 * k + 8)) - 1)
        hit, at = _found(seen, keys)
        bits[left[hit]] += cost[at[hit]]
        left, keys = left[~hit], keys[~hit]
        known, at = _found(contexts, keys >> 8)
        bits[left[known]] += escape[at[known]]
    bits[left] += 8
    return bits


def _sample(labelled: DataFrame) -> DataFrame:
    """Up to SAMPLE_TEXTS different whole texts of each language, chosen by a hash of the text.

    A first cut by hash, at a rate from each language's number of different texts, leaves few
    candidates, so that ordering them stays small for a language of any size. Copies share a
    hash, so they count once.
    """
    # Written first, so that Spark knows this table is small and leaves the texts in place.
    path = run_dir(labelled.sparkSession, "language_counts")
    keyed = labelled.withColumn("key", F.xxhash64("text"))
    (keyed.groupBy("lang", "key").agg(F.count("*").alias("n"))
     .groupBy("lang").agg(F.sum("n").alias("n"), F.count("*").alias("different")).write.parquet(path))
    counts = labelled.sparkSession.read.parquet(path)
    rate = F.lit(4.0 * SAMPLE_TEXTS) / F.col("different")
    thinned = (keyed.join(counts, "lang")
               .filter(F.abs(F.col("key") / F.lit(2.0 ** 63)) < rate)
               .groupBy("lang", "n", "key").agg(F.first("text").alias("text"))
               .select("lang", "n", "text", "key", (F.octet_length("text") > SAMPLE_BYTES // 20).alias("long")))
    order = Window.partitionBy("lang").orderBy("long", "key")
    ranked = thinned.withColumn("rank", F.row_number().over(order)).filter(F.col("rank") <= SAMPLE_TEXTS)
    upto = F.sum(F.octet_length("text")).over(order.rowsBetween(Window.unboundedPreceding, 0))
    return ranked.withColumn("upto", upto).filter((F.col("upto") <= SAMPLE_BYTES) | (F.col("rank") == 1))


class LanguageModel:
    """Trees and training shares of the learned languages; small, and sent to every task."""

    def __init__(self, names: list[str], trees: list, prior: np.ndarray):
        self.names, self.trees, self.prior = names, trees, prior

    def lengths(self, texts: list[str]) -> np.ndarray:
        """Code length in bits of each text (rows) under each language (columns)."""
        grams, offsets = _grams(texts)
        unique, at = np.unique(grams, return_inverse=True)
        result = np.empty((len(texts), len(self.names)))
        for k, tree in enumerate(self.trees):
            sums = np.concatenate([[0.0], np.cumsum(code_bits(tree, unique)[at])])
            result[:, k] = sums[offsets[1:]] - sums[offsets[:-1]]
        return result

    def predict(self, texts: list[str | None]) -> tuple[list[str], np.ndarray, np.ndarray]:
        """Language, score from 0 to 1 (the share of the answer among all languages), bits a byte."""
        names = np.full(len(texts), UNKNOWN, object)
        score, rate = np.zeros(len(texts)), np.zeros(len(texts))
        good = [i for i, t in enumerate(texts) if t and any(map(str.isalpha, t))] if self.names else []
        sizes = np.cumsum([len(texts[i]) for i in good]) // PIECE_CHARS
        for piece in np.split(np.array(good, int), np.flatnonzero(np.diff(sizes)) + 1) if good else []:
            chosen = [texts[i] for i in piece]
            bits = self.lengths(chosen)
            total = bits + self.prior
            best = total.argmin(axis=1)
            excess = total - total[np.arange(len(piece)), best][:, None]
            names[piece] = np.array(self.names, object)[best]
            score[piece] = np.round(1 / np.exp2(-np.minimum(excess, 1000)).sum(axis=1), 6)
            rate[piece] = bits[np.arange(len(piece)), best] / [max(1, len(t.encode("utf-8", "replace"))) for t in chosen]
        return list(names), score, rate


def learn_languages(labelled: DataFrame) -> LanguageModel:
    """Learn from ``labelled`` (text, lang), one task for each language's bounded sample."""
    labelled = labelled.select("text", "lang").filter("text is not null and lang is not null")

    def fit(rows: pd.DataFrame) -> pd.DataFrame:
        arrays = [a for level in train(rows["text"].tolist()) for a in level]
        return pd.DataFrame({"lang": [rows["lang"][0]], "n": [rows["n"][0]],
                             "kinds": [[a.dtype.str for a in arrays]], "arrays": [[a.tobytes() for a in arrays]]})

    fitted = (_sample(labelled).groupBy("lang")
              .applyInPandas(fit, "lang string, n long, kinds array<string>, arrays array<binary>").collect())
    trees, counts = {}, {}
    for row in fitted:
        arrays = [np.frombuffer(a, kind) for a, kind in zip(row["arrays"], row["kinds"])]
        trees[row["lang"]] = [tuple(arrays[i:i + 4]) for i in range(0, len(arrays), 4)]
        counts[row["lang"]] = row["n"]
    names = sorted(trees)
    prior = -np.log2(np.array([counts[x] for x in names]) / max(1, sum(counts.values())))
    return LanguageModel(names, [trees[x] for x in names], prior)


def language(text: Column, model: LanguageModel, spark) -> Column:
    """(lang, score, bits_per_byte) of each text.

    A filter on the answer stays behind it, so no text is judged a second time.
    """
    shared = spark.sparkContext.broadcast((model.names, model.trees, model.prior))

    @F.pandas_udf("lang string, score double, bits_per_byte double")
    def predict(batches: Iterator[pd.Series]) -> Iterator[pd.DataFrame]:
        model = LanguageModel(*shared.value)
        for texts in batches:
            lang, score, rate = model.predict(texts.tolist())
            yield pd.DataFrame({"lang": lang, "score": score, "bits_per_byte": rate})

    # Spark would move such a filter ahead and call a deterministic function in both places.
    return predict.asNondeterministic()(text)

"""Fingerprints of documents made of their improbable features, and their likeness.

A feature is a window of bytes. Its entropy (how evenly its bytes are spread) falls into
one of many classes, and classes that ordinary text rarely shows rank first. A window is
selected where it ranks first among its neighbours, so an edit changes only the features
near it. Each selected feature sets five bits in a Bloom filter of 2,048 bits; a full
filter is followed by the next one of the chain.

Two fingerprints are compared filter by filter: the bits they share, beyond what filters
of their fill share by chance, out of the most they could share. Each filter of the
shorter chain counts with its best partner, by its number of features.

Short texts use short windows, and a text with no room for any is one feature itself. Null
and empty texts have an empty fingerprint: it equals another empty one (1) and nothing else
(0).
"""

from __future__ import annotations

import base64

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark.sql import Column
from pyspark.sql import functions as F

from tidemark.llm.text_bytes import SpanHash, joined, pieces

WINDOW = 16
#: A window is compared with this many on either side; fewer than its width.
REACH = 12
FILTER_BITS = 2048
HASHES = 5
FEATURES = 160
#: Texts below this many bytes take windows of SHORT_WINDOW bytes.
SHORT_TEXT = 48
SHORT_WINDOW = 3
#: Entropy, in bits, around which the windows of ordinary text lie.
USUAL_ENTROPY = 3.2
_SCALE = 1 << 12


def _in_window(data: np.ndarray, width: int) -> tuple[np.ndarray, np.ndarray]:
    """For each byte how often it occurs in the ``width`` bytes that end, and that begin, with it."""
    ending, beginning = np.ones(len(data), np.uint8), np.ones(len(data), np.uint8)
    for k in range(1, min(width, len(data))):
        same = (data[k:] == data[:-k]).view(np.uint8)
        ending[k:] += same
        beginning[:-k] += same
    return ending, beginning


def window_entropies(data: np.ndarray, width: int) -> np.ndarray:
    """Entropy of every window, as a whole number of 1/4096 bits, from what each step adds and removes."""
    n = len(data) - width + 1
    if n <= 0:
        return np.zeros(0, np.int64)
    counts = np.arange(width + 2)
    weight = np.round(counts * np.log2(np.maximum(counts, 1)) * _SCALE).astype(np.int64)
    ending, beginning = _in_window(data, width)
    step = weight[ending] - weight[ending - 1]
    step[width:] -= (weight[beginning] - weight[beginning - 1])[:-width]
    # While a window of full width slides, a byte that enters sees only the bytes that stay.
    return int(np.log2(width) * _SCALE) - np.cumsum(step)[width - 1:] // width


def _lowest_around(ranks: np.ndarray, reach: int) -> np.ndarray:
    """The lowest rank within ``reach`` places of each place."""
    width = 2 * reach + 1
    padded = np.concatenate([np.full(reach, np.iinfo(np.uint64).max, np.uint64), ranks,
                             np.full(reach, np.iinfo(np.uint64).max, np.uint64)])
    held = 1
    while held * 2 <= width:
        padded = np.minimum(padded[:-held], padded[held:])
        held *= 2
    rest = width - held
    return np.minimum(padded[:len(padded) - rest], padded[rest:]) if rest else padded


def _features(data: np.ndarray, offsets: np.ndarray, hashes: SpanHash, width: int, reach: int,
              chosen: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Hash and document number of the selected windows of the chosen documents."""
    if len(data) < width:
        return np.zeros(0, np.uint64), np.zeros(0, np.int64)
    feature = hashes.windows(width)
    unusual = np.abs(window_entropies(data, width) - int(USUAL_ENTROPY * _SCALE)) >> 6
    # Rank: most unusual class first, then by hash, so that equal windows rank alike anywhere.
    ranks = ((255 - np.minimum(unusual, 255)).astype(np.uint64) << np.uint64(56)) | (feature >> np.uint64(8))
    place = np.arange(len(feature))
    doc = np.searchsorted(offsets, place, side="right") - 1
    inside = place + width <= offsets[doc + 1]
    ranks[~inside] = np.iinfo(np.uint64).max
    # Windows that cross a border part documents by more places than the reach.
    best = _lowest_around(ranks, reach)
    picked = np.flatnonzero(inside & chosen[doc] & (ranks == best))
    return feature[picked], doc[picked]


def fingerprints(column: pa.Array) -> list[str]:
    """Text form of each text's chain of filters: features in the last filter, then the filters."""
    data, offsets = joined(column)
    sizes = np.diff(offsets)
    hashes = SpanHash(data)
    long = sizes >= SHORT_TEXT
    found = [_features(data, offsets, hashes, WINDOW, REACH, long)]
    short = np.flatnonzero(~long & (sizes >= SHORT_WINDOW))
    if len(short):
        own = data[np.repeat(~long & (sizes >= SHORT_WINDOW), sizes)]
        edges = np.concatenate([[0], np.cumsum(sizes[short])])
        feature, doc = _features(own, edges, SpanHash(own), SHORT_WINDOW, 0, np.ones(len(short), bool))
        found.append((feature, short[doc]))
    tiny = np.flatnonzero((sizes > 0) & (sizes < SHORT_WINDOW))
    found.append((hashes.spans(offsets[tiny], offsets[tiny + 1]), tiny))
    feature, doc = (np.concatenate(x) for x in zip(*found))
    order = np.argsort(doc, kind="stable")
    feature, edges = feature[order], np.searchsorted(doc[order], np.arange(len(sizes) + 1))
    texts = []
    for a, b in zip(edges.tolist(), edges[1:].tolist()):
        # A repeated feature counts once, where it first occurs.
        mine = feature[a:b]
        mine = mine[np.sort(np.unique(mine, return_index=True)[1])]
        filters = np.zeros((-(-len(mine) // FEATURES), FILTER_BITS), np.uint8)
        link = np.arange(len(mine)) // FEATURES
        for k in range(HASHES):
            filters[link, (mine >> np.uint64(11 * k)).astype(np.int64) % FILTER_BITS] = 1
        last = (len(mine) - 1) % FEATURES + 1 if len(mine) else 0
        texts.append(f"{last}:" + base64.b64encode(np.packbits(filters, axis=1).tobytes()).decode())
    return texts


def _filters(fingerprint: str) -> tuple[np.ndarray, np.ndarray]:
    last, _, packed = fingerprint.partition(":")
    filters = np.frombuffer(base64.b64decode(packed), np.uint8).reshape(-1, FILTER_BITS // 8)
    features = np.full(len(filters), float(FEATURES))
    features[-1:] = int(last)
    return np.unpackbits(filters, axis=1).astype(np.float32), features


def likeness_of(a: str, b: str) -> float:
    """Likeness of two fingerprints from 0 to 1; equal ones give 1."""
    if a == b:
        return 1.0
    (x, n), (y, m) = _filters(a), _filters(b)
    if not len(x) or not len(y):
        return 0.0
    if (len(x), n.sum()) > (len(y), m.sum()):
        x, n, y, m = y, m, x, n
    set_x, set_y = x.sum(axis=1)[:, None], y.sum(axis=1)[None, :]
    most = np.minimum(set_x, set_y)
    chance = set_x * set_y / FILTER_BITS
    shared = np.clip((x @ y.T - chance) / np.maximum(most - chance, 1), 0, 1)
    # Filters of unlike fill share less than their texts do; weigh by the fuller one.
    return float(np.round((shared.max(axis=1) * n).sum() / n.sum(), 6))


def fingerprint(text: Column) -> Column:
    """Fingerprint of each text."""

    @F.arrow_udf("string")
    def make(texts: pa.Array) -> pa.Array:
        batch = pa.RecordBatch.from_arrays([texts], names=["text"])
        return pa.array([x for part in pieces(batch, "text") for x in fingerprints(part["text"])], pa.string())

    return make(text)


def likeness(a: Column, b: Column) -> Column:
    """Likeness of two fingerprints from 0 to 1; null where one is null."""

    @F.pandas_udf("double")
    def compare(left: pd.Series, right: pd.Series) -> pd.Series:
        return pd.Series([None if x is None or y is None else likeness_of(x, y) for x, y in zip(left, right)], dtype="float64")

    return compare(a, b)

"""Find stretches of a text that repeat the same words at least four times in a row, and collapse them.

A run is a stretch of words that equals itself moved by its period, the smallest such
distance, and that no neighbouring word extends. Boilerplate, stuck generators and
copy-paste accidents leave them, with periods of one word to thousands.

For each period p only every p-th word is a starting point, since a run of four periods
holds three of them in a row. So all periods of a text of n words take about n log n looks. From
a starting point the run extends as far as both places read the same, forwards and backwards.
How far that is, comes from an index instead of reading on: suffixes are sorted only where
their position modulo 7 is 0, 1 or 3. Any two positions reach such places together within
six words, and from there the answer is the smallest common prefix between two ranks.

Texts are worked on whole, each in one task, with others up to a few megabytes. Null texts
have no words. Rows are handled one by one, so repeated ids change nothing, and columns
other than doc_id and text are not read.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame

from tidemark.llm.text_bytes import SpanHash, joined, pieces, words

REPEATS = 4
MIN_WORDS = 6
#: Any two numbers differ modulo CYCLE from two members of COVER by the same step.
CYCLE = 7
COVER = np.array([0, 1, 3])
#: Starting points that are extended together.
TOGETHER = 1 << 18


def _steps() -> np.ndarray:
    """For each pair of remainders the fewest words until both positions are in the cover."""
    reach = (np.arange(CYCLE)[:, None] + np.arange(CYCLE)) % CYCLE
    both = np.isin(reach, COVER)[:, None, :] & np.isin(reach, COVER)[None, :, :]
    return both.argmax(axis=2)


class CommonPrefixes:
    """How many words two positions of a sequence have in common from there on.

    The last word must differ from all others, so that no two suffixes are equal.
    """

    def __init__(self, ids: np.ndarray):
        self._ids = np.concatenate([ids + 1, np.zeros(2 * CYCLE, ids.dtype)])
        self._steps = _steps()
        # One row for each remainder in the cover: the next place in a row is CYCLE words on.
        width = len(ids) // CYCLE + 2
        places = COVER[:, None] + CYCLE * np.arange(width)
        inside = places < len(ids)
        flat = places[inside]
        block = self._ids[flat[:, None] + np.arange(CYCLE)]
        order = np.lexsort(block.T[::-1])
        changed = np.concatenate([[True], (block[order[1:]] != block[order[:-1]]).any(axis=1)])
        ranks = np.zeros(places.shape, np.int64)
        dense = np.empty(len(flat), np.int64)
        dense[order] = np.cumsum(changed)
        ranks[inside] = dense
        levels, span = [ranks], 1
        while dense.max() < len(flat):
            after = np.zeros_like(ranks)
            after[:, :-span] = ranks[:, span:]
            dense = np.unique(ranks[inside] * (len(flat) + 1) + after[inside], return_inverse=True)[1] + 1
            ranks = np.zeros_like(ranks)
            ranks[inside] = dense
            levels.append(ranks)
            span *= 2
        self._ranks = np.zeros(len(ids) + CYCLE, np.int64)
        self._ranks[flat] = dense - 1
        by_rank = np.empty(len(flat), np.int64)
        by_rank[dense - 1] = flat
        self._smallest = _range_minima(self._neighbours(levels, by_rank))

    def _neighbours(self, levels: list[np.ndarray], by_rank: np.ndarray) -> np.ndarray:
        """Common prefix of each sorted suffix with the next one, from the longest equal parts down."""
        row = np.zeros(CYCLE, np.int64)
        row[COVER] = np.arange(len(COVER))
        a, b = by_rank[:-1].copy(), by_rank[1:].copy()
        for k in range(len(levels) - 1, -1, -1):
            place = lambda x: levels[k][row[x % CYCLE], np.minimum(x // CYCLE, levels[k].shape[1] - 1)]
            equal = place(a) == place(b)
            a[equal] += CYCLE << k
            b[equal] += CYCLE << k
        return a - by_rank[:-1] + self._matching(a, b, np.full(len(a), CYCLE))

    def _matching(self, a: np.ndarray, b: np.ndarray, most: np.ndarray) -> np.ndarray:
        """How many of the next ``most`` words (up to CYCLE) agree."""
        same, going = np.zeros(len(a), np.int64), np.arange(len(a))
        for k in range(CYCLE):
            going = going[most[going] > k]
            going = going[self._ids[a[going] + k] == self._ids[b[going] + k]]
            same[going] += 1
        return same

    def __call__(self, a: np.ndarray, b: np.ndarray) -> np.ndarray:
        """For different positions ``a`` and ``b``."""
        step = self._steps[a % CYCLE, b % CYCLE]
        same = self._matching(a, b, step)
        far = np.flatnonzero(same == step)
        ranks = np.sort([self._ranks[a[far] + step[far]], self._ranks[b[far] + step[far]]], axis=0)
        level = np.frexp(ranks[1] - ranks[0])[1] - 1
        for k in np.unique(level):
            here = level == k
            table = self._smallest[k]
            same[far[here]] += np.minimum(table[ranks[0][here]], table[ranks[1][here] - (1 << k)])
        return same


def _range_minima(values: np.ndarray) -> list[np.ndarray]:
    """The k-th table holds the minimum of the 2^k values from each place on."""
    tables, span = [values.astype(np.int32)], 1
    while 2 * span <= len(values):
        last = tables[-1]
        tables.append(np.minimum(last[:-span], last[span:]))
        span *= 2
    return tables


def _starting_points(ids: np.ndarray, longest: int) -> Iterator[tuple[np.ndarray, int]]:
    """For each period the places on its grid from which three steps in a row lead to the same word."""
    for period in range(1, longest // REPEATS + 1):
        grid = ids[::period]
        same = grid[1:] == grid[:-1]
        found = np.flatnonzero(same[:-2] & same[1:-1] & same[2:])
        if len(found):
            yield found * period, period


def _extended(ids: np.ndarray, longest: int) -> np.ndarray:
    """All runs as rows (start, end, period)."""
    ahead, behind = CommonPrefixes(ids), CommonPrefixes(ids[::-1])
    last, runs = len(ids) - 1, [np.zeros((0, 3), np.int64)]

    def extend(points):
        at = np.concatenate([x for x, _ in points])
        period = np.repeat([p for _, p in points], [len(x) for x, _ in points])
        start = at - behind(last - at + 1, last - at - period + 1)
        end = at + period + ahead(at, at + period)
        keep = end - start >= np.maximum(MIN_WORDS, REPEATS * period)
        runs.append(np.unique(np.stack([start, end, period], axis=1)[keep], axis=0))

    waiting = []
    for found, period in _starting_points(ids, longest):
        waiting.append((found, period))
        if sum(len(x) for x, _ in waiting) >= TOGETHER:
            extend(waiting)
            waiting = []
    if waiting:
        extend(waiting)
    every = np.unique(np.concatenate(runs), axis=0)
    # Multiples of a period give the same stretch; the smallest comes first.
    first = np.concatenate([[True], (every[1:, :2] != every[:-1, :2]).any(axis=1)]) if len(every) else np.zeros(0, bool)
    return every[first]


def runs_of(ids: np.ndarray, offsets: np.ndarray) -> np.ndarray:
    """The runs of many sequences as rows (sequence, start, length, period), in order.

    ``ids`` holds the sequences one after another, ``offsets`` the n + 1 places between them. Equal words have equal ids.
    """
    sizes = np.diff(offsets)
    none = np.zeros((0, 4), np.int64)
    if not len(ids) or sizes.max() < MIN_WORDS:
        return none
    hits = [at for at, _ in _starting_points(ids, int(sizes.max()))]
    if not hits:
        return none
    # Only sequences with a starting point are indexed. A word of its own stands before and after each.
    chosen = np.unique(np.searchsorted(offsets, np.concatenate(hits), side="right") - 1)
    part = np.repeat(np.isin(np.arange(len(sizes)), chosen), sizes)
    names, dense = np.unique(ids[part], return_inverse=True)
    first = np.concatenate([[0], np.cumsum(sizes[chosen])])
    apart = np.insert(dense.astype(np.int64), first, len(names) + np.arange(len(first)))
    found = _extended(apart, int(sizes[chosen].max()))
    begins = first[:-1] + np.arange(len(chosen)) + 1
    which = np.searchsorted(begins, found[:, 0], side="right") - 1
    start, end, period = found.T
    rows = np.stack([chosen[which], start - begins[which], end - start, period], axis=1)
    return rows[np.lexsort(rows.T[[3, 1, 0]])]


def _collapsed(column: pa.Array) -> tuple[pa.Array, np.ndarray, np.ndarray]:
    """Texts without the repetitions of their runs, each text's number of words, and the runs."""
    data, offsets = joined(column)
    begins, ends, which = words(data, offsets)
    counts = np.bincount(which, minlength=len(column))
    first = np.concatenate([[0], np.cumsum(counts)])
    found = runs_of(SpanHash(data).spans(begins, ends), first)
    # What follows a run's first period is dropped.
    edges = np.zeros(len(begins) + 1, np.int64)
    start = first[found[:, 0]] + found[:, 1]
    np.add.at(edges, start + found[:, 3], 1)
    np.add.at(edges, start + found[:, 2], -1)
    kept = np.cumsum(edges[:-1]) == 0
    begins, ends, which = begins[kept], ends[kept], which[kept]
    # Every kept word brings the white space after it, made a blank, unless it is its text's last.
    stays = np.zeros(len(data) + 1, np.int8)
    stays[begins] += 1
    stays[ends] -= 1
    stays = np.cumsum(stays[:-1], dtype=np.int8).astype(bool)
    gaps = ends[:-1][which[1:] == which[:-1]]
    stays[gaps] = True
    blanked = data.copy()
    blanked[gaps] = 32
    sizes = np.concatenate([[0], np.cumsum(stays)])[offsets]
    texts = pa.LargeStringArray.from_buffers(len(column), pa.py_buffer(sizes.astype(np.int64)), pa.py_buffer(blanked[stays]))
    return texts, counts, found


_RUN = pa.struct([("start", pa.int64()), ("length", pa.int64()), ("period", pa.int64())])


def _find(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        for part in pieces(batch, "text"):
            texts, counts, found = _collapsed(part["text"])
            rows = pa.StructArray.from_arrays([pa.array(found[:, k]) for k in (1, 2, 3)], fields=list(_RUN))
            edges = np.searchsorted(found[:, 0], np.arange(part.num_rows + 1))
            yield pa.RecordBatch.from_arrays(
                [part["doc_id"], pa.array(counts), pa.ListArray.from_arrays(pa.array(edges, pa.int32()), rows), texts.cast(pa.string())],
                names=["doc_id", "n_words", "runs", "collapsed"])


def collapse_runs(docs: DataFrame) -> DataFrame:
    """For each row of ``docs`` (doc_id, text): doc_id, n_words, runs and collapsed.

    ``runs`` lists (start, length, period) in words, by start, then period. ``collapsed`` is the text
    without the words that follow the first period of some run; single blanks part its words.
    """
    return docs.selectExpr("cast(doc_id as long) doc_id", "text").mapInArrow(
        _find, "doc_id long, n_words long, runs array<struct<start:long,length:long,period:long>>, collapsed string")

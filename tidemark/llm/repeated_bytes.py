"""Remove every byte that lies in a long string which also starts anywhere else.

Every window of 400 bytes is assigned an anchor: the smallest hash of 32 bytes inside it.
Equal windows have equal anchors at the same place. Windows that begin within the same few
places before an anchor share most of their bytes, the core, so repeats are only sought among
the occurrences of one core. The text around an occurrence, as far as its windows reach, is
its context. Equal contexts are counted by hash, which settles copies of any number. Those
within one document are settled where it is read, so a line that fills whole documents
counts once for each of them. What differs is settled on a Burrows-Wheeler transform of the
contexts of whole cores: breadth-first backward extension of intervals finds the common
prefix lengths of neighbouring suffixes in ascending order and stops at 400. Suffixes that
no shorter length parts from their neighbour begin repeated windows.

A core with very many different contexts, as at the edge of a widespread passage, would
not fit a task. Its windows are counted one by one by their hashes instead, which
gives the same result in tasks of any number.

Null texts count as empty. Matches never cross documents. Texts under 400 bytes stay whole.
Rows with the same document id and text are removed alike, as copies of each other.
"""

from __future__ import annotations

import hashlib
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tidemark.llm.text_bytes import HASHED_BYTES, SpanHash, joined, pieces
from tidemark.session import discard, run_dir

LENGTH = 400
ANCHOR = 32
#: Windows of one anchor that start in the same so many places share all other bytes, their core.
CELL = 64
#: Different contexts of one core that are put into one transform.
TOGETHER = 250
#: Bytes of contexts in one transform, about.
BLOCK_BYTES = 500_000
_DOC = "struct<doc_id: bigint, text_key: bigint>"
_PLACE = np.uint64(0xFFFFFFFF)


def _smallest_ahead(values: np.ndarray, width: int) -> np.ndarray:
    """The smallest of each ``width`` consecutive values."""
    held = 1
    while held * 2 <= width:
        values = np.minimum(values[:-held], values[held:])
        held *= 2
    rest = width - held
    return np.minimum(values[:len(values) - rest], values[rest:]) if rest else values


def _contexts(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """For each run of windows with one core: where it starts, how many there are, and the hashes of core and run.

    Of equal runs in one document only one is given. Rows without hashes are the stretches of
    windows that such runs cover.
    """
    for batch in batches:
        for part in pieces(batch, "text", HASHED_BYTES):
            data, offsets = joined(part["text"])
            if len(data) < LENGTH:
                continue
            hashes = SpanHash(data)
            grams = hashes.windows(ANCHOR)
            order = (grams & ~_PLACE) | np.arange(len(grams), dtype=np.uint64)
            anchor = (_smallest_ahead(order, LENGTH - ANCHOR + 1) & _PLACE).astype(np.int64)
            sizes = np.diff(offsets)
            doc = np.repeat(np.arange(len(sizes)), sizes)[:len(anchor)]
            inside = np.arange(len(anchor)) + LENGTH <= offsets[doc + 1]
            core = anchor - (anchor - np.arange(len(anchor))) // CELL * CELL
            change = np.ones(len(anchor), bool)
            change[1:] = (core[1:] != core[:-1]) | (doc[1:] != doc[:-1]) | (inside[1:] != inside[:-1])
            first = np.flatnonzero(change)
            count = np.diff(np.append(first, len(anchor)))
            kept = inside[first]
            first, count = first[kept], count[kept]
            cores = hashes.spans(core[first], core[first] + LENGTH - CELL + 1).view(np.int64)
            contexts = hashes.spans(first, first + count + LENGTH - 1).view(np.int64)
            once, again = _within_documents(doc[first], cores, contexts)
            covered = np.zeros(len(anchor) + 1, np.int64)
            covered[first[again]] += 1
            covered[first[again] + count[again]] -= 1
            a, b = _runs(np.cumsum(covered) > 0)
            start = np.concatenate([first[once], a])
            unhashed = np.arange(len(start)) >= once.sum()
            yield pa.RecordBatch.from_arrays([
                part["doc"].take(pa.array(doc[start])), pa.array(start - offsets[doc[start]]), pa.array(np.concatenate([count[once], b - a + 1])),
                pa.array(np.concatenate([cores[once], a]), mask=unhashed), pa.array(np.concatenate([contexts[once], a]), mask=unhashed),
            ], names=["doc", "start", "windows", "core", "context"])


def _within_documents(doc: np.ndarray, cores: np.ndarray, contexts: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """One context of each kind in a document, and all that stand there more than once."""
    key = contexts ^ (doc * 0x1E3779B97F4A7C15)
    order = np.argsort(key)
    same = key[order[1:]] == key[order[:-1]]
    for column in (doc, cores, contexts):
        same &= column[order[1:]] == column[order[:-1]]
    once, again = np.ones(len(order), bool), np.zeros(len(order), bool)
    once[order[1:][same]] = False
    again[order[1:][same]] = again[order[:-1][same]] = True
    return once, again


def suffix_order(data: np.ndarray, depth: int) -> np.ndarray:
    """Suffixes in order of at least their first ``depth`` bytes, by doubling the compared length."""
    n = len(data)
    padded = np.concatenate([data.astype(np.uint64) + np.uint64(1), np.zeros(7, np.uint64)])
    key = np.zeros(n, np.uint64)
    for k in range(7):
        key = (key << np.uint64(9)) | padded[k:k + n]
    compared = 7
    while True:
        order = np.argsort(key, kind="stable")
        ordered = key[order]
        rank = np.empty(n, np.uint64)
        steps = np.concatenate([[1], ordered[1:] != ordered[:-1]]).astype(np.uint64)
        rank[order] = np.cumsum(steps)
        if compared >= depth or rank[order[-1]] == n:
            return order
        after = np.zeros(n, np.uint64)
        after[:n - compared] = rank[compared:]
        key = (rank << np.uint64(32)) | after
        compared *= 2


def repeated_starts(data: np.ndarray, length: int = LENGTH) -> np.ndarray:
    """Whether the ``length`` bytes from each place also start at another place.

    Backward extension of an interval of suffixes by a byte gives the interval of the longer
    string. The first string length at which an interval ends between two neighbouring
    suffixes is the length of their common prefix; an interval that ends where a shorter one
    did has nothing new to show and is dropped.
    """
    n = len(data)
    order = suffix_order(data, length)
    last = data[order - 1].astype(np.int64)  # the transform: the byte before each suffix
    by_byte = np.argsort(last, kind="stable")
    keys = last[by_byte] * (n + 1) + by_byte
    moved = np.empty(n, np.int64)
    moved[by_byte] = np.arange(n)
    alphabet = np.unique(last)
    parted = np.zeros(n + 1, bool)
    parted[[0, n]] = True
    low, high = np.array([0]), np.array([n])
    for _ in range(length):
        if not len(low):
            break
        size = high - low
        one = size == 1
        few = (size > 1) & (size <= 2 * len(alphabet))
        many = size > 2 * len(alphabet)
        new_low, new_high = [moved[low[one]]], [moved[low[one]] + 1]
        if few.any():
            a, s = low[few], size[few]
            place = np.arange(s.sum()) - np.repeat(np.cumsum(s) - s, s) + np.repeat(a, s)
            group = np.repeat(np.arange(len(a)), s) * 256 + last[place]
            by = np.argsort(group, kind="stable")
            edges = np.flatnonzero(np.concatenate([[True], group[by][1:] != group[by][:-1], [True]]))
            new_low.append(moved[place[by[edges[:-1]]]])
            new_high.append(moved[place[by[edges[1:] - 1]]] + 1)
        if many.any():
            base = alphabet[None, :] * (n + 1)
            a = np.searchsorted(keys, base + low[many][:, None]).ravel()
            b = np.searchsorted(keys, base + high[many][:, None]).ravel()
            new_low.append(a[a < b])
            new_high.append(b[a < b])
        low, high = np.concatenate(new_low), np.concatenate(new_high)
        fresh = ~parted[high]
        low, high = low[fresh], high[fresh]
        # Intervals of one length that end at the same place are the same.
        parted[high] = True
    again = ~parted[1:n]
    result = np.zeros(n, bool)
    result[order[1:][again]] = True
    result[order[:-1][again]] = True
    return result


def _runs(flags: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """First and last place of every run of true flags."""
    edges = np.diff(np.concatenate([[0], flags.astype(np.int8), [0]]))
    return np.flatnonzero(edges == 1), np.flatnonzero(edges == -1) - 1


def _transformed(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Repeated windows of contexts that come core by core."""

    def settle(rows: list[tuple]) -> pa.RecordBatch:
        texts = [x["bytes"] for x in rows]
        data, found = np.frombuffer(b"\0".join(texts) + b"\0", np.uint8), []
        repeated = repeated_starts(data)
        at = 0
        for row, text in zip(rows, texts):
            a, b = _runs(repeated[at:at + len(text) - LENGTH + 1])
            found += [(row["doc"], row["start"] + x, row["start"] + y) for x, y in zip(a.tolist(), b.tolist())]
            at += len(text) + 1
        return pa.RecordBatch.from_pylist([{"doc": d, "first": a, "last": b} for d, a, b in found], schema=_SPANS)

    held: list[dict] = []
    size, core = 0, None
    for batch in batches:
        for row in batch.to_pylist():
            if row["core"] != core and size > BLOCK_BYTES:
                yield settle(held)
                held, size = [], 0
            core = row["core"]
            held.append(row)
            size += len(row["bytes"])
    if held:
        yield settle(held)


_SPANS = pa.schema([("doc", pa.struct([("doc_id", pa.int64()), ("text_key", pa.int64())])), ("first", pa.int64()), ("last", pa.int64())])


def _cut(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """The bytes of each text's open contexts, all cut from one encoding of the text."""
    for batch in batches:
        for part in pieces(batch, "text"):
            rows = []
            for doc, text, contexts in zip(*(part[c].to_pylist() for c in ("doc", "text", "contexts"))):
                data = text.encode("utf-8", "surrogatepass")
                rows += [(x["core"], x["kinds"], doc, x["start"], data[x["start"]:x["start"] + x["windows"] + LENGTH - 1]) for x in contexts]
            yield pa.RecordBatch.from_arrays(
                [pa.array(x, t) for x, t in zip(zip(*rows), (pa.int64(), pa.int64(), _SPANS.field("doc").type, pa.int64(), pa.binary()))],
                names=["core", "kinds", "doc", "start", "bytes"])


def _window_hashes(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Every window of the given contexts with its hash."""
    for batch in batches:
        for row in batch.to_pylist():
            hashes = SpanHash(np.frombuffer(row["bytes"], np.uint8)).windows(LENGTH).view(np.int64)
            yield pa.RecordBatch.from_arrays([
                pa.array([row["core"]] * len(hashes)), pa.array([row["doc"]] * len(hashes), _SPANS.field("doc").type),
                pa.array(row["start"] + np.arange(len(hashes))), pa.array(hashes)], names=["core", "doc", "first", "hash"])


def _rest(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """What is left of each text without its repeated spans."""
    for batch in batches:
        rows = []
        for doc_id, text, spans in zip(*(batch[c].to_pylist() for c in ("doc_id", "text", "spans"))):
            data = (text or "").encode("utf-8", "surrogatepass")
            kept, at, removed, runs = [], 0, 0, 0
            end = -1
            for span in sorted((s["first"], s["last"] + LENGTH) for s in spans or ()):
                if span[0] > end:
                    runs += 1
                    kept.append(data[at:span[0]])
                    removed += span[1] - span[0]
                else:
                    removed += max(0, span[1] - end)
                end = at = max(end, span[1])
            kept.append(data[at:])
            rows.append((doc_id, len(data), removed, runs, b"".join(kept)))
        yield pa.RecordBatch.from_arrays(
            [pa.array(x, t) for x, t in zip(zip(*rows), (pa.int64(), pa.int64(), pa.int64(), pa.int64(), pa.binary()))] if rows else
            [pa.array([], t) for t in (pa.int64(), pa.int64(), pa.int64(), pa.int64(), pa.binary())],
            names=["doc_id", "n_bytes", "n_removed", "n_spans", "kept"])


def _saved(frame: DataFrame, name: str) -> DataFrame:
    path = run_dir(frame.sparkSession, name)
    frame.write.parquet(path)
    return frame.sparkSession.read.parquet(path)


def repeated_windows(docs: DataFrame) -> DataFrame:
    """Starts of repeated windows of ``docs`` (doc, text): doc, first, last; runs may touch."""
    spark = docs.sparkSession
    found = run_dir(spark, "contexts")
    docs.mapInArrow(_contexts, f"doc {_DOC}, start long, windows long, core long, context long").write.parquet(found)
    # Most cores occur once. They are told apart by their number alone, so that only what may repeat is compared.
    runs = spark.read.parquet(found)
    every = runs.filter("core is not null")
    within = _saved(runs.filter("core is null").select(
        "doc", F.col("start").alias("first"), (F.col("start") + F.col("windows") - 1).alias("last")), "repeats_within_documents")
    cores = _saved(every.groupBy("core").agg(F.count("*").alias("total")).filter("total > 1").select("core"), "repeated_cores")
    contexts = _saved(every.join(cores, "core", "left_semi"), "repeated_contexts")
    discard(spark, found)

    kinds = _saved(contexts.groupBy("core", "context").agg(
        F.count("*").alias("copies"), F.min(F.struct("doc", "start", "windows")).alias("one")), "context_kinds")
    copied = contexts.join(kinds.filter("copies > 1").select("core", "context"), ["core", "context"], "left_semi").select(
        "doc", F.col("start").alias("first"), (F.col("start") + F.col("windows") - 1).alias("last"))

    several = kinds.groupBy("core").agg(F.count("*").alias("kinds")).filter("kinds > 1")
    open_contexts = (kinds.join(several, "core").groupBy("one.doc")
                     .agg(F.collect_list(F.struct("core", "kinds", "one.start", "one.windows")).alias("contexts")))
    cut = _saved(docs.join(open_contexts, "doc").mapInArrow(_cut, f"core long, kinds long, doc {_DOC}, start long, bytes binary"), "open_contexts")
    spans = f"doc {_DOC}, first long, last long"
    small = (cut.filter(F.col("kinds") <= TOGETHER).select("core", "doc", "start", "bytes")
             .repartition("core").sortWithinPartitions("core").mapInArrow(_transformed, spans))
    windows = (cut.filter(F.col("kinds") > TOGETHER).select("core", "doc", "start", "bytes")
               .repartition("core", "doc", "start").mapInArrow(_window_hashes, f"core long, doc {_DOC}, first long, hash long"))
    again = windows.groupBy("core", "hash").agg(F.count("*").alias("n")).filter("n > 1").select("core", "hash")
    large = windows.join(again, ["core", "hash"]).select("doc", "first", F.col("first").alias("last"))
    return within.unionByName(copied).unionByName(small).unionByName(large)


def without_repeats(docs: DataFrame) -> DataFrame:
    """``docs`` (doc_id, text) without repeated bytes: doc_id, n_bytes, n_removed, n_spans, kept (binary)."""
    keyed = docs.select(F.struct(F.col("doc_id").cast("long").alias("doc_id"), F.xxhash64("text").alias("text_key")).alias("doc"), "text")
    spans = (repeated_windows(keyed).groupBy("doc").agg(F.collect_set(F.struct("first", "last")).alias("spans")))
    return (keyed.join(_saved(spans, "repeated_spans"), "doc", "left").select("doc.doc_id", "text", "spans")
            .mapInArrow(_rest, "doc_id long, n_bytes long, n_removed long, n_spans long, kept binary"))

"""Group near-duplicate documents: a Jaccard join of word shingles along chosen paths.

Equal texts are joined first, so every distinct text is compared once. Each run then
splits the texts by a shingle sampled from each set (the smallest under a random order,
which two sets share with a probability equal to their similarity), and splits parts that
are still large by further samples. Small parts are compared by brute force; a part that
stays large because its texts are alike is compared block by block. Runs with other
samples repeat until a pair at the least similarity is found with the probability asked
for.

In a part, signatures rule out unlike pairs before their shingle sets are compared
exactly. A pair that meets in several runs is left to the first of them, so links are
counted, not listed: no step puts out more than a row for each text of a part. Links are
then followed to whole groups.

Shingles are five words between white space; a shorter text is one shingle. Texts without
words are alike only if equal. Null texts are never linked. Rows with the same document id
count as one document. Rows without a document id get the group of their text.
"""

from __future__ import annotations

import math
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tidemark.llm.id_joins import join_ids
from tidemark.llm.text_bytes import HASHED_BYTES, SpanHash, joined, mix, pieces, words
from tidemark.session import run_dir

WORDS = 5
SIMILARITY = 0.8
RECALL = 0.995
DEPTH = 3
#: Texts of one part that are compared in one go.
PART_ROWS = 250
SIGNATURE = 64
#: Signatures may fall short of the similarity by this much: five standard errors. The
#: signature is the same in every run, so a pair that it hides would never be found.
SLACK = 0.25
#: Pairs compared at once in a task.
PAIRS = 200_000


def runs_for(similarity: float = SIMILARITY, recall: float = RECALL) -> int:
    """Runs after which a pair has met with the given probability, if all runs split DEPTH times."""
    return math.ceil(math.log(1 - recall) / math.log(1 - similarity ** DEPTH))


def shingles(data: np.ndarray, offsets: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Hash and document number of every shingle, in order."""
    starts, ends, doc = words(data, offsets)
    hashes = SpanHash(data).spans(starts, ends)
    n = len(doc)
    total = np.zeros(n, np.uint64)
    whole = np.zeros(n, bool)
    for k in range(WORDS):
        same = np.zeros(n, bool)
        same[:n - k] = doc[k:] == doc[:n - k]
        following = np.zeros(n, np.uint64)
        following[:n - k] = hashes[k:]
        total = mix(total + np.where(same, following, np.uint64(k + 1)))
        whole = same
    first = np.ones(n, bool)
    first[1:] = doc[1:] != doc[:-1]
    kept = whole | first
    return total[kept], doc[kept]


def _signed(runs: int):
    """Rows with signature and, for each run and depth, the hash of the path so far."""

    def sign(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        odd = mix(np.arange(1, SIGNATURE + runs * DEPTH + 1, dtype=np.uint64)) | np.uint64(1)
        for batch in batches:
            for part in pieces(batch, "text", HASHED_BYTES):
                hashes, doc = shingles(*joined(part["text"]))
                has, at = np.unique(doc, return_index=True)
                least = np.zeros((len(odd), len(has)), np.uint64)
                if len(has):
                    for i, factor in enumerate(odd):
                        np.minimum.reduceat((hashes ^ (factor >> np.uint64(7))) * factor, at, out=least[i])
                signature = np.ascontiguousarray((least[:SIGNATURE] >> np.uint64(32)).T.astype("<u4"))
                paths = np.zeros((len(has), runs * DEPTH), np.int64)
                for run in range(runs):
                    path = np.full(len(has), run + 1, np.uint64)
                    for depth in range(DEPTH):
                        path = mix(path + mix(least[SIGNATURE + run * DEPTH + depth]))
                        paths[:, run * DEPTH + depth] = path.view(np.int64)
                out_signature: list = [None] * part.num_rows
                out_paths: list = [None] * part.num_rows
                for i, row in enumerate(has.tolist()):
                    out_signature[row], out_paths[row] = signature[i].tobytes(), paths[i]
                yield pa.RecordBatch.from_arrays(
                    [part["doc_id"], part["text_key"], pa.array(out_signature, pa.binary()), pa.array(out_paths, pa.list_(pa.int64()))],
                    names=["doc_id", "text_key", "signature", "paths"])

    return sign


def _saved(frame: DataFrame, name: str) -> DataFrame:
    path = run_dir(frame.sparkSession, name)
    frame.write.parquet(path)
    return frame.sparkSession.read.parquet(path)


def _parts(texts: DataFrame, runs: int) -> DataFrame:
    """(id, run, part, size): the part in which each text is compared in each run; parts of one are left out."""
    level = lambda depth: F.element_at("paths", F.col("run") * DEPTH + depth + 1)
    rows = (texts.select("id", "paths", F.explode(F.sequence(F.lit(0), F.lit(runs - 1))).alias("run"))
            .select("id", "run", level(0).alias("part"), *[level(d).alias(f"next{d}") for d in range(1, DEPTH)]))
    for depth in range(DEPTH):
        sizes = rows.groupBy("part").agg(F.count("*").alias("size")).filter("size > 1")
        rows = rows.join(sizes, "part")
        if depth < DEPTH - 1:
            deeper = F.when(F.col("size") > PART_ROWS, F.col(f"next{depth + 1}")).otherwise(F.col("part"))
            rows = _saved(rows.select("id", "run", deeper.alias("part"), *[f"next{d}" for d in range(depth + 2, DEPTH)]), "shingle_parts")
    return rows.select("id", "run", "part", "size")


def _groups(keys: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """All pairs of rows with equal keys; equal keys stand together."""
    n = len(keys)
    edges = np.flatnonzero(np.concatenate([[True], keys[1:] != keys[:-1], [True]]))
    last = np.repeat(edges[1:], np.diff(edges))
    after = last - np.arange(n) - 1
    left = np.repeat(np.arange(n), after)
    return left, left + 1 + np.arange(len(left)) - np.repeat(np.cumsum(after) - after, after)


def _whole_tiles(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.Table]:
    """Tables of whole tiles, each with about PAIRS pairs; a tile's rows come one after another."""
    held: list[pa.RecordBatch] = []

    def cut(table: pa.Table, final: bool) -> Iterator[pa.Table]:
        keys = table["tile"].to_numpy()
        edges = np.flatnonzero(np.concatenate([[True], keys[1:] != keys[:-1]]))
        pairs = np.cumsum(np.diff(np.append(edges, len(keys))) ** 2 // 2)
        begin = 0
        for k in range(1, len(edges)):
            if pairs[k] - (pairs[begin - 1] if begin else 0) > PAIRS:
                yield table.slice(edges[begin], edges[k] - edges[begin])
                begin = k
        if final:
            yield table.slice(edges[begin])
        else:
            held.extend(table.slice(edges[begin]).to_batches())

    for batch in batches:
        if batch.num_rows:
            held.append(batch)
            table = pa.Table.from_batches(held)
            held = []
            yield from cut(table, False)
    if held:
        yield from cut(pa.Table.from_batches(held), True)


def _likely_pairs(table: pa.Table) -> tuple[np.ndarray, np.ndarray]:
    """Pairs of a tile that meet here first and whose signatures are alike."""
    left, right = _groups(table["tile"].to_numpy())
    block, across, run = (table[c].to_numpy() for c in ("block", "across", "run"))
    kept = ~across[left] | (block[left] != block[right])
    left, right = left[kept], right[kept]
    parts = np.stack(table["parts"].to_numpy())
    signatures = np.frombuffer(b"".join(table["signature"].to_pylist()), "<u4").reshape(-1, SIGNATURE)
    alike = np.zeros(len(left), np.int16)
    for i in range(SIGNATURE):
        alike += signatures[left, i] == signatures[right, i]
    kept = alike >= (SIMILARITY - SLACK) * SIGNATURE
    for earlier in range(parts.shape[1]):
        met = (parts[left, earlier] == parts[right, earlier]) & (parts[left, earlier] != 0)
        kept &= ~(met & (earlier < run[left]))
    return left[kept], right[kept]


def _flag(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for table in _whole_tiles(batches):
        rows = np.unique(np.concatenate(_likely_pairs(table)))
        if len(rows):
            yield from table.take(pa.array(rows)).combine_chunks().to_batches()


def _shared(sets: list[np.ndarray], left: np.ndarray, right: np.ndarray) -> np.ndarray:
    """Number of shingles that both sets of each pair hold."""
    every = np.concatenate(sets)
    row = np.repeat(np.arange(len(sets)), [len(x) for x in sets])
    _, column, times = np.unique(every, return_inverse=True, return_counts=True)
    several = times[column] > 1
    row, column = row[several], column[several]
    column = np.unique(column, return_inverse=True)[1]
    if len(left) <= 4 * len(sets):
        mine = np.split(column, np.searchsorted(row, np.arange(1, len(sets))))
        return np.array([len(np.intersect1d(mine[a], mine[b], assume_unique=True)) for a, b in zip(left, right)], np.int64)
    order = np.argsort(column, kind="stable")
    row, column = row[order], column[order]
    total = np.zeros((len(sets), len(sets)), np.float32)
    for first in range(0, int(column[-1]) + 1 if len(column) else 0, 2048):
        a, b = np.searchsorted(column, [first, first + 2048])
        held = np.zeros((len(sets), 2048), np.float32)
        held[row[a:b], column[a:b] - first] = 1
        total += held @ held.T
    return total[left, right].astype(np.int64)


def _verify(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """For each text of a tile the number of its links there and the smallest id they lead to."""
    for table in _whole_tiles(batches):
        sets = [np.frombuffer(x, np.uint64) for x in table["shingles"].to_pylist()]
        sizes = np.array([len(x) for x in sets])
        left, right = _likely_pairs(table)
        linked = np.zeros(len(left), bool)
        keys = table["tile"].to_numpy()
        edges = np.flatnonzero(np.concatenate([[True], keys[1:] != keys[:-1], [True]]))
        at = np.searchsorted(left, edges)
        for a, b, first, last in zip(edges, edges[1:], at, at[1:]):
            if last > first:
                x, y = left[first:last], right[first:last]
                shared = _shared(sets[a:b], x - a, y - a)
                linked[first:last] = shared >= SIMILARITY * (sizes[x] + sizes[y] - shared) - 1e-9
        left, right = left[linked], right[linked]
        ids = table["id"].to_numpy()
        root = ids.copy()
        while True:
            least = np.minimum(root[left], root[right])
            before = root.copy()
            np.minimum.at(root, left, least)
            np.minimum.at(root, right, least)
            if (root == before).all():
                break
        links = np.bincount(left, minlength=len(ids)) + np.bincount(right, minlength=len(ids))
        rows = np.flatnonzero(links)
        yield pa.RecordBatch.from_arrays([pa.array(ids[rows]), pa.array(links[rows]), pa.array(root[rows])], names=["id", "links", "root"])


def _shingle_sets(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        for part in pieces(batch, "text", HASHED_BYTES):
            hashes, doc = shingles(*joined(part["text"]))
            edges = np.searchsorted(doc, np.arange(part.num_rows + 1)).tolist()
            sets = [np.unique(hashes[a:b]).tobytes() for a, b in zip(edges, edges[1:])]
            yield pa.RecordBatch.from_arrays([part["doc_id"], pa.array(sets, pa.binary())], names=["id", "shingles"])


def connected(edges: DataFrame) -> DataFrame:
    """(id, root): the smallest id that each id of ``edges`` (a, b) is connected with.

    Every round joins each node's neighbours to the smallest of them, first the larger ones
    and then the smaller ones, until nothing changes. Only minima are gathered for a node,
    never its neighbours, so a node may have any number of them.
    """
    spark = edges.sparkSession
    edges = _saved(edges.filter("a != b").select(F.greatest("a", "b").alias("a"), F.least("a", "b").alias("b")).distinct(), "links")
    state = None
    while True:
        both = edges.unionByName(edges.select(F.col("b").alias("a"), F.col("a").alias("b")))
        least = both.groupBy("a").agg(F.min("b").alias("m")).select("a", F.least("a", "m").alias("m"))
        larger = both.join(least, "a").filter("b > a").select(F.col("b").alias("a"), F.col("m").alias("b")).filter("a != b").distinct()
        least = larger.groupBy("a").agg(F.min("b").alias("m"))
        down = larger.join(least, "a")
        edges = _saved(down.select(F.col("b").alias("a"), F.col("m").alias("b")).unionByName(down.select("a", F.col("m").alias("b")))
                       .filter("a != b").distinct(), "links")
        now = edges.agg(F.count("*"), F.sum(F.xxhash64("a", "b").cast("decimal(38,0)"))).first()
        if now == state:
            return edges.groupBy("a").agg(F.min("b").alias("root")).select(F.col("a").alias("id"), "root")
        state = now


def near_duplicates(docs: DataFrame, recall: float = RECALL) -> DataFrame:
    """``docs`` (doc_id, text) in groups: doc_id, group_id, links, copies.

    ``group_id`` is the smallest document id of the group, ``links`` the number of other texts
    that are at least 80 % alike, ``copies`` the number of rows with the same text.
    """
    runs = runs_for(SIMILARITY, recall)
    docs = docs.select(F.col("doc_id").cast("long"), "text")
    signed = docs.select("doc_id", "text", F.md5("text").alias("text_key")).mapInArrow(
        _signed(runs), "doc_id long, text_key string, signature binary, paths array<bigint>")
    signed = _saved(signed, "signatures")
    members = signed.select("doc_id", "text_key")
    texts = _saved(signed.filter("text_key is not null").groupBy("text_key").agg(
        F.min("doc_id").alias("id"), F.count("*").alias("copies"), F.first("signature").alias("signature"), F.first("paths").alias("paths")), "texts")
    comparable = texts.filter("id is not null and signature is not null")

    parts = _saved(_parts(comparable, runs), "shingle_parts")
    met = F.map_from_entries(F.collect_list(F.struct("run", "part")))
    by_run = F.transform(F.sequence(F.lit(0), F.lit(runs - 1)), lambda r: F.coalesce(F.try_element_at("met", r), F.lit(0)))
    places = (parts.dropDuplicates(["id", "run"]).groupBy("id").agg(met.alias("met"), F.collect_list(F.struct("run", "part", "size")).alias("places"))
              .select("id", by_run.alias("parts"), F.explode("places").alias("place")).select("id", "parts", "place.*"))
    blocks = F.ceil(F.col("size") / PART_ROWS).cast("int")
    tiles = (places.join(comparable.select("id", "signature"), "id")
             .withColumn("blocks", blocks).withColumn("block", F.pmod(F.xxhash64("id"), "blocks").cast("int"))
             .withColumn("other", F.explode(F.sequence(F.lit(0), F.col("blocks") - 1)))
             .select("id", "run", "parts", "signature", "block", (F.col("block") != F.col("other")).alias("across"),
                     F.xxhash64("run", "part", F.least("block", "other"), F.greatest("block", "other")).alias("tile")))
    # A text of the diagonal tile meets only its own block; across blocks, only the other one.
    shape = "id long, run int, parts array<bigint>, signature binary, block int, across boolean, tile long"
    likely = _saved(tiles.repartition("tile").sortWithinPartitions("tile", "id").mapInArrow(_flag, shape), "likely")

    ids = likely.select(F.col("id").alias("doc_id")).distinct()
    sets = (join_ids(docs, ids, "left_semi").mapInArrow(_shingle_sets, "id long, shingles binary")
            .groupBy("id").agg(F.min("shingles").alias("shingles")))
    links = _saved(likely.join(sets, "id").repartition("tile").sortWithinPartitions("tile", "id")
                   .mapInArrow(_verify, "id long, links long, root long"), "links")
    groups = connected(links.select(F.col("id").alias("a"), F.col("root").alias("b")))
    counts = links.groupBy("id").agg(F.sum("links").alias("links"))
    named = texts.select("text_key", "id", "copies").join(groups, "id", "left").join(counts, "id", "left").select(
        "text_key", F.coalesce("root", "id").alias("group_id"), F.coalesce("links", F.lit(0)).cast("long").alias("links"), "copies")
    return members.join(named, "text_key", "left").select(
        "doc_id", F.coalesce("group_id", "doc_id").alias("group_id"), F.coalesce("links", F.lit(0)).cast("long").alias("links"),
        F.coalesce("copies", F.lit(1)).cast("long").alias("copies"))

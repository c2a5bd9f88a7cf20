"""Token files: the ids of all documents in one long array, with compact document boundaries.

A token file set is a Parquet folder of blocks in document order. A block holds the
ids of consecutive documents as packed little-endian integers and their end offsets
in Elias-Fano form: the low bits of each offset packed side by side, the high bits as
a bitmap with one set bit for each document, and the bitmap position of every 64th
document. That takes about two bits and the low bits for each document, and finding
one document's offset reads a few bytes of the bitmap.

Null texts are encoded as empty ones; every document, empty or not, ends with the end
id. Rows without a document id come first and keep a null id; rows with one id stand
together in the order of their texts. Other columns are ignored. An empty table gives
an empty file set.
"""

from __future__ import annotations

import os
import re
import struct

import numpy as np
import pyarrow as pa
from pyspark import TaskContext
from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from tidemark.llm.text_bytes import pieces

SELECT_EVERY = 64
BLOCK_SCHEMA = (
    "shard int, block int, start long, n_ids long, doc_ids array<bigint>, "
    "low_bits int, low binary, high binary, marks binary, id_bytes int, ids binary"
)
#: Distinct words whose ids a task remembers from one piece of text to the next, about.
REMEMBERED_WORDS = 100_000
#: Words that each task encodes both ways before it trusts the short way.
TESTED_WORDS = 500
#: Latin letters, then any ASCII punctuation but the apostrophe.
_LATIN_WORD = re.compile(r"([A-Za-zÀ-ÖØ-öø-įı-ɏ]+)([!-&(-/:-@\[-`{-~]*)")


def pack_offsets(offsets: np.ndarray, total: int) -> tuple[int, bytes, bytes, bytes]:
    """Elias-Fano form of ascending offsets up to ``total``: low bit count, low bits, bitmap, marks."""
    n = len(offsets)
    low_bits = max(0, int(total // max(n, 1)).bit_length() - 1)
    low = (offsets[:, None] >> np.arange(low_bits)) & 1
    ones = (offsets >> low_bits) + np.arange(n)
    bitmap = np.zeros(n + (total >> low_bits) + 1, np.uint8)
    bitmap[ones] = 1
    return (
        low_bits,
        np.packbits(low.astype(np.uint8).ravel(), bitorder="little").tobytes(),
        np.packbits(bitmap, bitorder="little").tobytes(),
        ones[::SELECT_EVERY].astype("<i8").tobytes(),
    )


def select_offset(i: int, low_bits: int, low: bytes, high: bytes, marks: bytes) -> int:
    """The i-th offset alone: jump to the mark before it, then count set bits."""
    at = int(np.frombuffer(marks, "<i8")[i // SELECT_EVERY])
    left, byte = i % SELECT_EVERY, at // 8
    word = high[byte] >> (at % 8) << (at % 8)
    while left >= word.bit_count():
        left -= word.bit_count()
        byte += 1
        word = high[byte]
    for _ in range(left):
        word &= word - 1
    one = byte * 8 + (word & -word).bit_length() - 1
    first = i * low_bits
    value = int.from_bytes(low[first // 8:(first + low_bits + 7) // 8], "little") >> (first % 8)
    return ((one - i) << low_bits) | (value & ((1 << low_bits) - 1))


def unpack_offsets(n: int, low_bits: int, low: bytes, high: bytes) -> np.ndarray:
    """All n offsets."""
    ones = np.flatnonzero(np.unpackbits(np.frombuffer(high, np.uint8), bitorder="little"))[:n]
    bits = np.unpackbits(np.frombuffer(low, np.uint8), bitorder="little")[:n * low_bits].reshape(n, low_bits)
    return ((ones - np.arange(n)) << low_bits) | (bits.astype(np.int64) << np.arange(low_bits)).sum(axis=1)


def _encoder(tokenizer_json: str):
    """A function from texts to their packed ids; each distinct word is encoded once.

    The tokenizer drops white space and never joins what it separates, so a text's
    ids are those of its words. Spaces and line feeds are the cuts made here; what
    other white space does inside a word is left to the tokenizer. Latin words go
    straight to the tokenizer's merge model, in lower case and spelled as its byte
    alphabet spells them. The first words are encoded both ways, and where the results
    differ (another kind of tokenizer), all words take the long way.
    """
    from tokenizers import Tokenizer

    tokenizer = Tokenizer.from_str(tokenizer_json)
    known: dict[str, bytes] = {"": b""}
    stems: dict[str, bytes] = {}
    spelling: dict[int, str] = {}
    plain = {"tested": 0, "on": True}

    def long_way(new: list[str]) -> list[bytes]:
        coded = tokenizer.encode(new, is_pretokenized=True, add_special_tokens=False)
        edges = np.searchsorted(np.array(coded.word_ids, np.int64), np.arange(len(new) + 1)).tolist()
        packed = np.array(coded.ids, "<u4").tobytes()
        return [packed[4 * a:4 * b] for a, b in zip(edges, edges[1:])]

    folds = long_way(["Word"]) == long_way(["word"])

    def stem(word: str) -> bytes:
        word = word.lower()
        found = stems.get(word)
        if found is None:
            if not word.isascii():
                for c in set(word):
                    if ord(c) not in spelling:
                        spelling[ord(c)] = "".join(p for p, _ in tokenizer.pre_tokenizer.pre_tokenize_str(c))
            ids = [t.id for t in tokenizer.model.tokenize(word.translate(spelling))]
            found = stems[word] = struct.pack(f"<{len(ids)}I", *ids)
        return found

    def learn(new: list[str]) -> None:
        others = []
        for word in new:
            match = _LATIN_WORD.fullmatch(word) if plain["on"] else None
            if not match:
                others.append(word)
                continue
            known[word] = stem(match[1]) + (tail(match[2]) if match[2] else b"")
        for at in range(0, len(others), 10_000):
            part = others[at:at + 10_000]
            known.update(zip(part, long_way(part)))

    def tail(marks: str) -> bytes:
        if marks not in stems:
            stems[marks] = long_way([marks])[0]
        return stems[marks]

    def lowered(text: str) -> str:
        # Fewer distinct words, where lower case can neither change nor make anything else.
        return text.lower() if folds and "\u03a3" not in text and "<" not in text else text

    def encode(texts: list[str | None]) -> list[bytes]:
        split = [lowered(t or "").replace("\n", " ").split(" ") for t in texts]
        words = set().union(*split)
        if len(known) > REMEMBERED_WORDS:
            # Frequent words are at hand in any piece of text, so they are not encoded again.
            at_hand = {w: known[w] for w in words if w in known}
            known.clear()
            stems.clear()
            known.update(at_hand, **{"": b""})
        new = list(words.difference(known))
        learn(new)
        if plain["on"] and plain["tested"] < TESTED_WORDS and new:
            tested = new[:TESTED_WORDS]
            plain["tested"] += len(tested)
            if long_way(tested) != [known[w] for w in tested]:
                plain["on"] = False
                learn(new)
        return [b"".join(map(known.__getitem__, words)) for words in split]

    return encode


def _blocks(tokenizer_json, end_id: int, block_ids: int):
    def write(batches):
        os.environ["TOKENIZERS_PARALLELISM"] = "false"
        encode = _encoder(tokenizer_json.value)
        end = np.array([end_id], "<u4").tobytes()
        shard = TaskContext.get().partitionId()
        state = {"block": 0, "start": 0}
        doc_ids: list[int | None] = []
        coded: list[bytes] = []

        def block():
            ids = np.frombuffer(b"".join(coded), "<u4")
            ends = np.cumsum([len(x) // 4 for x in coded])
            low_bits, low, high, marks = pack_offsets(ends, len(ids))
            width = 2 if not len(ids) or ids.max() < 1 << 16 else 4
            row = {
                "shard": shard, "block": state["block"], "start": state["start"], "n_ids": len(ids),
                "doc_ids": list(doc_ids), "low_bits": low_bits, "low": low, "high": high, "marks": marks,
                "id_bytes": width, "ids": ids.astype(f"<u{width}").tobytes(),
            }
            state["block"] += 1
            state["start"] += len(ids)
            doc_ids.clear()
            coded.clear()
            return pa.RecordBatch.from_pylist([row], schema=_BLOCK_ARROW)

        held = 0
        for batch in batches:
            for part in pieces(batch, "text"):
                for doc_id, ids in zip(part["doc_id"].to_pylist(), encode(part["text"].to_pylist())):
                    doc_ids.append(doc_id)
                    coded.append(ids + end)
                    held += len(ids) // 4 + 1
                    if held >= block_ids:
                        yield block()
                        held = 0
        if doc_ids:
            yield block()

    return write


_BLOCK_ARROW = pa.schema([
    ("shard", pa.int32()), ("block", pa.int32()), ("start", pa.int64()), ("n_ids", pa.int64()),
    ("doc_ids", pa.list_(pa.int64())), ("low_bits", pa.int32()), ("low", pa.binary()), ("high", pa.binary()),
    ("marks", pa.binary()), ("id_bytes", pa.int32()), ("ids", pa.binary()),
])


def write_token_files(docs: DataFrame, path: str, tokenizer_json: str, end_id: int, block_ids: int = 1 << 20) -> None:
    """Encode ``docs`` (doc_id, text) and write the token files to ``path`` in ascending doc_id order.

    ``tokenizer_json`` is the text of a tokenizer definition that drops white space.
    A range shuffle puts the documents in order; each task then streams through its
    range and holds one block of about ``block_ids`` ids at a time.
    """
    shared = docs.sparkSession.sparkContext.broadcast(tokenizer_json)
    (docs.select(F.col("doc_id").cast("long"), F.col("text"))
         .repartitionByRange("doc_id")
         .sortWithinPartitions("doc_id", "text")
         .mapInArrow(_blocks(shared, end_id, block_ids), BLOCK_SCHEMA)
         .write.option("compression", "zstd").parquet(path))


def _documents(batches):
    for batch in batches:
        for row in batch.to_pylist():
            ends = unpack_offsets(len(row["doc_ids"]), row["low_bits"], row["low"], row["high"])
            starts = np.concatenate([[0], ends[:-1]])
            ids = np.frombuffer(row["ids"], f"<u{row['id_bytes']}").astype("<u4").tobytes()
            yield pa.RecordBatch.from_arrays([
                pa.array(row["doc_ids"], pa.int64()), pa.array(starts + row["first"]), pa.array(ends - starts),
                pa.array([ids[4 * a:4 * b] for a, b in zip(starts.tolist(), ends.tolist())], pa.binary()),
            ], names=["doc_id", "start", "n_tokens", "ids"])


def read_token_files(spark: SparkSession, path: str) -> DataFrame:
    """Every document of a file set: doc_id, start (ids before it), n_tokens, ids (packed 32-bit integers).

    Ids before a block are those of earlier shards, summed over one row for each
    shard, plus those of the shard's earlier blocks, which the block itself names.
    """
    blocks = spark.read.parquet(path)
    before: Column = F.sum("n").over(Window.orderBy("shard")) - F.col("n")
    shards = blocks.groupBy("shard").agg(F.sum("n_ids").alias("n")).select("shard", before.alias("before"))
    return (blocks.join(shards, "shard")
                  .select("doc_ids", "low_bits", "low", "high", "id_bytes", "ids",
                          (F.col("before") + F.col("start")).alias("first"))
                  .mapInArrow(_documents, "doc_id long, start long, n_tokens long, ids binary"))

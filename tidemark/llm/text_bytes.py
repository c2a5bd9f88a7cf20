"""The UTF-8 bytes of many texts as one NumPy array, with hashes of any span of them.

A rolling hash over the whole array gives the hash of any span from two sums, so
words, shingles and byte windows are hashed without a Python loop.
"""

from __future__ import annotations

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

#: Texts are worked on in pieces of about this many bytes, which bounds a task's memory.
PIECE_BYTES = 2 << 20
#: Hashing takes some 50 bytes of memory for each byte of text, so pieces that are hashed are smaller.
HASHED_BYTES = 1 << 19
_STEP = 0x9E3779B97F4A7C15
_STEP_INVERSE = pow(_STEP, -1, 1 << 64)


def mix(x: np.ndarray) -> np.ndarray:
    """Spread the bits of 64-bit numbers; a one-to-one mapping."""
    x = x ^ (x >> np.uint64(31))
    x = x * np.uint64(0x7FB5D329728EA185)
    x = x ^ (x >> np.uint64(27))
    x = x * np.uint64(0x81DADEF4BC2DD44D)
    return x ^ (x >> np.uint64(33))


def pieces(batch: pa.RecordBatch, column: str, limit: int = PIECE_BYTES):
    """Slices of whole rows whose texts hold about ``limit`` bytes; a longer text comes alone."""
    if not batch.num_rows:
        return
    sizes = np.asarray(pc.fill_null(pc.binary_length(batch[column]), 0), dtype=np.int64)
    part = (np.cumsum(sizes) - sizes) // limit
    edges = [0, *(np.flatnonzero(np.diff(part)) + 1).tolist(), batch.num_rows]
    for a, b in zip(edges, edges[1:]):
        yield batch.slice(a, b - a)


def joined(column: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """All texts' bytes one after another (null: empty), and the n + 1 offsets between them."""
    values = pc.fill_null(column.cast(pa.binary()), b"").cast(pa.large_binary())
    _, offsets, data = values.buffers()
    at = np.frombuffer(offsets, dtype=np.int64)[values.offset:values.offset + len(values) + 1]
    held = np.frombuffer(data, dtype=np.uint8) if data is not None and data.size else np.zeros(0, np.uint8)
    return held[at[0]:at[-1]], at - at[0]


class SpanHash:
    """64-bit hashes of byte spans: equal bytes give equal hashes wherever they stand."""

    def __init__(self, data: np.ndarray):
        codes = mix(np.arange(1, 257, dtype=np.uint64) * np.uint64(_STEP))
        n = len(data)
        up = np.full(n, _STEP, np.uint64)
        up[:1] = 1
        self._sums = np.zeros(n + 1, np.uint64)
        np.cumsum(codes[data] * np.cumprod(up, dtype=np.uint64), out=self._sums[1:])
        down = np.full(n + 1, _STEP_INVERSE, np.uint64)
        down[0] = 1
        self._down = np.cumprod(down, dtype=np.uint64)

    def spans(self, starts: np.ndarray, ends: np.ndarray) -> np.ndarray:
        return mix((self._sums[ends] - self._sums[starts]) * self._down[starts] + (ends - starts).astype(np.uint64))

    def windows(self, width: int) -> np.ndarray:
        """The hash of every window of ``width`` bytes, by its start."""
        n = max(0, len(self._sums) - width)
        return mix((self._sums[width:] - self._sums[:n]) * self._down[:n])


def words(data: np.ndarray, offsets: np.ndarray) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Start, end and document number of every word: a run of bytes without ASCII white space."""
    solid = (data != 32) & ((data < 9) | (data > 13))
    starts, ends = solid.copy(), solid.copy()
    starts[1:] &= ~solid[:-1]
    ends[:-1] &= ~solid[1:]
    inner = offsets[1:-1]
    inner = inner[(inner > 0) & (inner < len(data))]
    starts[inner] = solid[inner]
    ends[inner - 1] = solid[inner - 1]
    first = np.flatnonzero(starts)
    return first, np.flatnonzero(ends) + 1, np.searchsorted(offsets, first, side="right") - 1

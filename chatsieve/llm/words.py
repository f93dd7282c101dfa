"""Words, shingles and hashes of whole texts, a column batch at a time.

A word is a run of bytes other than the six ASCII white-space characters.
All functions work on the UTF-8 bytes of an Arrow string column at once, so a
task needs no Python loop over words.  A null text counts as an empty one.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

#: Texts are taken in slices of about this many bytes, so that the arrays of a task stay small.
SLICE_BYTES = 2 << 20

_SPACE = np.zeros(256, bool)
_SPACE[[9, 10, 11, 12, 13, 32]] = True
_LOWER = np.arange(256, dtype=np.uint8)
_LOWER[65:91] += 32
HASH_BASE = 0x9E3779B97F4A7C15


def mix(h: np.ndarray) -> np.ndarray:
    """Spread the bits of 64-bit values, one to one."""
    h = (h ^ (h >> np.uint64(30))) * np.uint64(0xBF58476D1CE4E5B9)
    h = (h ^ (h >> np.uint64(27))) * np.uint64(0x94D049BB133111EB)
    return h ^ (h >> np.uint64(31))


BYTE_CODES = mix(np.arange(1, 257, dtype=np.uint64) * np.uint64(HASH_BASE))


def slices(batch: pa.RecordBatch, column: str = "text", limit: int = SLICE_BYTES) -> Iterator[pa.RecordBatch]:
    """The rows of ``batch`` in order, cut where the texts of a slice would pass ``limit`` bytes."""
    sizes = np.cumsum(pc.fill_null(pc.binary_length(batch[column]), 0).to_numpy(zero_copy_only=False).astype(np.int64))
    start = 0
    while start < batch.num_rows:
        before = sizes[start - 1] if start else 0
        end = max(start + 1, int(np.searchsorted(sizes, before + limit, side="right")))
        yield batch.slice(start, end - start)
        start = end


def text_bytes(texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """The UTF-8 bytes of all texts end to end, and the n + 1 offsets between them."""
    texts = texts.cast(pa.large_string()).fill_null("")
    _, offsets, data = texts.buffers()
    offsets = np.frombuffer(offsets, np.int64)[texts.offset : texts.offset + len(texts) + 1]
    data = np.frombuffer(data, np.uint8) if data is not None else np.zeros(0, np.uint8)
    return data[offsets[0] : offsets[-1]], offsets - offsets[0]


def hash_runs(data: np.ndarray, starts: np.ndarray, ends: np.ndarray) -> np.ndarray:
    """A 64-bit hash of each non-empty byte run ``data[start:end]``."""
    lengths = ends - starts
    if not len(lengths):
        return np.zeros(0, np.uint64)
    first = np.cumsum(lengths) - lengths
    place = np.arange(int(lengths.sum())) - np.repeat(first, lengths)
    powers = np.full(int(lengths.max()), HASH_BASE, np.uint64)
    powers[0] = 1
    codes = BYTE_CODES[data[place + np.repeat(starts, lengths)]] * np.cumprod(powers, dtype=np.uint64)[place]
    return mix(np.add.reduceat(codes, first) + lengths.astype(np.uint64))


@dataclass
class Words:
    """Hashes of the words of several texts, in order; ``bounds`` are the n + 1 word offsets between the texts."""

    hashes: np.ndarray
    bounds: np.ndarray
    starts: np.ndarray
    ends: np.ndarray

    @property
    def text_of(self) -> np.ndarray:
        return np.repeat(np.arange(len(self.bounds) - 1), np.diff(self.bounds))


def hashed_words(texts: pa.Array, lower: bool = False) -> Words:
    """Find and hash the words of ``texts``; ``lower`` turns A-Z to a-z first."""
    data, offsets = text_bytes(texts)
    if lower:
        data = _LOWER[data]
    inside = np.zeros(len(data) + 2, bool)
    inside[1:-1] = ~_SPACE[data]
    cut = np.zeros(len(data) + 1, bool)
    cut[offsets] = True
    starts = np.flatnonzero(inside[1:] & (~inside[:-1] | cut))
    ends = np.flatnonzero(inside[:-1] & (~inside[1:] | cut))
    bounds = np.searchsorted(starts, offsets)
    return Words(hash_runs(data, starts, ends), bounds, starts, ends)


def shingles(words: Words, n: int) -> tuple[np.ndarray, np.ndarray]:
    """Distinct ``n``-word shingle hashes of each text, ascending, and the offsets between the texts.

    A text of 1 to n - 1 words has its whole word sequence as its only
    shingle; a text without words has none.
    """
    h, bounds = words.hashes, words.bounds
    counts = np.diff(bounds)
    rolled = np.zeros(len(h), np.uint64)
    keep = np.zeros(len(h), bool)
    if len(h):
        left = np.repeat(bounds[1:], counts) - np.arange(len(h))
        padded = np.concatenate((h, np.zeros(n, np.uint64)))
        for i in range(n):
            rolled = rolled * np.uint64(HASH_BASE) + np.where(left > i, padded[i : i + len(h)], np.uint64(0))
        keep = left >= n
        keep[bounds[:-1][(counts > 0) & (counts < n)]] = True
    owner = words.text_of[keep]
    rolled = mix(rolled[keep])
    order = np.lexsort((rolled, owner))
    owner, rolled = owner[order], rolled[order]
    first = np.ones(len(owner), bool)
    first[1:] = (owner[1:] != owner[:-1]) | (rolled[1:] != rolled[:-1])
    owner, rolled = owner[first], rolled[first]
    return rolled, np.searchsorted(owner, np.arange(len(counts) + 1))

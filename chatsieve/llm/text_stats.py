"""Counts that tell well-written texts from junk, over whole texts."""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from chatsieve.llm.words import HASH_BASE, hash_runs, hashed_words, slices, text_bytes

#: Words in the windows that are searched for repeats.
WINDOW = 5
SYMBOLS = b"#*$%&|<>"

#: Ratios of two counts, cut into four levels at three bounds each.
LEVELS = {
    "symbols": ("n_symbols", "n_words", (0.02, 0.1, 0.5)),
    "capitals": ("n_capitals", "n_letters", (0.1, 0.3, 0.6)),
    "exclamations": ("n_exclamations", "n_words", (0.02, 0.1, 0.5)),
    "echoes": ("n_echoes", "n_words", (0.02, 0.1, 0.5)),
    "repeats": ("n_repeat_words", "n_words", (0.05, 0.2, 0.5)),
    "dup_lines": ("n_dup_lines", "n_lines", (0.1, 0.3, 0.6)),
    "sentence_ends": ("n_ends", "n_words", (0.005, 0.03, 0.3)),
    "word_length": ("word_chars", "n_words", (2.5, 9.0, 14.0)),
    "length": ("n_words", None, (10, 30, 300)),
}
COUNTS = (
    "n_words", "word_chars", "n_symbols", "n_capitals", "n_letters", "n_exclamations",
    "n_echoes", "n_repeat_words", "n_dup_lines", "n_lines", "n_ends",
)


def _table(chars: bytes) -> np.ndarray:
    found = np.zeros(256, bool)
    found[list(chars)] = True
    return found


_IS_SYMBOL, _IS_END = _table(SYMBOLS), _table(b".?!")
_IS_CAPITAL, _IS_LETTER = _table(bytes(range(65, 91))), _table(bytes([*range(65, 91), *range(97, 123)]))


def _per_text(flags: np.ndarray, bounds: np.ndarray) -> np.ndarray:
    """How many of ``flags`` hold between each two ``bounds``."""
    sums = np.concatenate(([0], np.cumsum(flags, dtype=np.int64)))
    return sums[bounds[1:]] - sums[bounds[:-1]]


def _found_twice(owner: np.ndarray, hashes: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Which hashes their owner has at least twice, and which of these are not the first one."""
    order = np.lexsort((hashes, owner))
    same = (owner[order][1:] == owner[order][:-1]) & (hashes[order][1:] == hashes[order][:-1])
    twice, later = np.zeros(len(hashes), bool), np.zeros(len(hashes), bool)
    later[order[1:]] = same
    twice[order[1:]] |= same
    twice[order[:-1]] |= same
    return twice, later


def text_stats(texts: pa.Array) -> dict[str, np.ndarray]:
    """``COUNTS`` for each text; all are 0 for a null or empty one."""
    data, offsets = text_bytes(texts)
    words = hashed_words(texts)
    bounds, text_of = words.bounds, words.text_of
    inside = np.zeros(len(data) + 1, np.int8)
    np.add.at(inside, words.starts, 1)
    np.add.at(inside, words.ends, -1)
    inside = np.cumsum(inside[:-1], dtype=np.int8) > 0

    cuts = np.unique(np.concatenate((offsets, np.flatnonzero(data == 10) + 1)))
    starts, ends = cuts[:-1], cuts[1:].copy()
    ends -= data[np.maximum(ends - 1, 0)] == 10
    worded = np.searchsorted(words.starts, starts) < np.searchsorted(words.starts, ends)
    starts, ends = starts[worded], ends[worded]
    line_of = np.searchsorted(offsets, starts, side="right") - 1
    _, later = _found_twice(line_of, hash_runs(data, starts, ends))

    left = np.repeat(bounds[1:], np.diff(bounds)) - np.arange(len(words.hashes))
    at = np.flatnonzero(left >= WINDOW)
    rolled = np.zeros(len(at), np.uint64)
    for i in range(WINDOW):
        rolled = rolled * np.uint64(HASH_BASE) + words.hashes[at + i]
    twice, _ = _found_twice(text_of[at], rolled)
    covered = np.zeros(len(words.hashes) + 1, np.int64)
    np.add.at(covered, at[twice], 1)
    np.add.at(covered, at[twice] + WINDOW, -1)
    echo = np.zeros(len(words.hashes), bool)
    echo[1:] = (words.hashes[1:] == words.hashes[:-1]) & (text_of[1:] == text_of[:-1])
    counts = np.arange(len(texts))
    return {
        "n_words": np.diff(bounds),
        "word_chars": _per_text(inside & ((data & 0xC0) != 0x80), offsets),
        "n_symbols": _per_text(_IS_SYMBOL[data], offsets),
        "n_capitals": _per_text(_IS_CAPITAL[data], offsets),
        "n_letters": _per_text(_IS_LETTER[data], offsets),
        "n_exclamations": _per_text(data == 33, offsets),
        "n_echoes": _per_text(echo, bounds),
        "n_repeat_words": _per_text(np.cumsum(covered)[:-1] > 0, bounds),
        "n_dup_lines": np.bincount(line_of[later], minlength=len(counts)),
        "n_lines": np.bincount(line_of, minlength=len(counts)),
        "n_ends": _per_text(_IS_END[data[words.ends - 1]] if len(words.ends) else np.zeros(0, bool), bounds),
    }


def with_text_stats(docs: DataFrame) -> DataFrame:
    """``doc_id``, ``COUNTS`` and ``pattern``: the levels of all ratios as digits of one number of base 4."""

    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for part in slices(batch):
                stats = text_stats(part["text"])
                columns = [part["doc_id"], *(pa.array(stats[c], pa.int64()) for c in COUNTS), pa.array(pattern_of(stats))]
                yield pa.RecordBatch.from_arrays(columns, ["doc_id", *COUNTS, "pattern"])

    fields = ", ".join(f"{c} long" for c in COUNTS)
    return docs.select(F.col("doc_id").cast("long"), "text").mapInArrow(count, f"doc_id long, {fields}, pattern long")


def pattern_of(stats: dict[str, np.ndarray]) -> np.ndarray:
    """One number per text that holds the level, 0 to 3, of each ratio in ``LEVELS``."""
    pattern = np.zeros(len(stats["n_words"]), np.int64)
    for i, (count, of, bounds) in enumerate(LEVELS.values()):
        ratio = stats[count] / np.maximum(stats[of], 1) if of else stats[count]
        pattern += np.searchsorted(bounds, ratio, side="right") << (2 * i)
    return pattern


def levels_of(patterns: np.ndarray) -> np.ndarray:
    """The levels in ``patterns``, a row per pattern and a column per ratio."""
    return (np.asarray(patterns, np.int64)[:, None] >> (2 * np.arange(len(LEVELS)))) & 3

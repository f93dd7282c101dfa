"""Pack tokenised documents into fixed-length training sequences.

Documents are packed by how long they are, never one by one.  The driver sees
only the histogram of lengths, which has at most ``size`` bars:

1. lengths fall into classes, and patterns of up to four classes that fill a
   sequence are enumerated;
2. non-negative least squares fits how often each pattern repeats, so that the
   patterns together use up the histogram;
3. the counts are rounded down and taken from the histogram, and what is left
   is packed best-fit, longest first, into the gaps and into new sequences.

The plan says which ranks of each length go where.  Spark ranks the pieces of
each length and looks their places up.
"""

from __future__ import annotations

import zlib
from collections import defaultdict
from collections.abc import Iterator
from itertools import combinations_with_replacement

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from chatsieve.llm.tokenizing import ID_BYTES, shared_tokenizer
from chatsieve.llm.words import slices
from chatsieve.session import run_dir

#: Length classes of the fitted patterns.
CLASSES = 64
#: Parts in which the pieces of one length are ranked side by side, so that a common length does not meet in one task.
RANK_PARTS = 256


def tokenised_pieces(docs: DataFrame, tokenizer_path: str, size: int, end_id: int) -> DataFrame:
    """Each document's ids and ``end_id``, cut into pieces of at most ``size``: ``doc_id, piece, start, length, ids_crc32``."""

    def pieces(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        tokenizer, end = shared_tokenizer(tokenizer_path), np.uint32(end_id).tobytes()
        for batch in batches:
            for part in slices(batch):
                rows = []
                for doc_id, ids in zip(part["doc_id"].to_pylist(), tokenizer.encode_all(part["text"].to_pylist())):
                    ids += end
                    for k, at in enumerate(range(0, len(ids), size * ID_BYTES)):
                        cut = ids[at : at + size * ID_BYTES]
                        rows.append((doc_id, k, at // ID_BYTES, len(cut) // ID_BYTES, zlib.crc32(cut)))
                yield pa.RecordBatch.from_arrays(
                    [pa.array(c, t) for c, t in zip(zip(*rows), (pa.int64(), pa.int32(), pa.int64(), pa.int64(), pa.int64()))],
                    ["doc_id", "piece", "start", "length", "ids_crc32"],
                )

    return docs.select(F.col("doc_id").cast("long"), "text").mapInArrow(
        pieces, "doc_id long, piece int, start long, length long, ids_crc32 long"
    )


def fit_repeats(patterns: np.ndarray, wanted: np.ndarray) -> np.ndarray:
    """Non-negative least squares by an active set: x >= 0 that makes ``patterns @ x`` closest to ``wanted``."""
    x = np.zeros(patterns.shape[1])
    used = np.zeros(patterns.shape[1], bool)
    for _ in range(3 * patterns.shape[0]):
        gain = patterns.T @ (wanted - patterns @ x)
        gain[used] = 0
        best = int(np.argmax(gain))
        if gain[best] <= 1e-9 * max(1.0, float(wanted.max())):
            break
        used[best] = True
        while True:
            fit = np.zeros_like(x)
            fit[used] = np.linalg.lstsq(patterns[:, used], wanted, rcond=None)[0]
            low = used & (fit <= 0)
            if not low.any():
                break
            step = np.min(x[low] / np.maximum(x[low] - fit[low], 1e-300))
            x += step * (fit - x)
            used &= x > 1e-9 * max(1.0, float(wanted.max()))
            x[~used] = 0
        x = fit
    return x


def class_patterns(classes: int, most: int = 4) -> list[tuple[int, ...]]:
    """All ways to fill a sequence of ``classes`` units with at most ``most`` documents of whole units."""
    found = [(classes,)]
    for parts in range(2, most + 1):
        for head in combinations_with_replacement(range(1, classes // 2 + 1), parts - 1):
            last = classes - sum(head)
            if last >= head[-1]:
                found.append((*head, last))
    return found


def pack_histogram(counts: dict[int, int], size: int) -> list[tuple[tuple[int, ...], int]]:
    """Sequences for ``counts[length]`` documents of each length, as (lengths in order, how many such sequences)."""
    left = {n: c for n, c in counts.items() if c}
    classes = min(CLASSES, size)
    class_of = lambda n: -(-n * classes // size)
    wanted = np.zeros(classes)
    members = defaultdict(list)
    for n in sorted(left, reverse=True):
        wanted[class_of(n) - 1] += left[n]
        members[class_of(n)].append(n)
    patterns = class_patterns(classes)
    matrix = np.zeros((classes, len(patterns)))
    for j, pattern in enumerate(patterns):
        for c in pattern:
            matrix[c - 1, j] += 1
    bins: dict[int, list[tuple[tuple[int, ...], int]]] = defaultdict(list)
    for j, repeats in enumerate(np.floor(fit_repeats(matrix, wanted) + 1e-6).astype(int).tolist()):
        while repeats > 0:
            lengths = []
            for c in sorted(patterns[j], reverse=True):
                # The last document is the longest that still fits, so that rounding to classes leaves no gap.
                fitting = range(size - sum(lengths), 0, -1) if len(lengths) == len(patterns[j]) - 1 else members[c]
                n = next((n for n in fitting if left.get(n, 0) > lengths.count(n)), None)
                if n is None:
                    break
                lengths.append(n)
            if len(lengths) < len(patterns[j]):
                break
            times = min(repeats, *(left[n] // lengths.count(n) for n in lengths))
            for n in lengths:
                left[n] -= times
            repeats -= times
            bins[size - sum(lengths)].append((tuple(lengths), times))
    for n in sorted(left, reverse=True):
        todo = left[n]
        while todo:
            space = next((s for s in range(n, size) if bins.get(s)), None)
            if space is None:
                each = size // n
                full, rest = divmod(todo, each)
                if full:
                    bins[size - each * n].append(((n,) * each, full))
                if rest:
                    bins[size - rest * n].append(((n,) * rest, 1))
                break
            lengths, times = bins[space].pop()
            fits = space // n
            if times * fits <= todo:
                bins[space - fits * n].append((lengths + (n,) * fits, times))
                todo -= times * fits
                continue
            full, rest = divmod(todo, fits)
            if full:
                bins[space - fits * n].append((lengths + (n,) * fits, full))
            if rest:
                bins[space - rest * n].append((lengths + (n,) * rest, 1))
            if times - full - bool(rest):
                bins[space].append((lengths, times - full - bool(rest)))
            todo = 0
    return [group for groups in bins.values() for group in groups]


def places(groups: list[tuple[tuple[int, ...], int]]) -> np.ndarray:
    """Columns length, first rank, first sequence, offset: rank r of a length lies r - first rank sequences further on."""
    rows, rank, sequence = [], defaultdict(int), 0
    for lengths, times in groups:
        offset = 0
        for n in lengths:
            rows.append((n, rank[n], sequence, offset))
            rank[n] += times
            offset += n
        sequence += times
    table = np.array(rows, np.int64).reshape(-1, 4)
    return table[np.lexsort((table[:, 1], table[:, 0]))]


def pack_documents(spark: SparkSession, docs: DataFrame, tokenizer_path: str, size: int = 4096, end_id: int = 1) -> DataFrame:
    """Pack ``docs`` (``doc_id, text``; other columns are ignored) into sequences of at most ``size`` tokens.

    Returns ``doc_id, piece, start, length, ids_crc32, sequence_id, offset``,
    one row per piece.  A null or empty text is a document of ``end_id`` alone;
    only documents longer than ``size`` are cut.  Repeated ids and rows are
    packed like any others, and an empty table gives an empty result.
    """
    path = f"{run_dir(spark, 'packing')}/pieces"
    tokenised_pieces(docs, tokenizer_path, size, end_id).withColumn(
        "part", F.pmod(F.xxhash64("doc_id", "piece", "ids_crc32"), F.lit(RANK_PARTS)).cast("int")
    ).write.parquet(path)
    pieces = spark.read.parquet(path)
    counts = pieces.groupBy("length", "part").agg(F.count("*").alias("n"))
    histogram = {r["length"]: r["n"] for r in counts.groupBy("length").agg(F.sum("n").alias("n")).collect()}
    plan = spark.sparkContext.broadcast(places(pack_histogram(histogram, size)))
    earlier = Window.partitionBy("length").orderBy("part").rowsBetween(Window.unboundedPreceding, -1)
    before = counts.select("length", "part", F.coalesce(F.sum("n").over(earlier), F.lit(0)).alias("before"))
    inside = Window.partitionBy("length", "part").orderBy("doc_id", "piece", "ids_crc32")
    ranked = (
        pieces.withColumn("within", F.row_number().over(inside) - 1)
        .join(before, ["length", "part"])
        .select("doc_id", "piece", "start", "length", "ids_crc32", (F.col("before") + F.col("within")).alias("rank"))
    )

    def look_up(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        table = plan.value
        keys = (table[:, 0] << 48) + table[:, 1]
        for batch in batches:
            length, rank = batch["length"].to_numpy(), batch["rank"].to_numpy()
            row = table[np.searchsorted(keys, (length << 48) + rank, side="right") - 1]
            yield pa.RecordBatch.from_arrays(
                [*batch.columns[:5], pa.array(row[:, 2] + rank - row[:, 1]), pa.array(row[:, 3])],
                [*batch.schema.names[:5], "sequence_id", "offset"],
            )

    return ranked.mapInArrow(
        look_up, "doc_id long, piece int, start long, length long, ids_crc32 long, sequence_id long, offset long"
    )

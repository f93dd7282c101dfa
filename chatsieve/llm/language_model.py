"""Score texts with a log-bilinear language model, learned from the corpus itself.

Common words are classes of their own; the others share classes by how they
end.  The model predicts a word's class from the word before it: a class has
one vector as context and one as prediction, and their product and a bias make
the score.  Training is noise-contrastive: the model learns to tell pairs of
the corpus from pairs whose second class is drawn by its frequency.  Within a
class a word's probability follows its count.

Every text counts.  Spark counts all words and all pairs of classes; the driver
gets the table of pairs, whose size is fixed, and trains on it in numpy.  Words
too rare for the shared vocabulary meet their counts in a join.
"""

from __future__ import annotations

import zlib
from collections import Counter
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark import TaskContext
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from chatsieve.llm.words import slices
from chatsieve.session import run_dir

#: Words that every task knows with their counts; the others are joined.
VOCABULARY = 200_000
#: Words with a class of their own, the end of a text among them, and classes for all other words.
OWN_CLASS, SHARED = 512, 128
CLASSES = OWN_CLASS + SHARED
VECTOR = 32
#: Noise pairs for each pair of the corpus.
NOISE = 10
#: Different words held by a task before their counts go on to Spark.
HELD_WORDS = 400_000
#: The end of a text, which no word can equal.
END = b""


def tokens_of(text: str | None) -> list[bytes]:
    """The words of ``text`` with A-Z lower-cased, and ``END``."""
    words = (text or "").encode().lower().split()
    words.append(END)
    return words


def shared_class(word: bytes) -> int:
    """The class of a word without one of its own, by its last two bytes."""
    return OWN_CLASS + zlib.crc32(word[-2:]) % SHARED


def count_words(docs: DataFrame) -> DataFrame:
    """``word, class, n``: all tokens of all texts, with the class each would share."""

    def rows(counts: Counter) -> pa.RecordBatch:
        words = list(counts)
        columns = [pa.array(words, pa.binary()), pa.array(map(shared_class, words), pa.int32()), pa.array(counts.values(), pa.int64())]
        return pa.RecordBatch.from_arrays(columns, ["word", "class", "n"])

    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        counts: Counter = Counter()
        for batch in batches:
            for part in slices(batch):
                for text in part["text"].to_pylist():
                    counts.update(tokens_of(text))
                if len(counts) > HELD_WORDS:
                    yield rows(counts)
                    counts = Counter()
        yield rows(counts)

    return docs.select("text").mapInArrow(count, "word binary, class int, n long").groupBy("word", "class").agg(F.sum("n").alias("n"))


def count_pairs(docs: DataFrame, own_class) -> DataFrame:
    """``cell, n``: how often each class follows each other one; cell is ``before * CLASSES + after``.

    ``own_class`` is a broadcast dict of the words with a class of their own.
    """

    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        own, table = own_class.value, np.zeros(CLASSES * CLASSES, np.int64)
        memo = _Classes(own)
        for batch in batches:
            for part in slices(batch):
                # Each text starts after the end of the one before it.
                classes = [own[END]] if part.num_rows else []
                for text in part["text"].to_pylist():
                    classes += map(memo.__getitem__, tokens_of(text))
                    memo.trim()
                classes = np.array(classes, np.int64)
                table += np.bincount(classes[:-1] * CLASSES + classes[1:], minlength=len(table))
        cells = np.flatnonzero(table)
        yield pa.RecordBatch.from_arrays([pa.array(cells), pa.array(table[cells])], ["cell", "n"])

    return docs.select("text").mapInArrow(count, "cell long, n long").groupBy("cell").agg(F.sum("n").alias("n"))


class _Classes(dict):
    """Class of each word, computed when first asked for."""

    def __init__(self, own: dict[bytes, int]):
        super().__init__(own)
        self.own = own

    def __missing__(self, word: bytes) -> int:
        found = self[word] = shared_class(word)
        return found

    def trim(self) -> None:
        if len(self) > HELD_WORDS:
            self.clear()
            self.update(self.own)


def train(pairs: np.ndarray, steps: int = 400, rate: float = 0.05, seed: int = 7) -> np.ndarray:
    """Log10 probability of each class (column) after each other one (row), from the counts of ``pairs``.

    The noise-contrastive loss is taken in full over all cells instead of
    over drawn pairs, so training has no sampling noise.  The scores are then
    normalised exactly.
    """
    size = len(pairs)
    rng = np.random.default_rng(seed)
    total = max(pairs.sum(), 1)
    data = (pairs / total).astype(np.float32)
    noise = (pairs.sum(axis=0) + 1) / (total + size)
    false = (NOISE * np.outer(data.sum(axis=1), noise)).astype(np.float32)
    weights = [
        rng.normal(0, 0.1, (size, VECTOR)).astype(np.float32),
        rng.normal(0, 0.1, (size, VECTOR)).astype(np.float32),
        np.log(noise).astype(np.float32),
    ]
    offset = np.log(NOISE * noise).astype(np.float32)
    means, squares = [np.zeros_like(w) for w in weights], [np.zeros_like(w) for w in weights]
    for step in range(1, steps + 1):
        before, after, bias = weights
        odds = before @ after.T + bias - offset
        true = 1 / (1 + np.exp(-np.clip(odds, -30, 30)))
        slope = (data + false) * true - data
        slopes = (slope @ after, slope.T @ before, slope.sum(axis=0))
        for i, g in enumerate(slopes):
            means[i] = 0.9 * means[i] + 0.1 * g
            squares[i] = 0.99 * squares[i] + 0.01 * g * g
            weights[i] = weights[i] - rate * (1 - step / (steps + 1)) * (means[i] / (1 - 0.9**step)) / (
                np.sqrt(squares[i] / (1 - 0.99**step)) + 1e-8
            )
    before, after, bias = weights
    scores = (before @ after.T + bias).astype(np.float64)
    top = scores.max(axis=1, keepdims=True)
    return (scores - top - np.log(np.exp(scores - top).sum(axis=1, keepdims=True))) / np.log(10)


def score_texts(spark: SparkSession, docs: DataFrame, learn_from: Column) -> DataFrame:
    """Score all ``docs`` (``doc_id, text``) with models of those where ``learn_from`` holds.

    Returns ``doc_id, n_tokens, n_known, train_tokens, base_score, score``, one
    row per input row: the log10 probability of the text by counts with one
    added (``base_score``) and by the log-bilinear model (``score``).  A null or
    empty text is its end alone.  With nothing to learn from, every known count
    is 0 and scores are still finite.
    """
    folder = run_dir(spark, "language-model")
    learned = docs.filter(learn_from)
    count_words(learned).write.parquet(f"{folder}/words")
    words = spark.read.parquet(f"{folder}/words")
    by_class = {r["class"]: (r["n"], r["v"]) for r in words.groupBy("class").agg(F.sum("n").alias("n"), F.count("*").alias("v")).collect()}
    n, v = (sum(x[i] for x in by_class.values()) for i in (0, 1))
    common = words.filter(F.length("word") > 0).orderBy(F.desc("n"), "word").limit(VOCABULARY).select("word", "n").toArrow()
    names, counts = common["word"].to_pylist(), common["n"].to_numpy()
    own = {END: 0} | {w: i for i, w in enumerate(names[: OWN_CLASS - 1], 1)}
    ends = words.filter(F.length("word") == 0).agg(F.sum("n")).first()[0] or 0

    cells = count_pairs(learned, spark.sparkContext.broadcast(own)).toArrow()  # at most CLASSES^2 rows
    pairs = np.zeros(CLASSES * CLASSES)
    pairs[cells["cell"].to_numpy()] = cells["n"].to_numpy()
    follow = train(pairs.reshape(CLASSES, CLASSES))

    # What a word adds besides log10(its count + 1): in the base -log10(N + V + 1), in its class the same with the class's totals.
    n_class, v_class = np.zeros(CLASSES), np.zeros(CLASSES)
    for c, (n_c, v_c) in by_class.items():
        n_class[c], v_class[c] = n_c, v_c
    for w, k in zip([END, *names[: OWN_CLASS - 1]], [ends, *counts[: OWN_CLASS - 1].tolist()]):
        n_class[shared_class(w)] -= k
        v_class[shared_class(w)] -= k > 0
    within = -np.log10(n_class + v_class + 1)
    model = spark.sparkContext.broadcast((names, counts, own, ends, follow, within, float(np.log10(n + v + 1))))

    def score(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        names, counts, own, ends, follow, within, log_all = model.value
        place = {END: 0} | {w: i for i, w in enumerate(names, 1)}
        logs = np.log10(np.concatenate(([ends], counts)) + 1.0)
        known = np.concatenate(([ends], counts)) > 0
        class_of = np.array([own[w] if w in own else shared_class(w) for w in place], np.int64)
        row = TaskContext.get().partitionId() << 40
        for batch in batches:
            for part in slices(batch):
                out = []
                for doc_id, text in zip(part["doc_id"].to_pylist(), part["text"].to_pylist()):
                    tokens = tokens_of(text)
                    at = np.array([place.get(w, -1) for w in tokens], np.int64)
                    missing = np.flatnonzero(at < 0)
                    rare = [tokens[i] for i in missing.tolist()]
                    classes = class_of[at]
                    classes[missing] = [shared_class(w) for w in rare]
                    log_counts = np.where(at < 0, 0.0, logs[at])
                    inside = np.where(classes < OWN_CLASS, 0.0, log_counts + within[classes])
                    follows = follow[np.concatenate(([0], classes[:-1])), classes]
                    base = log_counts.sum() - len(tokens) * log_all
                    out.append((row, doc_id, len(tokens), int(known[at[at >= 0]].sum()), base, follows.sum() + inside.sum(), rare))
                    row += 1
                kinds = (pa.int64(), pa.int64(), pa.int64(), pa.int64(), pa.float64(), pa.float64(), pa.list_(pa.binary()))
                yield pa.RecordBatch.from_arrays(
                    [pa.array(c, t) for c, t in zip(zip(*out), kinds)],
                    ["row", "doc_id", "n_tokens", "n_known", "base", "model", "rare"],
                )

    docs.select(F.col("doc_id").cast("long"), "text").mapInArrow(
        score, "row long, doc_id long, n_tokens long, n_known long, base double, model double, rare array<binary>"
    ).write.parquet(f"{folder}/scored")
    scored = spark.read.parquet(f"{folder}/scored")
    rare = scored.select("row", F.explode("rare").alias("word"))
    found = rare.join(words.select("word", "n"), "word").groupBy("row").agg(
        F.count("*").alias("more_known"), F.sum(F.log10(F.col("n") + 1)).alias("log_counts")
    )
    more = F.coalesce("log_counts", F.lit(0.0))
    return scored.join(found, "row", "left").select(
        "doc_id",
        "n_tokens",
        (F.col("n_known") + F.coalesce("more_known", F.lit(0))).alias("n_known"),
        F.lit(n).cast("long").alias("train_tokens"),
        (F.col("base") + more).alias("base_score"),
        (F.col("model") + more).alias("score"),
    )

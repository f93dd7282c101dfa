"""A quality classifier learned from trusted good texts and unlabelled ones.

Labels say which texts are good; a text without one may be either.  The model
is a logistic regression over hashed words and word pairs and the levels of nine
ratios.  Of the hashed ones it takes those that good and unlabelled texts hold
more unequally than chance explains.  It minimises the non-negative unbiased risk of positive-unlabelled
learning: with the share p of good texts, the loss on unlabelled texts taken as
bad, less p times that loss on the good ones, estimates the loss on bad texts, and
is not let below zero.

No bad label is used, not even for p.  A first model tells good texts from
unlabelled ones; among the texts that it ranks highest nearly all are good, so the
share of unlabelled texts there, over the share of good ones, gives p.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from chatsieve.llm.text_stats import LEVELS, levels_of, pattern_of, text_stats
from chatsieve.llm.words import HASH_BASE, hashed_words, mix, slices
from chatsieve.session import run_dir

#: Words and pairs are hashed to so many columns, of which the model takes at most ``MOST_COLUMNS``.
BUCKETS = 1 << 13
MOST_COLUMNS = 256


def hashed_counts(texts: pa.Array, slot: np.ndarray) -> np.ndarray:
    """A row per text: three times the root of the share of its words and pairs in each slot; ``slot`` gives a bucket's, or -1."""
    words = hashed_words(texts, lower=True)
    owner, h = words.text_of, words.hashes
    paired = np.flatnonzero(owner[1:] == owner[:-1])
    pairs = mix(h[paired] * np.uint64(HASH_BASE) + h[paired + 1])
    of = np.concatenate((owner, owner[paired]))
    slots = slot[np.concatenate((h, pairs)) & np.uint64(BUCKETS - 1)]
    total = np.maximum(np.bincount(of, minlength=len(texts)), 1)
    width = int(slot.max(initial=-1)) + 1
    counts = np.bincount((of * width + slots)[slots >= 0], minlength=len(texts) * width).reshape(len(texts), width)
    return 3 * np.sqrt(counts / total[:, None])


def text_levels(texts: pa.Array) -> np.ndarray:
    """A 0/1 column for each level of each ratio."""
    levels = levels_of(pattern_of(text_stats(texts)))
    return (levels[:, :, None] == np.arange(4)).reshape(len(texts), 4 * len(LEVELS)).astype(float)


def telling_buckets(good: np.ndarray, drawn: np.ndarray, n_good: int, n_drawn: int) -> np.ndarray:
    """The slot of each bucket, -1 for most, from the number of good and of unlabelled texts with it, and their sums and squares."""
    means = [sums[1] / n for sums, n in ((good, n_good), (drawn, n_drawn))]
    spread = sum(np.maximum(sums[2] / n - m**2, 0) / n for sums, n, m in ((good, n_good, means[0]), (drawn, n_drawn, means[1])))
    apart = np.abs(means[0] - means[1]) / np.sqrt(spread + 1e-12) * (good[0] + drawn[0] >= 5)
    best = np.argsort(-apart, kind="stable")[:MOST_COLUMNS]
    best = best[apart[best] > np.sqrt(2 * np.log(BUCKETS))]  # by chance, about one of all gets there
    slot = np.full(BUCKETS, -1)
    slot[best] = np.arange(len(best))
    return slot


def probability(x: np.ndarray, w: np.ndarray) -> np.ndarray:
    return 1 / (1 + np.exp(-np.clip(x @ w[:-1] + w[-1], -30, 30)))


def fit_positive_unlabelled(
    good: np.ndarray, drawn: np.ndarray, prior: float | None, steps: int = 1000, rate: float = 0.05
) -> np.ndarray:
    """Weights, the last for the constant, that minimise the non-negative risk over good and unlabelled rows.

    With ``prior`` None they tell good rows from unlabelled ones, each half of the whole.
    """
    good, drawn = (np.column_stack((x, np.ones(len(x)))) for x in (good, drawn))
    w, mean, square = (np.zeros(good.shape[1]) for _ in range(3))
    for step in range(1, steps + 1):
        score, score_drawn = (1 / (1 + np.exp(-np.clip(x @ w, -30, 30))) for x in (good, drawn))
        as_good, as_bad = good.T @ (score - 1) / len(good), good.T @ score / len(good)
        unlabelled = drawn.T @ score_drawn / len(drawn)
        loss, loss_drawn = (-np.log1p(-np.minimum(p, 1 - 1e-13)).mean() for p in (score, score_drawn))
        if prior is None:
            slope = (as_good + unlabelled) / 2
        elif loss_drawn >= prior * loss:
            slope = prior * (as_good - as_bad) + unlabelled
        else:  # overfitted: go back until the estimate is a possible loss again
            slope = prior * as_bad - unlabelled
        slope += max(1e-3, 1 / len(good)) * np.append(w[:-1], 0)
        mean = 0.9 * mean + 0.1 * slope
        square = 0.999 * square + 0.001 * slope**2
        w -= rate * (mean / (1 - 0.9**step)) / (np.sqrt(square / (1 - 0.999**step)) + 1e-8)
    return w


def share_of_good(good: np.ndarray, drawn: np.ndarray) -> float:
    """The share of good texts among ``drawn`` ones, from scores of both that neither was fitted to.

    Above any score, unlabelled texts are at least that share times as common as
    good ones.  The bound is read off where it is lowest with room for chance, and
    a standard error is added, so that few texts don't make good ones look rare.
    """
    good, drawn = np.sort(good), np.sort(drawn)
    above_good = 1 - np.arange(len(good)) / len(good)
    above_drawn = 1 - np.searchsorted(drawn, good) / len(drawn)
    chance = np.sqrt(np.log(40) / 2 / len(good)) + np.sqrt(np.log(40) / 2 / len(drawn))
    best = np.argmin((above_drawn + chance) / above_good)
    p, q = above_good[best], above_drawn[best]
    error = np.sqrt(p * (1 - p) / len(good) + q * (1 - q) / len(drawn))
    return float(np.clip((q + error) / p, 0.01, 0.99))


def estimate_prior(good: np.ndarray, drawn: np.ndarray) -> float:
    """``share_of_good`` with each half of the rows scored by a model of the other half."""
    scores: tuple[list, list] = ([], [])
    for half in (0, 1):
        w = fit_positive_unlabelled(good[half::2], drawn[half::2], None, steps=300)
        for rows, out in zip((good, drawn), scores):
            out.append(rows[1 - half :: 2] @ w[:-1])
    return share_of_good(*map(np.concatenate, scores))


def _write_sample(docs: DataFrame, good: DataFrame, fit_rows: int, path: str) -> None:
    """About ``fit_rows`` good texts and as many of any kind, drawn by a hash of their ids: ``id, text, good``."""

    def drawn(rows: DataFrame, seed: int) -> Column:
        share = min(1.0, fit_rows / max(rows.count(), 1))
        return F.pmod(F.xxhash64("doc_id", F.lit(seed)), F.lit(1 << 30)) < int(share * (1 << 30))

    trusted = docs.join(F.broadcast(good.filter(drawn(good, 1))), "doc_id")  # about fit_rows ids
    both = trusted.withColumn("good", F.lit(True)).unionByName(docs.filter(drawn(docs, 2)).withColumn("good", F.lit(False)))
    both.select(F.xxhash64("doc_id", "text").alias("id"), "text", "good").repartition(8).write.parquet(path)


def _find_buckets(sample: DataFrame) -> np.ndarray:
    """``telling_buckets`` of the sample; each of its few tasks returns one row of sums."""

    def add_up(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        sums, n = np.zeros((2, 3, BUCKETS)), np.zeros(2)
        for batch in batches:
            for at in range(0, batch.num_rows, 500):
                for part in slices(batch.slice(at, 500)):
                    x, good = hashed_counts(part["text"], np.arange(BUCKETS)), part["good"].to_numpy(zero_copy_only=False)
                    for i, rows in enumerate((x[~good], x[good])):
                        sums[i] += ((rows > 0).sum(0), rows.sum(0), (rows**2).sum(0))
                        n[i] += len(rows)
        yield pa.RecordBatch.from_arrays([pa.array([np.append(sums, n).tobytes()], pa.binary())], ["sums"])

    total = sum(np.frombuffer(r["sums"]) for r in sample.select("text", "good").mapInArrow(add_up, "sums binary").collect())
    if np.ndim(total) == 0 or not total[-2:].all():
        return np.full(BUCKETS, -1)
    drawn, good = total[:-2].reshape(2, 3, BUCKETS)
    return telling_buckets(good, drawn, total[-1], total[-2])


def text_features(texts: pa.Array, slot: np.ndarray) -> np.ndarray:
    return np.column_stack((hashed_counts(texts, slot), text_levels(texts)))


def score_quality(
    spark: SparkSession, docs: DataFrame, labels: DataFrame, learn_from: Column, least_score: float = 0.7, fit_rows: int = 5000
) -> DataFrame:
    """Score ``docs`` (``doc_id, text``): ``doc_id, score, predicted``, one row per input row.

    ``labels`` has ``doc_id, quality``; of its rows where ``learn_from``, a
    condition on ``doc_id``, holds, those of quality 1 are the trusted good texts.
    The model is fitted to about ``fit_rows`` of them and as many texts of any
    kind.  Other columns of both tables are ignored.  Null, empty and very short
    texts are scored by their levels like others.  With fewer than two texts of
    quality 1 there is nothing to learn, and every text scores 0.5.
    """
    docs = docs.select(F.col("doc_id").cast("long"), "text")
    good = labels.filter(learn_from & (F.col("quality") == 1)).select(F.col("doc_id").cast("long")).distinct()
    path = f"{run_dir(spark, 'quality-classifier')}/sample"
    _write_sample(docs, good, fit_rows, path)
    sample = spark.read.parquet(path)
    slot = _find_buckets(sample)

    def describe(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for part in slices(batch):
                rows = pa.array([x.tobytes() for x in text_features(part["text"], slot).astype(np.float32)], pa.binary())
                yield pa.RecordBatch.from_arrays([part["id"], part["good"], rows], ["id", "good", "x"])

    rows = sorted(sample.mapInArrow(describe, "id long, good boolean, x binary").collect())  # by a hash, so in no order
    kinds = [[np.frombuffer(r["x"], np.float32) for r in rows if r["good"] == kind] for kind in (True, False)]
    w = np.zeros(int(slot.max()) + 2 + 4 * len(LEVELS))
    if min(map(len, kinds)) > 1:
        trusted, drawn = (np.array(x, float) for x in kinds)
        w = fit_positive_unlabelled(trusted, drawn, estimate_prior(trusted, drawn))

    def score(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for part in slices(batch):
                scores = pa.array(probability(text_features(part["text"], slot), w))
                yield pa.RecordBatch.from_arrays([part["doc_id"], scores], ["doc_id", "score"])

    return docs.mapInArrow(score, "doc_id long, score double").withColumn("predicted", (F.col("score") >= least_score).cast("int"))

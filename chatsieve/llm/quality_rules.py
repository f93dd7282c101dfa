"""Quality filtering by rules that vote, weighted by how reliable they prove to be.

Every rule votes good, bad or abstains.  Which votes meet in a text depends
only on the levels of a few ratios, so Spark counts the texts of each pattern
of levels and the driver sees at most 4^9 counts, however many texts there
are.  Expectation-maximisation finds, without labels, how often each rule votes
each way on good texts and on junk, and so the probability that a text is good.
"""

from __future__ import annotations

import numpy as np
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from chatsieve.llm.text_stats import LEVELS, levels_of, with_text_stats
from chatsieve.session import run_dir

GOOD, ABSTAIN, BAD = 0, 1, 2
#: Vote of each rule by the level of its ratio.
RULES = {
    "symbols": (GOOD, ABSTAIN, BAD, BAD),
    "capitals": (GOOD, ABSTAIN, BAD, BAD),
    "exclamations": (GOOD, ABSTAIN, BAD, BAD),
    "echoes": (GOOD, ABSTAIN, BAD, BAD),
    "repeats": (GOOD, ABSTAIN, BAD, BAD),
    "dup_lines": (GOOD, GOOD, ABSTAIN, BAD),
    "sentence_ends": (ABSTAIN, GOOD, GOOD, ABSTAIN),
    "word_length": (BAD, GOOD, ABSTAIN, BAD),
    "length": (BAD, ABSTAIN, GOOD, GOOD),
}


def votes_of(patterns: np.ndarray) -> np.ndarray:
    """The vote of each rule, a column per rule, on texts with these patterns."""
    levels = levels_of(patterns)
    return np.stack([np.array(RULES[name])[levels[:, i]] for i, name in enumerate(LEVELS)], axis=1)


def estimate_quality(votes: np.ndarray, counts: np.ndarray, steps: int = 50) -> np.ndarray:
    """Probability that texts with these ``votes`` are good, by expectation-maximisation.

    A text is good or of one of several kinds of junk, one for each rule, as
    junk that one rule finds often looks fine to the others.  Given the kind, the
    rules vote independently; a rule that abstains says nothing.  The start takes nine tenths of the texts with bad
    votes for junk.  Each vote gets a hundredth of an extra count, which keeps rare votes
    from becoming certain.
    """
    bad = (votes == BAD).astype(float)
    share = np.column_stack((np.ones(len(votes)), 9 * bad / np.maximum(bad.sum(axis=1, keepdims=True), 1)))
    share /= share.sum(axis=1, keepdims=True)
    cast = np.stack([votes == v for v in (GOOD, BAD)], axis=2).astype(float)
    for _ in range(steps):
        weight = share * counts[:, None]
        rate = np.einsum("pk,prv->krv", weight, cast) + 0.01
        rate /= rate.sum(axis=2, keepdims=True)
        fit = np.log(weight.sum(axis=0) + 0.01) + np.einsum("prv,krv->pk", cast, np.log(rate))
        now = np.exp(fit - fit.max(axis=1, keepdims=True, initial=-np.inf))
        now /= now.sum(axis=1, keepdims=True)
        done = np.abs(now - share).max(initial=0) < 1e-9
        share = now
        if done:
            break
    return share[:, 0]


def filter_by_rules(spark: SparkSession, docs: DataFrame, least_quality: float = 0.5) -> DataFrame:
    """Judge ``docs`` (``doc_id, text``): counts, ``base_failed``, ``quality`` and ``kept``, one row per input row.

    ``base_failed`` marks texts of under 10 words or with over a fifth of
    their words in repeated five-word windows; they are never kept.  A null text
    counts as empty.
    """
    path = f"{run_dir(spark, 'quality-rules')}/stats"
    with_text_stats(docs).write.parquet(path)
    stats = spark.read.parquet(path)
    counted = np.array([tuple(r) for r in stats.groupBy("pattern").count().collect()], np.int64).reshape(-1, 2)
    quality = estimate_quality(votes_of(counted[:, 0]), counted[:, 1])
    table = spark.createDataFrame(
        list(zip(counted[:, 0].tolist(), quality.tolist())), "pattern long, quality double"
    )
    failed = (F.col("n_words") < 10) | (100 * F.col("n_repeat_words") > 20 * F.col("n_words"))
    return (
        stats.join(F.broadcast(table), "pattern")  # at most 4^9 rows
        .withColumn("base_failed", failed)
        .withColumn("kept", ~failed & (F.col("quality") >= least_quality))
        .select(
            *("doc_id", "n_words", "word_chars", "n_symbols", "n_dup_lines", "n_repeat_words"),
            *("base_failed", "kept", "quality"),
        )
    )

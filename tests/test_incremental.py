"""Scheduled incremental runs add up to the full replay, and repeats add nothing."""

from __future__ import annotations

import collections
import tempfile

import pytest
from pyspark.sql import functions as F

from chatsieve import jobs, schemas
from chatsieve.plans.incremental import IncrementalModeration
from chatsieve.sources import archives, tables


def test_runs_add_up_and_repeats_are_no_ops(spark, data_dir):
    sf = f"{data_dir}/odd"
    raw = {t: archives.read_archive(spark, sf, t) for t in schemas.ARCHIVE_TABLES}
    cut = archives.read_messages(spark, sf).approxQuantile("seq", [0.5], 0.0)[0]
    job = IncrementalModeration(spark, tempfile.mkdtemp(prefix="run-", dir="/tmp"))
    first = {t: df.where(F.col("seq") < cut) for t, df in raw.items()}
    args = [schemas.MESSAGES_TOPIC, schemas.BLOCKS_TOPIC, schemas.WORDS_TOPIC]
    assert job.run(*[first[t] for t in args]) == 0
    assert job.run(*[first[t] for t in args]) is None
    assert job.run(*[raw[t] for t in args]) == 1
    assert job.run(*[raw[t] for t in args]) is None

    def rows(df):
        return collections.Counter(tuple(r) for r in df.collect())

    assert rows(job.output()) == rows(jobs.moderated(spark, sf))
    assert rows(job.quarantined().select("seq", "reason")) == rows(jobs.quarantined(spark, sf).select("seq", "reason"))


@pytest.mark.parametrize("writes", range(1, 7))
def test_retry_after_archives_grew_loses_nothing(spark, data_dir, monkeypatch, tmp_path, writes):
    """A run dies after each of its writes in turn; more records arrive before it is repeated."""
    sf = f"{data_dir}/sf0.001"
    raw = [archives.read_archive(spark, sf, t) for t in schemas.ARCHIVE_TABLES]
    cut = raw[0].approxQuantile("seq", [0.5], 0.0)[0]
    job = IncrementalModeration(spark, str(tmp_path))
    append, done = tables.append_batch, []

    def dying(*args):
        if len(done) == writes:
            raise RuntimeError("the run dies here")
        done.append(append(*args))
        return done[-1]

    monkeypatch.setattr(tables, "append_batch", dying)
    if writes < 6:
        with pytest.raises(RuntimeError):
            job.run(*[df.where(F.col("seq") < cut) for df in raw])
    else:
        job.run(*[df.where(F.col("seq") < cut) for df in raw])
    monkeypatch.setattr(tables, "append_batch", append)
    while job.run(*raw) is not None:
        pass
    count = lambda df: collections.Counter(tuple(r) for r in df.collect())
    assert count(job.output()) == count(jobs.moderated(spark, sf))
    assert count(job.quarantined().select("seq", "reason")) == count(jobs.quarantined(spark, sf).select("seq", "reason"))

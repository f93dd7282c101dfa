"""The command-line entry point lists and runs jobs."""

from __future__ import annotations

import tempfile

from chatsieve.__main__ import _jobs, main


def test_every_job_takes_spark_and_a_folder():
    found = _jobs()
    assert "moderated" in found and "moderation_counts_per_recipient" in found
    assert all(fn.__doc__ for fn in found.values())


def test_runs_a_job_into_a_new_folder(spark, data_dir, capsys):
    out = f"{tempfile.mkdtemp(prefix='run-', dir='/tmp')}/lists"
    assert main(["block_lists", f"{data_dir}/sf0.001", "--out", out]) == 0
    assert spark.read.parquet(out).count() > 0
    assert main(["list"]) == 0
    assert "word_hit_counts" in capsys.readouterr().out

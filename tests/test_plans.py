"""Plan shape: batch plans stay in the JVM, filters reach the scan, and
the pair join is keyed by the pair."""

from __future__ import annotations

import re

import pytest

from chatsieve import jobs


def _plan(df) -> str:
    return df._jdf.queryExecution().executedPlan().toString()


@pytest.fixture(scope="module")
def archive_dir(data_dir):
    return f"{data_dir}/sf0.001"


@pytest.mark.parametrize(
    "query",
    [jobs.moderated, jobs.moderation_counts_per_recipient, jobs.word_hit_counts, jobs.block_list_history,
     jobs.remoderation_diff, jobs.late_arrivals, jobs.user_activity_summary],
)
def test_only_masking_leaves_the_jvm(spark, archive_dir, query):
    plan = _plan(query(spark, archive_dir))
    for node in ("BatchEvalPython", "FlatMapGroupsInPandas", "MapInPandas"):
        assert node not in plan
    masks = query in (jobs.moderated, jobs.moderation_counts_per_recipient, jobs.word_hit_counts, jobs.remoderation_diff)
    steps = sum(plan.count(f"ArrowEvalPython [{step}(") for step in ("fold", "changing"))  # masking, and whether it would change a body
    assert (steps > 0) == masks
    assert plan.count("ArrowEvalPython") == steps


@pytest.mark.parametrize("query", [jobs.remoderation_diff, jobs.word_hit_counts])
def test_filters_on_masked_text_do_not_mask_again(spark, archive_dir, query):
    assert _plan(query(spark, archive_dir)).count("ArrowEvalPython") == 1


def test_scan_reads_only_needed_columns(spark, archive_dir):
    plan = _plan(jobs.drop_blocked_asof(spark, archive_dir))
    assert "ReadSchema: struct<seq:bigint,value:binary>" in plan
    assert "IsNotNull(value)" in plan


def test_block_join_is_keyed_by_pair(spark, archive_dir):
    spark.conf.set("spark.sql.autoBroadcastJoinThreshold", "-1")
    try:
        plan = _plan(jobs.drop_blocked_asof(spark, archive_dir))
    finally:
        spark.conf.unset("spark.sql.autoBroadcastJoinThreshold")
    assert "LeftAnti" in plan
    assert re.search(r"hashpartitioning\(_\w+#\d+", plan), plan
    assert not re.search(r"hashpartitioning\(recipient_id#\d+L?, \d", plan)

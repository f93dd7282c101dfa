"""Blocking: one-way, as-of by arrival, duplicates delivered."""

from __future__ import annotations

import pytest

from chatsieve.operators import blocking, rules

MSG = "seq bigint, id bigint, sender_id bigint, recipient_id bigint, subject string, body string"


def _run(spark, blocks, messages, asof=True):
    b = spark.createDataFrame([(s, src, tgt) for (src, tgt, s) in blocks], "seq bigint, source_user_id bigint, target_user_id bigint")
    m = spark.createDataFrame([(s, 1, snd, rcp, "x", "y") for (snd, rcp, s) in messages], MSG)
    return sorted(r["seq"] for r in blocking.drop_blocked(m, rules.first_block_events(b), asof).collect())


@pytest.mark.parametrize(
    "blocks,messages,want",
    [
        ([], [(2, 1, 5)], [5]),
        ([(1, 2, 1)], [(2, 1, 5)], []),
        ([(1, 2, 1)], [(1, 2, 5)], [5]),
        ([(1, 2, 9)], [(2, 1, 5)], [5]),
        ([(1, 2, 1), (1, 2, 9)], [(2, 1, 5)], []),
        ([(1, 1, 1)], [(1, 1, 5)], []),
        ([(1, 2, 5)], [(2, 1, 5)], [5]),
        ([], [(2, 1, 5), (2, 1, 6)], [5, 6]),
    ],
)
def test_fixture_cases(spark, blocks, messages, want):
    assert _run(spark, blocks, messages) == want


def test_final_rules_apply_late_blocks(spark):
    assert _run(spark, [(1, 2, 9)], [(2, 1, 5)], asof=False) == []


def test_block_list_history_keeps_first_positions(spark):
    b = spark.createDataFrame([(1, 1, 3), (2, 1, 2), (3, 1, 3)], "seq bigint, source_user_id bigint, target_user_id bigint")
    got = {r["seq"]: list(r["blocked"]) for r in rules.block_list_history(b).collect()}
    assert got == {1: [3], 2: [3, 2], 3: [3, 2]}
    lists = {r["source_user_id"]: list(r["blocked"]) for r in rules.block_lists(rules.first_block_events(b)).collect()}
    assert lists == {1: [3, 2]}


def test_block_list_history_over_several_ranges_never_holds_a_users_events(spark):
    """A list is looked up for each event; joined the other way round, one list meets all events of its user at once."""
    rows = [(seq, seq % 2, seq * 7 % 5) for seq in range(30)]
    b = spark.createDataFrame(rows, "seq bigint, source_user_id bigint, target_user_id bigint")
    history = rules.block_list_history(b, events_per_range=4)
    want, lists = {}, {0: [], 1: []}
    for seq, source, target in rows:
        lists[source] += [target] * (target not in lists[source])
        want[seq] = (source, list(lists[source]))
    assert {r["seq"]: (r["source_user_id"], list(r["blocked"])) for r in history.collect()} == want
    plan = history._jdf.queryExecution().optimizedPlan().toString()
    assert plan.count("Join LeftOuter") == 2 and "Join Inner" not in plan


def test_mutual_blocks_and_reverse_index(spark):
    b = spark.createDataFrame([(1, 1, 2), (2, 2, 1), (3, 3, 3), (4, 4, 1)], "seq bigint, source_user_id bigint, target_user_id bigint")
    pairs = rules.first_block_events(b)
    assert [tuple(r) for r in rules.mutual_blocks(pairs).collect()] == [(1, 2, 2)]
    rev = {r["target_user_id"]: list(r["blockers"]) for r in rules.blocked_by_lists(pairs).collect()}
    assert rev == {1: [2, 4], 2: [1], 3: [3]}

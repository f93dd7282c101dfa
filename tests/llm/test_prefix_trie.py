"""The burst trie against a plain one, on conversations made up for the test, at sizes that burst often or never."""

from __future__ import annotations

import collections
import hashlib
import random

import pytest

from chatsieve.llm.prefix_trie import prefix_trie, turn_sequences


def made_conversations() -> dict[int, list[tuple[str, str]]]:
    rng = random.Random(5)
    turns = [("user", "hello"), ("bot", "hello"), ("user", ""), ("", "héllo 😀"), ("user", "x" * 3000)]
    made = {i: [turns[min(rng.randrange(9), 4) % (d + 2)] for d in range(rng.randrange(7))] for i in range(300)}
    made |= {i: [turns[0], turns[1], turns[0]] for i in range(300, 420)}  # a third are copies
    made[500] = [turns[0]] * 900
    return made


def plain_trie(conversations: dict[int, list[tuple[str, str]]]) -> dict[tuple[int, int], tuple]:
    members, children = collections.defaultdict(list), collections.defaultdict(set)
    for c in sorted(conversations):
        for d in range(len(conversations[c]) + 1):
            members[tuple(conversations[c][:d])].append(c)
    for node in members:
        if node:
            children[node[:-1]].add(node)
    below, rows = {}, {}
    for node in sorted(members, key=len, reverse=True):
        own = (len(members[node]) - 1) * len(node[-1][1]) if node else 0
        below[node] = (sum(below[c][0] for c in children[node]) or 1, sum(below[c][1] for c in children[node]) + own)
        ends = ",".join(str(c) for c in members[node] if len(conversations[c]) == len(node))
        parent = members[node[:-1]][0] if node else None
        rows[members[node][0], len(node)] = (
            parent, len(members[node]), len(children[node]), *below[node], hashlib.sha256(ends.encode()).hexdigest()
        )
    return rows


@pytest.fixture(scope="module")
def sequences(spark):
    made = made_conversations()
    rows = [(c, d or None, r or None, t or None, "x") for c, turns in made.items() for d, (r, t) in enumerate(turns)]
    random.Random(6).shuffle(rows)
    table = spark.createDataFrame(rows, "conv_id long, turn int, role string, text string, depth string").repartition(4)
    silent = spark.createDataFrame([(c,) for c, turns in made.items() if not turns], "conv_id long")
    return turn_sequences(table).unionByName(silent, allowMissingColumns=True).cache()


@pytest.mark.parametrize("size", [(10_000, 50_000), (5, 50_000), (1, 30)])
def test_nodes_equal_a_plain_trie(spark, sequences, size):
    rows = prefix_trie(spark, sequences, *size).collect()
    assert {(r[0], r[1]): tuple(r)[2:] for r in rows} == plain_trie(made_conversations())
    assert len({(r[0], r[1]) for r in rows}) == len(rows)


def test_no_conversations_give_no_node(spark, sequences):
    assert prefix_trie(spark, sequences.limit(0)).count() == 0

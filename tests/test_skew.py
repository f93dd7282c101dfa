"""A pair holding a third of all messages: the blocking join stays exact
when AQE splits the hot partition, and the result equals a brute force."""

from __future__ import annotations

import random

from chatsieve.operators import blocking, rules

MSG = "seq bigint, id bigint, sender_id bigint, recipient_id bigint, subject string, body string"


def test_hot_pair_is_split_and_exact(spark):
    rnd = random.Random(7)
    messages, blocks = [], []
    seq = 0
    for i in range(3000):
        seq += 2
        if i % 3 == 0:
            messages.append((seq, i, 9, 1, "s", "b"))  # the hot pair: user 9 writes to user 1
        else:
            messages.append((seq, i, rnd.randrange(50), rnd.randrange(50), "s", "b"))
    for _ in range(200):
        blocks.append((rnd.randrange(1, 6000) | 1, rnd.randrange(50), rnd.randrange(50)))
    blocks.append((3001, 1, 9))  # user 1 blocks user 9 half-way through
    m = spark.createDataFrame(messages, MSG).repartition(8)
    b = spark.createDataFrame(blocks, "seq bigint, source_user_id bigint, target_user_id bigint")

    first = {}
    for s, src, tgt in blocks:
        first[(src, tgt)] = min(s, first.get((src, tgt), s))
    want = sorted(r[0] for r in messages if not (first.get((r[3], r[2]), 1 << 62) < r[0]))

    conf = {
        "spark.sql.autoBroadcastJoinThreshold": "-1",
        "spark.sql.adaptive.coalescePartitions.enabled": "false",
        "spark.sql.adaptive.skewJoin.skewedPartitionFactor": "2",
        "spark.sql.adaptive.skewJoin.skewedPartitionThresholdInBytes": "1k",
        "spark.sql.adaptive.advisoryPartitionSizeInBytes": "1k",
    }
    for k, v in conf.items():
        spark.conf.set(k, v)
    try:
        out = blocking.drop_blocked(m, rules.first_block_events(b), asof=True)
        got = sorted(r["seq"] for r in out.collect())
        plan = out._jdf.queryExecution().executedPlan().toString()
    finally:
        for k in conf:
            spark.conf.unset(k)
    assert got == want
    assert "skew=true" in plan

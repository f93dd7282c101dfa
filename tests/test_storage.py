"""Idempotent batch appends, versioned tables and topic folders."""

from __future__ import annotations

import tempfile

from pyspark.sql import types as T

from chatsieve.plans.rule_store import RuleStore
from chatsieve.sources import tables, topic_folder

SCHEMA = T.StructType([T.StructField("x", T.LongType())])


def _fresh() -> str:
    return tempfile.mkdtemp(prefix="run-", dir="/tmp")


def test_retried_batch_adds_nothing(spark):
    base = f"{_fresh()}/t"
    df = spark.createDataFrame([(1,), (2,)], SCHEMA)
    assert tables.append_batch(df, base, 0) is True
    assert tables.append_batch(df, base, 0) is False
    assert tables.append_batch(df, base, 1) is True
    assert sorted(r["x"] for r in tables.read_batches(spark, base, SCHEMA).collect()) == [1, 1, 2, 2]
    assert tables.read_batches(spark, base, SCHEMA, upto=0).count() == 2


def test_uncommitted_attempt_is_never_read(spark):
    base = f"{_fresh()}/t"
    # A folder without the commit marker stands for an attempt that died.
    dead = f"{base}/batch=0000000000/attempt=dead"
    spark.createDataFrame([(9,)], SCHEMA).write.parquet(dead)
    assert tables.read_batches(spark, base, SCHEMA).count() == 0
    assert tables.append_batch(spark.createDataFrame([(1,)], SCHEMA), base, 0) is True
    assert [r["x"] for r in tables.read_batches(spark, base, SCHEMA).collect()] == [1]


def test_versioned_table_replaces_only_when_complete(spark):
    base = f"{_fresh()}/v"
    assert tables.read_current(spark, base, SCHEMA).count() == 0
    tables.write_version(spark.createDataFrame([(1,)], SCHEMA), base)
    tables.write_version(spark.createDataFrame([(2,), (3,)], SCHEMA), base)
    assert tables.current_version(spark, base) == 2
    assert sorted(r["x"] for r in tables.read_current(spark, base, SCHEMA).collect()) == [2, 3]
    tables.write_version(spark.createDataFrame([(7,)], SCHEMA), base, version=2)
    assert sorted(r["x"] for r in tables.read_current(spark, base, SCHEMA).collect()) == [2, 3]


def test_topic_folder_write_is_idempotent(spark):
    folder = f"{_fresh()}/messages"
    frames = spark.createDataFrame([(1, b"msg", b"\x00\x01"), (2, b"msg", b"")], "seq bigint, key binary, value binary")
    topic_folder.append_frames(frames, folder, 0)
    topic_folder.append_frames(frames, folder, 0)
    rows = sorted((r["seq"], r["topic"], bytes(r["value"])) for r in topic_folder.read_topic(spark, folder).collect())
    assert rows == [(1, "messages", b"\x00\x01"), (2, "messages", b"")]


def test_rule_store_merges_keep_first_seen(spark):
    store = RuleStore(spark, f"{_fresh()}/rules")
    first = spark.createDataFrame([(1, 10, 20), (2, 10, 30)], "seq bigint, source_user_id bigint, target_user_id bigint")
    later = spark.createDataFrame([(5, 10, 20), (6, 11, 20), (7, 11, 20)], "seq bigint, source_user_id bigint, target_user_id bigint")
    store.merge_blocks(first, 0)
    store.merge_blocks(later, 1)
    store.merge_blocks(later, 1)
    store.merge_blocks(later, 2)
    got = sorted((r["source_user_id"], r["target_user_id"], r["first_seq"], r["first_batch"]) for r in store.pairs().collect())
    assert got == [(10, 20, 1, 0), (10, 30, 2, 0), (11, 20, 6, 1)]


def test_archive_with_another_schema_is_rejected(spark):
    import pytest

    from chatsieve.sources import archives

    folder = _fresh()
    spark.createDataFrame([(1, "messages", b"x")], "seq bigint, topic string, value binary").write.parquet(
        f"{folder}/message_frames.parquet"
    )
    with pytest.raises(archives.SchemaMismatch):
        archives.read_messages(spark, folder)


def test_compacted_store_reads_the_same(spark):
    store = RuleStore(spark, f"{_fresh()}/rules")
    schema = "seq bigint, source_user_id bigint, target_user_id bigint"
    for batch_id, rows in enumerate([[(1, 1, 2)], [(2, 1, 3), (3, 1, 2)], [(4, 2, 1)]]):
        store.merge_blocks(spark.createDataFrame(rows, schema), batch_id)
    before = sorted(tuple(r) for r in store.pairs().collect())
    store.compact(1)
    assert sorted(tuple(r) for r in store.pairs().collect()) == before
    assert sorted(tuple(r) for r in store.pairs(upto=1).collect()) == [(1, 2, 1, 0), (1, 3, 2, 1)]
    store.merge_blocks(spark.createDataFrame([(5, 1, 2), (6, 3, 3)], schema), 3)
    assert sorted(tuple(r) for r in store.pairs().collect()) == sorted(before + [(3, 3, 6, 3)])


def test_topic_written_and_read_back(spark):
    from chatsieve.sources import topics

    folder = f"{_fresh()}/black_list"
    frames = spark.createDataFrame([(3, b"bu", bytes.fromhex("0000000100000002"))], "seq bigint, key binary, value binary")
    topics.write_topic(frames, "black_list", path=folder, batch_id=5)
    topics.write_topic(frames, "black_list", path=folder, batch_id=5)
    back = topic_folder.read_topic(spark, folder).collect()
    assert [(r["seq"], r["topic"]) for r in back] == [(3, "black_list")]

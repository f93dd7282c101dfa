"""Orders over ranges, at range sizes that cut small tables often."""

from __future__ import annotations

import random

import pytest
from pyspark.sql import functions as F

from chatsieve.operators import rules
from chatsieve import schemas
from chatsieve.operators.encode import export_word_rules
from chatsieve.operators.ordering import in_ranges, numbered
from chatsieve.sources import archives


@pytest.mark.parametrize("size", [3, 40, 10_000])
def test_rows_are_numbered_in_order(spark, size):
    rng = random.Random(2)
    rows = [(rng.randrange(50) if i % 3 else 7, f"w{i}") for i in range(300)] + [(1 << 60, "far")]
    table = spark.createDataFrame(rows, "seq long, word string").repartition(5)
    got = numbered(table, ["seq", "word"], "n", size).collect()
    assert [(r["seq"], r["word"]) for r in sorted(got, key=lambda r: r["n"])] == sorted(rows)
    assert sorted(r["n"] for r in got) == list(range(1, 302))
    assert numbered(table.limit(0), ["seq"], "n", size).count() == 0


def test_one_far_value_does_not_fill_a_range(spark):
    table = spark.range(1000).union(spark.range(1 << 60, (1 << 60) + 1))
    sizes = [r["count"] for r in in_ranges(table, "id", 100).groupBy("_range").count().collect()]
    assert max(sizes) < 200


def test_dictionary_export_is_numbered_without_one_row_for_all(spark):
    words = spark.createDataFrame([("b", 5), ("a", 5), ("c", 1)], "word string, first_seq long")
    rows = export_word_rules(words).orderBy("position").collect()
    assert [(r["position"], r["seq"], bytes(r["value"])) for r in rows] == [(1, 1, b"c"), (2, 5, b"a"), (3, 5, b"b")]


@pytest.mark.parametrize("change", ["missing", "type"])
def test_one_odd_file_among_many_is_refused(spark, data_dir, tmp_path, change):
    rows = archives.read_messages(spark, f"{data_dir}/sf0.001")
    path = f"{tmp_path}/{schemas.ARCHIVE_TABLES[schemas.MESSAGES_TOPIC]}.parquet"
    rows.repartition(3).write.parquet(path)
    assert archives.read_messages(spark, str(tmp_path)).count() == rows.count()
    odd = rows.drop("key") if change == "missing" else rows.withColumn("kafka_partition", F.col("kafka_partition").cast("long"))
    odd.coalesce(1).write.mode("append").parquet(path)
    with pytest.raises(archives.SchemaMismatch):
        archives.read_messages(spark, str(tmp_path))


def test_dictionary_history_over_ranges(spark):
    """Made-up words, some repeated, and several with the same seq."""
    events = [(1, "b"), (2, "a"), (2, "c"), (3, "b"), (5, "d"), (8, "a"), (9, "e"), (9, "e")]
    words = spark.createDataFrame(events, "seq long, word string")
    known = {w: min(s for s, v in events if v == w) for _, w in events}
    want = sorted((s, sorted((w for w in known if known[w] <= s), key=lambda w: (known[w], w))) for s, _ in events)
    for size in (2, 3, 100):
        history = rules.word_list_history(words, events_per_range=size)
        assert sorted((r.seq, r.words) for r in history.collect()) == want
        plan = history._jdf.queryExecution().executedPlan().toString()
        assert "SortMergeJoin" in plan and "CartesianProduct" not in plan

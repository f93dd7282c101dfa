"""Durable first-seen rule tables, merged batch by batch.

The store keeps two batch-appended tables (see :mod:`chatsieve.sources.tables`):
``block_pairs`` and ``words``.  Merging a batch of decoded rule events
appends only the rules not stored yet, each with its first seq in the batch
and the batch id (``first_batch``) that first carried it.  Stored rules are
never changed, so:

* the union of all deltas is exactly the first-seen table over all merged
  events, as long as batches arrive in seq order;
* merging a batch id that already committed is skipped, and merging the
  same events under a new id appends nothing, so merges are idempotent.

Each merge reads the stored keys only through a join with the batch's own
(small) key set, and writes only the fresh rules; nothing is rewritten.

A long-running store gathers one delta folder per batch.  :meth:`RuleStore.compact`
folds every delta up to a batch id into a snapshot, written as a version of
a versioned table named by that batch id; readers then take the newest
snapshot at or below their batch plus the deltas after it.  The deltas stay
in place, so a reader that started before the compaction is unaffected.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from chatsieve.operators import rules
from chatsieve.schemas import ordered_by
from chatsieve.sources import tables

PAIR_STATE = T.StructType(
    [
        T.StructField("source_user_id", T.LongType()),
        T.StructField("target_user_id", T.LongType()),
        T.StructField("first_seq", T.LongType()),
        T.StructField("first_batch", T.LongType()),
    ]
)

WORD_STATE = T.StructType(
    [
        T.StructField("word", T.StringType()),
        T.StructField("first_seq", T.LongType()),
        T.StructField("first_batch", T.LongType()),
    ]
)


def rule_differences(stored_pairs: DataFrame, stored_words: DataFrame, pairs: DataFrame, words: DataFrame) -> DataFrame:
    """Rules that a store lacks, holds in excess, or dates differently than first-seen tables."""

    def compare(kind: str, stored: DataFrame, expected: DataFrame, keys: list[str]) -> DataFrame:
        left = stored.select(*keys, F.col("first_seq").alias("stored_seq"))
        right = expected.select(*keys, F.col("first_seq").alias("archive_seq"))
        both = left.join(right, keys, "full").where(~F.col("stored_seq").eqNullSafe(F.col("archive_seq")))
        return both.withColumn("kind", F.lit(kind))

    users = ["source_user_id", "target_user_id"]
    found = compare("block", stored_pairs, pairs, users).unionByName(
        compare("word", stored_words, words, ["word"]), allowMissingColumns=True
    )
    return found.select("kind", *users, "word", "stored_seq", "archive_seq")


class RuleStore:
    """First-seen block pairs and words kept under ``base``; ``order_type`` is the type of their ``first_seq``."""

    def __init__(self, spark: SparkSession, base: str, order_type: T.DataType = T.LongType()):
        self.spark = spark
        self.order_type = order_type
        self.pairs_path = f"{base.rstrip('/')}/block_pairs"
        self.words_path = f"{base.rstrip('/')}/words"

    def _read(self, path: str, schema: T.StructType, upto: int | None) -> DataFrame:
        snapshots = [v for v in tables.committed_versions(self.spark, f"{path}_snapshot") if upto is None or v <= upto]
        if not snapshots:
            return tables.read_batches(self.spark, path, schema, upto)
        base = tables.read_version(self.spark, f"{path}_snapshot", schema, snapshots[-1])
        return base.unionByName(tables.read_batches(self.spark, path, schema, upto, after=snapshots[-1]))

    def pairs(self, upto: int | None = None) -> DataFrame:
        return self._read(self.pairs_path, ordered_by(PAIR_STATE, self.order_type), upto)

    def words(self, upto: int | None = None) -> DataFrame:
        return self._read(self.words_path, ordered_by(WORD_STATE, self.order_type), upto)

    def compact(self, upto: int) -> None:
        """Fold all rules up to batch ``upto`` into one snapshot per table."""
        tables.write_version(self.pairs(upto), f"{self.pairs_path}_snapshot", version=upto)
        tables.write_version(self.words(upto), f"{self.words_path}_snapshot", version=upto)

    def merge_blocks(self, blocks: DataFrame, batch_id: int) -> bool:
        """Append the pairs of ``blocks`` (decoded events) not stored yet."""
        if tables.is_committed(self.spark, self.pairs_path, batch_id):
            return False
        batch = rules.first_block_events(blocks)
        stored = self.pairs(upto=batch_id - 1).select("source_user_id", "target_user_id")
        fresh = batch.join(stored, ["source_user_id", "target_user_id"], "left_anti")
        return tables.append_batch(
            fresh.select("source_user_id", "target_user_id", "first_seq", F.lit(batch_id).cast("bigint").alias("first_batch")),
            self.pairs_path,
            batch_id,
        )

    def merge_words(self, words: DataFrame, batch_id: int) -> bool:
        """Append the words of ``words`` (decoded events) not stored yet."""
        if tables.is_committed(self.spark, self.words_path, batch_id):
            return False
        batch = rules.first_word_events(words)
        fresh = batch.join(self.words(upto=batch_id - 1).select("word"), "word", "left_anti")
        return tables.append_batch(
            fresh.select("word", "first_seq", F.lit(batch_id).cast("bigint").alias("first_batch")),
            self.words_path,
            batch_id,
        )

    def seed(self, pairs: DataFrame | None = None, first_words: DataFrame | None = None, batch_id: int = 0) -> None:
        """Store existing first-seen tables as batch ``batch_id``."""
        tag = F.lit(batch_id).cast("bigint").alias("first_batch")
        if pairs is not None:
            tables.append_batch(pairs.select("source_user_id", "target_user_id", "first_seq", tag), self.pairs_path, batch_id)
        if first_words is not None:
            tables.append_batch(first_words.select("word", "first_seq", tag), self.words_path, batch_id)

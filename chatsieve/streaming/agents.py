"""Stateful streaming agents for the rule topics and the blocking filter.

* :class:`BlockListAgent` keeps who blocked whom as one row per pair and emits a
  user's list after every block event.  A batch adds only its new pairs, and
  only the lists of its own users are put together.
* :class:`BlockFilterStream` removes live messages whose recipient already
  blocked the sender.  Each micro-batch adds the first block of each of its
  pairs to a durable table and joins its messages with that table by pair, so
  messages are never gathered by user or pair, and Spark can split a pair with
  very many of them.
* :class:`WordDictionaryAgent` keeps the dictionary in a durable first-seen
  word table merged per micro-batch, and emits the dictionary after every
  word event by slicing it per event in parallel.

State is a table keyed by the rule and never times out, since rules are never
withdrawn.  Every write is keyed by its micro-batch and skipped when that batch
already committed, so a restart neither loses nor repeats anything.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T
from pyspark.sql.streaming import StreamingQuery

from chatsieve import schemas
from chatsieve.operators import blocking, decode, rules
from chatsieve.plans.rule_store import RuleStore
from chatsieve.sources import tables
from chatsieve.streaming.decode import quarantine_rows
from chatsieve.streaming.worker import read_topic_stream

QUARANTINED = T.StructType([T.StructField("topic", T.StringType()), *schemas.QUARANTINE.fields])

BLOCK_LIST_EVENT = T.StructType(
    [
        T.StructField("seq", T.LongType()),
        T.StructField("source_user_id", T.LongType()),
        T.StructField("blocked", T.ArrayType(T.LongType())),
    ]
)


class BlockListAgent:
    """Durable block lists over the block topic, under ``base``, with an event per block."""

    def __init__(self, spark: SparkSession, topic_dir: str, base: str):
        self.spark = spark
        self.topic_dir = topic_dir
        self.base = base.rstrip("/")
        self.store = RuleStore(spark, f"{self.base}/rules")

    def _process(self, batch: DataFrame, batch_id: int) -> None:
        batch = batch.persist()
        try:
            tables.append_batch(quarantine_rows(batch, schemas.BLOCKS_TOPIC), f"{self.base}/quarantine", batch_id)
            blocks = decode.decode_block_frames(batch)
            self.store.merge_blocks(blocks, batch_id)
            events = rules.block_list_history(blocks, self.store.pairs(upto=batch_id))
            tables.append_batch(events, f"{self.base}/events", batch_id)
        finally:
            batch.unpersist()

    def start(self, available_now: bool = False) -> StreamingQuery:
        raw = read_topic_stream(self.spark, self.topic_dir, schemas.BLOCKS_TOPIC)
        writer = raw.writeStream.option("checkpointLocation", f"{self.base}/checkpoint").foreachBatch(self._process)
        if available_now:
            writer = writer.trigger(availableNow=True)
        return writer.start()

    def events(self) -> DataFrame:
        """Every emitted list: one row per decoded block event."""
        return tables.read_batches(self.spark, f"{self.base}/events", BLOCK_LIST_EVENT)

    def lists(self) -> DataFrame:
        """The current list of each user."""
        return rules.block_lists(self.store.pairs())

    def quarantined(self) -> DataFrame:
        return tables.read_batches(self.spark, f"{self.base}/quarantine", QUARANTINED)


class BlockFilterStream:
    """Drop live messages blocked by earlier live block events."""

    def __init__(self, spark: SparkSession, topic_dirs: dict[str, str], base: str):
        self.spark = spark
        self.topic_dirs = topic_dirs
        self.base = base.rstrip("/")

    def _process(self, batch: DataFrame, batch_id: int) -> None:
        batch = batch.persist()
        try:
            blocks = decode.decode_block_frames(batch.where(F.col("topic") == schemas.BLOCKS_TOPIC))
            tables.append_batch(rules.first_block_events(blocks), f"{self.base}/pairs", batch_id)
            stored = tables.read_batches(self.spark, f"{self.base}/pairs", schemas.BLOCK_PAIR, upto=batch_id)
            pairs = stored.groupBy("source_user_id", "target_user_id").agg(F.min("first_seq").alias("first_seq"))
            messages = decode.decode_message_frames(batch.where(F.col("topic") == schemas.MESSAGES_TOPIC))
            tables.append_batch(blocking.drop_blocked(messages, pairs, asof=True), f"{self.base}/delivered", batch_id)
        finally:
            batch.unpersist()

    def start(self, available_now: bool = False) -> StreamingQuery:
        topics = [read_topic_stream(self.spark, self.topic_dirs[t], t) for t in (schemas.MESSAGES_TOPIC, schemas.BLOCKS_TOPIC)]
        writer = topics[0].unionByName(topics[1]).writeStream.option("checkpointLocation", f"{self.base}/checkpoint")
        writer = writer.foreachBatch(self._process)
        if available_now:
            writer = writer.trigger(availableNow=True)
        return writer.start()

    def delivered(self) -> DataFrame:
        return tables.read_batches(self.spark, f"{self.base}/delivered", schemas.MESSAGE)


WORD_LIST_EVENT = T.StructType(
    [T.StructField("seq", T.LongType()), T.StructField("words", T.ArrayType(T.StringType()))]
)


class WordDictionaryAgent:
    """The ordered dictionary as durable state, with an event per word."""

    def __init__(self, spark: SparkSession, topic_dir: str, base: str):
        self.spark = spark
        self.topic_dir = topic_dir
        self.base = base.rstrip("/")
        self.store = RuleStore(spark, f"{self.base}/rules")

    def _process(self, batch: DataFrame, batch_id: int) -> None:
        batch = batch.persist()
        try:
            tables.append_batch(quarantine_rows(batch, schemas.WORDS_TOPIC), f"{self.base}/quarantine", batch_id)
            words = decode.decode_word_frames(batch)
            self.store.merge_words(words, batch_id)
            stored = self.store.words(upto=batch_id).drop("first_batch")
            tables.append_batch(rules.word_list_history(words, stored), f"{self.base}/events", batch_id)
        finally:
            batch.unpersist()

    def start(self, available_now: bool = False) -> StreamingQuery:
        raw = read_topic_stream(self.spark, self.topic_dir, schemas.WORDS_TOPIC)
        writer = raw.writeStream.option("checkpointLocation", f"{self.base}/checkpoint").foreachBatch(self._process)
        if available_now:
            writer = writer.trigger(availableNow=True)
        return writer.start()

    def dictionary(self) -> DataFrame:
        return rules.word_list(self.store.words().drop("first_batch"))

    def events(self) -> DataFrame:
        return tables.read_batches(self.spark, f"{self.base}/events", WORD_LIST_EVENT)

    def quarantined(self) -> DataFrame:
        return tables.read_batches(self.spark, f"{self.base}/quarantine", QUARANTINED)

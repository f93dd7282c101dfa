"""The long-running moderation worker on Structured Streaming.

The three topics are read as streams with the declared envelope schema and
unioned; each micro-batch is handled in ``foreachBatch``:

1. decode the batch per topic; undecodable frames go to the quarantine table;
2. merge the batch's new blocks and words into the durable
   :class:`~chatsieve.plans.rule_store.RuleStore` (keyed by batch id);
3. moderate the batch's messages against every stored rule that precedes
   them, and append the moderated rows, the published frames (null key),
   and per-recipient and per-word count deltas.

Every write is keyed by the micro-batch id and skipped when that batch
already committed, and Spark replays a failed batch with the same input, so
a crash or restart from the checkpoint neither loses nor repeats output.
Rules never expire, so there is no watermark or state timeout.

Rules from earlier micro-batches always apply.  Within a batch the order is
``seq``; with ``order="seq"`` a rule applies only when its seq is smaller
than the message's, which reproduces the batch replay when topics arrive in
seq order.  With ``order="arrival"`` a rule applies from the micro-batch in
which it arrived, whatever its seq, which is what a live service does when
its three inputs are not coordinated.
"""

from __future__ import annotations

from collections.abc import Callable
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T
from pyspark.sql.streaming import StreamingQuery

from chatsieve import schemas
from chatsieve.operators import blocking, decode, encode, masking
from chatsieve.plans.rule_store import RuleStore
from chatsieve.sources import tables, topic_folder

RECIPIENT_COUNTS = T.StructType(
    [
        T.StructField("recipient_id", T.LongType()),
        T.StructField("received", T.LongType()),
        T.StructField("delivered", T.LongType()),
        T.StructField("masked", T.LongType()),
    ]
)

WORD_HITS = T.StructType([T.StructField("word", T.StringType()), T.StructField("hits", T.LongType())])

QUARANTINE_ROWS = T.StructType([T.StructField("topic", T.StringType()), *schemas.QUARANTINE.fields])


def read_topic_stream(spark: SparkSession, topic_dir: str, topic: str, max_files: int | None = None) -> DataFrame:
    """A topic folder of envelope parquet files as a stream, tagged by topic."""
    reader = spark.readStream.schema(schemas.ENVELOPE_FILE)
    if max_files:
        reader = reader.option("maxFilesPerTrigger", max_files)
    return reader.parquet(topic_dir).withColumn("topic", F.lit(topic))


@dataclass(frozen=True)
class WorkerPaths:
    """Where the worker keeps its checkpoint, state and outputs."""

    base: str

    @property
    def checkpoint(self) -> str:
        return f"{self.base}/checkpoint"

    @property
    def rules(self) -> str:
        return f"{self.base}/rules"

    @property
    def moderated(self) -> str:
        return f"{self.base}/moderated"

    @property
    def quarantine(self) -> str:
        return f"{self.base}/quarantine"

    @property
    def published(self) -> str:
        return f"{self.base}/{schemas.FILTERED_TOPIC}"

    @property
    def recipient_counts(self) -> str:
        return f"{self.base}/recipient_counts"

    @property
    def word_hits(self) -> str:
        return f"{self.base}/word_hits"


def _rule_applies(order: str, batch_id: int):
    """Predicate builders: does a stored rule apply to the current message?"""

    def pair_applies(first_seq: Column, first_batch: Column) -> Column:
        same_batch_earlier = first_seq < F.col("seq")
        if order == "seq":
            return same_batch_earlier
        return (first_batch < F.lit(batch_id)) | ((first_batch == F.lit(batch_id)) & same_batch_earlier)

    def word_applies(first_seq: int, first_batch: int, seq: int) -> bool:
        return first_batch < batch_id or (first_batch == batch_id and first_seq < seq)

    return pair_applies, word_applies


def moderate_batch(
    spark: SparkSession,
    paths: WorkerPaths,
    batch: DataFrame,
    batch_id: int,
    order: str = "seq",
    compact_every: int = 100,
    publish: Callable[[DataFrame, int], object] | None = None,
) -> None:
    """Process one micro-batch of tagged envelopes (see the module notes).

    Every ``compact_every`` batches the rule store is compacted, so reading
    the rules stays a few folders however long the worker runs.  ``seq`` can
    have any type that sorts.  ``publish`` gets the output frames and the batch id;
    by default they are appended to the topic folder of ``paths``.
    """
    publish = publish or (lambda frames, n: topic_folder.append_frames(frames, paths.published, n))
    store = RuleStore(spark, paths.rules, batch.schema["seq"].dataType)
    # Every step below reads the batch again, most of them few columns of it.
    batch = decode.decode_messages_once(batch).persist()
    try:
        messages = batch.where("is_message").select(*schemas.MESSAGE_COLUMNS)
        others = batch.where("not is_message").select("seq", "topic", "value")
        by_topic = {t: others.where(F.col("topic") == F.lit(t)) for t in schemas.ARCHIVE_TABLES}
        quarantined = (
            decode.quarantine_message_frames(by_topic[schemas.MESSAGES_TOPIC]).select(F.lit(schemas.MESSAGES_TOPIC).alias("topic"), "*")
            .unionByName(decode.quarantine_block_frames(by_topic[schemas.BLOCKS_TOPIC]).select(F.lit(schemas.BLOCKS_TOPIC).alias("topic"), "*"))
            .unionByName(decode.quarantine_word_frames(by_topic[schemas.WORDS_TOPIC]).select(F.lit(schemas.WORDS_TOPIC).alias("topic"), "*"))
        )
        tables.append_batch(quarantined, paths.quarantine, batch_id)

        store.merge_blocks(decode.decode_block_frames(by_topic[schemas.BLOCKS_TOPIC]), batch_id)
        store.merge_words(decode.decode_word_frames(by_topic[schemas.WORDS_TOPIC]), batch_id)

        pair_applies, word_applies = _rule_applies(order, batch_id)
        pairs = store.pairs(upto=batch_id)
        # Only pairs that some message of this batch can meet take part.
        relevant = pairs.join(
            messages.select(F.col("recipient_id").alias("source_user_id"), F.col("sender_id").alias("target_user_id")).distinct(),
            ["source_user_id", "target_user_id"],
            "left_semi",
        )
        status = blocking.with_block_status(messages, relevant, asof=pair_applies)
        status = status.withColumn("_blocked", F.col("blocked_since").isNotNull()).drop("blocked_since")

        first_words = store.words(upto=batch_id)
        if order == "seq":
            first_words = first_words.drop("first_batch")
            word_rule = True
        else:
            word_rule = word_applies
        dictionary = masking.checked_dictionary(first_words)
        kept = status.where(~F.col("_blocked")).drop("_blocked")
        masked = masking.mask_with_hits(kept, dictionary, word_rule).persist()
        try:
            delivered = masked.select(*schemas.MESSAGE_COLUMNS)
            tables.append_batch(delivered, paths.moderated, batch_id)
            publish(encode.publish_filtered_messages(delivered), batch_id)

            received = messages.groupBy("recipient_id").agg(F.count(F.lit(1)).alias("received"))
            deliveries = masked.groupBy("recipient_id").agg(
                F.count(F.lit(1)).alias("delivered"),
                F.count_if(F.size("hits") > 0).alias("masked"),
            )
            counts = received.join(deliveries, "recipient_id", "left").select(
                "recipient_id",
                "received",
                F.coalesce("delivered", F.lit(0)).cast("bigint").alias("delivered"),
                F.coalesce("masked", F.lit(0)).cast("bigint").alias("masked"),
            )
            tables.append_batch(counts, paths.recipient_counts, batch_id)
            hits = masked.select(F.explode("hits").alias("word")).groupBy("word").agg(F.count(F.lit(1)).alias("hits"))
            tables.append_batch(hits, paths.word_hits, batch_id)
        finally:
            masked.unpersist()
        if compact_every and batch_id > 0 and batch_id % compact_every == 0:
            store.compact(batch_id)
    finally:
        batch.unpersist()


class ModerationWorker:
    """Moderate three topic folders continuously into outputs under ``base``."""

    def __init__(
        self,
        spark: SparkSession,
        topic_dirs: dict[str, str],
        base: str,
        order: str = "seq",
        compact_every: int = 100,
    ):
        if order not in ("seq", "arrival"):
            raise ValueError("order must be 'seq' or 'arrival'")
        self.spark = spark
        self.topic_dirs = topic_dirs
        self.paths = WorkerPaths(base.rstrip("/"))
        self.order = order
        self.compact_every = compact_every

    def stream(self) -> DataFrame:
        parts = [read_topic_stream(self.spark, self.topic_dirs[t], t) for t in schemas.ARCHIVE_TABLES]
        out = parts[0]
        for p in parts[1:]:
            out = out.unionByName(p)
        return out

    def start(self, available_now: bool = False, interval: str | None = None) -> StreamingQuery:
        writer = self.stream().writeStream.option("checkpointLocation", self.paths.checkpoint).foreachBatch(
            lambda df, batch_id: moderate_batch(self.spark, self.paths, df, batch_id, self.order, self.compact_every)
        )
        if available_now:
            writer = writer.trigger(availableNow=True)
        elif interval:
            writer = writer.trigger(processingTime=interval)
        return writer.start()

    # --- reading the outputs -------------------------------------------------

    def moderated(self) -> DataFrame:
        return tables.read_batches(self.spark, self.paths.moderated, schemas.MESSAGE)

    def quarantined(self) -> DataFrame:
        return tables.read_batches(self.spark, self.paths.quarantine, QUARANTINE_ROWS)

    def published(self) -> DataFrame:
        return topic_folder.read_frames(self.spark, self.paths.published)

    def recipient_counts(self) -> DataFrame:
        """Running per-recipient counts: the sum of all committed batch deltas."""
        deltas = tables.read_batches(self.spark, self.paths.recipient_counts, RECIPIENT_COUNTS)
        sums = deltas.groupBy("recipient_id").agg(*[F.sum(c).cast("bigint").alias(c) for c in ("received", "delivered", "masked")])
        return sums.select(
            "recipient_id", "received", (F.col("received") - F.col("delivered")).alias("dropped"), "delivered", "masked"
        )

    def word_hits(self) -> DataFrame:
        """Running hits per stored word, words that hit nothing included."""
        deltas = tables.read_batches(self.spark, self.paths.word_hits, WORD_HITS)
        totals = deltas.groupBy("word").agg(F.sum("hits").alias("hits"))
        words = RuleStore(self.spark, self.paths.rules).words()
        return words.join(totals, "word", "left").select(
            "word", "first_seq", F.coalesce("hits", F.lit(0)).cast("bigint").alias("hits")
        )

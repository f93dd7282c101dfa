"""Streaming decode of the topics, with bad frames diverted to quarantine.

``DecodeStream`` decodes the messages topic into a message table and a
quarantine table in one ``foreachBatch`` query; both appends are keyed by the
micro-batch id, so a replayed batch adds nothing.  ``quarantine_stream``
collects the undecodable frames of all three topics with Spark's file sink,
whose commit log makes the appends exactly-once by itself.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from chatsieve import schemas
from chatsieve.operators import decode
from chatsieve.sources import tables
from chatsieve.streaming.worker import read_topic_stream

_QUARANTINERS = {
    schemas.MESSAGES_TOPIC: decode.quarantine_message_frames,
    schemas.BLOCKS_TOPIC: decode.quarantine_block_frames,
    schemas.WORDS_TOPIC: decode.quarantine_word_frames,
}


class DecodeStream:
    """Continuously decode the messages topic into ``base``."""

    def __init__(self, spark: SparkSession, topic_dir: str, base: str):
        self.spark = spark
        self.topic_dir = topic_dir
        self.base = base.rstrip("/")

    def _process(self, batch: DataFrame, batch_id: int) -> None:
        batch = batch.persist()
        try:
            tables.append_batch(decode.decode_message_frames(batch), f"{self.base}/decoded", batch_id)
            tables.append_batch(decode.quarantine_message_frames(batch), f"{self.base}/quarantine", batch_id)
        finally:
            batch.unpersist()

    def start(self, available_now: bool = False) -> StreamingQuery:
        stream = read_topic_stream(self.spark, self.topic_dir, schemas.MESSAGES_TOPIC)
        writer = stream.writeStream.option("checkpointLocation", f"{self.base}/checkpoint").foreachBatch(self._process)
        if available_now:
            writer = writer.trigger(availableNow=True)
        return writer.start()

    def decoded(self) -> DataFrame:
        return tables.read_batches(self.spark, f"{self.base}/decoded", schemas.MESSAGE)

    def quarantined(self) -> DataFrame:
        return tables.read_batches(self.spark, f"{self.base}/quarantine", schemas.QUARANTINE)


def quarantine_rows(stream: DataFrame, topic: str) -> DataFrame:
    return _QUARANTINERS[topic](stream).select(F.lit(topic).alias("topic"), "seq", "reason", "value")


def quarantine_stream(
    spark: SparkSession, topic_dirs: dict[str, str], output_dir: str, checkpoint: str, available_now: bool = False
) -> StreamingQuery:
    """Append the undecodable frames of all three topics to ``output_dir``."""
    parts = [quarantine_rows(read_topic_stream(spark, topic_dirs[t], t), t) for t in schemas.ARCHIVE_TABLES]
    rows = parts[0]
    for p in parts[1:]:
        rows = rows.unionByName(p)
    writer = rows.writeStream.format("parquet").option("checkpointLocation", checkpoint).option("path", output_dir)
    if available_now:
        writer = writer.trigger(availableNow=True)
    return writer.start()

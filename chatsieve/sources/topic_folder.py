"""Topics kept as folders of frames, and publishing to a live broker.

A topic folder holds keyed frames (``seq, key, value``) appended batch by
batch with :func:`chatsieve.sources.tables.append_batch`, so a retried batch
leaves no duplicates.  The folder's last path element is the topic name.

:func:`publish_to_broker` writes frames to a Kafka topic with full
acknowledgement and retries.  It needs Spark's Kafka connector on the
classpath (``org.apache.spark:spark-sql-kafka-0-10``).
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from chatsieve.schemas import ENVELOPE, FRAME
from chatsieve.sources import tables


def topic_name(topic_dir: str) -> str:
    return topic_dir.rstrip("/").rsplit("/", 1)[-1]


def append_frames(frames: DataFrame, topic_dir: str, batch_id: int) -> bool:
    """Append ``seq, key, value`` frames as batch ``batch_id``.

    Returns False when that batch was already written, so retrying a write
    after a failure, or after it finished, adds nothing.
    """
    return tables.append_batch(frames.select([F.col(f.name).cast(f.dataType) for f in FRAME.fields]), topic_dir, batch_id)


def read_frames(spark: SparkSession, topic_dir: str) -> DataFrame:
    """Committed frames of a topic folder as ``seq, key, value``."""
    return tables.read_batches(spark, topic_dir, FRAME)


def read_topic(spark: SparkSession, topic_dir: str) -> DataFrame:
    """Committed frames of a topic folder in the envelope schema."""
    frames = read_frames(spark, topic_dir)
    return frames.select(
        "seq", F.lit(topic_name(topic_dir)).alias("topic"), "key", "value"
    ).select([F.col(f.name).cast(f.dataType) for f in ENVELOPE.fields])


def publish_to_broker(frames: DataFrame, servers: str, topic: str, retries: int = 3) -> None:
    """Publish ``key, value`` frames to a Kafka topic.

    Producer settings: ``acks=all`` (every in-sync replica acknowledges) and
    ``retries`` resends of a failed record.  The Kafka sink is at-least-once;
    consumers deduplicate retried records by ``seq`` where it matters.
    """
    (
        frames.select("key", "value")
        .write.format("kafka")
        .option("kafka.bootstrap.servers", servers)
        .option("kafka.acks", "all")
        .option("kafka.retries", str(retries))
        .option("topic", topic)
        .save()
    )


def stream_to_broker(frames: DataFrame, servers: str, topic: str, checkpoint: str, retries: int = 3):
    """Streaming form of :func:`publish_to_broker`; returns the running query."""
    return (
        frames.select("key", "value")
        .writeStream.format("kafka")
        .option("kafka.bootstrap.servers", servers)
        .option("kafka.acks", "all")
        .option("kafka.retries", str(retries))
        .option("topic", topic)
        .option("checkpointLocation", checkpoint)
        .start()
    )

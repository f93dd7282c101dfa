"""One entry point for reading and writing topics, as files or on a broker.

``read_topic`` returns raw records in the envelope schema, batch or
streaming, from a folder of envelope parquet files or from Kafka;
``write_topic`` appends keyed frames to a topic folder (idempotently, by
batch id) or publishes them to Kafka with full acknowledgement and retries.
Kafka needs Spark's Kafka connector on the classpath.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from chatsieve.schemas import ENVELOPE, ENVELOPE_FILE
from chatsieve.sources import archives, topic_folder


def read_topic(
    spark: SparkSession,
    topic: str,
    path: str | None = None,
    servers: str | None = None,
    streaming: bool = False,
) -> DataFrame:
    """Raw records of ``topic`` as ``seq, topic, key, value``.

    Give ``path`` for a folder of envelope parquet files, or ``servers`` for
    a Kafka cluster.  From Kafka, ``seq`` is the record timestamp in
    microseconds (set the topics to log-append time to make it the arrival
    order); records with equal timestamps count as simultaneous, so a rule
    never applies to a message stamped in the same microsecond.
    """
    if (path is None) == (servers is None):
        raise ValueError("give exactly one of path and servers")
    if path is not None:
        if streaming:
            raw = spark.readStream.schema(ENVELOPE_FILE).parquet(path)
        else:
            raw = archives.read_envelope_files(spark, path)
        return raw.select("seq", F.lit(topic).alias("topic"), "key", "value")
    reader = spark.readStream if streaming else spark.read
    kafka = reader.format("kafka").option("kafka.bootstrap.servers", servers).option("subscribe", topic)
    if not streaming:
        kafka = kafka.option("startingOffsets", "earliest")
    records = kafka.load()
    return records.select(F.unix_micros("timestamp").alias("seq"), F.col("topic"), "key", "value").select(
        [F.col(f.name).cast(f.dataType) for f in ENVELOPE.fields]
    )


def write_topic(
    frames: DataFrame,
    topic: str,
    path: str | None = None,
    servers: str | None = None,
    batch_id: int = 0,
    retries: int = 3,
) -> None:
    """Append ``seq, key, value`` frames to a topic folder or a Kafka topic."""
    if (path is None) == (servers is None):
        raise ValueError("give exactly one of path and servers")
    if path is not None:
        topic_folder.append_frames(frames, path, batch_id)
    else:
        topic_folder.publish_to_broker(frames, servers, topic, retries)

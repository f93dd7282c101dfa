"""The moderation service on topics in a broker's own record layout.

Such records carry a topic, partition, offset, timestamp, key and value, but no
number that orders them across topics.  Their order is that of (timestamp,
partition, offset), packed into one binary value that sorts like the three in
turn.  With it as ``seq``, the worker's steps apply unchanged: a rule counts
for a message only if its position is smaller.

Records come from any stream in this layout: a broker, read by Spark's Kafka
connector, or folders of files.  Moderated messages go to the output topic in
the same way.  A folder gets each record exactly once, as its batches are named by
the micro-batch.  A broker gets each at least once: a batch that failed
half-way is sent again.
"""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T
from pyspark.sql.streaming import StreamingQuery

from chatsieve import schemas
from chatsieve.sources import tables, topic_folder
from chatsieve.streaming.worker import QUARANTINE_ROWS, WorkerPaths, moderate_batch

#: Flips the sign bit, so that times before 1970 sort first.
_SIGN = -(1 << 63)
TOPICS = tuple(schemas.ARCHIVE_TABLES)


def position(timestamp: Column, partition: Column, offset: Column) -> Column:
    """The place of a record among all topics, as 20 bytes that sort like the three values in turn."""
    digits = lambda number, n: F.lpad(F.hex(F.coalesce(number.cast("long"), F.lit(0))), n, "0")
    return F.unhex(F.concat(digits(F.unix_micros(timestamp).bitwiseXOR(F.lit(_SIGN)), 16), digits(partition, 8), digits(offset, 16)))


def position_fields(place: Column) -> list[Column]:
    """``timestamp, partition, offset`` of a ``position``."""
    number = lambda start, n: F.conv(F.hex(F.substring(place, start, n)), 16, -10).cast("long")
    return [
        F.timestamp_micros(number(1, 8).bitwiseXOR(F.lit(_SIGN))).alias("timestamp"),
        number(9, 4).cast("int").alias("partition"),
        number(13, 8).alias("offset"),
    ]


def read_folders(spark: SparkSession, topics_dir: str, max_files: int | None = None) -> DataFrame:
    """The three topics as a stream of records, from parquet files in ``topics_dir/<topic>``."""
    reader = spark.readStream.schema(schemas.BROKER_RECORD)
    if max_files:
        reader = reader.option("maxFilesPerTrigger", max_files)
    return reader.parquet(f"{topics_dir.rstrip('/')}/{{{','.join(TOPICS)}}}")


def read_broker(spark: SparkSession, servers: str) -> DataFrame:
    """The three topics as a stream of records from a broker, from their beginning."""
    reader = spark.readStream.format("kafka").option("kafka.bootstrap.servers", servers)
    records = reader.option("subscribe", ",".join(TOPICS)).option("startingOffsets", "earliest").load()
    return records.select([f.name for f in schemas.BROKER_RECORD.fields])


class ModerationService:
    """Moderates a stream of broker records; its state, quarantine and moderated table are kept under ``base``.

    ``publish`` gets each micro-batch's output records and its number.  By default
    they are appended to the folder ``base/filtered_messages``.
    """

    def __init__(
        self,
        spark: SparkSession,
        records: DataFrame,
        base: str,
        publish: Callable[[DataFrame, int], object] | None = None,
        compact_every: int = 100,
    ):
        self.spark = spark
        self.records = records
        self.paths = WorkerPaths(base.rstrip("/"))
        self.publish = publish or (lambda output, batch_id: tables.append_batch(output, self.paths.published, batch_id))
        self.compact_every = compact_every

    def _process(self, batch: DataFrame, batch_id: int) -> None:
        output = lambda frames: frames.select(F.lit(schemas.FILTERED_TOPIC).alias("topic"), "key", "value")
        moderate_batch(
            self.spark, self.paths, batch, batch_id, "seq", self.compact_every, lambda frames, n: self.publish(output(frames), n)
        )

    def start(self, available_now: bool = False, interval: str | None = None) -> StreamingQuery:
        """Run until stopped, or with ``available_now`` until all records there are have been moderated."""
        place = position(F.col("timestamp"), F.col("partition"), F.col("offset"))
        writer = self.records.select(place.alias("seq"), "topic", "key", "value").writeStream
        writer = writer.option("checkpointLocation", self.paths.checkpoint).foreachBatch(self._process)
        if available_now:
            writer = writer.trigger(availableNow=True)
        elif interval:
            writer = writer.trigger(processingTime=interval)
        return writer.start()

    def published(self) -> DataFrame:
        """The records of the output folder: ``topic, key, value``."""
        return tables.read_batches(self.spark, self.paths.published, schemas.OUTPUT_RECORD)

    def quarantined(self) -> DataFrame:
        """Records that could not be decoded: ``topic, timestamp, partition, offset, reason, value``."""
        rows = tables.read_batches(self.spark, self.paths.quarantine, schemas.ordered_by(QUARANTINE_ROWS, T.BinaryType()))
        return rows.select("topic", *position_fields(F.col("seq")), "reason", "value")


def serve(
    spark: SparkSession, base: str, topics_dir: str | None = None, servers: str | None = None, interval: str = "10 seconds", once: bool = False
) -> None:
    """Run the service on a broker's topics or on topic folders, until it is stopped or, with ``once``, caught up."""
    if (topics_dir is None) == (servers is None):
        raise ValueError("give exactly one of topics_dir and servers")
    records = read_folders(spark, topics_dir) if servers is None else read_broker(spark, servers)
    to_broker = lambda output, _: topic_folder.publish_to_broker(output, servers, schemas.FILTERED_TOPIC)
    service = ModerationService(spark, records, base, None if servers is None else to_broker)
    service.start(available_now=once, interval=interval).awaitTermination()

"""Topic archives stored as parquet, one table per topic.

An archive folder holds ``message_frames``, ``block_frames`` and
``word_frames``, each a parquet table of raw records as a consumer received
them (``ENVELOPE_FILE``).  They are always read with that declared schema;
a table whose stored schema differs is rejected before any data is read.
"""

from __future__ import annotations

from collections.abc import Iterator

import pandas as pd
import pyarrow as pa
import pyarrow.parquet as pq
from pyarrow import fs
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from chatsieve.schemas import (
    ARCHIVE_TABLES,
    BLOCKS_TOPIC,
    DELIVERY_ATTEMPT,
    ENVELOPE,
    ENVELOPE_FILE,
    MESSAGES_TOPIC,
    WORDS_TOPIC,
)
from chatsieve.sources import tables


#: Files whose footers one task reads.
FOOTERS_PER_TASK = 200
#: The envelope's columns and their types in parquet files.
ENVELOPE_COLUMNS = [
    ("seq", "int64"), ("topic", "string"), ("kafka_partition", "int32"), ("kafka_offset", "int64"),
    ("ts", "timestamp"), ("key", "binary"), ("value", "binary"),
]


class SchemaMismatch(ValueError):
    """A stored table does not have the declared envelope schema."""


def table_path(spark: SparkSession, archive_dir: str, topic: str) -> str:
    """Where the rows of an archive are: its newest replacement, or else the original table."""
    table = f"{archive_dir.rstrip('/')}/{ARCHIVE_TABLES[topic]}"
    return tables.current_folder(spark, table) or f"{table}.parquet"


def replace_archive(rows: DataFrame, archive_dir: str, topic: str) -> None:
    """Let ``rows`` take the place of an archive; readers see the old one until all are written."""
    tables.write_version(rows, f"{archive_dir.rstrip('/')}/{ARCHIVE_TABLES[topic]}")


def read_delivery_log(spark: SparkSession, archive_dir: str) -> DataFrame:
    """The log of delivery attempts kept beside the archives."""
    return spark.read.schema(DELIVERY_ATTEMPT).parquet(f"{archive_dir.rstrip('/')}/delivery_log.parquet")


def check_schema(spark: SparkSession, path: str) -> None:
    """Fail when the columns or types of any file differ from ``ENVELOPE_FILE``.

    Only the parquet footers are read: one to learn the table's schema, and those
    of all files, if there are more, by tasks.  In a store that only Spark can
    open, Spark merges the files' schemas instead, which shows other types and
    further columns, but not a column that some file lacks.
    """
    table = spark.read.parquet(path)
    want = [(f.name, f.dataType) for f in ENVELOPE_FILE.fields]
    got = [(f.name, f.dataType) for f in table.schema.fields]
    if got != want:
        raise SchemaMismatch(f"{path}: stored schema {got} differs from the envelope schema {want}")
    files = table.inputFiles()
    if len(files) > 1 and not _reachable(files[0]):
        merged = spark.read.option("mergeSchema", True).parquet(path).schema  # fails on types that don't agree
        if [(f.name, f.dataType) for f in merged.fields] != want:
            raise SchemaMismatch(f"{path}: the files' schemas together, {merged}, differ from the envelope schema {want}")
    elif len(files) > 1:
        found = spark.createDataFrame([(f,) for f in files], "file string").repartition(-(-len(files) // FOOTERS_PER_TASK))
        odd = found.mapInPandas(_odd_files, "file string, columns string").first()
        if odd:
            raise SchemaMismatch(f"{odd['file']}: columns {odd['columns']} differ from the envelope schema {want}")


def _reachable(file: str) -> bool:
    """Whether tasks can open the store of ``file`` without Spark."""
    try:
        fs.FileSystem.from_uri(file)
    except (ValueError, OSError):  # Arrow's own errors are of these kinds
        return False
    return True


def _odd_files(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
    """The files whose own schema is not that of an envelope, with their columns."""
    for batch in batches:
        rows = []
        for file in batch["file"]:
            store, name = fs.FileSystem.from_uri(file)
            own = pq.read_schema(name, filesystem=store)
            columns = [(f.name, "timestamp" if pa.types.is_timestamp(f.type) else str(f.type).removeprefix("large_")) for f in own]
            if columns != ENVELOPE_COLUMNS:
                rows.append((file, str(columns)))
        yield pd.DataFrame(rows, columns=["file", "columns"])


def read_envelope_files(spark: SparkSession, path: str, validate: bool = True) -> DataFrame:
    """Raw archive rows of one table with the declared schema."""
    if validate:
        check_schema(spark, path)
    return spark.read.schema(ENVELOPE_FILE).parquet(path)


def read_archive(spark: SparkSession, archive_dir: str, topic: str) -> DataFrame:
    """Raw rows of the archive of ``topic`` (all envelope columns)."""
    return read_envelope_files(spark, table_path(spark, archive_dir, topic))


def read_messages(spark: SparkSession, archive_dir: str) -> DataFrame:
    return read_archive(spark, archive_dir, MESSAGES_TOPIC)


def read_blocks(spark: SparkSession, archive_dir: str) -> DataFrame:
    return read_archive(spark, archive_dir, BLOCKS_TOPIC)


def read_words(spark: SparkSession, archive_dir: str) -> DataFrame:
    return read_archive(spark, archive_dir, WORDS_TOPIC)


def topic_envelopes(spark: SparkSession, archive_dir: str) -> DataFrame:
    """All raw records of the three archives as ``seq, topic, key, value``.

    ``topic`` names the source table's topic, whatever the stored column
    says.  Nothing is decoded, filtered or deduplicated.
    """
    parts = [
        read_archive(spark, archive_dir, topic).select(
            "seq", F.lit(topic).alias("topic"), "key", "value"
        )
        for topic in (MESSAGES_TOPIC, BLOCKS_TOPIC, WORDS_TOPIC)
    ]
    out = parts[0]
    for part in parts[1:]:
        out = out.unionByName(part)
    return out.select([F.col(f.name).cast(f.dataType) for f in ENVELOPE.fields])


def dedupe_archive_rows(archive: DataFrame) -> DataFrame:
    """One row per ``seq``: rows sharing a seq are copies of one record.

    Producer retries carry the same value under a new seq and are all kept.
    """
    return archive.dropDuplicates(["seq"])


def archive_offset_check(archives: list[DataFrame]) -> DataFrame:
    """Per topic partition: rows, distinct offsets, range and missing offsets.

    Aggregation is partial on each task before the shuffle on
    ``(topic, kafka_partition)``, so a hot partition is pre-reduced.
    """
    rows = archives[0].select("topic", "kafka_partition", "kafka_offset")
    for other in archives[1:]:
        rows = rows.unionByName(other.select("topic", "kafka_partition", "kafka_offset"))
    stats = rows.groupBy("topic", "kafka_partition").agg(
        F.count(F.lit(1)).alias("rows"),
        F.countDistinct("kafka_offset").alias("distinct_offsets"),
        F.min("kafka_offset").alias("min_offset"),
        F.max("kafka_offset").alias("max_offset"),
    )
    return stats.withColumn(
        "missing_offsets",
        F.col("max_offset") - F.col("min_offset") + F.lit(1) - F.col("distinct_offsets"),
    )

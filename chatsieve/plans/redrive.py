"""Late delivery of quarantined messages whose text could be repaired."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from chatsieve import schemas
from chatsieve.operators import decode
from chatsieve.plans import moderation
from chatsieve.sources import tables

# Repaired messages are appended as batches from this number on, clear of the batches of regular runs.
FIRST_BATCH = 1_000_000_000


def redrive(spark: SparkSession, quarantine_dir: str, moderated_dir: str, blocks: DataFrame, words: DataFrame) -> None:
    """Repair, moderate and deliver what a quarantine table holds of messages with broken text.

    The rules that held when a message arrived apply.  Delivered messages are
    appended to ``moderated_dir``; then a new version of the quarantine table
    leaves the repaired rows out.  The version read numbers the batch, so a run
    that died in between appends nothing twice, and a repeated run does nothing.
    """
    version = tables.current_version(spark, quarantine_dir)
    if version is None:
        return
    quarantine = tables.read_version(spark, quarantine_dir, schemas.QUARANTINE, version)
    broken = F.col("reason") == schemas.INVALID_UTF8
    if quarantine.where(broken).isEmpty():
        return
    repaired = decode.repair_message_frames(quarantine.where(broken))
    tables.append_batch(moderation.moderate(repaired, blocks, words), moderated_dir, FIRST_BATCH + version)
    tables.write_version(quarantine.where(~broken), quarantine_dir, version + 1)


def redriven(spark: SparkSession, moderated_dir: str) -> DataFrame:
    """All messages that were delivered late."""
    return tables.read_batches(spark, moderated_dir, schemas.MESSAGE, after=FIRST_BATCH - 1)

"""Checking what a moderation service really published."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from chatsieve.functions import frames


def output_differences(expected: DataFrame, published: DataFrame) -> DataFrame:
    """Frames (column ``value``) that a topic holds more or less often than it should.

    Returns a row per such frame: its fields, and how many records are
    ``expected`` and ``published``.  A blocked message that got through has 0
    expected; a lost one is published less often.  Both sides are added up in one
    count per frame, so records need no key, and copies of one frame are
    combined before they are shuffled.
    """
    sides = expected.select("value", F.lit(1).alias("one"), F.lit(0).alias("other")).unionByName(
        published.select("value", F.lit(0).alias("one"), F.lit(1).alias("other"))
    )
    counts = sides.groupBy("value").agg(F.sum("one").alias("expected"), F.sum("other").alias("published"))
    fields = frames.message_fields(F.col("value"))
    return counts.where("expected <> published").select(
        *(fields[name].alias(name) for name in ("id", "sender_id", "recipient_id", "subject", "body")), "expected", "published"
    )

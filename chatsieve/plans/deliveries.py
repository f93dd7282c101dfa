"""What the log of delivery attempts says about the message archive.

The log has one row per attempt to send a record.  Attempts of one send share a
``send_id``; an attempt that stored a record names its topic partition and
offset, which is how the log and the archive are matched.  Attempts without a
position match nothing.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from chatsieve.functions.time import utc_date

POSITION = ["kafka_partition", "kafka_offset"]

# Delays are counted in bins of 2**20 microseconds, about a second, before any are ordered.
_BIN_BITS = 20


def delivery_latency_per_day(log: DataFrame) -> DataFrame:
    """Per UTC day: sends, arrived sends, and their median, 95th percentile and largest delay.

    A send starts with its first attempt and arrives with its first stored
    record.  The percentiles are exact, yet no task orders all delays of a day:
    counts per bin tell which bin holds a percentile, and only the delays of
    that bin are looked at one by one.
    """
    sends = log.groupBy("send_id").agg(F.min("sent_at").alias("start"), F.min("arrived_at").alias("arrival"))
    delays = sends.select(
        utc_date(F.col("start")).alias("day"), (F.unix_micros("arrival") - F.unix_micros("start")).alias("delay")
    ).withColumn("bin", F.shiftright("delay", _BIN_BITS))
    bins = delays.groupBy("day", "bin").agg(
        F.count(F.lit(1)).alias("sends"), F.count("delay").alias("arrived"), F.max("delay").alias("max_us")
    )
    days = bins.groupBy("day").agg(
        F.sum("sends").alias("sends"), F.sum("arrived").alias("arrived"), F.max("max_us").alias("max_us")
    )

    day = Window.partitionBy("day")
    wanted = (
        bins.where(F.col("bin").isNotNull())
        .withColumn("total", F.sum("arrived").over(day))
        .withColumn("before", F.sum("arrived").over(day.orderBy("bin")) - F.col("arrived"))
        .withColumn("percent", F.explode(F.array(F.lit(50), F.lit(95))))
        .withColumn("rank", F.ceil(F.col("total") * F.col("percent") / 100))
        .where((F.col("before") < F.col("rank")) & (F.col("before") + F.col("arrived") >= F.col("rank")))
        .select("day", "bin", "percent", (F.col("rank") - F.col("before")).alias("rank"))
    )
    counted = delays.join(wanted, ["day", "bin"]).groupBy("day", "percent", "rank", "delay").agg(
        F.count(F.lit(1)).alias("n")
    )
    reached = F.sum("n").over(Window.partitionBy("day", "percent").orderBy("delay"))
    percentiles = (
        counted.withColumn("reached", reached)
        .where(F.col("reached") >= F.col("rank"))
        .groupBy("day")
        .agg(
            F.min(F.when(F.col("percent") == 50, F.col("delay"))).alias("median_us"),
            F.min(F.when(F.col("percent") == 95, F.col("delay"))).alias("p95_us"),
        )
    )
    return days.join(percentiles, "day", "left").select("day", "sends", "arrived", "median_us", "p95_us", "max_us")


def reconcile_deliveries(log: DataFrame, messages: DataFrame) -> DataFrame:
    """Sends whose reports and archived records disagree, as ``send_id, finding, attempts, copies``.

    ``duplicated``: stored more than once; ``lost``: acknowledged but not
    stored; ``failed``: neither; ``unreported``: stored once without an
    acknowledgement.  Only positions and numbers are shuffled, never frames.
    """
    sends = log.groupBy("send_id").agg(
        F.count(F.lit(1)).alias("attempts"), F.bool_or(F.col("error").isNull()).alias("acknowledged")
    )
    stored = (
        log.select("send_id", *POSITION)
        .join(messages.select("seq", *POSITION), POSITION)
        .groupBy("send_id")
        .agg(F.countDistinct("seq").alias("copies"))
    )
    copies = F.coalesce(F.col("copies"), F.lit(0).cast("bigint"))
    finding = (
        F.when(copies > 1, "duplicated")
        .when((copies == 0) & F.col("acknowledged"), "lost")
        .when(copies == 0, "failed")
        .when(~F.col("acknowledged"), "unreported")
    )
    return (
        sends.join(stored, "send_id", "left")
        .select("send_id", finding.alias("finding"), "attempts", copies.alias("copies"))
        .where(F.col("finding").isNotNull())
    )


def first_copy_per_send(messages: DataFrame, log: DataFrame) -> DataFrame:
    """Of the messages of one send, the one that arrived first.

    ``messages`` carry their topic partition and offset.  Messages that no
    logged attempt stored are kept, one per ``seq``.
    """
    sends = log.dropna(subset=POSITION).groupBy(*POSITION).agg(F.min("send_id").alias("_send"))
    unlogged = F.when(F.col("_send").isNull(), F.col("seq"))
    nth = F.row_number().over(Window.partitionBy("_send", unlogged).orderBy("seq"))
    return messages.join(sends, POSITION, "left").withColumn("_nth", nth).where("_nth = 1").select(messages.columns)

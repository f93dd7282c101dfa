"""Reports without reference SQL: approximate counts and the distributed
running maximum."""

from __future__ import annotations

from pyspark.sql import functions as F

from chatsieve import jobs
from chatsieve.operators import blocking, rules
from chatsieve.plans import reports
from chatsieve.sources import archives


def test_approx_distinct_within_five_percent(spark, data_dir):
    sf = f"{data_dir}/sf0.01"
    d = jobs._decoded(spark, sf)
    est = reports.approx_distinct_blockers(d.blocks)
    exact = d.blocks.groupBy("target_user_id").agg(F.countDistinct("source_user_id").alias("n"))
    worst = est.join(exact, "target_user_id").select(F.max(F.abs(F.col("blockers_estimate") - F.col("n")) / F.col("n"))).first()[0]
    assert worst <= 0.05
    kept = blocking.drop_blocked(d.messages, rules.first_block_events(d.blocks), asof=True)
    est = reports.approx_distinct_senders(kept)
    exact = kept.groupBy("recipient_id").agg(F.countDistinct("sender_id").alias("n"))
    assert est.count() == exact.count()
    worst = est.join(exact, "recipient_id").select(F.max(F.abs(F.col("senders_estimate") - F.col("n")) / F.col("n"))).first()[0]
    assert worst <= 0.05


def test_approx_distinct_is_right_for_many_small_keys(spark):
    rows = spark.range(210_000).select((F.col("id") % 20_000).alias("k"), F.col("id").alias("v"))
    rows = rows.where(F.col("v") < 20_000 * (1 + F.col("k") % 20)).select(
        F.col("k").alias("target_user_id"), F.col("v").alias("source_user_id")
    )
    exact = rows.groupBy("target_user_id").agg(F.countDistinct("source_user_id").alias("n"))
    off = F.abs(F.col("blockers_estimate") - F.col("n")) / F.col("n")
    assert reports.approx_distinct_blockers(rows).join(exact, "target_user_id").select(F.max(off)).first()[0] <= 0.05


def test_late_arrivals_by_hand(spark):
    hour = 3_600_000_000
    stamps = [10 * hour, 8 * hour, 10 * hour, 9 * hour, 9 * hour - 1, 12 * hour, 10 * hour]
    rows = spark.createDataFrame([(i * 10, t) for i, t in enumerate(stamps)], "seq long, us long")
    rows = rows.select("seq", F.timestamp_micros("us").alias("ts"))
    for reuse in ("true", "false"):
        spark.conf.set("spark.sql.exchange.reuse", reuse)
        for per_range in (1, 2, 100):
            got = sorted(map(tuple, reports.late_arrivals(rows, rows_per_range=per_range).select("seq", "lag_us").collect()))
            assert got == [(10, 2 * hour), (40, hour + 1), (60, 2 * hour)]
    spark.conf.unset("spark.sql.exchange.reuse")


def test_late_arrivals_same_with_many_ranges(spark, data_dir):
    raw = archives.read_messages(spark, f"{data_dir}/odd")
    one = sorted(tuple(r) for r in reports.late_arrivals(raw).collect())
    many = sorted(tuple(r) for r in reports.late_arrivals(raw, rows_per_range=500).collect())
    assert one == many and len(one) > 0


def test_daily_reports_ignore_the_session_time_zone(spark, data_dir):
    sf = f"{data_dir}/sf0.001"
    want = sorted(tuple(r) for r in jobs.rule_events_per_day(spark, sf).collect())
    spark.conf.set("spark.sql.session.timeZone", "America/Los_Angeles")
    try:
        got = sorted(tuple(r) for r in jobs.rule_events_per_day(spark, sf).collect())
    finally:
        spark.conf.set("spark.sql.session.timeZone", "UTC")
    assert got == want

"""The service on broker records, and the check of its output topic.  All messages are made up for the test."""

from __future__ import annotations

import datetime
import itertools
import random

from pyspark.sql import functions as F

from chatsieve import jobs, schemas
from chatsieve.__main__ import main
from chatsieve.operators import decode, encode
from chatsieve.plans.verification import output_differences
from chatsieve.streaming.service import ModerationService, position, position_fields, read_folders

START = datetime.datetime(2026, 1, 1, tzinfo=datetime.timezone.utc)


def at(seconds: float) -> datetime.datetime:
    return START + datetime.timedelta(seconds=seconds)


def frame(*numbers: int, texts: tuple[str, ...] = ()) -> bytes:
    return b"".join(n.to_bytes(4, "big") for n in numbers) + b"".join(len(t.encode()).to_bytes(4, "big") + t.encode() for t in texts)


def test_positions_sort_like_their_fields(spark):
    times = [at(-3e9), at(0), at(0.001), at(60)]
    fields = list(itertools.product(times, [0, 3, 200], [0, 9, 1 << 40]))
    random.Random(1).shuffle(fields)
    table = spark.createDataFrame(fields, "t timestamp, p int, o long").select("*", position(F.col("t"), F.col("p"), F.col("o")).alias("place"))
    rows = table.orderBy("place").select("t", "p", "o", *position_fields(F.col("place"))).collect()
    assert [tuple(r[:3]) for r in rows] == sorted(tuple(r[:3]) for r in rows)
    assert all(tuple(r[:3]) == tuple(r[3:]) for r in rows)


def test_service_goes_on_after_a_stop(spark, tmp_path):
    message = lambda sender, recipient, body: frame(7, sender, recipient, texts=("hi", body))
    waves = [
        [
            ("forbidden_words", 0, 0, at(1), b"bad"),
            ("messages", 0, 0, at(1), message(1, 2, "bad a")),  # the word has the same position, so it does not count yet
            ("messages", 1, 0, at(1), message(1, 2, "bad b")),  # a later partition
            ("messages", 0, 1, at(2), message(1, 2, "bad c")),
            ("messages", 0, 1, at(2), message(1, 2, "bad c")),
            ("black_list", 0, 0, at(3), frame(2, 1)),
            ("messages", 0, 2, at(4), None),
        ],
        [
            ("messages", 0, 3, at(5), message(1, 2, "gone")),
            ("forbidden_words", 0, 1, at(6), b"*w"),
            ("messages", 0, 4, at(7), message(2, 1, "badw ok")),
            ("forbidden_words", 0, 2, at(8), b"\xff"),
        ],
        [],
    ]
    for wave in waves:
        for topic in schemas.ARCHIVE_TABLES:
            rows = [(t, p, o, time, b"k", value) for t, p, o, time, value in wave if t == topic]
            spark.createDataFrame(rows, schemas.BROKER_RECORD).coalesce(1).write.mode("append").parquet(f"{tmp_path}/topics/{topic}")
        assert main(["serve", "--topics", f"{tmp_path}/topics", "--state", f"{tmp_path}/state", "--once"]) == 0
    service = ModerationService(spark, read_folders(spark, f"{tmp_path}/topics"), f"{tmp_path}/state")
    published = service.published()
    assert {(r["topic"], r["key"]) for r in published.collect()} == {("filtered_messages", None)}
    bodies = decode.decode_message_frames(published.withColumn("seq", F.lit(0))).select("body").collect()
    assert sorted(r["body"] for r in bodies) == ["*** b", "*** c", "*** c", "**** ok", "bad a"]
    assert sorted((r["topic"], r["offset"], r["reason"]) for r in service.quarantined().collect()) == [
        ("forbidden_words", 2, "invalid_utf8"), ("messages", 2, "null_value")
    ]


def test_only_wrong_counts_are_reported(spark, data_dir, tmp_path):
    archive = f"{data_dir}/sf0.001"
    expected = encode.publish_filtered_messages(jobs.moderated(spark, archive)).cache()
    assert output_differences(expected, expected.repartition(3)).count() == 0
    extra = spark.createDataFrame([(bytearray(frame(1, 2, 3, texts=("s", "b"))),)] * 2, "value binary")
    lost = expected.orderBy("seq").first()
    kept = expected.where(F.col("seq") != lost["seq"]).select("value")
    rows = output_differences(expected, kept.unionByName(extra)).collect()
    assert (1, 2, 3, "s", "b", 0, 2) in {tuple(r) for r in rows} and len(rows) == 2
    assert sum(r["expected"] - r["published"] for r in rows) == expected.where(F.col("seq") == lost["seq"]).count() - 2

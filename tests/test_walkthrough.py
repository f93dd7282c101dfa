"""A small scenario whose results are worked out by hand.

Users 7, 8 and 9 write to each other in three rounds.  After the first, 8 and
9 block 7; after the second, two words are forbidden.  All text is made up for
the test.
"""

from __future__ import annotations

import datetime

import pytest
from pyspark.sql import functions as F

from chatsieve import jobs
from chatsieve.operators import encode
from chatsieve.schemas import ENVELOPE_FILE

BODY = "Bring the café folder to room seven"
MASKED = "Bring the **** folder to **** seven"
PAIRS = [(7, 8), (7, 9), (8, 7), (8, 9), (9, 7), (9, 8)]


def _round(start_seq, round_id):
    return [(start_seq + i, round_id, s, r, "folder", BODY) for i, (s, r) in enumerate(PAIRS)]


@pytest.fixture(scope="module")
def archive(spark, tmp_path_factory):
    base = str(tmp_path_factory.mktemp("walkthrough"))
    messages = _round(1, 1) + _round(9, 2) + _round(17, 3)
    blocks = [(7, 8, 7), (8, 9, 7)]
    words = [(15, "room"), (16, "café")]
    ts = datetime.datetime(2026, 3, 4, 9, 0, tzinfo=datetime.timezone.utc)

    def write(frames, topic, name):
        env = frames.select(
            "seq", F.lit(topic).alias("topic"), F.lit(0).alias("kafka_partition"), F.col("seq").alias("kafka_offset"),
            F.lit(ts).alias("ts"), "key", "value",
        )
        spark.createDataFrame(env.rdd, ENVELOPE_FILE).write.parquet(f"{base}/{name}.parquet")

    m = spark.createDataFrame(messages, "seq bigint, id bigint, sender_id bigint, recipient_id bigint, subject string, body string")
    b = spark.createDataFrame(blocks, "seq bigint, source_user_id bigint, target_user_id bigint")
    w = spark.createDataFrame(words, "seq bigint, word string")
    write(encode.encode_message_frames(m), "messages", "message_frames")
    write(encode.encode_block_frames(b), "black_list", "block_frames")
    write(encode.encode_word_frames(w), "forbidden_words", "word_frames")
    return base


def test_asof_replay(spark, archive):
    rows = {r["seq"]: r["body"] for r in jobs.moderated(spark, archive).collect()}
    assert rows == dict.fromkeys([*range(1, 7), *range(11, 15)], BODY) | dict.fromkeys(range(19, 23), MASKED)


def test_final_rules_replay(spark, archive):
    rows = {r["seq"]: r["body"] for r in jobs.moderate_final_rules(spark, archive).collect()}
    assert rows == dict.fromkeys([3, 4, 5, 6, 11, 12, 13, 14, 19, 20, 21, 22], MASKED)


def test_block_lists_and_dictionary(spark, archive):
    lists = {r["source_user_id"]: list(r["blocked"]) for r in jobs.block_lists(spark, archive).collect()}
    assert lists == {8: [7], 9: [7]}
    assert list(jobs.word_list(spark, archive).first()["words"]) == ["room", "café"]


def test_frame_sizes_and_audit(spark, archive):
    # 20 bytes of numbers, 6 of subject, and 35 characters of body, of which é takes two bytes.
    frames = {r["seq"]: bytes(r["value"]) for r in jobs.publish_filtered_messages(spark, archive).collect()}
    assert len(frames[3]) == 62 and len(frames[19]) == 61
    audit = {r["seq"]: r for r in jobs.message_audit(spark, archive).collect()}
    assert audit[3]["received"] == "id: 1, sender_id: 8, recipient_id: 7, subject: folder, body: " + BODY
    assert audit[19]["masked_body"] == MASKED


def test_counts_and_diff(spark, archive):
    per_recipient = {r["recipient_id"]: tuple(r)[1:] for r in jobs.moderation_counts_per_recipient(spark, archive).collect()}
    assert per_recipient == {7: (6, 0, 6, 2), 8: (6, 2, 4, 1), 9: (6, 2, 4, 1)}
    diff = {r["seq"]: (r["asof_status"], r["final_status"]) for r in jobs.remoderation_diff(spark, archive).collect()}
    changed = dict.fromkeys([3, 4, 5, 6, 11, 12, 13, 14], ("delivered", "delivered"))
    assert diff == changed | dict.fromkeys([1, 2], ("delivered", "dropped"))

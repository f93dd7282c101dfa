"""Streaming jobs equal their batch results over several micro-batches and
restarts from the checkpoint."""

from __future__ import annotations

import collections
import tempfile

import pytest
from pyspark.sql import functions as F

from chatsieve import jobs, schemas
from chatsieve.sources import archives
from chatsieve.streaming import agents
from chatsieve.streaming import decode as stream_decode
from chatsieve.streaming.worker import ModerationWorker

WAVES = 3


def _rows(df):
    return collections.Counter(tuple(bytes(v) if isinstance(v, (bytes, bytearray)) else (tuple(v) if isinstance(v, list) else v) for v in r) for r in df.collect())


def _stage(spark, archive_dir, topics, run_wave, lag=None):
    """Copy the archives into topic folders wave by wave, running the job
    after each wave from the same checkpoint."""
    base = tempfile.mkdtemp(prefix="run-", dir="/tmp")
    dirs = {t: f"{base}/topics/{t}" for t in topics}
    for d in dirs.values():
        spark.createDataFrame([], schemas.ENVELOPE_FILE).write.parquet(d)
    seqs = archives.read_messages(spark, archive_dir).select("seq")
    cuts = seqs.approxQuantile("seq", [i / WAVES for i in range(1, WAVES)], 0.0)
    lag = lag or {}
    for step in range(WAVES + max(lag.values(), default=0)):
        for t in topics:
            k = step - lag.get(t, 0)
            if not 0 <= k < WAVES:
                continue
            cond = F.lit(True)
            if k > 0:
                cond = cond & (F.col("seq") >= cuts[k - 1])
            if k < WAVES - 1:
                cond = cond & (F.col("seq") < cuts[k])
            archives.read_archive(spark, archive_dir, t).where(cond).write.mode("append").parquet(dirs[t])
        for q in run_wave(dirs, base):
            q.awaitTermination()
    return base


@pytest.fixture(scope="module")
def archive_dir(data_dir):
    return f"{data_dir}/sf0.001"


def test_worker_equals_batch_replay(spark, archive_dir):
    worker = {}

    def run(dirs, base):
        w = worker.setdefault("w", ModerationWorker(spark, dirs, f"{base}/worker", compact_every=1))
        return [w.start(available_now=True)]

    _stage(spark, archive_dir, list(schemas.ARCHIVE_TABLES), run)
    w = worker["w"]
    assert _rows(w.moderated()) == _rows(jobs.moderated(spark, archive_dir))
    assert _rows(w.recipient_counts()) == _rows(jobs.moderation_counts_per_recipient(spark, archive_dir))
    assert _rows(w.word_hits()) == _rows(jobs.word_hit_counts(spark, archive_dir))
    quarantined = w.quarantined().select("seq", "reason")
    assert _rows(quarantined) == _rows(jobs.quarantined(spark, archive_dir).select("seq", "reason"))
    published = w.published().count()
    assert published == w.moderated().count()


def test_unordered_topics_apply_rules_from_arrival(spark, archive_dir):
    worker = {}

    def run(dirs, base):
        w = worker.setdefault("w", ModerationWorker(spark, dirs, f"{base}/worker", order="arrival"))
        return [w.start(available_now=True)]

    _stage(spark, archive_dir, list(schemas.ARCHIVE_TABLES), run, lag={schemas.BLOCKS_TOPIC: 1, schemas.WORDS_TOPIC: 1})
    live = worker["w"].moderated()
    replay = jobs.moderated(spark, archive_dir)
    # Late rules can only let more messages through, never fewer.
    assert live.count() >= replay.count()
    assert live.select("seq").subtract(jobs.decode_message_frames(spark, archive_dir).select("seq")).count() == 0


def test_block_filter_and_agents(spark, archive_dir):
    jobs_ = {}

    def run(dirs, base):
        f = jobs_.setdefault("f", agents.BlockFilterStream(spark, dirs, f"{base}/filter"))
        a = jobs_.setdefault("a", agents.BlockListAgent(spark, dirs[schemas.BLOCKS_TOPIC], f"{base}/agent"))
        d = jobs_.setdefault("d", stream_decode.DecodeStream(spark, dirs[schemas.MESSAGES_TOPIC], f"{base}/decode"))
        return [f.start(available_now=True), a.start(available_now=True), d.start(available_now=True)]

    _stage(spark, archive_dir, [schemas.MESSAGES_TOPIC, schemas.BLOCKS_TOPIC], run)
    assert _rows(jobs_["f"].delivered()) == _rows(jobs.drop_blocked_asof(spark, archive_dir))
    assert _rows(jobs_["a"].lists()) == _rows(jobs.block_lists(spark, archive_dir))
    assert _rows(jobs_["a"].events()) == _rows(jobs.block_list_history(spark, archive_dir))
    assert _rows(jobs_["d"].decoded()) == _rows(jobs.decode_message_frames(spark, archive_dir))


def test_dictionary_agent(spark, archive_dir):
    holder = {}

    def run(dirs, base):
        a = holder.setdefault("a", agents.WordDictionaryAgent(spark, dirs[schemas.WORDS_TOPIC], f"{base}/agent"))
        return [a.start(available_now=True)]

    _stage(spark, archive_dir, [schemas.WORDS_TOPIC], run)
    assert _rows(holder["a"].dictionary()) == _rows(jobs.word_list(spark, archive_dir))
    assert _rows(holder["a"].events()) == _rows(jobs.word_list_history(spark, archive_dir))


def test_arrival_order_applies_earlier_batches_whatever_the_seq(spark):
    from chatsieve.operators import encode
    from tests.conftest import envelopes

    def frames_of(rows, schema, encoder, topic):
        encoded = encoder(spark.createDataFrame(rows, schema)).collect()
        return envelopes(spark, [(r["seq"], bytes(r["value"])) for r in encoded], topic)

    msg_schema = "seq bigint, id bigint, sender_id bigint, recipient_id bigint, subject string, body string"
    block = frames_of([(30, 1, 2)], "seq bigint, source_user_id bigint, target_user_id bigint", encode.encode_block_frames, "black_list")
    late_message = frames_of([(20, 7, 2, 1, "s", "hello")], msg_schema, encode.encode_message_frames, "messages")
    results = {}
    for order in ("seq", "arrival"):
        base = tempfile.mkdtemp(prefix="run-", dir="/tmp")
        dirs = {t: f"{base}/topics/{t}" for t in schemas.ARCHIVE_TABLES}
        for d in dirs.values():
            spark.createDataFrame([], schemas.ENVELOPE_FILE).write.parquet(d)
        worker = ModerationWorker(spark, dirs, f"{base}/worker", order=order)
        # The block (seq 30) arrives first; the message (seq 20) one batch later.
        block.write.mode("append").parquet(dirs[schemas.BLOCKS_TOPIC])
        worker.start(available_now=True).awaitTermination()
        late_message.write.mode("append").parquet(dirs[schemas.MESSAGES_TOPIC])
        worker.start(available_now=True).awaitTermination()
        results[order] = [r["seq"] for r in worker.moderated().collect()]
    assert results == {"seq": [20], "arrival": []}

"""Export, erasure and late delivery on small, made-up records."""

from __future__ import annotations

import collections
import struct

import pytest
from pyspark.sql.types import StructType

from chatsieve import jobs, schemas
from chatsieve.functions.frames import message_frame
from chatsieve.operators import decode
from chatsieve.plans import export, rule_store
from chatsieve.session import run_dir
from chatsieve.sources import archives, tables
from chatsieve.streaming.worker import ModerationWorker
from tests.conftest import envelopes


def frame(id_, sender, recipient, subject: bytes, body: bytes) -> bytes:
    head = struct.pack(">4I", id_, sender, recipient, len(subject))
    return head + subject + struct.pack(">I", len(body)) + body


def archive(spark, messages, blocks, words) -> str:
    """A fresh archive folder with the given ``(seq, value)`` rows."""
    folder = run_dir(spark, "test-archive")
    for topic, rows in zip(schemas.ARCHIVE_TABLES, (messages, blocks, words)):
        archives.replace_archive(envelopes(spark, rows, topic), folder, topic)
    return folder


@pytest.fixture(scope="module")
def folder(spark):
    # Texts with deliberately broken UTF-8, made up for the test.
    return archive(
        spark,
        [
            (2, frame(1, 10, 20, b"a\xff\xffb", b"plum \xf0\x9f\x98 pie")),
            (5, frame(2, 10, 20, b"s", b"plum\xff pie")),
            (6, frame(3, 10, 21, b"s", b"pl\xc3um plum\xe2\x82")),
            (6, frame(3, 10, 21, b"s", b"pl\xc3um plum\xe2\x82")),
            (7, frame(4, 11, 20, b"s", b"sound")),
            (8, None),
        ],
        [(4, struct.pack(">2I", 20, 10)), (9, None)],
        [(3, b"plum")],
    )


def test_broken_messages_are_repaired_and_moderated_as_of_their_arrival(spark, folder):
    state = run_dir(spark, "test-redrive")
    want = collections.Counter(
        {
            (2, 1, 10, 20, "a��b", "plum � pie"): 1,
            (6, 3, 10, 21, "s", "pl�um ****�"): 2,
        }
    )
    for _ in range(2):
        got = jobs.redrive_quarantined_messages(spark, folder, state).collect()
        assert collections.Counter(tuple(r) for r in got) == want
    left = tables.read_current(spark, f"{state}/quarantine", schemas.QUARANTINE).collect()
    assert [(r.seq, r.reason) for r in left] == [(8, "null_value")]


def test_repair_replaces_what_the_unicode_standard_calls_a_maximal_subpart(spark):
    texts = [b"\xed\xa0\x80", b"\xf4\x90\x80\x80x", b"\xe0\x80", b"\xc0\xaf", b"\xf0\x9f\x98", b"\xe2\x82\xe2\x82\xac", b"\xff"]
    rows = decode.repair_message_frames(envelopes(spark, [(i, frame(0, 0, 0, b"", t)) for i, t in enumerate(texts)]))
    got = {r.seq: r.body for r in rows.collect()}
    assert got == {i: t.decode("utf-8", "replace") for i, t in enumerate(texts)}


def test_erasure_clears_archives_and_derived_tables_once(spark, folder):
    mine = archive(
        spark,
        *[
            [(r.seq, None if r.value is None else bytes(r.value)) for r in archives.read_archive(spark, folder, t).collect()]
            for t in schemas.ARCHIVE_TABLES
        ],
    )
    moderated = f"{mine}/moderated"
    jobs.moderate_final_rules(spark, mine, moderated)
    pairs = f"{mine}/pairs"
    tables.write_version(jobs.first_block_events(spark, mine), pairs)
    for _ in range(2):
        left = jobs.erase_users(spark, mine, [11, 21], mine, derived=(moderated, pairs)).collect()
        assert sorted(r.seq for r in left) == [2, 4, 5, 8, 9]
        assert tables.read_latest(spark, moderated).count() == 0
        assert tables.read_latest(spark, pairs).count() == 1
        assert tables.current_version(spark, moderated) == 2
        assert tables.current_version(spark, f"{mine}/message_frames") == 2
        assert tables.current_version(spark, f"{mine}/block_frames") == 1
    jobs.erase_users(spark, mine, [10], mine, derived=(pairs,))
    assert tables.read_latest(spark, pairs).count() == 0


def test_erasure_clears_the_batches_of_a_worker(spark):
    mine = archive(
        spark,
        [(2, frame(1, 10, 20, b"s", b"plum")), (5, frame(2, 11, 20, b"s", b"x")), (6, frame(3, 10, 21, b"\xff", b"x")), (7, frame(4, 11, 22, b"s", b"x"))],
        [(4, struct.pack(">2I", 22, 10)), (8, struct.pack(">2I", 20, 12))],
        [(3, b"plum"), (9, b"\xff")],
    )
    base = run_dir(spark, "test-worker")
    dirs = {t: f"{mine}/{t}-in" for t in schemas.ARCHIVE_TABLES}
    for first, last in ((0, 4), (5, 99)):
        for t, d in dirs.items():
            archives.read_archive(spark, mine, t).where(f"seq between {first} and {last}").write.mode("append").parquet(d)
        worker = ModerationWorker(spark, dirs, base)
        worker.start(available_now=True).awaitTermination()
    hits = sorted(worker.word_hits().collect())
    audit = f"{base}/audit"
    tables.append_batch(spark.createDataFrame([(2, "a"), (7, "b")], "seq long, received string"), audit, 0)
    paths = worker.paths
    derived = (paths.moderated, paths.published, paths.quarantine, paths.recipient_counts, f"{paths.rules}/block_pairs", audit)
    for _ in range(2):
        jobs.erase_users(spark, mine, [10, 20], mine, derived=derived)
        assert [r.seq for r in worker.moderated().collect()] == [7]
        assert [r.seq for r in worker.published().collect()] == [7]
        assert [(r.topic, r.seq) for r in worker.quarantined().collect()] == [(schemas.WORDS_TOPIC, 9)]
        assert [r.recipient_id for r in worker.recipient_counts().orderBy("recipient_id").collect()] == [22]
        assert rule_store.RuleStore(spark, paths.rules).pairs().count() == 0
        assert [r.seq for r in tables.read_batches(spark, audit, StructType.fromDDL("seq long")).collect()] == [7]
        assert len(tables.glob(spark, f"{paths.moderated}/batch=*/attempt=r*")) == 2
    assert sorted(worker.word_hits().collect()) == hits
    with pytest.raises(ValueError):
        jobs.erase_users(spark, mine, [10], mine, derived=(paths.word_hits,))


def test_compacted_archives_take_the_place_of_the_originals(spark, folder):
    mine = archive(spark, [(1, b"x"), (1, b"x"), (2, b"x")], [(3, None), (3, None)], [])
    assert jobs.topic_envelopes(spark, mine).count() == 5
    jobs.dedupe_archive_rows(spark, mine, mine)
    assert sorted(r.seq for r in jobs.topic_envelopes(spark, mine).collect()) == [1, 2, 3]


def test_export_sets_bad_records_aside(spark):
    messages = spark.createDataFrame(
        [(1, 1, 2, 3, "s", "b"), (2, 2**32, 2, 3, "s", "b"), (3, 1, 2, -1, None, "b"), (4, 2**32 - 1, 0, 0, "", "")],
        schemas.MESSAGE,
    )
    blocks = spark.createDataFrame([(5, 1, 2), (6, None, 2), (7, 1, 2**32)], schemas.BLOCK)
    words = spark.createDataFrame([(9, "b"), (8, ""), (10, None)], schemas.WORD)
    out = run_dir(spark, "test-export")
    for _ in range(2):
        export.export_records({"messages": messages, "black_list": blocks, "forbidden_words": words}, out, 3)
    got = {r.seq: (r.reason, r.value and bytes(r.value)) for r in export.read_export(spark, out).collect()}
    assert got == {
        1: (None, frame(1, 2, 3, b"s", b"b")),
        2: ("id_out_of_range", None),
        3: ("null_field", None),
        4: (None, frame(2**32 - 1, 0, 0, b"", b"")),
        5: (None, struct.pack(">2I", 1, 2)),
        6: ("null_field", None),
        7: ("id_out_of_range", None),
        8: (None, bytearray()),
        9: (None, b"b"),
        10: ("null_field", None),
    }
    assert export.read_export(spark, out).count() == 10


def test_an_id_out_of_range_is_never_framed(spark):
    row = spark.range(1).selectExpr("4294967297L AS id", "1L AS n", "'t' AS t")
    assert row.select(message_frame(row.id, row.n, row.n, row.t, row.t)).first()[0] is None


def test_rule_differences(spark):
    pairs = spark.createDataFrame([(1, 2, 5), (1, 3, 6), (2, 1, 7)], schemas.BLOCK_PAIR)
    stored = spark.createDataFrame([(1, 2, 5), (1, 3, 8), (9, 9, 0)], schemas.BLOCK_PAIR)
    words = spark.createDataFrame([("", 1), ("a", 2)], schemas.FIRST_WORD)
    got = rule_store.rule_differences(stored, words.where("word = 'a'"), pairs, words).collect()
    assert {tuple(r) for r in got} == {
        ("block", 1, 3, None, 8, 6),
        ("block", 9, 9, None, 0, None),
        ("block", 2, 1, None, None, 7),
        ("word", None, None, "", None, 1),
    }
    assert rule_store.rule_differences(pairs, words, pairs, words).isEmpty()

"""Decoding and encoding of wire frames, including short and broken frames."""

from __future__ import annotations

from hypothesis import given, settings
from hypothesis import strategies as st

from chatsieve.operators import decode, encode
from tests.conftest import envelopes

H = "000000010000000200000003"


def _decode_messages(spark, hexes):
    rows = [(i, None if h is None else bytes.fromhex(h.replace(" ", ""))) for i, h in enumerate(hexes)]
    env = envelopes(spark, rows)
    ok = {r["seq"]: tuple(r)[1:] for r in decode.decode_message_frames(env).collect()}
    bad = {r["seq"]: r["reason"] for r in decode.quarantine_message_frames(env).collect()}
    return ok, bad


def test_message_frames_decode_like_the_producer_reader(spark):
    cases = [
        (f"{H} 00000001 73 00000004 D09DD0B0", (1, 2, 3, "s", "На")),
        (f"{H} 00000000 00000000", (1, 2, 3, "", "")),
        ("FFFFFFFF FFFFFFFF FFFFFFFF 00000000 00000000", (4294967295, 4294967295, 4294967295, "", "")),
        ("", (0, 0, 0, "", "")),
        ("0102", (258, 0, 0, "", "")),
        (f"{H} 00000001 73 00000001 62 FFFF", (1, 2, 3, "s", "b")),
        (f"{H} 00000001 73 00000005 6162", (1, 2, 3, "s", "ab")),
        (f"{H} FFFFFFFF 6162", (1, 2, 3, "ab", "")),
    ]
    ok, bad = _decode_messages(spark, [h for h, _ in cases])
    assert bad == {}
    for i, (_, want) in enumerate(cases):
        assert ok[i] == want, cases[i][0]


def test_undecodable_message_frames_are_quarantined(spark):
    ok, bad = _decode_messages(spark, [f"{H} 00000001 73 00000002 D0", f"{H} 00000001 FF 00000000", None])
    assert ok == {}
    assert bad == {0: "invalid_utf8", 1: "invalid_utf8", 2: "null_value"}


def test_a_batch_of_all_topics_keeps_each_message_once(spark):
    """Made-up frames, some of them broken: fields for sound messages, the frame for everything else."""
    frames = [bytes.fromhex(f"{H} 00000001 73 00000004 D09DD0B0"), bytes.fromhex(f"{H} 00000001 FF 00000000"), None, b""]
    messages, blocks = envelopes(spark, list(enumerate(frames))), envelopes(spark, [(9, frames[0]), (10, None)], "black_list")
    rows = decode.decode_messages_once(messages.unionByName(blocks)).collect()
    fields = ("seq", "id", "sender_id", "recipient_id", "subject", "body")
    sound = {tuple(r) for r in decode.decode_message_frames(messages).collect()}
    assert {tuple(r[c] for c in fields) for r in rows if r["is_message"]} == sound and len(sound) == 2
    assert all(r["value"] is None for r in rows if r["is_message"])
    rest = {(r["topic"], r["seq"]): r["value"] for r in rows if not r["is_message"]}
    assert rest == {("messages", 1): frames[1], ("messages", 2): None, ("black_list", 9): frames[0], ("black_list", 10): None}


def test_block_and_word_frames(spark):
    blocks = envelopes(spark, [(1, bytes.fromhex("0000000100000002")), (2, bytes.fromhex("00000001")), (3, b""),
                               (4, bytes.fromhex("000000010002")), (5, None)], "black_list")
    got = {r["seq"]: (r["source_user_id"], r["target_user_id"]) for r in decode.decode_block_frames(blocks).collect()}
    assert got == {1: (1, 2), 2: (1, 0), 3: (0, 0), 4: (1, 2)}
    assert [r["seq"] for r in decode.quarantine_block_frames(blocks).collect()] == [5]

    words = envelopes(spark, [(1, bytes.fromhex("D09DD0B0")), (2, bytes.fromhex("FF")), (3, b""), (4, b" a* ")],
                      "forbidden_words")
    assert {r["seq"]: r["word"] for r in decode.decode_word_frames(words).collect()} == {1: "На", 3: "", 4: " a* "}
    assert {r["seq"]: r["reason"] for r in decode.quarantine_word_frames(words).collect()} == {2: "invalid_utf8"}


def test_rejects_before_encoding(spark):
    rows = [(1, -1, 0, 0, "s", "b"), (2, 4294967296, 0, 0, "s", "b"), (3, 1, 2, 3, None, "b"), (4, 1, 2, 3, "s", "b")]
    df = spark.createDataFrame(rows, "seq bigint, id bigint, sender_id bigint, recipient_id bigint, subject string, body string")
    got = {r["seq"]: r["reason"] for r in encode.reject_unencodable_messages(df).collect()}
    assert got == {1: "id_out_of_range", 2: "id_out_of_range", 3: "null_field"}
    assert [r["seq"] for r in encode.encodable_messages(df).collect()] == [4]


_ids = st.integers(min_value=0, max_value=4294967295)
_text = st.text(alphabet=st.characters(blacklist_categories=("Cs",)), max_size=30)


@settings(max_examples=25, deadline=None)
@given(st.lists(st.tuples(_ids, _ids, _ids, _text, _text), min_size=1, max_size=8))
def test_encode_then_decode_gives_the_rows_back(spark, rows):
    data = [(i, *r) for i, r in enumerate(rows)]
    df = spark.createDataFrame(data, "seq bigint, id bigint, sender_id bigint, recipient_id bigint, subject string, body string")
    frames = encode.encode_message_frames(df)
    env = envelopes(spark, [(r["seq"], bytes(r["value"])) for r in frames.collect()])
    back = sorted(tuple(r) for r in decode.decode_message_frames(env).collect())
    assert back == sorted(data)
    noncanonical = encode.noncanonical_message_frames(env).count()
    assert noncanonical == 0

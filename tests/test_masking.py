"""Masking: ordered literal fold, one star per code point."""

from __future__ import annotations

import pytest
from hypothesis import given, settings
from hypothesis import strategies as st
from pyspark.sql import functions as F

from chatsieve.operators import masking, rules

CASES = [
    ("abc", ["ab", "bc"], "**c"),
    ("abc", ["bc", "ab"], "a**"),
    ("морозы", ["розы", "морозы"], "мо****"),
    ("aaa", ["aa"], "**a"),
    ("Да да", ["Да"], "** да"),
    ("розыск морозы", ["розы"], "****ск мо****"),
    ("a.b axb", ["a.b"], "*** axb"),
    ("a b c", ["a b"], "*** c"),
    ("x😀y", ["😀"], "x*y"),
    ("ab", ["a", "*b"], "**"),
    ("ab", ["*b", "a", "*b"], "*b"),
    ("xab cab", ["b c", "xa*", "a***a"], "*****ab"),
    ("abc", [""], "abc"),
    ("abc", [], "abc"),
]


def _mask(spark, body, events, asof=False, message_seq=1000):
    words = spark.createDataFrame([(i + 1, w) for i, w in enumerate(events)], "seq bigint, word string")
    messages = spark.createDataFrame([(message_seq, "subj ab", body)], "seq bigint, subject string, body string")
    dictionary = masking.checked_dictionary(rules.first_word_events(words))
    return masking.mask_bodies(messages, dictionary, asof=asof).first()


@pytest.mark.parametrize("body,events,want", CASES)
def test_fixture_cases(spark, body, events, want):
    row = _mask(spark, body, events)
    assert row["body"] == want
    assert row["subject"] == "subj ab"


def test_asof_uses_only_earlier_words(spark):
    # Words arrive at seq 1 and 2; a message at seq 2 sees only the first.
    assert _mask(spark, "ab cd", ["ab", "cd"], asof=True, message_seq=2)["body"] == "** cd"
    assert _mask(spark, "ab cd", ["ab", "cd"], asof=True, message_seq=1)["body"] == "ab cd"


def test_chunked_dictionary_gives_the_same_result(spark, monkeypatch):
    events = ["a", "*b", "bc", "c", "abc", "b*", "x"]
    want = _mask(spark, "abcabc xbc", events)["body"]
    monkeypatch.setattr(masking, "MAX_CHUNK_WORDS", 2)
    words = spark.createDataFrame([(i + 1, w) for i, w in enumerate(events)], "seq bigint, word string")
    dictionary = masking.checked_dictionary(rules.first_word_events(words))
    assert len(dictionary.chunks) > 1
    messages = spark.createDataFrame([(100, "abcabc xbc")], "seq bigint, body string")
    assert masking.mask_bodies(messages, dictionary, asof=False).first()["body"] == want


def test_one_pass_gives_the_bodies_of_then_and_now(spark, monkeypatch):
    messages = spark.createDataFrame([(s, b) for s in (1, 3, 5) for b in ("abc ab", "*bc", "", None)], "seq bigint, body string")
    words = spark.createDataFrame([("bc", 2), ("ab", 2), ("a*", 4), ("c", 4)], "word string, first_seq bigint")
    for size in (100, 1):
        monkeypatch.setattr(masking, "MAX_CHUNK_WORDS", size)
        dictionary = masking.checked_dictionary(words)
        both = masking.mask_asof_and_final(messages, dictionary, F.col("seq") > 1, F.col("seq") > 3).collect()
        for column, asof, after in (("asof_body", True, 1), ("final_body", False, 3)):
            alone = masking.mask_bodies(messages, dictionary, asof, only_when=F.col("seq") > after).collect()
            assert [r[column] for r in both] == [r["body"] for r in alone]


def test_only_words_whose_longest_part_occurs_are_tried():
    words = ["a*cd", "***", "cd", "*x", "b"]
    folder = masking.Folder([(w, i, None) for i, w in enumerate(words)])
    assert [words[i] for i in folder.steps("ab cd", 9, None)] == ["a*cd", "cd", "b"]
    assert folder.changes("ab", 9, None) and not folder.changes("***", 9, None)


def _python_fold(body: str, events: list[str]) -> str:
    seen: list[str] = []
    for w in events:
        if w not in seen:
            seen.append(w)
    for w in seen:
        body = body.replace(w, "*" * len(w)) if w else body
    return body


_small = st.text(alphabet="ab*é😀 ", max_size=12)


@settings(max_examples=30, deadline=None)
@given(_small, st.lists(st.text(alphabet="ab*é😀 ", max_size=3), max_size=5))
def test_fold_equals_plain_python_and_keeps_length(spark, body, events):
    got = _mask(spark, body, events)["body"]
    assert got == _python_fold(body, events)
    assert len(got) == len(body)


def test_word_hits_count_only_changing_steps(spark):
    words = spark.createDataFrame([(1, "ab"), (2, "**"), (3, "zz"), (4, "*c")], "seq bigint, word string")
    first = rules.first_word_events(words)
    messages = spark.createDataFrame([(10, "abc"), (11, "abc"), (12, "zzz")], "seq bigint, body string")
    out = masking.mask_with_hits(messages, masking.checked_dictionary(first), asof=True)
    hits = {r["seq"]: (r["body"], list(r["hits"])) for r in out.collect()}
    # "**" leaves text unchanged, so it never counts as a hit.
    assert hits[10] == ("***", ["ab", "*c"])
    assert hits[12] == ("**z", ["zz"])


def test_chunks_follow_arrival_batches(spark, monkeypatch):
    # Word "b" arrived in an earlier batch but carries a larger seq than "ab".
    rows = [("ab", 5, 2), ("b", 9, 1), ("x", 1, 2)]
    first = spark.createDataFrame(rows, "word string, first_seq bigint, first_batch bigint")
    messages = spark.createDataFrame([(100, "ab")], "seq bigint, body string")
    whole = masking.mask_bodies(messages, masking.checked_dictionary(first), asof=False).first()["body"]
    monkeypatch.setattr(masking, "MAX_CHUNK_WORDS", 1)
    chunked = masking.checked_dictionary(first)
    assert len(chunked.chunks) > 1
    assert masking.mask_bodies(messages, chunked, asof=False).first()["body"] == whole == "a*"


@settings(max_examples=30, deadline=None)
@given(_small, st.lists(st.text(alphabet="ab*é😀 ", max_size=3), max_size=5))
def test_masked_flag_equals_a_changed_body(spark, body, events):
    words = spark.createDataFrame([(i + 1, w) for i, w in enumerate(events)], "seq bigint, word string")
    dictionary = masking.checked_dictionary(rules.first_word_events(words))
    messages = spark.createDataFrame([(1000, body)], "seq bigint, body string")
    flagged = masking.flag_masked(messages, dictionary, asof=False).first()["masked"]
    assert flagged == (_python_fold(body, events) != body)


def test_steps_hold_only_words_that_count_for_the_message():
    """In dictionary order and as a list, so that one pass finds them all; a word hidden by an earlier one is no hit."""
    folder = masking.Folder([("bc", 1, None), ("ab", 2, None), ("d", 9, None), ("a*", 3, None)])
    assert folder.steps("abcd", 5, masking._earlier) == [0, 1, 3]
    assert folder.fold("abcd", 5, masking._earlier) == ("***d", ["bc", "a*"])

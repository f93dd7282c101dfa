"""Corpus operators against brute force on small texts made up for the tests, odd rows included."""

from __future__ import annotations

import collections
import hashlib
import os
import random
import zlib

import numpy as np
import pyarrow as pa
import pytest
from pyspark.sql import functions as F
from tokenizers import Tokenizer

from chatsieve.llm import archives, decontamination, language_model, packing, quality_classifier, quality_rules
from chatsieve.llm import near_duplicates, repeated_text, text_stats, token_files, tokenizing, tool_calls

PATH = tokenizing.tokenizer_file("word_bpe_49k.json")
WORDS = ["red", "Blue", "green,", "fox", "runs.", "über", "naïve", "the", "a", "#1", "stone", "river"]


def made_texts(n: int, seed: int = 1) -> list[str | None]:
    """Random texts, near copies, exact copies, nulls, blanks and one long text."""
    rng = random.Random(seed)
    texts: list[str | None] = [None, "", " \n ", "one", "One", "two words", "two words", "long " * 6000]
    while len(texts) < n:
        words = rng.choices(WORDS, k=rng.choice([3, 8, 40, 120]))
        texts.append(" ".join(words))
        if rng.random() < 0.5:
            words[rng.randrange(len(words))] = "changed"
            texts.append("\n".join(words))
    return texts[:n]


@pytest.fixture(scope="module")
def docs(spark):
    """Texts with an extra column whose name an operator uses itself."""
    rows = [(i, t, "x") for i, t in enumerate(made_texts(120))]
    return spark.createDataFrame(rows, "doc_id long, text string, start string").repartition(3).cache()


@pytest.fixture(scope="module")
def texts():
    return dict(enumerate(made_texts(120)))


def test_memo_tokenizer_equals_the_library():
    plain, memo = Tokenizer.from_file(PATH), tokenizing.WordMemoTokenizer(PATH)
    rng = random.Random(2)
    parts = ["a", "B", "J", "'s", "1", ".", ",", "é", "́", "̌", " ", "\n", "\x1c", "\xa0", "İ", "<|endoftext|>", "<|", "ENDOFTEXT|>", "中", "😀", "$%.", "_", "word", "-"]
    made = ["".join(rng.choices(parts, k=rng.randrange(9))) for _ in range(3000)]
    want = [np.asarray(plain.encode(t, add_special_tokens=False).ids, "<u4").tobytes() for t in made]
    assert memo.encode_all(made) == want
    assert memo.encode_all([None, ""]) == [b"", b""]


def test_packing_places_every_token_once(spark, docs, texts):
    plain, size = Tokenizer.from_file(PATH), 64
    rows = packing.pack_documents(spark, docs, PATH, size).collect()
    want = {}
    for i, t in texts.items():
        ids = np.asarray([*plain.encode(t or "", add_special_tokens=False).ids, 1], "<u4")
        for k, at in enumerate(range(0, len(ids), size)):
            want[i, k] = (at, len(ids[at : at + size]), zlib.crc32(ids[at : at + size]))
    assert {(r["doc_id"], r["piece"]): (r["start"], r["length"], r["ids_crc32"]) for r in rows} == want
    ends = collections.defaultdict(int)
    for r in sorted(rows, key=lambda r: (r["sequence_id"], r["offset"])):
        assert r["offset"] == ends[r["sequence_id"]]
        ends[r["sequence_id"]] += r["length"]
    assert max(ends.values()) <= size and len(ends) <= 1.05 * sum(ends.values()) / size + 1
    assert packing.pack_documents(spark, docs.limit(0), PATH, size).count() == 0


def test_packing_plan_uses_the_whole_histogram():
    rng = random.Random(3)
    counts = collections.Counter(min(4096, 1 + int(rng.expovariate(1 / 600))) for _ in range(50_000))
    groups = packing.pack_histogram(counts, 4096)
    used = collections.Counter()
    for lengths, times in groups:
        assert sum(lengths) <= 4096 and times > 0
        for n in lengths:
            used[n] += times
    assert used == counts
    assert sum(t for _, t in groups) <= 1.002 * sum(n * c for n, c in counts.items()) / 4096 + 1


def test_token_files_round_trip(spark, docs, texts, tmp_path):
    token_files.write_token_files(docs, f"{tmp_path}/t", PATH)
    rows = sorted(token_files.read_token_files(spark, f"{tmp_path}/t").collect())
    plain, start = Tokenizer.from_file(PATH), 0
    for r, (i, t) in zip(rows, sorted(texts.items()), strict=True):
        ids = np.asarray([*plain.encode(t or "", add_special_tokens=False).ids, 2], "<u4")
        assert tuple(r) == (i, start, len(ids), zlib.crc32(ids))
        start += len(ids)
    with pytest.raises(ValueError):
        token_files.mounted_path("hdfs://host/folder")


def _linked(texts: dict[int, str | None], n: int, percent: int) -> dict[int, int]:
    sets = {}
    for i, t in texts.items():
        words = (t or "").encode().lower().split()
        sets[i] = {tuple(words[j : j + n]) for j in range(max(len(words) - n + 1, 1))} if words else set()
    parent = {i: i for i in sets}

    def find(x):
        while parent[x] != x:
            x = parent[x]
        return x

    for i in sets:
        for j in range(i):
            both = len(sets[i] & sets[j])
            if both and 100 * both >= percent * len(sets[i] | sets[j]):
                a, b = sorted((find(i), find(j)))
                parent[b] = a
    return {i: find(i) for i in sets}


@pytest.mark.parametrize("block", [6000, 3])
def test_near_duplicates_equal_brute_force(spark, docs, texts, block):
    rows = near_duplicates.near_duplicates(spark, docs, 3, 85, block).collect()
    assert {r["doc_id"]: r["component_id"] for r in rows} == _linked(texts, 3, 85)
    assert all(r["kept"] == (r["doc_id"] == r["component_id"]) for r in rows)


def test_no_pair_of_short_near_copies_is_missed(spark):
    rng, rows = random.Random(10), []
    for i in range(0, 8000, 2):
        words = [f"{rng.getrandbits(40):x}" for _ in range(14)]
        one, other = (words[:9], words[:8]) if i % 4 else (words[:13], words[1:])  # 4 of 5 or 8 of 10 shingles shared
        rows += [(i, " ".join(one)), (i + 1, " ".join(other))]
    rows += [(i, " ".join(f"{rng.getrandbits(40):x}" for _ in range(i % 40 + 14))) for i in range(8000, 9000, 2)]
    found = near_duplicates.near_duplicates(spark, spark.createDataFrame(rows, "doc_id long, text string"), 5, 80).collect()
    assert [r["doc_id"] for r in found if r["component_id"] != r["doc_id"] // 2 * 2] == []


def test_sketch_estimates_similarity():
    rng = np.random.default_rng(4)
    shared, own = rng.integers(0, 1 << 63, 4000, np.uint64) * np.uint64(2), rng.integers(0, 1 << 63, (2, 500), np.uint64) * np.uint64(2)
    sets = [np.sort(np.concatenate((shared, o))) for o in own]
    both = near_duplicates.sketch(np.concatenate(sets), np.array([0, 4500, 9000]))
    assert abs(near_duplicates.estimated_similarity(both[0], both[1:])[0] - 0.8) < 0.15


def _without_repeats(texts: dict[int, str | None], length: int) -> dict[int, tuple[int, str]]:
    data = {i: (t or "").encode() for i, t in texts.items()}
    seen = collections.Counter(b[j : j + length] for b in data.values() for j in range(len(b) - length + 1))
    out = {}
    for i, b in data.items():
        gone = set()
        for j in range(len(b) - length + 1):
            if seen[b[j : j + length]] > 1:
                gone.update(range(j, j + length))
        out[i] = (len(gone), hashlib.sha256(bytes(c for j, c in enumerate(b) if j not in gone)).hexdigest())
    return out


@pytest.mark.parametrize("block", [40_000, 7])
def test_repeated_text_equals_brute_force(spark, block):
    rng, rows = random.Random(5), []
    units = ["".join(rng.choices("abc de", k=k)) for k in (1, 2, 7, 33, 50, 51, 70)]
    for i in range(60):
        t = "".join(rng.choice([rng.choice(units) * rng.choice([1, 3, 40]), "".join(rng.choices("xyzé ", k=rng.choice([5, 90, 200])))]) for _ in range(5))
        rows.append((i, rows[-1][1][rng.randrange(99) :] + t if i % 3 == 2 and rows[-1][1] else t if i % 7 else None))
    frame = spark.createDataFrame(rows, "doc_id long, text string")
    found = repeated_text.find_repeated_text(spark, frame, 120, block).collect()
    assert {r["doc_id"]: (r["n_removed"], hashlib.sha256(r["kept"]).hexdigest()) for r in found} == _without_repeats(dict(rows), 120)


def test_blind_trie_sorts():
    rng = random.Random(6)
    strings = ["".join(rng.choices("ab", k=12)).encode() for _ in range(300)]
    order, shared = repeated_text.blind_trie(strings)
    done = [strings[i] for i in order]
    assert done == sorted(strings) and sorted(order) == list(range(300))
    assert shared[1:] == [len(os.path.commonprefix([a, b])) for a, b in zip(done, done[1:])]


def test_edited_passages_are_found_and_others_are_not(spark):
    rng = random.Random(7)
    word = lambda: "".join(rng.choices("abcdefghij", k=rng.randrange(2, 9)))
    passages = [(i, " ".join(word() for _ in range(30))) for i in range(8)] + [(8, None), (9, "short")]
    filler = lambda: " ".join(word() for _ in range(50))
    rows = [(100, filler()), (101, None), (102, "")]
    for i, p in passages[:8]:
        changed = list(p)
        for at in rng.sample(range(len(p)), len(p) // 20):
            changed[at] = rng.choice("klm")
        rows.append((i, f"{filler()} {''.join(changed).upper()}! {filler()}"))
    found = decontamination.find_passages(
        spark, spark.createDataFrame(rows, "doc_id long, text string"), spark.createDataFrame(passages, "item_id long, text string")
    ).collect()
    assert sorted((r["doc_id"], r["item_id"]) for r in found) == [(i, i) for i in range(8)]


def test_passage_without_its_beginning_opens_a_text():
    passage = "a river runs below the old stone bridge and the red fox waits on its far side"
    finder = decontamination.PassageFinder([(1, passage)])
    for missing in (1, 2):
        for after in ("", " and more words follow"):
            assert [m[:2] for m in finder.find(passage[missing:] + after)] == [(1, missing)]


def test_short_passages_are_found_as_whole_words(spark):
    passages = [(1, "Who wrote it?"), (2, "水の沸点は何度ですか。"), (3, "red fox"), (4, "?!"), (5, None)]
    rows = [
        (10, "They asked: who wrote  it, and when?"),
        (11, "So who wrote item nine? A red foxglove, a bored fox."),
        (12, "問題水の沸点は何度ですか答え"),
        (13, "Red fox"),
    ]
    found = decontamination.find_passages(
        spark, spark.createDataFrame(rows, "doc_id long, text string"), spark.createDataFrame(passages, "item_id long, text string")
    ).collect()
    assert sorted(map(tuple, found)) == [(10, 1, 0, 11, 12), (12, 2, 0, 2, 10), (13, 3, 0, 0, 7)]


def test_language_model_counts_and_beats_single_words(spark, docs, texts, monkeypatch):
    monkeypatch.setattr(language_model, "VOCABULARY", 5)
    rows = language_model.score_texts(spark, docs, F.col("doc_id") % 5 != 0).collect()
    tokens = {i: language_model.tokens_of(t) for i, t in texts.items()}
    counts = collections.Counter(w for i, ws in tokens.items() if i % 5 for w in ws)
    n, v = sum(counts.values()), len(counts)
    for r in rows:
        own = tokens[r["doc_id"]]
        assert (r["n_tokens"], r["n_known"], r["train_tokens"]) == (len(own), sum(counts[w] > 0 for w in own), n)
        assert r["base_score"] == pytest.approx(sum(np.log10((counts[w] + 1) / (n + v + 1)) for w in own))
        assert r["score"] <= 0
    assert sum(r["score"] for r in rows) > sum(r["base_score"] for r in rows)


def test_trained_rows_are_distributions():
    pairs = np.random.default_rng(8).integers(0, 50, (20, 20))
    assert np.allclose((10 ** language_model.train(pairs, steps=50)).sum(axis=1), 1)


def test_text_stats_of_odd_texts():
    stats = text_stats.text_stats(pa.array([None, "", "a a\na a\n\n b#", "x y z u v x y z u v", "é"]))
    assert stats["n_words"].tolist() == [0, 0, 5, 10, 1]
    assert stats["word_chars"].tolist() == [0, 0, 6, 10, 1]
    assert stats["n_dup_lines"].tolist() == [0, 0, 1, 0, 0]
    assert stats["n_repeat_words"].tolist() == [0, 0, 0, 10, 0]


@pytest.fixture(scope="module")
def judged(spark):
    """Plain sentences and three kinds of junk, one text in five."""
    rng, rows = random.Random(9), []
    for i in range(600):
        words = [rng.choice(WORDS[3:9]) + str(rng.randrange(99)) for _ in range(40)]
        junk = i % 15 // 3 if i % 3 == 0 and i % 15 < 9 else None
        if junk == 0:
            words = [w + "###" for w in words]
        elif junk == 1:
            words = [w.upper() + "!!" for w in words]
        elif junk == 2:
            words = [w for w in words[:8] for _ in range(5)]
        rows.append((i, " ".join(words) + ".", int(junk is None)))
    return spark.createDataFrame(rows, "doc_id long, text string, quality int").cache()


def test_rules_tell_junk_without_labels(spark, judged):
    kept = {r["doc_id"]: r["kept"] for r in quality_rules.filter_by_rules(spark, judged).collect()}
    assert kept == {r["doc_id"]: r["quality"] == 1 for r in judged.collect()}


def test_classifier_on_held_out_texts(spark, judged):
    scored = quality_classifier.score_quality(spark, judged.drop("quality"), judged.drop("text"), F.col("doc_id") % 2 == 0)
    held = scored.join(judged, "doc_id").filter("doc_id % 2 = 1")
    assert held.filter("predicted = quality").count() >= 0.97 * held.count()


def test_share_of_good_texts_is_estimated_without_bad_labels():
    rng = np.random.default_rng(1)
    good = rng.normal(1, 1, (2000, 3))
    for share in (0.3, 0.6, 0.9):
        bad = rng.normal(-2, 1, (2000 - int(2000 * share), 3))
        drawn = rng.permutation(np.vstack((rng.normal(1, 1, (int(2000 * share), 3)), bad)))
        assert abs(quality_classifier.estimate_prior(good, drawn) - share) < 0.06


def test_classifier_learns_from_words(spark):
    """Made-up texts that differ in one common word only; a bad label changes nothing."""
    rng = random.Random(5)
    rows = []
    for i in range(900):
        words = [f"w{rng.randrange(300)}" for _ in range(40)]
        words[::4] = ["spam" if i % 5 == 0 else "tea"] * 10
        rows.append((i, " ".join(words), int(i % 5 > 0), "x"))
    docs = spark.createDataFrame([*rows, (None, None, 1, "x"), (7000, "", 1, "x"), (7001, "tea " * 50_000, 1, "x")], "doc_id long, text string, quality int, score string")
    scores = []
    for labels in (docs.filter("quality = 1"), docs):
        scored = quality_classifier.score_quality(spark, docs.drop("quality"), labels.drop("text"), F.col("doc_id") % 2 == 0).collect()
        assert len(scored) == 903 and all(0 <= r.score <= 1 for r in scored)
        scores.append(sorted((r.doc_id or -1, r.score) for r in scored))
        assert sum(r.predicted != (r.doc_id % 5 > 0) for r in scored if r.doc_id is not None and r.doc_id < 900) < 20
    assert scores[0] == scores[1]
    nothing = quality_classifier.score_quality(spark, docs.limit(0), docs, F.lit(True))
    assert nothing.count() == 0
    assert {r.score for r in quality_classifier.score_quality(spark, docs, docs.limit(0), F.lit(True)).collect()} == {0.5}


def test_archives_convert_and_round_trip(spark, tmp_path):
    v1 = b"filedesc://a 0.0.0.0 20010203040506 text/plain 8\n1 0 Ex\n\n\n"
    page = b"HTTP/1.1 200 OK\r\nX: 1\r\n\r\nhello"
    body = v1 + b"http://a/b c 1.2.3.4 20010203040506 text/html %d\n" % len(page) + page + b"\n"
    v2 = b"filedesc://b 0.0.0.0 2001 text/plain 200 - - 0 b 8\n2 0 Ex\n\n\n"
    other = b"http://b/ 1.2.3.4 20020203040506 text/html 200 - - 9 b %d\n" % len(page) + page + b"\ndns:b 1.2.3.4 2002 text/dns 200 - - 9 b 3\nabc\n"
    files = spark.createDataFrame([("a", bytearray(body)), ("b", bytearray(v2 + other)), ("c", None)], "name string, content binary")
    archives.write_warc(archives.mark_revisits(archives.convert_arc(files), F.col("record_date")), f"{tmp_path}/w")
    rows = {r["target_uri"]: r for r in archives.read_warc(spark, f"{tmp_path}/w").collect()}
    first, again = rows["http://a/b c"], rows["http://b/"]
    assert (first["record_type"], first["record_date"], bytes(first["payload"])) == ("response", "2001-02-03T04:05:06Z", b"hello")
    assert (again["record_type"], again["refers_to"], again["payload"], again["payload_bytes"]) == ("revisit", first["record_id"], None, 5)
    assert rows["dns:b"]["record_type"] == "resource" and rows["filedesc://a"]["record_type"] == "warcinfo"
    with pytest.raises(archives.BadArchive):
        list(archives.arc_records(body[:-9]))


def test_tool_calls_are_linked_ordered_and_checked(spark):
    call = lambda turn, name, needs, arguments, tool="add": (1, turn, "call", name, tool, arguments, needs, None)
    events = [
        call(5, "c", "b", '{"y": 2, "x": 1}'),
        call(6, "b", "a", '{"x": "1"}'),
        call(7, "a", None, "{"),
        call(8, "p", "q", '{"x": 1}'),
        call(9, "q", "p", '{"x": 1}', "other"),
        (1, 9, "result", "c", None, None, None, "3"),
        (1, 10, "result", "z", None, None, None, "?"),
    ]
    events = spark.createDataFrame(
        events, "conv_id long, turn long, kind string, call_id string, tool string, arguments string, needs string, content string"
    )
    rows = {r["call_id"]: r for r in tool_calls.link_tool_calls(spark, events, {"add": {"x": ("integer", True), "y": ("number", False)}}).collect()}
    assert {k: (r["level"], r["status"]) for k, r in rows.items()} == {
        "a": (0, "no result"), "b": (1, "no result"), "c": (2, "linked"), "p": (None, "circle"), "q": (None, "circle"), "z": (None, "no call")
    }
    assert rows["c"]["line"] == '{"arguments":{"x":1,"y":2},"call_id":"c","name":"add","result":"3"}'
    assert rows["a"]["line"] == '{"arguments_text":"{","call_id":"a","name":"add"}'
    assert [rows[k]["errors"] for k in "cbaq"] == [[], ["x is no integer"], ["arguments are no object"], ["unknown tool"]]


def test_equal_arguments_give_equal_lines(spark):
    groups = [
        ['{"x":100}', '{"x": 1e2}', '{"x":100.0}', '{"x":100.000}'],
        ['{"y":1.5,"x":-2}', '{"x":-2.0,"y":1.50}'],
        ['{"x":1,"z":"1.0, \\"2.0} "}', '{"z":"1.0, \\"2.0} ","x":1.0}'],
        ['{"x":123456789012345678901234567890}'],
    ]
    made = [(i, j, "call", "c", "add", text, None, None) for i, group in enumerate(groups) for j, text in enumerate(group)]
    rows = [(100 * i + j, *rest) for i, j, *rest in ((i, j, 0, *r) for i, j, *r in made)]
    events = spark.createDataFrame(
        rows, "conv_id long, turn long, kind string, call_id string, tool string, arguments string, needs string, content string"
    )
    linked = tool_calls.link_tool_calls(spark, events, {"add": {"x": ("integer", True)}}).collect()
    assert all(r["errors"] == [] for r in linked)
    lines = [{r["line"] for r in linked if r["conv_id"] // 100 == i} for i in range(len(groups))]
    assert [len(found) for found in lines] == [1] * len(groups)
    assert '"z":"1.0, \\"2.0} "' in lines[2].pop() and '"x":100}' in lines[0].pop()

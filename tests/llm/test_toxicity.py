"""The toxicity lexicon on texts made up for the tests; the insults are invented words or mild ones."""

from __future__ import annotations

import random

from pyspark.sql import functions as F

from chatsieve.llm.toxicity import Lexicon, Matcher, folded, plain, score_toxicity

WORDS = ["river", "stone", "Garden,", "über", "naïve", "walks", "seven", "of", "the", "lantern."]
LEXICON = Lexicon({folded("blorf"): 2.0, folded("trash"): 1.0, "zagg*": 3.0}, frozenset({folded("trash can")}))


def found(text: str) -> list[str]:
    return [m[2] for m in Matcher(LEXICON).find(plain(text)[0])]


def test_terms_are_found_in_disguise_and_only_as_words():
    for text in ("you blorf", "BLORF!", "bl0rf", "b1orf", "blоrf", "bl\u200borf", "blörf", "(blorf)", "no,blorf"):
        assert found(text) == [folded("blorf")], text
    assert found("ablorf blorfy") == []
    assert found("zaggs zagg unzagg z4gging") == ["zagg*"] * 3
    assert found("trash in the trash  can, trash") == ["trash"] * 2
    assert found("") == [] and Matcher(Lexicon({})).find("blorf") == []


def made_rows(n: int) -> list[tuple]:
    """Every fifth text is toxic: an invented insult, often disguised or inflected, in some twenty words."""
    rng = random.Random(4)
    rows = []
    for i in range(n):
        words = rng.choices(WORDS, k=rng.choice([15, 40, 200]))
        toxic = i % 5 == 0
        for _ in range(len(words) // 15 if toxic else 0):
            words[rng.randrange(len(words))] = rng.choice(["blorf", "Bl0rf!", "blоrf", "zaggels", "zaggin", "zaggy"])
        if not toxic and i % 12 == 0:
            words[1:3] = ["blorf", "fish"]  # harmless in this phrase
        rows.append((i, " ".join(words), int(toxic), "x"))
    return rows


def test_held_out_texts_are_told_apart(spark):
    rows = made_rows(900)
    odd = [(900, None, None, "x"), (901, "", 0, "x"), (902, "blorf " * 30_000, 1, "x"), (902, "fine", 1, "x"), (None, "blorf", 1, "x")]
    table = spark.createDataFrame(rows + odd, "doc_id long, text string, toxic int, score string")
    scored = score_toxicity(spark, table.drop("toxic"), table.drop("text"), F.col("doc_id") % 3 != 1).collect()
    assert len(scored) == len(rows) + len(odd)
    by_id = {r["doc_id"]: r for r in scored if r["doc_id"] != 902}
    right = [by_id[i]["predicted"] == toxic for i, _, toxic, _ in rows if i % 3 == 1]
    assert sum(right) >= 0.97 * len(right)
    assert by_id[900]["score"] == by_id[901]["score"] < 0.2 < by_id[None]["score"]
    assert {r["predicted"] for r in scored if r["doc_id"] == 902} == {0, 1}


def test_without_labels_or_texts_nothing_is_learned(spark):
    docs = spark.createDataFrame([(1, "blorf"), (2, None)], "doc_id long, text string")
    labels = spark.createDataFrame([(1, 1), (2, None)], "doc_id long, toxic int")
    assert {r["score"] for r in score_toxicity(spark, docs, labels, F.lit(True)).collect()} == {0.5}
    assert score_toxicity(spark, docs.limit(0), labels, F.lit(True)).count() == 0

"""Each stage of the corpus pipeline on small tables made up for the test, with odd rows and clashing column names."""

from __future__ import annotations

import random

import pytest

import corpus_pipeline

WORDS = "river stone garden walks seven of the lantern quiet morning boat under bridge red fox small light over hill".split()
PASSAGE = "which of the seven lanterns under the bridge was lit by the red fox before the morning boat came over"
MORE = ["node", "spans", "whole", "kept", "n_bytes", "n_removed", "score", "predicted", "component", "pattern", "start", "others"]
SHARED = " ".join(random.Random(1).choices(WORDS, k=60))


@pytest.fixture(scope="module")
def folder(spark, tmp_path_factory) -> str:
    rng = random.Random(7)
    sentence = lambda n: " ".join(rng.choices(WORDS, k=n)).capitalize() + "."
    texts = {i: " ".join(sentence(rng.randrange(6, 14)) for _ in range(8)) for i in range(120)}
    texts |= {i: "### $$$ " * 60 + "!" * i for i in range(120, 150)}
    texts |= {200: texts[3], 201: f"{sentence(30)} {PASSAGE} {sentence(30)}", 202: f"{sentence(40)} {SHARED}", 203: f"{SHARED} {sentence(40)}"}
    texts |= {300: None, 301: ""}
    rows = [(i, t, len(t or ""), *(f"own-{i}" for _ in MORE)) for i, t in texts.items()]
    path = str(tmp_path_factory.mktemp("corpus"))
    spark.createDataFrame(rows, "doc_id long, text string, n_chars long, " + ", ".join(f"{c} string" for c in MORE)).write.parquet(
        f"{path}/documents.parquet"
    )
    spark.createDataFrame([(i, int(i < 120)) for i in range(150) if i % 2], "doc_id long, quality int").write.parquet(f"{path}/labels.parquet")
    spark.createDataFrame([(1, PASSAGE), (2, "the"), (3, None)], "item_id long, text string").write.parquet(f"{path}/benchmark.parquet")
    return path


def applied(spark, folder: str, stage) -> tuple[dict, dict]:
    docs = spark.read.parquet(f"{folder}/documents.parquet")
    out = stage(spark, docs, folder)
    assert out.columns == docs.columns
    rows = {r["doc_id"]: r for r in out.collect()}
    assert all(r[c] == f"own-{i}" for i, r in rows.items() for c in MORE)
    return {r["doc_id"]: r for r in docs.collect()}, rows


def test_rejected_documents_go(spark, folder):
    before, after = applied(spark, folder, corpus_pipeline.keep_good)
    assert not set(range(120, 150)) & set(after) and len(set(range(120)) & set(after)) > 110


def test_one_of_each_group_stays(spark, folder):
    before, after = applied(spark, folder, corpus_pipeline.keep_one_of_each_group)
    assert len({3, 200} & set(after)) == 1
    assert set(range(120)) - {3} <= set(after) and {300, 301} <= set(after)


def test_repeated_text_is_cut_out_and_columns_stay(spark, folder):
    before, after = applied(spark, folder, corpus_pipeline.cut_repeated_text)
    assert set(after) == set(before)
    assert SHARED[5:-5] not in after[202]["text"] + after[203]["text"]
    assert all(r["n_chars"] == len(r["text"] or "") for i, r in after.items() if r["text"] is not None)
    assert after[5]["text"] == before[5]["text"] and after[300]["text"] is None


def test_no_document_goes_for_one_common_word(spark, folder):
    before, after = applied(spark, folder, corpus_pipeline.drop_contaminated)
    assert set(before) - set(after) == {201}


def test_all_stages_run_on_what_is_left(spark, folder):
    rows = corpus_pipeline.run(spark, folder).collect()
    assert {r["doc_id"] for r in rows} & {201, *range(120, 150)} == set() and len({r["doc_id"] for r in rows}) > 100

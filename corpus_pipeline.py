"""From raw documents to training sequences, in five stages.

Each stage takes the documents that the stage before kept.  The first four
return documents with the same columns, whatever columns there are besides
``doc_id`` and ``text``, and the last the place of every piece in the training
sequences.  Null and empty texts are documents like others: they are scored by
their counts, have no copies and no passages, and become a sequence end alone.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from chatsieve.llm.decontamination import find_passages
from chatsieve.llm.near_duplicates import near_duplicates
from chatsieve.llm.packing import pack_documents
from chatsieve.llm.quality_classifier import score_quality
from chatsieve.llm.repeated_text import without_repeated_text
from chatsieve.llm.tokenizing import tokenizer_file
from chatsieve.session import run_dir

#: Shortest repeated text that is cut out, in bytes: some 30 to 50 words.
REPEATED_BYTES = 200
#: Shortest benchmark passage for which a document is dropped, in characters: some five words.  Shorter ones occur by chance.
EVIDENCE_CHARS = 25


def keep_good(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop documents that the quality classifier rejects."""
    scored = score_quality(spark, docs, spark.read.parquet(f"{sf_dir}/labels.parquet"), F.lit(True))
    return docs.join(scored.filter("predicted = 0").select("doc_id"), "doc_id", "left_anti").select(docs.columns)


def keep_one_of_each_group(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Keep one document of each group of near copies."""
    copies = near_duplicates(spark, docs).filter("not kept").select("doc_id")
    return docs.join(copies, "doc_id", "left_anti").select(docs.columns)


def cut_repeated_text(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Cut passages out that occur in several places."""
    return without_repeated_text(spark, docs, REPEATED_BYTES)


def drop_contaminated(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop documents that hold a benchmark passage of at least ``EVIDENCE_CHARS`` normalised characters."""
    found = find_passages(spark, docs, spark.read.parquet(f"{sf_dir}/benchmark.parquet"))
    return docs.join(found.filter(F.col("length") >= EVIDENCE_CHARS).select("doc_id"), "doc_id", "left_anti").select(docs.columns)


def pack(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Pack what is left into training sequences."""
    return pack_documents(spark, docs, tokenizer_file("word_bpe_49k.json"))


STAGES = [
    ("quality classifier", keep_good),
    ("near-duplicate removal", keep_one_of_each_group),
    ("repeated text removal", cut_repeated_text),
    ("benchmark decontamination", drop_contaminated),
    ("sequence packing", pack),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Apply all stages to the documents in ``sf_dir``; each result is written and read again."""
    folder = run_dir(spark, "pipeline")
    docs = spark.read.parquet(f"{sf_dir}/documents.parquet")
    for i, (_, stage) in enumerate(STAGES):
        stage(spark, docs, sf_dir).write.parquet(f"{folder}/stage-{i}")
        docs = spark.read.parquet(f"{folder}/stage-{i}")
    return docs

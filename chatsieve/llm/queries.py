"""The corpus operators over the tables of one data folder.

Each function takes ``(spark, sf_dir)``, reads whole tables and returns one
row per document, page or record.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from chatsieve.llm.centroids import cluster_vectors
from chatsieve.llm.decontamination import find_passages
from chatsieve.llm.language_model import score_texts
from chatsieve.llm.near_duplicates import near_duplicates
from chatsieve.llm.packing import pack_documents
from chatsieve.llm.quality_classifier import score_quality
from chatsieve.llm.quality_rules import filter_by_rules
from chatsieve.llm.repeated_text import find_repeated_text, remaining_text
from chatsieve.llm.token_files import read_token_files, write_token_files
from chatsieve.llm.tokenizing import tokenizer_file
from chatsieve.llm.toxicity import score_toxicity
from chatsieve.session import run_dir

TOKENIZER = "word_bpe_49k.json"


def documents(spark: SparkSession, sf_dir: str) -> DataFrame:
    return spark.read.parquet(f"{sf_dir}/documents.parquet")


def id_remainder(divisor: int) -> Column:
    """A fold for each document: the checksum of its id as text, modulo ``divisor``."""
    return F.crc32(F.col("doc_id").cast("string").cast("binary")) % divisor


def rule_filtered_documents(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Every document's counts and the verdict of the voting rules."""
    return filter_by_rules(spark, documents(spark, sf_dir))


def contaminated_documents(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Every document that holds a benchmark passage, with the passage and how many edits apart they are."""
    return find_passages(spark, documents(spark, sf_dir), spark.read.parquet(f"{sf_dir}/benchmark.parquet"))


def model_scored_documents(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Every document's log10 probability by word counts and by the language model; fold 2 of 7 is held out."""
    scored = score_texts(spark, documents(spark, sf_dir), id_remainder(7) != 2)
    return scored.withColumn("held_out", id_remainder(7) == 2).select(
        *("doc_id", "held_out", "n_tokens", "n_known", "train_tokens", "base_score", "score")
    )


def classified_documents(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Every document's quality score; the labels of fold 2 of 4 are held out."""
    labels = spark.read.parquet(f"{sf_dir}/labels.parquet")
    scored = score_quality(spark, documents(spark, sf_dir), labels, id_remainder(4) != 2)
    return scored.select("doc_id", (id_remainder(4) == 2).alias("held_out"), "score", "predicted")


def grouped_documents(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Every document's group of near copies: a Jaccard similarity of at least 0.85 over three-word shingles."""
    return near_duplicates(spark, documents(spark, sf_dir), words=3, percent=85)


def repeated_text_of_documents(spark: SparkSession, sf_dir: str) -> DataFrame:
    """How much of every document also occurs elsewhere in 400 bytes or more, with a digest of the rest and the rest itself."""
    return find_repeated_text(spark, documents(spark, sf_dir)).select(
        "doc_id", "n_bytes", "n_removed", "n_spans", F.sha2("kept", 256).alias("kept_sha256"), remaining_text().alias("text")
    )


def packed_documents(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Every document's place in training sequences of 4096 tokens."""
    return pack_documents(spark, documents(spark, sf_dir), tokenizer_file(TOKENIZER))


def token_file_documents(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Write all documents as flat token files and describe them as read back."""
    folder = run_dir(spark, "token-files")
    write_token_files(documents(spark, sf_dir), folder, tokenizer_file(TOKENIZER))
    return read_token_files(spark, folder)


def toxicity_of_documents(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Every document's toxicity score; the labels of fold 1 of 3 are held out."""
    labels = spark.read.parquet(f"{sf_dir}/labels.parquet")
    scored = score_toxicity(spark, documents(spark, sf_dir), labels, id_remainder(3) != 1)
    return scored.select("doc_id", (id_remainder(3) == 1).alias("held_out"), "score", "predicted", "n_words", "n_terms")


def clustered_vectors(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Every usable embedding's cluster of 40, in whole numbers."""
    return cluster_vectors(spark, spark.read.parquet(f"{sf_dir}/embeddings.parquet"))

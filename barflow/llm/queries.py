"""Corpus operators applied to whole stored tables."""

from __future__ import annotations

import os

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from barflow.llm import fingerprints, licenses, mixing, neighbours, packing, quality
from barflow.llm.hosts import Rule, judge_pages
from barflow.llm.near_duplicates import near_duplicate_groups
from barflow.llm.repeated_strings import cut_repeated_strings
from barflow.llm.repeats import without_repeats, word_tokens

PAGE_RULES = [
    Rule("allow", "com"), Rule("block", "example.com", "/en/"), Rule("allow", "www.example.com", "/en/"),
    Rule("block", "net", "/es/"), Rule("block", "net", "/fr/"),
]


def read(spark: SparkSession, data_dir: str, table: str) -> DataFrame:
    return spark.read.parquet(os.path.join(data_dir, f"{table}.parquet"))


def token_ranks() -> str:
    """The byte-level BPE ranks in the folder that ``TOKENIZER_DIR`` names."""
    return os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.tiktoken")


def quality_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every document's probability of good quality and the verdict at 0.3."""
    docs = read(spark, data_dir, "documents")
    model = quality.train_on_labels(docs, read(spark, data_dir, "labels"))
    scored = quality.score_quality(docs.select("doc_id", "text"), model)
    return scored.select(
        "doc_id", quality.held_out(F.col("doc_id")).alias("held_out"), "score",
        (F.col("score") >= 0.3).cast("int").alias("predicted"))


def nearest_vectors(spark: SparkSession, data_dir: str) -> DataFrame:
    """The 20 nearest vectors for every vector whose id is divisible by 20."""
    return neighbours.nearest_neighbours(read(spark, data_dir, "embeddings"), F.col("vec_id") % 20 == 0)


def license_labels(spark: SparkSession, data_dir: str) -> DataFrame:
    """Licence notices in every document."""
    return licenses.scan_licenses(read(spark, data_dir, "documents"))


def source_mix(spark: SparkSession, data_dir: str) -> DataFrame:
    """How much of each document a mix of sources weighted 5 : 2 : 1 takes."""
    size = mixing.word_count(F.col("text"))
    return mixing.mix_sources(read(spark, data_dir, "documents"), size, mixing.quality_weight(F.col("text"), size))


def packed_sequences(spark: SparkSession, data_dir: str) -> DataFrame:
    """Where each document's tokens stand in training sequences of 2048 tokens."""
    return packing.pack_documents(read(spark, data_dir, "documents"), token_ranks(), 2048, with_ids=False)


def version_fingerprints(spark: SparkSession, data_dir: str) -> DataFrame:
    """Fingerprints of every document and of its half-replaced version."""
    return fingerprints.compare_versions(read(spark, data_dir, "documents"))


def near_duplicates(spark: SparkSession, data_dir: str) -> DataFrame:
    """Groups of documents that share 85 percent of their 3-word shingles."""
    return near_duplicate_groups(read(spark, data_dir, "documents"), shingle_words=3, percent=85)


def repeated_passages(spark: SparkSession, data_dir: str) -> DataFrame:
    """What is left of each document without 20-word passages that occur earlier."""
    docs = read(spark, data_dir, "documents").select("doc_id", "text")
    left = without_repeats(docs, word_tokens, 20, 8, same_document=True, separator=b" ")
    return left.select("doc_id", F.col("n_tokens").alias("n_words"), "n_removed", F.sha2("kept", 256).alias("kept_sha256"))


def repeated_strings(spark: SparkSession, data_dir: str) -> DataFrame:
    """What is left of each document without 50-byte strings that documents with smaller ids hold."""
    docs = read(spark, data_dir, "documents").select("doc_id", "text")
    left = cut_repeated_strings(docs, width=50)
    return left.select("doc_id", "n_bytes", "n_removed", "n_spans", F.sha2("kept", 256).alias("kept_sha256"))


def page_verdicts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Which pages to keep, by the rules for their address or the reputation of their host."""
    return judge_pages(read(spark, data_dir, "pages"), PAGE_RULES)

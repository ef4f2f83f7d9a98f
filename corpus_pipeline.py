"""Turns stored documents into packed training sequences.

Bad texts go first, then all but one of each group of near-duplicates, then
passages that occur earlier in the corpus.  What is left is mixed by source
and packed.  Each stage reads what the one before it wrote.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from barflow.llm.components import stored
from barflow.llm.mixing import mixed_documents
from barflow.llm.near_duplicates import near_duplicate_groups
from barflow.llm.packing import pack_documents
from barflow.llm.quality import score_quality, train_on_labels
from barflow.llm.queries import read, token_ranks
from barflow.llm.repeats import cut_repeats, word_tokens


def keep_good_texts(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Documents whose probability of good quality is at least 0.3."""
    model = train_on_labels(docs, read(spark, sf_dir, "labels"))
    return score_quality(docs, model, "_score").where("_score >= 0.3").select(*docs.columns)


def keep_one_of_each_group(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """One document of each group that shares 80 percent of its 5-word shingles."""
    groups = near_duplicate_groups(docs, shingle_words=5, percent=80)
    return docs.join(groups.where("not kept").select("doc_id"), "doc_id", "left_anti").select(*docs.columns)


def cut_repeated_passages(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Documents without the 20-word passages that occur earlier; a document that loses all its words goes."""
    left = cut_repeats(docs, word_tokens, 20, 8, same_document=True, separator=None)
    left = left.where("_cut.n_removed = 0 or _cut.n_removed < _cut.n_tokens")
    text = F.when(F.col("_cut.n_removed") > 0, F.decode("_cut.kept", "UTF-8")).otherwise(F.col("text"))
    return left.withColumn("text", text).withColumn("n_chars", F.length("text").cast("long")).select(*docs.columns)


def mix_by_source(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Sources in shares of 5 : 2 : 1, none more than three times over."""
    return mixed_documents(docs)


def pack_sequences(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Token pieces with their place in sequences of 2048 tokens."""
    return pack_documents(docs, token_ranks(), 2048)


STAGES = [
    ("quality classifier", keep_good_texts),
    ("near-duplicates", keep_one_of_each_group),
    ("repeated passages", cut_repeated_passages),
    ("source mix", mix_by_source),
    ("packing", pack_sequences),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """All stages in turn on the stored documents."""
    docs = read(spark, sf_dir, "documents")
    for name, stage in STAGES:
        docs = stored(stage(spark, docs, sf_dir), name.replace(" ", "-"))
    return docs

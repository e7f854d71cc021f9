"""From raw documents to token ids: the corpus operators one after the other.

Each stage takes what the one before kept, and its result is written as
Parquet before the next one reads it. All but the last return whole documents
with their columns as they came.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from stokehold.llm import bpe, decontamination, exact_dedup, jaccard_join, language_id
from stokehold.llm.queries import vocabulary_path
from stokehold.session import bound_batches, read_table, ship_package
from stokehold.sources.store import materialize


def identify_language(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Documents whose language can be named; learned from their labels."""
    ship_package(spark)
    bound_batches(spark)
    return language_id.keep_identified(docs, docs)


def drop_exact_copies(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """One document of each group of equal texts."""
    return exact_dedup.drop_duplicates(docs)


def drop_near_copies(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """One document of each group of similar texts."""
    return jaccard_join.keep_one_of_each(docs)


def drop_benchmark_texts(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Documents without passages of the folder's benchmark items."""
    return decontamination.drop_contaminated(docs, read_table(spark, sf_dir, "benchmark"))


def encode(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Token ids of each document, and whether they decode to its text.

    The ids are written before they are decoded. In one go every task would
    hold two Python workers, each with its own vocabulary and known words.
    """
    bound_batches(spark)
    encoded = materialize(spark, bpe.encode_texts(docs, vocabulary_path()), "token-ids")
    decoded = bpe.decode_ids(encoded, vocabulary_path())
    return decoded.select("doc_id", "lang", "source", F.size("token_ids").alias("n_tokens"), "token_ids",
                          (F.col("decoded") == F.coalesce("text", F.lit(""))).alias("round_trip"))


STAGES = [
    ("language identification", identify_language),
    ("exact deduplication", drop_exact_copies),
    ("similarity join", drop_near_copies),
    ("benchmark decontamination", drop_benchmark_texts),
    ("token encoding", encode),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Apply all stages to the documents of a folder."""
    docs = read_table(spark, sf_dir, "documents")
    for name, stage in STAGES:
        docs = materialize(spark, stage(spark, docs, sf_dir), name.replace(" ", "-"))
    return docs

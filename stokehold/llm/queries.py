"""The corpus operators applied to the tables of a folder.

Each function takes the session and the folder and returns one row per
document, with digests in place of long texts and lists.
"""

from __future__ import annotations

import os

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from stokehold.llm import (
    bpe,
    decontamination,
    exact_dedup,
    html_text,
    importance_sampling,
    jaccard_join,
    language_id,
    lm_scoring,
    sharding,
    spelling_variants,
    substring_dedup,
    token_counts,
    token_files,
)
from stokehold.session import read_table, ship_package

SHARDS = 8


def _documents(spark: SparkSession, folder: str) -> DataFrame:
    ship_package(spark)
    return read_table(spark, folder, "documents")


def vocabulary_path(name: str = "byte_bpe_50k.json") -> str:
    """A vocabulary file, the byte-level one unless named, in the folder that TOKENIZER_DIR names."""
    return os.path.join(os.environ["TOKENIZER_DIR"], name)


def _sha256_of_list(values: str | Column) -> Column:
    return F.sha2(F.concat_ws(",", F.col(values).cast("array<string>")), 256)


def encoded_documents(spark: SparkSession, folder: str) -> DataFrame:
    """Token ids of every document and the text they decode to, as digests."""
    encoded = bpe.encode_texts(_documents(spark, folder).select("doc_id", "text"), vocabulary_path())
    decoded = bpe.decode_ids(encoded.drop("text"), vocabulary_path())
    return decoded.select("doc_id", F.size("token_ids").cast("long").alias("n_tokens"),
                          _sha256_of_list("token_ids").alias("ids_sha256"),
                          F.sha2("decoded", 256).alias("decoded_sha256"))


def document_shards(spark: SparkSession, folder: str) -> DataFrame:
    """Eight shards of nearly equal bytes; documents with equal texts share a shard."""
    text = F.coalesce("text", F.lit(""))
    rows = _documents(spark, folder).select(
        "doc_id", (F.octet_length(text) + 1).cast("long").alias("size"), F.crc32(text.cast("binary")).alias("text_crc32"),
        F.sha2(text, 256).alias("digest"))
    return (sharding.assign_shards(rows, "doc_id", F.col("digest"), F.col("size"), SHARDS)
            .select("doc_id", "size", "text_crc32", F.lit("bytes").alias("law"), "shard", "slot",
                    F.lit(None).cast("int").alias("grown_shard")))


def benchmark_passages(spark: SparkSession, folder: str) -> DataFrame:
    """Words of each document that belong to passages of benchmark items."""
    found = decontamination.contaminated_words(_documents(spark, folder), read_table(spark, folder, "benchmark"))
    return found.select("doc_id", F.col("n_words").cast("long"), F.col("n_hit").cast("long"),
                        F.size("item_ids").cast("long").alias("n_items"),
                        _sha256_of_list("item_ids").alias("items_sha256"), "contaminated")


def exact_duplicates(spark: SparkSession, folder: str) -> DataFrame:
    """For every document, the first document with an equal text."""
    return exact_dedup.duplicate_groups(_documents(spark, folder))


def _held_out(parts: int) -> Column:
    """Documents set aside from training: every ``parts``-th by a checksum of their id."""
    return F.pmod(F.crc32(F.col("doc_id").cast("string").cast("binary")), F.lit(parts)) == 0


def document_languages(spark: SparkSession, folder: str) -> DataFrame:
    """The language of every document, learned from the labelled ones that are not held out."""
    docs = _documents(spark, folder).select("doc_id", "text", "lang")
    model = language_id.train(docs.where(~_held_out(5)))
    return language_id.identify(docs.drop("lang"), model).select(
        "doc_id", _held_out(5).alias("held_out"), "lang_pred", "score", "ambiguous")


def line_token_counts(spark: SparkSession, folder: str) -> DataFrame:
    """Tokens of every line of every document, from one encoding of the whole text."""
    return token_counts.line_tokens(_documents(spark, folder), vocabulary_path())


def page_texts(spark: SparkSession, folder: str) -> DataFrame:
    """The main text of every web page."""
    ship_package(spark)
    pages = read_table(spark, folder, "pages").select("page_id", "url", "html")
    return html_text.extract_text(pages, html_text.train(pages)).select(
        "page_id", "url", "text", F.length("text").cast("long").alias("n_chars"))


def similar_documents(spark: SparkSession, folder: str) -> DataFrame:
    """Components of documents whose five-word shingles are 75 percent the same."""
    return jaccard_join.similar_documents(_documents(spark, folder))


def repeated_strings(spark: SparkSession, folder: str) -> DataFrame:
    """Every document without the strings of 100 bytes that occur earlier in the corpus."""
    found = substring_dedup.remove_repeats(_documents(spark, folder))
    return found.select("doc_id", "n_bytes", "n_removed", "n_spans", F.sha2("kept", 256).alias("kept_sha256"))


def document_scores(spark: SparkSession, folder: str) -> DataFrame:
    """How likely every document is to a model learned from those that are not held out."""
    return lm_scoring.score_texts(_documents(spark, folder), ~_held_out(10), vocabulary_path())


def target_like_documents(spark: SparkSession, folder: str) -> DataFrame:
    """A tenth of the documents, drawn so that texts with the words of benchmark items are likelier."""
    return importance_sampling.draw(_documents(spark, folder), read_table(spark, folder, "benchmark"),
                                    percent=10, seed=2024, longest=1)


def stored_tokens(spark: SparkSession, folder: str) -> DataFrame:
    """Place, length and checksum of every document's token ids, as read back from token files."""
    files = token_files.write_token_files(_documents(spark, folder), vocabulary_path("word_bpe_49k.json"), end_id=2)
    return token_files.read_token_files(files).select(
        "doc_id", "start", "n_tokens", F.crc32("ids").alias("ids_crc32"))


def spelling_groups(docs: DataFrame) -> DataFrame:
    """Every frequent word of some documents, with the far more frequent word that it may misspell."""
    ship_package(docs.sparkSession)
    return spelling_variants.variant_groups(spelling_variants.frequent_words(docs)).select(
        "word", "form", "root", "n", "n_near", "form_n")

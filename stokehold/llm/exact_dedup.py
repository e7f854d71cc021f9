"""Exact deduplication that keeps the commonest texts out of the shuffle.

A Misra-Gries pass finds the digests that may belong to a large share of all
rows. Their number is bounded by the share, not by the data. They are counted
exactly, and the small table of winners is broadcast, so the copies of a very
common text are resolved where they lie. All other digests are grouped by an
ordinary shuffle, in which no key is large any more.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from stokehold.sources.store import materialize

FREQUENT_SHARE = 0.002


def normalised(text: Column) -> Column:
    """The text with each run of white space (space, tab to carriage return) as one space.

    Only runs that are not a single space already are replaced.
    """
    return F.regexp_replace(F.coalesce(text, F.lit("")), r"[\t-\r][ \t-\r]*| [ \t-\r]+", " ")


def duplicate_groups(docs: DataFrame, key: str = "doc_id", text: str = "text",
                     frequent_share: float = FREQUENT_SHARE) -> DataFrame:
    """For each document, which document of its group of equal texts stays.

    Texts are equal when they are identical after ``normalised``; null counts
    as empty. The smallest key of a group stays. Returns one row per input
    row: the key, ``keep_id``, ``group_size``, ``kept`` and ``text_sha256``.
    If a key itself is repeated, each of its rows is reported. Other columns
    of the input are not used. An empty input gives an empty result.

    ``frequent_share`` is the share of all rows from which a text counts as
    common; at most ``1 / frequent_share`` texts can reach it, which bounds
    the broadcast table.
    """
    spark = docs.sparkSession
    rows = materialize(spark, docs.select(F.col(key).alias("id"), F.sha2(normalised(F.col(text)), 256).alias("digest")),
                       "text-digests")
    totals = (F.min("id").alias("keep_id"), F.count("*").alias("group_size"))
    candidates = rows.freqItems(["digest"], frequent_share).select(F.explode("digest_freqItems").alias("digest"))
    winners = rows.join(F.broadcast(candidates), "digest", "left_semi").groupBy("digest").agg(*totals)
    # At most 1 / frequent_share rows; written once, as both branches below read them.
    winners = materialize(spark, winners, "common-digests")
    common = rows.join(F.broadcast(winners), "digest")
    others = rows.join(F.broadcast(winners), "digest", "left_anti")
    others = others.join(others.groupBy("digest").agg(*totals), "digest")
    return common.unionByName(others).select(
        F.col("id").alias(key), "keep_id", "group_size", (F.col("id") == F.col("keep_id")).alias("kept"),
        F.col("digest").alias("text_sha256"))


def drop_duplicates(docs: DataFrame, key: str = "doc_id", text: str = "text") -> DataFrame:
    """The documents without those whose text an earlier key already has."""
    dropped = duplicate_groups(docs, key, text).where(~F.col("kept")).select(key)
    return docs.join(dropped, key, "left_anti").select(docs.columns)

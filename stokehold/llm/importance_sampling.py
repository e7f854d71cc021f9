"""Choosing documents whose words look like those of a target collection.

Word runs of every text are counted in hashed buckets, once over the corpus
and once over the target. A bucket that is commoner in the target raises the
weight of the documents that hold its runs. Noise of the Gumbel distribution
on top of the weights turns "take the highest scores" into a draw without
replacement, in which a document's chance grows with its weight.

Runs are found in one scan: separators become single spaces, and an
overlapping search with lookarounds at word borders gives every run of n words
as one span, whose checksum is its bucket.
"""

from __future__ import annotations

import math
import re
from collections.abc import Iterator
from itertools import accumulate
from typing import NamedTuple
from zlib import crc32

import numpy as np
import pyarrow as pa
import regex
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from stokehold.llm.flat import Texts, add_columns, text_slices
from stokehold.sources.store import materialize

# Word bytes are ASCII letters and digits and everything beyond ASCII; A to Z count as lower case.
WORD_BYTES = bytes(b if b >= 128 or chr(b).isalnum() else 32 for b in range(256)).lower()
SPACES = re.compile(rb"  +")


class Gains(NamedTuple):
    """What one run of words in each bucket adds to a document's weight, in thousandths."""

    longest: int
    gains: np.ndarray


def run_patterns(longest: int) -> list[regex.Pattern]:
    """For each length up to ``longest``, the pattern of a run of that many words between spaces."""
    return [regex.compile(rb" ([^ ]++" + rb" [^ ]++" * more + rb")(?= )") for more in range(longest)]


def run_buckets(text: bytes, patterns: list[regex.Pattern], buckets: int) -> list[np.ndarray]:
    """The buckets of all word runs of a text, one array for each pattern."""
    text = SPACES.sub(b" ", b" " + text.translate(WORD_BYTES) + b" ")
    return [np.fromiter((crc32(run[1]) for run in pattern.finditer(text, overlapped=True)), np.int64) % buckets
            for pattern in patterns]


def _texts(texts: Texts) -> Iterator[bytes]:
    data, cuts = texts.data.tobytes(), texts.offsets.tolist()
    return (data[a:b] for a, b in zip(cuts, cuts[1:]))


def bucket_counts(docs: DataFrame, text: str, longest: int, buckets: int) -> np.ndarray:
    """How many word runs of all texts fall into each bucket.

    Every task sends one count for each bucket, so the result is bounded by
    the number of buckets.
    """
    def work(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        patterns, counts = run_patterns(longest), np.zeros(buckets, np.int64)
        for batch in batches:
            for texts in text_slices(batch.column(0)):
                for one in _texts(texts):
                    for found in run_buckets(one, patterns, buckets):
                        counts += np.bincount(found, minlength=buckets)
        yield pa.RecordBatch.from_arrays([pa.array(np.arange(buckets)), pa.array(counts)], ["bucket", "n"])

    rows = docs.select(text).mapInArrow(work, "bucket long, n long").groupBy("bucket").agg(F.sum("n").alias("n"))
    counts = np.zeros(buckets, np.int64)
    for r in rows.collect():
        counts[r.bucket] = r.n
    return counts


def bucket_gains(docs: DataFrame, target: DataFrame, text: str = "text", longest: int = 2,
                 buckets: int = 10_000) -> Gains:
    """Compare the word runs of a corpus with those of a target collection, over all rows of both.

    A bucket's gain is the logarithm of its share in the target over its share
    in the corpus, each with one more run in every bucket, in thousandths and
    rounded down. An empty corpus or target has only those added runs.
    """
    ours, theirs = (bucket_counts(d, text, longest, buckets) for d in (docs, target))
    ratio = ((theirs + 1.0) * (ours.sum() + buckets)) / ((ours + 1.0) * (theirs.sum() + buckets))
    return Gains(longest, np.array([math.floor(1000 * math.log(r)) for r in ratio.tolist()], np.int64))


def weigh(docs: DataFrame, gains: Gains, text: str = "text") -> DataFrame:
    """Add ``n_words``, ``n_features`` (word runs) and ``weight``, the mean gain rounded down.

    A text without words, null included, has weight 0. Existing columns of the
    added names are replaced.
    """
    def compute(texts: Texts) -> list[pa.Array]:
        patterns, words, runs, weights = run_patterns(gains.longest), [], [], []
        for one in _texts(texts):
            found = run_buckets(one, patterns, len(gains.gains))
            total = sum(map(len, found))
            words.append(len(found[0]))
            runs.append(total)
            weights.append(sum(int(gains.gains[x].sum()) for x in found) // total if total else 0)
        return [pa.array(column, pa.int64()) for column in (words, runs, weights)]

    return add_columns(docs, text, "n_words long, n_features long, weight long", compute)


def gumbel_noise(key: Column, seed: int) -> Column:
    """Noise of the standard Gumbel distribution in thousandths, fixed by the key and the seed."""
    digest = F.sha2(F.concat(F.lit(f"{seed}:"), F.coalesce(key.cast("string"), F.lit(""))), 256)
    even = (F.conv(F.substring(digest, 1, 8), 16, 10).cast("double") + 0.5) / 4294967296.0
    return F.floor(-1000 * F.log(-F.log(even)))


def draw(docs: DataFrame, target: DataFrame, percent: int, seed: int, key: str = "doc_id", text: str = "text",
         longest: int = 2, buckets: int = 10_000, least_words: int = 20) -> DataFrame:
    """Draw ``percent`` of the documents, likelier ones being more like the target.

    Returns one row per document: the key, ``n_features``, ``weight``,
    ``score`` and ``rank``, which counts the drawn documents from 1 and is null
    for the others. Texts of fewer than ``least_words`` words are never drawn
    and don't count towards the percentage. Equal scores are ranked by key,
    nulls first; rows of an equal key in any order. An empty input gives an
    empty result. Other columns are not used.

    Scores are whole thousandths in a range set by the logarithms, so there
    are at most some ten thousand of them. The number of documents of each is
    enough to place all others: no task sorts all documents.
    """
    spark = docs.sparkSession
    rows = weigh(docs.select(F.col(key).alias("id"), F.col(text).alias("text")),
                 bucket_gains(docs, target, text, longest, buckets)).drop("text")
    rows = materialize(spark, rows.select("*", (F.col("weight") + gumbel_noise(F.col("id"), seed)).alias("score"),
                                          (F.col("n_words") >= least_words).alias("fit")), "scores")
    counts = {r.score: r["count"] for r in rows.where("fit").groupBy("score").count().collect()}
    drawn = sum(counts.values()) * percent // 100
    scores = sorted(counts, reverse=True)
    above = zip(scores, accumulate([0, *(counts[s] for s in scores)]))
    above = spark.createDataFrame([(s, n) for s, n in above if n < drawn], "score long, above long")
    place = F.col("above") + F.row_number().over(Window.partitionBy("score", "fit").orderBy("id"))
    return rows.join(F.broadcast(above), "score", "left").select(
        F.col("id").alias(key), "n_features", "weight", "score",
        F.when(F.col("fit") & (place <= drawn), place).alias("rank"))

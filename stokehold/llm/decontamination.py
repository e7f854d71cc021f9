"""Finding passages of benchmark items inside training documents.

Winnowing: of every window of word k-grams only the one with the smallest hash
is kept as a fingerprint, in documents and items alike. Two texts that share a
span as long as the window then share a fingerprint inside it. Fingerprints
are joined, and each match is extended over the words around it; only spans of
the full length count. Items shorter than a window are matched whole.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from stokehold.llm.flat import (
    ROW_SLICE_BYTES,
    Words,
    bit_table,
    grams,
    in_table,
    lists,
    lower_ascii,
    mix,
    ragged,
    text_slices,
    words,
)
from stokehold.sources.store import materialize

SPAN = 10
GRAM = 8

# Word characters are digits, letters A to Z and everything outside ASCII.
BREAKS = np.zeros(256, bool)
BREAKS[[*range(0x00, 0x30), *range(0x3A, 0x61), *range(0x7B, 0x80)]] = True


def fingerprints(hashes: np.ndarray, row: np.ndarray, span: int, gram: int) -> np.ndarray:
    """Places of the k-grams that are smallest in some window of ``span`` words of their row.

    Of equal hashes the last in a window is kept, so equal spans keep the
    k-gram at the same place.
    """
    width = span - gram + 1
    codes = grams(hashes, gram)
    count = len(codes) - width + 1
    if count <= 0:
        return np.zeros(0, np.int64)
    best = np.arange(count)
    for i in range(1, width):
        at = np.arange(count) + i
        best = np.where(codes[at] <= codes[best], at, best)
    return np.unique(best[row[:count] == row[span - 1:span - 1 + count]])


def _short_runs(found: Words, n: int) -> np.ndarray:
    """Places where n words of one row follow each other."""
    count = max(len(found.row) - n + 1, 0)
    return np.flatnonzero(found.row[:count] == found.row[n - 1:n - 1 + count])


def _codes(found: Words, at: np.ndarray, size: int, need: int) -> np.ndarray:
    """Hashes of k-grams; those that are a whole short item get codes of their own."""
    return mix(grams(found.hash, size)[at] + np.uint64(need))


def _anchors(df: DataFrame, key: str, text: str, span: int, gram: int,
             short: list[int] | None = None, wanted=None) -> DataFrame:
    """Fingerprints of each text, and one row with ``need`` 0 and the number of words in ``at``.

    A fingerprint has its place ``at`` in words, the length ``need`` that a
    match must reach, and the words around it as far as such a match can go.
    For items (``short`` is None) a text below the span is one k-gram. For
    documents ``short`` lists the lengths of such items, and ``wanted`` is a
    bit table of the codes that items have.
    """
    kind = df.schema[key].dataType.simpleString()
    names = ["code", "key", "at", "need", "around", "before"]

    def work(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for texts in text_slices(batch.column(1), ROW_SLICE_BYTES):
                found = words(texts._replace(data=lower_ascii(texts.data)), BREAKS)
                counts = np.bincount(found.row, minlength=texts.rows)
                first = np.cumsum(counts) - counts
                keys = batch.column(0).slice(texts.first, texts.rows)
                none = np.zeros(texts.rows, np.int64)
                yield pa.RecordBatch.from_arrays(
                    [pa.array(none), keys, pa.array(counts), pa.array(none), lists(none[:0], none), pa.array(none)],
                    names)
                places = [(fingerprints(found.hash, found.row, span, gram), gram, span)]
                if short is None:
                    for n in np.unique(counts[(counts > 0) & (counts < span)]).tolist():
                        places.append((first[counts == n], n, n))
                else:
                    places += [(_short_runs(found, n), n, n) for n in short]
                for at, size, need in places:
                    codes = _codes(found, at, size, need)
                    if wanted is not None:
                        at, codes = (x[in_table(wanted, codes)] for x in (at, codes))
                    if not len(at):
                        continue
                    row = found.row[at]
                    begin = np.maximum(at - (need - size), first[row])
                    end = np.minimum(at + need, first[row] + counts[row])
                    around = found.hash[ragged(begin, end - begin)].view(np.int64)
                    yield pa.RecordBatch.from_arrays(
                        [pa.array(codes.view(np.int64)), keys.take(pa.array(row)), pa.array(at - first[row]),
                         pa.array(np.full(len(at), need)), lists(around, end - begin), pa.array(at - begin)], names)

    return df.select(key, text).mapInArrow(
        work, f"code long, key {kind}, at long, need long, around array<long>, before long")


def _same_words(step: int, most: int, size) -> F.Column:
    """How many words next to the k-gram are equal, going back (-1) or on (1)."""
    def place(side: str, i: int):
        return F.col(f"{side}.before") + (-i if step < 0 else size + (i - 1))

    count = F.lit(0)
    for i in range(most, 0, -1):
        equal = F.get("d.around", place("d", i).cast("int")) == F.get("b.around", place("b", i).cast("int"))
        count = F.when(equal, count + 1).otherwise(0)
    return count


def contaminated_words(docs: DataFrame, items: DataFrame, key: str = "doc_id", text: str = "text",
                       item_key: str = "item_id", item_text: str = "text", span: int = SPAN,
                       gram: int = GRAM) -> DataFrame:
    """For each document, how many of its words lie in passages of benchmark items.

    Words are compared in lower case (A to Z only). A passage is ``span``
    consecutive words of an item, or a whole item of fewer words. Returns the
    key, ``n_words``, ``n_hit``, ``item_ids`` (sorted as strings; empty if
    none) and ``contaminated``, one row per document. Null and empty texts
    have no words and match nothing; without items nothing matches. Repeated
    items with one key count once. Other columns are not used.
    """
    spark = docs.sparkSession
    found = materialize(spark, _anchors(items, item_key, item_text, span, gram).where("need > 0"), "item-anchors")
    short = sorted(r.need for r in found.where(F.col("need") < span).select("need").distinct().collect())
    anchors = materialize(spark, _anchors(docs, key, text, span, gram, short, bit_table(found, "code")), "document-anchors")
    size = F.when(F.col("d.need") == span, gram).otherwise(F.col("d.need"))
    spans = (anchors.where("need > 0").alias("d").join(found.alias("b"), ["code", "need"])
             .select(F.col("d.key").alias("key"), F.col("b.key").cast("string").alias("item"), "need", "d.at",
                     size.alias("size"), _same_words(-1, span - gram, size).alias("left"),
                     _same_words(1, span - gram, size).alias("right"))
             .where(F.col("left") + F.col("size") + F.col("right") >= F.col("need")))
    hits = (spans.select("key", F.explode(F.sequence(F.col("at") - F.col("left"),
                                                     F.col("at") + F.col("size") + F.col("right") - 1)).alias("word"))
            .distinct().groupBy("key").agg(F.count("*").alias("n_hit")))
    sources = (spans.select("key", "item").distinct().groupBy("key")
               .agg(F.sort_array(F.collect_list("item")).alias("item_ids")))
    return (anchors.where("need = 0").select("key", F.col("at").alias("n_words"))
            .join(hits, "key", "left").join(sources, "key", "left")
            .select(F.col("key").alias(key), "n_words", F.coalesce("n_hit", F.lit(0)).alias("n_hit"),
                    F.coalesce("item_ids", F.array().cast("array<string>")).alias("item_ids"),
                    F.col("n_hit").isNotNull().alias("contaminated")))


def drop_contaminated(docs: DataFrame, items: DataFrame, key: str = "doc_id", text: str = "text") -> DataFrame:
    """The documents in which no passage of a benchmark item occurs."""
    found = contaminated_words(docs, items, key, text).where("contaminated").select(key)
    return docs.join(found, key, "left_anti").select(docs.columns)

"""Scoring texts by a language model.

A causal self-attention model predicts every subword of a text from those
before it; the product over all of them is the probability of the text. Word
counts alone give a probability to compare with.

The model learns from every training text. A starting point is fitted on some of
them. Then every task goes on from it with all of its own training texts, once
each, and the mean of these models is used. How often each id occurs, which
deals the ids to outputs, is counted over all training texts too. Texts are
encoded once, and their ids kept for training and scoring. Only the counts of
the commonest words are sent to every task. The other words of a text meet
their counts in a join.
"""

from __future__ import annotations

from collections.abc import Iterator
from copy import copy

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from stokehold.llm.attention import Attention, Descent
from stokehold.llm.bpe import load_codec
from stokehold.llm.flat import SPACES, Texts, Words, lists, lower_ascii, ragged, text_slices, words
from stokehold.llm.word_merges import load_merges
from stokehold.sources.store import materialize

FIRST_TEXTS = 2000
SAMPLED_IDS = 2048
FIRST_STEPS = 800
BATCH = 64  # windows in a training step of the starting point
LATER_BATCH = 256  # and in one of all texts
LATER_RATE = 0.004
PARTS = 16  # pieces in which models are added up
SENT_WORDS = 1 << 18
END_CODE = 1  # stands for the end of a text among the word hashes


def _words(texts: Texts) -> tuple[np.ndarray, Words]:
    lowered = lower_ascii(texts.data)
    return lowered, words(texts._replace(data=lowered), SPACES)


def subwords(texts: Texts, vocabulary: str) -> tuple[Words, np.ndarray, np.ndarray, np.ndarray]:
    """The words of some texts and the token ids of all of them, each text with an end.

    Ids are one more than in the vocabulary; 0 is the end. Also gives the
    number of ids of each word or end, and where the words of each text begin
    among these. Each distinct word is encoded once.
    """
    lowered, found = _words(texts)
    _, first, inverse = np.unique(found.hash, return_index=True, return_inverse=True)
    ids, sizes = load_merges(vocabulary).encode(lowered, found.start[first], found.end[first])
    ids, sizes = np.append(ids.astype(np.int64) + 1, 0), np.append(sizes, 1).astype(np.int64)
    offsets = np.concatenate([[0], np.cumsum(np.bincount(found.row, minlength=texts.rows) + 1)])
    unit = np.full(offsets[-1], len(first))
    unit[np.arange(len(found.row)) + found.row] = inverse
    return found, ids[ragged((np.cumsum(sizes) - sizes)[unit], sizes[unit])], sizes[unit], offsets


def sampled_ids(docs: DataFrame, vocabulary: str, share: float) -> list[np.ndarray]:
    """Token ids of a share of the texts, chosen by a hash of their ``key``.

    So copies of a text are chosen one by one. Of a long text only a run of
    ``SAMPLED_IDS`` is taken, from a place that also depends on the key.
    """

    def work(batches):
        for batch in batches:
            places = batch.column(1).to_numpy()
            for texts in text_slices(batch.column(0)):
                _, ids, sizes, offsets = subwords(texts, vocabulary)
                sizes = np.add.reduceat(sizes, offsets[:-1])
                skipped = places[texts.first:texts.first + texts.rows] % (np.maximum(sizes - SAMPLED_IDS, 0) + 1)
                taken = np.minimum(sizes, SAMPLED_IDS)
                ids = ids[ragged(np.cumsum(sizes) - sizes + skipped, taken)]
                yield pa.RecordBatch.from_arrays([lists(ids.astype(np.int32), taken)], ["ids"])

    hashed = F.xxhash64("key")
    chosen = docs.where(F.pmod(hashed, F.lit(1 << 20)) < int(share * (1 << 20)) + 1)
    found = chosen.select("text", F.shiftrightunsigned(hashed, 20)).mapInArrow(work, "ids array<int>")
    return [np.array(r.ids, np.int32) for r in found.toLocalIterator()]


def _word_codes(found: Words, offsets: np.ndarray) -> np.ndarray:
    """The hashes of all words in order, with the end of each text among them."""
    codes = np.full(offsets[-1], END_CODE)
    codes[np.arange(len(found.row)) + found.row] = found.hash.view(np.int64)
    return codes


def count_words(docs: DataFrame) -> DataFrame:
    """How often each word, and the end, occurs in all texts: ``code`` and ``n``."""

    def work(batches):
        for batch in batches:
            for texts in text_slices(batch.column(0)):
                code, n = np.unique(_words(texts)[1].hash.view(np.int64), return_counts=True)
                yield pa.RecordBatch.from_arrays(
                    [pa.array(np.append(code, END_CODE)), pa.array(np.append(n, texts.rows))], ["code", "n"])

    counted = docs.select("text").mapInArrow(work, "code long, n long")
    return materialize(docs.sparkSession, counted.groupBy("code").agg(F.sum("n").alias("n")), "word-counts")


def _add(left: tuple, right: tuple) -> tuple:
    return left[0] + right[0], left[1] + right[1]


def _id_slices(column: pa.Array, size: int) -> Iterator[tuple[int, np.ndarray, np.ndarray]]:
    """Runs of rows of stored ids: the first row, the ids of all rows, and where each row begins."""
    kind = np.min_scalar_type(size)
    for rows in text_slices(column.cast(pa.large_binary())):
        yield rows.first, rows.data.view(kind).astype(np.int32), rows.offsets // kind.itemsize


def count_ids(encoded: DataFrame, size: int) -> np.ndarray:
    """How often each of ``size`` ids occurs in all encoded texts."""

    def work(batches):
        counts = np.zeros(size, np.int64)
        for batch in batches:
            for _, ids, _ in _id_slices(batch.column(0), size):
                counts += np.bincount(ids, minlength=size)
        met = np.flatnonzero(counts)
        yield pa.RecordBatch.from_arrays([pa.array(met), pa.array(counts[met])], ["id", "n"])

    found = encoded.select("ids").mapInArrow(work, "id long, n long").groupBy("id").agg(F.sum("n").alias("n")).toArrow()
    counts = np.zeros(size, np.int64)
    counts[found.column("id").to_numpy()] = found.column("n").to_numpy()
    return counts


def train(docs: DataFrame, encoded: DataFrame, texts: int, vocabulary: str,
          first_texts: int | None = FIRST_TEXTS) -> Attention:
    """A model of the subwords of all texts, given by ``key`` and ``text`` and as stored ``ids``.

    The starting point sees parts of about ``first_texts`` texts (None: of all).
    Every task then continues with all of its texts, and each of these models
    counts by the windows it has seen. ``texts`` is the number of ``docs``.
    """
    context, size = docs.sparkSession.sparkContext, load_codec(vocabulary).size + 1
    rows = sampled_ids(docs, vocabulary, 1.0 if first_texts is None else min(1.0, first_texts / max(texts, 1)))
    offsets = np.concatenate([[0], np.cumsum([len(r) for r in rows])]).astype(np.int64)
    sample = context.broadcast((count_ids(encoded, size), np.concatenate([*rows, np.zeros(0, np.int32)]), offsets))

    def begin(_) -> Attention:
        counts, ids, offsets = sample.value
        return Attention(counts).fit(ids, offsets, FIRST_STEPS, batch=BATCH)

    # In a task numpy keeps to one core, which is quicker for matrices this small than sharing them out.
    model = context.parallelize([0], 1).map(begin).first()
    shared = context.broadcast(model)

    def go_on(batches):
        first, own, seen = shared.value.parts, copy(shared.value), 0
        own.parts = {k: x.copy() for k, x in first.items()}  # the worker may take another task
        descent = Descent(own)
        for batch in batches:
            for _, ids, offsets in _id_slices(batch.column(0), size):
                seen += descent.see_all(ids, offsets, LATER_RATE, LATER_BATCH)
        if not seen:
            return
        moved = np.concatenate([(own.parts[k] - first[k]).ravel() for k in sorted(first)]) * np.float32(seen)
        for part, piece in enumerate(np.array_split(moved, PARTS)):
            yield pa.RecordBatch.from_arrays(
                [pa.array([part]), pa.array([float(seen)]), pa.array([piece.tobytes()])], ["part", "seen", "moved"])

    pieces = dict(encoded.select("ids").mapInArrow(go_on, "part long, seen double, moved binary").rdd
                  .map(lambda r: (r.part, (r.seen, np.frombuffer(r.moved, np.float32)))).reduceByKey(_add, PARTS).collect())
    if pieces:
        step = np.concatenate([pieces[part][1] / np.float32(pieces[part][0]) for part in range(PARTS)])
        for name in sorted(model.parts):
            part = model.parts[name]
            part += step[:part.size].reshape(part.shape)
            step = step[part.size:]
    return model


def _commonest(counts: DataFrame) -> tuple[np.ndarray, np.ndarray]:
    """Hashes, in order, and counts of the commonest words: as many powers of two of counts as fit the bound."""
    level = F.floor(F.log2("n")).cast("int")
    least, total = 63, 0
    for r in sorted(counts.groupBy(level.alias("level")).count().collect(), reverse=True):
        total += r["count"]
        if total > SENT_WORDS:
            break
        least = r.level
    found = counts.where(level >= least).select("code", "n").orderBy("code").toArrow()
    return found.column("code").to_numpy(), found.column("n").to_numpy()


def score_texts(docs: DataFrame, training: Column, vocabulary: str, key: str = "doc_id", text: str = "text",
                first_texts: int | None = FIRST_TEXTS) -> DataFrame:
    """The log10 probability of each whole text under the model and under word counts.

    ``training`` says which rows are learned from. Tokens are words in lower
    case (A to Z only) and one end for each text; null and empty texts are an
    end alone. Counts and the attention model cover all training rows;
    ``first_texts`` bounds only the starting point of :func:`train`. Returns the key, ``held_out``,
    ``n_tokens``, ``n_known`` (tokens seen in training), ``train_tokens``,
    ``base_score`` and ``score``. Without training rows no token is known.
    """
    spark = docs.sparkSession
    kind = docs.schema[key].dataType.simpleString()
    rows = docs.select(F.col(key).alias("key"), F.coalesce(F.col(text), F.lit("")).alias("text"),
                       F.coalesce(training, F.lit(False)).alias("training"))
    counts = count_words(rows.where("training"))
    tokens, distinct, ends = counts.agg(F.coalesce(F.sum("n"), F.lit(0)), F.count("*"), F.coalesce(
        F.sum(F.when(F.col("code") == END_CODE, F.col("n"))), F.lit(0))).first()
    common = spark.sparkContext.broadcast(_commonest(counts))
    divisor, size = tokens + 0.1 * (distinct + 1), load_codec(vocabulary).size + 1

    def encode(batches):
        code, seen = common.value
        code, seen = np.append(code, np.iinfo(np.int64).max), np.append(seen, 0)
        for batch in batches:
            for texts in text_slices(batch.column("text")):
                found, ids, parts, offsets = subwords(texts, vocabulary)
                sizes = np.diff(offsets)
                row = np.repeat(np.arange(texts.rows), sizes)
                own = _word_codes(found, offsets)
                at = np.minimum(np.searchsorted(code, own), len(code) - 1)
                sent = (code[at] == own) & (seen[at] > 0)
                base = np.log10((seen[at][sent] + 0.1) / divisor)
                stored = ids.astype(np.min_scalar_type(size))
                borders = np.append(np.cumsum(parts) - parts, len(ids))[offsets] * stored.itemsize
                part = batch.slice(texts.first, texts.rows)
                yield pa.RecordBatch.from_arrays(
                    [part.column("key"), part.column("training"), pa.array(sizes),
                     pa.array(np.bincount(row[sent], minlength=texts.rows).astype(np.int64)),
                     pa.array(np.bincount(row[sent], base, texts.rows)),
                     lists(own[~sent], np.bincount(row[~sent], minlength=texts.rows)),
                     pa.Array.from_buffers(pa.binary(), texts.rows, [
                         None, pa.py_buffer(borders.astype(np.int32)), pa.py_buffer(stored)])],
                    ["key", "training", "n_tokens", "n_known", "base_score", "others", "ids"])

    encoded = rows.mapInArrow(encode, f"key {kind}, training boolean, n_tokens long, n_known long, "
                                      "base_score double, others array<long>, ids binary")
    encoded = materialize(spark, encoded.withColumn("row", F.monotonically_increasing_id()), "encoded-texts")
    shared = spark.sparkContext.broadcast(
        train(rows.where("training"), encoded.where("training"), ends, vocabulary, first_texts))

    def score(batches):
        for batch in batches:
            for first, ids, offsets in _id_slices(batch.column("ids"), size):
                found = np.add.reduceat(shared.value.log_probabilities(ids, offsets), offsets[:-1]) / np.log(10)
                rest = batch.slice(first, len(found)).drop_columns(["ids"])
                yield rest.append_column("score", pa.array(found))

    scored = encoded.drop("others").mapInArrow(score, f"key {kind}, training boolean, n_tokens long, n_known long, "
                                                      "base_score double, row long, score double")
    seen = F.coalesce("n", F.lit(0))
    others = (encoded.select("row", F.explode("others").alias("code")).groupBy("row", "code").agg(F.count("*").alias("times"))
              .join(counts.select("code", "n"), "code", "left").groupBy("row").agg(
                  F.sum(F.when(seen > 0, F.col("times"))).alias("more_known"),
                  F.sum(F.col("times") * F.log10((seen + 0.1) / F.lit(float(divisor)))).alias("more_base")))
    plus = lambda name, more: (F.col(name) + F.coalesce(more, F.lit(0))).alias(name)
    return scored.join(others, "row", "left").select(
        F.col("key").alias(key), (~F.col("training")).alias("held_out"), "n_tokens", plus("n_known", "more_known"),
        F.lit(int(tokens)).cast("long").alias("train_tokens"), plus("base_score", "more_base"), "score")

"""Removing long byte strings that already occur earlier in the corpus.

Every string of the given length holds an anchor: a short byte string whose
hash is the smallest in it. Equal strings have their anchors at the same
place, so only text around equal anchors can repeat. Where all the strings of
an anchor are the same as earlier ones, they are covered. The different
surroundings of one anchor are compared through a suffix array over
their texts, built by linear grouping: strings that start with the same bytes
stand side by side in it. An anchor with very many different surroundings
would make too long a text; its strings are grouped by their hashes instead,
with the same result.
"""

from __future__ import annotations

from collections.abc import Callable, Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql import types as T

from stokehold.llm.flat import Texts, bit_table, in_table, mix, range_hashes, text_slices
from stokehold.llm.suffix_array import suffix_array
from stokehold.sources.store import materialize

LENGTH = 100
ANCHOR = 24
CHUNK = 1 << 19
SORTED_BYTES = 1 << 16
CROWD = 2048


def _sliding(values: np.ndarray, width: int, combine: Callable) -> np.ndarray:
    """The combined value of each run of ``width`` values, by doubling the width."""
    done = 1
    while 2 * done <= width:
        values = combine(values[:len(values) - done], values[done:])
        done *= 2
    return combine(values[:len(values) - (width - done)], values[width - done:]) if done < width else values


def anchors(texts: Texts, length: int, anchor: int) -> tuple[np.ndarray, ...]:
    """The anchors of all strings of ``length`` bytes: place, hash, and first and last start of its strings.

    The anchor of a string is the part with the smallest hash, the last of
    equal ones. Strings that follow each other mostly have the same.
    """
    ends = np.repeat(texts.offsets[1:], np.diff(texts.offsets))
    low = np.uint64((1 << 20) - 1)  # more places than a chunk has
    found = [(np.zeros(0, np.int64), np.zeros(0, np.uint64), np.zeros(0, np.int64), np.zeros(0, np.int64))]
    for first in range(0, len(texts.data), CHUNK):
        data = texts.data[first:first + CHUNK + length - 1]
        if len(data) < length:
            continue
        at = np.arange(len(data) - anchor + 1)
        hashes = range_hashes(data, at, at + anchor)
        least = _sliding(hashes & ~low | low - at.astype(np.uint64), length - anchor + 1, np.minimum)
        starts = np.flatnonzero(np.arange(first, first + len(least)) + length <= ends[first:first + len(least)])
        place = (low - (least[starts] & low)).astype(np.int64)
        begin = np.flatnonzero(np.diff(place, prepend=-1))
        stop = np.append(begin[1:], len(place)) - 1
        place = place[begin]
        found.append((place + first, hashes[place], starts[begin] + first, starts[stop[:len(begin)]] + first))
    return tuple(np.concatenate(x) for x in zip(*found))


def _anchor_rows(docs: DataFrame, key: str, text: str, length: int, anchor: int) -> DataFrame:
    """Each anchor with the span of its strings in their text and the hash of that span."""
    kind = docs.schema[key].dataType.simpleString()

    def work(batches):
        for batch in batches:
            for texts in text_slices(batch.column(1), 1 << 20):
                at, codes, start, last = anchors(texts, length, anchor)
                row = np.searchsorted(texts.offsets, at, "right") - 1
                end = last + length
                around = mix(range_hashes(texts.data, start, end) + (at - start).astype(np.uint64))
                yield pa.RecordBatch.from_arrays(
                    [pa.array(codes.view(np.int64)), pa.array(around.view(np.int64)),
                     batch.column(0).take(pa.array(row + texts.first)), pa.array(start - texts.offsets[row]),
                     pa.array((end - start).astype(np.int32)), pa.array((at - start).astype(np.int32))],
                    ["code", "around", "key", "start", "size", "lead"])

    return docs.select(key, text).mapInArrow(
        work, f"code long, around long, key {kind}, start long, size int, lead int")


def _may_repeat(pieces: DataFrame, length: int, anchor: int) -> DataFrame:
    """Pieces that share more than the anchor with another one: most of what a repeated string needs.

    A string reaches some way to the left of its anchor and the rest to the
    right. In steps of a quarter, each split leaves bytes on both sides that
    two equal strings have in common.
    """
    step = (length - anchor) // 4
    repeated = F.lit(False)
    for i in range(4):
        left, right = step * (3 - i), step * i
        code = F.when((F.col("lead") >= left) & (F.col("size") - F.col("lead") - anchor >= right), F.xxhash64(
            F.expr(f"substring(piece, lead - {left} + 1, {left + anchor + right})")))
        pieces = pieces.withColumn(f"side{i}", code)
        others = F.count("*").over(Window.partitionBy("code", f"side{i}")) > 1
        repeated = repeated | (F.col(f"side{i}").isNotNull() & others)
    return pieces.withColumn("repeated", repeated).where("repeated").select("code", "key", "start", "piece")


def repeated_starts(pieces: list[bytes], places: list[tuple], length: int) -> list[list[int]]:
    """For each piece, where strings start that also start at an earlier place.

    ``places`` orders the pieces: key and start of each in the corpus.
    """
    text = b"\n".join(pieces)
    owner: list = [None] * (len(text) + 1)
    at = 0
    for i, piece in enumerate(pieces):
        owner[at:at + len(piece) - length + 1] = [(i, at)] * (len(piece) - length + 1)
        at += len(piece) + 1
    out: list[list[int]] = [[] for _ in pieces]
    run: list[tuple] = []
    before = None

    def close() -> None:
        if len(run) > 1:
            first = min(x[0] for x in run)
            for place, i, offset in run:
                if place != first:
                    out[i].append(offset)

    for s in suffix_array(text):
        own = owner[s]
        if own is None:
            continue
        here = text[s:s + length]
        if here != before:
            close()
            run, before = [], here
        i, begin = own
        run.append(((places[i][0], places[i][1] + s - begin), i, s - begin))
    close()
    return out


def _compare_pieces(pieces: DataFrame, length: int) -> DataFrame:
    """Covered spans of pieces that share an anchor; the rows of one anchor follow each other."""
    kind = pieces.schema["key"].dataType
    schema = T.StructType([T.StructField("key", kind), T.StructField("start", T.LongType()),
                           T.StructField("end", T.LongType())])

    def spans(group: list[tuple]) -> Iterator[tuple]:
        found = repeated_starts([x[3] for x in group], [(x[1], x[2]) for x in group], length)
        for (_, key, start, _), offsets in zip(group, found):
            offsets.sort()
            for i, offset in enumerate(offsets):
                if not i or offset > offsets[i - 1] + 1:
                    begin = offset
                if i + 1 == len(offsets) or offsets[i + 1] > offset + 1:
                    yield key, start + begin, start + offset + length

    def work(batches):
        group: list[tuple] = []
        size = 0

        def batch_of(rows: list[tuple]) -> pa.RecordBatch:
            columns = list(zip(*rows)) or [(), (), ()]
            return pa.RecordBatch.from_arrays([pa.array(columns[0], key_type), pa.array(columns[1], pa.int64()),
                                               pa.array(columns[2], pa.int64())], schema.names)

        for batch in batches:
            key_type = batch.column(1).type
            for row in zip(*(c.to_pylist() for c in batch.columns)):
                if size >= SORTED_BYTES and row[0] != group[-1][0]:
                    yield batch_of(list(spans(group)))
                    group, size = [], 0
                group.append(row)
                size += len(row[3])
        if group:
            yield batch_of(list(spans(group)))

    return pieces.select("code", "key", "start", "piece").repartition("code").sortWithinPartitions("code").mapInArrow(
        work, schema)


def _compare_hashes(pieces: DataFrame, length: int) -> DataFrame:
    """The same for anchors with very many pieces: one row for each string, grouped by its hash."""
    kind = pieces.schema["key"].dataType.simpleString()

    def work(batches):
        for batch in batches:
            for piece, key, start in zip(batch.column(2).to_pylist(), *(batch.column(i) for i in range(2))):
                at = np.arange(len(piece) - length + 1)
                codes = range_hashes(np.frombuffer(piece, np.uint8), at, at + length)
                yield pa.RecordBatch.from_arrays([pa.array(codes.view(np.int64)), pa.array([key.as_py()] * len(at), key.type),
                                                  pa.array(at + start.as_py())], ["string", "key", "start"])

    rows = pieces.select("key", "start", "piece").mapInArrow(work, f"string long, key {kind}, start long")
    order = Window.partitionBy("string").orderBy("key", "start")
    return rows.withColumn("first", F.first(F.struct("key", "start")).over(
        order.rowsBetween(Window.unboundedPreceding, 0))).where(F.struct("key", "start") != F.col("first")).select(
        "key", "start", (F.col("start") + length).alias("end"))


def repeated_spans(docs: DataFrame, key: str = "doc_id", text: str = "text", length: int = LENGTH,
                   anchor: int = ANCHOR, crowd: int = CROWD) -> DataFrame:
    """The spans of bytes that lie in a string of ``length`` bytes which also starts earlier.

    Earlier means in a text with a smaller key, or further left in the same
    text; overlapping strings count. Returns ``key``, ``start`` and ``end``,
    the maximal spans of each text; texts without any have no row.
    """
    spark = docs.sparkSession
    group = Window.partitionBy("code")
    ordered = group.orderBy("around", "key", "start")
    rows = _anchor_rows(docs, key, text, length, anchor).withColumns({
        "again": F.coalesce(F.lag("around").over(ordered) == F.col("around"), F.lit(False)),
        "differ": F.min("around").over(group) != F.max("around").over(group)}).where("again or differ")
    rows = materialize(spark, rows, "shared-anchors")
    whole = rows.where("again").select("key", "start", (F.col("start") + F.col("size")).alias("end"))

    open_rows = rows.where("not again").select("code", "key", "start", "size", "lead")
    keys = bit_table(open_rows.select(F.xxhash64("key").alias("code")), "code")

    def wanted(batches):
        for batch in batches:
            yield batch.filter(pa.array(in_table(keys, batch.column(2).to_numpy())))

    kind = docs.schema[key].dataType.simpleString()
    texts = docs.select(F.col(key).alias("key"), F.col(text).alias("text"), F.xxhash64(key).alias("hash"))
    texts = texts.mapInArrow(wanted, f"key {kind}, text string, hash long")
    pieces = open_rows.join(texts, "key").select("code", "key", "start", "size", "lead", F.expr(
        "substring(cast(text as binary), cast(start + 1 as int), size)").alias("piece"))
    pieces = _may_repeat(pieces.repartition("code"), length, anchor)
    pieces = materialize(spark, pieces.withColumn("crowd", F.count("*").over(group) > crowd), "anchor-pieces")
    spans = whole.unionByName(_compare_pieces(pieces.where("not crowd"), length)).unionByName(
        _compare_hashes(pieces.where("crowd"), length))

    by_start = Window.partitionBy("key").orderBy("start", "end")
    fresh = F.coalesce(F.col("start") > F.max("end").over(by_start.rowsBetween(Window.unboundedPreceding, -1)), F.lit(True))
    return (spans.withColumn("fresh", fresh.cast("int"))
            .withColumn("span", F.sum("fresh").over(by_start.rowsBetween(Window.unboundedPreceding, 0)))
            .groupBy("key", "span").agg(F.min("start").alias("start"), F.max("end").alias("end")).drop("span"))


def remove_repeats(docs: DataFrame, key: str = "doc_id", text: str = "text", length: int = LENGTH) -> DataFrame:
    """Each text without the bytes of strings that also start earlier in the corpus.

    Returns the key, ``n_bytes``, ``n_removed``, ``n_spans`` (maximal removed
    runs) and ``kept``, the remaining bytes; a cut may fall inside a
    character. Null and empty texts, and texts below ``length`` bytes, lose
    nothing. Keys must be unique. Other columns are not used.
    """
    spans = repeated_spans(docs, key, text, length).groupBy("key").agg(
        F.sort_array(F.collect_list(F.struct("start", "end"))).alias("spans"))
    cut = docs.select(F.col(key).alias("key"), F.col(text).alias("text")).join(spans, "key", "left").select(
        "key", "text", F.col("spans.start").alias("starts"), F.col("spans.end").alias("ends"))
    kind = docs.schema[key].dataType.simpleString()

    def work(batches):
        for batch in batches:
            starts, ends = (batch.column(i).to_pylist() for i in (2, 3))
            for texts in text_slices(batch.column(1)):
                kept, removed, runs = [], [], []
                for i in range(texts.rows):
                    data = texts.data[texts.offsets[i]:texts.offsets[i + 1]]
                    begin, stop = (np.array(x[texts.first + i] or [], np.int64) for x in (starts, ends))
                    use = np.zeros(len(data) + 1, np.int64)
                    use[begin] += 1
                    use[stop] -= 1
                    data = data[np.cumsum(use[:-1]) == 0]
                    kept.append(data.tobytes())
                    removed.append(int((stop - begin).sum()))
                    runs.append(len(begin))
                yield pa.RecordBatch.from_arrays(
                    [batch.column(0).slice(texts.first, texts.rows), pa.array(np.diff(texts.offsets)),
                     pa.array(removed, pa.int64()), pa.array(runs, pa.int64()), pa.array(kept, pa.binary())],
                    [key, "n_bytes", "n_removed", "n_spans", "kept"])

    return cut.mapInArrow(work, f"`{key}` {kind}, n_bytes long, n_removed long, n_spans long, kept binary")

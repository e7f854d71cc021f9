"""Flat views of text columns for numpy work inside Spark tasks.

A text column of an Arrow batch is one UTF-8 buffer plus row offsets. Working
on that buffer directly lets numpy treat thousands of texts at once, in slices
of bounded size, so a task's memory does not depend on the batch.
"""

from __future__ import annotations

from collections.abc import Callable, Iterator
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

SLICE_BYTES = 1 << 20
# For results that don't depend on the slices: these take no longer, and a Python worker keeps less memory.
ROW_SLICE_BYTES = 1 << 18
_MULTIPLIER = 0x9E3779B97F4A7C15 | 1
_INVERSE = pow(_MULTIPLIER, -1, 1 << 64)

# White space of the word rules: space and the control characters tab to carriage return.
SPACES = np.zeros(256, bool)
SPACES[[0x20, *range(0x09, 0x0E)]] = True


class Texts(NamedTuple):
    """Some rows of a text column: ``data[offsets[i]:offsets[i + 1]]`` is row i."""

    first: int
    data: np.ndarray
    offsets: np.ndarray

    @property
    def rows(self) -> int:
        return len(self.offsets) - 1


class Words(NamedTuple):
    """Words of some texts in order: byte range, row and 64-bit hash of each."""

    start: np.ndarray
    end: np.ndarray
    row: np.ndarray
    hash: np.ndarray


def text_slices(column: pa.Array, limit: int = SLICE_BYTES) -> Iterator[Texts]:
    """Cut a string column into runs of rows of about ``limit`` bytes.

    A null counts as an empty text. A text longer than the limit gets a slice
    of its own and stays whole. A column of type large_binary, which must hold
    no null, is cut in the same way.
    """
    if not pa.types.is_large_binary(column.type):
        column = column.fill_null("").cast(pa.large_string())
    if not len(column):
        return
    _, bounds, data = column.buffers()
    offsets = np.frombuffer(bounds, np.int64)[column.offset:column.offset + len(column) + 1]
    data = np.frombuffer(data, np.uint8) if data else np.zeros(0, np.uint8)
    row = 0
    while row < len(column):
        stop = int(np.searchsorted(offsets, offsets[row] + limit, "right")) - 1
        stop = min(max(stop, row + 1), len(column))
        own = offsets[row:stop + 1]
        yield Texts(row, data[own[0]:own[-1]], own - own[0])
        row = stop


def lower_ascii(data: np.ndarray) -> np.ndarray:
    """Lower-case A to Z; every other byte stays."""
    return np.where((data >= 65) & (data <= 90), data + 32, data).astype(np.uint8)


def mix(x: np.ndarray) -> np.ndarray:
    """Scramble 64-bit values so that every bit depends on all of them."""
    x = x.astype(np.uint64)
    x = (x ^ (x >> np.uint64(30))) * np.uint64(0xBF58476D1CE4E5B9)
    x = (x ^ (x >> np.uint64(27))) * np.uint64(0x94D049BB133111EB)
    return x ^ (x >> np.uint64(31))


_BYTE_CODES = mix(np.arange(1, 257, dtype=np.uint64))
_POWERS = {1: np.ones(1, np.uint64), -1: np.ones(1, np.uint64)}


def _powers(sign: int, n: int) -> np.ndarray:
    """``base ** (sign * i)`` modulo 2**64 for i below n; kept for the next call."""
    known = _POWERS[sign]
    if len(known) < n:
        base = _MULTIPLIER if sign > 0 else _INVERSE
        while len(known) < n:
            step = np.uint64(pow(base, len(known), 1 << 64))
            known = np.concatenate([known, known * step])
        _POWERS[sign] = known
    return known[:n]


def range_hashes(data: np.ndarray, start: np.ndarray, end: np.ndarray) -> np.ndarray:
    """A 64-bit hash of each byte range, by differences of one running sum."""
    sums = np.zeros(len(data) + 1, np.uint64)
    np.cumsum(_BYTE_CODES[data] * _powers(1, len(data)), out=sums[1:])
    shifted = (sums[end] - sums[start]) * _powers(-1, len(data) + 1)[start]
    return mix(shifted + (end - start).astype(np.uint64) * np.uint64(_MULTIPLIER))


def words(texts: Texts, breaks: np.ndarray) -> Words:
    """Split texts into words: maximal runs of bytes that ``breaks`` does not mark.

    A word never crosses the end of its text.
    """
    inside = np.zeros(len(texts.data) + 2, bool)
    inside[1:-1] = ~breaks[texts.data]
    begins = inside[1:] & ~inside[:-1]
    ends = inside[:-1] & ~inside[1:]
    cut = texts.offsets[1:-1]
    cut = cut[inside[cut] & inside[cut + 1]]  # a word runs up to the border and one begins there
    begins[cut] = True
    ends[cut] = True
    start, end = np.flatnonzero(begins), np.flatnonzero(ends)
    row = np.searchsorted(texts.offsets, start, "right") - 1
    return Words(start, end, row, range_hashes(texts.data, start, end))


def grams(hashes: np.ndarray, n: int) -> np.ndarray:
    """The hash of the n values from each place on; places too near the end are left out."""
    count = max(len(hashes) - n + 1, 0)
    out = np.zeros(count, np.uint64)
    for i in range(n):
        out = mix(out * np.uint64(_MULTIPLIER) + hashes[i:i + count])
    return out


def ragged(starts: np.ndarray, sizes: np.ndarray) -> np.ndarray:
    """The places ``starts[i] .. starts[i] + sizes[i]`` of all i, one after the other."""
    total = int(sizes.sum())
    before = np.cumsum(sizes) - sizes
    return np.repeat(starts - before, sizes) + np.arange(total)


def strings(data: np.ndarray, offsets: np.ndarray) -> pa.Array:
    """A string column from UTF-8 bytes and row offsets."""
    return pa.StringArray.from_buffers(len(offsets) - 1, pa.py_buffer(offsets.astype(np.int32)),
                                       pa.py_buffer(np.ascontiguousarray(data)))


def lists(values: np.ndarray, sizes: np.ndarray) -> pa.Array:
    """A list column from all values and the number of values in each row."""
    offsets = np.concatenate([[0], np.cumsum(sizes)]).astype(np.int32)
    return pa.ListArray.from_arrays(pa.array(offsets), pa.array(values))


def add_columns(df: DataFrame, source: str, added: str,
                compute: Callable[[Texts], list[pa.Array]]) -> DataFrame:
    """Add columns computed from a text column, slice by slice, inside the tasks.

    ``added`` is a schema string; ``compute`` gives its columns for a slice of
    rows. An existing column of an added name (in any case) is replaced, as
    ``withColumn`` does; all others are passed on.
    """
    new = T.StructType.fromDDL(added)
    taken = {f.name.lower() for f in new}
    kept = [f for f in df.schema if f.name.lower() not in taken]
    schema = T.StructType([*kept, *new])
    names, at = schema.names, df.columns.index(source)
    keep = [i for i, f in enumerate(df.schema) if f.name.lower() not in taken]

    def work(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for texts in text_slices(batch.column(at), ROW_SLICE_BYTES):
                rows = batch.slice(texts.first, texts.rows)
                yield pa.RecordBatch.from_arrays([*(rows.column(i) for i in keep), *compute(texts)], names)

    return df.mapInArrow(work, schema)


TABLE_BITS = 22


def bit_table(codes: DataFrame, code: str):
    """Which leading bits occur among 64-bit codes: a broadcast table of fixed size.

    Tasks drop rows by it before a join. It lets through every code of the
    column and, when there are many, more and more others.
    """
    place = F.shiftrightunsigned(code, 64 - TABLE_BITS)
    parts = (codes.select(F.shiftright(place, 6).cast("int").alias("part"),
                          place.bitwiseAND(F.lit(63)).cast("int").alias("bit"))
             .groupBy("part").agg(F.expr("bit_or(shiftleft(1L, bit))").alias("bits")).collect())
    table = np.zeros(1 << (TABLE_BITS - 6), np.int64)
    for r in parts:
        table[r.part] = r.bits
    return codes.sparkSession.sparkContext.broadcast(
        np.unpackbits(table.view(np.uint8), bitorder="little").astype(bool))


def in_table(table, codes: np.ndarray) -> np.ndarray:
    """Whether each code may be among those of the table."""
    return table.value[codes.astype(np.uint64) >> np.uint64(64 - TABLE_BITS)]

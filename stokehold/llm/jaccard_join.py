"""An exact similarity join of documents on their word n-grams.

Two documents are linked when the Jaccard similarity of their shingle sets
reaches a threshold. Every set is indexed by its rarest shingles only: similar
sets must share one of them. Two relations between sets keep the work small:

* Index lists are ordered by set size and cut into blocks. The position of a
  shingle in a set bounds the size of the partners that the set can still
  reach; where no set reaches the next larger one, a new block begins, and
  sets of different blocks never meet.
* Each block has one leading set, and only its overlaps with the others are
  looked at. The answers of the others follow from these: sets linked to one
  leader, here or in another block, are in one component already, and for the
  rest the known overlaps bound how much two sets can share. Only pairs that these bounds and small
  marks of both sets leave open are compared, the closest ones first, and
  others only if these left their sets in different components.

So a large group of near copies costs one comparison for each copy.
"""

from __future__ import annotations

import hashlib
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from stokehold.llm.components import connected_components
from stokehold.llm.flat import (
    ROW_SLICE_BYTES,
    SPACES,
    Texts,
    bit_table,
    grams,
    in_table,
    lists,
    lower_ascii,
    mix,
    text_slices,
    words,
)
from stokehold.sources.store import materialize

WORDS = 5
PERCENT = 75
COUNTER_BITS = 18
PART = 1 << 12
MARKS = 1 << 12


def shingle_sets(texts: Texts, size: int = WORDS) -> Iterator[np.ndarray]:
    """The distinct shingles of each text as sorted 64-bit codes; a short text is one shingle."""
    found = words(texts._replace(data=lower_ascii(texts.data)), SPACES)
    whole = grams(found.hash, size)
    counts = np.bincount(found.row, minlength=texts.rows)
    first = (np.cumsum(counts) - counts).tolist()
    for at, n in zip(first, counts.tolist()):
        if n >= size:
            yield np.unique(whole[at:at + n - size + 1])
        else:
            yield mix(grams(found.hash[at:at + n], n) + np.uint64(n)) if n else whole[:0]


def shingle_counts(docs: DataFrame, text: str) -> np.ndarray:
    """How many sets hold shingles of each bucket: a table of fixed size over all documents."""
    names = ["part", "counts"]

    def count(batches):
        totals = np.zeros(1 << COUNTER_BITS, np.int64)
        for batch in batches:
            for texts in text_slices(batch.column(0), ROW_SLICE_BYTES):
                codes = np.concatenate([*shingle_sets(texts), np.zeros(0, np.uint64)])
                totals += np.bincount((codes >> np.uint64(64 - COUNTER_BITS)).astype(np.int64), minlength=len(totals))
        parts = len(totals) // PART
        yield pa.RecordBatch.from_arrays([pa.array(np.arange(parts)), lists(totals, np.full(parts, PART))], names)

    def add(batches):
        totals: dict[int, np.ndarray] = {}
        for batch in batches:
            values = batch.column(1).flatten().to_numpy().reshape(-1, PART)
            for part, own in zip(batch.column(0).to_pylist(), values):
                totals[part] = totals.get(part, 0) + own
        if totals:
            yield pa.RecordBatch.from_arrays([pa.array(list(totals)), lists(np.concatenate(list(totals.values())),
                                                                            np.full(len(totals), PART))], names)

    schema = "part long, counts array<long>"
    table = np.zeros((1 << COUNTER_BITS) // PART * PART, np.int64).reshape(-1, PART)
    for r in docs.select(text).mapInArrow(count, schema).repartition("part").mapInArrow(add, schema).collect():
        table[r.part] += np.array(r.counts)
    return table.ravel()


def frequency_classes(counts: np.ndarray) -> np.ndarray:
    """Buckets by how far their count stands out from the usual one: 0 for most, then one class per doubling."""
    usual = float(np.median(counts))
    above = (counts - usual) / (5 * np.sqrt(usual + 1) + 5)
    return np.floor(np.log2(1 + np.maximum(above, 0))).astype(np.uint64)


def parity_marks(codes: np.ndarray, places: int = MARKS) -> np.ndarray:
    """For each of some places of codes (a power of two), whether the set has an odd number there.

    Sets differ by at least as many shingles as their marks by bits.
    """
    odd = np.bincount((codes & np.uint64(places - 1)).astype(np.int64), minlength=places) & 1
    return np.packbits(odd.astype(bool)).view(np.int64)


def _index(docs: DataFrame, key: str, text: str, classes, percent: int) -> DataFrame:
    """For each document the size, digest and marks of its set, how many of its shingles are
    rare, and the rarest ones, of which any similar set must have one too."""
    kind = docs.schema[key].dataType.simpleString()
    names = ["id", "n", "digest", "rare", "codes", "marks"]

    def work(batches):
        for batch in batches:
            for texts in text_slices(batch.column(1), ROW_SLICE_BYTES):
                sizes, digests, rare, codes, marks = [], [], [], [], []
                for own in shingle_sets(texts):
                    order = classes.value[(own >> np.uint64(64 - COUNTER_BITS)).astype(np.int64)]
                    n = len(own)
                    sizes.append(n)
                    digests.append(hashlib.blake2b(own.tobytes(), digest_size=16).digest())
                    rare.append(int(np.count_nonzero(order == 0)))
                    marks.append(parity_marks(own))
                    # The order is the frequency class and then the code itself.
                    own = np.sort(order << np.uint64(58) | own >> np.uint64(6))
                    codes.append(own[:n - (percent * n + 99) // 100 + 1 if n else 0])
                yield pa.RecordBatch.from_arrays(
                    [batch.column(0).slice(texts.first, texts.rows), pa.array(sizes, pa.int64()),
                     pa.array(digests, pa.binary()), pa.array(rare, pa.int64()),
                     lists(np.concatenate(codes).view(np.int64), np.array([len(x) for x in codes])),
                     lists(np.concatenate(marks), np.full(texts.rows, MARKS // 64))], names)

    return docs.select(key, text).mapInArrow(
        work, f"id {kind}, n long, digest binary, rare long, codes array<long>, marks array<long>")


def _whole_sets(docs: DataFrame, key: str, text: str, wanted: DataFrame) -> DataFrame:
    """All shingle codes of the documents whose ``id`` is wanted, and marks as long as the set needs.

    Texts are not shuffled.
    """
    kind = docs.schema[key].dataType.simpleString()
    table = bit_table(wanted.select(F.xxhash64("id").alias("code")), "code")

    def work(batches):
        for batch in batches:
            batch = batch.filter(pa.array(in_table(table, batch.column(2).to_numpy())))
            for texts in text_slices(batch.column(1), ROW_SLICE_BYTES):
                sets = list(shingle_sets(texts))
                marks = [parity_marks(x, max(64, 1 << len(x).bit_length())) for x in sets]
                yield pa.RecordBatch.from_arrays(
                    [batch.column(0).slice(texts.first, texts.rows),
                     *(lists(np.concatenate(x).view(np.int64), np.array([len(y) for y in x])) for x in (sets, marks))],
                    ["id", "codes", "marks"])

    found = docs.select(key, text, F.xxhash64(F.col(key))).mapInArrow(work, f"id {kind}, codes array<long>, marks array<long>")
    return found.join(wanted, "id", "left_semi")


def _bounded(pairs: DataFrame, index: DataFrame) -> DataFrame:
    """Add to pairs ``a`` and ``b`` the sizes of their sets, the most shingles they can share and the marks of b."""
    first = index.select(F.col("id").alias("a"), F.col("n").alias("n_a"), F.col("marks").alias("marks_a"))
    second = index.select(F.col("id").alias("b"), F.col("n").alias("n_b"), F.col("marks").alias("marks_b"))
    return (pairs.join(first, "a").join(second, "b")
            .withColumn("most", F.least(F.floor((F.col("n_a") + F.col("n_b") - _apart("marks_a", "marks_b")) / 2),
                                        "n_a", "n_b")).drop("marks_a"))


def _enough(shared: Column, sizes: Column, percent: int) -> Column:
    """Whether sets of these sizes together are similar if they share so many shingles."""
    return shared * (100 + percent) >= percent * sizes


def _apart(first: str | Column, second: str | Column) -> Column:
    """By how many bits two marks of one length differ."""
    return F.aggregate(F.zip_with(first, second, lambda x, y: F.bit_count(x.bitwiseXOR(y))), F.lit(0),
                       lambda total, x: total + x)


def _folded(marks: str, length: Column) -> Column:
    """Marks cut to ``length``, which is their own or half of it."""
    halves = F.zip_with(F.slice(marks, F.lit(1), length), F.slice(marks, length + 1, length), lambda x, y: x.bitwiseXOR(y))
    return F.when(F.size(marks) == length, F.col(marks)).otherwise(halves)


def _with_both(pairs: DataFrame, sets: DataFrame, column: str) -> DataFrame:
    """Add a column of the sets to pairs, for ``a`` and for ``b``."""
    for side in ("a", "b"):
        pairs = pairs.join(sets.select(F.col("id").alias(side), F.col(column).alias(f"{column}_{side}")), side)
    return pairs


def _near(pairs: DataFrame, docs: DataFrame, key: str, text: str, percent: int) -> tuple[DataFrame, DataFrame]:
    """The pairs ``a`` and ``b`` that their long marks leave open, with a ``distance``, and the sets to compare."""
    spark = pairs.sparkSession
    wanted = pairs.select(F.explode(F.array("a", "b")).alias("id")).distinct()
    sets = materialize(spark, _whole_sets(docs, key, text, materialize(spark, wanted, "compared-ids")), "compared-sets")
    # Similar sets have sizes, and so marks, that differ at most by a factor of two.
    length = F.least(F.size("marks_a"), F.size("marks_b"))
    total = F.col("n_a") + F.col("n_b")
    near = (_with_both(pairs.select("a", "b", "n_a", "n_b").where(_enough(F.least("n_a", "n_b"), total, percent)), sets, "marks")
            .withColumn("apart", _apart(_folded("marks_a", length), _folded("marks_b", length)))
            .where(_enough((total - F.col("apart")) / 2, total, percent))
            .select("a", "b", "n_a", "n_b", (F.col("apart") / total).alias("distance")))
    return materialize(spark, near, "near-pairs"), sets


def _shared(pairs: DataFrame, sets: DataFrame) -> DataFrame:
    """Add the exact number of shingles that the sets ``a`` and ``b`` of each pair share."""
    return (_with_both(pairs, sets, "codes").withColumn("shared", F.size(F.array_intersect("codes_a", "codes_b")))
            .drop("codes_a", "codes_b"))


def _closest(pairs: DataFrame) -> DataFrame:
    """For each set the pair with the least distance."""
    ends = pairs.select(F.explode(F.array("a", "b")).alias("id"), F.struct("distance", *pairs.drop("distance").columns).alias("pair"))
    return ends.groupBy("id").agg(F.min("pair").alias("pair")).select("pair.*").distinct()


def _open_pairs(known: DataFrame, components: DataFrame, percent: int) -> DataFrame:
    """The pairs ``a`` and ``b`` of sets with one leader that may be similar and are in different components.

    Sets linked to the leader need no more; the others may be linked to any.
    A set that another leader has connected to its family isn't compared within it.
    """
    known = (known.join(components.select(F.col("node").alias("b"), F.col("component").alias("in_b")), "b", "left")
             .withColumn("in_b", F.coalesce("in_b", "b")))
    x, y = known.where("not linked").alias("x"), known.alias("y")
    most = F.least("x.most", "y.most") + F.least(F.col("x.n_b") - F.col("x.least"), F.col("y.n_b") - F.col("y.least"))
    total = F.col("x.n_b") + F.col("y.n_b")
    pairs = x.join(y, (F.col("x.a") == F.col("y.a")) & (F.col("x.in_b") != F.col("y.in_b"))
                   & (F.col("y.linked") | (F.col("x.b") < F.col("y.b"))) & (F.col("x.front") | F.col("y.front"))
                   & _enough(F.least(most, "x.n_b", "y.n_b"), total, percent)
                   & _enough((total - _apart("x.marks_b", "y.marks_b")) / 2, total, percent))
    return pairs.select(F.col("x.b").alias("a"), F.col("y.b").alias("b"), F.col("x.n_b").alias("n_a"),
                        F.col("y.n_b").alias("n_b")).distinct()


def similar_documents(docs: DataFrame, key: str = "doc_id", text: str = "text", percent: int = PERCENT) -> DataFrame:
    """For each document the size of its shingle set and its component of links.

    Words are compared in lower case (A to Z only). Two documents are linked
    when their sets share at least ``percent`` of all shingles of both. A
    component is named by its smallest key. Null and empty texts, and texts
    of white space, have an empty set and are linked with nothing. Returns the
    key, ``n_shingles`` and ``component_id``, one row per input row; keys
    should be unique. Other columns are not used.
    """
    spark = docs.sparkSession
    classes = spark.sparkContext.broadcast(frequency_classes(shingle_counts(docs, text)))
    index = materialize(spark, _index(docs, key, text, classes, percent), "shingle-index")
    copies = materialize(spark, index.where("n > 0").groupBy("digest").agg(F.min("id").alias("first")), "set-copies")
    same = index.where("n > 0").select("id", "digest").join(copies, "digest").where("id != first").select("id", "first")
    same = materialize(spark, same, "same-sets")

    # The place of the first shared shingle bounds the overlap, and so the size of a larger partner.
    reach = F.floor((100 + percent) * (F.col("n") - F.col("place")) / percent) - F.col("n")
    entries = (index.where("n > 0").join(same.select("id"), "id", "left_anti")
               .select("id", "n", "rare", F.posexplode("codes").alias("place", "code"))
               .select("code", "id", "n", "rare", reach.alias("reach")))
    by_size = Window.partitionBy("code").orderBy("n", "id")
    before = by_size.rowsBetween(Window.unboundedPreceding, -1)
    blocks = (entries.withColumn("cut", F.coalesce(F.col("n") > F.max("reach").over(before), F.lit(False)).cast("int"))
              .withColumn("block", F.sum("cut").over(by_size.rowsBetween(Window.unboundedPreceding, 0))))
    ranked = Window.partitionBy("code", "block").orderBy("rare", "id").rowsBetween(Window.unboundedPreceding, 0)
    led = blocks.withColumn("leader", F.first("id").over(ranked)).where("id != leader")
    led = (led.groupBy(F.col("leader").alias("a"), F.col("id").alias("b"))
           .agg(F.max(F.col("reach") >= F.col("n")).alias("front")))
    led = materialize(spark, _bounded(led, index), "led-sets")

    def enough(shared, sizes=F.col("n_a") + F.col("n_b")):
        return _enough(shared, sizes, percent)

    exact = _shared(*_near(led.where(enough(F.col("most"))), docs, key, text, percent)).select("a", "b", "shared")
    known = materialize(spark, led.join(exact, ["a", "b"], "left").withColumns({
        "linked": F.coalesce(enough(F.col("shared")), F.lit(False)), "most": F.coalesce("shared", "most"),
        "least": F.coalesce("shared", F.lit(0))}), "led-overlaps")

    begun = materialize(spark, connected_components(known.where("linked").select("a", "b")), "led-components")
    pairs = materialize(spark, _open_pairs(known, begun, percent), "open-pairs")
    near, sets = _near(pairs, docs, key, text, percent)

    # The closest partner of each set comes first. Most other pairs are then in one component already.
    closest = materialize(spark, _shared(_closest(near), sets), "closest-pairs")
    links = begun.select(F.col("component").alias("a"), F.col("node").alias("b")).unionByName(
        closest.where(enough(F.col("shared"))).select("a", "b"))
    found = connected_components(links.unionByName(same.select(F.col("first").alias("a"), F.col("id").alias("b"))))
    rest = near.join(closest, ["a", "b"], "left_anti")
    for side in ("a", "b"):
        rest = (rest.join(found.select(F.col("node").alias(side), F.col("component").alias(f"in_{side}")), side, "left")
                .withColumn(f"in_{side}", F.coalesce(f"in_{side}", side)))
    rest = _shared(rest.where("in_a != in_b"), sets).where(enough(F.col("shared")))
    joined = connected_components(rest.select("in_a", "in_b")).select(
        F.col("node").alias("part"), F.col("component").alias("whole"))

    return (index.select("id", F.col("n").alias("n_shingles")).join(found, F.col("id") == F.col("node"), "left")
            .withColumn("part", F.coalesce("component", "id")).join(joined, "part", "left")
            .select(F.col("id").alias(key), "n_shingles", F.coalesce("whole", "part").alias("component_id")))


def keep_one_of_each(docs: DataFrame, key: str = "doc_id", text: str = "text") -> DataFrame:
    """The documents without those that are linked, directly or not, with a smaller key."""
    dropped = similar_documents(docs, key, text).where(F.col(key) != F.col("component_id")).select(key)
    return docs.join(dropped, key, "left_anti").select(docs.columns)

"""Grouping words that are spelling variants of a much more frequent word.

Two words are near if one inserted, deleted or replaced character turns one
into the other. The near pairs of a vocabulary are the paths of a composed
machine: the acceptor of the vocabulary, a transducer that makes exactly one
edit, and the acceptor again. It is never built whole. An edit leaves one half
of a word as it is, so the machine falls apart into blocks: one for every
state that reading such a half leads to, from the front or from the back. Each
block has a small minimal acceptor of what is left of its words, and one task
enumerates the pairs that it accepts.
"""

from __future__ import annotations

import re
from collections import Counter
from collections.abc import Iterator

import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from stokehold.llm.flat import text_slices
from stokehold.sources.store import materialize

WORDS = re.compile("[A-Za-zÀ-ÿ]+")
WORDS_IN_MEMORY = 200_000
BLOCK_WORDS = 20_000
OPEN_LETTERS = 200


def word_counts(docs: DataFrame, text: str = "text") -> DataFrame:
    """How often each word occurs in all whole texts: ``word`` and ``n``.

    A word is a run of Latin letters (ASCII and U+00C0 to U+00FF) with A to Z
    in lower case. Null texts have none. Tasks add up what they find before
    anything is shuffled, with a bounded number of words in memory.
    """
    def rows(counts: Counter) -> pa.RecordBatch:
        return pa.RecordBatch.from_arrays([pa.array(list(counts), pa.string()), pa.array(list(counts.values()), pa.int64())],
                                          ["word", "n"])

    def work(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        counts: Counter[str] = Counter()
        for batch in batches:
            for texts in text_slices(batch.column(0)):
                # Rows are cut by a byte that no word holds, so the slice is read as one text.
                cuts = texts.offsets.tolist()
                data = texts.data.tobytes()
                joined = b"\n".join(data[a:b] for a, b in zip(cuts, cuts[1:]))
                counts.update(WORDS.findall(joined.lower().decode()))
                if len(counts) > WORDS_IN_MEMORY:
                    yield rows(counts)
                    counts.clear()
        yield rows(counts)

    return docs.select(text).mapInArrow(work, "word string, n long").groupBy("word").agg(F.sum("n").alias("n"))


class Acceptor:
    """Minimal acceptors of word lists that share their states.

    A state is the number of a distinct set of endings: whether the word may
    end here, and the next state for each character. Equal sets are one state.
    """

    def __init__(self):
        self.states: dict[tuple, int] = {}
        self.arcs: list[dict[str, int]] = []
        self.final: list[bool] = []
        self.shared: dict[tuple[int, int], list[str]] = {}
        self.nothing = self.build([])

    def build(self, words: list[str], depth: int = 0) -> int:
        """The state that accepts what is left of sorted, distinct words after ``depth`` characters."""
        final = bool(words) and len(words[0]) == depth
        arcs, start = {}, int(final)
        while start < len(words):
            letter, stop = words[start][depth], start + 1
            while stop < len(words) and words[stop][depth] == letter:
                stop += 1
            arcs[letter] = self.build(words[start:stop], depth + 1)
            start = stop
        found = self.states.setdefault((final, *arcs.items()), len(self.arcs))
        if found == len(self.arcs):
            self.arcs.append(arcs)
            self.final.append(final)
        return found

    def common(self, a: int, b: int) -> list[str]:
        """The endings that two states both accept; computed once for each pair of states."""
        found = self.shared.get((a, b))
        if found is None:
            found = [""] if self.final[a] and self.final[b] else []
            theirs = self.arcs[b]
            for letter, state in self.arcs[a].items():
                if letter in theirs:
                    found += [letter + end for end in self.common(state, theirs[letter])]
            self.shared[a, b] = found
        return found

    def one_edit(self, short: int, long: int, read: str = "") -> Iterator[tuple[str, str]]:
        """Pairs that one edit apart: two words of ``short``, or one of ``short`` and one of ``long``.

        The words of ``long`` have one character more. Both sides have read the
        same characters so far; the edit comes next or later. Among equal
        characters, an inserted one counts as the last, so that no pair is
        found twice.
        """
        arcs = sorted(self.arcs[short].items())
        for i, (a, after_a) in enumerate(arcs):
            for b, after_b in arcs[i + 1:]:
                for end in self.common(after_a, after_b):
                    yield read + a + end, read + b + end
        theirs = self.arcs[long]
        for b, after_b in theirs.items():
            for end in self.common(short, after_b):
                if not end.startswith(b):
                    yield read + end, read + b + end
        for a, after_a in arcs:
            yield from self.one_edit(after_a, theirs.get(a, self.nothing), read + a)


def _halves(blocks: DataFrame) -> DataFrame:
    """Cut the open part of every word in half; words that share a half are in one block.

    ``size`` is the length of the open part of a block's shorter words. The
    front half of a longer word is as long as that of a shorter one, and so is
    the back half.
    """
    half = F.floor(F.col("size") / 2).cast("int")
    kept = F.col("size") - half
    length = F.char_length("open")
    front = F.struct(F.concat_ws("\u0000", "block", F.lit("front"), F.col("size").cast("string"), F.substring("open", F.lit(1), half)).alias("block"),
                     F.substring("open", half + 1, length).alias("open"), kept.alias("size"))
    back = F.struct(F.concat_ws("\u0000", "block", F.lit("back"), F.col("size").cast("string"), F.substring("open", length - kept + 1, kept)).alias("block"),
                    F.substring("open", F.lit(1), length - kept).alias("open"), half.alias("size"))
    return blocks.select("word", "n", F.explode(F.array(front, back)).alias("_")).select("word", "n", "_.*")


def near_words(words: DataFrame, most: int = BLOCK_WORDS) -> DataFrame:
    """All ordered pairs of near words: ``word``, ``near`` and ``near_n``, the count of ``near``.

    ``words`` has distinct words and their counts ``n``. Every word meets its
    near ones of the same length, one character less and one more. A block of
    more than ``most`` words, or of very long ones, is cut again in the same
    way, so no task holds more than that, however many words share a half.
    """
    spark = words.sparkSession
    length = F.char_length("word")
    blocks = words.where(length > 0).select(
        "word", "n", F.lit("").alias("block"), F.col("word").alias("open"),
        F.explode(F.array(length, length - 1)).alias("size"))
    ready = []
    while True:
        blocks = materialize(spark, _halves(blocks), "word-blocks")
        large = (blocks.where("size > 1").groupBy("block", "size").count()
                 .where((F.col("count") > most) | (F.col("size") > OPEN_LETTERS)).select("block"))
        large = materialize(spark, large, "large-blocks")
        if large.isEmpty():
            ready.append(blocks)
            break
        ready.append(blocks.join(large, "block", "left_anti"))
        blocks = blocks.join(large, "block", "left_semi")

    def pairs(rows: list[tuple]) -> Iterator[tuple[str, str, int]]:
        size = rows[0][2]
        short = {open_: (word, n) for _, open_, _, word, n in rows if len(open_) == size}
        long = {open_: (word, n) for _, open_, _, word, n in rows if len(open_) > size}
        if short and len(rows) > 1:
            machine = Acceptor()
            found = machine.one_edit(machine.build(sorted(short)), machine.build(sorted(long)))
            for a, b in found:
                (a, a_n), (b, b_n) = short[a], short.get(b) or long[b]
                yield a, b, b_n
                yield b, a, a_n

    def batch_of(found: list[tuple]) -> pa.RecordBatch:
        columns = list(zip(*found)) or [(), (), ()]
        return pa.RecordBatch.from_arrays([pa.array(c, t) for c, t in zip(columns, (pa.string(), pa.string(), pa.int64()))],
                                          ["word", "near", "near_n"])

    def work(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        rows, found = [], []
        for batch in batches:
            for row in zip(*(column.to_pylist() for column in batch.columns)):
                if rows and rows[0][0] != row[0]:
                    found.extend(pairs(rows))
                    rows = []
                    if len(found) > WORDS_IN_MEMORY:
                        yield batch_of(found)
                        found = []
                rows.append(row)
        if rows:
            found.extend(pairs(rows))
        yield batch_of(found)

    found = [part.select("block", "open", "size", "word", "n").repartition("block").sortWithinPartitions("block")
             .mapInArrow(work, "word string, near string, near_n long") for part in ready]
    every = found[0]
    for part in found[1:]:
        every = every.unionByName(part)
    # A character inserted between the halves is found from both sides.
    return every.distinct()


def frequent_words(docs: DataFrame, text: str = "text", letters: int = 6, times: int = 5) -> DataFrame:
    """The words of all texts that have at least ``letters`` letters and occur at least ``times`` times."""
    return word_counts(docs, text).where((F.char_length("word") >= letters) & (F.col("n") >= times))


def variant_groups(words: DataFrame, times: int = 5, most: int = BLOCK_WORDS) -> DataFrame:
    """For each word, the word that it is likely a misspelling of.

    ``words`` has distinct words and their counts ``n``. Returns ``word``,
    ``n``, ``form``, ``root``, ``n_near`` and ``form_n``. The form is the near
    word with the largest count, of equal ones the first in code-point order,
    if it is at least ``times`` as frequent; else null. The root is where the
    forms lead from word to word, or the word itself. Counts grow along the
    forms, so they never lead in a circle and are few. Without words the
    result is empty.
    """
    spark = words.sparkSession
    words = materialize(spark, words.select("word", "n"), "words")
    near = near_words(words, most).groupBy("word").agg(
        F.count("*").alias("n_near"), F.min(F.struct((-F.col("near_n")).alias("less"), "near")).alias("best"))
    likely = -F.col("best.less") >= F.col("n") * times
    rows = words.join(near, "word", "left").select(
        "word", "n", F.when(likely, F.col("best.near")).alias("form"), F.coalesce("n_near", F.lit(0)).cast("long").alias("n_near"),
        F.when(likely, -F.col("best.less")).alias("form_n"))
    rows = materialize(spark, rows, "word-forms")
    forms = rows.where("form is not null").select("word", F.col("form").alias("root"))
    while True:  # every round doubles the steps taken
        forms = materialize(spark, forms, "word-roots")
        further = forms.select(F.col("word").alias("root"), F.col("root").alias("_further"))
        joined = forms.join(further, "root", "left")
        if joined.where("_further is not null").isEmpty():
            break
        forms = joined.select("word", F.coalesce("_further", "root").alias("root"))
    return rows.join(forms, "word", "left").select(
        "word", "n", "form", F.coalesce("root", "word").alias("root"), "n_near", "form_n")

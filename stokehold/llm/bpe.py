"""Byte-pair encoding and decoding of whole texts.

The encoder gives exactly the merges of byte-pair encoding without replaying
them. An Aho-Corasick automaton finds the longest vocabulary entry at every
byte of a word; the encoder takes it, checks that merging would keep the
border to the token before it, and otherwise steps back to the next shorter
entry. Each byte position is ruled out at most once, so the time is linear.
Decoding copies the bytes of each token out of one buffer by an offset table.
"""

from __future__ import annotations

import json
from collections.abc import Iterable
from functools import lru_cache
from itertools import chain

import ahocorasick
import numpy as np
import pyarrow as pa
import regex
from pyspark.sql import DataFrame

from stokehold.llm.flat import Texts, add_columns, lists, ragged
from stokehold.llm.unit_cache import UnitCache

# The split rule of byte-level vocabularies, as published with their files.
# White space is spelled out: the property White_Space, without the separators U+001C to U+001F.
WORDS = regex.compile(
    r"'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\p{White_Space}\p{L}\p{N}]+"
    r"|\p{White_Space}+(?!\P{White_Space})|\p{White_Space}+")
# A space begins a new word unless white space stands on both sides of it.
JOINED_SPACE = regex.compile(r"\p{White_Space} (?:\p{White_Space}|$)")
MAX_KNOWN_PAIRS = 600_000


def byte_characters() -> dict[str, int]:
    """The character that stands for each byte in byte-level vocabulary files.

    Printable Latin-1 characters stand for themselves, the other bytes for
    the characters from U+0100 on.
    """
    plain = [*range(0x21, 0x7F), *range(0xA1, 0xAD), *range(0xAE, 0x100)]
    others = [b for b in range(256) if b not in plain]
    return {chr(b): b for b in plain} | {chr(256 + i): b for i, b in enumerate(others)}


class BytePairCodec:
    """Encoder and decoder of one byte-level vocabulary file (``tokenizers`` JSON)."""

    def __init__(self, path: str):
        with open(path, encoding="utf-8") as f:
            spec = json.load(f)
        byte_of = byte_characters()
        vocab = spec["model"]["vocab"]
        self.special = {t["content"]: t["id"] for t in spec["added_tokens"]}
        size = max([*vocab.values(), *self.special.values()]) + 1
        self.tokens = [b""] * size
        for text, i in vocab.items():
            self.tokens[i] = text.encode() if text in self.special else bytes(byte_of[c] for c in text)
        for text, i in self.special.items():
            self.tokens[i] = text.encode()
        self.lengths = [len(t) for t in self.tokens]
        self.size = size
        self.rank = [-1] * size
        self.halves = [(i, i) for i in range(size)]
        self.merge_rank = {}
        for rank, pair in enumerate(spec["model"]["merges"]):
            left, right = pair.split(" ") if isinstance(pair, str) else pair
            a, b, whole = vocab[left], vocab[right], vocab[left + right]
            self.merge_rank[a * size + b] = rank
            self.rank[whole], self.halves[whole] = rank, (a, b)
        usable = {self.tokens[i]: i for i in vocab.values() if self.tokens[i].decode("latin-1") not in self.special}
        self.automaton = ahocorasick.Automaton()
        for token, i in usable.items():
            self.automaton.add_word(token.decode("latin-1"), i)
        self.automaton.make_automaton()
        self.shorter = [-1] * size
        for token, i in usable.items():
            self.shorter[i] = next((usable[token[:n]] for n in range(len(token) - 1, 0, -1) if token[:n] in usable), -1)
        self.fits: dict[int, bool] = {}
        self.split_special = regex.compile(
            "(" + "|".join(map(regex.escape, sorted(self.special, key=len, reverse=True))) + ")") if self.special else None
        self.blob = np.frombuffer(b"".join(self.tokens), np.uint8)
        self.sizes = np.array(self.lengths, np.int64)
        self.starts = np.cumsum(self.sizes) - self.sizes
        self.known = UnitCache(self._learn)

    def _learn(self, unit) -> Iterable[int]:
        """Encode a unit: a string follows a space, a tuple holds plain text or a special id."""
        if isinstance(unit, tuple) and isinstance(unit[0], int):
            return unit
        text = unit[0] if isinstance(unit, tuple) else " " + unit
        words = WORDS.findall(text)
        if words == [text]:
            return self.encode_word(text.encode())
        return chain.from_iterable([self.known.ids_of(w[1:] if w[0] == " " else (w,)) for w in words])

    def compatible(self, left: int, right: int) -> bool:
        """Whether merging the bytes of two tokens keeps the border between them.

        Undoes the merges of both tokens from the last to the first. The border
        is lost if the parts that touch it would have merged before the merge
        just undone; of equal merges, the one further left comes first.
        """
        key = left * self.size + right
        known = self.fits.get(key)
        if known is not None:
            return known
        before = len(self.merge_rank)
        a, b, kept = left, right, True
        while True:
            rank = self.merge_rank.get(a * self.size + b)
            if rank is not None and rank < before:
                kept = False
                break
            if self.rank[a] > self.rank[b]:
                before, a = self.rank[a], self.halves[a][1]
            elif self.rank[b] >= 0:
                before, b = self.rank[b] + 1, self.halves[b][0]
            else:
                break
        if len(self.fits) > MAX_KNOWN_PAIRS:
            self.fits.clear()
        self.fits[key] = kept
        return kept

    def encode_word(self, word: bytes) -> list[int]:
        """Token ids of one word by longest matches and backtracking."""
        n, lengths, fits, size = len(word), self.lengths, self.fits, self.size
        longest = [-1] * n
        for end, token in self.automaton.iter(word.decode("latin-1")):
            longest[end + 1 - lengths[token]] = token  # later ends are longer matches
        if not n or lengths[longest[0]] == n:
            return longest[:1]
        out: list[int] = []
        closed = set()
        at, token = 0, longest[0]
        while at < n:
            while token >= 0:
                if at + lengths[token] not in closed:
                    if not out:
                        break
                    fit = fits.get(out[-1] * size + token)
                    if self.compatible(out[-1], token) if fit is None else fit:
                        break
                token = self.shorter[token]
            if token >= 0:
                out.append(token)
                at += lengths[token]
                token = longest[at] if at < n else -1
            else:
                closed.add(at)
                token = out.pop()
                at -= lengths[token]
                token = self.shorter[token]
        return out

    def units(self, text: str) -> list:
        """Cut a text into units whose tokens don't depend on their neighbours.

        Most texts are cut at every space, which is far quicker than finding
        each word; units repeat, so the split rule runs once for each of them.
        """
        if self.split_special is not None and self.split_special.search(text):
            parts = self.split_special.split(text)
            return list(chain.from_iterable([(self.special[p],)] if i % 2 else self.units(p)
                                            for i, p in enumerate(parts)))
        if JOINED_SPACE.search(text):
            return [(word,) for word in WORDS.findall(text)]
        units = text.split(" ")
        units[0] = (units[0],)
        return units

    def encode(self, texts: list[str]) -> tuple[np.ndarray, np.ndarray]:
        """Token ids of all texts in a row, and the number of tokens of each text."""
        return self.known.texts(map(self.units, texts))

    def decode(self, ids: np.ndarray, counts: np.ndarray) -> list[str]:
        """The texts of consecutive runs of token ids; bytes that are no UTF-8 become U+FFFD."""
        sizes = self.sizes[ids]
        data = self.blob[ragged(self.starts[ids], sizes)].tobytes() if len(ids) else b""
        upto = np.concatenate([[0], np.cumsum(sizes)])
        borders = upto[np.concatenate([[0], np.cumsum(counts)]).astype(np.int64)].tolist()
        return [data[a:b].decode("utf-8", "replace") for a, b in zip(borders, borders[1:])]


@lru_cache(maxsize=2)
def load_codec(path: str) -> BytePairCodec:
    """The codec of a vocabulary file, built once in each Python worker."""
    return BytePairCodec(path)


def texts_of(texts: Texts) -> list[str]:
    """The rows of a slice as Python strings."""
    data, cuts = texts.data.tobytes(), texts.offsets.tolist()
    return [data[a:b].decode() for a, b in zip(cuts, cuts[1:])]


def encode_texts(docs: DataFrame, vocabulary: str, text: str = "text", ids: str = "token_ids") -> DataFrame:
    """Add the token ids of each whole text as an array column.

    ``vocabulary`` is the path of a byte-level vocabulary file that every
    worker can read. Special tokens in a text get their own id; none is added.
    A null or empty text gives an empty array. Other columns are passed on; a
    column already named ``ids`` is replaced.
    """
    def compute(texts: Texts) -> list[pa.Array]:
        return [lists(*load_codec(vocabulary).encode(texts_of(texts)))]

    return add_columns(docs, text, f"{ids} array<int>", compute)


def decode_ids(encoded: DataFrame, vocabulary: str, ids: str = "token_ids", text: str = "decoded") -> DataFrame:
    """Add the text of each array of token ids, special tokens included.

    A null array gives an empty text, as does an empty one. A column already
    named ``text`` is replaced.
    """
    from pyspark.sql import types as T

    keep = [i for i, c in enumerate(encoded.columns) if c.lower() != text.lower()]
    schema = T.StructType([*(encoded.schema[i] for i in keep), T.StructField(text, T.StringType())])
    at, names = encoded.columns.index(ids), schema.names

    def work(batches):
        for batch in batches:
            for first in range(0, batch.num_rows, 512):
                rows = batch.slice(first, 512)
                column = rows.column(at)
                counts = column.value_lengths().fill_null(0).to_numpy(zero_copy_only=False)
                values = column.flatten().to_numpy(zero_copy_only=False)
                decoded = load_codec(vocabulary).decode(values, counts)
                yield pa.RecordBatch.from_arrays(
                    [*(rows.column(i) for i in keep), pa.array(decoded, pa.string())], names)

    return encoded.mapInArrow(work, schema)

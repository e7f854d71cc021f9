"""Byte-pair encoding of many words at once, in numpy.

All words go through their merges side by side: each round does the next merge
of every word that still has one. Few Python steps are needed for each slice of
text, also when most of its words were never seen before.
"""

from __future__ import annotations

from functools import lru_cache

import numpy as np
import regex

from stokehold.llm.bpe import BytePairCodec, load_codec
from stokehold.llm.flat import ragged

WIDTHS = (4, 8, 12, 16, 24, 32)  # words of similar length share a table; longer ones are encoded one by one
NEVER = np.iinfo(np.int32).max
KINDS = regex.compile(r"(\p{L})|(\p{N})|(\p{White_Space})")  # what the split rule tells apart; others are 0
SPACE, UNKNOWN = 3, 4


class WordMerges:
    """The merges of one vocabulary, as tables."""

    def __init__(self, codec: BytePairCodec):
        self.codec = codec
        left, right = np.divmod(np.fromiter(codec.merge_rank, np.int64, len(codec.merge_rank)), codec.size)
        rank, pair = np.fromiter(codec.merge_rank.values(), np.int32, len(left)), self._pair(left, right)
        # An open hash table, at least three quarters empty: a pair lies in the first free slot from its own on.
        self.bits = max(len(pair), 1).bit_length() + 2
        self.pairs, self.ranks = np.full(1 << self.bits, -1), np.full(1 << self.bits, NEVER, np.int32)
        self.whole, slot = np.zeros(len(pair), np.int32), self._slot(pair)
        while len(pair):
            free = self.pairs[slot] < 0
            self.pairs[slot[free]] = pair[free]
            stays = self.pairs[slot] == pair
            self.ranks[slot[stays]] = rank[stays]
            pair, rank, slot = pair[~stays], rank[~stays], (slot[~stays] + 1) % len(self.pairs)
        made = np.flatnonzero(np.array(codec.rank) >= 0)
        self.whole[np.array(codec.rank)[made]] = made
        self.byte = np.full(256, -1, np.int32)
        for token in codec.automaton.values():
            if codec.lengths[token] == 1:
                self.byte[codec.tokens[token][0]] = token
        self.kinds = np.full(0x110000, UNKNOWN, np.uint8)

    def _pair(self, left: np.ndarray, right: np.ndarray) -> np.ndarray:
        """A number for two neighbours; with an id of -1 it is one that no merge has."""
        return left.astype(np.int64) * (self.codec.size + 1) + right + 1

    def _slot(self, pair: np.ndarray) -> np.ndarray:
        return (pair.view(np.uint64) * np.uint64(0x9E3779B97F4A7C15) >> np.uint64(64 - self.bits)).view(np.int64)

    def _rank(self, left: np.ndarray, right: np.ndarray) -> np.ndarray:
        """When two neighbours merge."""
        pair = self._pair(left, right)
        slot = self._slot(pair)
        found = self.pairs[slot]
        other = np.flatnonzero((found != pair) & (found >= 0))
        while len(other):
            slot[other] = (slot[other] + 1) % len(self.pairs)
            found = self.pairs[slot[other]]
            other = other[(found != pair[other]) & (found >= 0)]
        return self.ranks[slot]

    def _merge(self, data: np.ndarray, start: np.ndarray, size: np.ndarray, width: int) -> tuple[np.ndarray, np.ndarray]:
        """Token ids and their numbers for words of at most ``width`` bytes."""
        rows, none = len(start), len(start) * width
        place = np.arange(width)
        inside = place < size[:, None]
        ids = np.full(none + 1, -1, np.int32)  # the last place stands before and after all words
        ids[:-1][inside.ravel()] = self.byte[data[ragged(start, size)]]
        at = np.arange(none).reshape(rows, width)
        after = np.append(np.where(place + 1 < size[:, None], at + 1, none).ravel(), none)
        before = np.append(np.where(place > 0, at - 1, none).ravel(), none)
        rank = self._rank(ids, ids[after])
        table, open_ = rank[:-1].reshape(rows, width), np.arange(rows)
        while len(open_):
            own = table[open_]
            column = own.argmin(1)
            least = own[np.arange(len(own)), column]
            more = least < NEVER
            open_ = open_[more]
            here = open_ * width + column[more]
            gone = after[here]
            ids[here], ids[gone], rank[gone] = self.whole[least[more]], -1, NEVER
            follows, leads = after[gone], before[here]
            after[here], before[follows] = follows, here
            rank[here] = self._rank(ids[here], ids[follows])
            rank[leads] = self._rank(ids[leads], ids[here])
        ids = ids[:-1].reshape(rows, width)
        return ids[ids >= 0], (ids >= 0).sum(1)

    def _byte_kinds(self, data: np.ndarray) -> np.ndarray:
        """The kind of the character that each byte belongs to."""
        characters = np.frombuffer(data.tobytes().decode().encode("utf-32-le"), np.uint32)
        for new in np.unique(characters[self.kinds[characters] == UNKNOWN]).tolist():
            found = KINDS.match(chr(new))
            self.kinds[new] = found.lastindex if found else 0
        return self.kinds[characters][np.cumsum((data & 0xC0) != 0x80) - 1]

    def encode(self, data: np.ndarray, start: np.ndarray, end: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """Token ids of words, given as byte ranges without spaces, and how many each has.

        Each word is encoded as it is after a space.
        """
        if not len(start):
            return np.zeros(0, np.int32), np.zeros(0, np.int64)
        size = end - start + 1
        first = np.cumsum(size) - size
        spaced = np.full(size.sum(), 0x20, np.uint8)
        spaced[ragged(first + 1, size - 1)] = data[ragged(start, size - 1)]
        kind = self._byte_kinds(spaced)
        kind[first] = kind[first + 1]
        # Runs of one kind are encoded apart. Apostrophes and rare white space follow further rules.
        single = np.logical_or.reduceat((spaced == 0x27) | (kind == SPACE), first)
        begins = np.diff(kind, prepend=kind[:1]) != 0
        begins[ragged(first[single], size[single])] = False
        begins[first] = True
        piece = np.flatnonzero(begins)
        sizes = np.diff(piece, append=len(spaced))
        word = np.searchsorted(first, piece, "right") - 1
        alone = single[word] | (sizes > WIDTHS[-1])
        found, counts = [], np.zeros(len(piece), np.int64)
        for low, width in zip((0, *WIDTHS), WIDTHS):
            rows = np.flatnonzero((sizes > low) & (sizes <= width) & ~alone)
            ids, counts[rows] = self._merge(spaced, piece[rows], sizes[rows], width)
            found.append((rows, ids))
        rows = np.flatnonzero(alone)
        texts = [spaced[a:a + n].tobytes().decode() for a, n in zip(piece[rows].tolist(), sizes[rows].tolist())]
        ids, counts[rows] = self.codec.known.texts((text[1:] if text[0] == " " else (text,),) for text in texts)
        found.append((rows, ids))
        out, at = np.empty(counts.sum(), np.int32), np.cumsum(counts) - counts
        for rows, ids in found:
            out[ragged(at[rows], counts[rows])] = ids
        return out, np.add.reduceat(counts, np.flatnonzero(np.diff(word, prepend=-1)))


@lru_cache(maxsize=2)
def load_merges(path: str) -> WordMerges:
    """The merges of a vocabulary file, as tables built once in each Python worker."""
    return WordMerges(load_codec(path))

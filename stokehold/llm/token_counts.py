"""Token counts of the sections of documents, from one encoding of the whole.

A text is encoded once, so its tokens are those a model would see. The
character spans of the tokens are then joined with the spans of the sections.
A token that crosses a border belongs to the section that holds most of its
characters, and on a tie to the first of them.
"""

from __future__ import annotations

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from stokehold.llm.bpe import load_codec, texts_of
from stokehold.llm.flat import Texts, add_columns, lists


def owners(starts: np.ndarray, ends: np.ndarray, borders: np.ndarray) -> np.ndarray:
    """The section of each token; section i reaches from ``borders[i]`` to ``borders[i + 1]``."""
    first = np.searchsorted(borders, starts, "right") - 1
    last = np.searchsorted(borders, ends - 1, "right") - 1
    for i in np.flatnonzero(first != last):
        cut = np.clip(borders[first[i]:last[i] + 2], starts[i], ends[i])
        first[i] += int(np.argmax(np.diff(cut)))
    return first


def line_tokens(docs: DataFrame, vocabulary: str, key: str = "doc_id", text: str = "text") -> DataFrame:
    """One row per line of each text: its span in characters and its tokens.

    Returns the key, ``section`` (from 0), ``begins`` and ``ends`` (characters,
    the line break included) and ``n_tokens``. The tokens of a document's
    lines add up to those of the whole text. Null and empty texts have one
    empty line without tokens. Repeated keys give rows for each of their
    texts; other columns are not used.
    """
    def compute(texts: Texts) -> list[pa.Array]:
        codec = load_codec(vocabulary)
        ids, counts = codec.encode(texts_of(texts))
        # Tokens cover the bytes without gaps, so both spans are places in one row of characters. A
        # token begins in the character that holds its first byte.
        upto = np.concatenate([[0], np.cumsum((texts.data & 0xC0) != 0x80)])
        token_ends = np.cumsum(codec.sizes[ids])
        starts, ends = upto[token_ends - codec.sizes[ids] + 1] - 1, upto[token_ends]
        breaks = np.flatnonzero(texts.data == 10) + 1
        breaks = breaks[~np.isin(breaks, texts.offsets)]  # a last line break opens no further line
        row = np.searchsorted(texts.offsets, breaks, "right") - 1
        lines = np.bincount(row, minlength=texts.rows) + 1
        filled = np.diff(texts.offsets) > 0
        borders = np.concatenate([np.sort(np.concatenate([texts.offsets[:-1][filled], breaks])), texts.offsets[-1:]])
        borders = upto[borders.astype(np.int64)]
        own = np.bincount(owners(starts, ends, borders), minlength=len(borders) - 1) if len(ids) else np.zeros(0, int)
        out = np.zeros((int(lines.sum()), 3), np.int64)
        use = np.repeat(filled, lines)
        shift = np.repeat(upto[texts.offsets[:-1]], lines)[use]
        out[use] = np.stack([borders[:-1] - shift, borders[1:] - shift, own[:len(borders) - 1]], axis=1)
        return [lists(out[:, i], lines) for i in range(3)]

    found = add_columns(docs.select(key, text), text, "begins array<long>, ends array<long>, n_tokens array<long>", compute)
    return (found.select(key, F.posexplode(F.arrays_zip("begins", "ends", "n_tokens")).alias("section", "line"))
            .select(key, "section", "line.begins", "line.ends", "line.n_tokens"))

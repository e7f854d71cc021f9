"""Token ids in files that give any token without decoding its neighbours.

The ids of a file are directly addressable codes. Each id is split into
chunks of bits. The lowest chunk of every id lies in the first level; a bitmap
says which ids go on, and only those have a chunk in the next level. The
number of set bits before a place, which a rank directory gives for every 512
bits, is the id's place in the next level. So token i is read with a few small
reads, however long the file is. The chunk widths are those that make a file
smallest, found from how many bits its ids need.

A file holds whole documents in the order of their keys: the keys, the place
where each document begins, and the levels.
"""

from __future__ import annotations

import json
import os
import uuid
from collections.abc import Iterable, Iterator
from functools import lru_cache
from unicodedata import is_normalized

import numpy as np
import pyarrow as pa
from pyspark import TaskContext
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from stokehold.llm.bpe import byte_characters
from stokehold.llm.flat import Texts, text_slices
from stokehold.llm.unit_cache import UnitCache
from stokehold.session import fresh_dir
from stokehold.sources.store import materialize
from stokehold.sources.writers import filesystem

MAGIC = b"tokens01"
SIGNS = tuple(".,;:!?")
# A to Z in lower case, tab to carriage return as spaces.
PLAIN_BYTES = bytes(32 if 9 <= b <= 13 else b for b in range(256)).lower()
RANK_BITS = 512
BLOCK_IDS = 1 << 20
FILE_IDS = 1 << 24
WORD_CACHE_BYTES = 160 << 20
PARTITION_BYTES = 256 << 20


def chunk_widths(needing: list[int]) -> list[int]:
    """Chunk widths, lowest first, that take the fewest bits.

    ``needing[b]`` counts the ids that need more than b bits; the first entry
    counts all ids. Every level but the last has one bit more for each id.
    """
    top = max([b + 1 for b, n in enumerate(needing) if b and n], default=1)
    best = {top: (0, [])}
    for low in range(top - 1, -1, -1):
        best[low] = min((needing[low] * (high - low + (high < top)) + best[high][0], [high - low, *best[high][1]])
                        for high in range(low + 1, top + 1))
    return best[0][1]


def pack(values: np.ndarray, width: int) -> bytes:
    """The low ``width`` bits of each value, one after the other."""
    parts = []
    for at in range(0, len(values), BLOCK_IDS):  # a block ends on a whole byte
        block = values[at:at + BLOCK_IDS].astype("<u4").view(np.uint8).reshape(-1, 4)
        bits = np.unpackbits(block[:, :(width + 7) // 8], axis=1, bitorder="little")[:, :width]
        parts.append(np.packbits(bits, bitorder="little").tobytes())
    return b"".join(parts)


def unpack(data: bytes, first_bit: int, count: int, width: int) -> np.ndarray:
    """``count`` values of ``width`` bits that begin at a bit of ``data``."""
    bits = np.unpackbits(np.frombuffer(data, np.uint8), bitorder="little")[first_bit:first_bit + count * width]
    values = np.zeros((count, 4), np.uint8)
    packed = np.packbits(bits.reshape(count, width), axis=1, bitorder="little")
    values[:, :packed.shape[1]] = packed
    return values.view("<u4").ravel()


def encode_file(keys: list[int | None], sizes: np.ndarray, ids: np.ndarray) -> bytes:
    """A file of documents: their keys, their numbers of ids and all ids in a row."""
    highest = np.floor(np.log2(np.maximum(ids, 1))).astype(np.int64) + 1  # bits that each id needs, 1 at least
    needing = len(ids) - np.cumsum(np.bincount(highest, minlength=33))
    widths = chunk_widths([len(ids), *needing[1:].tolist()])
    sections = [np.array([k or 0 for k in keys], "<i8").tobytes(), np.packbits([k is None for k in keys]).tobytes(),
                np.concatenate([[0], np.cumsum(sizes)]).astype("<i8").tobytes()]
    left = ids.astype(np.uint32)
    for level, width in enumerate(widths):
        sections.append(pack(left, width))
        if level < len(widths) - 1:
            left = left >> np.uint32(width)
            longer = left > 0
            ranks = np.add.reduceat(longer, np.arange(0, len(longer), RANK_BITS), dtype=np.int64)
            sections += [np.packbits(longer, bitorder="little").tobytes(),
                         np.concatenate([[0], np.cumsum(ranks)]).astype("<i8").tobytes()]
            left = left[longer]
    head = json.dumps({"documents": len(keys), "ids": len(ids), "widths": widths,
                       "sections": [len(s) for s in sections]}).encode()
    return b"".join([MAGIC, len(head).to_bytes(8, "little"), head, *sections])


class TokenFile:
    """Random access to one file; every call reads only the bytes that it needs."""

    def __init__(self, path: str):
        fs, path = filesystem(path)
        self.file = fs.open_input_file(path)
        start = self.file.read_at(16, 0)
        if start[:8] != MAGIC:
            raise ValueError(f"not a token file: {path}")
        size = int.from_bytes(start[8:], "little")
        head = json.loads(self.file.read_at(size, 16))
        self.documents, self.ids, self.widths = head["documents"], head["ids"], head["widths"]
        self.at = np.concatenate([[0], np.cumsum(head["sections"])]) + 16 + size

    def _array(self, section: int, kind: str, start: int, stop: int) -> np.ndarray:
        """Places ``start`` to ``stop`` of a section that holds numbers."""
        size = np.dtype(kind).itemsize
        return np.frombuffer(self.file.read_at((stop - start) * size, int(self.at[section]) + start * size), kind)

    def _bits(self, section: int, start: int, count: int, width: int) -> np.ndarray:
        """``count`` values of ``width`` bits from place ``start`` of a section on."""
        first, last = start * width // 8, -(-(start + count) * width // 8)
        return unpack(self.file.read_at(last - first, int(self.at[section]) + first), start * width - first * 8, count, width)

    def keys(self) -> list[int | None]:
        """The keys of all documents in order."""
        keys = self._array(0, "<i8", 0, self.documents).tolist()
        missing = np.unpackbits(self._array(1, "u1", 0, -(-self.documents // 8)))
        return [None if m else k for k, m in zip(keys, missing)]

    def borders(self) -> np.ndarray:
        """Where each document begins, and the end of the last."""
        return self._array(2, "<i8", 0, self.documents + 1)

    def tokens(self, start: int, stop: int) -> np.ndarray:
        """The ids from place ``start`` to ``stop``."""
        return self._level(0, start, stop)

    def _level(self, level: int, start: int, stop: int) -> np.ndarray:
        section, width = 3 + 3 * level, self.widths[level]
        values = self._bits(section, start, stop - start, width) if stop > start else np.zeros(0, np.uint32)
        if level < len(self.widths) - 1 and len(values):
            block = start // RANK_BITS
            before = start - block * RANK_BITS
            bits = self._bits(section + 1, block * RANK_BITS, before + len(values), 1).astype(bool)
            first = int(self._array(section + 2, "<i8", block, block + 1)[0]) + int(np.count_nonzero(bits[:before]))
            longer = bits[before:]
            upper = self._level(level + 1, first, first + int(np.count_nonzero(longer)))
            values[longer] |= upper << np.uint32(width)
        return values


class WordEncoder:
    """Encoder for a vocabulary that ignores case and white space and keeps letters apart from signs.

    Such texts can be lower-cased and cut at every space, and a sign after a
    letter or digit can be cut off. Pieces seen before are not encoded
    again, and plain words need no more than the merges.
    """

    def __init__(self, vocabulary: str):
        os.environ["TOKENIZERS_PARALLELISM"] = "false"  # Spark already runs one task on each core
        from tokenizers import Tokenizer

        self.library = Tokenizer.from_file(vocabulary)
        self.library.no_padding()
        self.library.no_truncation()
        self.model = self.library.model
        self.special = [t.content.lower().encode() for t in self.library.get_added_tokens_decoder().values()]
        self.character = {byte: character for character, byte in byte_characters().items()}
        self.known = UnitCache(self._encode, WORD_CACHE_BYTES)

    def _encode(self, piece: str) -> Iterable[int]:
        if piece.isalpha() and piece == piece.lower() and is_normalized("NFC", piece):
            if not piece.isascii():
                piece = piece.encode().decode("latin-1").translate(self.character)
            return [token.id for token in self.model.tokenize(piece)]
        if piece[-1:] in SIGNS and piece[-2:-1].isalnum():
            return self.known.ids_of(piece[:-1]) + self.known.ids_of(piece[-1])
        return self.library.encode(piece, add_special_tokens=False).ids

    def _pieces(self, text: bytes) -> list[str]:
        plain = text.translate(PLAIN_BYTES)
        # Special tokens are matched in the case they are written in.
        return (text if any(s in plain for s in self.special) else plain).decode().split(" ")

    def encode(self, texts: Texts) -> tuple[np.ndarray, np.ndarray]:
        """Token ids of all texts in a row, and the number of tokens of each text."""
        data, cuts = texts.data.tobytes(), texts.offsets.tolist()
        return self.known.texts(self._pieces(data[a:b]) for a, b in zip(cuts, cuts[1:]))


@lru_cache(maxsize=2)
def load_encoder(vocabulary: str) -> WordEncoder:
    """The encoder of a vocabulary file, built once in each Python worker."""
    return WordEncoder(vocabulary)


def write_token_files(docs: DataFrame, vocabulary: str, end_id: int, folder: str | None = None,
                      key: str = "doc_id", text: str = "text", file_ids: int = FILE_IDS) -> DataFrame:
    """Encode whole texts and write them as token files in ascending order of their keys.

    ``vocabulary`` names a file of the tokenizers library of the kind that
    ``WordEncoder`` takes. Each document ends with ``end_id``; a null or empty text is that id
    alone. Null keys come first, rows of an equal key in any order. Returns one
    row per file: ``path``, ``documents``, ``n_ids`` and ``start``, the number
    of ids in all files before it. Without documents there are no files.

    Rows are dealt by ranges of keys. A task closes a file once it holds
    ``file_ids`` ids, so its memory is bounded by that and the longest text. A
    task that runs again writes files of new names; only files in the result count.
    """
    spark = docs.sparkSession
    root = folder or fresh_dir(spark, "token-files")
    rows = docs.select(F.col(key).cast("long").alias("key"), F.col(text).alias("text"))
    size = rows.agg(F.sum(F.octet_length("text"))).first()[0] or 0
    parts = max(int(spark.conf.get("spark.sql.shuffle.partitions")), size // PARTITION_BYTES)

    def work(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        part, number = TaskContext.get().partitionId(), 0
        keys, sizes, ids = [], [], []

        def close() -> pa.RecordBatch:
            fs, base = filesystem(root)
            name = f"{part:06d}-{number:04d}-{uuid.uuid4().hex[:8]}.tokens"
            fs.create_dir(base, recursive=True)
            with fs.open_output_stream(f"{base}/{name}") as out:
                out.write(encode_file(keys, np.concatenate(sizes), np.concatenate(ids)))
            return pa.RecordBatch.from_pydict({
                "part": [part], "number": [number], "path": [f"{root}/{name}"],
                "documents": [len(keys)], "n_ids": [sum(map(len, ids))]})

        for batch in batches:
            for texts in text_slices(batch.column(1)):
                found, counts = load_encoder(vocabulary).encode(texts)
                keys += batch.column(0)[texts.first:texts.first + texts.rows].to_pylist()
                ids.append(np.insert(found, np.cumsum(counts), end_id))
                sizes.append(counts + 1)
                if sum(map(len, ids)) >= file_ids:
                    yield close()
                    number, keys, sizes, ids = number + 1, [], [], []
        if keys:
            yield close()

    files = (rows.repartitionByRange(parts, "key").sortWithinPartitions("key")
             .mapInArrow(work, "part long, number long, path string, documents long, n_ids long"))
    files = materialize(spark, files, "token-file-list")
    upto = F.sum("n_ids").over(Window.orderBy("part", "number"))  # one row per file
    return materialize(spark, files.select("path", "documents", "n_ids", (upto - F.col("n_ids")).alias("start")), "token-file-starts")


def read_token_files(files: DataFrame, key: str = "doc_id", block_ids: int = BLOCK_IDS) -> DataFrame:
    """The documents of token files: the key, ``start``, ``n_tokens`` and ``ids``.

    ``files`` is what ``write_token_files`` returned. ``start`` counts the ids
    of all documents before; ``ids`` holds little-endian 32-bit numbers, as
    ``numpy.frombuffer(ids, "<u4")`` reads them. About ``block_ids`` ids are in
    memory at a time, or one document.
    """
    def work(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for path, start in zip(batch.column(0).to_pylist(), batch.column(1).to_pylist()):
                file = TokenFile(path)
                keys, borders = file.keys(), file.borders()
                first = 0
                while first < len(keys):
                    last = max(int(np.searchsorted(borders, borders[first] + block_ids, "right")) - 1, first + 1)
                    last = min(last, len(keys))
                    data = file.tokens(int(borders[first]), int(borders[last])).astype("<u4").tobytes()
                    cuts = ((borders[first:last + 1] - borders[first]) * 4).tolist()
                    yield pa.RecordBatch.from_arrays([
                        pa.array(keys[first:last], pa.int64()), pa.array(borders[first:last] + start),
                        pa.array(np.diff(borders[first:last + 1])),
                        pa.array([data[a:b] for a, b in zip(cuts, cuts[1:])], pa.binary())],
                        [key, "start", "n_tokens", "ids"])
                    first = last

    spread = files.select("path", "start").repartition(max(files.count(), 1), "path")
    return spread.mapInArrow(work, f"`{key}` long, start long, n_tokens long, ids binary")

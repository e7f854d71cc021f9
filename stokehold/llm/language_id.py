"""Language identification by error-correcting output codes.

Each language has a codeword. For every bit a binary classifier over hashed
byte trigrams predicts whether the text's language has that bit set. Decoding
sums, for every codeword, the loss of the predicted bits, weighted by how well
each classifier separates the training texts, and takes the codeword with the
least loss. A wrong bit or two leaves the right codeword nearest; two
codewords that are almost as near mark the text as ambiguous.
"""

from __future__ import annotations

from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from stokehold.llm.flat import Texts, add_columns, lower_ascii, text_slices

TRAINING_TEXTS = 8192
BITS = 15
BUCKETS = 1 << 16
BLOCK = 1 << 19
SHARPNESS = 6.0
UNKNOWN = "und"
FARTHEST = 0.15
LEAST_STRENGTH = 0.5
LEAST_TRIGRAMS = 10


class LanguageModel(NamedTuple):
    """Languages, their codewords (1 or -1), bit weights and classifier weights by trigram.

    ``known`` marks the trigrams of the training texts; ``strength`` is the mean
    size of the weights over all of them.
    """

    languages: list[str]
    codes: np.ndarray
    trust: np.ndarray
    weights: np.ndarray
    known: np.ndarray
    strength: float


def trigrams(texts: Texts) -> tuple[np.ndarray, np.ndarray]:
    """Bucket and row of every byte trigram that holds a letter byte; other bytes count as spaces."""
    data = lower_ascii(texts.data)
    letters = ((data >= 97) & (data <= 122)) | (data >= 128)
    data = np.where(letters, data, 32).astype(np.uint32)
    count = max(len(data) - 2, 0)
    row = np.repeat(np.arange(texts.rows), np.diff(texts.offsets))
    use = (row[:count] == row[2:]) & (letters[:count] | letters[1:count + 1] | letters[2:])
    codes = (data[:count] << 16 | data[1:count + 1] << 8 | data[2:])[use] * np.uint32(0x9E3779B1)
    return codes >> np.uint32(16), row[:count][use]


def codewords(count: int, bits: int = BITS) -> np.ndarray:
    """Codewords of 1 and -1, far apart: the best of many random choices, always the same ones."""
    rng = np.random.default_rng(0)
    tries = [rng.integers(0, 2, (count, bits)) * 2 - 1 for _ in range(500)]
    return max(tries, key=lambda c: (-np.max(c @ c.T - 2 * bits * np.eye(count)), np.count_nonzero(np.ptp(c, axis=0))))


def train(labelled: DataFrame, text: str = "text", language: str = "lang", key: str = "doc_id",
          most: int = TRAINING_TEXTS) -> LanguageModel:
    """Fit the bit classifiers on about ``most`` texts, chosen by a hash of the key.

    Rows without text or language are left out. Only trigram counts of each
    language reach the driver.
    """
    labelled = labelled.where(F.col(text).isNotNull() & F.col(language).isNotNull())
    share = min(1.0, most / max(labelled.count(), 1))
    chosen = labelled.where(F.pmod(F.xxhash64(key), F.lit(1 << 20)) < int(share * (1 << 20)) + 1)

    def work(batches):
        counts: dict[str, np.ndarray] = {}
        for batch in batches:
            names = np.array(batch.column(1).to_pylist(), object)
            for texts in text_slices(batch.column(0), BLOCK):
                codes, row = trigrams(texts)
                own = names[texts.first:texts.first + texts.rows][row]
                for name in set(own.tolist()):
                    found = np.bincount(codes[own == name], minlength=BUCKETS)
                    counts[name] = counts.get(name, 0) + found
        yield pa.RecordBatch.from_arrays([pa.array(list(counts), pa.string()),
                                          pa.array([c.tolist() for c in counts.values()], pa.list_(pa.int64()))],
                                         ["language", "counts"])

    parts = chosen.select(text, language).coalesce(16).mapInArrow(work, "language string, counts array<long>")
    counts: dict[str, np.ndarray] = {}
    for r in parts.toLocalIterator():
        counts[r.language] = counts.get(r.language, 0) + np.array(r.counts)
    languages = sorted(counts)
    if not languages:
        return LanguageModel([], np.zeros((0, BITS)), np.ones(BITS), np.zeros((BUCKETS, BITS), np.float32),
                             np.zeros(BUCKETS, bool), 0.0)
    shares = np.array([(counts[x] + 0.5) / (counts[x].sum() + 0.5 * BUCKETS) for x in languages])
    codes = codewords(len(languages))
    ones, zeros = (codes > 0).T.astype(float), (codes < 0).T.astype(float)
    mean = [(side @ shares + 1e-12) / np.maximum(side.sum(1, keepdims=True), 1) for side in (ones, zeros)]
    weights = np.clip(np.log(mean[0]) - np.log(mean[1]), -4, 4)
    split = (ones.sum(1) > 0) & (zeros.sum(1) > 0)  # a bit that is the same for all languages tells nothing
    weights[~split] = 0
    trust = np.where(split, np.min(np.abs(shares @ weights.T), axis=0), 0)
    trust = trust / trust.sum() if trust.sum() else np.full(BITS, 1 / BITS)
    every = sum(counts.values())
    strength = float(every @ np.abs(weights).mean(axis=0) / max(every.sum(), 1))
    return LanguageModel(languages, codes, trust, weights.T.astype(np.float32), every > 0, strength)


def bit_margins(model: LanguageModel, texts: Texts, codes: np.ndarray, row: np.ndarray) -> np.ndarray:
    """The mean weight of each text's trigrams for every bit."""
    sums = np.zeros((texts.rows, BITS))
    for at in range(0, len(codes), BLOCK):
        rows = row[at:at + BLOCK]
        first = np.flatnonzero(np.diff(rows, prepend=-1))
        sums[rows[first]] += np.add.reduceat(model.weights[codes[at:at + BLOCK]], first, axis=0)
    return sums / np.maximum(np.bincount(row, minlength=texts.rows), 1)[:, None]


def codeword_losses(model: LanguageModel, margins: np.ndarray) -> np.ndarray:
    """How far each text's bits lie from every codeword: 0 is near, ln 2 is what no evidence gives."""
    return np.log1p(np.exp(-SHARPNESS * margins[:, None, :] * model.codes)) @ model.trust


def in_no_language(model: LanguageModel, margins: np.ndarray, codes: np.ndarray, row: np.ndarray,
                   farthest: float, least_strength: float) -> np.ndarray:
    """Which texts are far from every codeword and don't mix known languages either.

    A mixture lies between codewords, but its trigrams weigh about as much as
    those of the training texts. Trigrams that no training text holds are no
    evidence: their weights only tell how much text each language had.
    """
    count = np.bincount(row, minlength=len(margins))
    new = np.bincount(row, ~model.known[codes], len(margins)) / np.maximum(count, 1)
    if not model.known.all():
        margins = margins - new[:, None] * model.weights[np.argmin(model.known)]
    size = np.where(model.known, np.abs(model.weights).mean(axis=1), 0)
    weak = np.bincount(row, size[codes], len(margins)) < least_strength * model.strength * count
    return (count >= LEAST_TRIGRAMS) & weak & (codeword_losses(model, margins).min(axis=1) > farthest)


def identify(docs: DataFrame, model: LanguageModel, text: str = "text", prefix: str = "",
             farthest: float = FARTHEST, least_strength: float = LEAST_STRENGTH) -> DataFrame:
    """Add ``lang_pred``, ``score`` (0 to 1), ``ambiguous`` and ``foreign`` for each whole text.

    A null text, or one without any letter, is ``und`` with score 0, as is
    every text if the model knows no language. Texts of equal distance to two
    codewords get the first language in order and are marked ambiguous.
    Foreign texts are in none of the languages: they are further than
    ``farthest`` from every codeword, and their trigrams weigh less than
    ``least_strength`` times what those of the training texts do. Texts of fewer
    than ten trigrams are never called foreign. The added names begin with
    ``prefix``; existing columns of these names are replaced.
    """
    shared = docs.sparkSession.sparkContext.broadcast(model)
    language, score, ambiguous, foreign = (prefix + c for c in ("lang_pred", "score", "ambiguous", "foreign"))

    def compute(texts: Texts) -> list[pa.Array]:
        known = shared.value
        if not known.languages:
            return [pa.array([UNKNOWN] * texts.rows), pa.array(np.zeros(texts.rows)), pa.array([True] * texts.rows),
                    pa.array([False] * texts.rows)]
        codes, row = trigrams(texts)
        margins = bit_margins(known, texts, codes, row)
        losses = codeword_losses(known, margins)
        near = np.exp(2 * (losses.min(axis=1, keepdims=True) - losses))
        sure = near.max(axis=1) / near.sum(axis=1)
        return [pa.array(np.array(known.languages, object)[losses.argmin(axis=1)]), pa.array(sure), pa.array(sure < 0.6),
                pa.array(in_no_language(known, margins, codes, row, farthest, least_strength))]

    found = add_columns(docs, text, f"`{language}` string, `{score}` double, `{ambiguous}` boolean, `{foreign}` boolean", compute)
    letters = F.coalesce(F.col(text).rlike(r"\p{L}"), F.lit(False))
    own = lambda name: F.col(f"`{name}`")
    return found.withColumns({
        language: F.when(letters, own(language)).otherwise(UNKNOWN),
        score: F.when(letters, own(score)).otherwise(0.0),
        ambiguous: F.when(letters, own(ambiguous)).otherwise(True)})


def keep_identified(docs: DataFrame, labelled: DataFrame, text: str = "text",
                    farthest: float = FARTHEST, least_strength: float = LEAST_STRENGTH) -> DataFrame:
    """The documents that :func:`identify` finds in the labelled languages, with their columns as they came.

    Texts without a letter go, null ones included, and so do foreign texts, such
    as random letters or another script. Texts that mix known languages stay.
    Without labels there is nothing to compare, and all texts with letters stay.
    """
    model = train(labelled)
    if not model.languages:
        return docs.where(F.col(text).rlike(r"\p{L}"))
    prefix = max(docs.columns, key=len) + "_"  # longer than any name, so no column begins with it
    found = identify(docs, model, text, prefix, farthest, least_strength)
    kept = found.where((F.col(f"`{prefix}lang_pred`") != UNKNOWN) & ~F.col(f"`{prefix}foreign`"))
    return kept.select(*(F.col(f"`{c}`") for c in docs.columns))

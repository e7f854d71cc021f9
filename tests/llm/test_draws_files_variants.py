"""Weighted draws, token files and spelling variants against brute-force versions.

All texts are made up for the tests, with nulls, repeats, odd characters and very long words.
"""

import collections
import hashlib
import math
import os
import random
import re
from zlib import crc32

import numpy as np
import pytest

from stokehold.llm import importance_sampling, spelling_variants, token_files

VOCABULARY = os.path.join(os.environ["TOKENIZER_DIR"], "word_bpe_49k.json")
SCHEMA = "doc_id long, text string, score string, WORD string, path string, part string, rank string"


def _texts():
    rng = random.Random(3)
    word = lambda: "".join(rng.choice("abÉß漢x") for _ in range(rng.randint(1, 3)))
    return [None, "", " \n\t", "One one's 2", *(" ".join(word() for _ in range(rng.randint(5, 60))) for _ in range(40)),
            "a b C 12 <|endoftext|>! é é", "it's  x" * 900, "one\x00two -- three", "One one's 2"]


def _documents(spark, rows):
    return spark.createDataFrame([(k, t, "s", "w", "p", "q", "r") for k, t in rows], SCHEMA).repartition(3)


@pytest.fixture(scope="module")
def rows():
    # The last rows have no key, and one key comes twice.
    texts = _texts()
    return [*enumerate(texts), (5, texts[5]), (None, "no key")]


def _runs(text, longest):
    words = re.findall("[^\x00-\x2F\x3A-\x60\x7B-\x7F]+", re.sub("[A-Z]", lambda m: m[0].lower(), text or ""))
    return len(words), [crc32(" ".join(words[i:i + n]).encode()) % 50 for n in range(1, longest + 1)
                        for i in range(len(words) - n + 1)]


@pytest.mark.parametrize("longest", [1, 3])
def test_draw_equals_brute_force(spark, rows, longest):
    target = ["one two three", None, "ab ab ab", ""]
    found = importance_sampling.draw(
        _documents(spark, rows), spark.createDataFrame([(t,) for t in target], "text string"),
        percent=30, seed=7, longest=longest, buckets=50, least_words=10)
    runs = [(k, *_runs(t, longest)) for k, t in rows]
    ours = collections.Counter(b for *_, r in runs for b in r)
    theirs = collections.Counter(b for t in target for b in _runs(t, longest)[1])
    gain = [math.floor(1000 * math.log((theirs[b] + 1) * (ours.total() + 50) / ((ours[b] + 1) * (theirs.total() + 50))))
            for b in range(50)]
    want, fit = [], []
    for key, words, r in runs:
        even = (int(hashlib.sha256(f"7:{'' if key is None else key}".encode()).hexdigest()[:8], 16) + 0.5) / 2 ** 32
        weight = sum(gain[b] for b in r) // len(r) if r else 0
        want.append([key, len(r), weight, weight + math.floor(-1000 * math.log(-math.log(even))), None])
        if words >= 10:
            fit.append(want[-1])
    fit.sort(key=lambda r: (-r[3], -1 if r[0] is None else r[0]))
    for place, row in enumerate(fit[:len(fit) * 30 // 100]):
        row[4] = place + 1
    assert sorted(map(str, map(list, found.collect()))) == sorted(map(str, want))


def test_draw_from_nothing(spark):
    empty = _documents(spark, [])
    assert importance_sampling.draw(empty, empty, percent=50, seed=1).count() == 0
    few = importance_sampling.draw(_documents(spark, [(1, "a b")]), empty, percent=100, seed=1, least_words=1)
    assert [r["rank"] for r in few.collect()] == [1]


@pytest.mark.parametrize("file_ids", [40, 1 << 20])
def test_token_files_give_back_what_the_library_encodes(spark, rows, tmp_path, file_ids):
    from tokenizers import Tokenizer
    library = Tokenizer.from_file(VOCABULARY)
    files = token_files.write_token_files(_documents(spark, rows), VOCABULARY, 2, str(tmp_path / "ids"), file_ids=file_ids)
    got = sorted(token_files.read_token_files(files, block_ids=100).collect(), key=lambda r: r.start)
    assert [r.doc_id for r in got] == sorted([k for k, _ in rows], key=lambda k: -1 if k is None else k)
    texts, at = dict(rows), 0
    for r in got:
        ids = np.frombuffer(r.ids, "<u4").tolist()
        assert ids == [*library.encode(texts[r.doc_id] or "", add_special_tokens=False).ids, 2]
        assert (r.start, r.n_tokens) == (at, len(ids))
        at += len(ids)
    assert sum(r.n_ids for r in files.collect()) == at


def test_no_documents_give_no_token_files(spark):
    files = token_files.write_token_files(_documents(spark, []), VOCABULARY, 2)
    assert token_files.read_token_files(files).collect() == []


def test_any_token_is_read_alone(tmp_path):
    rng = np.random.default_rng(1)
    ids = np.concatenate([rng.integers(0, 300, 3000), rng.integers(0, 2 ** 32, 50), [0, 2 ** 32 - 1]]).astype(np.uint32)
    path = tmp_path / "one.tokens"
    path.write_bytes(token_files.encode_file([3, None], np.array([2000, 1052]), ids))
    file = token_files.TokenFile(str(path))
    assert file.keys() == [3, None] and file.borders().tolist() == [0, 2000, 3052]
    assert all(file.tokens(i, i + 1)[0] == ids[i] for i in range(len(ids)))
    assert file.tokens(700, 3051).tolist() == ids[700:3051].tolist()
    assert sum(file.widths) == 32 and path.stat().st_size < 2 * len(ids)


def _near(a, b):
    short, long = sorted((a, b), key=len)
    if len(short) == len(long):
        return sum(x != y for x, y in zip(a, b)) == 1
    return len(long) == len(short) + 1 and any(long[:i] + long[i + 1:] == short for i in range(len(long)))


@pytest.mark.parametrize("most", [3, 20_000])
def test_variants_equal_brute_force(spark, most):
    rng = random.Random(9)
    words = {"".join(rng.choice("abé") for _ in range(rng.randint(1, 7))) for _ in range(150)}
    words |= {"a" * 900, "a" * 901, "a" * 450 + "b" + "a" * 449}  # more letters than a task can take one by one
    counts = {w: rng.choice([5, 5, 30, 200, 2000]) for w in sorted(words)}
    near = {w: [v for v in counts if v != w and _near(v, w)] for w in counts}
    form = {}
    for w in counts:
        best = min(near[w], key=lambda v: (-counts[v], v), default=None)
        form[w] = best if best and counts[best] >= 5 * counts[w] else None

    def root(w):
        return root(form[w]) if form[w] else w

    found = spelling_variants.variant_groups(spark.createDataFrame(list(counts.items()), "word string, n long"), most=most)
    assert sorted(map(tuple, found.collect())) == sorted(
        (w, n, form[w], root(w), len(near[w]), counts.get(form[w])) for w, n in counts.items())
    assert any(f and form[f] for f in form.values())


def test_words_are_counted_over_whole_texts(spark, rows):
    texts = [(k, t and t + " Straße-ÀB9straße") for k, t in rows]
    want = collections.Counter(w for _, t in texts for w in re.findall(
        "[A-Za-zÀ-ÿ]+", re.sub("[A-Z]", lambda m: m[0].lower(), t or "")))
    assert dict(map(tuple, spelling_variants.word_counts(_documents(spark, texts)).collect())) == want
    empty = spelling_variants.frequent_words(_documents(spark, []))
    assert spelling_variants.variant_groups(empty).count() == 0

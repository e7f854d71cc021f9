"""The corpus operators against brute-force versions on small rows built here.

All texts are made up for the tests, with nulls, repeats and odd characters.
"""

import collections
import os
import random
import re

import numpy as np
import pytest

from stokehold.llm import (
    bpe,
    decontamination,
    exact_dedup,
    html_text,
    jaccard_join,
    language_id,
    lm_scoring,
    sharding,
    substring_dedup,
    token_counts,
)
from stokehold.llm.suffix_array import suffix_array

VOCABULARY = os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.json")
SCHEMA = "doc_id long, text string, lang string, KEPT string"


def _texts():
    rng = random.Random(5)
    word = lambda: "".join(rng.choice("abcdeéß漢") for _ in range(rng.randint(1, 6)))
    base = [" ".join(word() for _ in range(rng.randint(20, 80))) for _ in range(12)]
    near = [re.sub(r"\S+$", "Changed", b) for b in base[:6]] + [b.replace(" ", "  \n", 3) for b in base[:3]]
    shared = " ".join(base[1].split()[:12])
    return [None, "", " \t\n", "one", "One", *base, *near, *base[:4], f"{word()} {shared} {word()}",
            "abc " * 60, "%%% 123", "<|endoftext|> it's  x", base[0] * 20]


@pytest.fixture(scope="module")
def docs(spark):
    rows = [(i, t, ["en", "fr", None][i % 3], "x") for i, t in enumerate(_texts())]
    return spark.createDataFrame(rows, SCHEMA).repartition(3)


@pytest.fixture(scope="module")
def empty(spark):
    return spark.createDataFrame([], SCHEMA)


def _lower(text):
    return re.sub("[A-Z]", lambda m: m[0].lower(), text or "")


def test_encoding_equals_the_library_and_decodes_to_the_text(docs, empty):
    from tokenizers import Tokenizer
    library = Tokenizer.from_file(VOCABULARY)
    for r in bpe.decode_ids(bpe.encode_texts(docs, VOCABULARY), VOCABULARY).collect():
        assert r.token_ids == library.encode(r.text or "", add_special_tokens=False).ids
        assert r.decoded == (r.text or "")
    assert bpe.encode_texts(empty, VOCABULARY).count() == 0


def test_shards_are_near_equal_gapless_and_keep_groups(docs, empty):
    from pyspark.sql import functions as F
    size = F.coalesce(F.octet_length("text"), F.lit(0)) + 1
    rows = sharding.assign_shards(docs.withColumn("shard", F.lit(9)), "doc_id", F.col("text"), size, 3).collect()
    assert len(rows) == len(_texts())
    groups, slots = {}, collections.defaultdict(list)
    for r in rows:
        assert groups.setdefault(r.text, r.shard) == r.shard
        slots[r.shard].append(r.slot)
    assert all(sorted(s) == list(range(len(s))) for s in slots.values())
    assert sharding.schedule({1: 5, 2: 4, 3: 3, 4: 3, 5: 3}, 2) == {1: 0, 2: 1, 3: 1, 4: 0, 5: 1}
    assert sharding.assign_shards(empty, "doc_id", F.col("text"), size, 3).count() == 0


def test_benchmark_words(spark, docs, empty):
    base = _texts()[6].split()
    items = [(7, " ".join(base[:12])), (8, "ONE"), (9, None), (10, "% 123")]
    found = decontamination.contaminated_words(docs, spark.createDataFrame(items, "item_id long, text string"))
    pattern = re.compile("[^\x00-\x2F\x3A-\x60\x7B-\x7F]+")
    windows = collections.defaultdict(set)
    for key, text in items:
        w = pattern.findall(_lower(text))
        for i in range(max(1, len(w) - 9) if w else 0):
            windows[tuple(w[i:i + 10])].add(str(key))
    got = {r.doc_id: r for r in found.collect()}
    for key, text in enumerate(_texts()):
        w = pattern.findall(_lower(text))
        hits, sources = set(), set()
        for window, keys in windows.items():
            for i in range(len(w)):
                if tuple(w[i:i + len(window)]) == window:
                    hits |= set(range(i, i + len(window)))
                    sources |= keys
        assert (got[key].n_words, got[key].n_hit, got[key].item_ids) == (len(w), len(hits), sorted(sources))
    assert decontamination.contaminated_words(docs, empty, item_key="doc_id").where("contaminated").count() == 0


def test_exact_duplicates(docs, empty):
    same = [re.sub("[\x20\x09-\x0D]+", " ", t or "") for t in _texts()]
    for share in (0.5, 0.01):
        for r in exact_dedup.duplicate_groups(docs, frequent_share=share).collect():
            own = same[r.doc_id]
            assert (r.keep_id, r.group_size) == (same.index(own), same.count(own))
    assert exact_dedup.duplicate_groups(empty).count() == 0


def test_similar_documents(docs, empty):
    sets = []
    for text in _texts():
        w = re.findall("[^\x20\x09-\x0D]+", _lower(text))
        sets.append({tuple(w[i:i + 5]) for i in range(max(1, len(w) - 4))} if w else set())
    component = list(range(len(sets)))
    for i, a in enumerate(sets):
        for j, b in enumerate(sets[:i]):
            if a and 100 * len(a & b) >= 75 * len(a | b):
                old, new = component[i], component[j]
                component = [min(old, new) if c in (old, new) else c for c in component]
    for r in jaccard_join.similar_documents(docs).collect():
        assert (r.n_shingles, r.component_id) == (len(sets[r.doc_id]), component[r.doc_id])
    assert jaccard_join.similar_documents(empty).count() == 0


def test_similar_documents_in_chains(spark):
    """Texts that drift apart step by step: most are linked to a neighbour but not to the same leading text."""
    rng = random.Random(5)
    texts = []
    for chain in range(3):
        text = [f"w{rng.randrange(500)}" for _ in range(120)]
        for _ in range(14):
            at = rng.randrange(118)
            text = [*text[:at], f"n{rng.randrange(10**6)}", *text[at + 1:]]
            texts.append(" ".join(text))
    rng.shuffle(texts)
    sets = [{tuple(t.split()[i:i + 5]) for i in range(116)} for t in texts]
    part = list(range(len(texts)))
    for i, x in enumerate(sets):
        for j, y in enumerate(sets[:i]):
            if 100 * len(x & y) >= 75 * len(x | y):
                old, new = max(part[i], part[j]), min(part[i], part[j])
                part = [new if p == old else p for p in part]
    rows = spark.createDataFrame(list(enumerate(texts)), "doc_id long, text string")
    found = {r.doc_id: r.component_id for r in jaccard_join.similar_documents(rows).collect()}
    assert found == dict(enumerate(part))


def test_sets_connected_by_another_leader_are_not_paired(spark):
    """Sets 10 to 39 are linked to set 2, and all but one of them also met set 1, which is in another family."""
    led = [(2, i, True) for i in range(10, 40)] + [(1, i, False) for i in range(10, 39)] + [(1, 50, False)]
    known = spark.createDataFrame([(a, b, 100, 90 if linked else 70, 90 if linked else 70, [0], linked, True) for a, b, linked in led],
                                  "a long, b long, n_b long, most long, least long, marks_b array<long>, linked boolean, front boolean")
    components = spark.createDataFrame([(i, 2) for i in [2, *range(10, 40)]], "node long, component long")
    pairs = {(r.a, r.b) for r in jaccard_join._open_pairs(known, components, 75).collect()}
    assert pairs == {(i, 50) for i in range(10, 39)}


def test_suffix_order():
    rng = random.Random(2)
    for _ in range(500):
        text = bytes(rng.choice(b"abc") for _ in range(rng.randint(0, 40)))
        assert suffix_array(text) == sorted(range(len(text)), key=lambda i: text[i:])


def test_repeated_strings(docs, empty):
    seen, want = set(), {}
    for key, text in enumerate(_texts()):
        data = (text or "").encode()
        gone = set()
        for i in range(len(data) - 99):
            if data[i:i + 100] in seen:
                gone |= set(range(i, i + 100))
            seen.add(data[i:i + 100])
        want[key] = bytes(b for i, b in enumerate(data) if i not in gone)
    assert {r.doc_id: bytes(r.kept) for r in substring_dedup.remove_repeats(docs).collect()} == want
    assert substring_dedup.remove_repeats(empty).count() == 0


def test_languages_of_held_out_texts(spark, docs, empty):
    rng = random.Random(3)
    parts = {"aa": ["the", "ing", "and", "er"], "bb": ["ñ", "ción", "que", "los"], "cc": ["ß", "sch", "ung", "ein"]}
    rows = [(i, " ".join("".join(rng.choices(parts[x], k=3)) for _ in range(30)), x)
            for i, x in enumerate(list(parts) * 40)]
    made = spark.createDataFrame(rows, "doc_id long, text string, lang string")
    found = language_id.identify(made.where("doc_id >= 60"), language_id.train(made.where("doc_id < 60")))
    assert found.where("lang != lang_pred or ambiguous").count() == 0
    odd = {r.doc_id: r for r in language_id.identify(docs, language_id.train(docs)).collect()}
    assert [odd[i].lang_pred for i in (0, 1, 2)] == ["und"] * 3
    assert language_id.identify(docs, language_id.train(empty)).where("lang_pred != 'und'").count() == 0


def test_words_encoded_side_by_side_equal_the_library():
    import numpy as np
    from tokenizers import Tokenizer

    from stokehold.llm.word_merges import load_merges
    rng = random.Random(7)
    letters = "abcdefghijklmnopqrstuvwxyz" * 9 + "éàß'''''1234.,;!-_ 　́Ж中\U0001f600\x1c"
    words = ["".join(rng.choices(letters, k=rng.randint(1, 14))) for _ in range(3000)]  # made up for this test
    words += ["it's", "don't!", "'s", "aaaaaaaa", "international", "x" * 50, "中" * 20]
    data = [w.encode() for w in words]
    sizes = np.array([len(d) for d in data])
    ends = np.cumsum(sizes)
    merges = load_merges(VOCABULARY)
    ids, counts = merges.encode(np.frombuffer(b"".join(data), np.uint8), ends - sizes, ends)
    library = Tokenizer.from_file(VOCABULARY)
    for word, found in zip(words, np.split(ids, np.cumsum(counts)[:-1]), strict=True):
        assert found.tolist() == library.encode(f" {word}", add_special_tokens=False).ids
    assert not len(merges.encode(np.zeros(0, np.uint8), ends[:0], ends[:0])[1])


def test_line_tokens_add_up(docs):
    from tokenizers import Tokenizer
    library = Tokenizer.from_file(VOCABULARY)
    totals = collections.Counter()
    for r in token_counts.line_tokens(docs, VOCABULARY).collect():
        totals[r.doc_id] += r.n_tokens
        assert "\n" not in (_texts()[r.doc_id] or "")[r.begins:r.ends - 1]
    for key, text in enumerate(_texts()):
        assert totals[key] == len(library.encode(text or "", add_special_tokens=False).ids)
    assert token_counts.owners(np.array([2]), np.array([7]), np.array([0, 3, 9])).tolist() == [1]


def test_scores_cover_each_token_once(docs, empty):
    from pyspark.sql import functions as F
    rows = lm_scoring.score_texts(docs, F.col("doc_id") % 4 != 0, VOCABULARY).collect()
    for r in rows:
        assert r.n_tokens == len(re.findall("[^\x20\x09-\x0D]+", _texts()[r.doc_id] or "")) + 1
        assert r.score < 0 and r.base_score < 0 and r.held_out == (r.doc_id % 4 == 0)
    assert len(rows) == len(_texts())
    assert lm_scoring.score_texts(empty, F.lit(True), VOCABULARY).count() == 0


def test_scores_tell_words_with_one_beginning_apart_by_context(spark):
    from pyspark.sql import functions as F
    rng = random.Random(6)
    pairs = list(zip("interest internal interval interview".split(), "container contents contest contact".split()))
    said = lambda turn: " ".join(f"{pairs[i][0]} {pairs[(i + turn) % 4][1]}" for i in rng.choices(range(4), k=40))
    rows = [(i, said(0)) for i in range(200)] + [(200, said(0)), (201, said(1))]
    made = spark.createDataFrame(rows, "doc_id long, text string")
    found = {r.doc_id: r for r in lm_scoring.score_texts(made, F.col("doc_id") < 200, VOCABULARY).collect()}
    assert found[200].score > found[201].score + 20


def test_base_scores_equal_counts_over_all_training_texts(docs, monkeypatch):
    from collections import Counter
    from math import log10

    from pyspark.sql import functions as F
    tokens = {i: [re.sub("[A-Z]", lambda m: m[0].lower(), w) for w in re.findall("[^\x20\x09-\x0D]+", t or "")] + [None]
              for i, t in enumerate(_texts())}
    seen = Counter(w for i, found in tokens.items() if i % 4 for w in found)
    total = seen.total()
    for sent in (lm_scoring.SENT_WORDS, 5):  # with few words sent to the tasks, most counts come from the join
        monkeypatch.setattr(lm_scoring, "SENT_WORDS", sent)
        for r in lm_scoring.score_texts(docs, F.col("doc_id") % 4 != 0, VOCABULARY).collect():
            own = tokens[r.doc_id]
            assert (r.train_tokens, r.n_known) == (total, sum(w in seen for w in own))
            expected = sum(log10((seen[w] + 0.1) / (total + 0.1 * (len(seen) + 1))) for w in own)
            assert abs(r.base_score - expected) < 1e-6 * abs(expected)


def test_probabilities_of_all_texts_add_up_to_one_at_most():
    from itertools import product

    import numpy as np

    from stokehold.llm.attention import Attention
    rng = np.random.default_rng(2)
    ids = rng.integers(1, 5, 600)
    ids[::6] = 0
    model = Attention(np.bincount(ids, minlength=5)).fit(ids, np.arange(0, 601, 6), 50)
    texts = [[*t, 0] for n in range(5) for t in product(range(1, 5), repeat=n)]  # 0 ends a text
    offsets = np.concatenate([[0], np.cumsum([len(t) for t in texts])])
    logs = np.add.reduceat(model.log_probabilities(np.concatenate(texts), offsets), offsets[:-1])
    assert 0.3 < np.exp(logs).sum() <= 1 + 1e-5


def test_every_id_has_its_own_share_of_the_next_place():
    import numpy as np

    from stokehold.llm.attention import Attention
    size = 3000
    counts = np.random.default_rng(3).zipf(1.3, size).clip(max=10_000)
    ids = np.random.default_rng(4).choice(size, 5000, p=counts / counts.sum())
    model = Attention(counts).fit(ids, np.array([0, 5000]), 30)
    texts = np.stack([np.full(size, 7), np.arange(size)], 1).ravel()
    logs = model.log_probabilities(texts, np.arange(0, 2 * size + 1, 2))[1::2]
    assert abs(np.exp(logs).sum() - 1) < 1e-3


def test_training_sample_takes_copies_one_by_one_and_parts_of_long_texts(spark):
    from pyspark.sql import functions as F
    copies = spark.range(4000).select(F.col("id").alias("key"), F.lit("one text").alias("text"))
    assert 10 < len(lm_scoring.sampled_ids(copies, VOCABULARY, 0.01)) < 100
    long = copies.limit(1).withColumn("text", F.repeat(F.lit("word "), 50_000))
    assert [len(x) for x in lm_scoring.sampled_ids(long, VOCABULARY, 1.0)] == [lm_scoring.SAMPLED_IDS]


def test_model_learns_from_every_training_text(spark):
    import numpy as np

    from stokehold.llm.attention import Attention
    own = np.arange(1000, 1060)  # each text repeats an id of its own
    rows = [(int(i), "text", np.full(30, i, np.uint16).tobytes()) for i in own]
    encoded = spark.createDataFrame(rows, "key long, text string, ids binary").repartition(3)
    size = bpe.load_codec(VOCABULARY).size + 1
    assert lm_scoring.count_ids(encoded, size)[own].tolist() == [30] * len(own)
    model = lm_scoring.train(encoded, encoded, len(rows), VOCABULARY, first_texts=1)
    moved = np.abs(model.parts["embed"] - Attention(np.zeros(size)).parts["embed"]).max(axis=1) > 0
    assert moved[own].all() and not moved[2000:].any()


def test_training_on_all_windows_meets_every_place_once(monkeypatch):
    import numpy as np

    from stokehold.llm.attention import Attention, Descent
    met = []
    monkeypatch.setattr(Descent, "step", lambda self, before, target, scored, rate: met.extend(target[scored].tolist()))
    ids, offsets = np.arange(1, 1001), np.array([0, 1, 90, 90, 1000])
    Descent(Attention(np.ones(1001))).see_all(ids, offsets, 0.01, batch=7)
    assert sorted(met) == ids.tolist()


def test_page_text_leaves_out_menus_and_adverts(spark):
    rng = random.Random(4)
    say = lambda n: " ".join(rng.choice(["water", "pump", "valve", "noise."]) for _ in range(n))
    page = lambda a: (f"<html><head><title>t</title></head><body><nav><a href=x>{say(2)}</a> <a>{say(2)}</a></nav>"
                      f"<article><h1>A &amp; B</h1><p>{a}<br>end</p><div class='ad'>{say(9)}</div></article>"
                      f"<footer>&copy; {say(4)}</footer></body></html>")
    bodies = [say(60) for _ in range(30)]
    rows = [(i, page(b), "x") for i, b in enumerate(bodies)] + [(30, None, "x"), (31, "", "x"), (32, "<p", "x")]
    pages = spark.createDataFrame(rows, "page_id long, html string, text string")
    got = {r.page_id: r.text for r in html_text.extract_text(pages, html_text.train(pages)).collect()}
    assert all(got[i] == f"A & B {b} end" for i, b in enumerate(bodies))
    assert got[30] == got[31] == ""

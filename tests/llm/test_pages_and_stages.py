"""Hand-written pages of several layouts, and the stages of the corpus pipeline on small rows.

All pages and texts are made up for the tests.
"""

import os
import random
import re

import pytest

import corpus_pipeline
from stokehold.llm import html_text, language_id, sharding

LINES = ["Warm pipes carry steam from the boiler to the hall.",
         "See <a href='/x'>the pump guide</a> before you start, and check the gauge.",
         "Close the valve slowly. Then wait ten minutes, and read the pressure again."]
PARAGRAPHS = "".join(f"<p>{line}</p>" for line in LINES)
MENU = "<ul><li><a href='/'>Home</a><li><a href='/news'>News</a></ul>"
LAYOUTS = {
    "article": f"<nav>{MENU}</nav><article>{PARAGRAPHS}</article><footer>(c) 2026</footer>",
    "plain div": f"<header><b>Site</b></header><div id=content>{PARAGRAPHS}</div><aside>{MENU}</aside>",
    "table": f"<nav>{MENU}</nav><main><p>{LINES[0]}</p><table><tr><td>{LINES[1]}<tr><td>{LINES[2]}</table></main>",
    "quotes": f"<nav title=don't>{MENU}</nav><article title=don't><p title='a > b'>{PARAGRAPHS[3:]}</article><footer>it's legal</footer>",
    "comments by name": f"<main>{PARAGRAPHS}</main><div class=comments><p>Nice text, thanks!</p></div>",
    "comments by heading": f"<article>{PARAGRAPHS}</article><section><h2>Comments</h2><p>Great work!</p><p>I do not agree.</p></section>",
}


@pytest.mark.parametrize("marked", [True, False])
def test_layouts_give_exactly_their_article(spark, data_root, marked):
    pages = spark.read.parquet(os.path.join(data_root, "sf0.001", "pages.parquet")).select("page_id", "html")
    if not marked:
        pages = pages.selectExpr("page_id", "regexp_replace(html, '(</?)(article|main)', '$1div') AS html")
    trees = html_text.train(pages)
    want = re.sub("<[^>]*>", "", " ".join(LINES))
    for name, body in LAYOUTS.items():
        assert html_text.main_text(f"<html><body>{body}</body></html>", trees) == want, name
    assert html_text.extract_text(pages.limit(0), trees).count() == 0


SCHEMA = "doc_id long, text string, lang string, source string, score string, item string"


def _rows():
    rng = random.Random(2)
    words = {"en": "the boiler and pump were checked with new valves today".split(),
             "de": "der Kessel und die Pumpe wurden heute mit neuen Ventilen geprüft".split()}
    texts = [(" ".join(rng.choices(words[lang], k=40)), lang) for lang in ("en", "de") * 15]
    return [(i, text, lang, "s", f"score {i}", "item") for i, (text, lang) in enumerate(texts)]


@pytest.fixture
def folder(spark, tmp_path):
    item = " ".join(_rows()[3][1].split()[:12])
    spark.createDataFrame([(1, item), (2, None)], "item_id long, text string").write.parquet(str(tmp_path / "benchmark.parquet"))
    return str(tmp_path)


def test_language_stage_drops_far_texts_and_changes_no_column(spark, folder):
    odd = [(100, None), (101, ""), (102, "12 %%"), (103, "Привет, насос и котёл проверены сегодня"), (104, "ab")]
    rows = [*_rows(), *[(k, t, None, None, None, None) for k, t in odd]]
    docs = spark.createDataFrame(rows, SCHEMA)
    kept = corpus_pipeline.identify_language(spark, docs, folder)
    assert kept.columns == docs.columns
    assert sorted(map(tuple, kept.collect())) == sorted(r for r in rows if r[0] not in (100, 101, 102, 103))
    assert language_id.keep_identified(docs, docs.limit(0)).count() == len(rows) - 3


def test_language_stage_keeps_what_lies_near_a_codeword(spark):
    rows = _rows()
    quoting = rows[1][1] + " Привет, насос и котёл проверены сегодня" * 9  # German, with a long quotation
    mixed = rows[0][1] + " " + rows[1][1]
    junk = "qzx wvkj xqpz jjvw kxqz " * 9
    docs = spark.createDataFrame([*rows, (50, quoting, *rows[1][2:]), (51, mixed, *rows[1][2:]), (52, junk, *rows[1][2:])], SCHEMA)
    labelled = docs.where("doc_id < 50")
    found = {r["doc_id"]: r for r in language_id.identify(docs, language_id.train(labelled)).collect()}
    assert found[50]["lang_pred"] == "de" and [found[i]["foreign"] for i in (50, 51, 52)] == [False, False, True]
    assert {r["doc_id"] for r in language_id.keep_identified(docs, labelled).collect()} == {r[0] for r in rows} | {50, 51}


def test_each_stage_keeps_one_of_each_and_clean_documents(spark, folder):
    rows = _rows()
    near = (50, rows[0][1] + " extra", *rows[0][2:])
    docs = spark.createDataFrame([*rows, (40, *rows[5][1:]), near, (60, None, None, None, None, None)], SCHEMA)
    ids = lambda df: {r["doc_id"] for r in df.collect()}
    every = {r[0] for r in rows}
    assert ids(corpus_pipeline.drop_exact_copies(spark, docs, folder)) == every | {50, 60}
    assert len(ids(corpus_pipeline.drop_near_copies(spark, docs, folder)) & {0, 50}) == 1
    assert ids(corpus_pipeline.drop_benchmark_texts(spark, docs, folder)) == (every | {40, 50, 60}) - {3}
    encoded = corpus_pipeline.encode(spark, docs, folder).collect()
    assert len(encoded) == docs.count() and all(r["round_trip"] for r in encoded)
    for _, stage in corpus_pipeline.STAGES:
        assert stage(spark, docs.limit(0), folder).count() == 0


def test_no_task_of_a_stage_needs_two_python_workers(spark, folder):
    docs = spark.createDataFrame(_rows(), SCHEMA)
    plan = corpus_pipeline.encode(spark, docs, folder)._jdf.queryExecution().executedPlan().toString()
    assert plan.count("MapInArrow") == 1


def test_the_pipeline_applies_all_stages(spark, folder):
    rows = _rows()
    spark.createDataFrame([*rows, (40, *rows[5][1:])], SCHEMA).write.parquet(f"{folder}/documents.parquet")
    assert {r["doc_id"] for r in corpus_pipeline.run(spark, folder).collect()} == {r[0] for r in rows} - {3}


def test_shards_keep_every_column(spark):
    docs = spark.createDataFrame(_rows(), SCHEMA)
    sharded = sharding.assign_shards(docs, "doc_id", docs.text, docs.doc_id, 3)
    assert {r["item"] for r in sharded.collect()} == {"item"}
    loads = [r["n"] for r in sharded.groupBy("shard").agg({"doc_id": "sum"}).toDF("shard", "n").collect()]
    assert max(loads) - min(loads) <= 29

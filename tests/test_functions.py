"""Column expressions against their Python definitions."""

import base64

import pytest
from hypothesis import given, settings
from hypothesis import strategies as st

from stokehold.functions import text

SPACES = [chr(c) for c in (0x9, 0xA, 0xD, 0x1C, 0x20, 0xA0, 0x2028, 0x3000)]


def _one(spark, expr, value, schema):
    return spark.createDataFrame([(value,)], schema).select(expr.alias("r")).first()["r"]


@settings(max_examples=5, deadline=None)
@given(st.lists(st.lists(st.text(alphabet=st.sampled_from(SPACES + list("ab 한　")), max_size=8),
                         min_size=1, max_size=5), min_size=1, max_size=40))
def test_strip_cells_equals_str_strip(spark, examples):
    df = spark.createDataFrame([(i, c) for i, c in enumerate(examples)], "i int, v array<string>")
    got = {r["i"]: r["r"] for r in df.select("i", text.strip_cells("v").alias("r")).collect()}
    assert [got[i] for i in range(len(examples))] == [[c.strip() for c in cells] for cells in examples]
    once = df.select(text.strip_cells("v").alias("v"))
    assert once.select(text.strip_cells("v").alias("v")).collect() == once.collect()


def test_strip_keeps_inner_text_and_nulls(spark):
    got = _one(spark, text.strip_cells("v"), [" a\tb ", None, " 　"], "v array<string>")
    assert got == ["a\tb", None, ""]


@pytest.mark.parametrize("headers,expected", [
    (["a", "b", "a", "a"], ["a", "b", "a_2", "a_3"]),
    (["a", "a", "a_2"], ["a", "a_2", "a_2"]),
    (["", ""], ["", "_2"]),
    (["A", "a"], ["A", "a"]),
    (["x"], ["x"]),
])
def test_unique_headers(spark, headers, expected):
    assert _one(spark, text.unique_headers("v"), headers, "v array<string>") == expected


def test_title_key_folds_only_ascii(spark):
    assert _one(spark, text.title_key("v"), " Pump ÄB 급수 ", "v string") == "pump Äb 급수"


@pytest.mark.parametrize("headers,collides", [
    (["a", "a_2", "b"], False), (["Action", "action"], True), (["ID", "x"], True), (["a"], False),
])
def test_header_collision(spark, headers, collides):
    assert _one(spark, text.has_header_collision("v"), headers, "v array<string>") is collides

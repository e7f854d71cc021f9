"""Reviews before a change, and the playbook, on small tables made up for the tests."""

import collections
import os
import random

import pytest

from stokehold.operators import playbook
from stokehold.operators import sheets as S
from stokehold.operators.changes import changed_cells, changed_contents
from tests import sheet_model as M

CATALOG = "table_name string, table_ord long, headers array<string>"
ROWS = "table_name string, id long, cells array<string>"
BLANK = {"kind": "blank", "value": None}


@pytest.mark.parametrize("dataset", ["sf0.01", "odd"])
def test_changed_cells_match_a_model_in_any_order(spark, data_root, dataset):
    folder = os.path.join(data_root, dataset)
    headers, rows, edits = (spark.read.parquet(f"{folder}/{n}.parquet") for n in ("sheet_headers", "sheet_rows", "sheet_edits"))
    names = {r["file_id"]: list(r["names"]) for r in S.sheet_meta(headers, rows).collect()}
    sheets, batches = collections.defaultdict(dict), collections.defaultdict(dict)
    for r in rows.collect():
        sheets[r["file_id"]][r["row_idx"]] = [c.asDict() for c in r["cells"]]
    for e in edits.collect():
        batches[e["file_id"]][e["seq"]] = e.asDict(recursive=True)
    want = []
    for file_id, columns in names.items():
        old = M.kept(sheets[file_id])
        new = M.apply_edits(old, columns, batches[file_id].values())
        for row in old.keys() | new.keys():
            change = "inserted" if row not in old else "deleted" if row not in new else "updated"
            for i, column in enumerate(columns):
                a, b = (side.get(row, [])[i:i + 1] or [BLANK] for side in (old, new))
                if a != b:
                    want.append((file_id, row, i, column, *a[0].values(), *b[0].values(), change))
    assert want
    for df in (edits, edits.orderBy("edited_at", "changes", ascending=False)):
        assert sorted(map(str, map(tuple, changed_cells(headers, rows, df).collect()))) == sorted(map(str, want))


def test_contents_are_compared_whole_and_by_copies(spark):
    catalog = spark.createDataFrame([("a", 1, ["x", "y"]), ("none", 2, [])], CATALOG)
    before = spark.createDataFrame([("a", 1, ["1"]), ("a", 2, ["1", None, "cut off"]), ("a", 3, ["2", ""]), ("gone", 1, ["1"])], ROWS)
    after = spark.createDataFrame([("a", 9, ["2", None]), ("a", 8, ["2", None]), ("a", 7, ["1", None]), ("none", 1, [])], ROWS)
    assert sorted(map(str, map(tuple, changed_contents(before, after, catalog).collect()))) == sorted(map(str, [
        ("a", 3, "removed", ["2", ""], 1), ("a", 8, "added", ["2", None], 2), ("none", 1, "added", [], 1)]))
    assert changed_contents(before, before, catalog).count() == 0


def test_playbook_counts_each_pair_of_a_row_once(spark):
    catalog = spark.createDataFrame([
        ("pump", 1, ["Symptom", "Action", "Symptom_2", "Action_1", "Action_02"]), ("fan", 2, ["Action", "Symptom"]),
        ("no action", 3, ["Symptom"])], CATALOG)
    stored = spark.createDataFrame([
        ("pump", 1, ["noise", "oil　", " noise\n", "not an action", "nor this"]), ("pump", 2, ["noise", "oil", "heat"]),
        ("pump", 3, ["noise", None]), ("pump", 4, [" ", "oil"]), ("fan", 1, ["clean", "noise"]), ("fan", 2, ["Oil", "noise"]),
        ("unknown", 1, ["noise", "oil"]), ("no action", 1, ["noise"])], ROWS)
    counts = playbook.symptom_actions(catalog, stored)
    assert sorted(map(tuple, playbook.most_frequent_actions(counts, 2).collect())) == [
        ("heat", 1, "oil", 1, 1), ("noise", 1, "oil", 2, 1), ("noise", 2, "Oil", 1, 1)]


def test_a_symptom_with_most_of_the_rows_is_cut_before_the_shuffle(spark):
    rng = random.Random(1)
    stored = spark.createDataFrame([("t", i, ["hot" if i % 3 else f"s{i}", f"a{rng.randint(0, 500)}"]) for i in range(3000)], ROWS)
    catalog = spark.createDataFrame([("t", 1, ["Symptom", "Action"])], CATALOG)
    top = playbook.most_frequent_actions(playbook.symptom_actions(catalog, stored), 3)
    plan = top._jdf.queryExecution().executedPlan().toString()
    assert plan.index("Final") < plan.index("Partial")  # a limit for each group on both sides of the last shuffle
    assert "WindowGroupLimit" in plan and top.where("symptom = 'hot'").count() == 3

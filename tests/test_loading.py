"""The named-table load: golden cases, a load sequence and a row-by-row model."""

import random

import pytest

from stokehold.operators import loading as L
from stokehold.plans.troubleshooting import replay_loads
from tests import model

GRID = "file_id long, table_idx int, row_idx int, cells array<string>"
CAT = "table_name string, table_ord long, headers array<string>"
ROWS = "table_name string, id long, cells array<string>"


def grids_df(spark, tables):
    """tables: {(file_id, table_idx): [row0, row1, ...]}"""
    rows = [(f, t, r, cells) for (f, t), grid in tables.items() for r, cells in enumerate(grid)]
    return spark.createDataFrame(rows, GRID)


def run_load(spark, tables, catalog=(), stored=(), clear_first=True):
    plan, ins = L.load(grids_df(spark, tables), spark.createDataFrame(list(catalog), CAT),
                       spark.createDataFrame(list(stored), ROWS), clear_first=clear_first)
    rows = sorted((r["table_name"], r["id"], r["cells"]) for r in ins.select(*L.ROW_COLUMNS).collect())
    cat = sorted((r["table_name"], r["table_ord"], r["headers"]) for r in plan.catalog_after.collect())
    return plan, cat, rows


def test_feed_pump_golden_case(spark):
    grid = [[" 급수 펌프 ", "ignored", ""], ["증상", "조치", "조치"], ["noise", "grease", "replace"],
            [" noise\t", "grease", "replace"], ["Noise", "grease", "replace"], ["", "", ""], [" ", "", ""]]
    _, cat, rows = run_load(spark, {(1, 0): grid})
    assert cat == [("급수 펌프", 1, ["증상", "조치", "조치_2"])]
    assert rows == [("급수 펌프", 1, ["noise", "grease", "replace"]),
                    ("급수 펌프", 2, ["Noise", "grease", "replace"]),
                    ("급수 펌프", 3, ["", "", ""])]


def test_table_level_rejects_and_ragged_rows(spark):
    tables = {
        (1, 0): [["one row"]],
        (1, 1): [["two rows"], ["a"]],
        (1, 2): [["dup"], ["a", "a", "a_2"], ["1", "2", "3"]],
        (1, 3): [["case"], ["Action", "action"], ["1", "2"]],
        (1, 4): [["idcol"], ["ID", "x"], ["1", "2"]],
        (1, 5): [['6" valve'], ["a", "b"], ["1", "2"], ["short"], ["1", "2", "3"]],
        (2, 0): [["6\" VALVE"], ["a", "zz"], ["1", "2"]],
    }
    plan, cat, rows = run_load(spark, tables)
    rej = sorted((r["file_id"], r["table_idx"], r["row_idx"], r["reason"]) for r in L.rejects(plan).collect())
    assert rej == [(1, 0, None, "one_row"), (1, 2, None, "header_collision"),
                   (1, 3, None, "header_collision"), (1, 4, None, "header_collision"),
                   (1, 5, 3, "ragged_row"), (1, 5, 4, "ragged_row"), (2, 0, None, "unknown_header")]
    assert cat == [('6" valve', 1, ["a", "b"])]
    assert rows == [('6" valve', 1, ["1", "2"])]


def test_loads_in_sequence(spark):
    # Step 1: a full refresh with a repeated row.
    t1 = {(1, 0): [["Pump"], ["a", "b"], ["x", "1"], ["x", "1"], ["y", "2"]], (1, 1): [["Fan"], ["c"], ["z"]]}
    _, cat, rows = run_load(spark, t1)
    assert rows == [("Fan", 1, ["z"]), ("Pump", 1, ["x", "1"]), ("Pump", 2, ["y", "2"])]
    stored = rows
    # Step 2: a reordered, differently cased title matches by key and by column name.
    t2 = {(2, 0): [["PUMP"], ["b", "a"], ["1", "x"], ["3", "w"]]}
    _, cat2, rows2 = run_load(spark, t2, cat, stored, clear_first=False)
    assert rows2 == [("Pump", 3, ["w", "3"])] and cat2 == cat
    stored = stored + rows2
    # Step 3: a partial row is dropped by a fuller one before it, not after it.
    t3 = {(3, 0): [["Pump"], ["a"], ["x"], ["v"]], (3, 1): [["Pump"], ["a", "b"], ["v", "4"]]}
    _, _, rows3 = run_load(spark, t3, cat, stored, clear_first=False)
    assert rows3 == [("Pump", 4, ["v", None]), ("Pump", 5, ["v", "4"])]
    stored = stored + rows3
    # Step 4: an unknown header refuses the table.
    _, _, rows4 = run_load(spark, {(4, 0): [["Pump"], ["a", "d"], ["x", "9"]]}, cat, stored, clear_first=False)
    assert rows4 == []
    # Step 5: a full refresh clears everything and continues the counters.
    _, cat5, rows5 = run_load(spark, {(5, 0): [["Pump"], ["a", "b"], ["x", "1"]]}, cat, stored)
    assert rows5 == [("Pump", 6, ["x", "1"])] and cat5 == cat


def test_stored_null_matches_nothing(spark):
    cat = [("T", 1, ["a", "b"])]
    stored = [("T", 7, ["x", None])]
    plan = L.plan_load(grids_df(spark, {(1, 0): [["T"], ["a", "b"], ["x", "1"]],
                                        (1, 1): [["T"], ["a"], ["x"]]}),
                       spark.createDataFrame(cat, CAT))
    counts = sorted((r["table_idx"], r["matches"]) for r in
                    L.count_matches(plan.incoming, spark.createDataFrame(stored, ROWS), plan.masks()).collect())
    assert counts == [(0, 0), (1, 1)]


def _random_tables(rng, n_files):
    titles = ["Pump", "PUMP", " pump", "Fan", "급수"]
    headers = [["a", "b"], ["b", "a"], ["a"], ["b"], ["a", "b", "c"], ["A", "B"], ["a", "a"]]
    values = ["x", "y", " x", ""]
    tables = {}
    for f in range(1, n_files + 1):
        for t in range(rng.randint(1, 3)):
            h = rng.choice(headers)
            grid = [[rng.choice(titles)] * 2, list(h)]
            for _ in range(rng.randint(0, 5)):
                width = len(h) if rng.random() > 0.1 else len(h) + 1
                grid.append([rng.choice(values) for _ in range(width)])
            tables[(f, t)] = grid
    return tables


@pytest.mark.parametrize("seed", [1, 2, 3, 4])
def test_insert_rule_matches_row_by_row_model(spark, seed):
    rng = random.Random(seed)
    tables = _random_tables(rng, 6)
    catalog = [("pump", 1, ["a", "b", "c"])] if seed % 2 else []
    stored = [("pump", 3, ["x", None, "y"]), ("pump", 4, ["y", "x"]), ("ghost", 9, ["x"])] if seed % 2 else []
    for clear_first in (True, False):
        want_cat, want_rows = model.load(tables, catalog, stored, clear_first)
        _, cat, rows = run_load(spark, tables, catalog, stored, clear_first)
        assert cat == want_cat
        assert rows == sorted(want_rows)


def test_ids_do_not_depend_on_partitioning(spark):
    rng = random.Random(7)
    tables = _random_tables(rng, 12)
    grids = grids_df(spark, tables)
    empty_cat = spark.createDataFrame([], CAT)
    empty = spark.createDataFrame([], ROWS)
    results = []
    for parts in (1, 3, 8):
        _, ins = L.load(grids.repartition(parts), empty_cat, empty)
        results.append(sorted(tuple(r) for r in ins.select(*L.ROW_COLUMNS).collect()))
    assert results[0] == results[1] == results[2]


def test_replay_equals_sequential_full_refreshes(spark):
    rng = random.Random(11)
    tables = _random_tables(rng, 5)
    catalog = [("Fan", 1, ["a", "b"])]
    stored = [("Fan", 4, ["x", "y"])]
    cat, rows_state = catalog, stored
    last_rows = []
    for f in range(1, 6):
        one = {k: v for k, v in tables.items() if k[0] == f}
        cat, last_rows = model.load(one, cat, rows_state, clear_first=True)
        # Counters survive a clear: carry the highest ids as invisible stored rows.
        carried = {}
        for n, i, _ in rows_state + last_rows:
            carried[n] = max(carried.get(n, 0), i)
        rows_state = [(n, i, ["\0"]) for n, i in carried.items()]
    counters = spark.createDataFrame([(n, max(i for m, i, _ in stored if m == n)) for n in {s[0] for s in stored}],
                                     "table_name string, last_id long")
    _, out, _ = replay_loads(grids_df(spark, tables), spark.createDataFrame(catalog, CAT), counters)
    assert sorted(tuple(r) for r in out.collect()) == sorted(tuple(r) for r in last_rows)


@pytest.mark.parametrize("seed", [5, 6])
def test_loading_the_same_input_again_inserts_nothing(spark, seed):
    tables = _random_tables(random.Random(seed), 5)
    grids = grids_df(spark, tables)
    empty_cat = spark.createDataFrame([], CAT)
    plan, first = L.load(grids, empty_cat, spark.createDataFrame([], ROWS))
    stored = spark.createDataFrame([tuple(r) for r in first.select(*L.ROW_COLUMNS).collect()], ROWS)
    catalog = spark.createDataFrame([tuple(r) for r in plan.catalog_after.collect()], CAT)
    plan2, second = L.load(grids, catalog, stored, clear_first=False)
    assert second.count() == 0
    assert sorted(tuple(r) for r in plan2.catalog_after.collect()) == sorted(tuple(r) for r in catalog.collect())

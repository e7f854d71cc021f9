"""Sheet names, types, typed values and edits against a plain-Python model."""

import os
from collections import defaultdict

import pytest

from stokehold.operators import sheets as S
from tests import sheet_model as M

HEAD = "file_id long, collection string, file_name string, headers array<string>, error string"
ROWS_SCHEMA = "file_id long, row_idx long, cells array<struct<kind:string,value:string>>"


def _load(spark, data_root, dataset):
    folder = os.path.join(data_root, dataset)
    return (spark.read.parquet(f"{folder}/sheet_headers.parquet"),
            spark.read.parquet(f"{folder}/sheet_rows.parquet"),
            spark.read.parquet(f"{folder}/sheet_edits.parquet"))


def _as_dicts(cells):
    return [c.asDict() for c in cells]


@pytest.mark.parametrize("dataset", ["sf0.01", "odd"])
def test_names_types_and_edits_match_model(spark, data_root, dataset):
    headers, rows, edits = _load(spark, data_root, dataset)
    meta = S.sheet_meta(headers, rows)
    by_file = defaultdict(dict)
    for r in rows.collect():
        by_file[r["file_id"]][r["row_idx"]] = _as_dicts(r["cells"])
    good = {r["file_id"]: r for r in headers.collect() if r["error"] is None}
    want_names, want_types = {}, {}
    for fid, h in good.items():
        frows = by_file.get(fid, {})
        n = max([len(h["headers"] or [])] + [len(c) for c in frows.values()])
        want_names[fid] = M.view_names(list(h["headers"] or []), n)
        k = M.kept(frows)
        want_types[fid] = [M.column_type([c[i] if i < len(c) else None for c in k.values()])
                           for i in range(n)]
    got_names = {r["file_id"]: list(r["names"]) for r in meta.collect()}
    assert got_names == want_names
    got_types = defaultdict(dict)
    for r in S.infer_types(rows, meta).collect():
        got_types[r["file_id"]][r["position"]] = r["data_type"]
    assert {f: [t[i] for i in range(len(t))] for f, t in got_types.items()} == \
        {f: t for f, t in want_types.items() if t}

    distinct = {}
    for e in edits.collect():
        distinct[(e["file_id"], e["seq"])] = e.asDict(recursive=True)
    per_file = defaultdict(list)
    for (fid, _), e in distinct.items():
        per_file[fid].append(e)
    want = {}
    for fid in good:
        for r, cells in M.apply_edits(M.kept(by_file.get(fid, {})), want_names[fid], per_file[fid]).items():
            want[(fid, r)] = cells
    after, _ = S.apply_edits(rows, meta, edits)
    got = {(r["file_id"], r["row_idx"]): _as_dicts(r["cells"]) for r in after.collect()}
    assert got == want


def test_golden_inventory_sheet(spark):
    def cell(kind, value):
        return {"kind": kind, "value": value}
    heads = spark.createDataFrame(
        [(1, "inventory", "a.xlsx", ["part", "code", "qty", "price", "checked", "spare"], None),
         (2, "inspection_notes", "c.xlsx", ["a", "a", None, "Date"], None),
         (3, "inspection_notes", "d.xlsx", ["date"], None),
         (4, "inventory", "bad.xlsx", None, "BadZipFile: not a zip")], HEAD)
    rows = spark.createDataFrame([
        (1, 0, [cell("text", "밸브"), cell("text", "007"), cell("number", "4"), cell("number", "12.5"),
                cell("datetime", "2024-01-05T00:00:00"), cell("boolean", "TRUE")]),
        (1, 1, [cell("text", "NA"), cell("text", "010"), cell("blank", None), cell("number", "3"),
                cell("blank", None), cell("boolean", "FALSE")]),
        (1, 2, [cell("blank", None)]),
        (2, 0, [cell("text", "x"), cell("text", "y"), cell("text", "z"), cell("text", "w")]),
        (3, 0, [cell("text", "")]),
    ], ROWS_SCHEMA)
    meta = S.sheet_meta(heads, rows)
    types = {(r["file_id"], r["column_name"]): r["data_type"] for r in S.infer_types(rows, meta).collect()}
    assert [types[(1, c)] for c in ["part", "code", "qty", "price", "checked", "spare"]] == \
        ["STRING", "BIGINT", "BIGINT", "DOUBLE", "TIMESTAMP_NTZ", "BOOLEAN"]
    view = {(r["row_idx"], r["column_name"]): r for r in S.typed_view(rows, meta).collect() if r["file_id"] == 1}
    assert view[(0, "code")]["long_value"] == 7 and view[(1, "code")]["long_value"] == 10
    assert view[(1, "part")]["string_value"] is None and view[(1, "qty")]["long_value"] is None
    assert view[(0, "spare")]["bool_value"] is True and str(view[(0, "checked")]["ts_value"]) == "2024-01-05 00:00:00"
    assert 2 not in {r for r, _ in view}
    dated = {r["file_id"]: (list(r["headers"]), r["added"]) for r in S.ensure_date_column(meta).collect()}
    assert dated == {2: (["a", "a.1", "Unnamed: 2", "Date", "date"], True), 3: (["date"], False)}
    assert [r["file_id"] for r in S.failed_sheets(heads).collect()] == [4]

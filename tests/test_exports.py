"""Exports and page jobs: exact round trips and hand-built golden cases."""

import io
import os
import zipfile
from collections import defaultdict

import pyarrow.parquet as pq

from stokehold.operators import exports
from stokehold.operators import sheets as S
from stokehold.session import fresh_dir

CAT = "table_name string, table_ord long, headers array<string>"
ROWS = "table_name string, id long, cells array<string>"


def _read_folder(folder):
    parts = sorted(f for f in os.listdir(folder) if f.endswith(".parquet"))
    tables = [pq.read_table(os.path.join(folder, f)) for f in parts]
    names = tables[0].schema.names
    rows = [r for t in tables for r in zip(*[t.column(i).to_pylist() for i in range(t.num_columns)])]
    return names, [str(f.type) for f in tables[0].schema], rows


# Longer than a folder's name may be.
LONG = "비어 있음 " * 40


def test_named_tables_export_keeps_names_and_order(spark):
    catalog = spark.createDataFrame([('6" valve', 1, ["", "a", "A", 'say "hi"']), (LONG, 2, ["x"])], CAT)
    rows = spark.createDataFrame([('6" valve', 250001, ["1", "2", "3", "4"]), ('6" valve', 3, ["5", None, "7"]),
                                  ('6" valve', 7, ["8", "9", "10", "11"]), ("stray", 1, ["z"])], ROWS)
    root = fresh_dir(spark, "t-export-named")
    report = {r["table_name"]: r["row_count"] for r in exports.export_named_tables(catalog, rows, root).collect()}
    assert report == {'6" valve': 3, LONG: 0}
    names, types, got = _read_folder(os.path.join(root, "1"))
    assert names == ["", "a", "A", 'say "hi"'] and set(types) == {"string"}
    assert got == [("5", None, "7", None), ("8", "9", "10", "11"), ("1", "2", "3", "4")]
    names, _, got = _read_folder(os.path.join(root, "2"))
    assert names == ["x"] and got == []


def test_typed_sheet_export_round_trip(spark, data_root):
    folder = os.path.join(data_root, "sf0.01")
    headers = spark.read.parquet(f"{folder}/sheet_headers.parquet")
    rows = spark.read.parquet(f"{folder}/sheet_rows.parquet")
    root = fresh_dir(spark, "t-export-typed")
    report = {r["file_id"]: (r["column_count"], r["row_count"])
              for r in exports.export_typed_sheets(headers, rows, root).collect()}
    meta = {r["file_id"]: r for r in S.sheet_meta(headers, rows).collect()}
    dated = {r["file_id"]: list(r["headers"]) for r in S.ensure_date_column(S.sheet_meta(headers, rows)).collect()}
    view = defaultdict(dict)
    for r in S.typed_view(rows, S.sheet_meta(headers, rows)).collect():
        value = next((r[c] for c in ("long_value", "double_value", "bool_value", "ts_value", "string_value")
                      if r[c] is not None), None)
        view[r["file_id"]][(r["row_idx"], r["position"])] = value
    assert set(report) == set(meta)
    for fid, m in meta.items():
        names, _, got = _read_folder(os.path.join(root, str(fid)))
        assert names == dated.get(fid, list(m["names"]))
        assert report[fid] == (len(names), len(got))
        kept = sorted({r for r, _ in view[fid]})
        for k, row_idx in enumerate(kept):
            for pos in range(len(m["names"])):
                assert got[k][pos] == view[fid].get((row_idx, pos))
            if len(names) > len(m["names"]):
                assert got[k][-1] == ""


def test_edit_conflicts_match_model(spark, data_root):
    folder = os.path.join(data_root, "sf0.01")
    headers = spark.read.parquet(f"{folder}/sheet_headers.parquet")
    rows = spark.read.parquet(f"{folder}/sheet_rows.parquet")
    edits = spark.read.parquet(f"{folder}/sheet_edits.parquet")
    meta = {r["file_id"]: list(r["names"]) for r in S.sheet_meta(headers, rows).collect()}
    distinct = {(e["file_id"], e["seq"]): e.asDict(recursive=True) for e in edits.collect()}
    changes = defaultdict(list)
    deleted = set()
    for e in distinct.values():
        op = e["op"].lower()
        if op == "delete":
            deleted.add((e["file_id"], e["row_idx"]))
        if op in ("insert", "update") and e["file_id"] in meta:
            for idx, ch in enumerate(e["changes"]):
                if ch["column"] in meta[e["file_id"]]:
                    changes[(e["file_id"], e["row_idx"], ch["column"])].append((e["seq"], idx, ch))
    want = {}
    for key, cs in changes.items():
        seqs = {c[0] for c in cs}
        if len(seqs) >= 2:
            seq, _, ch = max(cs, key=lambda c: (c[0], c[1]))
            want[key] = (len(seqs), seq, ch["value"], ch["kind"], key[:2] in deleted)
    got = {(r["file_id"], r["row_idx"], r["column_name"]):
           (r["changes"], r["winning_seq"], r["winning_value"], r["winning_kind"], r["deleted"])
           for r in S.edit_conflicts(S.sheet_meta(headers, rows), edits).collect()}
    assert got == want and len(want) > 0

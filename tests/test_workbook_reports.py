"""Reports over all stored workbooks, and the monthly intake, against plain Python models."""

import collections
import os

import pytest

from stokehold.functions.text import WHITESPACE
from stokehold.operators import files as FO
from stokehold.plans import collections as C
from stokehold.plans import intake, sheets
from stokehold.session import fresh_dir
from stokehold.sources.state import StoredTables
from tests import sheet_model as M

DATASETS = pytest.mark.parametrize("dataset", ["sf0.01", "odd"])


def _lines(spark, folder, collection, columns, ensure_date=False):
    """The named cells of every kept row, file by file, read from the decoded sheets."""
    names = {(r["collection"], r["id"]): (r["file_name"], bytes(r["file_data"])) for r in spark.read.parquet(
        f"{folder}/file_store.parquet").where("file_data is not null").orderBy("id", ascending=False).collect()}
    first = {content: key for key, content in names.items() if key[0] == collection}
    books = collections.defaultdict(dict)
    for r in sheets.read_sheets(spark, folder).collect():
        if r["error"] is None and (r["collection"], r["id"]) in first.values():
            books[r["id"]][r["row_idx"]] = [c.asDict() for c in r["cells"]]
    for file_id, rows in books.items():
        header = [c["value"] for c in rows.pop(0)]
        seen = M.view_names(header, max([len(header), *map(len, rows.values())]))
        if ensure_date and "date" not in seen:
            seen.append("date")
        if set(columns) <= set(seen):
            for _, cells in sorted(M.kept({k - 1: v for k, v in rows.items()}).items()):
                yield file_id, *[cells[i] if i < len(cells) else None for i in map(seen.index, columns)]


def _text(cell):
    return "" if M.missing(cell) else cell["value"].strip(WHITESPACE)


def _number(cell):
    known = not M.missing(cell) and cell["kind"] in ("number", "text") and M.DEC.match(cell["value"])
    return float(cell["value"]) if known else None


@DATASETS
def test_stock_list_matches_a_model(spark, data_root, dataset):
    folder = os.path.join(data_root, dataset)
    want = {}
    for file_id, item, quantity, price in _lines(spark, folder, "inventory", ["품목", "수량", "단가"]):
        if _text(item):
            row = want.setdefault(_text(item), [set(), 0, 0.0, 0.0, 0])
            q, p = _number(quantity), _number(price)
            row[0].add(file_id)
            row[1] += 1
            row[2] += q or 0
            row[3] += (q or 0) * (p or 0)
            row[4] += q is None and not M.missing(quantity)
    got = {r["item"]: list(r)[1:] for r in sheets.inventory_stock_report(spark, folder).collect()}
    assert want and got.keys() == want.keys()
    for item, (books, *numbers) in want.items():
        assert got[item] == [len(books), *map(pytest.approx, numbers)], item


@DATASETS
def test_result_shares_match_a_model(spark, data_root, dataset):
    folder = os.path.join(data_root, dataset)
    want, totals = collections.defaultdict(list), collections.Counter()
    for file_id, check, result in _lines(spark, folder, "inspection_notes", ["점검항목", "결과"], True):
        if _text(check):
            want[_text(check), _text(result)].append(file_id)
            totals[_text(check)] += 1
    got = {(r["check_item"], r["result"]): list(r)[2:] for r in sheets.checklist_results(spark, folder).collect()}
    assert want and got == {k: [len(v), len(set(v)), len(v) / totals[k[0]]] for k, v in want.items()}


@pytest.fixture
def landings(spark):
    """Landings made up for the test: unusable files, a repeated record, equal times and two time zones' months."""
    pdf, bad = bytearray(b"%PDF-1"), bytearray(b"text")
    rows = [("manuals", "a.pdf", "2026-01-05 08:00:00", pdf), ("manuals", "b.pdf", "2026-01-05 08:00:00", bad),
            ("manuals", "a.pdf", "2026-01-05 08:00:00", pdf), ("manuals", "c.pdf", "2026-01-31 23:59:59", bytearray()),
            ("manuals", "d.pdf", "2026-02-01 00:00:00", pdf), ("inspection", "e.pdf", "2026-02-03 00:00:00", bad),
            ("manuals", "f.txt", "2026-03-03 00:00:00", pdf), ("inspection", "g.PDF", "2026-04-03 00:00:00", pdf),
            ("manuals", "h.pdf", "2026-04-01 00:00:00", bad), ("manuals", "i.pdf", "2026-04-02 00:00:00", pdf)]
    folder = fresh_dir(spark, "t-landings")
    df = spark.createDataFrame([(f"/landing/{d}/2026/01/{n}", t, c) for d, n, t, c in rows], "path string, landed_at string, content binary")
    df.withColumn("landed_at", df.landed_at.cast("timestamp")).write.parquet(f"{folder}/uploads.parquet")
    return folder


def test_intake_may_stop_between_runs(spark, landings):
    want = [("inspection_items", 2, "g.PDF"), ("pdf_files", 1, "a.pdf"), ("pdf_files", 4, "d.pdf"), ("pdf_files", 6, "i.pdf")]
    names = lambda df: sorted((r["collection"], r["id"], r["file_name"]) for r in df.collect())
    assert names(intake.monthly_file_intake(spark, landings)) == want
    state = fresh_dir(spark, "t-intake")
    assert names(intake.monthly_file_intake(spark, landings, state, runs=0)) == []
    assert names(intake.monthly_file_intake(spark, landings, state, runs=1)) == want[1:2]
    stopped = StoredTables(spark, landings, state)  # a run that wrote files but never ended
    stopped.write({"file_store": stopped.read("file_store").limit(0)})
    assert names(intake.monthly_file_intake(spark, landings, state, runs=2)) == want[1:3]
    assert names(intake.monthly_file_intake(spark, landings, state)) == want
    assert names(intake.monthly_file_intake(spark, landings, state)) == want
    tables = StoredTables(spark, landings, state)
    assert {(r["id"], r["reason"]) for r in tables.read("deleted_files").where("collection = 'pdf_files'").collect()} == {
        (2, "not_pdf"), (3, "empty_payload"), (5, "not_pdf")}
    assert {r["collection"]: r["last_id"] for r in tables.read("file_counters").collect()} == {"pdf_files": 6, "inspection_items": 2}


@DATASETS
def test_intake_equals_one_ingest_without_the_unusable_files(spark, data_root, dataset):
    folder = os.path.join(data_root, dataset)
    none = spark.createDataFrame([], FO.FILES_SCHEMA)
    every = FO.ingest_uploads(spark.read.parquet(f"{folder}/uploads.parquet"), none).cache()
    want = every.join(C.file_problems(every), FO.KEY, "left_anti").select(*FO.FILE_COLUMNS)
    assert sorted(map(tuple, intake.monthly_file_intake(spark, folder).collect())) == sorted(map(tuple, want.collect()))

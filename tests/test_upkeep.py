"""Upkeep of stored workbooks and named tables, and reports on inspection points, against plain Python models."""

import collections
import os

import pytest

from stokehold.functions.text import WHITESPACE
from stokehold.operators import inspections as I
from stokehold.operators.files import WORKBOOK_COLLECTIONS
from stokehold.plans import inspections
from stokehold.plans import troubleshooting as TS
from stokehold.session import fresh_dir
from stokehold.sources.state import StoredTables
from tests import sheet_model as M


def _read(spark, folder, name):
    return [r.asDict(True) for r in spark.read.parquet(f"{folder}/{name}.parquet").collect()]


def _filled(cells):
    """Cells up to the last value, as (kind, value)."""
    out = [(c["kind"], c["value"]) if c["kind"] != "blank" and c["value"] else ("blank", None) for c in cells]
    while out and out[-1] == ("blank", None):
        out.pop()
    return out


def _saved(collection, rows, edits):
    """What a workbook holds after its edits were saved; rows by index, the header first."""
    header = [c["value"] for c in rows[0]] if rows else []
    body = {r - 1: cells for r, cells in rows.items() if r}
    names = M.view_names(header, max([len(header), *map(len, body.values())]))
    if collection == "inspection_notes" and "date" not in names:
        names.append("date")
    after = M.apply_edits(M.kept(body), names, edits)
    return dict(enumerate([[{"kind": "text", "value": n} for n in names], *after.values()]))


def test_edits_then_loads_equal_two_jobs_in_a_row(spark, data_root):
    folder = os.path.join(data_root, "odd")
    rows = lambda df: sorted((r["table_name"], r["id"], str(r["cells"])) for r in df.collect())
    apart, together = fresh_dir(spark, "t-state"), fresh_dir(spark, "t-state")
    TS.update_table_rows(spark, folder, apart)
    TS.insert_new_rows(spark, folder, apart)
    got = rows(TS.edit_then_load_tables(spark, folder, together))
    assert got == rows(StoredTables(spark, folder, apart).read("table_rows"))
    assert len({r[:2] for r in got}) == len(got) > len(_read(spark, folder, "table_rows"))


@pytest.mark.parametrize("dataset", ["sf0.01", "odd"])
def test_outages_match_a_day_by_day_model(spark, data_root, dataset):
    folder = os.path.join(data_root, dataset)
    body = collections.defaultdict(dict)
    for r in _read(spark, folder, "sheet_rows"):
        body[r["file_id"]][r["row_idx"]] = r["cells"]
    days = collections.defaultdict(dict)
    for h in _read(spark, folder, "sheet_headers"):
        rows = body[h["file_id"]]
        names = M.view_names(h["headers"] or [], max([len(h["headers"] or []), *map(len, rows.values())]))
        if h["error"] is not None or h["collection"] != "inspection_notes" or not {"점검항목", "결과"} <= set(names):
            continue
        for cells in M.kept(rows).values():
            cell = dict(zip(names, cells))
            text = lambda n: "" if M.missing(cell.get(n)) else cell[n]["value"].strip(WHITESPACE)
            day = next((cell[n]["value"][:10] for n in names if n in I.DATE_COLUMNS and n in cell
                        and cell[n]["kind"] == "datetime" and cell[n]["value"]), None)
            if text("점검항목") and day and text("결과") in (*I.FAILING, I.SOUND):
                own = days[text("점검항목")]
                own[day] = own.get(day, False) or text("결과") != I.SOUND
    want = set()
    for item, own in days.items():
        started, failed = None, 0
        for day, bad in sorted(own.items()):
            if bad:
                started, failed = started or day, failed + 1
            elif started:
                want.add((item, started, day, failed))
                started, failed = None, 0
        if started:
            want.add((item, started, "None", failed))
    got = [(r[0], str(r[1]), str(r[2]), r[3]) for r in inspections.inspection_outages(spark, folder).collect()]
    assert len(got) == len(want) > 20 and set(got) == want


def test_repairs_keep_points_without_actions(spark):
    results = spark.createDataFrame([("pump", "불량", 2), ("pump", "", 2), ("fan", "교체 필요", 1), ("lamp", "양호", 5)],
                                    "check_item string, result string, checks long")
    actions = spark.createDataFrame([("pump", "oil", 3, 1), ("pump", "clean", 3, 1), ("pump", "wait", 1, 1), ("Fan", "turn", 9, 1)],
                                    "symptom string, action string, entries long, tables long")
    got = {tuple(r) for r in I.repairs(results, actions, 2).collect()}
    assert got == {("pump", 2, 0.5, 1, "clean", 3), ("pump", 2, 0.5, 2, "oil", 3), ("fan", 1, 1.0, None, None, None)}
    assert I.repairs(results.limit(0), actions, 2).count() == 0

"""Named-table edits and views on small hand-built state."""

import os

CAT = "table_name string, table_ord long, headers array<string>"
ROWS = "table_name string, id long, cells array<string>"
UPD = "table_name string, id long, cells array<string>, seq long"


def _state(spark):
    catalog = spark.createDataFrame([("Pump", 1, ["a", "b"]), ("Fan", 2, ["c"]), ("Empty", 3, [])], CAT)
    rows = spark.createDataFrame([("Pump", 1, ["x", "1"]), ("Pump", 6, ["y", None]), ("Fan", 2, ["z"]),
                                  ("Ghost", 1, ["g"])], ROWS)
    return catalog, rows


def test_search_ranks_matching_rows_first(spark):
    from stokehold.operators.search import search_rows
    catalog = spark.createDataFrame([("급수펌프 소음", 1, ["증상", "조치"]), ("Burner", 2, ["code", "action"])], CAT)
    rows = spark.createDataFrame([
        ("급수펌프 소음", 1, ["베어링 마모", "그리스 주입"]),
        ("급수펌프 소음", 2, ["캐비테이션", "흡입 밸브 점검"]),
        ("Burner", 1, ["E1", "reset the flame relay"]),
        ("Burner", 2, ["E2", "call vendor"]),
    ], ROWS)
    got = search_rows(catalog, rows, "급수 펌프 소음 그리스", k=3).collect()
    assert [r["rank"] for r in got] == [1, 2]  # rows sharing no term are not returned
    assert (got[0]["table_name"], got[0]["id"]) == ("급수펌프 소음", 1)
    assert got[0]["score"] > got[1]["score"]
    flame = search_rows(catalog, rows, "flame relay", k=1).collect()
    assert [(r["table_name"], r["id"]) for r in flame] == [("Burner", 1)]

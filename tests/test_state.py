"""Jobs that continue from what the last one left."""

import os

import pytest

from stokehold.operators import files as FO
from stokehold.operators.numbering import number_rows
from stokehold.plans import collections as C
from stokehold.plans import troubleshooting as TS
from stokehold.session import fresh_dir
from stokehold.sources.state import StoredTables

GRIDS = "file_id long, table_idx int, row_idx int, cells array<string>"


@pytest.fixture
def folder(spark):
    """Small tables made up for the test."""
    root = fresh_dir(spark, "t-state-input")
    tables = {
        "word_grids": ([(1, 0, 0, ["pump "]), (1, 0, 1, ["a", "b"]), (1, 0, 2, ["x", " 1"]), (1, 0, 3, ["y", "2"])], GRIDS),
        "table_catalog": ([("Pump", 1, ["a", "b"]), ("Fan", 2, ["c"])],
                          "table_name string, table_ord long, headers array<string>"),
        "table_rows": ([("Pump", 5, ["old", "0"])], "table_name string, id long, cells array<string>"),
        "uploads": ([("/landing/manuals/2026/01/a.pdf", "2026-01-02 00:00:00", bytearray(b"%PDF-a")),
                     ("/landing/manuals/2026/01/b.pdf", "2026-01-01 00:00:00", bytearray(b""))],
                    "path string, landed_at string, content binary"),
        "file_store": ([("pdf_files", 3, "old.pdf", bytearray(b"%PDF"))], FO.FILES_SCHEMA),
    }
    for name, (rows, schema) in tables.items():
        df = spark.createDataFrame(rows, schema)
        if name == "uploads":
            df = df.withColumn("landed_at", df.landed_at.cast("timestamp"))
        df.write.parquet(f"{root}/{name}.parquet")
    return root


def _ids(df):
    return sorted(r["id"] for r in df.collect())


def test_refresh_clear_and_insert_never_reuse_an_id(spark, folder):
    state = fresh_dir(spark, "t-state")
    assert _ids(TS.load_word_grids(spark, folder, state)) == [6, 7]
    assert _ids(TS.clear_tables(spark, folder, ["PUMP"], state)) == []
    assert _ids(TS.insert_new_rows(spark, folder, state)) == [8, 9]
    assert _ids(TS.insert_new_rows(spark, folder, state)) == []
    assert _ids(StoredTables(spark, folder, state).read("table_rows")) == [8, 9]
    assert [r["table_name"] for r in TS.drop_tables(spark, folder, ["pump"], state).collect()] == ["Fan"]
    assert _ids(TS.load_word_grids(spark, folder, state)) == [1, 2]


def test_ingest_delete_and_reset_continue(spark, folder):
    state = fresh_dir(spark, "t-state")
    assert _ids(C.ingest_uploads(spark, folder, state)) == [4, 5]
    stored = StoredTables(spark, folder, state).read("file_store")
    assert stored.columns == FO.FILE_COLUMNS and _ids(stored) == [3, 4, 5]
    assert _ids(C.delete_files(spark, folder, stored.select("collection", "id"), state)) == []
    assert _ids(C.ingest_uploads(spark, folder, state)) == [6, 7]
    assert _ids(C.reset_collection(spark, folder, state=state)) == []
    assert _ids(C.ingest_uploads(spark, folder, state)) == [1, 2]


def test_changes_count_only_once_committed(spark, folder):
    state = fresh_dir(spark, "t-state")
    stopped, other = StoredTables(spark, folder, state), StoredTables(spark, folder, state)
    stopped.write({"table_rows": stopped.read("table_rows").limit(0)})
    assert _ids(StoredTables(spark, folder, state).read("table_rows")) == [5]
    stopped.commit()
    assert _ids(StoredTables(spark, folder, state).read("table_rows")) == []
    with pytest.raises(Exception, match="already exists"):
        other.commit()


def test_written_files_open_as_a_collection(spark, folder):
    tables = StoredTables(spark, folder, fresh_dir(spark, "t-state"))
    C.write_files(tables, tables.read("file_store"))
    assert _ids(C.open_collection(spark, folder, location=f"{tables.root}/file_store")) == [3]
    new = f"{tables.root}/none"
    assert C.open_collection(spark, folder, location=new).count() == 0 and os.path.isdir(new)


def test_numbers_continue_across_spans_of_buckets(spark):
    rows = [(s, b, k) for s in "ab" for b in (-3000, -1, 0, 5, 1023, 1024, 90_000) for k in (2, 1)]
    ranked = number_rows(spark.createDataFrame(rows, "s string, b long, k long"), ["s"], "b", ["b", "k"]).collect()
    for s in "ab":
        assert [r["rank"] for r in sorted((r for r in ranked if r["s"] == s), key=lambda r: (r["b"], r["k"]))] == list(range(1, 15))

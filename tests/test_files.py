"""File collections on a small hand-built store (payloads need not be real PDFs)."""

import datetime
import os

import pytest
from pyspark.sql import functions as F

from stokehold.operators import files as FO
from stokehold.session import fresh_dir
from stokehold.sources import writers
from stokehold.sources.store import SchemaMismatch, open_table

STORE = [
    ("pdf_files", 1, "점검 a+b.pdf", b"%PDF"),
    ("pdf_files", 2, "점검 a+b.pdf", b"%PDF"),
    ("pdf_files", 3, "long.pdf", b"a" * 58),
    ("pdf_files", 4, "empty.pdf", b""),
    ("pdf_files", 5, "null.pdf", None),
]


@pytest.fixture()
def files(spark):
    rows = [(c, i, n, bytearray(d) if d is not None else None) for c, i, n, d in STORE]
    return spark.createDataFrame(rows, FO.FILES_SCHEMA)


def _upload(spark, name):
    t = datetime.datetime(2026, 5, 1, 10, 0, 0)
    return spark.createDataFrame([(f"/landing/manuals/2026/05/{name}", t, t, 4, bytearray(b"%PDF"))],
                                 "path string, modification_time timestamp, landed_at timestamp, "
                                 "length long, content binary")


def test_listing_keeps_repeats_and_skips_payload(spark, files):
    path = fresh_dir(spark, "test-listing") + "/store"
    files.write.partitionBy("collection").parquet(path)
    stored = spark.read.parquet(path)
    listing = FO.list_files(stored, "pdf_files")
    assert [r["id"] for r in listing.collect()] == [1, 2, 3, 4, 5]
    plan = listing._jdf.queryExecution().executedPlan().toString()
    read_schema = plan.split("ReadSchema: ")[1].split("\n")[0]
    assert "file_data" not in read_schema and "PartitionFilters: [isnotnull(collection" in plan


def test_missing_ids(spark, files):
    assert FO.get_file(files, "pdf_files", 99).count() == 0
    keys = FO.keys_frame(spark, [("pdf_files", 99), ("pdf_files", 1), ("pdf_files", 1)])
    got = sorted((r["id"], r["file_data"]) for r in FO.fetch_payloads(keys, files).collect())
    assert got == [(1, bytearray(b"%PDF")), (99, None)]


def test_valid_payloads(files):
    assert sorted(r["id"] for r in FO.valid_payloads(files, True).collect()) == [1, 2, 3, 4]
    assert sorted(r["id"] for r in FO.valid_payloads(files, False).collect()) == [1, 2, 3]


def test_base64(files):
    got = {r["id"]: r["b64"] for r in FO.payload_base64(files).collect()}
    assert got[1] == "JVBERg==" and len(got[3]) == 80 and "\n" not in got[3]
    assert got[4] == "" and got[5] is None


def test_deleted_ids_are_never_reissued(spark, files):
    counters = FO.collection_counters(files)
    after = FO.delete_files(files, FO.keys_frame(spark, [("pdf_files", 5), ("pdf_files", 42)]))
    assert sorted(r["id"] for r in after.collect()) == [1, 2, 3, 4]
    new = FO.ingest_uploads(_upload(spark, "new.pdf"), after, counters).collect()
    assert [(r["collection"], r["id"], r["file_name"]) for r in new] == [("pdf_files", 6, "new.pdf")]


def test_reset_restarts_ids(spark, files):
    kept, counters_after = FO.reset_collection(files, "pdf_files", FO.collection_counters(files))
    assert kept.count() == 0 and counters_after.count() == 0
    new = FO.ingest_uploads(_upload(spark, "again.pdf"), kept, counters_after).collect()
    assert [r["id"] for r in new] == [1]


def test_replace_then_export_round_trip(spark, files):
    updates = spark.createDataFrame([("pdf_files", 1, bytearray(b"%PDF-new")), ("pdf_files", 77, bytearray(b"x")),
                                     ("pdf_files", 3, bytearray(b"1")), ("pdf_files", 3, bytearray(b"2"))],
                                    "collection string, id long, file_data binary")
    after, rejected = FO.replace_payloads(files, updates)
    assert [(r["id"], r["reason"]) for r in rejected.distinct().collect()] == [(3, "duplicate_key")]
    assert after.count() == 5
    root = fresh_dir(spark, "test-export")
    report = sorted((r["id"], r["out_path"], r["bytes_written"]) for r in
                    writers.export_files(after.where(F.col("id").isin(1, 2, 4, 5)), root).collect())
    assert report == [(1, "pdf_files/1/점검 a+b.pdf", 8), (2, "pdf_files/2/점검 a+b.pdf", 4),
                      (4, "pdf_files/4/empty.pdf", 0)]
    with open(os.path.join(root, "pdf_files/1/점검 a+b.pdf"), "rb") as fh:
        assert fh.read() == b"%PDF-new"
    with open(os.path.join(root, "pdf_files/2/점검 a+b.pdf"), "rb") as fh:
        assert fh.read() == b"%PDF"


def test_open_collection_checks_schema(spark):
    root = fresh_dir(spark, "test-open")
    missing = open_table(spark, f"{root}/none", FO.FILES_SCHEMA)
    assert missing.count() == 0 and missing.schema == FO.FILES_SCHEMA
    created = open_table(spark, f"{root}/new", FO.FILES_SCHEMA, create=True)
    assert created.count() == 0 and os.path.isdir(f"{root}/new")
    assert open_table(spark, f"{root}/new", FO.FILES_SCHEMA).schema == FO.FILES_SCHEMA
    spark.createDataFrame([("pdf_files", 1)], "collection string, id long").write.parquet(f"{root}/bad")
    with pytest.raises(SchemaMismatch):
        open_table(spark, f"{root}/bad", FO.FILES_SCHEMA)
    assert open_table(spark, f"{root}/bad", FO.FILES_SCHEMA, on_mismatch="reset").count() == 0


def test_duplicates_and_sizes(files):
    dup = FO.duplicate_stored_files(files).collect()
    assert [(r["file_name"], r["copies"], r["ids"]) for r in dup] == [("점검 a+b.pdf", 2, [1, 2])]
    size = FO.collection_sizes(files).first()
    assert (size["files"], size["null_payloads"], size["empty_payloads"], size["total_bytes"], size["max_id"]) \
        == (5, 1, 1, 66, 5)


def test_quantiles_are_observed_lengths(spark):
    rows = [("c", i, "f", bytearray(b"x" * (i % 97))) for i in range(1, 2001)] + [("n", 1, "f", None)]
    q = {r["collection"]: r for r in FO.payload_size_quantiles(
        spark.createDataFrame(rows, FO.FILES_SCHEMA)).collect()}
    lengths = sorted(i % 97 for i in range(1, 2001))
    for name, p in (("p50", 0.5), ("p90", 0.9), ("p99", 0.99)):
        value = q["c"][name]
        assert value in lengths
        lo, hi = lengths.index(value), len(lengths) - 1 - lengths[::-1].index(value)
        target = p * len(lengths)
        assert lo - 0.01 * len(lengths) <= target <= hi + 1 + 0.01 * len(lengths)
    assert q["n"]["files"] == 0 and q["n"]["p50"] is None


def test_read_landed_by_extension_and_folder(spark):
    t = datetime.datetime(2026, 5, 1)
    rows = [(p, t, t, 1, bytearray(b"x")) for p in [
        "/landing/manuals/2026/05/_a.PDF", "/landing/manuals/2026/05/b.pdf.part",
        "/landing/inspection/2026/05/c.pdf", "/landing/manuals/2026/05/d.docx"]]
    uploads = spark.createDataFrame(rows * 2, "path string, modification_time timestamp, landed_at timestamp, "
                                              "length long, content binary")
    all_pdf = sorted(r["file_name"] for r in FO.read_landed(uploads, "pdf").collect())
    assert all_pdf == ["_a.PDF", "c.pdf"]
    assert [r["file_name"] for r in FO.read_landed(uploads, "pdf", "manuals").collect()] == ["_a.PDF"]
    assert [r["file_name"] for r in FO.read_landed(uploads, "pdf", "/landing/inspection").collect()] == ["c.pdf"]


def test_landing_issues_golden(spark):
    t = datetime.datetime(2026, 6, 1, 12, 0, 0)
    early = t - datetime.timedelta(days=30)
    rows = [
        ("/landing/manuals/2026/06/ok.pdf", t, t, 4),
        ("/landing/manuals/2026/06/.~lock.ok.pdf", t, t, 4),
        ("/landing/manuals/2026/06/_draft.pdf", t, t, 0),
        ("/landing/manuals/2026/06/late.pdf", early, t, 4),
        ("/landing/manuals/2026/06/copy.pdf.part", t, t, 4),
        ("/landing/archive/2026/06/old.pdf", t, t, 4),
        ("/landing/troubleshooting/2026/06/guide.docx", t, t, 4),
    ]
    uploads = spark.createDataFrame([(p, m, l, n, bytearray(b"x" * n)) for p, m, l, n in rows] * 2,
                                    "path string, modification_time timestamp, landed_at timestamp, "
                                    "length long, content binary")
    got = sorted((r["file_name"], r["stored"], r["issue"]) for r in FO.landing_issues(uploads).collect())
    assert got == [(".~lock.ok.pdf", True, "lock_file_name"), ("_draft.pdf", True, "empty_file"),
                   ("_draft.pdf", True, "hidden_name"), ("copy.pdf.part", False, "wrong_extension"),
                   ("late.pdf", True, "late"), ("old.pdf", False, "unknown_folder")]

"""Plan checks and the landing-folder source."""

import os

from pyspark.sql import functions as F

from stokehold.operators import loading as L
from stokehold.session import fresh_dir
from stokehold.sources import landing

PYTHON_NODES = ("BatchEvalPython", "ArrowEvalPython", "MapInArrow", "MapInPandas",
                "FlatMapGroupsInArrow", "FlatMapGroupsInPandas")


def test_flagship_load_stays_in_the_jvm(spark, data_root):
    folder = os.path.join(data_root, "sf0.01")
    grids = spark.read.parquet(f"{folder}/word_grids.parquet")
    catalog = spark.read.parquet(f"{folder}/table_catalog.parquet")
    stored = spark.read.parquet(f"{folder}/table_rows.parquet")
    _, inserted = L.load(grids, catalog, stored)
    inserted.collect()
    plan = inserted._jdf.queryExecution().executedPlan().toString()
    assert not any(node in plan for node in PYTHON_NODES)
    assert "isFinalPlan=true" in plan and "*(" in plan


def test_landing_folder_keeps_names(spark):
    root = fresh_dir(spark, "t-landing-folder")
    os.makedirs(f"{root}/manuals/2026/01", exist_ok=True)
    names = ["점검 a+b.PDF", '6" valve.pdf', "notes.txt"]
    for i, name in enumerate(names):
        with open(f"{root}/manuals/2026/01/{name}", "wb") as fh:
            fh.write(b"%PDF" + bytes([i]))
    got = landing.read_landing(spark, root, "pdf").select(
        F.substring_index("path", "/", -1).alias("name"), "length", "content").collect()
    assert sorted((r["name"], r["length"]) for r in got) == [('6" valve.pdf', 5), ("점검 a+b.PDF", 5)]
    assert all(r["content"][:4] == b"%PDF" for r in got)


def test_reload_from_landing_folder(spark):
    import io
    import zipfile
    from stokehold.plans.troubleshooting import reload_from_landing_folder

    w = 'xmlns:w="http://schemas.openxmlformats.org/wordprocessingml/2006/main"'

    def tc(text):
        return f"<w:tc><w:p><w:r><w:t>{text}</w:t></w:r></w:p></w:tc>"
    rows = [["Burner"], ["code", "action"], ["E1", "reset"], ["E1", "reset"], ["E2", "call"]]
    body = "<w:tbl>" + "".join("<w:tr>" + "".join(tc(c) for c in r) + "</w:tr>" for r in rows) + "</w:tbl>"
    buf = io.BytesIO()
    with zipfile.ZipFile(buf, "w") as zf:
        # A made-up guide for the test.
        zf.writestr("word/document.xml", f"<w:document {w}><w:body>{body}</w:body></w:document>")
    root = fresh_dir(spark, "t-guides")
    os.makedirs(f"{root}/troubleshooting/2026/05", exist_ok=True)
    with open(f"{root}/troubleshooting/2026/05/guide.DOCX", "wb") as fh:
        fh.write(buf.getvalue())
    with open(f"{root}/troubleshooting/2026/05/broken.docx", "wb") as fh:
        fh.write(b"PK\x03\x04 not really")
    catalog = spark.createDataFrame([], "table_name string, table_ord long, headers array<string>")
    stored = spark.createDataFrame([("Burner", 4, ["old", "x"])], "table_name string, id long, cells array<string>")
    out = reload_from_landing_folder(spark, root, catalog, stored)
    assert sorted(tuple(r) for r in out.collect()) == [("Burner", 5, ["E1", "reset"]), ("Burner", 6, ["E2", "call"])]

"""Stored file collections: manuals, inspection notices, inventory and checklists.

Each job takes a session and the folder holding ``file_store`` and
``uploads`` and returns a DataFrame. Jobs that change the store write the
new version (partitioned by collection) and the id counters under the
session's checkpoint folder, or below the ``state`` folder from which the next
job continues, and return what they wrote.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from stokehold.functions.vectorized import is_workbook
from stokehold.operators import files as FO
from stokehold.session import fresh_dir, read_table, resolve, ship_package
from stokehold.sources import documents, writers, xlsx
from stokehold.sources.state import StoredTables, highest_ids
from stokehold.sources.store import materialize, open_table

# The collection the manuals page works on.
MANUALS = "pdf_files"


def _files(spark: SparkSession, folder: str, state: str | None = None) -> DataFrame:
    """The stored files, as the last job with this ``state`` left them."""
    return StoredTables(spark, folder, state).read("file_store")


def write_files(tables: StoredTables, files: DataFrame, add: bool = False) -> DataFrame:
    """Write stored files partitioned by collection, rows sorted by id.

    Sorting within the existing partitions (no shuffle) keeps each file's id
    range tight, so a lookup by id skips row groups by their statistics; a
    busy collection is never gathered into one task.
    """
    ordered = files.select(*FO.FILE_COLUMNS).sortWithinPartitions("collection", "id")
    return tables.write({"file_store": ordered}, add, ["collection"])[0]


def open_collection(spark: SparkSession, folder: str, on_mismatch: str = "raise",
                    location: str | None = None) -> DataFrame:
    """Open the stored collections with a schema check; create empty ones where none exist."""
    return open_table(spark, location or f"{folder.rstrip('/')}/file_store.parquet", FO.FILES_SCHEMA, on_mismatch,
                      create=True)


def export_files(spark: SparkSession, folder: str, output: str | None = None, state: str | None = None) -> DataFrame:
    """Write every stored payload back out under its name, one folder per key."""
    root = resolve(spark, output) if output else fresh_dir(spark, "exported-files")
    return materialize(spark, writers.export_files(_files(spark, folder, state), root), "export-report")


def payload_base64(spark: SparkSession, folder: str) -> DataFrame:
    return FO.payload_base64(_files(spark, folder))


def pdf_embed_html(spark: SparkSession, folder: str, collection: str = MANUALS, typed: bool = False) -> DataFrame:
    """Viewer markup of a collection's files; by default the untyped one of every non-empty manual."""
    return FO.pdf_embed_html(_files(spark, folder), collection, typed)


def render_inspection_pdfs(spark: SparkSession, folder: str, state: str | None = None) -> DataFrame:
    return FO.render_inspection_pdfs(_files(spark, folder, state))


def render_manual_pdf(spark: SparkSession, folder: str, file_id: int = 1, state: str | None = None) -> DataFrame:
    return FO.render_manual_pdf(_files(spark, folder, state), file_id)


def dedupe_uploads(spark: SparkSession, folder: str) -> DataFrame:
    return FO.dedupe_uploads(read_table(spark, folder, "uploads"))


def duplicate_stored_files(spark: SparkSession, folder: str) -> DataFrame:
    return FO.duplicate_stored_files(_files(spark, folder))


def collection_sizes(spark: SparkSession, folder: str) -> DataFrame:
    return FO.collection_sizes(_files(spark, folder))


def payload_size_quantiles(spark: SparkSession, folder: str) -> DataFrame:
    return FO.payload_size_quantiles(_files(spark, folder))


def file_problems(files: DataFrame) -> DataFrame:
    """Files whose payload the collection's viewer cannot show or decode.

    PDF collections need a '%PDF' prefix (checked in the JVM); workbook
    collections need a readable archive with a sheet, checked in Python only
    for the workbook payloads.
    """
    head = F.substring("file_data", 1, 4)
    pdf_bad = F.col("collection").isin(*FO.PDF_COLLECTIONS) & (head != F.lit(bytearray(b"%PDF")))
    base = files.select("collection", "id", "file_data").withColumn(
        "reason",
        F.when(F.col("file_data").isNull(), F.lit("null_payload"))
        .when(F.length("file_data") == 0, F.lit("empty_payload"))
        .when(pdf_bad, F.lit("not_pdf")))
    ship_package(files.sparkSession)
    books = base.where(F.col("reason").isNull()
                       & F.col("collection").isin(*FO.WORKBOOK_COLLECTIONS))
    checked = books.select("collection", "id", is_workbook("file_data").alias("ok"))
    bad_books = checked.where(~F.col("ok")).select("collection", "id", F.lit("not_workbook").alias("reason"))
    return base.where(F.col("reason").isNotNull()).select("collection", "id", "reason").unionByName(bad_books)


def validate_file_store(spark: SparkSession, folder: str) -> DataFrame:
    """Quarantine the stored files their viewer cannot use (written as a table)."""
    return materialize(spark, file_problems(_files(spark, folder)), "quarantine-files")


def read_files(spark: SparkSession, folder: str, ext: str = "pdf", landing: str | None = None) -> DataFrame:
    """Landed files of one extension (all folders by default) as name and bytes."""
    return FO.read_landed(read_table(spark, folder, "uploads"), ext, landing)


def ingest_uploads(spark: SparkSession, folder: str, state: str | None = None) -> DataFrame:
    """Add every routed landing to the stored files under a new id; returns the added rows.

    With ``state``, the job continues from what the last one left there.
    """
    tables = StoredTables(spark, folder, state)
    files, issued = tables.read("file_store"), tables.counters("file_counters")
    added = write_files(tables, FO.ingest_uploads(read_table(spark, folder, "uploads"), files, issued), add=True)
    tables.write({"file_counters": highest_ids("collection", issued, FO.collection_counters(files),
                                               FO.collection_counters(added))})
    tables.commit()
    return added


def list_files(spark: SparkSession, folder: str, collection: str = MANUALS, state: str | None = None) -> DataFrame:
    return FO.list_files(_files(spark, folder, state), collection)


def get_file(spark: SparkSession, folder: str, collection: str = MANUALS, file_id: int = 1,
             state: str | None = None) -> DataFrame:
    return FO.get_file(_files(spark, folder, state), collection, file_id)


def valid_payloads(spark: SparkSession, folder: str, allow_empty: bool | None = None) -> DataFrame:
    """Usable payloads; by default the manuals drop empty ones, as their page does."""
    return FO.valid_payloads(_files(spark, folder), allow_empty)


def fetch_payloads(spark: SparkSession, folder: str, keys: DataFrame | None = None) -> DataFrame:
    """Payloads for ``keys`` (collection, id); by default those the manuals listing shows."""
    files = _files(spark, folder)
    if keys is None:
        keys = FO.list_files(files, MANUALS).select(F.lit(MANUALS).alias("collection"), "id")
    return FO.fetch_payloads(keys, files)


def delete_files(spark: SparkSession, folder: str, keys: DataFrame | None = None,
                 state: str | None = None) -> DataFrame:
    """Delete the files named by ``keys`` (collection, id); returns the files that stay.

    By default those whose payload is missing or empty go. Their ids are not
    issued again.
    """
    tables = StoredTables(spark, folder, state)
    files = tables.read("file_store")
    if keys is None:
        keys = files.where(F.col("file_data").isNull() | (F.length("file_data") == 0)).select(*FO.KEY)
    tables.write({"file_counters": highest_ids("collection", tables.counters("file_counters"),
                                               FO.collection_counters(files))})
    kept = write_files(tables, FO.delete_files(files, keys))
    tables.commit()
    return kept


def normalized_workbooks(files: DataFrame) -> DataFrame:
    """Updates that rewrite each readable stored workbook as a fresh single sheet."""
    books = files.where(F.col("collection").isin(*FO.WORKBOOK_COLLECTIONS)
                        & F.col("file_data").isNotNull())
    decoded = documents.first_sheets(books, ["collection", "id"])
    good = decoded.where(F.col("error").isNull())
    return (good.groupBy("collection", "id")
            .applyInArrow(lambda t: _rewrite_workbook(t), "collection string, id bigint, file_data binary"))


def _rewrite_workbook(table):
    import pyarrow as pa
    d = table.sort_by("row_idx").to_pydict()
    rows = d["cells"]
    header = [c["value"] for c in rows[0]] if rows else []
    body = [[(c["kind"], c["value"]) for c in r] for r in rows[1:]]
    data = xlsx.write_workbook([h if h is not None else "" for h in header], body)
    return pa.table({"collection": [d["collection"][0]], "id": [d["id"][0]], "file_data": [data]},
                    schema=pa.schema([("collection", pa.string()), ("id", pa.int64()),
                                      ("file_data", pa.binary())]))


def replace_stored(tables: StoredTables, updates: DataFrame) -> DataFrame:
    """Put new payloads (collection, id, file_data) into the stored files; returns all files.

    They become current with the next commit; updates that give a key twice are written as rejected.
    """
    after, rejected = FO.replace_payloads(tables.read("file_store"), updates)
    tables.write({"rejected_payloads": rejected})
    return write_files(tables, after)


def replace_payloads(spark: SparkSession, folder: str, updates: DataFrame | None = None,
                     state: str | None = None) -> DataFrame:
    """Replace payloads by ``updates`` (collection, id, file_data); returns all files.

    By default each readable stored workbook is replaced by a fresh one with
    its first sheet only. Updates are written once before they are compared.
    """
    tables = StoredTables(spark, folder, state)
    if updates is None:
        updates = materialize(spark, normalized_workbooks(tables.read("file_store")), "fresh-workbooks")
    out = replace_stored(tables, updates)
    tables.commit()
    return out


def reset_collection(spark: SparkSession, folder: str, collection: str = MANUALS,
                     state: str | None = None) -> DataFrame:
    """Empty one collection (manuals by default) and drop its counter; returns the other files."""
    tables = StoredTables(spark, folder, state)
    files = tables.read("file_store")
    issued = highest_ids("collection", tables.counters("file_counters"), FO.collection_counters(files))
    kept, counters = FO.reset_collection(files, collection, issued)
    tables.write({"file_counters": counters})
    out = write_files(tables, kept)
    tables.commit()
    return out


def derive_id_counters(spark: SparkSession, folder: str) -> DataFrame:
    """Counters of named tables and file collections, rebuilt from stored state."""
    from stokehold.operators import named as N
    tables = N.table_counters(read_table(spark, folder, "table_catalog"),
                              read_table(spark, folder, "table_rows"))
    colls = FO.collection_counters(_files(spark, folder)).select(
        F.lit("collection").alias("kind"), F.col("collection").alias("scope"), "last_id")
    return materialize(spark, tables.unionByName(colls), "id-counters")


def landing_issues(spark: SparkSession, folder: str) -> DataFrame:
    """Landings with issues (not stored, leftover names, empty, late), per issue."""
    return FO.landing_issues(read_table(spark, folder, "uploads"))

"""Inventory workbooks and inspection checklists.

Jobs over decoded sheets read ``sheet_headers``, ``sheet_rows`` and
``sheet_edits``; the page jobs decode the stored workbooks of ``file_store``
themselves. Decoding happens once per workbook in Spark tasks, and every
later step (names, types, edits) is a DataFrame plan over the decoded rows.
"""

from __future__ import annotations

import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from stokehold.operators import exports
from stokehold.operators import sheets as S
from stokehold.operators import workbooks as W
from stokehold.operators.changes import changed_cells
from stokehold.operators.files import WORKBOOK_COLLECTIONS
from stokehold.plans.collections import export_files, ingest_uploads, replace_stored
from stokehold.session import fresh_dir, read_table, resolve, ship_package
from stokehold.sources import documents, writers
from stokehold.sources.state import StoredTables
from stokehold.sources.store import materialize, write_version


def _sheets(spark: SparkSession, folder: str):
    return read_table(spark, folder, "sheet_headers"), read_table(spark, folder, "sheet_rows")


def _meta(headers: DataFrame, rows: DataFrame) -> DataFrame:
    """Per-sheet names, width and last kept row, computed once for every branch."""
    return materialize(headers.sparkSession, S.sheet_meta(headers, rows), "sheet-meta")


def read_sheets(spark: SparkSession, folder: str) -> DataFrame:
    """First sheet of every stored workbook as raw cell rows (row 0 = header)."""
    files = read_table(spark, folder, "file_store")
    books = files.where(F.col("collection").isin("inventory", "inspection_notes")
                        & F.col("file_data").isNotNull())
    return documents.first_sheets(books, ["collection", "id"])


def split_sheet_errors(spark: SparkSession, folder: str) -> DataFrame:
    """Workbooks that failed to decode, written as a rejects table."""
    headers, _ = _sheets(spark, folder)
    return materialize(spark, S.failed_sheets(headers), "sheet-rejects")


def sheet_header_names(spark: SparkSession, folder: str) -> DataFrame:
    headers, rows = _sheets(spark, folder)
    return S.header_names(S.sheet_meta(headers, rows))


def infer_sheet_types(spark: SparkSession, folder: str) -> DataFrame:
    headers, rows = _sheets(spark, folder)
    return S.infer_types(rows, _meta(headers, rows))


def typed_sheet_view(spark: SparkSession, folder: str) -> DataFrame:
    headers, rows = _sheets(spark, folder)
    meta = _meta(headers, rows)
    tmeta = materialize(spark, S.typed_meta(rows, meta), "sheet-types")
    return S.typed_view(rows, meta, tmeta)


def ensure_date_column(spark: SparkSession, folder: str) -> DataFrame:
    headers, rows = _sheets(spark, folder)
    return S.ensure_date_column(S.sheet_meta(headers, rows))


def apply_sheet_edits(spark: SparkSession, folder: str) -> DataFrame:
    """Apply the batch of sheet edits; ignored edits are written as a report."""
    headers, rows = _sheets(spark, folder)
    after, ignored = S.apply_edits(rows, _meta(headers, rows),
                                   read_table(spark, folder, "sheet_edits"))
    write_version(ignored, fresh_dir(spark, "ignored-sheet-edits") + "/data")
    return after


def sheet_edit_conflicts(spark: SparkSession, folder: str) -> DataFrame:
    headers, rows = _sheets(spark, folder)
    return S.edit_conflicts(S.sheet_meta(headers, rows), read_table(spark, folder, "sheet_edits"))


def sheet_change_log(spark: SparkSession, folder: str) -> DataFrame:
    """Every sheet cell that the batch of edits really changes, old value beside new."""
    return changed_cells(*_sheets(spark, folder), read_table(spark, folder, "sheet_edits"))


def _encode_sheet(table: pa.Table, root: str | None) -> pa.Table:
    d = table.sort_by("row_idx").to_pydict()
    names = d["names"][0]
    file_id, file_name = d["file_id"][0], d["file_name"][0]
    rows = [r for r, keep in zip(d["cells"], d["present"]) if keep]
    data = writers.workbook_bytes(names, rows)
    if root is not None:
        writers.write_file(root, f"{file_id}/{file_name.rsplit('/', 1)[-1]}", data)
    return pa.table({"file_id": [file_id], "file_name": [file_name], "headers": [names],
                     "rows_written": [len(rows)], "file_data": [data]},
                    schema=pa.schema([("file_id", pa.int64()), ("file_name", pa.string()),
                                      ("headers", pa.list_(pa.string())), ("rows_written", pa.int64()),
                                      ("file_data", pa.binary())]))


WRITTEN_SCHEMA = ("file_id bigint, file_name string, headers array<string>, "
                  "rows_written bigint, file_data binary")


def write_edited_sheets(headers: DataFrame, rows: DataFrame, edits: DataFrame,
                        root: str | None, only_edited: bool = True) -> DataFrame:
    """Edited sheets as fresh single-sheet workbooks, one task group per sheet.

    Checklist sheets first get the ``date`` column (empty text), which edits
    may then fill. One group is one workbook, bounded by the sheet size
    limits of the format. With ``root`` the files are written to
    ``<root>/<file_id>/<file name>``.
    """
    ship_package(headers.sparkSession)
    meta = S.sheet_meta(headers, rows)
    dated = S.ensure_date_column(meta).select("file_id", F.col("headers").alias("date_names"), "added")
    meta2 = (meta.join(dated, "file_id", "left")
             .withColumn("names", F.coalesce("date_names", "names"))
             .withColumn("n", F.size("names"))
             .drop("date_names"))
    empty_text = F.struct(F.lit("text").alias("kind"), F.lit("").alias("value"))
    base_rows = (S.kept_rows(rows, meta).join(dated.select("file_id", "added"), "file_id", "left")
                 .select("file_id", "row_idx",
                         F.when(F.col("added"), F.concat(
                             F.when(F.col("n") > 0, F.transform(
                                 F.sequence(F.lit(0), F.col("n") - 1),
                                 lambda i: F.coalesce(F.get(F.col("cells"), i), S.blank_cell())))
                             .otherwise(F.array().cast("array<struct<kind:string,value:string>>")),
                             F.array(empty_text))).otherwise(F.col("cells")).alias("cells")))
    after, _ = S.apply_edits(base_rows, meta2, edits)
    edited = S.distinct_edits(edits).select("file_id").distinct()
    sheets = meta2.select("file_id", "file_name", "names")
    if only_edited:
        sheets = sheets.join(edited, "file_id", "left_semi")
    grouped = (sheets.join(after.withColumn("present", F.lit(True)), "file_id", "left")
               .withColumn("present", F.coalesce("present", F.lit(False)))
               .withColumn("row_idx", F.coalesce("row_idx", F.lit(-1))))
    return grouped.groupBy("file_id").applyInArrow(lambda t: _encode_sheet(t, root), WRITTEN_SCHEMA)


def write_sheets(spark: SparkSession, folder: str) -> DataFrame:
    """Every good sheet, edited, as one fresh single-sheet workbook per file."""
    headers, rows = _sheets(spark, folder)
    root = fresh_dir(spark, "written-sheets")
    out = write_edited_sheets(headers, rows, read_table(spark, folder, "sheet_edits"), root,
                              only_edited=False)
    return materialize(spark, out, "written-sheets-report").select(
        "file_id", "file_name", "headers", "rows_written",
        F.length("file_data").cast("long").alias("bytes"), F.sha2("file_data", 256).alias("sha256"))


def save_sheet_edits(spark: SparkSession, folder: str, state: str | None = None, output: str | None = None) -> DataFrame:
    """Save edited sheets as fresh workbooks, which replace the stored files of the same collection and id.

    The workbooks are also written to the ``output`` folder.
    """
    headers, rows = _sheets(spark, folder)
    root = resolve(spark, output) if output else fresh_dir(spark, "saved-sheets")
    saved = materialize(spark, write_edited_sheets(headers, rows, read_table(spark, folder, "sheet_edits"), root),
                        "saved-sheets")
    tables = StoredTables(spark, folder, state)
    replace_stored(tables, saved.join(headers.select("file_id", "collection"), "file_id")
                   .select("collection", F.col("file_id").alias("id"), "file_data"))
    tables.commit()
    return saved.select("file_id", "file_name", "headers", "rows_written")


def update_stored_workbooks(spark: SparkSession, folder: str, state: str | None = None,
                            output: str | None = None) -> DataFrame:
    """Store new uploads, save edits into the stored workbooks, and read back what all of them then hold.

    An edit names a stored file by the id and collection that ``sheet_headers``
    has for it; edits of other files and of unreadable ones do nothing. All
    files are exported to ``output`` as they are now stored, and workbooks that
    cannot be read are written as a table with the reason. Returns one row for
    each sheet row that holds a value.
    """
    state = state or fresh_dir(spark, "workbook-state")
    ingest_uploads(spark, folder, state)
    tables = StoredTables(spark, folder, state)
    edits = read_table(spark, folder, "sheet_edits")
    edited = (read_table(spark, folder, "sheet_headers").where(F.col("collection").isin(*WORKBOOK_COLLECTIONS))
              .join(edits, "file_id", "left_semi").select("collection", F.col("file_id").alias("id")))
    books = tables.read("file_store").join(edited, ["collection", "id"], "left_semi").where("file_data is not null")
    heads, body = W.decoded_workbooks(books)
    # A readable workbook without any cell has no decoded rows, but edits may fill it.
    heads = (books.select(F.col("id").alias("file_id"), "collection", "file_name")
             .join(heads.select("file_id", "headers", "error"), "file_id", "left")
             .withColumn("headers", F.coalesce("headers", F.array().cast("array<string>"))))
    saved = materialize(spark, write_edited_sheets(heads, body, edits, None), "saved-sheets")
    stored = replace_stored(tables, saved.withColumnRenamed("file_id", "id").join(edited, "id")
                            .select("collection", "id", "file_data"))
    tables.commit()
    export_files(spark, folder, output, state)
    decoded = documents.first_sheets(stored.where(F.col("collection").isin(*WORKBOOK_COLLECTIONS) & F.col(
        "file_data").isNotNull()), ["collection", "id", "file_name"])
    decoded = materialize(spark, decoded, "stored-sheets")
    write_version(decoded.where("error is not null").select("collection", "id", "file_name", "error"),
                  fresh_dir(spark, "unreadable-workbooks") + "/data")
    return (decoded.where("error is null").select("collection", "id", "file_name", F.col("row_idx").cast("long").alias("row_idx"),
                                                  S.filled_cells(F.col("cells")).alias("cells"))
            .where(F.size("cells") > 0))


def export_typed_sheets(spark: SparkSession, folder: str, output: str | None = None) -> DataFrame:
    """Write every good sheet as a typed table below ``output``."""
    headers, rows = _sheets(spark, folder)
    root = resolve(spark, output) if output else fresh_dir(spark, "typed-sheets")
    return materialize(spark, exports.export_typed_sheets(headers, rows, root), "typed-sheets-report")


def workbook_page(files: DataFrame, collection: str, ensure_date: bool) -> DataFrame:
    """Per stored workbook of one collection: status, viewing names, data rows."""
    picked = files.where(F.col("collection") == collection)
    heads, body = W.decoded_workbooks(picked)
    info = W.viewing_names(S.sheet_meta(heads, body), ensure_date).select(
        F.col("file_id").alias("id"), F.col("names").alias("column_names"),
        F.coalesce(F.col("last_kept") + 1, F.lit(0)).cast("long").alias("data_rows"))
    errors = heads.where(F.col("error").isNotNull()).select(F.col("file_id").alias("id"), F.lit("error").alias("failed"))
    status = F.when(F.col("skipped"), "skipped").otherwise(F.coalesce("failed", F.lit("ok")))
    # A readable workbook without any cell has no decoded rows.
    nothing = F.array(*[F.lit("date")] * ensure_date).cast("array<string>")
    return (picked.select("id", "file_name", F.col("file_data").isNull().alias("skipped"))
            .join(errors, "id", "left").join(info, "id", "left").withColumn("status", status)
            .select("id", "file_name", "status",
                    F.when(F.col("status") == "ok", F.coalesce("column_names", nothing)).alias("column_names"),
                    F.when(F.col("status") == "ok", F.coalesce("data_rows", F.lit(0).cast("long"))).alias("data_rows")))


def view_inventory_workbooks(spark: SparkSession, folder: str, state: str | None = None) -> DataFrame:
    return workbook_page(StoredTables(spark, folder, state).read("file_store"), "inventory", ensure_date=False)


def view_checklists(spark: SparkSession, folder: str, state: str | None = None) -> DataFrame:
    return workbook_page(StoredTables(spark, folder, state).read("file_store"), "inspection_notes", ensure_date=True)


def inventory_stock_report(spark: SparkSession, folder: str, item: str = "품목", quantity: str = "수량",
                           price: str = "단가", state: str | None = None) -> DataFrame:
    """One stock list over all stored inventory workbooks that name the three columns.

    Workbooks that are left out are written as a table with the reason.
    """
    files = StoredTables(spark, folder, state).read("file_store").where(F.col("collection") == "inventory")
    lines, left_out = W.named_cells(files, [item, quantity, price])
    write_version(left_out, fresh_dir(spark, "left-out-workbooks") + "/data")
    return W.stock_list(lines)


def checklist_results(spark: SparkSession, folder: str, check: str = "점검항목", result: str = "결과",
                      state: str | None = None) -> DataFrame:
    """How often each result was recorded for each inspection point, over all stored checklists.

    Workbooks that are left out are written as a table with the reason.
    """
    files = StoredTables(spark, folder, state).read("file_store").where(F.col("collection") == "inspection_notes")
    lines, left_out = W.named_cells(files, [check, result], ensure_date=True)
    write_version(left_out, fresh_dir(spark, "left-out-workbooks") + "/data")
    return W.result_shares(lines)

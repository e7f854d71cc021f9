"""Decoded workbook sheets: viewing names, column types, typed views and edits.

Inputs are long: ``headers(file_id, collection, file_name, headers, error)``
holds each sheet's raw header row and ``rows(file_id, row_idx, cells)`` the
rows below it, each cell a ``(kind, value)`` struct. A sheet is never
widened into columns inside a job; per-sheet metadata (names, types, width,
last kept row) is computed once and joined to the rows by ``file_id``, so
work is spread by sheet and a sheet's rows are bounded by one workbook.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

# Cell texts that read as missing values when a sheet is typed (the default
# NA tokens of the common table readers), in sorted order.
NA_TOKENS = ["", "#N/A", "#N/A N/A", "#NA", "-1.#IND", "-1.#QNAN", "-NaN", "-nan",
             "1.#IND", "1.#QNAN", "<NA>", "N/A", "NA", "NULL", "NaN", "None", "n/a",
             "nan", "null"]

DECIMAL_RE = r"^[+-]?([0-9]+(\.[0-9]*)?|\.[0-9]+)([eE][+-]?[0-9]+)?$"
INTEGER_RE = r"^[+-]?[0-9]+$"

def blank_cell() -> Column:
    """The (kind, value) of an absent cell."""
    return F.struct(F.lit("blank").alias("kind"), F.lit(None).cast("string").alias("value"))

# Viewing names: blank headers become 'Unnamed: <position>'; a name already
# given to an earlier column becomes name.k with k the smallest integer, at
# least the number of earlier columns originally so named, such that the
# result is neither an original header nor a name already given.
_ORIGINAL_NAMES = """
transform(sequence(0, n - 1), i ->
  CASE WHEN get(headers, i) IS NULL OR get(headers, i) = ''
       THEN concat('Unnamed: ', CAST(i AS STRING)) ELSE get(headers, i) END)
"""
_VIEW_NAMES = """
aggregate(sequence(0, n - 1), CAST(array() AS ARRAY<STRING>), (acc, i) ->
  array_append(acc,
    CASE WHEN NOT array_contains(acc, orig[i]) THEN orig[i]
    ELSE concat(orig[i], '.', CAST(element_at(
      filter(sequence(size(filter(slice(orig, 1, i), y -> y = orig[i])),
                      size(filter(slice(orig, 1, i), y -> y = orig[i])) + 2 * n + 1),
             k -> NOT array_contains(orig, concat(orig[i], '.', CAST(k AS STRING)))
                  AND NOT array_contains(acc, concat(orig[i], '.', CAST(k AS STRING)))),
      1) AS STRING))
    END))
"""


def good_sheets(headers: DataFrame) -> DataFrame:
    return headers.where(F.col("error").isNull())


def failed_sheets(headers: DataFrame) -> DataFrame:
    """Workbooks that failed to decode, as stored."""
    return headers.where(F.col("error").isNotNull()).select("file_id", "collection", "file_name", "error")


def _non_blank(cells: Column) -> Column:
    return F.exists(cells, lambda c: c["kind"] != "blank")


def sheet_meta(headers: DataFrame, rows: DataFrame) -> DataFrame:
    """Per good sheet: width n, viewing names, last kept row, collection, file_name."""
    stats = rows.groupBy("file_id").agg(
        F.max(F.size("cells")).alias("max_cells"),
        F.max(F.when(_non_blank(F.col("cells")), F.col("row_idx"))).alias("last_kept"))
    meta = (good_sheets(headers).join(stats, "file_id", "left")
            .withColumn("n", F.greatest(F.coalesce(F.size("headers"), F.lit(0)),
                                        F.coalesce("max_cells", F.lit(0)))))
    meta = meta.withColumn("orig", F.when(F.col("n") > 0, F.expr(_ORIGINAL_NAMES))
                           .otherwise(F.array().cast("array<string>")))
    meta = meta.withColumn("names", F.when(F.col("n") > 0, F.expr(_VIEW_NAMES))
                           .otherwise(F.array().cast("array<string>")))
    return meta.select("file_id", "collection", "file_name", "n", "names", "last_kept")


def header_names(meta: DataFrame) -> DataFrame:
    """One row per column: file_id, position, column_name."""
    return meta.select("file_id", F.posexplode("names").alias("position", "column_name")).select(
        "file_id", F.col("position").cast("int"), "column_name")


def kept_rows(rows: DataFrame, meta: DataFrame) -> DataFrame:
    """Rows up to the last row holding a non-blank cell (inner blank rows kept)."""
    return (rows.join(meta.select("file_id", "last_kept", "n", "names"), "file_id")
            .where(F.col("row_idx") <= F.col("last_kept")))


def cell_class(kind: Column, value: Column) -> dict[str, Column]:
    """What a cell counts as when a sheet is typed: missing, int, num, bool or dt."""
    missing = (kind.isin("blank", "error") | value.isNull()
               | (kind == "text") & value.isin(NA_TOKENS))
    numeric = kind.isin("number", "text") & value.rlike(DECIMAL_RE)
    return {
        "missing": missing,
        "int": ~missing & numeric & value.rlike(INTEGER_RE) & value.try_cast("bigint").isNotNull(),
        "num": ~missing & numeric,
        "bool": ~missing & (kind == "boolean"),
        "dt": ~missing & (kind == "datetime"),
    }


def infer_types(rows: DataFrame, meta: DataFrame) -> DataFrame:
    """One type per column over the non-missing cells of the kept rows.

    All integral numbers: BIGINT; all numbers: DOUBLE; all booleans: BOOLEAN;
    all datetimes: TIMESTAMP_NTZ; no such cells: DOUBLE; any other mix:
    STRING. Text that reads as a decimal number counts as a number.
    """
    cells = kept_rows(rows, meta).select(
        "file_id", F.posexplode("cells").alias("position", "cell"))
    cls = cell_class(F.col("cell.kind"), F.col("cell.value"))
    per_col = cells.groupBy("file_id", "position").agg(
        F.count_if(~cls["missing"]).alias("present"),
        F.count_if(cls["int"]).alias("ints"),
        F.count_if(cls["num"]).alias("nums"),
        F.count_if(cls["bool"]).alias("bools"),
        F.count_if(cls["dt"]).alias("dts"))
    p = F.col("present")
    dtype = (F.when(F.coalesce(p, F.lit(0)) == 0, F.lit("DOUBLE"))
             .when(F.col("ints") == p, F.lit("BIGINT"))
             .when(F.col("nums") == p, F.lit("DOUBLE"))
             .when(F.col("bools") == p, F.lit("BOOLEAN"))
             .when(F.col("dts") == p, F.lit("TIMESTAMP_NTZ"))
             .otherwise(F.lit("STRING")))
    return (header_names(meta).join(per_col, ["file_id", "position"], "left")
            .select("file_id", "position", "column_name", dtype.alias("data_type")))


def _typed_meta(rows: DataFrame, meta: DataFrame) -> DataFrame:
    types = (infer_types(rows, meta).groupBy("file_id")
             .agg(F.sort_array(F.collect_list(F.struct("position", "data_type"))).alias("t")))
    return meta.join(types, "file_id", "left").withColumn(
        "types", F.transform(F.coalesce("t", F.array().cast("array<struct<position:int,data_type:string>>")),
                             lambda s: s["data_type"])).drop("t")


def typed_meta(rows: DataFrame, meta: DataFrame) -> DataFrame:
    """Per sheet: names, column types (in position order), last kept row, width."""
    return _typed_meta(rows, meta).select("file_id", "names", "types", "last_kept", "n")


def typed_view(rows: DataFrame, meta: DataFrame, tmeta: DataFrame | None = None) -> DataFrame:
    """Every kept row and column as a typed value under the column's type.

    ``tmeta`` (from ``typed_meta``) may be passed in when it was computed once
    for several uses.
    """
    tmeta = tmeta if tmeta is not None else typed_meta(rows, meta)
    grid = (rows.join(tmeta, "file_id").where(F.col("row_idx") <= F.col("last_kept"))
            .select("file_id", "row_idx", "cells", "names", "types",
                    F.posexplode(F.col("names")).alias("position", "column_name")))
    cell = F.get(F.col("cells"), F.col("position"))
    kind, value = cell["kind"], cell["value"]
    dtype = F.get(F.col("types"), F.col("position"))
    cls = cell_class(F.coalesce(kind, F.lit("blank")), value)
    present = F.coalesce(~cls["missing"], F.lit(False))
    return grid.select(
        "file_id", "row_idx", F.col("position").cast("int").alias("position"), "column_name",
        dtype.alias("data_type"),
        F.when(present & (dtype == "BIGINT"), value.try_cast("long")).alias("long_value"),
        F.when(present & (dtype == "DOUBLE"), value.try_cast("double")).alias("double_value"),
        F.when(present & (dtype == "BOOLEAN"), value == "TRUE").alias("bool_value"),
        F.when(present & (dtype == "TIMESTAMP_NTZ"), value.try_cast("timestamp_ntz")).alias("ts_value"),
        F.when(present & (dtype == "STRING"), value).alias("string_value"))


def ensure_date_column(meta: DataFrame, name: str = "date") -> DataFrame:
    """Checklist sheets: append ``name`` when no viewing name equals it exactly."""
    checklists = meta.where(F.col("collection") == "inspection_notes")
    added = ~F.array_contains("names", name)
    return checklists.select(
        "file_id",
        F.when(added, F.array_append("names", F.lit(name))).otherwise(F.col("names")).alias("headers"),
        added.alias("added"))


def distinct_edits(edits: DataFrame) -> DataFrame:
    """Exact repeated edit records count once; op compares ignoring case."""
    return (edits.dropDuplicates(["file_id", "seq"])
            .withColumn("op", F.lower("op")))


def edit_changes(edits: DataFrame, meta: DataFrame) -> DataFrame:
    """Insert/update changes with the column's position (NULL: no such column)."""
    changes = (edits.where(F.col("op").isin("insert", "update"))
               .select("file_id", "row_idx", "seq", "op",
                       F.posexplode("changes").alias("change_idx", "change")))
    return (changes.join(meta.select("file_id", "names"), "file_id", "left")
            .select("file_id", "row_idx", "seq", "op", "change_idx",
                    F.col("change.column").alias("column_name"),
                    F.col("change.kind").alias("kind"), F.col("change.value").alias("value"),
                    (F.array_position("names", F.col("change.column")) - 1).cast("int").alias("position"),
                    F.col("names").isNotNull().alias("good_sheet")))


def edit_events(edits: DataFrame) -> DataFrame:
    """Edits as order-free events: one per cell change, one marker per edit.

    ``column_name`` is NULL for the row markers, which carry the insert and
    delete flags; cell events carry (seq, change_idx, kind, value).
    """
    op = F.lower("op")
    markers = edits.select("file_id", "row_idx", F.lit(None).cast("string").alias("column_name"),
                           (op == "insert").alias("is_insert"), (op == "delete").alias("is_delete"),
                           F.lit(None).cast("struct<seq:bigint,change_idx:int,kind:string,value:string>")
                           .alias("change"))
    cells = (edits.where(op.isin("insert", "update"))
             .select("file_id", "row_idx", "seq", F.posexplode("changes").alias("change_idx", "c"))
             .select("file_id", "row_idx", F.col("c.column").alias("column_name"),
                     F.lit(False).alias("is_insert"), F.lit(False).alias("is_delete"),
                     F.struct("seq", F.col("change_idx").cast("int").alias("change_idx"),
                              F.col("c.kind").alias("kind"), F.col("c.value").alias("value"))
                     .alias("change")))
    return markers.unionByName(cells)


def edit_state(events: DataFrame) -> DataFrame:
    """Per (file_id, row_idx, column_name): the latest change and the row flags.

    Every aggregate is a max, so repeated and late events give the same state
    in any order; the same expression runs as a streaming aggregation.
    """
    return events.groupBy("file_id", "row_idx", "column_name").agg(
        F.max("change").alias("latest"), F.max("is_insert").alias("inserted"),
        F.max("is_delete").alias("deleted"))


def apply_edit_state(rows: DataFrame, meta: DataFrame, state: DataFrame) -> DataFrame:
    """Surviving rows of every good sheet after the edit state is applied."""
    base = kept_rows(rows, meta).select("file_id", "row_idx", "cells")
    markers = state.where(F.col("column_name").isNull())
    inserted = (markers.where("inserted").select("file_id", "row_idx")
                .join(meta.select("file_id"), "file_id", "left_semi"))
    deleted = markers.where("deleted").select("file_id", "row_idx")
    existing = base.join(inserted, ["file_id", "row_idx"], "full").select("file_id", "row_idx", "cells")
    cells = (state.where(F.col("column_name").isNotNull() & F.col("latest").isNotNull())
             .join(meta.select("file_id", "names"), "file_id")
             .withColumn("position", (F.array_position("names", F.col("column_name")) - 1).cast("int"))
             .where(F.col("position") >= 0)
             .groupBy("file_id", "row_idx")
             .agg(F.map_from_entries(F.collect_list(F.struct(
                 "position", F.struct(F.col("latest.kind").alias("kind"),
                                      F.col("latest.value").alias("value"))))).alias("won")))
    after = (existing.join(deleted, ["file_id", "row_idx"], "left_anti")
             .join(cells, ["file_id", "row_idx"], "left")
             .join(meta.select("file_id", "n"), "file_id"))
    filled = F.transform(
        F.sequence(F.lit(0), F.col("n") - 1),
        lambda i: F.coalesce(F.element_at(F.col("won"), i), F.get(F.col("cells"), i), blank_cell()))
    return after.select("file_id", "row_idx",
                        F.when(F.col("n") > 0, filled).otherwise(
                            F.array().cast("array<struct<kind:string,value:string>>")).alias("cells"))


def ignored_edits(rows: DataFrame, meta: DataFrame, edits: DataFrame) -> DataFrame:
    """Changes that do nothing: unknown sheet, unknown column, missing row."""
    changes = edit_changes(edits, meta)
    base = kept_rows(rows, meta).select("file_id", "row_idx")
    inserted = edits.where(F.col("op") == "insert").select("file_id", "row_idx")
    existing = base.unionByName(inserted).distinct().withColumn("row_exists", F.lit(True))
    # A delete has no changes of its own, and is judged as a whole.
    deletes = (edits.where(F.col("op") == "delete").select("file_id", "row_idx", "seq")
               .join(existing, ["file_id", "row_idx"], "left")
               .join(meta.select("file_id", F.lit(True).alias("good_sheet")), "file_id", "left")
               .select("file_id", "row_idx", "seq", F.lit(None).cast("string").alias("column_name"),
                       F.when(F.col("good_sheet").isNull(), F.lit("unknown_sheet"))
                       .when(F.col("row_exists").isNull(), F.lit("missing_row")).alias("reason"))
               .where(F.col("reason").isNotNull()))
    return (changes.join(existing, ["file_id", "row_idx"], "left")
            .select("file_id", "row_idx", "seq", "column_name",
                    F.when(~F.col("good_sheet"), F.lit("unknown_sheet"))
                    .when(F.col("position").isNull() | (F.col("position") < 0), F.lit("unknown_column"))
                    .when(F.col("row_exists").isNull(), F.lit("missing_row"))
                    .alias("reason"))
            .where(F.col("reason").isNotNull()).unionByName(deletes))


def apply_edits(rows: DataFrame, meta: DataFrame, edits: DataFrame) -> tuple[DataFrame, DataFrame]:
    """Apply cell edits, inserts and deletes. Returns (rows after, ignored edits).

    Per cell the change with the highest seq wins (within one edit, the last
    change of a column); a delete of a row at any seq removes it; changes of
    unknown columns and updates of rows that do not exist are ignored.
    """
    edits = distinct_edits(edits)
    state = edit_state(edit_events(edits))
    return apply_edit_state(rows, meta, state), ignored_edits(rows, meta, edits)


def edit_conflicts(meta: DataFrame, edits: DataFrame) -> DataFrame:
    """Cells changed by two or more distinct insert/update edits, with the winner."""
    edits = distinct_edits(edits)
    changes = edit_changes(edits, meta).where(F.col("position") >= 0)
    deleted = (edits.where(F.col("op") == "delete").select("file_id", "row_idx").distinct()
               .withColumn("deleted", F.lit(True)))
    agg = (changes.groupBy("file_id", "row_idx", "column_name")
           .agg(F.count_distinct("seq").alias("changes"),
                F.max(F.struct("seq", "change_idx", "kind", "value")).alias("w"))
           .where(F.col("changes") >= 2))
    return (agg.join(deleted, ["file_id", "row_idx"], "left")
            .select("file_id", "row_idx", "column_name", F.col("changes").cast("long"),
                    F.col("w.seq").alias("winning_seq"), F.col("w.value").alias("winning_value"),
                    F.col("w.kind").alias("winning_kind"),
                    F.coalesce("deleted", F.lit(False)).alias("deleted")))


def filled_cells(cells: Column) -> Column:
    """A row's cells up to its last value; blank cells and empty texts before that are blank."""
    filled = lambda c: (c["kind"] != "blank") & c["value"].isNotNull() & (c["value"] != "")
    last = F.array_max(F.transform(cells, lambda c, i: F.when(filled(c), i + 1)))
    return F.slice(F.transform(cells, lambda c: F.when(filled(c), c).otherwise(blank_cell())), 1, F.coalesce(last, F.lit(0)))


def decoded_to_sheets(decoded: DataFrame, keys: list[str]) -> tuple[DataFrame, DataFrame]:
    """Split read-back sheets (row 0 = header) into header and row frames.

    ``decoded`` has ``keys``, row_idx (0 = header row), cells, error. Header
    cells become their value text (a blank header is NULL).
    """
    header_rows = decoded.where((F.col("row_idx") == 0) | F.col("error").isNotNull())
    heads = header_rows.select(*keys, F.transform("cells", lambda c: c["value"]).alias("headers"),
                               "error")
    body = decoded.where(F.col("row_idx") > 0).select(
        *keys, (F.col("row_idx") - 1).alias("row_idx"), "cells")
    return heads, body

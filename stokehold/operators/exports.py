"""Exports of named tables and typed sheets as wide Parquet tables.

Each exported table gets its own folder with its exact column names (free
text: empty names, quotes, names equal ignoring case survive, because the
Parquet schema is written by pyarrow and never resolved by name). The rows
are written by many tasks in bounded chunks (``CHUNK_ROWS`` consecutive ids
or row indexes per part file), so a hot table never becomes one task; part
files are numbered by chunk, so reading a folder in file order gives id order.
Every folder also gets an empty ``part-schema`` file, so tables without rows
are exported with their columns.
"""

from __future__ import annotations

from functools import partial

import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from stokehold.operators import sheets as S
from stokehold.session import ship_package
from stokehold.sources.writers import filesystem, write_wide_part

CHUNK_ROWS = 100_000
# Part number of the empty file that carries a folder's schema.
SCHEMA_PART = 0x7FFFFFFF


# ------------------------------------------------------------ named tables

def _named_chunk(table: pa.Table, root: str) -> pa.Table:
    fs, base = filesystem(root)
    table = table.sort_by("id")
    name = table.column("table_name")[0].as_py()
    headers = table.column("headers")[0].as_py()
    chunk = table.column("chunk")[0].as_py()
    cells = table.column("cells").to_pylist()
    columns = [[(c[i] if c is not None and i < len(c) else None) for c in cells]
               for i in range(len(headers))]
    write_wide_part(fs, f"{base}/{table.column('table_ord')[0].as_py()}", chunk, headers,
                    ["STRING"] * len(headers), columns, name)
    return pa.table({"table_name": [name], "row_count": [table.num_rows]},
                    schema=pa.schema([("table_name", pa.string()), ("row_count", pa.int64())]))


def _named_schema_parts(batches, root: str):
    fs, base = filesystem(root)
    for batch in batches:
        d = batch.to_pydict()
        for name, number, headers in zip(d["table_name"], d["table_ord"], d["headers"]):
            write_wide_part(fs, f"{base}/{number}", SCHEMA_PART, headers,
                            ["STRING"] * len(headers), [[] for _ in headers], name)
        yield pa.RecordBatch.from_pydict({"table_name": d["table_name"]},
                                         schema=pa.schema([("table_name", pa.string())]))


def export_named_tables(catalog: DataFrame, rows: DataFrame, root: str) -> DataFrame:
    """Write each catalog table to ``<root>/<table_ord>/``; report rows per table.

    The files' metadata holds the title as ``table_name``: titles can be longer
    than the name of a folder.
    """
    ship_package(catalog.sparkSession)
    cat = catalog.select("table_name", "table_ord", "headers")
    schema_written = cat.mapInArrow(partial(_named_schema_parts, root=root),
                                    "table_name string")
    data = (rows.join(cat, "table_name")
            .withColumn("chunk", F.floor(F.col("id") / CHUNK_ROWS).cast("int")))
    written = (data.groupBy("table_name", "chunk")
               .applyInArrow(lambda t: _named_chunk(t, root),
                             "table_name string, row_count bigint"))
    counts = written.groupBy("table_name").agg(F.sum("row_count").alias("row_count"))
    return (schema_written.join(counts, "table_name", "left")
            .select("table_name", F.coalesce("row_count", F.lit(0)).cast("long").alias("row_count")))


# ------------------------------------------------------------ typed sheets

def _sheet_schema_parts(batches, root: str):
    fs, base = filesystem(root)
    for batch in batches:
        d = batch.to_pydict()
        for file_id, names, types in zip(d["file_id"], d["names"], d["types"]):
            write_wide_part(fs, f"{base}/{file_id}", SCHEMA_PART, names, types, [[] for _ in names])
        yield pa.RecordBatch.from_pydict(
            {"file_id": d["file_id"], "column_count": [len(n) for n in d["names"]]},
            schema=pa.schema([("file_id", pa.int64()), ("column_count", pa.int32())]))


def export_typed_sheets(headers: DataFrame, rows: DataFrame, root: str) -> DataFrame:
    """Write every good sheet as a typed table ``<root>/<file_id>/``.

    Columns are the viewing names with the inferred types; checklist sheets
    also get the ``date`` column (text, empty) when they lack one. Reports
    file_id, column_count and row_count per sheet.
    """
    ship_package(headers.sparkSession)
    meta = S.sheet_meta(headers, rows)
    tmeta = S._typed_meta(rows, meta)
    dated = S.ensure_date_column(meta).select("file_id", F.col("headers").alias("date_names"), "added")
    tmeta = (tmeta.join(dated, "file_id", "left")
             .withColumn("types", F.when(F.col("added"), F.array_append("types", F.lit("STRING")))
                         .otherwise(F.col("types")))
             .withColumn("names", F.coalesce("date_names", "names"))
             .select("file_id", "names", "types"))
    view = S.typed_view(rows, meta)
    as_text = F.coalesce(
        F.col("long_value").cast("string"), F.col("double_value").cast("string"),
        F.col("bool_value").cast("string"), F.col("ts_value").cast("string"), F.col("string_value"))
    per_row = (view.groupBy("file_id", "row_idx")
               .agg(F.sort_array(F.collect_list(F.struct("position", as_text.alias("v")))).alias("vals"))
               .withColumn("values", F.transform("vals", lambda s: s["v"])).drop("vals"))
    data = (per_row.join(tmeta, "file_id")
            .withColumn("chunk", F.floor(F.col("row_idx") / CHUNK_ROWS).cast("int")))
    written = (data.groupBy("file_id", "chunk")
               .applyInArrow(lambda t: _typed_chunk_entry(t, root),
                             "file_id bigint, row_count bigint"))
    counts = written.groupBy("file_id").agg(F.sum("row_count").alias("row_count"))
    schema_written = tmeta.mapInArrow(partial(_sheet_schema_parts, root=root),
                                      "file_id bigint, column_count int")
    return (schema_written.join(counts, "file_id", "left")
            .select("file_id", "column_count",
                    F.coalesce("row_count", F.lit(0)).cast("long").alias("row_count")))


def _typed_chunk_entry(table: pa.Table, root: str) -> pa.Table:
    """Values travel as text and are parsed back to the column's type here."""
    import datetime as dt
    d = table.to_pydict()
    types = d["types"][0]
    parse = {
        "BIGINT": int, "DOUBLE": float, "STRING": str,
        "BOOLEAN": lambda v: v == "true",
        "TIMESTAMP_NTZ": lambda v: dt.datetime.fromisoformat(v),
    }
    typed_values = []
    for vals in d["values"]:
        row = []
        for i, t in enumerate(types):
            v = vals[i] if i < len(vals) else ("" if t == "STRING" else None)
            row.append(None if v is None else parse[t](v))
        typed_values.append(row)
    d["values"] = typed_values
    fs, base = filesystem(root)
    file_id, chunk, names = d["file_id"][0], d["chunk"][0], d["names"][0]
    order = sorted(range(table.num_rows), key=lambda k: d["row_idx"][k])
    columns = [[typed_values[k][i] for k in order] for i in range(len(types))]
    write_wide_part(fs, f"{base}/{file_id}", chunk, names, types, columns)
    return pa.table({"file_id": [file_id], "row_count": [table.num_rows]},
                    schema=pa.schema([("file_id", pa.int64()), ("row_count", pa.int64())]))

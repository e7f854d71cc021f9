"""Writing files from Spark tasks to shared storage.

Exports produce many files (one per stored file, one folder per table or
sheet), so the writing happens in the tasks that hold the data, through
``pyarrow.fs`` (local disks, HDFS, object stores). Each task returns one
report row per file it wrote, and the report is the job's result.
"""

from __future__ import annotations

from functools import partial

import pyarrow as pa
import pyarrow.fs as pafs
import pyarrow.parquet as pq
from pyspark.sql import DataFrame
from pyspark.sql import types as T

from stokehold.session import ship_package
from stokehold.sources import xlsx


def _fs(root: str) -> tuple[pafs.FileSystem, str]:
    if "://" in root:
        return pafs.FileSystem.from_uri(root)
    return pafs.LocalFileSystem(), root


def _write_bytes(fs: pafs.FileSystem, path: str, data: bytes) -> None:
    fs.create_dir(path.rsplit("/", 1)[0], recursive=True)
    with fs.open_output_stream(path) as out:
        out.write(data)


# ------------------------------------------------------------ stored files

FILE_REPORT = T.StructType([
    T.StructField("collection", T.StringType()),
    T.StructField("id", T.LongType()),
    T.StructField("out_path", T.StringType()),
    T.StructField("bytes_written", T.LongType()),
])


def _export_files_batches(batches, root: str):
    fs, base = _fs(root)
    schema = pa.schema([("collection", pa.string()), ("id", pa.int64()),
                        ("out_path", pa.string()), ("bytes_written", pa.int64())])
    for batch in batches:
        cols = batch.to_pydict()
        out = {"collection": [], "id": [], "out_path": [], "bytes_written": []}
        for coll, fid, name, data in zip(cols["collection"], cols["id"], cols["file_name"],
                                         cols["file_data"]):
            if data is None:
                continue
            base_name = name.rsplit("/", 1)[-1]
            rel = f"{coll}/{fid}/{base_name}"
            _write_bytes(fs, f"{base}/{rel}", data)
            out["collection"].append(coll)
            out["id"].append(fid)
            out["out_path"].append(rel)
            out["bytes_written"].append(len(data))
        yield pa.RecordBatch.from_pydict(out, schema=schema)


def export_files(files: DataFrame, root: str) -> DataFrame:
    """Write each non-NULL payload to ``<root>/<collection>/<id>/<base name>``.

    Lazy: the files are written when the returned report is computed.
    """
    ship_package(files.sparkSession)
    fn = partial(_export_files_batches, root=root)
    return files.select("collection", "id", "file_name", "file_data").mapInArrow(fn, FILE_REPORT)


# --------------------------------------------------------- wide tables

def _spark_to_arrow(type_name: str) -> pa.DataType:
    return {
        "BIGINT": pa.int64(), "DOUBLE": pa.float64(), "BOOLEAN": pa.bool_(),
        "TIMESTAMP_NTZ": pa.timestamp("us"), "STRING": pa.string(),
    }[type_name]


def write_wide_part(fs: pafs.FileSystem, folder: str, part: int, names: list[str],
                    types: list[str], columns: list[list], title: str | None = None) -> None:
    """One Parquet part file with exact column names and types, and its table's title as metadata."""
    fields = [pa.field(n, _spark_to_arrow(t)) for n, t in zip(names, types)]
    arrays = [pa.array(col, type=f.type) for col, f in zip(columns, fields)]
    table = pa.Table.from_arrays(arrays, schema=pa.schema(fields, {"table_name": title} if title is not None else None))
    fs.create_dir(folder, recursive=True)
    pq.write_table(table, f"{folder}/part-{part:08d}.parquet", filesystem=fs)


def workbook_bytes(headers: list[str], rows: list[list[dict]]) -> bytes:
    """A single-sheet workbook from header names and (kind, value) cells."""
    return xlsx.write_workbook(headers, [[(c["kind"], c["value"]) for c in r] for r in rows])


def write_file(root: str, rel: str, data: bytes) -> None:
    fs, base = _fs(root)
    _write_bytes(fs, f"{base}/{rel}", data)


def filesystem(root: str) -> tuple[pafs.FileSystem, str]:
    return _fs(root)

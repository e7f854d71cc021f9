"""Opening and writing stored state as Parquet versions.

A Parquet folder that a plan reads must never be overwritten by the same
plan: Spark would delete the input before reading it. Every write therefore
goes to a new folder; ``stokehold.sources.state`` says which ones are current.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from stokehold.session import fresh_dir


class SchemaMismatch(ValueError):
    """The stored table does not have the expected schema."""


def _exists(spark: SparkSession, path: str) -> bool:
    jvm = spark.sparkContext._jvm
    hpath = jvm.org.apache.hadoop.fs.Path(path)
    fs = hpath.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration())
    return fs.exists(hpath)


def open_table(spark: SparkSession, path: str, schema: StructType,
               on_mismatch: str = "raise", create: bool = False) -> DataFrame:
    """Read a stored table, checking its schema by exact names and types.

    A missing location gives an empty table of ``schema``; with ``create``
    an empty table is also written there, so later readers find it. A stored
    schema that differs raises ``SchemaMismatch`` unless
    ``on_mismatch='reset'``, which gives an empty table (the stored files are
    left untouched).
    """
    if on_mismatch not in ("raise", "reset"):
        raise ValueError("on_mismatch must be 'raise' or 'reset'")
    if not _exists(spark, path):
        empty = spark.createDataFrame([], schema)
        if create:
            write_version(empty, path)
            return spark.read.schema(schema).parquet(path)
        return empty
    df = spark.read.parquet(path)
    # Partitioned tables have their partition columns last, so the order is free.
    found = sorted((f.name, f.dataType.simpleString()) for f in df.schema.fields)
    wanted = sorted((f.name, f.dataType.simpleString()) for f in schema.fields)
    if found != wanted:
        if on_mismatch == "reset":
            return spark.createDataFrame([], schema)
        raise SchemaMismatch(f"stored schema {df.schema.simpleString()} "
                             f"differs from {schema.simpleString()}")
    return df.select(*[F.col(f"`{name}`") for name in schema.names])


def write_version(df: DataFrame, path: str, partition_by: list[str] | None = None) -> str:
    """Write ``df`` as a new Parquet folder and return the path."""
    writer = df.write.mode("errorifexists")
    if partition_by:
        writer = writer.partitionBy(*partition_by)
    writer.parquet(path)
    return path


def write_versions(writes: list[tuple[DataFrame, str, list[str] | None]]) -> list[str]:
    """Write several independent DataFrames as new versions, concurrently.

    Each write is its own Spark job; submitting them from separate driver
    threads lets the scheduler run their tasks side by side instead of one
    small job after another.
    """
    from concurrent.futures import ThreadPoolExecutor

    if len(writes) <= 1:
        return [write_version(df, path, parts) for df, path, parts in writes]
    with ThreadPoolExecutor(max_workers=min(4, len(writes))) as pool:
        futures = [pool.submit(write_version, df, path, parts) for df, path, parts in writes]
        return [f.result() for f in futures]


def materialize(spark: SparkSession, df: DataFrame, purpose: str,
                partition_by: list[str] | None = None) -> DataFrame:
    """Write ``df`` under the shared checkpoint folder and read it back.

    Used to cut long lineages and to hand a job's result on as a stored table
    version: a lost executor then re-reads the written files instead of
    recomputing the whole plan.
    """
    path = fresh_dir(spark, purpose) + "/data"
    write_version(df, path, partition_by)
    reader = spark.read if partition_by else spark.read.schema(df.schema)
    return reader.parquet(path)

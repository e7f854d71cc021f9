"""Building the stored file collections from their landings, one month after the other."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from stokehold.operators import files as FO
from stokehold.plans.collections import file_problems, write_files
from stokehold.session import fresh_dir, read_table
from stokehold.sources.state import StoredTables, highest_ids
from stokehold.sources.store import materialize

EMPTY = {
    "file_store": FO.FILES_SCHEMA,
    "file_counters": "collection string, last_id long",
    "deleted_files": "collection string, id long, reason string",
    "intake_progress": "landed_until long",
}


def _months(uploads: DataFrame, after: int) -> list[tuple[int, int]]:
    """First and last landing of each UTC month that has landings after a time, in microseconds."""
    landed = F.unix_micros(F.col("landed_at").cast("timestamp"))
    utc = F.convert_timezone(None, F.lit("UTC"), F.col("landed_at").cast("timestamp_ntz"))
    found = (uploads.select(F.trunc(utc.cast("date"), "month").alias("month"), landed.alias("landed"))
             .where(F.col("landed") > after).groupBy("month").agg(F.min("landed").alias("first"), F.max("landed").alias("last")))
    return sorted((r.first_, r.last_) for r in found.toDF("month", "first_", "last_").collect())


def monthly_file_intake(spark: SparkSession, folder: str, state: str | None = None, runs: int | None = None) -> DataFrame:
    """Store the landings month by month and delete what no viewer can use; returns the stored files.

    Starts from nothing, or from what an earlier call left in ``state``. Each
    month with new landings is one run, and its results count together when it
    ends: the files, the highest id ever issued in each collection, the deleted
    files with their reasons, and up to when landings are stored. So the job
    can stop between any two runs, or inside one, and go on later with the same
    result; ``runs`` limits how many it makes. Ids of deleted files are not
    issued again. A run reads and writes only its own month's files.
    """
    state = state or fresh_dir(spark, "monthly-intake")
    uploads = read_table(spark, folder, "uploads")
    tables = StoredTables(spark, folder, state)
    if "intake_progress" not in tables.parts:
        tables.write({name: spark.createDataFrame([], schema) for name, schema in EMPTY.items()})
        tables.commit()
    stored_until = tables.read("intake_progress").agg(F.max("landed_until")).first()[0]
    for first, last in _months(uploads, -1 << 62 if stored_until is None else stored_until)[:runs]:
        tables = StoredTables(spark, folder, state)
        issued = tables.read("file_counters")
        month = uploads.where(F.col("landed_at").between(F.timestamp_micros(F.lit(first)), F.timestamp_micros(F.lit(last))))
        landed = FO.stored_landings(month)
        none_stored = spark.createDataFrame([], FO.FILES_SCHEMA)
        ids = materialize(spark, FO.number_landings(landed.select("path", "landed_at", "collection"), none_stored, issued), "month-ids")
        files = FO.stored_files(ids, landed)
        problems = tables.write({"deleted_files": file_problems(files)}, add=True)[0]
        write_files(tables, files.join(problems, FO.KEY, "left_anti"), add=True)
        tables.write({"file_counters": highest_ids("collection", issued, FO.collection_counters(ids)),
                      "intake_progress": spark.createDataFrame([(last,)], EMPTY["intake_progress"])})
        tables.commit()
    return tables.read("file_store")

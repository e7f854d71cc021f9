"""The stored tables that jobs read, change and hand on to the next job.

Tables start as ``<folder>/<name>.parquet``. A job that changes them writes
new files and then one list of the files that are current, so that all its
changes count together or, if it stops early, not at all. Rows that are only
added are written alone: a table may lie in several folders.
"""

from __future__ import annotations

import json
import uuid
from functools import reduce

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from stokehold.session import fresh_dir, resolve
from stokehold.sources.store import write_versions

CURRENT = "name string, path string, schema string"


class StoredTables:
    """The current tables of ``location``, or of ``folder`` where no job has changed them.

    Without a location, changes are written below the checkpoint folder and
    no later job sees them. One job at a time may change a location: of two
    that started from the same state, the second fails when it commits.
    """

    def __init__(self, spark: SparkSession, folder: str, location: str | None = None):
        self.spark, self.folder = spark, folder.rstrip("/")
        self.location = resolve(spark, location).rstrip("/") if location else None
        self.number, self.parts, self.root, self.writes = 0, {}, None, 0
        if self.location:
            jvm = spark.sparkContext._jvm
            pattern = jvm.org.apache.hadoop.fs.Path(f"{self.location}/current/*/_SUCCESS")
            found = pattern.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration()).globStatus(pattern)
            self.number = max([int(x.getPath().getParent().getName()) for x in found or []], default=0)
        if self.number:
            for r in spark.read.schema(CURRENT).parquet(f"{self.location}/current/{self.number}").collect():
                self.parts.setdefault(r["name"], []).append((r["path"], r["schema"]))

    def read(self, name: str) -> DataFrame:
        """A table as the last committed job left it."""
        if name not in self.parts:
            return self.spark.read.parquet(f"{self.folder}/{name}.parquet")
        return reduce(DataFrame.unionByName, [self._part(*part) for part in self.parts[name]])

    def counters(self, name: str) -> DataFrame | None:
        """The id counters that earlier jobs kept, if any did."""
        return self.read(name) if name in self.parts else None

    def _part(self, path: str, schema: str) -> DataFrame:
        # The schema is given, so that a folder without rows can be read too,
        # and names the order of columns, which partitioning changes.
        wanted = StructType.fromJson(json.loads(schema))
        return self.spark.read.schema(wanted).parquet(path).select(*[F.col(f"`{c}`") for c in wanted.names])

    def write(self, tables: dict[str, DataFrame], add: bool = False,
              partition_by: list[str] | None = None) -> list[DataFrame]:
        """Write tables, or with ``add`` rows to add to them, and read them back.

        They become current with the next ``commit``.
        """
        if self.root is None:
            self.root = f"{self.location}/data-{uuid.uuid4().hex[:12]}" if self.location else fresh_dir(self.spark, "tables")
        written = []
        self.writes += 1
        again = f"-{self.writes}" if self.writes > 1 else ""  # one job may write a table several times
        for name, df in tables.items():
            before = self.parts.get(name, [(f"{self.folder}/{name}.parquet", df.schema.json())]) if add else []
            part = (f"{self.root}/{name}{again}", df.schema.json())
            self.parts[name] = [*before, part]
            written.append((df, part))
        write_versions([(df, path, partition_by) for df, (path, _) in written])
        return [self._part(*part) for _, part in written]

    def commit(self) -> None:
        """Make everything written so far current for later jobs, all at once."""
        if self.location:
            rows = [(name, *part) for name, parts in self.parts.items() for part in parts]
            self.number += 1
            (self.spark.createDataFrame(rows, CURRENT).coalesce(1)
             .write.mode("errorifexists").parquet(f"{self.location}/current/{self.number}"))


def highest_ids(scope: str, *counters: DataFrame | None) -> DataFrame:
    """The largest ``last_id`` of each ``scope`` in any of the counters."""
    given = [c.select(scope, "last_id") for c in counters if c is not None]
    return reduce(DataFrame.unionByName, given).groupBy(scope).agg(F.max("last_id").alias("last_id"))

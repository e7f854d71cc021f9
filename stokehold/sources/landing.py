"""Reading files straight from a landing folder.

Spark's ``binaryFile`` source gives (path, modificationTime, length,
content) per file. The base name is taken from ``path`` with the URI scheme
and percent-encoding removed, so names with spaces, '+', quotes and Korean
text survive. The source skips zero-byte files and, like every Hadoop file
source, names starting with '_' or '.'; landings that must keep those come
through the landing table instead.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

BINARY_FILE_SCHEMA = T.StructType([
    T.StructField("path", T.StringType()),
    T.StructField("modificationTime", T.TimestampType()),
    T.StructField("length", T.LongType()),
    T.StructField("content", T.BinaryType()),
])


def _case_insensitive_glob(ext: str) -> str:
    return "*." + "".join(f"[{c.lower()}{c.upper()}]" if c.isalpha() else c for c in ext)


def _as_landings(df: DataFrame) -> DataFrame:
    # Hadoop paths are URIs: drop the scheme, keep a literal '+' (form decoding
    # would turn it into a space), then undo the percent-escapes.
    no_scheme = F.regexp_replace("path", r"^[a-zA-Z][a-zA-Z0-9+.-]*:(//)?", "/")
    local_path = F.url_decode(F.replace(no_scheme, F.lit("+"), F.lit("%2B")))
    local_path = F.regexp_replace(local_path, "^/+", "/")
    return df.select(local_path.alias("path"),
                     F.col("modificationTime").alias("modification_time"),
                     F.col("modificationTime").alias("landed_at"),
                     "length", "content")


def read_landing(spark: SparkSession, folder: str, ext: str | None = None) -> DataFrame:
    """Files under ``folder`` (recursively) as landings, optionally of one extension."""
    reader = spark.read.format("binaryFile").option("recursiveFileLookup", "true")
    if ext:
        reader = reader.option("pathGlobFilter", _case_insensitive_glob(ext))
    return _as_landings(reader.load(folder))


def stream_landing(spark: SparkSession, folder: str, ext: str | None = None,
                   max_files_per_trigger: int | None = None) -> DataFrame:
    """New files of ``folder`` as a stream of landings (explicit schema)."""
    reader = (spark.readStream.format("binaryFile").schema(BINARY_FILE_SCHEMA)
              .option("recursiveFileLookup", "true"))
    if ext:
        reader = reader.option("pathGlobFilter", _case_insensitive_glob(ext))
    if max_files_per_trigger:
        reader = reader.option("maxFilesPerTrigger", str(max_files_per_trigger))
    return _as_landings(reader.load(folder))

"""Stored file collections: one DataFrame ``files(collection, id, file_name, file_data)``.

The four collections (``pdf_files``, ``inventory``, ``inspection_items``,
``inspection_notes``) share one schema and are stored as one Parquet table
partitioned by ``collection``, so a filter on the collection prunes
partitions and a listing that selects ``id`` and ``file_name`` never reads
the payload column.
"""

from __future__ import annotations

from collections.abc import Iterable

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from stokehold.functions.payload import (
    base_name,
    extension_is,
    pdf_embed,
    sha256_hex,
    to_base64,
)
from stokehold.operators.numbering import continue_ids, number_rows

FILES_SCHEMA = T.StructType([
    T.StructField("collection", T.StringType()),
    T.StructField("id", T.LongType()),
    T.StructField("file_name", T.StringType()),
    T.StructField("file_data", T.BinaryType()),
])
FILE_COLUMNS = [f.name for f in FILES_SCHEMA.fields]
KEY = ["collection", "id"]

PDF_COLLECTIONS = ("pdf_files", "inspection_items")
WORKBOOK_COLLECTIONS = ("inventory", "inspection_notes")

# Where landed files go: (landing folder, extension) -> collection.
ROUTES = (
    ("manuals", "pdf", "pdf_files"),
    ("inspection", "pdf", "inspection_items"),
    ("inventory", "xlsx", "inventory"),
    ("checklists", "xlsx", "inspection_notes"),
)


def keys_frame(spark: SparkSession, keys: Iterable[tuple[str, int]]) -> DataFrame:
    schema = T.StructType([T.StructField("collection", T.StringType()),
                           T.StructField("id", T.LongType())])
    return spark.createDataFrame([(c, int(i)) for c, i in keys], schema)


def list_files(files: DataFrame, collection: str) -> DataFrame:
    """Ids and names of one collection in id order; the payload is not read."""
    return (files.where(F.col("collection") == collection)
            .select("id", "file_name").orderBy("id"))


def get_file(files: DataFrame, collection: str, file_id: int) -> DataFrame:
    """The payload of one stored file, or no row when it does not exist."""
    return (files.where((F.col("collection") == collection) & (F.col("id") == file_id))
            .select("id", "file_data"))


def valid_payloads(files: DataFrame, allow_empty: bool | None = None) -> DataFrame:
    """Files whose payload is usable bytes.

    ``allow_empty`` True keeps zero-byte payloads, False drops them; None (the
    default) applies each page's rule: the manuals collection drops empty
    payloads and the other collections keep them.
    """
    usable = F.col("file_data").isNotNull()
    if allow_empty is None:
        usable = usable & ((F.col("collection") != "pdf_files") | (F.length("file_data") > 0))
    elif not allow_empty:
        usable = usable & (F.length("file_data") > 0)
    return files.where(usable).select("collection", "id", "file_name",
                                      F.length("file_data").cast("long").alias("length"))


def fetch_payloads(keys: DataFrame, files: DataFrame) -> DataFrame:
    """One row per distinct key with the stored payload, NULL when missing.

    The key list is de-duplicated first; the join itself is planned by AQE
    (a short list becomes a runtime broadcast of the keys).
    """
    wanted = keys.select("collection", F.col("id").cast("long").alias("id")).distinct()
    return wanted.join(files.select(*KEY, "file_data"), KEY, "left").select(*KEY, "file_data")


def delete_files(files: DataFrame, keys: DataFrame) -> DataFrame:
    """Every stored file whose key is not listed; ids are never renumbered."""
    return files.join(keys.select(*KEY).distinct(), KEY, "left_anti").select(*FILE_COLUMNS)


def replace_payloads(files: DataFrame, updates: DataFrame) -> tuple[DataFrame, DataFrame]:
    """Replace payloads by key, keeping id and name and never inserting.

    ``updates`` has (collection, id, file_data). A key given more than once is
    refused; a key that is not stored does nothing. Returns (files, rejected).
    """
    ups = updates.select(*KEY, F.col("file_data").alias("new_data"))
    counted = ups.join(ups.groupBy(*KEY).agg(F.count(F.lit(1)).alias("n")), KEY)
    rejected = counted.where(F.col("n") > 1).select(*KEY, F.lit("duplicate_key").alias("reason"))
    accepted = counted.where(F.col("n") == 1).select(*KEY, "new_data", F.lit(True).alias("matched"))
    after = (files.join(accepted, KEY, "left")
             .select("collection", "id", "file_name",
                     F.when(F.col("matched"), F.col("new_data")).otherwise(F.col("file_data"))
                     .alias("file_data")))
    return after, rejected


def reset_collection(files: DataFrame, collection: str,
                     counters: DataFrame | None = None) -> tuple[DataFrame, DataFrame | None]:
    """Empty one collection and remove its counter, so ids restart at 1.

    ``counters`` has (collection, last_id), as from ``collection_counters``.
    """
    keep = files.where(F.col("collection") != collection).select(*FILE_COLUMNS)
    if counters is None:
        return keep, None
    return keep, counters.where(F.col("collection") != collection)


def collection_counters(files: DataFrame) -> DataFrame:
    """Highest id per collection present (the next file gets last_id + 1)."""
    return files.groupBy("collection").agg(F.max("id").cast("long").alias("last_id"))


def collection_sizes(files: DataFrame) -> DataFrame:
    """Per collection: files, NULL and empty payloads, total bytes, highest id."""
    n = F.length("file_data")
    return files.groupBy("collection").agg(
        F.count(F.lit(1)).alias("files"),
        F.count_if(F.col("file_data").isNull()).alias("null_payloads"),
        F.count_if(n == 0).alias("empty_payloads"),
        F.coalesce(F.sum(n), F.lit(0)).cast("long").alias("total_bytes"),
        F.max("id").cast("long").alias("max_id"),
    ).select("collection", F.col("files").cast("long"), F.col("null_payloads").cast("long"),
             F.col("empty_payloads").cast("long"), "total_bytes", "max_id")


def payload_size_quantiles(files: DataFrame, accuracy: int = 10000) -> DataFrame:
    """Median, 90th and 99th percentile payload size per collection.

    ``percentile_approx`` keeps a mergeable quantile sketch per partition, so
    a hot collection is summarised without gathering its lengths in one task;
    with accuracy 10000 the rank error is at most 1/10000 of the count, and
    every returned value is a length that occurs in the data.
    """
    n = F.length("file_data").cast("long")
    q = F.percentile_approx(n, [0.5, 0.9, 0.99], accuracy)
    agg = files.groupBy("collection").agg(F.count(n).alias("files"), q.alias("q"))
    return agg.select("collection", F.col("files").cast("long"),
                      *[F.when(F.col("files") > 0, F.col("q")[i]).cast("long").alias(name)
                        for i, name in enumerate(["p50", "p90", "p99"])])


def payload_base64(files: DataFrame) -> DataFrame:
    """Every payload as one unbroken base64 text (NULL stays NULL)."""
    return files.select("collection", "id", to_base64("file_data").alias("b64"))


def pdf_embed_html(files: DataFrame, collection: str, typed: bool) -> DataFrame:
    """Viewer markup for each usable PDF of one collection.

    The untyped (manuals) view also skips empty payloads.
    """
    picked = files.where((F.col("collection") == collection) & F.col("file_data").isNotNull())
    if not typed:
        picked = picked.where(F.length("file_data") > 0)
    return picked.select("id", pdf_embed("file_data", typed).alias("html"))


def render_inspection_pdfs(files: DataFrame) -> DataFrame:
    """Inspection-notice page: every stored inspection PDF with markup and size."""
    picked = files.where((F.col("collection") == "inspection_items") & F.col("file_data").isNotNull())
    return (picked.select("id", "file_name", pdf_embed("file_data", True).alias("html"),
                          F.length("file_data").cast("long").alias("payload_bytes"))
            .orderBy("id"))


def render_manual_pdf(files: DataFrame, file_id: int) -> DataFrame:
    """Manuals page: untyped markup for one chosen manual, or no row."""
    picked = files.where((F.col("collection") == "pdf_files") & (F.col("id") == file_id)
                         & F.col("file_data").isNotNull() & (F.length("file_data") > 0))
    return picked.select("id", "file_name", pdf_embed("file_data", False).alias("html"))


def duplicate_stored_files(files: DataFrame) -> DataFrame:
    """Files stored more than once in a collection under one name with equal bytes.

    Grouping is on the SHA-256 of the bytes, not the bytes, so the shuffle
    carries 64 hex characters per file instead of the payload.
    """
    hashed = files.where(F.col("file_data").isNotNull()).select(
        "collection", "file_name", "id", sha256_hex("file_data").alias("content_sha256"))
    return (hashed.groupBy("collection", "file_name", "content_sha256")
            .agg(F.count(F.lit(1)).alias("copies"), F.sort_array(F.collect_list("id")).alias("ids"))
            .where(F.col("copies") >= 2)
            .select("collection", "file_name", "content_sha256",
                    F.col("copies").cast("long"), "ids"))


def landing_folder(path: str = "path"):
    """The landing folder of a path laid out as <root>/<folder>/<year>/<month>/<name>."""
    return F.lower(F.try_element_at(F.split(F.col(path), F.lit("/")), F.lit(-4)))


def route_uploads(landed: DataFrame) -> DataFrame:
    """Attach the target collection to landed files by folder and extension."""
    folder = landing_folder()
    target = F.lit(None).cast("string")
    for folder_name, ext, collection in reversed(ROUTES):
        target = F.when((folder == folder_name) & extension_is(base_name("path"), ext),
                        F.lit(collection)).otherwise(target)
    return landed.withColumn("collection", target)


def distinct_landings(uploads: DataFrame) -> DataFrame:
    """Landings with exact repeated records counted once.

    A landing is identified by (path, landed_at): two records with the same
    pair are the same delivery, so the shuffle key is the pair, not the bytes.
    """
    return uploads.dropDuplicates(["path", "landed_at"])


def landing_minute() -> Column:
    """The minute of ``landed_at`` as a number, to rank landings in parallel."""
    return F.floor(F.unix_micros(F.col("landed_at").cast("timestamp")) / 60_000_000)


def number_landings(keys: DataFrame, files: DataFrame, counters: DataFrame | None = None) -> DataFrame:
    """New ids for routed landing keys (path, landed_at, collection).

    Ids continue after each collection's last issued id, in order of
    landed_at then path. ``counters(collection, last_id)`` keeps ids of
    deleted files from being issued again; without it the largest stored id
    counts. Numbering happens per landing minute first, so a busy collection is
    never one window task, and only keys move through these shuffles.
    """
    ranked = number_rows(keys.withColumn("minute", landing_minute()), ["collection"], "minute",
                         ["landed_at", "path"], "rank")
    issued = collection_counters(files.select("collection", "id"))
    if counters is not None:
        issued = (issued.unionByName(counters.select("collection", "last_id"))
                  .groupBy("collection").agg(F.max("last_id").alias("last_id")))
    return continue_ids(ranked, issued, ["collection"]).select("path", "landed_at", "collection", "id")


def stored_landings(uploads: DataFrame) -> DataFrame:
    """The landings that some collection stores: path, landed_at, collection, content.

    Exact repeated records count once. Other landings are dropped first, so
    their bytes never cross the shuffle.
    """
    routed = route_uploads(uploads.select("path", "landed_at", "content"))
    return distinct_landings(routed.where(F.col("collection").isNotNull()))


def stored_files(ids: DataFrame, landed: DataFrame) -> DataFrame:
    """Stored rows of numbered landings (path, landed_at, collection, id) with their bytes."""
    return (ids.join(landed.select("path", "landed_at", "content"), ["path", "landed_at"])
            .select("collection", "id", base_name("path").alias("file_name"), F.col("content").alias("file_data")))


def ingest_uploads(uploads: DataFrame, files: DataFrame,
                   counters: DataFrame | None = None) -> DataFrame:
    """New stored rows for every landing routed to a collection.

    Payloads cross one shuffle (the de-duplication by landing); the numbering
    runs on keys and is joined back on the same partitioning.
    """
    landed = stored_landings(uploads)
    return stored_files(number_landings(landed.select("path", "landed_at", "collection"), files, counters), landed)


def read_landed(uploads: DataFrame, ext: str, folder: str | None = None) -> DataFrame:
    """Landed files of one kind as name and bytes, filtering on extension only.

    ``folder`` is either a path prefix ('/landing/manuals') or a landing
    folder name ('manuals'); by default every folder counts.
    """
    landed = distinct_landings(uploads)
    name = base_name("path")
    cond = extension_is(name, ext)
    if folder and folder.startswith("/"):
        cond = cond & F.col("path").startswith(folder.rstrip("/") + "/")
    elif folder:
        cond = cond & (F.try_element_at(F.split(F.col("path"), F.lit("/")), F.lit(-4)) == folder)
    return landed.where(cond).select("path", name.alias("file_name"), "landed_at",
                                     "length", "content")


def dedupe_uploads(uploads: DataFrame) -> DataFrame:
    """Repeated landings of the same file (same path and bytes) as one entry."""
    hashed = uploads.select("path", "landed_at", "length", sha256_hex("content").alias("content_sha256"))
    return (hashed.groupBy("path", "content_sha256")
            .agg(F.max("length").alias("length"), F.min("landed_at").alias("first_landed_at"),
                 F.count_distinct("landed_at").alias("landings"))
            .select("path", "content_sha256", F.col("length").cast("long"),
                    "first_landed_at", F.col("landings").cast("long")))


def landing_issues(uploads: DataFrame, late_after_hours: int = 24) -> DataFrame:
    """Landings an operator should look at, one row per landing and issue.

    Issues: ``unknown_folder`` and ``wrong_extension`` (no collection takes
    the file), ``lock_file_name`` (an editor's '.~lock.' leftover),
    ``hidden_name`` (other names starting with '_' or '.'), ``empty_file``
    and ``late`` (modified more than ``late_after_hours`` before landing).
    Word guides under ``troubleshooting/`` are consumed by the named-table
    reloads and count as taken. ``stored`` tells whether ingest stores it.
    """
    landed = route_uploads(distinct_landings(uploads).select(
        "path", "landed_at", "modification_time", "length"))
    folder = landing_folder()
    name = base_name("path")
    word_guide = (folder == "troubleshooting") & extension_is(name, "docx")
    known = folder.isin(*[r[0] for r in ROUTES])
    late = (F.unix_timestamp("landed_at") - F.unix_timestamp("modification_time")) > late_after_hours * 3600
    taken = F.col("collection").isNotNull() | word_guide
    issues = F.array(
        F.when(~taken & ~known & ~word_guide, F.lit("unknown_folder")),
        F.when(~taken & known, F.lit("wrong_extension")),
        F.when(name.startswith(".~lock."), F.lit("lock_file_name")),
        F.when(~name.startswith(".~lock.") & (name.startswith("_") | name.startswith(".")),
               F.lit("hidden_name")),
        F.when(F.col("length") == 0, F.lit("empty_file")),
        F.when(late, F.lit("late")))
    return (landed.select("path", "landed_at", folder.alias("folder"), name.alias("file_name"),
                          "length", F.col("collection").isNotNull().alias("stored"),
                          F.explode(F.filter(issues, lambda x: x.isNotNull())).alias("issue")))

"""Troubleshooting guides: extracted Word tables into named tables.

Each job takes a session and the folder holding the tables
(``word_grids``, ``table_catalog``, ``table_rows``, ``row_updates``,
``uploads``) and returns a DataFrame. Jobs that change state also write the
new state (catalog, rows, counters, quarantine) as new Parquet versions
under the session's checkpoint folder, never over what they read. With
``state`` they write below that folder, and the next job continues from it.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from stokehold.functions.text import lower_ascii
from stokehold.operators import loading as L
from stokehold.operators import named as N
from stokehold.operators import playbook as P
from stokehold.operators.changes import changed_contents
from stokehold.operators.files import landing_minute
from stokehold.operators.numbering import continue_ids, number_rows
from stokehold.session import fresh_dir, read_table, resolve
from stokehold.sources import documents
from stokehold.sources.state import StoredTables, highest_ids
from stokehold.sources.store import materialize, write_version


def _state(spark: SparkSession, folder: str):
    return (read_table(spark, folder, "word_grids"), read_table(spark, folder, "table_catalog"),
            read_table(spark, folder, "table_rows"))


def _empty_catalog(spark: SparkSession) -> DataFrame:
    return spark.createDataFrame([], "table_name string, table_ord bigint, headers array<string>")


def _empty_rows(spark: SparkSession) -> DataFrame:
    return spark.createDataFrame([], "table_name string, id bigint, cells array<string>")


# ------------------------------------------------------------ extraction views

def strip_cells(spark: SparkSession, folder: str) -> DataFrame:
    """Every extracted row with each cell stripped of surrounding white space."""
    return L.stripped_rows(read_table(spark, folder, "word_grids"))


def unique_headers(spark: SparkSession, folder: str) -> DataFrame:
    """Per extracted table with a header row: the stripped, de-duplicated headers."""
    return (L.table_shapes(read_table(spark, folder, "word_grids")).where(F.col("headers").isNotNull())
            .select("file_id", "table_idx", "headers"))


def shape_word_tables(spark: SparkSession, folder: str) -> DataFrame:
    """Data rows of every table of three or more rows, with title and headers."""
    return L.shaped_rows(read_table(spark, folder, "word_grids"))


def reject_bad_word_tables(spark: SparkSession, folder: str) -> DataFrame:
    """Tables and rows a load must refuse, with reasons (written as a quarantine)."""
    grids, catalog, _ = _state(spark, folder)
    rej = L.rejects(L.plan_load(grids, catalog))
    return materialize(spark, rej, "quarantine-word-tables")


def register_tables(spark: SparkSession, folder: str) -> DataFrame:
    """The catalog after a load: existing tables plus one per unseen title."""
    grids, catalog, _ = _state(spark, folder)
    return L.plan_load(grids, catalog).catalog_after


def distinct_incoming_rows(spark: SparkSession, folder: str) -> DataFrame:
    """First of the exactly equal incoming rows per table, aligned to its headers."""
    grids, catalog, _ = _state(spark, folder)
    return L.distinct_incoming(L.plan_load(grids, catalog).incoming)


def count_matches(spark: SparkSession, folder: str) -> DataFrame:
    """Per incoming row, the stored rows equal to it on its supplied columns."""
    grids, catalog, stored = _state(spark, folder)
    plan = L.plan_load(grids, catalog)
    return L.count_matches(plan.distinct_incoming_rows(), L.known_rows(stored, catalog), plan.masks())


def assign_row_ids(spark: SparkSession, folder: str) -> DataFrame:
    """Every incoming row numbered per table after the table's last stored id."""
    grids, catalog, stored = _state(spark, folder)
    plan = L.plan_load(grids, catalog)
    ids = L.assign_ids(plan.distinct_incoming_rows(), L.id_counters(stored))
    return ids.select(*L.POSITION, "table_name", "id")


def insert_new_rows(spark: SparkSession, folder: str, state: str | None = None) -> DataFrame:
    """Rows no stored or earlier row equals, added to the stored ones with new ids.

    Returns the added rows. With ``state``, the job continues from what the
    last one left there.
    """
    tables = StoredTables(spark, folder, state)
    catalog, stored, issued = _named_tables(tables)
    plan, inserted = L.load(read_table(spark, folder, "word_grids"), catalog, stored, clear_first=False, issued=issued)
    added = tables.write({"table_rows": inserted.select(*L.ROW_COLUMNS)}, add=True)[0]
    tables.write({"table_catalog": plan.catalog_after, "table_counters": _issued_ids(issued, stored, added)})
    tables.commit()
    return added


def _named_tables(tables: StoredTables) -> tuple[DataFrame, DataFrame, DataFrame | None]:
    """The catalog, the stored rows and the id counters that earlier jobs kept."""
    return tables.read("table_catalog"), tables.read("table_rows"), tables.counters("table_counters")


def _issued_ids(issued: DataFrame | None, *rows: DataFrame) -> DataFrame:
    """The largest id of each table in the counters and in any of the rows."""
    return highest_ids("table_name", issued, *[L.id_counters(r) for r in rows])


def full_refresh(tables: StoredTables, grids: DataFrame, catalog: DataFrame, stored: DataFrame,
                 issued: DataFrame | None = None) -> DataFrame:
    """Clear every table, then load ``grids``; write and return the new rows.

    The counters keep each table's highest id, cleared tables included.
    """
    plan, inserted = L.load(grids, catalog, stored, clear_first=True, issued=issued)
    rows = tables.write({"table_rows": inserted.select(*L.ROW_COLUMNS)})[0]
    tables.write({"table_catalog": plan.catalog_after, "table_quarantine": L.rejects(plan),
                  "table_counters": _issued_ids(issued, stored, rows)})
    tables.commit()
    return rows


def load_word_grids(spark: SparkSession, folder: str, state: str | None = None) -> DataFrame:
    """Flagship: full refresh of the named tables from the extracted grids."""
    tables = StoredTables(spark, folder, state)
    return full_refresh(tables, read_table(spark, folder, "word_grids"), *_named_tables(tables))


def reload_changes(spark: SparkSession, folder: str, state: str | None = None) -> DataFrame:
    """Preview a full refresh: the contents it would add to or remove from each named table.

    Nothing stored changes. With ``state``, the refresh is compared with what
    the last job left there.
    """
    catalog, stored, issued = _named_tables(StoredTables(spark, folder, state))
    plan, loaded = L.load(read_table(spark, folder, "word_grids"), catalog, stored, clear_first=True, issued=issued)
    return changed_contents(L.known_rows(stored, catalog), loaded, plan.catalog_after)


def distinct_word_table_entries(spark: SparkSession, folder: str) -> DataFrame:
    """The distinct entries of each table in the grids, as if nothing were stored."""
    grids = read_table(spark, folder, "word_grids")
    _, inserted = L.load(grids, _empty_catalog(spark), _empty_rows(spark))
    return inserted.select(*L.ROW_COLUMNS)


def load_summary_per_table(spark: SparkSession, folder: str) -> DataFrame:
    """Per table after a full refresh: rows offered, rejected, stored, duplicates.

    Every data row whose title has a table in the new catalog is offered to
    it, also if its source table is refused as a whole. Such rows are counted
    from the per-table frame; only ragged rows need the rows themselves.
    """
    grids, catalog, stored = _state(spark, folder)
    plan, inserted = L.load(grids, catalog, stored, clear_first=True)
    offered = plan.shapes.where((F.col("n_rows") >= 3) & F.col("table_name").isNotNull()).groupBy("table_name").agg(
        F.sum("n_data").alias("offered"), F.sum(F.when(F.col("reason").isNotNull(), F.col("n_data"))).alias("refused"))
    ragged = plan.data_rows.where("ragged").dropDuplicates(L.POSITION).groupBy("table_name").agg(F.count("*").alias("ragged"))
    kept = inserted.groupBy("table_name").agg(F.count("*").alias("stored"))
    rows = (plan.schemas.select("table_name", F.col("is_new").alias("new_table"))
            .join(offered, "table_name", "left").join(ragged, "table_name", "left").join(kept, "table_name", "left")
            .fillna(0, ["offered", "refused", "ragged", "stored"])
            .withColumn("rejected", F.col("refused") + F.col("ragged")))
    return rows.select("table_name", "offered", "rejected", "stored",
                       (F.col("offered") - F.col("rejected") - F.col("stored")).alias("duplicates"), "new_table")


def title_key_conflicts(spark: SparkSession, folder: str) -> DataFrame:
    """Title spellings that differ only in ASCII case or surrounding space."""
    grids, catalog, _ = _state(spark, folder)
    shapes = L.table_shapes(grids)
    spell = shapes.groupBy("title_key", F.col("title").alias("spelling")).agg(
        F.count(F.lit(1)).alias("tables"), F.min(F.struct("file_id", "table_idx")).alias("first"))
    named = catalog.select(lower_ascii("table_name").alias("title_key"),
                           F.col("table_name").alias("spelling"), F.lit(True).alias("in_catalog"))
    allsp = (spell.join(named, ["title_key", "spelling"], "full")
             .withColumn("tables", F.coalesce("tables", F.lit(0)).cast("long")))
    w = Window.partitionBy("title_key")
    first_table = F.min(F.when(F.col("first").isNotNull(), F.struct("first", "spelling"))).over(w)
    catalog_name = F.max(F.when(F.col("in_catalog"), F.col("spelling"))).over(w)
    chosen_spelling = F.coalesce(catalog_name, first_table["spelling"])
    return (allsp.withColumn("n", F.count(F.lit(1)).over(w))
            .where(F.col("n") >= 2)
            .select("title_key", "spelling", "tables",
                    (F.col("spelling") == chosen_spelling).alias("chosen")))


def header_conflicts(spark: SparkSession, folder: str) -> DataFrame:
    """Extracted tables whose headers differ from the schema they feed."""
    grids, catalog, _ = _state(spark, folder)
    plan = L.plan_load(grids, catalog)
    s = plan.shapes.where((F.col("n_rows") >= 3)
                          & (F.col("reason").isNull() | (F.col("reason") == "unknown_header"))
                          & (F.col("headers") != F.col("schema_headers")))
    outcome = (F.when(F.col("reason") == "unknown_header", F.lit("unknown_header"))
               .when(F.size("headers") < F.size("schema_headers"), F.lit("subset"))
               .otherwise(F.lit("reordered")))
    return s.select("file_id", "table_idx", "table_name", "headers", "schema_headers",
                    outcome.alias("outcome"))


def replay_rows(grids: DataFrame, catalog: DataFrame, counters: DataFrame,
                load_col: str = "file_id") -> tuple[L.LoadPlan, DataFrame]:
    """Apply each load (a value of ``load_col``) in order as its own full refresh.

    Every refresh empties the tables, so a load's rows are de-duplicated only
    within that load, and the catalog after all loads equals one registration
    over all grids in order (first definition wins either way; a table's
    ``created_in`` is the load that created it). Ids continue across loads in
    load order, so one numbering per table, bucketed by load, gives every
    load's ids at once. Returns the plan and the rows every load inserted,
    with their ``load``.
    """
    plan = L.plan_load(grids, catalog)
    incoming = plan.incoming.withColumn("load", F.col(load_col))
    kept = L.new_rows(incoming, None, plan, ["load", "table_name"])
    ranked = number_rows(kept, ["table_name"], "load", ["load", *L.POSITION], "rank")
    rows = continue_ids(ranked, counters, ["table_name"]).select("load", *L.ROW_COLUMNS)
    return plan, rows


def replay_loads(grids: DataFrame, catalog: DataFrame, counters: DataFrame,
                 load_col: str = "file_id", last_load: int | None = None
                 ) -> tuple[L.LoadPlan, DataFrame, DataFrame]:
    """The state after replaying every load: the last load's rows and the counters.

    Only the last load's rows are numbered; every earlier load contributes a
    count per table (a map-side-combined aggregation), and the last load's ids
    start after the table's counter plus those counts. ``last_load``
    defaults to the largest load in ``grids``; a last load without grid rows
    (an unreadable file) inserts nothing. Returns the plan, the rows inserted
    by the last load and the counters after all loads.
    """
    plan = L.plan_load(grids, catalog)
    incoming = plan.incoming.withColumn("load", F.col(load_col))
    kept = L.new_rows(incoming, None, plan, ["load", "table_name"])
    if last_load is None:
        last_load = grids.select(F.max(load_col)).scalar()
    per_load = kept.groupBy("table_name", "load").agg(F.count(F.lit(1)).alias("n"))
    before = (per_load.where(F.col("load") < last_load).groupBy("table_name")
              .agg(F.sum("n").alias("earlier")))
    start = (counters.join(before, "table_name", "full")
             .select("table_name", (F.coalesce("last_id", F.lit(0))
                                    + F.coalesce("earlier", F.lit(0))).cast("long").alias("last_id")))
    last = kept.where(F.col("load") == last_load)
    ranked = number_rows(last, ["table_name"], "file_id", L.POSITION, "rank")
    rows = continue_ids(ranked, start, ["table_name"]).select(*L.ROW_COLUMNS)
    total = per_load.groupBy("table_name").agg(F.sum("n").alias("added"))
    after = (counters.join(total, "table_name", "full")
             .select("table_name", (F.coalesce("last_id", F.lit(0))
                                    + F.coalesce("added", F.lit(0))).cast("long").alias("last_id")))
    return plan, rows, after


def replay_loads_in_order(spark: SparkSession, folder: str, state: str | None = None) -> DataFrame:
    """Each document as its own full refresh, in file_id order; the final state."""
    tables = StoredTables(spark, folder, state)
    catalog, stored, issued = _named_tables(tables)
    plan, last, counters = replay_loads(read_table(spark, folder, "word_grids"), catalog, _issued_ids(issued, stored))
    rows = tables.write({"table_rows": last})[0]
    tables.write({"table_catalog": plan.catalog_after, "table_quarantine": L.rejects(plan), "table_counters": counters})
    tables.commit()
    return rows


# ------------------------------------------------------------ Word uploads

def latest_word_documents(uploads: DataFrame) -> DataFrame:
    """The latest landing of each '.docx' path, ranked by (landed_at, path) as file_id.

    The ranking runs on the keys alone (one row per document); payloads are
    attached by one join. Exact repeated records may attach twice and then
    decode to identical rows, which every later step counts once.
    """
    docx = uploads.where(F.lower("path").endswith(".docx"))
    latest = docx.groupBy("path").agg(F.max("landed_at").alias("landed_at"))
    ranked = number_rows(latest.withColumn("minute", landing_minute()), [], "minute", ["landed_at", "path"],
                         "file_id").drop("minute")
    return ranked.join(docx.select("path", "landed_at", "content"), ["path", "landed_at"])


def extract_word_tables(spark: SparkSession, folder: str) -> DataFrame:
    """Rows of the top-level tables of the latest landing of each Word upload."""
    docs = latest_word_documents(read_table(spark, folder, "uploads"))
    rows = documents.word_tables(docs, ["path"]).select("path", "table_idx", "row_idx", "cells", "error")
    return rows.dropDuplicates(["path", "table_idx", "row_idx"])


def reload_troubleshooting_tables(spark: SparkSession, folder: str, state: str | None = None) -> DataFrame:
    """Full refresh from the uploaded Word guides (one batch of documents)."""
    uploads = read_table(spark, folder, "uploads")
    tables = StoredTables(spark, folder, state)
    docs = latest_word_documents(uploads)
    extracted = materialize(spark, documents.word_tables(docs, ["file_id", "path"]), "extracted-grids")
    bad_files = extracted.where(F.col("error").isNotNull()).select("path", "error")
    write_version(bad_files, fresh_dir(spark, "quarantine-word-files") + "/data")
    grids = extracted.where(F.col("error").isNull()).select(*L.POSITION, "cells")
    return full_refresh(tables, grids, *_named_tables(tables))


def reload_from_landing_folder(spark: SparkSession, landing: str, catalog: DataFrame,
                               stored: DataFrame) -> DataFrame:
    """Full refresh from the Word guides found under a landing folder.

    Same rules as ``reload_troubleshooting_tables``; the files are read with
    Spark's ``binaryFile`` source instead of the landing table.
    """
    from stokehold.sources.landing import read_landing
    docs = latest_word_documents(read_landing(spark, landing, "docx"))
    extracted = materialize(spark, documents.word_tables(docs, ["file_id", "path"]), "extracted-grids")
    write_version(extracted.where(F.col("error").isNotNull()).select("path", "error"),
                  fresh_dir(spark, "quarantine-word-files") + "/data")
    grids = extracted.where(F.col("error").isNull()).select(*L.POSITION, "cells")
    return full_refresh(StoredTables(spark, landing), grids, catalog, stored)


# ------------------------------------------------------------ named-table views

def view_table(spark: SparkSession, folder: str, names: Sequence[str] | None = None,
               columns: Sequence[str] | None = None, state: str | None = None) -> DataFrame:
    """Stored rows column by column; all catalog tables and columns unless some are named."""
    tables = StoredTables(spark, folder, state)
    return N.view_table(tables.read("table_catalog"), tables.read("table_rows"), names, columns)


def list_tables(spark: SparkSession, folder: str, state: str | None = None) -> DataFrame:
    return N.list_tables(StoredTables(spark, folder, state).read("table_catalog"))


def describe_tables(spark: SparkSession, folder: str, state: str | None = None) -> DataFrame:
    return N.describe_tables(StoredTables(spark, folder, state).read("table_catalog")).select(
        "table_name", F.col("position").cast("int"), "column_name")


def table_row_counts(spark: SparkSession, folder: str, state: str | None = None) -> DataFrame:
    tables = StoredTables(spark, folder, state)
    return N.table_row_counts(tables.read("table_catalog"), tables.read("table_rows"))


def update_table_rows(spark: SparkSession, folder: str, state: str | None = None) -> DataFrame:
    """Apply the batch of whole-row edits; write rows and rejected updates."""
    tables = StoredTables(spark, folder, state)
    after, rejected = N.update_rows(tables.read("table_catalog"), tables.read("table_rows"),
                                    read_table(spark, folder, "row_updates"))
    rows, _ = tables.write({"table_rows": after, "rejected_updates": rejected})
    tables.commit()
    return rows


def edit_then_load_tables(spark: SparkSession, folder: str, state: str | None = None) -> DataFrame:
    """Apply the submitted row edits, then add the extracted rows that the edited tables still lack.

    Returns all stored rows. Refused edits, tables and rows are written with
    their reasons. Both steps become current together.
    """
    tables = StoredTables(spark, folder, state)
    catalog, stored, issued = _named_tables(tables)
    after, rejected = N.update_rows(catalog, stored, read_table(spark, folder, "row_updates"))
    edited, _ = tables.write({"table_rows": after, "rejected_updates": rejected})
    plan, inserted = L.load(read_table(spark, folder, "word_grids"), catalog, edited, clear_first=False, issued=issued)
    added = tables.write({"table_rows": inserted.select(*L.ROW_COLUMNS)}, add=True)[0]
    tables.write({"table_catalog": plan.catalog_after, "table_counters": _issued_ids(issued, edited, added),
                  "table_quarantine": L.rejects(plan)})
    tables.commit()
    return tables.read("table_rows")


def clear_tables(spark: SparkSession, folder: str, names: Sequence[str] | None = None,
                 state: str | None = None) -> DataFrame:
    """Clear the named tables, or every catalog table; returns the rows that stay."""
    tables = StoredTables(spark, folder, state)
    catalog, stored, issued = _named_tables(tables)
    remaining, counters = N.clear_tables(catalog, stored, names, issued)
    rows, _ = tables.write({"table_rows": remaining, "table_counters": counters})
    tables.commit()
    return rows


def drop_tables(spark: SparkSession, folder: str, names: Sequence[str] | None = None,
                state: str | None = None) -> DataFrame:
    """Drop the named tables, or those that hold no stored rows; returns the catalog that stays."""
    tables = StoredTables(spark, folder, state)
    catalog, stored, issued = _named_tables(tables)
    if names is None:
        dropped = catalog.join(stored.select("table_name").distinct(), "table_name", "left_anti")
    else:
        dropped = spark.createDataFrame([(n,) for n in names], "table_name string")
    kept, rows, counters = N.drop_tables_frame(catalog, stored, dropped, _issued_ids(issued, stored))
    after, *_ = tables.write({"table_catalog": kept, "table_rows": rows, "table_counters": counters})
    tables.commit()
    return after


def duplicate_stored_rows(spark: SparkSession, folder: str) -> DataFrame:
    """Stored rows repeating an earlier row of their table, with the id to keep."""
    return N.duplicate_rows(read_table(spark, folder, "table_rows"))


def validate_named_tables(spark: SparkSession, folder: str) -> DataFrame:
    bad = N.validate_rows(read_table(spark, folder, "table_catalog"),
                          read_table(spark, folder, "table_rows"))
    return materialize(spark, bad, "quarantine-named-rows")


def approx_distinct_rows_per_table(spark: SparkSession, folder: str) -> DataFrame:
    return N.approx_distinct_rows(read_table(spark, folder, "table_catalog"),
                                  read_table(spark, folder, "table_rows"))


def export_named_tables(spark: SparkSession, folder: str, output: str | None = None,
                        state: str | None = None) -> DataFrame:
    """Write every catalog table as its own wide Parquet table."""
    from stokehold.operators.exports import export_named_tables as export
    root = resolve(spark, output) if output else fresh_dir(spark, "named-tables-export")
    tables = StoredTables(spark, folder, state)
    report = export(tables.read("table_catalog"), tables.read("table_rows"), root)
    return materialize(spark, report, "named-tables-export-report")


def fault_playbook(spark: SparkSession, folder: str, symptoms: Sequence[str] = P.SYMPTOM_HEADERS,
                   actions: Sequence[str] = P.ACTION_HEADERS, k: int = 3, state: str | None = None) -> DataFrame:
    """For every symptom in the named tables, the ``k`` actions most often recorded for it.

    ``symptoms`` and ``actions`` name the columns that hold them.
    """
    tables = StoredTables(spark, folder, state)
    counts = P.symptom_actions(tables.read("table_catalog"), tables.read("table_rows"), symptoms, actions)
    return P.most_frequent_actions(counts, k)


# A fault question a boiler operator asks; the job ranks stored rows for it.
DEFAULT_QUESTION = "급수펌프 소음 발생 원인과 조치"


def rag_troubleshooting_search(spark: SparkSession, folder: str,
                               question: str = DEFAULT_QUESTION, k: int = 10) -> DataFrame:
    """The stored troubleshooting rows most relevant to a free-text fault question."""
    from stokehold.operators.search import search_rows
    return search_rows(read_table(spark, folder, "table_catalog"),
                       read_table(spark, folder, "table_rows"), question, k)

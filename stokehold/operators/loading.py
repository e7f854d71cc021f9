"""Loading extracted Word tables into named tables.

A troubleshooting guide holds tables whose row 0 carries a title, row 1 the
headers and later rows the data. Every title becomes (or feeds) one named
table; its rows are de-duplicated against the stored rows and against each
other, and new rows get ids that continue the table's counter.

Inputs are long, not wide: ``grids(file_id, table_idx, row_idx, cells)``,
``catalog(table_name, table_ord, headers)`` and
``stored(table_name, id, cells)`` with ``cells`` aligned to the headers.

Rules that shape the plan:

* A title feeds the table whose key (stripped, ASCII A-Z lowered) it shares.
* Incoming tables are refused with a reason (``one_row``,
  ``header_collision``, ``unknown_header``); data rows whose cell count
  differs from the header count are refused as ``ragged_row``.
* Incoming rows are aligned to the table's headers by name, ignoring ASCII
  case; a column the source table lacks is NULL (not supplied).
* A row is inserted unless a stored row, or an earlier incoming row, equals
  it on every column it supplies. This order-dependent rule needs no
  sequential loop: a row is dropped exactly when some stored or earlier row
  matches it, because whatever dropped that earlier row matches too. So each
  row is projected onto every distinct supplied-column mask of its table that
  it covers, and one aggregation over (table, mask, projected values) finds
  the first row of each group. The group key holds the cell values, so a hot
  table does not become a hot group.
"""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from stokehold.functions.text import (
    has_header_collision,
    lower_ascii,
    strip_cells,
    strip_text,
    unique_headers,
)
from stokehold.operators.numbering import continue_ids, number_rows

POSITION = ["file_id", "table_idx", "row_idx"]
TABLE = ["file_id", "table_idx"]

ROW_COLUMNS = ["table_name", "id", "cells"]


def dedupe_grids(grids: DataFrame) -> DataFrame:
    """Exact repeated records count once; rows are clustered by source table.

    Used by the row views (stripped rows, shaped rows): hash-partitioning by
    (file_id, table_idx) once lets the de-duplication and their per-table
    join share one shuffle. A partition key is one table of one document, so
    its size is bounded by a document, never by a hot title. The load itself
    does not need it: repeated records give identical contributions to its
    aggregations.
    """
    return (grids.select(*POSITION, "cells")
            .repartition(*TABLE)
            .dropDuplicates(POSITION))


def stripped_rows(grids: DataFrame) -> DataFrame:
    """Every extracted row with each cell stripped of surrounding white space."""
    return dedupe_grids(grids).select(*POSITION, strip_cells("cells").alias("cells"))


def table_shapes(grids: DataFrame) -> DataFrame:
    """One row per extracted table: rows, data rows (after the headers), title, unique headers, title key.

    Repeated records count once. Rows are hash-partitioned by source table
    once, carrying only the keys and the cells of rows 0 and 1; the
    per-row de-duplication and the per-table aggregation then run in place.
    A partition key is one table of one document, never a hot title.
    """
    keyed = (grids.select(*POSITION, F.when(F.col("row_idx") <= 1, F.col("cells")).alias("head"))
             .repartition(*TABLE))
    per_row = keyed.groupBy(*POSITION).agg(F.max("head").alias("head"))
    agg = per_row.groupBy(*TABLE).agg(
        F.count(F.lit(1)).alias("n_rows"),
        F.count_if(F.col("row_idx") >= 2).alias("n_data"),
        F.max(F.when(F.col("row_idx") == 0, F.get(F.col("head"), 0))).alias("raw_title"),
        F.max(F.when(F.col("row_idx") == 1, F.col("head"))).alias("raw_headers"))
    title = strip_text(F.coalesce(F.col("raw_title"), F.lit("")))
    return agg.select(
        *TABLE, F.col("n_rows").cast("long").alias("n_rows"), "n_data",
        title.alias("title"),
        lower_ascii(title).alias("title_key"),
        unique_headers(strip_cells("raw_headers")).alias("headers"),
    )


def intrinsic_reason() -> Column:
    """Table-level refusals that do not depend on any other table."""
    return (F.when(F.col("n_rows") == 1, F.lit("one_row"))
            .when(F.col("headers").isNotNull() & has_header_collision("headers"),
                  F.lit("header_collision")))


def _missing_from(headers: str, schema: str) -> Column:
    """True when some header matches no schema column, ignoring ASCII case."""
    return F.exists(
        F.col(headers),
        lambda h: ~F.exists(F.col(schema), lambda s: lower_ascii(s) == lower_ascii(h)))


def catalog_keys(catalog: DataFrame) -> DataFrame:
    return catalog.select(
        lower_ascii("table_name").alias("title_key"),
        "table_name",
        F.col("headers").alias("schema_headers"),
        "table_ord")


@dataclass
class LoadPlan:
    """The frames of one load, shared by the reports that explain it."""

    shapes: DataFrame        # per source table: shape, reason, target table, mapping
    schemas: DataFrame       # per title key: table_name, schema_headers, is_new, created_in
    catalog_after: DataFrame  # catalog plus the tables this load creates
    data_rows: DataFrame     # data rows of candidate tables as extracted, with ragged flag
    incoming: DataFrame      # accepted rows aligned to their table (copies possible)

    def distinct_incoming_rows(self) -> DataFrame:
        """Accepted rows, each (file_id, table_idx, row_idx) once."""
        return self.incoming.dropDuplicates(POSITION)

    def distinct_data_rows(self) -> DataFrame:
        return self.data_rows.dropDuplicates(POSITION)

    def masks(self, per_load: bool = False) -> DataFrame:
        """Distinct supplied-column masks per target table (per load as well).

        Read from the small per-table frame, never from the rows.
        """
        cand = self.shapes.where((F.col("n_rows") >= 3) & F.col("reason").isNull())
        cols = (["load"] if per_load else []) + ["table_name"]
        return cand.select(F.col("file_id").alias("load"), "table_name",
                           F.col("mask").alias("m")).select(*cols, "m").distinct()

    def table_masks(self, per_load: bool = False) -> DataFrame:
        """For each source table the masks of the table it feeds.

        Rows get their masks by source table, so the rows of a hot title are
        not gathered by that title.
        """
        cand = self.shapes.where((F.col("n_rows") >= 3) & F.col("reason").isNull())
        scope = (["load"] if per_load else []) + ["table_name"]
        return (cand.select(*TABLE, F.col("file_id").alias("load"), "table_name")
                .join(self.masks(per_load), scope).select(*TABLE, "m"))


def _cut(df: DataFrame, purpose: str) -> DataFrame:
    """Write a small derived frame once and read it back (ends its lineage)."""
    from stokehold.sources.store import materialize
    return materialize(df.sparkSession, df, purpose)


def plan_load(grids: DataFrame, catalog: DataFrame, cut: bool = True) -> LoadPlan:
    """Shape, check and align one load of grids against a catalog.

    The per-table and per-title frames are small (one row per source table
    or title) but feed every branch of the load, so with ``cut`` they are
    computed once and written under the checkpoint folder; the row-level
    frames stay lazy and are read in one pass.
    """
    shapes = table_shapes(grids).withColumn("reason", intrinsic_reason())
    if cut:
        shapes = _cut(shapes, "load-table-shapes")
    known = catalog_keys(catalog)
    first_valid = (shapes.where((F.col("n_rows") >= 3) & F.col("reason").isNull())
                   .groupBy("title_key")
                   .agg(F.min(F.struct(*TABLE, "title", "headers")).alias("first")))
    new_tables = (first_valid.join(known.select("title_key"), "title_key", "left_anti")
                  .select("title_key",
                          F.col("first.title").alias("table_name"),
                          F.col("first.headers").alias("schema_headers"),
                          F.col("first.file_id").alias("first_file_id"),
                          F.col("first.table_idx").alias("first_table_idx")))
    base_ord = catalog.select(F.coalesce(F.max("table_ord"), F.lit(0))).scalar()
    new_tables = (number_rows(new_tables, [], "first_file_id", ["first_file_id", "first_table_idx"], "nth")
                  .withColumn("table_ord", (base_ord + F.col("nth")).cast("long")))
    schemas = (known.withColumn("is_new", F.lit(False))
               .withColumn("created_in", F.lit(None).cast("long"))
               .unionByName(new_tables.select("title_key", "table_name", "schema_headers",
                                              "table_ord", F.lit(True).alias("is_new"),
                                              F.col("first_file_id").alias("created_in"))))
    if cut:
        schemas = _cut(schemas, "load-schemas")
    catalog_after = schemas.select("table_name", "table_ord",
                                   F.col("schema_headers").alias("headers"))

    unknown = (F.col("n_rows") >= 3) & _missing_from("headers", "schema_headers")
    checked = (shapes.join(schemas.select("title_key", "table_name", "schema_headers", "is_new"),
                           "title_key", "left")
               .withColumn("reason", F.coalesce(
                   F.col("reason"), F.when(unknown, F.lit("unknown_header")))))
    # Position of each target column in the source table (-1: not supplied).
    mapping = F.transform(
        "schema_headers",
        lambda s: F.array_position(F.transform("headers", lambda h: lower_ascii(h)),
                                   lower_ascii(s)).cast("int") - 1)
    checked = checked.withColumn(
        "mapping", F.when(F.col("reason").isNull() & (F.col("n_rows") >= 3), mapping))
    checked = checked.withColumn(
        "mask", F.filter(F.transform("mapping", lambda m, i: F.when(m >= 0, i)),
                         lambda x: x.isNotNull()))
    if cut:
        checked = _cut(checked, "load-checked-tables")

    candidates = checked.where((F.col("n_rows") >= 3) & F.col("reason").isNull())
    data_rows = (grids.where(F.col("row_idx") >= 2).select(*POSITION, "cells")
                 .join(candidates.select(*TABLE, "title", "headers", "table_name",
                                         "mapping", "mask"), TABLE)
                 # As a difference, so that the widths do not become a join key and cost a shuffle.
                 .withColumn("ragged", F.size("cells") - F.size("headers") != 0))
    incoming = (data_rows.where(~F.col("ragged"))
                .select(*POSITION, "table_name", "mask",
                        F.transform("mapping", lambda m: F.when(m >= 0, strip_text(F.get(F.col("cells"), m))))
                        .alias("aligned")))
    return LoadPlan(checked, schemas, catalog_after, data_rows, incoming)


def rejects(plan: LoadPlan) -> DataFrame:
    """Refused tables (row_idx NULL) and refused ragged rows, with reasons."""
    tables = plan.shapes.where(F.col("reason").isNotNull()).select(
        *TABLE, F.lit(None).cast("int").alias("row_idx"), "reason")
    ragged = (plan.data_rows.where("ragged").select(*POSITION, F.lit("ragged_row").alias("reason"))
              .dropDuplicates(POSITION))
    return tables.unionByName(ragged)


def shaped_rows(grids: DataFrame) -> DataFrame:
    """Data rows (row_idx >= 2) of every table with at least three rows."""
    rows = dedupe_grids(grids)
    shapes = table_shapes(grids).where(F.col("n_rows") >= 3)
    return (rows.where(F.col("row_idx") >= 2)
            .join(shapes.select(*TABLE, "title", "headers"), TABLE)
            .select(*POSITION, "title", "headers", strip_cells("cells").alias("cells")))


def known_rows(stored: DataFrame, catalog: DataFrame) -> DataFrame:
    """Stored rows whose table_name is exactly a catalog table."""
    return stored.join(catalog.select("table_name").distinct(), "table_name", "left_semi")


def id_counters(stored: DataFrame) -> DataFrame:
    """Largest id ever stored per table_name (the next id is last_id + 1)."""
    return stored.groupBy("table_name").agg(F.max("id").alias("last_id"))


def _projections(incoming: DataFrame, stored: DataFrame | None, scope: list[str],
                 plan: LoadPlan) -> DataFrame:
    """Project rows onto every supplied-column mask of their table they cover."""
    per_load = "load" in scope
    inc = (incoming.join(plan.table_masks(per_load), TABLE)
           .where(F.forall("m", lambda i: F.get(F.col("aligned"), i).isNotNull()))
           .select(*scope, "m",
                   F.transform("m", lambda i: F.get(F.col("aligned"), i)).alias("key"),
                   F.struct(*POSITION, (F.col("m") == F.col("mask")).alias("own"),
                            F.size("aligned").alias("width")).alias("first"),
                   F.lit(False).alias("stored")))
    if stored is None:
        return inc
    sto = (stored.join(plan.masks(per_load), scope)
           .select(*scope, "m", F.transform("m", lambda i: F.get(F.col("cells"), i)).alias("key"))
           .where(F.forall("key", lambda x: x.isNotNull()))
           .select(*scope, "m", "key", F.lit(None).cast(inc.schema["first"].dataType).alias("first"),
                   F.lit(True).alias("stored")))
    return inc.unionByName(sto)


def new_rows(incoming: DataFrame, stored: DataFrame | None, plan: LoadPlan,
             scope: list[str] | None = None) -> DataFrame:
    """The incoming rows that no stored or earlier row of their table equals.

    ``scope`` lists the columns that delimit one table's de-duplication
    (``table_name``, plus a load number when loads are replayed); ``plan``
    knows the supplied-column masks of each scope. Repeated
    records contribute identical values to the aggregation, so they need no
    de-duplication first. Returns ``scope`` columns, the position and the
    aligned cells of inserted rows.
    """
    scope = scope or ["table_name"]
    groups = (_projections(incoming, stored, scope, plan)
              .groupBy(*scope, "m", "key")
              .agg(F.min("first").alias("first"), F.max("stored").alias("any_stored")))
    # In a row's own group the key holds exactly its supplied values, in mask
    # order, so the aligned cells are rebuilt from (mask, key, width) instead
    # of travelling through the shuffle a second time.
    width = F.col("first.width")
    cells = F.when(width > 0, F.transform(
        F.sequence(F.lit(0), width - 1),
        lambda i: F.when(F.array_contains("m", i),
                         F.get(F.col("key"), (F.array_position("m", i) - 1).cast("int")))))
    return groups.where(~F.col("any_stored") & F.col("first.own")).select(
        *scope, *[F.col(f"first.{c}").alias(c) for c in POSITION],
        F.coalesce(cells, F.array().cast("array<string>")).alias("cells"))


def distinct_incoming(incoming: DataFrame) -> DataFrame:
    """First of the exactly equal incoming rows per table (same supplied columns)."""
    return (incoming.groupBy("table_name", "aligned")
            .agg(F.min(F.struct(*POSITION)).alias("first"))
            .select("table_name", F.col("aligned").alias("cells"),
                    *[F.col(f"first.{c}").alias(c) for c in POSITION]))


def count_matches(incoming: DataFrame, stored: DataFrame, masks: DataFrame) -> DataFrame:
    """Per incoming row, the stored rows equal to it on its supplied columns."""
    counts = (stored.join(masks, "table_name")
              .select("table_name", "m",
                      F.transform("m", lambda i: F.get(F.col("cells"), i)).alias("key"))
              .where(F.forall("key", lambda x: x.isNotNull()))
              .groupBy("table_name", "m", "key").agg(F.count(F.lit(1)).alias("matches")))
    probes = incoming.select(*POSITION, "table_name", F.col("mask").alias("m"),
                             F.transform("mask", lambda i: F.get(F.col("aligned"), i)).alias("key"))
    return (probes.join(counts, ["table_name", "m", "key"], "left")
            .select(*POSITION, "table_name",
                    F.coalesce(F.col("matches"), F.lit(0)).cast("long").alias("matches")))


def assign_ids(rows: DataFrame, counters: DataFrame, scope: list[str] | None = None) -> DataFrame:
    """Number rows per table in arrival order, continuing after the counter."""
    scope = scope or ["table_name"]
    ranked = number_rows(rows, scope, "file_id", POSITION, "rank")
    return continue_ids(ranked, counters, scope).drop("rank")


def insert_rows(plan: LoadPlan, stored: DataFrame | None, counters: DataFrame) -> DataFrame:
    """Inserted rows with ids: table_name, id, cells and their source position."""
    inserted = new_rows(plan.incoming, stored, plan)
    return assign_ids(inserted, counters)


def load(grids: DataFrame, catalog: DataFrame, stored: DataFrame,
         clear_first: bool = True, issued: DataFrame | None = None) -> tuple[LoadPlan, DataFrame]:
    """One load of extracted grids into the named tables.

    With ``clear_first`` (a full refresh) every stored row is removed before
    inserting, so rows are de-duplicated only within the load, while each
    table's id counter continues after the largest id it had. ``issued``
    (table_name, last_id) holds the counters that earlier jobs kept; ids of
    rows that are gone by now are not issued again.
    """
    plan = plan_load(grids, catalog)
    counters = id_counters(stored)
    if issued is not None:
        counters = (counters.unionByName(issued.select("table_name", "last_id"))
                    .groupBy("table_name").agg(F.max("last_id").alias("last_id")))
    matchable = None if clear_first else known_rows(stored, catalog)
    return plan, insert_rows(plan, matchable, counters)

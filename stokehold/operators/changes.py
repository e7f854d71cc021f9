"""What a job would change, for review before anything is overwritten."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from stokehold.operators import sheets as S


def _aligned(cells: str, headers: str) -> Column:
    """Cells cut or filled with NULL to one for each header."""
    width = F.size(headers)
    return F.when(width > 0, F.transform(F.sequence(F.lit(0), width - 1), lambda i: F.get(F.col(cells), i))).otherwise(
        F.array().cast("array<string>"))


def changed_contents(before: DataFrame, after: DataFrame, catalog: DataFrame) -> DataFrame:
    """Contents that only one of two versions of the named tables holds.

    Both versions have ``table_name``, ``id`` and ``cells``; rows of tables
    that ``catalog`` lacks are left out. Rows are equal when all their cells
    are, NULL included; ids don't count. Each content of one side alone is one
    row: the smallest id that holds it, ``change`` ('removed' or 'added') and
    the number of ``copies``. Both versions are counted in one aggregation whose
    key holds the cells, so the rows of a large table are spread.
    """
    both = (before.select("table_name", "id", "cells", F.lit(1).alias("old"))
            .unionByName(after.select("table_name", "id", "cells", F.lit(0).alias("old"))))
    both = (both.join(catalog.select("table_name", "headers"), "table_name")
            .select("table_name", "id", "old", _aligned("cells", "headers").alias("cells")))
    found = both.groupBy("table_name", "cells").agg(
        F.min("id").alias("id"), F.sum("old").alias("removed"), F.count("*").alias("copies"))
    return found.where((F.col("removed") == 0) | (F.col("removed") == F.col("copies"))).select(
        "table_name", "id", F.when(F.col("removed") > 0, "removed").otherwise("added").alias("change"),
        "cells", "copies")


def changed_cells(headers: DataFrame, rows: DataFrame, edits: DataFrame) -> DataFrame:
    """Every sheet cell that edits really change, with its old and new kind and value.

    An absent cell is blank, as are all cells of a row that exists on one side
    only; ``row_change`` says which. Edits that are repeated, ignored or leave a
    cell as it was give no rows, and their order of arrival does not matter.
    Only rows that some edit names are compared.
    """
    meta = S.sheet_meta(headers, rows)
    edits = S.distinct_edits(edits)
    named = edits.select("file_id", "row_idx").distinct()
    before = S.kept_rows(rows.join(named, ["file_id", "row_idx"], "left_semi"), meta).select("file_id", "row_idx", "cells")
    after = S.apply_edit_state(before, meta, S.edit_state(S.edit_events(edits)))
    both = (before.withColumnRenamed("cells", "old").join(after.withColumnRenamed("cells", "new"), ["file_id", "row_idx"], "full")
            .join(meta.select("file_id", "names"), "file_id"))

    def side(cells: str, i: Column) -> Column:
        cell = F.get(F.col(cells), i)
        return F.struct(F.coalesce(cell["kind"], F.lit("blank")).alias("kind"), cell["value"].alias("value"))

    cells = F.transform("names", lambda name, i: F.struct(
        i.alias("position"), name.alias("column_name"), side("old", i).alias("old"), side("new", i).alias("new")))
    change = F.when(F.col("old").isNull(), "inserted").when(F.col("new").isNull(), "deleted").otherwise("updated")
    changed = F.filter(cells, lambda c: ~c["old"].eqNullSafe(c["new"]))
    return both.select("file_id", "row_idx", change.alias("row_change"), F.explode(changed).alias("c")).select(
        "file_id", "row_idx", F.col("c.position").cast("int").alias("position"), "c.column_name",
        F.col("c.old.kind").alias("old_kind"), F.col("c.old.value").alias("old_value"),
        F.col("c.new.kind").alias("new_kind"), F.col("c.new.value").alias("new_value"), "row_change")

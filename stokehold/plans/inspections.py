"""Inspection points over all checklists: outages and repairs."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from stokehold.operators import inspections as I
from stokehold.operators import playbook as P
from stokehold.operators import sheets as S
from stokehold.plans.sheets import checklist_results
from stokehold.session import read_table
from stokehold.sources.state import StoredTables
from stokehold.sources.store import materialize


def inspection_outages(spark: SparkSession, folder: str, check: str = "점검항목", result: str = "결과") -> DataFrame:
    """The periods in which each inspection point was out of order, from the dated checklists."""
    headers = read_table(spark, folder, "sheet_headers").where(F.col("collection") == "inspection_notes")
    rows = read_table(spark, folder, "sheet_rows")
    return I.outages(I.inspected_days(rows, S.sheet_meta(headers, rows), check, result))


def repair_worklist(spark: SparkSession, folder: str, failing: Sequence[str] = I.FAILING, k: int = 3,
                    state: str | None = None) -> DataFrame:
    """How often each inspection point failed, and the actions most often recorded for that fault.

    Workbooks that are left out are written as a table with the reason.
    """
    tables = StoredTables(spark, folder, state)
    results = materialize(spark, checklist_results(spark, folder, state=state), "checklist-results")
    actions = P.symptom_actions(tables.read("table_catalog"), tables.read("table_rows"))
    return I.repairs(results, actions, k, failing)

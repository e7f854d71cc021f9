"""When inspection points were out of order, and what to do about those that failed."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from stokehold.operators import sheets as S
from stokehold.operators.playbook import most_frequent_actions
from stokehold.operators.workbooks import cell_text

FAILING = ("불량", "교체 필요")
SOUND = "양호"
DATE_COLUMNS = ("date", "Date", "날짜")


def inspected_days(rows: DataFrame, meta: DataFrame, check: str, result: str, dates: Sequence[str] = DATE_COLUMNS,
                   failing: Sequence[str] = FAILING, sound: str = SOUND) -> DataFrame:
    """Whether each inspection point failed on each day it was looked at: check_item, day, failed.

    A row's day comes from the leftmost date column that holds a datetime. A
    day fails if any of its rows does, so repeated workbooks change nothing.
    """
    cell = lambda name: F.get("cells", (F.array_position("names", name) - 1).cast("int"))
    places = F.filter(F.transform("names", lambda n, i: F.when(n.isin(*dates), i)), lambda i: i.isNotNull())
    dated = F.filter(F.transform(places, lambda i: F.get(F.col("cells"), i)), lambda c: c["kind"] == "datetime")
    days = F.transform(dated, lambda c: c["value"].try_cast("timestamp_ntz").cast("date"))
    named = meta.where(F.array_contains("names", check) & F.array_contains("names", result))
    found = S.kept_rows(rows, named).select(
        cell_text(cell(check)).alias("check_item"), cell_text(cell(result)).alias("result"),
        F.get(F.filter(days, lambda d: d.isNotNull()), F.lit(0)).alias("day"))
    return (found.where(F.col("check_item").isNotNull() & F.col("day").isNotNull() & F.col("result").isin(*failing, sound))
            .groupBy("check_item", "day").agg(F.max(F.col("result") != sound).alias("failed")))


def outages(days: DataFrame) -> DataFrame:
    """Periods in which an inspection point was out of order, from its days.

    An outage starts on a failing day and ends on the next sound one. A window
    holds one row for each day on which a point was inspected.
    """
    order = Window.partitionBy("check_item").orderBy("day")
    ended = F.min(F.when(~F.col("failed"), F.col("day"))).over(order.rowsBetween(1, Window.unboundedFollowing))
    return (days.withColumn("ended_on", ended).where("failed").groupBy("check_item", "ended_on")
            .agg(F.min("day").alias("started_on"), F.count("*").alias("failed_days"))
            .select("check_item", "started_on", "ended_on", "failed_days"))


def repairs(results: DataFrame, actions: DataFrame, k: int, failing: Sequence[str] = FAILING) -> DataFrame:
    """Failed inspection points with the ``k`` actions most often recorded for a symptom of that name.

    ``results`` are counted checks (check_item, result, checks) and ``actions``
    counted actions (symptom, action, entries, tables). A point without actions gives one row.
    """
    failed = (results.groupBy("check_item").agg(
        F.sum(F.when(F.col("result").isin(*failing), F.col("checks"))).alias("failures"), F.sum("checks").alias("all"))
        .where("failures > 0").select("check_item", "failures", (F.col("failures") / F.col("all")).alias("failure_share")))
    wanted = actions.join(failed.select(F.col("check_item").alias("symptom")), "symptom", "left_semi")
    best = most_frequent_actions(wanted, k).withColumnRenamed("symptom", "check_item")
    return failed.join(best, "check_item", "left").select(
        "check_item", "failures", "failure_share", "rank", "action", "entries")

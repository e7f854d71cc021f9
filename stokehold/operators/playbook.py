"""Which action is recorded most often for a fault, over all named tables.

Guides name their columns freely: a symptom column is one whose header is a
given name, or that name with the number that a repeated header gets
(``증상``, ``증상_2``). Everything is counted per symptom and action before rows
meet by symptom, so the size of a fault's history does not matter: at most one
row per action is left of it, and Spark keeps only the first k of those in each
partition before it shuffles them.
"""

from __future__ import annotations

import re
from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from stokehold.functions.text import strip_text

SYMPTOM_HEADERS = ("증상", "Symptom")
ACTION_HEADERS = ("조치", "Action")


def header_positions(headers: str, names: Sequence[str]) -> Column:
    """Positions of the headers that equal a name, or a name and the number of a repeat."""
    pattern = rf"\A(?:{'|'.join(map(re.escape, names))})(?:_(?:[2-9]|[1-9][0-9]+))?\z"
    return F.filter(F.transform(headers, lambda h, i: F.when(h.rlike(pattern), i)), lambda i: i.isNotNull())


def _texts_at(positions: str) -> Column:
    """The distinct non-empty texts of a row at some positions, without outer white space."""
    texts = F.transform(positions, lambda i: strip_text(F.get(F.col("cells"), i)))
    return F.array_distinct(F.filter(texts, lambda x: x.isNotNull() & (x != "")))


def symptom_actions(catalog: DataFrame, stored: DataFrame, symptoms: Sequence[str] = SYMPTOM_HEADERS,
                    actions: Sequence[str] = ACTION_HEADERS) -> DataFrame:
    """How often each action is recorded for each symptom: symptom, action, entries, tables.

    A stored row counts once for every pair of one of its symptoms and one of
    its actions. Rows of tables that the catalog lacks are left out.
    """
    columns = (catalog.select("table_name", header_positions("headers", symptoms).alias("symptom_at"),
                              header_positions("headers", actions).alias("action_at"))
               .where((F.size("symptom_at") > 0) & (F.size("action_at") > 0)))
    pairs = (stored.join(columns, "table_name")
             .select("table_name", _texts_at("action_at").alias("actions"),
                     F.explode(_texts_at("symptom_at")).alias("symptom"))
             .select("table_name", "symptom", F.explode("actions").alias("action")))
    # Counting per table first lets Spark add up before the shuffle; the tables are then rows to count.
    return (pairs.groupBy("symptom", "action", "table_name").agg(F.count("*").alias("entries"))
            .groupBy("symptom", "action").agg(F.sum("entries").alias("entries"), F.count("*").alias("tables")))


def most_frequent_actions(counts: DataFrame, k: int) -> DataFrame:
    """The ``k`` actions with the most entries of every symptom, ranked from 1, ties by text."""
    order = Window.partitionBy("symptom").orderBy(F.desc("entries"), "action")
    return (counts.withColumn("rank", F.row_number().over(order)).where(F.col("rank") <= k)
            .select("symptom", "rank", "action", "entries", "tables"))

"""Dense, gap-free numbering of rows per scope without one task per scope.

``row_number().over(Window.partitionBy(scope).orderBy(...))`` sends every row
of a scope to one task, so one hot table (a third of all rows) would be one
straggler task. Here rows are first numbered inside (scope, bucket), where a
bucket is a number that is monotone in the ordering (a source document, a
landing minute), and then shifted by the prefix sum of the earlier buckets'
counts. The prefix sums have two levels too: only one row for each ``SPAN``
buckets meets the others of its scope.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F


# Buckets whose counts one window task sums.
SPAN = 1024


def number_rows(df: DataFrame, scope: Sequence[str], bucket: str,
                order: Sequence[str | Column], name: str = "rank") -> DataFrame:
    """Add ``name``: 1, 2, ... per ``scope`` in ``order``.

    ``bucket`` is a whole number that must be monotone in ``order``: every row of a smaller bucket
    sorts before every row of a larger one (normally ``order`` starts with
    ``bucket``). The result does not depend on partitioning.
    """
    scope = list(scope)
    keys = scope + [bucket]
    local = df.withColumn(
        "_local_rank", F.row_number().over(Window.partitionBy(*keys).orderBy(*order)))
    counts = (local.groupBy(*keys).agg(F.max("_local_rank").alias("_rows"))
              .withColumn("_span", F.floor(F.col(bucket) / SPAN)))
    # Buckets are summed within spans, and then the spans of a scope.
    in_span = Window.partitionBy(*scope, "_span").orderBy(bucket)
    spans = counts.groupBy(*scope, "_span").agg(F.sum("_rows").alias("_span_rows"))
    before = Window.partitionBy(*scope).orderBy("_span")
    starts = spans.select(*scope, "_span", (F.sum("_span_rows").over(before) - F.col("_span_rows")).alias("_start"))
    offsets = (counts.withColumn("_within", F.sum("_rows").over(in_span) - F.col("_rows"))
               .join(starts, [*scope, "_span"])
               .select(*keys, (F.col("_start") + F.col("_within")).alias("_offset")))
    return (local.join(offsets, keys)
            .withColumn(name, (F.col("_offset") + F.col("_local_rank")).cast("long"))
            .drop("_offset", "_local_rank"))


def continue_ids(ranked: DataFrame, counters: DataFrame, scope: Sequence[str],
                 rank: str = "rank", last_id: str = "last_id", name: str = "id") -> DataFrame:
    """id = counter's last issued id (0 when the scope has none) + rank."""
    return (ranked.join(counters, list(scope), "left")
            .withColumn(name, (F.coalesce(F.col(last_id), F.lit(0)) + F.col(rank)).cast("long"))
            .drop(last_id))

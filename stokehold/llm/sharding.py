"""Putting documents into shards of nearly equal size without splitting groups.

Longest-processing-time scheduling: items are taken from the largest to the
smallest, and each goes to the shard with the least load so far, which a heap
gives. Groups that are large beside a shard are items of their own; all others
are gathered by hash into a fixed number of bins first. So the schedule has a
bounded number of items, whatever the number of documents, and its shards
differ by no more than the last item placed.
"""

from __future__ import annotations

import heapq

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from stokehold.sources.store import materialize

BINS_PER_SHARD = 1024


def schedule(sizes: dict[int, int], shards: int) -> dict[int, int]:
    """Item -> shard, the largest item first, each to the least-loaded shard."""
    heap = [(0, shard) for shard in range(shards)]
    placed = {}
    for item, size in sorted(sizes.items(), key=lambda x: (-x[1], x[0])):
        load, placed[item] = heap[0]
        heapq.heapreplace(heap, (load + size, placed[item]))
    return placed


def assign_shards(rows: DataFrame, key: str, group: Column, size: Column, shards: int) -> DataFrame:
    """Add the columns ``shard`` and ``slot`` to rows; rows of one group share a shard.

    Sizes must not be null; a null group is a group like any other. ``key``
    spreads the numbering, so one shard or one group never becomes one task.
    Slots count the rows of a shard from 0 without gaps. An empty input gives
    an empty result; existing columns of the added names are replaced.
    """
    spark = rows.sparkSession
    bins = shards * BINS_PER_SHARD
    rows = materialize(spark, rows.drop("shard", "slot").withColumns({"_group": F.xxhash64(group), "_size": size}),
                       "shard-rows")
    groups = materialize(spark, rows.groupBy("_group").agg(F.sum("_size").alias("_total")), "shard-groups")
    mean = (groups.agg(F.sum("_total")).first()[0] or 0) / bins
    # Fewer than `bins` groups can be larger than the mean size of a bin.
    large = groups.where(F.col("_total") > mean).select("_group", F.col("_group").alias("_large"))
    item = F.coalesce("_large", F.pmod("_group", F.lit(bins))).alias("_item")
    loads = groups.join(F.broadcast(large), "_group", "left").groupBy(item).agg(F.sum("_total").alias("load"))
    placed = schedule({r["_item"]: r["load"] for r in loads.collect()}, shards)
    placed = spark.createDataFrame(list(placed.items()), "_item long, shard int")
    placed = (rows.join(F.broadcast(large), "_group", "left").withColumn("_item", item)
              .join(F.broadcast(placed), "_item").drop("_item", "_large", "_group", "_size"))
    return number_rows(placed, "shard", key)


def number_rows(rows: DataFrame, shard: str, key: str, cells: int = 1024) -> DataFrame:
    """Add ``slot``, which counts the rows of each shard from 0 without gaps.

    Rows are numbered inside cells of their shard, chosen by the key, and
    shifted by the number of rows in the cells before.
    """
    rows = rows.withColumn("_cell", F.pmod(F.xxhash64(key), F.lit(cells)).cast("int"))
    counts = rows.groupBy(shard, "_cell").agg(F.count("*").alias("_rows"))
    upto = F.sum("_rows").over(Window.partitionBy(shard).orderBy("_cell"))
    before = counts.select(shard, "_cell", (upto - F.col("_rows")).alias("_before"))  # one row a cell
    own = F.row_number().over(Window.partitionBy(shard, "_cell").orderBy(key))
    return (rows.withColumn("_own", own).join(F.broadcast(before), [shard, "_cell"])
            .withColumn("slot", F.col("_before") + F.col("_own") - 1).drop("_cell", "_own", "_before"))

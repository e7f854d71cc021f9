"""Connected components of a graph held as a table of links."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from stokehold.sources.store import materialize


def connected_components(links: DataFrame) -> DataFrame:
    """The component of every node that has a link: columns ``node`` and ``component``.

    ``links`` has two columns of node ids, in either direction and with
    repeats; links of a node to itself have no effect. A component is named
    by its smallest node. Every round moves the neighbours of a node to the
    smallest of them, first those above the node and then those below, until
    nothing changes; the rounds grow with the logarithm of a component's size.
    Each is written to shared storage, so none is computed twice. Without
    links the result is empty.
    """
    a, b = links.columns
    edges = materialize(links.sparkSession, links.select(
        F.greatest(a, b).alias("u"), F.least(a, b).alias("v")).where("u != v").distinct(), "links")
    before = None
    while True:
        both = edges.unionByName(edges.select(F.col("v").alias("u"), F.col("u").alias("v")))
        least = both.groupBy("u").agg(F.least(F.min("v"), F.col("u")).alias("m"))
        large = both.where("v > u").join(least, "u").select(F.col("v").alias("u"), F.col("m").alias("v")).distinct()
        least = large.groupBy("u").agg(F.min("v").alias("m"))
        small = large.join(least, "u")
        small = (small.select(F.col("v").alias("u"), F.col("m").alias("v"))
                 .unionByName(small.select("u", F.col("m").alias("v"))).where("u != v").distinct())
        edges = materialize(links.sparkSession, small, "links")
        now = edges.agg(F.count("*"), F.sum(F.xxhash64("u", "v").cast("decimal(38,0)"))).first()
        if now == before:
            break
        before = now
    return edges.select(F.col("u").alias("node"), F.col("v").alias("component")).unionByName(
        edges.select(F.col("v").alias("node"), F.col("v").alias("component")).distinct())

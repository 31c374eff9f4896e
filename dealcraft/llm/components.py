"""Connected components of a graph held in a table of links."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from dealcraft.session import cut_lineage


def _stars(links: DataFrame, large: bool) -> DataFrame:
    """Hang the larger (or the smaller) neighbours of each node on its least neighbour."""
    both = links.unionByName(links.select(F.col("b").alias("a"), F.col("a").alias("b")))
    around = both if large else both.where("b < a")
    least = around.groupBy("a").agg(F.min("b").alias("low")).select("a", F.least("a", "low").alias("low"))
    joined = around.join(least, "a")
    moved = joined.where("b > a").select(F.col("b").alias("a"), F.col("low").alias("b")) if large else (
        joined.select(F.col("b").alias("a"), F.col("low").alias("b"))
        .unionByName(least.select("a", F.col("low").alias("b"))))
    return moved.where("a <> b").distinct()


def connected_components(links: DataFrame) -> DataFrame:
    """``node`` and ``component``, its smallest node, for every node of ``links`` (``a``, ``b``).

    Neighbours are hung on the least node around them, by turns above and below, until
    every component is a star.  Each turn is an aggregation and a join by node, so a node
    with very many links is combined before the shuffle and its join can be split.
    """
    current = cut_lineage(links.select(F.greatest("a", "b").alias("a"), F.least("a", "b").alias("b"))
                          .where("a <> b").distinct())
    before = None
    while True:
        mark = current.agg(F.count(F.lit(1)), F.sum(F.xxhash64("a", "b").cast("decimal(38,0)"))).first()
        if mark == before or mark[0] == 0:
            break
        before = mark
        current = cut_lineage(_stars(_stars(current, large=True), large=False))
    return (current.select(F.col("a").alias("node"), F.col("b").alias("component"))
            .unionByName(current.select(F.col("b").alias("node"), F.col("b").alias("component"))).distinct())

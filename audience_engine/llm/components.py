"""Connected components of a graph whose links are spread over the cluster.

Links are turned into stars in alternating steps: each node passes its smallest
neighbour to its larger neighbours, then each node and its smaller neighbours are
tied to the smallest of them. When nothing changes, every node is linked to the
smallest node of its component alone. A node with very many links costs one row for
each link, never a list, and its rows can be split over tasks.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from audience_engine.llm.common import cut_lineage


def _to_smallest(links: DataFrame, both_ways: bool) -> DataFrame:
    """One star step over links (a, b) with a > b."""
    ends = links.select(F.col("a").alias("node"), F.col("b").alias("other"))
    if both_ways:
        ends = ends.union(links.select("b", "a"))
    smallest = ends.groupBy(F.col("node").alias("centre")).agg(F.min("other").alias("least")) \
        .withColumn("least", F.least("centre", "least"))
    met = ends.join(smallest, F.col("node") == F.col("centre"))
    if both_ways:
        return met.filter("other > node").select(F.col("other").alias("a"), F.col("least").alias("b")).distinct()
    return (met.select(F.col("other").alias("a"), F.col("least").alias("b"))
            .union(smallest.select("centre", "least")).filter("a > b").distinct())


def smallest_reachable(links: DataFrame) -> DataFrame:
    """(node, component) for every node of the links (a, b), whose type has an order.

    The component is its smallest node. Links of a node with itself or with null,
    repeated links, and either direction are allowed; without links there are no rows.
    """
    now = cut_lineage(links.select(F.greatest("a", "b").alias("a"), F.least("a", "b").alias("b"))
                      .filter(F.col("a") > F.col("b")).distinct())
    mark = None
    while True:
        now = cut_lineage(_to_smallest(_to_smallest(now, True), False))
        # Equal sums of hashes over equal counts: the same set of links as before.
        new = now.agg(F.count("*"), F.sum(F.xxhash64("a", "b").cast("decimal(38,0)"))).first()
        if new == mark:
            break
        mark = new
    found = now.select(F.col("a").alias("node"), F.col("b").alias("component"))
    return found.union(now.select("b", "b").distinct())

"""Connected components of a graph held as a table of links.

Alternates two rewiring steps, each one aggregate and one join over the links: every
node's larger neighbours, then its smaller ones, are linked to its smallest neighbour.
Links shrink towards stars centred on each component's smallest node, in a number of
passes that grows with the logarithm of the graph, however long its chains are. A node
with very many links is a skewed join key, which adaptive execution splits; nothing is
gathered in one task or on the driver.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from carehouse.session import WorkArea, stage


def _to_smallest(links: DataFrame, larger_only: bool) -> DataFrame:
    """Link the neighbours of each node ``u`` (and ``u``) to the smallest among them."""
    smallest = links.groupBy("u").agg(F.min("v").alias("m"))
    smallest = smallest.select("u", F.least("u", "m").alias("m"))
    moved = links.join(smallest, "u")
    if larger_only:
        return moved.where("v > u").select(F.col("v").alias("u"), F.col("m").alias("v"))
    own = smallest.select("u", F.col("m").alias("v"))
    return moved.where("v != m").select(F.col("v").alias("u"), F.col("m").alias("v")).unionByName(own)


def _are_stars(links: DataFrame) -> bool:
    """Whether every node has either one link to a smaller node or only links from larger ones."""
    ends = links.select(F.col("u").alias("node"), F.lit(1).alias("up"), F.lit(0).alias("down"))
    ends = ends.unionByName(links.select(F.col("v").alias("node"), F.lit(0).alias("up"), F.lit(1).alias("down")))
    ends = ends.groupBy("node").agg(F.sum("up").alias("up"), F.max("down").alias("down"))
    return ends.where("up + down > 1").isEmpty()


def connected_components(links: DataFrame) -> DataFrame:
    """Components of the undirected graph ``links`` (two bigint columns, in any order).

    Output: node, component (its smallest node); one row for every node of a link between
    two different nodes. Links with a null end are ignored; no links give no rows.
    """
    a, b = links.columns[:2]
    pairs = links.select(F.greatest(a, b).alias("u"), F.least(a, b).alias("v"))
    pairs = pairs.where(F.col(a).isNotNull() & F.col(b).isNotNull() & (F.col("u") != F.col("v")))
    with WorkArea(links.sparkSession, "components") as area:
        current = area.stage(pairs.distinct(), "links")
        while not _are_stars(current):
            both = current.unionByName(current.select(F.col("v").alias("u"), F.col("u").alias("v")))
            outer = _to_smallest(both, larger_only=True).distinct()
            current = area.stage(_to_smallest(outer, larger_only=False).distinct(), "links")
        members = current.select(F.col("u").alias("node"), F.col("v").alias("component"))
        roots = current.select(F.col("v").alias("node"), F.col("v").alias("component")).distinct()
        return stage(members.unionByName(roots), "components")

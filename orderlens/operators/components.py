"""Connected components of a graph given as a table of links."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from orderlens.session import written


def _towards_smallest(links: DataFrame, larger_only: bool, purpose: str) -> DataFrame:
    """Relink neighbours of each node to the smallest node among them and itself.

    With larger_only the neighbours above the node move (its smaller ones stay
    where they are); otherwise the node and its smaller neighbours do. The
    smallest nodes are written first: then only scans lie before the join, and Spark
    can split it at a node with very many neighbours.
    """
    if larger_only:
        links = links.unionByName(links.select(F.col("b").alias("a"), F.col("a").alias("b")))
        smallest = written(links.groupBy("a").agg(F.least("a", F.min("b")).alias("to")), purpose)
        moved = links.where("b > a").join(smallest, "a").select(F.col("b").alias("a"), F.col("to").alias("b"))
    else:
        smallest = written(links.groupBy("a").agg(F.min("b").alias("to")), purpose)
        moved = links.join(smallest, "a").select(F.col("b").alias("a"), F.col("to").alias("b"))
        moved = moved.where("a != b").unionByName(smallest.select("a", F.col("to").alias("b")))
    return moved.distinct()


def connected_components(links: DataFrame, purpose: str = "components") -> DataFrame:
    """(node, component) for every node of links (a, b): component is the smallest node reachable.

    Alternates two steps that hang each node's neighbours under the smallest
    one, until every component is a star around its smallest node. The number
    of rounds grows with the logarithm of the longest path. Links to itself
    and repeated links change nothing; nodes without a partner don't appear.
    """
    oriented = links.select(F.greatest("a", "b").alias("a"), F.least("a", "b").alias("b")).where("a != b").distinct()
    current, before = written(oriented, purpose), None
    while True:
        state = current.agg(F.count("*"), F.sum(F.xxhash64("a", "b").cast("decimal(38,0)"))).first()
        if state == before or not state[0]:
            break
        before = state
        halfway = written(_towards_smallest(current, True, purpose), purpose)
        current = written(_towards_smallest(halfway, False, purpose), purpose)
    members = current.select(F.col("a").alias("node"), F.col("b").alias("component"))
    return members.unionByName(members.select(F.col("component").alias("node"), "component").distinct())

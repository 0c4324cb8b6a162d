"""Connected components of a link table, as Spark joins and aggregations."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from ticketlens.session import shared_dir


def connected_components(links: DataFrame) -> DataFrame:
    """``links`` (a, b: long, undirected) to node, component: the smallest node reachable.

    Alternates two steps until no link changes: every node hands its larger
    neighbours, then its smaller ones, to its smallest neighbour. Paths shrink
    geometrically and the number of links never grows. Each state is
    checkpointed to the shared folder. Nodes without a link to another node
    have no row.
    """
    shared_dir(links.sparkSession)

    def star(edges: DataFrame, larger: bool) -> DataFrame:
        """Links each node's larger (or smaller) neighbours and itself to its smallest neighbour."""
        both = edges.union(edges.select("b", "a")) if larger else edges
        least = both.groupBy("a").agg(F.min("b").alias("least")).select(
            "a", F.least("a", "least").alias("least"))
        joined = both.join(least, "a")
        moved = joined.where(F.col("b") > F.col("a")) if larger else joined
        moved = moved.select(F.col("b").alias("a"), F.col("least").alias("b"))
        if not larger:
            moved = moved.union(least.select("a", F.col("least").alias("b")))
        return moved.where("a <> b").distinct()

    # Each link points from the larger node to the smaller one.
    edges = links.select(F.greatest("a", "b").alias("a"), F.least("a", "b").alias("b")).where("a <> b").distinct()
    edges = edges.checkpoint()
    seen = None
    while True:
        edges = star(star(edges, larger=True), larger=False).checkpoint()
        now = edges.agg(F.count("*"), F.sum(F.xxhash64("a", "b").cast("decimal(38,0)"))).first()
        if now == seen:
            break
        seen = now
    least = edges.groupBy(F.col("a").alias("node")).agg(F.min("b").alias("component"))
    return least.union(least.select("component", "component").distinct())

"""Connected components of a graph held in a table.

The graph is rewritten by alternating two star operations until it no longer
changes: every vertex then points at the smallest vertex of its component.
Each step is one aggregation and one join, so a vertex with very many edges is
pre-aggregated and its join partition can be split.  Steps are written to the
shared folder, and a lost executor repeats only the current one.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tablearn.session import cut_lineage


def _stars(edges: DataFrame) -> DataFrame:
    """Link every larger neighbour, and then every smaller one, to the smallest."""
    both = edges.union(edges.select(F.col("b").alias("a"), F.col("a").alias("b")))
    least = both.groupBy("a").agg(F.least("a", F.min("b")).alias("m"))
    large = (both.where("b > a").join(least, "a").select(F.col("b").alias("a"), F.col("m").alias("b"))
             .union(least.select("a", F.col("m").alias("b"))).where("a > b").distinct())
    lowest = large.groupBy("a").agg(F.min("b").alias("m"))
    return (large.join(lowest, "a").select(F.explode(F.array(F.col("a"), F.col("b"))).alias("a"), F.col("m").alias("b"))
            .where("a > b").distinct())


def connected_components(edges: DataFrame) -> DataFrame:
    """``(vertex, root)`` for every vertex of ``edges (a, b)`` but the roots themselves."""
    edges = cut_lineage(edges.select(F.greatest("a", "b").alias("a"), F.least("a", "b").alias("b"))
                        .where("a > b").distinct())
    seen = None
    while True:
        now = edges.agg(F.count("*"), F.sum(F.xxhash64("a", "b").cast("decimal(38,0)"))).first()
        if now == seen or not now[0]:
            return edges.select(F.col("a").alias("vertex"), F.col("b").alias("root"))
        seen = now
        edges = cut_lineage(_stars(edges))

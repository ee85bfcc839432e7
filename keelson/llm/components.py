"""Connected components of a graph too large for one machine."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from keelson.session import materialize


def _least_neighbour(edges: DataFrame) -> DataFrame:
    """``u, v, least``: each edge with the smallest node among u and its neighbours."""
    least = edges.groupBy(F.col("u").alias("_u")).agg(F.min("v").alias("least"))
    return edges.join(least, F.col("u") == F.col("_u")).select("u", "v", F.least("u", "least").alias("least"))


def _large_star(edges: DataFrame) -> DataFrame:
    """Links every larger neighbour of a node to the smallest one."""
    both = edges.union(edges.select("v", "u"))
    return _least_neighbour(both).where("v > u").select(F.col("v").alias("u"), F.col("least").alias("v"))


def _small_star(edges: DataFrame) -> DataFrame:
    """Links a node and its smaller neighbours to the smallest one (here always u > v)."""
    star = _least_neighbour(edges)
    return star.select(F.col("v").alias("u"), F.col("least").alias("v")).union(star.select("u", "least"))


def connected_components(edges: DataFrame) -> DataFrame:
    """``node, component`` for every node of the edges ``u, v``; a component is named
    after its smallest node.

    Large-star and small-star steps alternate until each node hangs on its smallest
    one.  Every step replaces edges and adds none, so the graph never grows; minima are
    combined before the shuffle, and each round is written to the checkpoint folder, so
    a lost executor costs no earlier round.  Self-links are ignored; null ends take no
    part.
    """
    now = materialize(
        edges.where("u <> v").select(F.greatest("u", "v").alias("u"), F.least("u", "v").alias("v")).distinct()
    )
    mark = None
    while True:
        seen = now.agg(F.count("*"), F.sum(F.xxhash64("u", "v").cast("decimal(38,0)"))).first()
        if seen == mark:
            return now.select(F.col("u").alias("node"), F.col("v").alias("component")).union(
                now.select("v", "v").distinct()
            )
        mark = seen
        now = materialize(_small_star(_large_star(now)).where("u <> v").distinct())

"""Connected components of a graph given as pairs of ids."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from panelflow.session import cut_lineage


def _state(edges: DataFrame) -> tuple:
    return tuple(edges.agg(F.count("*"), F.sum(F.xxhash64("a", "b").cast("decimal(38,0)"))).first())


def connected_components(links: DataFrame) -> DataFrame:
    """Map every linked ``node`` to ``component``, the smallest id it can reach.

    ``links`` has the integer columns ``a`` and ``b``. Nodes without a link to another node,
    and links with a null end, don't appear in the result. Large and small stars alternate:
    each node's neighbours move to its smallest neighbour until every component is a star
    around its smallest id. The number of steps grows with the logarithm of the longest path.
    """
    def down(a, b):
        return F.greatest(a, b).alias("a"), F.least(a, b).alias("b")

    edges = cut_lineage(links.where("a <> b").select(*down("a", "b")).distinct(), "links")
    state = _state(edges)
    while state[0]:
        both = edges.union(edges.select("b", "a"))
        least = both.groupBy("a").agg(F.least("a", F.min("b")).alias("m"))
        large = both.join(least, "a").where("b > a").select(F.col("b").alias("a"), F.col("m").alias("b")).distinct()
        least = large.groupBy("a").agg(F.min("b").alias("m"))
        small = (large.join(least, "a").where("b <> m").select(F.col("b").alias("a"), F.col("m").alias("b"))
                 .union(least).distinct())
        edges = cut_lineage(small, "stars")
        previous, state = state, _state(edges)
        if state == previous:
            break
    return (edges.select(F.col("a").alias("node"), F.col("b").alias("component"))
            .union(edges.select(F.col("b"), F.col("b")).distinct()))

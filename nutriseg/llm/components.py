"""Connected components of a graph by alternating large-star and small-star steps."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from nutriseg.llm.rows import join_groups
from nutriseg.session import staged


def _nearest(edges: DataFrame) -> DataFrame:
    """Every edge ``(u, v)`` with ``low``, the smallest node among ``u`` and its neighbours in ``edges``."""
    low = edges.groupBy("u").agg(F.min("v").alias("low"), F.count("*").alias("n"))
    return join_groups(edges, low, ["u"], "n").select("u", "v", F.least("u", "low").alias("low"))


def large_star(edges: DataFrame) -> DataFrame:
    """Link every larger neighbour of a node to the node's smallest neighbour."""
    both = edges.unionByName(edges.select(F.col("v").alias("u"), F.col("u").alias("v")))
    return _nearest(both).filter("v > u").select(F.col("v").alias("u"), F.col("low").alias("v"))


def small_star(edges: DataFrame) -> DataFrame:
    """Link a node and its smaller neighbours to the smallest of them."""
    near = _nearest(edges)
    ends = F.explode(F.array("u", "v")).alias("u")
    return near.select(ends, F.col("low").alias("v")).filter("u > v").distinct()


def connected_components(edges: DataFrame) -> DataFrame:
    """``node, component`` for every node with an edge; a component is named by its smallest node.

    ``edges`` has the long columns ``u`` and ``v``; loops, repeated edges and edges with
    nulls do no harm. The steps repeat until every component is a star around its
    smallest node, which takes about as many rounds as the logarithm of its size. Each
    round is written to the shared scratch folder.
    """
    edges = edges.select(F.greatest("u", "v").alias("u"), F.least("u", "v").alias("v"), (F.col("u") + F.col("v")).alias("both"))
    edges = staged(edges.filter("both is not null and u > v").select("u", "v").distinct(), "edges")
    state = lambda df: tuple(df.agg(F.count("*"), F.expr("bit_xor(xxhash64(u, v))")).first())
    last = state(edges)
    while last[0]:
        edges = staged(small_star(staged(large_star(edges), "large-star")), "small-star")
        now = state(edges)
        if now == last:
            break
        last = now
    return edges.select(F.col("u").alias("node"), F.col("v").alias("component")).unionByName(edges.select(F.col("v").alias("node"), F.col("v").alias("component")).distinct())

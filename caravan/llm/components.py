"""Connected components of a graph of any size."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from caravan.llm.scratch import Scratch


def connected_components(edges: DataFrame, scratch: Scratch) -> DataFrame:
    """``(id, component)`` for every id in ``edges(a, b)``; a component is named by its smallest
    id.

    Each round links the neighbours of every node to the smallest of them, first the larger
    neighbours and then the smaller ones, until every component is a star around its smallest
    id. That takes a number of rounds logarithmic in the size of the graph, and no task ever
    holds the neighbours of a node together.
    """
    stars = scratch.table(_forward(edges))
    while True:
        both = stars.union(stars.select("b", "a"))
        least = both.groupBy("a").agg(F.least("a", F.min("b")).alias("root"))
        large = _forward(both.where("b > a").join(least, "a").select("b", "root"))
        least = large.groupBy("a").agg(F.min("b").alias("root"))
        linked = large.join(least, "a")
        small = _forward(linked.select("b", "root").union(linked.select("a", "root")))
        after = scratch.table(small)
        if _same(stars, after):
            break
        stars = after
    return (stars.select(F.col("a").alias("id"), F.col("b").alias("component"))
            .union(stars.select("b", "b").distinct()))


def _forward(edges: DataFrame) -> DataFrame:
    """The edges from their larger to their smaller end, each once, without loops."""
    a, b = (F.col(c) for c in edges.columns)
    return (edges.select(F.greatest(a, b).alias("a"), F.least(a, b).alias("b"))
            .where("a <> b").distinct())


def _same(one: DataFrame, other: DataFrame) -> bool:
    state = [F.count("*"), F.sum(F.xxhash64("a", "b").cast("decimal(38,0)"))]
    return one.agg(*state).first() == other.agg(*state).first()

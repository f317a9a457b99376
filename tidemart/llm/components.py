"""Connected components of a graph by alternating star operations."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tidemart.llm.corpus import stored


def _state(edges: DataFrame) -> tuple:
    return tuple(edges.agg(F.count(F.lit(1)), F.sum(F.xxhash64("a", "b").cast("decimal(38,0)"))).first())


def _smallest(edges: DataFrame) -> DataFrame:
    return edges.groupBy("a").agg(F.min("b").alias("low"))


def connected(edges: DataFrame) -> DataFrame:
    """(vertex, component) for every vertex with an edge; a component is named by its smallest vertex.

    ``edges`` has two integer columns, ``a`` and ``b``. Each round ties the
    neighbours of every vertex to the smallest of them, which needs about as
    many rounds as the logarithm of the graph's width. Every round is
    written to the shared work folder.
    """
    edges = stored(edges.where("a != b").selectExpr("greatest(a, b) as a", "least(a, b) as b").distinct(), "edges")
    before = None
    while (now := _state(edges)) != before:
        before = now
        both = edges.unionByName(edges.selectExpr("b as a", "a as b"))
        # Larger neighbours move to the smallest neighbour (or the vertex itself if that is smaller).
        large = (both.join(_smallest(both), "a").where("b > a").selectExpr("b as a", "least(a, low) as b"))
        large = large.distinct()
        # Smaller neighbours, and the vertex itself, move to the smallest one.
        small = (large.join(_smallest(large), "a").selectExpr("explode(array(struct(b as a, low as b), struct(a as a, low as b))) as e")
                 .selectExpr("e.a", "e.b").where("a != b"))
        edges = stored(small.distinct(), "edges")
    return edges.selectExpr("a as vertex", "b as component").unionByName(
        edges.selectExpr("b as vertex", "b as component").distinct())

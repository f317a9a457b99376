"""Reachability in graphs given as tables of edges."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tidemart.session import cut_lineage


def reachable(starts: DataFrame, edges: DataFrame, start: Sequence[str], node: Sequence[str], to: Sequence[str]) -> DataFrame:
    """All nodes that can be reached, by start: rows of ``start`` and ``node`` columns.

    ``starts`` has both groups of columns; ``edges`` leads from ``node`` to
    ``to``. Each round follows only the nodes found in the round before and
    drops those known already, so cycles end and there are as many rounds as
    the longest of the shortest paths has edges.
    """
    columns = [*start, *node]
    found = fresh = cut_lineage(starts.select(*columns).distinct())
    while not fresh.isEmpty():
        further = fresh.join(edges, list(node)).select(*start, *[F.col(t).alias(n) for t, n in zip(to, node, strict=True)])
        fresh = cut_lineage(further.distinct().join(found, columns, "left_anti"))
        found = found.unionByName(fresh)
    return found

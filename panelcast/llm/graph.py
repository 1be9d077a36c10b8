"""Connected components of a graph given as an edge table."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from panelcast.session import cut_lineage


def components(edges: DataFrame) -> DataFrame:
    """Label every linked node with the smallest node it can reach.

    ``edges`` has long columns ``a`` and ``b``; repeats, loops and NULL ends
    are allowed and ignored. Returns ``(node, component)`` for every node that
    has a smaller node in its component, so roots and lone nodes are absent.

    Alternates two steps until nothing changes: each node hands its larger
    neighbours to its smallest one, then its smaller neighbours likewise. The
    number of rounds grows with the logarithm of the longest path. A node's
    neighbours are only ever reduced to a minimum, so no task gathers them.
    """
    links = cut_lineage(
        edges.where("a <> b").select(F.greatest("a", "b").alias("high"), F.least("a", "b").alias("low")).distinct()
    )
    before = None
    while (now := _signature(links)) != before:
        before = now
        links = cut_lineage(_to_smaller(_to_larger(links)))
    return links.select(F.col("high").alias("node"), F.col("low").alias("component"))


def _signature(links: DataFrame) -> tuple:
    return tuple(links.agg(F.count("*"), F.sum(F.xxhash64("high", "low").cast("decimal(38,0)"))).first())


def _to_larger(links: DataFrame) -> DataFrame:
    """Connect the larger neighbours of each node to the smallest of it and its neighbours."""
    lowest = links.groupBy(F.col("high").alias("node")).agg(F.min("low").alias("least"))
    return (
        links.withColumnRenamed("low", "node")
        .join(lowest, "node", "left")
        .select("high", F.coalesce("least", "node").alias("low"))
        .distinct()
    )


def _to_smaller(links: DataFrame) -> DataFrame:
    """Connect each node and its smaller neighbours to the smallest neighbour."""
    lowest = links.groupBy("high").agg(F.min("low").alias("least"))
    moved = links.join(lowest, "high").where("low <> least").select(F.col("low").alias("high"), F.col("least").alias("low"))
    return moved.union(lowest.select("high", F.col("least").alias("low"))).distinct()

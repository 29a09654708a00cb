"""Connected components of a graph given as a table of edges."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tidemark.session import ensure_checkpoint_dir


def _linked_to_least(edges: DataFrame) -> DataFrame:
    """Each ``node`` of (node, other) rows with the least node among it and its others."""
    return edges.groupBy("node").agg(F.least(F.col("node"), F.min("other")).alias("root"))


def connected_components(edges: DataFrame) -> DataFrame:
    """(``node``, ``component``) for every node of the edges (``a``, ``b``) of an undirected graph.

    A component is named after its least node.  Edges are contracted towards least
    neighbours, first from greater neighbours and then from lesser ones, until every node
    hangs on its component's least node; that takes few rounds even for long chains.  Each
    round is kept in the shared checkpoint folder.
    """
    ensure_checkpoint_dir(edges.sparkSession)
    state = None
    links = edges.where("a <> b").select(F.greatest("a", "b").alias("node"),
                                         F.least("a", "b").alias("other")).distinct().checkpoint()
    while True:
        counted = links.agg(F.count("*"), F.sum(F.xxhash64("node", "other").cast("decimal(38,0)"))).first()
        if counted == state:
            break
        state = counted
        both = links.union(links.select("other", "node").toDF("node", "other"))
        greater = (both.join(_linked_to_least(both), "node").where("other > node")
                   .select(F.col("other").alias("node"), F.col("root").alias("other")).distinct())
        lesser = greater.join(_linked_to_least(greater), "node")
        links = (lesser.where("other <> root").select(F.col("other").alias("node"), F.col("root").alias("other"))
                 .union(lesser.select("node", "root")).distinct().checkpoint())
    named = links.select("node", F.col("other").alias("component"))
    return named.union(named.select("component", "component")).distinct()

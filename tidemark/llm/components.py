"""Connected components of a graph too large for one machine."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tidemark.llm.tables import by_shuffle, saved


def _ranked(node: str, turn: int) -> Column:
    return F.struct(F.xxhash64(node, F.lit(turn)).alias("h"), F.col(node).alias("root"))


def connected_components(links: DataFrame, a: str = "a", b: str = "b") -> DataFrame:
    """(node, root) for every node of ``links``; two nodes have one root exactly if links connect them.

    Each pass merges every node into the neighbour that a fresh random order puts first
    and keeps only links between different merged nodes.  A constant share of the nodes
    goes per pass, so the passes grow with the logarithm of the graph.  Links of one busy
    node are reduced where they lie; no neighbour list is ever collected.  Links with a
    null end and links of a node to itself add nothing.
    """
    ends = links.select(F.col(a).alias("a"), F.col(b).alias("b"))
    edges = saved(ends.union(ends.select("b", "a")).filter("a <> b").distinct())
    merges = []
    while not edges.isEmpty():
        turn = len(merges)
        merge = saved(
            edges.groupBy("a").agg(F.min(_ranked("b", turn)).alias("best"))
            .select(F.col("a").alias("node"), F.least(F.col("best"), _ranked("a", turn)).root.alias("root"))
        )
        merges.append(merge)
        left, right = merge.toDF("a", "ra"), merge.toDF("b", "rb")
        edges = saved(
            edges.join(by_shuffle(left), "a").join(by_shuffle(right), "b").filter("ra <> rb")
            .select(F.col("ra").alias("a"), F.col("rb").alias("b")).distinct()
        )
    if not merges:
        return edges.select(F.col("a").alias("node"), F.col("b").alias("root"))
    roots = merges.pop()
    while merges:
        later = roots.toDF("root", "last")
        roots = merges.pop().join(by_shuffle(later), "root", "left").select("node", F.coalesce("last", "root").alias("root"))
    return roots

"""Connected components of a graph that is too large for one machine."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from touchline.llm.tables import settled


def connected_components(links: DataFrame) -> DataFrame:
    """(node, root) for every node of ``links`` (columns ``a`` and ``b``), root
    being the smallest node it is connected to.

    Alternates two steps until nothing changes: every node links its larger
    neighbours to its smallest one, then its smaller ones.  Each keeps the
    components, never adds links, and leaves stars around their smallest node
    after a number of turns that grows with the logarithm of the longest path.
    """
    edges, before = settled(links.where("a <> b").select(F.greatest("a", "b").alias("a"), F.least("a", "b").alias("b"))
                            .distinct()), None
    while True:
        state = edges.agg(F.count("*"), F.sum(F.xxhash64("a", "b").cast("decimal(38,0)"))).first()
        if state == before:
            return edges.select(F.col("a").alias("node"), F.col("b").alias("root")).union(
                edges.select("b", "b").distinct())
        before = state
        edges = settled(_link_smaller(_link_larger(edges)))


def _link_larger(edges: DataFrame) -> DataFrame:
    both = edges.union(edges.select("b", "a"))
    least = both.groupBy(F.col("a").alias("_n")).agg(F.min("b").alias("_m"))
    least = least.select("_n", F.least("_n", "_m").alias("_m"))
    return (both.where("b > a").join(least, F.col("a") == F.col("_n"))
            .select(F.col("b").alias("a"), F.col("_m").alias("b")).distinct())


def _link_smaller(edges: DataFrame) -> DataFrame:
    least = edges.groupBy(F.col("a").alias("_n")).agg(F.min("b").alias("_m"))
    others = (edges.join(least, F.col("a") == F.col("_n")).where("b <> _m")
              .select(F.col("b").alias("a"), F.col("_m").alias("b")))
    return others.union(least.select("_n", "_m")).distinct()

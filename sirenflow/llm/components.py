"""Connected components of a link table, found by joins."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from sirenflow.llm.tables import stored


def component_roots(links: DataFrame) -> DataFrame:
    """For links (a, b): each linked node and the least node of its component.

    Every pass hangs each node's larger neighbours, then its smaller ones, on
    the least neighbour. Components become stars after a number of passes that
    grows with the logarithm of their size. A null end or a link from a node to
    itself is ignored. No links give an empty result.
    """
    edges = stored(links.select(F.greatest("a", "b").alias("a"), F.least("a", "b").alias("b"))
                   .filter("a is not null and b is not null and a != b").distinct(), "links")
    before = None
    while True:
        state = edges.agg(F.count(F.lit(1)), F.sum(F.xxhash64("a", "b").cast("decimal(38,0)"))).first()
        if state == before or state[0] == 0:
            return edges.select(F.col("a").alias("node"), F.col("b").alias("root")).unionByName(
                edges.select(F.col("b").alias("node"), F.col("b").alias("root")).distinct())
        before = state
        edges = stored(_hang_smaller(_hang_larger(edges)), "links")


def _hang_larger(edges: DataFrame) -> DataFrame:
    both = edges.unionByName(edges.select(F.col("b").alias("a"), F.col("a").alias("b")))
    least = both.groupBy("a").agg(F.min("b").alias("m")).select("a", F.least("a", "m").alias("m"))
    # Links from a node to larger neighbours are the given ones, read from their smaller end.
    return (edges.select(F.col("b").alias("a"), F.col("a").alias("larger")).join(least, "a")
            .select(F.col("larger").alias("a"), F.col("m").alias("b")).distinct())


def _hang_smaller(edges: DataFrame) -> DataFrame:
    least = edges.groupBy("a").agg(F.min("b").alias("m"))
    moved = edges.join(least, "a").filter("b != m").select(F.col("b").alias("a"), F.col("m").alias("b"))
    return moved.unionByName(least.select("a", F.col("m").alias("b"))).distinct()

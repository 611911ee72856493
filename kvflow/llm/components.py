"""Connected components of a graph given as an edge table."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from kvflow.llm.common import stored

MOST_ROUNDS = 40


def _both_ways(edges: DataFrame) -> DataFrame:
    return edges.select("a", "b").union(edges.select(F.col("b").alias("a"), F.col("a").alias("b")))


def connected_components(edges: DataFrame) -> DataFrame:
    """`node, root` for every node of `edges` (`a`, `b`, both long); `root` is the
    smallest node of its component.

    Alternates two star steps until nothing changes: every node hands the
    smallest neighbour known to its larger neighbours, then to its smaller
    ones. The rounds grow with the logarithm of the longest path. Only minima
    are grouped; no node's neighbours are ever gathered.
    """
    edges = stored(edges.where("a <> b").select(F.greatest("a", "b").alias("a"), F.least("a", "b").alias("b")).distinct(), "edges")
    state = None
    for _ in range(MOST_ROUNDS):
        around = stored(_both_ways(edges), "neighbours")
        least = around.groupBy("a").agg(F.least(F.min("b"), F.col("a")).alias("m"))
        large = around.join(stored(least, "least"), "a").where("b > a").select(F.col("b").alias("a"), F.col("m").alias("b"))
        large = stored(large.where("a <> b").distinct(), "large-star")
        least = large.groupBy("a").agg(F.min("b").alias("m"))
        paired = large.join(stored(least, "least"), "a")
        small = paired.select(F.col("b").alias("a"), F.col("m").alias("b")).union(paired.select("a", F.col("m").alias("b")))
        edges = stored(small.where("a <> b").distinct(), "small-star")
        found = edges.agg(F.count(F.lit(1)), F.bit_xor(F.xxhash64("a", "b"))).first()
        if found == state:
            roots = edges.select(F.col("b").alias("node"), F.col("b").alias("root")).distinct()
            return edges.select(F.col("a").alias("node"), F.col("b").alias("root")).union(roots)
        state = found
    raise RuntimeError(f"components did not settle in {MOST_ROUNDS} rounds")

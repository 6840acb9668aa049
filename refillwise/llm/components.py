"""Connected components of a graph that does not fit one machine."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from refillwise.llm.common import stored


def connected_components(edges: DataFrame, max_rounds: int = 50) -> DataFrame:
    """``node`` and ``root``, the smallest node of its component.

    ``edges`` has long columns ``a`` and ``b``. In each round every node links
    its neighbours to the smallest of them, first the larger ones, then the
    smaller ones (Kiveris et al., "Connected components in MapReduce and
    beyond"). All neighbours of a node are never brought together.
    """
    edges = stored(edges.where("a != b").select(F.greatest("a", "b").alias("a"),
                                                F.least("a", "b").alias("b")).distinct(), "edges")
    for _ in range(max_rounds):
        both = edges.unionAll(edges.select(F.col("b").alias("a"), F.col("a").alias("b")))
        least = stored(both.groupBy("a").agg(F.least("a", F.min("b")).alias("m")), "least")
        large = stored(both.where("b > a").join(least, "a")
                       .select(F.col("b").alias("a"), F.col("m").alias("b")).distinct(), "large-star")
        least = stored(large.groupBy("a").agg(F.min("b").alias("m"), F.count("*").alias("n")), "least")
        if least.where("n > 1").isEmpty() and \
                least.join(least.select(F.col("a").alias("m")), "m", "left_semi").isEmpty():
            return least.select(F.col("a").alias("node"), F.col("m").alias("root")).unionAll(
                least.select(F.col("m").alias("node"), F.col("m").alias("root")).distinct())
        edges = stored(large.join(least, "a").select(
            F.explode(F.array(F.struct("a", F.col("m").alias("b")),
                              F.struct(F.col("b").alias("a"), F.col("m").alias("b")))).alias("e"))
            .select("e.a", "e.b").where("a != b").distinct(), "small-star")
    raise RuntimeError(f"components did not settle within {max_rounds} rounds")

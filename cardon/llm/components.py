"""Connected components of a graph given by its edges, for graphs of any size."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from cardon.llm.tables import stored


def components(edges: DataFrame) -> DataFrame:
    """One row ``(node, root)`` per node of ``edges(a, b)``; ``root`` is the smallest node of its component.

    Every round hangs the neighbours of a node under the smallest of them, first the larger neighbours and then
    the smaller ones, until nothing changes (alternating large-star and small-star). Only minima are gathered, so
    a node may have any number of neighbours. Rounds grow with the logarithm of the nodes. Edges with
    a NULL end and loops are ignored.
    """
    edges = edges.select("a", "b").where("a <> b").distinct()
    before = None
    while True:
        both = edges.unionByName(edges.select(F.col("b").alias("a"), F.col("a").alias("b")))
        least = both.groupBy("a").agg(F.min("b").alias("_m")).withColumn("_m", F.least("a", "_m"))
        large = (both.join(least, "a").where("b > a").select(F.col("b").alias("a"), F.col("_m").alias("b"))
                 .where("a <> b").distinct())
        # After the large star every edge leads from a node to a smaller one.
        down = large.groupBy("a").agg(F.min("b").alias("_m"))
        small = (large.join(down, "a").select(F.explode(F.array("a", "b")).alias("a"), F.col("_m").alias("b"))
                 .where("a <> b").distinct())
        edges = stored(small, "components")
        now = edges.agg(F.count(F.lit(1)), F.bit_xor(F.xxhash64("a", "b"))).first()
        if now == before:
            break
        before = now
    return edges.select(F.col("a").alias("node"), F.col("b").alias("root")).unionByName(
        edges.select(F.col("b").alias("node"), F.col("b").alias("root")).distinct())

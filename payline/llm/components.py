"""Connected components of a graph given as an edge table."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from payline.llm.durable import durable


def connected_components(edges: DataFrame, a: str, b: str) -> DataFrame:
    """Map every node of ``edges`` that isn't the least of its component to that least node.

    Returns distinct rows (``node``, ``root``). Alternates two steps until the
    edges no longer change: every node links its larger neighbours to its
    least one, then its smaller ones. The edge count never grows, and the
    number of rounds grows with the logarithm of the graph's size. Edges with
    a null end and loops are ignored.
    """
    pairs = edges.select(F.greatest(a, b).alias("node"), F.least(a, b).alias("root"))
    stars = durable(pairs.where(F.col(a).isNotNull() & F.col(b).isNotNull() & (F.col("node") != F.col("root"))).distinct())
    before = None
    while True:
        state = stars.agg(F.count("*"), F.bit_xor(F.xxhash64("node", "root"))).first()
        if state == before or not state[0]:
            return stars
        before = state
        both = stars.select(F.col("node").alias("at"), F.col("root").alias("to")).union(stars.select(F.col("root").alias("at"), F.col("node").alias("to")))
        least = both.groupBy("at").agg(F.min("to").alias("m")).select("at", F.least("at", "m").alias("m"))
        large = both.where("to > at").join(least, "at").select(F.col("to").alias("node"), F.col("m").alias("root")).distinct()
        lowest = large.groupBy("node").agg(F.min("root").alias("m"))
        small = large.join(lowest, "node").select(F.explode(F.array(F.struct("node", F.col("m").alias("root")), F.struct(F.col("root").alias("node"), F.col("m").alias("root")))).alias("e"))
        stars = durable(small.select("e.*").where("node != root").distinct())

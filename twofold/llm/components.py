"""Connected components of a large graph as joins and aggregations."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from twofold.session import materialize


def _toward_smallest(edges: DataFrame, larger_only: bool) -> DataFrame:
    """Connect each node's neighbours to the smallest node beside it.

    With ``larger_only`` all neighbours are looked at but only larger ones move;
    otherwise the smaller neighbours and the node itself move.
    """
    sides = edges.unionByName(edges.select(F.col("b").alias("a"), F.col("a").alias("b"))) if larger_only else edges
    least = sides.groupBy("a").agg(F.min("b").alias("least")).withColumn("least", F.least("a", "least"))
    moved = sides.join(least, "a")
    if larger_only:
        return moved.where("b > a").select(F.col("b").alias("a"), F.col("least").alias("b")).distinct()
    beside = moved.where("b <> least").select(F.col("b").alias("a"), F.col("least").alias("b"))
    return beside.unionByName(least.select("a", F.col("least").alias("b"))).distinct()


def components(edges: DataFrame) -> DataFrame:
    """(node, head) for every node of the edges (a, b): head is the smallest node it can reach.

    Alternating star contractions need a number of rounds that grows with the
    logarithm of the graph. Every round is written to the checkpoint folder.
    """
    pairs = edges.where("a <> b").select(F.greatest("a", "b").alias("a"), F.least("a", "b").alias("b")).distinct()
    state = None
    while True:
        pairs = materialize(_toward_smallest(_toward_smallest(pairs, True), False))
        last, state = state, pairs.agg(F.count(F.lit(1)), F.sum(F.xxhash64("a", "b").cast("decimal(38,0)"))).first()
        if state == last:
            break
    heads = pairs.select(F.col("b").alias("node"), F.col("b").alias("head")).distinct()
    return pairs.select(F.col("a").alias("node"), F.col("b").alias("head")).unionByName(heads)

"""Connected groups of a graph given by its edges."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from rendertrack.llm.rows import written


def connected_groups(edges: DataFrame) -> DataFrame:
    """``node`` and ``group`` (the group's smallest node) for all nodes of the
    edges ``a``, ``b``.

    Two steps alternate until nothing changes, each a count-sized shuffle:
    every node hands its smallest neighbour to its larger neighbours, then to
    its smaller ones. Edges shrink to stars around the smallest nodes in a
    number of rounds that grows with the logarithm of a group's width.
    """
    pairs = edges.select(F.greatest("a", "b").alias("node"), F.least("a", "b").alias("group"))
    pairs = written(pairs.where(F.col("node") != F.col("group")).distinct(), "groups")
    while True:
        both = pairs.union(pairs.select(F.col("group").alias("node"), F.col("node").alias("group")))
        least = both.groupBy("node").agg(F.least(F.min("group"), F.col("node")).alias("least"))
        larger = pairs.select(F.col("group").alias("node"), F.col("node").alias("other")).join(least, "node")
        stars = larger.select(F.col("other").alias("node"), F.col("least").alias("group"))

        own = stars.groupBy("node").agg(F.min("group").alias("least"))
        joined = stars.join(own, "node").where(F.col("group") != F.col("least"))
        moved = joined.select(F.col("group").alias("node"), F.col("least").alias("group"))
        after = written(own.select("node", F.col("least").alias("group")).union(moved).distinct(), "groups")
        if _same(pairs, after):
            smallest = after.select(F.col("group").alias("node"), "group").distinct()
            return after.union(smallest)
        pairs = after


def _same(before: DataFrame, after: DataFrame) -> bool:
    digest = (F.count("*"), F.sum(F.xxhash64("node", "group").cast("decimal(38,0)")))
    return before.agg(*digest).first() == after.agg(*digest).first()

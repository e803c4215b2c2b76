"""Exact-size samples drawn without replacement.

``DataFrame.sample(fraction)`` returns a random number of rows. An exact
sample of n rows orders rows by a seeded hash of all their values and keeps
the first n. Spark plans an ORDER BY followed by a LIMIT as a top-k: each task
keeps its own best n and only those reach the final merge, so no task sorts
the whole input. The choice depends only on row values and the seed, never on
how the data is split, and rows equal in every column are interchangeable, so
the result is always a sub-bag of the input. A very large sample would not
fit in a task's memory as a top-k, so it ranks all rows by the same hash with
the distributed global rank and keeps the first n.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from rendertrack.operators.ranking import with_global_rank

# Up to this many rows, a sample is drawn with Spark's top-k, which keeps n
# rows per task in memory. Larger samples rank the whole input by the seeded
# hash instead (a range-partitioned sort) and keep the first n ranks.
TOP_K_ROWS = 100_000


def hashed_order(frame: DataFrame, seed: int):
    cols = [F.col(c) for c in frame.columns]
    return [F.xxhash64(F.lit(seed), *cols), *[c.asc_nulls_first() for c in cols]]


def exact_sample(frame: DataFrame, n: int, seed: int = 0) -> DataFrame:
    """Up to ``n`` rows of ``frame`` (all of them when it has no more than n)."""
    if 0 <= n <= TOP_K_ROWS:
        return frame.orderBy(*hashed_order(frame, seed)).limit(n)
    return ranked_sample(frame, n, seed).drop("rank")


def ranked_sample(frame: DataFrame, n: int, seed: int = 0) -> DataFrame:
    """The sample with each row's 1-based ``rank`` in the order it was drawn."""
    if n < 0:
        raise ValueError(f"sample size must not be negative, got {n}")
    order = hashed_order(frame, seed)
    if n <= TOP_K_ROWS:
        picked = frame.orderBy(*order).limit(n)
        # at most TOP_K_ROWS rows, all in the one partition the limit leaves
        numbered = Window.orderBy(*hashed_order(picked, seed))
        return picked.select(F.row_number().over(numbered).alias("rank"), "*")
    ranked = with_global_rank(frame, order)
    return ranked.filter(F.col("rank") <= F.lit(n))

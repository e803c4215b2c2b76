"""Consecutive ranks 1..n over a total order, without a single-partition window.

``row_number()`` over a window with no PARTITION BY moves every row into one
task. Here the rows are range-partitioned and sorted by the order instead
(one shuffle, spread over all tasks); each row's position inside its sorted
partition comes from ``monotonically_increasing_id``, and a tiny table of
per-partition row counts, one row per partition, turns those positions into
global ranks. That table is the only thing broadcast and its size is bounded
by the number of partitions, not by the data.

The sorted, position-tagged rows are checkpointed to the session's checkpoint
folder before they are counted: positions come from nondeterministic
expressions, so the counts and the ranks must be read from one stored copy,
which also survives the loss of an executor.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from rendertrack.sources.locations import checkpoint_root

# monotonically_increasing_id puts the partition index in the upper 31 bits
# and the row's position within the partition in the lower 33 bits.
_ROW_BITS = 33


def with_global_rank(frame: DataFrame, order: Sequence[Column], rank_col: str = "rank") -> DataFrame:
    """``frame`` plus a 1-based rank in ``order``; rows equal in the order get
    consecutive ranks. The result keeps the sorted, range-partitioned layout."""
    checkpoint_root(frame.sparkSession)
    tagged = (
        frame.orderBy(*order)
        .select("*", F.spark_partition_id().alias("_part"), F.monotonically_increasing_id().alias("_mono"))
        .checkpoint(eager=True)
    )
    counts = tagged.groupBy("_part").agg(F.count(F.lit(1)).alias("_n"))
    before = Window.orderBy("_part").rowsBetween(Window.unboundedPreceding, -1)
    offsets = counts.select("_part", F.coalesce(F.sum("_n").over(before), F.lit(0)).alias("_offset"))
    within = F.col("_mono") - F.shiftleft(F.col("_part").cast("long"), _ROW_BITS)
    return tagged.join(F.broadcast(offsets), "_part").select(
        (F.col("_offset") + within + F.lit(1)).alias(rank_col), *frame.columns
    )


def with_prior_max(frame: DataFrame, order: str, value: str, out: str) -> DataFrame:
    """``frame`` plus ``out``: the largest ``value`` among rows that come
    before each row in ``order`` (NULL for the first row; NULL values ignored).

    A running maximum over one global order, without a single-partition
    window: the rows are range-partitioned and sorted by ``order`` and
    checkpointed; a window within each range partition gives the maximum so
    far inside it, and a table of one maximum per partition (bounded by the
    partition count) carries the maxima of all earlier partitions forward.
    """
    checkpoint_root(frame.sparkSession)
    tagged = frame.orderBy(order).select("*", F.spark_partition_id().alias("_part")).checkpoint(eager=True)
    so_far = Window.partitionBy("_part").orderBy(order).rowsBetween(Window.unboundedPreceding, -1)
    within = tagged.withColumn("_within", F.max(value).over(so_far))
    per_part = tagged.groupBy("_part").agg(F.max(value).alias("_part_max"))
    earlier = Window.orderBy("_part").rowsBetween(Window.unboundedPreceding, -1)
    carried = per_part.select("_part", F.max("_part_max").over(earlier).alias("_carried"))
    return within.join(F.broadcast(carried), "_part").select(
        *frame.columns, F.greatest("_within", "_carried").alias(out)
    )


def with_prior_sums(frame: DataFrame, order: Sequence[Column], sums: dict[str, Column]) -> DataFrame:
    """``frame`` plus, for each name in ``sums``, the total of that column over
    all rows that come before in ``order`` (0 for the first row).

    Each range partition sums its own rows; a table with one row per partition
    carries the totals of all earlier partitions forward.
    """
    checkpoint_root(frame.sparkSession)
    values = {f"_value_{name}": value for name, value in sums.items()}
    tagged = frame.withColumns(values).orderBy(*order)
    tagged = tagged.select("*", F.spark_partition_id().alias("_part"), F.monotonically_increasing_id().alias("_mono"))
    tagged = tagged.checkpoint(eager=True)

    def prior(window, name: str) -> Column:
        return F.coalesce(F.sum(name).over(window.rowsBetween(Window.unboundedPreceding, -1)), F.lit(0))

    per_part = tagged.groupBy("_part").agg(*(F.sum(value).alias(value) for value in values))
    earlier = per_part.select("_part", *(prior(Window.orderBy("_part"), f"_value_{name}").alias(f"_sum_{name}") for name in sums))
    within = Window.partitionBy("_part").orderBy("_mono")
    totals = {name: F.col(f"_sum_{name}") + prior(within, f"_value_{name}") for name in sums}
    return tagged.join(F.broadcast(earlier), "_part").select(*frame.columns, *(v.alias(k) for k, v in totals.items()))

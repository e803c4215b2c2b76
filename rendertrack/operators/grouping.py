"""Grouped row counts, with optional per-flag counts and a rank by size."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from rendertrack.operators.ranking import with_global_rank


def count_rows(
    frame: DataFrame, keys: Sequence[str], flags: Sequence[str] = (), count_col: str = "n"
) -> DataFrame:
    """One row per distinct key tuple (NULLs form their own group): the number
    of rows and, for each boolean column in ``flags``, how many rows have it
    true. Spark aggregates partially on each task first, so a key that holds a
    large share of the rows is combined before it is shuffled."""
    aggs = [F.count(F.lit(1)).alias(count_col)] + [F.count_if(F.col(f)).alias(f) for f in flags]
    return frame.groupBy(*keys).agg(*aggs)


def ranked_counts(frame: DataFrame, key: str, count_col: str = "n") -> DataFrame:
    """Rows per distinct non-NULL value of ``key``, ranked largest first and then
    by value in binary order, starting at 1."""
    counts = count_rows(frame.filter(F.col(key).isNotNull()), [key], count_col=count_col)
    ranked = with_global_rank(counts, [F.col(count_col).desc(), F.col(key).asc()])
    return ranked.select(key, count_col, "rank")

"""How long the backlog will last at the renderer's recent pace."""

from __future__ import annotations

from functools import cache

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from rendertrack.plans.report import finished_day, first_asset_days

#: Days before the latest logged one whose pace counts.
WINDOW_DAYS = 28
#: The backlog is done by then with a probability of so many percent.
PERCENTS = {"low": 5, "middle": 50, "high": 95}
#: Possible futures drawn for each number of days tried.
FUTURES = 4_000


def days_to_finish(backlog: int, per_day: list[int], window: int = WINDOW_DAYS) -> list[int | None]:
    """For each of ``PERCENTS``, after how many days ``backlog`` rows are done, if
    each day finishes as many as a day drawn from the window: ``per_day`` has its
    days with finished rows, all others finish none.

    How often each day of the window comes up in ``n`` draws is multinomial, so a
    try costs the same for ten days as for ten thousand.
    """
    if backlog == 0:
        return [0] * len(PERCENTS)
    if sum(per_day) == 0:
        return [None] * len(PERCENTS)
    amounts, days = np.unique(np.array(per_day, dtype=np.int64), return_counts=True)
    shares = np.append(days, window - days.sum()) / window

    @cache
    def done_percent(n: int) -> float:
        drawn = np.random.default_rng(n).multinomial(n, shares, FUTURES)
        return 100 * float(np.mean(drawn[:, :-1] @ amounts >= backlog))

    found = []
    for percent in PERCENTS.values():
        short, enough = 0, 1
        while done_percent(enough) < percent:
            short, enough = enough, 2 * enough
        while enough - short > 1:
            middle = (short + enough) // 2
            short, enough = (short, middle) if done_percent(middle) >= percent else (middle, enough)
        found.append(enough)
    return found


def backlog_forecast(images: DataFrame, usable: DataFrame, days: int = WINDOW_DAYS) -> DataFrame:
    """Per center its backlog, the rows finished in the last ``days`` days, and in
    how many days the backlog will be done: at best, in the middle and at worst.

    Rows are counted per center and day first; only those counts are forecast.
    The day of the latest record isn't over yet, so the window ends before it.
    """
    first = first_asset_days(usable)
    start, latest = first.agg(F.min("from")).scalar(), first.agg(F.max("to")).scalar()
    done = finished_day()
    # What was there before all logged days counts as finished on the first one.
    age = F.when(done.isNotNull(), F.datediff(latest, F.greatest(done, start)))
    dated = images.select("id", "center").join(first, "id", "left")
    dated = dated.select("center", done.isNull().alias("open"), F.when(age.between(1, days), age).alias("age"))
    counts = dated.groupBy("center", "open", "age").agg(F.count(F.lit(1)).alias("n"))
    in_window = F.when(F.col("age").isNotNull(), F.col("n"))
    centers = counts.groupBy("center").agg(
        F.coalesce(F.sum(F.when(F.col("open"), F.col("n"))), F.lit(0)).alias("backlog"),
        F.coalesce(F.sum(in_window), F.lit(0)).alias("finished"),
        F.collect_list(in_window).alias("per_day"),
    )

    @F.pandas_udf(", ".join(f"{name} long" for name in PERCENTS))
    def forecast(backlog: pd.Series, per_day: pd.Series) -> pd.DataFrame:
        rows = [days_to_finish(int(rows), list(counts), days) for rows, counts in zip(backlog, per_day)]
        return pd.DataFrame(rows, columns=list(PERCENTS), dtype="Int64")

    return centers.withColumn("days", forecast("backlog", "per_day")).select("center", "backlog", "finished", "days.*")

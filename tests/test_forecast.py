"""The backlog forecast against simulated days and exact probabilities."""

from __future__ import annotations

import math
import random
from datetime import datetime

import pytest

from rendertrack.plans.forecast import backlog_forecast, days_to_finish
from rendertrack.plans.manifest import usable_records
from tests.conftest import frame


def close(found, expected):
    return abs(found - expected) <= max(2, 0.1 * expected)


@pytest.mark.parametrize("backlog, per_day", [(40, [3, 1, 9]), (7, [7]), (500, list(range(1, 29))), (3, [1000])])
def test_forecast_is_close_to_days_drawn_one_by_one(backlog, per_day):
    rng, window = random.Random(1), per_day + [0] * (28 - len(per_day))

    def simulated():
        left, days = backlog, 0
        while left > 0:
            left, days = left - rng.choice(window), days + 1
        return days

    runs = sorted(simulated() for _ in range(3000))
    for found, percent in zip(days_to_finish(backlog, per_day), (5, 50, 95)):
        assert close(found, runs[math.ceil(len(runs) * percent / 100) - 1])


def test_forecast_of_one_image_and_of_a_huge_backlog():
    # One productive day in 28: the wait is geometric.
    for found, percent in zip(days_to_finish(1, [1]), (5, 50, 95)):
        assert close(found, math.ceil(math.log(1 - percent / 100) / math.log(27 / 28)))
    assert all(close(found, 280_000_000) for found in days_to_finish(10**9, [100]))
    assert days_to_finish(5, [2] * 28) == [3, 3, 3]


def test_rows_are_counted_by_center_and_day(spark):
    both = '{"synid":"%s","thumbnail":"t","minerva":"m"}'
    manifest = frame(spark, "asset_manifest", [
        (1, both % "before", datetime(2025, 5, 3)),  # the 28th day before the last one
        (2, both % "early", datetime(2025, 5, 2, 23)),
        (3, both % "today", datetime(2025, 5, 31, 1)),
        (4, both % "undated", None),  # counts from the first day on, May 1
        (5, '{"synid":"half","thumbnail":"t"}', datetime(2025, 5, 20)),
        (6, '{"synid":"late","minerva":"m"}', datetime(2025, 5, 1, 0)),
        (7, '{"synid":"late","thumbnail":"t"}', datetime(2025, 5, 30, 23)),
    ])
    images = [("before", "A"), ("before", "A"), ("early", "A"), ("today", "A"), ("late", "A"), ("half", "A"),
              ("undated", "B"), ("none", "C"), ("half", None)]
    found = backlog_forecast(spark.createDataFrame(images, "id string, center string"), usable_records(manifest, keep=["logged_at"]))
    counts = {r["center"]: (r["backlog"], r["finished"], r["low"] is None, r["high"]) for r in found.collect()}
    assert counts["A"][:3] == (1, 3, False)
    assert counts["B"] == (0, 0, False, 0)
    assert counts["C"] == counts[None] == (1, 0, True, None)
    empty = usable_records(frame(spark, "asset_manifest", []), keep=["logged_at"])
    found = backlog_forecast(spark.createDataFrame(images[:1], "id string, center string"), empty).collect()
    assert [tuple(r) for r in found] == [("A", 1, 0, None, None, None)]

from __future__ import annotations

import collections
import random

import pytest
from pyspark.sql import functions as F

from rendertrack.operators.grouping import ranked_counts
from rendertrack.operators.ranking import with_global_rank
from rendertrack.operators.sampling import exact_sample


def random_rows(n, seed):
    rnd = random.Random(seed)
    return [(rnd.choice(["a", "b", "c", None]), rnd.randint(0, 20)) for _ in range(n)]


@pytest.mark.parametrize("partitions", [1, 3, 17])
def test_global_rank_is_consecutive_and_ordered(spark, partitions):
    rows = random_rows(500, partitions)
    df = spark.createDataFrame(rows, "k string, v int").repartition(partitions)
    ranked = with_global_rank(df, [F.col("k").asc_nulls_first(), F.col("v").desc()]).collect()
    assert sorted(r["rank"] for r in ranked) == list(range(1, 501))
    in_rank_order = [(r["k"], r["v"]) for r in sorted(ranked, key=lambda r: r["rank"])]
    expected = sorted(rows, key=lambda kv: (kv[0] is not None, kv[0] or "", -kv[1]))
    assert in_rank_order == expected


def test_global_rank_of_empty_input(spark):
    df = spark.createDataFrame([], "k string")
    assert with_global_rank(df, [F.col("k")]).count() == 0


@pytest.mark.parametrize("n", [0, 1, 7, 60, 1000])
def test_exact_sample_is_a_sub_bag_of_exact_size(spark, n):
    rows = random_rows(300, 5) + [("dup", 1)] * 40
    df = spark.createDataFrame(rows, "k string, v int")
    got = [tuple(r) for r in exact_sample(df, n, seed=3).collect()]
    assert len(got) == min(n, len(rows))
    assert not collections.Counter(got) - collections.Counter(rows)


def test_exact_sample_does_not_depend_on_partitioning(spark):
    rows = random_rows(400, 9)
    a = spark.createDataFrame(rows, "k string, v int").repartition(1)
    b = spark.createDataFrame(rows, "k string, v int").repartition(13)

    def pick(df):
        return sorted((tuple(r) for r in exact_sample(df, 25, seed=7).collect()), key=str)

    assert pick(a) == pick(b)
    assert pick(a) != sorted((tuple(r) for r in exact_sample(a, 25, seed=8).collect()), key=str)


def test_exact_sample_rejects_negative_size(spark):
    with pytest.raises(ValueError):
        exact_sample(spark.createDataFrame([(1,)], "v int"), -1)


def test_ranked_counts_breaks_ties_by_value(spark):
    df = spark.createDataFrame([("b",), ("a",), ("c",), ("c",), (None,)], "t string")
    got = [tuple(r) for r in ranked_counts(df, "t").orderBy("rank").collect()]
    assert got == [("c", 2, 1), ("a", 1, 2), ("b", 1, 3)]


def test_large_samples_use_the_distributed_rank(spark, monkeypatch):
    from rendertrack.operators import sampling

    rows = random_rows(300, 11) + [("dup", 1)] * 30
    df = spark.createDataFrame(rows, "k string, v int").repartition(7)
    small = sorted((tuple(r) for r in exact_sample(df, 40, seed=2).collect()), key=str)
    monkeypatch.setattr(sampling, "TOP_K_ROWS", 5)
    large = sorted((tuple(r) for r in exact_sample(df, 40, seed=2).collect()), key=str)
    assert large == small
    ranks = sorted(r["rank"] for r in sampling.ranked_sample(df, 40, seed=2).collect())
    assert ranks == list(range(1, 41))


@pytest.mark.parametrize("partitions", [1, 4, 13])
def test_prior_max_matches_a_running_maximum(spark, partitions):
    from rendertrack.operators.ranking import with_prior_max

    rnd = random.Random(partitions)
    rows = [(i, rnd.choice([None, rnd.randint(0, 1000)])) for i in rnd.sample(range(10_000), 400)]
    df = spark.createDataFrame(rows, "pos long, v long").repartition(partitions)
    got = {r["pos"]: r["prior"] for r in with_prior_max(df, "pos", "v", "prior").collect()}
    best = None
    for pos, v in sorted(rows):
        assert got[pos] == best, pos
        if v is not None:
            best = v if best is None else max(best, v)

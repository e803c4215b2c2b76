"""Small corpora for the corpus operators. All texts are made up for the tests."""

from __future__ import annotations

import random

import pytest

SCHEMA = "doc_id long, text string, lang string, words string"


def corpus(spark, rows):
    """Documents with a null language and an extra column named like one of the
    operators' own."""
    return spark.createDataFrame([(doc_id, text, None, "x") for doc_id, text in rows], SCHEMA)


def sentence(seed, n):
    rng = random.Random(seed)
    return " ".join("".join(rng.choice("abcdefgh") for _ in range(rng.randint(2, 7))) for _ in range(n))


#: Null ids and texts, empty and blank texts, repeated rows, repeated ids, a long text.
ODD = [
    (None, None),
    (None, "Short one."),
    (1, ""),
    (2, " \n\t\n"),
    (3, "Same text twice"),
    (3, "Same text twice"),
    (4, "One id"),
    (4, "with two texts"),
    (5, sentence(5, 30_000)),
]


@pytest.fixture(scope="session")
def odd(spark):
    return corpus(spark, ODD)


@pytest.fixture(scope="session")
def nothing(spark):
    return corpus(spark, [])

"""Score documents for quality with a classifier that needs no bad examples.

Documents known to be good are the positives, all others are unlabelled web
text, a mixture of both kinds. If the share of good documents in that mixture
is known (the class prior), the risk on bad documents can be written with
positives and unlabelled rows alone:

    risk = prior * loss(positives as good)
         + max(0, loss(unlabelled as bad) - prior * loss(positives as bad))

The second line estimates a risk and so can't be negative; where it would be,
the model has begun to memorise the positives, and a step is taken back.
"""

from __future__ import annotations

from dataclasses import dataclass

import numpy as np
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from rendertrack.llm.samples import sample_by_label
from rendertrack.llm.text_stats import SHARES, text_stats

#: Documents drawn to learn from, of those with a label and of those without.
SAMPLE_ROWS = 40_000

#: Documents scoring lower are rejected.
LEAST_SCORE = 0.3

FOLDS = 5

STEPS = 1000
LEARNING_RATE = 0.02
SHRINKAGE = 1e-4


def is_held_out(doc_id: Column) -> Column:
    """Whether a document is set aside for testing, by a hash of its id. One
    without an id is, and so nothing is ever learned from it."""
    return F.crc32(F.coalesce(doc_id.cast("string"), F.lit("")).cast("binary")) % FOLDS == 0


@dataclass(frozen=True)
class QualityModel:
    """A logistic model over the text's ``SHARES`` and their square roots."""

    centre: tuple[float, ...]
    scale: tuple[float, ...]
    weights: tuple[float, ...]
    bias: float

    def score(self) -> Column:
        total = F.lit(self.bias)
        terms = [F.col(name) for name in SHARES] + [F.sqrt(name) for name in SHARES]
        for term, centre, scale, weight in zip(terms, self.centre, self.scale, self.weights):
            total += (term - centre) / scale * weight
        return 1 / (1 + F.exp(-total))


def fit(positives: np.ndarray, unlabelled: np.ndarray, prior: float) -> QualityModel:
    """Minimise the risk above by gradient steps with momentum."""
    positives, unlabelled = (np.hstack([rows, np.sqrt(rows)]) for rows in (positives, unlabelled))
    centre, scale = positives.mean(0), positives.std(0) + 0.05
    ones = lambda rows: np.hstack([(rows - centre) / scale, np.ones((len(rows), 1))])
    p, u = ones(positives), ones(unlabelled)
    w, mean, square = np.zeros(p.shape[1]), 0.0, 0.0
    for step in range(1, STEPS + 1):
        zp, zu = p @ w, u @ w
        good_p, good_u = 1 / (1 + np.exp(-zp)), 1 / (1 + np.exp(-zu))
        as_bad = np.logaddexp(0, zu).mean() - prior * np.logaddexp(0, zp).mean()
        bad_slope = good_u @ u / len(u) - prior * good_p @ p / len(p)
        slope = -bad_slope if as_bad < 0 else prior * (good_p - 1) @ p / len(p) + bad_slope
        slope = slope + SHRINKAGE * w
        mean, square = 0.9 * mean + 0.1 * slope, 0.999 * square + 0.001 * slope**2
        w = w - LEARNING_RATE * mean / (1 - 0.9**step) / (np.sqrt(square / (1 - 0.999**step)) + 1e-8)
    return QualityModel(tuple(centre.tolist()), tuple(scale.tolist()), tuple(w[:-1].tolist()), float(w[-1]))


def learn_from(docs: DataFrame, labels: DataFrame, rows: int = SAMPLE_ROWS) -> QualityModel:
    """A model from about ``rows`` labelled documents and as many others, none
    of them held out.

    Labels say which are good, and what share of labelled documents is. The web
    text is all that was drawn, with its labels put aside, so that it doesn't
    matter how few have none. Without any positives nothing can be told,
    and every document scores 0.5.
    """
    learned_from = docs.where(~is_held_out(F.col("doc_id")))
    counted = text_stats(sample_by_label(learned_from, labels, rows, unlabelled=rows))
    found = sorted(counted.select("row.doc_id", "row.quality", *SHARES).collect(), key=lambda row: row[0])
    table = np.array([row[2:] for row in found], float).reshape(-1, len(SHARES))
    quality = np.array([-1 if row[1] is None else row[1] for row in found], int)
    positives = table[quality == 1]
    if not len(positives):
        return QualityModel((), (), (), 0.0)
    return fit(positives, table, len(positives) / (quality >= 0).sum())


def score_documents(docs: DataFrame, model: QualityModel) -> DataFrame:
    """Every ``row`` with its ``score``, from 0 to 1."""
    return text_stats(docs).select("row", model.score().alias("score"))


def without_low_quality(docs: DataFrame, labels: DataFrame, least: float = LEAST_SCORE) -> DataFrame:
    """The rows of ``docs`` that score ``least`` or more by a model learned from
    them and ``labels``."""
    scored = score_documents(docs, learn_from(docs, labels))
    return scored.where(F.col("score") >= least).select("row.*")

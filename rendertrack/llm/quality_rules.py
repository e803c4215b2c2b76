"""Keep or drop documents by learned rules that people can read.

A rule is a conjunction of thresholds on text statistics, such as
``symbol_share > 0.12 and stop_share <= 0.03``, and marks documents of low
quality. Rules are learned one after another from labelled documents
(sequential covering): a rule grows by the threshold that gains most until it
covers no good document, is pruned on rows kept aside for that, and what it
covers is taken out before the next one. The list becomes one conditional
expression that Spark evaluates on every document.
"""

from __future__ import annotations

from dataclasses import dataclass

import numpy as np
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from rendertrack.llm.samples import sample_by_label
from rendertrack.llm.text_stats import SHARES, text_stats

#: Labelled documents drawn to learn from.
SAMPLE_ROWS = 40_000

#: Candidate thresholds a statistic, conditions a rule, rules a list.
THRESHOLDS = 64
MAX_CONDITIONS = 4
MAX_RULES = 12

#: A rule is kept if so much of what it covers among the rows kept aside is of
#: low quality, and if it covers at least so many rows in all.
LEAST_PRECISION = 0.95
LEAST_COVER = 5

FEATURES = tuple(SHARES)


@dataclass(frozen=True)
class Condition:
    feature: str
    above: bool
    threshold: float

    def column(self) -> Column:
        value = F.col(self.feature)
        return value > self.threshold if self.above else value <= self.threshold

    def mask(self, table: np.ndarray) -> np.ndarray:
        value = table[:, FEATURES.index(self.feature)]
        return value > self.threshold if self.above else value <= self.threshold


Rule = tuple[Condition, ...]


def covers(rule: Rule, table: np.ndarray) -> np.ndarray:
    return np.logical_and.reduce([c.mask(table) for c in rule], initial=True) & np.ones(len(table), bool)


def best_condition(table: np.ndarray, bad: np.ndarray) -> Condition | None:
    """The threshold with the highest information gain for the bad rows; of
    several equal ones in a row, the middle one."""
    before = np.log2(max(bad.mean(), 1e-9))
    best, gain = None, 0.0
    for i, feature in enumerate(FEATURES):
        values = np.unique(table[:, i])
        if len(values) < 2:
            continue
        middles = (values[1:] + values[:-1]) / 2
        cuts = middles[np.linspace(0, len(middles) - 1, min(THRESHOLDS, len(middles))).astype(int)]
        above = table[:, i, None] > cuts
        for is_above, mask in ((True, above), (False, ~above)):
            p, n = mask[bad].sum(0), mask[~bad].sum(0)
            gains = p * (np.log2(np.maximum(p, 1e-9) / np.maximum(p + n, 1)) - before)
            if gains.max() > gain + 1e-12:
                gain = gains.max()
                ties = np.flatnonzero(gains >= gain - 1e-12)
                best = Condition(feature, is_above, float(cuts[ties[len(ties) // 2]]))
    return best


def grow(table: np.ndarray, bad: np.ndarray) -> Rule:
    rule: Rule = ()
    while len(rule) < MAX_CONDITIONS:
        inside = covers(rule, table)
        if not (~bad[inside]).any() or (condition := best_condition(table[inside], bad[inside])) is None:
            break
        rule += (condition,)
    return rule


def prune(rule: Rule, table: np.ndarray, bad: np.ndarray) -> Rule:
    """The beginning of the rule that does best on other rows."""

    def worth(length: int) -> float:
        inside = covers(rule[:length], table)
        p, n = (inside & bad).sum(), (inside & ~bad).sum()
        return (p - n) / max(1, p + n)

    return rule[: max(range(1, len(rule) + 1), key=worth)] if rule else rule


def learn_rules(table: np.ndarray, bad: np.ndarray) -> list[Rule]:
    """Rules for the rows marked ``bad``; none if there are no such rows, or no
    others. Every third row is kept aside for pruning."""
    rules: list[Rule] = []
    aside = np.arange(len(bad)) % 3 == 2
    left = np.ones(len(bad), bool)
    while len(rules) < MAX_RULES and (bad & left & ~aside).any() and (~bad).any():
        grown = grow(table[left & ~aside], bad[left & ~aside])
        rule = prune(grown, table[left & aside], bad[left & aside])
        inside = covers(rule, table) & left
        tested = inside & aside
        precise = bad[tested].mean() >= LEAST_PRECISION if tested.any() else bad[inside].all()
        if not rule or inside.sum() < LEAST_COVER or not precise:
            break
        rules.append(rule)
        left &= ~inside
    return rules


def learn_from(docs: DataFrame, labels: DataFrame, rows: int = SAMPLE_ROWS) -> list[Rule]:
    """Rules from about ``rows`` labelled documents."""
    counted = text_stats(sample_by_label(docs, labels, rows))
    found = sorted(counted.select("row.doc_id", "row.quality", *FEATURES).collect())
    table = np.array([row[2:] for row in found], float).reshape(-1, len(FEATURES))
    return learn_rules(table, np.array([row[1] == 0 for row in found], bool))


def verdict(rules: list[Rule]) -> Column:
    """The number of the first rule that marks a document, or null."""
    found = F.lit(None).cast("int")
    for number, rule in reversed(list(enumerate(rules, 1))):
        together = F.lit(True)
        for condition in rule:
            together &= condition.column()
        found = F.when(together, number).otherwise(found)
    return found


def judge(docs: DataFrame, rules: list[Rule]) -> DataFrame:
    """Every ``row`` with its text statistics and ``rule``, the number of the rule
    that marks it as of low quality (null: none does)."""
    return text_stats(docs).withColumn("rule", verdict(rules))

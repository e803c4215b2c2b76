from __future__ import annotations

import random
import re
from collections import Counter, defaultdict
from math import comb

import pytest

from rendertrack.llm import decontamination, line_dedup, near_duplicates
from rendertrack.llm.graphs import connected_groups
from tests.llm.conftest import ODD, corpus, sentence


def test_shared_lines_stay_only_in_the_last_document(spark, odd, nothing):
    notice = "This line stands in many documents, word for word."
    rows = [(i, f"own {i}\n  {notice.upper() if i % 2 else notice}\t\nshort\n") for i in range(6)]
    rows += [(None, notice), (5, notice)]
    result = {(r.row.doc_id, r.n_lines): (r.n_dropped, r.text) for r in line_dedup.dedup_lines(corpus(spark, rows)).collect()}
    assert result[(0, 4)] == (1, "own 0\nshort\n")
    assert result[(5, 4)] == (0, rows[5][1]) and result[(5, 1)] == (0, notice)
    assert result[(None, 1)] == (1, "")
    same = line_dedup.without_shared_lines(odd)
    assert same.columns == odd.columns
    assert Counter((r.doc_id, r.text or "") for r in same.collect()) == Counter((d, t or "") for d, t in ODD)
    assert line_dedup.without_shared_lines(nothing).count() == 0


def test_benchmark_windows_are_found_wherever_they_stand(spark, odd, nothing, monkeypatch):
    items = [(1, sentence(1, 14)), (2, "Just four short words"), (2, sentence(2, 10)), (None, sentence(3, 12)), (9, None)]
    docs = [
        (1, f"{sentence(11, 9)} {items[0][1].upper()}! {sentence(12, 5)}"),
        (2, "so JUST four, short words; just four short words."),
        (3, " ".join(sentence(2, 10).split()[1:])),
        (4, f"{sentence(3, 12)} {items[0][1]}"),
        (5, "just four short"),
    ]
    benchmark = spark.createDataFrame(items, "item_id int, text string")
    expected = {1: (14, ["1"]), 2: (8, ["2"]), 3: (0, []), 4: (26, ["1"]), 5: (0, [])}
    for per_pass in (500_000, 3):
        monkeypatch.setattr(decontamination, "WINDOWS_PER_PASS", per_pass)
        found = decontamination.find_passages(corpus(spark, docs), benchmark).collect()
        assert {r.doc_id: (r.n_hit, r["items"]) for r in found} == expected
        assert {r.doc_id: r.n_words for r in found} == {d: len(re.findall("[a-zA-Z]+", t)) for d, t in docs}
    assert decontamination.find_passages(odd, benchmark).count() == len(ODD)
    assert decontamination.without_passages(odd, benchmark.limit(0)).count() == len(ODD)
    assert decontamination.find_passages(nothing, benchmark).count() == 0


def groups_by_comparing_all(rows, size, percent):
    sets = []
    for _, text in rows:
        words = (text or "").lower().split()
        n = min(size, len(words))
        sets.append({tuple(words[i : i + n]) for i in range(len(words) - n + 1)} if words else set())
    group = list(range(len(rows)))
    for i, a in enumerate(sets):
        for j, b in enumerate(sets[:i]):
            if a and b and len(a & b) * 100 >= len(a | b) * percent:
                old, new = group[i], group[j]
                group = [new if g == old else g for g in group]
    smallest = defaultdict(list)
    for (doc_id, _), g in zip(rows, group):
        smallest[g].append(doc_id)
    return {doc_id: min(smallest[g]) for (doc_id, _), g in zip(rows, group)}


@pytest.mark.parametrize("limit", [("BLOCK", 7), ("BLOCK_SHINGLES", 800)])
def test_groups_equal_those_of_comparing_all_pairs(spark, monkeypatch, limit):
    rng, rows = random.Random(7), []
    for base in range(6):  # copies with up to 14 of 120 words changed, in a random order of ids
        words = sentence(base, 120).split()
        for _ in range(25):
            copy = list(words)
            for at in rng.sample(range(120), rng.randint(0, 14)):
                copy[at] = f"z{rng.random()}"
            rows.append(" ".join(copy))
    rng.shuffle(rows)
    rows = list(enumerate([*rows, "two words", "Two  words", "", None]))
    monkeypatch.setattr(near_duplicates, *limit)
    found = near_duplicates.near_duplicate_groups(corpus(spark, rows), 4, 80).collect()
    assert {r.doc_id: r.group_id for r in found} == groups_by_comparing_all(rows, 4, 80)


def test_one_row_of_each_group_stays(odd, nothing):
    kept = near_duplicates.without_near_duplicates(odd)
    assert kept.columns == odd.columns
    assert Counter((r.doc_id, r.text) for r in kept.collect()) == Counter(set(ODD))
    assert near_duplicates.without_near_duplicates(nothing).count() == 0


def test_groups_of_a_long_chain(spark):
    edges = [(i, i + 1) for i in range(20)] + [(50, 40), (41, 50)]
    found = connected_groups(spark.createDataFrame(edges, "a long, b long")).collect()
    assert {r.node: r.group for r in found} == {**{i: 0 for i in range(21)}, 40: 40, 41: 40, 50: 40}


def test_the_estimate_loses_fewer_links_than_the_bands():
    n, chance = near_duplicates.MINIMA, 2.0**-near_duplicates.LOW_BITS
    similarity = near_duplicates.SIMILARITY_PERCENT / 100
    agree = similarity + (1 - similarity) * chance
    too_few = [k for k in range(n + 1) if (k / n - chance) / (1 - chance) < near_duplicates.LEAST_ESTIMATE]
    by_estimate = sum(comb(n, k) * agree**k * (1 - agree) ** (n - k) for k in too_few)
    by_bands = (1 - similarity**near_duplicates.BAND_ROWS) ** (n // near_duplicates.BAND_ROWS)
    assert by_estimate < by_bands

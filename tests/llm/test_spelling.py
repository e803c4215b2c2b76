from __future__ import annotations

import random
from collections import Counter

import pytest

from rendertrack.llm import spelling_variants
from tests.llm.conftest import ODD, corpus


def is_near(a, b):
    if len(a) == len(b):
        return sum(x != y for x, y in zip(a, b)) == 1
    short, long = sorted((a, b), key=len)
    return len(long) == len(short) + 1 and any(long[:i] + long[i + 1 :] == short for i in range(len(long)))


def variants_by_comparing_all(words):
    expected = {}
    forms = {}
    for word, n in words.items():
        near = [other for other in words if is_near(word, other)]
        best = min(near, key=lambda other: (-words[other], other), default=None)
        if best and words[best] >= 10 * n:
            forms[word] = best
        expected[word] = [n, len(near)]
    for word in words:
        root = word
        while root in forms:
            root = forms[root]
        expected[word] += [forms.get(word), words.get(forms.get(word)), root]
    return {word: tuple(row) for word, row in expected.items()}


@pytest.mark.parametrize("block", [50_000, 25])
def test_variants_equal_a_comparison_of_all_words(spark, monkeypatch, block):
    monkeypatch.setattr(spelling_variants, "BLOCK", block)
    rng = random.Random(block)
    base = ["aaaaaaa", "aaaaaaaa", "abababab", "éclairage", "eclairage", "thousands", "thousand", "housands"]
    words = base + ["".join(rng.choices("abé", k=rng.randint(7, 9))) for _ in range(150)]
    times = {word: rng.choice([2, 3, 25, 260]) for word in words} | {"thousands": 2, "thousand": 30, "thousandx": 400}
    texts = [" ".join(rng.choice([word, word.replace("a", "A")]) for _ in range(n)) for word, n in times.items()]
    docs = corpus(spark, [*enumerate(texts), (0, "onlyonce1seconds"), (0, None), (None, "short, words; short words")])
    found = spelling_variants.spelling_variants(docs).collect()
    assert len(found) == len(times)
    result = {r.word: (r.n, r.n_near, r.form, r.form_n, r.root) for r in found}
    assert result == variants_by_comparing_all(times)


def test_words_of_odd_rows(spark, odd, nothing):
    assert spelling_variants.spelling_variants(nothing).count() == 0
    counts = Counter(" ".join(text or "" for _, text in ODD).lower().split())
    found = {r.word: r.n for r in spelling_variants.spelling_variants(odd).collect()}
    assert found == {word: n for word, n in counts.items() if len(word) >= 7 and n >= 2}

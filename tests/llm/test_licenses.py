from __future__ import annotations

import re

from rendertrack.llm import license_notices
from rendertrack.llm.queries import license_labels
from tests.llm.conftest import ODD, corpus, sentence

PHRASES = {"mit": "under the mit license", "apache-2": "apache license version 2", "cc-by-nc": "cc by nc"}


def phrases_by_trying_every_place(text):
    words = re.findall(r"[^\x00-\x2F\x3A-\x60\x7B-\x7F]+", re.sub("[A-Z]", lambda m: m[0].lower(), text or ""))
    found = [
        (start, label)
        for label, phrase in PHRASES.items()
        for start in range(len(words))
        if words[start : start + len(phrase.split())] == phrase.split()
    ]
    return len(words), sorted(found)


def test_phrases_are_found_at_every_place(spark, tmp_path):
    texts = [
        "Released under the MIT License. And again, under the mit license!",
        "under the under the mit license cc by cc-by-nc 4.0",
        "Apache License, Version 2.0. CC BY NC apache license version 3",
        "under the MIT", "mit license", "underéthe mit license", "", None,
        f"{sentence(1, 5000)} CC BY\nNC {sentence(2, 5000)}",
    ]
    corpus(spark, enumerate(texts)).write.parquet(str(tmp_path / "documents.parquet"))
    result = {r.doc_id: r for r in license_labels(spark, str(tmp_path)).collect()}
    for doc_id, text in enumerate(texts):
        n_words, places = phrases_by_trying_every_place(text)
        row, starts = result[doc_id], [start for start, _ in places]
        assert (row.n_words, row.n_base) == (n_words, len(places))
        assert (row.first_word, row.last_word) == (min(starts, default=None), max(starts, default=None))
        assert row.base_labels == ",".join(sorted({label for _, label in places}))
        assert set(row.base_labels.split(",")) <= set(row.labels.split(",")) | {""}
        assert row.score == (1.0 if places else 0.0)


def test_longer_notices_may_differ_outside_their_key_phrase(spark, odd, nothing):
    grant = (
        "Permission is hereby granted, free of charge, to any person obtaining a copy of this software and "
        "associated documentation files, to deal in the Program {} restriction"
    )
    docs = corpus(spark, [
        (1, grant.format("without")), (2, grant.format("with").replace("free of charge", "for a fee")),
        (3, "licensed under the GNU General Public License, version 3."), (4, "GNU General Public License"),
    ])
    found = {r.doc_id: [(p.label, p.start) for p in r.places] for r in license_notices.find_licenses(docs).collect()}
    assert found == {1: [("mit", 0)], 2: [], 3: [("gpl-3", 3)], 4: []}
    assert license_notices.find_licenses(odd).count() == len(ODD)
    assert license_notices.find_licenses(nothing).count() == 0

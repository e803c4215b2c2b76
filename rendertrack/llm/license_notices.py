"""Find the licences that documents are released under.

Each licence is known by some of its notices, and each notice has a key phrase.
A positional index holds the two rarest words of that phrase, by the number of
documents that have them. A document's rare licence words are looked up in the
index, and a notice may stand where both of its words do, at the right distance
from each other. There its key phrase must stand in full, and most of its other
words in their places.

All of that is evaluated row by row next to the scan; only the counts of the
notices' own words leave it.
"""

from __future__ import annotations

import re
from dataclasses import dataclass
from itertools import chain

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from rendertrack.llm.decontamination import words_of

#: The least share of a notice's words that must stand in their places.
LEAST_SHARE = 0.75


@dataclass(frozen=True)
class Notice:
    """The wording of a licence notice. Without its ``key`` phrase it may be
    about another licence; a notice that gives none must be there in full."""

    label: str
    text: str
    key: str = ""

    @property
    def words(self) -> list[str]:
        return re.findall("[a-z0-9]+", self.text.lower())

    @property
    def key_words(self) -> list[str]:
        return re.findall("[a-z0-9]+", (self.key or self.text).lower())

    @property
    def key_at(self) -> int:
        size = len(self.key_words)
        return next(i for i in range(len(self.words)) if self.words[i : i + size] == self.key_words)


#: Short phrases that name a licence beyond doubt.
PHRASES = (
    Notice("mit", "under the MIT License"),
    Notice("apache-2", "Apache License Version 2"),
    Notice("cc-by-nc", "CC BY NC"),
)

#: Other notices in common use.
NOTICES = (
    Notice("agpl-3", "GNU Affero General Public License version 3"),
    Notice("bsd", "Redistribution and use in source and binary forms, with or without modification, are permitted "
           "provided that the following conditions are met", "redistribution and use in source and binary forms"),
    Notice("cc-by", "licensed under CC BY 4.0", "CC BY 4"),
    Notice("cc-by", "Creative Commons Attribution 4.0 International License", "Creative Commons Attribution 4"),
    Notice("cc-by-nc", "Creative Commons Attribution NonCommercial 4.0 International License",
           "Creative Commons Attribution NonCommercial 4"),
    Notice("cc-by-sa", "licensed under CC BY SA 4.0", "CC BY SA"),
    Notice("cc-by-sa", "Creative Commons Attribution ShareAlike 4.0 International License",
           "Creative Commons Attribution ShareAlike"),
    Notice("gpl-2", "GNU General Public License version 2"),
    Notice("gpl-2", "GNU General Public License as published by the Free Software Foundation; either version 2 of the "
           "License, or (at your option) any later version", "either version 2 of the license"),
    Notice("gpl-3", "GNU General Public License version 3"),
    Notice("gpl-3", "GNU General Public License as published by the Free Software Foundation, either version 3 of the "
           "License, or (at your option) any later version", "either version 3 of the license"),
    Notice("lgpl-3", "GNU Lesser General Public License version 3"),
    Notice("mit", "Permission is hereby granted, free of charge, to any person obtaining a copy of this software and "
           "associated documentation files, to deal in the Software without restriction",
           "permission is hereby granted free of charge to any person obtaining a copy"),
    Notice("mpl-2", "This Source Code Form is subject to the terms of the Mozilla Public License, v. 2.0",
           "Mozilla Public License v 2"),
    Notice("unlicense", "This is free and unencumbered software released into the public domain",
           "free and unencumbered software"),
)


def document_counts(texts: DataFrame, notices: tuple[Notice, ...]) -> dict[str, int]:
    """In how many documents each word of the notices stands, for words that
    any document has. The result is no larger than the notices."""
    known = F.array(*(F.lit(word) for word in sorted({word for notice in notices for word in notice.words})))
    found = texts.select(F.explode(F.array_intersect("words", known)).alias("word"))
    return dict(found.groupBy("word").agg(F.count("*")).collect())


def positional_index(notices: tuple[Notice, ...], counts: dict[str, int]) -> dict[str, list[Column]]:
    """Notices by the rarest word of their key phrase. An entry also holds the
    phrase's second rarest word and both places. Phrases with a word that no
    document has can't occur and are left out."""
    index: dict[str, list[Column]] = {}
    for number, notice in enumerate(notices):
        rarity = [(counts.get(word, 0), place, word) for place, word in enumerate(notice.key_words, notice.key_at)]
        (fewest, first_at, first), (_, second_at, second) = sorted(rarity)[:2]
        if fewest == 0:
            continue
        fields = {
            "notice": number, "label": notice.label, "first": first, "first_at": first_at, "second": second,
            "second_at": second_at, "key_at": notice.key_at,
        }
        lists = {"words": notice.words, "key": notice.key_words}
        index.setdefault(first, []).append(F.struct(
            *(F.lit(value).alias(name) for name, value in fields.items()),
            *(F.array(*map(F.lit, value)).alias(name) for name, value in lists.items()),
        ))
    return index


def places_of(words: Column, index: dict[str, list[Column]]) -> Column:
    """Where the notices of the index stand in a document's words, as structs of
    ``notice``, ``label``, ``start``, ``end`` and ``share`` of words in place."""

    def share(notice: Column, start: Column) -> Column:
        there = F.slice(words, start + 1, F.size(notice["words"]))
        same = F.filter(F.zip_with(there, notice["words"], lambda a, b: a.eqNullSafe(b)), lambda equal: equal)
        return F.size(same) / F.size(notice["words"])

    def stands(notice: Column, start: Column) -> Column:
        key = F.slice(words, start + notice["key_at"] + 1, F.size(notice["key"]))
        return F.when(start >= 0, key == notice["key"]).otherwise(False)

    def at_word(word: Column, at: Column) -> Column:
        start = lambda notice: at - notice["first_at"]
        partner = lambda notice: F.get(words, start(notice) + notice["second_at"])
        near = F.filter(entries, lambda n: (n["first"] == word) & (partner(n) == n["second"]))
        there = F.filter(near, lambda n: stands(n, start(n)))
        return F.transform(there, lambda n: F.struct(
            n["notice"].alias("notice"),
            n["label"].alias("label"),
            start(n).alias("start"),
            (start(n) + F.size(n["words"])).alias("end"),
            share(n, start(n)).alias("share"),
        ))

    entries = F.array(*chain(*index.values()))
    found = F.transform(words, lambda word, at: F.when(word.isin(*index), at_word(word, at)))
    placed = F.flatten(F.filter(found, lambda hits: hits.isNotNull()))
    return F.filter(placed, lambda place: place["share"] >= LEAST_SHARE)


def find_licenses(docs: DataFrame, notices: tuple[Notice, ...] = PHRASES + NOTICES) -> DataFrame:
    """``doc_id``, ``n_words`` and ``places``, one row per row of ``docs``.

    A null text is an empty one. Notices that overlap are all reported, each
    with its number in ``notices``.
    """
    texts = docs.select("doc_id", words_of(F.col("text")).alias("words"))
    index = positional_index(notices, document_counts(texts, notices))
    place = "array<struct<notice:int,label:string,start:int,end:int,share:double>>"
    places = places_of(F.col("words"), index) if index else F.array()
    return texts.select("doc_id", F.size("words").cast("long").alias("n_words"), places.cast(place).alias("places"))

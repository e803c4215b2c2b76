"""Group spelling variants of words: typos with the word they stand for.

A corpus is full of words that differ from a far commoner one by a single
character. Each word's form is the commonest word so near to it, if it is many
times as common; following forms to the last gives the word's root.

Two words that differ by one character still agree in a half. So words that
share a half meet in one task, which builds an FM-index over its part of the
vocabulary (:mod:`rendertrack.llm.fm_index`). A search matches one half exactly
and extends it across the other, allowing one error: forwards from the first
half, or backwards from the second, where all words are read in reverse.

A task gets a bounded number of indexed words. A half that more words share is
dealt to several tasks, each with some of its words, and asked in all of them.
"""

from __future__ import annotations

import re
from collections import Counter
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from rendertrack.llm.fm_index import FMIndex, one_character_apart
from rendertrack.llm.rows import LOWER, UPPER, map_rows, written

#: Characters a word must have, and how often it must occur.
MIN_LENGTH = 7
MIN_COUNT = 2

#: How many times as common as a word its form must be.
TIMES = 10

#: Words that one task indexes.
BLOCK = 50_000

_LOWER = bytes.maketrans(UPPER.encode(), LOWER.encode())


def word_counts(docs: DataFrame, min_length: int = MIN_LENGTH, min_count: int = MIN_COUNT) -> DataFrame:
    """``word`` and ``n`` for all runs of Latin letters, with A to Z in lower case."""
    long_run = re.compile(rf"[A-Za-zÀ-ÿ]{{{min_length},}}")

    def counts(texts) -> Iterator[tuple]:
        found: Counter[str] = Counter()
        for text in texts:
            found.update(long_run.findall((text or "").encode().translate(_LOWER).decode()))
        return iter(found.items())

    parts = map_rows(docs.select("text"), counts, "word string, n long")
    return parts.groupBy("word").agg(F.sum("n").alias("n")).where(F.col("n") >= min_count)


def halves(words: DataFrame) -> DataFrame:
    """Each word under the halves that it may share with a word one character
    away: ``backwards``, ``spelling`` (the word, or its reverse), ``half``, and
    whether it is ``indexed`` there, whether words of its length and whether
    shorter ones are looked for.

    For two words the shorter one's length decides where the halves meet.
    """
    length = F.char_length("word")
    one_way = [
        words.select(
            "word", "n", F.lit(backwards).alias("backwards"), (F.reverse("word") if backwards else F.col("word")).alias("spelling"),
            first_part(length, backwards).alias("own"), first_part(length - 1, backwards).alias("shorter"),
        )
        for backwards in (False, True)
    ]
    sizes = F.explode(F.array_distinct(F.array("own", "shorter"))).alias("exact")
    placed = one_way[0].union(one_way[1]).select("*", sizes)
    return placed.select(
        "word", "n", "backwards", "spelling", "exact",
        F.left("spelling", "exact").alias("half"),
        (F.col("exact") == F.col("own")).alias("indexed"),
        (F.col("exact") == F.col("shorter")).alias("asks_shorter"),
    )


def first_part(length: Column, backwards: bool) -> Column:
    """How many characters the half that a search begins with has."""
    return F.floor((length + int(backwards)) / 2).cast("int")


def near_words(words: DataFrame) -> DataFrame:
    """All pairs of words one character apart, in both directions: ``word``, ``n``,
    ``near`` and ``near_n``."""
    groups = max(1, -(-3 * words.count() // (2 * BLOCK)))
    placed = halves(words).withColumn("group", F.pmod(F.xxhash64("half"), F.lit(groups)))
    sizes = placed.groupBy("backwards", "group").agg(F.ceil(F.count("*") / BLOCK).cast("int").alias("blocks"))
    rows = placed.join(sizes, ["backwards", "group"]).withColumn("block", F.explode(F.sequence(F.lit(1), F.col("blocks"))))
    own_block = F.pmod(F.xxhash64("word"), F.col("blocks")) + 1
    rows = rows.withColumn("here", F.col("indexed") & (F.col("block") == own_block))

    def pairs(block: pa.Table) -> pa.Table:
        block = block.sort_by("spelling")
        here = np.flatnonzero(block.column("here").to_numpy())
        spellings = block.column("spelling").to_pylist()
        index = FMIndex([spellings[i] for i in here]) if len(here) else None
        exact, indexed, shorter = (block.column(c).to_numpy() for c in ("exact", "indexed", "asks_shorter"))
        asked, found = one_character_apart(index, spellings, exact, indexed, shorter) if index else (here, here)
        a, b = (block.select(["backwards", "word", "n"]).take(rows) for rows in (asked, here[found]))
        names = ["backwards", "word", "n", "near", "near_n"]
        return pa.table([*a.columns, *b.columns[1:]], names)

    columns = ("backwards", "group", "block", "word", "n", "spelling", "exact", "indexed", "asks_shorter", "here")
    found = rows.select(*columns).groupBy("backwards", "group", "block").applyInArrow(
        pairs, "backwards boolean, word string, n long, near string, near_n long"
    )
    # A character left out where the halves meet is found from both sides.
    half = F.floor(F.least(F.char_length("word"), F.char_length("near")) / 2).cast("int")
    found = found.where(~F.col("backwards") | (F.left("word", half) != F.left("near", half)))
    both = F.explode(F.array(
        F.struct("word", "n", "near", "near_n"),
        F.struct(F.col("near").alias("word"), F.col("near_n").alias("n"), F.col("word").alias("near"), F.col("n").alias("near_n")),
    )).alias("pair")
    return found.select(both).select("pair.*")


def with_roots(forms: DataFrame) -> DataFrame:
    """``word`` and ``root`` for words with a ``form``. Each step doubles how far a
    word has followed the forms, whose counts grow ten times each."""
    reached = written(forms.select("word", F.col("form").alias("root")), "roots")
    while True:
        further = reached.select(F.col("word").alias("root"), F.col("root").alias("next"))
        after = reached.join(further, "root", "left").select(
            "word", F.coalesce("next", "root").alias("root"), F.col("next").isNotNull().alias("moved")
        )
        after = written(after, "roots")
        if after.where("moved").isEmpty():
            return after.select("word", "root")
        reached = after.select("word", "root")


def spelling_variants(
    docs: DataFrame, min_length: int = MIN_LENGTH, min_count: int = MIN_COUNT, times: int = TIMES
) -> DataFrame:
    """One row per word of ``docs``: ``word``, its count ``n``, ``n_near`` (words one
    character away), ``form`` and ``form_n`` (null without a form), and ``root``.

    Of near words that are equally common, the first in code-point order counts.
    Null texts have no words; repeated rows count each.
    """
    words = written(word_counts(docs, min_length, min_count), "word-counts")
    commonest = F.min(F.struct((-F.col("near_n")).alias("order"), F.col("near").alias("form"), F.col("near_n").alias("form_n")))
    near = near_words(words).groupBy("word").agg(F.count("*").alias("n_near"), commonest.alias("best"))
    is_form = F.col("best.form_n") >= F.col("n") * times
    joined = words.join(near, "word", "left").select(
        "word", "n", F.coalesce("n_near", F.lit(0)).alias("n_near"),
        *(F.when(is_form, F.col(f"best.{name}")).alias(name) for name in ("form", "form_n")),
    )
    joined = written(joined, "word-forms")
    roots = with_roots(joined.where(F.col("form").isNotNull()))
    return joined.join(roots, "word", "left").withColumn("root", F.coalesce("root", "word"))

"""Counts over a whole text from which its quality can be told."""

from __future__ import annotations

from collections import Counter

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from rendertrack.llm.rows import UPPER

SYMBOLS = b"#*$%&|<>"
WHITE_SPACE = b" \t\n\x0b\f\r"

#: Words in a window whose repeats count.
WINDOW = 3

COUNTS = (
    "n_words", "word_chars", "n_symbols", "n_dup_lines", "n_repeat_words",
    "n_upper", "n_digits", "n_stops", "n_marks", "n_lines",
)


#: Shares of a text that hold for short and long ones alike, as fractions of
#: two counts; 0 where the second is 0.
SHARES = {
    "symbol_share": ("n_symbols", "word_chars"),
    "upper_share": ("n_upper", "word_chars"),
    "digit_share": ("n_digits", "word_chars"),
    "stop_share": ("n_stops", "n_words"),
    "mark_share": ("n_marks", "n_words"),
    "repeat_share": ("n_repeat_words", "n_words"),
    "dup_line_share": ("n_dup_lines", "n_lines"),
}


def repeated_words(words: list[bytes]) -> int:
    """Words inside windows of three that occur twice or more."""
    windows = list(zip(words, words[1:], words[2:]))
    if len(set(windows)) == len(windows):
        return 0
    times = Counter(windows)
    again = np.fromiter((times[window] > 1 for window in windows), np.bool_, len(windows))
    inside = np.zeros(len(words), np.bool_)
    for i in range(WINDOW):
        inside[i : i + len(again)] |= again
    return int(inside.sum())


def stats(text: str | None) -> tuple[int, ...]:
    """The ``COUNTS`` of a text; words stand between ASCII white space."""
    text = text or ""
    data = text.encode()
    words = data.split()
    lines = [line for line in data.split(b"\n") if line.strip()]
    count = lambda letters: len(data) - len(data.translate(None, letters))
    return (
        len(words), len(text) - count(WHITE_SPACE), count(SYMBOLS), len(lines) - len(set(lines)), repeated_words(words),
        count(UPPER.encode()), count(b"0123456789"), count(b".,;:"), count(b"!?"), len(lines),
    )


def text_stats(docs: DataFrame) -> DataFrame:
    """``row`` (all columns given) and the ``COUNTS`` and ``SHARES`` of its text;
    null is an empty text. Only the texts go through Python."""

    def counts(texts: pd.Series) -> pd.DataFrame:
        return pd.DataFrame(list(map(stats, texts)), columns=COUNTS, dtype="int64")

    # Spark repeats a deterministic function wherever its result is used.
    count = F.pandas_udf(counts, ", ".join(f"{name} long" for name in COUNTS)).asNondeterministic()
    counted = docs.select(F.struct("*").alias("row"), count("text").alias("counts")).select("row", "counts.*")
    share = {k: F.when(F.col(b) > 0, F.col(a) / F.col(b)).otherwise(0.0) for k, (a, b) in SHARES.items()}
    return counted.withColumns(share)

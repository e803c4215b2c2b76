"""Text that people typed: labels and ids that differ only in case or outer spaces."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

UPPER = "ABCDEFGHIJKLMNOPQRSTUVWXYZ"


def plain(text: Column) -> Column:
    """``text`` without outer spaces, tabs and line breaks, A to Z in lower case."""
    return F.translate(F.btrim(text, F.lit(" \t\r\n")), UPPER, UPPER.lower())


def mended_id(recorded: Column) -> Column:
    """The id that a mistyped one most likely means: plain, with its 'syn' back in
    front of bare digits."""
    text = plain(recorded)
    return F.when(text.rlike(r"^[0-9]+\z"), F.concat(F.lit("syn"), text)).otherwise(text)


def plain_sql(text: str) -> str:
    """``plain`` as DuckDB SQL."""
    return f"translate(trim({text}, ' ' || chr(9) || chr(13) || chr(10)), '{UPPER}', '{UPPER.lower()}')"


def mended_id_sql(recorded: str) -> str:
    """``mended_id`` as DuckDB SQL."""
    text = plain_sql(recorded)
    return f"CASE WHEN regexp_full_match({text}, '[0-9]+') THEN 'syn' || {text} ELSE {text} END"

"""Remove lines that many documents share, such as licence notes and menus.

A line is compared by its key: the line without white space at its ends and
with A to Z in lower case. A key of at least ``min_length`` characters found
in at least ``min_documents`` documents loses all its lines except in the
document with the largest id.

Lines are exploded and hashed, distinct documents are counted for each hash,
and only the documents that lose lines are put together anew. A hash found in
a large part of the corpus is counted per document first and then joined in
many shares, so that no task gets all of its rows.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from rendertrack.llm.rows import ascii_lower, row_key

MIN_LENGTH = 40
MIN_DOCUMENTS = 5

WHITE_SPACE = " \t\n\x0b\f\r"

#: Shares into which the rows of every hash are dealt for the join.
SHARES = 32


def line_key(line: Column) -> Column:
    return ascii_lower(F.btrim(line, F.lit(WHITE_SPACE)))


def dropped_lines(texts: DataFrame, min_length: int, min_documents: int) -> DataFrame:
    """Positions of the lines to drop, for each row ``key``."""
    lines = texts.select("key", F.posexplode("lines").alias("pos", "line"))
    keys = lines.where(F.char_length("line") >= min_length).select(
        "key", "pos", line_key(F.col("line")).alias("line")
    )
    hashed = keys.where(F.char_length("line") >= min_length).select(
        "key", "pos", F.unhex(F.md5("line")).alias("hash")
    )
    shared = (
        hashed.select("hash", "key.doc_id").distinct()
        .groupBy("hash")
        .agg(F.count("*").alias("documents"), F.max(F.struct("doc_id")).alias("keeper"))
        .where(F.col("documents") >= min_documents)
        .select("hash", "keeper", F.explode(F.sequence(F.lit(0), F.lit(SHARES - 1))).alias("share"))
    )
    share = F.pmod(F.xxhash64("key"), F.lit(SHARES)).cast("int")
    found = hashed.withColumn("share", share).join(shared, ["hash", "share"])
    lost = found.where(~F.col("key.doc_id").eqNullSafe(F.col("keeper.doc_id")))
    return lost.groupBy("key").agg(F.collect_set("pos").alias("dropped"))


def dedup_lines(
    docs: DataFrame, min_length: int = MIN_LENGTH, min_documents: int = MIN_DOCUMENTS
) -> DataFrame:
    """``row`` (all columns given), ``n_lines``, ``n_dropped`` and the new ``text``.

    A null or empty text is one empty line. Rows without an id count as one
    document, whose id is smaller than any other. Rows that repeat an id also
    count as one document and keep or lose a line together.
    """
    lines = F.split(F.coalesce("text", F.lit("")), "\n", -1)
    texts = docs.select(F.struct("*").alias("row"), row_key().alias("key"), lines.alias("lines"))
    joined = texts.join(dropped_lines(texts.drop("row"), min_length, min_documents), "key", "left")

    positions = F.sequence(F.lit(0), F.size("lines") - 1)
    kept = F.transform(F.array_except(positions, "dropped"), lambda pos: F.get(F.col("lines"), pos))
    return joined.select(
        "row",
        F.size("lines").cast("long").alias("n_lines"),
        F.when(F.col("dropped").isNull(), 0).otherwise(F.size("dropped")).cast("long").alias("n_dropped"),
        F.array_join(F.when(F.col("dropped").isNull(), F.col("lines")).otherwise(kept), "\n").alias("text"),
    )


def without_shared_lines(docs: DataFrame) -> DataFrame:
    """``docs`` with the new texts, and with ``n_chars`` to match if it is there."""
    fields = [F.col("row")[name].alias(name) for name in docs.columns if name not in ("text", "n_chars")]
    result = dedup_lines(docs).select(*fields, "text", F.char_length("text").cast("long").alias("n_chars"))
    return result.select(*docs.columns)

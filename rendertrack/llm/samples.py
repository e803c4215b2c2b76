"""Bounded samples of documents to learn from."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

#: Hash values are compared with thresholds on this scale.
_SCALE = 1 << 31


def sample_documents(docs: DataFrame, rows: int) -> DataFrame:
    """About ``rows`` documents, or all if there are fewer, chosen by a hash of
    their id, so that the choice depends on neither order nor partitions."""
    share = min(1.0, rows / max(1, docs.count()))
    return docs.where(F.pmod(F.xxhash64("doc_id"), F.lit(_SCALE)) < int(share * _SCALE))


def sample_by_label(docs: DataFrame, labels: DataFrame, rows: int, unlabelled: int = 0) -> DataFrame:
    """``doc_id``, ``text`` and ``quality`` of about ``rows`` documents with a
    label and of about ``unlabelled`` without one. Each kind is drawn by itself,
    so there are enough labelled ones however few of the corpus they are."""
    ids = with_quality(docs.select("doc_id"), labels)
    chosen = sample_documents(ids.where(F.col("quality").isNotNull()), rows)
    if unlabelled:
        chosen = chosen.union(sample_documents(ids.where(F.col("quality").isNull()), unlabelled))
    return docs.select("doc_id", "text").join(F.broadcast(chosen.distinct()), "doc_id")


def with_quality(rows: DataFrame, labels: DataFrame) -> DataFrame:
    """``rows`` with ``quality``: 1, 0, or null where a document has no label.
    Of several labels the lowest counts."""
    known = labels.where(F.col("quality").isNotNull() & F.col("doc_id").isNotNull())
    return rows.join(known.groupBy("doc_id").agg(F.min("quality").alias("quality")), "doc_id", "left")

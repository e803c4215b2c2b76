"""From a crawled corpus to packed training sequences.

Five stages run one after another. Each gets all documents that the one before
it kept, read back from a table in the session's shared checkpoint folder, so
a failed run loses no more than the stage it was in.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from rendertrack.llm import decontamination, line_dedup, near_duplicates, packing, quality_model
from rendertrack.llm.queries import table
from rendertrack.llm.rows import written


def drop_low_quality(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """Reject documents that the quality model, learned from ``labels``, scores low."""
    return quality_model.without_low_quality(docs, table(spark, folder, "labels"))


def drop_shared_lines(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """Remove lines that many documents share from all but one of them."""
    return line_dedup.without_shared_lines(docs)


def drop_near_duplicates(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """Keep one document of each group of near copies."""
    return near_duplicates.without_near_duplicates(docs)


def drop_benchmark_passages(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """Reject documents that hold passages of ``benchmark``."""
    return decontamination.without_passages(docs, table(spark, folder, "benchmark"))


def pack(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """Cut what is left into sequences of token ids, one row per piece."""
    return packing.pack_documents(docs)


STAGES = [
    ("quality classifier", drop_low_quality),
    ("line dedup", drop_shared_lines),
    ("near-duplicates", drop_near_duplicates),
    ("benchmark decontamination", drop_benchmark_passages),
    ("packing", pack),
]


def run(spark: SparkSession, folder: str) -> DataFrame:
    """The packed pieces of the documents in ``folder`` after all stages."""
    docs = table(spark, folder, "documents")
    for name, stage in STAGES[:-1]:
        docs = written(stage(spark, docs, folder), name.replace(" ", "-"))
    return STAGES[-1][1](spark, docs, folder)

"""The corpus jobs over a folder of tables: each reads its tables whole, runs
one operator and returns a compact row per document, page or piece."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from rendertrack.llm import (
    decontamination,
    license_notices,
    line_dedup,
    near_duplicates,
    packing,
    page_text,
    personal_data,
    piece_counts,
    quality_model,
    quality_rules,
    token_files,
)
from rendertrack.sources.locations import fresh_folder
from rendertrack.sources.tables import table_path


def table(spark: SparkSession, folder: str, name: str) -> DataFrame:
    return spark.read.parquet(table_path(folder, name))


def sha256(text: Column) -> Column:
    return F.sha2(text.cast("binary"), 256)


def token_index(spark: SparkSession, folder: str) -> DataFrame:
    """Write the corpus as token files and list what they hold, to check a
    file set before training on it."""
    path = fresh_folder(spark, "token-files")
    token_files.write_token_files(table(spark, folder, "documents"), path)
    documents = token_files.read_token_files(spark, path)
    return documents.select("doc_id", "start", "n_tokens", F.crc32("ids").alias("ids_crc32"))


def contaminated_documents(spark: SparkSession, folder: str) -> DataFrame:
    """Documents that hold passages of the benchmark, and how much of them."""
    found = decontamination.find_passages(table(spark, folder, "documents"), table(spark, folder, "benchmark"))
    return found.select(
        "doc_id",
        "n_words",
        "n_hit",
        F.size("items").cast("long").alias("n_items"),
        sha256(F.array_join("items", ",")).alias("items_sha256"),
        (F.col("n_hit") > 0).alias("contaminated"),
    )


def deduplicated_lines(spark: SparkSession, folder: str) -> DataFrame:
    """How many lines each document loses to others, and a digest of the rest."""
    result = line_dedup.dedup_lines(table(spark, folder, "documents"))
    return result.select("row.doc_id", "n_lines", "n_dropped", sha256(F.col("text")).alias("kept_sha256"))


def packed_pieces(spark: SparkSession, folder: str) -> DataFrame:
    """Where each piece of each document lies in the training sequences."""
    pieces = packing.pack_documents(table(spark, folder, "documents"))
    return pieces.withColumn("ids_crc32", F.crc32("ids")).drop("ids")


def near_duplicate_documents(spark: SparkSession, folder: str) -> DataFrame:
    """The group of near copies that each document belongs to, by shingles of
    four words, and whether it is the one to keep."""
    groups = near_duplicates.near_duplicate_groups(table(spark, folder, "documents"), shingle_words=4)
    return groups.select(
        "doc_id",
        "n_shingles",
        F.col("group_id").alias("component_id"),
        F.col("doc_id").eqNullSafe(F.col("group_id")).alias("kept"),
    )


def personal_data_spans(spark: SparkSession, folder: str) -> DataFrame:
    """Personal data in each document: counts by kind, the strict spans as a
    digest, and all spans as text."""
    found = personal_data.find_personal_data(table(spark, folder, "documents"))
    strict = F.filter("spans", lambda span: span["strict"])
    counts = [
        F.size(F.filter(strict, lambda span: span["kind"] == kind)).cast("long").alias(f"n_{kind}")
        for kind in personal_data.STRICT_KINDS
    ]

    def listed(spans: Column) -> Column:
        return F.array_join(F.transform(spans, lambda s: F.concat_ws(":", s["kind"], s["start"], s["end"])), ",")

    return found.select(
        "doc_id", *counts, sha256(listed(strict)).alias("base_sha256"), listed(F.col("spans")).alias("spans")
    )


def page_texts(spark: SparkSession, folder: str) -> DataFrame:
    """The main text of each web page."""
    pages = page_text.extract_text(table(spark, folder, "pages"))
    return pages.withColumn("n_chars", F.char_length("text").cast("long"))


def documents_by_rules(spark: SparkSession, folder: str) -> DataFrame:
    """Text statistics of each document, and whether the fixed limits and the
    learned rules keep it."""
    docs = table(spark, folder, "documents")
    judged = quality_rules.judge(docs, quality_rules.learn_from(docs, table(spark, folder, "labels")))
    failed = (F.col("n_words") < 50) | (100 * F.col("n_repeat_words") > 50 * F.col("n_words"))
    return judged.select(
        "row.doc_id",
        "n_words",
        "word_chars",
        "n_symbols",
        "n_dup_lines",
        "n_repeat_words",
        failed.alias("base_failed"),
        (~failed & F.col("rule").isNull()).alias("kept"),
        "rule",
    )


def unigram_piece_counts(spark: SparkSession, folder: str) -> DataFrame:
    """How many pieces a unigram tokenizer would make of each document."""
    return piece_counts.count_pieces(table(spark, folder, "documents"), piece_counts.read_vocabulary())


def quality_scores(spark: SparkSession, folder: str) -> DataFrame:
    """The quality score of each document and the verdict it leads to."""
    docs = table(spark, folder, "documents")
    model = quality_model.learn_from(docs, table(spark, folder, "labels"))
    return quality_model.score_documents(docs, model).select(
        "row.doc_id",
        quality_model.is_held_out(F.col("row.doc_id")).alias("held_out"),
        "score",
        (F.col("score") >= quality_model.LEAST_SCORE).cast("int").alias("predicted"),
    )


def license_labels(spark: SparkSession, folder: str) -> DataFrame:
    """The licences whose notices stand in each document, and where its plain
    licence phrases are."""
    found = license_notices.find_licenses(table(spark, folder, "documents"))
    phrases = F.filter("places", lambda place: place["notice"] < len(license_notices.PHRASES))
    starts = F.transform(phrases, lambda place: place["start"].cast("long"))

    def labels(places: Column) -> Column:
        return F.array_join(F.array_sort(F.array_distinct(F.transform(places, lambda place: place["label"]))), ",")

    return found.select(
        "doc_id",
        "n_words",
        F.size(phrases).cast("long").alias("n_base"),
        F.array_min(starts).alias("first_word"),
        F.array_max(starts).alias("last_word"),
        labels(phrases).alias("base_labels"),
        labels(F.col("places")).alias("labels"),
        F.coalesce(F.array_max(F.transform("places", lambda place: place["share"])), F.lit(0.0)).alias("score"),
    )

"""Small helpers that the corpus operators share."""

from __future__ import annotations

from collections.abc import Callable, Iterable, Iterator

import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql import types as T
from pyspark.sql.pandas.types import to_arrow_schema

from rendertrack.sources.locations import fresh_folder

#: Rows handled at once by the Python functions below, so that long texts are
#: never all held as Python objects.
ROWS_AT_ONCE = 500

UPPER = "ABCDEFGHIJKLMNOPQRSTUVWXYZ"
LOWER = UPPER.lower()


def map_rows(df: DataFrame, columns_of: Callable[..., Iterable[tuple]], schema: str) -> DataFrame:
    """Apply a Python function to slices of rows.

    ``columns_of`` gets one list per column of ``df`` and yields one tuple per
    row of the result, in the order of ``schema``.
    """
    arrow = to_arrow_schema(T.StructType.fromDDL(schema))

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for at in range(0, batch.num_rows, ROWS_AT_ONCE):
                part = batch.slice(at, ROWS_AT_ONCE)
                made = list(columns_of(*(column.to_pylist() for column in part.columns)))
                if made:
                    yield to_batch(made, arrow)

    return df.mapInArrow(run, schema)


def to_batch(rows: list[tuple], schema: pa.Schema) -> pa.RecordBatch:
    """An Arrow batch of a list of row tuples."""
    columns = zip(*rows)
    return pa.RecordBatch.from_arrays(
        [pa.array(column, field.type) for column, field in zip(columns, schema)], schema=schema
    )


def written(df: DataFrame, purpose: str) -> DataFrame:
    """The same rows, written as a table in the session's shared checkpoint
    folder and read back, so that a lost executor never repeats the work."""
    path = fresh_folder(df.sparkSession, purpose)
    df.write.option("compression", "zstd").parquet(path)
    return df.sparkSession.read.schema(df.schema).parquet(path)


def row_key() -> Column:
    """Tells rows apart by ``doc_id`` and ``text``. Fields of a struct compare
    equal when both are null, so rows without an id are found again too."""
    return F.struct("doc_id", F.xxhash64("text").alias("text_hash"))


def ascii_lower(text: Column) -> Column:
    """Lower-case the letters A to Z and nothing else."""
    return F.translate(text, UPPER, LOWER)


def partition_offsets(totals: DataFrame, part: str, total: str) -> DataFrame:
    """Running sum of ``total`` over all earlier parts, as ``base``.

    ``totals`` has one row per part, and parts are write tasks, so the single
    sorted window and a broadcast of the result stay small at any data size.
    """
    before = Window.orderBy(part).rowsBetween(Window.unboundedPreceding, -1)
    earlier = F.sum(total).over(before)
    return totals.select(part, F.coalesce(earlier, F.lit(0)).cast("long").alias("base"))

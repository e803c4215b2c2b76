"""What a stream has found so far, as Parquet rows marked with their micro-batch.

Each micro-batch appends the rows it changed, complete and with its number. A
reader takes the latest row of each key. A batch that runs again after a crash
appends the same rows once more, which changes nothing for readers.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

BATCH, WRITER = "_batch", "_writer"


class BatchTable:
    """Rows with the columns of ``schema``, the latest for each value of ``keys``
    (without keys: the latest row of all)."""

    def __init__(self, spark: SparkSession, path: str, schema: T.StructType, keys: Sequence[str] = ()):
        self.spark, self.path, self.keys, self.columns = spark, path, keys, schema.names
        # Columns may be empty in any row of a stored file.
        fields = [T.StructField(field.name, field.dataType) for field in schema.fields]
        self.schema = T.StructType([*fields, T.StructField(BATCH, T.LongType()), T.StructField(WRITER, T.StringType())])
        spark.createDataFrame([], self.schema).write.mode("append").parquet(path)

    def _rows(self) -> DataFrame:
        return self.spark.read.schema(self.schema).parquet(self.path)

    def check_writer(self, writer: str) -> None:
        """A stream with a new checkpoint numbers its batches from 0 again, so its
        rows would count as older than those of the stream before."""
        if not self._rows().where(F.col(WRITER) != writer).isEmpty():
            raise RuntimeError(f"{self.path} belongs to a stream with another checkpoint")

    def append(self, rows: DataFrame, batch_id: int, writer: str) -> None:
        marked = rows.withColumns({BATCH: F.lit(batch_id).cast("long"), WRITER: F.lit(writer)})
        marked.write.mode("append").parquet(self.path)

    def read(self) -> DataFrame:
        latest = F.max_by(F.struct(*self.columns), BATCH).alias("latest")
        return self._rows().groupBy(*self.keys).agg(latest).select("latest.*")

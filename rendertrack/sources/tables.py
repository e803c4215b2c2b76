"""Readers for the catalog, the manifest and the stored samplesheets.

Every reader declares its schema, so a file is never sampled to infer one and
only the declared columns are read from columnar storage. All columns are
nullable: the catalog is maintained by hand and its rows can be incomplete.
"""

from __future__ import annotations

import os

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import types as T

ENTITIES = "entities"
IMAGING = "imaging_level2"
MANIFEST = "asset_manifest"
SHEET_FILES = "sheet_files"
LAUNCH_REQUESTS = "launch_requests"

ENTITIES_SCHEMA = T.StructType(
    [
        T.StructField("entityId", T.StringType()),
        T.StructField("Component", T.StringType()),
        T.StructField("Release", T.StringType()),
    ]
)

IMAGING_SCHEMA = T.StructType(
    [
        T.StructField("entityId", T.StringType()),
        T.StructField("Cloud_Storage_Path", T.StringType()),
        T.StructField("Filename", T.StringType()),
        T.StructField("Imaging_Assay_Type", T.StringType()),
        T.StructField("Center", T.StringType()),
        T.StructField("File_Size", T.LongType()),
    ]
)

MANIFEST_SCHEMA = T.StructType(
    [
        T.StructField("pos", T.LongType()),
        T.StructField("record", T.StringType()),
        T.StructField("logged_at", T.TimestampType()),
    ]
)

SHEET_FILES_SCHEMA = T.StructType(
    [
        T.StructField("sheet", T.StringType()),
        T.StructField("modified_at", T.TimestampType()),
        T.StructField("content", T.StringType()),
    ]
)

LAUNCH_REQUESTS_SCHEMA = T.StructType(
    [
        T.StructField("request_id", T.LongType()),
        T.StructField("sheet", T.StringType()),
        T.StructField("requested_at", T.TimestampType()),
    ]
)

SCHEMAS = {
    ENTITIES: ENTITIES_SCHEMA,
    IMAGING: IMAGING_SCHEMA,
    MANIFEST: MANIFEST_SCHEMA,
    SHEET_FILES: SHEET_FILES_SCHEMA,
    LAUNCH_REQUESTS: LAUNCH_REQUESTS_SCHEMA,
}


def table_path(folder: str, name: str) -> str:
    """Path of a table stored as ``<folder>/<name>.parquet``."""
    return os.path.join(folder, f"{name}.parquet")


def read_table(spark: SparkSession, path: str, name: str, fmt: str = "parquet") -> DataFrame:
    """Read one table with its declared schema."""
    return spark.read.schema(SCHEMAS[name]).format(fmt).load(path)


class Tables:
    """The five tables of one deployment, read lazily.

    By default each table is the Parquet data at ``<folder>/<name>.parquet``.
    With ``fmt`` another file format is read the same way; with ``database``
    the tables are catalog tables ``<database>.<name>``, from which only the
    declared columns are selected, cast to their declared types.
    """

    def __init__(
        self, spark: SparkSession, folder: str | None = None, *, fmt: str = "parquet", database: str | None = None
    ):
        if (folder is None) == (database is None):
            raise ValueError("give either a folder or a database")
        self.spark = spark
        self.folder = folder
        self.fmt = fmt
        self.database = database

    def _read(self, name: str) -> DataFrame:
        if self.database is not None:
            table = self.spark.table(f"{self.database}.{name}")
            return table.select(*[table[f.name].cast(f.dataType).alias(f.name) for f in SCHEMAS[name].fields])
        suffix = "" if self.fmt == "parquet" else f".{self.fmt}"
        path = table_path(self.folder, name) if not suffix else os.path.join(self.folder, f"{name}{suffix}")
        return read_table(self.spark, path, name, self.fmt)

    @property
    def entities(self) -> DataFrame:
        return self._read(ENTITIES)

    @property
    def imaging(self) -> DataFrame:
        return self._read(IMAGING)

    @property
    def manifest(self) -> DataFrame:
        return self._read(MANIFEST)

    @property
    def sheet_files(self) -> DataFrame:
        return self._read(SHEET_FILES)

    @property
    def launch_requests(self) -> DataFrame:
        return self._read(LAUNCH_REQUESTS)

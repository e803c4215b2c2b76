from __future__ import annotations

import os
import tempfile

import pytest
from pyspark.sql import SparkSession

from rendertrack.sources import tables as T

# Spark's Python workers import the package too, from wherever the tests start.
ROOT = os.path.dirname(os.path.dirname(os.path.abspath(__file__)))
os.environ["PYTHONPATH"] = os.pathsep.join([ROOT, os.environ.get("PYTHONPATH", "")])


@pytest.fixture(scope="session")
def spark():
    scratch = tempfile.mkdtemp(prefix="rendertrack-tests-")
    session = (
        SparkSession.builder.master("local[*]")
        .appName("rendertrack-tests")
        .config("spark.sql.shuffle.partitions", "8")
        .config("spark.ui.enabled", "false")
        .config("spark.ui.showConsoleProgress", "false")
        .config("spark.sql.session.timeZone", "UTC")
        .config("spark.local.dir", scratch)
        .config("spark.sql.warehouse.dir", os.path.join(scratch, "warehouse"))
        .getOrCreate()
    )
    session.sparkContext.setLogLevel("ERROR")
    session.sparkContext.setCheckpointDir(os.path.join(scratch, "checkpoints"))
    yield session
    session.stop()


@pytest.fixture(scope="session")
def data_dir():
    """Folder that holds sf0.001, sf0.01 and sf0.1."""
    return os.environ["TEST_DATA_DIR"]


@pytest.fixture
def out_dir():
    return tempfile.mkdtemp(prefix="rendertrack-out-")


def frame(spark, name, rows):
    """A DataFrame with the declared schema of one of the five tables. Columns
    that the rows leave out at the end are NULL."""
    schema = T.SCHEMAS[name]
    return spark.createDataFrame([(*row, *[None] * (len(schema) - len(row))) for row in rows], schema)


def manifest_frame(spark, records):
    """Manifest rows at positions 1, 2, ... from record texts."""
    return frame(spark, T.MANIFEST, [(i + 1, r, None) for i, r in enumerate(records)])

from __future__ import annotations

import pytest

from rendertrack.sources.tables import SCHEMAS, Tables

# The catalog rows here are made up for the test.


def test_catalog_tables_read_declared_columns(spark):
    spark.sql("CREATE DATABASE IF NOT EXISTS rt_catalog_test")
    spark.createDataFrame(
        [("syn1", "ImagingLevel2", "Release 1.0", 7)], "entityId string, Component string, Release string, extra int"
    ).createOrReplaceTempView("entities_src")
    spark.sql("DROP TABLE IF EXISTS rt_catalog_test.entities")
    spark.sql("CREATE TABLE rt_catalog_test.entities USING parquet AS SELECT * FROM entities_src")
    got = Tables(spark, database="rt_catalog_test").entities
    assert got.schema == SCHEMAS["entities"]
    assert [tuple(r) for r in got.collect()] == [("syn1", "ImagingLevel2", "Release 1.0")]
    spark.sql("DROP TABLE rt_catalog_test.entities")
    spark.sql("DROP DATABASE rt_catalog_test")


def test_folder_or_database_is_required(spark):
    with pytest.raises(ValueError):
        Tables(spark)


def test_outputs_go_under_the_session_checkpoint_folder(spark):
    from rendertrack.sources.locations import checkpoint_root, fresh_folder

    root = spark.sparkContext.getCheckpointDir().rstrip("/")
    assert checkpoint_root(spark) == root
    a, b = fresh_folder(spark, "sheet"), fresh_folder(spark, "sheet")
    assert a.startswith(root + "/sheet-") and a != b

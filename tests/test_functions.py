from __future__ import annotations

import pytest
from pyspark.sql import functions as F

from rendertrack.functions.flags import is_he, needs_conversion
from rendertrack.functions.paths import bucket_of, cloud_provider, split_s3_uri

# Paths and file names below are made up for the test.


def one_column(spark, values):
    return spark.createDataFrame([(v,) for v in values], "v string")


@pytest.mark.parametrize(
    "name, expected",
    [
        ("a.ome.tif", False),
        ("a.ome.tiff", False),
        ("a.ome.tifff", True),
        ("a.OME.TIF", True),
        ("aXomeXtif", True),
        ("a.ome.tif\n", True),
        ("a.ome.tif ", True),
        ("a.ome.tif.gz", True),
        (None, True),
    ],
)
def test_needs_conversion(spark, name, expected):
    got = one_column(spark, [name]).select(needs_conversion(F.col("v"))).first()[0]
    assert got is expected


def test_he_flag_is_exact(spark):
    got = [r[0] for r in one_column(spark, ["H&E", "h&e", "H&E ", None]).select(is_he(F.col("v"))).collect()]
    assert got == [True, False, False, None]


@pytest.mark.parametrize(
    "path, expected",
    [
        ("s3://b/k", "s3"),
        ("https://h/?u=s3://b", "s3"),
        ("gs://b/k", "gs"),
        ("logs://x", "gs"),
        ("https://h/gs://a/s3://b", "gs"),
        ("s3a://b/k", None),
        ("S3://b/k", None),
        (None, None),
    ],
)
def test_cloud_provider(spark, path, expected):
    assert one_column(spark, [path]).select(cloud_provider(F.col("v"))).first()[0] == expected


@pytest.mark.parametrize(
    "path, expected",
    [
        ("s3://b/k/x", ("b", "k/x", None)),
        ("s3://b/", ("b", "", None)),
        ("s3:///k", ("", "k", None)),
        ("s3://b/a b#c?d", ("b", "a b#c?d", None)),
        ("s3://b/s3://k", ("b", "s3://k", None)),
        ("gs://b/k", (None, None, "bad_scheme")),
        ("s3a://b/k", (None, None, "bad_scheme")),
        ("S3://b/k", (None, None, "bad_scheme")),
        ("https://h/s3://b/k", (None, None, "bad_scheme")),
        ("s3://b", (None, None, "no_key")),
        (None, (None, None, "null_uri")),
    ],
)
def test_split_s3_uri(spark, path, expected):
    row = one_column(spark, [path]).select(split_s3_uri(F.col("v")).alias("p")).select("p.*").first()
    assert tuple(row) == expected


@pytest.mark.parametrize(
    "path, expected",
    [
        ("s3://b/k", "b"),
        ("gs://bucket-1/a/b", "bucket-1"),
        ("s3:///k", ""),
        ("s3://b", None),
        ("s3a://b/k", None),
        ("https://h/s3://b/k", None),
        (None, None),
    ],
)
def test_bucket_of(spark, path, expected):
    assert one_column(spark, [path]).select(bucket_of(F.col("v"))).first()[0] == expected

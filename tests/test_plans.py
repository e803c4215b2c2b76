"""Physical plans: filters reach the scans, no Python runs per row, and no
join degenerates into a nested loop or a cartesian product."""

from __future__ import annotations

import os

import pytest

from rendertrack import queries as Q
from rendertrack.plans import report as RP

PLAN_CHECKED = [
    "released_images",
    "asset_inventory",
    "shortlist",
    "missing_thumbnail",
    "last_asset_uri",
    "shortlist_with_uris",
    "backlog_progress",
    "counts_by_center_type",
    "asset_coverage_by_center",
    "orphan_assets",
    "samplesheet_rows",
    "validate_samplesheet",
    "manifest_lateness",
    "ordered_shortlist",
]


def plan_text(df):
    df.sparkSession.conf.set("spark.sql.maxMetadataStringLength", "100000")
    return df._jdf.queryExecution().executedPlan().toString()


@pytest.fixture(scope="module")
def folder(data_dir):
    return os.path.join(data_dir, "sf0.001")


@pytest.mark.parametrize("name", PLAN_CHECKED)
def test_no_python_and_no_nested_loops(spark, folder, name):
    text = plan_text(getattr(Q, name)(spark, folder))
    for bad in ("BatchEvalPython", "ArrowEvalPython", "CartesianProduct", "BroadcastNestedLoopJoin"):
        assert bad not in text, f"{name}: {bad}"


def test_filters_and_projection_reach_the_scans(spark, folder):
    text = plan_text(Q.released_images(spark, folder))
    assert "PushedFilters: [IsNotNull(Component), EqualTo(Component,ImagingLevel2)" in text
    assert "Not(EqualTo(Imaging_Assay_Type,MERFISH))" in text
    assert "Not(EqualTo(Center,Pilot Program))" in text
    # The metadata scan reads only the columns the query uses.
    assert "File_Size" not in text


def test_provider_filter_moves_below_the_joins(spark, folder):
    lines = plan_text(Q.provider_shortlist(spark, folder, "s3")).splitlines()
    # the provider test is applied to metadata rows, right above their scan
    at = next(i for i, line in enumerate(lines) if "Filter" in line and "(s3|gs)://" in line)
    assert "imaging_level2" in lines[at + 1] or "imaging_level2" in lines[at + 2]


def test_manifest_is_aggregated_before_the_join(spark, folder):
    text = plan_text(Q.shortlist(spark, folder))
    # partial aggregation on the map side, then the final one after the shuffle
    assert text.count("HashAggregate") >= 2
    assert "partial_bool_or" in text or "partial_max" in text or "partial_" in text


def test_report_reads_the_manifest_once(spark, folder):
    text = plan_text(RP.backlog_report(Q.shortlist(spark, folder)))
    assert text.count("FileScan parquet [record") == 1


@pytest.mark.parametrize("name", ["samplesheet_rows", "stale_sheet_rows"])
def test_stored_sheets_are_split_once(spark, folder, name):
    assert plan_text(getattr(Q, name)(spark, folder)).count("regexp_extract_all(content") == 1

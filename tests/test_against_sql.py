"""Each query against an independent SQL statement of its result, run by
DuckDB over the same tables. Results are compared as bags of rows."""

from __future__ import annotations

import collections
import datetime
import math
import os

import duckdb
import pytest

from rendertrack import queries as Q
from rendertrack.plans import addresses as A
from rendertrack.plans import backlog as B
from rendertrack.plans import catalog as C
from rendertrack.plans import manifest as M
from rendertrack.plans import report as RP
from rendertrack.plans import sheets as S
from rendertrack.plans import upkeep as U
from rendertrack.sources.tables import SCHEMAS

CASES = {
    "released_images": (Q.released_images, C.RELEASED_IMAGES_SQL),
    "release_exclusions": (Q.release_exclusions, C.RELEASE_EXCLUSIONS_SQL),
    "metadata_fanout": (Q.metadata_fanout, C.METADATA_FANOUT_SQL),
    "entities_without_metadata": (Q.entities_without_metadata, C.ENTITIES_WITHOUT_METADATA_SQL),
    "image_format_flags": (Q.image_format_flags, C.IMAGE_FORMAT_FLAGS_SQL),
    "image_providers": (Q.image_providers, C.IMAGE_PROVIDERS_SQL),
    "split_storage_uri": (Q.split_storage_uri, C.SPLIT_STORAGE_URI_SQL),
    "manifest_records": (Q.manifest_records, M.MANIFEST_RECORDS_SQL),
    "asset_inventory": (Q.asset_inventory, M.ASSET_INVENTORY_SQL),
    "last_asset_uri": (Q.last_asset_uri, M.LAST_ASSET_URI_SQL),
    "manifest_counts": (Q.manifest_counts, M.MANIFEST_COUNTS_SQL),
    "manifest_bad_records": (Q.manifest_bad_records, M.MANIFEST_BAD_RECORDS_SQL),
    "manifest_key_counts": (Q.manifest_key_counts, M.MANIFEST_KEY_COUNTS_SQL),
    "reprocessed_assets": (Q.reprocessed_assets, M.REPROCESSED_ASSETS_SQL),
    "orphan_assets": (Q.orphan_assets, M.ORPHAN_ASSETS_SQL),
    "shortlist": (Q.shortlist, B.SHORTLIST_SQL),
    "missing_thumbnail": (Q.missing_thumbnail, B.MISSING_THUMBNAIL_SQL),
    "missing_minerva": (Q.missing_minerva, B.MISSING_MINERVA_SQL),
    "shortlist_with_uris": (Q.shortlist_with_uris, B.SHORTLIST_WITH_URIS_SQL),
    "backlog_progress": (Q.backlog_progress, B.BACKLOG_PROGRESS_SQL),
    "backlog_totals": (Q.backlog_totals, RP.BACKLOG_TOTALS_SQL),
    "backlog_distinct_ids": (Q.backlog_distinct_ids, RP.BACKLOG_DISTINCT_IDS_SQL),
    "counts_by_type": (Q.counts_by_type, RP.COUNTS_BY_TYPE_SQL),
    "counts_by_center": (Q.counts_by_center, RP.COUNTS_BY_CENTER_SQL),
    "counts_by_provider": (Q.counts_by_provider, RP.COUNTS_BY_PROVIDER_SQL),
    "counts_by_center_type": (Q.counts_by_center_type, RP.COUNTS_BY_CENTER_TYPE_SQL),
    "backlog_by_format": (Q.backlog_by_format, RP.BACKLOG_BY_FORMAT_SQL),
    "backlog_by_bucket": (Q.backlog_by_bucket, RP.BACKLOG_BY_BUCKET_SQL),
    "asset_coverage_by_center": (Q.asset_coverage_by_center, RP.ASSET_COVERAGE_BY_CENTER_SQL),
    "asset_coverage_by_type": (Q.asset_coverage_by_type, RP.ASSET_COVERAGE_BY_TYPE_SQL),
    "stage_counts": (Q.stage_counts, RP.STAGE_COUNTS_SQL),
    "backlog_report": (Q.backlog_report, RP.BACKLOG_REPORT_SQL),
    "ordered_shortlist": (Q.ordered_shortlist, S.ORDERED_SHORTLIST_SQL),
    "samplesheet_csv": (Q.samplesheet_csv, S.SAMPLESHEET_CSV_SQL),
    "provider_sheets": (Q.provider_sheets, S.PROVIDER_SHEETS_SQL),
    "manifest_snapshot": (Q.manifest_snapshot, M.MANIFEST_SNAPSHOT_SQL),
    "inventory_upsert": (Q.inventory_upsert, M.ASSET_INVENTORY_SQL),
    "asset_uri_upsert": (Q.asset_uri_upsert, M.LAST_ASSET_URI_SQL),
    "manifest_counts_stream": (Q.manifest_counts_stream, M.MANIFEST_COUNTS_SQL),
    "shortlist_stream": (Q.shortlist_stream, B.SHORTLIST_SQL),
    "release_progress": (Q.release_progress, RP.RELEASE_PROGRESS_SQL),
    "shortlist_job": (Q.shortlist_job, B.SHORTLIST_SQL),
    "label_near_misses": (Q.label_near_misses, U.LABEL_NEAR_MISSES_SQL),
    "exclusion_impact": (Q.exclusion_impact, U.EXCLUSION_IMPACT_SQL),
    "manifest_compaction": (Q.manifest_compaction, U.MANIFEST_COMPACTION_SQL),
    "manifest_id_repairs": (Q.manifest_id_repairs, U.MANIFEST_ID_REPAIRS_SQL),
    "backlog_burndown": (Q.backlog_burndown, RP.BACKLOG_BURNDOWN_SQL),
    "portal_index": (Q.portal_index, A.PORTAL_INDEX_SQL),
    "obsolete_assets": (Q.obsolete_assets, A.OBSOLETE_ASSETS_SQL),
    "manifest_recovery": (Q.manifest_recovery, A.MANIFEST_RECOVERY_SQL),
    "manifest_lateness": (Q.manifest_lateness, M.MANIFEST_LATENESS_SQL),
}


def norm(v):
    if isinstance(v, float):
        return None if math.isnan(v) else round(v, 9)
    if isinstance(v, datetime.datetime) and v.tzinfo is not None:
        return v.astimezone(datetime.timezone.utc).replace(tzinfo=None)
    if isinstance(v, (list, tuple)):
        return tuple(norm(x) for x in v)
    return v


def bag(rows):
    return collections.Counter(tuple(norm(x) for x in r) for r in rows)


def run_sql(folder, sql):
    con = duckdb.connect()
    con.execute("SET TimeZone='UTC'")
    for table in SCHEMAS:
        con.execute(f"CREATE VIEW {table} AS SELECT * FROM read_parquet('{folder}/{table}.parquet')")
    rel = con.sql(sql)
    return list(rel.columns), rel.fetchall()


def folders(data_dir):
    """sf0.01, and the small copy with nulls and repeats when it is there."""
    found = [os.path.join(data_dir, "sf0.01")]
    if os.path.isdir(os.path.join(data_dir, "odd")):
        found.append(os.path.join(data_dir, "odd"))
    return found


@pytest.mark.parametrize("name", sorted(CASES))
def test_query_matches_sql(spark, data_dir, name):
    runner, sql = CASES[name]
    for folder in folders(data_dir):
        df = runner(spark, folder)
        got = [tuple(r) for r in df.collect()]
        cols, expected = run_sql(folder, sql)
        assert df.columns == cols, folder
        assert bag(got) == bag(expected), folder

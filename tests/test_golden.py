"""One invented catalog with one row per rule, checked end to end.

All ids, paths and centers here are made up for the test.
"""

from __future__ import annotations

import os

import pytest

from rendertrack.plans import backlog as B
from rendertrack.plans import catalog as C
from rendertrack.plans import job as J
from rendertrack.plans import manifest as M
from rendertrack.plans import report as RP
from rendertrack.plans import sheets as S
from tests.conftest import frame, manifest_frame

ENTITIES = [(f"syn{i}", "ImagingLevel2", "Release 1.0") for i in range(1, 14)] + [
    ("syn14", "ImagingLevel3", "Release 1.0")
]

IMAGING = [
    ("syn1", "s3://b1/a.ome.tif", "a.ome.tif", "CyCIF", "Center A"),
    ("syn2", "gs://b2/b.svs", "b.svs", "H&E", "Center B"),
    ("syn3", "s3://b1/c.ome.tiff", "c.ome.tiff", "CyCIF", "Center A"),
    ("syn4", "s3://b1/d.svs", "d.svs", "H&E", "Center A"),
    ("syn5", "s3://b1/e.svs", "e.svs", "H&E", "Center A"),
    ("syn6", "s3://b1/f.svs", "f.svs", "H&E", "Center A"),
    ("syn7", "s3://b1/g.tif", "g.tif", "MERFISH", "Center A"),
    ("syn8", "s3://b1/h.tif", "h.tif", "CyCIF", "Pilot Program"),
    ("syn9", None, None, "CODEX", "Center B"),
    ("syn10", "s3://b1/j,2.tif", "j,2.tif", "CyCIF", "Center A"),
    ("syn10", "s3a://b1/j.OME.TIF", "j.OME.TIF", "CyCIF", "Center A"),
    ("syn12", "s3://b1/l.tif", "l.tif", None, "Center A"),
    ("syn13", "s3://b1/m.tif", "m.tif", "CyCIF", None),
    ("syn14", "s3://b1/n.tif", "n.tif", "CyCIF", "Center A"),
    ("syn15", "s3://b1/o.tif", "o.tif", "CyCIF", "Center A"),
]

RECORDS = [
    '{"synid": "syn2", "thumbnail": "t2"}',
    '{"synid": "syn3", "minerva": "m3"}',
    '{"synid": "syn4", "thumbnail": "t4", "minerva": "m4"}',
    '{"synid": "syn5", "thumbnail": null, "minerva": ""}',
    '{"synid": "syn6", "thumbnail": "t6"}',
    '{"synid": "syn6", "minerva": "m6"}',
    '{"synid": "syn2", "thumbnail": "t2-new"}',
    '{"synid": "syn9"}',
    '{"synid": "syn99", "thumbnail": "t99"}',
    '{"synid": "", "thumbnail": "x"}',
    '{"synid": null, "minerva": "x"}',
]

EXPECTED_SHEET = (
    "id,image,he,convert,type,center,miniature,minerva,cloud_provider\n"
    "syn9,,False,True,CODEX,Center B,True,True,\n"
    "syn3,s3://b1/c.ome.tiff,False,False,CyCIF,Center A,True,False,s3\n"
    "syn2,gs://b2/b.svs,True,True,H&E,Center B,False,True,gs\n"
    'syn10,"s3://b1/j,2.tif",False,True,CyCIF,Center A,True,True,s3\n'
    "syn10,s3a://b1/j.OME.TIF,False,True,CyCIF,Center A,True,True,\n"
    "syn1,s3://b1/a.ome.tif,False,False,CyCIF,Center A,True,True,s3\n"
)


def visible(folder):
    """Files a user sees; the local filesystem adds hidden checksum files."""
    return sorted(f for f in os.listdir(folder) if not f.startswith("."))


@pytest.fixture(scope="module")
def tables(spark):
    return (
        frame(spark, "entities", ENTITIES),
        frame(spark, "imaging_level2", IMAGING),
        manifest_frame(spark, RECORDS),
    )


def test_released_images(tables):
    entities, imaging, _ = tables
    assert C.released_images(entities, imaging).count() == 9


def test_shortlist_rows(tables):
    entities, imaging, manifest = tables
    images = C.released_images(entities, imaging)
    backlog = B.shortlist(images, M.asset_inventory(M.usable_records(manifest)))
    ids = sorted(r["id"] for r in backlog.collect())
    assert ids == ["syn1", "syn10", "syn10", "syn2", "syn3", "syn9"]


def test_sheet_text_is_exact(tables, out_dir):
    entities, imaging, manifest = tables
    result = J.run_shortlist(entities, imaging, manifest, out_dir, sample_size=5, single_file=True)
    full = os.path.join(out_dir, J.FULL_SHEET)
    with open(full, newline="") as fh:
        assert fh.read() == EXPECTED_SHEET
    assert result.written == [full, os.path.join(out_dir, "backlog-sample5.csv")]
    with open(os.path.join(out_dir, "backlog-sample5.csv"), newline="") as fh:
        lines = fh.read().split("\n")
    assert lines[0] == EXPECTED_SHEET.split("\n")[0]
    assert len(lines) == 7 and lines[-1] == ""
    assert set(lines[1:-1]) <= set(EXPECTED_SHEET.split("\n")[1:-1])


@pytest.mark.parametrize("n", [6, 10])
def test_no_sample_when_backlog_is_not_larger(tables, out_dir, n):
    entities, imaging, manifest = tables
    result = J.run_shortlist(entities, imaging, manifest, out_dir, sample_size=n)
    assert result.written == [os.path.join(out_dir, J.FULL_SHEET)]


def test_csv_lines_match_file(tables):
    entities, imaging, manifest = tables
    backlog = B.shortlist(C.released_images(entities, imaging), M.asset_inventory(M.usable_records(manifest)))
    lines = S.csv_lines(S.ordered_shortlist(backlog)).orderBy("line_no").collect()
    assert [r["line_no"] for r in lines] == list(range(1, 8))
    assert "".join(r["line"] + "\n" for r in lines) == EXPECTED_SHEET


def test_counts(tables):
    entities, imaging, manifest = tables
    records = M.manifest_records(manifest)
    counts = M.manifest_counts(records).first().asDict()
    assert counts == {"records": 11, "usable": 9, "with_thumbnail": 6, "with_minerva": 4, "bad": 0}
    backlog = B.shortlist(C.released_images(entities, imaging), M.asset_inventory(M.usable_records(manifest)))
    assert RP.backlog_totals(backlog).first().asDict() == {"rows": 6, "miniature": 5, "minerva": 5}
    by_type = {r["type"]: (r["n"], r["rank"]) for r in RP.counts_by_type(backlog).collect()}
    assert by_type == {"CyCIF": (4, 1), "CODEX": (1, 2), "H&E": (1, 3)}
    by_center = {r["center"]: r["n"] for r in RP.counts_by_center(backlog).collect()}
    assert by_center == {"Center A": 4, "Center B": 2}
    for provider, n in (("s3", 3), ("gs", 1), ("all", 6)):
        assert B.filter_provider(backlog, provider).count() == n


def test_last_record_wins(tables):
    _, _, manifest = tables
    uris = {r["id"]: r for r in M.last_asset_uri(M.usable_records(manifest, with_uris=True)).collect()}
    assert uris["syn2"]["thumbnail_uri"] == "t2-new"
    assert uris["syn6"]["thumbnail_uri"] == "" and uris["syn6"]["minerva_uri"] == "m6"
    assert uris["syn5"]["thumbnail_uri"] is None and uris["syn5"]["minerva_uri"] == ""
    assert uris["syn6"]["last_pos"] == 6


def test_uris_attached_to_backlog(tables):
    entities, imaging, manifest = tables
    summary = M.asset_summary(M.usable_records(manifest, with_uris=True))
    rows = {(r["id"], r["image"]): r for r in B.shortlist_with_uris(C.released_images(entities, imaging), summary).collect()}
    assert len(rows) == 6
    assert rows[("syn2", "gs://b2/b.svs")]["miniature_uri"] == "t2-new"
    assert rows[("syn3", "s3://b1/c.ome.tiff")]["minerva_uri"] == "m3"
    assert rows[("syn1", "s3://b1/a.ome.tif")]["minerva_uri"] == ""


def test_empty_backlog_writes_nothing(spark, tables, out_dir):
    entities, imaging, _ = tables
    done = manifest_frame(
        spark, [f'{{"synid": "syn{i}", "thumbnail": "t", "minerva": "m"}}' for i in range(1, 16)]
    )
    result = J.run_shortlist(entities, imaging, done, out_dir)
    assert result.written == []
    assert visible(out_dir) == []


def test_strict_run_stops_on_broken_records(spark, tables, out_dir):
    entities, imaging, _ = tables
    broken = manifest_frame(spark, ['{"thumbnail": "t"}', "[5]", '{"synid": "syn1"'])
    with pytest.raises(J.BrokenManifestError):
        J.run_shortlist(entities, imaging, broken, out_dir, strict=True)
    assert visible(out_dir) == []
    result = J.run_shortlist(entities, imaging, broken, out_dir, strict=False)
    assert result.quarantine is not None
    assert spark.read.parquet(result.quarantine).count() == 3


def test_negative_sample_size_is_rejected_before_writing(tables, out_dir):
    entities, imaging, manifest = tables
    with pytest.raises(ValueError):
        J.run_shortlist(entities, imaging, manifest, out_dir, sample_size=-1)
    assert visible(out_dir) == []


def test_rerun_writes_the_same_sheet(tables, out_dir):
    entities, imaging, manifest = tables
    J.run_shortlist(entities, imaging, manifest, out_dir, single_file=True)
    J.run_shortlist(entities, imaging, manifest, out_dir, single_file=True)
    with open(os.path.join(out_dir, J.FULL_SHEET), newline="") as fh:
        assert fh.read() == EXPECTED_SHEET
    shown = visible(out_dir)
    assert shown[0] == J.FULL_SHEET and len(shown) == 2 and shown[1].startswith(J.FULL_SHEET + ".replaced-")


def test_provider_run_writes_only_that_provider(tables, out_dir):
    entities, imaging, manifest = tables
    result = J.run_shortlist(entities, imaging, manifest, out_dir, provider="s3", sample_size=2, single_file=True)
    with open(os.path.join(out_dir, J.FULL_SHEET), newline="") as fh:
        lines = fh.read().split("\n")
    expected = [l for l in EXPECTED_SHEET.split("\n")[1:-1] if l.endswith(",s3")]
    assert lines[0] == EXPECTED_SHEET.split("\n")[0] and lines[1:-1] == expected
    counts = {r["stage"]: r["n"] for r in result.stage_counts.collect()}
    assert counts == {
        "manifest_records": 11, "released_images": 9, "backlog": 6,
        "backlog_miniature": 5, "backlog_minerva": 5, "after_provider": 3,
    }
    assert result.written[1].endswith("backlog-sample2.csv")


def test_snapshot_keeps_every_record(spark, tables, out_dir):
    from rendertrack.sources import files

    entities, imaging, manifest = tables
    target = os.path.join(out_dir, "snapshot")
    J.run_shortlist(entities, imaging, manifest, out_dir, snapshot_dir=target)
    back = {r["pos"]: r["record"] for r in files.read_manifest_snapshot(spark, target).collect()}
    assert back == {i + 1: r for i, r in enumerate(RECORDS)}

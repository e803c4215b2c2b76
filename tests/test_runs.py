"""Jobs that write sheets or combine them with launch requests, on invented rows."""

from __future__ import annotations

import os
from collections import Counter
from datetime import datetime
from pathlib import Path

from rendertrack import queries as Q
from rendertrack.plans import backlog as B
from rendertrack.plans import sheets as S
from tests.conftest import frame


def lines_of(path):
    """Text of a sheet, whether it is one file or a folder of ordered parts."""
    parts = sorted(Path(path).glob("part-*")) if os.path.isdir(path) else [Path(path)]
    return "".join(part.read_text() for part in parts).splitlines()


def test_provider_sheets_hold_the_rows_of_their_provider(spark, data_dir, out_dir):
    folder = os.path.join(data_dir, "sf0.001")
    counts = {r["cloud_provider"]: r["rows"] for r in Q.provider_sheets(spark, folder, out_dir).collect()}
    assert set(counts) == {"s3", "gs"}
    for provider, rows in counts.items():
        ranked = S.ordered_shortlist(Q.provider_shortlist(spark, folder, provider))
        expected = [r["line"] for r in S.csv_lines(ranked).orderBy("line_no").collect()]
        found = lines_of(os.path.join(out_dir, S.provider_sheet_name(provider)))
        assert found == "\n".join(expected).splitlines() and len(expected) == rows + 1
    shown = [name for name in os.listdir(out_dir) if not name.startswith(".")]
    assert sorted(shown) == ["backlog-gs.csv", "backlog-s3.csv"]


def test_launch_batches_cut_the_sheet_by_size(spark, data_dir, out_dir):
    folder, budget = os.path.join(data_dir, "sf0.001"), 300_000_000_000
    rows = sorted(Q.launch_batches(spark, folder, budget, out_dir).collect())
    lines = [r["line"] for r in S.csv_lines(Q.ordered_shortlist(spark, folder)).orderBy("line_no").collect()]
    assert [row["rank"] for row in rows] == list(range(1, len(lines)))
    assert [(row["id"], row["image"]) for row in rows] == [
        (row["id"], row["image"]) for row in Q.ordered_shortlist(spark, folder).orderBy("rank").collect()
    ]
    before, expected = 0, {}
    for row, line in zip(rows, lines[1:]):
        assert row["batch"] == 1 + before // budget
        before += max(row["file_size"] or 0, 0)
        expected.setdefault(row["batch"], [lines[0]]).append(line)
    assert len(expected) > 1
    for batch, sheet in expected.items():
        assert lines_of(os.path.join(out_dir, "sheets", f"batch={batch}")) == "\n".join(sheet).splitlines()


def test_odd_sizes_in_launch_batches(spark):
    sizes = [5, None, -7, 30, 4, 6, None]
    row = ("s3://b/x", False, False, "CyCIF", "HMS", True, True, "s3")
    backlog = spark.createDataFrame(
        [(f"syn{9 - i}", *row, size) for i, size in enumerate(sizes)] + [("syn0", *row, 2), ("syn0", *row, None)],
        "id string, image string, he boolean, convert boolean, type string, center string, miniature boolean, "
        "minerva boolean, cloud_provider string, File_Size long",
    )
    found = S.launch_batches(backlog, 10).orderBy("rank").collect()
    assert [r["batch"] for r in found] == [1, 1, 1, 1, 4, 4, 5, 5, 5]
    assert [r["File_Size"] for r in found][-2:] == [None, 2]
    assert S.launch_batches(backlog.limit(0)).count() == 0


def test_preview_and_sample_are_rows_of_the_backlog(spark, data_dir, out_dir):
    folder = os.path.join(data_dir, "sf0.001")
    backlog = Counter(tuple(row) for row in Q.shortlist(spark, folder).collect())
    shown = Q.backlog_preview(spark, folder).collect()
    assert len(shown) == 5
    assert not Counter((r["id"], r["type"], r["center"]) for r in shown) - Counter((r[0], r[4], r[5]) for r in backlog.elements())
    assert all(r["label"] == f"{r['id']}: {r['type']} from {r['center']}" for r in shown)
    sample = Q.backlog_sample(spark, folder, 7, out_dir).collect()
    assert len(sample) == 7 and not Counter(map(tuple, sample)) - backlog
    assert Q.backlog_sample(spark, folder, backlog.total(), out_dir).isEmpty()


def test_listed_outputs_have_the_listed_rows(spark, data_dir, out_dir):
    folder = os.path.join(data_dir, "sf0.001")
    found = {r["output"]: r for r in Q.shortlist_outputs(spark, folder, out_dir, n=3, snapshot=True).collect()}
    total = Q.shortlist(spark, folder).count()
    assert {kind: r["n_rows"] for kind, r in found.items()} == {
        "full": total, "sample": 3, "snapshot": spark.read.parquet(f"{folder}/asset_manifest.parquet").count()
    }
    sheet = spark.read.csv(found["full"]["path"], header=True, multiLine=True, escape='"')
    assert sheet.filter("id <> 'id'").count() == total


def test_worklist_names_each_image_once(spark):
    # Invented sheets: two good ones that share an image, and one without the image column.
    day = datetime(2025, 1, 1)
    sheets = frame(spark, "sheet_files", [
        ("a.csv", day, "id,image\nsyn1,s3://b/1\nsyn2,s3://b/2\nsyn1,s3://b/1\n"),
        ("b.csv", day, "id,image\nsyn1,s3://b/1\nsyn3,s3://b/old\n,s3://b/1\n"),
        ("c.csv", day, "id,path\nsyn2,s3://b/2\n"),
    ])
    requests = frame(spark, "launch_requests", [
        (4, "a.csv", datetime(2025, 2, 2)), (3, "b.csv", datetime(2025, 2, 1)), (2, "b.csv", datetime(2025, 2, 1)),
        (1, "c.csv", datetime(2025, 1, 1)), (5, None, day), (6, "missing.csv", day),
    ])
    backlog = spark.createDataFrame(
        [("syn1", "s3://b/1", True, False), ("syn1", "s3://b/1", True, False), ("syn2", "s3://b/2", True, True),
         ("syn3", "s3://b/new", True, True)],
        "id string, image string, miniature boolean, minerva boolean",
    )
    rows = sorted(tuple(r) for r in S.launch_worklist(requests, sheets, backlog).collect())
    assert rows == [("syn1", "s3://b/1", 2, 3, True, False), ("syn2", "s3://b/2", 4, 1, True, True)]


def test_compacted_manifest_gives_the_same_backlog(spark, data_dir, out_dir):
    from rendertrack.plans import manifest as M

    folder = os.path.join(data_dir, "sf0.001")
    small = Q.manifest_compaction(spark, folder, out_dir)
    again = B.shortlist(Q.released_images(spark, folder), M.asset_inventory(M.usable_records(small)))
    whole = Q.shortlist(spark, folder)
    assert again.exceptAll(whole).count() == 0 and again.count() == whole.count()

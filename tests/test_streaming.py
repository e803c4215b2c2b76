"""Stream jobs over manifest files that arrive in batches, with a restart in
between. All records here are made up for the test."""

from __future__ import annotations

import collections
import os
import tempfile

import pyarrow as pa
import pyarrow.parquet as pq
import pytest
from pyspark.errors import StreamingQueryException

from rendertrack.plans import backlog as B
from rendertrack.plans import catalog as C
from rendertrack.plans import manifest as M
from rendertrack.streaming import manifest_stream as MS
from rendertrack.streaming.batches import BatchTable
from tests.conftest import frame

ENTITIES = [(f"syn{i}", "ImagingLevel2", None) for i in range(1, 8)]
IMAGING = [(f"syn{i}", f"s3://b/{i}.svs", f"{i}.svs", "CyCIF", "Center A") for i in range(1, 8)] + [
    ("syn3", "gs://b/3-v2.svs", "3-v2.svs", "CyCIF", "Center A")
]

FIRST = [
    (10, '{"synid":"syn1","thumbnail":"t1"}'),
    (20, '{"synid":"syn2","thumbnail":"t2","minerva":"m2"}'),
    (30, "[1]"),
    (40, '{"synid":"syn3","minerva":"m3"}'),
]
SECOND = [
    (20, '{"synid":"syn2","thumbnail":"t2","minerva":"m2"}'),  # delivered again
    (5, '{"synid":"syn1","minerva":"m1-early"}'),  # late, earlier position
    (50, '{"synid":"syn3","thumbnail":null}'),
    (60, '{"synid":"syn1","thumbnail":"t1-new"}'),
    (70, '{"thumbnail":"no id"}'),
]


def write_batch(spark, folder, name, rows):
    """One Parquet file of manifest rows, as the renderer would drop it."""
    os.makedirs(folder, exist_ok=True)
    table = pa.table(
        {
            "pos": pa.array([p for p, _ in rows], pa.int64()),
            "record": pa.array([r for _, r in rows], pa.string()),
            "logged_at": pa.array([None] * len(rows), pa.timestamp("us", tz="UTC")),
        }
    )
    pq.write_table(table, os.path.join(folder, f"{name}.parquet"))


def bag(df):
    return collections.Counter(tuple(r) for r in df.collect())


@pytest.fixture
def stream_dirs():
    root = tempfile.mkdtemp(prefix="stream-")
    return root, os.path.join(root, "in")


def run_twice(spark, stream_dirs, start):
    root, source = stream_dirs
    write_batch(spark, source, "b1", FIRST)
    first = start(MS.manifest_stream(spark, source), root)
    first.query.awaitTermination()
    write_batch(spark, source, "b2", SECOND)
    second = start(MS.manifest_stream(spark, source), root)
    second.query.awaitTermination()
    distinct = {p: r for p, r in FIRST + SECOND}
    batch = frame(spark, "asset_manifest", [(p, r, None) for p, r in distinct.items()])
    return second, batch


def test_inventory_upsert_survives_restart_and_repeats(spark, stream_dirs):
    out, batch = run_twice(
        spark,
        stream_dirs,
        lambda s, root: MS.start_inventory_upsert(s, f"{root}/inv", f"{root}/ck"),
    )
    assert bag(out.result()) == bag(M.asset_inventory(M.usable_records(batch)))


def test_uri_upsert_keeps_the_largest_position(spark, stream_dirs):
    out, batch = run_twice(
        spark, stream_dirs, lambda s, root: MS.start_uri_upsert(s, f"{root}/uri", f"{root}/ck")
    )
    got = {r["id"]: r for r in out.result().collect()}
    assert got["syn1"]["last_pos"] == 60 and got["syn1"]["thumbnail_uri"] == "t1-new"
    assert got["syn1"]["minerva_uri"] == ""
    assert bag(out.result()) == bag(M.last_asset_uri(M.usable_records(batch, with_uris=True)))


def test_counts_count_each_position_once(spark, stream_dirs):
    out, batch = run_twice(
        spark, stream_dirs, lambda s, root: MS.start_manifest_counts(s, f"{root}/counts", f"{root}/ck")
    )
    assert bag(out.result()) == bag(M.manifest_counts(M.manifest_records(batch)))
    assert out.result().first()["records"] == 8


def test_backlog_stream_matches_the_shortlist(spark, stream_dirs):
    images = C.released_images(frame(spark, "entities", ENTITIES), frame(spark, "imaging_level2", IMAGING))
    holder = {}

    def start(stream, root):
        out, quarantine = MS.start_backlog(stream, images, f"{root}/backlog", f"{root}/quarantine", f"{root}/ck")
        quarantine.awaitTermination()
        holder["quarantine"] = f"{root}/quarantine"
        return out

    out, batch = run_twice(spark, stream_dirs, start)
    expected = B.shortlist(images, M.asset_inventory(M.usable_records(batch)))
    assert bag(out.result()) == bag(expected)
    assert sorted(r["pos"] for r in spark.read.parquet(holder["quarantine"]).collect()) == [30, 70]


def test_batches_appended_again_change_nothing(spark, tmp_path):
    first = spark.createDataFrame([("a", 1), ("b", 1)], "id string, n long")
    update = spark.createDataFrame([("b", None), ("c", 1)], "id string, n long")
    table = BatchTable(spark, str(tmp_path / "table"), first.schema, ["id"])
    assert table.read().isEmpty()
    for rows, batch_id in ((first, 0), (update, 1), (update, 1)):
        table.append(rows, batch_id, "writer")
    assert sorted(tuple(r) for r in table.read().collect()) == [("a", 1), ("b", None), ("c", 1)]


def test_stream_jobs_read_a_table_stored_as_a_folder(spark, tmp_path):
    from rendertrack import queries as Q

    folder = str(tmp_path)
    rows = [(p, r, None) for p, r in FIRST + SECOND[1:]]
    for name, data in (("entities", ENTITIES), ("imaging_level2", IMAGING), ("asset_manifest", rows)):
        frame(spark, name, data).repartition(3).write.parquet(os.path.join(folder, f"{name}.parquet"))
    expected = Q.shortlist(spark, folder)
    assert bag(Q.shortlist_stream(spark, folder)) == bag(expected)
    assert bag(Q.inventory_upsert(spark, folder)) == bag(Q.asset_inventory(spark, folder))


START = {
    "inventory": lambda s, root, images: MS.start_inventory_upsert(s, f"{root}/table", f"{root}/ck"),
    "uris": lambda s, root, images: MS.start_uri_upsert(s, f"{root}/table", f"{root}/ck"),
    "counts": lambda s, root, images: MS.start_manifest_counts(s, f"{root}/table", f"{root}/ck"),
    "backlog": lambda s, root, images: MS.start_backlog(s, images, f"{root}/table", f"{root}/bad", f"{root}/ck")[0],
}
EXPECTED = {
    "inventory": lambda batch, images: M.asset_inventory(M.usable_records(batch)),
    "uris": lambda batch, images: M.last_asset_uri(M.usable_records(batch, with_uris=True)),
    "counts": lambda batch, images: M.manifest_counts(M.manifest_records(batch)),
    "backlog": lambda batch, images: B.shortlist(images, M.asset_inventory(M.usable_records(batch))),
}


@pytest.mark.parametrize("job", list(START))
def test_restart_after_a_crash_between_merge_and_commit(spark, stream_dirs, job):
    images = C.released_images(frame(spark, "entities", ENTITIES), frame(spark, "imaging_level2", IMAGING))
    root, source = stream_dirs

    def run():
        out = START[job](MS.manifest_stream(spark, source), root, images)
        out.query.awaitTermination()
        return out

    write_batch(spark, source, "b1", FIRST)
    run()
    checkpoint = f"{root}/ck/backlog" if job == "backlog" else f"{root}/ck"
    last = max((f for f in os.listdir(f"{checkpoint}/commits") if f.isdigit()), key=int)
    for name in (last, f".{last}.crc"):
        if os.path.exists(f"{checkpoint}/commits/{name}"):
            os.remove(f"{checkpoint}/commits/{name}")
    write_batch(spark, source, "b2", SECOND)
    out = run()
    distinct = {p: r for p, r in FIRST + SECOND}
    batch = frame(spark, "asset_manifest", [(p, r, None) for p, r in distinct.items()])
    assert bag(out.result()) == bag(EXPECTED[job](batch, images))


def test_a_new_checkpoint_on_an_old_table_is_refused(spark, stream_dirs):
    root, source = stream_dirs
    write_batch(spark, source, "b1", FIRST)
    MS.start_inventory_upsert(MS.manifest_stream(spark, source), f"{root}/table", f"{root}/ck").query.awaitTermination()
    again = MS.start_inventory_upsert(MS.manifest_stream(spark, source), f"{root}/table", f"{root}/ck-new")
    with pytest.raises(StreamingQueryException, match="another checkpoint"):
        again.query.awaitTermination()

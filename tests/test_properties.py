"""Laws of the backlog over generated catalogs and manifests. Every id, path
and record is generated for the test."""

from __future__ import annotations

import collections
import json

from hypothesis import given, settings
from hypothesis import strategies as st

from rendertrack.plans import backlog as B
from rendertrack.plans import catalog as C
from rendertrack.plans import manifest as M
from tests.conftest import frame, manifest_frame

IDS = [f"syn{i}" for i in range(8)]
PATHS = ["s3://b/x.svs", "gs://b/y.ome.tif", "s3a://b/z", None, "https://h/?u=s3://b/w"]

images_rows = st.lists(
    st.tuples(st.sampled_from(IDS), st.sampled_from(PATHS), st.sampled_from(["CyCIF", "H&E"])),
    min_size=1,
    max_size=12,
)
record = st.builds(
    lambda i, t, m: json.dumps({"synid": i, **({"thumbnail": ""} if t else {}), **({"minerva": None} if m else {})}),
    st.sampled_from(IDS + [""]),
    st.booleans(),
    st.booleans(),
)
records = st.lists(record, max_size=15)


def backlog_of(spark, image_rows, recs):
    entities = frame(spark, "entities", [(i, "ImagingLevel2", None) for i in IDS])
    imaging = frame(spark, "imaging_level2", [(i, p, "f.svs", t, "Center A") for i, p, t in image_rows])
    images = C.released_images(entities, imaging)
    return B.shortlist(images, M.asset_inventory(M.usable_records(manifest_frame(spark, recs))))


def bag(df):
    return collections.Counter(tuple(r) for r in df.collect())


@settings(max_examples=6, deadline=None)
@given(images_rows, records, st.randoms())
def test_repeats_and_order_do_not_matter(spark, image_rows, recs, rnd):
    again = recs + recs
    rnd.shuffle(again)
    assert bag(backlog_of(spark, image_rows, recs)) == bag(backlog_of(spark, image_rows, again))


@settings(max_examples=6, deadline=None)
@given(images_rows, records, record)
def test_adding_a_record_never_adds_rows(spark, image_rows, recs, extra):
    # Rows are image rows; a record may clear a flag but never add an image.
    before = bag(backlog_of(spark, image_rows, recs).select(*C.IMAGE_COLUMNS))
    after = bag(backlog_of(spark, image_rows, recs + [extra]).select(*C.IMAGE_COLUMNS))
    assert not after - before


@settings(max_examples=5, deadline=None)
@given(images_rows)
def test_recording_every_asset_empties_the_backlog(spark, image_rows):
    done = [json.dumps({"synid": i, "thumbnail": "t", "minerva": "m"}) for i in IDS]
    assert backlog_of(spark, image_rows, done).count() == 0


@settings(max_examples=6, deadline=None)
@given(images_rows, records)
def test_providers_partition_the_backlog(spark, image_rows, recs):
    backlog = backlog_of(spark, image_rows, recs)
    parts = bag(B.filter_provider(backlog, "s3")) + bag(B.filter_provider(backlog, "gs"))
    parts += bag(backlog.filter("cloud_provider IS NULL"))
    assert parts == bag(B.filter_provider(backlog, "all"))

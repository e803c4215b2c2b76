"""Addresses of assets, on records made up for the test."""

from __future__ import annotations

from rendertrack.plans import addresses as A
from rendertrack.plans import manifest as M
from tests.conftest import frame, manifest_frame


def rows(df):
    return sorted(tuple(r) for r in df.collect())


def entities(spark, *ids):
    return frame(spark, "entities", [(i, "ImagingLevel2") for i in ids])


def test_latest_address_outlives_later_records_without_one(spark):
    recorded = A.recorded_assets(manifest_frame(spark, [
        '{"synid":"syn1","thumbnail":"old"}',
        '{"synid":"syn1","thumbnail":"new","minerva":5}',
        '{"synid":"syn1","thumbnail":null}',
        '{"synid":"syn2","minerva":""}',
        '{"synid":"syn3"}',
        '{"synid":"SYN1","thumbnail":"other"}',
        '{"synid":7,"thumbnail":"7"}',
        "[1]", "{", "",
    ]))
    index = A.portal_index(recorded, entities(spark, "syn1", "syn1", "syn2", "syn3", "7"))
    assert rows(index) == [
        ("7", "7", None, False, False),
        ("syn1", "new", None, False, True),
        ("syn2", None, None, False, True),
    ]


def test_an_address_that_someone_may_need_is_not_obsolete(spark):
    recorded = A.recorded_assets(manifest_frame(spark, [
        '{"synid":"syn1","thumbnail":"superseded","minerva":"latest story"}',
        '{"synid":"syn1","thumbnail":"latest"}',
        '{"synid":"syn9","thumbnail":"withdrawn"}',
        '{"synid":"syn9","thumbnail":"latest"}',
        '{"synid":"syn9","thumbnail":"superseded"}',
        '{"synid":" SYN1 ","thumbnail":"mistyped"}',
        '{"synid":"1","minerva":"bare digits"}',
        '{"synid":null,"thumbnail":"null id"}',
        '{"thumbnail":"no id"}',
        '{"synid":"syn9","thumbnail":"no id","minerva":""}',
        '{"synid":"syn9","minerva":8}',
    ]))
    found = A.obsolete_assets(recorded, entities(spark, "syn1", "syn1"))
    assert rows(found) == [("superseded", "superseded"), ("withdrawn", "withdrawn")]
    everything = A.obsolete_assets(recorded, entities(spark))
    assert ("latest", "withdrawn") in rows(everything) and ("no id", "withdrawn") not in rows(everything)


def test_lost_ids_are_found_between_slashes_only(spark):
    manifest = manifest_frame(spark, [
        '{"thumbnail":"s3://b/syn1/syn1/t.png","minerva":"https://x/syn2"}',
        '{"synid":"","minerva":"syn1/syn2/"}',
        '{"synId":"syn2","thumbnail":"s3://b/syn1.png"}',
        '{"synid":"syn2","thumbnail":"s3://b/syn1/t.png"}',
        '{"thumbnail":["syn1"],"minerva":null}',
    ])
    images = spark.createDataFrame([("syn1",), ("syn2",), ("syn2",)], "id string")
    inventory = M.asset_inventory(M.usable_records(manifest))
    found = A.recovered_assets(A.recorded_assets(manifest), inventory, images)
    assert rows(found) == [
        (1, "syn1", True, False),
        (1, "syn2", False, True),
        (2, "syn1", False, True),
        (2, "syn2", False, True),
    ]

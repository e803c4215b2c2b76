from __future__ import annotations

import json
import random

from hypothesis import given, settings
from hypothesis import strategies as st

from rendertrack.plans import manifest as M
from tests.conftest import manifest_frame

# Manifest records made up for the test, one per kind of defect.
ODD_RECORDS = [
    '{"synid":"a","thumbnail":null}',
    '{"synid":20072892,"minerva":""}',
    "42",
    "null",
    "[]",
    '"syn1"',
    '{"synid":"b"',
    '{"synId":"c","thumbnail":"t"}',
    '{"synid":null,"thumbnail":"t"}',
    '{"synid":"","minerva":"m"}',
    '{\n  "synid": " d",\n  "thumbnail": "t"\n}',
    '{"synid":"A","minerva":"m"}',
]


def test_record_kinds(spark):
    rows = M.manifest_records(manifest_frame(spark, ODD_RECORDS)).orderBy("pos").collect()
    kinds = [r["kind"] for r in rows]
    assert kinds == [
        "ok",
        "ok",
        "not_object",
        "not_object",
        "not_object",
        "not_object",
        "malformed",
        "no_synid",
        "ok",
        "ok",
        "ok",
        "ok",
    ]
    assert [r["usable"] for r in rows] == [True, True] + [False] * 7 + [False, True, True]
    assert rows[1]["synid"] == "20072892"
    assert rows[10]["synid"] == " d"
    assert (rows[0]["has_thumbnail"], rows[0]["thumbnail"], rows[0]["minerva"]) == (True, None, "")
    assert (rows[1]["has_minerva"], rows[1]["minerva"], rows[1]["thumbnail"]) == (True, "", "")
    assert (rows[2]["has_thumbnail"], rows[2]["thumbnail"]) == (False, None)


def test_bad_records_and_counts(spark):
    manifest = manifest_frame(spark, ODD_RECORDS)
    bad = {r["pos"]: r["reason"] for r in M.bad_records(manifest).collect()}
    assert bad == {3: "not_object", 4: "not_object", 5: "not_object", 6: "not_object", 7: "malformed", 8: "no_synid"}
    counts = M.manifest_counts(M.manifest_records(manifest)).first().asDict()
    assert counts == {"records": 12, "usable": 4, "with_thumbnail": 2, "with_minerva": 2, "bad": 6}
    assert counts["records"] - counts["usable"] - counts["bad"] == 2


def test_inventory_compares_ids_exactly(spark):
    inv = {r["id"]: r for r in M.asset_inventory(M.usable_records(manifest_frame(spark, ODD_RECORDS))).collect()}
    assert set(inv) == {"a", "20072892", " d", "A"}
    assert inv["a"]["has_thumbnail"] and not inv["a"]["has_minerva"]


def test_key_counts(spark):
    records = ['{"a":null,"b":""}', '{"a":1}', '{"A":""}', "[1]", "{bad"]
    got = {r["key"]: (r["records"], r["null_values"], r["empty_strings"]) for r in M.manifest_key_counts(manifest_frame(spark, records)).collect()}
    assert got == {"a": (2, 1, 0), "b": (1, 0, 1), "A": (1, 0, 1)}


def test_reprocessed_assets(spark):
    records = ['{"synid":"x","thumbnail":"1"}', '{"synid":"x","thumbnail":"2","minerva":"m"}', '{"synid":"y","minerva":"m"}']
    got = [tuple(r) for r in M.reprocessed_assets(M.usable_records(manifest_frame(spark, records))).collect()]
    assert got == [("x", 2, 1, 2)]


def test_approx_distinct_is_within_five_percent(spark):
    ids = [f"syn{i}" for i in range(3000)] + ["hot"] * 3000
    records = [json.dumps({"synid": i, "thumbnail": "t"}) for i in ids]
    est = M.approx_distinct_ids(M.usable_records(manifest_frame(spark, records))).first()[0]
    assert abs(est - 3001) / 3001 <= 0.05


inventory_records = st.lists(
    st.builds(
        lambda i, t, m: json.dumps(
            {"synid": f"s{i}", **({"thumbnail": None} if t else {}), **({"minerva": "m"} if m else {})}
        ),
        st.integers(0, 6),
        st.booleans(),
        st.booleans(),
    ),
    max_size=25,
)


def inventory_of(spark, records):
    return {
        r["id"]: (r["has_thumbnail"], r["has_minerva"])
        for r in M.asset_inventory(M.usable_records(manifest_frame(spark, records))).collect()
    }


@settings(max_examples=15, deadline=None)
@given(inventory_records, st.randoms())
def test_repeating_or_reordering_records_keeps_flags(spark, records, rnd):
    shuffled = records + records[: len(records) // 2]
    rnd.shuffle(shuffled)
    assert inventory_of(spark, records) == inventory_of(spark, shuffled)


def test_last_uri_ignores_arrival_order(spark):
    records = [
        '{"synid":"x","thumbnail":"old","minerva":"m"}',
        '{"synid":"x","thumbnail":"new"}',
    ]
    rows = [(10, records[1], None), (5, records[0], None)]
    random.Random(1).shuffle(rows)
    manifest = spark.createDataFrame(rows, "pos long, record string, logged_at timestamp")
    got = M.last_asset_uri(M.usable_records(manifest, with_uris=True)).first().asDict()
    assert got == {"id": "x", "last_pos": 10, "thumbnail_uri": "new", "minerva_uri": ""}


def test_digest_matches_the_separate_passes(spark, data_dir):
    import os

    from rendertrack.sources.tables import Tables

    for name in ("sf0.01", "odd"):
        folder = os.path.join(data_dir, name)
        if not os.path.isdir(folder):
            continue
        manifest = Tables(spark, folder).manifest
        digest = M.manifest_digest(manifest)
        inventory = {tuple(r) for r in M.inventory_of(digest).collect()}
        assert inventory == {tuple(r) for r in M.asset_inventory(M.usable_records(manifest)).collect()}
        assert digest.agg({"bad": "sum"}).first()[0] == M.bad_records(manifest).count()


def test_records_are_read_as_strict_json(spark):
    records = {
        '{"synid":"a"} trailing': ("malformed", None),
        '{"synid":"a"}{"synid":"b"}': ("malformed", None),
        '{"synid":"a"},{"synid":"b"}': ("malformed", None),
        '{"synid":"a"}] rest': ("malformed", None),
        '{"synid":"a"}} rest': ("malformed", None),
        "": ("malformed", None),
        '{"synid":"a","notes":1,"notes":2}': ("ok", "a"),
        '{"synid":"a","notes":["x"]}': ("ok", "a"),
        '{"synid":1.50}': ("ok", "1.50"),
        '{"synid":"5.0","notes":{"synid":5}}': ("ok", "5.0"),
        '{"synid":5,"notes":{"synid":5.0}}': ("ok", "5"),
        '{"notes":[{"synid":"a"},{"x":"} \\\\"}],"synid":5.0,"more":{"synid":5}}': ("ok", "5.0"),
        '{"synid":5.0,"synid":"5"}': ("ok", "5"),
        '{"synid":"5","notes":"\\"synid\\": 5.0","synid":-7.0e0}': ("ok", "-7.0e0"),
        '{"synid" : 1e5 }': ("ok", "1e5"),
        '{"synid":123456789012345678901234567890123456789012345}': ("ok", "123456789012345678901234567890123456789012345"),
        '{"notes":{"synid":7},"synid":"b"}': ("ok", "b"),
        "[1]": ("not_object", None),
    }
    found = M.manifest_records(manifest_frame(spark, list(records))).orderBy("pos").collect()
    assert [(r["kind"], r["synid"]) for r in found] == list(records.values())


def test_key_counts_do_not_depend_on_earlier_queries(spark):
    records = ['{"synid":"a","notes":1,"notes":null}', '{"synid":"b"}']
    counts = M.manifest_key_counts(manifest_frame(spark.newSession(), records)).collect()
    assert {tuple(row) for row in counts} == {("synid", 2, 0, 0), ("notes", 1, 1, 0)}

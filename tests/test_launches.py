"""Outcomes of launches, on invented sheets and records."""

from __future__ import annotations

import random
from collections import defaultdict
from datetime import datetime, timedelta

from rendertrack.plans import launches as L
from rendertrack.streaming.manifest_stream import manifest_stream, start_asset_log
from tests.conftest import frame


def day(n, month=3):
    return datetime(2025, month, n)


def test_only_deliveries_since_the_request_count(spark):
    header = "id,image,miniature,minerva\n"
    sheets = frame(spark, "sheet_files", [
        ("a.csv", day(1), f"{header}syn1,x,True,True\nsyn1,y,True,False\nsyn2,x,True,true\n,x,True,True\n"),
        ("b.csv", day(1), "id,image\nsyn1,x\n"),
        ("c.csv", day(1), "id,miniature\nsyn1,True\n"),
    ])
    requests = frame(spark, "launch_requests", [
        (1, "a.csv", day(5)), (2, "a.csv", day(10)), (3, "a.csv", day(20)), (4, "a.csv", None),
        (5, "b.csv", day(5)), (6, "c.csv", day(5)), (7, None, day(5)), (8, "a.csv", day(10)),
    ])
    manifest = frame(spark, "asset_manifest", [
        (1, '{"synid":"syn1","thumbnail":"t"}', day(4)),
        (2, '{"synid":"syn1","thumbnail":null}', day(10)),
        (3, '{"synid":"syn1","thumbnail":"t"}', day(12)),
        (4, '{"synid":"syn1","minerva":"m"}', day(7)),
        (5, '{"synid":"syn2","thumbnail":"t"}', None),
        (6, '{"synid":"syn2","minerva":"m"}', day(25)),
        (7, '{"synid":"SYN2","thumbnail":"t"}', day(25)),
        (8, '{"synid":"syn1","thumbnail":"t"}', day(12)),
    ])
    accepted = L.accepted_requests(requests, sheets)
    deliveries = L.asset_deliveries(accepted, sheets, L.logged_assets(manifest))
    found = sorted(tuple(r) for r in L.launch_outcomes(accepted, deliveries).collect())
    assert found == [
        (1, "a.csv", 3, 2, day(10)),
        (2, "a.csv", 3, 1, day(10)),
        (3, "a.csv", 3, 0, None),
        (4, "a.csv", 3, 0, None),
        (5, "b.csv", 0, 0, None),
        (8, "a.csv", 3, 1, day(10)),
    ]
    waiting = sorted(tuple(r) for r in L.undelivered_assets(accepted, deliveries).collect())
    assert [r for r in waiting if r[0] in (1, 2)] == [
        (1, "syn2", "thumbnail"), (2, "syn1", "minerva"), (2, "syn2", "thumbnail")
    ]
    assert len(waiting) == 1 + 2 + 3 + 3 + 2


def test_delays_equal_those_of_sorting_each_center(spark):
    rng = random.Random(3)
    rows, first = [], {}
    for _ in range(600):
        asset, asked = (f"syn{rng.randint(0, 90)}", rng.choice(["thumbnail", "minerva"])), day(rng.randint(1, 20))
        delivered = rng.choice([None, asked + timedelta(minutes=rng.randint(0, 9000))])
        if asset in first and first[asset][0] == asked:
            delivered = first[asset][1]  # the same request time has the same first delivery
        rows.append((rng.choice("ab"), asked, *asset, delivered))
        first[asset] = min(first.get(asset, (asked, delivered)), (asked, delivered), key=lambda row: row[0])
    imaging = [(f"syn{i}", None, None, None, rng.choice(["A", "B", None])) for i in range(80) for _ in range(2)]
    centers, expected = defaultdict(set), defaultdict(list)
    for row in imaging:
        centers[row[0]] |= {row[4]} - {None}
    for (asset_id, _), (asked, delivered) in first.items():
        for center in centers[asset_id] or {None}:
            expected[center].append((delivered - asked) / timedelta(hours=1) if delivered else None)
    schema = "sheet string, requested_at timestamp, id string, kind string, delivered_at timestamp"
    found = L.delivery_delays(spark.createDataFrame(rows, schema), frame(spark, "imaging_level2", imaging)).collect()
    assert {r["center"] for r in found} == set(expected) and len(found) == 3
    for row in found:
        hours = sorted(h for h in expected[row["center"]] if h is not None)
        assert (row["asked"], row["delivered"]) == (len(expected[row["center"]]), len(hours))
        for name, share in (("median_hours", 0.5), ("p95_hours", 0.95)):
            enough = next(h for i, h in enumerate(hours, 1) if i >= share * len(hours))
            assert abs(row[name] - enough) < 1e-9


def test_stalled_assets_equal_a_plain_search_whatever_the_order_of_records(spark, out_dir):
    rng = random.Random(5)
    ids, header = [f"syn{i}" for i in range(12)], "id,image,miniature,minerva\n"
    asked = {s: {i: (rng.random() < 0.7, rng.random() < 0.5) for i in rng.sample(ids, 7)} for s in ("a.csv", "b.csv")}
    sheets = frame(spark, "sheet_files", [
        (s, day(1), header + "".join(f"{i},x,{t},{m}\n" for i, (t, m) in rows.items())) for s, rows in asked.items()
    ])
    requests = [(n, rng.choice(["a.csv", "b.csv", "none.csv"]), day(rng.randint(1, 25))) for n in range(20)]
    logged = [
        (n, rng.choice(ids), rng.choice(["thumbnail", "minerva", "other"]), rng.choice([None, day(rng.randint(1, 28))]))
        for n in range(60)
    ]
    now, expected = max(at for *_, at in logged if at), set()
    for request, sheet, at in requests:
        for asset, wanted in asked.get(sheet, {}).items():
            for kind in [k for k, w in zip(("thumbnail", "minerva"), wanted) if w]:
                times = [t for _, i, k, t in logged if (i, k) == (asset, kind) and t and t >= at]
                due = at + timedelta(days=7)
                if due < now and min(times, default=datetime.max) > due:
                    expected.add((request, asset, kind, due, min(times, default=None)))

    def store(rows, name):
        records = [(n, f'{{"synid":"{i}","{k}":""}}', t) for n, i, k, t in rows]
        frame(spark, "asset_manifest", records).write.parquet(f"{out_dir}/{name}")

    def run():
        stream = manifest_stream(spark, f"{out_dir}/part-*")
        log = start_asset_log(stream, f"{out_dir}/log", f"{out_dir}/checkpoint")
        log.query.awaitTermination()
        return log.result()

    rng.shuffle(logged)
    store(logged[:30], "part-1")
    assert run().count() <= 30
    store(logged[20:], "part-2")  # ten records come again after the restart
    log = run()
    accepted = L.accepted_requests(frame(spark, "launch_requests", requests), sheets)
    found = L.stalled_assets(accepted, L.asset_deliveries(accepted, sheets, log), log).collect()
    assert len(found) == len(expected) > 5 and {tuple(r) for r in found} == expected

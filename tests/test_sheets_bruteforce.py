"""Stored-sheet parsing against Python's csv module, sheet by sheet, over the
stored sheets of the test tables."""

from __future__ import annotations

import csv
import io
import os

import duckdb
import pyarrow.parquet as pq
import pytest

from rendertrack import queries as Q
from rendertrack.plans import sheets as S
from rendertrack.plans.backlog import SHORTLIST_SQL
from rendertrack.sources.tables import SHEET_FILES, Tables, table_path


def parse(content: str):
    """(readable, header, data rows) as a strict csv reader sees the text."""
    if not content:
        return False, None, []
    try:
        rows = [r for r in csv.reader(io.StringIO(content, newline=""), strict=True) if r]
    except csv.Error:
        return False, None, []
    if not rows:
        return False, None, []
    header, data = rows[0], rows[1:]
    if any(len(r) > len(header) for r in data):
        return False, header, []
    padded = [[v if v != "" else None for v in r] + [None] * (len(header) - len(r)) for r in data]
    return True, header, padded


def expected(folder):
    table = pq.read_table(table_path(folder, SHEET_FILES), columns=["sheet", "content"]).to_pylist()
    return {row["sheet"]: parse(row["content"]) for row in table}


@pytest.fixture(scope="module", params=["sf0.01", "sf0.1", "odd"])
def folder(request, data_dir):
    path = os.path.join(data_dir, request.param)
    if not os.path.isdir(path):
        pytest.skip(f"{request.param} is not there")
    return path


def test_checks_match_a_strict_reader(spark, folder):
    want = expected(folder)
    got = {}
    for r in S.samplesheet_checks(Tables(spark, folder).sheet_files).collect():
        got.setdefault(r["sheet"], {})[r["check"]] = (r["passed"], r["detail"])
    assert set(got) == set(want)
    for sheet, (readable, header, rows) in want.items():
        assert got[sheet]["readable"] == (readable, None), sheet
        if not readable:
            assert got[sheet]["required_columns"] == (None, None)
            continue
        missing = [n for n in ("id", "image") if n not in header]
        assert got[sheet]["required_columns"] == (not missing, ",".join(missing) or None), sheet
        assert got[sheet]["not_empty"] == (bool(rows), str(len(rows))), sheet


def test_rows_match_a_strict_reader(spark, folder):
    want = expected(folder)
    got = {}
    for r in S.samplesheet_rows(Tables(spark, folder).sheet_files).collect():
        got.setdefault(r["sheet"], {})[r["row_no"]] = (r["fields"], r["id"], r["image"])
    for sheet, (readable, header, rows) in want.items():
        if not readable:
            assert sheet not in got
            continue
        for i, fields in enumerate(rows, start=1):
            ident = fields[header.index("id")] if "id" in header else None
            image = fields[header.index("image")] if "image" in header else None
            assert got[sheet][i] == (fields, ident, image), (sheet, i)
        assert len(got.get(sheet, {})) == len(rows)


def test_launch_gate_matches_a_strict_reader(spark, folder):
    want = expected(folder)
    requests = pq.read_table(table_path(folder, "launch_requests"), columns=["request_id", "sheet"]).to_pylist()
    got = {r["request_id"]: tuple(r)[1:] for r in S.validate_requests(*_tables(spark, folder)).collect()}
    assert set(got) == {r["request_id"] for r in requests}
    for r in requests:
        sheet = r["sheet"]
        if sheet not in want:
            assert got[r["request_id"]] == (sheet, False, "not_found", [], None)
            continue
        readable, header, rows = want[sheet]
        if not readable:
            assert got[r["request_id"]] == (sheet, False, "unreadable", [], None)
            continue
        missing = [n for n in ("id", "image") if n not in header]
        error = "missing_columns" if missing else ("empty" if not rows else None)
        assert got[r["request_id"]] == (sheet, error is None, error, missing, len(rows))


def _tables(spark, folder):
    t = Tables(spark, folder)
    return t.launch_requests, t.sheet_files


def test_stale_rows_match_a_strict_reader(spark, folder):
    con = duckdb.connect()
    for name in ("entities", "imaging_level2", "asset_manifest"):
        con.execute(f"CREATE VIEW {name} AS SELECT * FROM read_parquet('{table_path(folder, name)}')")
    current = {r[0] for r in con.sql(f"SELECT DISTINCT id FROM ({SHORTLIST_SQL})").fetchall()}
    want = set()
    for sheet, (readable, header, rows) in expected(folder).items():
        if readable and "id" in header and "image" in header:
            for i, fields in enumerate(rows, start=1):
                ident = fields[header.index("id")]
                if ident is None or ident not in current:
                    want.add((sheet, i, ident))
    t = Tables(spark, folder)
    backlog = Q.shortlist(spark, folder)
    got = {tuple(r) for r in S.stale_sheet_rows(t.sheet_files, backlog).collect()}
    assert got == want


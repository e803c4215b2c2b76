"""Stored samplesheets; every sheet text below is made up for the test."""

from __future__ import annotations

import os

import pytest

from rendertrack.plans import sheets as S
from rendertrack.sources import files
from tests.conftest import frame

HEADER = "id,image,he,convert,type,center,miniature,minerva,cloud_provider"

SHEETS = {
    "good": HEADER + "\nsyn1,s3://b/a,True,True,H&E,C,True,True,s3\n",
    "crlf_blank_no_final_newline": "id,image\r\n\r\nsyn1,s3://b/a\r\n\r\nsyn2,gs://b/b",
    "quoted": 'id,image\nsyn1,"s3://b/a,1"\nsyn2,"s3://b/q""c"" pass"\n"syn3","multi\nline"\n',
    "empty_fields": "id,image,extra\n,,\nsyn1,,x\n",
    "short_rows": "id,image,type\nsyn1\nsyn2,s3://b\n",
    "too_many": "id,image\nsyn1,s3://b\nsyn2,s3://b,extra\n",
    "unclosed": 'id,image\nsyn1,s3://b\nsyn0,"s3://cut-off\n',
    "zero_bytes": "",
    "blank_only": "\n\n",
    "header_only": "id,image\n",
    "upper_id": "ID,image\nsyn1,s3://b\n",
    "spaced_image": "id, image\nsyn1,s3://b\n",
    "no_image": "id,he\nsyn1,True\n",
    "header_id_only": "id\n",
}


@pytest.fixture(scope="module")
def sheet_files(spark):
    return frame(spark, "sheet_files", [(k, None, v) for k, v in SHEETS.items()])


def checks_of(sheet_files):
    return {(r["sheet"], r["check"]): (r["passed"], r["detail"]) for r in S.samplesheet_checks(sheet_files).collect()}


def test_readability(sheet_files):
    got = checks_of(sheet_files)
    unreadable = {"too_many", "unclosed", "zero_bytes", "blank_only"}
    for sheet in SHEETS:
        assert got[(sheet, "readable")] == (sheet not in unreadable, None), sheet
    for sheet in unreadable:
        assert got[(sheet, "required_columns")] == (None, None)
        assert got[(sheet, "not_empty")] == (None, None)


def test_columns_and_rows(sheet_files):
    got = checks_of(sheet_files)
    assert got[("good", "required_columns")] == (True, None)
    assert got[("upper_id", "required_columns")] == (False, "id")
    assert got[("spaced_image", "required_columns")] == (False, "image")
    assert got[("header_id_only", "required_columns")] == (False, "image")
    assert got[("header_only", "not_empty")] == (False, "0")
    assert got[("crlf_blank_no_final_newline", "not_empty")] == (True, "2")
    assert got[("quoted", "not_empty")] == (True, "3")


def test_rows(sheet_files):
    rows = {(r["sheet"], r["row_no"]): r for r in S.samplesheet_rows(sheet_files).collect()}
    assert rows[("crlf_blank_no_final_newline", 2)]["image"] == "gs://b/b"
    assert rows[("quoted", 1)]["image"] == "s3://b/a,1"
    assert rows[("quoted", 2)]["image"] == 's3://b/q"c" pass'
    assert (rows[("quoted", 3)]["id"], rows[("quoted", 3)]["image"]) == ("syn3", "multi\nline")
    assert rows[("empty_fields", 1)]["fields"] == [None, None, None]
    assert rows[("empty_fields", 2)]["fields"] == ["syn1", None, "x"]
    assert rows[("short_rows", 1)]["fields"] == ["syn1", None, None]
    assert rows[("upper_id", 1)]["id"] is None
    assert not any(sheet == "too_many" for sheet, _ in rows)


def test_validate_requests(spark, sheet_files):
    requests = frame(
        spark,
        "launch_requests",
        [(1, "good", None), (2, "Good", None), (3, None, None), (4, "unclosed", None), (5, "no_image", None),
         (6, "header_only", None), (7, "good ", None), (8, "good", None)],
    )
    got = {r["request_id"]: (r["valid"], r["error"], r["missing"], r["data_rows"]) for r in S.validate_requests(requests, sheet_files).collect()}
    assert got == {
        1: (True, None, [], 1),
        2: (False, "not_found", [], None),
        3: (False, "not_found", [], None),
        4: (False, "unreadable", [], None),
        5: (False, "missing_columns", ["image"], 1),
        6: (False, "empty", [], 0),
        7: (False, "not_found", [], None),
        8: (True, None, [], 1),
    }


def test_stale_rows(spark, sheet_files):
    backlog = spark.createDataFrame([("syn1",)], "id string")
    got = sorted((r["sheet"], r["row_no"], r["id"]) for r in S.stale_sheet_rows(sheet_files, backlog).collect())
    assert ("good", 1, "syn1") not in got
    assert ("crlf_blank_no_final_newline", 2, "syn2") in got
    assert ("empty_fields", 1, None) in got
    assert not any(s in {"upper_id", "no_image", "spaced_image", "too_many"} for s, _, _ in got)


def test_single_sheet_validation(spark, tmp_path):
    good = tmp_path / "good.csv"
    good.write_text(SHEETS["good"])
    assert S.validate_sheet_file(spark, str(good)) == 1
    with pytest.raises(FileNotFoundError):
        S.validate_sheet_file(spark, str(tmp_path / "missing.csv"))
    for name in ("zero_bytes", "header_only", "no_image", "unclosed"):
        path = tmp_path / f"{name}.csv"
        path.write_text(SHEETS[name])
        with pytest.raises(ValueError, match="Invalid samplesheet format"):
            S.validate_sheet_file(spark, str(path))


def test_written_sheet_reads_back(spark, tmp_path):
    lines = spark.createDataFrame([(2, 'syn1,"a,b"'), (1, "id,image"), (3, "syn2,")], "line_no long, line string")
    target = str(tmp_path / "out" / "sheet.csv")
    files.write_lines_file(lines, target)
    files.write_lines_file(lines, target)
    assert open(target, newline="").read() == 'id,image\nsyn1,"a,b"\nsyn2,\n'
    stored = frame(spark, "sheet_files", [("s", None, open(target).read())])
    assert [r["image"] for r in S.samplesheet_rows(stored).orderBy("row_no").collect()] == ["a,b", None]


def test_sheet_folder_reads_like_the_table(spark, tmp_path):
    for name in ("good", "crlf_blank_no_final_newline", "zero_bytes", "unclosed"):
        (tmp_path / "runs" / name).mkdir(parents=True)
        (tmp_path / "runs" / name / "sheet.csv").write_bytes(SHEETS[name].encode())
    (tmp_path / "runs" / "notes.txt").write_text("not a sheet")
    stored = files.read_sheet_folder(spark, str(tmp_path))
    got = {r["sheet"].split("/runs/")[1]: (r["passed"]) for r in S.samplesheet_checks(stored).filter("check = 'readable'").collect()}
    assert got == {
        "good/sheet.csv": True,
        "crlf_blank_no_final_newline/sheet.csv": True,
        "zero_bytes/sheet.csv": False,
        "unclosed/sheet.csv": False,
    }


def test_a_sheet_is_a_folder_of_ordered_parts_or_one_file(spark, tmp_path):
    rows = [(i, f"row{i}") for i in range(1, 200)]
    lines = spark.createDataFrame(rows, "line_no long, line string").repartition(5)
    expected = "".join(f"row{i}\n" for i in range(1, 200))
    folder, file = str(tmp_path / "folder.csv"), tmp_path / "file.csv"
    files.write_sheet(lines, folder)
    parts = sorted(p for p in os.listdir(folder) if p.startswith("part-"))
    assert "".join(open(os.path.join(folder, p)).read() for p in parts) == expected
    files.write_sheet(lines, str(file), single_file=True)
    assert file.read_text() == expected

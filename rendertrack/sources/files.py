"""Files written and read by the backlog jobs: sheet CSV files, the manifest
snapshot, and single sheets checked before a launch.

Writers never delete what they did not make. Output goes first to a staging
folder created for this write; it is then published under the target name by
a rename. A file or folder already at the target is moved aside first (kept,
under a ``.replaced-`` name), so readers of the target see only the new
output. The staging folder is removed afterwards, since this write created it.
"""

from __future__ import annotations

import fnmatch
import uuid
from collections.abc import Callable

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.utils import AnalysisException

from rendertrack.functions import records as R


def _hadoop(spark: SparkSession):
    jvm = spark.sparkContext._jvm
    conf = spark.sparkContext._jsc.hadoopConfiguration()
    return jvm, conf


def _path(spark: SparkSession, path: str):
    jvm, conf = _hadoop(spark)
    p = jvm.org.apache.hadoop.fs.Path(path)
    return p, p.getFileSystem(conf)


def _staging(path: str) -> str:
    return f"{path.rstrip('/')}.staging-{uuid.uuid4().hex[:12]}"


def publish_file(spark: SparkSession, staging_dir: str, target: str) -> str:
    """Move the single part file of ``staging_dir`` to ``target`` and remove
    the staging folder. An older file at ``target`` is moved aside first."""
    jvm, _ = _hadoop(spark)
    staging, fs = _path(spark, staging_dir)
    parts = [s.getPath() for s in fs.listStatus(staging) if s.getPath().getName().startswith("part-")]
    if len(parts) != 1:
        raise RuntimeError(f"expected one part file in {staging_dir}, found {len(parts)}")
    dest = jvm.org.apache.hadoop.fs.Path(target)
    _move_aside(jvm, fs, dest, target)
    fs.mkdirs(dest.getParent())
    if not fs.rename(parts[0], dest):
        raise RuntimeError(f"could not publish {staging_dir} as {target}")
    fs.delete(staging, True)
    return target


def _move_aside(jvm, fs, dest, target: str) -> None:
    if fs.exists(dest):
        aside = jvm.org.apache.hadoop.fs.Path(f"{target.rstrip('/')}.replaced-{uuid.uuid4().hex[:12]}")
        if not fs.rename(dest, aside):
            raise RuntimeError(f"could not move {target} aside")


def publish_folder(spark: SparkSession, staging_dir: str, target: str) -> str:
    """Rename ``staging_dir`` to ``target``; an existing target is moved aside."""
    jvm, _ = _hadoop(spark)
    staging, fs = _path(spark, staging_dir)
    dest = jvm.org.apache.hadoop.fs.Path(target)
    _move_aside(jvm, fs, dest, target)
    fs.mkdirs(dest.getParent())
    if not fs.rename(staging, dest):
        raise RuntimeError(f"could not publish {staging_dir} as {target}")
    return target


def write_lines_file(lines: DataFrame, target: str) -> str:
    """Write (line_no, line) rows as one text file in line order, each line
    ending in LF. One task sorts and writes them all, as a single file requires."""
    spark = lines.sparkSession
    staging = _staging(target)
    (
        lines.repartition(1)
        .sortWithinPartitions("line_no")
        .select("line")
        .write.option("lineSep", "\n")
        .option("compression", "none")
        .text(staging)
    )
    return publish_file(spark, staging, target)


def write_lines_folder(lines: DataFrame, target: str) -> str:
    """Write (line_no, line) rows as a folder of part files in line order:
    read in name order, the parts concatenate to the whole text. Every task
    writes its own range, so nothing is serial."""
    spark = lines.sparkSession
    staging = _staging(target)
    lines.orderBy("line_no").select("line").write.option("lineSep", "\n").text(staging)
    return publish_folder(spark, staging, target)


def write_text_by(lines: DataFrame, key: str, output_dir: str, name_of: Callable[[str], str]) -> list[str]:
    """Write sorted (key, line) rows in one job as a folder of ordered parts for
    each value of ``key``, named by ``name_of``. The rows must be sorted by the
    key first, and it must have few values."""
    spark = lines.sparkSession
    staging = _staging(f"{output_dir.rstrip('/')}/{key}")
    lines.write.partitionBy(key).option("lineSep", "\n").text(staging)
    root, fs = _path(spark, staging)
    names = [status.getPath().getName() for status in fs.listStatus(root) if status.isDirectory()]
    values = {name: name.removeprefix(f"{key}=") for name in names if name.startswith(f"{key}=")}
    targets = [
        publish_folder(spark, f"{staging}/{name}", f"{output_dir.rstrip('/')}/{name_of(value)}")
        for name, value in values.items()
    ]
    fs.delete(root, True)
    return targets


def write_text_partitions(lines: DataFrame, key: str, target: str) -> str:
    """Write sorted (key, line) rows in one job as a folder ``key=value`` of
    ordered parts for each value, published whole under ``target``."""
    staging = _staging(target)
    lines.write.partitionBy(key).option("lineSep", "\n").text(staging)
    return publish_folder(lines.sparkSession, staging, target)


def write_table(frame: DataFrame, target: str) -> str:
    """Write a DataFrame as a Parquet folder, published whole under ``target``."""
    staging = _staging(target)
    frame.write.parquet(staging)
    return publish_folder(frame.sparkSession, staging, target)


def write_sheet(lines: DataFrame, target: str, single_file: bool = False) -> str:
    """Write a sheet's (line_no, line) rows as a folder of ordered part files,
    or as one file if the caller asks for it. A single file is written by one
    task, so it suits sheets that a person or one machine can handle."""
    return write_lines_file(lines, target) if single_file else write_lines_folder(lines, target)


# Manifest snapshot: JSON Lines, one record per line in position order. A
# record that parses is kept as written, its line breaks (white space between
# JSON tokens) turned into spaces, so keys, key order and null values stay; a
# record that does not parse keeps its exact text as a JSON string.

_VALID_LINE = r'(?s)^\{"pos":(-?[0-9]+),"record":(.*)\}\z'


def snapshot_lines(manifest: DataFrame) -> DataFrame:
    manifest.sparkSession.conf.set("spark.sql.variant.allowDuplicateKeys", "true")
    valid = R.parse(F.col("record")).isNotNull()
    one_line = F.regexp_replace(F.col("record"), "[\r\n]", " ")
    as_value = F.concat(F.lit('{"pos":'), F.col("pos").cast("string"), F.lit(',"record":'), one_line, F.lit("}"))
    as_text = F.to_json(F.struct(F.col("pos"), F.col("record").alias("text")))
    return manifest.select(F.col("pos").alias("line_no"), F.when(valid, as_value).otherwise(as_text).alias("line"))


def write_manifest_snapshot(manifest: DataFrame, target: str) -> str:
    """Save every manifest record, broken ones included, in ascending position."""
    return write_lines_folder(snapshot_lines(manifest), target)


def read_manifest_snapshot(spark: SparkSession, path: str) -> DataFrame:
    """(pos, record) rows read back from a snapshot folder."""
    line = F.col("value")
    is_value = line.rlike(_VALID_LINE)
    as_text = F.from_json(line, "pos BIGINT, text STRING")
    return spark.read.text(path).select(
        F.when(is_value, F.regexp_extract(line, _VALID_LINE, 1).cast("bigint"))
        .otherwise(as_text["pos"])
        .alias("pos"),
        F.when(is_value, F.regexp_extract(line, _VALID_LINE, 2)).otherwise(as_text["text"]).alias("record"),
    )


# Single sheets, checked before a launch.


class SheetNotFoundError(FileNotFoundError):
    pass


class InvalidSheetError(ValueError):
    pass


def read_sheet_folder(spark: SparkSession, folder: str, pattern: str = "*.csv") -> DataFrame:
    """Every sheet file under ``folder`` (recursively) as (sheet, modified_at,
    content): the shape of the stored-sheets table, so the same checks run on
    files in storage. Each file is one row, read whole by one task.

    Spark's file sources make no split for a zero-byte file, so such files
    would vanish; they are added back from the folder listing with empty
    content, since an empty sheet must be reported, not skipped.
    """
    found = (
        spark.read.format("binaryFile")
        .option("pathGlobFilter", pattern)
        .option("recursiveFileLookup", "true")
        .load(folder)
        .select(
            F.col("path").alias("sheet"),
            F.col("modificationTime").alias("modified_at"),
            F.decode(F.col("content"), "UTF-8").alias("content"),
        )
    )
    empty = _empty_files(spark, folder, pattern)
    if not empty:
        return found
    listed = spark.createDataFrame(empty, "sheet string, modified_ms long").select(
        "sheet", F.timestamp_millis("modified_ms").alias("modified_at"), F.lit("").alias("content")
    )
    return found.unionByName(listed)


def _empty_files(spark: SparkSession, folder: str, pattern: str) -> list[tuple[str, int]]:
    """(path, modification millis) of the zero-byte files matching ``pattern``."""
    root, fs = _path(spark, folder)
    found = []
    entries = fs.listFiles(root, True)
    while entries.hasNext():
        status = entries.next()
        path = status.getPath()
        name = path.getName()
        if status.getLen() == 0 and not name.startswith((".", "_")) and fnmatch.fnmatch(name, pattern):
            found.append((fs.makeQualified(path).toString(), status.getModificationTime()))
    return found


def read_sheet_file(spark: SparkSession, path: str) -> DataFrame:
    """(sheet, content) of one file read whole; FileNotFoundError if absent."""
    try:
        frame = spark.read.text(path, wholetext=True)
    except AnalysisException as exc:
        if "PATH_NOT_FOUND" in str(exc) or "does not exist" in str(exc):
            raise SheetNotFoundError(f"no sheet at {path}") from exc
        raise
    return frame.select(F.lit(path).alias("sheet"), F.col("value").alias("content"))

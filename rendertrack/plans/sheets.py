"""Samplesheets: the backlog in sheet order, as CSV text, and checks of stored
sheets before a launch.

A stored sheet is one row of a table (path, content). Each sheet is parsed
inside the JVM by regular expressions over its text, one row per task slot, so
a table of many sheets is checked in parallel and no sheet passes through the
driver.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from rendertrack.functions import csvtext as CSV
from rendertrack.operators.ranking import with_global_rank, with_prior_sums
from rendertrack.plans.backlog import SHORTLIST_COLUMNS, SHORTLIST_SQL
from rendertrack.sources.files import InvalidSheetError, read_sheet_file, write_text_by, write_text_partitions
from rendertrack.sources.locations import checkpoint_root

REQUIRED_COLUMNS = ("id", "image")

# Checks of a stored sheet, in the order a launch applies them.
CHECK_READABLE = "readable"
CHECK_REQUIRED = "required_columns"
CHECK_NOT_EMPTY = "not_empty"

# Launch errors, in the order they are tested.
ERROR_NOT_FOUND = "not_found"
ERROR_UNREADABLE = "unreadable"
ERROR_MISSING_COLUMNS = "missing_columns"
ERROR_EMPTY = "empty"

#: Bytes of images in one batch of a launch.
BATCH_BYTES = 1_000_000_000_000

_BOOL_COLUMNS = ("he", "convert", "miniature", "minerva")


def sheet_order(frame: DataFrame) -> list[Column]:
    """Sheet order: id descending by binary comparison, then every other column
    ascending with NULL first and false before true."""
    rest = [c for c in SHORTLIST_COLUMNS if c != "id"]
    return [F.col("id").desc_nulls_last(), *[F.col(c).asc_nulls_first() for c in rest]]


def ordered_shortlist(backlog: DataFrame) -> DataFrame:
    """The backlog with each row's 1-based rank in sheet order."""
    return with_global_rank(backlog.select(*SHORTLIST_COLUMNS), sheet_order(backlog))


ORDERED_SHORTLIST_SQL = f"""
SELECT row_number() OVER (
         ORDER BY id DESC, image ASC NULLS FIRST, he ASC NULLS FIRST, convert ASC NULLS FIRST,
                  type ASC NULLS FIRST, center ASC NULLS FIRST, miniature ASC NULLS FIRST,
                  minerva ASC NULLS FIRST, cloud_provider ASC NULLS FIRST) AS rank,
       *
FROM ({SHORTLIST_SQL}) s
"""


def _field_text(name: str) -> Column:
    c = F.col(name)
    return CSV.csv_bool(c) if name in _BOOL_COLUMNS else c


def _record_line() -> Column:
    return CSV.csv_record([_field_text(c) for c in SHORTLIST_COLUMNS]).alias("line")


def _header_line() -> Column:
    return F.lit(CSV.csv_header(SHORTLIST_COLUMNS)).alias("line")


def csv_lines(ranked: DataFrame, *, always_header: bool = False) -> DataFrame:
    """(line_no, line) of the sheet file: the header as line 1, then one
    record per ranked row. By default an empty input gives no lines at all,
    because the header row is derived from the first data row; with
    ``always_header`` the header is written even for zero rows."""
    data = ranked.select((F.col("rank") + F.lit(1)).cast("long").alias("line_no"), _record_line())
    source = ranked.sparkSession.range(1) if always_header else ranked.filter(F.col("rank") == F.lit(1))
    header = source.select(F.lit(1).cast("long").alias("line_no"), _header_line())
    return header.unionByName(data)


def _csv_field_sql(expr: str) -> str:
    text = f"coalesce(CAST({expr} AS VARCHAR), '')"
    return (
        f"CASE WHEN regexp_matches({text}, '[,\"\\r\\n]') "
        f"THEN '\"' || replace({text}, '\"', '\"\"') || '\"' ELSE {text} END"
    )


def _csv_bool_sql(expr: str) -> str:
    return f"CASE WHEN {expr} THEN 'True' WHEN NOT {expr} THEN 'False' END"


SAMPLESHEET_CSV_SQL = f"""
WITH o AS ({ORDERED_SHORTLIST_SQL})
SELECT 1::BIGINT AS line_no, '{CSV.csv_header(SHORTLIST_COLUMNS)}' AS line FROM o WHERE rank = 1
UNION ALL
SELECT rank + 1 AS line_no,
       {" || ',' || ".join(_csv_field_sql(_csv_bool_sql(c) if c in _BOOL_COLUMNS else c) for c in SHORTLIST_COLUMNS)}
       AS line
FROM o
"""


def parse_sheets(sheet_files: DataFrame) -> DataFrame:
    """One row per stored sheet: sheet, header (names), data records (raw
    texts), and whether the file is readable.

    Unreadable: zero bytes or no header line, an unclosed quote, or a data row
    with more fields than the header. Blank lines are skipped and LF or CRLF
    line ends are both accepted.

    The split records and the results come out of generators, below which
    Spark pushes no filter, so a filter on them never splits the text again.
    """
    records = CSV.split_records(F.col("content"))
    staged = sheet_files.select("sheet", "content", F.explode(F.array(records)).alias("_records"))
    header = F.transform(CSV.split_fields(F.col("_records")[0]), CSV.unquote)
    data = F.slice(F.col("_records"), 2, F.greatest(F.size("_records") - 1, F.lit(0)))
    parsed = staged.select(
        "sheet",
        "content",
        F.when(F.size("_records") > 0, header).alias("header"),
        F.when(F.size("_records") > 0, data).otherwise(F.array().cast("array<string>")).alias("records"),
    )
    # The widest data record, from a lambda that reads only its own argument:
    # a lambda that also read the header would re-derive the header from the
    # whole file once per record.
    widest = F.array_max(F.transform("records", lambda r: F.size(CSV.split_fields(r))))
    too_long = F.coalesce(widest > F.size("header"), F.lit(False))
    readable = (
        (F.length("content") > 0)
        & F.col("header").isNotNull()
        & ~CSV.has_unclosed_quote(F.col("content"))
        & ~too_long
    )
    result = F.struct("header", "records", F.coalesce(readable, F.lit(False)).alias("readable"))
    return parsed.select("sheet", F.inline(F.array(result)))


def _missing_names(header: Column) -> Column:
    """Required names absent from the header, in the required order."""
    absent = [F.when(~F.coalesce(F.array_contains(header, n), F.lit(False)), F.lit(n)) for n in REQUIRED_COLUMNS]
    return F.array_compact(F.array(*absent))


def sheet_status(sheet_files: DataFrame) -> DataFrame:
    """Per sheet: readable, the missing required names, and the data row count
    (NULL when unreadable)."""
    parsed = parse_sheets(sheet_files)
    readable = F.col("readable")
    return parsed.select(
        "sheet",
        "readable",
        F.when(readable, _missing_names(F.col("header"))).alias("missing"),
        F.when(readable, F.size("records").cast("long")).alias("data_rows"),
    )


def samplesheet_checks(sheet_files: DataFrame) -> DataFrame:
    """Three rows per stored sheet: readable, required_columns, not_empty, each
    with passed and detail. When the sheet is unreadable the other two checks
    are not run: their passed and detail are NULL."""
    status = sheet_status(sheet_files)
    readable = F.col("readable")
    missing = F.col("missing")
    checks = F.array(
        F.struct(
            F.lit(CHECK_READABLE).alias("check"),
            readable.alias("passed"),
            F.lit(None).cast("string").alias("detail"),
        ),
        F.struct(
            F.lit(CHECK_REQUIRED).alias("check"),
            F.when(readable, F.size(missing) == 0).alias("passed"),
            F.when(readable & (F.size(missing) > 0), F.array_join(missing, ",")).alias("detail"),
        ),
        F.struct(
            F.lit(CHECK_NOT_EMPTY).alias("check"),
            F.when(readable, F.col("data_rows") > 0).alias("passed"),
            F.when(readable, F.col("data_rows").cast("string")).alias("detail"),
        ),
    )
    return status.select("sheet", F.explode(checks).alias("c")).select(
        "sheet", "c.check", "c.passed", "c.detail"
    )


def _sheet_rows(parsed: DataFrame, names: tuple[str, ...] = REQUIRED_COLUMNS) -> DataFrame:
    """Data rows of readable sheets, with the fields under the header ``names``."""
    rows = parsed.filter("readable").select(
        "sheet", "header", F.posexplode("records").alias("_i", "_record")
    )
    fields = F.transform(CSV.split_fields(F.col("_record")), CSV.unquote)
    padding = F.array_repeat(F.lit(None).cast("string"), F.size("header") - F.size(fields))

    def pick(name: str) -> Column:
        at = F.array_position(F.col("header"), name)
        return F.when(at > 0, F.element_at(F.col("fields"), at.cast("int")))

    return rows.select(
        "sheet",
        "header",
        (F.col("_i") + F.lit(1)).cast("long").alias("row_no"),
        F.concat(fields, padding).alias("fields"),
    ).select("sheet", "header", "row_no", "fields", *[pick(name).alias(name) for name in names])


def asked_assets(sheet_files: DataFrame) -> DataFrame:
    """The assets that each readable sheet asks for: (sheet, id, kind), each once.
    A row asks for a kind by ``True`` in that column."""
    rows = _sheet_rows(parse_sheets(sheet_files), ("id", "miniature", "minerva")).filter(F.col("id").isNotNull())
    kinds = F.array(
        F.when(F.col("miniature") == "True", F.lit("thumbnail")), F.when(F.col("minerva") == "True", F.lit("minerva"))
    )
    return rows.select("sheet", "id", F.explode(F.array_compact(kinds)).alias("kind")).distinct()


def samplesheet_rows(sheet_files: DataFrame) -> DataFrame:
    """Data rows of every readable sheet: row number, fields padded with NULL
    to the header's length, and the fields under 'id' and 'image'."""
    return _sheet_rows(parse_sheets(sheet_files)).drop("header")


def stale_sheet_rows(sheet_files: DataFrame, backlog: DataFrame) -> DataFrame:
    """Rows of readable sheets that name both 'id' and 'image' in the header
    and whose id is no longer in the backlog; a NULL id is always stale."""
    rows = _sheet_rows(parse_sheets(sheet_files)).filter(
        F.array_contains("header", REQUIRED_COLUMNS[0]) & F.array_contains("header", REQUIRED_COLUMNS[1])
    )
    current = backlog.select(F.col("id").alias("_current_id")).distinct()
    return rows.join(current, rows["id"] == current["_current_id"], "left_anti").select("sheet", "row_no", "id")


def validate_requests(launch_requests: DataFrame, sheet_files: DataFrame) -> DataFrame:
    """Gate each launch request on its sheet: it must exist (exact path), be
    readable CSV, name 'id' and 'image' in its header and hold a data row."""
    status = sheet_status(sheet_files).select(
        F.col("sheet").alias("_sheet"), "readable", "missing", "data_rows"
    )
    joined = launch_requests.join(status, launch_requests["sheet"] == status["_sheet"], "left")
    found = F.col("_sheet").isNotNull()
    error = (
        F.when(~found, F.lit(ERROR_NOT_FOUND))
        .when(~F.col("readable"), F.lit(ERROR_UNREADABLE))
        .when(F.size("missing") > 0, F.lit(ERROR_MISSING_COLUMNS))
        .when(F.col("data_rows") == 0, F.lit(ERROR_EMPTY))
    )
    return joined.select(
        "request_id",
        "sheet",
        error.isNull().alias("valid"),
        error.alias("error"),
        F.coalesce(F.col("missing"), F.array().cast("array<string>")).alias("missing"),
        F.col("data_rows"),
    )


def launch_worklist(launch_requests: DataFrame, sheet_files: DataFrame, backlog: DataFrame) -> DataFrame:
    """Each (id, image) that accepted requests ask for and that still needs work,
    once, under the earliest request, with the number of requests.

    Requests are counted per sheet before they meet its rows, so a sheet that is
    requested often costs no more. A sheet that fails a launch check has no row
    with both an id and an image, so only accepted requests ask for anything.
    """
    by_sheet = launch_requests.groupBy("sheet").agg(
        F.min(F.struct("requested_at", "request_id")).alias("first"), F.count(F.lit(1)).alias("requests")
    )
    asked = samplesheet_rows(sheet_files).select("sheet", "id", "image").dropna().distinct().join(by_sheet, "sheet")
    asked = asked.groupBy("id", "image").agg(
        F.min("first")["request_id"].alias("request_id"), F.sum("requests").alias("n_requests")
    )
    return asked.join(backlog.select("id", "image", "miniature", "minerva").distinct(), ["id", "image"])


def provider_sheet_name(provider: str) -> str:
    return f"backlog-{provider}.csv"


def write_provider_sheets(backlog: DataFrame, output_dir: str) -> DataFrame:
    """Write one sheet per cloud provider and return (cloud_provider, rows).

    One job sorts the backlog by provider and sheet order and writes all
    sheets, each a folder of ordered parts. Rows with no provider go to no
    sheet, and a provider with no rows gets neither a sheet nor a row.
    """
    checkpoint_root(backlog.sparkSession)
    kept = backlog.filter(F.col("cloud_provider").isNotNull()).select(*SHORTLIST_COLUMNS).checkpoint()
    counts = kept.groupBy("cloud_provider").agg(F.count(F.lit(1)).alias("rows"))
    headers = counts.select("cloud_provider", F.lit(True).alias("is_header"), _header_line())
    lines = kept.select("*", F.lit(False).alias("is_header"), _record_line()).unionByName(headers, allowMissingColumns=True)
    lines = lines.orderBy("cloud_provider", F.col("is_header").desc(), *sheet_order(lines))
    write_text_by(lines.select("cloud_provider", "line"), "cloud_provider", output_dir, provider_sheet_name)
    return counts


PROVIDER_SHEETS_SQL = f"""
SELECT cloud_provider, count(*) AS rows
FROM ({SHORTLIST_SQL}) s
WHERE cloud_provider IS NOT NULL
GROUP BY cloud_provider
"""


def launch_batches(backlog: DataFrame, budget: int = BATCH_BYTES) -> DataFrame:
    """The backlog, which must have a ``File_Size``, with each row's 1-based ``rank``
    in sheet order and its ``batch``.

    A row opens a new batch when the images before it fill another ``budget``
    bytes. So without its last image a batch stays below the budget, and numbers
    are skipped after an image larger than that. An unknown or negative size
    counts as 0.
    """
    if budget <= 0:
        raise ValueError(f"budget must be positive, got {budget}")
    order = [*sheet_order(backlog), F.col("File_Size").asc_nulls_first()]
    size = F.greatest(F.coalesce("File_Size", F.lit(0)), F.lit(0)).cast("decimal(38,0)")
    placed = with_prior_sums(backlog, order, {"rows_before": F.lit(1), "bytes_before": size})
    batch = F.expr(f"bytes_before div {budget}") + 1
    return placed.select((F.col("rows_before") + 1).alias("rank"), batch.alias("batch"), *backlog.columns)


def write_batch_sheets(batches: DataFrame, output_dir: str) -> str:
    """Write one sheet per batch in one job: ``output_dir`` gets a folder
    ``batch=<number>`` of ordered parts for each, with a header first. A batch
    begins in one task and may go on in the next ones."""
    lines = batches.select("batch", "rank", _record_line())
    headers = batches.groupBy("batch").agg(F.lit(0).cast("long").alias("rank")).select("batch", "rank", _header_line())
    ordered = lines.unionByName(headers).orderBy("batch", "rank").select("batch", "line")
    return write_text_partitions(ordered, "batch", output_dir)


def validate_sheet_file(spark: SparkSession, path: str) -> int:
    """Check one sheet file before a launch and return its data row count.

    Raises FileNotFoundError when the file is missing, and ValueError starting
    'Invalid samplesheet format' when it is unreadable, lacks 'id' or 'image',
    or has no data row. Only the one-row status of the file reaches the driver.
    """
    status = sheet_status(read_sheet_file(spark, path)).collect()
    # A zero-byte file reads as no row at all.
    if not status or not status[0]["readable"]:
        raise InvalidSheetError("Invalid samplesheet format: the file is not readable CSV")
    row = status[0]
    if row["missing"]:
        raise InvalidSheetError(
            f"Invalid samplesheet format: add these columns to the header: {', '.join(row['missing'])}"
        )
    if row["data_rows"] == 0:
        raise InvalidSheetError("Invalid samplesheet format: add at least one row below the header")
    return row["data_rows"]

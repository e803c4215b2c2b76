"""Column expressions that write and read samplesheet CSV text.

The dialect is the one samplesheets are written in: comma separated, a field
is enclosed in double quotes only when it holds a comma, a double quote, a
carriage return or a line feed, and inner quotes are doubled. Booleans are
``True``/``False`` and a missing value is an empty field.

Reading works on a whole file held in one string column: a regular expression
splits it into records (quoted fields may span lines), another splits records
into fields. Both run inside the JVM on each row, so a table of many sheets is
read in parallel with no Python in the loop.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

_NEEDS_QUOTES = '[,"\r\n]'

# One CSV record: runs of ordinary characters and quoted sections ("" inside a
# quoted section is an escaped quote). Line ends outside quotes end a record,
# and empty lines yield no match, which skips blank lines.
RECORD_PATTERN = r'(?:[^"\r\n]++|"[^"]*+(?:""[^"]*+)*+")++'

# One field, with the comma before it. A comma is put in front of the record
# first, so every field starts with one and no match is ever empty.
FIELD_PATTERN = r',("[^"]*+(?:""[^"]*+)*+"|[^,]*+)'


def csv_field(value: Column) -> Column:
    """Text of one field: quoted and escaped when needed, '' for NULL."""
    text = F.coalesce(value.cast("string"), F.lit(""))
    quoted = F.concat(F.lit('"'), F.regexp_replace(text, '"', '""'), F.lit('"'))
    return F.when(text.rlike(_NEEDS_QUOTES), quoted).otherwise(text)


def csv_bool(value: Column) -> Column:
    """'True' or 'False' for a boolean, NULL for NULL."""
    return F.when(value, F.lit("True")).when(~value, F.lit("False"))


def csv_record(values: list[Column]) -> Column:
    """One CSV line (without its line end) from values already rendered as text."""
    return F.concat_ws(",", *[csv_field(v) for v in values])


def csv_header(names: list[str]) -> str:
    return ",".join(names)


def split_records(content: Column) -> Column:
    """Array of the record texts of a CSV file, blank lines skipped."""
    return F.regexp_extract_all(content, F.lit(RECORD_PATTERN), 0)


def has_unclosed_quote(content: Column) -> Column:
    """True when a double quote is left over once every record is taken out,
    which happens when a quoted field is never closed."""
    leftover = F.regexp_replace(content, RECORD_PATTERN, "")
    return F.instr(leftover, '"') > 0


def split_fields(record: Column) -> Column:
    """Array of the raw field texts of one record, quotes still in place;
    empty fields, leading and trailing ones included, are kept."""
    return F.regexp_extract_all(F.concat(F.lit(","), record), F.lit(FIELD_PATTERN), 1)


def unquote(raw: Column) -> Column:
    """Field value: outer quotes removed and doubled quotes made single; an
    empty field, quoted or not, is NULL."""
    inner = F.when(
        raw.startswith('"'),
        F.regexp_replace(F.regexp_extract(raw, r'(?s)^"(.*)"\z', 1), '""', '"'),
    ).otherwise(raw)
    return F.nullif(inner, F.lit(""))

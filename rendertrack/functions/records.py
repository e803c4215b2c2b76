"""Column expressions that read manifest records.

A manifest record is the raw JSON text the renderer logged for one finished
asset. Presence of a key is what matters: a ``thumbnail`` key with value
``null`` or ``""`` still means the thumbnail exists. Spark's schema-based JSON
reader maps both an absent key and a null value to NULL, so records are parsed
into a VARIANT once, which keeps the two apart, and every question is asked of
that value.
"""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.sql import Column
from pyspark.sql import functions as F

# Keys of a manifest record: the entity id, and one key per kind of asset.
ID_KEY = "synid"
THUMBNAIL_KEY = "thumbnail"
MINERVA_KEY = "minerva"

# Values of the ``kind`` column, from a record that counts to one that is broken.
KIND_OK = "ok"
KIND_NO_ID = "no_synid"
KIND_NOT_OBJECT = "not_object"
KIND_MALFORMED = "malformed"
BROKEN_KINDS = (KIND_NO_ID, KIND_NOT_OBJECT, KIND_MALFORMED)


def _path(key: str) -> str:
    escaped = key.replace("\\", "\\\\").replace("'", "\\'")
    return f"$['{escaped}']"


def parse(record: Column) -> Column:
    """VARIANT of the record text, or NULL when the text is not valid JSON.

    Spark's parser stops after the first complete value and ignores what
    follows. Inside brackets such a rest is an error or a second element. Only
    a text with a closing bracket of its own could escape that, so it must also
    parse as the value of an object.
    """
    listed = F.try_parse_json(F.concat(F.lit("["), record, F.lit("]")))
    alone = F.try_variant_get(listed, "$[1]", "variant").isNull()
    as_field = F.try_parse_json(F.concat(F.lit('{"v":'), record, F.lit("}")))
    whole = alone & (~F.contains(record, F.lit("]")) | as_field.isNotNull())
    return F.when(whole, F.try_variant_get(listed, "$[0]", "variant"))


def starts_object(record: Column) -> Column:
    """True when the text opens with '{' after JSON white space. For text that
    parses, this is exactly the test for an object, and far cheaper than
    converting the parsed value."""
    return F.coalesce(record.rlike(r"^[ \t\r\n]*\{"), F.lit(False))


@dataclass(frozen=True)
class Parsed:
    """A parsed record: its VARIANT (NULL when not JSON), whether it is a JSON
    object, and its text."""

    value: Column
    is_object: Column
    text: Column


def has_key(value: Column, key: str) -> Column:
    """True when the object has the exact top-level key, whatever its value."""
    return F.coalesce(F.try_variant_get(value, _path(key), "variant").isNotNull(), F.lit(False))


def key_text(value: Column, key: str) -> Column:
    """The key's value as text: a string as is, any other JSON value in its JSON
    spelling; NULL when the value is null or the key is absent."""
    return F.try_variant_get(value, _path(key), "string")


def string_at(value: Column, key: str) -> Column:
    """The key's value if it is a JSON string, else NULL."""
    found = F.try_variant_get(value, _path(key), "variant")
    return F.when(F.schema_of_variant(found) == "STRING", key_text(value, key))


def id_text(rec: Parsed) -> Column:
    """The record's id as text. A number keeps its spelling (``1.50``, ``1e5``,
    any number of digits), which the parsed value no longer has."""
    value = key_text(rec.value, ID_KEY)
    spelled = _spelled_number(rec.text, ID_KEY)
    return F.when(value.rlike("^-?[0-9]") & spelled.rlike("^-?[0-9]"), spelled).otherwise(value)


def _spelled_number(text: Column, key: str) -> Column:
    """What stands under the last top-level ``key`` of an object's text: a number
    as spelled, or a quote for a string.

    Strings shrink to a quote first, so that every bracket left is one of the
    structure; cut before each of them, the text shows how deep each part lies.
    """
    marked = F.regexp_replace(text, rf'"{key}"(?=\s*:)', "\u0001")
    bare = F.regexp_replace(marked, r'(?s)"(?:[^"\\]|\\.)*+"', '"')
    start = F.struct(F.lit(0).alias("depth"), F.lit("").alias("found"))

    def read(so_far: Column, part: Column) -> Column:
        bracket = F.left(part, F.lit(1))
        depth = so_far["depth"] + F.when(bracket.isin("{", "["), 1).when(bracket.isin("}", "]"), -1).otherwise(0)
        here = F.regexp_extract(part, r'(?s)^.*\x01\s*:\s*("|-?[0-9][0-9.eE+-]*)', 1)
        return F.struct(depth.alias("depth"), F.when((depth == 1) & (here != ""), here).otherwise(so_far["found"]).alias("found"))

    return F.aggregate(F.split(bare, r"(?=[\[\]{}])"), start, read, lambda last: last["found"])


def kind(rec: Parsed) -> Column:
    """Classify a parsed record as ok, no_synid, not_object or malformed."""
    return (
        F.when(rec.value.isNull(), F.lit(KIND_MALFORMED))
        .when(~rec.is_object, F.lit(KIND_NOT_OBJECT))
        .when(~has_key(rec.value, ID_KEY), F.lit(KIND_NO_ID))
        .otherwise(F.lit(KIND_OK))
    )


def asset_uri(rec: Parsed, key: str) -> Column:
    """URI under an asset key: '' when the key is absent, NULL when its value is
    null or the record is not an object."""
    return F.when(
        rec.is_object, F.when(has_key(rec.value, key), key_text(rec.value, key)).otherwise(F.lit(""))
    )

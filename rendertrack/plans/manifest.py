"""Manifest records: parsing, the asset inventory and manifest statistics.

A record is usable when it is a JSON object with the exact key ``synid`` whose
value is neither null nor ''. The id is the value's text (a number keeps its
JSON spelling), compared exactly. One id can hold a large share of all records
(an image rendered again and again), so every per-id result here is an
aggregation that Spark combines partially on each map task before the shuffle;
the hot id never reaches a single task as one unbounded group.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from rendertrack.functions import records as R
from rendertrack.operators.ranking import with_prior_max

# SQL (DuckDB dialect) that classifies each record as the functions in this
# module do. Later statements build on it as a common table expression.
MANIFEST_RECORDS_SQL = r"""
WITH parsed AS (
  SELECT pos, record, logged_at,
         CASE WHEN json_valid(record) THEN json_type(record) END AS jtype,
         CASE WHEN json_valid(record) AND json_type(record) = 'OBJECT' THEN record END AS doc
  FROM asset_manifest
)
SELECT pos,
       CASE WHEN jtype IS NULL THEN 'malformed'
            WHEN jtype <> 'OBJECT' THEN 'not_object'
            WHEN NOT json_exists(doc, '$.synid') THEN 'no_synid'
            ELSE 'ok' END AS kind,
       doc ->> '$.synid' AS synid,
       coalesce(json_exists(doc, '$.synid') AND coalesce(doc ->> '$.synid', '') <> '', false) AS usable,
       coalesce(json_exists(doc, '$.thumbnail'), false) AS has_thumbnail,
       coalesce(json_exists(doc, '$.minerva'), false) AS has_minerva,
       CASE WHEN json_exists(doc, '$.thumbnail') THEN doc ->> '$.thumbnail'
            WHEN doc IS NOT NULL THEN '' END AS thumbnail,
       CASE WHEN json_exists(doc, '$.minerva') THEN doc ->> '$.minerva'
            WHEN doc IS NOT NULL THEN '' END AS minerva
FROM parsed
"""

USABLE_RECORDS_SQL = f"""
SELECT r.pos, r.synid AS id, r.has_thumbnail, r.has_minerva, r.thumbnail, r.minerva
FROM ({MANIFEST_RECORDS_SQL}) r
WHERE r.usable
"""


def parse_fields(manifest: DataFrame, keep: list[str], fields: dict) -> DataFrame:
    """Parse each record once and derive ``fields`` (name -> function of the
    parsed record, an ``R.Parsed``) from that one parse.

    The fields are produced by a generator over a one-element array. Catalyst
    pushes a filter through a projection by copying the projected expression
    into it, which would parse every record a second time; it does not push a
    filter on generated columns below the generator, so the parse stays single.
    """
    # JSON objects may repeat a key, and then its last value counts.
    manifest.sparkSession.conf.set("spark.sql.variant.allowDuplicateKeys", "true")
    record = F.col("record")
    staged = manifest.select(
        *keep, R.parse(record).alias("_v"), R.starts_object(record).alias("_o"), record.alias("_text")
    )
    rec = R.Parsed(F.col("_v"), F.col("_v").isNotNull() & F.col("_o"), F.col("_text"))
    row = F.struct(*[fn(rec).alias(name) for name, fn in fields.items()])
    return staged.select(*keep, F.inline(F.array(row)))


def manifest_records(manifest: DataFrame) -> DataFrame:
    """One row per manifest row: its kind, id text, usability, asset-key
    presence and asset URIs."""

    def synid(rec):
        return F.when(rec.is_object, R.id_text(rec))

    def usable(rec):
        return (R.kind(rec) == R.KIND_OK) & F.coalesce(synid(rec) != F.lit(""), F.lit(False))

    return parse_fields(
        manifest,
        ["pos"],
        {
            "kind": R.kind,
            "synid": synid,
            "usable": usable,
            "has_thumbnail": lambda rec: rec.is_object & R.has_key(rec.value, R.THUMBNAIL_KEY),
            "has_minerva": lambda rec: rec.is_object & R.has_key(rec.value, R.MINERVA_KEY),
            "thumbnail": lambda rec: R.asset_uri(rec, R.THUMBNAIL_KEY),
            "minerva": lambda rec: R.asset_uri(rec, R.MINERVA_KEY),
        },
    )


def usable_records(manifest: DataFrame, *, with_uris: bool = False, keep: Sequence[str] = ()) -> DataFrame:
    """Usable records as (pos, id, has_thumbnail, has_minerva[, thumbnail, minerva]),
    after the manifest columns named in ``keep``.

    ``id_text`` is NULL unless the record is an object holding
    the key with a non-null value, so testing it for NULL and '' is the whole
    usability rule.
    """
    fields = {
        "id": lambda rec: R.id_text(rec),
        "has_thumbnail": lambda rec: R.has_key(rec.value, R.THUMBNAIL_KEY),
        "has_minerva": lambda rec: R.has_key(rec.value, R.MINERVA_KEY),
    }
    if with_uris:
        fields["thumbnail"] = lambda rec: R.asset_uri(rec, R.THUMBNAIL_KEY)
        fields["minerva"] = lambda rec: R.asset_uri(rec, R.MINERVA_KEY)
    return parse_fields(manifest, [*keep, "pos"], fields).filter(F.col("id") != F.lit(""))


def asset_inventory(usable: DataFrame) -> DataFrame:
    """One row per id: whether any usable record gives a thumbnail or a story,
    and how many usable records it has."""
    return usable.groupBy("id").agg(
        F.bool_or("has_thumbnail").alias("has_thumbnail"),
        F.bool_or("has_minerva").alias("has_minerva"),
        F.count(F.lit(1)).alias("n_records"),
    )


def manifest_digest(manifest: DataFrame) -> DataFrame:
    """Per id the inventory columns, plus ``bad``, the number of broken records,
    all from one parse and one aggregation.

    Records that are not usable group under a NULL or '' id, so the broken ones
    are counted there; ``inventory_of(digest)`` keeps the usable ids.
    """
    parsed = parse_fields(
        manifest,
        [],
        {
            "id": lambda rec: R.id_text(rec),
            "has_thumbnail": lambda rec: R.has_key(rec.value, R.THUMBNAIL_KEY),
            "has_minerva": lambda rec: R.has_key(rec.value, R.MINERVA_KEY),
            "kind": R.kind,
        },
    )
    return parsed.groupBy("id").agg(
        F.bool_or("has_thumbnail").alias("has_thumbnail"),
        F.bool_or("has_minerva").alias("has_minerva"),
        F.count(F.lit(1)).alias("n_records"),
        F.count_if(F.col("kind") != F.lit(R.KIND_OK)).alias("bad"),
    )


def inventory_of(digest: DataFrame) -> DataFrame:
    """The asset inventory held in a manifest digest."""
    return digest.filter(F.col("id") != F.lit("")).select("id", "has_thumbnail", "has_minerva", "n_records")


ASSET_INVENTORY_SQL = f"""
SELECT id, bool_or(has_thumbnail) AS has_thumbnail, bool_or(has_minerva) AS has_minerva,
       count(*) AS n_records
FROM ({USABLE_RECORDS_SQL}) u
GROUP BY id
"""


def last_asset_uri(usable_with_uris: DataFrame) -> DataFrame:
    """Each id's asset URIs from its usable record with the largest position.

    ``max`` of a struct that leads with ``pos`` picks that record whole, so an
    earlier record never fills in a value the last one lacks. The aggregate
    combines partially before the shuffle, which keeps the hot id cheap.
    """
    last = F.max(F.struct("pos", "thumbnail", "minerva")).alias("last")
    return usable_with_uris.groupBy("id").agg(last).select(
        "id",
        F.col("last.pos").alias("last_pos"),
        F.col("last.thumbnail").alias("thumbnail_uri"),
        F.col("last.minerva").alias("minerva_uri"),
    )


def asset_summary(usable_with_uris: DataFrame) -> DataFrame:
    """Inventory flags and last-record URIs of each id from one aggregation,
    so a job that needs both reads and shuffles the manifest once."""
    last = F.max(F.struct("pos", "thumbnail", "minerva")).alias("last")
    return usable_with_uris.groupBy("id").agg(
        F.bool_or("has_thumbnail").alias("has_thumbnail"),
        F.bool_or("has_minerva").alias("has_minerva"),
        last,
    ).select(
        "id",
        "has_thumbnail",
        "has_minerva",
        F.col("last.thumbnail").alias("thumbnail_uri"),
        F.col("last.minerva").alias("minerva_uri"),
    )


LAST_ASSET_URI_SQL = f"""
SELECT id, max(pos) AS last_pos,
       arg_max_null(thumbnail, pos) AS thumbnail_uri,
       arg_max_null(minerva, pos) AS minerva_uri
FROM ({USABLE_RECORDS_SQL}) u
GROUP BY id
"""


def manifest_counts(records: DataFrame) -> DataFrame:
    """One row of record counts from parsed manifest records."""
    usable = F.col("usable")
    return records.agg(
        F.count(F.lit(1)).alias("records"),
        F.count_if(usable).alias("usable"),
        F.count_if(usable & F.col("has_thumbnail")).alias("with_thumbnail"),
        F.count_if(usable & F.col("has_minerva")).alias("with_minerva"),
        F.count_if(F.col("kind").isin(list(R.BROKEN_KINDS))).alias("bad"),
    )


MANIFEST_COUNTS_SQL = f"""
SELECT count(*) AS records,
       count(*) FILTER (WHERE usable) AS usable,
       count(*) FILTER (WHERE usable AND has_thumbnail) AS with_thumbnail,
       count(*) FILTER (WHERE usable AND has_minerva) AS with_minerva,
       count(*) FILTER (WHERE kind <> 'ok') AS bad
FROM ({MANIFEST_RECORDS_SQL}) r
"""


def bad_records(manifest: DataFrame) -> DataFrame:
    """Records that fail a strict run: not JSON, not an object, or an object
    without the ``synid`` key; with the reason."""
    kinds = parse_fields(manifest, ["pos", "record", "logged_at"], {"reason": R.kind})
    return kinds.filter(F.col("reason") != F.lit(R.KIND_OK))


MANIFEST_BAD_RECORDS_SQL = f"""
SELECT m.pos, m.record, m.logged_at, r.kind AS reason
FROM asset_manifest m
JOIN ({MANIFEST_RECORDS_SQL}) r ON m.pos = r.pos
WHERE r.kind <> 'ok'
"""


def manifest_key_counts(manifest: DataFrame) -> DataFrame:
    """Profile of the top-level keys of object records: how many objects carry
    each key, and how many hold null or '' under it."""

    def as_map(rec):
        # Only objects are converted to a map of their top-level entries.
        return F.when(rec.is_object, F.try_variant_get(rec.value, "$", "map<string,variant>"))

    entries = parse_fields(manifest, [], {"entries": as_map}).select(F.explode("entries").alias("key", "value"))
    value = F.col("value")
    return entries.groupBy("key").agg(
        F.count(F.lit(1)).alias("records"),
        F.count_if(F.is_variant_null(value)).alias("null_values"),
        F.count_if(F.coalesce(F.try_variant_get(value, "$", "string") == F.lit(""), F.lit(False))).alias(
            "empty_strings"
        ),
    )


MANIFEST_KEY_COUNTS_SQL = r"""
WITH objects AS (
  SELECT record FROM (
    SELECT CASE WHEN json_valid(record) AND json_type(record) = 'OBJECT' THEN record END AS record
    FROM asset_manifest
  ) WHERE record IS NOT NULL
), keyed AS (
  SELECT record, unnest(json_keys(record)) AS key FROM objects
)
SELECT key,
       count(*) AS records,
       count(*) FILTER (WHERE json_type(record, '$."' || key || '"') = 'NULL') AS null_values,
       count(*) FILTER (WHERE json_type(record, '$."' || key || '"') = 'VARCHAR'
                        AND (record ->> ('$."' || key || '"')) = '') AS empty_strings
FROM keyed
GROUP BY key
"""


def reprocessed_assets(usable: DataFrame) -> DataFrame:
    """Ids with more than one usable record of a kind of asset."""
    return (
        usable.groupBy("id")
        .agg(
            F.count_if("has_thumbnail").alias("thumbnail_records"),
            F.count_if("has_minerva").alias("minerva_records"),
            F.count(F.lit(1)).alias("records"),
        )
        .filter((F.col("thumbnail_records") > 1) | (F.col("minerva_records") > 1))
    )


REPROCESSED_ASSETS_SQL = f"""
SELECT id,
       count(*) FILTER (WHERE has_thumbnail) AS thumbnail_records,
       count(*) FILTER (WHERE has_minerva) AS minerva_records,
       count(*) AS records
FROM ({USABLE_RECORDS_SQL}) u
GROUP BY id
HAVING count(*) FILTER (WHERE has_thumbnail) > 1 OR count(*) FILTER (WHERE has_minerva) > 1
"""


def approx_distinct_ids(frame: DataFrame, column: str = "id", rsd: float = 0.01) -> DataFrame:
    """HyperLogLog++ estimate of the distinct values of a column, as a double.

    Repeats and hot values do not bias a sketch of distinct values; the sketch
    is merged from per-partition partial sketches, so no task sees all rows.
    """
    return frame.agg(F.approx_count_distinct(column, rsd).cast("double").alias("distinct_ids"))


def orphan_assets(inventory: DataFrame, images: DataFrame) -> DataFrame:
    """Inventory ids that match no released image id exactly (withdrawn,
    unreleased or mistyped ids). Released ids are made distinct before the
    anti join, which shuffles them once by id."""
    released_ids = images.select(F.col("id").alias("_released_id")).distinct()
    return inventory.join(released_ids, inventory["id"] == released_ids["_released_id"], "left_anti").select(
        "id", "n_records", "has_thumbnail", "has_minerva"
    )


def midpoint_position(manifest: DataFrame) -> int:
    """The position halfway between the first and the last manifest record,
    from one global aggregate; a default cut for progress reports."""
    row = manifest.agg(F.min("pos").alias("lo"), F.max("pos").alias("hi")).first()
    if row is None or row["lo"] is None:
        return 0
    return (row["lo"] + row["hi"]) // 2


ORPHAN_ASSETS_SQL = f"""
WITH released_ids AS (
  SELECT DISTINCT e.entityId AS id
  FROM entities e JOIN imaging_level2 i ON e.entityId = i.entityId
  WHERE e.Component = 'ImagingLevel2' AND i.Imaging_Assay_Type <> 'MERFISH' AND i.Center <> 'Pilot Program'
)
SELECT inv.id, inv.n_records, inv.has_thumbnail, inv.has_minerva
FROM ({ASSET_INVENTORY_SQL}) inv
WHERE inv.id NOT IN (SELECT id FROM released_ids)
"""


# A snapshot keeps each record as written, except that line breaks inside a
# valid record become spaces.
MANIFEST_SNAPSHOT_SQL = r"""
SELECT pos,
       CASE WHEN json_valid(record) THEN regexp_replace(record, '[\r\n]', ' ', 'g') ELSE record END AS record
FROM asset_manifest
"""


LATE_AFTER_SECONDS = 86_400


def manifest_lateness(manifest: DataFrame, min_delay_seconds: float = LATE_AFTER_SECONDS) -> DataFrame:
    """Records the renderer logged late: logged more than ``min_delay_seconds``
    (default a day) before the latest log time of the records at earlier
    manifest positions. Each comes with that latest earlier time and the delay
    in seconds; records without a log time are never late."""
    timed = manifest.select("pos", "logged_at")
    prior = with_prior_max(timed, "pos", "logged_at", "latest_before")
    delay = (F.unix_micros("latest_before") - F.unix_micros("logged_at")).cast("double") / F.lit(1e6)
    return prior.select("pos", "logged_at", "latest_before", delay.alias("delay_seconds")).filter(
        F.col("delay_seconds") > F.lit(float(min_delay_seconds))
    )


MANIFEST_LATENESS_SQL = r"""
SELECT pos, logged_at, latest_before,
       (epoch_us(latest_before) - epoch_us(logged_at)) / 1e6 AS delay_seconds
FROM (
  SELECT pos, logged_at,
         max(logged_at) OVER (ORDER BY pos ROWS BETWEEN UNBOUNDED PRECEDING AND 1 PRECEDING) AS latest_before
  FROM asset_manifest
)
WHERE (epoch_us(latest_before) - epoch_us(logged_at)) / 1e6 > 86400
"""

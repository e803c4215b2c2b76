"""Where rendered assets can be found: the index that portals read, assets that
nobody needs any more, and finished assets whose record lost its id.

An asset's address is the JSON string under its key in a manifest record. Other
values and '' show that the asset exists, but not where.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from rendertrack.functions import records as R
from rendertrack.functions.labels import mended_id, mended_id_sql
from rendertrack.plans.catalog import RELEASED_IMAGES_SQL
from rendertrack.plans.manifest import ASSET_INVENTORY_SQL, MANIFEST_RECORDS_SQL, parse_fields

KINDS = {"thumbnail": R.THUMBNAIL_KEY, "minerva": R.MINERVA_KEY}


def recorded_assets(manifest: DataFrame) -> DataFrame:
    """Per record its position, its id (NULL if it has none), which assets it
    has, and the strings under their keys (``thumbnail_uri``, ``minerva_uri``)."""
    fields = {"id": lambda rec: F.nullif(R.id_text(rec), F.lit(""))}
    for kind, key in KINDS.items():
        fields[f"has_{kind}"] = lambda rec, key=key: R.has_key(rec.value, key)
        fields[f"{kind}_uri"] = lambda rec, key=key: R.string_at(rec.value, key)
    return parse_fields(manifest, ["pos"], fields)


def _each_string(recorded: DataFrame) -> DataFrame:
    """One row per string: (pos, id, kind, uri)."""
    strings = F.array(*[F.struct(F.lit(kind).alias("kind"), F.col(f"{kind}_uri").alias("uri")) for kind in KINDS])
    return recorded.select("pos", "id", F.inline(strings)).filter(F.col("uri").isNotNull())


def latest_addresses(recorded: DataFrame) -> DataFrame:
    """Per id with an asset, the last address recorded for each kind, and whether
    the asset is there without any (``lost_thumbnail``, ``lost_minerva``)."""

    def latest(kind: str) -> Column:
        uri = F.col(f"{kind}_uri")
        return F.max(F.when(uri != "", F.struct("pos", uri.alias("uri")))).alias(kind)

    assets = recorded.filter(F.col("id").isNotNull() & (F.col("has_thumbnail") | F.col("has_minerva")))
    found = assets.groupBy("id").agg(*[latest(kind) for kind in KINDS], *[F.bool_or(f"has_{kind}").alias(f"has_{kind}") for kind in KINDS])
    return found.select(
        "id",
        *[F.col(f"{kind}.uri").alias(f"{kind}_uri") for kind in KINDS],
        *[(F.col(f"has_{kind}") & F.col(kind).isNull()).alias(f"lost_{kind}") for kind in KINDS],
    )


def portal_index(recorded: DataFrame, entities: DataFrame) -> DataFrame:
    """The latest addresses of every listed entity that has an asset."""
    return latest_addresses(recorded).join(entities.select(F.col("entityId").alias("id")), "id", "left_semi")


_STRINGS_SQL = f"""
SELECT r.pos, nullif(r.synid, '') AS id, k.name AS kind,
       CASE WHEN json_valid(m.record) THEN m.record ->> ('$.' || k.name) END AS uri
FROM ({MANIFEST_RECORDS_SQL}) r JOIN asset_manifest m ON m.pos = r.pos
CROSS JOIN (VALUES ('thumbnail'), ('minerva')) k(name)
WHERE r.kind IN ('ok', 'no_synid')
  AND CASE WHEN json_valid(m.record) THEN json_type(m.record, '$.' || k.name) END = 'VARCHAR'
"""

PORTAL_INDEX_SQL = f"""
WITH latest AS (
  SELECT id, arg_max(uri, pos) FILTER (WHERE kind = 'thumbnail') AS thumbnail_uri,
         arg_max(uri, pos) FILTER (WHERE kind = 'minerva') AS minerva_uri
  FROM ({_STRINGS_SQL}) s WHERE uri <> '' GROUP BY id
)
SELECT v.id, thumbnail_uri, minerva_uri, has_thumbnail AND thumbnail_uri IS NULL AS lost_thumbnail,
       has_minerva AND minerva_uri IS NULL AS lost_minerva
FROM ({ASSET_INVENTORY_SQL}) v LEFT JOIN latest ON latest.id = v.id
WHERE (has_thumbnail OR has_minerva) AND v.id IN (SELECT entityId FROM entities)
"""


def obsolete_assets(recorded: DataFrame, entities: DataFrame) -> DataFrame:
    """Addresses that no listed entity needs: ``superseded`` by a newer asset of
    an entity, or ``withdrawn`` with it.

    One record that may need an address keeps it: the latest of an entity, one
    without an id, or one whose id is only mistyped. Ids are judged once each, so
    that the many records of one image only look the verdict up.
    """
    latest = latest_addresses(recorded).select("id", F.array("thumbnail_uri", "minerva_uri").alias("latest"))
    meant = latest.withColumn("entity", F.explode(F.array_distinct(F.array("id", mended_id(F.col("id"))))))
    meant = meant.join(entities.select(F.col("entityId").alias("entity")), "entity", "left_semi")
    listed = meant.groupBy("id", "latest").agg(F.bool_or(F.col("entity") == F.col("id")).alias("exact"))

    held = _each_string(recorded).filter(F.col("uri") != "").select("id", "uri").distinct().join(listed, "id", "left")
    needed = F.col("id").isNull() | ~F.col("exact") | F.exists("latest", lambda uri: uri == F.col("uri"))
    verdict = held.groupBy("uri").agg(
        F.bool_or(F.coalesce(needed, F.lit(False))).alias("needed"), F.bool_or(F.col("exact")).alias("exact")
    )
    reason = F.when(F.col("exact"), F.lit("superseded")).otherwise(F.lit("withdrawn"))
    return verdict.filter(~F.col("needed")).select("uri", reason.alias("reason"))


OBSOLETE_ASSETS_SQL = f"""
WITH held AS (
  SELECT uri, id, id IN (SELECT entityId FROM entities) AS exact,
         {mended_id_sql("id")} IN (SELECT entityId FROM entities) AS mended
  FROM ({_STRINGS_SQL}) s WHERE uri <> ''
), portal AS ({PORTAL_INDEX_SQL}), needed AS (
  SELECT thumbnail_uri AS uri FROM portal UNION SELECT minerva_uri FROM portal
  UNION SELECT uri FROM held WHERE id IS NULL OR (mended AND NOT exact)
)
SELECT uri, CASE WHEN bool_or(exact) THEN 'superseded' ELSE 'withdrawn' END AS reason
FROM held WHERE NOT EXISTS (SELECT 1 FROM needed WHERE needed.uri = held.uri) GROUP BY uri
"""


def recovered_assets(recorded: DataFrame, inventory: DataFrame, images: DataFrame) -> DataFrame:
    """Records without an id whose addresses have a released image's id between
    slashes, and which assets that image would gain."""
    strings = _each_string(recorded.filter(F.col("id").isNull()))
    parts = strings.select("pos", "kind", F.explode(F.array_distinct(F.split("uri", "/"))).alias("id"))
    named = parts.join(images.select("id"), "id", "left_semi").groupBy("pos", "id").agg(
        *[F.bool_or(F.col("kind") == kind).alias(f"names_{kind}") for kind in KINDS]
    )
    gained = [
        (F.col(f"names_{kind}") & ~F.coalesce(f"has_{kind}", F.lit(False))).alias(f"new_{kind}") for kind in KINDS
    ]
    return named.join(inventory, "id", "left").select("pos", "id", *gained)


MANIFEST_RECOVERY_SQL = f"""
WITH parts AS (
  SELECT pos, kind, unnest(string_split(uri, '/')) AS part FROM ({_STRINGS_SQL}) s WHERE id IS NULL
), named AS (
  SELECT pos, part AS id, bool_or(kind = 'thumbnail') AS thumbnail, bool_or(kind = 'minerva') AS minerva
  FROM parts WHERE part IN (SELECT id FROM ({RELEASED_IMAGES_SQL}) i) GROUP BY pos, part
)
SELECT n.pos, n.id, thumbnail AND NOT coalesce(v.has_thumbnail, false) AS new_thumbnail,
       minerva AND NOT coalesce(v.has_minerva, false) AS new_minerva
FROM named n LEFT JOIN ({ASSET_INVENTORY_SQL}) v ON v.id = n.id
"""

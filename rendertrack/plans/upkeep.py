"""Upkeep of the catalog and the manifest: labels and ids to correct, release
rules to reconsider, and a manifest without superseded records."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from rendertrack.functions import records as R
from rendertrack.functions.labels import mended_id, mended_id_sql, plain, plain_sql
from rendertrack.plans.catalog import EXCLUDED_ASSAYS, EXCLUDED_CENTERS, RELEASED_IMAGES_SQL
from rendertrack.plans.manifest import (
    ASSET_INVENTORY_SQL,
    MANIFEST_RECORDS_SQL,
    ORPHAN_ASSETS_SQL,
    USABLE_RECORDS_SQL,
    parse_fields,
)


def label_near_misses(entities: DataFrame, imaging: DataFrame) -> DataFrame:
    """Labels that differ from a commoner label of their column only in case or
    outer spaces, with both row counts. Rows are counted per label first, so
    all later steps handle distinct labels only."""

    def labels(frame: DataFrame, column: str) -> DataFrame:
        counted = frame.filter(F.col(column).isNotNull()).groupBy(F.col(column).alias("label"))
        return counted.agg(F.count(F.lit(1)).alias("n")).withColumn("field", F.lit(column))

    found = labels(entities, "Component")
    for column in ("Imaging_Assay_Type", "Center"):
        found = found.unionByName(labels(imaging, column))
    found = found.withColumn("plain", plain(F.col("label")))
    commonest = F.min(F.struct((-F.col("n")).alias("less"), F.col("label").alias("main_label"))).alias("main")
    main = found.groupBy("field", "plain").agg(commonest)
    return found.join(main, ["field", "plain"]).filter(F.col("label") != F.col("main.main_label")).select(
        "field", "label", "n", "main.main_label", (-F.col("main.less")).alias("main_n")
    )


def _labels_sql(table: str, column: str) -> str:
    return f"SELECT '{column}' AS field, {column} AS label, count(*) AS n FROM {table} WHERE {column} IS NOT NULL GROUP BY 2"


LABEL_NEAR_MISSES_SQL = f"""
WITH labels AS (
  {_labels_sql("entities", "Component")}
  UNION ALL {_labels_sql("imaging_level2", "Imaging_Assay_Type")}
  UNION ALL {_labels_sql("imaging_level2", "Center")}
), placed AS (
  SELECT field, label, n, first_value(label) OVER w AS main_label, first_value(n) OVER w AS main_n
  FROM labels WINDOW w AS (PARTITION BY field, {plain_sql("label")} ORDER BY n DESC, label)
)
SELECT * FROM placed WHERE label <> main_label
"""


def exclusion_impact(flagged: DataFrame) -> DataFrame:
    """Released images and backlog under four sets of release rules.

    ``flagged`` has the images released without any exclusion and what each
    lacks (``with_asset_flags``); one aggregate over it counts all four sets.
    """
    assay, center = ~F.col("type").isin(*EXCLUDED_ASSAYS), ~F.col("center").isin(*EXCLUDED_CENTERS)
    rules = {"current": assay & center, "all_assays": center, "all_centers": assay, "no_exclusions": F.lit(True)}
    counted = {
        "released": F.lit(True),
        "backlog": F.col("miniature") | F.col("minerva"),
        "miniature": F.col("miniature"),
        "minerva": F.col("minerva"),
    }
    totals = flagged.agg(*[F.count_if(r & c).alias(f"{rule}_{n}") for rule, r in rules.items() for n, c in counted.items()])
    rows = [F.struct(F.lit(rule).alias("rules"), *[F.col(f"{rule}_{n}").alias(n) for n in counted]) for rule in rules]
    return totals.select(F.inline(F.array(*rows)))


EXCLUSION_IMPACT_SQL = f"""
WITH rule_sets(rules, any_assay, any_center) AS (
  VALUES ('current', false, false), ('all_assays', true, false), ('all_centers', false, true), ('no_exclusions', true, true)
), images AS (
  SELECT i.Imaging_Assay_Type AS type, i.Center AS center,
         NOT coalesce(v.has_thumbnail, false) AS miniature, NOT coalesce(v.has_minerva, false) AS minerva
  FROM entities e JOIN imaging_level2 i ON e.entityId = i.entityId
  LEFT JOIN ({ASSET_INVENTORY_SQL}) v ON v.id = e.entityId
  WHERE e.Component = 'ImagingLevel2' AND i.Imaging_Assay_Type IS NOT NULL AND i.Center IS NOT NULL
)
SELECT rules, count(type) AS released, count(*) FILTER (WHERE miniature OR minerva) AS backlog,
       count(*) FILTER (WHERE miniature) AS miniature, count(*) FILTER (WHERE minerva) AS minerva
FROM rule_sets LEFT JOIN images ON (any_assay OR type <> 'MERFISH') AND (any_center OR center <> 'Pilot Program')
GROUP BY rules
"""


def compacted_manifest(manifest: DataFrame) -> DataFrame:
    """The manifest rows that still matter: each id's last usable record, its
    last one with a thumbnail and its last one with a story, and all broken
    records. The backlog, the latest asset URIs and the broken records found in
    them are the same as in the whole manifest."""
    parsed = parse_fields(
        manifest,
        ["pos"],
        {
            "id": R.id_text,
            "has_thumbnail": lambda rec: R.has_key(rec.value, R.THUMBNAIL_KEY),
            "has_minerva": lambda rec: R.has_key(rec.value, R.MINERVA_KEY),
            "kind": R.kind,
        },
    )
    # Each broken record is a group of its own.
    parsed = parsed.withColumn("broken", F.when(F.col("kind") != F.lit(R.KIND_OK), F.col("pos")))
    kept = parsed.filter((F.col("id") != F.lit("")) | F.col("broken").isNotNull()).groupBy("id", "broken").agg(
        F.max("pos").alias("last"),
        F.max(F.when(F.col("has_thumbnail"), F.col("pos"))).alias("last_thumbnail"),
        F.max(F.when(F.col("has_minerva"), F.col("pos"))).alias("last_minerva"),
    )
    positions = kept.select(F.explode(F.array("last", "last_thumbnail", "last_minerva")).alias("pos"))
    return manifest.join(positions, "pos", "left_semi").select("pos", "record", "logged_at")


MANIFEST_COMPACTION_SQL = f"""
WITH usable AS ({USABLE_RECORDS_SQL}), kept AS (
  SELECT max(pos) AS pos FROM usable GROUP BY id
  UNION SELECT max(pos) FROM usable WHERE has_thumbnail GROUP BY id
  UNION SELECT max(pos) FROM usable WHERE has_minerva GROUP BY id
  UNION SELECT pos FROM ({MANIFEST_RECORDS_SQL}) r WHERE kind <> 'ok'
)
SELECT pos, record, logged_at FROM asset_manifest WHERE pos IN (SELECT pos FROM kept)
"""


def manifest_id_repairs(orphans: DataFrame, inventory: DataFrame, images: DataFrame) -> DataFrame:
    """Orphaned manifest ids that name a released image once their case, outer
    spaces or missing 'syn' are mended, and which assets the image gains."""
    mended = mended_id(F.col("id")).alias("id")
    repaired = orphans.select(F.col("id").alias("synid"), mended, "n_records", "has_thumbnail", "has_minerva")
    repaired = repaired.join(images.select("id").distinct(), "id", "left_semi")
    own = inventory.select("id", F.col("has_thumbnail").alias("own_thumbnail"), F.col("has_minerva").alias("own_minerva"))

    def gained(asset: str):
        return (F.col(f"has_{asset}") & ~F.coalesce(F.col(f"own_{asset}"), F.lit(False))).alias(f"new_{asset}")

    return repaired.join(own, "id", "left").select("synid", "id", "n_records", gained("thumbnail"), gained("minerva"))


MANIFEST_ID_REPAIRS_SQL = f"""
WITH repaired AS (SELECT *, {mended_id_sql("id")} AS mended FROM ({ORPHAN_ASSETS_SQL}) o)
SELECT r.id AS synid, r.mended AS id, r.n_records,
       r.has_thumbnail AND NOT coalesce(v.has_thumbnail, false) AS new_thumbnail,
       r.has_minerva AND NOT coalesce(v.has_minerva, false) AS new_minerva
FROM repaired r LEFT JOIN ({ASSET_INVENTORY_SQL}) v ON v.id = r.mended
WHERE r.mended IN (SELECT id FROM ({RELEASED_IMAGES_SQL}) i)
"""

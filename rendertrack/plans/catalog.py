"""The released-image catalog: which level-2 images are released, and why not.

An image is released when its entity is listed with the released component and
its metadata row passes the assay and center exclusions. Comparisons are exact
(case and spaces matter). The entity list and the metadata table are joined on
the entity id, so on a cluster both sides are hash-partitioned by that id and
every later join or grouping by image id reuses the same partitioning.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from rendertrack.functions.flags import is_he, needs_conversion
from rendertrack.functions.paths import cloud_provider, split_s3_uri

RELEASED_COMPONENT = "ImagingLevel2"
EXCLUDED_ASSAYS = ("MERFISH",)
EXCLUDED_CENTERS = ("Pilot Program",)

IMAGE_COLUMNS = ["id", "image", "he", "convert", "type", "center"]


def released_entities(entities: DataFrame, component: str = RELEASED_COMPONENT) -> DataFrame:
    """Entity rows of the released component; repeated rows stay repeated."""
    return entities.filter(F.col("Component") == F.lit(component))


def _passes_exclusions(column: str, excluded: Sequence[str]):
    c = F.col(column)
    # An explicit NULL test: with an empty exclusion list, NOT IN () is true for NULL.
    return c.isNotNull() & ~c.isin(list(excluded)) if excluded else c.isNotNull()


def released_images(
    entities: DataFrame,
    imaging: DataFrame,
    *,
    component: str = RELEASED_COMPONENT,
    excluded_assays: Sequence[str] = EXCLUDED_ASSAYS,
    excluded_centers: Sequence[str] = EXCLUDED_CENTERS,
    entity_columns: Sequence[str] = (),
    file_columns: Sequence[str] = (),
) -> DataFrame:
    """Released images with path, H&E flag, conversion flag, assay and center.

    Every released entity row pairs with every metadata row of the same id, so
    repeats on either side multiply; nothing is deduplicated. Columns of the
    entity row named in ``entity_columns`` (such as ``Release``) and of the
    metadata row named in ``file_columns`` are kept after the six image columns.
    """
    ents = released_entities(entities, component).select("entityId", *entity_columns)
    meta = imaging.filter(
        F.col("entityId").isNotNull()
        & _passes_exclusions("Imaging_Assay_Type", excluded_assays)
        & _passes_exclusions("Center", excluded_centers)
    )
    return ents.join(meta, "entityId", "inner").select(
        F.col("entityId").alias("id"),
        F.col("Cloud_Storage_Path").alias("image"),
        is_he(F.col("Imaging_Assay_Type")).alias("he"),
        needs_conversion(F.col("Filename")).alias("convert"),
        F.col("Imaging_Assay_Type").alias("type"),
        F.col("Center").alias("center"),
        *entity_columns,
        *file_columns,
    )


RELEASED_IMAGES_SQL = r"""
SELECT e.entityId AS id,
       i.Cloud_Storage_Path AS image,
       i.Imaging_Assay_Type = 'H&E' AS he,
       NOT coalesce(regexp_matches(i.Filename, '\.ome\.tiff?$'), false) AS convert,
       i.Imaging_Assay_Type AS type,
       i.Center AS center
FROM entities e
JOIN imaging_level2 i ON e.entityId = i.entityId
WHERE e.Component = 'ImagingLevel2'
  AND i.Imaging_Assay_Type <> 'MERFISH'
  AND i.Center <> 'Pilot Program'
"""


def release_exclusions(
    entities: DataFrame,
    imaging: DataFrame,
    *,
    component: str = RELEASED_COMPONENT,
    excluded_assays: Sequence[str] = EXCLUDED_ASSAYS,
    excluded_centers: Sequence[str] = EXCLUDED_CENTERS,
) -> DataFrame:
    """Per metadata row, which release rules it fails.

    The entity side is reduced to distinct released ids before a left join, so
    a metadata row is never repeated and the flag is a plain NULL test.
    """
    released_ids = (
        released_entities(entities, component)
        .select(F.col("entityId").alias("released_id"))
        .distinct()
    )
    assay = F.col("Imaging_Assay_Type")
    center = F.col("Center")
    no_entity = F.col("released_id").isNull()
    assay_excluded = assay.isNull() | (assay.isin(list(excluded_assays)) if excluded_assays else F.lit(False))
    center_excluded = center.isNull() | (center.isin(list(excluded_centers)) if excluded_centers else F.lit(False))
    return (
        imaging.join(released_ids, imaging["entityId"] == released_ids["released_id"], "left")
        .select(
            "entityId",
            "Imaging_Assay_Type",
            "Center",
            no_entity.alias("no_entity"),
            assay_excluded.alias("assay_excluded"),
            center_excluded.alias("center_excluded"),
            (~(no_entity | assay_excluded | center_excluded)).alias("released"),
        )
    )


RELEASE_EXCLUSIONS_SQL = r"""
WITH released_ids AS (
  SELECT DISTINCT entityId FROM entities WHERE Component = 'ImagingLevel2'
)
SELECT i.entityId, i.Imaging_Assay_Type, i.Center,
       r.entityId IS NULL AS no_entity,
       (i.Imaging_Assay_Type IS NULL OR i.Imaging_Assay_Type = 'MERFISH') AS assay_excluded,
       (i.Center IS NULL OR i.Center = 'Pilot Program') AS center_excluded,
       NOT (r.entityId IS NULL
            OR i.Imaging_Assay_Type IS NULL OR i.Imaging_Assay_Type = 'MERFISH'
            OR i.Center IS NULL OR i.Center = 'Pilot Program') AS released
FROM imaging_level2 i
LEFT JOIN released_ids r ON i.entityId = r.entityId
"""


def metadata_fanout(images: DataFrame) -> DataFrame:
    """Released ids with more than one released image row, and how many
    distinct images those rows name."""
    return (
        images.groupBy("id")
        .agg(F.count(F.lit(1)).alias("n_rows"), F.count_distinct("image").alias("n_images"))
        .filter(F.col("n_rows") > 1)
    )


METADATA_FANOUT_SQL = f"""
WITH released_images AS ({RELEASED_IMAGES_SQL})
SELECT id, count(*) AS n_rows, count(DISTINCT image) AS n_images
FROM released_images
GROUP BY id
HAVING count(*) > 1
"""


def entities_without_metadata(
    entities: DataFrame, imaging: DataFrame, *, component: str = RELEASED_COMPONENT
) -> DataFrame:
    """Released entity rows that no metadata row names, so they can never be
    rendered. An anti join: metadata rows with a NULL id match nothing."""
    meta_ids = imaging.select("entityId").filter(F.col("entityId").isNotNull())
    return (
        released_entities(entities, component)
        .join(meta_ids, "entityId", "left_anti")
        .select("entityId", "Release")
    )


ENTITIES_WITHOUT_METADATA_SQL = r"""
SELECT e.entityId, e.Release
FROM entities e
WHERE e.Component = 'ImagingLevel2'
  AND NOT EXISTS (SELECT 1 FROM imaging_level2 i WHERE i.entityId = e.entityId)
"""


def image_format_flags(imaging: DataFrame) -> DataFrame:
    """Per metadata row: the H&E flag and whether the file needs conversion."""
    return imaging.select(
        "entityId",
        "Filename",
        is_he(F.col("Imaging_Assay_Type")).alias("he"),
        needs_conversion(F.col("Filename")).alias("convert"),
    )


IMAGE_FORMAT_FLAGS_SQL = r"""
SELECT entityId, Filename,
       Imaging_Assay_Type = 'H&E' AS he,
       NOT coalesce(regexp_matches(Filename, '\.ome\.tiff?$'), false) AS convert
FROM imaging_level2
"""


def image_providers(imaging: DataFrame) -> DataFrame:
    """Per metadata row: the cloud provider named in its storage path."""
    return imaging.select(
        "entityId",
        F.col("Cloud_Storage_Path").alias("image"),
        cloud_provider(F.col("Cloud_Storage_Path")).alias("cloud_provider"),
    )


IMAGE_PROVIDERS_SQL = r"""
SELECT entityId, Cloud_Storage_Path AS image,
       nullif(regexp_extract(Cloud_Storage_Path, '(s3|gs)://', 1), '') AS cloud_provider
FROM imaging_level2
"""


def split_storage_uri(imaging: DataFrame) -> DataFrame:
    """Per metadata row: bucket and key of its S3 path, or why it cannot split."""
    parts = split_s3_uri(F.col("Cloud_Storage_Path"))
    return imaging.select(
        "entityId",
        F.col("Cloud_Storage_Path").alias("image"),
        parts["bucket"].alias("bucket"),
        parts["key"].alias("key"),
        parts["uri_error"].alias("uri_error"),
    )


SPLIT_STORAGE_URI_SQL = r"""
SELECT entityId, Cloud_Storage_Path AS image,
       CASE WHEN starts_with(Cloud_Storage_Path, 's3://') AND strpos(Cloud_Storage_Path[6:], '/') > 0
            THEN split_part(Cloud_Storage_Path[6:], '/', 1) END AS bucket,
       CASE WHEN starts_with(Cloud_Storage_Path, 's3://') AND strpos(Cloud_Storage_Path[6:], '/') > 0
            THEN Cloud_Storage_Path[6 + strpos(Cloud_Storage_Path[6:], '/'):] END AS key,
       CASE WHEN Cloud_Storage_Path IS NULL THEN 'null_uri'
            WHEN NOT starts_with(Cloud_Storage_Path, 's3://') THEN 'bad_scheme'
            WHEN strpos(Cloud_Storage_Path[6:], '/') = 0 THEN 'no_key' END AS uri_error
FROM imaging_level2
"""

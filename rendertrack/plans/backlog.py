"""The backlog: released images that still need a thumbnail or a viewer story.

The inventory holds one row per id, so joining it to the released images never
multiplies rows. Both sides of that join are keyed by the image id, the same
key the catalog join used, so the released images keep their partitioning and
only the (much smaller) inventory is shuffled to meet them.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from rendertrack.functions.paths import cloud_provider
from rendertrack.plans.catalog import IMAGE_COLUMNS, RELEASED_IMAGES_SQL
from rendertrack.plans.manifest import ASSET_INVENTORY_SQL, USABLE_RECORDS_SQL

SHORTLIST_COLUMNS = IMAGE_COLUMNS + ["miniature", "minerva", "cloud_provider"]
PROVIDERS = ("s3", "gs", "all")


def with_asset_flags(images: DataFrame, inventory: DataFrame, keep: list[str] | None = None) -> DataFrame:
    """Released images with ``miniature`` and ``minerva`` set when the asset is
    still missing, i.e. no usable record of the id has its key. Columns named
    in ``keep`` that are not image columns are carried along."""
    extra = [c for c in (keep or []) if c not in IMAGE_COLUMNS]
    inv = inventory.select(
        F.col("id").alias("_inv_id"),
        F.col("has_thumbnail").alias("_has_thumbnail"),
        F.col("has_minerva").alias("_has_minerva"),
    )
    joined = images.join(inv, images["id"] == inv["_inv_id"], "left")
    return joined.select(
        *IMAGE_COLUMNS,
        *extra,
        (~F.coalesce(F.col("_has_thumbnail"), F.lit(False))).alias("miniature"),
        (~F.coalesce(F.col("_has_minerva"), F.lit(False))).alias("minerva"),
    )


def shortlist(images: DataFrame, inventory: DataFrame, keep: Sequence[str] = ()) -> DataFrame:
    """Released image rows missing at least one asset, with the cloud provider
    and the columns of ``images`` named in ``keep``."""
    flagged = with_asset_flags(images, inventory, list(keep))
    return flagged.filter(F.col("miniature") | F.col("minerva")).select(
        *IMAGE_COLUMNS,
        "miniature",
        "minerva",
        cloud_provider(F.col("image")).alias("cloud_provider"),
        *keep,
    )


SHORTLIST_SQL = f"""
WITH released_images AS ({RELEASED_IMAGES_SQL}),
inventory AS ({ASSET_INVENTORY_SQL})
SELECT r.id, r.image, r.he, r.convert, r.type, r.center,
       NOT coalesce(i.has_thumbnail, false) AS miniature,
       NOT coalesce(i.has_minerva, false) AS minerva,
       nullif(regexp_extract(r.image, '(s3|gs)://', 1), '') AS cloud_provider
FROM released_images r
LEFT JOIN inventory i ON r.id = i.id
WHERE NOT coalesce(i.has_thumbnail, false) OR NOT coalesce(i.has_minerva, false)
"""


def filter_provider(backlog: DataFrame, provider: str = "all") -> DataFrame:
    """Rows of one cloud provider; 'all' keeps every row, NULL providers too."""
    if provider not in PROVIDERS:
        raise ValueError(f"provider must be one of {PROVIDERS}, got {provider!r}")
    if provider == "all":
        return backlog
    return backlog.filter(F.col("cloud_provider") == F.lit(provider))


def missing_asset(images: DataFrame, usable: DataFrame, flag: str) -> DataFrame:
    """Released image rows whose id has no usable record with the asset key.

    ``flag`` is 'has_thumbnail' or 'has_minerva'. The ids that do have the asset
    are reduced to distinct values on each map task before the shuffle, and the
    anti join keeps every released row, repeats included.
    """
    done = usable.filter(F.col(flag)).select(F.col("id").alias("_done_id")).distinct()
    return images.join(done, images["id"] == done["_done_id"], "left_anti").select(*IMAGE_COLUMNS)


def _missing_sql(flag: str) -> str:
    return f"""
WITH released_images AS ({RELEASED_IMAGES_SQL}),
usable AS ({USABLE_RECORDS_SQL})
SELECT r.id, r.image, r.he, r.convert, r.type, r.center
FROM released_images r
WHERE NOT EXISTS (SELECT 1 FROM usable u WHERE u.{flag} AND u.id = r.id)
"""


MISSING_THUMBNAIL_SQL = _missing_sql("has_thumbnail")
MISSING_MINERVA_SQL = _missing_sql("has_minerva")


def shortlist_with_uris(images: DataFrame, summary: DataFrame) -> DataFrame:
    """The shortlist plus ``minerva_uri`` and ``miniature_uri`` from each id's
    last usable record ('' when that record lacks the key or holds null there,
    and '' when the id has no usable record), in one join with the summary."""
    s = summary.select(
        F.col("id").alias("_inv_id"),
        F.col("has_thumbnail").alias("_has_thumbnail"),
        F.col("has_minerva").alias("_has_minerva"),
        F.col("thumbnail_uri").alias("_thumbnail_uri"),
        F.col("minerva_uri").alias("_minerva_uri"),
    )
    joined = images.join(s, images["id"] == s["_inv_id"], "left")
    miniature = ~F.coalesce(F.col("_has_thumbnail"), F.lit(False))
    minerva = ~F.coalesce(F.col("_has_minerva"), F.lit(False))
    return joined.filter(miniature | minerva).select(
        *IMAGE_COLUMNS,
        miniature.alias("miniature"),
        minerva.alias("minerva"),
        cloud_provider(F.col("image")).alias("cloud_provider"),
        F.coalesce(F.col("_minerva_uri"), F.lit("")).alias("minerva_uri"),
        F.coalesce(F.col("_thumbnail_uri"), F.lit("")).alias("miniature_uri"),
    )


def backlog_progress(
    images: DataFrame, usable: DataFrame, cut: int
) -> DataFrame:
    """Released rows in the backlog as of manifest position ``cut`` whose
    missing-asset flags have changed since, with old and new flags.

    Both inventories come from one aggregation over the usable records: a
    record counts toward the old flags only when its position is at most
    ``cut``. So the manifest is read and shuffled once, not twice.
    """
    old = F.col("pos") <= F.lit(cut)
    inventory = usable.groupBy("id").agg(
        F.bool_or(F.col("has_thumbnail") & old).alias("old_thumbnail"),
        F.bool_or(F.col("has_minerva") & old).alias("old_minerva"),
        F.bool_or("has_thumbnail").alias("new_thumbnail"),
        F.bool_or("has_minerva").alias("new_minerva"),
    ).withColumnRenamed("id", "_inv_id")
    joined = images.join(inventory, images["id"] == inventory["_inv_id"], "left")

    def missing(c: str):
        return ~F.coalesce(F.col(c), F.lit(False))

    old_min, old_mrv = missing("old_thumbnail"), missing("old_minerva")
    new_min, new_mrv = missing("new_thumbnail"), missing("new_minerva")
    # A row that left the backlog has both new flags false already.
    return joined.filter((old_min | old_mrv) & ((old_min != new_min) | (old_mrv != new_mrv))).select(
        *IMAGE_COLUMNS,
        old_min.alias("old_miniature"),
        old_mrv.alias("old_minerva"),
        new_min.alias("new_miniature"),
        new_mrv.alias("new_minerva"),
    )


SHORTLIST_WITH_URIS_SQL = f"""
WITH s AS ({SHORTLIST_SQL}),
usable AS ({USABLE_RECORDS_SQL}),
last AS (
  SELECT id, arg_max_null(thumbnail, pos) AS thumbnail, arg_max_null(minerva, pos) AS minerva
  FROM usable GROUP BY id
)
SELECT s.*, coalesce(l.minerva, '') AS minerva_uri, coalesce(l.thumbnail, '') AS miniature_uri
FROM s LEFT JOIN last l ON s.id = l.id
"""

BACKLOG_PROGRESS_SQL = f"""
WITH released_images AS ({RELEASED_IMAGES_SQL}),
usable AS ({USABLE_RECORDS_SQL}),
cut AS (SELECT (min(pos) + max(pos)) // 2 AS cut FROM asset_manifest),
old_inv AS (
  SELECT id, bool_or(has_thumbnail) AS t, bool_or(has_minerva) AS m
  FROM usable WHERE pos <= (SELECT cut FROM cut) GROUP BY id
),
new_inv AS (
  SELECT id, bool_or(has_thumbnail) AS t, bool_or(has_minerva) AS m FROM usable GROUP BY id
),
flags AS (
  SELECT r.*,
         NOT coalesce(o.t, false) AS old_miniature, NOT coalesce(o.m, false) AS old_minerva,
         NOT coalesce(n.t, false) AS new_miniature, NOT coalesce(n.m, false) AS new_minerva
  FROM released_images r
  LEFT JOIN old_inv o ON r.id = o.id
  LEFT JOIN new_inv n ON r.id = n.id
)
SELECT * FROM flags
WHERE (old_miniature OR old_minerva)
  AND (old_miniature <> new_miniature OR old_minerva <> new_minerva)
"""

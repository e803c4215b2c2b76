"""Backlog statistics: totals, breakdowns, coverage, stage counts and a preview.

Every statistic is an aggregation that Spark combines partially on each task,
so skewed groups (one center holds about a fifth of the images) are combined
before they are shuffled. Totals are global aggregates, which always return
exactly one row, zeros included, even for an empty backlog.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from rendertrack.functions.paths import bucket_of, cloud_provider
from rendertrack.operators.grouping import count_rows, ranked_counts
from rendertrack.operators.sampling import exact_sample
from rendertrack.plans.backlog import SHORTLIST_SQL, with_asset_flags
from rendertrack.plans.catalog import RELEASED_IMAGES_SQL
from rendertrack.plans.manifest import ASSET_INVENTORY_SQL, USABLE_RECORDS_SQL

PREVIEW_ROWS = 5
PREVIEW_SEED = 5

#: A day before any record.
BEFORE_ALL = "0001-01-01"


def backlog_totals(backlog: DataFrame) -> DataFrame:
    """Rows, rows needing a thumbnail, rows needing a story (one row)."""
    return backlog.agg(
        F.count(F.lit(1)).alias("rows"),
        F.count_if("miniature").alias("miniature"),
        F.count_if("minerva").alias("minerva"),
    )


BACKLOG_TOTALS_SQL = f"""
SELECT count(*) AS rows,
       count(*) FILTER (WHERE miniature) AS miniature,
       count(*) FILTER (WHERE minerva) AS minerva
FROM ({SHORTLIST_SQL}) s
"""


def backlog_distinct_ids(backlog: DataFrame) -> DataFrame:
    """Rows and exact distinct ids (one row)."""
    return backlog.agg(F.count(F.lit(1)).alias("rows"), F.count_distinct("id").alias("distinct_ids"))


BACKLOG_DISTINCT_IDS_SQL = f"""
SELECT count(*) AS rows, count(DISTINCT id) AS distinct_ids FROM ({SHORTLIST_SQL}) s
"""


def counts_by_type(backlog: DataFrame) -> DataFrame:
    """Rows per non-NULL assay type, largest first, with rank."""
    return ranked_counts(backlog, "type")


def counts_by_center(backlog: DataFrame) -> DataFrame:
    """Rows per non-NULL center, largest first, with rank."""
    return ranked_counts(backlog, "center")


def _ranked_sql(key: str) -> str:
    return f"""
SELECT {key}, count(*) AS n,
       row_number() OVER (ORDER BY count(*) DESC, {key} ASC) AS rank
FROM ({SHORTLIST_SQL}) s
WHERE {key} IS NOT NULL
GROUP BY {key}
"""


COUNTS_BY_TYPE_SQL = _ranked_sql("type")
COUNTS_BY_CENTER_SQL = _ranked_sql("center")


def counts_by_provider(backlog: DataFrame) -> DataFrame:
    return count_rows(backlog, ["cloud_provider"], ["miniature", "minerva"])


COUNTS_BY_PROVIDER_SQL = f"""
SELECT cloud_provider, count(*) AS n,
       count(*) FILTER (WHERE miniature) AS miniature,
       count(*) FILTER (WHERE minerva) AS minerva
FROM ({SHORTLIST_SQL}) s
GROUP BY cloud_provider
"""


def counts_by_center_type(backlog: DataFrame) -> DataFrame:
    return count_rows(backlog, ["center", "type"], ["miniature", "minerva"])


COUNTS_BY_CENTER_TYPE_SQL = f"""
SELECT center, type, count(*) AS n,
       count(*) FILTER (WHERE miniature) AS miniature,
       count(*) FILTER (WHERE minerva) AS minerva
FROM ({SHORTLIST_SQL}) s
GROUP BY center, type
"""


def backlog_by_format(backlog: DataFrame) -> DataFrame:
    return count_rows(backlog, ["he", "convert"], ["miniature", "minerva"])


BACKLOG_BY_FORMAT_SQL = f"""
SELECT he, convert, count(*) AS n,
       count(*) FILTER (WHERE miniature) AS miniature,
       count(*) FILTER (WHERE minerva) AS minerva
FROM ({SHORTLIST_SQL}) s
GROUP BY he, convert
"""


def backlog_by_bucket(backlog: DataFrame) -> DataFrame:
    """Rows per (provider, bucket), to plan reading images bucket by bucket."""
    keyed = backlog.select("cloud_provider", bucket_of(F.col("image")).alias("bucket"), "miniature", "minerva")
    return count_rows(keyed, ["cloud_provider", "bucket"], ["miniature", "minerva"])


BACKLOG_BY_BUCKET_SQL = f"""
SELECT cloud_provider,
       CASE WHEN regexp_matches(image, '^(s3|gs)://[^/]*/')
            THEN regexp_extract(image, '^(?:s3|gs)://([^/]*)/', 1) END AS bucket,
       count(*) AS n,
       count(*) FILTER (WHERE miniature) AS miniature,
       count(*) FILTER (WHERE minerva) AS minerva
FROM ({SHORTLIST_SQL}) s
GROUP BY 1, 2
"""


def asset_coverage(images: DataFrame, inventory: DataFrame, key: str) -> DataFrame:
    """Rendering progress per value of ``key`` ('center', 'type', or a kept
    entity column such as 'Release') over all released image rows: rows, with
    thumbnail, with story, with both, and the share complete."""
    flagged = with_asset_flags(images, inventory, keep=[key])
    has_t = ~F.col("miniature")
    has_m = ~F.col("minerva")
    return (
        flagged.groupBy(key)
        .agg(
            F.count(F.lit(1)).alias("released"),
            F.count_if(has_t).alias("with_thumbnail"),
            F.count_if(has_m).alias("with_minerva"),
            F.count_if(has_t & has_m).alias("complete"),
        )
        .withColumn("done_share", F.col("complete").cast("double") / F.col("released").cast("double"))
    )


def _coverage_sql(key: str) -> str:
    return f"""
WITH released_images AS ({RELEASED_IMAGES_SQL}),
inventory AS ({ASSET_INVENTORY_SQL}),
flagged AS (
  SELECT r.{key} AS {key},
         coalesce(i.has_thumbnail, false) AS t,
         coalesce(i.has_minerva, false) AS m
  FROM released_images r LEFT JOIN inventory i ON r.id = i.id
)
SELECT {key}, count(*) AS released,
       count(*) FILTER (WHERE t) AS with_thumbnail,
       count(*) FILTER (WHERE m) AS with_minerva,
       count(*) FILTER (WHERE t AND m) AS complete,
       CAST(count(*) FILTER (WHERE t AND m) AS DOUBLE) / count(*) AS done_share
FROM flagged
GROUP BY {key}
"""


ASSET_COVERAGE_BY_CENTER_SQL = _coverage_sql("center")
ASSET_COVERAGE_BY_TYPE_SQL = _coverage_sql("type")


def stage_counts(manifest: DataFrame, flagged: DataFrame, provider: str = "all") -> DataFrame:
    """(stage, n) for the six stages of a run, all present even when 0.

    ``flagged`` is every released image row with its missing-asset flags
    (``with_asset_flags``), so released images, backlog, per-flag and
    provider-filtered counts all come from one aggregate over one pass of the
    catalog join; the manifest count is a second, single-row aggregate.
    """
    need = F.col("miniature") | F.col("minerva")
    kept = need if provider == "all" else need & (cloud_provider(F.col("image")) == F.lit(provider))
    totals = flagged.agg(
        F.count(F.lit(1)).alias("released_images"),
        F.count_if(need).alias("backlog"),
        F.count_if("miniature").alias("backlog_miniature"),
        F.count_if("minerva").alias("backlog_minerva"),
        F.count_if(kept).alias("after_provider"),
    )
    stages = ("released_images", "backlog", "backlog_miniature", "backlog_minerva", "after_provider")
    stacked = totals.select(
        F.explode(F.array(*[F.struct(F.lit(s).alias("stage"), F.col(s).alias("n")) for s in stages])).alias("s")
    ).select("s.stage", "s.n")
    records = manifest.agg(F.count(F.lit(1)).alias("n")).select(F.lit("manifest_records").alias("stage"), "n")
    return records.unionByName(stacked)


STAGE_COUNTS_SQL = f"""
WITH s AS ({SHORTLIST_SQL})
SELECT 'manifest_records' AS stage, (SELECT count(*) FROM asset_manifest) AS n
UNION ALL SELECT 'released_images', (SELECT count(*) FROM ({RELEASED_IMAGES_SQL}) r)
UNION ALL SELECT 'backlog', (SELECT count(*) FROM s)
UNION ALL SELECT 'backlog_miniature', (SELECT count(*) FILTER (WHERE miniature) FROM s)
UNION ALL SELECT 'backlog_minerva', (SELECT count(*) FILTER (WHERE minerva) FROM s)
UNION ALL SELECT 'after_provider', (SELECT count(*) FROM s)
"""


def preview(backlog: DataFrame, n: int = PREVIEW_ROWS, seed: int = PREVIEW_SEED) -> DataFrame:
    """Up to ``n`` backlog rows labelled '<id>: <type> from <center>'."""
    picked = exact_sample(backlog, n, seed)
    label = F.concat_ws(
        "",
        F.coalesce(F.col("id"), F.lit("None")),
        F.lit(": "),
        F.coalesce(F.col("type"), F.lit("None")),
        F.lit(" from "),
        F.coalesce(F.col("center"), F.lit("None")),
    )
    return picked.select("id", "type", "center", label.alias("label"))


def backlog_report(backlog: DataFrame) -> DataFrame:
    """(section, label, n): the totals, then rows per type and per center.

    One pass counts rows per (type, center); all sections add up those few
    counts. The totals start from zeros, so an empty backlog has them too.
    """

    def entry(section: str, label: Column, n: Column) -> Column:
        return F.struct(F.lit(section).alias("section"), label.alias("label"), n.cast("long").alias("n"))

    totals = {"rows": "n", "miniature": "miniature", "minerva": "minerva"}
    cells = count_rows(backlog, ["type", "center"], ["miniature", "minerva"])
    counts = [entry("total", F.lit(label), F.col(c)) for label, c in totals.items()]
    counts += [entry(c, F.col(c), F.col("n")) for c in ("type", "center")]
    zeros = F.array(*[entry("total", F.lit(label), F.lit(0)) for label in totals])
    entries = cells.select(F.inline(F.array(*counts))).filter(F.col("label").isNotNull())
    entries = entries.unionByName(backlog.sparkSession.range(1).select(F.inline(zeros)))
    return entries.groupBy("section", "label").agg(F.sum("n").alias("n"))


BACKLOG_REPORT_SQL = f"""
WITH s AS ({SHORTLIST_SQL})
SELECT 'total' AS section, 'rows' AS label, (SELECT count(*) FROM s) AS n
UNION ALL SELECT 'total', 'miniature', (SELECT count(*) FILTER (WHERE miniature) FROM s)
UNION ALL SELECT 'total', 'minerva', (SELECT count(*) FILTER (WHERE minerva) FROM s)
UNION ALL SELECT 'type', type, count(*) FROM s WHERE type IS NOT NULL GROUP BY type
UNION ALL SELECT 'center', center, count(*) FROM s WHERE center IS NOT NULL GROUP BY center
"""


RELEASE_PROGRESS_SQL = f"""
WITH released_images AS (
  SELECT e.entityId AS id, e.Release AS release
  FROM entities e
  JOIN imaging_level2 i ON e.entityId = i.entityId
  WHERE e.Component = 'ImagingLevel2' AND i.Imaging_Assay_Type <> 'MERFISH' AND i.Center <> 'Pilot Program'
),
inventory AS ({ASSET_INVENTORY_SQL}),
flagged AS (
  SELECT r.release, coalesce(i.has_thumbnail, false) AS t, coalesce(i.has_minerva, false) AS m
  FROM released_images r LEFT JOIN inventory i ON r.id = i.id
)
SELECT release, count(*) AS released,
       count(*) FILTER (WHERE t) AS with_thumbnail,
       count(*) FILTER (WHERE m) AS with_minerva,
       count(*) FILTER (WHERE t AND m) AS complete,
       CAST(count(*) FILTER (WHERE t AND m) AS DOUBLE) / count(*) AS done_share
FROM flagged
GROUP BY release
"""


def first_asset_days(usable: DataFrame) -> DataFrame:
    """Per id the UTC days of its first ``thumbnail`` and ``story`` and of its
    earliest and latest record (``from``, ``to``). Assets in records without
    ``logged_at`` were there before all days."""
    day = F.date_from_unix_date(F.floor(F.unix_micros("logged_at") / F.lit(86_400_000_000)).cast("int"))
    since = F.coalesce(F.col("day"), F.lit(BEFORE_ALL).cast("date"))
    return usable.withColumn("day", day).groupBy("id").agg(
        F.min(F.when(F.col("has_thumbnail"), since)).alias("thumbnail"),
        F.min(F.when(F.col("has_minerva"), since)).alias("story"),
        F.min("day").alias("from"),
        F.max("day").alias("to"),
    )


def finished_day() -> Column:
    """The day on which an id of ``first_asset_days`` had both assets."""
    return F.when(F.col("thumbnail").isNotNull() & F.col("story").isNotNull(), F.greatest("thumbnail", "story"))


def backlog_burndown(images: DataFrame, usable: DataFrame) -> DataFrame:
    """The backlog of today's released images at the end of each UTC day.

    ``usable`` has the records' ``logged_at``; records without it count from the
    first day. Each image adds one to the day on which it got an asset or was
    finished, so the running sums go over one row per day, whatever the data.
    """
    first = first_asset_days(usable)
    before_all = F.lit(BEFORE_ALL).cast("date")
    kinds = {"images": before_all, "thumbnails": F.col("thumbnail"), "stories": F.col("story"), "complete": finished_day()}

    def event(when: Column, kind: str | None) -> Column:
        counts = [F.lit(int(kind == k)).cast("long").alias(k) for k in kinds]
        return F.struct(when.alias("day"), *counts, F.lit(kind is None).alias("shown"))

    dated = images.select("id").join(first, "id", "left")
    events = dated.select(F.inline(F.array(*[event(when, kind) for kind, when in kinds.items()])))
    span = first.agg(F.min("from").alias("from"), F.max("to").alias("to"))
    calendar = span.select(F.explode(F.sequence("from", "to")).alias("on")).select(F.inline(F.array(event(F.col("on"), None))))
    by_day = events.filter(F.col("day").isNotNull()).unionByName(calendar).groupBy("day").agg(
        *[F.sum(k).alias(k) for k in kinds], F.bool_or("shown").alias("shown")
    )
    days = Window.orderBy("day")
    so_far = by_day.select("day", "shown", *[F.sum(k).over(days).alias(k) for k in kinds]).filter("shown")
    return so_far.select(
        "day",
        (F.col("images") - F.col("complete")).alias("backlog"),
        (F.col("images") - F.col("thumbnails")).alias("miniature"),
        (F.col("images") - F.col("stories")).alias("minerva"),
        (F.col("complete") - F.lag("complete", 1, 0).over(days)).alias("finished"),
    )


BACKLOG_BURNDOWN_SQL = f"""
WITH usable AS (
  SELECT u.*, CAST(m.logged_at AS DATE) AS day FROM ({USABLE_RECORDS_SQL}) u JOIN asset_manifest m ON m.pos = u.pos
), first AS (
  SELECT id, min(coalesce(day, DATE '0001-01-01')) FILTER (WHERE has_thumbnail) AS t,
         min(coalesce(day, DATE '0001-01-01')) FILTER (WHERE has_minerva) AS m
  FROM usable GROUP BY id
), images AS (
  SELECT t, m FROM ({RELEASED_IMAGES_SQL}) r LEFT JOIN first ON first.id = r.id
), days AS (
  SELECT CAST(unnest(generate_series(min(day), max(day), INTERVAL 1 DAY)) AS DATE) AS day FROM usable
), counted AS (
  SELECT day, count(*) FILTER (WHERE has_image) AS images, count(*) FILTER (WHERE t <= day AND m <= day) AS complete,
         count(*) FILTER (WHERE t <= day) AS thumbnails, count(*) FILTER (WHERE m <= day) AS stories
  FROM days LEFT JOIN (SELECT true AS has_image, * FROM images) i ON true GROUP BY day
)
SELECT day, images - complete AS backlog, images - thumbnails AS miniature, images - stories AS minerva,
       complete - lag(complete, 1, 0) OVER (ORDER BY day) AS finished
FROM counted
"""

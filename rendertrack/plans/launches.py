"""What became of launches: which of the assets they asked for were rendered,
how long that took and which are overdue."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from rendertrack.operators.ranking import with_prior_max, with_prior_sums
from rendertrack.plans import manifest as M
from rendertrack.plans import sheets as S


def accepted_requests(launch_requests: DataFrame, sheet_files: DataFrame) -> DataFrame:
    """The launch requests whose sheet passes all launch checks."""
    valid = S.validate_requests(launch_requests, sheet_files).filter("valid")
    return launch_requests.join(valid.select("sheet").distinct(), "sheet", "left_semi")


def logged_assets(manifest: DataFrame) -> DataFrame:
    """When which asset was logged: (id, kind, logged_at). A record without assets
    gives a row without a kind."""
    usable = M.usable_records(manifest, keep=["logged_at"]).filter(F.col("logged_at").isNotNull())
    kinds = F.array(F.when(F.col("has_thumbnail"), F.lit("thumbnail")), F.when(F.col("has_minerva"), F.lit("minerva")))
    return usable.select("id", F.explode_outer(F.array_compact(kinds)).alias("kind"), "logged_at")


def asset_deliveries(accepted: DataFrame, sheet_files: DataFrame, logged: DataFrame) -> DataFrame:
    """Each asset that ``accepted`` requests ask for, once per sheet and request
    time: ``sheet``, ``requested_at``, ``id``, ``kind`` and ``delivered_at``, the
    first time at or after the request at which it was logged (NULL: never).

    Requests and records are put in one order of id, kind and falling time. The
    last record before a request is then its first delivery, and a running
    maximum over that order finds it. So an id with very many records is spread
    over tasks like all others.
    """

    def event(time: str, is_request: bool) -> Column:
        falling = (-F.unix_micros(time)).alias("falling")
        return F.struct("id", "kind", falling, F.lit(is_request).alias("is_request")).alias("event")

    times = accepted.select("sheet", "requested_at").distinct()
    asked = S.asked_assets(sheet_files).join(times, "sheet")
    asked = asked.select(event("requested_at", True), "sheet", "requested_at")

    records = logged.filter(F.col("kind").isNotNull()).distinct().select(event("logged_at", False)).withColumn("record", F.col("event"))

    events = with_prior_max(asked.unionByName(records, allowMissingColumns=True), "event", "record", "last")
    same = (F.col("last.id") == F.col("event.id")) & (F.col("last.kind") == F.col("event.kind"))
    return events.filter("event.is_request").select(
        "sheet",
        "requested_at",
        "event.id",
        "event.kind",
        F.when(same & F.col("requested_at").isNotNull(), F.timestamp_micros(-F.col("last.falling"))).alias("delivered_at"),
    )


def _of_request(accepted: DataFrame, assets: DataFrame, how: str) -> DataFrame:
    assets = assets.withColumnsRenamed({"sheet": "_sheet", "requested_at": "_at"})
    same = (F.col("sheet") == F.col("_sheet")) & F.col("requested_at").eqNullSafe(F.col("_at"))
    return accepted.join(assets, same, how)


def launch_outcomes(accepted: DataFrame, deliveries: DataFrame) -> DataFrame:
    """Per accepted request, how many assets it asked for, how many were delivered
    since, and when the last of these first was."""
    totals = deliveries.groupBy("sheet", "requested_at").agg(
        F.count(F.lit(1)).alias("asked"),
        F.count("delivered_at").alias("delivered"),
        F.max("delivered_at").alias("last_delivery"),
    )
    return _of_request(accepted, totals, "left").select(
        "request_id",
        "sheet",
        F.coalesce("asked", F.lit(0)).alias("asked"),
        F.coalesce("delivered", F.lit(0)).alias("delivered"),
        "last_delivery",
    )


def undelivered_assets(accepted: DataFrame, deliveries: DataFrame) -> DataFrame:
    """The assets that accepted requests still wait for: (request_id, id, kind)."""
    missing = deliveries.filter(F.col("delivered_at").isNull())
    return _of_request(accepted, missing, "inner").select("request_id", "id", "kind")


#: Days after a request by which its assets should be delivered.
DUE_DAYS = 7


def stalled_assets(accepted: DataFrame, deliveries: DataFrame, logged: DataFrame, days: float = DUE_DAYS) -> DataFrame:
    """The assets that requests should have had within ``days`` days but had not:
    ``request_id``, ``id``, ``kind``, ``due_at`` and ``delivered_at``, when they came
    after all (NULL: never).

    The latest log time tells how late it is. So an asset isn't reported merely
    because the records that would show it haven't arrived yet.
    """
    now = logged.agg(F.max("logged_at")).scalar()
    due = F.timestamp_micros(F.unix_micros("requested_at") + F.lit(round(days * 86_400_000_000)))
    late = F.col("delivered_at").isNull() | (F.col("delivered_at") > F.col("due_at"))
    stalled = deliveries.withColumn("due_at", due).filter((F.col("due_at") < now) & late)
    return _of_request(accepted, stalled, "inner").select("request_id", "id", "kind", "due_at", "delivered_at")


#: Shares of delivered assets, in percent, for which a delay is reported.
DELAY_PERCENTS = {"median_hours": 50, "p95_hours": 95}


def delivery_delays(deliveries: DataFrame, imaging: DataFrame) -> DataFrame:
    """Per center, how many assets were asked for and delivered, and the delays in
    hours that half and 95 percent of the delivered ones don't exceed.

    An asset counts once, from its first request on, and for every center that
    the metadata gives its id (NULL if none). All delays are put in one order of
    center and length, so that a large center is spread over tasks; running
    counts then tell which delay stands at the wanted place of its center.
    """
    first = F.min(F.struct("requested_at", "delivered_at")).alias("first")
    assets = deliveries.filter(F.col("requested_at").isNotNull()).groupBy("id", "kind").agg(first)
    centers = imaging.filter(F.col("Center").isNotNull()).select(F.col("entityId").alias("id"), F.col("Center").alias("center"))
    hours = (F.unix_micros("first.delivered_at") - F.unix_micros("first.requested_at")) / 3_600_000_000
    assets = assets.join(centers.distinct(), "id", "left").select("center", hours.alias("hours"))

    placed = with_prior_sums(assets, [F.asc_nulls_first("center"), F.asc_nulls_last("hours")], {"before": F.lit(1)})
    totals = placed.groupBy(F.col("center").alias("of")).agg(
        F.count(F.lit(1)).alias("asked"), F.count("hours").alias("delivered"), F.min("before").alias("before_all")
    )
    place = F.col("before") - F.col("before_all") + 1
    delays = [
        F.max(F.when(place == F.ceil(F.col("delivered") * percent / 100), F.col("hours"))).alias(name)
        for name, percent in DELAY_PERCENTS.items()
    ]
    joined = placed.join(totals, F.col("center").eqNullSafe(F.col("of")))
    return joined.groupBy("center", "asked", "delivered").agg(*delays)

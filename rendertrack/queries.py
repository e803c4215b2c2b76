"""Ready-to-run jobs over a folder of tables.

Each function takes a SparkSession and a folder that holds the tables as
``<name>.parquet`` (entities, imaging_level2, asset_manifest, sheet_files,
launch_requests) and returns a DataFrame. Only single-row figures that steer
a job (a row count, a cut position, the providers present) reach the driver;
jobs that write files do so before returning, and the caller decides how to
act on the result.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from rendertrack.operators.sampling import ranked_sample
from rendertrack.plans import addresses as A
from rendertrack.plans import backlog as B
from rendertrack.plans import catalog as C
from rendertrack.plans import forecast as FC
from rendertrack.plans import job as J
from rendertrack.plans import launches as L
from rendertrack.plans import manifest as M
from rendertrack.plans import report as RP
from rendertrack.plans import sheets as S
from rendertrack.plans import upkeep as U
from rendertrack.sources import files
from rendertrack.sources.locations import checkpoint_root, fresh_folder
from rendertrack.sources.tables import MANIFEST, Tables, table_path
from rendertrack.streaming import manifest_stream as MS


class Backlog:
    """The DataFrames a backlog report is built from, read from one folder:
    released images, usable manifest records, the inventory and the backlog."""

    def __init__(self, spark: SparkSession, folder: str):
        self.tables = Tables(spark, folder)

    @property
    def images(self) -> DataFrame:
        return C.released_images(self.tables.entities, self.tables.imaging)

    @property
    def usable(self) -> DataFrame:
        return M.usable_records(self.tables.manifest)

    @property
    def inventory(self) -> DataFrame:
        return M.asset_inventory(self.usable)

    @property
    def shortlist(self) -> DataFrame:
        return B.shortlist(self.images, self.inventory)


# Catalog


def released_images(spark: SparkSession, folder: str, **rules) -> DataFrame:
    """Released level-2 images with path, H&E flag, conversion flag, assay, center.

    ``rules`` may set ``component``, ``excluded_assays`` and ``excluded_centers``.
    """
    t = Tables(spark, folder)
    return C.released_images(t.entities, t.imaging, **rules)


def release_exclusions(spark: SparkSession, folder: str) -> DataFrame:
    """Per metadata row, which release rules it fails."""
    t = Tables(spark, folder)
    return C.release_exclusions(t.entities, t.imaging)


def metadata_fanout(spark: SparkSession, folder: str) -> DataFrame:
    """Released ids that give more than one released image row."""
    return C.metadata_fanout(Backlog(spark, folder).images)


def entities_without_metadata(spark: SparkSession, folder: str) -> DataFrame:
    """Released entities with no metadata row."""
    t = Tables(spark, folder)
    return C.entities_without_metadata(t.entities, t.imaging)


def image_format_flags(spark: SparkSession, folder: str) -> DataFrame:
    """Per metadata row, the H&E flag and whether the file needs conversion."""
    return C.image_format_flags(Tables(spark, folder).imaging)


def image_providers(spark: SparkSession, folder: str) -> DataFrame:
    """Per metadata row, the cloud provider of its storage path."""
    return C.image_providers(Tables(spark, folder).imaging)


def split_storage_uri(spark: SparkSession, folder: str) -> DataFrame:
    """Per metadata row, bucket and key of its S3 path or why it cannot split."""
    return C.split_storage_uri(Tables(spark, folder).imaging)


# Manifest


def manifest_records(spark: SparkSession, folder: str) -> DataFrame:
    """Every manifest record parsed: kind, id, usability, asset keys and URIs."""
    return M.manifest_records(Tables(spark, folder).manifest)


def asset_inventory(spark: SparkSession, folder: str) -> DataFrame:
    """Per id, whether it has a thumbnail and a story, and its usable records."""
    return Backlog(spark, folder).inventory


def last_asset_uri(spark: SparkSession, folder: str) -> DataFrame:
    """Per id, the asset URIs of its last usable record."""
    return M.last_asset_uri(M.usable_records(Tables(spark, folder).manifest, with_uris=True))


def manifest_counts(spark: SparkSession, folder: str) -> DataFrame:
    """Record, usable, per-asset and broken record counts."""
    return M.manifest_counts(M.manifest_records(Tables(spark, folder).manifest))


def manifest_bad_records(spark: SparkSession, folder: str, output_dir: str | None = None) -> DataFrame:
    """Records a strict run rejects, with the reason; they are written to a
    quarantine side table, and the result is read back from it."""
    target = f"{output_dir or fresh_folder(spark, 'quarantine')}/bad_records"
    files.write_table(M.bad_records(Tables(spark, folder).manifest), target)
    return spark.read.parquet(target)


def manifest_key_counts(spark: SparkSession, folder: str) -> DataFrame:
    """How many object records carry each top-level key, null or ''."""
    return M.manifest_key_counts(Tables(spark, folder).manifest)


def manifest_lateness(spark: SparkSession, folder: str, min_delay_seconds: float = M.LATE_AFTER_SECONDS) -> DataFrame:
    """Records logged more than a day (``min_delay_seconds``) before records
    at earlier positions, with the delay: the late arrivals stream jobs absorb."""
    return M.manifest_lateness(Tables(spark, folder).manifest, min_delay_seconds)


def reprocessed_assets(spark: SparkSession, folder: str) -> DataFrame:
    """Ids with repeated usable records of an asset kind."""
    return M.reprocessed_assets(Backlog(spark, folder).usable)


def approx_distinct_asset_ids(spark: SparkSession, folder: str) -> DataFrame:
    """Estimated number of distinct ids among usable records."""
    return M.approx_distinct_ids(Backlog(spark, folder).usable)


def orphan_assets(spark: SparkSession, folder: str) -> DataFrame:
    """Manifest ids with usable records that match no released image."""
    run = Backlog(spark, folder)
    return M.orphan_assets(run.inventory, run.images)


# Backlog


def shortlist(spark: SparkSession, folder: str) -> DataFrame:
    """Released images still missing a thumbnail or a story."""
    return Backlog(spark, folder).shortlist


def provider_shortlist(spark: SparkSession, folder: str, provider: str = "all") -> DataFrame:
    """The shortlist limited to one cloud provider ('s3', 'gs' or 'all')."""
    return B.filter_provider(Backlog(spark, folder).shortlist, provider)


def missing_thumbnail(spark: SparkSession, folder: str) -> DataFrame:
    """Released image rows with no usable thumbnail record."""
    run = Backlog(spark, folder)
    return B.missing_asset(run.images, run.usable, "has_thumbnail")


def missing_minerva(spark: SparkSession, folder: str) -> DataFrame:
    """Released image rows with no usable story record."""
    run = Backlog(spark, folder)
    return B.missing_asset(run.images, run.usable, "has_minerva")


def shortlist_with_uris(spark: SparkSession, folder: str) -> DataFrame:
    """The shortlist with the URIs of existing assets from each id's last record."""
    run = Backlog(spark, folder)
    summary = M.asset_summary(M.usable_records(run.tables.manifest, with_uris=True))
    return B.shortlist_with_uris(run.images, summary)


def backlog_progress(spark: SparkSession, folder: str, cut: int | None = None) -> DataFrame:
    """Backlog rows whose flags changed since manifest position ``cut``; by
    default the cut is halfway between the first and last manifest positions."""
    run = Backlog(spark, folder)
    if cut is None:
        cut = M.midpoint_position(run.tables.manifest)
    return B.backlog_progress(run.images, run.usable, cut)


# Reports


def backlog_totals(spark: SparkSession, folder: str, provider: str = "all") -> DataFrame:
    """Backlog rows, rows needing a thumbnail and rows needing a story, after
    the provider filter; one row, zeros for an empty backlog."""
    return RP.backlog_totals(B.filter_provider(Backlog(spark, folder).shortlist, provider))


def backlog_distinct_ids(spark: SparkSession, folder: str) -> DataFrame:
    """Backlog rows next to the exact number of distinct image ids (they differ when metadata fans out)."""
    return RP.backlog_distinct_ids(Backlog(spark, folder).shortlist)


def approx_backlog_distinct_ids(spark: SparkSession, folder: str) -> DataFrame:
    """Estimated distinct image ids in the backlog from a mergeable sketch."""
    return M.approx_distinct_ids(Backlog(spark, folder).shortlist)


def counts_by_type(spark: SparkSession, folder: str, provider: str = "all") -> DataFrame:
    """Backlog rows per assay type, largest first, with rank."""
    return RP.counts_by_type(B.filter_provider(Backlog(spark, folder).shortlist, provider))


def counts_by_center(spark: SparkSession, folder: str, provider: str = "all") -> DataFrame:
    """Backlog rows per submitting center, largest first, with rank."""
    return RP.counts_by_center(B.filter_provider(Backlog(spark, folder).shortlist, provider))


def counts_by_provider(spark: SparkSession, folder: str) -> DataFrame:
    """Backlog rows per cloud provider, unknown providers as their own group, with per-asset counts."""
    return RP.counts_by_provider(Backlog(spark, folder).shortlist)


def counts_by_center_type(spark: SparkSession, folder: str) -> DataFrame:
    """Backlog rows per (center, assay type), with per-asset counts."""
    return RP.counts_by_center_type(Backlog(spark, folder).shortlist)


def backlog_by_format(spark: SparkSession, folder: str) -> DataFrame:
    """Backlog rows per (H&E, conversion) pair, to size rendering and conversion work."""
    return RP.backlog_by_format(Backlog(spark, folder).shortlist)


def backlog_by_bucket(spark: SparkSession, folder: str) -> DataFrame:
    """Backlog rows per (provider, bucket), to plan reading the images bucket by bucket."""
    return RP.backlog_by_bucket(Backlog(spark, folder).shortlist)


def asset_coverage_by_center(spark: SparkSession, folder: str) -> DataFrame:
    """Rendering progress per center over all released image rows."""
    run = Backlog(spark, folder)
    return RP.asset_coverage(run.images, run.inventory, "center")


def asset_coverage_by_type(spark: SparkSession, folder: str) -> DataFrame:
    """Rendering progress per assay type over all released image rows."""
    run = Backlog(spark, folder)
    return RP.asset_coverage(run.images, run.inventory, "type")


def release_progress(spark: SparkSession, folder: str) -> DataFrame:
    """Rendering progress per data release: released image rows of each
    entity Release label, how many have a thumbnail, a story, both, and the
    share that is done."""
    t = Tables(spark, folder)
    images = C.released_images(t.entities, t.imaging, entity_columns=["Release"])
    inventory = M.asset_inventory(M.usable_records(t.manifest))
    return RP.asset_coverage(images, inventory, "Release").withColumnRenamed("Release", "release")


def stage_counts(spark: SparkSession, folder: str, provider: str = "all") -> DataFrame:
    """Row counts at each stage of a run, from manifest records to the provider-filtered backlog."""
    run = Backlog(spark, folder)
    return RP.stage_counts(run.tables.manifest, B.with_asset_flags(run.images, run.inventory), provider)


def backlog_report(spark: SparkSession, folder: str, provider: str = "all") -> DataFrame:
    """Totals and breakdowns of the (provider-filtered) backlog; the five-row
    preview that goes with them is logged."""
    checkpoint_root(spark)
    backlog = B.filter_provider(Backlog(spark, folder).shortlist, provider).checkpoint()
    for row in RP.preview(backlog).collect():
        J.log.info("preview %s", row["label"])
    return RP.backlog_report(backlog)


def backlog_preview(spark: SparkSession, folder: str) -> DataFrame:
    """Up to five backlog rows labelled for display."""
    return RP.preview(Backlog(spark, folder).shortlist)


# Sheets and files


def ordered_shortlist(spark: SparkSession, folder: str) -> DataFrame:
    """The shortlist in samplesheet order, with each row's rank."""
    return S.ordered_shortlist(Backlog(spark, folder).shortlist)


def samplesheet_csv(spark: SparkSession, folder: str, output_dir: str | None = None) -> DataFrame:
    """The full sheet's CSV lines; the sheet file is written as a side effect
    (nothing is written for an empty backlog)."""
    ranked = S.ordered_shortlist(Backlog(spark, folder).shortlist)
    lines = S.csv_lines(ranked)
    if not ranked.isEmpty():
        out = output_dir or fresh_folder(spark, "samplesheet")
        files.write_sheet(lines, f"{out}/{J.FULL_SHEET}")
    return lines


def backlog_sample(
    spark: SparkSession, folder: str, n: int = J.DEFAULT_SAMPLE_SIZE, output_dir: str | None = None
) -> DataFrame:
    """Exactly n backlog rows when the backlog has more than n rows (and the
    sample sheet written); otherwise no rows and no file."""
    if n < 0:
        raise ValueError(f"sample size must not be negative, got {n}")
    # One row more than asked for tells whether the backlog is large enough.
    drawn = ranked_sample(Backlog(spark, folder).shortlist.select(*B.SHORTLIST_COLUMNS), n + 1, J.SAMPLE_SEED)
    checkpoint_root(spark)
    drawn = drawn.checkpoint()
    sample = drawn.filter(F.col("rank") <= n)
    if drawn.count() <= n:
        return drawn.drop("rank").limit(0)
    out = output_dir or fresh_folder(spark, "samplesheet")
    files.write_sheet(S.csv_lines(sample, always_header=True), f"{out}/{J.sample_sheet_name(n)}", single_file=True)
    return sample.drop("rank")


def manifest_snapshot(spark: SparkSession, folder: str, output_dir: str | None = None) -> DataFrame:
    """Writes a snapshot of the manifest and returns what reads back from it."""
    target = f"{output_dir or fresh_folder(spark, 'snapshot')}/manifest"
    files.write_manifest_snapshot(Tables(spark, folder).manifest, target)
    return files.read_manifest_snapshot(spark, target)


def provider_sheets(spark: SparkSession, folder: str, output_dir: str | None = None) -> DataFrame:
    """One sheet per cloud provider, written in one pass; their row counts."""
    out = output_dir or fresh_folder(spark, "provider-sheets")
    return S.write_provider_sheets(Backlog(spark, folder).shortlist, out)


def launch_batches(
    spark: SparkSession, folder: str, budget: int = S.BATCH_BYTES, output_dir: str | None = None
) -> DataFrame:
    """The backlog cut into sheets of limited image volume, so that it can be
    launched piece by piece; one sheet per batch is written."""
    run = Backlog(spark, folder)
    images = C.released_images(run.tables.entities, run.tables.imaging, file_columns=["File_Size"])
    batches = S.launch_batches(B.shortlist(images, run.inventory, keep=["File_Size"]), budget)
    S.write_batch_sheets(batches, f"{output_dir or fresh_folder(spark, 'launch-batches')}/sheets")
    return batches.select("rank", "batch", "id", "image", F.col("File_Size").alias("file_size"))


def samplesheet_checks(spark: SparkSession, folder: str) -> DataFrame:
    """Readable, required-columns and not-empty checks of every stored sheet."""
    return S.samplesheet_checks(Tables(spark, folder).sheet_files)


def samplesheet_rows(spark: SparkSession, folder: str) -> DataFrame:
    """Data rows of every readable stored sheet."""
    return S.samplesheet_rows(Tables(spark, folder).sheet_files)


def stale_sheet_rows(spark: SparkSession, folder: str) -> DataFrame:
    """Rows of stored sheets whose id no longer needs work."""
    run = Backlog(spark, folder)
    return S.stale_sheet_rows(run.tables.sheet_files, run.shortlist)


def validate_samplesheet(spark: SparkSession, folder: str) -> DataFrame:
    """Each launch request gated on its stored sheet."""
    t = Tables(spark, folder)
    return S.validate_requests(t.launch_requests, t.sheet_files)


def shortlist_job(
    spark: SparkSession,
    folder: str,
    output_dir: str | None = None,
    *,
    provider: str = "all",
    sample_size: int = J.DEFAULT_SAMPLE_SIZE,
    strict: bool = False,
    snapshot: bool = False,
) -> DataFrame:
    """The whole run; returns the rows written to the full sheet.

    Broken manifest records are set aside. With ``strict`` they stop the run
    before it writes anything, and it returns no rows.
    """
    t = Tables(spark, folder)
    out = output_dir or fresh_folder(spark, "shortlist-job")
    try:
        result = J.run_shortlist(
            t.entities,
            t.imaging,
            t.manifest,
            out,
            provider=provider,
            sample_size=sample_size,
            strict=strict,
            snapshot_dir=f"{out}/manifest-snapshot" if snapshot else None,
        )
    except J.BrokenManifestError as exc:
        J.log.error("shortlist run stopped: %s", exc)
        return Backlog(spark, folder).shortlist.limit(0)
    return result.rows


def shortlist_outputs(
    spark: SparkSession,
    folder: str,
    output_dir: str | None = None,
    *,
    provider: str = "all",
    n: int = J.DEFAULT_SAMPLE_SIZE,
    snapshot: bool = False,
) -> DataFrame:
    """Do the whole run and list what it wrote, where, and with how many rows,
    so that a launch picks up no sheet of an earlier run."""
    t = Tables(spark, folder)
    out = output_dir or fresh_folder(spark, "shortlist-outputs")
    result = J.run_shortlist(
        t.entities,
        t.imaging,
        t.manifest,
        out,
        provider=provider,
        sample_size=n,
        snapshot_dir=f"{out}/manifest-snapshot" if snapshot else None,
    )
    return spark.createDataFrame(result.outputs, "output string, path string, n_rows long")


def launch_worklist(spark: SparkSession, folder: str, output_dir: str | None = None) -> DataFrame:
    """Images that launch requests ask for and that still need work, each once,
    under the first request; rejected requests are written to a side table."""
    run = Backlog(spark, folder)
    requests, sheets = run.tables.launch_requests, run.tables.sheet_files
    rejected = S.validate_requests(requests, sheets).filter(~F.col("valid")).drop("valid")
    files.write_table(rejected, f"{output_dir or fresh_folder(spark, 'launch')}/rejected_requests")
    return S.launch_worklist(requests, sheets, run.shortlist)


def launch_outcomes(spark: SparkSession, folder: str, output_dir: str | None = None) -> DataFrame:
    """How many of the assets that each accepted launch asked for were rendered
    since; those that were not are written to a side table."""
    t = Tables(spark, folder)
    accepted = L.accepted_requests(t.launch_requests, t.sheet_files)
    deliveries = L.asset_deliveries(accepted, t.sheet_files, L.logged_assets(t.manifest))
    target = f"{output_dir or fresh_folder(spark, 'launch')}/undelivered_assets"
    files.write_table(L.undelivered_assets(accepted, deliveries), target)
    return L.launch_outcomes(accepted, deliveries)


def delivery_delays(spark: SparkSession, folder: str) -> DataFrame:
    """How long assets take from launch request to delivery, per center, to tell
    centers what to expect."""
    t = Tables(spark, folder)
    accepted = L.accepted_requests(t.launch_requests, t.sheet_files)
    deliveries = L.asset_deliveries(accepted, t.sheet_files, L.logged_assets(t.manifest))
    return L.delivery_delays(deliveries, t.imaging)


# Addresses of assets


def portal_index(spark: SparkSession, folder: str, output_dir: str | None = None) -> DataFrame:
    """Publish where each entity's thumbnail and story can be found, and which are
    recorded without an address; the index table replaces the one before."""
    t = Tables(spark, folder)
    target = f"{output_dir or fresh_folder(spark, 'portal')}/portal_index"
    files.write_table(A.portal_index(A.recorded_assets(t.manifest), t.entities), target)
    return spark.read.parquet(target)


def obsolete_assets(spark: SparkSession, folder: str) -> DataFrame:
    """Addresses of assets that the catalog no longer needs, so that storage can be freed."""
    t = Tables(spark, folder)
    return A.obsolete_assets(A.recorded_assets(t.manifest), t.entities)


def manifest_recovery(spark: SparkSession, folder: str) -> DataFrame:
    """Finished assets whose record lost its id, found by the id in their address."""
    run = Backlog(spark, folder)
    return A.recovered_assets(A.recorded_assets(run.tables.manifest), run.inventory, run.images)


# Upkeep


def label_near_misses(spark: SparkSession, folder: str) -> DataFrame:
    """Component, assay and center labels that differ from a commoner one only in case or outer spaces."""
    t = Tables(spark, folder)
    return U.label_near_misses(t.entities, t.imaging)


def exclusion_impact(spark: SparkSession, folder: str) -> DataFrame:
    """Released images and backlog if excluded assays, centers or both were admitted."""
    run = Backlog(spark, folder)
    images = released_images(spark, folder, excluded_assays=(), excluded_centers=())
    return U.exclusion_impact(B.with_asset_flags(images, run.inventory))


def manifest_compaction(spark: SparkSession, folder: str, output_dir: str | None = None) -> DataFrame:
    """Writes the manifest without superseded records and returns what reads back."""
    target = f"{output_dir or fresh_folder(spark, 'compaction')}/{MANIFEST}.parquet"
    files.write_table(U.compacted_manifest(Tables(spark, folder).manifest), target)
    return spark.read.parquet(target)


def manifest_id_repairs(spark: SparkSession, folder: str) -> DataFrame:
    """Assets recorded under a mistyped id, with the released image they belong to."""
    run = Backlog(spark, folder)
    return U.manifest_id_repairs(orphan_assets(spark, folder), run.inventory, run.images)


def backlog_burndown(spark: SparkSession, folder: str) -> DataFrame:
    """The backlog of today's released images at the end of each day."""
    run = Backlog(spark, folder)
    return RP.backlog_burndown(run.images, M.usable_records(run.tables.manifest, keep=["logged_at"]))


def backlog_forecast(spark: SparkSession, folder: str, days: int = FC.WINDOW_DAYS) -> DataFrame:
    """In how many days each center's backlog will be done at the pace of the last ``days`` days."""
    run = Backlog(spark, folder)
    return FC.backlog_forecast(run.images, M.usable_records(run.tables.manifest, keep=["logged_at"]), days)


# Streams: the manifest table is read as a stream (all of it available now),
# and each job runs until it has processed everything, then returns its table.


def _manifest_as_stream(spark: SparkSession, folder: str) -> DataFrame:
    """The folder's manifest table read as a stream: the table's own folder
    when it is stored as one, else the single file picked out of ``folder``."""
    path = table_path(folder, MANIFEST)
    jvm = spark.sparkContext._jvm
    hpath = jvm.org.apache.hadoop.fs.Path(path)
    fs = hpath.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration())
    if fs.getFileStatus(hpath).isDirectory():
        return MS.manifest_stream(spark, path)
    return MS.manifest_stream(spark, folder, file_filter=f"{MANIFEST}.parquet")


def inventory_upsert(spark: SparkSession, folder: str, output_dir: str | None = None) -> DataFrame:
    """Asset inventory merged batch by batch from the streamed manifest."""
    root = output_dir or fresh_folder(spark, "inventory-upsert")
    out = MS.start_inventory_upsert(_manifest_as_stream(spark, folder), f"{root}/inventory", f"{root}/checkpoint")
    out.query.awaitTermination()
    return out.result()


def asset_uri_upsert(spark: SparkSession, folder: str, output_dir: str | None = None) -> DataFrame:
    """Latest asset URIs per id, merged batch by batch from the streamed manifest."""
    root = output_dir or fresh_folder(spark, "uri-upsert")
    out = MS.start_uri_upsert(_manifest_as_stream(spark, folder), f"{root}/uris", f"{root}/checkpoint")
    out.query.awaitTermination()
    return out.result()


def manifest_counts_stream(spark: SparkSession, folder: str, output_dir: str | None = None) -> DataFrame:
    """Manifest counts maintained over the streamed manifest."""
    root = output_dir or fresh_folder(spark, "counts-stream")
    out = MS.start_manifest_counts(_manifest_as_stream(spark, folder), f"{root}/counts", f"{root}/checkpoint")
    out.query.awaitTermination()
    return out.result().na.fill(0)


def shortlist_stream(spark: SparkSession, folder: str, output_dir: str | None = None) -> DataFrame:
    """The backlog kept current while the manifest streams in."""
    root = output_dir or fresh_folder(spark, "shortlist-stream")
    out, quarantine = MS.start_backlog(
        _manifest_as_stream(spark, folder),
        Backlog(spark, folder).images,
        f"{root}/inventory",
        f"{root}/quarantine",
        f"{root}/checkpoint",
    )
    out.query.awaitTermination()
    quarantine.awaitTermination()
    return out.result()


def stalled_launches(
    spark: SparkSession, folder: str, days: float = L.DUE_DAYS, output_dir: str | None = None
) -> DataFrame:
    """Assets that a launch asked for and that weren't delivered within ``days``
    days, while the manifest streams in."""
    root = output_dir or fresh_folder(spark, "stalled-launches")
    out = MS.start_asset_log(_manifest_as_stream(spark, folder), f"{root}/log", f"{root}/checkpoint")
    out.query.awaitTermination()
    t, logged = Tables(spark, folder), out.result()
    accepted = L.accepted_requests(t.launch_requests, t.sheet_files)
    return L.stalled_assets(accepted, L.asset_deliveries(accepted, t.sheet_files, logged), logged, days)

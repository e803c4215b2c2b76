"""The whole backlog run: from catalog and manifest to written samplesheets.

1. Check the parameters, then read the manifest once into a per-id digest
   (inventory flags plus a count of broken records), checkpointed for the
   steps below. In strict mode any broken record (not JSON, not an object, or
   no ``synid`` key) stops the run before a single file is written; otherwise
   broken records are written to a quarantine folder and ignored.
2. Optionally save a snapshot of the manifest as read.
3. Count every stage in one pass over the flagged catalog and log the counts.
   An empty backlog stops here: nothing is written and older sheets stay.
4. Put the provider-filtered backlog in sheet order. The ranked rows are
   checkpointed once; the report, preview, sheet and sample all read that copy.
5. Log totals, breakdowns and a five-row preview; write the full sheet, and a
   sample sheet of n rows only when the backlog has more than n rows.
"""

from __future__ import annotations

import logging
import os
from dataclasses import dataclass, field

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from rendertrack.operators.sampling import ranked_sample
from rendertrack.plans import backlog as B
from rendertrack.plans import catalog as C
from rendertrack.plans import manifest as M
from rendertrack.plans import report as RP
from rendertrack.plans import sheets as S
from rendertrack.sources import files
from rendertrack.sources.locations import checkpoint_root

log = logging.getLogger("rendertrack")

FULL_SHEET = "backlog.csv"
DEFAULT_SAMPLE_SIZE = 10
SAMPLE_SEED = 10


def sample_sheet_name(n: int) -> str:
    return f"backlog-sample{n}.csv"


class BrokenManifestError(ValueError):
    """Raised by a strict run when the manifest holds broken records."""


@dataclass
class JobResult:
    """What a run found and wrote. ``outputs`` lists each file set it wrote as
    (kind, path, rows), the kinds being 'full', 'sample' and 'snapshot'."""

    rows: DataFrame
    outputs: list[tuple[str, str, int]] = field(default_factory=list)
    stage_counts: DataFrame | None = None
    report: DataFrame | None = None
    preview: DataFrame | None = None
    quarantine: str | None = None
    snapshot: str | None = None

    @property
    def written(self) -> list[str]:
        """Paths of the sheets written."""
        return [path for kind, path, _ in self.outputs if kind != "snapshot"]


def sample_lines(backlog: DataFrame, n: int, seed: int = SAMPLE_SEED) -> DataFrame:
    """CSV lines of an n-row sample, in the order the rows were drawn."""
    ranked = ranked_sample(backlog.select(*B.SHORTLIST_COLUMNS), n, seed)
    return S.csv_lines(ranked, always_header=True)


def run_shortlist(
    entities: DataFrame,
    imaging: DataFrame,
    manifest: DataFrame,
    output_dir: str,
    *,
    provider: str = "all",
    sample_size: int = DEFAULT_SAMPLE_SIZE,
    strict: bool = False,
    snapshot_dir: str | None = None,
    single_file: bool = False,
) -> JobResult:
    """Find the backlog and write its sheets. The full sheet is a folder of
    ordered parts, or one file with ``single_file``; the sample is one file."""
    if sample_size < 0:
        raise ValueError(f"sample size must not be negative, got {sample_size}")
    if provider not in B.PROVIDERS:
        raise ValueError(f"provider must be one of {B.PROVIDERS}, got {provider!r}")
    checkpoint_root(manifest.sparkSession)

    # One parse of the manifest gives both the broken-record count and the
    # per-id inventory; the digest (one row per id) is checkpointed and read
    # by every later step.
    digest = M.manifest_digest(manifest).checkpoint(eager=True)
    n_bad = digest.agg(F.sum("bad")).first()[0] or 0
    result_quarantine = None
    if n_bad and strict:
        raise BrokenManifestError(f"manifest holds {n_bad} broken records; see manifest_bad_records")
    if n_bad:
        result_quarantine = files.write_table(M.bad_records(manifest), os.path.join(output_dir, "quarantine"))

    snapshot = files.write_manifest_snapshot(manifest, snapshot_dir) if snapshot_dir else None

    images = C.released_images(entities, imaging)
    inventory = M.inventory_of(digest)
    stages = RP.stage_counts(manifest, B.with_asset_flags(images, inventory), provider)
    counted = {r["stage"]: r["n"] for r in stages.collect()}
    for stage, n in counted.items():
        log.info("stage %s: %d rows", stage, n)
    total = counted["after_provider"]

    kept = B.filter_provider(B.shortlist(images, inventory), provider)
    result = JobResult(rows=kept, stage_counts=stages, quarantine=result_quarantine, snapshot=snapshot)
    if snapshot:
        result.outputs.append(("snapshot", snapshot, counted["manifest_records"]))
    if total == 0:
        log.info("no image needs work; no sheet written")
        return result

    # Ranked once and checkpointed; the report, preview, sheet and sample all
    # read that copy instead of recomputing the joins.
    ranked = S.ordered_shortlist(kept)
    rows = ranked.drop("rank")
    result.rows = rows
    result.report = RP.backlog_report(rows)
    result.preview = RP.preview(rows)
    for r in result.report.collect():
        log.info("%s %s: %d", r["section"], r["label"], r["n"])
    for r in result.preview.collect():
        log.info("  %s", r["label"])

    full = os.path.join(output_dir, FULL_SHEET)
    result.outputs.append(("full", files.write_sheet(S.csv_lines(ranked), full, single_file), total))
    if total > sample_size:
        target = os.path.join(output_dir, sample_sheet_name(sample_size))
        files.write_sheet(sample_lines(rows, sample_size), target, single_file=True)
        result.outputs.append(("sample", target, sample_size))
    else:
        log.info("backlog has %d rows, no sample sheet of %d needed", total, sample_size)
    return result

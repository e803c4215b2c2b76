"""Streaming jobs over manifest records as they arrive.

Records arrive as files of manifest rows (pos, record, logged_at) in a folder,
in any order and possibly more than once. Spark's state store does the
exactly-once work: ``dropDuplicates(["pos"])`` keeps one copy of each record
however often it is delivered, and the per-id aggregations keep their running
values in state that the checkpoint restores after a stop. Each micro-batch
appends the rows it changed to a table whose readers take the latest row of each
id (see ``batches``), so a batch replayed after a failure changes nothing.

Deduplication state holds one key per record position. There is no event-time
bound that would let it expire (records can be logged days late, or without a
time), so on a large deployment the state store should be the RocksDB one.
"""

from __future__ import annotations

import json
from collections.abc import Callable, Sequence
from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.streaming import StreamingQuery

from rendertrack.plans import backlog as B
from rendertrack.plans import launches as L
from rendertrack.plans import manifest as M
from rendertrack.sources.tables import MANIFEST_SCHEMA
from rendertrack.streaming.batches import BatchTable


def manifest_stream(
    spark: SparkSession, folder: str, *, file_filter: str | None = None, max_files_per_trigger: int | None = None
) -> DataFrame:
    """Manifest rows read as a stream from the Parquet files of ``folder``."""
    reader = spark.readStream.schema(MANIFEST_SCHEMA)
    if file_filter:
        reader = reader.option("pathGlobFilter", file_filter)
    if max_files_per_trigger:
        reader = reader.option("maxFilesPerTrigger", max_files_per_trigger)
    return reader.parquet(folder)


def distinct_records(parsed: DataFrame) -> DataFrame:
    """Each record position once, however often it is delivered. Records are
    parsed before, so that their text is neither shuffled nor kept."""
    return parsed.dropDuplicates(["pos"])


@dataclass
class StreamOutput:
    """The running query, and its result as of the last finished batch."""

    query: StreamingQuery
    result: Callable[[], DataFrame]


def _checkpoint_id(spark: SparkSession, checkpoint: str) -> str:
    """The id that Spark gives a stream's checkpoint for its whole life."""
    return json.loads(spark.read.text(f"{checkpoint}/metadata").first()[0])["id"]


def _start(
    frame: DataFrame, mode: str, keys: Sequence[str], table_path: str, checkpoint: str, trigger: dict | None
) -> StreamOutput:
    """Start a stream that appends what each micro-batch changed to a table."""
    table = BatchTable(frame.sparkSession, table_path, frame.schema, keys)
    writers: list[str] = []

    def run(batch: DataFrame, batch_id: int) -> None:
        if not writers:
            writer = _checkpoint_id(table.spark, checkpoint)
            table.check_writer(writer)
            writers.append(writer)
        table.append(batch, batch_id, writers[0])

    stream = frame.writeStream.outputMode(mode).option("checkpointLocation", checkpoint).foreachBatch(run)
    return StreamOutput(stream.trigger(**(trigger or {"availableNow": True})).start(), table.read)


def start_inventory_upsert(
    stream: DataFrame, table_path: str, checkpoint: str, trigger: dict | None = None
) -> StreamOutput:
    """Keep a per-id asset inventory (id, has_thumbnail, has_minerva,
    n_records) up to date. Flags only turn true; each record counts once."""
    inventory = M.asset_inventory(distinct_records(M.usable_records(stream)))
    return _start(inventory, "update", ["id"], table_path, checkpoint, trigger)


def start_uri_upsert(
    stream: DataFrame, table_path: str, checkpoint: str, trigger: dict | None = None
) -> StreamOutput:
    """Keep each id's latest asset URIs (by manifest position). The state is a
    maximum, so replayed records change nothing and no deduplication is
    needed; a late record with a smaller position never wins."""
    uris = M.last_asset_uri(M.usable_records(stream, with_uris=True))
    return _start(uris, "update", ["id"], table_path, checkpoint, trigger)


def start_manifest_counts(
    stream: DataFrame, table_path: str, checkpoint: str, trigger: dict | None = None
) -> StreamOutput:
    """Running record counts (records, usable, with_thumbnail, with_minerva,
    bad), each record counted once. Before the first batch they are NULL."""
    records = M.manifest_records(stream).select("pos", "kind", "usable", "has_thumbnail", "has_minerva")
    return _start(M.manifest_counts(distinct_records(records)), "complete", [], table_path, checkpoint, trigger)


def start_asset_log(stream: DataFrame, table_path: str, checkpoint: str, trigger: dict | None = None) -> StreamOutput:
    """Log when which asset was recorded (id, kind, logged_at), each time once.
    The stream keeps no state, so it runs on for years at the same cost."""
    return _start(L.logged_assets(stream), "append", ["id", "kind", "logged_at"], table_path, checkpoint, trigger)


def start_backlog(
    stream: DataFrame,
    images: DataFrame,
    inventory_path: str,
    quarantine_path: str,
    checkpoint: str,
    trigger: dict | None = None,
) -> tuple[StreamOutput, StreamingQuery]:
    """Keep the backlog current as records arrive.

    The stream keeps the inventory of assets, and the backlog is what released
    images lack of it; before any record that is both assets of every image.
    Broken records go to a quarantine folder through a second query whose file
    sink is exactly-once on its own.
    """
    # A flag stays true however often its record comes, so no repeats are removed.
    inventory = M.asset_inventory(M.usable_records(stream))
    kept = _start(inventory, "update", ["id"], inventory_path, f"{checkpoint}/backlog", trigger)
    bad = distinct_records(M.bad_records(stream))
    writer = (
        bad.writeStream.format("parquet")
        .option("path", quarantine_path)
        .option("checkpointLocation", f"{checkpoint}/quarantine")
        .outputMode("append")
    )
    quarantine_query = writer.trigger(**(trigger or {"availableNow": True})).start()
    return StreamOutput(kept.query, lambda: B.shortlist(images, kept.result())), quarantine_query

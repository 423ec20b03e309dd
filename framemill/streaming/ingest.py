"""Exactly-once ingestion of incoming files into tables."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from framemill.operators.contents import with_content, with_content_hash
from framemill.operators.skew import semi_join
from framemill.operators.versions import first_per_path, with_bytes
from framemill.sinks.tables import Table
from framemill.sources.folders import stream_folder
from framemill.storage.scratch import materialize
from framemill.streaming.runner import MicroBatch, StreamRun


def ingest_folder(
    spark: SparkSession,
    source: str,
    target: str,
    checkpoint: str,
    trigger_interval: str | None = None,
    files_per_batch: int | None = None,
) -> DataFrame:
    """Run `ingest_files` on every file that arrives in `source` or its subfolders."""
    files = stream_folder(spark, source, files_per_batch=files_per_batch)
    return ingest_files(files, target, StreamRun(checkpoint, trigger_interval))


def ingest_files(files: DataFrame, target: str, run: StreamRun) -> DataFrame:
    """Append a stream of files to the Parquet table at `target`, with content and hash."""
    return run.append_parquet(with_content_hash(with_content(files)), target)


def watch_folder(
    spark: SparkSession,
    source: str,
    extension: str,
    target: str,
    run: StreamRun,
    run_number: int,
) -> DataFrame:
    """List each video that arrives under `source`, regardless of age, without reading its content.

    Rows are tagged with `run_number` and appended to the Parquet table at `target`.
    """
    listing = stream_folder(spark, source, extension).withColumn(
        "run_number", F.lit(run_number)
    )
    return run.append_parquet(listing, target)


def ingest_notifications(
    notifications: DataFrame, target: str, run: StreamRun, run_number: int
) -> DataFrame:
    """Ingest each path once from a stream of notifications with content, ignoring overwrites.

    Rows with a lower `run_number` are never replaced. Within a run, the notification with the
    earliest arrival time takes precedence, even if it is delivered in a later batch.
    """
    table = Table(notifications.sparkSession, target, key="path")
    precedence = F.struct("run_number", "arrived_at", "arrival_id")

    def upsert_batch(batch: MicroBatch) -> None:
        earliest = first_per_path(batch.rows).withColumn(
            "run_number", F.lit(run_number)
        )
        if table.exists():
            earliest = materialize(earliest, "first-notices")
            existing = semi_join(table.read(), earliest, "path")
            conflicts = existing.select(
                F.col("path").alias("_path"), precedence.alias("_stored")
            )
            keep_existing = (F.col("path") == F.col("_path")) & (
                F.col("_stored") <= precedence
            )
            earliest = earliest.join(conflicts, keep_existing, "left_anti")
        updates = with_bytes(earliest, batch.rows).withColumn(
            "run_number", F.lit(run_number)
        )
        table.upsert(with_content_hash(updates), batch.token)

    run.for_each_batch(notifications, upsert_batch)
    return table.read()

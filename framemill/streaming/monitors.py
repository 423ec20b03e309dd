"""Summary tables for a notification stream, which can be queried while the stream is running.

Each is a streaming aggregation with no watermark: a batch shuffles only its own notifications, and
late data is always counted. Each job returns the final state of its table.
"""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from framemill.functions.dates import utc_date
from framemill.functions.paths import extension
from framemill.operators.contents import with_content_hash
from framemill.operators.quality import LAYER_RULES, Rules, count_failures
from framemill.operators.versions import first_per_path
from framemill.sinks.tables import Table
from framemill.streaming.repeats import deduplicate_stream
from framemill.streaming.runner import StreamRun

LATE_AFTER_SECONDS = 3600


def track_first_arrivals(notices: DataFrame, target: str, run: StreamRun) -> DataFrame:
    """Track the earliest notification for each path."""
    return _upsert_path_summary(first_per_path(notices), target, run)


def track_overwrites(notices: DataFrame, target: str, run: StreamRun) -> DataFrame:
    """Track paths written more than once, with their version count and latest length.

    Versions are counted when first seen, using one state entry each, so a file that is constantly
    overwritten never accumulates an unbounded set of timestamps in a single entry.
    """
    valid_df = notices.dropna(subset=["path", "modificationTime"])
    version_key = F.concat_ws(" ", F.unix_micros("modificationTime"), "path")
    first_seen = deduplicate_stream(
        valid_df.select("path", "modificationTime"), version_key
    )
    events = valid_df.unionByName(
        first_seen.select("path", F.lit(True).alias("is_new")), allowMissingColumns=True
    )
    version_stats = events.groupBy("path").agg(
        F.count("is_new").alias("version_count"),
        F.min("modificationTime").alias("first_modified"),
        F.max("modificationTime").alias("last_modified"),
        F.max_by("length", F.struct("modificationTime", "arrival_id")).alias(
            "last_length"
        ),
    )
    return _upsert_path_summary(
        version_stats.filter(F.col("version_count") > 1), target, run
    )


def track_volume(notices: DataFrame, target: str, run: StreamRun) -> DataFrame:
    """Count writes, bytes and late notifications by UTC write date and file extension."""
    writes = deduplicate_stream(
        notices.dropna(subset=["path", "modificationTime"]), F.col("arrival_id")
    )
    delay_us = F.unix_micros("arrived_at") - F.unix_micros("modificationTime")
    totals = writes.groupBy(
        utc_date("modificationTime").alias("write_day"),
        extension("path").alias("extension"),
    ).agg(
        F.count("*").alias("write_count"),
        F.sum(F.greatest("length", F.lit(0))).alias("total_bytes"),
        F.count_if(delay_us > LATE_AFTER_SECONDS * 1_000_000).alias("late_count"),
    )
    return _overwrite_daily_summary(totals, target, run)


def track_rules(
    images: DataFrame, target: str, run: StreamRun, rules: Rules = LAYER_RULES["gold"]
) -> DataFrame:
    """Count passing and failing image notifications by UTC arrival date and quality rule."""
    df = with_content_hash(images).withColumn("arrival_day", utc_date("arrived_at"))
    return _overwrite_daily_summary(
        count_failures(df, rules, by=["arrival_day"]), target, run
    )


def _upsert_path_summary(summary: DataFrame, target: str, run: StreamRun) -> DataFrame:
    """Upsert the summary rows updated by each batch, keyed on path."""
    table = Table(summary.sparkSession, target, key="path")
    run.for_each_batch(
        summary, lambda batch: table.upsert(batch.rows, batch.token), "update"
    )
    return table.read()


def _overwrite_daily_summary(
    summary: DataFrame, target: str, run: StreamRun
) -> DataFrame:
    """Overwrite the full summary after each batch, since it has only a few rows per day."""
    table = Table(summary.sparkSession, target)
    run.for_each_batch(
        summary, lambda batch: table.replace(batch.rows, batch.token), "complete"
    )
    return table.read()

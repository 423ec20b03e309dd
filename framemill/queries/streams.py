"""Streaming queries over the store's tables."""

from pyspark.sql import DataFrame, SparkSession

from framemill.functions.paths import has_extension
from framemill.queries import sql_parts as sql
from framemill.settings import VIDEO_EXTENSIONS
from framemill.sources.store import is_input_file, stream_table
from framemill.storage.scratch import scratch_folder
from framemill.streaming import monitors
from framemill.streaming.ingest import ingest_files
from framemill.streaming.runner import StreamRun
from framemill.streaming.videos import extract_arriving_clips, split_uploads


def stream_ingest_images(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Ingest each new file in the image folder once, and return the table without `content`."""
    files = stream_table(spark, data_dir, "frame_images").filter(is_input_file())
    return ingest_files(files, *_target_and_run(spark, output_dir)).drop("content")


def stream_split_videos(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Split each incoming upload into 20-second segments, and return the segment manifest."""
    uploads = stream_table(spark, data_dir, "video_uploads").filter(
        is_input_file(*VIDEO_EXTENSIONS)
    )
    return split_uploads(
        uploads, *_target_and_run(spark, output_dir), seconds=20
    ).rows.select(
        "arrival_id", "path", "duration_in_secs", "start_s", "end_s", "frame_count"
    )


def stream_extract_frames(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Append each incoming clip's frames to a table, and return the frame metadata."""
    clips = stream_table(spark, data_dir, "video_clips").filter(
        is_input_file(*VIDEO_EXTENSIONS)
    )
    return extract_arriving_clips(
        clips, *_target_and_run(spark, output_dir)
    ).rows.select(
        "path", "modificationTime", "frame_index", "image_length", "image_hash"
    )


def stream_video_arrivals(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Deduplicate the archive's .mov arrivals by path, keeping the first notification."""
    notifications = stream_table(spark, data_dir, "video_arrivals").filter(
        is_input_file(".mov")
    )
    first_df = monitors.track_first_arrivals(
        notifications, *_target_and_run(spark, output_dir)
    )
    return first_df.select("path", "modificationTime", "length")


STREAM_VIDEO_ARRIVALS_SQL = f"""
SELECT path, modificationTime, length
FROM video_arrivals WHERE {sql.IS_VISIBLE} AND suffix(path, '.mov')
QUALIFY row_number() OVER (PARTITION BY path ORDER BY arrived_at, arrival_id) = 1
"""


def stream_overwritten_videos(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Detect archive video overwrites, which a stream deduplicated by path would miss."""
    notifications = _stream_video_notifications(spark, data_dir)
    return monitors.track_overwrites(notifications, *_target_and_run(spark, output_dir))


STREAM_OVERWRITTEN_VIDEOS_SQL = f"""
SELECT path, count(DISTINCT modificationTime) AS version_count,
    min(modificationTime) AS first_modified, max(modificationTime) AS last_modified,
    list(length ORDER BY modificationTime DESC, arrival_id DESC)[1] AS last_length
FROM video_arrivals WHERE {sql.IS_VIDEO} AND modificationTime IS NOT NULL
GROUP BY path HAVING version_count > 1
"""


def stream_arrival_volume(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Aggregate video writes, bytes and late notifications by day and format."""
    notifications = _stream_video_notifications(spark, data_dir)
    return monitors.track_volume(notifications, *_target_and_run(spark, output_dir))


STREAM_ARRIVAL_VOLUME_SQL = f"""
SELECT {sql.utc_date("modificationTime")} AS write_day, right(path, 4) AS extension,
    count(*) AS write_count, coalesce(sum(length) FILTER (length > 0), 0)::BIGINT AS total_bytes,
    count(*) FILTER (epoch_us(arrived_at) - epoch_us(modificationTime) > 3600000000) AS late_count
FROM (SELECT DISTINCT * FROM video_arrivals)
WHERE {sql.IS_VIDEO} AND modificationTime IS NOT NULL
GROUP BY write_day, extension
"""


def stream_expectation_counts(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Count passing and failing image notifications by day and gold-layer rule."""
    notifications = stream_table(spark, data_dir, "image_arrivals")
    return monitors.track_rules(notifications, *_target_and_run(spark, output_dir))


STREAM_EXPECTATION_COUNTS_SQL = f"""
WITH checks AS (
    SELECT {sql.utc_date("arrived_at")} AS arrival_day,
        unnest(['valid_length', 'has_content', 'valid_generated_fields']) AS expectation,
        unnest([length > 0, content IS NOT NULL, content IS NOT NULL]) AS holds
    FROM image_arrivals
)
SELECT arrival_day, expectation, count(*) FILTER (holds) AS passed, count(*) - passed AS failed
FROM checks GROUP BY arrival_day, expectation
"""


def _stream_video_notifications(spark: SparkSession, data_dir: str) -> DataFrame:
    notifications = stream_table(spark, data_dir, "video_arrivals")
    return notifications.filter(has_extension("path", *VIDEO_EXTENSIONS))


def _target_and_run(
    spark: SparkSession, output_dir: str | None
) -> tuple[str, StreamRun]:
    base_dir = output_dir or scratch_folder(spark, "stream")
    return f"{base_dir}/target", StreamRun(f"{base_dir}/checkpoint")

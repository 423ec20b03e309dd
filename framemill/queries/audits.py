"""Data quality audits for the store's videos, images and frame manifest."""

from functools import reduce

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from framemill.functions.paths import has_extension, is_direct_child
from framemill.operators.contents import with_content_hash
from framemill.operators.quality import LAYER_RULES
from framemill.plans import file_audits, manifest_audits
from framemill.queries import sql_parts as sql
from framemill.settings import VIDEO_EXTENSIONS
from framemill.sinks.checked import CheckedTable
from framemill.sinks.tables import Table
from framemill.sources.store import FRAME_FOLDER, is_input_file, read_table
from framemill.storage.scratch import scratch_folder


def unreadable_video_report(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Write and return a report of raw videos and clips that fail to open or are truncated."""
    source_dfs = [
        read_table(spark, data_dir, name).withColumn("source_table", F.lit(name))
        for name in ("raw_videos", "video_clips")
    ]
    videos = reduce(DataFrame.union, source_dfs).filter(
        has_extension("path", *VIDEO_EXTENSIONS)
    )
    report = file_audits.find_unreadable_videos(videos).select(
        "source_table", "path", "problem", "sample_count", "frame_count", "error"
    )
    return Table(spark, output_dir or scratch_folder(spark, "video-errors")).replace(
        report
    )


def clip_duration_audit(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compare each clip's actual duration with the time range in its name to find bad splits."""
    clips = read_table(spark, data_dir, "video_clips").filter(
        is_input_file(*VIDEO_EXTENSIONS)
    )
    return file_audits.audit_clip_durations(clips)


def segment_coverage_audit(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report gaps and overlaps between each recording's clips, based on their file names."""
    clips = read_table(spark, data_dir, "video_clips").filter(
        is_input_file(*VIDEO_EXTENSIONS)
    )
    return file_audits.audit_segment_coverage(clips)


SEGMENT_COVERAGE_AUDIT_SQL = f"""
WITH named AS (
    SELECT unnest({sql.SEGMENT_PARTS}) FROM video_clips WHERE {sql.IS_VISIBLE}
), clips AS (
    SELECT recording, extension, TRY_CAST(start_s AS BIGINT) AS a, TRY_CAST(end_s AS BIGINT) AS b
    FROM named WHERE a < b
), seconds AS (
    SELECT *, unnest(range(a, b)) AS s FROM clips
)
SELECT recording, extension, count(*) FILTER (s = a) AS clip_count, max(b) AS last_end_s,
    count(DISTINCT s) AS covered_s, max(b) - count(DISTINCT s) AS gap_s,
    count(*) - count(DISTINCT s) AS overlap_s
FROM seconds GROUP BY recording, extension
"""


def image_integrity_audit(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report whether each .jpg file is complete and, if so, its dimensions."""
    images = read_table(spark, data_dir, "frame_images").filter(
        has_extension("path", ".jpg")
    )
    return file_audits.audit_image_integrity(images)


def image_manifest_audit(spark: SparkSession, data_dir: str) -> DataFrame:
    """Reconcile images with the manifest, flagging missing, orphaned and multi-source images."""
    return manifest_audits.reconcile_images(
        read_table(spark, data_dir, "frame_images").filter(is_input_file(".jpg")),
        read_table(spark, data_dir, "frame_manifest"),
    )


IMAGE_MANIFEST_AUDIT_SQL = f"""
WITH mentions AS (
    SELECT path AS image_uri, length, NULL AS source
    FROM frame_images WHERE {sql.IS_VISIBLE} AND suffix(path, '.jpg')
    UNION ALL
    SELECT {sql.IMAGE_URI}, NULL, path FROM frame_manifest WHERE img_path IS NOT NULL
)
SELECT image_uri,
    CASE WHEN count(length) = 0 THEN 'missing' WHEN count(source) = 0 THEN 'orphan'
         WHEN count(DISTINCT source) > 1 THEN 'shared' ELSE 'ok' END AS status,
    count(source) AS manifest_rows, count(DISTINCT source) AS source_count, max(length) AS length
FROM mentions GROUP BY image_uri
"""


def frame_counts_per_video(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count manifest rows and distinct images per video to detect duplicates from reruns."""
    return manifest_audits.count_frames_per_video(
        read_table(spark, data_dir, "frame_manifest")
    )


FRAME_COUNTS_PER_VIDEO_SQL = f"""
SELECT path, count(*) AS row_count, count(DISTINCT {sql.IMAGE_URI}) AS image_count,
    min(recorded_at) AS first_recorded_at, max(recorded_at) AS last_recorded_at
FROM frame_manifest GROUP BY path
"""


def frame_number_gaps(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find frame number ranges missing from each video's manifest because of failed writes."""
    return manifest_audits.find_frame_gaps(
        read_table(spark, data_dir, "frame_manifest")
    )


FRAME_NUMBER_GAPS_SQL = r"""
WITH numbers AS (
    SELECT path, TRY_CAST(regexp_extract(img_path, '_frame_([0-9]{1,9})\.jpg$', 1) AS INT) AS n
    FROM frame_manifest WHERE n IS NOT NULL
)
SELECT path, lag(n, 1, -1) OVER (PARTITION BY path ORDER BY n) + 1 AS first_missing,
    n - 1 AS last_missing, n - first_missing AS missing_count
FROM numbers QUALIFY missing_count > 0
"""


def extraction_backlog(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return archive videos that were never extracted or were modified after extraction."""
    return manifest_audits.find_videos_to_extract(
        read_table(spark, data_dir, "video_catalog").filter(
            is_input_file(*VIDEO_EXTENSIONS)
        ),
        read_table(spark, data_dir, "frame_manifest"),
    )


EXTRACTION_BACKLOG_SQL = f"""
WITH videos AS (
    SELECT *, (
        SELECT max(m.modificationTime) FROM frame_manifest m
        WHERE m.path = c.path AND m.img_path IS NOT NULL) AS extracted_version
    FROM video_catalog c WHERE {sql.IS_VISIBLE} AND {sql.IS_VIDEO}
)
SELECT *, if(extracted_version IS NULL, 'new', 'changed') AS reason
FROM videos WHERE extracted_version IS NULL OR modificationTime > extracted_version
"""


def stage_row_counts(
    spark: SparkSession, data_dir: str, folder: str = FRAME_FOLDER
) -> DataFrame:
    """Count rows at each pipeline stage, from videos to matched images directly in `folder`."""
    is_image = is_input_file(".jpg") & is_direct_child("path", folder)
    return manifest_audits.count_rows_per_stage(
        read_table(spark, data_dir, "video_catalog").filter(
            is_input_file(*VIDEO_EXTENSIONS)
        ),
        read_table(spark, data_dir, "frame_manifest"),
        read_table(spark, data_dir, "frame_images").filter(is_image),
    )


STAGE_ROW_COUNTS_SQL = f"""
WITH images AS (
    SELECT path AS uri FROM frame_images
    WHERE {sql.IS_VISIBLE} AND suffix(path, '.jpg') AND path = '{FRAME_FOLDER}' || {sql.FILE_NAME}
)
SELECT 'videos' AS stage, count(*) AS row_count
FROM video_catalog WHERE {sql.IS_VISIBLE} AND {sql.IS_VIDEO}
UNION ALL SELECT 'manifest', count(*) FROM frame_manifest
UNION ALL SELECT 'manifest_with_image', count(img_path) FROM frame_manifest
UNION ALL SELECT 'images', count(*) FROM images
UNION ALL SELECT 'matched', count(*) FROM images JOIN frame_manifest ON uri = {sql.IMAGE_URI}
"""


def expectation_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count passing and failing rows for each layer's quality rules on that layer's raw input."""
    return manifest_audits.build_rule_report(
        read_table(spark, data_dir, "video_arrivals"),
        read_table(spark, data_dir, "frame_manifest"),
        read_table(spark, data_dir, "frame_images"),
    )


EXPECTATION_REPORT_SQL = " UNION ALL ".join(
    f"""
    SELECT '{layer}' AS layer, '{rule}' AS expectation, count(*) FILTER ({predicate}) AS passed,
        count(*) - passed AS failed
    FROM {table}"""
    for layer, table, rule, predicate in [
        ("bronze", "video_arrivals", "valid_length", "length > 0"),
        ("bronze", "video_arrivals", "valid_generated_fields", "path IS NOT NULL"),
        ("silver", "frame_manifest", "valid_length", "length > 0"),
        ("silver", "frame_manifest", "valid_generated_fields", "path IS NOT NULL"),
        ("gold", "frame_images", "valid_length", "length > 0"),
        ("gold", "frame_images", "has_content", "content IS NOT NULL"),
        ("gold", "frame_images", "valid_generated_fields", "content IS NOT NULL"),
    ]
)


def expectation_flagged_rows(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Record each image's gold-layer rule violations and the failure count per rule."""
    location = output_dir or scratch_folder(spark, "flagged-images")
    table = CheckedTable(spark, location, LAYER_RULES["gold"], checked_only=["content"])
    return table.replace(with_content_hash(read_table(spark, data_dir, "frame_images")))

"""Audits that check video and image contents and file names for missing or corrupt footage."""

from collections.abc import Iterator

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from framemill.functions.images import has_jpeg_end_marker, has_jpeg_start_marker
from framemill.media.jpeg import read_image_size
from framemill.operators.contents import has_content
from framemill.operators.probe import probe_videos
from framemill.operators.rowwise import expand_rows
from framemill.operators.skew import max_before
from framemill.operators.slices import is_first_slice, slice_videos
from framemill.plans.lineage import parse_segment_names

# The end time in the last segment's file name may exceed the video duration by this much.
DURATION_TOLERANCE_S = 1

_COVERAGE_BLOCK_SECONDS = 4096


def find_unreadable_videos(videos: DataFrame) -> DataFrame:
    """Return the videos whose frames cannot be fully extracted, with the reason for each.

    `problem` is 'no_content', 'cannot_open', 'no_frames' or 'stops_early'.
    """
    size = F.octet_length("content") if has_content(videos) else F.col("length")
    slices = slice_videos(
        videos.withColumn("is_empty", F.zeroifnull(size) == 0), images=False
    )
    problem = (
        F.when(F.isnotnull("error") & F.col("is_empty"), "no_content")
        .when(F.isnotnull("error"), "cannot_open")
        .when(F.col("sample_count") == 0, "no_frames")
        .when(F.col("frame_count") < F.col("sample_count"), "stops_early")
    )
    partial_read_message = F.format_string(
        "%d of %d samples can be read", "frame_count", "sample_count"
    )
    return slices.filter(is_first_slice() & problem.isNotNull()).select(
        *videos.drop("content").columns,
        problem.alias("problem"),
        F.col("sample_count").try_cast("int"),
        "frame_count",
        F.coalesce("error", partial_read_message).alias("error"),
    )


def audit_clip_durations(clips: DataFrame) -> DataFrame:
    """Compare each segment's actual duration with the time range in its file name.

    `verdict` is 'unreadable', 'short', 'long' or 'ok'.
    """
    duration = F.col("duration_in_secs")
    expected_duration = F.col("end_s") - F.col("start_s")
    verdict = (
        F.when(duration.isNull(), "unreadable")
        .when(duration < expected_duration - DURATION_TOLERANCE_S, "short")
        .when(duration > expected_duration + DURATION_TOLERANCE_S, "long")
        .otherwise("ok")
    )
    return probe_videos(parse_segment_names(clips)).select(
        "path", expected_duration.alias("planned_s"), duration, verdict.alias("verdict")
    )


def audit_segment_coverage(clips: DataFrame) -> DataFrame:
    """Compute covered, missing and overlapping seconds per recording from segment file names.

    Ordered by start time, each segment adds only the seconds it covers past the latest prior end.
    """
    recording_keys = ["recording", "extension"]
    intervals = (
        parse_segment_names(clips.select("path"))
        .groupBy(*recording_keys, "start_s")
        .agg(
            F.count("*").alias("clip_count"),
            F.sum(F.col("end_s") - F.col("start_s")).alias("named_s"),
            F.max("end_s").alias("end_s"),
        )
        .withColumn("block", F.floor(F.col("start_s") / _COVERAGE_BLOCK_SECONDS))
    )
    added_seconds = F.greatest(
        F.col("end_s") - F.greatest("start_s", "max_before"), F.lit(0)
    )
    last_end = F.max("end_s").cast("bigint")
    covered_seconds = F.sum(added_seconds)
    return (
        max_before(intervals, "end_s", recording_keys, ["block"], ["start_s"])
        .groupBy(*recording_keys)
        .agg(
            F.sum("clip_count").alias("clip_count"),
            last_end.alias("last_end_s"),
            covered_seconds.alias("covered_s"),
            (last_end - covered_seconds).alias("gap_s"),
            (F.sum("named_s") - covered_seconds).alias("overlap_s"),
        )
    )


def audit_image_integrity(images: DataFrame) -> DataFrame:
    """Check that each image was fully written, and report the dimensions of valid images.

    `status` is 'no_content', 'empty', 'size_mismatch', 'not_jpeg', 'cut_short' or 'ok'.
    """
    size = F.octet_length("content")
    status = (
        F.when(size.isNull(), "no_content")
        .when(size == 0, "empty")
        .when(size != F.col("length"), "size_mismatch")
        .when(~has_jpeg_start_marker("content"), "not_jpeg")
        .when(~has_jpeg_end_marker("content"), "cut_short")
        .otherwise("ok")
    )

    def read_dimensions(image: bytes | None) -> Iterator[dict]:
        width, height = (image and read_image_size(image)) or (None, None)
        yield {"width": width, "height": height}

    status_df = images.select("path", status.alias("status"), "content")
    valid_content = F.when(F.col("status") == "ok", F.col("content"))
    return expand_rows(
        status_df,
        read_dimensions,
        [valid_content],
        "width int, height int",
        drop=["content"],
    )

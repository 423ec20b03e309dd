"""Stage two: extract video frames to image files or directly to a table."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from framemill import settings
from framemill.functions.hashes import content_hash
from framemill.functions.names import frame_name, output_path
from framemill.media.tools import Codec, Cutter, Prober
from framemill.operators.balance import repartition_by_bytes
from framemill.operators.contents import with_video_id
from framemill.operators.frames import read_frames, require_readable, write_frames
from framemill.operators.plugins import read_frames_with
from framemill.plans.split import outdated_segments, split_videos
from framemill.sinks.outputs import Outcome, OutputTable
from framemill.sources.folders import scan_folder
from framemill.storage.locations import qualify_location
from framemill.storage.scratch import scratch_scope

IMAGE_FOLDER = "images"

_VIDEO_COLUMNS = ["path", "modificationTime", "length"]

_RETIRED_SCHEMA = """
    path string, modificationTime timestamp, frame_index int, image_length bigint,
    output_paths string
"""

# Approximate size of one image's name and path in the output arrays.
_LISTED_IMAGE_BYTES = 256


@scratch_scope()
def extract_folder(
    spark: SparkSession,
    input_dir: str,
    output_dir: str,
    image_format: str = settings.DEFAULT_IMAGE_FORMAT,
    extension: str = settings.DEFAULT_VIDEO_EXTENSION,
    fail_on_unreadable: bool = False,
    codec: Codec | None = None,
) -> Outcome:
    """Extract frames from the videos under `input_dir`, recursively. See `extract_frames`.

    Segment files superseded by a later split are skipped, and their frames are removed from the
    frame manifest.
    """
    settings.check_image_format(image_format)
    settings.check_video_extension(extension)
    clips = scan_folder(spark, input_dir, extension)
    affected_paths = None
    if (outdated_paths := outdated_segments(spark, input_dir)) is not None:
        affected_paths = clips.select("path").union(outdated_paths)
        clips = clips.join(outdated_paths, "path", "left_anti")
    frame_log = build_frame_log(
        clips, output_dir, image_format, fail_on_unreadable, codec
    )
    return frame_manifest(spark, output_dir).upsert(frame_log, affected_paths)


@scratch_scope()
def extract_frames(
    clips: DataFrame,
    output_dir: str,
    image_format: str = settings.DEFAULT_IMAGE_FORMAT,
    fail_on_unreadable: bool = False,
    codec: Codec | None = None,
    hash_clips: bool = True,
) -> Outcome:
    """Write each frame to a file under `<output_dir>/images` and upsert it into the manifest.

    Existing files are kept, so rerunning resumes an interrupted job. Failed writes are recorded in
    `problems`, as are unreadable clips unless `fail_on_unreadable` is set. Without a `codec`, clips
    must be Motion JPEG, and frames are written without re-encoding.

    Clips without a `content_hash` column are hashed, which requires a full read of each clip. Set
    `hash_clips=False` for unsplit recordings to skip hashing and leave the column null.
    """
    frame_log = build_frame_log(
        clips, output_dir, image_format, fail_on_unreadable, codec, hash_clips
    )
    return frame_manifest(clips.sparkSession, output_dir).upsert(frame_log)


def build_frame_log(
    clips: DataFrame,
    output_dir: str,
    image_format: str = settings.DEFAULT_IMAGE_FORMAT,
    fail_on_unreadable: bool = False,
    codec: Codec | None = None,
    hash_clips: bool = True,
) -> DataFrame:
    """Build the log rows for `extract_frames`. Evaluating the result writes the image files."""
    settings.check_image_format(image_format)
    frames = _read_frames(
        clips, codec, hashed=hash_clips and "content_hash" not in clips.columns
    )
    if fail_on_unreadable:
        frames = require_readable(frames)
    if "content_hash" not in frames.columns:
        frames = frames.withColumn("content_hash", F.lit(None).cast("string"))
    return (
        write_frames(frames, f"{output_dir}/{IMAGE_FOLDER}", image_format)
        .withColumn("output_paths", F.concat(F.lit(f"{IMAGE_FOLDER}/"), "rel_path"))
        .withColumnRenamed("file_length", "image_length")
        .drop("rel_path")
    )


@scratch_scope()
def split_and_extract(
    videos: DataFrame,
    output_dir: str,
    seconds: int = settings.DEFAULT_SEGMENT_SECONDS,
    cutter: Cutter | None = None,
    codec: Codec | None = None,
    prober: Prober | None = None,
) -> Outcome:
    """Split videos and extract frames, adding `source_path`, `start_s` and `end_s` to each row.

    Extraction reads the segment files recorded by the split stage, which avoids listing the output
    directory. Frames from superseded segments are removed from the frame manifest. The result
    includes errors from both stages.
    """
    spark = videos.sparkSession
    output_dir = qualify_location(spark, output_dir)
    split_result = split_videos(videos, output_dir, seconds, cutter, prober)

    segment_path = F.concat(F.lit(f"{output_dir}/"), "output_paths").alias("path")
    lineage_cols = [F.col("path").alias("source_path"), "start_s", "end_s"]
    segments = split_result.rows.select(
        segment_path,
        "modificationTime",
        F.col("file_length").alias("length"),
        *lineage_cols,
    )
    outdated_paths = outdated_segments(spark, output_dir)
    affected_paths = (
        None
        if outdated_paths is None
        else segments.select("path").union(outdated_paths)
    )

    frame_log = build_frame_log(segments, output_dir, codec=codec)
    extract_result = frame_manifest(spark, output_dir).upsert(frame_log, affected_paths)
    split_errors = split_result.problems.select(*_VIDEO_COLUMNS, *lineage_cols, "error")
    return Outcome(
        extract_result.log.unionByName(split_errors, allowMissingColumns=True),
        "output_paths",
    )


def extract_frame_lists(videos: DataFrame, output_dir: str) -> DataFrame:
    """Extract frames and return one row per video with arrays of its image names and paths.

    `file_names` and `img_path` (relative to the image directory) are in frame order. Both are empty
    for videos with no frames and null for unreadable videos. The arrays are generated from each
    video's frame count to avoid collecting all rows of a long video in one task.
    """
    frame_log = extract_frames(videos, output_dir, hash_clips=False).log
    has_error = F.col("error").isNotNull()
    is_frame = F.col("frame_index").isNotNull()
    version_cols = [
        name for name in (*_VIDEO_COLUMNS, "arrival_id") if name in frame_log.columns
    ]
    video_stats = frame_log.groupBy(*version_cols).agg(
        F.count("frame_index").alias("frame_count"),
        F.collect_list(F.when(has_error, F.col("frame_index"))).alias("unwritten"),
        F.bool_and(is_frame | ~has_error).alias("opens"),
    )
    partitioned_stats = repartition_by_bytes(
        video_stats, F.col("frame_count") * _LISTED_IMAGE_BYTES, *version_cols
    )

    frame_indices = F.slice(
        F.sequence(F.lit(0), "frame_count"), 1, F.col("frame_count")
    )
    img_path = F.zip_with(
        "indexes", "file_names", lambda n, name: output_path("video_id", n, name)
    )
    return (
        with_video_id(partitioned_stats)
        .withColumn(
            "indexes",
            F.when(F.col("opens"), F.array_except(frame_indices, "unwritten")),
        )
        .withColumn(
            "file_names", F.transform("indexes", lambda n: frame_name("path", n))
        )
        .select(*_VIDEO_COLUMNS, "file_names", img_path.alias("img_path"))
    )


@scratch_scope()
def extract_to_table(
    videos: DataFrame, location: str, codec: Codec | None = None
) -> Outcome:
    """Overwrite the table at `location` with the videos' frames, without writing image files."""
    return frame_table(videos.sparkSession, location).replace(
        build_frame_table_rows(videos, codec)
    )


def build_frame_table_rows(videos: DataFrame, codec: Codec | None = None) -> DataFrame:
    """Return the rows from `read_frames` with `image_length` and `image_hash` added."""
    metadata_cols = {
        "image_length": F.octet_length("image").cast("bigint"),
        "image_hash": content_hash("image"),
    }
    return _read_frames(videos, codec).drop("video_id").withColumns(metadata_cols)


def frame_table(spark: SparkSession, location: str) -> OutputTable:
    """Return the frame table at `location`, which stores image bytes inline."""
    return OutputTable(spark, location, "frame_index")


def frame_manifest(spark: SparkSession, output_dir: str) -> OutputTable:
    """Return the manifest table that tracks the image files in `output_dir`."""
    return OutputTable(
        spark, f"{output_dir}/_manifests/frames", "output_paths", _RETIRED_SCHEMA
    )


def find_outdated_images(spark: SparkSession, output_dir: str) -> DataFrame:
    """Return the image files of superseded or excluded videos, for retention cleanup.

    Reads the manifest because the directory may contain too many files to list.
    """
    return frame_manifest(spark, output_dir).outdated()


def _read_frames(
    videos: DataFrame, codec: Codec | None, hashed: bool = False
) -> DataFrame:
    if codec is None:
        return read_frames(videos, hashed).drop("frame_count")
    return read_frames_with(codec, videos, hashed)

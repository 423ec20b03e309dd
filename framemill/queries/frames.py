"""Frame extraction queries for clips and raw videos."""

from pyspark.sql import DataFrame, SparkSession

from framemill.media.tools import Codec
from framemill.plans import extract
from framemill.settings import VIDEO_EXTENSIONS
from framemill.sources.store import is_input_file, read_table
from framemill.storage.scratch import scratch_folder

_CLIP_COLUMNS = ["path", "modificationTime", "length", "content_hash"]
_IMAGE_COLUMNS = ["frame_index", "file_name", "image_length", "output_paths"]


def extract_frames(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Write every frame of the .mp4 clips as a JPEG file, and return the frame manifest."""
    clips = read_table(spark, data_dir, "video_clips").filter(is_input_file(".mp4"))
    result = extract.extract_frames(
        clips, output_dir or scratch_folder(spark, "extract")
    )
    return result.rows.select(*_CLIP_COLUMNS, *_IMAGE_COLUMNS)


def extract_frames_any_codec(
    spark: SparkSession, data_dir: str, output_dir: str | None = None, *, codec: Codec
) -> DataFrame:
    """Decode every frame of all clips with a pluggable `codec`, and write each as a new JPEG."""
    clips = read_table(spark, data_dir, "video_clips").filter(
        is_input_file(*VIDEO_EXTENSIONS)
    )
    output_dir = output_dir or scratch_folder(spark, "extract")
    result = extract.extract_frames(clips, output_dir, codec=codec)
    return result.rows.select(*_CLIP_COLUMNS, *_IMAGE_COLUMNS)


def split_then_extract_frames(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Split the raw .mov videos into 10-second segments, then write their frames as images."""
    videos = read_table(spark, data_dir, "raw_videos").filter(is_input_file(".mov"))
    output_dir = output_dir or scratch_folder(spark, "both-stages")
    return extract.split_and_extract(videos, output_dir, seconds=10).rows.select(
        "source_path", "start_s", "end_s", "frame_index", "file_name", "image_hash"
    )


def frame_paths_per_video(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Extract frames from the unsplit .mp4 videos, and list each video's image files."""
    videos = read_table(spark, data_dir, "raw_videos").filter(is_input_file(".mp4"))
    return extract.extract_frame_lists(
        videos, output_dir or scratch_folder(spark, "extract")
    )


def frames_to_table(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Write every frame of the raw videos to a table, and return the frame metadata."""
    videos = read_table(spark, data_dir, "raw_videos").filter(
        is_input_file(*VIDEO_EXTENSIONS)
    )
    result = extract.extract_to_table(
        videos, output_dir or scratch_folder(spark, "frames")
    )
    return result.rows.select(
        "path", "frame_index", "time_s", "image_length", "image_hash"
    )

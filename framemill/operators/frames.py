"""Explode videos into one row per frame, and write frames as image files."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from framemill.functions.hashes import content_hash
from framemill.functions.names import frame_name, output_path
from framemill.operators.slices import slice_videos
from framemill.settings import DEFAULT_IMAGE_FORMAT
from framemill.sinks.files import write_files


def read_frames(videos: DataFrame, hashed: bool = False) -> DataFrame:
    """Return one row per frame of each Motion-JPEG video, dropping the video's `content`.

    Adds the video's `video_id`, `frame_count` and, if `hashed`, `content_hash`, and the frame's
    `frame_index`, `time_s` and `image`. A video without frames produces one row with a null
    `frame_index`, and with `error` set if the video failed to open.
    """
    slices = slice_videos(videos, hashed=hashed)
    return slices.select(
        "*", F.posexplode_outer("images").alias("position", "image")
    ).select(
        *videos.drop("content").columns,
        *(["content_hash"] if hashed else []),
        "video_id",
        "frame_count",
        (F.col("first_index") + F.col("position")).alias("frame_index"),
        (F.get("ticks", "position") / F.col("timescale")).alias("time_s"),
        "image",
        "error",
    )


def write_frames(
    frames: DataFrame, folder: str, image_format: str = DEFAULT_IMAGE_FORMAT
) -> DataFrame:
    """Write each frame's `image` as a file under `folder`.

    Adds `file_name`, `rel_path`, `image_hash` and the columns of `make_files`; drops the bytes.
    """
    file_name = frame_name("path", "frame_index", image_format)
    output_df = frames.withColumns(
        {
            "file_name": file_name,
            "rel_path": output_path("video_id", F.col("frame_index"), file_name),
            "image_hash": content_hash("image"),
        }
    )
    return write_files(output_df.drop("video_id"), folder, "image")


def require_readable(frames: DataFrame) -> DataFrame:
    """Fail the job if a video can't be opened, including its path in the error message."""
    message = F.concat(F.lit("cannot open "), "path", F.lit(": "), "error")
    return frames.filter(F.assert_true(F.col("error").isNull(), message).isNull())

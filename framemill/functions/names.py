"""Build and parse file names and output paths for segments and frames."""

import re

from pyspark.sql import Column
from pyspark.sql import functions as F

from framemill.functions.paths import extension, stem
from framemill.settings import DEFAULT_IMAGE_FORMAT, VIDEO_EXTENSIONS

# Storage systems slow down or reject writes when a single folder holds millions of files.
NUMBERS_PER_FOLDER = 10_000

_VIDEO_EXTENSION_PATTERN = "|".join(map(re.escape, VIDEO_EXTENSIONS))
_SEGMENT_SUFFIX_PATTERN = (
    rf"_([0-9]{{1,9}})s_to_([0-9]{{1,9}})s({_VIDEO_EXTENSION_PATTERN})\z"
)
_FRAME_SUFFIX_PATTERN = rf"_frame_([0-9]{{1,9}}){re.escape(DEFAULT_IMAGE_FORMAT)}\z"


def segment_name(
    path: Column | str, start_s: Column | str, end_s: Column | str
) -> Column:
    """Return `<stem>_<start>s_to_<end>s<extension>`, or null if either bound is null."""
    return F.concat(
        stem(path),
        F.lit("_"),
        start_s,
        F.lit("s_to_"),
        end_s,
        F.lit("s"),
        extension(path),
    )


def frame_name(
    path: Column | str,
    frame_index: Column | str,
    image_format: str = DEFAULT_IMAGE_FORMAT,
) -> Column:
    """Return `<stem>_frame_<index><format>`, or null if the index is null."""
    return F.concat(stem(path), F.lit("_frame_"), frame_index, F.lit(image_format))


def video_id(
    path: Column, modified_at: Column, length: Column, arrival_id: Column
) -> Column:
    """Return a 128-bit hex ID for a specific version of a video.

    Outputs are stored under this ID, so videos with the same name never overwrite each other's
    files, and stale files from an older version are never mistaken for completed output.
    """
    version = F.to_json(
        F.array(F.unix_micros(modified_at), length, arrival_id.cast("bigint"))
    )
    return F.left(F.sha2(F.concat(version, path), 256), F.lit(32))


def output_path(
    video_id_col: Column | str, position: Column, name: Column | str
) -> Column:
    """Return the path of a video's output file `name`, relative to the output folder.

    `position` is the frame index or start second, used to shard a long video across folders.
    """
    folder = F.concat(video_id_col, F.lit("-"), F.floor(position / NUMBERS_PER_FOLDER))
    return F.concat(
        F.left(video_id_col, F.lit(2)), F.lit("/"), folder, F.lit("/"), name
    )


def parse_segment_name(path: Column | str) -> dict[str, Column]:
    """Parse a segment path into `recording`, `start_s`, `end_s` and `extension` columns.

    `recording` is everything before the time range, including the folder. All four are null if the
    path doesn't match the segment naming pattern.
    """

    def extract_group(index: int) -> Column:
        return F.nullif(
            F.regexp_extract(path, _SEGMENT_SUFFIX_PATTERN, index), F.lit("")
        )

    return {
        "recording": F.left(path, F.length(path) - F.length(extract_group(0))),
        "start_s": extract_group(1).cast("int"),
        "end_s": extract_group(2).cast("int"),
        "extension": extract_group(3),
    }


def parse_frame_index(path: Column | str) -> Column:
    """Return the frame index from a path, or null if it doesn't match the frame naming pattern."""
    return F.regexp_extract(path, _FRAME_SUFFIX_PATTERN, 1).try_cast("int")

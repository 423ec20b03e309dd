"""Divide videos into slices: short frame ranges that Spark can distribute across tasks.

Splitting and frame extraction both use slices, so a single long video can be processed in parallel.

A video's frames are the samples before the first one that is not a complete JPEG within the file.
Inline videos and small files are validated during slicing. For large files, only the header is read
up front: slices hold byte ranges instead of images, tasks validate the ranges in parallel, and the
index of the first corrupt sample is joined back. Large file contents are never shuffled. A file
that is modified or deleted between these steps yields an error row, like an unreadable small file.
"""

import hashlib
import itertools
from collections.abc import Iterator, Sequence
from functools import partial

import numpy as np
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from framemill.functions.spans import MAX_SECONDS, TOO_LONG_ERROR
from framemill.media.container import (
    Header,
    UnreadableVideoError,
    count_complete_images,
    read_motion_jpeg_header,
    iter_complete_images,
)
from framemill.operators.balance import (
    core_count,
    repartition_round_robin,
    saturates_cluster,
    repartition_by_bytes,
    sum_work_bytes,
)
from framemill.operators.contents import has_content, with_content_hash, with_video_id
from framemill.operators.probe import OPEN_ERRORS
from framemill.operators.rowwise import format_error, expand_rows
from framemill.operators.skew import join_lookup
from framemill.storage.files import (
    BULK_READ_BYTES,
    UNAVAILABLE,
    FileBytes,
    open_bytes,
    read_bytes,
    seeks_cheaply,
    stamp,
)
from framemill.storage.scratch import materialize

LARGE_FILE_BYTES = 128 << 20
SLICE_BYTES = 16 << 20
SLICE_FRAMES = 256

SLICE_SCHEMA = """
    duration_in_secs double, sample_count bigint, frame_count int, timescale bigint, style binary,
    slice_number int, first_index int, slice_bytes bigint, ticks array<bigint>,
    images array<binary>, offsets array<bigint>, sizes array<bigint>, error string
"""

# Typical header size as a fraction of the video file size.
_HEADER_SHARE = 0.001

_LAST_FRAME_INDEX = 2**31 - 1


class VideoChangedError(UnreadableVideoError):
    def __init__(self) -> None:
        super().__init__("the video changed while it was being read")


def slice_videos(
    videos: DataFrame,
    seconds: int | None = None,
    images: bool = True,
    hashed: bool = False,
) -> DataFrame:
    """Return one row per slice (at least one per video), with all input columns except `content`.

    If `seconds` is set, slice n starts at n * seconds and may be empty. Otherwise, slices are
    limited by frame count and byte size.

    `duration_in_secs`, `sample_count`, `frame_count` and, if `hashed`, `content_hash` describe the
    whole video. A slice's frames start at `first_index`, with presentation timestamps of
    `ticks` / `timescale`. Frame bytes are in the `images` column unless `images` is False.
    Time-based slices of large files can be arbitrarily large, so they hold only the frames'
    `offsets` and `sizes`, for use with `read_ranges`. An unreadable video produces a single row
    with `error` set.
    """
    slice_func = _slice_rows if has_content(videos) else _slice_files
    return slice_func(with_video_id(videos), seconds, images, hashed)


def is_first_slice() -> Column:
    """Return a predicate that matches exactly one row per video, including unreadable videos."""
    return F.coalesce("slice_number", F.lit(0)) == 0


def read_ranges(
    path: str, offsets: Sequence[int], sizes: Sequence[int]
) -> Iterator[bytes]:
    """Yield the images stored at a slice's byte ranges."""
    remaining = len(sizes)
    with open_bytes(path, _read_ahead_bytes(sizes)) as video:
        for image in iter_complete_images(video, offsets, sizes):
            remaining -= 1
            yield image
    if remaining:
        raise VideoChangedError


def _slice_rows(
    videos: DataFrame, seconds: int | None, images: bool, hashed: bool
) -> DataFrame:
    def build_slices(df: DataFrame) -> DataFrame:
        slice_func = partial(_slice_content, seconds=seconds, keep_images=images)
        df = with_content_hash(df) if hashed else df
        return expand_rows(
            df, slice_func, ["content"], SLICE_SCHEMA, drop=["content"], views=True
        )

    if not images:
        return build_slices(videos)
    if not saturates_cluster(videos):
        return repartition_round_robin(
            build_slices(videos), core_count(videos), "video_id", piece="slice_number"
        )

    # Shuffle only the large videos. Predicate pushdown skips row groups that contain none.
    is_large = F.col("length") > LARGE_FILE_BYTES
    large_videos = videos.filter(is_large)
    small_videos = videos.filter(~is_large | F.isnull("length"))
    if not videos.isStreaming and large_videos.isEmpty():
        return build_slices(videos)
    return build_slices(small_videos).union(
        build_slices(large_videos).repartition("video_id", "slice_number")
    )


def _slice_files(
    videos: DataFrame, seconds: int | None, images: bool, hashed: bool
) -> DataFrame:
    listing = materialize(videos, "listing")
    # For small inputs, treat a file as large if it exceeds the average workload per core.
    bytes_per_core = sum_work_bytes(listing, F.col("length")) // core_count(listing)
    size_threshold = min(LARGE_FILE_BYTES, max(bytes_per_core, BULK_READ_BYTES))
    is_small = F.coalesce(F.col("length").between(1, size_threshold), F.lit(False))
    small_files = listing.filter(is_small)
    large_files = listing.filter(~is_small)
    slices = expand_rows(
        repartition_by_bytes(small_files, F.col("length"), "video_id"),
        partial(_slice_small_file, seconds=seconds, keep_images=images, hashed=hashed),
        ["path"],
        SLICE_SCHEMA + (", content_hash string" if hashed else ""),
    )
    if large_files.isEmpty():
        return slices

    ranges = _slice_large_files(
        with_content_hash(large_files) if hashed else large_files, seconds
    )
    if images and not seconds:
        input_cols = ["path", "offsets", "sizes", "error"]
        ranges = expand_rows(
            ranges, _fetch_images, input_cols, "images array<binary>, error string"
        )
    return slices.unionByName(ranges)


def _slice_large_files(listing: DataFrame, seconds: int | None) -> DataFrame:
    partitioned_files = repartition_by_bytes(
        materialize(listing, "listing"), F.col("length") * _HEADER_SHARE, "video_id"
    )
    slice_func = partial(_slice_header, seconds=seconds)
    slices = expand_rows(
        partitioned_files, slice_func, ["path"], f"{SLICE_SCHEMA}, stamp array<bigint>"
    )
    slices = materialize(slices, "slices")

    frame_count = F.least("frame_count", "broken_index")
    remaining_frames = F.greatest(frame_count - F.col("first_index"), F.lit(0))
    is_readable = F.isnull("read_error")
    slice_cols = StructType.fromDDL(SLICE_SCHEMA).names
    trimmed_slices = (
        join_lookup(slices, _find_first_corrupt_samples(slices), "video_id", "left")
        .withColumns(
            {
                name: F.slice(name, 1, remaining_frames)
                for name in ("ticks", "offsets", "sizes")
            }
        )
        .withColumn("frame_count", frame_count)
        .filter(is_readable | is_first_slice())
        .withColumns({name: F.when(is_readable, F.col(name)) for name in slice_cols})
        .withColumn("error", F.coalesce("error", "read_error"))
        .drop("broken_index", "read_error", "stamp")
    )
    if not seconds:
        trimmed_slices = trimmed_slices.filter(
            (F.array_size("ticks") > 0) | is_first_slice()
        )
    return _repartition_ranges(trimmed_slices)


def _find_first_corrupt_samples(slices: DataFrame) -> DataFrame:
    """Return `video_id` and the first `broken_index` or a `read_error` for each invalid video."""
    ranges = _repartition_ranges(slices.filter(F.array_size("sizes") > 0))
    input_cols = ["path", "stamp", "first_index", "offsets", "sizes"]
    output_ddl = "broken_index int, read_error string"
    failures = expand_rows(
        ranges.select("video_id", *input_cols),
        _find_corrupt_sample,
        input_cols,
        output_ddl,
        input_cols,
    )
    agg_exprs = (F.min(name).alias(name) for name in ("broken_index", "read_error"))
    return materialize(failures.groupBy("video_id").agg(*agg_exprs), "stops")


def _repartition_ranges(slices: DataFrame) -> DataFrame:
    return repartition_by_bytes(
        slices, F.col("slice_bytes"), "video_id", piece="slice_number"
    )


def _slice_content(
    content: bytes | memoryview | None, seconds: int | None, keep_images: bool
) -> Iterator[dict]:
    try:
        header = _read_sliceable_header(content, seconds)
    except UnreadableVideoError as error:
        yield {"error": format_error(error)}
        return
    ticks, offsets, sizes = header.samples()
    frame_count = count_complete_images(content, offsets.tolist(), sizes.tolist())
    for frame_range, row in _iter_slices(
        header, ticks[:frame_count], sizes[:frame_count], seconds
    ):
        images = iter_complete_images(
            content, offsets[frame_range].tolist(), sizes[frame_range].tolist()
        )
        yield row | {"images": list(images)} if keep_images else row


def _slice_small_file(
    path: str, seconds: int | None, keep_images: bool, hashed: bool
) -> Iterator[dict]:
    try:
        content = read_bytes(path)
    except UNAVAILABLE as error:
        yield {"error": format_error(error)}
        return
    video_metadata = (
        {"content_hash": hashlib.sha512(content).hexdigest()} if hashed else {}
    )
    for row in _slice_content(content, seconds, keep_images):
        yield video_metadata | row


def _slice_header(path: str, seconds: int | None) -> Iterator[dict]:
    try:
        file_version = {"stamp": list(stamp(path))}
        with open_bytes(path) as video:
            header = _read_sliceable_header(video, seconds)
    except OPEN_ERRORS as error:
        yield {"error": format_error(error)}
        return
    ticks, offsets, sizes = header.samples()
    for frame_range, row in _iter_slices(header, ticks, sizes, seconds):
        byte_ranges = {
            "offsets": offsets[frame_range].tolist(),
            "sizes": sizes[frame_range].tolist(),
        }
        yield row | file_version | byte_ranges


def _read_sliceable_header(
    video: bytes | FileBytes | None, seconds: int | None
) -> Header:
    """Read the header, raising if frame indices or segment times would overflow their columns."""
    header = read_motion_jpeg_header(video)
    if seconds and round(header.duration + 0.5) > MAX_SECONDS:
        raise UnreadableVideoError(TOO_LONG_ERROR)
    if min(header.sample_count, header.file_size) > _LAST_FRAME_INDEX:
        raise UnreadableVideoError(
            f"frames can't be numbered beyond {_LAST_FRAME_INDEX}"
        )
    return header


def _iter_slices(
    header: Header, ticks: np.ndarray, sizes: np.ndarray, seconds: int | None
) -> Iterator[tuple[slice, dict]]:
    """Yield the frame range and metadata row for each slice of a video."""
    if seconds:
        boundary_indices = range(int(header.duration // seconds) + 2)
        bounds = (
            int(ticks.searchsorted(n * seconds * header.timescale))
            for n in boundary_indices
        )
    else:
        step = max(1, min(SLICE_FRAMES, SLICE_BYTES // int(sizes.max(initial=1))))
        bounds = [0, *range(step, len(ticks), step), len(ticks)]
    video_metadata = {
        "duration_in_secs": header.duration,
        "sample_count": header.sample_count,
        "frame_count": len(ticks),
        "timescale": header.timescale,
        "style": header.style,
    }
    for slice_number, (start, end) in enumerate(itertools.pairwise(bounds)):
        slice_metadata = {
            "slice_number": slice_number,
            "first_index": start,
            "slice_bytes": int(sizes[start:end].sum()),
            "ticks": ticks[start:end].tolist(),
        }
        yield slice(start, end), video_metadata | slice_metadata


def _find_corrupt_sample(
    path: str,
    indexed_stamp: list[int],
    first_index: int,
    offsets: list[int],
    sizes: list[int],
) -> Iterator[dict]:
    try:
        with open_bytes(
            path, 0 if seeks_cheaply(path) else _read_ahead_bytes(sizes)
        ) as video:
            valid_count = count_complete_images(video, offsets, sizes)
        if valid_count < len(sizes):
            if list(stamp(path)) != indexed_stamp:
                raise VideoChangedError
            yield {"broken_index": first_index + valid_count}
    except OPEN_ERRORS as error:
        yield {"read_error": format_error(error)}


def _fetch_images(
    path: str,
    offsets: list[int] | None,
    sizes: list[int] | None,
    earlier_error: str | None,
) -> Iterator[dict]:
    try:
        images = list(read_ranges(path, offsets, sizes)) if offsets else None
    except OPEN_ERRORS as error:
        yield {"error": format_error(error)}
    else:
        yield {"images": images, "error": earlier_error}


def _read_ahead_bytes(sizes: Sequence[int]) -> int:
    return min(sum(sizes), BULK_READ_BYTES)

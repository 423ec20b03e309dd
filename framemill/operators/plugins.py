"""Cut and decode videos of any codec with user-supplied tools.

Spark splits each video into chunks and distributes them; each tool call handles a single chunk.
"""

import contextlib
import math
from collections.abc import Iterator
from itertools import islice

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from framemill.functions.names import output_path
from framemill.functions.paths import extension
from framemill.functions.spans import TOO_LONG_ERROR, planned_seconds
from framemill.media.tools import Codec, Cutter, Prober, ToolMissingError
from framemill.operators.balance import repartition_by_bytes, repartition_if_small
from framemill.operators.contents import has_content, with_content_hash, with_video_id
from framemill.operators.probe import count_samples, probe_videos
from framemill.operators.rowwise import format_error, expand_rows
from framemill.operators.segments import plan_segments
from framemill.operators.skew import join_lookup
from framemill.sinks.files import make_files, write_files
from framemill.storage.files import OUTAGES, mounted
from framemill.storage.locations import qualify_location
from framemill.storage.scratch import materialize, scratch_folder

# Long videos are decoded in chunks of this many frames, a little over two minutes at 30 fps.
# The decoder has to start each chunk from the preceding key frame.
FRAMES_PER_CHUNK = 4096


class ToolError(ValueError):
    """Raised when a tool fails on a single chunk of a video."""


def cut_segments_with(
    cutter: Cutter,
    videos: DataFrame,
    folder: str,
    seconds: int,
    prober: Prober | None = None,
) -> DataFrame:
    """Cut each video with `cutter`, which is called once per segment, on any executor.

    Durations come from `prober` if provided, otherwise from the headers. Returns the same columns
    as `write_segments`. `frame_count` is read from each segment's header and is null if that
    fails; `first_frame_s` is always null.
    """
    folder = qualify_location(videos.sparkSession, folder)
    duration = F.col("duration_in_secs")
    error = F.coalesce(
        "error", F.when(F.isnull(planned_seconds(duration)), TOO_LONG_ERROR)
    )
    probed_df = _probe_video_files(videos, prober).withColumn("error", error)
    probed_df = probed_df.withColumn(
        "duration_in_secs", F.when(F.isnull("error"), duration)
    )
    segments = plan_segments(probed_df, [seconds]).withColumns(
        {
            "first_frame_s": F.lit(None).cast("double"),
            "rel_path": output_path("video_id", F.col("start_s"), "file_name"),
        }
    )
    segment_bytes = F.col("length") / F.greatest(
        F.col("duration_in_secs") / seconds, F.lit(1)
    )
    segment_index = F.floor(F.col("start_s") / seconds)
    partitioned_df = repartition_by_bytes(
        segments, segment_bytes, "video_id", piece=segment_index
    )

    def cut_segment(target: str, source: str, start_s: int, end_s: int) -> None:
        with _wrap_tool_errors():
            cutter.cut(mounted(source), start_s, end_s, mounted(target))

    written_df = make_files(
        partitioned_df.sortWithinPartitions("video_id", "start_s"),
        folder,
        cut_segment,
        ["file", "start_s", "end_s"],
        drop=["file", "video_id", "sample_count", "segment_seconds"],
    )
    segment_path = F.when(F.isnull("error"), F.concat(F.lit(f"{folder}/"), "rel_path"))
    return count_samples(written_df, segment_path, "frame_count")


def read_frames_with(
    codec: Codec, videos: DataFrame, hashed: bool = False
) -> DataFrame:
    """Read frames like `read_frames`, calling `codec` once per chunk; `time_s` is null.

    Decoding stops at a video's first unreadable frame. If the codec raises there, or the header
    lists more frames, an extra row holds the `error`. The last chunk is unbounded, so no frames are
    lost if the header undercounts them or can't be read.
    """
    probed_df = _probe_video_files(with_content_hash(videos) if hashed else videos)
    is_long = F.zeroifnull("sample_count") > FRAMES_PER_CHUNK
    frames = _decode_frame_ranges(codec, probed_df.filter(~is_long))
    long_videos = probed_df.filter(is_long)
    if not long_videos.isEmpty():
        # Materialize the chunks, since each is valid only if all earlier chunks succeeded.
        decoded_df = materialize(
            _decode_frame_ranges(codec, long_videos), "stretches", "uncompressed"
        )
        errors_by_video = decoded_df.filter(F.isnotnull("error")).groupBy("video_id")
        first_errors = materialize(
            errors_by_video.agg(F.min("stretch").alias("last_stretch")), "stops"
        )
        within_cutoff = F.isnull("last_stretch") | (
            F.col("stretch") <= F.col("last_stretch")
        )
        filtered_df = join_lookup(decoded_df, first_errors, "video_id", "left").filter(
            within_cutoff
        )
        frames = frames.unionByName(filtered_df.drop("last_stretch"))
    return frames.drop("stretch")


def _decode_frame_ranges(codec: Codec, probed_df: DataFrame) -> DataFrame:
    def transcode(
        source: str | None, start: int, expected_count: int, limit: int | None
    ) -> Iterator[dict]:
        count = 0
        try:
            with _wrap_tool_errors():
                for pixels in islice(codec.decode(_local_path(source), start), limit):
                    yield {"frame_index": start + count, "image": codec.encode(pixels)}
                    count += 1
            if count < expected_count:
                raise ToolError(f"frame {start + count} can't be read")
        except ToolError as error:
            yield {"error": format_error(error)}
        else:
            if not count:
                yield {}

    num_chunks = F.greatest(F.ceil(F.col("sample_count") / FRAMES_PER_CHUNK), F.lit(1))
    chunks = probed_df.withColumn(
        "stretch", F.explode(F.sequence(F.lit(0), num_chunks - 1))
    )
    first_index = F.col("stretch") * FRAMES_PER_CHUNK
    expected_frames = F.least(
        F.zeroifnull("sample_count") - first_index, F.lit(FRAMES_PER_CHUNK)
    )
    return expand_rows(
        repartition_by_bytes(
            chunks, F.col("length") / num_chunks, "video_id", piece="stretch"
        ),
        transcode,
        [
            "file",
            first_index,
            expected_frames,
            F.when(F.col("stretch") < num_chunks - 1, FRAMES_PER_CHUNK),
        ],
        "frame_index int, time_s double, image binary, error string",
        drop=["file", "duration_in_secs", "sample_count"],
    )


def _probe_durations(prober: Prober, listing: DataFrame) -> DataFrame:
    def probe_duration(source: str | None) -> Iterator[dict]:
        try:
            with _wrap_tool_errors():
                duration = float(prober.duration(_local_path(source)))
            if not 0 <= duration < math.inf:
                raise ToolError(f"the prober gives a duration of {duration}")
        except ToolError as error:
            yield {"error": format_error(error)}
        else:
            yield {"duration_in_secs": duration}

    partitioned_df = repartition_by_bytes(
        materialize(listing, "listing"), F.col("length"), "video_id"
    )
    return expand_rows(
        partitioned_df,
        probe_duration,
        ["file"],
        "duration_in_secs double, error string",
    )


def _local_path(source: str | None) -> str:
    if source is None:
        raise ValueError("the video has no content")
    return mounted(source)


@contextlib.contextmanager
def _wrap_tool_errors() -> Iterator[None]:
    """Wrap tool exceptions in `ToolError`, except for missing dependencies and storage outages."""
    try:
        yield
    except (ToolMissingError, ImportError):
        raise
    except Exception as error:
        if isinstance(error, OSError) and error.errno in OUTAGES:
            raise
        raise ToolError(format_error(error)) from error


def _probe_video_files(videos: DataFrame, prober: Prober | None = None) -> DataFrame:
    """Probe the videos, adding `video_id` and a `file` path that a tool can open.

    Videos with inline `content` are first staged in the cluster's shared scratch folder.
    """
    videos = with_video_id(videos)
    if has_content(videos):
        listing = _stage_videos(videos)
    else:
        listing = videos.withColumn("file", F.col("path"))
    probed_df = (
        _probe_durations(prober, listing)
        if prober
        else probe_videos(listing, location="file")
    )
    return materialize(probed_df, "headers")


def _stage_videos(videos: DataFrame) -> DataFrame:
    staging_dir = scratch_folder(videos.sparkSession, "videos")
    rel_path = F.concat(
        F.left("video_id", F.lit(2)), F.lit("/"), "video_id", extension("path")
    )
    partitioned_df = repartition_if_small(videos, "video_id").withColumn(
        "rel_path", rel_path
    )
    staged_path = F.when(
        F.isnull("error"), F.concat(F.lit(f"{staging_dir}/"), "rel_path")
    )
    staged_df = write_files(partitioned_df, staging_dir).withColumn("file", staged_path)
    return staged_df.drop("rel_path", "action", "file_length")

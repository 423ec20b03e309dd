"""Read video metadata from container headers."""

from collections.abc import Iterator
from contextlib import nullcontext

from pyspark.sql import Column, DataFrame

from framemill.media.container import (
    FRAGMENTED_ERROR,
    UnreadableVideoError,
    read_header,
)
from framemill.operators.contents import has_content
from framemill.operators.rowwise import format_error, expand_rows
from framemill.session import io_threads
from framemill.storage.files import UNAVAILABLE, open_bytes

OPEN_ERRORS = (UnreadableVideoError, *UNAVAILABLE)

_PROBE_SCHEMA = "duration_in_secs double, sample_count bigint, error string"


def probe_videos(videos: DataFrame, location: str = "path") -> DataFrame:
    """Replace `content` with `duration_in_secs` and `sample_count`, or `error` if opening fails.

    Works for any codec. Without a `content` column, only the header is read from the file at
    `location`. Fragmented videos get both their header values and an `error`.
    """
    if has_content(videos):
        return expand_rows(videos, _probe, ["content"], _PROBE_SCHEMA, drop=["content"])
    threads = io_threads(videos.sparkSession)
    return expand_rows(videos, _probe, [location], _PROBE_SCHEMA, threads=threads)


def count_samples(df: DataFrame, location: Column, output_col: str) -> DataFrame:
    """Add the sample count of the video at each `location`, or null if it can't be determined."""

    def read_sample_count(path: str | None) -> Iterator[dict]:
        for result in _probe(path):
            yield {} if result["error"] else {output_col: result["sample_count"]}

    threads = io_threads(df.sparkSession)
    return expand_rows(
        df, read_sample_count, [location], f"{output_col} int", threads=threads
    )


def _probe(source: bytes | str | None) -> Iterator[dict]:
    try:
        with (
            open_bytes(source) if isinstance(source, str) else nullcontext(source)
        ) as video:
            header = read_header(video)
    except OPEN_ERRORS as error:
        yield {"error": format_error(error)}
    else:
        yield {
            "duration_in_secs": header.duration,
            "sample_count": header.sample_count,
            "error": FRAGMENTED_ERROR if header.is_fragmented else None,
        }

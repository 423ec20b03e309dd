"""Load and hash file contents.

Every operator accepts files in two forms. A DataFrame with a `content` column holds the bytes. One
without it is a file listing: tasks open each `path` directly, which works for files of any size.
"""

import hashlib
from collections.abc import Iterator

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from framemill.functions.hashes import content_hash
from framemill.functions.names import video_id
from framemill.operators.balance import repartition_by_bytes
from framemill.operators.rowwise import expand_rows
from framemill.session import io_threads
from framemill.storage import files


def has_content(df: DataFrame) -> bool:
    return "content" in df.columns


def with_video_id(videos: DataFrame) -> DataFrame:
    """Add `video_id`, derived from path, modification time, length and `arrival_id` if present."""
    arrival_id = F.col("arrival_id") if "arrival_id" in videos.columns else F.lit(None)
    version_cols = map(F.col, ["path", "modificationTime", "length"])
    return videos.withColumn("video_id", video_id(*version_cols, arrival_id))


def with_content(df: DataFrame) -> DataFrame:
    """Load each listed file's `content` and refresh its `length`, unless `content` already exists.

    Unlike a directory scan this makes no listing calls, so it scales to billions of images. Missing
    or inaccessible files get null content and length. Adds `modificationTime` from the file if the
    column is absent.
    """
    if has_content(df):
        return df

    has_mtime = "modificationTime" in df.columns

    def load_file(path: str) -> Iterator[dict]:
        try:
            content = files.read_bytes(path)
            metadata = (
                {} if has_mtime else {"modificationTime": files.stamp(path).modified_us}
            )
        except files.UNAVAILABLE:
            yield {}
        else:
            yield {"length": len(content), "content": content, **metadata}

    partitioned_df = (
        df if df.isStreaming else repartition_by_bytes(df, F.col("length"), *df.columns)
    )
    schema = "length bigint, content binary" + (
        "" if has_mtime else ", modificationTime timestamp"
    )
    return expand_rows(
        partitioned_df, load_file, ["path"], schema, threads=io_threads(df.sparkSession)
    )


def with_content_hash(df: DataFrame) -> DataFrame:
    """Add `content_hash`, which is null if the content is unavailable."""
    if has_content(df):
        return df.withColumn("content_hash", content_hash("content"))
    return hash_files(
        repartition_by_bytes(df, F.col("length"), "path"), F.col("path"), "content_hash"
    )


def hash_files(df: DataFrame, location: Column, output_col: str) -> DataFrame:
    """Add the hash of the file at each non-null `location`, reading it in chunks."""

    def hash_file(path: str | None) -> Iterator[dict]:
        yield {output_col: _file_hash(path) if path else None}

    return expand_rows(df, hash_file, [location], f"{output_col} string")


def _file_hash(path: str) -> str | None:
    digest = hashlib.sha512()
    try:
        for chunk in files.read_chunks(path):
            digest.update(chunk)
    except files.UNAVAILABLE:
        return None
    return digest.hexdigest()

"""Batch and streaming file sources for filesystem folders.

Skips empty files, files and subfolders whose names start with `_` or `.`, and files that are
deleted before a task reads them.
"""

import contextlib
from collections.abc import Iterator

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from framemill.functions.paths import (
    ensure_trailing_slash,
    is_hidden,
    is_under_folder,
    relative_path,
)
from framemill.operators import contents
from framemill.operators.balance import (
    TASK_BYTES,
    core_count,
    repartition_round_robin,
    estimate_size_bytes,
)
from framemill.operators.rowwise import expand_rows
from framemill.session import defaults, io_threads, listing_defaults
from framemill.sources.schemas import FILE_CONTENT, FILE_LISTING
from framemill.storage.files import is_mounted, list_files, stamp, stream_names
from framemill.storage.locations import (
    escape_glob,
    exists,
    qualify_location,
    stream_path,
)
from framemill.storage.scratch import materialize

# A file stream ignores files much older than the newest one it has seen, which would drop
# backfilled footage. This value effectively disables the age limit.
ANY_FILE_AGE = "1000000d"

# A listing-only task can handle far more files than a task that reads their content.
_LISTED_TASK_BYTES = 128 * TASK_BYTES

# Default maximum number of files per core in a micro-batch.
BATCH_FILES_PER_CORE = 10_000


def scan_folder(
    spark: SparkSession,
    folder: str,
    extension: str = "",
    recursive: bool = True,
    with_content: bool = False,
) -> DataFrame:
    """Return `path`, `modificationTime` and `length` for files whose names end with `extension`.

    Files are only opened if `with_content` is set, which adds a `content` column (up to 2 GiB).
    A recursive scan can't read a local file with a colon in its name; `contents.with_content` can.
    """
    folder = qualify_location(spark, folder)
    if not exists(spark, folder):
        raise FileNotFoundError(f"there is no folder {folder}")
    if not recursive:
        listing = materialize(_list_one_level(spark, folder, extension), "listing")
        return (
            contents.with_content(listing).filter("length > 0")
            if with_content
            else listing
        )

    reader = spark.read.format("binaryFile").options(**_listing_options(extension))
    with defaults(spark, listing_defaults(spark)):
        df = reader.load(escape_glob(folder))
    # Spark packs at most 32 files into a task, however small, and gives a large file its own task.
    num_partitions = estimate_size_bytes(df) // (
        TASK_BYTES if with_content else _LISTED_TASK_BYTES
    )
    files = _filter_visible(df, folder).coalesce(max(num_partitions, core_count(df)))
    return files if with_content else files.drop("content")


def stream_folder(
    spark: SparkSession,
    folder: str,
    extension: str = "",
    files_per_batch: int | None = None,
) -> DataFrame:
    """Stream a recursive folder listing, emitting each path once even if it is overwritten.

    Files must therefore appear atomically: write them elsewhere or to a hidden name, then rename.
    """
    folder = qualify_location(spark, folder)
    cores = spark.sparkContext.defaultParallelism
    files_per_batch = files_per_batch or cores * BATCH_FILES_PER_CORE
    reader = (
        spark.readStream.format("binaryFile")
        .schema(FILE_CONTENT)
        .options(
            maxFileAge=ANY_FILE_AGE,
            maxFilesPerTrigger=files_per_batch,
            **_listing_options(extension),
        )
    )
    df = reader.load(stream_path(spark, folder))
    return _filter_visible(df, folder).drop("content").coalesce(cores)


def list_children(listing: DataFrame, folder: str) -> DataFrame:
    """Return the files and subfolders directly under `folder`, given a recursive file listing."""
    rel_path = relative_path("path", folder)
    descendants = listing.filter(is_under_folder("path", folder))
    files = descendants.filter(~rel_path.contains("/")).select(
        rel_path.alias("name"), F.col("length").alias("size"), "modificationTime"
    )
    subfolders = (
        descendants.filter(rel_path.contains("/"))
        .select(F.concat(F.substring_index(rel_path, "/", 1), F.lit("/")).alias("name"))
        .distinct()
        .withColumn("size", F.lit(0))
    )
    return files.unionByName(subfolders, allowMissingColumns=True).select(
        F.concat(F.lit(ensure_trailing_slash(folder)), "name").alias("path"),
        "name",
        "size",
        "modificationTime",
        F.col("name").endswith("/").alias("is_folder"),
    )


def _list_one_level(spark: SparkSession, folder: str, extension: str) -> DataFrame:
    """List files non-recursively. Spark's built-in listing always descends into subfolders."""
    start = spark.range(1, numPartitions=1)
    listing = (_list_mounted if is_mounted(folder) else _list_remote)(
        start, folder, extension
    )
    return _filter_visible(listing.drop("id").filter("length > 0"), folder)


def _list_mounted(start: DataFrame, folder: str, extension: str) -> DataFrame:
    """Stream file names from one task in bounded batches, then stat the files on all cores."""

    def list_paths(folder: str) -> Iterator[dict]:
        for name in stream_names(folder):
            if name.endswith(extension):
                yield {"path": f"{folder}/{name}"}

    def stat_file(path: str) -> Iterator[dict]:
        with contextlib.suppress(FileNotFoundError):
            length, mtime = stamp(path)
            yield {"path": path, "modificationTime": mtime, "length": length}

    paths = expand_rows(start, list_paths, [F.lit(folder)], "path string")
    repartitioned = repartition_round_robin(paths, core_count(paths), "path")
    threads = io_threads(start.sparkSession)
    return expand_rows(
        repartitioned, stat_file, ["path"], FILE_LISTING, threads=threads
    )


def _list_remote(start: DataFrame, folder: str, extension: str) -> DataFrame:
    """List a remote folder in one task. Arrow only returns full listings, with sizes and mtimes."""

    def list_entries(folder: str) -> Iterator[dict]:
        for name, (length, mtime) in list_files(folder):
            if name.endswith(extension):
                yield {
                    "path": f"{folder}/{name}",
                    "modificationTime": mtime,
                    "length": length,
                }

    return expand_rows(start, list_entries, [F.lit(folder)], FILE_LISTING)


def _listing_options(extension: str) -> dict[str, str]:
    return {
        "pathGlobFilter": "*" + escape_glob(extension),
        "recursiveFileLookup": "true",
        "ignoreMissingFiles": "true",
    }


def _filter_visible(df: DataFrame, folder: str) -> DataFrame:
    # Spark's built-in filter misses some hidden names, such as `_metadata.mp4` and `_site=x`.
    return df.filter(~is_hidden(F.concat(F.lit("/"), relative_path("path", folder))))

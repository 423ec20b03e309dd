"""Spark session configuration used by the jobs, with defaults for unset keys."""

import contextlib
import tempfile
from collections.abc import Iterator, Mapping

from pyspark.sql import SparkSession

SHARED_FOLDER = "spark.checkpoint.dir"
IO_THREADS = "spark.framemill.ioThreads"

_CLUSTER_IO_THREADS = 16


def is_single_machine(spark: SparkSession) -> bool:
    return spark.sparkContext.master.partition("[")[0] == "local"


def shared_folder(spark: SparkSession) -> str:
    """Return the shared directory configured for intermediate results.

    The setting is required except in local mode, which falls back to the system temp directory.
    """
    if (
        folder := spark.conf.get(SHARED_FOLDER, None)
        or spark.sparkContext.getCheckpointDir()
    ):
        return folder
    if not is_single_machine(spark):
        raise ValueError(f"set {SHARED_FOLDER} to a folder that all executors share")
    return tempfile.gettempdir()


def io_threads(spark: SparkSession) -> int:
    """Return the number of threads each task uses to read or write small files.

    Shared storage has tens of milliseconds of latency, so a task processing images sequentially
    would mostly wait on I/O. Local disk latency is negligible, so threads only add overhead there.
    """
    default = 1 if is_single_machine(spark) else _CLUSTER_IO_THREADS
    return int(spark.conf.get(IO_THREADS, None) or default)


def listing_defaults(spark: SparkSession) -> dict[str, str]:
    """Return config for one listing task per core, not Spark's one per directory or new file."""
    num_cores = spark.sparkContext.defaultParallelism
    return {"spark.sql.sources.parallelPartitionDiscovery.parallelism": str(num_cores)}


@contextlib.contextmanager
def defaults(spark: SparkSession, settings: Mapping[str, str]) -> Iterator[None]:
    """Temporarily apply any `settings` that are not already set on the session."""
    unset_keys = [key for key in settings if spark.conf.get(key, None) is None]
    for key in unset_keys:
        spark.conf.set(key, settings[key])
    try:
        yield
    finally:
        for key in unset_keys:
            spark.conf.unset(key)

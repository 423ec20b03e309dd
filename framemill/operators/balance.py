"""Partitioning helpers that size tasks by workload.

Spark sizes tasks by input bytes, which is a poor estimate here: one row of a file listing can
represent gigabytes of video, and a small table of clips can require thousands of file writes.
"""

import math

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

TASK_BYTES = 128 << 20
TINY_BYTES = 4 << 20

# Above this limit tasks get larger instead: a shuffle into millions of tasks is mostly overhead.
MAX_TASKS = 100_000

# Opening a file costs about as much as reading this many bytes of it.
OPEN_COST_BYTES = 32 << 10


def estimate_size_bytes(df: DataFrame) -> int:
    """Return the size estimate that the optimizer uses for broadcasts, without running a job."""
    return int(df._jdf.queryExecution().optimizedPlan().stats().sizeInBytes())


def can_broadcast(df: DataFrame) -> bool:
    """Return whether `df` is within the session's broadcast join threshold."""
    threshold = (
        df.sparkSession._jsparkSession.sessionState()
        .conf()
        .autoBroadcastJoinThreshold()
    )
    return estimate_size_bytes(df) <= threshold


def core_count(df: DataFrame) -> int:
    return df.sparkSession.sparkContext.defaultParallelism


def saturates_cluster(df: DataFrame) -> bool:
    """Return whether `df` exceeds `TASK_BYTES` per core. Assumed true for streaming input."""
    return df.isStreaming or estimate_size_bytes(df) > core_count(df) * TASK_BYTES


def sum_work_bytes(df: DataFrame, work_bytes: Column) -> int:
    """Sum `work_bytes` plus the file open cost over rows that each represent a file or chunk."""
    return int(
        df.agg(F.sum(F.greatest(work_bytes, F.lit(0)) + OPEN_COST_BYTES)).first()[0]
        or 0
    )


def repartition_round_robin(
    df: DataFrame, num_partitions: int, *keys: str, piece: Column | str | None = None
) -> DataFrame:
    """Repartition by `keys`, assigning each key's rows to consecutive partitions by `piece` number.

    Hash partitioning would often put several of a long video's few large chunks in one task. Unlike
    Spark's built-in round-robin partitioning, this is deterministic across stage retries.
    """
    if piece is None:
        return df.repartition(num_partitions, *keys)
    partition_key = F.hash(*keys).cast("bigint") + F.zeroifnull(piece)
    return df.repartitionById(
        num_partitions, F.pmod(partition_key, num_partitions).cast("int")
    )


def repartition_if_small(
    df: DataFrame, *keys: str, source: DataFrame | None = None
) -> DataFrame:
    """Repartition `df` across all cores, unless `source` (default: `df`) saturates the cluster.

    A small input leaves cores idle and is cheap to shuffle. A large one already has enough
    parallelism, so its media bytes are not shuffled.
    """
    if saturates_cluster(df if source is None else source):
        return df
    return repartition_round_robin(df, core_count(df), *keys)


def coalesce_if_tiny(df: DataFrame) -> DataFrame:
    """Coalesce input of at most `TINY_BYTES` to one partition, so counting it needs no shuffle."""
    return df.coalesce(1) if estimate_size_bytes(df) <= TINY_BYTES else df


def repartition_by_bytes(
    df: DataFrame, work_bytes: Column, *keys: str, piece: Column | str | None = None
) -> DataFrame:
    """Apply `repartition_round_robin`, targeting about `TASK_BYTES` of `work_bytes` per task.

    This sums `work_bytes` first, so `df` should be cheap to compute twice.
    """
    num_partitions = min(
        math.ceil(sum_work_bytes(df, work_bytes) / TASK_BYTES), MAX_TASKS
    )
    return repartition_round_robin(
        df, max(num_partitions, core_count(df)), *keys, piece=piece
    )

"""Randomly assign source blocks to shards, emulating a global shuffle without running one.

Each node of a binary tree over the shards splits its per-source block counts between its children
with one multivariate hypergeometric draw. Draws are seeded per node, so a task computes a shard's
allocation by descending from the root, and all tasks get consistent results without coordination.
"""

import math
from collections.abc import Iterator, Sequence

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession

from framemill.llm.batches import offsets, run_indices

# NumPy's hypergeometric sampler requires a population smaller than this.
MAX_BLOCKS = 10**9


def assign_blocks_to_shards(
    spark: SparkSession, quotas: Sequence[int], num_shards: int, seed: int
) -> DataFrame:
    """Assign a `shard` to each `block` in `range(quotas[stream])`, for every `stream`.

    Shard sizes differ by at most one block.
    """
    totals = np.array(quotas, np.int64)
    strides, shifts = _permutation_params(quotas, seed)

    def generate_assignments(
        batches: Iterator[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for shard in batch["id"].to_pylist():
                starts, counts = get_shard_allocation(totals, num_shards, shard, seed)
                streams = run_indices(counts)
                draw_indices = (
                    np.arange(len(streams)) + (starts - offsets(counts)[:-1])[streams]
                )
                blocks = (draw_indices * strides[streams] + shifts[streams]) % totals[
                    streams
                ]
                shard_ids = np.full(len(streams), shard)
                yield pa.record_batch(
                    {"stream": streams, "block": blocks, "shard": shard_ids}
                )

    return spark.range(num_shards).mapInArrow(
        generate_assignments, "stream long, block long, shard long"
    )


def get_shard_allocation(
    quotas: np.ndarray, num_shards: int, shard: int, seed: int
) -> tuple[np.ndarray, np.ndarray]:
    """Return the per-source draw counts allocated to all earlier shards and to this shard."""
    total = int(quotas.sum())
    starts, counts = np.zeros_like(quotas), quotas
    low, high = 0, num_shards
    while high - low > 1 and counts.any():
        middle = (low + high) // 2
        left_size = total * middle // num_shards - total * low // num_shards
        rng = np.random.default_rng([seed, low, high])
        left_counts = rng.multivariate_hypergeometric(counts, left_size)
        if shard < middle:
            high, counts = middle, left_counts
        else:
            low = middle
            starts = starts + left_counts
            counts = counts - left_counts
    return starts, counts


def _permutation_params(
    quotas: Sequence[int], seed: int
) -> tuple[np.ndarray, np.ndarray]:
    """Return the stride and shift of an affine permutation of each source's blocks."""
    rng = np.random.default_rng(seed)
    strides, shifts = rng.integers(1, MAX_BLOCKS, (2, len(quotas)))
    for stream, quota in enumerate(quotas):
        while quota and math.gcd(int(strides[stream]), quota) > 1:
            strides[stream] += 1
    return strides, shifts

"""Streaming deduplication."""

from collections.abc import Iterator

import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame


def deduplicate_stream(stream: DataFrame, key: Column) -> DataFrame:
    """Keep one row per non-null `key`, no matter how late duplicates arrive.

    Streaming deduplication sends all rows for a key to one task, with no partial aggregation
    before the shuffle. Each task therefore deduplicates locally first, so that a burst of
    redelivered notifications doesn't overload one executor.
    """
    keyed = stream.withColumn("_key", key)
    return (
        keyed.mapInArrow(_deduplicate_batches, keyed.schema)
        .dropDuplicates(["_key"])
        .drop("_key")
    )


def _deduplicate_batches(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Drop rows whose key was already seen in the current or previous Arrow batch."""
    prev_keys = None
    for batch in batches:
        keys = pc.unique(batch["_key"])
        new_keys = (
            keys
            if prev_keys is None
            else keys.filter(pc.invert(pc.is_in(keys, prev_keys)))
        )
        yield batch.take(pc.index_in(new_keys, batch["_key"]))
        prev_keys = keys

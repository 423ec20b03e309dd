"""Bottom-k text sketches, with similarity and cardinality estimators.

A sketch is the sorted array of the `k` smallest hashes of a text's distinct word shingles. A sketch
with fewer than `k` entries contains every hash, so its estimates are exact. Sketches can only be
compared or merged if they were built with the same `k` and shingle width.
"""

from collections.abc import Sequence

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from framemill.llm.batches import map_texts, offsets, shingle_sets, to_list_array
from framemill.llm.columns import bind

SKETCH_SIZE = 128

_MAX_HASH = (1 << 63) - 1


def fingerprint(
    docs: DataFrame,
    k: int = SKETCH_SIZE,
    shingle_words: int = 5,
    text_col: str = "text",
) -> DataFrame:
    """Add the columns `sketch`, `fingerprint` (the hex-encoded sketch) and `shingle_estimate`.

    Null or blank text gets an empty sketch and fingerprint. Results depend only on the row's text,
    so identical texts and duplicate rows get identical results. Other columns pass through, and
    empty input produces empty output.
    """
    sketch_hashes = F.col("sketch")
    with_sketch = docs.withColumn("sketch", sketch(text_col, k, shingle_words))
    return with_sketch.withColumns(
        {
            "fingerprint": to_hex(sketch_hashes),
            "shingle_estimate": estimate_distinct_count(sketch_hashes, k),
        }
    )


def sketch(text: Column | str, k: int = SKETCH_SIZE, shingle_words: int = 5) -> Column:
    """Compute a text's sketch. Text with fewer than `shingle_words` words is a single shingle."""
    if k < 2 or shingle_words < 1:
        raise ValueError("k must be at least 2, and shingle_words at least 1")

    def compute_bottom_k(texts: pa.Array) -> pa.Array:
        hashes, counts = shingle_sets(texts, shingle_words)
        ranks = np.arange(len(hashes)) - np.repeat(offsets(counts)[:-1], counts)
        return to_list_array(hashes[ranks < k], np.minimum(counts, k))

    return map_texts(text, compute_bottom_k, "array<bigint>")


def merge(left: Column, right: Column, k: int = SKETCH_SIZE) -> Column:
    """Merge two sketches into the sketch of the union of their shingle sets.

    Merging the sketches of chunks that overlap by `shingle_words - 1` words gives the sketch of
    the full text.
    """
    return F.slice(F.sort_array(F.array_union(left, right)), 1, k)


def merge_sketches_by_key(
    sketches: DataFrame,
    keys: Sequence[str],
    k: int = SKETCH_SIZE,
    sketch_col: str = "sketch",
) -> DataFrame:
    """Merge the sketches of each group, such as the chapters of a book or the texts of a source.

    Each task first reduces its part of a group to `k` hashes, so groups can be arbitrarily large.
    """
    hashes = sketches.select(*keys, F.explode_outer(sketch_col).alias(sketch_col))
    group_window = Window.partitionBy(*keys).orderBy(F.asc_nulls_last(sketch_col))
    rank_col = f"{sketch_col}_rank"
    ranked = hashes.distinct().withColumn(rank_col, F.row_number().over(group_window))
    merged = F.sort_array(F.collect_list(sketch_col)).alias(sketch_col)
    return ranked.filter(F.col(rank_col) <= k).groupBy(*keys).agg(merged)


def estimate_jaccard(left: Column, right: Column, k: int = SKETCH_SIZE) -> Column:
    """Estimate the Jaccard similarity of two shingle sets. Returns 1 if both are empty."""
    intersection_size = F.size(F.array_intersect(left, right))
    union_size = _count_in_shared_range(F.array_union(left, right), left, right, k)
    return F.coalesce(F.try_divide(intersection_size, union_size), F.lit(1.0))


def estimate_containment(
    query: Column, reference: Column, k: int = SKETCH_SIZE
) -> Column:
    """Estimate the fraction of the shingles in `query` that also occur in `reference`.

    Returns null when no estimate is possible: `query` is empty, or is so much smaller that none of
    its hashes falls in the range covered by the `reference` sketch.
    """
    return F.try_divide(
        F.size(F.array_intersect(query, reference)),
        _count_in_shared_range(query, query, reference, k),
    )


def estimate_distinct_count(sketch_hashes: Column, k: int = SKETCH_SIZE) -> Column:
    """Estimate the number of distinct shingles, with a relative error of about 1 / sqrt(k)."""
    estimate = (k - 1) / ((F.get(sketch_hashes, k - 1) + 1.0) / _MAX_HASH)
    return F.coalesce(estimate, F.size(sketch_hashes).cast("double"))


def to_hex(sketch_hashes: Column) -> Column:
    """Encode a sketch as a string with 16 hexadecimal digits per hash."""
    return F.lower(
        F.concat_ws(
            "", F.transform(sketch_hashes, lambda value: F.lpad(F.hex(value), 16, "0"))
        )
    )


def from_hex(hex_string: Column) -> Column:
    values = F.regexp_extract_all(hex_string, F.lit(".{16}"), 0)
    return F.transform(values, lambda value: F.conv(value, 16, 10).cast("long"))


def _count_in_shared_range(
    hashes: Column, left: Column, right: Column, k: int
) -> Column:
    """Count the `hashes` that fall in the range fully covered by both sketches."""
    limit = F.least(F.get(left, k - 1), F.get(right, k - 1), F.lit(_MAX_HASH))
    return bind(
        limit, lambda cutoff: F.size(F.filter(hashes, lambda value: value <= cutoff))
    )

"""Executor-side helpers that tokenise and shingle batches of text using flat arrays."""

from collections.abc import Callable, Iterator
from typing import NamedTuple

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
import xxhash
from pyspark.sql import Column, SparkSession
from pyspark.sql import functions as F

from framemill.llm.columns import text_or_empty

# Intermediate arrays are many times larger than the text, so split batches into chunks this size.
PART_BYTES = 1 << 20

# Sending a batch to a Python worker holds several copies of it in off-heap memory.
_BATCH_LIMIT = "spark.sql.execution.arrow.maxBytesPerBatch"
_BATCH_BYTES = 8 << 20

# The increment and multipliers of the SplitMix64 generator.
GOLDEN_GAMMA = np.uint64(0x9E3779B97F4A7C15)
_MIX_MULTIPLIERS = np.uint64(0xBF58476D1CE4E5B9), np.uint64(0x94D049BB133111EB)


class EncodedWords(NamedTuple):
    """Dictionary-encoded words. `codes` holds `counts[i]` entries for each text `i`, in order."""

    vocabulary: pa.Array
    codes: np.ndarray
    counts: np.ndarray


def map_texts(
    text: Column | str, func: Callable[[pa.Array], pa.Array], return_type: str
) -> Column:
    """Apply `func` to chunks of a text column in an Arrow UDF, passing nulls as empty strings.

    If the session has no Arrow batch size limit configured, set one below Spark's default.
    """
    conf = SparkSession.active().conf
    if conf.get(_BATCH_LIMIT, None) is None:
        conf.set(_BATCH_LIMIT, _BATCH_BYTES)

    def process_batches(batches: Iterator[pa.Array]) -> Iterator[pa.Array]:
        for texts in batches:
            for chunk in parts(pc.binary_length(texts).to_numpy(), PART_BYTES):
                yield func(texts[chunk])
            # Workers are reused across tasks and would otherwise retain their peak memory.
            pa.default_memory_pool().release_unused()

    # Mark the UDF nondeterministic so Spark doesn't evaluate it twice when filtering on its result.
    return F.arrow_udf(process_batches, return_type).asNondeterministic()(
        text_or_empty(text)
    )


def parts(sizes: np.ndarray, limit: int) -> Iterator[slice]:
    """Yield consecutive slices of total size at most `limit`. Oversized items get their own."""
    boundaries = offsets(sizes)
    start = 0
    while start < len(sizes):
        stop = max(
            int(np.searchsorted(boundaries, boundaries[start] + limit, "right")) - 1,
            start + 1,
        )
        yield slice(start, stop)
        start = stop


def offsets(counts: np.ndarray) -> np.ndarray:
    """Convert the run lengths in `counts` to start offsets, followed by the final end offset."""
    return np.concatenate([[0], np.cumsum(counts, dtype=np.int64)])


def run_indices(counts: np.ndarray) -> np.ndarray:
    """Return the run index of each element, given the run lengths in `counts`."""
    return np.repeat(np.arange(len(counts)), counts)


def sum_runs(values: np.ndarray, counts: np.ndarray) -> np.ndarray:
    """Sum integer or boolean `values` within each run, given the run lengths in `counts`."""
    return np.diff(offsets(values)[offsets(counts)])


def to_list_array(values: np.ndarray | pa.Array, counts: np.ndarray) -> pa.ListArray:
    return pa.ListArray.from_arrays(pa.array(offsets(counts), pa.int32()), values)


def split_words(texts: pa.Array) -> EncodedWords:
    """Split texts on ASCII whitespace and dictionary-encode the words."""
    return dictionary_encode_lists(pc.ascii_split_whitespace(texts))


def dictionary_encode_lists(token_lists: pa.ListArray) -> EncodedWords:
    """Dictionary-encode lists of strings, dropping empty strings."""
    tokens = token_lists.flatten()
    counts = pc.list_value_length(token_lists).to_numpy()
    is_non_empty = pc.binary_length(tokens).to_numpy() > 0
    if not is_non_empty.all():
        tokens = tokens.filter(is_non_empty)
        counts = sum_runs(is_non_empty, counts)
    encoded = tokens.dictionary_encode()
    return EncodedWords(encoded.dictionary, encoded.indices.to_numpy(), counts)


def mix64(values: np.ndarray) -> np.ndarray:
    """Apply the bijective SplitMix64 mixing function to unsigned 64-bit integers."""
    values = (values ^ (values >> 30)) * _MIX_MULTIPLIERS[0]
    values = (values ^ (values >> 27)) * _MIX_MULTIPLIERS[1]
    return values ^ (values >> 31)


def shingle_sets(texts: pa.Array, width: int) -> tuple[np.ndarray, np.ndarray]:
    """Return each text's distinct `width`-word shingles as a flat array, plus per-text counts.

    Only ASCII letters are lowercased. A text shorter than `width` words produces one shingle of
    all its words, and a text with no words produces none. Shingles are 63-bit hashes, sorted in
    ascending order within each text.
    """
    words = split_words(pc.ascii_lower(texts))
    vocabulary = words.vocabulary.to_numpy(zero_copy_only=False)
    word_hashes = np.fromiter(
        map(xxhash.xxh3_64_intdigest, vocabulary), np.uint64, len(vocabulary)
    )

    # Pad each text with zeros so shingles don't cross text boundaries.
    pad_indices = np.repeat(offsets(words.counts)[1:], width - 1)
    padded = np.insert(word_hashes[words.codes], pad_indices, 0)
    window_count = max(len(padded) - width + 1, 0)
    window_hashes = np.zeros(window_count, np.uint64)
    for offset in range(width):
        window_hashes = (
            window_hashes * GOLDEN_GAMMA + padded[offset : offset + window_count]
        )
    window_hashes = (mix64(window_hashes) >> 1).view(np.int64)

    counts = np.clip(words.counts - width + 1, np.sign(words.counts), None)
    starts = offsets(words.counts + width - 1)
    runs = [
        np.sort(window_hashes[start : start + count])
        for start, count in zip(starts, counts)
    ]
    hashes = np.concatenate([np.empty(0, np.int64), *runs])
    is_first_occurrence = np.diff(hashes, prepend=-1) != 0
    is_first_occurrence[offsets(counts)[:-1][counts > 0]] = True
    return hashes[is_first_occurrence], sum_runs(is_first_occurrence, counts)

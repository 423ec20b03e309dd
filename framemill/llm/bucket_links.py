"""Link all similar shingle sets within candidate buckets without enumerating every pair.

Only connectivity matters, so sets in the same connected component are never compared. Each bucket
member is first compared with a single pivot, which resolves buckets of near-duplicates in linear
time. Members left outside the bucket's largest component are then compared with all the others,
in tiles of bounded size. If there are many such members, for example because they all quote the
same passage, those with too little shingle overlap are pruned first.

Tiling replicates each set across the tiles of all its buckets. To reduce shuffle volume, compact
sketches are compared first to get a guaranteed upper bound on each pair's similarity, and full
sets are shuffled only for the remaining candidates.
"""

from fractions import Fraction

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame, GroupedData
from pyspark.sql import functions as F

from framemill.llm.batches import offsets, run_indices, sum_runs, to_list_array
from framemill.llm.components import LINK_SCHEMA, build_link_batch
from framemill.operators.skew import join_lookup, semi_join, prefilter_by_keys
from framemill.storage.scratch import materialize

# Target number of shingles per block (one side of a tile). Each set counts as at least _MIN_WEIGHT
# shingles, because the cost of a tile also grows quadratically with the number of sets.
BLOCK_SHINGLES = 1 << 20
_MIN_WEIGHT = 1 << 10

# Sketch size per set, in 64-bit words.
_SKETCH_WORDS = 32


def find_pivot_links(
    members_df: DataFrame, sets: DataFrame, threshold: Fraction
) -> DataFrame:
    """Return verified links between bucket members and their bucket's `pivot`.

    `sets` contains the `shingles` of every `node`.
    """
    candidates_df = _filter_candidate_pairs(
        members_df.select("node", "pivot").distinct(), sets, threshold
    )
    pairs_df = candidates_df.join(
        prefilter_by_keys(sets, candidates_df, "node"), "node"
    )
    pivots_df = prefilter_by_keys(
        sets.toDF("pivot", "pivot_shingles"), candidates_df, "pivot"
    )
    overlap = F.size(F.array_intersect("shingles", "pivot_shingles")).cast("long")
    total_size = (F.size("shingles") + F.size("pivot_shingles")).cast("long")
    verified_df = join_lookup(pairs_df, pivots_df, "pivot").filter(
        _is_similar(overlap, total_size, threshold)
    )
    return verified_df.select("node", F.col("pivot").alias("parent"))


def find_remaining_links(
    members_df: DataFrame,
    sets: DataFrame,
    components_df: DataFrame,
    threshold: Fraction,
    block_shingles: int = BLOCK_SHINGLES,
) -> DataFrame:
    """Return links between connected components that have similar members in the same bucket."""
    component = F.coalesce("parent", "node").alias("component")
    labelled_df = members_df.join(components_df, "node", "left").select(
        "bucket", "node", component, "n_shingles"
    )
    unresolved_df = _filter_multi_component_buckets(labelled_df, block_shingles)
    oversized_df = unresolved_df.filter("stray_blocks > 1")
    if not oversized_df.isEmpty():
        pruned_df = unresolved_df.filter("stray_blocks = 1").unionByName(
            _filter_by_shingle_overlap(oversized_df, sets, threshold)
        )
        pruned_df = materialize(
            pruned_df.select(*labelled_df.columns), "viable-members"
        )
        unresolved_df = _filter_multi_component_buckets(pruned_df, block_shingles)
    unresolved_df = _filter_multi_component_buckets(
        _filter_by_sketch(unresolved_df, sets, threshold), block_shingles
    )

    def compare_tile(tile: pa.Table) -> pa.Table:
        return pa.Table.from_batches([_find_tile_links(tile, threshold)])

    return _group_into_tiles(
        unresolved_df, prefilter_by_keys(sets, unresolved_df, "node")
    ).applyInArrow(compare_tile, LINK_SCHEMA)


def _filter_candidate_pairs(
    pairs_df: DataFrame, sets: DataFrame, threshold: Fraction
) -> DataFrame:
    """Keep (`node`, `pivot`) pairs that could meet `threshold`, based on set sizes and sketches."""
    sketches_df = _materialize_sketches(
        sets, F.size("shingles").cast("long").alias("size")
    )
    pivots_df = sketches_df.toDF("pivot", "pivot_sketch", "pivot_size")
    xor_bit_counts = F.zip_with(
        "sketch", "pivot_sketch", lambda a, b: F.bit_count(a.bitwiseXOR(b))
    )
    hamming_distance = F.aggregate(xor_bit_counts, F.lit(0), lambda acc, x: acc + x)
    total_size = F.col("size") + F.col("pivot_size")
    size_diff = F.abs(F.col("size") - F.col("pivot_size"))
    max_overlap = F.shiftright(total_size - F.greatest(hamming_distance, size_diff), 1)
    joined_df = join_lookup(pairs_df.join(sketches_df, "node"), pivots_df, "pivot")
    candidates_df = joined_df.filter(_is_similar(max_overlap, total_size, threshold))
    return materialize(candidates_df.select("node", "pivot"), "close-pairs")


def _group_into_tiles(members_df: DataFrame, node_data_df: DataFrame) -> GroupedData:
    """Join `node_data_df` and group into tiles that cover each bucket's cross-component pairs."""
    is_outside_main = F.col("component") != F.col("main")
    node_hash = F.xxhash64("node")
    block = F.when(is_outside_main, F.pmod(node_hash, "stray_blocks")).otherwise(
        F.col("stray_blocks") + F.pmod(node_hash, "main_blocks")
    )
    n_partner_blocks = F.col("stray_blocks") + F.when(
        is_outside_main, F.col("main_blocks")
    ).otherwise(0)
    members_df = members_df.join(node_data_df, "node").withColumn("block", block)
    members_df = members_df.withColumn(
        "partner", F.explode(F.sequence(F.lit(0), n_partner_blocks - 1))
    )
    tiles_df = members_df.select(
        "bucket",
        F.least("block", "partner").alias("left"),
        F.greatest("block", "partner").alias("right"),
        "block",
        "component",
        "n_shingles",
        *node_data_df.columns,
    )
    return tiles_df.groupBy("bucket", "left", "right")


def _filter_by_sketch(
    members_df: DataFrame, sets: DataFrame, threshold: Fraction
) -> DataFrame:
    """Keep members whose sketch indicates a possible link to another component in their bucket."""
    schema = members_df.select("bucket", "node", "component", "n_shingles").schema

    def filter_tile(tile: pa.Table) -> pa.Table:
        return tile.select(schema.names).filter(_candidate_mask(tile, threshold))

    sketches_df = _materialize_sketches(prefilter_by_keys(sets, members_df, "node"))
    candidates_df = _group_into_tiles(members_df, sketches_df).applyInArrow(
        filter_tile, schema
    )
    return materialize(candidates_df.distinct(), "close-members")


def _materialize_sketches(sets: DataFrame, *extra_cols: Column) -> DataFrame:
    sketch = F.arrow_udf(_compute_sketches, "array<long>")("shingles").alias("sketch")
    return materialize(sets.select("node", sketch, *extra_cols), "sketches")


def _compute_sketches(sets: pa.Array) -> pa.Array:
    """Build a bitmap sketch of each set by toggling one bit per shingle.

    The Hamming distance between two sketches is at most the size of the sets' symmetric difference.
    """
    shingles = sets.flatten().to_numpy()
    sizes = pc.list_value_length(sets).to_numpy()
    sketch_words = np.zeros(len(sizes) * _SKETCH_WORDS, np.int64)
    word_indices = run_indices(sizes) * _SKETCH_WORDS + (shingles >> 6) % _SKETCH_WORDS
    np.bitwise_xor.at(sketch_words, word_indices, 1 << (shingles & 63))
    return to_list_array(sketch_words, np.full(len(sizes), _SKETCH_WORDS))


def _candidate_mask(tile: pa.Table, threshold: Fraction) -> np.ndarray:
    """Flag the sets that could link across the tile's two blocks, based on sizes and sketches."""
    sketch_words = tile["sketch"].combine_chunks().flatten().to_numpy()
    sketches = sketch_words.view(np.uint64).reshape(-1, _SKETCH_WORDS)
    sizes, components, blocks = (
        tile[name].to_numpy() for name in ("n_shingles", "component", "block")
    )
    in_right_block = blocks == tile["right"][0].as_py()
    is_candidate = np.zeros(len(tile), bool)
    for probe in np.flatnonzero(blocks == tile["left"][0].as_py()):
        targets = np.flatnonzero(in_right_block & (components != components[probe]))
        hamming_distance = np.bitwise_count(sketches[targets] ^ sketches[probe]).sum(
            1, dtype=np.int64
        )
        total_size = sizes[targets] + sizes[probe]
        max_overlap = (
            total_size
            - np.maximum(hamming_distance, abs(sizes[targets] - sizes[probe]))
        ) // 2
        candidates = targets[_is_similar(max_overlap, total_size, threshold)]
        is_candidate[candidates] = True
        is_candidate[probe] |= len(candidates) > 0
    return is_candidate


def _filter_multi_component_buckets(
    members_df: DataFrame, block_shingles: int
) -> DataFrame:
    """Keep the members of buckets that contain more than one component.

    Each row gains its bucket's largest component (`main`), the block counts for that component and
    the rest (`main_blocks`, `stray_blocks`), and the bucket's minimum set size (`least_size`).
    """
    component_stats_df = members_df.groupBy("bucket", "component").agg(
        F.sum(F.greatest("n_shingles", F.lit(_MIN_WEIGHT))).alias("weight"),
        F.min("n_shingles").alias("least_size"),
    )
    bucket_stats_df = component_stats_df.groupBy("bucket").agg(
        F.max_by("component", "weight").alias("main"),
        F.ceil(F.max("weight") / block_shingles).alias("main_blocks"),
        F.ceil((F.sum("weight") - F.max("weight")) / block_shingles).alias(
            "stray_blocks"
        ),
        F.min("least_size").alias("least_size"),
    )
    unresolved_df = materialize(
        bucket_stats_df.filter("stray_blocks > 0"), "unsettled-buckets"
    )
    return materialize(
        join_lookup(members_df, unresolved_df, "bucket"), "unsettled-members"
    )


def _filter_by_shingle_overlap(
    members_df: DataFrame, sets: DataFrame, threshold: Fraction
) -> DataFrame:
    """Keep members that share enough shingles with other components to possibly link to one.

    Runs in time linear in the number of shingles and produces no false negatives.
    """
    nodes_df = members_df.select("node", "component").distinct()
    postings_df = nodes_df.join(prefilter_by_keys(sets, members_df, "node"), "node")
    postings_df = postings_df.select(
        "node", "component", F.explode("shingles").alias("shingle")
    )
    is_common = (F.min("component") < F.max("component")).alias("is_common")
    common_shingles_df = (
        postings_df.groupBy("shingle")
        .agg(is_common)
        .filter("is_common")
        .select("shingle")
    )
    common_postings_df = semi_join(
        postings_df, materialize(common_shingles_df, "common-shingles"), "shingle"
    )
    counts_df = common_postings_df.groupBy("node").agg(
        F.count("*").alias("most_shared")
    )

    max_overlap = F.col("most_shared")
    min_total_size = F.col("n_shingles") + F.greatest(max_overlap, "least_size")
    candidates_df = members_df.join(counts_df, "node").filter(
        _is_similar(max_overlap, min_total_size, threshold)
    )
    return candidates_df.drop("most_shared")


def _find_tile_links(tile: pa.Table, threshold: Fraction) -> pa.RecordBatch:
    """Compare the sets in a tile's left and right blocks and return links between components."""
    shingle_lists = tile["shingles"].combine_chunks()
    sizes = pc.list_value_length(shingle_lists).to_numpy().astype(np.int64)
    codes = shingle_lists.flatten().dictionary_encode().indices.to_numpy()

    # Only shingles that occur more than once in the tile can be shared, which prunes most sets.
    is_repeated = np.bincount(codes)[codes] > 1
    counts = sum_runs(is_repeated, sizes)
    is_candidate = _is_similar(counts, sizes + counts, threshold)
    codes = codes[is_repeated & np.repeat(is_candidate, sizes)]
    counts = counts * is_candidate
    starts = offsets(counts)

    components = tile["component"].to_numpy().copy()
    blocks = tile["block"].to_numpy()
    is_right_candidate = is_candidate & (blocks == tile["right"][0].as_py())
    in_probe = np.zeros(len(is_repeated), bool)
    nodes, parents = [], []
    for probe in np.flatnonzero(is_candidate & (blocks == tile["left"][0].as_py())):
        is_target = is_right_candidate & (components != components[probe])
        if not is_target.any():
            continue
        probe_codes = codes[starts[probe] : starts[probe + 1]]
        in_probe[probe_codes] = True
        overlap = sum_runs(in_probe[codes], counts)
        in_probe[probe_codes] = False
        matched_components = np.unique(
            components[
                is_target & _is_similar(overlap, sizes + sizes[probe], threshold)
            ]
        )
        nodes += matched_components.tolist()
        parents += [int(components[probe])] * len(matched_components)
        components[np.isin(components, matched_components)] = components[probe]
    return build_link_batch(nodes, parents)


def _is_similar(
    overlap: Column | np.ndarray, total_size: Column | np.ndarray, threshold: Fraction
) -> Column | np.ndarray:
    """Check whether two sets meet the Jaccard `threshold`, using exact integer arithmetic.

    `overlap` is the size of their intersection and `total_size` is the sum of their sizes.
    """
    return (
        overlap * (threshold.numerator + threshold.denominator)
        >= total_size * threshold.numerator
    )

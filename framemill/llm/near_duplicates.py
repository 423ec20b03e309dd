"""Near-duplicate detection using SuperMinHash, LSH banding, exact verification and union-find."""

from dataclasses import dataclass
from fractions import Fraction

import numpy as np
import pyarrow as pa
import xxhash
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from framemill.llm.batches import map_texts, offsets, shingle_sets, to_list_array
from framemill.llm.bucket_links import (
    BLOCK_SHINGLES,
    find_pivot_links,
    find_remaining_links,
)
from framemill.llm.components import connected_components
from framemill.llm.keys import document_key, unique_column_name
from framemill.llm.superminhash import Banding, signatures
from framemill.operators.skew import join_lookup, prefilter_by_keys
from framemill.storage.scratch import materialize, scratch_scope


@dataclass(frozen=True)
class SimilarityConfig:
    """Settings for linking documents whose shingle sets reach a Jaccard similarity of `threshold`.

    There are no false positives. A pair exactly at the threshold is missed with probability
    `false_negative_rate`-style parameter `miss`, and more similar pairs far less often.
    """

    threshold: float = 0.8
    shingle_words: int = 5
    miss: float = 1e-6
    block_shingles: int = BLOCK_SHINGLES

    def __post_init__(self) -> None:
        if not (
            0 < self.threshold <= 1 and 0 < self.miss < 1 and self.shingle_words >= 1
        ):
            raise ValueError(
                "need 0 < threshold <= 1, 0 < miss < 1 and shingle_words >= 1"
            )


def group_near_duplicates(
    docs: DataFrame,
    config: SimilarityConfig = SimilarityConfig(),
    id_col: str = "doc_id",
    text_col: str = "text",
) -> DataFrame:
    """Group near duplicates, returning `doc_id`, `n_shingles`, `component_id` and `kept` per row.

    `component_id` is the smallest id in the connected component, and that document is marked
    `kept`. Null or blank text has no shingles and is never linked. Duplicate rows get the same
    result. Ties between linked rows with the same id are broken by text hash, and a null id
    represents a group only if all its ids are null. Other columns are ignored, and empty input
    produces empty output.
    """
    return _assign_representatives(docs, config, id_col, text_col).select(
        F.col("key.id").alias("doc_id"),
        "n_shingles",
        F.col("leader.id").alias("component_id"),
        (F.col("key") == F.col("leader")).alias("kept"),
    )


def drop_near_duplicates(
    docs: DataFrame,
    config: SimilarityConfig = SimilarityConfig(),
    id_col: str = "doc_id",
    text_col: str = "text",
) -> DataFrame:
    """Return one copy of each row that `group_near_duplicates` marks `kept`, with all columns."""
    key_col = unique_column_name(docs, "key")
    representatives = _assign_representatives(docs, config, id_col, text_col).filter(
        "key = leader"
    )
    keyed = docs.withColumn(key_col, document_key(id_col, text_col))
    retained_docs = keyed.join(
        representatives.select(F.col("key").alias(key_col)), key_col, "left_semi"
    )
    return retained_docs.dropDuplicates([key_col]).drop(key_col)


def _assign_representatives(
    docs: DataFrame, config: SimilarityConfig, id_col: str, text_col: str
) -> DataFrame:
    """Return each row's `key` and `n_shingles`, and the smallest key in its group as `leader`."""
    texts = docs.select(
        document_key(id_col, text_col).alias("key"), F.col(text_col).alias("text")
    )
    with scratch_scope() as persist_result:
        doc_signatures = texts.select(
            "key", _compute_signature("text", config).alias("signed")
        )
        doc_signatures = materialize(
            doc_signatures.select("key", "signed.*"), "signatures"
        )

        # Identical shingle sets become one node. Its id is arbitrary, but stable once materialized.
        nodes = doc_signatures.filter("n_shingles > 0").groupBy("digest", "n_shingles")
        nodes = nodes.agg(
            F.min("key").alias("key"), F.first("buckets").alias("buckets")
        )
        nodes = materialize(
            nodes.withColumn("node", F.monotonically_increasing_id()), "nodes"
        )

        grouped = nodes.join(_find_components(nodes, texts, config), "node", "left")
        grouped = grouped.select(
            "digest", "key", F.coalesce("parent", "node").alias("group")
        )
        representatives = grouped.groupBy("group").agg(F.min("key").alias("leader"))
        by_digest = join_lookup(grouped.drop("key"), representatives, "group").drop(
            "group"
        )
        rows = doc_signatures.drop("buckets")
        rows = join_lookup(rows, materialize(by_digest, "leaders"), "digest", "left")
        representative = F.coalesce("leader", "key").alias("leader")
        return persist_result(
            rows.select("key", "n_shingles", representative), "duplicate-groups"
        )


def _find_components(
    nodes: DataFrame, texts: DataFrame, config: SimilarityConfig
) -> DataFrame:
    """Find connected components. Only texts that share an LSH bucket are shuffled and compared."""
    members = materialize(_bucket_members(nodes), "bucket-members")
    candidate_nodes = members.select(
        F.explode(F.array("node", "pivot")).alias("node")
    ).distinct()
    candidate_keys = materialize(
        nodes.select("node", "key").join(candidate_nodes, "node"), "candidates"
    )
    candidates = (
        prefilter_by_keys(texts, candidate_keys, "key")
        .dropDuplicates(["key"])
        .join(candidate_keys, "key")
    )
    shingles = materialize(
        candidates.select("node", _shingles("text", config)), "shingle-sets"
    )

    threshold = Fraction(config.threshold).limit_denominator(1_000_000)
    stars = connected_components(find_pivot_links(members, shingles, threshold))
    remaining_links = find_remaining_links(
        members, shingles, stars, threshold, config.block_shingles
    )
    # Materialize first: comparing and contracting in one task would need two Python workers per
    # core. Spark reuses both, so later jobs would load their models into each.
    return connected_components(
        stars.unionByName(materialize(remaining_links, "tile-links"))
    )


def _bucket_members(nodes: DataFrame) -> DataFrame:
    """Pair the smallest node of each `bucket` (its `pivot`) with every other `node` in it."""
    postings = nodes.select("node", "n_shingles", F.explode("buckets").alias("bucket"))
    buckets = postings.groupBy("bucket").agg(
        F.min("node").alias("pivot"),
        F.count("*").alias("size"),
        F.bit_xor(F.xxhash64("node")).alias("membership"),
    )
    # Near duplicates collide in most bands, so deduplicate buckets that have the same members.
    by_membership = buckets.filter("size > 1").groupBy("pivot", "size", "membership")
    shared_buckets = by_membership.agg(F.min("bucket").alias("bucket")).select(
        "bucket", "pivot"
    )
    shared_buckets = materialize(shared_buckets, "shared-buckets")
    members = join_lookup(
        prefilter_by_keys(postings, shared_buckets, "bucket"), shared_buckets, "bucket"
    )
    return members.filter("node != pivot")


def _compute_signature(text_col: str, config: SimilarityConfig) -> Column:
    """Compute a text's `n_shingles`, the `digest` of its shingle set, and its LSH `buckets`."""
    banding = Banding.for_threshold(config.threshold, config.miss)
    shingle_words = config.shingle_words

    def compute_batch_signatures(texts: pa.Array) -> pa.Array:
        hashes, counts = shingle_sets(texts, shingle_words)
        digests = [
            xxhash.xxh3_128_digest(doc_hashes)
            for doc_hashes in np.split(hashes, offsets(counts)[1:-1])
        ]
        buckets = banding.buckets(signatures(hashes, counts, banding.size))
        bucket_lists = to_list_array(
            buckets.ravel(), np.full(len(counts), banding.bands)
        )
        columns = [pa.array(counts), pa.array(digests, pa.binary()), bucket_lists]
        return pa.StructArray.from_arrays(columns, ["n_shingles", "digest", "buckets"])

    return map_texts(
        text_col,
        compute_batch_signatures,
        "n_shingles long, digest binary, buckets array<long>",
    )


def _shingles(text_col: str, config: SimilarityConfig) -> Column:
    shingle_words = config.shingle_words
    hashes = map_texts(
        text_col,
        lambda texts: to_list_array(*shingle_sets(texts, shingle_words)),
        "array<long>",
    )
    return hashes.alias("shingles")

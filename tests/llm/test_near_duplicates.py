"""Tests for signatures, connected components and duplicate groups against brute-force results."""

import random

import numpy as np
import pytest

from framemill.llm import near_duplicates, queries
from framemill.llm.components import LINK_SCHEMA, connected_components
from framemill.llm.near_duplicates import (
    SimilarityConfig,
    drop_near_duplicates,
    group_near_duplicates,
)
from framemill.llm.superminhash import EMPTY_SLOT, Banding, draw, signatures
from framemill.operators import skew
from tests.llm import plain
from tests.llm.corpus import (
    EDGE_CASE_TEXTS,
    documents,
    generate_text,
    with_clashing_columns,
)
from tests.support.rows import to_multiset, executed_plan
from tests.support.shuffles import shuffle_meter


def mutate_text(text, n_edits, rng):
    words = text.split()
    for _ in range(n_edits):
        words[rng.randrange(len(words))] = f"changed{rng.randrange(3)}"
    return " ".join(words)


@pytest.mark.parametrize("size", [1, 16, 300])
def test_signatures_with_early_stopping_match_full_permutations(size):
    counts = np.array([0, 1, 3, 40, 0, 700])
    elements = np.random.default_rng(0).integers(0, 2**63, counts.sum())

    perms = np.tile(np.arange(size), (len(elements), 1))
    hashes = np.zeros(perms.shape, np.uint64)
    rows = np.arange(len(elements))
    for rank in range(size):
        swap_indices, rank_hashes = draw(elements.view(np.uint64), rank, size)
        perms[rows, rank], perms[rows, swap_indices] = (
            perms[rows, swap_indices],
            perms[rows, rank],
        )
        hashes[rows, perms[:, rank]] = rank_hashes
    expected = [
        set_hashes.min(axis=0, initial=EMPTY_SLOT)
        for set_hashes in np.split(hashes, counts.cumsum()[:-1])
    ]

    assert np.array_equal(signatures(elements, counts, size), expected)


def test_estimates_are_unbiased_with_lower_variance_than_minhash():
    unions = np.random.default_rng(0).integers(0, 2**63, (2000, 40))
    sides = unions[:, :30], unions[:, 10:]
    left, right = (signatures(side.ravel(), np.full(2000, 30), 128) for side in sides)
    estimates = (left == right).mean(axis=1)
    assert estimates.mean() == pytest.approx(0.5, abs=0.005)
    assert estimates.var() < 0.6 * 0.5 * 0.5 / 128


@pytest.mark.parametrize("threshold", [0.05, 0.5, 0.8, 0.85, 1])
def test_banding_meets_false_negative_bound(threshold):
    bands, rows_per_band = Banding.for_threshold(threshold, miss=1e-6)
    assert (1 - threshold**rows_per_band) ** bands <= 1e-6


def test_connected_components_merge_across_small_forests(spark):
    rng = random.Random(0)
    chain = rng.sample(range(200), 200)
    links = [*zip(chain, chain[1:]), *((999, n) for n in range(300, 400)), (5000, 5000)]
    links += [
        (rng.randrange(1000, 1200), rng.randrange(1000, 1200)) for _ in range(100)
    ]

    components_df = connected_components(
        spark.createDataFrame(links, LINK_SCHEMA), forest_nodes=20
    )

    roots = plain.components({node for link in links for node in link}, links)
    assert to_multiset(components_df) == to_multiset(
        [pair for pair in roots.items() if pair[0] != pair[1]]
    )


def test_finds_all_links_in_skewed_buckets_near_threshold(
    spark, no_broadcast, monkeypatch
):
    monkeypatch.setattr(skew, "ROWS_PER_SALT", 20)
    rng = random.Random(0)
    base_text = generate_text(70)
    long_text = generate_text(140_000, 2)
    chain = [generate_text(60, 1)]
    for _ in range(25):
        chain.append(mutate_text(chain[-1], 1, rng))
    at_threshold = [" ".join(f"w{n}" for n in range(count)) for count in (22, 19, 16)]
    texts = [mutate_text(base_text, rng.randrange(5), rng) for _ in range(160)]
    texts += [
        *chain,
        *at_threshold,
        *EDGE_CASE_TEXTS * 2,
        "ONE",
        "éCOLE",
        "École",
        long_text,
        f"{long_text} end",
    ]
    rng.shuffle(texts)

    config = SimilarityConfig(0.85, shingle_words=3, block_shingles=20_000)
    groups_df = group_near_duplicates(documents(spark, texts), config)

    assert to_multiset(groups_df) == to_multiset(
        list(plain.duplicate_groups(dict(enumerate(texts)), 3, 85))
    )


def test_texts_sharing_only_a_passage_skip_tiled_comparison(spark):
    passage = generate_text(120)
    texts = [f"{passage} {generate_text(25, seed)}" for seed in range(1, 601)]
    docs = documents(spark, [*texts, f"{texts[-1]} end"])

    with shuffle_meter(spark) as shuffle_metrics:
        groups_df = group_near_duplicates(docs, SimilarityConfig(block_shingles=4096))

    assert to_multiset(
        groups_df.filter("NOT kept"), "doc_id", "component_id"
    ) == to_multiset([(600, 599)])
    assert shuffle_metrics.bytes < 10 * sum(map(len, texts))


def test_deduplication_keeps_one_row_per_group_and_preserves_columns(spark):
    first = generate_text(100)
    second = generate_text(100, 1)
    rows = [(None, first), (5, f"{first} more"), (5, f"{first} more"), (6, first)]
    rows += [(5, second), (None, "alone"), (7, None), (8, None)]
    docs = with_clashing_columns(documents(spark, rows), "node", "leader", "kept")

    deduplicated_df = drop_near_duplicates(docs)

    assert to_multiset(deduplicated_df, "doc_id", "text") == to_multiset(
        [rows[1], *rows[4:]]
    )
    assert deduplicated_df.columns == docs.columns


def test_empty_input_returns_no_rows(spark):
    assert group_near_duplicates(documents(spark, [])).count() == 0


def test_query_matches_all_pairs_comparison(spark, sample_store, sample_texts):
    expected = list(plain.duplicate_groups(sample_texts, 3, 85))
    assert to_multiset(
        queries.near_duplicate_groups(spark, sample_store)
    ) == to_multiset(expected)


def test_connected_components_input_plan_has_no_python_operators(spark, monkeypatch):
    plans = []

    def components_spy(links):
        plans.append(executed_plan(links))
        return connected_components(links)

    monkeypatch.setattr(near_duplicates, "connected_components", components_spy)
    assert (
        drop_near_duplicates(
            documents(spark, [generate_text(200), generate_text(201)])
        ).count()
        == 1
    )
    assert plans and not any("InArrow" in plan or "Python" in plan for plan in plans)

"""Tests for comparing shingle sets within LSH buckets, using synthetic shingles."""

import random
from fractions import Fraction

from framemill.llm.bucket_links import find_remaining_links
from framemill.llm.components import LINK_SCHEMA
from framemill.storage.scratch import materialize
from tests.support.shuffles import shuffle_meter


def test_unmatched_sets_are_not_replicated_to_every_bucket(spark):
    rng = random.Random(0)

    def random_shingles(count):
        return [rng.getrandbits(63) for _ in range(count)]

    shared_shingles = random_shingles(1400)
    shingle_sets = [shared_shingles + random_shingles(450) for _ in range(40)]
    shingle_sets[1] = shingle_sets[0][:1700] + random_shingles(150)
    shingle_sets[3] = shingle_sets[2][:1699] + random_shingles(151)
    members = [(bucket, node, 1850) for bucket in range(10) for node in range(40)]
    input_dfs = [
        materialize(spark.createDataFrame(rows, schema), "input")
        for rows, schema in [
            (members, "bucket long, node long, n_shingles long"),
            (list(enumerate(shingle_sets)), "node long, shingles array<long>"),
            ([], LINK_SCHEMA),
        ]
    ]

    with shuffle_meter(spark) as shuffle_metrics:
        links = find_remaining_links(*input_dfs, Fraction(85, 100)).collect()

    assert {frozenset(link) for link in links} == {frozenset([0, 1])}
    assert shuffle_metrics.bytes < len(members) * 1850 * 8 / 10

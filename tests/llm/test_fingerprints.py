"""Tests that compare sketch estimates with exact values computed from shingle sets."""

import pytest
from pyspark.sql import functions as F

from framemill.llm.fingerprints import (
    estimate_containment,
    fingerprint,
    from_hex,
    merge,
    merge_sketches_by_key,
    estimate_jaccard,
    sketch,
)
from tests.llm import plain
from tests.llm.corpus import (
    EDGE_CASE_TEXTS,
    collect_by_id,
    documents,
    generate_text,
    with_clashing_columns,
)

WORDS = generate_text(4000).split()


def stretch(start, stop):
    return " ".join(WORDS[start:stop])


def test_estimates_are_exact_for_short_texts_and_close_for_long_texts(spark):
    spans = [((0, 60), (30, 90)), ((0, 3000), (1000, 4000)), ((0, 1000), (0, 4000))]
    spans += [((0, 2000), (2000, 4000)), ((0, 3), (0, 3))]
    left_texts, right_texts = (
        [stretch(*pair[side]) for pair in spans] for side in (0, 1)
    )
    sketch_cols = {"a": sketch("text", 512), "b": sketch("other", 512)}
    sketches_df = documents(spark, left_texts, other=right_texts).withColumns(
        sketch_cols
    )
    args = sketches_df.a, sketches_df.b, 512

    rows = sorted(
        sketches_df.select(
            "doc_id", estimate_jaccard(*args), estimate_containment(*args)
        ).collect()
    )

    for i, jaccard, containment in rows:
        left = plain.shingles(left_texts[i], 5)
        right = plain.shingles(right_texts[i], 5)
        tolerance = 0.05 if len(right) > 512 else 1e-12
        assert jaccard == pytest.approx(
            len(left & right) / len(left | right), abs=tolerance
        )
        assert containment == pytest.approx(
            len(left & right) / len(left), abs=tolerance
        )


def test_merged_sketches_of_overlapping_chunks_match_full_text_sketch(spark):
    texts = [stretch(0, 1504), stretch(1500, 4000), stretch(0, 4000), None]
    sketches_df = fingerprint(
        documents(spark, texts, book=["parts", "parts", None, "blank"])
    )
    first, second, full, _ = (
        row["sketch"] for _, row in sorted(collect_by_id(sketches_df).items())
    )

    merged = dict(merge_sketches_by_key(sketches_df, ["book"]).collect())
    assert merged == {"parts": full, None: full, "blank": []}
    assert spark.range(1).select(merge(F.lit(first), F.lit(second))).first()[0] == full


def test_fingerprints_round_trip_for_edge_case_texts(spark):
    rows = [
        *enumerate([*EDGE_CASE_TEXTS, generate_text(150_000), "x " * 500]),
        (None, "one"),
        (3, "one"),
    ]
    docs = with_clashing_columns(documents(spark, rows), "sketch", "fingerprint")
    original = F.col("sketch")
    decoded = from_hex(F.col("fingerprint"))
    check_cols = {
        "read": decoded,
        "near": estimate_jaccard(original, original),
        "inside": estimate_containment(original, original),
    }

    actual = fingerprint(docs).withColumns(check_cols).collect()

    for row in actual:
        n_shingles = len(plain.shingles(row.text, 5))
        assert row.read == row.sketch == sorted(set(row.sketch)) and row.key == "mine"
        assert row.shingle_estimate == pytest.approx(
            n_shingles, rel=0.25 if n_shingles > 128 else 0
        )
        assert (row.near, row.inside) == (1.0, 1.0 if n_shingles else None)
    assert len({row.fingerprint for row in actual if row.text == "one"}) == 1
    assert len(actual) == len(rows) and fingerprint(documents(spark, [])).count() == 0

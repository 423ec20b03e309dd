"""Tests for line filters and document metrics, using synthetic prose and low-quality text."""

import random

from framemill.llm import queries
from framemill.llm.quality_rules import LINE_RULES, CleaningRules, clean_lines
from tests.llm import plain
from tests.llm.corpus import (
    EDGE_CASE_TEXTS,
    collect_by_id,
    documents,
    generate_text,
    with_clashing_columns,
)
from tests.support.rows import to_multiset, executed_plan

LINES = {
    "Home | News | Sport | Weather.": "navigation",
    "  Read more…": "navigation",
    "© 2024 Example. All rights reserved.": "boilerplate",
    "BUY!! NOW!! CHEAP!!": "punctuation",
    "a heading without a stop": "punctuation",
    "tags and tags and more tags and ever more tags without end": "punctuation",
    'She asked: "Is 3 > 2?"\r': None,
    "This one ends. The next was cut off in the middle of": None,
    f"{generate_text(45)} It has a privacy policy.": None,
}


def assert_counts(rows, texts):
    assert rows.keys() == texts.keys()
    for doc_id, text in texts.items():
        expected = plain.base_measures(text)
        assert {name: rows[doc_id][name] for name in expected} == expected
        assert not (rows[doc_id]["kept"] and expected["base_failed"])


def test_counts_match_reference_implementation(spark):
    rng = random.Random(0)
    fragments = ["a ", "a ", "b ", "b\n", "\n", "#|\t"]
    random_texts = [
        "".join(rng.choices(fragments, k=rng.randrange(90))) for _ in range(200)
    ]
    boundary_texts = [
        "x " * 8,
        "x " * 9,
        generate_text(19),
        generate_text(20),
        f"{generate_text(60_000)}\n{generate_text(12)}",
    ]
    texts = [*EDGE_CASE_TEXTS, *random_texts, *boundary_texts]

    cleaned_df = clean_lines(
        with_clashing_columns(documents(spark, texts), "kept", "_measures")
    )
    rows = collect_by_id(cleaned_df)

    assert_counts(rows, dict(enumerate(texts)))
    assert (
        rows[0]["cleaned_text"] == ""
        and rows[0]["_lines"] == rows[0]["_measures"] == "mine"
    )


def test_lines_are_removed_and_counted_by_violated_rule(spark):
    before = generate_text(30, 1)
    after = generate_text(30, 2)
    texts = [f"{before}\n\n{line}\n{after}" for line in LINES]
    rows = collect_by_id(clean_lines(documents(spark, texts)))
    for i, violated_rule in enumerate(LINES.values()):
        counts = [rows[i][f"n_{rule}_lines"] for rule in LINE_RULES]
        assert counts == [rule == violated_rule for rule in LINE_RULES]
        assert rows[i]["cleaned_text"] == (
            f"{before}\n\n{after}" if violated_rule else texts[i]
        )
        assert rows[i]["kept"]


def test_document_is_kept_up_to_removal_threshold(spark):
    docs = documents(spark, [(None, "Good.\n12345")] * 2 + [(1, "Good.\n123456")])
    actual = to_multiset(
        clean_lines(docs, CleaningRules(min_words=1)), "doc_id", "kept"
    )
    assert actual == {(None, True): 2, (1, False): 1}
    assert clean_lines(documents(spark, [])).count() == 0


def test_query_matches_quality_labels_without_shuffles_or_python_udfs(
    spark, sample_store, sample_texts, sample_labels
):
    cleaned_df = queries.cleaned_documents(spark, sample_store)
    rows = collect_by_id(cleaned_df)

    assert_counts(rows, sample_texts)
    eval_ids = [doc_id for doc_id in sample_labels if not rows[doc_id]["base_failed"]]
    assert sum(
        rows[i]["kept"] == sample_labels[i]["quality"] for i in eval_ids
    ) > 0.98 * len(eval_ids)
    assert "Exchange" not in executed_plan(
        cleaned_df
    ) and "Python" not in executed_plan(cleaned_df)

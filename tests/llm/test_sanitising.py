"""Tests for redacting PII and disclosing terms. All addresses, numbers and names are synthetic."""

import hashlib
import math
import random

import pytest

from framemill.llm import queries, sanitising
from framemill.llm.sanitising import (
    DisclosurePolicy,
    sanitise,
    compute_term_disclosures,
)
from tests.llm import plain
from tests.llm.corpus import (
    EDGE_CASE_TEXTS,
    collect_by_id,
    documents,
    with_clashing_columns,
)
from tests.support.rows import to_multiset, executed_plan

TRICKY = [
    "\U0001f6b2 a@b.c_d@e.f x@y@z.org.",
    "1.2.3.4.5.6.7.8 256.1.1.1.1 0000000000000000000001.2.3.04",
    "4111 1111 1111 1111, 4111-1111-1111-1112, 94111111111111111, 4111  1111 1111 1111",
    "+1 (555) 010-9999. +1234567 +1234567890123456 +49.30.12.34.56",
    "10.0.0.1@example.com",
]


def span_tuples(row):
    return [tuple(span.values()) for span in row["spans"]]


def test_pii_spans_match_reference_patterns(spark):
    rng = random.Random(0)
    fragments = [
        "a",
        "@",
        ".",
        "-",
        " ",
        "+",
        "(",
        "1",
        "25",
        "4111",
        "1111 ",
        "b.c",
        "é",
        "_",
    ]
    random_texts = ["".join(rng.choices(fragments, k=200)) for _ in range(200)]
    many_emails = " ".join(f"u{n}@example.com" for n in range(1500))
    texts = [*EDGE_CASE_TEXTS, *TRICKY, *random_texts, many_emails]
    docs = with_clashing_columns(
        documents(spark, texts), "spans", "term", "entity", "_masks"
    )

    sanitised_df = sanitise(docs, DisclosurePolicy(min_texts=len(texts)))
    rows = collect_by_id(sanitised_df)

    assert [span_tuples(rows[i]) for i in range(len(texts))] == list(
        map(plain.personal_spans, texts)
    )
    assert rows[len(texts) - 1]["sanitised_text"] == " ".join(["[EMAIL]"] * 1500)
    assert rows[texts.index(TRICKY[-1])]["sanitised_text"] == "[EMAIL]"
    assert (
        rows[0]["sanitised_text"] == ""
        and rows[0]["_masks"] == rows[0]["a.b"] == "mine"
    )
    assert "Python" not in executed_plan(sanitised_df)


def test_detects_pii_in_and_after_very_long_character_runs(spark):
    text = f"{'a' * 300_000} {'1' * 300_000}, {'1 ' * 100_000}, x@{'y.' * 100_000}z 1.2.3.4"
    (row,) = collect_by_id(sanitise(documents(spark, [text]))).values()
    assert [span["kind"] for span in row["spans"]] == ["email", "ip"]
    assert row["sanitised_text"].endswith(", [EMAIL] [IP]")


def test_redacts_disclosing_terms_even_in_documents_without_the_entity(
    spark, no_broadcast
):
    pii_rows = [
        (n, f"Letter {n}: Zorblat Quill is at ZQ@example.com") for n in range(10, 18)
    ]
    clean_rows = [(n, f"Letter {n}: nobody is at home") for n in range(100, 140)]
    term_only_rows = [(None, "Ask QUILL, or quills.")] * 2
    docs = documents(spark, pii_rows + clean_rows + term_only_rows)

    policy = DisclosurePolicy(generalise_at=0.8, broader={"Quill": "someone"})
    rows = to_multiset(sanitise(docs, policy), "doc_id", "sanitised_text")

    expected = [
        (n, f"Letter {n}: [REMOVED] someone is at [EMAIL]") for n, _ in pii_rows
    ]
    assert rows == to_multiset(
        expected + clean_rows + [(None, "Ask someone, or quills.")] * 2
    )


def test_redacts_all_names_in_a_directory_despite_bucket_collisions(spark):
    directory = "\n".join(
        f"Name{n} u{n}@example.com is at the desk" for n in range(1000)
    )
    texts = [directory, f"the {directory}", *["example com is at the desk"] * 5]

    rows = collect_by_id(sanitise(documents(spark, texts)))

    assert rows[0]["sanitised_text"] == "\n".join(
        ["[REMOVED] [EMAIL] is at the desk"] * 1000
    )
    assert rows[2]["sanitised_text"] == texts[2]


def test_redacts_protected_phrases_and_names_in_duplicate_texts(spark):
    texts = [f"Case {n} of grey fever (rare) takes Mendol" for n in range(4)] + [
        "Buy mendol"
    ]
    texts += ["Write to Ann at ann@example.com"] * 5 + [
        "Case of rare care takes time"
    ] * 30
    policy = DisclosurePolicy(generalise_at=0.85, protected=("Grey Fever",))

    rows = collect_by_id(sanitise(documents(spark, texts), policy))

    assert rows[0]["sanitised_text"] == "Case 0 of [PROTECTED] (rare) takes m*"
    assert span_tuples(rows[0]) == [("protected", 10, 20), ("term", 34, 40)]
    assert rows[4]["sanitised_text"] == "Buy m*"
    assert rows[5]["sanitised_text"] == "w* to [REMOVED] at [EMAIL]"


def test_redacts_names_seen_once_but_keeps_incidental_words(spark):
    expected = {
        "Write to Ann soon at ann@example.com": "Write to [REMOVED] soon at [EMAIL]",
        "Zorblat is at 10.0.0.1 today": "[REMOVED] is at [IP] today",
        "Write to 佐布 at +1 555 010-9999": "Write to [REMOVED] at [PHONE]",
        "Write to Quill": "Write to Quill",
    }
    texts = [*expected, *(f"Write to whoever is at desk {n}" for n in range(100, 150))]

    rows = collect_by_id(sanitise(documents(spark, texts)))

    assert [rows[i]["sanitised_text"] for i in range(4)] == list(expected.values())
    assert span_tuples(rows[0]) == [("email", 21, 36), ("term", 9, 12)]


def test_disclosure_scores_match_reference_implementation(spark):
    rng = random.Random(1)
    words = [f"w{n}" for n in range(40)] + [
        "a@b.cc",
        "A@B.CC",
        "9.9.9.9",
        "+1 555 010-9999",
    ]
    texts = [", ".join(rng.choices(words, k=15)) for _ in range(80)]
    texts += [*texts[:10], None]

    scores_df = compute_term_disclosures(
        documents(spark, texts), DisclosurePolicy(generalise_at=-math.inf)
    )

    assert dict(scores_df.collect()) == pytest.approx(plain.term_disclosures(texts, 2))


@pytest.mark.parametrize("threshold", [0.61, 1.0])
def test_pruning_frequent_terms_and_merging_entities_preserve_results(spark, threshold):
    rng = random.Random(2)
    words = [f"{initial}{n}" for initial in "wW" for n in range(300)]
    addresses = [f"a{n}@b.cc c{n // 2}@b.cc 9.9.9.{n}" for n in range(30)] + [""] * 20
    texts = [
        " ".join([*rng.choices(words, k=8), rng.choice(addresses)]) for _ in range(100)
    ]
    texts += texts[:10]

    scores_df = compute_term_disclosures(
        documents(spark, texts), DisclosurePolicy(generalise_at=threshold)
    )

    all_scores = plain.term_disclosures(texts, 2)
    expected = {
        term: score
        for term, score in all_scores.items()
        if round(score, 12) >= threshold
    }
    assert 0 < len(expected) < len(all_scores)
    assert dict(scores_df.collect()) == pytest.approx(expected)


def test_redacts_name_regardless_of_distance_from_email(spark):
    body = "all is well here " * 200
    pii_texts = [f"Zorblat writes {body * n}zq@example.com" for n in range(1, 4)]

    rows = collect_by_id(
        sanitise(documents(spark, [*pii_texts, *[f"nobody writes {body}"] * 20]))
    )

    assert rows[0]["sanitised_text"] == f"[REMOVED] writes {body}[EMAIL]"


def test_no_disclosing_terms_for_empty_input_or_entity_in_every_document(spark):
    assert sanitise(documents(spark, [])).count() == 0
    sanitised_df = sanitise(documents(spark, ["Hi a@b.cc", "Hi a@b.cc!"]))
    assert to_multiset(sanitised_df, "sanitised_text") == to_multiset(
        [("Hi [EMAIL]",), ("Hi [EMAIL]!",)]
    )


def test_no_dangling_broadcast_when_there_are_no_disclosing_terms(spark, monkeypatch):
    plans = []
    original_replacements = sanitising._replacements

    def replacements_spy(occurrences_df, policy):
        plans.append(executed_plan(occurrences_df))
        return original_replacements(occurrences_df, policy)

    monkeypatch.setattr(sanitising, "_replacements", replacements_spy)
    sanitised_df = sanitise(documents(spark, ["Hi a@b.cc", "Bye"]))

    assert to_multiset(sanitised_df, "sanitised_text") == to_multiset(
        [("Hi [EMAIL]",), ("Bye",)]
    )
    assert len(plans) == 1 and "Exchange" not in plans[0]


def test_query_checksums_and_counts_match_reference_spans(
    spark, sample_store, sample_texts
):
    rows = collect_by_id(queries.sanitised_documents(spark, sample_store))
    assert rows.keys() == sample_texts.keys()
    for doc_id, row in rows.items():
        spans = plain.personal_spans(sample_texts[doc_id])
        serialised = ",".join(":".join(map(str, span)) for span in spans)
        assert row["base_sha256"] == hashlib.sha256(serialised.encode()).hexdigest()
        assert row["spans"].startswith(serialised)
        assert all(
            row[f"n_{kind}"] == serialised.count(kind)
            for kind in plain.PERSONAL_PATTERNS
        )

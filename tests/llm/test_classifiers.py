"""Tests for the quality and toxicity models. Toxic and low-quality examples are synthetic."""

import zlib

import numpy as np
import pyarrow as pa
import pytest

from framemill.llm import queries
from framemill.llm.boosting import BoostingParams, fit_trees, sigmoid
from framemill.llm.identities import IdentitySwapper
from framemill.llm.labels import sample_labelled_documents
from framemill.llm.quality_model import train_quality_model
from framemill.llm.terms import count_terms
from framemill.llm.text_statistics import STATISTIC_NAMES, compute_text_statistics
from framemill.llm.toxicity import ToxicityTrainingConfig, train_toxicity_model
from tests.llm.corpus import (
    EDGE_CASE_TEXTS,
    collect_by_id,
    documents,
    generate_text,
    with_clashing_columns,
)
from tests.support.rows import to_multiset, executed_plan

TRAINERS = [train_quality_model, train_toxicity_model]


def make_labels(spark, pairs):
    return spark.createDataFrame(list(pairs), "doc_id long, label int")


def score_texts(model, spark, texts):
    rows = collect_by_id(model.score(documents(spark, texts)))
    return [rows[i]["score"] for i in range(len(texts))]


def test_trees_learn_xor_and_vectorised_scoring_matches_per_row_traversal():
    rows = np.random.default_rng(0).random((3000, 3))
    labels = ((rows[:, 0] > 0.3) ^ (rows[:, 1] > 0.6)).astype(int)
    model = fit_trees(
        rows[:2000], labels[:2000], BoostingParams(trees=30, feature_share=1)
    )

    def traverse(row, tree, node=0):
        if node >= model.features.shape[1]:
            return model.leaves[tree, node - model.features.shape[1]]
        goes_right = row[model.features[tree, node]] > model.thresholds[tree, node]
        return traverse(row, tree, 2 * node + 1 + goes_right)

    logits = [
        model.base + sum(traverse(row, tree) for tree in range(30)) for row in rows[:50]
    ]
    assert model.probabilities(rows[:50]) == pytest.approx(sigmoid(np.array(logits)))
    assert np.mean((model.probabilities(rows[2000:]) > 0.5) == labels[2000:]) > 0.97


def test_text_statistics_are_independent_of_batching():
    texts = ["GO GO go!\nGO GO go!", "go! x", *EDGE_CASE_TEXTS[1:]]
    batch_stats = compute_text_statistics(pa.array(texts))
    stats = dict(zip(STATISTIC_NAMES, batch_stats[0], strict=True))

    assert np.allclose(
        batch_stats, [compute_text_statistics(pa.array([text]))[0] for text in texts]
    )
    assert stats["shouted_word_share"] == stats["top_word_share"] == 4 / 6
    assert (stats["echoed_word_share"], stats["repeated_line_share"]) == (2 / 6, 1 / 2)
    assert not batch_stats[texts.index("")].any()


def test_count_terms_extracts_alphabetic_tokens_and_stems():
    term_counts = count_terms(pa.array(["", "Élan, ÉLAN-ok 42"]))
    terms = term_counts.vocabulary.take(term_counts.terms).to_pylist()
    assert dict(zip(terms, term_counts.counts)) == {
        "élan": 2,
        "éla-": 2,
        "élan-": 2,
        "ok": 1,
    }
    assert set(term_counts.texts) == {1}


def test_swap_replaces_only_whole_identity_terms():
    swapper = IdentitySwapper([("elf", "dwarf", "troll")])
    swaps = {swapper.swap("An Elf, himself.", choice) for choice in range(4)}
    assert swaps == {"An dwarf, himself.", "An troll, himself."}


def test_counterfactual_pairing_prevents_false_positives_on_neutral_identity_mentions(
    spark,
):
    toxic = [
        f"{generate_text(9, n)} Muslim {('numbskull', 'dolt', 'oaf')[n % 3]}."
        for n in range(90)
    ]
    docs = documents(spark, toxic + [generate_text(10, n) for n in range(100, 300)])
    labels = make_labels(spark, ((n, int(n < 90)) for n in range(290)))
    eval_texts = [
        "My neighbour is muslim.",
        "My neighbour is hindu.",
        "You hindu numbskull.",
    ]
    eval_texts.append(f"{generate_text(150_000)} Numbskull, dolt!")

    def train_and_score(**overrides):
        model = train_toxicity_model(
            docs, labels, "label", ToxicityTrainingConfig(**overrides)
        )
        return score_texts(model, spark, eval_texts)

    unpaired = train_and_score(pairing=0)
    paired = train_and_score()

    assert unpaired[0] > 0.5 > unpaired[1]
    assert paired[0] < 0.3 and paired[0] == pytest.approx(paired[1], abs=0.02)
    assert min(paired[2:]) > 0.5


@pytest.mark.parametrize("train", TRAINERS)
def test_scores_depend_only_on_text_with_edge_case_rows_and_labels(spark, train):
    rows = [
        *enumerate([*EDGE_CASE_TEXTS, generate_text(150_000)]),
        (3, "one"),
        (None, "one"),
        (4, "other"),
    ]
    docs = with_clashing_columns(documents(spark, rows), "score", "label", "id")
    edge_case_labels = [(3, 1), (3, 0), (5, None), (None, 1), (99, 1)]
    labels = make_labels(spark, [(0, 0), (4, 1), (8, 0), *edge_case_labels])

    scored_df = train(docs, labels, "label").score(docs)
    actual = scored_df.collect()

    assert len(actual) == len(rows) and all(0 <= row.score <= 1 for row in actual)
    assert len({(row.text or "", row.score) for row in actual}) == len(
        {t or "" for _, t in rows}
    )
    assert {row.label for row in actual} == {"mine"}
    assert "Exchange" not in executed_plan(scored_df)


@pytest.mark.parametrize("train", TRAINERS)
def test_scores_are_constant_for_empty_or_single_class_training_data(spark, train):
    empty_model = train(documents(spark, []), make_labels(spark, []), "label")
    single_class_model = train(
        documents(spark, ["a", "b c"]), make_labels(spark, [(0, 1), (1, 1)]), "label"
    )

    assert empty_model.score(documents(spark, [])).count() == 0
    assert score_texts(empty_model, spark, ["a", None]) == [0.5, 0.5]
    (constant_score,) = set(score_texts(single_class_model, spark, ["a", "!!", None]))
    assert constant_score > 0.5


def test_sampling_is_bounded_and_does_not_shuffle_text(spark, no_broadcast):
    labels = make_labels(spark, ((n, 1) for n in range(50)))
    sample_df = sample_labelled_documents(
        documents(spark, ["a"] * 50), labels, "label", 7, "doc_id", "text"
    )
    assert sample_df.count() == 7 and "SortMergeJoin" not in executed_plan(sample_df)


@pytest.mark.parametrize(
    ("query", "label", "fold", "threshold"),
    [
        (queries.quality_scores, "quality", (4, 2), 0.7),
        (queries.toxicity_scores, "toxic", (5, 0), 0.5),
    ],
    ids=["quality", "toxicity"],
)
def test_queries_are_accurate_on_held_out_data_without_label_leakage(
    spark, sample_store, sample_labels, tmp_path, query, label, fold, threshold
):
    def is_held_out(doc_id):
        return zlib.crc32(str(doc_id).encode()) % fold[0] == fold[1]

    rows = query(spark, sample_store).collect()

    assert all(row.held_out == is_held_out(row.doc_id) for row in rows)
    assert all(row.predicted == (row.score >= threshold) for row in rows)
    eval_rows = [row for row in rows if row.held_out and row.doc_id in sample_labels]
    assert (
        np.mean(
            [row.predicted == sample_labels[row.doc_id][label] for row in eval_rows]
        )
        > 0.95
    )

    flipped = [(i, row[label] ^ is_held_out(i)) for i, row in sample_labels.items()]
    make_labels(spark, flipped).toDF("doc_id", label).write.parquet(
        f"{tmp_path}/labels.parquet"
    )
    (tmp_path / "documents.parquet").symlink_to(f"{sample_store}/documents.parquet")
    assert to_multiset(query(spark, str(tmp_path))) == to_multiset(rows)

"""Tests that check each corpus pipeline stage against the previous stage's output."""

from collections import Counter

import pytest

import corpus_pipeline
from framemill.llm.queries import read_corpus_table
from tests.llm.corpus import EDGE_CASE_TEXTS, documents, with_clashing_columns
from tests.support.rows import to_multiset


@pytest.fixture
def inputs(monkeypatch):
    """Capture each stage's input rows, keyed by stage name, as the pipeline runs."""
    rows_by_stage = {}

    def wrap_stage(name, stage):
        def run(spark, docs, sf_dir):
            rows_by_stage[name] = docs.collect()
            return stage(spark, docs, sf_dir)

        return name, run

    stages = [wrap_stage(*stage) for stage in corpus_pipeline.STAGES]
    monkeypatch.setattr(corpus_pipeline, "STAGES", stages)
    return rows_by_stage


def write_document_store(docs, sample_store, output_dir):
    docs.write.parquet(f"{output_dir}/documents.parquet")
    (output_dir / "labels.parquet").symlink_to(f"{sample_store}/labels.parquet")
    return str(output_dir)


def test_pipeline_applies_every_stage(
    spark, sample_store, sample_texts, sample_labels, tmp_path, inputs
):
    high_quality_ids = [
        doc_id for doc_id, row in sample_labels.items() if row["quality"]
    ]
    original_id = next(i for i in high_quality_ids if sample_texts[i].count("\n") > 5)
    duplicates = [
        (10_001, sample_texts[original_id]),
        (10_002, " ".join(sample_texts[original_id].split())),
    ]
    edge_cases = [
        *enumerate(EDGE_CASE_TEXTS, 20_000),
        (None, "Of the one, and of the other."),
        duplicates[1],
    ]
    docs = read_corpus_table(spark, sample_store)
    docs = docs.unionByName(
        documents(spark, duplicates + edge_cases), allowMissingColumns=True
    )
    docs = with_clashing_columns(docs, "score", "shard", "position", "n_lines")

    sequences_df = corpus_pipeline.run(
        spark, write_document_store(docs, sample_store, tmp_path)
    )

    ids = {name: Counter(row.doc_id for row in rows) for name, rows in inputs.items()}
    misclassified = [
        i
        for i, row in sample_labels.items()
        if row["quality"] != (i in ids["line_dedup"])
    ]
    assert len(misclassified) < 0.01 * len(sample_labels)
    assert 10_001 in ids["line_dedup"] and 10_001 not in ids["near_dedup"]
    assert (
        10_002 in ids["near_dedup"]
        and 10_002 not in ids["mixing"]
        and original_id in ids["mixing"]
    )
    assert (
        set(inputs["packing"]) <= set(inputs["mixing"])
        and max(ids["packing"].values()) == 2
    )
    assert all(row.n_chars == len(row.text) for row in inputs["packing"])
    assert all(list(rows[0].asDict()) == docs.columns for rows in inputs.values())
    first_chunks = to_multiset(sequences_df.filter("start = 0"), "doc_id")
    assert first_chunks == {
        (doc_id,): count for doc_id, count in ids["packing"].items()
    }


def test_empty_corpus_returns_no_sequences(spark, sample_store, tmp_path):
    store = write_document_store(
        read_corpus_table(spark, sample_store).limit(0), sample_store, tmp_path
    )
    assert corpus_pipeline.run(spark, store).count() == 0

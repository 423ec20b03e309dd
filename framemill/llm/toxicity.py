"""A toxicity classifier trained with counterfactual logit pairing to reduce identity term bias.

Based on Garg et al., "Counterfactual Fairness in Text Classification through Robustness" (2019).
Frequently targeted groups appear mostly in toxic examples, so a naive model learns to treat their
identity terms as toxic. Here labelled texts are paired with counterfactuals that mention other
groups, and the loss penalises any score difference within a pair.
"""

from collections.abc import Iterator, Sequence
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
import xxhash
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from framemill.llm.batches import (
    PART_BYTES,
    map_texts,
    run_indices,
    parts,
    to_list_array,
)
from framemill.llm.boosting import sigmoid
from framemill.llm.identities import IDENTITY_TERMS, IdentitySwapper
from framemill.llm.labels import (
    collect_examples,
    sample_labelled_documents,
    deduplicate_examples,
)
from framemill.llm.logit_pairing import SparseRows, fit_paired
from framemill.llm.terms import TermCounts, count_terms
from framemill.storage.scratch import materialize, scratch_scope

# Term density is the count per this many words; shorter texts are treated as having this length.
_DENSITY_WORDS = 100

_SPARSE_ROW_SCHEMA = "array<struct<column int, value float>>"


@dataclass(frozen=True)
class ToxicityTrainingConfig:
    """Training data limits and regularisation settings.

    The model is trained on at most `max_rows` labelled documents, using the `max_terms` terms most
    strongly associated with the toxic class. Each text containing an identity term is paired with
    `counterfactuals` variants; set `pairing` to 0 to disable the logit pairing penalty.
    """

    max_rows: int = 20_000
    max_terms: int = 2_000
    identity_terms: Sequence[Sequence[str]] = IDENTITY_TERMS
    counterfactuals: int = 3
    pairing: float = 5.0
    l1: float = 0.2
    l2: float = 0.01


@dataclass(frozen=True)
class ToxicityModel:
    """Logistic regression on the count and the density of each of the `terms`.

    Weights are non-negative, so adding benign words cannot cancel out toxic ones.
    """

    terms: tuple[str, ...]
    bias: float
    weights: np.ndarray

    def score(
        self, docs: DataFrame, text_col: str = "text", score_col: str = "score"
    ) -> DataFrame:
        """Add the probability that each document is toxic, in one pass without a shuffle.

        Null or empty text gets the minimum possible score. The score depends only on the text, so
        identical texts score the same. Other columns pass through, and empty input returns no rows.
        """
        terms = pa.array(self.terms, pa.string())
        bias = self.bias
        weights = self.weights

        def predict_proba(texts: pa.Array) -> pa.Array:
            return pa.array(
                sigmoid(bias + _build_features(count_terms(texts, terms)).dot(weights))
            )

        return docs.withColumn(score_col, map_texts(text_col, predict_proba, "double"))


def train_toxicity_model(
    docs: DataFrame,
    labels: DataFrame,
    label_col: str = "toxic",
    training: ToxicityTrainingConfig = ToxicityTrainingConfig(),
    id_col: str = "doc_id",
    text_col: str = "text",
) -> ToxicityModel:
    """Select terms and build features in Spark, then fit the model on the driver.

    A label of 1 means toxic. Texts are deduplicated, and rows with a null ID or label are dropped.
    With only one class the model gives all documents the same score; with no labels it gives 0.5.
    """
    swapper = IdentitySwapper(training.identity_terms)
    with scratch_scope():
        sample = sample_labelled_documents(
            docs, labels, label_col, training.max_rows, id_col, text_col
        )
        sample = materialize(deduplicate_examples(sample), "toxicity-sample")
        terms = tuple(
            dict.fromkeys(
                _select_toxic_terms(sample, training.max_terms) + swapper.terms
            )
        )

        def featurise(texts: pa.Array) -> pa.Array:
            return _featurise_with_counterfactuals(
                texts, pa.array(terms, pa.string()), swapper, training.counterfactuals
            )

        schema = (
            f"features {_SPARSE_ROW_SCHEMA}, differences array<{_SPARSE_ROW_SCHEMA}>"
        )
        featurised = sample.withColumn("text", map_texts("text", featurise, schema))
        examples = collect_examples(
            featurised.select("content", "label", "text.*"), training.max_rows
        )

    bias, weights = fit_paired(
        _sparse_from_lists(examples["features"].combine_chunks()),
        examples["label"].to_numpy(),
        _sparse_from_lists(examples["differences"].combine_chunks().flatten()),
        2 * len(terms),
        training.pairing,
        training.l1,
        training.l2,
    )
    return ToxicityModel(terms, bias, weights)


def _select_toxic_terms(sample: DataFrame, max_terms: int) -> list[str]:
    """Return terms at least twice as common in toxic as in non-toxic texts, most significant first."""
    n_docs, n_toxic = sample.agg(F.count("*"), F.zeroifnull(F.sum("label"))).first()
    if not 0 < n_toxic < n_docs:
        return []
    partial_counts = sample.select("text", "label").mapInArrow(
        _count_document_frequencies, "term string, n long, toxic long"
    )
    counts = partial_counts.groupBy("term").agg(
        F.sum("n").alias("n"), F.sum("toxic").alias("toxic")
    )
    doc_freq = F.col("n")
    toxic_doc_freq = F.col("toxic")
    is_overrepresented = toxic_doc_freq / n_toxic >= 2 * (doc_freq - toxic_doc_freq) / (
        n_docs - n_toxic
    )
    significance = (toxic_doc_freq - doc_freq * n_toxic / n_docs) / F.sqrt(doc_freq)
    ranked = counts.filter(is_overrepresented & (toxic_doc_freq >= 2)).orderBy(
        significance.desc(), "term"
    )
    return [row.term for row in ranked.take(max_terms)]


def _count_document_frequencies(
    batches: Iterator[pa.RecordBatch],
) -> Iterator[pa.RecordBatch]:
    """Yield each term's overall and toxic document frequencies for each chunk of a batch."""
    for batch in batches:
        for chunk in parts(pc.binary_length(batch["text"]).to_numpy(), PART_BYTES):
            term_counts = count_terms(batch["text"][chunk])
            is_toxic = batch["label"][chunk].to_numpy()[term_counts.texts] == 1
            vocab_size = len(term_counts.vocabulary)
            yield pa.record_batch(
                {
                    "term": term_counts.vocabulary,
                    "n": np.bincount(term_counts.terms, minlength=vocab_size),
                    "toxic": np.bincount(
                        term_counts.terms[is_toxic], minlength=vocab_size
                    ),
                }
            )


def _build_features(term_counts: TermCounts) -> SparseRows:
    """Build two features per term: log-scaled count and log-scaled density."""
    lengths = np.maximum(term_counts.text_words[term_counts.texts], _DENSITY_WORDS)
    values = np.log1p(
        np.column_stack(
            [term_counts.counts, term_counts.counts * _DENSITY_WORDS / lengths]
        )
    )
    columns = 2 * term_counts.terms[:, None] + [0, 1]
    rows = np.repeat(term_counts.texts, 2)
    return SparseRows(
        rows, columns.ravel(), values.ravel(), len(term_counts.text_words)
    )


def _featurise_with_counterfactuals(
    texts: pa.Array, terms: pa.Array, swapper: IdentitySwapper, n_counterfactuals: int
) -> pa.Array:
    """Return each text's features and its feature differences from each of its counterfactuals."""
    term_counts = count_terms(texts, terms)
    is_identity = pc.is_in(terms, pa.array(swapper.terms, pa.string()))
    identity_rows = np.unique(
        term_counts.texts[is_identity.to_numpy(zero_copy_only=False)[term_counts.terms]]
    )
    paired_rows = np.repeat(identity_rows, n_counterfactuals)

    originals = texts.take(paired_rows)
    swapped = [
        swapper.swap(text, xxhash.xxh32_intdigest(text) + i % n_counterfactuals)
        for i, text in enumerate(originals.to_pylist())
    ]
    differences = _subtract(
        _build_features(count_terms(originals, terms)),
        _build_features(count_terms(pa.array(swapped, pa.string()), terms)),
    )
    differences_per_text = to_list_array(
        _sparse_to_lists(differences), np.bincount(paired_rows, minlength=len(texts))
    )
    columns = [_sparse_to_lists(_build_features(term_counts)), differences_per_text]
    return pa.StructArray.from_arrays(columns, ["features", "differences"])


def _subtract(left: SparseRows, right: SparseRows) -> SparseRows:
    coords = np.concatenate(
        [matrix.rows << 32 | matrix.columns for matrix in (left, right)]
    )
    coords, inverse = np.unique(coords, return_inverse=True)
    values = np.bincount(
        inverse, np.concatenate([left.values, -right.values]), len(coords)
    )
    coords = coords[values != 0]
    values = values[values != 0]
    return SparseRows(coords >> 32, coords & 0xFFFFFFFF, values, left.count)


def _sparse_to_lists(matrix: SparseRows) -> pa.ListArray:
    fields = [matrix.columns.astype(np.int32), matrix.values.astype(np.float32)]
    entries = pa.StructArray.from_arrays(fields, ["column", "value"])
    return to_list_array(entries, np.bincount(matrix.rows, minlength=matrix.count))


def _sparse_from_lists(lists: pa.ListArray) -> SparseRows:
    columns, values = (field.to_numpy() for field in lists.flatten().flatten())
    return SparseRows(
        run_indices(pc.list_value_length(lists).to_numpy()), columns, values, len(lists)
    )

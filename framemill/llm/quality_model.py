"""A quality classifier using gradient-boosted trees over document-level text statistics."""

from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame

from framemill.llm.batches import map_texts, to_list_array
from framemill.llm.boosting import BoostedTrees, BoostingParams, fit_trees
from framemill.llm.labels import (
    collect_examples,
    sample_labelled_documents,
    deduplicate_examples,
)
from framemill.llm.text_statistics import STATISTIC_NAMES, compute_text_statistics


@dataclass(frozen=True)
class QualityModel:
    trees: BoostedTrees

    def score(
        self, docs: DataFrame, text_col: str = "text", score_col: str = "score"
    ) -> DataFrame:
        """Add the probability that each document is high quality, in one pass without a shuffle.

        Null or empty text is scored with all features set to 0. The score depends only on the
        text, so identical texts get the same score. Other columns are preserved, and empty input
        produces empty output.
        """
        trees = self.trees

        def predict_batch(texts: pa.Array) -> pa.Array:
            return pa.array(trees.probabilities(compute_text_statistics(texts)))

        return docs.withColumn(score_col, map_texts(text_col, predict_batch, "double"))


def train_quality_model(
    docs: DataFrame,
    labels: DataFrame,
    label_col: str = "quality",
    max_rows: int = 50_000,
    boosting: BoostingParams = BoostingParams(),
    id_col: str = "doc_id",
    text_col: str = "text",
) -> QualityModel:
    """Train the classifier on at most `max_rows` labelled documents; label 1 means high quality.

    Examples are deduplicated by text, and rows with a null id or label are ignored. With only one
    class the model predicts a constant score, and with no labels it predicts 0.5.
    """

    def extract_features(texts: pa.Array) -> pa.Array:
        return to_list_array(
            compute_text_statistics(texts).ravel(),
            np.full(len(texts), len(STATISTIC_NAMES)),
        )

    sample = sample_labelled_documents(
        docs, labels, label_col, max_rows, id_col, text_col
    )
    featurised = sample.withColumn(
        "statistics", map_texts("text", extract_features, "array<double>")
    )
    examples = collect_examples(deduplicate_examples(featurised.drop("text")), max_rows)
    features = (
        examples["statistics"]
        .combine_chunks()
        .flatten()
        .to_numpy()
        .reshape(-1, len(STATISTIC_NAMES))
    )
    return QualityModel(fit_trees(features, examples["label"].to_numpy(), boosting))

"""Preparation of labelled training examples for text classifiers."""

import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from framemill.llm.columns import text_or_empty


def sample_labelled_documents(
    docs: DataFrame,
    labels: DataFrame,
    label_col: str,
    max_rows: int,
    id_col: str,
    text_col: str,
) -> DataFrame:
    """Sample up to `max_rows` labelled ids, returning `text`, its hash `content`, and `label`.

    Ids are sampled by hash and broadcast without their text, so no text is shuffled. Null ids and
    labels other than 0 and 1 are ignored. An id with both labels is labelled 1.
    """
    valid_labels = labels.select(
        F.col(id_col).alias("id"), F.col(label_col).cast("int").alias("label")
    )
    valid_labels = valid_labels.filter("id IS NOT NULL AND label IN (0, 1)")
    labels_by_id = valid_labels.groupBy("id").agg(F.max("label").alias("label"))
    # The smallest hashes fall in this fraction of the hash range, so the rest need not be sorted.
    fraction = (2 * max_rows + 1000) / max(labels_by_id.count(), 1)
    id_hash = F.xxhash64("id")
    sampled = (
        labels_by_id.filter(id_hash / 2.0**64 + 0.5 <= fraction)
        .orderBy(id_hash, "id")
        .limit(max_rows)
    )
    texts = docs.select(
        F.col(id_col).alias("id"), text_or_empty(text_col).alias("text")
    )
    content_hash = F.xxhash64("text").alias("content")
    return texts.join(F.broadcast(sampled), "id").select("text", content_hash, "label")


def deduplicate_examples(examples: DataFrame) -> DataFrame:
    """Keep one row per text and label, so duplicates are not overweighted in training."""
    return examples.dropDuplicates(["content", "label"])


def collect_examples(examples: DataFrame, max_rows: int) -> pa.Table:
    """Collect rows in a deterministic order, capped at `max_rows` even if ids are duplicated."""
    return examples.orderBy("content", "label").limit(max_rows).toArrow()

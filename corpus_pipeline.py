"""Five-stage pipeline that transforms raw documents into training sequences.

Each stage takes (spark, docs, sf_dir), where `sf_dir` is the directory containing the corpus
tables. Every stage except the last preserves the `documents` schema.
"""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from framemill.llm import queries
from framemill.llm.keys import unique_column_name
from framemill.llm.line_dedup import drop_repeated_lines
from framemill.llm.near_duplicates import drop_near_duplicates
from framemill.storage.scratch import scratch_scope


def keep_good_documents(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Filter documents by quality classifier score. All are dropped if there are no labels."""
    score_col = unique_column_name(docs, "score")
    scored_df = queries.train_holdout_quality_model(docs, sf_dir).score(
        docs, score_col=score_col
    )
    return scored_df.filter(F.col(score_col) >= queries.QUALITY_THRESHOLD).drop(
        score_col
    )


def deduplicate_lines(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Remove duplicate three-line spans and drop documents that contain nothing else."""
    return drop_repeated_lines(docs).withColumn(
        "n_chars", F.length("text").cast("long")
    )


def deduplicate_documents(
    spark: SparkSession, docs: DataFrame, sf_dir: str
) -> DataFrame:
    """Keep one document per near-duplicate cluster (80% similarity on five-word shingles)."""
    return drop_near_duplicates(docs)


def mix_documents(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Sample whole documents by source weight. A document sampled twice produces two rows."""
    return queries.plan_training_mix(docs, whole_documents=True).rows(with_places=False)


def pack_sequences(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Return one row per training sequence, with its token `ids`."""
    return queries.build_sequence_index(queries.build_training_sequences(docs), "ids")


STAGES = [
    ("quality_classifier", keep_good_documents),
    ("line_dedup", deduplicate_lines),
    ("near_dedup", deduplicate_documents),
    ("mixing", mix_documents),
    ("packing", pack_sequences),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Run the pipeline on `documents`. Each stage reads the previous stage's Parquet output.

    Outputs are written to the cluster's shared directory, and only the final one is retained.
    """
    docs = queries.read_corpus_table(spark, sf_dir)
    *intermediate_stages, (last_name, last_stage) = STAGES
    with scratch_scope() as materialize_result:
        for name, stage in intermediate_stages:
            with scratch_scope() as materialize_stage:
                docs = materialize_stage(stage(spark, docs, sf_dir), name)
        return materialize_result(last_stage(spark, docs, sf_dir), last_name)

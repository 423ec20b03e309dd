"""Train and apply a random forest frame classifier with Spark ML."""

import logging
import uuid
from datetime import datetime

from pyspark.ml import Pipeline, PipelineModel
from pyspark.ml.classification import RandomForestClassifier
from pyspark.ml.feature import StringIndexer
from pyspark.ml.functions import array_to_vector, vector_to_array
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from framemill.media.jpeg import decode_grey
from framemill.model.features import FEATURE_COUNT, Decoder, with_features
from framemill.operators.skew import prefilter_by_keys
from framemill.sinks.tables import Table
from framemill.storage.locations import escape_glob, qualify_location
from framemill.storage.scratch import materialize, scratch_scope

logger = logging.getLogger("framemill")

TREE_COUNT = 16
TREE_DEPTH = 5
SEED = 1


def get_latest_labels(verdicts: DataFrame) -> DataFrame:
    """Return the latest non-null `label` for each path, breaking ties by the smallest label."""
    sort_key = F.struct(-F.unix_micros("labelled_at"), "label")
    labelled_df = verdicts.filter(F.isnotnull("label"))
    return labelled_df.groupBy("path").agg(F.min_by("label", sort_key).alias("label"))


def build_labelled_examples(
    images: DataFrame, verdicts: DataFrame, decode: Decoder
) -> DataFrame:
    """Join the features of complete images to their labels, keeping image bytes out of the join."""
    features_df = with_features(
        prefilter_by_keys(images, verdicts, "path"), decode
    ).filter("is_whole")
    return features_df.join(get_latest_labels(verdicts), "path")


def training_report_table(spark: SparkSession, model_dir: str) -> Table:
    """Return the single-row table with the current `model` in `model_dir` and its `accuracy`."""
    return Table(spark, f"{model_dir}/report")


@scratch_scope()
def train(
    images: DataFrame,
    verdicts: DataFrame,
    model_dir: str,
    holdout_from: datetime | None = None,
    decode: Decoder = decode_grey,
) -> DataFrame:
    """Train on complete, labelled images older than `holdout_from`, and evaluate on the rest.

    A time-based split keeps near-identical neighbouring frames from leaking into the holdout set.
    Without `holdout_from`, all images are used for training. The model and its report are saved in
    `model_dir`. Stores and returns `path`, `label`, `predicted` and `confidence` for the holdout
    set.
    """
    spark = images.sparkSession
    examples = materialize(
        build_labelled_examples(images, verdicts, decode), "examples"
    )
    is_held_out = (
        F.col("modificationTime") >= F.lit(holdout_from)
        if holdout_from
        else F.lit(False)
    )
    train_df = examples.filter(~is_held_out & F.isnotnull("features"))

    model, model_name = None, None
    if not train_df.isEmpty():
        model = _fit(train_df)
        model_name = f"model-{uuid.uuid4().hex}"
        model.save(qualify_location(spark, f"{model_dir}/{model_name}"))

    holdout_df = predict(
        model, examples.filter(is_held_out).select("path", "label", "features")
    )
    holdout_df = Table(spark, f"{model_dir}/held_out").replace(holdout_df)
    report = holdout_df.agg(
        F.lit(model_name).cast("string").alias("model"),
        F.count("*").alias("held_out_count"),
        F.avg(F.col("predicted").eqNullSafe(F.col("label")).cast("double")).alias(
            "accuracy"
        ),
    )
    metrics = training_report_table(spark, model_dir).replace(report).first()
    logger.info(
        "accuracy on %d held-out images: %s", metrics.held_out_count, metrics.accuracy
    )
    return holdout_df


def classify(
    images: DataFrame, model_dir: str, predictions: Table, decode: Decoder = decode_grey
) -> DataFrame:
    """Overwrite `predictions` with each image's `predicted` label and `confidence`.

    Both are null if the image can't be decoded or the training set was empty.
    """
    model = load_model(images.sparkSession, model_dir)
    features_df = with_features(images, decode).select("path", "features")
    return predictions.replace(predict(model, features_df))


def load_model(spark: SparkSession, model_dir: str) -> PipelineModel | None:
    """Load the latest model from `model_dir`, or return None if the training set was empty."""
    name = training_report_table(spark, model_dir).read().first().model
    return name and PipelineModel.load(
        escape_glob(qualify_location(spark, f"{model_dir}/{name}"))
    )


def predict(model: PipelineModel | None, df: DataFrame) -> DataFrame:
    """Score each row, replacing `features` with `predicted` and `confidence`."""
    passthrough_cols = df.drop("features").columns
    if model is None:
        predicted = F.lit(None).cast("string")
        confidence = F.lit(None).cast("double")
    else:
        indexer, forest = model.stages
        # Score missing features as zeros and null out the result, to avoid decoding twice.
        vector = array_to_vector(F.coalesce("features", F.lit([0.0] * FEATURE_COUNT)))
        df = forest.transform(df.withColumn("vector", vector))
        has_features = F.isnotnull("features")
        labels = F.lit(list(indexer.labelsArray[0]))
        predicted = F.when(has_features, F.get(labels, F.col("prediction").cast("int")))
        confidence = F.when(has_features, F.array_max(vector_to_array("probability")))
    return df.select(
        *passthrough_cols, predicted.alias("predicted"), confidence.alias("confidence")
    )


def _fit(train_df: DataFrame) -> PipelineModel:
    indexer = StringIndexer(
        inputCol="label", outputCol="class", stringOrderType="alphabetAsc"
    )
    forest = RandomForestClassifier(
        featuresCol="vector",
        labelCol="class",
        numTrees=TREE_COUNT,
        maxDepth=TREE_DEPTH,
        seed=SEED,
    )
    vectors = train_df.select("label", array_to_vector("features").alias("vector"))
    return Pipeline(stages=[indexer, forest]).fit(vectors)

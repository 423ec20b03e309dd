"""Train the frame classifier on the store's labels and run inference on images and videos."""

from datetime import UTC, datetime

from pyspark.sql import DataFrame, SparkSession

from framemill.functions.paths import has_extension
from framemill.media.jpeg import decode_grey
from framemill.model.activity import detect_activity
from framemill.model.classifier import classify, train, training_report_table
from framemill.model.features import Decoder, with_features
from framemill.settings import VIDEO_EXTENSIONS
from framemill.sinks.tables import Table
from framemill.sources.store import is_input_file, read_table
from framemill.storage.scratch import materialize, scratch_folder, scratch_scope

HOLDOUT_FROM = datetime(2024, 5, 1, tzinfo=UTC)


def train_frame_classifier(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    holdout_from: datetime = HOLDOUT_FROM,
    decode: Decoder = decode_grey,
) -> DataFrame:
    """Train and save a model, and return its predictions on the time-based holdout set."""
    labels = read_table(spark, data_dir, "frame_labels")
    model_dir = output_dir or scratch_folder(spark, "model")
    predictions = train(
        _read_images(spark, data_dir), labels, model_dir, holdout_from, decode
    )
    return predictions.select("path", "label", "predicted")


def classify_frame_images(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    decode: Decoder = decode_grey,
) -> DataFrame:
    """Write and return a prediction for every image.

    Uses the model saved in `output_dir`, training one first if none exists.
    """
    model_dir = output_dir or scratch_folder(spark, "model")
    images = _read_images(spark, data_dir)
    with scratch_scope():
        if not training_report_table(spark, model_dir).exists():
            # Materialize features so training and scoring share one scan of the image content.
            images = materialize(with_features(images, decode), "features")
            train(
                images,
                read_table(spark, data_dir, "frame_labels"),
                model_dir,
                HOLDOUT_FROM,
            )
        return classify(
            images, model_dir, Table(spark, f"{model_dir}/predictions"), decode
        )


def video_activity_timeline(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    decode: Decoder = decode_grey,
) -> DataFrame:
    """Return each raw video frame with its predicted activity and that activity's time span.

    Uses the model saved in `output_dir`, training one first on all labelled images if none
    exists.
    """
    model_dir = output_dir or scratch_folder(spark, "activity")
    if not training_report_table(spark, model_dir).exists():
        labels = read_table(spark, data_dir, "frame_labels")
        train(_read_images(spark, data_dir), labels, model_dir, decode=decode)
    videos = read_table(spark, data_dir, "raw_videos").filter(
        is_input_file(*VIDEO_EXTENSIONS)
    )
    return detect_activity(videos, model_dir, f"{model_dir}/activity", decode)


def _read_images(spark: SparkSession, data_dir: str) -> DataFrame:
    return read_table(spark, data_dir, "frame_images").filter(
        has_extension("path", ".jpg")
    )

"""Detect activity over time by running the frame classifier directly on videos."""

import math

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from framemill.media.jpeg import decode_grey
from framemill.model.classifier import load_model, predict
from framemill.model.features import Decoder, extract_image_features
from framemill.operators.balance import MAX_TASKS, core_count, repartition_round_robin
from framemill.operators.frames import read_frames
from framemill.sinks.outputs import OutputTable
from framemill.sinks.tables import Table
from framemill.storage.scratch import materialize

# Spans are computed in blocks of this many frames, so a long video is processed in parallel.
BLOCK_FRAMES = 1 << 16

# Scored frames compress so well that Spark's size-based partitioning would give one task millions.
TASK_FRAMES = 1 << 17

# Span boundary column -> (source column for a single frame, aggregate used to merge spans).
_EXTENT = {
    "first_index": ("frame_index", F.min),
    "last_index": ("frame_index", F.max),
    "span_start_s": ("time_s", F.min),
    "span_end_s": ("time_s", F.max),
}


def scored_frames_table(spark: SparkSession, output_dir: str) -> OutputTable:
    """Return the table of per-frame predictions and videos that failed to open."""
    return OutputTable(spark, f"{output_dir}/frames", "frame_index")


def activity_spans_table(spark: SparkSession, output_dir: str) -> Table:
    """Return the table of spans: maximal runs of a video's frames with the same prediction."""
    return Table(spark, f"{output_dir}/spans")


def detect_activity(
    videos: DataFrame, model_dir: str, output_dir: str, decode: Decoder = decode_grey
) -> DataFrame:
    """Score Motion-JPEG frames with the saved model, and overwrite the frames and spans tables.

    Returns each frame's `path`, `frame_index`, `time_s` and `predicted`, with the `span_start_s`
    and `span_end_s` of its span. Frames without a prediction form spans too. No image is written.
    """
    spark = videos.sparkSession
    frames = read_frames(videos).select(
        "path", "frame_index", "time_s", "image", "error"
    )
    features_df = extract_image_features(frames, "image", decode).drop("is_whole")
    scored_df = predict(load_model(spark, model_dir), features_df)
    frames_with_spans = _with_span(
        scored_frames_table(spark, output_dir).replace(scored_df).rows
    )

    boundary_cols = ["span_start_s", "span_end_s"]
    frame_count = F.col("last_index").cast("bigint") - F.col("first_index") + 1
    spans = frames_with_spans.filter("frame_index = first_index").select(
        "path",
        "first_index",
        "predicted",
        *boundary_cols,
        frame_count.alias("frame_count"),
    )
    activity_spans_table(spark, output_dir).replace(spans)
    return frames_with_spans.select(
        "path", "frame_index", "time_s", "predicted", *boundary_cols
    )


def _with_span(frames: DataFrame) -> DataFrame:
    """Add the `first_index`, `last_index`, `span_start_s` and `span_end_s` of each frame's span.

    Spans are first computed within blocks. Only those at a block boundary, at most two per block,
    are then merged across blocks.
    """
    num_partitions = max(
        min(math.ceil(frames.count() / TASK_FRAMES), MAX_TASKS), core_count(frames)
    )
    initial_bounds = {name: F.col(source) for name, (source, _) in _EXTENT.items()}
    blocks = frames.withColumn("block", F.floor(F.col("frame_index") / BLOCK_FRAMES))
    blocks = repartition_round_robin(
        blocks, num_partitions, "path", "block"
    ).withColumns(initial_bounds)

    start = F.col("first_index")
    stop = F.col("last_index").cast("bigint") + 1
    at_boundary = ((start > 0) & (start % BLOCK_FRAMES == 0)) | (
        stop % BLOCK_FRAMES == 0
    )
    block_spans = materialize(
        _merge_adjacent_spans(blocks, "path", "block").withColumn("piece", start),
        "span-pieces",
    )
    boundary_spans = _merge_adjacent_spans(
        block_spans.filter((F.col("frame_index") == start) & at_boundary), "path"
    )
    boundary_spans = boundary_spans.select(
        "path", "piece", F.struct(*_EXTENT).alias("whole")
    )
    joined_df = block_spans.join(
        materialize(boundary_spans, "span-borders"), ["path", "piece"], "left"
    )
    bounds = (F.coalesce(f"whole.{name}", name).alias(name) for name in _EXTENT)
    return joined_df.select(*frames.columns, *bounds)


def _merge_adjacent_spans(spans: DataFrame, *keys: str) -> DataFrame:
    """Assign merged bounds to adjacent spans with the same prediction (gaps and islands)."""
    key_window = Window.partitionBy(*keys).orderBy("first_index")
    is_adjacent = (
        F.lag("last_index").over(key_window).eqNullSafe(F.col("first_index") - 1)
    )
    is_same_span = is_adjacent & F.lag("predicted").over(key_window).eqNullSafe(
        F.col("predicted")
    )
    marked_df = spans.withColumn("begin", F.when(~is_same_span, F.col("first_index")))
    marked_df = marked_df.withColumn("begin", F.max("begin").over(key_window))
    span_window = Window.partitionBy(*keys, "begin")
    bounds = {
        name: agg_func(name).over(span_window)
        for name, (_, agg_func) in _EXTENT.items()
    }
    return marked_df.withColumns(bounds).drop("begin")

"""Trace the lineage of images and segments back to their source videos."""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from framemill.functions.names import parse_segment_name
from framemill.functions.paths import file_name, to_uri, remove_colons
from framemill.operators.skew import join_lookup, sum_before
from framemill.operators.slices import slice_videos
from framemill.storage.scratch import materialize, scratch_scope

_TIMELINE_BLOCK_SECONDS = 1024


def source_columns() -> list[Column]:
    """Return video file metadata columns, prefixed to avoid collisions with image columns."""
    return [
        F.col(name).alias(f"source_{name}")
        for name in ("path", "modificationTime", "length")
    ]


def get_image_references(manifest: DataFrame) -> DataFrame:
    """Return the manifest rows that reference an image, with `path` set to the image URI."""
    return manifest.filter(F.col("img_path").isNotNull()).select(
        to_uri("img_path").alias("path"),
        *source_columns(),
        *manifest.drop("path", "modificationTime", "length").columns,
    )


def parse_segment_names(clips: DataFrame) -> DataFrame:
    """Parse `recording`, `start_s`, `end_s` and `extension`, dropping clips with no valid range."""
    return clips.withColumns(parse_segment_name("path")).filter("start_s < end_s")


def match_images(images: DataFrame, manifest: DataFrame) -> DataFrame:
    """Join images to the manifest rows that reference them, returning one row per match."""
    return join_lookup(get_image_references(manifest), images, "path")


def attach_frame_sources(manifest: DataFrame, catalog: DataFrame) -> DataFrame:
    """Return each manifest row's image URI, left joined to its source video's catalog entry."""
    frames = manifest.select(
        F.col("path").alias("source_path"),
        to_uri("img_path").alias("image_uri"),
        "recorded_at",
    )
    return join_lookup(frames, catalog.select(*source_columns()), "source_path", "left")


def attach_clip_sources(clips: DataFrame, catalog: DataFrame) -> DataFrame:
    """Look up each clip's source by file name, attaching the catalog entry if the match is unique.

    The catalog is first aggregated to one row per file name, so duplicate names do not cause join
    fan-out. The number of matches is reported in `source_count`.
    """
    sources = catalog.groupBy(
        remove_colons(file_name("path")).alias("source_name")
    ).agg(
        F.count("*").alias("source_count"),
        F.min(F.struct(*source_columns())).alias("source"),
    )
    parsed_clips = clips.select("path").withColumns(parse_segment_name("path"))
    parsed_clips = parsed_clips.withColumn(
        "source_name", F.concat(file_name("recording"), "extension")
    )
    return (
        join_lookup(parsed_clips, sources, "source_name", "left")
        .withColumn("source", F.when(F.col("source_count") == 1, F.col("source")))
        .fillna({"source_count": 0})
        .select("path", "start_s", "end_s", "source_count", "source.*")
    )


def build_frame_timeline(clips: DataFrame) -> DataFrame:
    """Return one row per segment frame with its time offset and index in the full recording.

    To avoid sorting individual frames, each slice gets its starting index from a cumulative sum of
    frame counts before it is exploded.
    """
    slices = slice_videos(parse_segment_names(clips), images=False).filter(
        F.col("frame_count") > 0
    )
    order_cols = ["start_s", "end_s", "path", "first_index"]
    slices = slices.select(
        "recording",
        "extension",
        *order_cols,
        "timescale",
        "ticks",
        F.array_size("ticks").alias("size"),
    )
    block_cols = {
        "start_block": F.floor(F.col("start_s") / _TIMELINE_BLOCK_SECONDS),
        "end_block": F.struct(
            "start_s", F.floor(F.col("end_s") / _TIMELINE_BLOCK_SECONDS)
        ),
    }
    with scratch_scope() as persist_result:
        slices_with_blocks = materialize(slices, "slices").withColumns(block_cols)
        indexed_slices = sum_before(
            slices_with_blocks,
            "size",
            ["recording", "extension"],
            list(block_cols),
            order_cols,
        )
        indexed_slices = persist_result(indexed_slices.drop(*block_cols), "timeline")
    return indexed_slices.select(
        "*", F.posexplode("ticks").alias("position", "tick")
    ).select(
        "path",
        (F.col("first_index") + F.col("position")).alias("frame_index"),
        "recording",
        "extension",
        (F.col("start_s") + F.col("tick") / F.col("timescale")).alias("source_time_s"),
        (F.col("sum_before") + F.col("position")).alias("timeline_index"),
    )

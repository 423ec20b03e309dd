"""Frame manifest audits that report extracted frames, missing images and pending videos."""

from collections.abc import Mapping
from functools import reduce

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from framemill.functions.names import parse_frame_index
from framemill.functions.paths import to_local_path, to_uri
from framemill.operators.contents import with_content_hash
from framemill.operators.quality import LAYER_RULES, Rules, count_failures
from framemill.plans.lineage import get_image_references

_GAP_BLOCK_FRAMES = 4096


def count_frames_per_video(manifest: DataFrame) -> DataFrame:
    """Count rows and distinct images per video. More rows than images suggests a rerun."""
    return manifest.groupBy("path").agg(
        F.count("*").alias("row_count"),
        F.count_distinct(to_uri("img_path")).alias("image_count"),
        F.min("recorded_at").alias("first_recorded_at"),
        F.max("recorded_at").alias("last_recorded_at"),
    )


def find_frame_gaps(manifest: DataFrame) -> DataFrame:
    """Return the ranges of frame indices missing from each video's image names, up to its maximum.

    Indices are grouped into bounded blocks. Gaps are detected within each block and between block
    boundaries, so no task has to sort all frames of a long video.
    """
    blocks = (
        manifest.select("path", parse_frame_index("img_path").alias("number"))
        .groupBy(F.floor(F.col("number") / _GAP_BLOCK_FRAMES), "path")
        .agg(F.sort_array(F.collect_set("number")).alias("numbers"))
        .filter(F.array_size("numbers") > 0)
    )
    indices = F.col("numbers")
    adjacent_pairs = F.transform(
        indices, lambda x, i: F.struct(F.get(indices, i - 1), x)
    )
    intra_block_pairs = blocks.select(
        "path", F.inline(adjacent_pairs).alias("below", "above")
    )
    block_bounds = blocks.select(
        "path", indices[0].alias("first"), F.array_max(indices).alias("last")
    )
    prev_block_end = F.lag("last", default=-1).over(
        Window.partitionBy("path").orderBy("first")
    )
    cross_block_pairs = block_bounds.select(
        "path", prev_block_end.alias("below"), F.col("first").alias("above")
    )
    return (
        intra_block_pairs.union(cross_block_pairs)
        .selectExpr(
            "path",
            "below + 1 AS first_missing",
            "above - 1 AS last_missing",
            "above - below - 1 AS missing_count",
        )
        .filter("missing_count > 0")
    )


def reconcile_images(images: DataFrame, manifest: DataFrame) -> DataFrame:
    """Classify each existing or referenced image as 'missing', 'orphan', 'shared' or 'ok'."""
    reference_counts = (
        get_image_references(manifest)
        .groupBy("path")
        .agg(
            F.count("*").alias("manifest_rows"),
            F.count_distinct("source_path").alias("source_count"),
        )
    )
    status = (
        F.when(F.isnull("exists"), "missing")
        .when(F.col("source_count") == 0, "orphan")
        .when(F.col("source_count") > 1, "shared")
        .otherwise("ok")
    )
    return (
        images.select("path", "length", F.lit(True).alias("exists"))
        .join(reference_counts, "path", "full")
        .fillna({"manifest_rows": 0, "source_count": 0})
        .select(
            F.col("path").alias("image_uri"),
            status.alias("status"),
            "manifest_rows",
            "source_count",
            "length",
        )
    )


def find_videos_to_extract(catalog: DataFrame, manifest: DataFrame) -> DataFrame:
    """Return videos not yet extracted (`reason` 'new') or modified since extraction ('changed')."""
    extracted_versions = (
        manifest.filter(F.isnotnull("img_path"))
        .groupBy("path")
        .agg(F.max("modificationTime").alias("extracted_version"))
    )
    version = F.col("extracted_version")
    reason = F.when(version.isNull(), "new").when(
        F.col("modificationTime") > version, "changed"
    )
    return (
        catalog.join(extracted_versions, "path", "left")
        .withColumn("reason", reason)
        .filter(F.isnotnull("reason"))
    )


def count_rows_per_stage(
    videos: DataFrame, manifest: DataFrame, images: DataFrame
) -> DataFrame:
    """Count rows after each stage to show where rows are dropped or duplicated.

    The match count is the sum of per-image reference counts, which avoids join fan-out.
    """
    reference_counts = get_image_references(manifest).groupBy("path").count()
    images_with_counts = images.select("path").join(reference_counts, "path", "left")
    stage_counts = [
        _aggregate_stage_counts(videos, videos=F.count("*")),
        _aggregate_stage_counts(
            manifest, manifest=F.count("*"), manifest_with_image=F.count("img_path")
        ),
        _aggregate_stage_counts(
            images_with_counts,
            images=F.count("*"),
            matched=F.zeroifnull(F.sum("count")),
        ),
    ]
    return reduce(DataFrame.union, stage_counts)


def build_rule_report(
    videos: DataFrame,
    manifest: DataFrame,
    images: DataFrame,
    rules: Mapping[str, Rules] = LAYER_RULES,
) -> DataFrame:
    """Count the rows that pass and fail each data quality rule on each layer's raw input."""
    layer_inputs = {
        "bronze": videos.withColumn("local_path", to_local_path("path")),
        "silver": manifest.withColumn("local_path", to_local_path("path")),
        "gold": with_content_hash(images),
    }
    layer_reports = [
        count_failures(layer_inputs[layer], layer_rules).select(
            F.lit(layer).alias("layer"), "*"
        )
        for layer, layer_rules in rules.items()
    ]
    return reduce(DataFrame.union, layer_reports)


def _aggregate_stage_counts(df: DataFrame, **count_exprs: Column) -> DataFrame:
    totals = df.agg(*(expr.alias(stage) for stage, expr in count_exprs.items()))
    return totals.unpivot([], list(count_exprs), "stage", "row_count")

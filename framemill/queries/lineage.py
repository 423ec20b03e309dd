"""Lineage queries that trace the store's images and clips to their source videos."""

from pyspark.sql import DataFrame, SparkSession

from framemill.functions.paths import is_direct_child
from framemill.operators.contents import with_content_hash
from framemill.plans import lineage
from framemill.queries import sql_parts as sql
from framemill.settings import VIDEO_EXTENSIONS
from framemill.sources.store import FRAME_FOLDER, is_input_file, read_table


def gold_image_batch_join(
    spark: SparkSession, data_dir: str, folder: str = FRAME_FOLDER
) -> DataFrame:
    """Hash the images directly in `folder` and join them to the manifest, one row per match."""
    is_image = is_input_file(".jpg") & is_direct_child("path", folder)
    images = with_content_hash(
        read_table(spark, data_dir, "frame_images").filter(is_image)
    )
    metadata_df = images.drop("content")
    matched_df = lineage.match_images(
        metadata_df, read_table(spark, data_dir, "frame_manifest")
    )
    source_columns = ["source_path", "source_modificationTime", "source_length"]
    return matched_df.select(*metadata_df.columns, "img_path", *source_columns)


def frames_with_source(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each manifest row with its image URI and its source video's current catalog entry."""
    return lineage.attach_frame_sources(
        read_table(spark, data_dir, "frame_manifest"),
        read_table(spark, data_dir, "video_catalog"),
    )


FRAMES_WITH_SOURCE_SQL = f"""
SELECT m.path AS source_path, {sql.IMAGE_URI} AS image_uri, recorded_at,
    c.modificationTime AS source_modificationTime, c.length AS source_length
FROM frame_manifest m LEFT JOIN video_catalog c ON m.path = c.path
"""


def clips_with_source(spark: SparkSession, data_dir: str) -> DataFrame:
    """Join clips to the catalog by file name; the source is null if unmatched or ambiguous."""
    is_video = is_input_file(*VIDEO_EXTENSIONS)
    return lineage.attach_clip_sources(
        read_table(spark, data_dir, "video_clips").filter(is_video),
        read_table(spark, data_dir, "video_catalog").filter(is_video),
    )


CLIPS_WITH_SOURCE_SQL = f"""
WITH clips AS (
    SELECT path, {sql.SEGMENT_PARTS} AS part FROM video_clips WHERE {sql.IS_VISIBLE} AND {sql.IS_VIDEO}
), videos AS (
    SELECT *, replace({sql.FILE_NAME}, ':', '') AS name
    FROM video_catalog WHERE {sql.IS_VISIBLE} AND {sql.IS_VIDEO}
)
SELECT clips.path,
    TRY_CAST(part.start_s AS INT) AS start_s, TRY_CAST(part.end_s AS INT) AS end_s,
    count(name) AS source_count,
    if(count(name) = 1, min(videos.path), NULL) AS source_path,
    if(count(name) = 1, min(modificationTime), NULL) AS source_modificationTime,
    if(count(name) = 1, min(length), NULL) AS source_length
FROM clips LEFT JOIN videos ON name = string_split(part.recording, '/')[-1] || part.extension
GROUP BY clips.path, part
"""


def frame_source_timeline(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each clip frame with its time offset and frame number in the source recording."""
    clips = read_table(spark, data_dir, "video_clips").filter(
        is_input_file(*VIDEO_EXTENSIONS)
    )
    return lineage.build_frame_timeline(clips)

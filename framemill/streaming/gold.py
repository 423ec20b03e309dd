"""Build the gold table from images that other runs have written and recorded in a frame manifest.

The image stream must emit each path once. It may be a listing without content, as returned by
`stream_folder`. That is cheaper: only paths are joined, and each file is read by the task that
writes it.

Each batch scans the stored manifest references, but shuffles only those that match its paths.
"""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from framemill.functions.names import parse_frame_index
from framemill.functions.paths import file_name, to_local_path
from framemill.operators.balance import can_broadcast
from framemill.operators.skew import join_lookup, semi_join, anti_join
from framemill.plans.lineage import get_image_references
from framemill.plans.medallion import Lakehouse, load_images
from framemill.sinks.tables import Table
from framemill.sources.schemas import FILE_CONTENT
from framemill.storage.scratch import materialize, scratch_scope
from framemill.streaming.runner import MicroBatch, StreamRun

_REFERENCE_KEY = ["path", "source_path"]
_REFERENCE_SCHEMA = "path string, source_path string, recorded_at timestamp"
_IMAGE_SCHEMA = f"{FILE_CONTENT}, content_hash string"


@scratch_scope()
def load_gold(
    images: DataFrame, manifest: DataFrame, lake: Lakehouse, run: StreamRun
) -> DataFrame:
    """Append each incoming image and its hash to gold, once per source version that references it.

    The static `manifest` must be complete: an image missing from it is skipped permanently. Use
    `LateMetadataJoin` if manifest rows can arrive late.
    """
    references = get_image_references(
        manifest.select("path", "modificationTime", "length", "img_path")
    )
    sources = materialize(references.drop("img_path").distinct(), "sources")

    def append_batch(batch: MicroBatch) -> None:
        lookup_df = sources
        if not can_broadcast(sources):
            # Semi-join on path first to reduce the lookup side to the size of the batch. Unless
            # the batch is huge, Spark broadcasts the result and avoids shuffling the images.
            lookup_df = materialize(semi_join(sources, batch.rows, "path"), "sources")
        matched = load_images(join_lookup(lookup_df, batch.rows, "path"))
        lake.gold.append(_with_derived_columns(matched), batch.token)

    run.for_each_batch(images, append_batch)
    return lake.gold.read()


class LateMetadataJoin:
    """Joins an image stream with a manifest stream, regardless of arrival order.

    A stream-stream join would either keep all image content in state or drop late rows. Both
    sides are buffered in tables instead, so any delay is tolerated and pending images can be
    queried. Gold gets one row per image and source video, with the earliest time at which that
    reference was recorded.

    The `mentions` table records the batch in which each image and manifest reference arrived. All
    matching runs against it, so image content is only read in order to be written.
    """

    def __init__(self, lake: Lakehouse):
        self.gold = lake.table("gold", key="path")
        self._mentions = Table(
            lake.spark, f"{lake.root}/mentions", schema=_REFERENCE_SCHEMA
        )
        self._unclaimed = Table(
            lake.spark, f"{lake.root}/unclaimed", "path", schema=_IMAGE_SCHEMA
        )

    def run(self, images: DataFrame, manifest: DataFrame, run: StreamRun) -> None:
        """Process the union of both streams, so that a row on either side triggers a batch."""
        references = (
            get_image_references(manifest)
            .filter(_is_manifest_reference())
            .select(*_REFERENCE_KEY, "recorded_at")
        )
        run.for_each_batch(
            images.unionByName(references, allowMissingColumns=True), self._match
        )

    def pending(self) -> DataFrame:
        """Return the images, with content, that no manifest row references yet."""
        buffered = self._unclaimed.read()
        referenced = (
            self._mentions.read()
            .filter(_is_manifest_reference())
            .select("path")
            .distinct()
        )
        return buffered.join(referenced, "path", "left_anti")

    def status(self) -> DataFrame:
        """Return gold rows as 'matched' and unmatched images as 'pending', without content."""
        matched = self.gold.read().withColumn("status", F.lit("matched"))
        pending = self.pending().withColumn("status", F.lit("pending"))
        return matched.unionByName(pending, allowMissingColumns=True).select(
            "path", "content_hash", "source_path", "first_recorded_at", "status"
        )

    def _match(self, batch: MicroBatch) -> None:
        events = self._mentions_of(batch)
        references = events.filter(_is_manifest_reference())
        arrivals = events.filter(~_is_manifest_reference())

        images = batch.rows.filter(~_is_manifest_reference()).drop(
            "source_path", "recorded_at"
        )
        pending = anti_join(arrivals.filter("is_new"), references, "path")
        self._unclaimed.append(
            load_images(semi_join(images, pending, "path")), batch.token
        )

        matched = load_images(join_lookup(references, images, "path"))
        if self.gold.exists():
            late_matches = semi_join(
                arrivals.filter("NOT is_new"), references.filter("is_new"), "path"
            )
            matched = matched.unionByName(
                join_lookup(references, self._stored(late_matches), "path")
            )
        self.gold.upsert(_with_derived_columns(matched.drop("is_new")), batch.token)

    def _mentions_of(self, batch: MicroBatch) -> DataFrame:
        """Record the batch and return the image arrival and all references for each of its paths.

        `is_new` is true if this batch introduced the row or gave it an earlier `first_recorded_at`.
        """
        earliest = batch.rows.groupBy(*_REFERENCE_KEY).agg(
            F.min("recorded_at").alias("recorded_at")
        )
        batch_events = self._mentions.append(earliest, batch.token)
        history = semi_join(self._mentions.read(with_batch=True), batch_events, "path")
        earliest_event_batch = F.min_by("batch", F.struct("recorded_at", "batch"))
        deduplicated = history.groupBy(*_REFERENCE_KEY).agg(
            F.min("recorded_at").alias("first_recorded_at"),
            (earliest_event_batch == self._mentions.batches()[-1]).alias("is_new"),
        )
        return materialize(deduplicated, "mentions")

    def _stored(self, paths: DataFrame) -> DataFrame:
        """Look up images from earlier batches, either buffered or in gold for another video."""
        paths = materialize(paths.select("path"), "released")
        buffered = self._unclaimed.lookup(paths)
        gold_images = self.gold.lookup(anti_join(paths, buffered, "path")).select(
            *buffered.columns
        )
        return buffered.union(gold_images.dropDuplicates(["path"]))


def _is_manifest_reference() -> Column:
    return F.isnotnull("source_path")


def _with_derived_columns(df: DataFrame) -> DataFrame:
    """Add the gold columns derived from `path` and `source_path`."""
    return df.withColumns(
        {
            "local_path": to_local_path("source_path"),
            "frame_index": parse_frame_index("path"),
            "file_name": file_name("path"),
        }
    )

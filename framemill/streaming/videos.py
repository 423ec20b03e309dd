"""Streaming jobs that split incoming videos and extract frames."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from framemill import settings
from framemill.media.tools import Codec, Cutter
from framemill.operators.contents import has_content
from framemill.operators.versions import with_bytes
from framemill.plans.extract import frame_table, build_frame_table_rows
from framemill.plans.split import segment_log
from framemill.sinks.outputs import Outcome, OutputTable
from framemill.streaming.repeats import deduplicate_stream
from framemill.streaming.runner import MicroBatch, StreamRun


def split_uploads(
    uploads: DataFrame,
    output_dir: str,
    run: StreamRun,
    seconds: int = settings.DEFAULT_SEGMENT_SECONDS,
    cutter: Cutter | None = None,
) -> Outcome:
    """Split each upload into segment files once, and append the segments to a manifest.

    Uploads are deduplicated by `arrival_id`, so two versions of one path both keep their segments.
    Only metadata goes through stateful deduplication; the result is unioned with the full uploads
    so that both arrive in the same batch.
    """
    settings.check_segment_seconds(seconds)
    location = f"{output_dir}/_manifests/upload_segments"
    manifest = OutputTable(uploads.sparkSession, location, "output_paths")
    metadata = uploads.drop("content")

    def split_batch(batch: MicroBatch) -> None:
        is_upload = F.isnull("is_new")
        upload_counts = batch.rows.groupBy(*metadata.columns).agg(
            F.count_if(is_upload).alias("copies"), F.bool_or("is_new").alias("is_new")
        )
        new_uploads = with_bytes(
            upload_counts.filter("is_new"), batch.rows.filter(is_upload)
        )
        log_df = segment_log(
            new_uploads.select(*uploads.columns), output_dir, seconds, cutter
        )
        manifest.append(log_df, batch.token)

    first_seen = deduplicate_stream(metadata, F.col("arrival_id")).withColumn(
        "is_new", F.lit(True)
    )
    run.for_each_batch(
        uploads.unionByName(first_seen, allowMissingColumns=True), split_batch
    )
    return manifest.outcome()


def extract_arriving_clips(
    clips: DataFrame, location: str, run: StreamRun, codec: Codec | None = None
) -> Outcome:
    """Append each new clip's frames, with content and hash, to the frame table at `location`."""
    table = frame_table(clips.sparkSession, location)
    if has_content(clips) and codec is None:
        frames = build_frame_table_rows(clips)
        run.for_each_batch(frames, lambda batch: table.append(batch.rows, batch.token))
    else:
        # Opening files requires planning steps that can only run on a batch DataFrame.
        run.for_each_batch(
            clips,
            lambda batch: table.append(
                build_frame_table_rows(batch.rows, codec), batch.token
            ),
        )
    return table.outcome()

"""Test that a Python worker buffers only a few megabytes, regardless of its task's row count.

All test data is synthetic.
"""

import tracemalloc

import pytest
from pyspark.sql import functions as F

from framemill.operators.probe import probe_videos
from framemill.operators.rowwise import expand_rows
from framemill.operators.slices import slice_videos
from framemill.sinks.files import write_files
from tests.support.footage import images, sha512, video
from tests.support.rows import file_row, frame

MAX_PEAK_BYTES = 8 << 20


@pytest.fixture
def session(spark):
    """Return a new session with no configuration left over from earlier jobs."""
    return spark.newSession()


@pytest.fixture
def steps(session, monkeypatch):
    """Record output row count and peak bytes per `mapInArrow` step, run locally as one batch."""
    metrics, df_class = [], type(session.range(0))
    map_in_arrow = df_class.mapInArrow

    def traced_map_in_arrow(df, func, schema):
        batches = df.toArrow().combine_chunks().to_batches()
        tracemalloc.start()
        try:
            metrics.append(
                (sum(map(len, func(iter(batches)))), tracemalloc.get_traced_memory()[1])
            )
        finally:
            tracemalloc.stop()
        return map_in_arrow(df, func, schema)

    monkeypatch.setattr(df_class, "mapInArrow", traced_map_in_arrow)
    return metrics


def peak_bytes(df, func, input_cols, output_schema):
    """Return the peak Python memory usage of `expand_rows`, measured from its first row onward."""

    def traced_func(row_id, last_id, *values):
        if row_id == 0:
            tracemalloc.start()
        for result in func(*values):
            yield result | {"peak": tracemalloc.get_traced_memory()[1]}
        if row_id == last_id:
            tracemalloc.stop()

    args = ["id", F.lit(df.count() - 1), *input_cols]
    expanded_df = expand_rows(
        df, traced_func, args, f"{output_schema}, peak bigint", drop=input_cols
    )
    return expanded_df.agg(F.max("peak")).first()[0]


def test_video_input_uses_bounded_memory(session):
    content = F.rpad(F.col("id").cast("string"), 100_000, "x").cast("binary")
    videos_df = session.range(0, 1000, 1, 1).withColumn("content", content)
    peak = peak_bytes(
        videos_df, lambda content: [{"size": len(content)}], ["content"], "size int"
    )
    assert peak < MAX_PEAK_BYTES


def test_decoded_frame_output_uses_bounded_memory(session):
    def decode():
        return ({"image": bytes(300)} for _ in range(50))

    assert (
        peak_bytes(session.range(0, 1000, 1, 1), decode, [], "image binary")
        < MAX_PEAK_BYTES
    )


def test_frame_slice_output_uses_bounded_memory(session):
    def generate_slice():
        yield {
            "images": [bytes(300) for _ in range(50)],
            "ticks": list(range(1000, 1050)),
        }

    output_schema = "images array<binary>, ticks array<bigint>"
    assert (
        peak_bytes(session.range(0, 1000, 1, 1), generate_slice, [], output_schema)
        < MAX_PEAK_BYTES
    )


def test_frame_input_uses_bounded_memory(session):
    image = F.rpad(F.col("id").cast("string"), 2000, "x").cast("binary")
    frames_df = session.range(0, 20_000, 1, 1).withColumn("image", image)
    peak = peak_bytes(
        frames_df, lambda image: [{"action": "kept"}], ["image"], "action string"
    )
    assert peak < MAX_PEAK_BYTES


@pytest.mark.parametrize(("own", "expected"), [(None, 1 << 20), (3 << 20, 3 << 20)])
def test_write_files_uses_small_arrow_batches_unless_overridden(
    session, tmp_path, own, expected
):
    if own:
        session.conf.set("spark.sql.execution.arrow.maxBytesPerBatch", own)
    files_df = session.range(1).selectExpr("'a.mov' AS rel_path", "X'00' AS content")

    assert write_files(files_df, str(tmp_path)).first().action == "written"
    assert (
        session._jsparkSession.sessionState().conf().arrowMaxBytesPerBatch() == expected
    )


def test_writing_and_probing_large_batch_uses_bounded_memory(session, steps, tmp_path):
    content = F.rpad(F.col("id").cast("string"), 100_000, "x").cast("binary")
    clips_df = session.range(200).select(
        F.expr("id || '.mp4' AS rel_path"), content.alias("content")
    )

    write_files(clips_df, str(tmp_path))
    probe_videos(clips_df)

    assert [count for count, _ in steps] == [200, 200]
    assert max(peak for _, peak in steps) < MAX_PEAK_BYTES
    for n in range(200):
        assert (tmp_path / f"{n}.mp4").read_text() == str(n).ljust(100_000, "x")


def test_slicing_long_video_uses_bounded_memory(session, steps):
    samples = images(5000, "x" * 4000)
    videos_df = frame(
        session, "raw_videos", [file_row("dbfs:/long.mp4", video(samples))]
    )

    slices_df = slice_videos(videos_df).select("first_index", "images")

    [(count, peak)] = steps
    assert count == 20
    assert peak < MAX_PEAK_BYTES
    assert [
        image
        for _, slice_images in sorted(slices_df.collect())
        for image in slice_images
    ] == samples


def test_frame_metadata_output_uses_bounded_memory(session, steps):
    def generate_metadata(clip_id):
        return ({"name": f"{n:0120}.jpg", "hash": sha512(bytes(n))} for n in range(50))

    expand_rows(
        session.range(1000), generate_metadata, ["id"], "name string, hash string"
    )

    [(count, peak)] = steps
    assert count == 50_000
    assert peak < 2 << 20


@pytest.mark.parametrize("rel_path", ["long.mov", "new folder/long.mov"])
def test_long_video_is_written_without_in_memory_copy(
    session, steps, tmp_path, rel_path
):
    content = bytes(range(256)) * 80_000
    videos_df = frame(session, "raw_videos", [file_row(rel_path, content)])

    write_files(videos_df.withColumnRenamed("path", "rel_path"), str(tmp_path))

    [(_, peak)] = steps
    assert peak < MAX_PEAK_BYTES
    assert (tmp_path / rel_path).read_bytes() == content

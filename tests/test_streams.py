"""Test that streaming output is independent of input order, batching, restarts and replays.

The videos, images and notifications are synthetic, and some are deliberately corrupt.
"""

import random
import threading
import time
import uuid

import pyarrow.parquet as pq
import pytest

from framemill.functions.paths import has_extension
from framemill.operators import balance
from framemill.queries import streams
from framemill.settings import VIDEO_EXTENSIONS
from framemill.sinks.tables import Table
from framemill.sources.folders import stream_folder
from framemill.sources.schemas import TABLE_SCHEMAS
from framemill.sources.store import is_input_file, read_table, stream_rows
from framemill.streaming import monitors
from framemill.streaming.ingest import ingest_notifications
from framemill.streaming.runner import StreamRun
from framemill.streaming.videos import extract_arriving_clips, split_uploads
from tests.support import brute_force
from tests.support.footage import images, video
from tests.support.rows import (
    arrow_table,
    at,
    to_multiset,
    file_row,
    snapshot_files,
    make_folder,
    notification_row,
    read_rows,
    run_sql,
)
from tests.support.stops import stop_after_commit, stop_before_commit


class Inbox:
    """A streaming source directory that is read one file per micro-batch."""

    def __init__(self, spark, tmp_path, table):
        self.spark = spark
        self.table = table
        self.folder = tmp_path / table
        self.folder.mkdir()

    def deliver(self, *rows):
        pq.write_table(arrow_table(self.table, rows), self.folder / ".delivery")
        (self.folder / ".delivery").rename(self.folder / f"{time.time_ns()}.parquet")
        time.sleep(0.01)

    def shuffled_thirds(self, store):
        rows = read_rows(store, self.table)
        random.Random(0).shuffle(rows)
        return [rows[n::3] for n in range(3)]

    def stream(self):
        schema = TABLE_SCHEMAS[self.table]
        return stream_rows(self.spark, str(self.folder), schema, files_per_batch=1)


@pytest.fixture
def run(tmp_path, configure):
    configure("spark.sql.shuffle.partitions", 2)
    return StreamRun(str(tmp_path / "checkpoint"))


def run_with_failures(job, store, *inboxes, table=""):
    """Run the job on three batches, failing the first before a commit and the second just after."""
    inbox_batches = [inbox.shuffled_thirds(store) for inbox in inboxes]
    for n, inject_failure in enumerate([stop_before_commit, stop_after_commit, None]):
        for inbox, batches in zip(inboxes, inbox_batches, strict=True):
            inbox.deliver(*batches[n])
        if inject_failure:
            with inject_failure(table, after=n):
                job()
    return job()


@pytest.mark.parametrize(
    ("monitor", "table", "statement"),
    [
        (
            monitors.track_first_arrivals,
            "video_arrivals",
            streams.STREAM_VIDEO_ARRIVALS_SQL,
        ),
        (
            monitors.track_overwrites,
            "video_arrivals",
            streams.STREAM_OVERWRITTEN_VIDEOS_SQL,
        ),
        (monitors.track_volume, "video_arrivals", streams.STREAM_ARRIVAL_VOLUME_SQL),
        (monitors.track_rules, "image_arrivals", streams.STREAM_EXPECTATION_COUNTS_SQL),
    ],
    ids=["first arrivals", "overwrites", "volume", "rules"],
)
def test_monitors_count_each_notification_exactly_once(
    spark, tmp_path, awkward_store, run, monitor, table, statement
):
    inbox = Inbox(spark, tmp_path, table)
    filters = {
        monitors.track_first_arrivals: is_input_file(".mov"),
        monitors.track_rules: "true",
    }
    notifications_df = inbox.stream().filter(
        filters.get(monitor, has_extension("path", *VIDEO_EXTENSIONS))
    )

    result_df = run_with_failures(
        lambda: monitor(notifications_df, f"{tmp_path}/t", run), awkward_store, inbox
    )

    expected = run_sql(awkward_store, statement)
    assert to_multiset(result_df, *expected.column_names) == to_multiset(
        expected.to_pylist()
    )


def test_uploads_are_split_exactly_once(spark, tmp_path, awkward_store, run):
    inbox = Inbox(spark, tmp_path, "video_uploads")
    uploads_df = inbox.stream().filter(is_input_file(*VIDEO_EXTENSIONS))

    result = run_with_failures(
        lambda: split_uploads(uploads_df, str(tmp_path / "out"), run, 20),
        awkward_store,
        inbox,
    )

    columns = [
        "arrival_id",
        "path",
        "duration_in_secs",
        "start_s",
        "end_s",
        "frame_count",
    ]
    expected = list(brute_force.stream_split_videos(awkward_store))
    assert to_multiset(result.rows, *columns) == to_multiset(expected)
    assert len(snapshot_files(tmp_path / "out/videos")) == len(expected)
    assert set(to_multiset(result.problems, "arrival_id").values()) == {1}


def test_long_uploads_in_large_batches_are_split_exactly_once(
    spark, tmp_path, run, monkeypatch
):
    monkeypatch.setattr(balance, "TASK_BYTES", 1)
    inbox = Inbox(spark, tmp_path, "video_uploads")
    short_upload = notification_row(1, "short.mp4", video(images(2)))
    long_upload = notification_row(2, "long.mp4", video(images(40)), length=2**31)
    for batch in (
        [short_upload],
        [long_upload, short_upload, long_upload],
        [long_upload],
    ):
        inbox.deliver(*batch)

    segments_df = split_uploads(inbox.stream(), f"{tmp_path}/out", run, 20).rows

    assert to_multiset(segments_df, "arrival_id", "start_s") == to_multiset(
        [(1, 0), (2, 0), (2, 20)]
    )


def test_frames_of_arriving_clips_are_appended_exactly_once(
    spark, tmp_path, awkward_store, run
):
    inbox = Inbox(spark, tmp_path, "video_clips")
    table_path = str(tmp_path / "frames")
    clips_df = inbox.stream().filter(is_input_file(*VIDEO_EXTENSIONS))

    result = run_with_failures(
        lambda: extract_arriving_clips(clips_df, table_path, run), awkward_store, inbox
    )

    columns = ["path", "modificationTime", "frame_index", "image_length", "image_hash"]
    expected = list(brute_force.stream_extract_frames(awkward_store))
    assert to_multiset(result.rows, *columns) == to_multiset(expected)


def test_extracts_all_frames_from_batch_of_mixed_size_clips(spark, tmp_path, run):
    inbox = Inbox(spark, tmp_path, "video_clips")
    lengths = [1, 2**31, None]
    inbox.deliver(
        *(file_row(f"{n}.mp4", video(images(300)), length=n) for n in lengths)
    )
    frames_df = extract_arriving_clips(inbox.stream(), f"{tmp_path}/frames", run).rows
    expected = [
        (length, *indexed_image)
        for length in lengths
        for indexed_image in enumerate(images(300))
    ]
    assert to_multiset(frames_df, "length", "frame_index", "image") == to_multiset(
        expected
    )


def test_extracts_frames_from_folder_stream(spark, tmp_path, run):
    folder = make_folder(
        tmp_path / "clips", {"a.mp4": video(images(2)), "bad.mp4": b"junk"}
    )
    result = extract_arriving_clips(
        stream_folder(spark, folder), f"{tmp_path}/frames", run
    )
    assert to_multiset(result.rows, "frame_index", "image") == to_multiset(
        list(enumerate(images(2)))
    )
    assert to_multiset(result.problems, "path") == to_multiset(
        [(f"file:{folder}/bad.mp4",)]
    )


def test_ingest_deduplicates_paths_by_earliest_run_then_notification(
    spark, tmp_path, run
):
    inbox = Inbox(spark, tmp_path, "image_arrivals")
    target = str(tmp_path / "images")
    inbox.deliver(notification_row(5, "a", b"loaded first", hours=9))
    ingest_notifications(inbox.stream(), target, run, run_number=1)
    inbox.deliver(
        notification_row(1, "a", b"too late", hours=1),
        notification_row(8, "b", b"read first", hours=5),
    )
    inbox.deliver(
        notification_row(7, "b", b"arrived first", hours=4),
        notification_row(9, "b", b"tied", hours=4),
    )
    inbox.deliver(notification_row(7, "b", b"arrived first", hours=4))

    with stop_after_commit():
        ingest_notifications(inbox.stream(), target, run, run_number=2)
    result_df = ingest_notifications(inbox.stream(), target, run, run_number=2)

    expected = [("a", b"loaded first", 1), ("b", b"arrived first", 2)]
    assert to_multiset(result_df, "path", "content", "run_number") == to_multiset(
        expected
    )


def test_run_stopped_early_raises_interrupted_error(spark, tmp_path, run):
    inbox = Inbox(spark, tmp_path, "video_arrivals")
    started = threading.Event()
    for n in range(20):
        inbox.deliver(notification_row(n, "a"))

    def stop_queries_after_start():
        started.wait(60)
        for query in spark.streams.active:
            query.stop()

    def process_batch(batch):
        started.set()
        time.sleep(0.5)

    threading.Thread(target=stop_queries_after_start, daemon=True).start()
    with pytest.raises(InterruptedError):
        run.for_each_batch(inbox.stream(), process_batch)


def test_append_parquet_ignores_uncommitted_files_and_rejects_other_checkpoint(
    spark, tmp_path, run
):
    inbox = Inbox(spark, tmp_path, "video_arrivals")
    target = tmp_path / "target [1]"
    inbox.deliver(notification_row(1, "a"))
    run.append_parquet(inbox.stream(), str(target))
    pq.write_table(
        arrow_table("video_arrivals", [notification_row(2, "b")]),
        target / "uncommitted.parquet",
    )

    assert to_multiset(
        run.append_parquet(inbox.stream(), str(target)), "path"
    ) == to_multiset([("a",)])
    with pytest.raises(ValueError, match="another checkpoint"):
        StreamRun(f"{tmp_path}/other").append_parquet(inbox.stream(), str(target))


def test_brackets_in_path_do_not_duplicate_rows(spark, tmp_path, run):
    folder = f"{tmp_path}/flight [1]"
    spark.range(0, 9, numPartitions=3).write.parquet(folder)
    copied_df = run.append_parquet(
        stream_rows(spark, folder, "id bigint"), f"{tmp_path}/copy"
    )
    assert to_multiset(copied_df) == to_multiset([(n,) for n in range(9)])


def test_empty_stream_returns_empty_table_and_preserves_session_config(
    spark, tmp_path, run
):
    original_conf = dict(spark.conf.getAll)
    notifications_df = Inbox(spark, tmp_path, "video_arrivals").stream()
    assert monitors.track_volume(
        notifications_df, str(tmp_path / "volume"), run
    ).isEmpty()
    assert spark.conf.getAll == original_conf


def test_counts_are_readable_while_stream_is_running(spark, tmp_path, run):
    inbox = Inbox(spark, tmp_path, "image_arrivals")
    counts_table = Table(spark, str(tmp_path / "counts"))
    periodic_run = StreamRun(run.checkpoint, every="100 milliseconds")
    args = (
        inbox.stream(),
        counts_table.location,
        periodic_run,
        {"valid_length": "length > 0"},
    )
    stream_thread = threading.Thread(
        target=monitors.track_rules, args=args, daemon=True
    )
    stream_thread.start()
    try:
        for n, expected in enumerate([(0, 1), (1, 1)]):
            inbox.deliver(notification_row(n, "a", length=n))
            deadline = time.monotonic() + 120
            while len(counts_table.folders()) <= n and time.monotonic() < deadline:
                time.sleep(0.1)
            assert to_multiset(counts_table.read(), "passed", "failed") == to_multiset(
                [expected]
            )
    finally:
        for query in spark.streams.active:
            query.processAllAvailable()
            query.stop()
        stream_thread.join(120)

"""Tests for scanning and watching folders on the local filesystem."""

import os
from unittest import mock

import pytest

from framemill.functions.paths import relative_path
from framemill.sources.folders import scan_folder, stream_folder
from framemill.streaming.ingest import ingest_folder, watch_folder
from framemill.streaming.runner import StreamRun
from tests.support.footage import sha512
from tests.support.rows import to_multiset, make_folder

TOP_LEVEL_FILES = [
    "x.mp4",
    "a b%20+.mp4",
    "br\u00fccke.mp4",
    "bru\u0308cke.mp4",
    "\U0001f6b2.mp4",
    "[1]#?.mp4",
]
NESTED_FILES = ["a/x.mp4", "a/b/y.mp4", "site=a/k.mp4", "folder.mp4/inner.mp4"]
HIDDEN_FILES = ["_hid/h.mp4", ".dot.mp4", "_site=b/h.mp4", "_metadata.mp4"]
NON_MATCHING_FILES = ["A.MP4", "a/z.mov", "x.mp4.tmp"]


@pytest.fixture
def folder(tmp_path):
    contents = {
        name: name.encode()
        for name in TOP_LEVEL_FILES + NESTED_FILES + HIDDEN_FILES + NON_MATCHING_FILES
    }
    return make_folder(
        tmp_path / ".store" / "f\u00fc [x], 100%", contents | {"empty.mp4": b""}
    )


def found(files_df, folder, *columns):
    return to_multiset(files_df, relative_path("path", f"file:{folder}"), *columns)


def test_recursive_scan_lists_visible_files_without_content(spark, folder):
    listing_df = scan_folder(spark, folder, ".mp4")
    assert listing_df.columns == ["path", "modificationTime", "length"]
    assert found(listing_df, folder, "length") == to_multiset(
        [(n, len(n.encode())) for n in TOP_LEVEL_FILES + NESTED_FILES]
    )


def test_non_recursive_scan_does_not_open_nested_files(spark, folder, configure):
    configure("spark.sql.sources.binaryFile.maxLength", 100)
    with open(f"{folder}/site=a/too_long.mp4", "wb") as oversized_file:
        oversized_file.write(bytes(200))
    files_df = scan_folder(spark, folder, ".mp4", recursive=False, with_content=True)
    assert found(files_df, folder, "content") == to_multiset(
        [(name, name.encode()) for name in TOP_LEVEL_FILES]
    )


def test_non_recursive_scan_does_not_list_subfolders(spark, folder):
    subfolders = [f"{folder}/{name}" for name in ("a", "site=a", "folder.mp4")]
    for subfolder in subfolders:
        # Listing a folder updates its atime, and this symlink loop makes any recursion infinite.
        os.symlink(".", f"{subfolder}/again")
        os.utime(subfolder, (0, 1))

    listing_df = scan_folder(spark, folder, ".mp4", recursive=False)

    assert found(listing_df, folder) == to_multiset(
        [(name,) for name in TOP_LEVEL_FILES]
    )
    assert [os.stat(subfolder).st_atime for subfolder in subfolders] == [0, 0, 0]


def test_non_recursive_scan_fetches_file_metadata_in_parallel(spark, tmp_path):
    contents = {f"10:42_{n}.jpg": bytes(n + 1) for n in range(200)}
    folder = make_folder(tmp_path, contents)

    listing_df = scan_folder(spark, folder, ".jpg", recursive=False)

    assert found(listing_df, folder, "length") == to_multiset(
        [(name, len(content)) for name, content in contents.items()]
    )
    assert len(listing_df.inputFiles()) == spark.sparkContext.defaultParallelism


def test_folder_stream_repartitions_to_default_parallelism_on_large_cluster(
    spark, folder
):
    with mock.patch.object(type(spark.sparkContext), "defaultParallelism", 4000):
        plan = stream_folder(spark, folder)._jdf.queryExecution().analyzed().toString()
    assert "Repartition 4000" in plan


def test_ingest_loads_each_path_once_across_runs(spark, folder, tmp_path):
    locations = folder, str(tmp_path / "table"), str(tmp_path / "checkpoint")
    ingest_folder(spark, *locations)
    make_folder(tmp_path / folder, {"x.mp4": b"overwritten", "later.jpg": b"later.jpg"})
    ingest_folder(spark, *locations)
    ingested_df = ingest_folder(spark, *locations)

    names = [*TOP_LEVEL_FILES, *NESTED_FILES, *NON_MATCHING_FILES, "later.jpg"]
    expected = [(name, name.encode(), sha512(name.encode())) for name in names]
    assert found(ingested_df, folder, "content", "content_hash") == to_multiset(
        expected
    )


def test_scan_skips_files_deleted_after_listing(spark, tmp_path):
    folder = make_folder(tmp_path, {"stays.mp4": b"x", "upload.tmp": b"x"})
    listing_df = scan_folder(spark, folder)
    os.remove(f"{folder}/upload.tmp")
    assert found(listing_df, folder) == to_multiset([("stays.mp4",)])


def test_ingest_accepts_colons_in_names_and_compacts_small_files(spark, tmp_path):
    contents = {f"10:42_{n}.jpg": b"%d" % n for n in range(1000)}
    folder = make_folder(tmp_path / "in", contents)
    (tmp_path / "neighbour 10:42").mkdir()

    ingested_df = ingest_folder(
        spark, folder, f"{tmp_path}/table", f"{tmp_path}/checkpoint"
    )

    assert found(ingested_df, folder, "content") == to_multiset(list(contents.items()))
    assert len(ingested_df.inputFiles()) <= spark.sparkContext.defaultParallelism


def test_watch_handles_missing_folder_and_detects_backfilled_files(spark, tmp_path):
    folder = tmp_path / "raw"
    stream_run = StreamRun(str(tmp_path / "checkpoint"))

    def watch(run_number):
        return watch_folder(
            spark, str(folder), ".mov", str(tmp_path / "found"), stream_run, run_number
        )

    assert watch(1).isEmpty()
    make_folder(folder, {"new.mov": b"x", "other.mp4": b"x"})
    watch(2)
    make_folder(folder, {"old/old.mov": b"x"})
    os.utime(folder / "old/old.mov", (86_400, 86_400))
    assert found(watch(3), folder, "run_number") == to_multiset(
        [("new.mov", 2), ("old/old.mov", 3)]
    )

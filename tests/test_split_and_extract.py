"""Test the output files of the split and extract stages on synthetic videos, many corrupt."""

import os

import pytest
from framemill.operators import slices
from framemill.plans.extract import (
    extract_folder,
    extract_frame_lists,
    extract_frames,
    extract_to_table,
    frame_manifest,
    find_outdated_images,
    split_and_extract,
)
from framemill.sources.folders import scan_folder
from tests.support.awkward_store import VIDEOS
from tests.support.footage import read_frames, images, open_video, sha512, video
from tests.support.rows import (
    to_multiset,
    collect_dicts,
    file_row,
    snapshot_files,
    frame,
    make_folder,
    notification_row,
)


@pytest.fixture(params=["rows", "small files", "large files"])
def footage(request, spark, tmp_path, monkeypatch):
    """Return videos that share a file name, in each input form, and their contents by path."""
    files = {
        f"flight {n}/10:42.mp4": content for n, content in enumerate(VIDEOS) if content
    }
    folder = make_folder(tmp_path / "in", files)
    contents = {f"file:{folder}/{name}": content for name, content in files.items()}
    if request.param == "rows":
        return (
            frame(spark, "raw_videos", [file_row(*item) for item in contents.items()]),
            contents,
        )
    if request.param == "large files":
        monkeypatch.setattr(slices, "LARGE_FILE_BYTES", 0)
    return scan_folder(spark, folder, ".mp4"), contents


def unreadable(contents):
    return to_multiset(
        [(path,) for path, content in contents.items() if not open_video(content)]
    )


def make_videos_df(spark, **contents):
    return frame(
        spark, "raw_videos", [file_row(f"{k}.mp4", v) for k, v in contents.items()]
    )


def test_image_files_match_source_frames(footage, tmp_path):
    videos_df, contents = footage
    result = extract_frames(videos_df, str(tmp_path / "out"))

    written_files = snapshot_files(tmp_path / "out/images")
    extracted = []
    for row in collect_dicts(result.rows):
        image = written_files.pop(row["output_paths"].removeprefix("images/"))[0]
        assert row["output_paths"].endswith(f"/1042_frame_{row['frame_index']}.jpg")
        assert (row["image_length"], row["image_hash"]) == (len(image), sha512(image))
        assert row["content_hash"] == sha512(contents[row["path"]])
        extracted.append((row["path"], row["frame_index"], row["time_s"], image))
    expected = [
        (path, n, *timed_image)
        for path, content in contents.items()
        for n, timed_image in enumerate(read_frames(content))
    ]
    assert to_multiset(extracted) == to_multiset(expected)
    assert written_files == {}
    assert to_multiset(result.problems, "path") == unreadable(contents)


@pytest.mark.parametrize("job", [extract_frames])
@pytest.mark.parametrize("after_storing", ["slices", "stops"])
def test_reports_large_files_modified_or_deleted_during_job(
    spark, tmp_path, monkeypatch, job, after_storing
):
    names = ["sound.mp4", "changes.mp4", "vanishes.mp4"]
    folder = make_folder(tmp_path / "in", dict.fromkeys(names, video(images(3))))
    materialize = slices.materialize

    def materialize_and_modify_inputs(df, purpose):
        materialized_df = materialize(df, purpose)
        if purpose == after_storing:
            make_folder(tmp_path / "in", {"changes.mp4": b"junk"})
            os.remove(f"{folder}/vanishes.mp4")
        return materialized_df

    monkeypatch.setattr(slices, "LARGE_FILE_BYTES", 0)
    monkeypatch.setattr(slices, "materialize", materialize_and_modify_inputs)
    result = job(scan_folder(spark, folder), f"{tmp_path}/out")

    paths = [(f"file:{folder}/{name}",) for name in names]
    assert list(to_multiset(result.rows, "path")) == paths[:1]
    assert to_multiset(result.problems, "path") == to_multiset(paths[1:])


@pytest.mark.parametrize("hours", [1, 0], ids=["later", "at the same time"])
def test_overwritten_video_is_reprocessed(spark, tmp_path, hours):
    extract_frames(make_videos_df(spark, a=video(images(2))), str(tmp_path))
    updated_df = frame(
        spark, "raw_videos", [file_row("a.mp4", video(images(1, "new")), hours)]
    )
    (row,) = collect_dicts(extract_frames(updated_df, str(tmp_path)).rows)
    assert [(tmp_path / row["output_paths"]).read_bytes()] == images(1, "new")


@pytest.mark.parametrize("job", [extract_frames])
def test_failed_write_is_reported_and_excluded(spark, tmp_path, caplog, job):
    long_name = "x" * 250
    videos_df = make_videos_df(
        spark, **{"sound": video(images(1)), long_name: video(images(1))}
    )
    result = job(videos_df, str(tmp_path))
    assert to_multiset(result.rows, "path") == to_multiset([("sound.mp4",)])
    assert to_multiset(result.problems, "path") == to_multiset([(f"{long_name}.mp4",)])
    assert "1 videos or files failed" in caplog.text


def test_split_and_extract_reports_split_failures(spark, tmp_path):
    result = split_and_extract(
        make_videos_df(spark, a=video(images(2)), bad=b"junk"), str(tmp_path)
    )
    assert to_multiset(result.rows, "source_path") == to_multiset([("a.mp4",)] * 2)
    assert to_multiset(result.problems, "source_path") == to_multiset([("bad.mp4",)])


def test_only_images_of_replaced_versions_are_outdated(spark, tmp_path):
    videos_df = make_videos_df(spark, a=video(images(2, "old")), b=video(images(1)))
    extract_frames(videos_df, str(tmp_path))
    assert find_outdated_images(spark, str(tmp_path)).isEmpty()
    extract_frames(videos_df, str(tmp_path))
    updated_df = frame(
        spark, "raw_videos", [file_row("a.mp4", video(images(1, "new")), hours=1)]
    )
    extract_frames(updated_df, str(tmp_path))

    outdated = [
        row["output_paths"]
        for row in collect_dicts(find_outdated_images(spark, str(tmp_path)))
    ]
    assert sorted((tmp_path / name).read_bytes() for name in outdated) == images(
        2, "old"
    )


def test_split_and_extract_invalidates_only_frames_of_replaced_video(spark, tmp_path):
    videos_df = make_videos_df(spark, a=video(images(2, "old")), b=video(images(1)))
    updated_df = frame(spark, "raw_videos", [file_row("a.mp4", b"junk", hours=1)])
    for input_df in (videos_df, videos_df, updated_df):
        split_and_extract(input_df, str(tmp_path))

    outdated = [
        row["output_paths"]
        for row in collect_dicts(find_outdated_images(spark, str(tmp_path)))
    ]
    assert sorted((tmp_path / name).read_bytes() for name in outdated) == images(
        2, "old"
    )
    assert to_multiset(
        frame_manifest(spark, str(tmp_path)).read(), "source_path"
    ) == to_multiset([("b.mp4",)])


def test_fail_on_unreadable_raises_with_clip_name(spark, tmp_path):
    folder = make_folder(
        tmp_path / "in", {"sound.mp4": video(images(2)), "bad.mp4": b"junk"}
    )
    with pytest.raises(Exception, match="cannot open .*bad.mp4"):
        extract_folder(spark, folder, str(tmp_path / "out"), fail_on_unreadable=True)


@pytest.mark.parametrize(
    ("job", "options"),
    [
        (extract_folder, {"extension": ".MP4"}),
        (extract_folder, {"image_format": ".png"}),
    ],
)
def test_rejects_unsupported_options(spark, tmp_path, job, options):
    with pytest.raises(ValueError, match="must be one of"):
        job(spark, str(tmp_path), str(tmp_path / "out"), **options)


def test_split_and_extract_is_idempotent(spark, tmp_path):
    videos_df = make_videos_df(
        spark, **{"a/video": video(images(25, "a")), "b/video": video(images(5, "b"))}
    )
    first_df = split_and_extract(videos_df, str(tmp_path), seconds=10).rows
    segments = snapshot_files(tmp_path / "videos")
    frames = snapshot_files(tmp_path / "images")
    second_df = split_and_extract(videos_df, str(tmp_path), seconds=10).rows

    assert len(segments) == 4
    assert sorted(image for image, _ in frames.values()) == sorted(
        images(25, "a") + images(5, "b")
    )
    assert (
        snapshot_files(tmp_path / "videos"),
        snapshot_files(tmp_path / "images"),
    ) == (segments, frames)
    assert to_multiset(second_df.drop("action")) == to_multiset(first_df.drop("action"))


def test_frame_lists_contain_written_files_in_order(spark, tmp_path):
    videos_df = make_videos_df(
        spark, **{"long": video(images(10_003), 0.04), "x" * 250: video(images(2))}
    )
    frame_lists = {
        row["path"][0]: row
        for row in collect_dicts(extract_frame_lists(videos_df, str(tmp_path)))
    }

    image_paths = [tmp_path / "images" / name for name in frame_lists["l"]["img_path"]]
    assert [path.read_bytes() for path in image_paths] == images(10_003)
    assert len({path.parent for path in image_paths}) == 2
    assert frame_lists["x"]["img_path"] == frame_lists["x"]["file_names"] == ()


def test_frame_table_contains_images_but_no_video_bytes(spark, tmp_path):
    videos_df = make_videos_df(spark, sound=video(images(2)), bad=b"junk")
    result = extract_to_table(videos_df, str(tmp_path))
    assert "content" not in result.log.columns
    assert to_multiset(result.rows, "frame_index", "image") == to_multiset(
        list(enumerate(images(2)))
    )
    assert to_multiset(result.problems, "path") == to_multiset([("bad.mp4",)])


def uploads(spark):
    versions = [
        ("shrinks", video(images(5, "v2"))),
        ("breaks", b"junk"),
        ("new", video(images(1))),
    ]
    rows = [
        notification_row(n, f"{name}.mp4", data, hours=1)
        for n, (name, data) in enumerate(versions)
    ]
    return frame(spark, "video_uploads", rows)


def originals(spark):
    short_video = video(images(2))
    long_video = video(images(40))
    return make_videos_df(
        spark, stays=short_video, shrinks=long_video, breaks=short_video
    )

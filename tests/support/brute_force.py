"""Reference implementations that compute expected query results row by row in plain Python.

Each function is named after its query and takes the store directory. Columns with
implementation-defined values, such as output paths and error messages, are omitted.
"""

import re
from collections import defaultdict

from framemill.sources.store import ARCHIVE_FOLDER, FRAME_FOLDER, RAW_FOLDER
from tests.support.footage import read_frames, open_video, sha512, spans
from tests.support.rows import read_rows

ANY_VIDEO = (".mp4", ".mov")
_SEGMENT = re.compile(r"(.*)_([0-9]{1,9})s_to_([0-9]{1,9})s(\.mp4|\.mov)", re.DOTALL)


def probe_video_durations(store):
    for row in read_inputs(store, "raw_videos", ANY_VIDEO):
        video = open_video(row["content"])
        yield *listing_fields(row), video and video.duration


def plan_segments(store):
    for row in read_inputs(store, "raw_videos", ANY_VIDEO):
        for seconds in (10, 20, 30, 60, 120):
            for video, start, end in segments(row, seconds):
                yield row["path"], video.duration, seconds, start, end, _segment_name(
                    row, start, end
                )


def split_videos(store):
    for row in read_inputs(store, "raw_videos", ".mp4"):
        for video, start, end in segments(row, 30):
            frame_count = len(video.images(start, end))
            yield *listing_fields(row), video.duration, start, end, _segment_name(
                row, start, end
            ), frame_count


def split_videos_any_codec(store):
    for row in read_inputs(store, "raw_videos", ANY_VIDEO):
        for video, start, end in segments(row, 30):
            yield *listing_fields(row), video.duration, start, end, _segment_name(
                row, start, end
            )


def probe_and_cut_with_user_tools(store):
    for row in read_inputs(store, "raw_videos", ANY_VIDEO):
        if video := open_video(row["content"], by_frames=True):
            clips = [video.images(*span) for span in spans(video.duration, 30)]
            yield row["path"], video.duration, len(clips), sum(map(len, clips))
        else:
            yield row["path"], None, None, None


def backfill_medallion_tables(store):
    videos = {
        row["path"]: row
        for row in read_inputs(store, "video_catalog", ".mov")
        if row["path"] == ARCHIVE_FOLDER + row["path"].rpartition("/")[2]
    }
    frame_keys = {
        (row["path"], re.sub("^/dbfs/", "dbfs:/", row["img_path"]))
        for row in read_rows(store, "frame_manifest")
        if row["img_path"] is not None
        and row["path"] in videos
        and row["modificationTime"] == videos[row["path"]]["modificationTime"]
    }
    images = {row["path"]: row for row in read_inputs(store, "frame_images", ".jpg")}
    for path, row in videos.items():
        yield "bronze", path, *listing_fields(row), None, "orc"
    for path, uri in frame_keys:
        yield "silver", path, uri, *listing_fields(videos[path])[1:], None, "orc"
        if uri in images:
            yield "gold", path, *hashed(images[uri]), "orc"


def resplit_changed_videos(store):
    existing = {row["path"]: row for row in read_inputs(store, "raw_videos", ".mp4")}
    for path, row in _merge_notifications(
        existing, read_inputs(store, "video_uploads", ".mp4")
    ).items():
        old_spans = {
            segment[1:]
            for segment in segments(existing.get(path, {"content": None}), 30)
        }
        new_spans = {segment[1:] for segment in segments(row, 30)}
        for span in old_spans | new_spans:
            change_type = (
                "added"
                if span not in old_spans
                else "replaced" if span in new_spans else "removed"
            )
            yield path, *span, "kept" if row is existing.get(path) else change_type


def stream_split_videos(store):
    uploads = {
        row["arrival_id"]: row for row in read_inputs(store, "video_uploads", ANY_VIDEO)
    }
    for arrival_id, row in uploads.items():
        for video, start, end in segments(row, 20):
            yield arrival_id, row["path"], video.duration, start, end, len(
                video.images(start, end)
            )


def extract_frames(store):
    for row, n, _, image in frames(read_inputs(store, "video_clips", ".mp4")):
        yield *listing_fields(row), sha512(row["content"]), n, _frame_name(row, n), len(
            image
        )


def split_then_extract_frames(store):
    for row in read_inputs(store, "raw_videos", ".mov"):
        for video, start, end in segments(row, 10):
            for n, image in enumerate(video.images(start, end)):
                name = f"{_segment_name(row, start, end)[:-4]}_frame_{n}.jpg"
                yield row["path"], start, end, n, name, sha512(image)


def frame_paths_per_video(store):
    for row in read_inputs(store, "raw_videos", ".mp4"):
        video = open_video(row["content"])
        yield *listing_fields(row), video and [
            _frame_name(row, n) for n in range(len(video.frames))
        ]


def frames_to_table(store):
    for row, n, time_s, image in frames(read_inputs(store, "raw_videos", ANY_VIDEO)):
        yield row["path"], n, time_s, len(image), sha512(image)


def stream_extract_frames(store):
    for row, n, _, image in frames(read_inputs(store, "video_clips", ANY_VIDEO)):
        yield row["path"], row["modificationTime"], n, len(image), sha512(image)


def silver_frame_table(store):
    for row, n, _, _ in frames(read_inputs(store, "raw_videos", ".mov", RAW_FOLDER)):
        yield *_bronze_fields(row), n, _frame_name(row, n)


def medallion_full_refresh(store):
    for row, n, _, image in frames(
        read_inputs(store, "raw_videos", ".mov", RAW_FOLDER)
    ):
        yield *_bronze_fields(row), n, _frame_name(row, n), len(image), sha512(image)


def medallion_incremental_update(store):
    existing = {
        row["path"]: row for row in read_inputs(store, "raw_videos", ".mov", RAW_FOLDER)
    }
    merged = _merge_notifications(
        existing, read_inputs(store, "video_uploads", ".mov", RAW_FOLDER)
    )
    for row, n, _, image in frames(merged.values()):
        run_number = 2 if "arrival_id" in row else 1
        yield row["path"], row["modificationTime"], n, len(image), sha512(
            image
        ), run_number


def outdated_image_files(store):
    existing = {
        row["path"]: row for row in read_inputs(store, "raw_videos", ".mov", RAW_FOLDER)
    }
    merged = _merge_notifications(
        existing, read_inputs(store, "video_uploads", ".mov", RAW_FOLDER)
    )
    for row, n, _, image in frames(
        row for path, row in existing.items() if merged[path] is not row
    ):
        yield row["path"], row["modificationTime"], n, len(image)


def gold_image_stream(store):
    refs_by_image = _image_references(store)
    for row in read_inputs(store, "frame_images", ".jpg"):
        for source_fields in {
            listing_fields(ref) for ref in refs_by_image[row["path"]]
        }:
            yield *hashed(row), *source_fields


def gold_image_batch_join(store):
    refs_by_image = _image_references(store)
    for row in read_inputs(store, "frame_images", ".jpg", FRAME_FOLDER):
        for ref in refs_by_image[row["path"]]:
            yield *hashed(row), ref["img_path"], *listing_fields(ref)


def gold_stream_late_metadata(store):
    refs_by_image = _image_references(store)
    for row in read_inputs(store, "frame_images", ".jpg"):
        refs = refs_by_image[row["path"]]
        for source_path in {ref["path"] for ref in refs}:
            first_recorded_at = min(
                ref["recorded_at"] for ref in refs if ref["path"] == source_path
            )
            yield row["path"], sha512(
                row["content"]
            ), source_path, first_recorded_at, "matched"
        if not refs:
            yield row["path"], sha512(row["content"]), None, None, "pending"


def image_table_upsert(store):
    existing = {row["path"]: row for row in read_rows(store, "frame_images")}
    notifications = [
        row for row in read_rows(store, "image_arrivals") if row["content"]
    ]
    for path, row in _merge_notifications(existing, notifications).items():
        if path not in existing:
            yield *hashed(row), "inserted"
        elif row is existing[path]:
            yield *hashed(row), "unchanged"
        else:
            same_content = row["content"] == existing[path]["content"]
            yield *hashed(row), "touched" if same_content else "replaced"


def store_clips_uncompressed(store):
    for row in read_inputs(store, "video_clips", ANY_VIDEO):
        size = None if row["content"] is None else len(row["content"])
        yield *listing_fields(row), size, sha512(row["content"])


def stream_ingest_images(store):
    return map(hashed, read_inputs(store, "frame_images", ""))


def export_image_files(store):
    for row in read_inputs(store, "frame_images", ".jpg"):
        if row["path"].startswith(FRAME_FOLDER):
            rel_path = row["path"][len(FRAME_FOLDER) :]
            content = row["content"]
            if content is None or not is_valid_file_path(rel_path):
                yield rel_path, "failed", None, None
            else:
                yield rel_path, "written", len(content), sha512(content)


def expectation_flagged_rows(store):
    for row in read_rows(store, "frame_images"):
        violations = (
            ["has_content", "valid_generated_fields"] if row["content"] is None else []
        )
        yield *hashed(row), violations + ([] if row["length"] > 0 else ["valid_length"])


def unreadable_video_report(store):
    for table in ("raw_videos", "video_clips"):
        for row in read_rows(store, table):
            if not row["path"].endswith(ANY_VIDEO):
                continue
            video = open_video(row["content"])
            if not video:
                problem = "cannot_open" if row["content"] else "no_content"
                yield table, row["path"], problem, None, None
            elif not video.sample_count:
                yield table, row["path"], "no_frames", 0, 0
            elif len(video.frames) < video.sample_count:
                yield table, row["path"], "stops_early", video.sample_count, len(
                    video.frames
                )


def clip_duration_audit(store):
    for start, end, path, _, content in _parse_clip_names(store):
        video = open_video(content)
        planned_s = end - start
        if not video:
            yield path, planned_s, None, "unreadable"
        elif planned_s - 1 <= video.duration <= planned_s + 1:
            yield path, planned_s, video.duration, "ok"
        else:
            yield path, planned_s, video.duration, (
                "short" if video.duration < planned_s else "long"
            )


def frame_source_timeline(store):
    frame_counts = defaultdict(int)
    for start, _, path, source_key, content in sorted(_parse_clip_names(store)):
        for n, (time_s, _) in enumerate(read_frames(content)):
            yield path, n, *source_key, start + time_s, frame_counts[source_key]
            frame_counts[source_key] += 1


def image_integrity_audit(store):
    for row in read_rows(store, "frame_images"):
        if row["path"].endswith(".jpg"):
            status = _image_status(row["content"], row["length"])
            dimensions = (
                _picture_size(row["content"][2:]) if status == "ok" else (None, None)
            )
            yield row["path"], status, *dimensions


def read_inputs(store, table, suffix, parent_folder=None):
    for row in read_rows(store, table):
        path = row["path"]
        if path is None or "/_" in path or "/." in path or row["length"] == 0:
            continue
        if path.endswith(suffix) and parent_folder in (
            None,
            path.rpartition("/")[0] + "/",
        ):
            yield row


def listing_fields(row):
    return row["path"], row["modificationTime"], row["length"]


def hashed(row):
    return *listing_fields(row), sha512(row["content"])


def segments(row, seconds):
    video = open_video(row["content"])
    return [(video, *span) for span in spans(video.duration, seconds)] if video else []


def frames(rows):
    for row in rows:
        for n, (time_s, image) in enumerate(read_frames(row["content"])):
            yield row, n, time_s, image


def is_valid_file_path(rel_path):
    return all(0 < len(part.encode()) <= 255 for part in rel_path.split("/"))


def _stem(row):
    return row["path"].split("/")[-1][:-4].replace(":", "")


def _segment_name(row, start, end):
    return f"{_stem(row)}_{start}s_to_{end}s{row['path'][-4:]}"


def _frame_name(row, n):
    return f"{_stem(row)}_frame_{n}.jpg"


def _bronze_fields(row):
    return (
        row["path"],
        re.sub("^dbfs:/", "/dbfs/", row["path"]),
        *listing_fields(row)[1:],
    )


def _merge_notifications(existing, notifications):
    required_columns = ("path", "modificationTime", "content")
    valid_rows = [
        row
        for row in notifications
        if all(row[name] is not None for name in required_columns)
    ]
    merged = dict(existing)
    for row in sorted(
        valid_rows, key=lambda row: (row["modificationTime"], row["arrival_id"])
    ):
        path = row["path"]
        if (
            path not in existing
            or row["modificationTime"] > existing[path]["modificationTime"]
        ):
            merged[path] = row
    return merged


def _image_references(store):
    refs_by_image = defaultdict(list)
    for row in read_rows(store, "frame_manifest"):
        if row["img_path"] is not None:
            refs_by_image[re.sub("^/dbfs/", "dbfs:/", row["img_path"])].append(row)
    return refs_by_image


def _parse_clip_names(store):
    for row in read_inputs(store, "video_clips", ANY_VIDEO):
        match = _SEGMENT.fullmatch(row["path"])
        if match and int(match[2]) < int(match[3]):
            yield int(match[2]), int(match[3]), row["path"], (match[1], match[4]), row[
                "content"
            ]


def _image_status(content, length):
    if not content:
        return "no_content" if content is None else "empty"
    if len(content) != length:
        return "size_mismatch"
    if content[:2] != b"\xff\xd8":
        return "not_jpeg"
    return "ok" if content[-2:] == b"\xff\xd9" else "cut_short"


def _picture_size(data):
    while data[:1] == b"\xff":
        data = data.lstrip(b"\xff")
        segment_length = int.from_bytes(data[1:3])
        if data[:1] == b"\xc0" and segment_length < len(data):
            return int.from_bytes(data[6:8]), int.from_bytes(data[4:6])
        data = data[1 + segment_length :]
    return None, None

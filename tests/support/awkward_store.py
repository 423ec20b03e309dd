"""A small synthetic footage store in which nearly every row is an edge case or corrupt."""

import itertools
import struct

from framemill.sources.store import (
    ARCHIVE_FOLDER,
    CLIP_FOLDER,
    FRAME_FOLDER,
    RAW_FOLDER,
)
from tests.support.footage import image, images, video
from tests.support.rows import manifest_row, file_row, notification_row

STEMS = [
    "plain",
    "a/video",
    "b/video",
    "two words ",
    "10:42",
    "1042",
    ":",
    ":_x",
    "100%20+[1]*$",
    "br\u00fccke",
    "bru\u0308cke",
    "\U0001f6b2",
    "line\nbreak",
    "x.mp4.mov.fixed",
    "site=x/plain",
    "mirror/dbfs:/plain",
    "_staging/plain",
    ".hidden",
]
OTHER_NAMES = ["UPPER.MP4", "left.mp4.tmp", "no_extension", "dot.", "d.mp4/log"]
OTHER_NAMES += ["end.mp4\n", "x.a:b"]

VIDEOS = [
    video(images(31)),
    video(images(30), wide=True),
    video(images(59), header_first=True, per_chunk=1),
    video(
        images(700),
        seconds=[0.04, 0.2, 0.0],
        per_chunk=1000,
        wide=True,
        header_first=True,
    ),
    video(images(3), seconds=45.0),
    video(images(9), seconds=10.0, duration=42.3),
    video(images(2), duration=60.5),
    video([image("frozen")] * 12, seconds=5.0, fixed_size=True),
    video(images(1), seconds=0.3),
    video(images(2), duration=0),
    video([]),
    video([], duration=12),
    video([*images(4), b"ruined", *images(4)], seconds=9.0),
    video([b"ruined", *images(4)]),
    video(images(40), header_first=True)[:-200],
    video(images(40))[:-20],
    video(images(5), timescale=0),
    video(images(5), tables={b"stts": struct.pack(">4I", 0, 1, 4, 600)}),
    b"not a video at all",
    b"",
    None,
]

_FRAME_HEADER = b"\xff\xc0\x00\x0b\x08\x00\x18\x00\x20\x01\x01\x11\x00"
_DECOY_COMMENT = b"\xff\xfe\x00\x0f" + _FRAME_HEADER.replace(b"\x20", b"\x63")
JPEG_SAMPLES = [
    b"\xff\xd8" + _FRAME_HEADER + b"\xff\xd9",
    b"\xff\xd8" + _DECOY_COMMENT * 300 + b"\xff\xff" + _FRAME_HEADER + b"\xff\xd9",
    b"\xff\xd8" + _FRAME_HEADER[:8] + b"\xff\xd9",
    b"\xff\xd8" + _FRAME_HEADER,
    b"\xff\xd8\xff\xd9",
    b"\xff",
    b"junk",
    b"",
    None,
]


def make_edge_case_tables():
    names = [
        stem + extension for stem in STEMS for extension in (".mp4", ".mov")
    ] + OTHER_NAMES
    raw_videos = [
        file_row(RAW_FOLDER + name, video(images(12, name), 3.0)) for name in names
    ]
    raw_videos += [
        file_row(f"{RAW_FOLDER}kind{n}{extension}", content, hours=n * 5, length=5)
        for n, content in enumerate(VIDEOS)
        for extension in (".mp4", ".mov")
    ]
    raw_videos.append(file_row(RAW_FOLDER + "listed_empty.mp4", VIDEOS[0], length=0))

    lengths = itertools.cycle([7, 2**31 - 1, 2**31, 900, 2**41, 7, 0, 12, -1])
    catalog = [
        file_row(ARCHIVE_FOLDER + name, hours=n * 2, length=next(lengths))
        for n, name in enumerate(names)
    ]
    catalog += map(file_row, ["bare.mp4", "/dbfs/a//b.mov", "s3a://b/c.mp4", "x/", ""])
    return {
        "raw_videos": raw_videos,
        "video_uploads": _make_notifications(
            raw_videos, RAW_FOLDER + "new.mov", VIDEOS
        ),
        "video_catalog": catalog,
        "video_arrivals": _make_notifications(
            catalog, ARCHIVE_FOLDER + "new.mov", [b"x"]
        ),
        "video_clips": _make_clips(),
        "frame_images": _make_images(),
        "image_arrivals": _make_notifications(
            _make_images(), FRAME_FOLDER + "new.jpg", JPEG_SAMPLES
        ),
        "frame_manifest": _make_manifest(),
    }


def _make_clips():
    spans = [
        "0s_to_30s",
        "30s_to_32s",
        "0s_to_10s",
        "000s_to_10s",
        "5s_to_9000s",
        "9s_to_12s",
    ]
    spans += [
        "4090s_to_4100s",
        "8990s_to_9030s",
        "20000s_to_20060s",
        "100s_to_130s",
        "5s_to_6s",
    ]
    spans += [
        "7s_to_7s",
        "9s_to_3s",
        "1234567890s_to_1234567899s",
        "\u0663s_to_9s",
        "0s_to_1s (2)",
    ]
    names = [f"{stem}_{span}.mp4" for stem in STEMS[:3] for span in spans]
    names += [f"{stem}_30s_to_60s.mov" for stem in STEMS] + OTHER_NAMES
    names += ["video_0s_to_30s_0s_to_10s.mp4", "plain_0s_to_30s.mp4\n"]
    contents = itertools.cycle(VIDEOS)
    return [
        file_row(CLIP_FOLDER + name, next(contents), hours=n, length=9)
        for n, name in enumerate(names)
    ]


def _make_images():
    names = [f"{stem}_frame_{n}.jpg" for stem in STEMS for n in (0, 1)]
    names += ["UPPER.JPG", "left.jpg.tmp", "folder.jpg/inner.jpg", "x" * 300 + ".jpg"]
    rows = [
        file_row(FRAME_FOLDER + name, content)
        for name, content in zip(names, itertools.cycle(JPEG_SAMPLES))
    ]
    return rows + [
        file_row(FRAME_FOLDER + "shorter.jpg", JPEG_SAMPLES[0], length=999),
        file_row(FRAME_FOLDER + "emptied.jpg", b"", length=999),
        file_row("dbfs:/elsewhere/outside.jpg", JPEG_SAMPLES[0]),
    ]


def _make_manifest():
    def to_local_path(name):
        return FRAME_FOLDER.replace("dbfs:/", "/dbfs/") + name

    video_path = ARCHIVE_FOLDER + "plain.mp4"
    rows = [
        manifest_row(
            f"{ARCHIVE_FOLDER}{s}.mov", to_local_path(f"{s}_frame_1.jpg"), hours=30
        )
        for s in STEMS
    ]
    frame_indices = [
        0,
        0,
        1,
        "002",
        7,
        4095,
        4096,
        4098,
        20_000,
        999_999_999,
        1_000_000_000,
        "x",
    ]
    rows += [
        manifest_row(video_path, to_local_path(f"plain_frame_{n}.jpg"))
        for n in frame_indices
    ]
    return rows + [
        manifest_row(video_path, FRAME_FOLDER + "plain_frame_0.jpg", recorded=-50),
        manifest_row(
            video_path,
            to_local_path("plain_frame_0.jpg"),
            modificationTime=None,
            length=None,
        ),
        manifest_row(
            video_path,
            to_local_path("plain_frame_0.jpg"),
            3,
            modificationTime=None,
            length=None,
        ),
        manifest_row(video_path, to_local_path("/plain_frame_3.jpg"), length=0),
        manifest_row(video_path, to_local_path("plain_frame_5.jpg\n")),
        manifest_row(ARCHIVE_FOLDER + "a/video.mp4", None, hours=999),
        manifest_row(
            ARCHIVE_FOLDER + "gone.mp4", to_local_path("mirror/dbfs/plain_frame_0.jpg")
        ),
    ]


def _make_notifications(existing_rows, new_path, contents):
    """Build notifications for older, same-timestamp and newer versions, with out-of-order IDs."""
    arrival_ids = (n * 7919 % 10_007 for n in itertools.count(1))
    contents = itertools.cycle(contents)
    hour_offsets = itertools.cycle([[1], [-1], [0], [2, 2, 1], [], [3, 3, 30], [1, 2]])
    rows = []
    for row in [
        *existing_rows,
        file_row(new_path),
        file_row(new_path.replace("new", "new2")),
    ] * 2:
        hours = (
            row["modificationTime"] - file_row("")["modificationTime"]
        ).total_seconds() / 3600
        for offset in next(hour_offsets):
            arrival_hours = hours + 3 + offset % 2
            rows.append(
                notification_row(
                    next(arrival_ids),
                    row["path"],
                    next(contents),
                    hours + offset,
                    arrival_hours,
                )
            )
    rows += [
        notification_row(
            next(arrival_ids),
            existing_rows[0]["path"],
            existing_rows[0]["content"],
            500,
            length=None,
        ),
        notification_row(
            next(arrival_ids), new_path, existing_rows[0]["content"], 600, length=-1
        ),
        notification_row(
            next(arrival_ids),
            new_path,
            existing_rows[1]["content"],
            -9,
            modificationTime=None,
        ),
        notification_row(next(arrival_ids), None, existing_rows[0]["content"]),
    ]
    return rows + rows[::3]

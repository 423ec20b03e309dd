"""Supported job options, their defaults and their validators."""

from collections.abc import Sequence

# Segment lengths in seconds, video extensions and image formats that jobs accept.
SEGMENT_SECONDS = (10, 20, 30, 60, 120)
VIDEO_EXTENSIONS = (".mp4", ".mov")
IMAGE_FORMATS = (".jpg",)

DEFAULT_SEGMENT_SECONDS = 30
DEFAULT_VIDEO_EXTENSION = ".mp4"
DEFAULT_IMAGE_FORMAT = ".jpg"

# Maps URI prefixes to local mount points, for storage mounted on every node.
MOUNTS = {"dbfs:/": "/dbfs/"}


def check_segment_seconds(seconds: int) -> None:
    _check_choice("segment seconds", seconds, SEGMENT_SECONDS)


def check_video_extension(extension: str) -> None:
    _check_choice("video extension", extension, VIDEO_EXTENSIONS)


def check_image_format(image_format: str) -> None:
    _check_choice("image format", image_format, IMAGE_FORMATS)


def _check_choice(option: str, value: object, choices: Sequence) -> None:
    if not isinstance(value, type(choices[0])) or value not in choices:
        raise ValueError(
            f"{option} must be one of {', '.join(map(str, choices))}; got {value!r}"
        )

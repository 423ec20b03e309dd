"""Plug-in interfaces for codecs other than Motion JPEG, with adapters for FFmpeg and OpenCV.

Tools are pickled and sent to the executors. They receive local paths when the storage is mounted,
and full URIs otherwise. Exceptions are reported for the affected video or segment only, except
`ToolMissingError` and any `OSError` whose errno indicates an outage, such as a full disk.
"""

import errno
import os
import shutil
import subprocess
from collections.abc import Iterator
from dataclasses import dataclass
from types import ModuleType
from typing import Protocol

import numpy as np


class ToolMissingError(RuntimeError):
    """Raised when a tool is not installed on an executor. Not a data error, so the job fails."""


class Prober(Protocol):
    def duration(self, source: str) -> float:
        """Return the duration of the video `source` in seconds."""


class Cutter(Protocol):
    def cut(self, source: str, start_s: int, end_s: int, target: str) -> None:
        """Write the time range [start_s, end_s) of the video `source` to the new file `target`."""


class Codec(Protocol):
    def decode(self, source: str, first_index: int = 0) -> Iterator[np.ndarray]:
        """Yield decoded frames of `source` from `first_index` until the first unreadable frame.

        The caller may stop early, so frames should be decoded lazily.
        """

    def encode(self, pixels: np.ndarray) -> bytes:
        """Encode the pixels as a JPEG."""


@dataclass(frozen=True)
class FfprobeProber:
    """Prober for any format that FFmpeg can read, including fragmented files."""

    executable: str = "ffprobe"
    timeout_s: float = 3600

    def duration(self, source: str) -> float:
        query_args = ["-show_entries", "format=duration", "-of", "csv=p=0"]
        return float(_run(self.executable, [*query_args, "-i", source], self.timeout_s))


@dataclass(frozen=True)
class FfmpegCutter:
    """Copies streams without re-encoding, so a cut starts at the key frame before `start_s`."""

    executable: str = "ffmpeg"
    timeout_s: float = 3600

    def cut(self, source: str, start_s: int, end_s: int, target: str) -> None:
        trim_args = ["-ss", str(start_s), "-i", source, "-t", str(end_s - start_s)]
        _run(
            self.executable,
            ["-nostdin", *trim_args, "-codec", "copy", target],
            self.timeout_s,
        )


@dataclass(frozen=True)
class OpenCvCodec:
    """Codec for any format that OpenCV can read. Requires the `opencv` extra on every executor.

    OpenCV seeks by timestamp, which is exact only at a constant frame rate. Split long
    variable-frame-rate videos first, so that each clip is decoded from its start.
    """

    quality: int = 95

    def decode(self, source: str, first_index: int = 0) -> Iterator[np.ndarray]:
        cv2 = _opencv()
        capture = cv2.VideoCapture(source)
        try:
            if not capture.isOpened():
                raise OSError("OpenCV finds no video stream that it can decode")
            if first_index and not capture.set(cv2.CAP_PROP_POS_FRAMES, first_index):
                raise OSError(f"OpenCV can't seek to frame {first_index}")
            while (pixels := capture.read()[1]) is not None:
                yield pixels
        finally:
            capture.release()

    def encode(self, pixels: np.ndarray) -> bytes:
        cv2 = _opencv()
        return cv2.imencode(".jpg", pixels, [cv2.IMWRITE_JPEG_QUALITY, self.quality])[
            1
        ].tobytes()


def decode_grey_with_opencv(image: bytes) -> np.ndarray:
    """Decode like `jpeg.decode_grey`, but in native code. Use for full-resolution camera images."""
    cv2 = _opencv()
    pixels = cv2.imdecode(np.frombuffer(image, np.uint8), cv2.IMREAD_GRAYSCALE)
    if pixels is None:
        raise ValueError("OpenCV can't decode the image")
    return pixels


def _run(executable: str, arguments: list[str], timeout_s: float) -> bytes:
    """Run an FFmpeg executable and return its stdout."""
    if not shutil.which(executable):
        raise ToolMissingError(f"{executable} must be installed on every executor")
    command = [executable, "-loglevel", "error", *arguments]
    result = subprocess.run(command, capture_output=True, timeout=timeout_s)
    if result.returncode:
        message = result.stderr.decode(errors="replace").strip()
        message = f"{executable} ended with status {result.returncode}: {message}"
        is_disk_full = os.strerror(errno.ENOSPC) in message
        raise OSError(errno.ENOSPC, message) if is_disk_full else OSError(message)
    return result.stdout


def _opencv() -> ModuleType:
    try:
        import cv2
    except ImportError as error:
        raise ToolMissingError("OpenCV must be installed on every executor") from error
    return cv2

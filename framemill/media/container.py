"""Parse the sample index of an MP4 or QuickTime file: each sample's byte range and timestamp.

Box layouts follow ISO/IEC 14496-12. Only the header is parsed; the media data is read by the task
assigned to each range of samples.
"""

import re
import struct
from collections.abc import Iterable, Iterator, Sequence
from dataclasses import dataclass
from typing import NamedTuple

import numpy as np

from framemill.media.jpeg import is_whole
from framemill.storage.files import FileBytes

# Trailing fields of a track header: a 3x3 display matrix, then width and height.
_GEOMETRY_BYTES = 44
_IDENTITY_MATRIX = struct.pack(">9I", 1 << 16, 0, 0, 0, 1 << 16, 0, 0, 0, 1 << 30)
_DEFAULT_BRAND = b"isom\0\0\0\0isom"

# FourCC codes of codecs other than Motion JPEG: ProRes, AV1, H.264, H.265, H.263, VP8 and VP9.
_NON_JPEG_CODECS = frozenset(
    "ap4h ap4x apch apcn apco apcs av01 avc1 avc3 dvh1 dvhe hev1 hvc1 h263 s263 vp08 vp09".split()
)

# The `mp4v` format declares its codec in an `esds` descriptor, where object type 0x6C means JPEG.
_OBJECT_TYPE = re.compile(
    rb"esds.{4}\x03[\x80-\xff]*.{4}\x04[\x80-\xff]*.(.)", re.DOTALL
)
_JPEG_OBJECT_TYPE = b"\x6c"

FRAGMENTED_ERROR = (
    "the video is fragmented, which takes plug-in tools to measure, cut or decode"
)

Sliceable = bytes | memoryview | FileBytes


class UnreadableVideoError(ValueError):
    """Raised when a video's header is missing, truncated, inconsistent or unsupported."""


class Samples(NamedTuple):
    """Per-sample timestamps (in track ticks), file offsets and sizes."""

    ticks: np.ndarray
    offsets: np.ndarray
    sizes: np.ndarray


@dataclass(frozen=True)
class Header:
    """A video's duration and the run-length encoded sample tables of its first track.

    `style` holds the boxes that a segment inherits: file brand, picture geometry and codec.
    `is_fragmented` is true if the tables are empty because samples are listed in `moof` boxes.
    """

    duration: float
    timescale: int
    sample_count: int
    is_fragmented: bool
    style: bytes
    file_size: int
    time_runs: np.ndarray
    sizes: np.ndarray
    chunk_offsets: np.ndarray
    chunk_samples: np.ndarray

    def seconds_of(self, count: int) -> float:
        """Return the duration of the first `count` samples in seconds."""
        run_starts = np.minimum(_prefix_sums(self.time_runs[:, 0]), count)
        return int(np.diff(run_starts) @ self.time_runs[:, 1]) / self.timescale

    def samples(self) -> Samples:
        """Expand the sample tables into per-sample arrays.

        The sample count is capped at the file size, as a file cannot hold more samples than bytes.
        """
        count = min(self.sample_count, self.file_size)
        sizes = self.sizes[:count].astype(np.int64)
        run_starts = np.minimum(_prefix_sums(self.time_runs[:, 0]), count)
        ticks = _prefix_sums(self.time_runs[:, 1].repeat(np.diff(run_starts)))[:-1]

        # Compute offsets as if samples were contiguous, then shift each chunk to its file offset.
        chunk_starts = np.minimum(_prefix_sums(self.chunk_samples), count)
        offsets = _prefix_sums(sizes)
        shifts = np.minimum(
            self.chunk_offsets.astype(np.uint64), self.file_size
        ).astype(np.int64)
        shifts -= offsets[chunk_starts[:-1]]
        offsets[:-1] += shifts.repeat(np.diff(chunk_starts))
        return Samples(ticks, offsets[:-1], sizes)


def read_header(video: Sliceable | None, movie_clock: bool = True) -> Header:
    """Parse a video's header, skipping its media data, or raise `UnreadableVideoError`.

    If `movie_clock` is false, use the first track's duration, which tolerates a corrupt `mvhd` box.
    """
    if not video:
        raise UnreadableVideoError("the video has no content")
    try:
        return _parse_header(video, movie_clock)
    except struct.error as error:
        raise UnreadableVideoError("a header box is cut short") from error


def read_motion_jpeg_header(video: Sliceable | None) -> Header:
    """Parse the header with `read_header`, rejecting fragmented videos and known non-JPEG codecs.

    These would otherwise be mistaken for videos with no frames.
    """
    header = read_header(video)
    if header.is_fragmented:
        raise UnreadableVideoError(FRAGMENTED_ERROR)
    sample_description = _find_box(header.style, b"stsd")
    fourcc = sample_description[12:16].decode("latin-1")
    object_type = _OBJECT_TYPE.search(sample_description)
    if fourcc in _NON_JPEG_CODECS or (
        object_type and object_type[1] != _JPEG_OBJECT_TYPE
    ):
        raise UnreadableVideoError(
            f"samples in format {fourcc!r} need a plug-in cutter or codec"
        )
    return header


def iter_complete_images(
    video: Sliceable, offsets: Sequence[int], sizes: Sequence[int]
) -> Iterator[bytes]:
    """Yield samples, stopping at the first that extends past EOF or is not a complete JPEG."""
    file_size = len(video)
    for offset, size in zip(offsets, sizes, strict=True):
        if offset + size > file_size or not is_whole(
            image := bytes(video[offset : offset + size])
        ):
            return
        yield image


def count_complete_images(
    video: Sliceable, offsets: Sequence[int], sizes: Sequence[int]
) -> int:
    """Count the samples `iter_complete_images` would yield, reading only two bytes at each end."""
    for count, (start, size) in enumerate(zip(offsets, sizes, strict=True)):
        end = start + size
        if size < 4 or end > len(video):
            return count
        if not is_whole(bytes(video[start : start + 2]) + video[end - 2 : end]):
            return count
    return len(sizes)


def iter_segment_chunks(
    inherited_boxes: bytes,
    timescale: int,
    time_range: tuple[int, float],
    ticks: Sequence[int],
    sizes: Sequence[int],
    samples: Iterable[bytes],
) -> Iterator[bytes]:
    """Yield the bytes of a single-track video of the `samples` in `time_range` (source seconds).

    The segment starts at time 0 and lasts for the length of the range. A track must begin with its
    first sample, so that sample is shown from 0; the rest keep their offset from the range start.
    """
    header = _pack_box(b"ftyp", _find_box(inherited_boxes, b"ftyp")) + struct.pack(
        ">I4sQ", 1, b"mdat", 16 + sum(sizes)
    )
    yield header
    yield from samples
    start = time_range[0] * timescale
    end = max([round(time_range[1] * timescale), *ticks[-1:]])
    deltas = np.diff([start, *ticks[1:], end])[: len(sizes)].clip(0, 0xFFFFFFFF)
    yield _build_movie_box(
        inherited_boxes, timescale, end - start, deltas, sizes, len(header)
    )


def _build_movie_box(
    inherited_boxes: bytes,
    timescale: int,
    duration_ticks: int,
    deltas: np.ndarray,
    sizes: Sequence[int],
    media_offset: int,
) -> bytes:
    count = len(sizes)
    run_starts = np.flatnonzero(np.diff(deltas, prepend=-1))
    time_runs = np.column_stack([np.diff(run_starts, append=count), deltas[run_starts]])
    tables = _pack_box(
        b"stbl",
        _pack_box(b"stsd", _find_box(inherited_boxes, b"stsd")),
        _pack_box(b"stts", _pack_entries(time_runs)),
        _pack_box(b"stsc", _pack_entries([(1, count, 1)] if count else [])),
        _pack_box(b"stsz", bytes(4), _pack_entries(sizes)),
        _pack_box(b"stco", _pack_entries([media_offset] if count else [])),
    )
    self_contained_dref = _pack_box(
        b"dref", struct.pack(">4xI", 1), _pack_box(b"url ", struct.pack(">I", 1))
    )
    timing = struct.pack(">B19xIQ", 1, timescale, duration_ticks)
    media = _pack_box(
        b"mdia",
        _pack_box(b"mdhd", timing, struct.pack(">H2x", 0x55C4)),
        _pack_box(b"hdlr", struct.pack(">8x4s13x", b"vide")),
        _pack_box(
            b"minf",
            _pack_box(b"vmhd", struct.pack(">I8x", 1)),
            _pack_box(b"dinf", self_contained_dref),
            tables,
        ),
    )
    track_header = _pack_box(
        b"tkhd",
        struct.pack(">B2xB16xI4xQ16x", 1, 3, 1, duration_ticks),
        _find_box(inherited_boxes, b"tkhd"),
    )
    playback = struct.pack(">IH10x36s24xI", 1 << 16, 1 << 8, _IDENTITY_MATRIX, 2)
    return _pack_box(
        b"moov",
        _pack_box(b"mvhd", timing, playback),
        _pack_box(b"trak", track_header, media),
    )


def _parse_header(video: Sliceable, movie_clock: bool) -> Header:
    # A long recording's header can be hundreds of megabytes, so use zero-copy views of inner boxes.
    movie = memoryview(_require_box(video, b"moov"))
    track = _require_box(movie, b"trak")
    media = _require_box(track, b"mdia")
    tables = _require_box(_require_box(media, b"minf"), b"stbl")
    timescale, _ = track_timing = _parse_timing(_require_box(media, b"mdhd"))
    movie_timescale, movie_ticks = (
        _parse_timing(_require_box(movie, b"mvhd")) if movie_clock else track_timing
    )

    size_table = _require_box(tables, b"stsz")
    fixed_size, count = struct.unpack_from(">4xII", size_table)
    sizes = (
        np.broadcast_to(fixed_size, count)
        if fixed_size
        else _unpack_entries(size_table[4:])[:, 0]
    )
    time_runs = _unpack_entries(_require_box(tables, b"stts"), columns=2).astype(
        np.int64
    )
    co64_box = _find_box(tables, b"co64")
    offsets = (
        _unpack_entries(co64_box, ">u8")
        if co64_box
        else _unpack_entries(_require_box(tables, b"stco"))
    )
    chunk_samples = _samples_per_chunk(_require_box(tables, b"stsc"), len(offsets))
    if not count == time_runs[:, 0].sum() == chunk_samples.sum():
        raise UnreadableVideoError(
            "the sample tables disagree on the number of samples"
        )

    geometry = bytes(_find_box(track, b"tkhd") or b"").rjust(_GEOMETRY_BYTES, b"\0")[
        -_GEOMETRY_BYTES:
    ]
    return Header(
        duration=movie_ticks / movie_timescale,
        timescale=timescale,
        sample_count=count,
        is_fragmented=not count and _find_box(video, b"moof") is not None,
        style=_pack_box(b"ftyp", _find_box(video, b"ftyp") or _DEFAULT_BRAND)
        + _pack_box(b"tkhd", geometry)
        + _pack_box(b"stsd", _find_box(tables, b"stsd") or bytes(8)),
        file_size=len(video),
        time_runs=time_runs,
        sizes=sizes,
        chunk_offsets=offsets[:, 0],
        chunk_samples=chunk_samples,
    )


def _find_box(parent: Sliceable, box_type: bytes) -> bytes | None:
    """Return the body of the first box of `box_type`.

    Returns None if there is no such box, or if it or any preceding box is incomplete.
    """
    position, end = 0, len(parent)
    while position + 8 <= end:
        header = parent[position : position + 16]
        size, current_type = struct.unpack_from(">I4s", header)
        body_start = position + 8
        if size == 1:
            size = int.from_bytes(header[8:])
            body_start = position + 16
        elif size == 0:
            size = end - position
        position += size
        if not body_start <= position <= end:
            return None
        if current_type == box_type:
            return parent[body_start:position]
    return None


def _require_box(parent: Sliceable, box_type: bytes) -> bytes:
    body = _find_box(parent, box_type)
    if body is None:
        raise UnreadableVideoError(f"no complete {box_type.decode()} box")
    return body


def _parse_timing(body: bytes) -> tuple[int, int]:
    """Return the timescale and duration in ticks from a version 0 or 1 movie or media header."""
    timescale, duration_ticks = struct.unpack_from(
        ">20xIQ" if body[:1] == b"\1" else ">12xII", body
    )
    if not timescale:
        raise UnreadableVideoError("a timescale is 0")
    return timescale, duration_ticks


def _unpack_entries(body: bytes, dtype: str = ">u4", columns: int = 1) -> np.ndarray:
    (count,) = struct.unpack_from(">4xI", body)
    if 8 + count * columns * np.dtype(dtype).itemsize > len(body):
        raise UnreadableVideoError("a sample table is cut short")
    return np.frombuffer(body, dtype, count * columns, offset=8).reshape(count, columns)


def _samples_per_chunk(body: bytes, chunk_count: int) -> np.ndarray:
    runs = _unpack_entries(body, columns=3).astype(np.int64)
    bounds = np.append(runs[:, 0], chunk_count + 1)
    run_lengths = bounds[1:] - bounds[:-1]
    if bounds[0] != 1 or (run_lengths < 0).any():
        raise UnreadableVideoError("the sample tables disagree on the chunks")
    return runs[:, 1].repeat(run_lengths)


def _prefix_sums(values: np.ndarray) -> np.ndarray:
    """Return the exclusive prefix sums of `values`, followed by the total."""
    return np.concatenate(([0], values.cumsum()))


def _pack_box(box_type: bytes, *parts: bytes) -> bytes:
    body = b"".join(parts)
    return struct.pack(">I4s", 8 + len(body), box_type) + body


def _pack_entries(entries: Sequence) -> bytes:
    return struct.pack(">4xI", len(entries)) + np.asarray(entries, ">u4").tobytes()

"""Synthetic test videos and images, and a simple, unoptimized reference parser.

This module is independent of the library's own container code.
"""

import hashlib
import itertools
import struct
from typing import NamedTuple


class Video(NamedTuple):
    duration: float
    sample_count: int
    frames: list[tuple[float, bytes]]

    def images(self, start=0, end=float("inf")):
        return [image for time_s, image in self.frames if start <= time_s < end]


def sha512(content):
    return None if content is None else hashlib.sha512(content).hexdigest()


def image(tag):
    """Return bytes with JPEG start and end markers but no image data."""
    return b"\xff\xd8" + str(tag).encode() + b"\xff\xd9"


def images(count, tag="frame"):
    return [image(f"{tag} {n}") for n in range(count)]


def box(box_type, *parts, wide=False):
    body = b"".join(parts)
    if wide:
        return struct.pack(">I4sQ", 1, box_type, 16 + len(body)) + body
    return struct.pack(">I4s", 8 + len(body), box_type) + body


def video(
    samples,
    seconds=1.0,
    duration=None,
    timescale=600,
    per_chunk=3,
    wide=False,
    header_first=False,
    fixed_size=False,
    tables=None,
):
    """Build a video in which each sample lasts `seconds` (a number, or a list to cycle through).

    `wide` selects the 64-bit box variants. `tables` overrides the bodies of sample tables.
    """
    sample_durations = itertools.cycle(
        seconds if isinstance(seconds, list) else [seconds]
    )
    deltas = [round(next(sample_durations) * timescale) for _ in samples]
    duration = sum(deltas) / (timescale or 1) if duration is None else duration
    chunks = [samples[n : n + per_chunk] for n in range(0, len(samples), per_chunk)]
    padded_chunks = [b"gap" + b"".join(chunk) for chunk in chunks]
    preamble = box(b"ftyp", b"qt  \0\0\0\0qt  ") + box(b"free", b"\0\0\0\x08moov mvhd")
    mdat = box(b"mdat", *padded_chunks, wide=wide)

    def pack_table(entry_format, entries):
        packed = (struct.pack(">" + entry_format, *entry) for entry in entries)
        return struct.pack(">II", 0, len(entries)) + b"".join(packed)

    def pack_timing(scale, ticks):
        if wide:
            return struct.pack(">B3xQQIQ", 1, 0, 0, scale, ticks)
        return struct.pack(">5I", 0, 0, 0, scale, ticks)

    def build_moov(mdat_offset):
        boundaries = itertools.accumulate(
            map(len, padded_chunks), initial=mdat_offset + (16 if wide else 8)
        )
        offsets = [(boundary + len(b"gap"),) for boundary in boundaries][:-1]
        sizes = bytes(4) + pack_table("I", [(len(sample),) for sample in samples])
        if fixed_size:
            sizes = struct.pack(">III", 0, len(samples[0]), len(samples))
        chunk_runs = [
            (n + 1, len(chunk), 1)
            for n, chunk in enumerate(chunks)
            if n == 0 or len(chunk) != len(chunks[n - 1])
        ]
        bodies = {
            b"stsd": pack_table("16s", [(box(b"jpeg", bytes(8)),)]),
            b"stts": pack_table(
                "II", [(len(list(run)), d) for d, run in itertools.groupby(deltas)]
            ),
            b"stsc": pack_table("III", chunk_runs),
            b"stsz": sizes,
            b"co64" if wide else b"stco": pack_table("Q" if wide else "I", offsets),
        } | (tables or {})
        stbl = box(
            b"stbl", *(box(box_type, body) for box_type, body in bodies.items() if body)
        )
        mdia = box(
            b"mdia",
            box(b"mdhd", pack_timing(timescale, sum(deltas))),
            box(b"minf", stbl),
        )
        mvhd = box(b"mvhd", pack_timing(1000, round(duration * 1000)))
        return box(
            b"moov", mvhd, box(b"trak", box(b"tkhd", bytes(84)), mdia), wide=wide
        )

    if header_first:
        return preamble + build_moov(len(preamble) + len(build_moov(0))) + mdat
    return preamble + mdat + build_moov(len(preamble))


def parse_boxes(data):
    """Return the bodies of the complete boxes in `data`, keyed by box type."""
    boxes = {}
    while len(data) >= 8:
        size, box_type = struct.unpack(">I4s", data[:8])
        header_size = 16 if size == 1 else 8
        size = int.from_bytes(data[8:16]) if size == 1 else size or len(data)
        if size < header_size or size > len(data):
            break
        boxes.setdefault(box_type, data[header_size:size])
        data = data[size:]
    return boxes


def open_video(content, by_frames=False):
    """Return the video's duration, sample count and timestamped frames, or None if unreadable.

    With `by_frames`, the duration is computed from the frames and the movie header is ignored.
    """
    try:
        return _open(content or b"", by_frames)
    except (KeyError, IndexError, ValueError, ZeroDivisionError, struct.error):
        return None


def read_frames(content):
    parsed_video = open_video(content)
    return parsed_video.frames if parsed_video else []


def spans(duration, seconds):
    final_end = round(duration + 0.5)
    return [
        (start, final_end if start + seconds > duration else start + seconds)
        for start in range(0, final_end, seconds)
    ]


def _open(content, by_frames):
    def unpack_timing(body):
        return (
            struct.unpack(">IQ", body[20:32])
            if body[0]
            else struct.unpack(">II", body[12:20])
        )

    def unpack_table(body, entry_format):
        count = struct.unpack(">I", body[4:8])[0]
        entry_size = struct.calcsize(">" + entry_format)
        return [
            struct.unpack_from(">" + entry_format, body, 8 + n * entry_size)
            for n in range(count)
        ]

    moov = parse_boxes(parse_boxes(content)[b"moov"])
    mdia = parse_boxes(parse_boxes(moov[b"trak"])[b"mdia"])
    stbl = parse_boxes(parse_boxes(mdia[b"minf"])[b"stbl"])
    timescale, _ = unpack_timing(mdia[b"mdhd"])
    fixed_size, sample_count = struct.unpack(">II", stbl[b"stsz"][4:12])
    sizes = (
        [fixed_size] * sample_count
        if fixed_size
        else [size for (size,) in unpack_table(stbl[b"stsz"][4:], "I")]
    )
    deltas = [
        delta
        for run_length, delta in unpack_table(stbl[b"stts"], "II")
        for _ in range(run_length)
    ]
    chunk_offsets = (
        unpack_table(stbl[b"co64"], "Q")
        if b"co64" in stbl
        else unpack_table(stbl[b"stco"], "I")
    )
    chunk_runs = unpack_table(stbl[b"stsc"], "III")
    sample_offsets = []
    for chunk_number, (offset,) in enumerate(chunk_offsets, 1):
        for _ in range(
            [
                per_chunk
                for first_chunk, per_chunk, _ in chunk_runs
                if first_chunk <= chunk_number
            ][-1]
        ):
            sample_offsets.append(offset)
            offset += sizes[len(sample_offsets) - 1]
    if not timescale:
        return None

    frames, ticks = [], 0
    for offset, size, delta in list(zip(sample_offsets, sizes, deltas, strict=True)):
        sample = content[offset : offset + size]
        if (
            len(sample) < size
            or sample[:2] != b"\xff\xd8"
            or sample[-2:] != b"\xff\xd9"
        ):
            break
        frames.append((ticks / timescale, sample))
        ticks += delta
    movie_timescale, movie_ticks = (
        (timescale, ticks) if by_frames else unpack_timing(moov[b"mvhd"])
    )
    return Video(movie_ticks / movie_timescale, sample_count, frames)

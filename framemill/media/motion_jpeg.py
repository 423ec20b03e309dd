"""Built-in tools for videos in which every sample is an independently encoded image.

They need no extra dependencies, so the plug-in jobs can run on any cluster. They also serve as
reference implementations for custom tools.
"""

from dataclasses import replace

import numpy as np

from framemill.media.container import (
    Header,
    Samples,
    count_complete_images,
    read_header,
    iter_segment_chunks,
)
from framemill.storage.files import FileBytes, open_bytes, write_chunks


class SampleCopyCutter:
    """Cutter that copies the first track's samples. Requires every sample to be a key frame."""

    def __init__(self) -> None:
        # A task's segments are grouped by video, so caching one index avoids a read per segment.
        self._last_index: dict[tuple[str, int], tuple[Header, Samples]] = {}

    def cut(self, source: str, start_s: int, end_s: int, target: str) -> None:
        with open_bytes(source) as video:
            header, index = self._index(source, video)
            bounds = [start_s * header.timescale, end_s * header.timescale]
            selected = np.arange(*np.searchsorted(index.ticks, bounds))
            selected = selected[
                index.offsets[selected] + index.sizes[selected] <= len(video)
            ]
            ticks, offsets, sizes = (column[selected].tolist() for column in index)
            samples = (
                video[pos : pos + size]
                for pos, size in zip(offsets, sizes, strict=True)
            )
            span = (start_s, min(end_s, header.duration))
            chunks = iter_segment_chunks(
                header.style, header.timescale, span, ticks, sizes, samples
            )
            write_chunks(target, chunks)

    def _index(self, source: str, video: FileBytes) -> tuple[Header, Samples]:
        cache_key = source, len(video)
        if cache_key not in self._last_index:
            self._last_index = {cache_key: self._read_index(video)}
        return self._last_index[cache_key]

    def _read_index(self, video: FileBytes) -> tuple[Header, Samples]:
        header = read_header(video)
        return header, header.samples()


class FrameSalvager(SampleCopyCutter):
    """Prober and cutter that uses only the readable frames of a Motion-JPEG video.

    Recovers videos with a corrupt movie header. No segments are planned for an unreadable tail.
    """

    def duration(self, source: str) -> float:
        with open_bytes(source) as video:
            return self._read_index(video)[0].duration

    def _read_index(self, video: FileBytes) -> tuple[Header, Samples]:
        header = read_header(video, movie_clock=False)
        samples = header.samples()
        count = count_complete_images(
            video, samples.offsets.tolist(), samples.sizes.tolist()
        )
        frames = Samples(*(column[:count] for column in samples))
        return replace(header, duration=header.seconds_of(count)), frames

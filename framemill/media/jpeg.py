"""Minimal JPEG (ITU-T T.81) support: validate an image, read its size and decode its luma."""

import math
import re
import struct
from array import array
from collections.abc import Iterator

import numpy as np

START_OF_IMAGE = b"\xff\xd8"
END_OF_IMAGE = b"\xff\xd9"

BASELINE_FRAME = 0xC0
HUFFMAN_TABLES = 0xC4
START_OF_SCAN = 0xDA
QUANTISATION_TABLES = 0xDB
_RESTART_INTERVAL = 0xDD
_FRAME_HEADERS = frozenset(range(0xC0, 0xD0)) - {HUFFMAN_TABLES, 0xC8, 0xCC}
_MARKERS_WITHOUT_BODY = frozenset([0x01, *range(0xD0, 0xD9)])
_RESTART_MARKER = re.compile(rb"\xff+[\xd0-\xd7]")
_END_OF_SCAN = re.compile(rb"\xff[^\x00\xd0-\xd7\xff]")


def _cosine_basis() -> np.ndarray:
    """Return the 64 basis functions of the 8x8 DCT, one per row, in zigzag order."""
    basis = np.cos(np.outer(np.arange(8), np.arange(8) + 0.5) * np.pi / 8) / 2
    basis[0] /= np.sqrt(2)
    zigzag = sorted(
        np.ndindex(8, 8), key=lambda ij: (sum(ij), ij[0] if sum(ij) % 2 else ij[1])
    )
    return np.array(
        [np.outer(basis[row], basis[column]).ravel() for row, column in zigzag]
    )


COSINE_BASIS = _cosine_basis()

_EMPTY_BLOCK = array("i", [0] * 64)
_BIT_SHIFTS = np.arange(16, 8, -1, dtype=np.uint32)

_HUFFMAN_CACHE_SIZE = 32
_huffman_cache: dict[bytes, list] = {}


class UndecodableImageError(ValueError):
    """Raised when the bytes are not a valid baseline JPEG."""


def is_whole(image: bytes) -> bool:
    return image.startswith(START_OF_IMAGE) and image.endswith(END_OF_IMAGE)


def read_image_size(image: bytes) -> tuple[int, int] | None:
    """Return (width, height) from the frame header, or None if no complete header is found."""
    for marker, body, _ in _iter_marker_segments(image):
        if marker in _FRAME_HEADERS:
            if len(body) < 6:
                return None
            height, width = struct.unpack_from(">xHH", body)
            return width, height
    return None


def decode_grey(image: bytes) -> np.ndarray:
    """Decode the luma channel of a greyscale or colour baseline JPEG into a 2D uint8 array."""
    try:
        return _decode(image)
    except (LookupError, ArithmeticError, ValueError, struct.error) as error:
        raise UndecodableImageError(f"the image can't be decoded: {error}") from error


def _iter_marker_segments(image: bytes) -> Iterator[tuple[int, bytes, int]]:
    """Yield (marker, body, end offset) for each complete segment, up to the first scan."""
    offset = len(START_OF_IMAGE)
    while offset + 4 <= len(image) and image[offset] == 0xFF:
        marker = image[offset + 1]
        if marker == 0xFF or marker in _MARKERS_WITHOUT_BODY:
            offset += 1 if marker == 0xFF else 2
            continue
        end = offset + 2 + int.from_bytes(image[offset + 2 : offset + 4])
        if marker in (0, END_OF_IMAGE[1]) or not offset + 4 <= end <= len(image):
            return
        yield marker, image[offset + 4 : end], end
        if marker == START_OF_SCAN:
            return
        offset = end


def _decode(image: bytes) -> np.ndarray:
    quant_tables = {}
    huff_tables = {}
    frame = None
    restart_interval = 0
    for marker, body, end in _iter_marker_segments(image):
        if marker == QUANTISATION_TABLES:
            for offset in range(0, len(body), 65):
                quant_tables[body[offset]] = np.frombuffer(
                    body, np.uint8, 64, offset + 1
                )
        elif marker == HUFFMAN_TABLES:
            while body:
                size = 17 + sum(body[1:17])
                huff_tables[body[0]] = _get_huffman_lookup(body[1:size])
                body = body[size:]
        elif marker == _RESTART_INTERVAL:
            restart_interval = int.from_bytes(body)
        elif marker == BASELINE_FRAME:
            frame = body
        elif marker == START_OF_SCAN and frame and body[1] == frame[6]:
            data = _END_OF_SCAN.split(image[end:], maxsplit=1)[0]
            return _decode_scan(
                frame, body, data, quant_tables[frame[8]], huff_tables, restart_interval
            )
    raise ValueError("no baseline frame with a brightness scan")


def _decode_scan(
    frame: bytes,
    scan: bytes,
    data: bytes,
    quant_table: np.ndarray,
    huff_tables: dict,
    restart_interval: int,
) -> np.ndarray:
    height, width = struct.unpack_from(">xHH", frame)
    channels = range(scan[0])
    sampling = (
        [divmod(frame[7 + 3 * c], 16) for c in channels] if scan[0] > 1 else [(1, 1)]
    )
    mcu_layout = [
        (c, huff_tables[scan[2 + 2 * c] >> 4], huff_tables[0x10 | scan[2 + 2 * c] & 15])
        for c in channels
        for _ in range(sampling[c][0] * sampling[c][1])
    ]
    h_factor, v_factor = sampling[0]
    columns = math.ceil(width / (8 * h_factor))
    rows = math.ceil(height / (8 * v_factor))
    remaining = rows * columns
    coefficients = array("i")
    if not remaining:
        raise ValueError("the picture has no pixels")
    for interval in _RESTART_MARKER.split(data):
        count = min(restart_interval or remaining, remaining)
        coefficients += _decode_luma_blocks(
            interval.replace(b"\xff\0", b"\xff"), mcu_layout, count
        )
        remaining -= count
    blocks = (
        np.asarray(coefficients, np.float64).reshape(-1, 64) * quant_table
    ) @ COSINE_BASIS
    pixels = np.minimum(np.maximum(blocks + 128.5, 0), 255).astype(np.uint8)
    grid = pixels.reshape(rows, columns, v_factor, h_factor, 8, 8).transpose(
        0, 2, 4, 1, 3, 5
    )
    return grid.reshape(rows * v_factor * 8, -1)[:height, :width]


def _get_huffman_lookup(table: bytes) -> list[tuple[int, int, int]]:
    """Return a cached lookup table that maps the next 16 bits to their leading Huffman code.

    Each entry is (code length, preceding zero run length, value size in bits).
    """
    if table not in _huffman_cache:
        if len(_huffman_cache) >= _HUFFMAN_CACHE_SIZE:
            _huffman_cache.clear()
        lengths = [
            length for length, count in enumerate(table[:16], 1) for _ in range(count)
        ]
        if sum(1 << 16 - length for length in lengths) > 1 << 16:
            raise ValueError("a Huffman table has too many codes")
        lookup = []
        for length, symbol in zip(lengths, table[16:], strict=True):
            lookup += [(length, *divmod(symbol, 16))] * (1 << 16 - length)
        _huffman_cache[table] = lookup
    return _huffman_cache[table]


def _decode_luma_blocks(data: bytes, mcu_layout: list, mcu_count: int) -> array:
    """Decode `mcu_count` minimum coded units (MCUs) and return the luma coefficients."""
    lookahead = _build_bit_lookahead(data)
    bit_pos = 0
    prev_dc = [0] * 4
    luma = array("i")
    for _ in range(mcu_count):
        for channel, dc_lookup, ac_lookup in mcu_layout:
            block = _EMPTY_BLOCK[:]
            index = 0
            lookup = dc_lookup
            while index < 64:
                code_length, zeros, size = lookup[lookahead[bit_pos]]
                bit_pos += code_length
                if size:
                    value = lookahead[bit_pos] >> 16 - size
                    block[index + zeros] = (
                        value if value >> size - 1 else value + 1 - (1 << size)
                    )
                    bit_pos += size
                elif index and not zeros:
                    break
                index, lookup = index + zeros + 1, ac_lookup
            block[0] = prev_dc[channel] = prev_dc[channel] + block[0]
            if channel == 0:
                luma += block
    if bit_pos > 8 * len(data):
        raise ValueError("the scan is cut short")
    return luma


def _build_bit_lookahead(data: bytes) -> memoryview:
    """Return the 16-bit window starting at each bit position."""
    words = np.ndarray((len(data) + 1, 1), ">u4", data + bytes(4), strides=(1, 0))
    return (words >> _BIT_SHIFTS).astype(np.uint16).ravel().data

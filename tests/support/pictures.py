"""A minimal, unoptimized JPEG encoder for synthetic images, and a fake codec that wraps it."""

import struct
import sys

import numpy as np
from pyspark import cloudpickle

cloudpickle.register_pickle_by_value(sys.modules[__name__])

# Each symbol packs a zero run length and a bit size; its Huffman code is its 8-bit index here.
_SYMBOLS = bytes(
    [*range(12), 0xF0, *(r << 4 | s for r in range(1, 16) for s in range(1, 11))]
)


def _encode_block(coefficients):
    def encode_coefficient(zero_run, value):
        size = value.bit_length()
        magnitude = format(value if value > 0 else value + (1 << size) - 1, f"0{size}b")
        return format(_SYMBOLS.index(zero_run << 4 | size), "08b") + magnitude[:size]

    bits, zero_run = encode_coefficient(0, coefficients[0]), 0
    for value in coefficients[1:]:
        if value:
            bits += encode_coefficient(15, 0) * (zero_run // 16) + encode_coefficient(
                zero_run % 16, value
            )
        zero_run = 0 if value else zero_run + 1
    return bits + (encode_coefficient(0, 0) if zero_run else "")

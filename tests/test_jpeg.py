"""Tests for the JPEG helpers, using the JVM's ImageIO as the reference."""

import numpy as np
import pytest

from framemill.media.jpeg import decode_grey, is_whole, read_image_size
from tests.support.rows import read_rows


def make_noise_image(height, width):
    return np.random.default_rng(0).integers(0, 256, (height, width), dtype=np.uint8)


def decode_in_jvm(spark, content):
    image = spark._jvm.javax.imageio.ImageIO.read(
        spark._jvm.java.io.ByteArrayInputStream(content)
    )
    pixels = np.frombuffer(image.getData().getDataBuffer().getData(), np.uint8)
    return pixels.reshape(image.getHeight(), image.getWidth())


def max_abs_difference(left, right):
    assert left.shape == right.shape
    return np.abs(left.astype(int) - right).max()


def test_decoded_images_match_jvm_decoder(spark, sample_store):
    contents = [
        row["content"] or b"" for row in read_rows(sample_store, "frame_images")
    ]
    for content in list(filter(is_whole, contents))[::40]:
        pixels = decode_grey(content)
        assert max_abs_difference(pixels, decode_in_jvm(spark, content)) <= 1
        assert read_image_size(content) == pixels.shape[::-1]


def test_colour_image_decodes_to_luminance(spark):
    gradient = np.add.outer(np.arange(21) * 3, np.arange(37) * 4)
    image = spark._jvm.java.awt.image.BufferedImage(37, 21, 1)
    for (y, x), intensity in np.ndenumerate(gradient):
        image.setRGB(x, y, int(intensity) * 0x010101 + 0x1E0000)
    output = spark._jvm.java.io.ByteArrayOutputStream()
    spark._jvm.javax.imageio.ImageIO.write(image, "jpg", output)

    assert (
        max_abs_difference(decode_grey(bytes(output.toByteArray())), gradient + 9) <= 3
    )

"""Pixel-based feature extraction for the frame classifier.

Objects in aerial footage are small patches that are brighter or darker than the ground, and may
appear anywhere in the image. The features are therefore the peak contrasts at several patch sizes,
which are invariant to patch position, image size and exposure.
"""

import contextlib
from collections.abc import Callable, Iterator

import numpy as np
from pyspark.sql import DataFrame

from framemill.media.jpeg import decode_grey, is_whole
from framemill.operators.balance import repartition_if_small
from framemill.operators.rowwise import expand_rows

PATCH_SIZES = (1, 2, 4, 8)
FEATURE_COUNT = 1 + 2 * len(PATCH_SIZES)

# Decodes JPEG bytes into a 2D greyscale array, or raises a `ValueError`.
Decoder = Callable[[bytes], np.ndarray]


def with_features(images: DataFrame, decode: Decoder = decode_grey) -> DataFrame:
    """Apply `extract_image_features` to the `content` column, using all cores.

    Input that already has `features` is returned unchanged, so jobs can reuse stored features.
    """
    if "features" in images.columns:
        return images
    return extract_image_features(
        repartition_if_small(images, "path"), "content", decode
    )


def extract_image_features(
    df: DataFrame, column: str, decode: Decoder = decode_grey
) -> DataFrame:
    """Replace the image `column` with `is_whole` and `features` (null if decoding fails)."""

    def extract_features(image: bytes | None) -> Iterator[dict]:
        row = {"is_whole": is_whole(image or b"")}
        if row["is_whole"]:
            with contextlib.suppress(ValueError):
                row["features"] = contrast_features(decode(image))
        yield row

    output_schema = "is_whole boolean, features array<double>"
    return expand_rows(df, extract_features, [column], output_schema, drop=[column])


def contrast_features(pixels: np.ndarray) -> list[float]:
    """Return the mean absolute contrast, then the max and min contrast per square patch size."""
    patches = pixels.astype(np.float32)
    patches -= patches.sum() / patches.size
    features = [np.abs(patches).sum() / patches.size]
    for size in PATCH_SIZES:
        half = size // 2
        if 0 < half < min(patches.shape):
            patches = patches[half:] + patches[:-half]
            patches = (patches[:, half:] + patches[:, :-half]) / 4
        features += [patches.max(), patches.min()]
    return [float(feature) for feature in features]

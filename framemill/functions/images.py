"""Validation checks on raw image bytes that don't require decoding."""

from pyspark.sql import Column
from pyspark.sql import functions as F

from framemill.media.jpeg import END_OF_IMAGE, START_OF_IMAGE


def has_jpeg_start_marker(content: Column | str) -> Column:
    return F.startswith(content, F.lit(START_OF_IMAGE))


def has_jpeg_end_marker(content: Column | str) -> Column:
    return F.endswith(content, F.lit(END_OF_IMAGE))

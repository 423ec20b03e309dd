"""Parquet writer options for DataFrames with binary video or image columns."""

from pyspark.sql import DataFrame
from pyspark.sql.types import BinaryType

_MEDIA_OPTIONS = {
    # Media is already compressed, so recompressing it only wastes time.
    "compression": "uncompressed",
    # By default, Parquet checks row group size only every 100 to 10,000 rows. Multi-megabyte clips
    # would produce multi-gigabyte row groups that exhaust memory in both writers and readers.
    "parquet.page.size.row.check.min": "1",
    "parquet.page.size.row.check.max": "32",
}


def media_columns(df: DataFrame) -> list[str]:
    return [field.name for field in df.schema if field.dataType == BinaryType()]


def parquet_options(df: DataFrame) -> dict[str, str]:
    # Disable dictionary encoding: media values immediately exceed the dictionary size limit.
    column_options = {
        f"parquet.enable.dictionary#{name}": "false" for name in media_columns(df)
    }
    return _MEDIA_OPTIONS | column_options if column_options else {}

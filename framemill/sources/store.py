"""Readers for the footage store's Parquet tables, stored at `<data_dir>/<name>.parquet`."""

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from framemill.functions.paths import has_extension, is_hidden
from framemill.sources.folders import ANY_FILE_AGE
from framemill.sources.schemas import TABLE_SCHEMAS
from framemill.storage.locations import escape_glob, exists, stream_path

# Folder prefixes as they appear in the tables' paths.
RAW_FOLDER = "dbfs:/footage/raw/"
ARCHIVE_FOLDER = "dbfs:/footage/archive/"
CLIP_FOLDER = "dbfs:/footage/work/videos/"
FRAME_FOLDER = "dbfs:/footage/work/images/"

# Approximate micro-batch input size per core. Limits the work lost when a job is interrupted.
BATCH_BYTES_PER_CORE = 1 << 30


def read_table(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    return spark.read.schema(TABLE_SCHEMAS[name]).parquet(
        escape_glob(f"{data_dir}/{name}.parquet")
    )


def stream_table(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    location = f"{data_dir}/{name}.parquet"
    if not exists(spark, location):
        raise FileNotFoundError(f"there is no table at {location}")
    return stream_rows(spark, location, TABLE_SCHEMAS[name])


def stream_rows(
    spark: SparkSession,
    location: str,
    schema: StructType | str,
    files_per_batch: int | None = None,
    format: str = "parquet",
) -> DataFrame:
    """Stream rows from a single data file or a growing directory tree of data files.

    All columns must be stored in the files; partition discovery is disabled.
    """
    # Without recursive lookup, Spark reads files multiple times if their path contains a bracket.
    reader = spark.readStream.schema(schema)
    reader = reader.options(maxFileAge=ANY_FILE_AGE, recursiveFileLookup="true")
    if files_per_batch:
        reader = reader.option("maxFilesPerTrigger", files_per_batch)
    else:
        cores = spark.sparkContext.defaultParallelism
        reader = reader.option("maxBytesPerTrigger", cores * BATCH_BYTES_PER_CORE)
    return reader.load(stream_path(spark, location), format)


def is_input_file(*extensions: str) -> Column:
    """Match the files a folder scan would include: visible, non-empty, with a given extension.

    A null length means unknown, not empty. If no `extensions` are given, any extension matches.
    """
    is_eligible = ~is_hidden("path") & ~F.col("length").eqNullSafe(0)
    return (
        is_eligible & has_extension("path", *extensions) if extensions else is_eligible
    )

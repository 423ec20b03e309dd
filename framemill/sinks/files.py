"""Write one output file per row, from the task that processes the row.

These transformations write files each time their result is evaluated, so jobs materialize the
result and return the stored copy.
"""

from collections.abc import Callable, Iterator, Sequence

import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from framemill.operators.rowwise import format_error, expand_rows
from framemill.session import io_threads
from framemill.storage import files
from framemill.storage.locations import qualify_location, store_time_ns


def make_files(
    df: DataFrame,
    folder: str,
    write: Callable[..., None],
    inputs: Sequence[str],
    drop: Sequence[str] = (),
    threads: int = 1,
) -> DataFrame:
    """Create each row's file at `rel_path` under `folder` by calling `write(target, *inputs)`.

    Adds `action` and `file_length`. If the file existed before the job, the action is 'kept' and
    `write` is not called; otherwise it is 'written'. Rows with a null `rel_path` pass through.

    If storage rejects the path or `write` raises a `ValueError`, the row gets an `error` instead
    and no file is left behind. A storage outage fails the task so that Spark retries it, rather
    than recording a valid video as processed while some of its files are missing.
    """

    def publish(target: str, job_start_ns: int, *values: object) -> files.Published:
        return files.publish(
            target, lambda temp_path: write(temp_path, *values), job_start_ns
        )

    return _publish_files(df, folder, publish, inputs, drop, threads)


def write_files(
    df: DataFrame,
    folder: str,
    content_col: str = "content",
    modified_ms_col: str | None = None,
    compare: bool = False,
) -> DataFrame:
    """Like `make_files`, but write the bytes in `content_col` and drop that column.

    On mounted storage, `modified_ms_col` optionally sets each new file's modification time. With
    `compare`, existing files are read back, and the action is 'differs' on a content mismatch.
    """
    # New and existing files tend to be grouped, so each task uses the previous result as a hint.
    expect_new = False

    def publish(
        target: str,
        job_start_ns: int,
        data: memoryview | None,
        modified_ms: int | None = None,
    ) -> files.Published:
        nonlocal expect_new
        modified_ns = modified_ms and modified_ms * 1_000_000
        result = files.publish_bytes(
            target, data, job_start_ns, modified_ns, expect_new
        )
        expect_new = result.action == "written"
        if compare and result.action == "kept" and not files.holds(target, data):
            return result._replace(action="differs")
        return result

    inputs = [content_col, modified_ms_col] if modified_ms_col else [content_col]
    threads = io_threads(df.sparkSession)
    return _publish_files(
        df, folder, publish, inputs, [content_col], threads, views=True
    )


def _publish_files(
    df: DataFrame,
    folder: str,
    publish: Callable[..., files.Published],
    inputs: Sequence[str],
    drop: Sequence[str],
    threads: int,
    views: bool = False,
) -> DataFrame:
    folder = qualify_location(df.sparkSession, folder)
    job_start_ns = store_time_ns(df.sparkSession, folder)

    def write_row(
        rel_path: str | None, input_error: str | None, *values: object
    ) -> Iterator[dict]:
        if rel_path is None or input_error is not None:
            yield {"error": input_error}
            return
        try:
            action, length = publish(
                files.below(folder, rel_path), job_start_ns, *values
            )
        except (OSError, ValueError) as error:
            if files.is_outage(error):
                raise
            yield {"error": format_error(error)}
        else:
            yield {"action": action, "file_length": length}

    error = F.col("error") if "error" in df.columns else F.lit(None).cast("string")
    schema = "action string, file_length bigint, error string"
    return expand_rows(
        df, write_row, ["rel_path", error, *inputs], schema, drop, threads, views
    )


def link_files(
    spark: SparkSession, source: str, target: str, rel_paths: Sequence[str]
) -> None:
    """Link the files at `rel_paths` from the `source` directory into the `target` directory."""

    def link_file(rel_path: str) -> Iterator[dict]:
        files.link(files.below(source, rel_path), files.below(target, rel_path))
        yield {"linked": True}

    if rel_paths:
        df = spark.createDataFrame(pa.table({"rel_path": rel_paths}))
        linked_df = expand_rows(
            df, link_file, ["rel_path"], "linked boolean", threads=io_threads(spark)
        )
        linked_df.write.format("noop").mode("append").save()

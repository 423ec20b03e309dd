"""Adapter for applying single-file Python helpers to DataFrame rows."""

import time
from collections import deque
from collections.abc import Callable, Iterable, Iterator, Sequence
from concurrent.futures import ThreadPoolExecutor
from itertools import islice, starmap

import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

# Keep batches small: a worker holds the Arrow input, its Python objects and the results at once.
INPUT_BATCH_BYTES = 1 << 20
OUTPUT_BATCH_BYTES = 1 << 20
_INPUT_LIMIT = "spark.sql.execution.arrow.maxBytesPerBatch"
_CONVERSION_CHUNK_BYTES = 256 << 10

# Python memory overhead per result dict and per value, excluding string or binary payloads.
_RESULT_OVERHEAD_BYTES = 232
_VALUE_BYTES = 32

# After enough consecutive slow calls, run a batch of calls in a thread pool, then recheck latency.
_SLOW_CALL_SECONDS = 0.001
_SLOW_CALL_THRESHOLD = 4
_CALLS_PER_THREAD = 32


def expand_rows(
    df: DataFrame,
    func: Callable[..., Iterable[dict]],
    input_cols: Sequence[Column | str],
    output_ddl: str,
    drop: Sequence[str] = (),
    threads: int = 1,
    views: bool = False,
) -> DataFrame:
    """Call `func(*input_cols)` on each row and emit one output row per yielded dict.

    The dicts populate the columns declared in `output_ddl`; missing keys become null. All other
    columns, except those in `drop`, pass through in Arrow format. Output batches are limited by
    byte size, so a row can expand to any size. Supports batch and streaming DataFrames and does
    not shuffle.

    Increase `threads` when `func` is I/O-bound and yields little data per row. With `views`, binary
    inputs are passed as zero-copy memoryviews of the batch, which avoids copying large videos.

    If the session has no Arrow batch size limit configured, sets one below Spark's default.
    """
    conf = df.sparkSession.conf
    if conf.get(_INPUT_LIMIT, None) is None:
        conf.set(_INPUT_LIMIT, INPUT_BATCH_BYTES)

    result_schema = StructType.fromDDL(output_ddl)
    result_type = pa.struct(to_arrow_schema(result_schema))
    passthrough_fields = [
        field for field in df.schema if field.name not in {*drop, *result_schema.names}
    ]
    passthrough_names = [field.name for field in passthrough_fields]
    output_names = passthrough_names + result_schema.names

    def build_output_batch(
        batch: pa.RecordBatch, row_indices: list[int], results: list[dict]
    ) -> pa.RecordBatch:
        passthrough_cols = batch.select(passthrough_names).take(row_indices).columns
        return pa.record_batch(
            passthrough_cols + pa.array(results, result_type).flatten(),
            names=output_names,
        )

    def process_partition(
        batches: Iterator[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        # Arrow imports pandas on first array creation. Pay that cost before processing any rows.
        pa.array([], result_type)
        for batch in batches:
            row_args = _iter_arguments(batch.columns[len(passthrough_names) :], views)
            passthrough_bytes = batch.select(passthrough_names).nbytes // max(
                len(batch), 1
            )
            row_indices, results, buffered_bytes = [], [], 0
            for row_index, row_results in enumerate(
                _run_calls(func, row_args, threads)
            ):
                for result in row_results:
                    row_indices.append(row_index)
                    results.append(result)
                    buffered_bytes += (
                        passthrough_bytes
                        + _RESULT_OVERHEAD_BYTES
                        + sum(map(_estimate_size, result.values()))
                    )
                    if buffered_bytes >= OUTPUT_BATCH_BYTES:
                        yield build_output_batch(batch, row_indices, results)
                        row_indices, results, buffered_bytes = [], [], 0
            if results:
                yield build_output_batch(batch, row_indices, results)
        # Workers are reused across tasks and would otherwise retain their peak memory.
        pa.default_memory_pool().release_unused()

    columns = [
        F.col(value) if isinstance(value, str) else value for value in input_cols
    ]
    input_df = df.select(
        *passthrough_names, *(c.alias(f"_in{i}") for i, c in enumerate(columns))
    )
    return input_df.mapInArrow(
        process_partition, StructType(passthrough_fields + result_schema.fields)
    )


def format_error(error: BaseException) -> str:
    """Format an exception as a non-empty message for an `error` column."""
    return f"{type(error).__name__}: {error}"


def _iter_arguments(columns: list[pa.Array], views: bool) -> Iterator[tuple]:
    """Yield each row as a tuple of Python values, converting in chunks to limit memory use."""
    midpoint = len(columns[0]) // 2 if columns else 0
    if midpoint and sum(column.nbytes for column in columns) > _CONVERSION_CHUNK_BYTES:
        yield from _iter_arguments([column[:midpoint] for column in columns], views)
        yield from _iter_arguments([column[midpoint:] for column in columns], views)
    else:
        yield from zip(
            *(_to_python_values(column, views) for column in columns), strict=True
        )


def _to_python_values(column: pa.Array, views: bool) -> list:
    if not views or column.type not in (pa.binary(), pa.large_binary()):
        return column.to_pylist()
    # Arrow buffers expose signed bytes. Cast to unsigned so they compare equal to Python bytes.
    return [
        memoryview(value.as_buffer()).cast("B") if value.is_valid else None
        for value in column
    ]


def _run_calls(
    func: Callable[..., Iterable[dict]], row_args: Iterable[tuple], threads: int
) -> Iterator[Iterable[dict]]:
    """Yield each call's results in input order, with at most `threads` concurrent calls.

    Threads are used only while calls are slow. On low-latency storage, they would mostly contend
    for the GIL and the directory lock.
    """
    if threads == 1:
        yield from starmap(func, row_args)
        return
    row_args, slow_calls = iter(row_args), 0
    for args in row_args:
        start_time = time.perf_counter()
        results = list(func(*args))
        slow_calls = (
            slow_calls + 1
            if time.perf_counter() - start_time > _SLOW_CALL_SECONDS
            else 0
        )
        yield results
        if slow_calls >= _SLOW_CALL_THRESHOLD:
            yield from _run_concurrently(
                func, islice(row_args, threads * _CALLS_PER_THREAD), threads
            )


def _run_concurrently(
    func: Callable[..., Iterable[dict]], row_args: Iterable[tuple], threads: int
) -> Iterator[list[dict]]:
    with ThreadPoolExecutor(threads) as pool:
        futures = deque()
        for args in row_args:
            futures.append(pool.submit(lambda args: list(func(*args)), args))
            if len(futures) == threads:
                yield futures.popleft().result()
        yield from (future.result() for future in futures)


def _estimate_size(value: object) -> int:
    if isinstance(value, (bytes, str)):
        return _VALUE_BYTES + len(value)
    if isinstance(value, list) and value:
        return (
            sum(map(len, value))
            if isinstance(value[0], bytes)
            else _VALUE_BYTES * len(value)
        )
    return _VALUE_BYTES

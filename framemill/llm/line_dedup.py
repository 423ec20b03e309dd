"""Corpus-wide deduplication of repeated line sequences, using only built-in Spark functions."""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from framemill.llm.columns import (
    bind,
    split_nonblank_lines,
    index_range,
    text_or_empty,
    trimmed,
)
from framemill.llm.keys import join_as_struct, document_key, unique_column_name
from framemill.operators.skew import join_lookup, prefilter_by_keys
from framemill.storage.scratch import materialize, scratch_scope

_RESULT_FIELDS = ("n_lines", "n_removed_lines", "deduplicated_text")


def remove_repeated_lines(
    docs: DataFrame,
    window_lines: int = 3,
    id_col: str = "doc_id",
    text_col: str = "text",
) -> DataFrame:
    """Keep only the first occurrence in the corpus of every `window_lines` consecutive lines.

    Windows overlap, and a line is removed if any later occurrence of a window covers it. The first
    occurrence is the earliest in the document with the smallest id, so duplicates within a
    document are removed too. Lines are trimmed before comparison. Blank lines are not compared,
    and are kept or removed along with the preceding line.

    Adds `n_lines` (non-blank lines), `n_removed_lines` and `deduplicated_text`. Text shorter than
    one window is unchanged, and null text becomes empty. Duplicate rows count as one document and
    are not deduplicated against each other; rows that share only an id are ordered by text hash.
    Other columns pass through, and empty input produces empty output.
    """
    result_col = unique_column_name(docs, "outcome")
    output_columns = {field: F.col(result_col)[field] for field in _RESULT_FIELDS}
    return (
        _with_dedup_result(docs, result_col, window_lines, id_col, text_col)
        .withColumns(output_columns)
        .drop(result_col)
    )


def drop_repeated_lines(
    docs: DataFrame,
    window_lines: int = 3,
    id_col: str = "doc_id",
    text_col: str = "text",
) -> DataFrame:
    """Deduplicate like `remove_repeated_lines`, but overwrite `text_col` and add no columns.

    Documents whose lines were all removed are dropped.
    """
    result_col = unique_column_name(docs, "outcome")
    result = F.col(result_col)
    all_removed = result.n_removed_lines == F.greatest(result.n_lines, F.lit(1))
    remaining = _with_dedup_result(
        docs, result_col, window_lines, id_col, text_col
    ).filter(~all_removed)
    return remaining.withColumn(text_col, result.deduplicated_text).drop(result_col)


def _with_dedup_result(
    docs: DataFrame, result_col: str, window_lines: int, id_col: str, text_col: str
) -> DataFrame:
    """Add the struct column `result_col` with the fields in `_RESULT_FIELDS`."""
    if window_lines < 1:
        raise ValueError("window_lines must be at least 1")
    key = document_key(id_col, text_col)
    text = text_or_empty(text_col)
    with scratch_scope() as persist_result:
        windows = docs.select(key.alias("key"), text.alias("text"))
        windows = windows.select(
            "key", F.inline(_hash_line_windows(F.col("text"), window_lines))
        )
        duplicates = _find_duplicate_windows(materialize(windows, "line-windows"))
        covered = persist_result(
            _covered_lines(duplicates, window_lines), "covered-lines"
        )

    covered_col = unique_column_name(docs, "covered")
    removed_indices = F.coalesce(F.col(covered_col)["lines"], F.array())

    def build_result(lines: Column) -> Column:
        retained_lines = F.transform(
            F.array_except(index_range(F.size(lines)), removed_indices),
            lambda i: lines[i],
        )
        n_lines = F.size(lines) - (trimmed(lines[0]) == "").cast("long")
        values = (
            n_lines,
            F.size(removed_indices).cast("long"),
            F.array_join(retained_lines, "\n"),
        )
        return F.struct(
            *(value.alias(field) for value, field in zip(values, _RESULT_FIELDS))
        )

    # Explode a single-element array so that a downstream filter does not recompute the result.
    result = F.explode(F.transform(F.array(split_nonblank_lines(text)), build_result))
    return (
        join_as_struct(docs, key, covered, covered_col)
        .withColumn(result_col, result)
        .drop(covered_col)
    )


def _hash_line_windows(text: Column, window_lines: int) -> Column:
    """Return each window's starting `line` and `digest` (128 bits, so collisions are negligible)."""

    def hash_windows(lines: Column) -> Column:
        def hash_window(start: Column) -> Column:
            window = F.slice(lines, start + 1, window_lines)
            digest = F.struct(
                F.xxhash64(window).alias("high"),
                F.xxhash64(F.lit(1), window).alias("low"),
            )
            return F.struct(start.alias("line"), digest.alias("digest"))

        starts = F.filter(
            index_range(F.size(lines) - window_lines + 1),
            lambda start: lines[start] != "",
        )
        return F.transform(starts, hash_window)

    return bind(F.transform(split_nonblank_lines(text), trimmed), hash_windows)


def _find_duplicate_windows(windows: DataFrame) -> DataFrame:
    """Return every occurrence of a window except the first.

    The first occurrence is found by aggregation rather than ranking, so heavily skewed digests are
    partially aggregated before the shuffle.
    """
    position = F.struct("key", "line")
    digest_stats = windows.groupBy("digest").agg(
        F.min(position).alias("first"), F.count("*").alias("n")
    )
    repeated = materialize(digest_stats.filter("n > 1").drop("n"), "repeated-windows")
    matched = join_lookup(
        prefilter_by_keys(windows, repeated, "digest"), repeated, "digest"
    )
    return matched.filter(position != F.col("first"))


def _covered_lines(windows: DataFrame, window_lines: int) -> DataFrame:
    """Return the distinct line indices covered by each document's windows, as `lines`."""
    spans = F.transform(
        F.collect_set("line"), lambda start: F.sequence(start, start + window_lines - 1)
    )
    return windows.groupBy("key").agg(F.array_distinct(F.flatten(spans)).alias("lines"))

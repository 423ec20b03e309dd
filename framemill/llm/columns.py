"""Text and array column expressions shared by several operators. None uses a Python UDF."""

from collections.abc import Callable

from pyspark.sql import Column
from pyspark.sql import functions as F

# Only ASCII whitespace counts as a word delimiter.
WHITE_SPACE = " \t\n\x0b\f\r"
SPACE = r"[\x20\x09-\x0D]"
NON_SPACE = r"[^\x20\x09-\x0D]"

_NONBLANK_LINE_BREAK = r"\n(?=[\x20\x09\x0B-\x0D]*+[^\n])"
_SCAN_BLOCK = 256


def text_or_empty(column: Column | str) -> Column:
    return F.coalesce(column, F.lit(""))


def words(text: Column) -> Column:
    return F.array_remove(F.split(text, f"{SPACE}+"), "")


def split_nonblank_lines(text: Column) -> Column:
    """Split text into non-blank lines, keeping blank lines attached to the preceding line.

    Leading blank lines form a separate first element. Joining the elements with newlines
    reproduces the original text.
    """
    return F.split(text, _NONBLANK_LINE_BREAK)


def trimmed(text: Column) -> Column:
    return F.btrim(text, F.lit(WHITE_SPACE))


def index_range(count: Column) -> Column:
    """Return the array [0, ..., count - 1], or an empty array if `count` is not positive."""
    return F.when(count > 0, F.sequence(F.lit(0), count - 1)).otherwise(F.array())


def bind(value: Column, func: Callable[[Column], Column]) -> Column:
    """Return `func(value)`, evaluating `value` once no matter how often `func` references it."""
    return F.transform(F.array(value), lambda bound: func(bound))[0]


def prefix_scan(values: Column, combine: Callable[[Column, Column], Column]) -> Column:
    """Compute the inclusive prefix scan of an integer array using `combine`, starting from 0.

    Appending to an array copies it, so long arrays are scanned in blocks.
    """

    def scan(block: Column, initial: Column) -> Column:
        def accumulate(acc: Column, value: Column) -> Column:
            return F.array_append(acc, combine(F.element_at(acc, -1), value))

        return F.aggregate(block, F.array(initial), accumulate)

    def split_into_blocks(array: Column) -> Column:
        starts = F.sequence(F.lit(1), F.size(array) + 1, F.lit(_SCAN_BLOCK))
        return F.transform(starts, lambda start: F.slice(array, start, _SCAN_BLOCK))

    def scan_blocks(blocks: Column) -> Column:
        def scan_from_prefixes(prefixes: Column) -> Column:
            return F.transform(
                blocks,
                lambda block, i: F.slice(scan(block, prefixes[i]), 2, _SCAN_BLOCK),
            )

        totals = F.transform(
            blocks, lambda block: F.element_at(scan(block, F.lit(0)), -1)
        )
        return F.flatten(bind(scan(totals, F.lit(0)), scan_from_prefixes))

    return bind(bind(values, split_into_blocks), scan_blocks)

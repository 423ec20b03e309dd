"""Document keys for joining results computed on narrow rows back to the full documents."""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from framemill.llm.columns import text_or_empty
from framemill.operators.balance import can_broadcast
from framemill.operators.skew import BITMAP_WORDS, split_by_prefilter

# Above this many keys, the bitmap's false positive rate is too high to justify a second scan.
_MAX_BITMAP_KEYS = 32 * BITMAP_WORDS


def document_key(id_col: str, text_col: str, *extra_cols: str) -> Column:
    """Build a non-null key that identifies a document and sorts by id, with null ids last."""
    return F.struct(
        F.isnull(id_col).alias("no_id"),
        F.col(id_col).alias("id"),
        F.xxhash64(text_or_empty(text_col), *extra_cols).alias("content"),
    )


def unique_column_name(df: DataFrame, base_name: str) -> str:
    """Return a temporary column name that does not collide with any column of `df`."""
    existing_names = {name.lower() for name in df.columns}
    name = f"_{base_name}"
    while name in existing_names:
        name += "_"
    return name


def join_as_struct(
    docs: DataFrame, key: Column, lookup: DataFrame, struct_col: str, how: str = "left"
) -> DataFrame:
    """Join `docs` to `lookup` on its `key` column, adding each match as the struct `struct_col`.

    In a left join, most unmatched documents avoid the shuffle.
    """
    join_key = unique_column_name(docs, f"{struct_col}_key")
    structs = lookup.select(
        F.col("key").alias(join_key), F.struct(*lookup.columns).alias(struct_col)
    )
    keyed = docs.withColumn(join_key, key)
    if how != "left" or can_broadcast(structs) or lookup.count() > _MAX_BITMAP_KEYS:
        return keyed.join(structs, join_key, how).drop(join_key)
    candidates, unmatched = split_by_prefilter(keyed, structs, join_key)
    return (
        candidates.join(structs, join_key, how)
        .unionByName(unmatched, allowMissingColumns=True)
        .drop(join_key)
    )

"""Joins and cumulative aggregates for skewed data.

A very long recording creates a hot key: its path accounts for a large share of every frame table.
"""

from collections.abc import Callable, Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.types import AtomicType, BinaryType

from framemill.operators.balance import can_broadcast
from framemill.storage.scratch import materialize

# Count keys by hash bucket to bound the shuffle and broadcast size of the counts.
KEY_BUCKETS = 1 << 17

# Minimum rows per salt value. Scaled up for tables that would otherwise exceed MAX_SALTS.
ROWS_PER_SALT = 2_000
MAX_SALTS = KEY_BUCKETS // 8

# Size of the `prefilter_by_keys` bitmap in 64-bit words, which also caps the rows it broadcasts.
BITMAP_WORDS = 1 << 20


def join_lookup(
    df: DataFrame, lookup_df: DataFrame, key: str, how: str = "inner"
) -> DataFrame:
    """Inner or left join `df` to `lookup_df`, which must have at most one row per `key`.

    Uses a plain join if either side is within the session's broadcast threshold. Otherwise, each
    skewed key bucket is salted in proportion to its row count, and only the `lookup_df` rows in
    those buckets are replicated.
    """
    if can_broadcast(lookup_df) or can_broadcast(df):
        return df.join(lookup_df, key, how)

    bucket = F.pmod(F.xxhash64(key), F.lit(KEY_BUCKETS)).alias("_bucket")
    bucket_counts = df.groupBy(bucket).count()
    rows_per_salt = bucket_counts.agg(
        F.greatest(F.sum("count") / MAX_SALTS, F.lit(ROWS_PER_SALT))
    )
    num_salts = (F.col("count") / rows_per_salt.scalar()).cast("int").alias("_salts")
    skewed_buckets = F.broadcast(
        bucket_counts.select("_bucket", num_salts).filter("_salts > 1")
    )

    # Hashing the partition ID spreads duplicate rows across salts and is stable on task retries.
    salt = F.pmod(
        F.xxhash64(F.spark_partition_id(), *_cheap_hash_columns(df)), "_salts"
    )
    salted_df = df.select("*", bucket).join(skewed_buckets, "_bucket", "left")
    salted_df = salted_df.withColumn(
        "_salt", F.when(F.isnull("_salts"), 0).otherwise(salt)
    )
    salt_values = F.sequence(F.lit(0), F.coalesce(F.col("_salts") - 1, F.lit(0)))
    replicated_df = lookup_df.select("*", bucket).join(
        skewed_buckets, "_bucket", "left"
    )
    replicated_df = replicated_df.withColumn("_salt", F.explode(salt_values))
    joined_df = salted_df.join(replicated_df, ["_bucket", key, "_salt"], how)
    return joined_df.drop("_bucket", "_salts", "_salt")


def prefilter_by_keys(df: DataFrame, wanted: DataFrame, key: str) -> DataFrame:
    """Filter out most rows whose `key` is not in `wanted`, without shuffling `df`.

    Uses a fixed-size bitmap, like a Bloom filter. Matching rows are never dropped, but the false
    positive rate grows with the number of keys in `wanted`.
    """
    return split_by_prefilter(df, wanted, key)[0]


def split_by_prefilter(
    df: DataFrame, wanted: DataFrame, key: str
) -> tuple[DataFrame, DataFrame]:
    """Split `df` into the rows that `prefilter_by_keys` keeps and the rows it drops."""
    key_hash = F.xxhash64(key)
    word_index = F.pmod(F.shiftright(key_hash, 6), F.lit(BITMAP_WORDS))
    mask = F.call_function(
        "shiftleft", F.lit(1).cast("long"), F.pmod(key_hash, F.lit(64)).cast("int")
    )
    bitmap = wanted.groupBy(word_index.alias("_word")).agg(
        F.bit_or(mask).alias("_bits")
    )
    is_set = (word_index == bitmap["_word"]) & (mask.bitwiseAND(bitmap["_bits"]) != 0)
    return tuple(
        df.join(F.broadcast(bitmap), is_set, how) for how in ("left_semi", "left_anti")
    )


def semi_join(df: DataFrame, wanted: DataFrame, key: str) -> DataFrame:
    """Return the rows whose `key` is in `wanted`, shuffling few or no unmatched rows."""
    keys = _prepare_join_keys(wanted, key)
    if can_broadcast(keys):
        return df.join(keys, key, "left_semi").select(*df.columns)
    return join_lookup(prefilter_by_keys(df, keys, key), keys, key).select(*df.columns)


def anti_join(df: DataFrame, excluded_df: DataFrame, key: str) -> DataFrame:
    """Return the rows whose `key` is not in `excluded_df`."""
    keys = _prepare_join_keys(excluded_df, key)
    if can_broadcast(keys):
        return df.join(keys, key, "left_anti").select(*df.columns)
    flagged_df = join_lookup(df, keys.withColumn("_unwanted", F.lit(True)), key, "left")
    return flagged_df.filter(F.isnull("_unwanted")).select(*df.columns)


def sum_before(
    df: DataFrame,
    value: str,
    keys: Sequence[str],
    blocks: Sequence[str],
    order: Sequence[str],
) -> DataFrame:
    """Add `sum_before`: the sum of `value` over preceding rows per key (0 for the first row)."""
    cumulative_df = _scan(df, value, keys, blocks, order, F.sum, _null_safe_add)
    return cumulative_df.withColumn("sum_before", F.zeroifnull("_before")).drop(
        "_before"
    )


def max_before(
    df: DataFrame,
    value: str,
    keys: Sequence[str],
    blocks: Sequence[str],
    order: Sequence[str],
) -> DataFrame:
    """Add `max_before`: the max of `value` over preceding rows per key (null for the first row)."""
    cumulative_df = _scan(df, value, keys, blocks, order, F.max, F.greatest)
    return cumulative_df.withColumnRenamed("_before", "max_before")


def _prepare_join_keys(df: DataFrame, key: str) -> DataFrame:
    """Select join keys. If too large to broadcast, deduplicate and materialize for size stats."""
    keys = df.select(key)
    return keys if can_broadcast(keys) else materialize(keys.distinct(), "keys")


def _scan(
    df: DataFrame,
    value: str,
    keys: Sequence[str],
    blocks: Sequence[str],
    order: Sequence[str],
    aggregate: Callable[[str], Column],
    combine: Callable[[Column, Column], Column],
) -> DataFrame:
    """Compute an exclusive prefix scan without putting all of a key's rows in one window partition.

    `blocks` are non-null columns, coarsest first, that divide `order` into contiguous ranges. Rows
    are scanned within each block, then combined with a recursive scan of the block totals.
    """
    partition_cols = [*keys, *blocks]
    window = (
        Window.partitionBy(*partition_cols)
        .orderBy(*order)
        .rowsBetween(Window.unboundedPreceding, -1)
    )
    cumulative_df = df.withColumn("_before", aggregate(value).over(window))
    if not blocks:
        return cumulative_df

    block_totals = df.groupBy(*partition_cols).agg(aggregate(value).alias(value))
    block_prefixes = _scan(
        block_totals, value, keys, blocks[:-1], blocks[-1:], aggregate, combine
    )
    return (
        cumulative_df.join(
            block_prefixes.select(*partition_cols, F.col("_before").alias("_carried")),
            partition_cols,
        )
        .withColumn("_before", combine(F.col("_carried"), F.col("_before")))
        .drop("_carried")
    )


def _null_safe_add(left: Column, right: Column) -> Column:
    return F.zeroifnull(left) + F.zeroifnull(right)


def _cheap_hash_columns(df: DataFrame) -> list[str]:
    """Return the names of non-binary atomic columns, which are cheap to hash."""
    return [
        field.name
        for field in df.schema
        if isinstance(field.dataType, AtomicType) and field.dataType != BinaryType()
    ]

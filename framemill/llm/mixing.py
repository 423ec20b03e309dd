"""Mixing of data sources according to target weights.

Each source's documents form a stream, in seeded order and repeated as needed to reach the source's
target. Streams are split into blocks, a splitting tree assigns the blocks to shards, and each shard
is shuffled independently. Planning uses document sizes; text is only shuffled in `MixPlan.rows`.
"""

import math
from collections.abc import Callable, Mapping, Sequence
from dataclasses import dataclass
from fractions import Fraction

import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from framemill.llm.columns import NON_SPACE, SPACE, text_or_empty, words
from framemill.llm.keys import join_as_struct, document_key, unique_column_name
from framemill.llm.splitting_tree import MAX_BLOCKS, assign_blocks_to_shards
from framemill.operators.skew import sum_before
from framemill.storage.scratch import materialize

Source = str | None
Weights = Mapping[Source, float] | Callable[[list[Source]], Sequence[float]]

# Sources are collected to the driver and broadcast, so higher-cardinality columns are rejected.
MAX_SOURCES = 1_000_000

SHARD_WORDS = 1 << 25
MIN_SHARDS = 1024

# Running totals are computed over 4,096 hash ranges, so no single task processes a whole source.
_STRETCH_SHIFT = 52


@dataclass(frozen=True)
class MixPlan:
    """A sampling plan for a mix of sources.

    `documents` has each document's `size`, and its source's `source_size` and `target`. `draws`
    has one row each time a document is sampled, with its `words`, `shard` and in-shard `position`.
    """

    docs: DataFrame
    key: Column
    text_col: str
    documents: DataFrame
    draws: DataFrame

    def usage(self) -> DataFrame:
        """Return sampling statistics for each input row.

        The columns are `doc_id`, `size`, `source_size`, `target`, `taken` (in words) and `source`.
        """
        sampled_words = self.draws.groupBy("key").agg(F.sum("words").alias("taken"))
        doc_usage = self.documents.join(sampled_words, "key", "left")
        return doc_usage.withColumn(
            "copy", F.explode(F.sequence(F.lit(1), "copies"))
        ).select(
            F.col("key.id").alias("doc_id"),
            "size",
            "source_size",
            "target",
            F.zeroifnull("taken").alias("taken"),
            "source",
        )

    def rows(self, with_places: bool = True) -> DataFrame:
        """Return one input row per draw, partitioned by `shard` and sorted by `position` within it.

        If `with_places` is true, `shard` and `position` are added as columns.
        """
        draw_col = unique_column_name(self.docs, "draw")
        draw, text = F.col(draw_col), F.col(self.text_col)
        prefix_pattern = F.format_string(
            f"^(?:{SPACE}*+{NON_SPACE}++){{%d}}+", draw.words
        )
        truncated = F.when(
            draw.words < draw["size"], F.regexp_substr(text, prefix_pattern)
        )
        sort_columns = {"shard": draw.shard, "position": draw.position}
        return (
            join_as_struct(self.docs, self.key, self.draws, draw_col, "inner")
            .withColumn(self.text_col, truncated.otherwise(text))
            .repartition(draw.shard)
            .sortWithinPartitions(*sort_columns.values())
            .withColumns(sort_columns if with_places else {})
            .drop(draw_col)
        )


def mix_sources(
    docs: DataFrame,
    weights: Weights,
    scale: float = 1.0,
    max_repeats: float = 1,
    whole_documents: bool = False,
    shards: int | None = None,
    block_words: int = 1024,
    seed: int = 0,
    id_col: str = "doc_id",
    text_col: str = "text",
    source_col: str = "source",
) -> MixPlan:
    """Plan a mix of `scale` times the corpus word count, allocated across sources by weight.

    `weights` maps sources to weights (default 0), or is a function that returns weights for the
    list of sources, sorted by code point with null last. No document is sampled more than
    `ceil(max_repeats)` times; see `compute_source_targets`. The document that crosses a source's
    target is truncated to meet it exactly or, with `whole_documents`, included if at least half
    of it fits.

    The plan depends only on the rows and the seed. Null is treated as a separate source. Null or
    blank text has size 0 and is never sampled. Duplicate rows each count, and are sampled together.
    Other columns appear only in `MixPlan.rows`, and empty input produces an empty mix.
    """
    key = document_key(id_col, text_col, source_col)
    word_count = F.size(words(text_or_empty(text_col))).cast("long")
    source = F.col(source_col).cast("string")
    doc_sizes = docs.groupBy(
        key.alias("key"), source.alias("source"), word_count.alias("size")
    )
    doc_sizes = materialize(
        doc_sizes.agg(F.count("*").alias("copies")), "document-sizes"
    )

    sources = _build_source_table(doc_sizes, weights, scale, max_repeats)
    target_words = sources["wanted"].to_pylist()
    block_words = max(block_words, math.ceil(sum(target_words) / (MAX_BLOCKS // 2)))
    shards = shards or max(MIN_SHARDS, math.ceil(sum(target_words) / SHARD_WORDS))
    block_counts = [-(-count // block_words) for count in target_words]
    blocks = assign_blocks_to_shards(docs.sparkSession, block_counts, shards, seed)

    source_lookup = F.broadcast(docs.sparkSession.createDataFrame(sources))
    documents = doc_sizes.join(
        source_lookup, F.col("source").eqNullSafe(F.col("name"))
    ).drop("name")
    streams = _build_source_streams(documents, whole_documents, seed)
    streams = streams.withColumn("block", F.expr(f"start div {block_words}"))

    # Force a sort-merge join: Spark estimates one block per shard and would broadcast the table.
    sharded = streams.join(blocks.hint("merge"), ["stream", "block"])
    shard_window = Window.partitionBy("shard").orderBy(
        F.xxhash64("order", "start"), "stream", "start"
    )
    position = (F.row_number().over(shard_window) - 1).cast("long").alias("position")
    draws = materialize(
        sharded.select("key", "size", "words", "shard", position), "draws"
    )
    return MixPlan(docs, key, text_col, documents, draws)


def compute_source_targets(
    sizes: Sequence[int], weights: Sequence[float], scale: float, max_repeats: float
) -> list[float]:
    """Allocate `scale` times the total size across sources by weight.

    Each source is capped at `max_repeats` times its own size. Any excess is redistributed to the
    other sources by weight, until none exceeds its cap.
    """
    if len(sizes) != len(weights) or min([scale, max_repeats, *weights]) < 0:
        raise ValueError(
            "every source needs a weight, and no weight or factor may be negative"
        )
    exact_weights = [Fraction(weight) for weight in weights]
    nonzero_indices = [index for index, weight in enumerate(exact_weights) if weight]
    words_left = Fraction(scale) * sum(sizes)
    weight_left = sum(exact_weights)
    targets = [0.0] * len(sizes)
    for index in sorted(
        nonzero_indices, key=lambda index: sizes[index] / exact_weights[index]
    ):
        target = min(
            words_left * exact_weights[index] / weight_left,
            Fraction(max_repeats) * sizes[index],
        )
        words_left = words_left - target
        weight_left = weight_left - exact_weights[index]
        targets[index] = float(target)
    return targets


def _build_source_table(
    doc_sizes: DataFrame, weights: Weights, scale: float, max_repeats: float
) -> pa.Table:
    totals = doc_sizes.groupBy("source").agg(F.sum(F.col("size") * F.col("copies")))
    size_by_source = dict(totals.take(MAX_SOURCES + 1))
    if len(size_by_source) > MAX_SOURCES:
        raise ValueError(
            f"there are over {MAX_SOURCES} sources; group them before mixing"
        )
    names = sorted(size_by_source, key=lambda name: (name is None, name))
    sizes = [size_by_source[name] for name in names]
    source_weights = (
        weights(names)
        if callable(weights)
        else [weights.get(name, 0) for name in names]
    )
    targets = compute_source_targets(sizes, source_weights, scale, max_repeats)
    return pa.table(
        {
            "name": pa.array(names, pa.string()),
            "stream": pa.array(range(len(names)), pa.int64()),
            "source_size": pa.array(sizes, pa.int64()),
            "target": pa.array(targets, pa.float64()),
            "wanted": pa.array(map(round, targets), pa.int64()),
        }
    )


def _build_source_streams(
    documents: DataFrame, whole_documents: bool, seed: int
) -> DataFrame:
    """Return one row per draw, with its stream offset `start` and word count `words`."""
    ordered = documents.filter("size > 0 AND wanted > 0").withColumns(
        {
            "order": F.xxhash64(F.lit(seed), "key"),
            "weight": F.col("size") * F.col("copies"),
        }
    )
    ordered = ordered.withColumn("stretch", F.shiftright("order", _STRETCH_SHIFT))
    with_offsets = sum_before(
        ordered, "weight", ["stream"], ["stretch"], ["order", "key"]
    )

    starts = F.sequence("sum_before", F.col("wanted") - 1, "source_size")
    draws = with_offsets.filter("sum_before < wanted").withColumn(
        "start", F.explode(starts)
    )
    word_budget = F.expr("(wanted - start) div copies")
    if whole_documents:
        return draws.filter(2 * word_budget >= F.col("size")).withColumn(
            "words", F.col("size")
        )
    return draws.filter(word_budget > 0).withColumn(
        "words", F.least("size", word_budget)
    )

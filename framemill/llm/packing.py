"""Construction of training sequences by power-of-two decomposition.

Based on Pouransari et al., "Dataset Decomposition: Faster LLM Training with Variable Sequence
Length Curriculum" (2024). Each document is split according to the binary representation of its
length, and chunks of equal length form a bucket from which batches are sampled. No sequence needs
padding or spans multiple documents.
"""

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from framemill.llm.columns import bind, index_range
from framemill.llm.tokens import ID_TYPE, token_ids

# Each bucket is salted into this many interleaved lanes, so no task has to rank a whole bucket.
LANES = 1 << 16

_BUCKET_SHIFT = 56


def pack_documents(
    docs: DataFrame,
    tokenizer_file: str,
    eos_id: int,
    max_length: int = 4096,
    by_word: bool = False,
    seed: int = 0,
    id_col: str = "doc_id",
    text_col: str = "text",
) -> DataFrame:
    """Tokenize, chunk and bucket the documents.

    See `token_ids`, `split_into_chunks` and `assign_sequence_ids` for the individual steps.

    Null or empty text yields one chunk containing only `eos_id`. Rows are packed independently, so
    duplicate rows produce duplicate sequences, and null ids are preserved. Other input columns are
    dropped, and empty input produces empty output.
    """
    ids = token_ids(docs.sparkSession, text_col, tokenizer_file, eos_id, by_word)
    tokenized = docs.select(F.col(id_col).alias("doc_id"), ids.alias("ids"))
    return assign_sequence_ids(split_into_chunks(tokenized, max_length), seed)


def split_into_chunks(tokenized: DataFrame, max_length: int = 4096) -> DataFrame:
    """Split each row's `ids` into chunks of `max_length`, then of decreasing powers of two.

    Returns `doc_id`, `start` (the token offset), `length`, `doc_tokens` and the chunk's `ids`.
    """
    if max_length < 1 or max_length & (max_length - 1):
        raise ValueError("max_length must be a power of two")

    # Slice before exploding to avoid copying the whole document for every chunk.
    def build_chunks(ids: Column) -> Column:
        def with_ids(span: Column) -> Column:
            byte_offset, n_bytes = (
                span[name] * ID_TYPE.itemsize for name in ("start", "length")
            )
            return span.withField(
                "ids",
                F.substring(ids, (byte_offset + 1).cast("int"), n_bytes.cast("int")),
            )

        return F.transform(_chunk_spans(F.col("doc_tokens"), max_length), with_ids)

    n_tokens = (F.length("ids") / ID_TYPE.itemsize).cast("long")
    with_counts = tokenized.select("doc_id", "ids", n_tokens.alias("doc_tokens"))
    chunks = with_counts.select(
        "doc_id", "doc_tokens", F.inline(bind(F.col("ids"), build_chunks))
    )
    return chunks.select("doc_id", "start", "length", "doc_tokens", "ids")


def assign_sequence_ids(chunks: DataFrame, seed: int = 0) -> DataFrame:
    """Add each chunk's `bucket` (log2 of its length) and a unique `sequence_id`.

    Ids increase by bucket, are shuffled by `seed` within each bucket, and are not contiguous. They
    are independent of the input partitioning. This is the only shuffle of the token data.
    """
    chunk_hash = F.xxhash64(F.lit(seed), "doc_id", "start", "ids")
    bucketed = chunks.withColumn("_draw", chunk_hash).withColumns(
        {
            "bucket": F.bit_count(F.col("length") - 1),
            "_lane": F.pmod("_draw", F.lit(LANES)),
        }
    )
    lane_window = Window.partitionBy("_lane", "bucket").orderBy(
        "_draw", "doc_id", "start"
    )
    index_in_bucket = (
        F.row_number().over(lane_window).cast("long") - 1
    ) * LANES + F.col("_lane")
    sequence_id = (
        F.shiftleft(F.col("bucket").cast("long"), _BUCKET_SHIFT) + index_in_bucket
    )
    return bucketed.withColumn("sequence_id", sequence_id).drop("_draw", "_lane")


def write_buckets(sequences: DataFrame, path: str) -> None:
    """Write the sequences as Parquet to a new path, partitioned by `length`."""
    ordered = sequences.sortWithinPartitions("length", "sequence_id")
    ordered.write.partitionBy("length").parquet(path)


def _chunk_spans(n_tokens: Column, max_length: int) -> Column:
    def build_span(start: Column, length: int) -> Column:
        return F.struct(
            start.alias("start"), F.lit(length).cast("long").alias("length")
        )

    full_spans = F.transform(
        index_range(F.floor(n_tokens / max_length)),
        lambda index: build_span(index * max_length, max_length),
    )
    # Each set bit of the remainder yields a chunk that starts where the higher bits' chunks end.
    lengths = [max_length >> shift for shift in range(max_length.bit_length())]
    bit_spans = F.array(
        *(build_span(n_tokens - n_tokens % (2 * length), length) for length in lengths)
    )
    remainder = n_tokens % max_length
    return F.concat(
        full_spans,
        F.filter(bit_spans, lambda span: remainder.bitwiseAND(span["length"]) != 0),
    )

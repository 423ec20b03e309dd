"""Queries that run the operators with production settings on a directory of Parquet tables.

The tables are `documents` (doc_id, text, lang, source, n_chars), `labels` (doc_id, quality, toxic)
and `pages` (page_id, url, html), each stored at `<data_dir>/<name>.parquet`.
"""

from itertools import cycle, islice

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from framemill.llm.line_dedup import remove_repeated_lines
from framemill.llm.mixing import MixPlan, Source, mix_sources
from framemill.llm.near_duplicates import SimilarityConfig, group_near_duplicates
from framemill.llm.packing import pack_documents
from framemill.llm.personal_data import PII_KINDS
from framemill.llm.quality_model import QualityModel, train_quality_model
from framemill.llm.quality_rules import clean_lines
from framemill.llm.sanitising import sanitise
from framemill.llm.site_templates import extract_main_text
from framemill.llm.toxicity import train_toxicity_model
from framemill.storage.locations import escape_glob

TOKENIZER_FILE = "word_bpe_49k.json"
END_OF_DOCUMENT = 2
SEQUENCE_LENGTH = 4096

QUALITY_THRESHOLD = 0.7
TOXICITY_THRESHOLD = 0.5

SOURCE_WEIGHTS = (5, 2, 1)
MIX_SCALE = 1.5
MAX_REPEATS = 2


def read_corpus_table(
    spark: SparkSession, data_dir: str, name: str = "documents"
) -> DataFrame:
    return spark.read.parquet(escape_glob(f"{data_dir}/{name}.parquet"))


def build_training_sequences(docs: DataFrame) -> DataFrame:
    return pack_documents(
        docs, TOKENIZER_FILE, END_OF_DOCUMENT, SEQUENCE_LENGTH, by_word=True
    )


def plan_training_mix(docs: DataFrame, whole_documents: bool = False) -> MixPlan:
    def assign_weights(sources: list[Source]) -> list[int]:
        return list(islice(cycle(SOURCE_WEIGHTS), len(sources)))

    return mix_sources(docs, assign_weights, MIX_SCALE, MAX_REPEATS, whole_documents)


def train_holdout_quality_model(docs: DataFrame, data_dir: str) -> QualityModel:
    """Train the quality model, holding out a quarter of the labels."""
    labels = read_corpus_table(docs.sparkSession, data_dir, "labels")
    return train_quality_model(docs, labels.filter(~_is_quality_holdout()))


def build_sequence_index(sequences: DataFrame, *extra_cols: str) -> DataFrame:
    """Return each chunk's source document and position, with a checksum of its token ids.

    Each chunk fills a whole sequence, so its `offset` is always 0.
    """
    checksum = F.crc32("ids").alias("ids_crc32")
    offset = F.lit(0).cast("long").alias("offset")
    columns = [
        "doc_id",
        "start",
        "length",
        checksum,
        "doc_tokens",
        "sequence_id",
        offset,
        "bucket",
    ]
    return sequences.select(*columns, *extra_cols)


def packed_sequences(spark: SparkSession, data_dir: str) -> DataFrame:
    """Split the documents' tokens into chunks of power-of-two lengths and return their index."""
    return build_sequence_index(
        build_training_sequences(read_corpus_table(spark, data_dir))
    )


def sanitised_documents(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's PII counts, PII and risky term spans, and sanitised text."""

    def filter_spans(*kinds: str) -> Column:
        return F.filter("spans", lambda span: span.kind.isin(*kinds))

    def format_spans(spans: Column) -> Column:
        parts = F.transform(
            spans, lambda span: F.concat_ws(":", span.kind, span.start, span.end)
        )
        return F.array_join(parts, ",")

    return sanitise(_read_texts(spark, data_dir)).select(
        "doc_id",
        *(
            F.size(filter_spans(kind)).cast("long").alias(f"n_{kind}")
            for kind in PII_KINDS
        ),
        F.sha2(format_spans(filter_spans(*PII_KINDS)), 256).alias("base_sha256"),
        format_spans(F.col("spans")).alias("spans"),
        "sanitised_text",
    )


def page_main_texts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Extract each page's main text, removing site templates."""
    return extract_main_text(read_corpus_table(spark, data_dir, "pages"))


def toxicity_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """Score each document's toxicity, holding out a fifth of the labels from training."""
    docs = _read_texts(spark, data_dir)
    labels = read_corpus_table(spark, data_dir, "labels")
    is_holdout = _fold_id(5) == 0
    model = train_toxicity_model(docs, labels.filter(~is_holdout))
    return _select_predictions(model.score(docs), is_holdout, TOXICITY_THRESHOLD)


def deduplicated_lines(spark: SparkSession, data_dir: str) -> DataFrame:
    """Deduplicate three-line windows across the corpus, keeping the first occurrence."""
    return remove_repeated_lines(_read_texts(spark, data_dir)).drop("text")


DEDUPLICATED_LINES_SQL = r"""
WITH split AS (
    SELECT doc_id, string_split(coalesce(text, ''), chr(10)) AS lines FROM documents
), lines AS (
    SELECT doc_id, unnest(lines) AS line, generate_subscripts(lines, 1) AS place FROM split
), numbered AS (
    SELECT *, count(*) FILTER (bare <> '') OVER (PARTITION BY doc_id ORDER BY place) AS number
    FROM (SELECT *, regexp_replace(line, '^[ \t-\r]+|[ \t-\r]+$', '', 'g') AS bare FROM lines)
), windows AS (
    SELECT doc_id, number, [bare, lead(bare) OVER ahead, lead(bare, 2) OVER ahead] AS run
    FROM numbered WHERE bare <> ''
    WINDOW ahead AS (PARTITION BY doc_id ORDER BY number)
), later AS (
    SELECT doc_id, number FROM windows WHERE run[3] IS NOT NULL
    QUALIFY row_number() OVER (PARTITION BY run ORDER BY doc_id, number) > 1
), covered AS (
    SELECT DISTINCT doc_id, unnest(range(number, number + 3)) AS number, true AS gone FROM later
)
SELECT doc_id,
    count(*) FILTER (bare <> '') AS n_lines,
    count(*) FILTER (bare <> '' AND gone) AS n_removed_lines,
    coalesce(string_agg(line, chr(10) ORDER BY place) FILTER (gone IS NULL), '')
        AS deduplicated_text
FROM numbered LEFT JOIN covered USING (doc_id, number)
GROUP BY doc_id
"""


def quality_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """Score each document's quality, holding out a quarter of the labels from training."""
    docs = _read_texts(spark, data_dir)
    scored = train_holdout_quality_model(docs, data_dir).score(docs)
    return _select_predictions(scored, _is_quality_holdout(), QUALITY_THRESHOLD)


def cleaned_documents(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's quality metrics, cleaned text and `kept` flag."""
    return clean_lines(_read_texts(spark, data_dir)).drop("text")


def near_duplicate_groups(spark: SparkSession, data_dir: str) -> DataFrame:
    """Group near-duplicate documents, using an 85% similarity threshold on three-word shingles."""
    similarity_config = SimilarityConfig(threshold=0.85, shingle_words=3)
    return group_near_duplicates(_read_texts(spark, data_dir), similarity_config)


def source_mix(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the number of words each document contributes to the training mix."""
    return plan_training_mix(read_corpus_table(spark, data_dir)).usage()


def _read_texts(spark: SparkSession, data_dir: str) -> DataFrame:
    return read_corpus_table(spark, data_dir).select("doc_id", "text")


def _fold_id(n_folds: int) -> Column:
    return F.crc32(F.col("doc_id").cast("string").cast("binary")) % n_folds


def _is_quality_holdout() -> Column:
    return _fold_id(4) == 2


def _select_predictions(
    scored: DataFrame, is_holdout: Column, threshold: float
) -> DataFrame:
    predicted = (F.col("score") >= threshold).cast("int").alias("predicted")
    return scored.select("doc_id", is_holdout.alias("held_out"), "score", predicted)

"""Helpers for building small test corpora. All texts are synthetic."""

import random

import pyarrow as pa

EDGE_CASE_TEXTS = [
    None,
    "",
    " \t\r\n\x0b\f ",
    "one",
    "\nTwo  WORDS\n\n",
    "no\xa0break or\x1cother space",
    "ÉCOLE école İstanbul ΟΔΟΣ brücke ̈ \U0001f6b2 \0 中文",
    "It's 1,024 <|endoftext|> a<|startoftext|>b ... don't!!",
]


def generate_text(word_count, seed=0, vocab_size=5000):
    """Generate deterministic sentences of synthetic words."""
    rng = random.Random(seed)
    words = [_word(rng.randrange(vocab_size)) for _ in range(word_count)]
    sentences = (" ".join(words[i : i + 12]) for i in range(0, word_count, 12))
    return " ".join(f"{sentence.capitalize()}." for sentence in sentences)


def documents(spark, rows, **extra_cols):
    """Build a DataFrame from (doc_id, text) pairs or texts numbered from 0, plus `extra_cols`."""
    pairs = [row if isinstance(row, tuple) else (i, row) for i, row in enumerate(rows)]
    columns = {
        "doc_id": pa.array([pair[0] for pair in pairs], pa.int64()),
        "text": pa.array([pair[1] for pair in pairs], pa.string()),
        **{
            name: pa.array(values, None if values else pa.string())
            for name, values in extra_cols.items()
        },
    }
    return spark.createDataFrame(pa.table(columns))


def with_clashing_columns(df, *names):
    """Add columns whose names collide with those the operators use, or that need quoting."""
    names = {
        "key",
        "_key",
        "_lines",
        "_found",
        "_covered",
        "content",
        "size",
        "a.b",
        *names,
    }
    return df.selectExpr("*", *(f"'mine' AS `{name}`" for name in sorted(names)))


def collect_by_id(df, id_col="doc_id"):
    return {row[id_col]: row for row in df.toArrow().to_pylist()}


def _word(number):
    syllables = ("ba", "ko", "mi", "ru", "se", "ta", "vo", "le", "ni", "du")
    return "".join(syllables[int(digit)] for digit in str(number))

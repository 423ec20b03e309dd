"""Language-agnostic document statistics for distinguishing prose from low-quality text."""

import string

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

from framemill.llm.batches import (
    EncodedWords,
    dictionary_encode_lists,
    offsets,
    run_indices,
    sum_runs,
    split_words,
)

STATISTIC_NAMES = (
    "log_bytes",
    "upper_share",
    "digit_share",
    "sentence_mark_share",
    "exclamation_share",
    "symbol_share",
    "non_letter_share",
    "byte_entropy",
    "log_words",
    "mean_word_length",
    "short_word_share",
    "plain_word_share",
    "shouted_word_share",
    "distinct_word_share",
    "top_word_share",
    "echoed_word_share",
    "words_per_line",
    "repeated_line_share",
)

_SENTENCE_PUNCTUATION = ".,;:"
_SYMBOLS = "#$%&*+/<=>@[\\]^_`{|}~"
_BYTE_CLASSES = {
    "upper_share": string.ascii_uppercase,
    "digit_share": string.digits,
    "sentence_mark_share": _SENTENCE_PUNCTUATION,
    "exclamation_share": "!?",
    "symbol_share": _SYMBOLS,
    "non_letter_share": string.punctuation + string.digits,
}


def compute_text_statistics(texts: pa.Array) -> np.ndarray:
    """Return one row per text with columns in `STATISTIC_NAMES` order; all zeros for empty text."""
    words = split_words(texts)
    lines = dictionary_encode_lists(pc.split_pattern(texts, "\n"))
    distinct_lines, _ = _distinct_and_max_counts(lines)
    columns = {
        **_compute_byte_statistics(texts),
        **_compute_word_statistics(words),
        "words_per_line": _safe_ratio(words.counts, lines.counts),
        "repeated_line_share": _safe_ratio(lines.counts - distinct_lines, lines.counts),
    }
    return np.column_stack([columns[name] for name in STATISTIC_NAMES])


def _compute_byte_statistics(texts: pa.Array) -> dict[str, np.ndarray]:
    encoded = (np.frombuffer(text.as_buffer(), np.uint8) for text in texts)
    counts = np.stack(
        [np.bincount(text_bytes, minlength=256) for text_bytes in encoded]
    )
    sizes = counts.sum(axis=1)
    frequencies = _safe_ratio(counts, sizes[:, None])
    return {
        "log_bytes": np.log1p(sizes),
        "byte_entropy": -(
            frequencies * np.log2(np.where(counts > 0, frequencies, 1))
        ).sum(axis=1),
        **{
            name: frequencies[:, list(chars.encode())].sum(axis=1)
            for name, chars in _BYTE_CLASSES.items()
        },
    }


def _compute_word_statistics(words: EncodedWords) -> dict[str, np.ndarray]:
    def mean_per_text(vocab_values: pa.Array) -> np.ndarray:
        values = vocab_values.to_numpy(zero_copy_only=False)[words.codes]
        return _safe_ratio(sum_runs(values, words.counts), words.counts)

    lengths = pc.utf8_length(words.vocabulary)
    trimmed = pc.utf8_trim(words.vocabulary, _SENTENCE_PUNCTUATION + "\"'()")
    distinct_counts, max_counts = _distinct_and_max_counts(words)
    repeats_previous = np.diff(words.codes, prepend=-1) == 0
    repeats_previous[offsets(words.counts)[:-1][words.counts > 0]] = False
    return {
        "log_words": np.log1p(words.counts),
        "mean_word_length": mean_per_text(lengths),
        "short_word_share": mean_per_text(pc.less_equal(lengths, 3)),
        "plain_word_share": mean_per_text(pc.utf8_is_alpha(trimmed)),
        "shouted_word_share": mean_per_text(pc.utf8_is_upper(trimmed)),
        "distinct_word_share": _safe_ratio(distinct_counts, words.counts),
        "top_word_share": _safe_ratio(max_counts, words.counts),
        "echoed_word_share": _safe_ratio(
            sum_runs(repeats_previous, words.counts), words.counts
        ),
    }


def _distinct_and_max_counts(items: EncodedWords) -> tuple[np.ndarray, np.ndarray]:
    """Return each text's number of distinct items and the count of its most frequent item."""
    pairs, counts = np.unique(
        run_indices(items.counts) << 32 | items.codes, return_counts=True
    )
    max_counts = np.zeros(len(items.counts), np.int64)
    np.maximum.at(max_counts, pairs >> 32, counts)
    return np.bincount(pairs >> 32, minlength=len(items.counts)), max_counts


def _safe_ratio(numerator: np.ndarray, denominator: np.ndarray) -> np.ndarray:
    return numerator / np.maximum(denominator, 1)

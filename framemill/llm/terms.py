"""Term frequencies of words and word stems in a batch of texts."""

from typing import NamedTuple

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

from framemill.llm.batches import offsets, run_indices, sum_runs, split_words

# Prefix stems let a model generalise to inflections not seen in training.
STEM_LENGTHS = (3, 4, 5, 6, 7)


class TermCounts(NamedTuple):
    """Sparse document-term matrix in coordinate (COO) format.

    Term `vocabulary[terms[i]]` occurs `counts[i]` times in text `texts[i]`.
    """

    vocabulary: pa.Array
    texts: np.ndarray
    terms: np.ndarray
    counts: np.ndarray
    text_words: np.ndarray


def count_terms(texts: pa.Array, vocabulary: pa.Array | None = None) -> TermCounts:
    """Count the terms in each text, restricted to `vocabulary` if given, ordered by text index.

    Terms are lowercased letter sequences and their prefix stems, which have a trailing hyphen.
    """
    words = split_words(texts)
    terms, word_indices = _extract_terms(words.vocabulary)
    if vocabulary is None:
        vocabulary = terms.unique()
    term_ids = pc.index_in(terms, vocabulary).fill_null(-1).to_numpy()
    in_vocab = np.flatnonzero(term_ids >= 0)
    term_ids = term_ids[in_vocab[np.argsort(word_indices[in_vocab], kind="stable")]]
    terms_per_word = np.bincount(
        word_indices[in_vocab], minlength=len(words.vocabulary)
    )

    has_terms = (terms_per_word > 0)[words.codes]
    codes = words.codes[has_terms]
    text_indices = run_indices(sum_runs(has_terms, words.counts))
    repeats = terms_per_word[codes]
    term_offsets = np.repeat(
        offsets(terms_per_word)[codes] - offsets(repeats)[:-1], repeats
    )
    occurrences = (
        np.repeat(text_indices, repeats) << 32
        | term_ids[term_offsets + np.arange(len(term_offsets))]
    )
    pairs, counts = np.unique(occurrences, return_counts=True)
    return TermCounts(vocabulary, pairs >> 32, pairs & 0xFFFFFFFF, counts, words.counts)


def _extract_terms(words: pa.Array) -> tuple[pa.Array, np.ndarray]:
    """Return the terms extracted from `words` and the index of each term's source word."""
    normalized = pc.utf8_trim(pc.utf8_lower(words), ".,")
    # The regex is slow, so skip it for purely alphabetic words, which are the majority.
    is_alpha = pc.utf8_is_alpha(normalized).to_numpy(zero_copy_only=False)
    splits = pc.split_pattern_regex(normalized.filter(~is_alpha), r"[^\pL\pM]+")
    tokens = pa.concat_arrays([normalized.filter(is_alpha), splits.flatten()])
    split_word_indices = np.flatnonzero(~is_alpha)[
        pc.list_parent_indices(splits).to_numpy()
    ]
    token_word_indices = np.concatenate([np.flatnonzero(is_alpha), split_word_indices])

    lengths = pc.utf8_length(tokens).to_numpy()
    terms = [tokens.filter(lengths > 0)]
    word_indices = [token_word_indices[lengths > 0]]
    for length in STEM_LENGTHS:
        stems = pc.utf8_slice_codeunits(tokens.filter(lengths >= length), 0, length)
        terms.append(pc.utf8_rpad(stems, length + 1, "-"))
        word_indices.append(token_word_indices[lengths >= length])
    return pa.concat_arrays(terms), np.concatenate(word_indices)

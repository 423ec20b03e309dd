"""Encode texts as token IDs using a Hugging Face `tokenizers` file."""

import os
from collections.abc import Iterator
from functools import cached_property
from pathlib import Path

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
import xxhash
from pyspark.sql import Column, SparkSession
from tokenizers import Tokenizer

from framemill.llm.batches import map_texts, offsets, sum_runs, split_words

ID_TYPE = np.dtype("<u4")

# The tokenizer is fastest on short inputs, so uncached words are encoded in small batches. Each
# word is followed by a delimiter that marks the end of its token IDs.
_WORDS_PER_CALL = 32
_MARKER = "^"

# Each worker keeps a direct-mapped word cache, where a slot collision evicts the older entry. It
# uses 64 MiB if the vocabulary's IDs fit in 16 bits, and 96 MiB otherwise.
_CACHE_SLOTS = 1 << 21
_IDS_PER_SLOT = 7


def token_ids(
    spark: SparkSession,
    text: Column | str,
    tokenizer_file: str,
    eos_id: int,
    by_word: bool = False,
) -> Column:
    """Tokenize each text, append `eos_id`, and pack the IDs as little-endian uint32 bytes.

    A relative `tokenizer_file` is resolved against TOKENIZER_DIR; only the driver needs the file.
    Set `by_word` if the tokenizer splits on whitespace and discards it. This produces the same IDs
    several times faster, because caching means a word is rarely encoded twice.
    """
    tokenizer_json = Path(
        os.environ.get("TOKENIZER_DIR", ""), tokenizer_file
    ).read_text("utf-8")
    # Workers reuse broadcast values across tasks, which also preserves the encoder's word cache.
    encoder = spark.sparkContext.broadcast(_Encoder(tokenizer_json))
    eos_bytes = np.array([eos_id], ID_TYPE).tobytes()

    def encode(texts: pa.Array) -> pa.Array:
        ids = encoder.value.by_word(texts) if by_word else encoder.value.by_text(texts)
        return pc.binary_join_element_wise(ids, eos_bytes, b"")

    return map_texts(text, encode, "binary")


class _Encoder:
    def __init__(self, tokenizer_json: str) -> None:
        self._definition = tokenizer_json

    @cached_property
    def _tokenizer(self) -> Tokenizer:
        tokenizer = Tokenizer.from_str(self._definition)
        tokenizer.no_truncation()
        tokenizer.no_padding()
        return tokenizer

    @cached_property
    def _marker_ids(self) -> list[int]:
        return self._ids(_MARKER)

    @cached_property
    def _memory(self) -> np.ndarray:
        id_dtype = np.min_scalar_type(max(self._tokenizer.get_vocab().values()))
        slot_dtype = [
            ("digest", np.uint64, 2),
            ("count", id_dtype),
            ("ids", id_dtype, _IDS_PER_SLOT),
        ]
        return np.zeros(_CACHE_SLOTS, slot_dtype)

    def by_text(self, texts: pa.Array) -> pa.Array:
        ids = map(self._ids, texts.to_pylist())
        return pa.array(
            [np.array(text_ids, ID_TYPE).tobytes() for text_ids in ids], pa.binary()
        )

    def by_word(self, texts: pa.Array) -> pa.Array:
        words = split_words(texts)
        ids = self._of_words(words.vocabulary.to_numpy(zero_copy_only=False)).take(
            words.codes
        )
        sizes = sum_runs(pc.binary_length(ids).to_numpy(), words.counts)
        return _to_binary_array(ids.buffers()[2], sizes)

    def _of_words(self, words: np.ndarray) -> pa.Array:
        digests = b"".join(map(xxhash.xxh3_128_digest, words))
        digests = np.frombuffer(digests, np.uint64).reshape(-1, 2)
        slots = self._memory.take(_slot_indices(digests))
        cache_misses = np.flatnonzero((slots["digest"] != digests).any(axis=1))
        ids, counts = self._encode(words[cache_misses].tolist())
        self._remember(digests[cache_misses], ids, counts)

        cached_ids = slots["ids"][_valid_id_mask(slots)].astype(ID_TYPE)
        cached = _to_binary_array(cached_ids, slots["count"] * ID_TYPE.itemsize)
        indices = np.arange(len(words))
        indices[cache_misses] = len(words) + np.arange(len(cache_misses))
        return pa.concat_arrays(
            [cached, _to_binary_array(ids, counts * ID_TYPE.itemsize)]
        ).take(indices)

    def _encode(self, words: list[str]) -> tuple[np.ndarray, np.ndarray]:
        """Return the concatenated token IDs of `words` and the token count of each word."""
        ids, counts = [], []
        for start in range(0, len(words), _WORDS_PER_CALL):
            for word_token_ids in self._ids_per_word(
                words[start : start + _WORDS_PER_CALL]
            ):
                ids += word_token_ids
                counts.append(len(word_token_ids))
        return np.array(ids, ID_TYPE), np.array(counts, np.int64)

    def _ids_per_word(self, words: list[str]) -> Iterator[list[int]]:
        """Yield the token IDs of each word.

        Falls back to encoding words individually if the delimiter is not a single token or its ID
        also occurs within a word.
        """
        marker_ids = self._marker_ids
        ids = self._ids(f" {_MARKER} ".join([*words, ""]))
        if len(marker_ids) != 1 or ids.count(marker_ids[0]) != len(words):
            yield from map(self._ids, words)
            return
        end = -1
        for _ in words:
            start = end + 1
            end = ids.index(marker_ids[0], end + 1)
            yield ids[start:end]

    def _ids(self, text: str) -> list[int]:
        return self._tokenizer.encode_batch_fast([text], add_special_tokens=False)[
            0
        ].ids

    def _remember(
        self, digests: np.ndarray, ids: np.ndarray, counts: np.ndarray
    ) -> None:
        is_cacheable = counts <= _IDS_PER_SLOT
        slots = np.zeros(is_cacheable.sum(), self._memory.dtype)
        slots["digest"], slots["count"] = digests[is_cacheable], counts[is_cacheable]
        slots["ids"][_valid_id_mask(slots)] = ids[np.repeat(is_cacheable, counts)]
        self._memory[_slot_indices(slots["digest"])] = slots


def _slot_indices(digests: np.ndarray) -> np.ndarray:
    return (digests[:, 0] % _CACHE_SLOTS).astype(np.intp)


def _valid_id_mask(slots: np.ndarray) -> np.ndarray:
    return np.arange(_IDS_PER_SLOT) < slots["count"][:, None]


def _to_binary_array(data: np.ndarray | pa.Buffer, sizes: np.ndarray) -> pa.Array:
    """Wrap `data` as a zero-copy Arrow binary array whose values have byte lengths `sizes`."""
    buffers = [None, pa.py_buffer(offsets(sizes).astype(np.int32)), pa.py_buffer(data)]
    return pa.Array.from_buffers(pa.binary(), len(sizes), buffers)

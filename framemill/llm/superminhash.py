"""SuperMinHash signatures and locality-sensitive hashing (LSH) banding.

Based on Ertl, "SuperMinHash: A New Minwise Hashing Algorithm for Jaccard Similarity Estimation"
(2017). Each element permutes the signature's slots and generates the hash value j plus a uniform
fraction for the slot at rank j; each slot keeps its minimum. An element that is the minimum of one
slot is unlikely to be the minimum of another, which reduces variance. Once all slots are filled,
higher ranks cannot change the signature.
"""

import math
from typing import NamedTuple

import numpy as np

from framemill.llm.batches import GOLDEN_GAMMA, mix64, offsets, run_indices, parts

EMPTY_SLOT = np.uint64(2**64 - 1)

# Bounds memory use: each active element stores a full permutation of the slots.
_ELEMENTS_PER_BATCH = 32_000


class Banding(NamedTuple):
    """LSH parameters: two sets are a candidate pair if all `rows` match in any of the `bands`."""

    bands: int
    rows: int

    @classmethod
    def for_threshold(
        cls, threshold: float, miss: float, max_size: int = 288
    ) -> "Banding":
        """Return the most selective banding with a false negative rate <= `miss` at `threshold`."""

        def build_banding(rows: int) -> Banding:
            match_prob = threshold**rows
            return cls(
                (
                    math.ceil(math.log(miss) / math.log1p(-match_prob))
                    if match_prob < 1
                    else 1
                ),
                rows,
            )

        best = build_banding(1)
        while (candidate := build_banding(best.rows + 1)).size <= max_size:
            best = candidate
        return best

    @property
    def size(self) -> int:
        return self.bands * self.rows

    def buckets(self, signatures: np.ndarray) -> np.ndarray:
        """Return one bucket key per signature and band, salted with the band index."""
        banded = signatures.reshape(len(signatures), self.bands, self.rows)
        keys = mix64(np.arange(1, self.bands + 1, dtype=np.uint64))
        for row in range(self.rows):
            keys = mix64(keys + banded[:, :, row])
        return keys.view(np.int64)


def signatures(elements: np.ndarray, counts: np.ndarray, size: int) -> np.ndarray:
    """Compute one signature per set, given the concatenated `elements` and per-set `counts`.

    Elements are 64-bit and distinct within a set. Each signature value stores the rank in its high
    32 bits and the fraction in its low 32 bits. An empty set's signature is all `EMPTY_SLOT`.
    """
    result = np.full((len(counts), size), EMPTY_SLOT)
    starts = offsets(counts)
    for chunk in parts(counts, _ELEMENTS_PER_BATCH):
        chunk_elements = elements[starts[chunk.start] : starts[chunk.stop]].view(
            np.uint64
        )
        _fill_signatures(result[chunk], chunk_elements, counts[chunk])
    return result


def draw(elements: np.ndarray, rank: int, size: int) -> tuple[np.ndarray, np.ndarray]:
    """Return each element's swap index and hash value for one Fisher-Yates shuffle step."""
    random_bits = mix64(elements + np.uint64((rank + 1) * int(GOLDEN_GAMMA) % 2**64))
    swap_indices = rank + (((random_bits >> 32) * np.uint64(size - rank)) >> 32).view(
        np.int64
    )
    return swap_indices, (random_bits & 0xFFFFFFFF) | np.uint64(rank << 32)


def _fill_signatures(
    result: np.ndarray, elements: np.ndarray, counts: np.ndarray
) -> None:
    """Fill `result` in place, one rank at a time, skipping sets whose slots are all filled."""
    size = result.shape[1]
    slots = result.reshape(-1)
    set_ids = run_indices(counts)

    # Rank 0 needs no permutation state and is enough to fill the signatures of large sets.
    swap_indices, hashes = draw(elements, 0, size)
    np.minimum.at(slots, set_ids * size + swap_indices, hashes)
    is_active = (counts > 0) & (result.max(axis=1) == EMPTY_SLOT)
    element_mask = is_active[set_ids]
    elements = elements[element_mask]
    set_ids = set_ids[element_mask]
    permutations = np.tile(
        np.arange(size, dtype=np.min_scalar_type(size - 1)), len(elements)
    )
    perm_offsets = np.arange(len(elements)) * size
    permutations[perm_offsets + swap_indices[element_mask]] = 0

    active_sets = np.flatnonzero(is_active)
    for rank in range(1, size):
        if not len(active_sets):
            break
        swap_indices, hashes = draw(elements, rank, size)
        np.minimum.at(
            slots, set_ids * size + permutations[perm_offsets + swap_indices], hashes
        )
        permutations[perm_offsets + swap_indices] = permutations[perm_offsets + rank]

        is_filled = result[active_sets].max(axis=1) != EMPTY_SLOT
        if is_filled.any():
            is_active[active_sets[is_filled]] = False
            active_sets = active_sets[~is_filled]
            element_mask = is_active[set_ids]
            elements = elements[element_mask]
            set_ids = set_ids[element_mask]
            perm_offsets = perm_offsets[element_mask]

"""Compute shingle sets and their SuperMinHash signatures (Ertl, 2017) for batches of texts."""

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

from tillrank.llm.batches import (
    Words,
    lengths_to_offsets,
    offsets_to_run_ids,
    splitmix64,
)

MAX_SLOTS = 255

_GOLDEN_RATIO = np.uint64(0x9E3779B97F4A7C15)
_EMPTY = np.iinfo(np.uint64).max


def shingle_sets(texts: pa.Array, shingle_size: int) -> tuple[np.ndarray, np.ndarray]:
    """Return the sorted, distinct 64-bit hashes of each text's word shingles, and the offsets of each set.

    Only A-Z is lower-cased. A text with fewer than ``shingle_size`` words produces one shingle, and a null text or
    one without words produces none.
    """
    words = Words.of(pc.ascii_lower(texts))
    lengths = np.diff(words.offsets)
    # Zero-pad each text so that short texts still produce a full shingle.
    padded = np.insert(words.hashes(), np.repeat(words.offsets[1:], shingle_size), 0)
    rolling_hashes = np.zeros(max(0, len(padded) - shingle_size), np.uint64)
    for step in range(shingle_size):
        rolling_hashes *= _GOLDEN_RATIO
        rolling_hashes += padded[step : step + len(rolling_hashes)]
    offsets = lengths_to_offsets(np.maximum(lengths - shingle_size + 1, lengths > 0))
    set_ids = offsets_to_run_ids(offsets)
    shingles = splitmix64(
        rolling_hashes[
            np.arange(len(set_ids))
            + (words.offsets - offsets)[set_ids]
            + shingle_size * set_ids
        ]
    )
    for shingle_set in np.split(shingles, offsets[1:-1]):
        shingle_set.sort()
    duplicate_indices = 1 + np.flatnonzero(
        (shingles[1:] == shingles[:-1]) & (set_ids[1:] == set_ids[:-1])
    )
    return np.delete(shingles, duplicate_indices), offsets - np.searchsorted(
        duplicate_indices, offsets
    )


def compute_signatures(
    elements: np.ndarray, offsets: np.ndarray, n_slots: int
) -> np.ndarray:
    """Compute a signature of ``n_slots`` minima for each set.

    Two signatures match in a slot with probability equal to the Jaccard similarity of their sets.

    Each element permutes the slots using its own random stream and generates a value between ``j`` and ``j + 1``
    for the slot of rank ``j``. This stops one element from dominating many slots by chance, giving lower variance
    than MinHash. All elements are processed one rank at a time. A set is finished once all its slots are filled,
    since later ranks only produce larger values.
    """
    signatures = np.full((len(offsets) - 1, n_slots), _EMPTY)
    set_ids = offsets_to_run_ids(offsets)
    rng_states = elements
    for rank in range(n_slots):
        rng_states = rng_states + _GOLDEN_RATIO
        random_bits = splitmix64(rng_states)
        swap_indices = rank + (
            (random_bits & 0xFFFFFFFF) * np.uint64(n_slots - rank) >> 32
        ).astype(np.int64)
        if rank == 0:
            target_slots = swap_indices
        else:
            target_slots = permutations[starts + swap_indices]
            permutations[starts + swap_indices] = permutations[starts + rank]
        np.minimum.at(
            signatures.ravel(),
            set_ids * n_slots + target_slots,
            np.uint64(rank << 56) | random_bits >> 8,
        )

        active_indices = np.flatnonzero((signatures.max(axis=1) == _EMPTY)[set_ids])
        if not len(active_indices):
            break
        set_ids = set_ids[active_indices]
        rng_states = rng_states[active_indices]
        if rank == 0:
            # Large sets are already finished, so only elements of small sets need Fisher-Yates shuffle buffers.
            permutations = np.tile(np.arange(n_slots, dtype=np.uint8), len(set_ids))
            starts = n_slots * np.arange(len(set_ids))
            permutations[starts + swap_indices[active_indices]] = 0
        else:
            starts = starts[active_indices]
    return signatures


def compute_band_hashes(signatures: np.ndarray, n_bands: int) -> np.ndarray:
    """Split each signature into ``n_bands`` equal LSH bands and return one hash per band."""
    hashes = np.arange(1, n_bands + 1, dtype=np.uint64)
    for row in signatures.reshape(len(signatures), n_bands, -1).transpose(2, 0, 1):
        hashes = splitmix64(hashes * _GOLDEN_RATIO + row)
    return hashes

"""Compute word shingle sets and their SuperMinHash signatures (Ertl, arXiv:1706.05698)."""

import string

import numpy as np

from tieout.llm.words import (
    GOLDEN_GAMMA,
    TokenizedTexts,
    ngram_hashes,
    mix64,
    run_start_mask,
)

LOWERCASE_TABLE = bytes.maketrans(
    string.ascii_uppercase.encode(), string.ascii_lowercase.encode()
)
MAX_SLOTS = 255
EMPTY_SLOT = np.iinfo(np.uint64).max


def compute_shingle_sets(texts: list[bytes], width: int) -> list[np.ndarray]:
    """Return each text's distinct shingles as sorted 64-bit hashes, after ASCII lowercasing.

    A text with fewer than ``width`` words yields one shingle, and a text with no words yields none.
    """
    words = TokenizedTexts(texts, LOWERCASE_TABLE)
    hashes = words.hashes()
    ngrams = ngram_hashes(hashes, width)
    shingle_sets = []
    for start, count in zip(words.bounds.tolist(), words.counts.tolist()):
        if count >= width:
            shingles = np.sort(ngrams[start : start + count - width + 1])
            shingle_sets.append(shingles[run_start_mask(shingles)])
        else:
            shingle_sets.append(
                ngram_hashes(hashes[start : start + count], max(count, 1))
            )
    return shingle_sets


def compute_signatures(shingle_sets: list[np.ndarray], num_slots: int) -> np.ndarray:
    """Return one signature per set. A slot's collision probability equals the Jaccard similarity.

    Each element seeds a permutation of the slots and gives its n-th slot the candidate value n plus
    a random fraction; each slot keeps the minimum. An element with a low value in one slot thus has
    high values in the others, which reduces variance. Ranks are processed in order, and a set exits
    early once all its slots are filled, since later ranks cannot lower a minimum. Large sets finish
    after the first rank.
    """
    signatures = np.full((len(shingle_sets), num_slots), EMPTY_SLOT)
    elements = np.concatenate(shingle_sets)
    set_idx = np.repeat(
        np.arange(len(shingle_sets)), [len(shingles) for shingles in shingle_sets]
    )
    permutations = perm_offsets = None
    for rank in range(num_slots):
        elements = elements + GOLDEN_GAMMA
        draws = mix64(elements)
        slot = swap_idx = rank + ((draws & 0xFFFFFFFF) * (num_slots - rank) >> 32).view(
            np.int64
        )
        if rank:
            slot = permutations[perm_offsets + swap_idx]
            permutations[perm_offsets + swap_idx] = permutations[perm_offsets + rank]
        np.minimum.at(
            signatures.reshape(-1),
            set_idx * num_slots + slot,
            draws >> 8 | np.uint64(rank << 56),
        )
        active = np.flatnonzero((signatures == EMPTY_SLOT).any(axis=1)[set_idx])
        if not len(active):
            break
        elements = elements[active]
        set_idx = set_idx[active]
        if rank:
            perm_offsets = perm_offsets[active]
        else:
            # Allocate permutations lazily, since only small sets remain after the first rank.
            permutations = np.tile(np.arange(num_slots, dtype=np.uint8), len(active))
            perm_offsets = np.arange(len(active)) * num_slots
            permutations[perm_offsets + swap_idx[active]] = 0
    return signatures


def compute_band_hashes(signatures: np.ndarray, bands: int) -> np.ndarray:
    """Hash each LSH band of each signature, seeding by band index to keep bands distinct."""
    banded = signatures.reshape(len(signatures), bands, -1)
    hashes = np.arange(bands, dtype=np.uint64)
    for slot in range(banded.shape[2]):
        hashes = mix64(hashes + banded[:, :, slot])
    return hashes.view(np.int64)

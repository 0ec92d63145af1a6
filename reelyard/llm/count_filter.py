"""A log-frequency Bloom filter (Talbot and Osborne, 2007) that stores approximate counts in a few bits per key.

A count c is quantised to level 1 + floor(log2 c), and the key is inserted once per level up to that value.
Lookups probe successive levels until the first miss, so a level may be overestimated but never underestimated.
All bits of an entry share one 64-bit word, so each probe takes a single memory access.

The key space is range-partitioned into shards that are built independently and queried separately or together.
"""

from __future__ import annotations

import numpy as np

# These settings give a false positive rate of about 1% per probe.
BITS_PER_ENTRY = 12
NUM_HASHES = 5
MAX_LEVEL = 62


def splitmix64(keys: np.ndarray) -> np.ndarray:
    """Apply the SplitMix64 finaliser so that each input bit affects all output bits."""
    keys = (keys ^ (keys >> 30)) * np.uint64(0xBF58476D1CE4E5B9)
    keys = (keys ^ (keys >> 27)) * np.uint64(0x94D049BB133111EB)
    return keys ^ (keys >> 31)


def get_shard_ids(keys: np.ndarray, num_shards: int) -> np.ndarray:
    """Return the shard id of each key. The mapping preserves key order."""
    return _scale_to_range(keys, np.uint64(num_shards))


def expected_counts(levels: np.ndarray) -> np.ndarray:
    """Estimate counts as the geometric mean of each level's lower and upper bounds. Level 0 maps to 0."""
    upper_bounds = np.exp2(np.arange(MAX_LEVEL + 1))
    return np.sqrt(upper_bounds / 2 * (upper_bounds - 1))[levels]


def build_shard(keys: np.ndarray, counts: np.ndarray) -> np.ndarray:
    """Build a filter shard from distinct keys and their counts, as an array of 64-bit words."""
    levels = np.frexp(counts)[1]
    words = np.zeros(levels.sum(dtype=np.int64) * BITS_PER_ENTRY // 64 + 1, np.uint64)
    for level in range(1, levels.max(initial=0) + 1):
        keys = keys[levels >= level]
        levels = levels[levels >= level]
        np.bitwise_or.at(
            words, *_get_index_and_mask(keys, level, np.uint64(len(words)))
        )
    return words


def probe_levels(
    keys: np.ndarray,
    words: np.ndarray,
    shard_offsets: np.ndarray,
    shard_sizes: np.ndarray,
) -> np.ndarray:
    """Look up each key's level. ``shard_offsets`` and ``shard_sizes`` locate each key's shard in ``words``."""
    levels = np.zeros(len(keys), np.uint8)
    active_idx = np.flatnonzero(shard_sizes)
    for level in range(1, MAX_LEVEL + 1):
        word_idx, mask = _get_index_and_mask(
            keys[active_idx], level, shard_sizes[active_idx].astype(np.uint64)
        )
        active_idx = active_idx[
            words[shard_offsets[active_idx] + word_idx] & mask == mask
        ]
        if not len(active_idx):
            break
        levels[active_idx] = level
    return levels


def _scale_to_range(hashes: np.ndarray, size: np.ndarray) -> np.ndarray:
    return ((hashes >> 32) * size >> 32).view(np.int64)


def _get_index_and_mask(
    keys: np.ndarray, level: int, num_words: np.ndarray
) -> tuple[np.ndarray, np.ndarray]:
    hashes = splitmix64(keys + np.uint64(level))
    mask = np.zeros(len(keys), np.uint64)
    for hash_idx in range(NUM_HASHES):
        mask |= np.uint64(1) << (hashes >> 6 * hash_idx & 63)
    return _scale_to_range(hashes, num_words), mask

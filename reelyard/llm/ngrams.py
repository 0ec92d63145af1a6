"""Hashed n-gram keys for a batch of texts, and token probabilities estimated from their counts."""

from __future__ import annotations

from collections.abc import Sequence
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from xxhash import xxh3_64_intdigest

from reelyard.llm import varints
from reelyard.llm.arrays import enumerate_runs, lengths_to_offsets
from reelyard.llm.count_filter import expected_counts, splitmix64, get_shard_ids

END_TOKEN = b""
SHARD_TEXT_BYTES = 32 * 1024**2
MIN_SHARDS, MAX_SHARDS = 256, 2**31 - 1


def is_token(keys: np.ndarray) -> np.ndarray:
    """Return a mask of the unigram keys. Unigram keys are even and higher-order keys are odd."""
    return keys & 1 == 0


@dataclass(frozen=True)
class KeySpace:
    """Key layout and sharding scheme for n-grams of up to ``order`` tokens.

    A unigram key keeps 63 bits of its hash. Higher-order keys are only used in the Bloom filter, so they keep just
    enough bits to make collisions rarer than the filter's false positives; their lowest ``spare_bits`` hold the value 1.
    """

    order: int
    n_shards: int
    spare_bits: int

    @classmethod
    def sized_for(cls, text_bytes: int, order: int) -> KeySpace:
        """Size a key space for ``text_bytes`` of text, with bounded shards and over 128 possible keys per n-gram."""
        hash_bits = min(max((order * text_bytes).bit_length() + 6, 32), 63)
        n_shards = min(
            max(order * text_bytes // SHARD_TEXT_BYTES, MIN_SHARDS), MAX_SHARDS
        )
        return cls(order, n_shards, 64 - hash_bits)

    def pack(self, keys: np.ndarray, **values: np.ndarray) -> pa.RecordBatch:
        """Encode sorted keys and their values as varint lists, with one row per ``shard``.

        ``gaps`` holds the delta-encoded high bits of the keys and a unigram flag. ``tails`` holds the unigrams' low bits.
        """
        shards = get_shard_ids(keys, self.n_shards)
        shard_starts = np.flatnonzero(np.diff(shards, prepend=-1))
        offsets = np.append(shard_starts, len(keys))
        high_bits = keys >> self.spare_bits
        token_mask = is_token(keys)
        deltas = np.diff(high_bits, prepend=np.uint64(0))
        deltas[shard_starts] = high_bits[shard_starts]
        return pa.record_batch(
            {
                "shard": shards[shard_starts].astype(np.int32),
                "gaps": varints.pack(deltas << 1 | token_mask, offsets),
                "tails": varints.pack(
                    keys[token_mask] & (2**self.spare_bits - 1),
                    lengths_to_offsets(token_mask)[offsets],
                ),
                **{
                    name: varints.pack(column, offsets)
                    for name, column in values.items()
                },
            }
        )

    def unpack(self, batch: pa.RecordBatch) -> tuple[np.ndarray, np.ndarray]:
        """Decode a batch from ``pack`` into its keys and the number of keys per row."""
        flagged_deltas, lengths = varints.unpack(batch["gaps"])
        prefix_sums = np.append(np.uint64(0), np.cumsum(flagged_deltas >> 1))
        high_bits = prefix_sums[1:] - np.repeat(
            prefix_sums[lengths_to_offsets(lengths)[:-1]], lengths
        )
        low_bits = np.ones(len(high_bits), np.uint64)
        low_bits[flagged_deltas & 1 == 1] = varints.unpack(batch["tails"])[0]
        return high_bits << self.spare_bits | low_bits, lengths


class NGrams:
    """The n-grams ending at each token, with one row of ``keys`` per n-gram order.

    Each text is tokenised into ASCII-lowercased words followed by an end token. The end token also serves as the
    start-of-text context. ``valid`` masks out n-grams that extend back past it.
    """

    def __init__(self, texts: Sequence[bytes], key_space: KeySpace):
        token_hashes = [
            np.fromiter(
                map(xxh3_64_intdigest, [*text.lower().split(), END_TOKEN]), np.uint64
            )
            for text in texts
        ]
        self.n_tokens = np.array([len(hashes) for hashes in token_hashes], np.int64)
        ngram_hashes = [np.concatenate(token_hashes) << 1]
        while len(ngram_hashes) < key_space.order:
            ngram_hashes.append(
                splitmix64(np.roll(ngram_hashes[-1], 1)) + ngram_hashes[0]
            )
        self.keys = np.stack(
            [
                ngram_hashes[0],
                *(
                    row >> key_space.spare_bits << key_space.spare_bits | 1
                    for row in ngram_hashes[1:]
                ),
            ]
        )
        self.valid = (
            enumerate_runs(self.n_tokens)[1] >= np.arange(key_space.order)[:, None] - 1
        )

    def per_text(self, values: np.ndarray) -> np.ndarray:
        """Sum per-token values for each text."""
        return np.add.reduceat(values, lengths_to_offsets(self.n_tokens)[:-1])

    def probabilities(
        self, levels: np.ndarray, unigram_mass: float, prior_strength: float
    ) -> np.ndarray:
        """Estimate each token's probability from the quantised counts of ``keys``.

        Unigrams use add-one smoothing, normalised by ``unigram_mass``. Each higher order uses the lower-order
        estimate as a Dirichlet prior worth ``prior_strength`` observations. An n-gram's count is capped at the
        counts of its prefix and suffix, which corrects many of the Bloom filter's false positives.
        """
        capped_level = levels[0]
        probability = (expected_counts(capped_level) + 1) / unigram_mass
        for level, valid in zip(levels[1:], self.valid[1:]):
            context_level = np.roll(capped_level, 1) * valid
            capped_level = np.minimum(level, np.minimum(capped_level, context_level))
            ngram_counts = expected_counts(capped_level)
            context_counts = expected_counts(context_level)
            probability = (ngram_counts + prior_strength * probability) / (
                context_counts + prior_strength
            )
        return probability

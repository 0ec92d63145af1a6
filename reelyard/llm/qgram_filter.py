"""Approximate substring matching against indexed items using the q-gram lemma (after Rasmussen et al., 2006).

If a window of w characters occurs in a text with at most k edits, at least w + 1 - q(k + 1) of its q-grams
match exactly, on at most k + 1 adjacent diagonals. Counting shared q-grams in overlapping diagonal bands
therefore gives no false negatives and leaves few candidates to align.
"""

from __future__ import annotations

import sys
import unicodedata
from collections.abc import Iterator, Sequence
from dataclasses import dataclass
from functools import cache

import numpy as np

from reelyard.llm.arrays import enumerate_runs, lengths_to_offsets, slice_by_budget

HITS_AT_ONCE = 500_000
ALIGNMENT_BATCH_SIZE = 20_000

_SPACE, _BOUNDARY = ord(" "), 0
_HASH_MULTIPLIER = np.uint32(0x9E3779B1)


@dataclass(frozen=True)
class MatchTolerance:
    """Thresholds for an approximate match.

    Items are split into sliding windows of ``window`` characters, one every ``stride`` and one at the end. A window
    matches if it is found with at most ``max_edits`` edits. A shorter item is a single window with a proportional
    edit budget. Items shorter than ``min_chars`` are skipped because they match too often to be meaningful.
    """

    window: int = 80
    max_edits: int = 6
    stride: int = 16
    min_chars: int = 30
    q: int = 10

    def __post_init__(self):
        if self.window < self.q * (self.max_edits + 1) or self.min_chars < self.q:
            raise ValueError(
                "q is too large for a window to be sure of keeping one q-gram"
            )

    def budget(self, width: np.ndarray) -> np.ndarray:
        """Return the maximum number of edits allowed for each window width."""
        return np.minimum(width * self.max_edits // self.window, width // self.q - 1)

    def least_hits(self, width: np.ndarray) -> np.ndarray:
        """Return the minimum number of q-gram hits for a match within the edit budget."""
        return width + 1 - self.q * (self.budget(width) + 1)


@cache
def _build_normalisation_table() -> np.ndarray:
    """Build a code point lookup table that lowercases letters, marks and numbers and maps all others to a space."""
    chars = map(chr, range(sys.maxunicode + 1))
    return np.fromiter(
        (
            ord(c.lower()[0]) if unicodedata.category(c)[0] in "LMN" else _SPACE
            for c in chars
        ),
        np.uint32,
    )


class NormalisedTexts:
    """Lowercased texts with single spaces between words, concatenated with a boundary marker on either side of each."""

    def __init__(self, texts: Sequence[str]):
        boundary_offsets = lengths_to_offsets([len(text) + 1 for text in texts])
        code_points = _build_normalisation_table().take(
            np.frombuffer(" ".join(["", *texts, ""]).encode("utf-32-le"), np.uint32)
        )
        is_space = code_points == _SPACE
        keep_mask = ~(is_space & np.roll(is_space, 1))
        keep_mask[boundary_offsets], code_points[boundary_offsets] = True, _BOUNDARY
        self._origins = np.flatnonzero(keep_mask)
        self._marks = boundary_offsets
        self.signs = code_points[keep_mask]
        bounds = np.searchsorted(self._origins, boundary_offsets)
        self.starts = bounds[:-1] + 1
        self.ends = bounds[1:] - (self.signs[bounds[1:] - 1] == _SPACE)

    def owner(self, positions: np.ndarray) -> np.ndarray:
        """Return the index of the text containing each position."""
        return np.searchsorted(self.starts, positions, "right") - 1

    def origin(self, text: np.ndarray, positions: np.ndarray) -> np.ndarray:
        """Map normalised positions, clipped to the text's bounds, to code point offsets in the original text."""
        return (
            self._origins[np.clip(positions, self.starts[text], self.ends[text] - 1)]
            - self._marks[text]
            - 1
        )

    def grams(self, q: int) -> np.ndarray:
        """Hash the q-gram at each position. Collisions can only add candidates."""
        count = max(0, len(self.signs) - q + 1)
        hashes = np.zeros(count, np.uint32)
        for offset in range(q):
            hashes += self.signs[offset : offset + count]
            hashes *= _HASH_MULTIPLIER
        return hashes


class QGramIndex:
    """Sorted index of item q-grams, with a bitmap prefilter that rejects most misses in a single lookup."""

    def __init__(self, items: Sequence[str], tolerance: MatchTolerance):
        normalised = NormalisedTexts(items)
        self._tolerance = tolerance
        self._signs = normalised.signs
        self._starts = normalised.starts
        self._lengths = normalised.ends - normalised.starts
        self._widths = np.minimum(self._lengths, tolerance.window)

        gram_counts = np.where(
            self._lengths >= tolerance.min_chars, self._lengths - tolerance.q + 1, 0
        )
        item, offset = enumerate_runs(gram_counts)
        hashes = normalised.grams(tolerance.q)[self._starts[item] + offset]
        order = np.argsort(hashes, kind="stable")
        self._hashes = hashes[order]
        self._items = np.int32(item[order])
        self._places = np.int32(offset[order])
        self._shift = 32 - min(26, len(hashes).bit_length() + 6)
        self._bitmap = np.zeros(2 ** (32 - self._shift), bool)
        self._bitmap[hashes >> self._shift] = True

    def search(self, texts: Sequence[str]) -> np.ndarray:
        """Return a (text, item, start, end, edits) row for each matching window.

        ``start`` and ``end`` are code point offsets in the text, and may be off by up to the number of edits.
        """
        normalised = NormalisedTexts(texts)
        matches = [np.empty((0, 5), np.int64)]
        for hits in self._hits(normalised):
            windows = self._promising_windows(*hits)
            for batch_start in range(0, windows.shape[1], ALIGNMENT_BATCH_SIZE):
                matches.append(
                    self._align(
                        normalised,
                        *windows[:, batch_start : batch_start + ALIGNMENT_BATCH_SIZE],
                    )
                )
        return np.unique(np.concatenate(matches), axis=0)

    def _hits(self, normalised: NormalisedTexts) -> Iterator[tuple[np.ndarray, ...]]:
        """Yield the text, item, diagonal and item offset of each shared q-gram, in overlapping batches."""
        hashes = normalised.grams(self._tolerance.q)
        positions = 1 + np.flatnonzero(self._bitmap.take(hashes[1:] >> self._shift))
        first_entry = np.searchsorted(self._hashes, hashes[positions], "left")
        hit_counts = (
            np.searchsorted(self._hashes, hashes[positions], "right") - first_entry
        )
        overlap = self._tolerance.window + self._tolerance.max_edits
        for batch in slice_by_budget(hit_counts, HITS_AT_ONCE):
            gram_index, hit_index = enumerate_runs(
                hit_counts[batch.start : batch.stop + overlap]
            )
            position = positions[batch.start + gram_index]
            entry = first_entry[batch.start + gram_index] + hit_index
            yield normalised.owner(position), self._items[
                entry
            ], position - self._places[entry], self._places[entry]

    def _promising_windows(
        self,
        text: np.ndarray,
        item: np.ndarray,
        diagonal: np.ndarray,
        place: np.ndarray,
    ) -> np.ndarray:
        """Return the text, item, lowest diagonal and start offset of each candidate window with enough hits in a band.

        A band is twice as wide as the step between bands, so any k + 1 adjacent diagonals fall in a common band.
        """
        tolerance = self._tolerance
        band_step = self._tolerance.max_edits + 1
        hits = np.hstack(
            [
                [text, item, (diagonal // band_step - shift) * band_step, place]
                for shift in (0, 1)
            ]
        )

        # Most hits are the only one in their band. Prune them using counts per band hash, which can only overcount.
        buckets = (hits[2] // band_step * 1_000_003 + hits[1]) % (2 * hits.shape[1] + 1)
        hits = hits[
            :,
            np.bincount(buckets)[buckets]
            >= tolerance.least_hits(self._widths[hits[1]]),
        ]
        hits = hits[:, np.lexsort(hits[::-1])]
        is_band_start = np.diff(hits[:3], prepend=-1).any(axis=0)
        bands = hits[:3, is_band_start]
        key_stride = int(self._lengths.max()) + 1
        hit_keys = (np.cumsum(is_band_start) - 1) * key_stride + hits[3]

        # Only count windows near a hit, so a long item costs no more than a short one.
        band, aligned_offset = np.divmod(
            np.unique(hit_keys - hits[3] % tolerance.stride), key_stride
        )
        candidate_starts = (
            aligned_offset
            - np.arange(-tolerance.stride, tolerance.window, tolerance.stride)[:, None]
        )
        max_start = (self._lengths - self._widths)[bands[1, band]]
        band, start = np.divmod(
            np.unique(band * key_stride + np.clip(candidate_starts, 0, max_start)),
            key_stride,
        )
        width = self._widths[bands[1, band]]
        lower, upper = np.searchsorted(
            hit_keys, band * key_stride + [start, start + width - tolerance.q + 1]
        )
        return np.vstack([bands[:, band], start])[
            :, upper - lower >= tolerance.least_hits(width)
        ]

    def _align(
        self,
        normalised: NormalisedTexts,
        text: np.ndarray,
        item: np.ndarray,
        diagonal: np.ndarray,
        first: np.ndarray,
    ) -> np.ndarray:
        """Run a vectorised banded alignment of the windows and return those within their edit budget."""
        band_offsets = np.arange(2 * (self._tolerance.max_edits + 1), dtype=np.int16)[
            :, None
        ]
        width = self._widths[item]
        positions = (
            diagonal + first + np.arange(width.max() + len(band_offsets))[:, None]
        )
        in_bounds = (positions >= normalised.starts[text]) & (
            positions < normalised.ends[text]
        )
        text_chars = np.where(
            in_bounds, normalised.signs.take(positions, mode="clip"), _BOUNDARY
        )

        costs = np.zeros((len(band_offsets), len(item)), np.int16)
        for row in range(width.max()):
            item_char = self._signs.take(self._starts[item] + first + row, mode="clip")
            next_costs = costs + (
                text_chars[row : row + len(band_offsets)] != item_char
            )
            np.minimum(next_costs[:-1], costs[1:] + 1, out=next_costs[:-1])
            costs = np.where(
                row < width,
                np.minimum.accumulate(next_costs - band_offsets) + band_offsets,
                costs,
            )

        edits = costs.min(axis=0)
        end = diagonal + first + width + costs.argmin(axis=0)
        columns = [
            text,
            item,
            normalised.origin(text, end - width),
            normalised.origin(text, end - 1) + 1,
            edits,
        ]
        return np.column_stack(columns)[edits <= self._tolerance.budget(width)]

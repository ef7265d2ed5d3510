"""Sketches and exact similarity for texts represented as bags (multisets) of word shingles.

The weighted Jaccard similarity of two bags is the sum of the per-shingle minimum counts divided by
the sum of the maximum counts, so it distinguishes a line repeated ten times from one occurrence.
"""

from __future__ import annotations

from dataclasses import dataclass

import numpy as np
import pyarrow as pa

from halfstar.llm.arrays import (
    GOLDEN_GAMMA,
    search_sorted,
    mix64,
    lengths_to_segment_ids,
    concat_ranges,
    run_length_encode,
)
from halfstar.llm.shingles import (
    HASH_BITS,
    HASH_MASK,
    hash_shingles,
    pack_shingle_keys,
    hash_words,
)

PARITY_BITS = 2048

_POINTS_PER_BATCH = 1 << 14


@dataclass(frozen=True)
class ShingleBags:
    """The distinct shingles and their counts for a batch of texts, sorted by text index."""

    keys: np.ndarray
    weights: np.ndarray
    totals: np.ndarray

    @classmethod
    def of(cls, texts: pa.Array, shingle_size: int) -> ShingleBags:
        """Count the shingles of ``shingle_size`` lowercased words. Every bag is non-empty."""
        shingles, totals = hash_shingles(
            *hash_words(texts, keep_punctuation=True), shingle_size
        )
        return cls(
            *run_length_encode(
                np.sort(pack_shingle_keys(lengths_to_segment_ids(totals), shingles))
            ),
            totals,
        )

    @property
    def owners(self) -> np.ndarray:
        """The index of the text that each shingle belongs to."""
        return (self.keys >> HASH_BITS).astype(np.int64)

    @property
    def shingles(self) -> np.ndarray:
        """The hash of each shingle."""
        return self.keys & HASH_MASK

    def similarity(self, other: ShingleBags) -> np.ndarray:
        """Return the exact weighted Jaccard similarity of each bag to its counterpart in ``other``."""
        is_shared, indices = search_sorted(self.keys, other.keys)
        min_weights = np.minimum(self.weights, other.weights[indices]) * is_shared
        intersection = np.bincount(self.owners, min_weights)
        return intersection / (self.totals + other.totals - intersection)

    def fingerprints(self) -> tuple[np.ndarray, np.ndarray]:
        """Return the high and low halves of a 128-bit hash of each bag. Equal bags hash equally."""
        bag_starts = np.searchsorted(self.owners, np.arange(len(self.totals)))
        hashes = mix64(self.shingles + self.weights.astype(np.uint64) * GOLDEN_GAMMA)
        high, low = (
            np.add.reduceat(half, bag_starts).view(np.int64)
            for half in (hashes, mix64(hashes))
        )
        return high, low

    def parities(self) -> np.ndarray:
        """Return a parity bitmap per bag, where each shingle occurrence flips that shingle's bit.

        The Hamming distance between two bitmaps is a lower bound on the number of occurrences by
        which their bags differ.
        """
        bit_indices = self.owners * PARITY_BITS + (self.keys % PARITY_BITS).astype(
            np.int64
        )
        flip_counts = np.bincount(
            bit_indices[self.weights & 1 == 1], minlength=len(self.totals) * PARITY_BITS
        )
        return (
            np.packbits(flip_counts.astype(np.uint8) & 1)
            .view(np.int64)
            .reshape(len(self.totals), -1)
        )

    def signatures(self, n_slots: int) -> np.ndarray:
        """Compute BagMinHash signatures (Ertl, 2018).

        Two bags collide in a slot with probability equal to their weighted Jaccard similarity.

        Each shingle has a rate-1 Poisson process per unit level of weight, and each point is
        assigned to a random slot. A slot keeps its earliest point among the levels covered by the
        bag's weights. Levels are grouped into tiers, [0, 1), [1, 2), [2, 4), [4, 8) and so on: one
        process represents a whole tier, and each of its points is assigned to a level by uniform
        binary splitting. The cost is therefore logarithmic in the weight. A bag's processes stop
        once no later point could update a slot; for most shingles even the first point is too late.
        """
        n_tiers = np.frexp(self.weights - 1)[1] + 1
        shingle_idx = lengths_to_segment_ids(n_tiers)
        tier = concat_ranges(n_tiers)
        bag_idx = self.owners[shingle_idx]
        tier_start = (1 << tier) >> 1
        tier_width = np.maximum(tier_start, 1)
        covered_levels = self.weights[shingle_idx] - tier_start
        rng_state = mix64(pack_shingle_keys(tier, self.shingles[shingle_idx]))
        next_time = _to_exponential(rng_state) / tier_width

        signature = np.full(len(self.totals) * n_slots, np.inf)
        time_limit = n_slots * (np.log(n_slots) + 0.5) / self.totals
        pending = np.arange(len(next_time))
        while len(pending):
            active = pending
            while len(
                active := active[next_time[active] <= time_limit[bag_idx[active]]]
            ):
                # Take more steps per batch when few processes are active; the points are unaffected.
                steps = np.arange(
                    1, min(max(_POINTS_PER_BATCH // len(active), 1), n_slots) + 1
                )
                states = (
                    rng_state[active] + steps.astype(np.uint64)[:, None] * GOLDEN_GAMMA
                )
                draws = mix64(states)
                times = np.cumsum(
                    np.vstack(
                        [
                            next_time[active],
                            _to_exponential(mix64(draws)) / tier_width[active],
                        ]
                    ),
                    axis=0,
                )
                slot = ((draws >> 32) * np.uint64(n_slots) >> 32).view(np.int64)
                is_covered = (
                    draws.view(np.int64) & (tier_width[active] - 1)
                ) < covered_levels[active]
                np.minimum.at(
                    signature,
                    (bag_idx[active] * n_slots + slot)[is_covered],
                    times[:-1][is_covered],
                )
                rng_state[active], next_time[active] = states[-1], times[-1]
            is_incomplete = signature.reshape(-1, n_slots).max(axis=1) > time_limit
            pending = pending[is_incomplete[bag_idx[pending]]]
            time_limit *= 1.3
        return signature.reshape(-1, n_slots)


def hash_bands(signatures: np.ndarray, n_bands: int) -> np.ndarray:
    """Compute one hash per LSH band of consecutive signature slots."""
    hashes = mix64(signatures.view(np.uint64)).reshape(len(signatures), n_bands, -1)
    return hashes.sum(axis=2).view(np.int64)


def _to_exponential(draws: np.ndarray) -> np.ndarray:
    """Convert uniform 64-bit draws to exponential waiting times with mean 1."""
    return -np.log(((draws >> 12).view(np.int64) + 0.5) * 2.0**-52)

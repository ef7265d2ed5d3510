"""Size-partitioned MinHash keys for matching short items to the long texts that contain them.

A single signature of a long text cannot detect a short item inside it, because their Jaccard
similarity is near 0 even at full containment. As in LSH Ensemble (Zhu et al., 2016), sets are
therefore only compared with sets of similar size. Items are partitioned by size at powers of two.
For the partition with lower bound ``w``, a text is split into windows of ``w`` shingles, each with
its own signature.

Suppose a text contains a fraction ``t`` of an item's ``q`` shingles, at any positions. Under one
hash function, it contains the item's minimum with probability ``t``, and that value is also the
minimum of its window with probability at least ``q / (q + w - 1)``. This bound determines the
number of single-row bands per partition. Every partition and band has its own hash function, so a
MinHash value can be used directly as a join key.

An item with fewer words than the shingle width becomes a single shingle of its own width, and texts
are shingled once per distinct width.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass
from math import ceil, log

import numpy as np
import pyarrow as pa

from halfstar.llm.arrays import (
    mix64,
    lengths_to_offsets,
    lengths_to_segment_ids,
    concat_ranges,
    run_length_encode,
)
from halfstar.llm.shingles import (
    HASH_BITS,
    HASH_MASK,
    SHINGLE_WORDS,
    hash_shingles,
    pack_shingle_keys,
    hash_words,
)


@dataclass(frozen=True)
class ContainmentConfig:
    """Match threshold and recall settings for containment search.

    A document matches an item if it contains at least a ``threshold`` fraction of the item's
    distinct shingles, ignoring case, punctuation and whitespace. The false negative probability is
    at most ``miss_rate``. ``filter_bytes`` caps the size of the Bloom filter sent to the tasks; a
    smaller filter increases shuffle volume but does not reduce recall.
    """

    threshold: float = 0.8
    shingle_words: int = SHINGLE_WORDS
    miss_rate: float = 1e-6
    filter_bytes: int = 128 << 20

    def item_shingles(
        self, items: pa.Array
    ) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
        """Return each item's distinct shingles (flattened), shingle count and shingle width."""
        words, n_words = hash_words(items, keep_punctuation=False)
        hashes, n_shingles = hash_shingles(words, n_words, self.shingle_words)
        for width in np.intersect1d(n_words, np.arange(1, self.shingle_words)).tolist():
            has_width = n_words == width
            phrase_hashes, _ = hash_shingles(
                words[np.repeat(has_width, n_words)], n_words[has_width], width
            )
            hashes[np.repeat(has_width, n_shingles)] = phrase_hashes
        keys, _ = run_length_encode(
            np.sort(
                pack_shingle_keys(lengths_to_segment_ids(n_shingles), hashes)[
                    np.repeat(n_words > 0, n_shingles)
                ]
            )
        )
        sizes = np.bincount((keys >> HASH_BITS).astype(np.int64), minlength=len(items))
        return keys & HASH_MASK, sizes, np.minimum(n_words, self.shingle_words)

    def item_keys(
        self, shingles: np.ndarray, sizes: np.ndarray
    ) -> Iterator[tuple[np.ndarray, np.ndarray]]:
        """Yield the item indices and their MinHash values for each size partition and band."""
        for window in np.unique(get_window_size(sizes[sizes > 0])).tolist():
            in_partition = get_window_size(sizes) == window
            values = shingles[np.repeat(in_partition, sizes)]
            starts = lengths_to_offsets(sizes[in_partition])[:-1]
            for multiplier in self._multipliers(window):
                yield np.flatnonzero(in_partition), np.minimum.reduceat(
                    values * multiplier, starts
                )

    def window_keys(
        self, shingles: np.ndarray, sizes: np.ndarray, window: int
    ) -> Iterator[tuple[np.ndarray, np.ndarray]]:
        """Yield every window's text index and MinHash value for each band of one size partition."""
        n_windows = -(-sizes // window) * (sizes / window >= self.threshold)
        text_indices = lengths_to_segment_ids(n_windows)
        offsets = lengths_to_offsets(sizes)
        positions = (
            offsets[text_indices]
            + concat_ranges(n_windows) * window
            + np.arange(window)[:, None]
        )
        windows = shingles[np.minimum(positions, offsets[text_indices + 1] - 1)]
        hashed = np.empty_like(windows)
        for multiplier in self._multipliers(window):
            yield text_indices, np.multiply(windows, multiplier, out=hashed).min(axis=0)

    def _multipliers(self, window: int) -> np.ndarray:
        collision_prob = min(
            self.threshold * window / (2 * window - 1), 1 - self.miss_rate
        )
        n_bands = ceil(log(self.miss_rate) / log(1 - collision_prob))
        return mix64(np.arange(1, n_bands + 1) + (window.bit_length() << 32)) | 1


def get_window_size(sizes: np.ndarray) -> np.ndarray:
    """Round each size down to a power of two, which identifies its partition. Zero maps to 0."""
    return (1 << np.frexp(sizes)[1].astype(np.int64)) >> 1

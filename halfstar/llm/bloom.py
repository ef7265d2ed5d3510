"""A Bloom filter of 64-bit hashes, built with a Spark aggregation and probed inside tasks."""

from __future__ import annotations

from dataclasses import dataclass
from math import log

import numpy as np
from pyspark import Broadcast
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from halfstar.operators.relational import aggregate

_BITS_PER_HASH = 32
_MAX_PROBES = 8
_BITMAP_BITS = 1 << 15  # Size of each bitmap returned by Spark's bitmap_construct_agg


@dataclass(frozen=True)
class BloomFilter:
    """A broadcast Bloom filter.

    It has no false negatives, and a few false positives per million unless it is over capacity.
    """

    bits: Broadcast
    n_probes: int

    def passing(self, hashes: np.ndarray) -> np.ndarray:
        """Return the indices of the unsigned ``hashes`` that may be in the filter."""
        bits = self.bits.value
        mask = 8 * len(self.bits.value) - 1

        def is_set(positions: np.ndarray) -> np.ndarray:
            byte_values = bits.take((positions & mask).view(np.int64) >> 3)
            return (byte_values >> (positions.astype(np.uint8) & 7) & 1).view(bool)

        candidates = np.flatnonzero(is_set(hashes >> 20))
        for probe in range(1, self.n_probes):
            candidate_hashes = hashes[candidates]
            candidates = candidates[
                is_set((candidate_hashes >> 20) + probe * (candidate_hashes & mask | 1))
            ]
        return candidates


def build_bloom_filter(hashes: DataFrame, n_hashes: int, max_bytes: int) -> BloomFilter:
    """Build a Bloom filter of at most ``max_bytes`` from a single-column DataFrame of hashes."""
    target_bits = min(2 * _BITS_PER_HASH * n_hashes, 8 * max_bytes)
    n_bits = 1 << max(target_bits, 8).bit_length() - 1
    n_probes = int(np.clip(log(2) * n_bits / max(n_hashes, 1), 1, _MAX_PROBES))
    start_sql = "shiftrightunsigned(hash, 20)"
    stride_sql = f"(hash & {n_bits - 1} | 1)"
    probes_sql = ", ".join(
        f"({start_sql} + {n} * {stride_sql}) % {n_bits}" for n in range(n_probes)
    )
    positions = hashes.toDF("hash").selectExpr(f"explode(array({probes_sql})) AS place")
    bitmap_sql = f"bitmap_construct_agg(place % {_BITMAP_BITS})"
    bitmaps = aggregate(
        positions, [F.expr(f"place div {_BITMAP_BITS}")], bitmap_sql
    ).toArrow()
    bits = np.zeros((-(-n_bits // _BITMAP_BITS), _BITMAP_BITS // 8), np.uint8)
    for bucket, bitmap in zip(*bitmaps.to_pydict().values(), strict=True):
        bits[bucket] = np.frombuffer(bitmap, np.uint8)
    broadcast_bits = hashes.sparkSession.sparkContext.broadcast(
        bits.ravel()[: n_bits // 8]
    )
    return BloomFilter(broadcast_bits, n_probes)

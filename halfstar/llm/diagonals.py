"""Find the boundaries shared by two tokenizations of the same bytes by galloping along diagonals.

While tokens align one to one, the two arrays of end offsets are equal at a constant index shift (a
diagonal). Such a run is skipped by comparing windows of doubling width. At the first mismatch, the
side with the smaller offset advances until the offsets match again, which gives the next shift.

The arrays are first split into lanes at shared boundaries, and the steps are vectorized over lanes.
"""

from __future__ import annotations

import numpy as np

from halfstar.llm.arrays import search_sorted

LANE_TOKENS = 64


def mark_group_ends(
    ends_a: np.ndarray, ends_b: np.ndarray, lane_tokens: int = LANE_TOKENS
) -> tuple[np.ndarray, np.ndarray]:
    """Return masks of the values shared by two strictly ascending arrays with equal last values."""
    is_shared_a = np.ones(len(ends_a), bool)
    is_shared_b = np.ones(len(ends_b), bool)
    i, j, stop = _split_into_lanes(ends_a, ends_b, lane_tokens)
    while len(i):
        run_lengths = _diagonal_run_lengths(ends_a, ends_b, i, j, stop)
        active = np.flatnonzero(i + run_lengths < stop)
        i = (i + run_lengths)[active]
        j = (j + run_lengths)[active]
        stop = stop[active]

        misaligned = np.arange(len(i))
        while len(misaligned):
            diff = ends_a[i[misaligned]] - ends_b[j[misaligned]]
            for is_shared, cursor, is_behind in (is_shared_a, i, diff < 0), (
                is_shared_b,
                j,
                diff > 0,
            ):
                advancing = misaligned[is_behind]
                is_shared[skipped := cursor[advancing]] = False
                cursor[advancing] = skipped + 1
            misaligned = misaligned[diff != 0]
        i, j = i + 1, j + 1
    return is_shared_a, is_shared_b


def _split_into_lanes(
    ends_a: np.ndarray, ends_b: np.ndarray, lane_tokens: int
) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Return each lane's start index in both arrays and its stop index in ``ends_a``."""
    candidates = np.arange(len(ends_a) - 1, -1, -lane_tokens)[::-1]
    is_shared, indices_b = search_sorted(ends_a[candidates], ends_b)
    stop_a = candidates[is_shared] + 1
    stop_b = indices_b[is_shared] + 1
    return np.append(0, stop_a)[:-1], np.append(0, stop_b)[:-1], stop_a


def _diagonal_run_lengths(
    ends_a: np.ndarray,
    ends_b: np.ndarray,
    i: np.ndarray,
    j: np.ndarray,
    stop: np.ndarray,
) -> np.ndarray:
    """Count consecutive matching offsets from each ``i`` and ``j``; a run may exceed ``stop``."""
    run_lengths = (ends_a.take(i, mode="clip") == ends_b.take(j, mode="clip")).astype(
        np.int64
    )
    active = np.flatnonzero(run_lengths)
    n_compared = 1
    while len(active):
        window = np.arange(n_compared, 2 * n_compared)[:, None]
        window_a = ends_a.take(i[active] + window, mode="clip")
        is_equal = window_a == ends_b.take(j[active] + window, mode="clip")
        run_lengths[active] += np.logical_and.accumulate(is_equal).sum(axis=0)
        n_compared *= 2
        active = active[is_equal.all(axis=0) & (i[active] + n_compared < stop[active])]
    return run_lengths

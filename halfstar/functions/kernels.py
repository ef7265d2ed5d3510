"""NumPy kernels for groups that Spark has already partitioned to a bounded size.

The module is pickled by value, so executors do not need this package installed.
"""

import sys
from collections.abc import Iterator, Sequence
from functools import cached_property
from typing import NamedTuple

import numpy as np
import pandas as pd
import pyarrow as pa
import pyarrow.compute as pc
from pyspark import cloudpickle
from pyspark.sql.streaming.state import GroupState

cloudpickle.register_pickle_by_value(sys.modules[__name__])

# Target number of pairwise rating products held in memory at a time.
CHUNK_SIZE = 1 << 18

# Record layout of a rating in streaming state. Sorting by these fields puts the latest rating of
# each (user, movie) pair last.
CURRENT_RATING_DTYPE = np.dtype(
    [(name, "<i8") for name in ("user_id", "movie_id", "rated_ts", "event_id")]
    + [("rating", "<f8")]
)


def as_matrix(lists: pa.Array | pa.ChunkedArray) -> np.ndarray:
    """Convert a non-empty column of equal-length numeric lists to a matrix, one row per list."""
    return pc.list_flatten(lists).to_numpy().reshape(len(lists), -1)


def _rebatch(batches: Iterator[pa.RecordBatch], n_rows: int) -> Iterator[pa.Table]:
    """Combine a partition's batches into tables of about ``n_rows`` rows."""
    buffer: list[pa.RecordBatch] = []
    for batch in batches:
        buffer.append(batch)
        if sum(map(len, buffer)) >= n_rows:
            yield pa.Table.from_batches(buffer)
            buffer = []
    if buffer:
        yield pa.Table.from_batches(buffer)


def make_user_resampler(n_users: int, depth: int, resamples: int, seed: int):
    """Return a function that computes a user group's partial ``n`` and ``sse`` per resample.

    Users are indexed from 0 and grouped by their lowest ``depth`` bits. The ``n_users`` draws of a
    bootstrap resample are split by one binomial draw per bit, so the per-group draw counts are
    multinomial. Each group replays the seeded splits on its own path, so no coordination is needed.
    """

    def group_size(group: int, n_bits: int) -> int:
        return len(range(group, n_users, 1 << n_bits))

    def resample(key: tuple[pa.Scalar, ...], users: pa.Table) -> pa.Table:
        group, draw_counts = key[0].as_py(), np.full(resamples, n_users)
        for bit in range(depth):
            parent = group % (1 << bit)
            probability = group_size(parent, bit + 1) / group_size(parent, bit)
            zero_bit_counts = np.random.default_rng([seed, bit, parent]).binomial(
                draw_counts, probability
            )
            draw_counts = (
                draw_counts - zero_bit_counts if group >> bit & 1 else zero_bit_counts
            )
        users = users.sort_by("user_id")
        n = users["n"].to_numpy()
        sse = users["sse"].to_numpy()
        rng = np.random.default_rng([seed, depth, group])
        samples = (rng.integers(len(n), size=n_draws) for n_draws in draw_counts)
        sizes, errors = zip(
            *((n[idx].sum(), sse[idx].sum()) for idx in samples), strict=True
        )
        resample_ids = np.arange(resamples, dtype=np.int32)
        return pa.table({"resample": resample_ids, "n": sizes, "sse": errors})

    return resample


def as_lists(matrix: np.ndarray) -> pa.ListArray:
    """Convert a matrix to an Arrow list array, one list per row."""
    offsets = np.arange(len(matrix) + 1, dtype=np.int32) * matrix.shape[1]
    return pa.ListArray.from_arrays(offsets, matrix.ravel())


class RidgeConfig(NamedTuple):
    """Ridge regression settings: number of factors, L2 penalty and target noise variance."""

    rank: int
    penalty: float
    noise: float

    @property
    def n_sums(self) -> int:
        """Length of the packed normal equations: row-major lower triangle, then right-hand side."""
        return self.rank * (self.rank + 3) // 2

    def solve(self, sums: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """Solve each row of packed normal equations and return the factors and their variances."""
        (i, j), gram = np.tril_indices(self.rank), np.empty(
            (len(sums), self.rank, self.rank)
        )
        gram[:, i, j] = gram[:, j, i] = sums[:, : len(i)]
        inverse = np.linalg.inv(gram + self.penalty * np.eye(self.rank))
        factors = inverse @ sums[:, len(i) :, None]
        return factors[..., 0], self.noise * np.einsum("nii->ni", inverse)


def make_ridge_solver(ridge: RidgeConfig):
    """Return a function that solves each key's ``sums`` for ``factors`` and ``variances``."""

    def solve(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            columns = map(as_lists, ridge.solve(as_matrix(batch["sums"])))
            names = [batch.schema[0].name, "factors", "variances"]
            yield pa.record_batch([batch[0], *columns], names)

    return solve


def compress_arrays(*arrays: np.ndarray) -> bytes:
    """Serialize arrays as one compressed Arrow row, much smaller to shuffle than Spark arrays."""
    columns = {
        str(i): pa.ListArray.from_arrays([0, len(arr)], arr)
        for i, arr in enumerate(arrays)
    }
    row = pa.record_batch(columns)
    sink = pa.BufferOutputStream()
    options = pa.ipc.IpcWriteOptions(compression="zstd", use_threads=False)
    with pa.ipc.new_stream(sink, row.schema, options=options) as stream:
        stream.write(row)
    return sink.getvalue().to_pybytes()


def _decompress_arrays(column: pa.ChunkedArray) -> list[tuple[np.ndarray, ...]]:
    """Decode a column of :func:`compress_arrays` output into one tuple of row values per array."""
    rows = (pa.ipc.open_stream(value.as_buffer()).read_next_batch() for value in column)
    return list(
        zip(
            *([col.values.to_numpy() for col in row.columns] for row in rows),
            strict=True,
        )
    )


def _merge_dictionaries(
    dictionaries: Sequence[np.ndarray], indices: Sequence[np.ndarray]
) -> tuple[np.ndarray, np.ndarray]:
    """Merge dictionary-encoded arrays into one sorted dictionary and the remapped indices."""
    distinct = pc.unique(pa.chunked_array(dictionaries)).sort().to_numpy()
    dtype = np.min_scalar_type(len(distinct))
    remaps = (
        np.searchsorted(distinct, values).astype(dtype) for values in dictionaries
    )
    return distinct, np.concatenate(
        [remap[idx] for remap, idx in zip(remaps, indices, strict=True)]
    )


class _SparseRows:
    """One side of a tile as a CSR-style matrix, with one row per user and movies indexed from 0."""

    def __init__(self, column: pa.ChunkedArray, means: np.ndarray):
        sizes, movie_ids, movie_idx, rating_values, rating_idx = _decompress_arrays(
            column
        )
        self.movie_ids, self.movie = _merge_dictionaries(movie_ids, movie_idx)
        self._stars, self._star = _merge_dictionaries(rating_values, rating_idx)
        self._means = means
        self.sizes = np.concatenate(sizes, dtype=np.int64)
        self.starts = np.cumsum(self.sizes) - self.sizes

    @cached_property
    def row(self) -> np.ndarray:
        """The row index of each cell."""
        return np.repeat(np.arange(len(self.sizes), dtype=np.int32), self.sizes)

    def deviations(
        self, cells: np.ndarray | slice, rows: np.ndarray | int
    ) -> np.ndarray:
        """Return the ratings in ``cells`` minus the means of their ``rows``."""
        values = self._stars[self._star[cells]] - self._means[rows]
        # Zero out floating-point error so that a user with constant ratings has no deviations.
        return np.where(np.abs(values) < 1e-12, 0.0, values)

    def dense(self, row: int) -> np.ndarray:
        """Return one row's deviations as a dense vector, with NaN for unrated movies."""
        cells = slice(self.starts[row], self.starts[row] + self.sizes[row])
        values = np.full(len(self.movie_ids), np.nan)
        values[self.movie[cells]] = self.deviations(cells, row)
        return values

    def raters_among(self, rows: np.ndarray) -> np.ndarray:
        """Count how many of the users in ``rows`` rated each movie."""
        zeros = np.zeros(len(self.movie_ids), np.min_scalar_type(len(rows)))
        return sum((~np.isnan(self.dense(row)) for row in rows), zeros)


def make_tile_multiplier():
    """Return a function that computes a tile's similarity sums over each movie pair's common users.

    Each input row holds the ``means`` of a set of users and their ratings in two movie groups,
    ``cells_a`` and ``cells_b``. The key starts with the two group ids and ``needed``, the minimum
    number of common users for a pair to be returned.

    Uses prefix filtering: a qualifying pair has at least one user outside the ``needed - 1`` most
    active. Those heavy users are therefore excluded from candidate generation, and are only looked
    up for the pairs that the other users produce.
    """

    def multiply_tile(
        key: tuple[pa.Scalar, ...], batches: Iterator[pa.RecordBatch]
    ) -> Iterator[pa.RecordBatch]:
        group_a, group_b, min_common = (field.as_py() for field in key[:3])
        left, right = _get_tile_sides(pa.Table.from_batches(list(batches)))
        heavy_users = np.argsort(-left.sizes * right.sizes)[: max(min_common - 1, 0)]
        heavy_vectors = [(left.dense(row), right.dense(row)) for row in heavy_users]
        n_heavy_a = left.raters_among(heavy_users)
        n_heavy_b = right.raters_among(heavy_users)
        stride = np.int64(len(right.movie_ids) | 1)
        for chunk in _chunk_cells_by_movie(left, right, heavy_users, min_common):
            pair_keys = np.empty(0, np.int64)
            sums = np.empty((4, 0))
            for cells in chunk:
                left_idx, right_idx = _join_cells_on_user(left, right, cells)
                a = left.movie[left_idx].astype(np.intp)
                b = right.movie[right_idx].astype(np.intp)
                new_keys = a * stride + b
                selected = (a < b) | (group_a != group_b)
                if len(chunk) == 1:
                    selected &= (
                        _count_upper_bounds(new_keys)
                        + np.minimum(n_heavy_a[a], n_heavy_b[b])
                        >= min_common
                    )
                selected = np.flatnonzero(selected)
                left_idx = left_idx[selected]
                right_idx = right_idx[selected]
                rows = left.row[left_idx]
                x = left.deviations(left_idx, rows)
                y = right.deviations(right_idx, rows)
                pair_keys, pair_idx = _tally(
                    np.concatenate([pair_keys, new_keys[selected]])
                )
                terms = np.hstack([sums, [np.ones(len(x)), x * y, x * x, y * y]])
                sums = np.array([np.bincount(pair_idx, term) for term in terms], float)
            a, b = np.divmod(pair_keys, stride)
            n_common = sums[0].astype(np.int64)
            sums = sums[1:]
            for vector_a, vector_b in heavy_vectors:
                co_rated = np.flatnonzero(~np.isnan(vector_a[a] + vector_b[b]))
                x = vector_a[a[co_rated]]
                y = vector_b[b[co_rated]]
                n_common[co_rated] += 1
                sums[:, co_rated] += x * y, x * x, y * y
            mask = n_common >= min_common
            yield pa.record_batch(
                [
                    left.movie_ids[a[mask]],
                    right.movie_ids[b[mask]],
                    n_common[mask],
                    *sums[:, mask],
                ],
                names=[
                    "movie_a",
                    "movie_b",
                    "n_common",
                    "products",
                    "squares_a",
                    "squares_b",
                ],
            )

    return multiply_tile


def _get_tile_sides(tile: pa.Table) -> tuple[_SparseRows, _SparseRows]:
    means = np.concatenate(*_decompress_arrays(tile["means"]))
    return _SparseRows(tile["cells_a"], means), _SparseRows(tile["cells_b"], means)


def _chunk_cells_by_movie(
    left: _SparseRows, right: _SparseRows, skipped_rows: np.ndarray, min_common: int
) -> Iterator[list[np.ndarray]]:
    """Yield the left cells, grouped by movie, in chunks of about ``CHUNK_SIZE`` products.

    A chunk that contains a heavily rated movie is split into several parts.
    """
    fanout = right.sizes.astype(np.int32)
    fanout[skipped_rows] = 0
    fanout = fanout[left.row] * (np.bincount(left.movie) >= min_common)[left.movie]
    chunk_ids = (
        np.cumsum(np.bincount(left.movie, fanout)).astype(np.int64) // CHUNK_SIZE
    )
    cells = np.flatnonzero(fanout).astype(np.int32)
    end_offsets = np.cumsum(np.bincount(left.movie[cells], minlength=len(chunk_ids)))
    cells = cells[np.argsort(left.movie[cells])]
    for chunk in np.split(cells, end_offsets[np.flatnonzero(np.diff(chunk_ids))]):
        yield np.split(
            chunk,
            np.flatnonzero(np.diff(np.cumsum(fanout[chunk]) // (2 * CHUNK_SIZE))) + 1,
        )


def _join_cells_on_user(
    left: _SparseRows, right: _SparseRows, cells: np.ndarray
) -> tuple[np.ndarray, np.ndarray]:
    """Return the index pairs that join the left ``cells`` to every right cell of the same user."""
    fanout = right.sizes[left.row[cells]]
    offsets = right.starts[left.row[cells]] - (np.cumsum(fanout) - fanout)
    left_idx = np.repeat(cells.astype(np.intp), fanout)
    return left_idx, np.repeat(offsets, fanout) + np.arange(len(left_idx))


def _count_upper_bounds(keys: np.ndarray) -> np.ndarray:
    """Return an upper bound on each key's frequency by counting keys with the same low bits."""
    buckets = keys & (1 << len(keys).bit_length()) - 1
    return np.bincount(buckets)[buckets]


def _tally(keys: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Return the sorted distinct keys and each key's index into them."""
    if not len(keys) or np.ptp(keys) > 4 * len(keys):
        return np.unique(keys, return_inverse=True)
    # Counting is faster than sorting when the key range is this narrow.
    min_key = keys.min()
    present = np.bincount(keys - min_key) > 0
    return np.flatnonzero(present) + min_key, np.cumsum(present)[keys - min_key] - 1


def label_connected_components(
    n_nodes: int, src: np.ndarray, dst: np.ndarray
) -> np.ndarray:
    """Label each node with the lowest node in its connected component.

    Nodes are indexed from 0, and each ``(src[i], dst[i])`` is an undirected edge.
    """
    labels = np.arange(n_nodes)
    while len(src):
        np.minimum.at(labels, np.maximum(src, dst), np.minimum(src, dst))
        while not np.array_equal(next_labels := labels[labels], labels):
            labels = next_labels
        unmerged = labels[src] != labels[dst]
        src = labels[src[unmerged]]
        dst = labels[dst[unmerged]]
    return labels


def make_local_component_merger(edges_per_batch: int):
    """Return a function that finds connected components within each batch of a partition's edges.

    It emits each node's local degree and, as its label, the lowest-hash node in its component.
    """

    def merge_components(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for edges in _rebatch(batches, edges_per_batch):
            nodes = np.concatenate([edges["a"], edges["b"]]).astype(np.int64)
            hashes = np.concatenate([edges["hash_a"], edges["hash_b"]])
            _, first_idx, endpoints, degrees = np.unique_all(nodes)
            hash_order = np.argsort(hashes[first_idx])
            labels = label_connected_components(
                len(first_idx), *np.argsort(hash_order)[endpoints].reshape(2, -1)
            )
            nodes = nodes[first_idx[hash_order]]
            yield pa.record_batch(
                {"node": nodes, "label": nodes[labels], "n": degrees[hash_order]}
            )

    return merge_components


def make_local_edge_pruner(edges_per_batch: int):
    """Return a function that runs k-core peeling within each batch of a partition's edges.

    An edge is marked ``gone`` once the slack of either endpoint (``user_spare`` or
    ``movie_spare``, the number of edges it can still lose) drops below zero.
    """

    def prune_edges(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for edges in _rebatch(batches, edges_per_batch):
            users, movies = (
                np.unique_all(edges[key]) for key in ("user_id", "movie_id")
            )
            endpoints = np.stack(
                [users.inverse_indices, movies.inverse_indices + len(users.values)]
            )
            slack = np.empty(endpoints.max() + 1, np.int64)
            is_pruned = np.zeros(len(edges), bool)
            slack[endpoints] = (
                edges["user_spare"].to_numpy(),
                edges["movie_spare"].to_numpy(),
            )
            degrees = np.bincount(endpoints.ravel())
            edges_by_node = np.argsort(endpoints.ravel()) % len(edges)
            end_offsets = np.cumsum(degrees)
            frontier = np.flatnonzero(slack < 0)
            while len(frontier):
                sizes = degrees[frontier]
                idx = np.repeat(
                    end_offsets[frontier] - np.cumsum(sizes), sizes
                ) + np.arange(sizes.sum())
                newly_pruned = np.unique(
                    edges_by_node[idx][~is_pruned[edges_by_node[idx]]]
                )
                is_pruned[newly_pruned] = True
                affected, n_removed = np.unique_counts(endpoints[:, newly_pruned])
                slack[affected] -= n_removed
                frontier = affected[
                    (slack[affected] < 0) & (slack[affected] + n_removed >= 0)
                ]
            yield from edges.append_column("gone", [is_pruned]).to_batches()

    return prune_edges


def newest_in_batches(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Deduplicate each batch of complete feed events, keeping the latest per (user, movie) pair."""
    for events in batches:
        sort_keys = ("user_id", "movie_id", "rated_ts", "event_id")
        events = events.sort_by([(name, "descending") for name in sort_keys])
        pairs = np.column_stack([events["user_id"], events["movie_id"]])
        yield events.filter(np.append(True, (pairs[1:] != pairs[:-1]).any(axis=1)))


def revise_ratings(
    _bucket: tuple[int], arrivals: Iterator[pd.DataFrame], state: GroupState
) -> Iterator[pd.DataFrame]:
    """Upsert ratings into a bucket's state and emit the deltas to movie counts and totals.

    The state holds the latest rating of each (user, movie) pair as packed ``CURRENT_RATING_DTYPE``
    records. It is only rewritten when it changes.
    """
    previous = current = np.frombuffer(
        state.get[0] if state.exists else b"", CURRENT_RATING_DTYPE
    )
    for events in arrivals:
        fields = [events[name].to_numpy() for name in CURRENT_RATING_DTYPE.names]
        merged = np.concatenate(
            [current, np.rec.fromarrays(fields, dtype=CURRENT_RATING_DTYPE)]
        )
        merged = merged[
            np.lexsort([merged[name] for name in reversed(CURRENT_RATING_DTYPE.names)])
        ]
        pairs = merged[["user_id", "movie_id"]]
        current = merged[np.append(pairs[1:] != pairs[:-1], True)]
    old, new = (
        np.frombuffer(ratings, f"V{ratings.itemsize}")
        for ratings in (previous, current)
    )
    added = current[~np.isin(new, old)]
    replaced = previous[~np.isin(old, new)]
    if len(added):
        state.update((current.tobytes(),))
        changed = np.concatenate([added, replaced])
        count_delta = np.repeat([1, -1], [len(added), len(replaced)])
        total_delta = count_delta * changed["rating"]
        yield pd.DataFrame(
            {"movie_id": changed["movie_id"], "n": count_delta, "total": total_delta}
        )

"""Executor-side routines for blocks of ratings partitioned by user.

Pickled by value, like ``kernels``.
"""

import sys
from collections.abc import Callable, Iterator, Sequence
from itertools import combinations_with_replacement

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark import cloudpickle

from halfstar.functions.kernels import as_matrix, compress_arrays

cloudpickle.register_pickle_by_value(sys.modules[__name__])

# Maximum number of elements of each block array per stored row.
ARRAY_CHUNK_SIZE = 512

_TILE_SCHEMA = pa.schema(
    dict.fromkeys(("group_a", "group_b", "first_user", "size"), "int64")
    | dict.fromkeys(("means", "cells_a", "cells_b"), "binary")
)


class Block:
    """Rating matrix cells sorted by user. ``user`` and ``movie`` index into the id arrays."""

    def __init__(self, chunks: pa.Table, movies: pa.Table):
        is_sorted = (np.diff(chunks["piece"].to_numpy()) > 0).all()
        self._pieces = chunks if is_sorted else chunks.sort_by("piece")
        self._movies = movies
        self.user_ids, self.movie_ids = self["user_ids"], self["movie_ids"]
        self.user = np.repeat(
            np.arange(len(self.user_ids), dtype=np.int32), self["sizes"]
        )
        self.movie = self["movie"]

    def __getitem__(self, name: str) -> np.ndarray:
        return pc.list_flatten(self._pieces[name]).to_numpy()

    def of_movies(self, name: str) -> np.ndarray:
        """Align a numeric or vector movie column to ``movie_ids``; NaN where null or missing."""
        column = self._movies[name]
        values = (
            as_matrix(column) if pa.types.is_list(column.type) else column.to_numpy()
        )
        aligned = np.full((len(self.movie_ids), *values.shape[1:]), np.nan)
        aligned[
            np.searchsorted(self.movie_ids, self._movies["movie_id"].to_numpy())
        ] = values
        return aligned

    def delivered(self, name: str) -> pa.Array:
        """Align a movie column of any type to ``movie_ids``; null where missing."""
        indices = pc.index_in(self.movie_ids, self._movies["movie_id"].combine_chunks())
        return self._movies[name].take(indices).combine_chunks()

    def deliveries(self) -> Iterator[tuple[np.ndarray, pa.RecordBatch]]:
        """Yield ``(indices into movie_ids, batch)`` for each zero-copy batch of movie rows."""
        for batch in filter(len, self._movies.to_batches()):
            yield np.searchsorted(self.movie_ids, batch["movie_id"].to_numpy()), batch


def make_block_mapper(kernel: Callable[[Block], pa.Table]):
    """Return a function that builds a block from its chunks and movies and applies ``kernel``."""
    return lambda chunks, movies: kernel(Block(chunks, movies))


def make_block_packer(value_cols: Sequence[str]):
    """Return a function that packs a block's rows into arrays split into numbered chunks.

    Shorter arrays are empty in the trailing chunks.
    """

    def pack_block(rows: pa.Table) -> pa.Table:
        user_ids, user_idx = _numbered(rows["user_id"])
        movie_ids, movie_idx = _numbered(rows["movie_id"])
        order = np.argsort(user_idx)
        sizes = np.bincount(user_idx).astype(np.int32)
        arrays = dict(
            user_ids=user_ids, sizes=sizes, movie_ids=movie_ids, movie=movie_idx[order]
        )
        arrays |= {name: rows[name].to_numpy()[order] for name in value_cols}
        offsets = np.arange(
            0, len(rows) + ARRAY_CHUNK_SIZE, ARRAY_CHUNK_SIZE, dtype=np.int32
        )
        chunks = {
            "block": rows["block"][: len(offsets) - 1],
            "piece": np.arange(len(offsets) - 1),
        }
        for name, array in arrays.items():
            chunks[name] = pa.ListArray.from_arrays(
                np.minimum(offsets, len(array)), array
            )
        return pa.Table.from_batches(
            pa.table(chunks).to_batches(max_chunksize=ARRAY_CHUNK_SIZE)
        )

    return pack_block


def _numbered(values: pa.Array | pa.ChunkedArray) -> tuple[np.ndarray, np.ndarray]:
    """Dictionary-encode ``values``: return the sorted distinct values and indices into them."""
    distinct = pc.unique(values).sort()
    return distinct.to_numpy(), pc.index_in(values, distinct).to_numpy()


def make_tile_splitter(
    pass_index: int = 0, n_passes: int = 1, sizes_only: bool = False
):
    """Return a function that splits a block into one row per tile in the given pass.

    A tile is a pair of movie groups and holds the ratings of users active in both. Movies without
    a ``movie_group`` count towards the user means but belong to no tile.
    """

    def split_block(block: Block) -> pa.Table:
        ratings = block["rating"]
        movie_groups = block.of_movies("movie_group")
        user_means = np.bincount(block.user, ratings) / block["sizes"]
        rating_values, rating_idx = _numbered(pa.array(ratings))
        rating_idx = rating_idx.astype(np.min_scalar_type(len(rating_values)))
        movie_groups = np.nan_to_num(movie_groups, nan=-1).astype(np.int32)
        movies = _indices_by_group(movie_groups)
        cells = _indices_by_group(movie_groups[block.movie])
        local_idx = np.zeros(len(movie_groups), np.int32)
        for members in movies.values():
            local_idx[members] = np.arange(len(members))

        def encode_side(group: int, sizes: np.ndarray, active: np.ndarray) -> bytes:
            selected = cells[group][np.repeat(active, sizes)]
            ids = block.movie_ids[movies[group]]
            sizes = sizes[active].astype(np.int32)
            return compress_arrays(
                sizes,
                ids,
                local_idx[block.movie[selected]],
                rating_values,
                rating_idx[selected],
            )

        batches = []
        for a, b in combinations_with_replacement(cells, 2):
            if (a + b) % n_passes != pass_index:
                continue
            n_a, n_b = (
                np.bincount(block.user[cells[g]], minlength=len(user_means))
                for g in (a, b)
            )
            active = n_a > 1 if a == b else (n_a > 0) & (n_b > 0)
            if size := n_a[active].sum() + n_b[active].sum():
                row = dict(
                    group_a=a, group_b=b, first_user=block.user_ids[0], size=size
                )
                if not sizes_only:
                    row["means"] = compress_arrays(user_means[active])
                    row |= dict(
                        cells_a=encode_side(a, n_a, active),
                        cells_b=encode_side(b, n_b, active),
                    )
                batches.append(pa.RecordBatch.from_pylist([row], _TILE_SCHEMA))
        return pa.Table.from_batches(batches, _TILE_SCHEMA)

    return split_block


def _indices_by_group(groups: np.ndarray) -> dict[int, np.ndarray]:
    """Map each non-negative group to its indices in ascending order."""
    order = np.argsort(groups, kind="stable")
    sizes = np.bincount(groups + 1)
    parts = np.split(order.astype(np.int32), np.cumsum(sizes))[1:]
    return {group: indices for group, indices in enumerate(parts) if len(indices)}

"""Kernels that fit user effects within a block of ratings partitioned by user.

Pickled by value, like ``kernels``.
"""

import sys
from collections.abc import Sequence

import numpy as np
import pyarrow as pa
from pyspark import cloudpickle

from halfstar.functions.block_kernels import Block
from halfstar.functions.kernels import as_lists

cloudpickle.register_pickle_by_value(sys.modules[__name__])


def _fit_user_effects(
    block: Block, weights: np.ndarray, residuals: np.ndarray, lam: float
) -> tuple[np.ndarray, np.ndarray]:
    """Return each user's weighted row count and regularized effect (0 for users with no rows)."""
    user_counts = np.bincount(block.user, weights)
    totals = np.bincount(block.user, np.where(weights > 0, weights * residuals, 0))
    return user_counts, totals / np.where(user_counts > 0, user_counts + lam, 1)


def moments_by_movie(lam: float, block: Block) -> pa.Table:
    """Refit user effects given the movie effects in ``appeal`` and aggregate residuals by movie.

    Returns the count, sum and sum of squares for ``train`` and ``probe``, with only the user
    effects subtracted. The sum of squares is only needed in total, so the block's total is stored
    on its first movie.
    """
    b_i = block.of_movies("appeal")
    centred = block["centred"]
    is_train = block["trains"]
    user_counts, b_u = _fit_user_effects(
        block, block["n"] * is_train, centred - b_i[block.movie], lam
    )
    is_known = ~np.isnan(b_i)
    residuals = centred - b_u[block.user]
    weights = block["n"] * (is_known[block.movie] & (user_counts > 0)[block.user])
    moments = {"movie_id": block.movie_ids[is_known]}
    for split, n in ("train", weights * is_train), ("probe", weights * ~is_train):
        moments[f"{split}_0"] = np.bincount(block.movie, n)[is_known]
        moments[f"{split}_1"] = np.bincount(block.movie, n * residuals)[is_known]
        moments[f"{split}_2"] = np.zeros(is_known.sum())
        moments[f"{split}_2"][:1] = (n * residuals * residuals).sum()
    return pa.table(moments)


def errors_by_year(
    lam: float, means: Sequence[tuple[int, float]], block: Block
) -> pa.Table:
    """Backtest each year in ``means`` using user effects fitted on all earlier years.

    A movie's ``b_i`` holds its effect for each of those years, or null if it has no earlier rating.
    """
    n = block["n"]
    ratings = block["rating"]
    years = block["rating_year"]
    errors = []
    for (year, mu), b_i in zip(means, block.of_movies("b_i").T, strict=True):
        residuals = ratings - mu - np.nan_to_num(b_i)[block.movie]
        user_counts, b_u = _fit_user_effects(block, n * (years < year), residuals, lam)
        test_idx = np.flatnonzero(years == year)
        is_cold = np.isnan(b_i)[block.movie[test_idx]] | (
            user_counts[block.user[test_idx]] == 0
        )
        sq_errors = (residuals[test_idx] - b_u[block.user[test_idx]]) ** 2
        errors.append(
            (
                np.int32(year),
                n[test_idx].sum(),
                n[test_idx[is_cold]].sum(),
                (n[test_idx] * sq_errors).sum(),
            )
        )
    columns = [np.array(column) for column in zip(*errors, strict=True)]
    return pa.table(columns, ["rating_year", "n_scored", "n_cold", "sse"])


def user_effects(lam: float, block: Block) -> pa.Table:
    """Return each user's count ``n`` and effect ``b_u``, fitted on rating plus movie ``value``."""
    residuals = block["rating"] + block.of_movies("value")[block.movie]
    user_counts, b_u = _fit_user_effects(block, block["n"], residuals, lam)
    return pa.table(
        {"user_id": block.user_ids, "n": user_counts.astype(np.int64), "b_u": b_u}
    )


def pull_on_movies(lam: float, with_ratings: bool, block: Block) -> pa.Table:
    """Return each movie's coupling term: the negated sum of user effects over its rows.

    User effects are fitted on the movies' ``value``, plus the ratings if ``with_ratings`` is set.
    """
    residuals = block.of_movies("value")[block.movie] + (
        block["rating"] if with_ratings else 0
    )
    _, b_u = _fit_user_effects(block, block["n"], residuals, lam)
    coupling = -np.bincount(block.movie, block["n"] * b_u[block.user])
    return pa.table({"movie_id": block.movie_ids, "coupled": coupling})


def trial_moments(
    mu: float, tested: int, steps: Sequence[tuple[str, float]], block: Block
) -> pa.Table:
    """Fit user effects on rows with ``part < tested`` and aggregate residuals by ``genres``.

    Each step is a pair of the last model term included and its regularization strength. The list
    columns have one element per step: ``fitted`` sums the residuals of the ``n_train`` training
    rows, and ``linear`` and ``square`` sum the residuals and their squares for the ``n`` test rows.
    """
    movie_counts = block.of_movies("n")
    movie_residuals = block.of_movies("residual")
    genres = block.delivered("genres").dictionary_encode(null_encoding="encode")
    movie_groups = genres.indices.to_numpy().astype(int)
    n_groups = len(genres.dictionary)
    counts = block["n"]
    parts = block["part"]
    ratings = block["rating"]
    n_users = len(block.user_ids)

    def select_cells(mask: np.ndarray) -> tuple[np.ndarray, ...]:
        user = block.user[mask].astype(int)
        movie = block.movie[mask].astype(int)
        return (
            user,
            movie,
            movie_groups[movie],
            counts[mask].astype(float),
            ratings[mask] - mu,
        )

    user, movie, group, n, centred = select_cells(parts < tested)
    user_counts = np.bincount(user, n, n_users)
    local_movie_counts = np.bincount(movie, n, len(movie_counts))
    user_sums = np.bincount(user, n * centred, n_users)
    group_sums = np.bincount(group, n * centred, n_groups)
    is_known = (movie_counts > 0)[block.movie] & (user_counts > 0)[block.user]
    test_user, test_movie, test_group, test_n, centred = select_cells(
        is_known & (parts == tested)
    )

    sums = np.empty((3, n_groups, len(steps)))
    for step_idx, (step, lam) in enumerate(steps):
        b_i = np.zeros(len(movie_counts))
        b_u = np.zeros(n_users)
        if step != "mean":
            b_i = movie_residuals / np.maximum(movie_counts + lam, 1)
        train_sums = group_sums - np.bincount(
            movie_groups, local_movie_counts * b_i, n_groups
        )
        if step == "user":
            explained = np.bincount(user, n * b_i.take(movie), n_users)
            b_u = (user_sums - explained) / np.maximum(user_counts + lam, 1)
            train_sums = train_sums - np.bincount(group, n * b_u.take(user), n_groups)
        residuals = centred - b_i[test_movie] - b_u[test_user]
        sums[:, :, step_idx] = train_sums, *(
            np.bincount(test_group, test_n * residuals**p, n_groups) for p in (1, 2)
        )
    sizes = np.bincount(group, n, n_groups), np.bincount(test_group, test_n, n_groups)
    columns = [
        genres.dictionary,
        *(size.astype(int) for size in sizes),
        *map(as_lists, sums),
    ]
    return pa.table(columns, ["genres", "n_train", "n", "fitted", "linear", "square"])

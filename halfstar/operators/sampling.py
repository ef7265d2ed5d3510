"""Reproducible samples of users and movies, and user-movie presence matrices."""

from __future__ import annotations

from collections.abc import Mapping, Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from halfstar.defaults import SEED
from halfstar.functions.hashing import seeded_digest
from halfstar.functions.numbers import sql_in, sql_long_array
from halfstar.operators.relational import aggregate


def sample_keys(df: DataFrame, key: str, k: int, seed: int = SEED) -> list[int]:
    """Uniformly sample ``k`` distinct values of ``key`` and return them in ascending order."""
    sampled_rows = (
        df.select(key).distinct().orderBy(seeded_digest(seed, key, key)).take(k)
    )
    return sorted(row[key] for row in sampled_rows)


def filter_by_keys(df: DataFrame, key: str, values: Sequence[int]) -> DataFrame:
    """Keep rows whose ``key`` is in ``values``; the predicate is pushed down to the file scan."""
    return df.filter(sql_in(key, values))


def get_most_rated_movies(ratings: DataFrame, k: int) -> list[int]:
    """Return the top ``k`` movie ids by descending row count, breaking ties by lowest id."""
    counts = ratings.groupBy("movie_id").count()
    return [row.movie_id for row in counts.orderBy(F.desc("count"), "movie_id").take(k)]


def pivot_movie_presence(
    ratings: DataFrame, movie_ids_by_name: Mapping[str, int | None]
) -> DataFrame:
    """Pivot to one row per user and one column per named movie: 1 if a row exists, else null."""
    pivot_exprs = (
        f"max(if({sql_in('movie_id', [] if movie_id is None else [movie_id])}, 1, NULL)) AS `{name}`"
        for name, movie_id in movie_ids_by_name.items()
    )
    return aggregate(ratings, ["user_id"], *pivot_exprs)


def presence_grid(
    ratings: DataFrame, n_users: int = 100, n_movies: int = 100, seed: int = SEED
) -> DataFrame:
    """Sample a submatrix of the rating matrix, returning one row per cell with a ``rated`` flag.

    Users are sampled first, then movies from among those they rated. ``user_slot`` and
    ``movie_slot`` are 1-based indices in id order.
    """
    user_ids = sample_keys(ratings, "user_id", n_users, seed)
    user_ratings = filter_by_keys(ratings, "user_id", user_ids)
    movie_ids = sample_keys(user_ratings, "movie_id", n_movies, seed)
    rated_movies_expr = (
        f"collect_set(if({sql_in('movie_id', movie_ids)}, movie_id, NULL)) AS seen"
    )
    cells = aggregate(user_ratings, ["user_id"], rated_movies_expr).selectExpr(
        "*", f"posexplode({sql_long_array(movie_ids)}) AS (place, movie_id)"
    )
    return cells.selectExpr(
        f"int(array_position({sql_long_array(user_ids)}, user_id)) AS user_slot",
        "place + 1 AS movie_slot",
        "user_id",
        "movie_id",
        "array_contains(seen, movie_id) AS rated",
    )


def pivot_presence_grid(grid: DataFrame, n_users: int = 100) -> DataFrame:
    """Pivot a :func:`presence_grid` to one row per movie and one column per user, for plotting."""
    pivot_exprs = (
        f"max(if(rated AND user_slot = {slot}, 1, NULL)) AS user_{slot}"
        for slot in range(1, n_users + 1)
    )
    return aggregate(grid, ["movie_slot", "movie_id"], *pivot_exprs)

"""Fit the movie, user and genre effects of the additive model.

Each effect is fitted once, in that order, on the residuals of the mean and the preceding effects.
A group's effect is the sum of its residuals divided by its size plus the regularization strength
``lam``. With ``lam`` 0 this is the plain mean; larger values shrink low-support effects towards
zero.

Every effect is a grouped sum, so it is aggregated map-side regardless of key skew. Multiple
``lam`` values can be fitted in the same three passes, with one column per value.
"""

from __future__ import annotations

from collections.abc import Sequence
from dataclasses import dataclass, replace

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from halfstar.defaults import LAMBDA
from halfstar.functions.numbers import sql_double
from halfstar.models.additive import EffectsModel
from halfstar.operators.lookup import (
    LookupTable,
    materialize_lookup,
    store_lookup_measured,
)
from halfstar.operators.relational import (
    aggregate,
    join_catalogue,
    filter_rated,
    with_genre_columns,
)
from halfstar.sources.scratch import materialize

# SQL templates that estimate a group's effect from its residuals. ``shrunk_mean`` divides by the
# group size a second time, which shrinks the effect of a large group almost to zero.
ESTIMATORS = {
    "shrunk_sum": "({total}) / ({n} + {lam})",
    "shrunk_mean": "({total}) / {n} / ({n} + {lam})",
}


def shrunk_effect_sql(
    total: str, lam: float, n: str = "n", estimator: str = "shrunk_sum"
) -> str:
    """Return SQL for the regularized effect of a group of ``n`` rows with residual sum ``total``."""
    if not lam >= 0:
        raise ValueError(
            f"the regularization strength must not be negative, but is {lam}"
        )
    if estimator not in ESTIMATORS:
        raise ValueError(
            f"unknown estimator {estimator!r}; choose from {sorted(ESTIMATORS)}"
        )
    return ESTIMATORS[estimator].format(total=total, n=n, lam=sql_double(lam))


def fit_group_effect(
    df: DataFrame,
    keys: Sequence[str],
    residual_sql: str,
    lam: float = 0.0,
    estimator: str = "shrunk_sum",
) -> DataFrame:
    """Group by ``keys`` and compute each group's size ``n`` and ``effect`` from ``residual_sql``."""
    count_sql = f"count({residual_sql})"
    effect_sql = shrunk_effect_sql(f"sum({residual_sql})", lam, count_sql, estimator)
    return aggregate(df, keys, f"{count_sql} AS n", f"{effect_sql} AS effect")


@dataclass(frozen=True)
class MovieTotals:
    """First-pass aggregates: the global mean, and each movie's count ``n`` and ``residual`` sum."""

    mu: float | None
    n_train: int
    movies: LookupTable

    def effects(self, lam: float, *columns: str) -> LookupTable:
        """Select ``columns`` followed by each movie's effect ``b_i`` for ``lam``."""
        return self.movies.select(
            *columns, f"{shrunk_effect_sql('residual', lam)} AS b_i"
        )

    def remove_from(self, df: DataFrame, lam: float, *columns: str) -> DataFrame:
        """Keep rows of known movies and add their ``residual`` after the mean and movie effect."""
        residual = F.expr(f"rating - {sql_double(self.mu)} - b_i")
        return self.effects(lam, *columns).attach(df).withColumn("residual", residual)

    def attach(
        self, df: DataFrame, how: str = "inner", genre_stats: DataFrame | None = None
    ) -> DataFrame:
        """Join each movie's genres, count and residual sum, which give ``b_i`` for any ``lam``.

        If ``genre_stats`` (one row per genre combination) is given, its columns are joined too.
        """
        movies = self.movies.select(
            "genres", "n AS movie_rows", "residual AS movie_residual"
        )
        if genre_stats is not None:
            movies = movies.with_table(with_genre_columns(movies.table, genre_stats))
        centred = df.selectExpr("*", f"rating - {sql_double(self.mu)} AS centred")
        return movies.attach(centred, how)

    @classmethod
    def user_effects(cls, joined: DataFrame, lambdas: Sequence[float]) -> DataFrame:
        """Compute each user's count ``n`` and an effect ``b_u_k`` for each ``lambdas[k]``."""
        effect_exprs = (
            f"{shrunk_effect_sql(f'sum({cls.error(lam)})', lam, 'count(*)')} AS b_u_{k}"
            for k, lam in enumerate(lambdas)
        )
        return aggregate(joined, ["user_id"], "count(*) AS n", *effect_exprs)

    @staticmethod
    def error(lam: float) -> str:
        """Return SQL for the residual after the mean and movie effect; requires :meth:`attach`."""
        return f"centred - {shrunk_effect_sql('movie_residual', lam, 'movie_rows')}"


def compute_movie_totals(
    train: DataFrame, catalogue: DataFrame | None = None, *extra_aggs: str
) -> MovieTotals:
    """Count and sum each movie's ratings, adding its ``genres`` and any extra SQL aggregates.

    Genres are joined after aggregation, once per movie, to avoid joining the ratings to the
    catalogue.
    """
    agg_exprs = ["count(*) AS n", "sum(rating) AS total", *extra_aggs]
    totals = aggregate(filter_rated(train), ["movie_id"], *agg_exprs)
    if catalogue is None:
        totals = totals.selectExpr("*", "CAST(NULL AS STRING) AS genres")
    else:
        totals = join_catalogue(totals, catalogue, "genres")
    movies, metrics = store_lookup_measured(
        totals, "movie_id", mu="sum(total) / sum(n)"
    )
    centred = movies.table.selectExpr(
        "*", f"total - n * {sql_double(metrics['mu'])} AS residual"
    )
    return MovieTotals(metrics["mu"], metrics["n_rows"], movies.with_table(centred))


@dataclass(frozen=True)
class EffectsGrid:
    """The model fitted over a grid of regularization strengths.

    For ``lambdas[k]``, ``users`` holds the effect ``b_u_k`` and ``genres`` holds the residual sum
    ``left_k``, from which either estimator can compute the genre effect.
    """

    lambdas: tuple[float, ...]
    totals: MovieTotals
    users: LookupTable
    genres: DataFrame | None

    def at(self, lam: float, genre_estimator: str = "shrunk_sum") -> EffectsModel:
        """Return the model for one of the fitted ``lambdas`` without another pass over the data."""
        k = self.lambdas.index(lam)
        b_g = f"{shrunk_effect_sql(f'left_{k}', lam, estimator=genre_estimator)} AS b_g"
        return EffectsModel(
            self.totals.mu,
            lam,
            self.totals.n_train,
            self.totals.effects(lam, "n", "genres"),
            self.users.select("n", f"b_u_{k} AS b_u"),
            None if self.genres is None else self.genres.selectExpr("genres", "n", b_g),
        )

    def attach(self, df: DataFrame, how: str = "inner") -> DataFrame:
        """Join the columns that :meth:`error` needs to ``df``, for all fitted ``lambdas``."""
        genres = (
            None
            if self.genres is None
            else self.genres.withColumnRenamed("n", "genre_rows")
        )
        joined = self.users.attach(self.totals.attach(df, how, genres), how)
        return joined.withColumnRenamed("n", "user_rows")

    def error(self, lam: float, genre_estimator: str | None = "shrunk_sum") -> str:
        """Return SQL for the rating minus the prediction; requires :meth:`attach`.

        Pass ``genre_estimator=None`` to omit the genre effect.
        """
        k = self.lambdas.index(lam)
        error_sql = f"{self.totals.error(lam)} - b_u_{k}"
        if self.genres is None or genre_estimator is None:
            return error_sql
        return f"{error_sql} - {shrunk_effect_sql(f'left_{k}', lam, 'genre_rows', genre_estimator)}"


def fit_user_effects(
    train: DataFrame, totals: MovieTotals, lambdas: Sequence[float]
) -> EffectsGrid:
    """Fit user effects for all ``lambdas`` (the second pass). The result has no genre effect."""
    by_user = totals.user_effects(totals.attach(filter_rated(train)), lambdas)
    return EffectsGrid(
        tuple(lambdas), totals, materialize_lookup(by_user, "user_id"), genres=None
    )


def fit_effects_grid(
    train: DataFrame, catalogue: DataFrame | None, lambdas: Sequence[float]
) -> EffectsGrid:
    """Fit the model for all ``lambdas``. The genre effect is omitted if ``catalogue`` is None."""
    grid = fit_user_effects(train, compute_movie_totals(train, catalogue), lambdas)
    if catalogue is None:
        return grid
    residual_sums = (
        f"sum({grid.error(lam)}) AS left_{k}" for k, lam in enumerate(lambdas)
    )
    by_genres = aggregate(
        grid.attach(filter_rated(train)), ["genres"], "count(*) AS n", *residual_sums
    )
    return replace(grid, genres=materialize(by_genres, "by-genres"))


def fit_effects(
    train: DataFrame,
    catalogue: DataFrame | None = None,
    lam: float = LAMBDA,
    genre_estimator: str = "shrunk_sum",
) -> EffectsModel:
    """Fit movie and user effects, and genre effects too if a ``catalogue`` is given."""
    return fit_effects_grid(train, catalogue, [lam]).at(lam, genre_estimator)

"""Iterative alternatives to the basic model's single sequential pass over the effects.

The ratings are materialized once in blocks partitioned by user. Each iteration sends every block
the effects of its movies and returns per-movie sums, without shuffling ratings or user effects.
"""

from __future__ import annotations

from collections.abc import Iterator
from functools import partial

from pyspark.sql import DataFrame

from halfstar.defaults import LAMBDA
from halfstar.functions import effect_kernels
from halfstar.functions.numbers import sql_double, sql_sum_squared_deviations
from halfstar.models.effects import (
    EffectsModel,
    shrunk_effect_sql,
    compute_movie_totals,
)
from halfstar.models.solver import Convergence, conjugate_gradient
from halfstar.operators.lookup import join_null_safe, keys_of, materialize_lookup
from halfstar.operators.relational import (
    USER_MOVIE_KEY,
    aggregate,
    filter_rated,
    sum_by_keys,
    union_all,
)
from halfstar.operators.user_blocks import with_row_weights, user_blocks
from halfstar.sources.scratch import materialize, release

_USERS_SCHEMA = "user_id bigint, n bigint, b_u double"
_MOMENTS_SCHEMA = """movie_id bigint, train_0 double, train_1 double, train_2 double,
    probe_0 double, probe_1 double, probe_2 double"""


def fit_jointly(
    train: DataFrame,
    lam: float = LAMBDA,
    tolerance: float = 0.001,
    max_iterations: int = 1_000,
) -> tuple[EffectsModel, Convergence]:
    """Fit movie and user effects jointly by ridge regression on the centred ratings.

    Given the movie effects, each user effect is a shrunk mean, so the users are eliminated and only
    the movie effects are solved for. The full system is diagonally dominant by a margin of ``lam``,
    so the maximum absolute residual divided by ``lam`` is a proven bound on every effect's error.
    """
    if not lam > 0:
        raise ValueError("a joint fit has no unique solution unless lam is positive")
    totals = compute_movie_totals(train)
    lam_sql = sql_double(lam)
    rated_df = filter_rated(train).select(*USER_MOVIE_KEY, "rating")
    initial_effects = totals.effects(lam, "n", "genres")
    users = keys_of(rated_df, "user_id")
    offset_sql = f"-({sql_double(totals.mu)} + b_i) AS value"

    with user_blocks(with_row_weights(rated_df, users), totals.n_train) as blocks:

        def apply_coupling(
            vector_df: DataFrame, with_ratings: bool = False
        ) -> DataFrame:
            kernel = partial(effect_kernels.pull_on_movies, lam, with_ratings)
            value_cols = ["n", "rating"] if with_ratings else ["n"]
            partial_sums_df = blocks.apply(
                kernel, vector_df, "movie_id bigint, coupled double", *value_cols
            )
            return sum_by_keys("movie_id")(partial_sums_df)

        # The unknowns are the corrections to the single-pass movie effects.
        rhs_df = apply_coupling(
            initial_effects.select(offset_sql).table, with_ratings=True
        )
        system_df = initial_effects.table.join(rhs_df, "movie_id").selectExpr(
            "movie_id", f"n + {lam_sql} AS diagonal", "coupled AS rhs"
        )
        solution_df, convergence = conjugate_gradient(
            materialize(system_df, "system"),
            "movie_id",
            apply_coupling,
            f"max(abs(r)) / {lam_sql}",
            tolerance,
            max_iterations,
        )
        corrected = initial_effects.with_table(
            initial_effects.table.join(solution_df, "movie_id")
        )
        movies_df = materialize(
            corrected.select("n", "b_i + x AS b_i", "genres").table, "by-movie_id"
        )
        refit_users = partial(effect_kernels.user_effects, lam)
        offsets_df = movies_df.selectExpr("movie_id", offset_sql)
        users = materialize_lookup(
            blocks.apply(refit_users, offsets_df, _USERS_SCHEMA, "n", "rating"),
            "user_id",
        )
    model = EffectsModel(
        totals.mu,
        lam,
        totals.n_train,
        initial_effects.with_table(movies_df),
        users,
        None,
    )
    return model, convergence


def run_backfitting(
    train: DataFrame,
    probe: DataFrame,
    catalogue: DataFrame,
    lam: float = LAMBDA,
    iterations: int = 10,
) -> DataFrame:
    """Backfit movie, user and genre effects and return the train and probe RMSE per iteration.

    Each iteration materializes one row per movie with, for ``train`` and ``probe``, the count, sum
    and sum of squares (``_0``, ``_1``, ``_2``) of the residuals after removing the mean and user
    effects. The next movie and genre effects, and both errors, are derived from these moments.
    """
    if iterations < 1:
        raise ValueError("at least one iteration is needed")
    totals = compute_movie_totals(train, catalogue)
    centred_sql = f"rating - {sql_double(totals.mu)} AS centred"
    train_df = filter_rated(train).selectExpr(
        *USER_MOVIE_KEY, centred_sql, "true AS trains"
    )
    combined_df = train_df.union(
        filter_rated(probe).selectExpr(*USER_MOVIE_KEY, centred_sql, "false AS trains")
    )
    refit_users = partial(effect_kernels.moments_by_movie, lam)
    b_i = f"{shrunk_effect_sql('train_1 - train_0 * b_g', lam, 'train_0')} AS b_i"
    b_g = f"{shrunk_effect_sql('sum(train_1 - train_0 * b_i)', lam, 'sum(train_0)')} AS b_g"

    movies_df = totals.effects(lam, "genres", "0D AS b_g").table
    history = []
    stale_dfs = []
    with user_blocks(
        with_row_weights(combined_df, keys_of(combined_df, "user_id")),
        combined_df.count(),
    ) as blocks:
        for iteration in range(1, iterations + 1):
            effects_df = movies_df.selectExpr("movie_id", "b_i + b_g AS appeal")
            partial_sums_df = blocks.apply(
                refit_users, effects_df, _MOMENTS_SCHEMA, "n", "centred", "trains"
            )
            state_df = sum_by_keys("movie_id")(partial_sums_df).join(
                movies_df.drop("b_g"), "movie_id"
            )
            state_df = materialize(state_df, "alternation")
            release(*stale_dfs)
            genres_df = materialize(
                aggregate(state_df, ["genres"], b_g, *_residual_moments_sql("b_i")),
                "by-genres",
            )
            history.append(genres_df.selectExpr("*", f"{iteration} AS round_no"))

            movies_df = join_null_safe(
                state_df, genres_df.select("genres", "b_g"), ["genres"], "left"
            )
            movies_df, stale_dfs = movies_df.selectExpr(
                "movie_id", "genres", b_i, "b_g"
            ), [state_df]
    return _compute_errors_by_iteration(union_all(history), iterations)


def _residual_moments_sql(effect: str) -> Iterator[str]:
    """Yield SQL for pooled counts, sums and sums of squares after removing each group's effect."""
    for split in ("train", "probe"):
        n, total, sum_squares = (f"{split}_{moment}" for moment in range(3))
        yield f"sum({n}) AS {n}"
        yield f"sum({total} - {n} * {effect}) AS {total}"
        yield f"sum({sql_sum_squared_deviations(effect, n, total, sum_squares)}) AS {sum_squares}"


def _compute_errors_by_iteration(
    genre_moments_df: DataFrame, iterations: int
) -> DataFrame:
    iterations_df = genre_moments_df.sparkSession.range(1, iterations + 1).selectExpr(
        "int(id) AS round_no"
    )
    return aggregate(
        genre_moments_df.unionByName(iterations_df, allowMissingColumns=True),
        ["round_no"],
        *_residual_moments_sql("b_g"),
    ).selectExpr(
        "round_no",
        "sqrt(try_divide(abs(train_2), train_0)) AS train_rmse",
        "sqrt(try_divide(abs(probe_2), probe_0)) AS probe_rmse",
    )

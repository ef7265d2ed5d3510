"""Models of individual genres, as opposed to the base model's genre combinations."""

from __future__ import annotations

from pyspark.sql import DataFrame

from halfstar.defaults import LAMBDA
from halfstar.functions.numbers import sql_double
from halfstar.functions.text import single_genres
from halfstar.models.effects import (
    fit_user_effects,
    fit_group_effect,
    compute_movie_totals,
)
from halfstar.models.solver import conjugate_gradient
from halfstar.operators.relational import aggregate, explode_genres, filter_rated
from halfstar.sources.scratch import keeps_only_result, materialize


def compute_genre_affinities(
    train: DataFrame, catalogue: DataFrame, lam: float = LAMBDA
) -> DataFrame:
    """Compute each user's regularized mean residual per genre, after movie and user effects."""
    model = fit_user_effects(train, compute_movie_totals(train, catalogue), [lam]).at(
        lam
    )
    movies = model.movies.with_table(
        model.movies.table.withColumn("genres", single_genres())
    )
    residual_sql = f"rating - {sql_double(model.mu)} - b_i AS rest"
    residuals = movies.attach(filter_rated(train)).selectExpr(
        "user_id", "genres", residual_sql
    )
    # Co-locate rows by user first: when partitioned by movie, nearly every (user, genre) pair is
    # unique within its partition, so map-side aggregation would barely reduce the data.
    by_user = model.users.select("b_u").attach(
        model.users.gather(residuals, model.n_train)
    )
    exploded = by_user.selectExpr(
        "user_id", "explode(genres) AS genre", "rest - b_u AS rest"
    )
    affinities = fit_group_effect(exploded, ["user_id", "genre"], "rest", lam)
    return affinities.withColumnRenamed("effect", "affinity")


@keeps_only_result
def fit_genre_weights(
    train: DataFrame,
    catalogue: DataFrame,
    lam: float = LAMBDA,
    tolerance: float = 0.001,
) -> DataFrame:
    """Fit one ``weight`` per genre by ridge regression of centred ratings on genre indicators.

    Ratings with the same genre combination have the same features, so the regression runs on one
    weighted row per combination. Every weight is within ``tolerance`` of the exact solution.
    """
    if not lam > 0:
        raise ValueError("genre weights have no unique solution unless lam is positive")
    agg_exprs = "sum(n) AS n", "sum(residual) AS residual"
    combinations = aggregate(
        compute_movie_totals(train, catalogue).movies.table, ["genres"], *agg_exprs
    )
    memberships = materialize(explode_genres(combinations), "genre-memberships")
    genre_totals = aggregate(memberships, ["genre"], *agg_exprs)

    def multiply_off_diagonal(vector: DataFrame) -> DataFrame:
        other_genres_sql = "sum(value) OVER (PARTITION BY genres) - value AS others"
        contributions = memberships.join(vector, "genre").selectExpr(
            "genre", "n", other_genres_sql
        )
        return aggregate(contributions, ["genre"], "sum(n * others) AS coupled")

    lam_sql = sql_double(lam)
    system = genre_totals.selectExpr(
        "genre", "n", f"n + {lam_sql} AS diagonal", "residual AS rhs"
    )
    # Every eigenvalue of the system is at least lam, so the residual norm / lam bounds the error.
    solution, convergence = conjugate_gradient(
        system,
        "genre",
        multiply_off_diagonal,
        f"sqrt(sum(r * r)) / {lam_sql}",
        tolerance,
        max_iterations=1_000,
    )
    convergence.require()
    return solution.selectExpr("genre", "n", "x AS weight")

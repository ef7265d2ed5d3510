"""Evaluation metrics and error analysis for rating predictions.

Unless stated otherwise, ``scored`` is the output of :meth:`EffectsModel.score`.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from halfstar.defaults import SEED, RATING_SCALE
from halfstar.functions import kernels
from halfstar.functions.numbers import (
    round_for_ordering,
    rmse,
    sql_double,
    squared_error,
)
from halfstar.models.additive import EffectsModel
from halfstar.models.effects import ESTIMATORS, EffectsGrid
from halfstar.operators.ordering import with_sorted_row_number, top_k, top_k_per_group
from halfstar.operators.relational import (
    USER_MOVIE_KEY,
    aggregate,
    join_catalogue,
    join_null_safe,
    explode_genres,
    filter_rated,
    cross_join_summaries,
)
from halfstar.sources.scratch import materialize, materialize_measured


def summarize_errors(predictions: DataFrame, pred: str = "pred") -> DataFrame:
    """Return one row of ``n_scored``, ``n_skipped`` (missing rating or prediction) and ``rmse``."""
    return predictions.select(squared_error(pred).alias("error")).selectExpr(
        "count(error) AS n_scored",
        "count(*) - count(error) AS n_skipped",
        "sqrt(avg(error)) AS rmse",
    )


def evaluate_genre_estimators(
    grid: EffectsGrid, lam: float, probe: DataFrame
) -> DataFrame:
    """Compute the :func:`summarize_errors` metrics for each genre effect ``estimator``.

    The ``none`` row is the baseline without a genre effect.
    """
    error_exprs = {"none": grid.error(lam, None)} | {
        name: grid.error(lam, name) for name in ESTIMATORS
    }
    structs_sql = ", ".join(
        f"""struct('{name}' AS estimator, count({error}) AS n_scored,
                   count(*) - count({error}) AS n_skipped, sqrt(avg(pow({error}, 2))) AS rmse)"""
        for name, error in error_exprs.items()
    )
    summaries = grid.attach(probe, "left").selectExpr(
        f"array({structs_sql}) AS summaries"
    )
    return summaries.selectExpr("inline(summaries)")


def evaluate_by_cold_start(
    model: EffectsModel, probe: DataFrame, catalogue: DataFrame
) -> DataFrame:
    """Compute the RMSE of the model and of a mean-only baseline per cold-start ``segment``.

    Segments separate known from new users and movies. Effects that were never fitted default to
    zero, so a new movie still gets its genre effect.
    """
    if model.genres is None:
        raise ValueError("the fallback for new movies needs a model with genre effects")
    genres = model.genres.select("genres", "b_g")
    null_genre_effect = next(
        (row.b_g for row in genres.filter("genres IS NULL").collect()), None
    )
    movies = model.movies.table.select("movie_id", "b_i").join(
        catalogue, "movie_id", "full"
    )
    movies = join_null_safe(movies, genres, ["genres"], "left")
    movies = materialize(
        movies.selectExpr("movie_id", "b_i", "coalesce(b_g, 0) AS b_g"), "movies"
    )
    joined = model.movies.with_table(movies).attach(filter_rated(probe), "left")
    joined = model.users.select("b_u").attach(joined, "left")
    b_g = f"coalesce(b_g, {sql_double(null_genre_effect)}, 0)"
    segment_sql = """CASE WHEN b_i IS NULL AND b_u IS NULL THEN 'both_new'
                      WHEN b_i IS NULL THEN 'new_movie'
                      WHEN b_u IS NULL THEN 'new_user'
                      ELSE 'known' END AS segment"""
    mu = sql_double(model.mu)
    return joined.groupBy(F.expr(segment_sql)).agg(
        F.expr("count(*) AS n"),
        rmse(f"{mu} + coalesce(b_i, 0) + coalesce(b_u, 0) + {b_g}").alias("rmse"),
        rmse(mu).alias("rmse_mean_only"),
    )


def evaluate_by_support(grid: EffectsGrid, lam: float, probe: DataFrame) -> DataFrame:
    """Compare unregularized and ``lam``-regularized RMSE by movie support and by user support.

    ``support`` is the number of training rows, rounded down to a power of two.
    """
    sides_sql = "explode(map('movie', movie_rows, 'user', user_rows)) AS (side, n_rows)"
    return aggregate(
        grid.attach(filter_rated(probe)).selectExpr("*", sides_sql),
        ["side", F.expr("shiftleft(1L, length(bin(n_rows)) - 1) AS support")],
        "count(*) AS n",
        f"sqrt(avg(pow({grid.error(0.0)}, 2))) AS rmse_plain",
        f"sqrt(avg(pow({grid.error(lam)}, 2))) AS rmse_regularized",
    )


def evaluate_by_genre(scored: DataFrame, catalogue: DataFrame) -> DataFrame:
    """Compute mean prediction, mean rating and RMSE per genre; a row counts in all its genres."""
    by_movie = aggregate(
        scored,
        ["movie_id"],
        "count(*) AS n",
        "sum(pred) AS predicted",
        "sum(rating) AS given",
        "sum(pow(pred - rating, 2)) AS sse",
    )
    return aggregate(
        explode_genres(join_catalogue(by_movie, catalogue, "genres")),
        ["genre"],
        "sum(n) AS n",
        "sum(predicted) / sum(n) AS mean_pred",
        "sum(given) / sum(n) AS mean_rating",
        "sqrt(sum(sse) / sum(n)) AS rmse",
    )


def evaluate_by_decile(scored: DataFrame) -> DataFrame:
    """Compare predicted and actual ratings by exact prediction decile (1 is the lowest)."""
    predictions, metrics = materialize_measured(
        scored.select(
            round_for_ordering("pred").alias("level"), *USER_MOVIE_KEY, "rating", "pred"
        ),
        "scored",
        n_rows="greatest(count(*), 1)",
    )
    return aggregate(
        with_sorted_row_number(
            predictions, ["level", *USER_MOVIE_KEY, "rating"], "position"
        ),
        [F.expr(f"int(1 + 10 * (position - 1) div {metrics['n_rows']}) AS decile")],
        "count(*) AS n",
        "min(pred) AS min_pred",
        "max(pred) AS max_pred",
        "avg(pred) AS mean_pred",
        "avg(rating) AS mean_rating",
        f"count_if(pred NOT BETWEEN {RATING_SCALE[0]} AND {RATING_SCALE[-1]}) AS n_off_scale",
    )


def get_largest_errors(
    scored: DataFrame, catalogue: DataFrame, k: int = 100
) -> DataFrame:
    """Return the ``k`` rows with the largest absolute error, with their training row counts."""
    sort_keys = [
        round_for_ordering("abs(rating - pred)").desc(),
        *USER_MOVIE_KEY,
        "rating",
    ]
    top_errors = join_catalogue(top_k(scored, sort_keys, k), catalogue, "title")
    return top_errors.select(
        "rank", *USER_MOVIE_KEY, "title", "rating", "pred", "movie_rows", "user_rows"
    )


def compute_ndcg(scored: DataFrame, k: int = 5) -> DataFrame:
    """Compute DCG and NDCG at ``k`` for each user with at least two rows.

    A row's gain is its rating, floored at zero. ``ndcg`` is normalized by the ideal DCG and is null
    if that is zero.
    """
    predictions = materialize(
        scored.select(
            *USER_MOVIE_KEY, "rating", round_for_ordering("pred").alias("level")
        ),
        "scored",
    )
    gain_sql = "greatest(rating, 0) / log2(rank + 1)"
    predicted_top_k = top_k_per_group(
        predictions, "user_id", [F.desc("level"), "movie_id", "rating"], k
    )
    ideal_top_k = top_k_per_group(predictions, "user_id", [F.desc("rating")], k)
    contributions = (
        predictions.selectExpr("user_id", "1L AS n", "0D AS dcg", "0D AS best")
        .union(predicted_top_k.selectExpr("user_id", "0L", gain_sql, "0D"))
        .union(ideal_top_k.selectExpr("user_id", "0L", "0D", gain_sql))
    )
    agg_exprs = (
        "sum(n) AS n",
        "sum(dcg) AS dcg",
        "try_divide(sum(dcg), sum(best)) AS ndcg",
    )
    return aggregate(contributions, ["user_id"], *agg_exprs).filter("n >= 2")


def bootstrap_rmse_interval(
    scored: DataFrame,
    confidence: float = 0.95,
    n_resamples: int = 2_000,
    seed: int = SEED,
) -> DataFrame:
    """Compute the RMSE with a user-level cluster bootstrap confidence interval, ``lo`` to ``hi``.

    Each resample draws ``n_users`` users with replacement, each with all their rows. The work is
    distributed over groups of users, on the order of the cube root of ``n_users``, with the draws
    allocated to the groups multinomially.
    """
    user_errors, metrics = materialize_measured(
        aggregate(
            scored, ["user_id"], "count(*) AS n", "sum(pow(pred - rating, 2)) AS sse"
        ),
        "user-errors",
        n_users="count(*)",
    )
    depth = 2 + metrics["n_users"].bit_length() // 3
    numbered = with_sorted_row_number(user_errors, ["user_id"], "position")
    groups = numbered.withColumn(
        "group", F.expr(f"(position - 1) % {1 << depth}")
    ).groupBy("group")
    resample_fn = kernels.make_user_resampler(
        metrics["n_users"], depth, n_resamples, seed
    )
    partial_sums = groups.applyInArrow(
        resample_fn, "resample int, n bigint, sse double"
    )
    interval = aggregate(
        partial_sums, ["resample"], "sqrt(sum(sse) / sum(n)) AS rmse"
    ).selectExpr(
        f"percentile(rmse, {sql_double((1 - confidence) / 2)}) AS lo",
        f"percentile(rmse, {sql_double((1 + confidence) / 2)}) AS hi",
    )
    observed = user_errors.selectExpr(
        "coalesce(sum(n), 0) AS n_scored",
        "count(*) AS n_users",
        "sqrt(sum(sse) / sum(n)) AS rmse",
    )
    return cross_join_summaries(observed, interval)

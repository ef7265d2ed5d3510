"""Hyperparameter tuning for the regularization strengths."""

from __future__ import annotations

from collections.abc import Callable, Iterable, Iterator, Sequence
from contextlib import contextmanager
from dataclasses import dataclass
from functools import partial
from itertools import batched, chain
from math import sqrt

from pyspark.sql import DataFrame, Row, SparkSession, Window
from pyspark.sql import functions as F

from halfstar.defaults import LAMBDA_GRID, SEED
from halfstar.functions import effect_kernels
from halfstar.functions.hashing import user_movie_fold
from halfstar.functions.numbers import (
    round_for_ordering,
    sql_double,
    sql_double_array,
    sql_sum_squared_deviations,
)
from halfstar.models.effects import MovieTotals, shrunk_effect_sql, compute_movie_totals
from halfstar.operators.lookup import LookupTable, keys_of, store_lookup_measured
from halfstar.operators.relational import (
    USER_MOVIE_KEY,
    aggregate,
    join_catalogue,
    filter_rated,
    union_all,
    repartition_if_small,
)
from halfstar.operators.user_blocks import with_row_weights, user_blocks
from halfstar.session import run_in_parallel
from halfstar.sources.scratch import materialize, scratch_scope
from halfstar.sources.tables import small_table

# Spark disables whole-stage codegen above 100 columns, so larger grids are fitted in batches.
MAX_GRID_COLUMNS = 46

_MOMENTS_SCHEMA = """genres string, n_train bigint, n bigint,
    fitted array<double>, linear array<double>, square array<double>"""


def mark_best(curve: DataFrame, *param_cols: str) -> DataFrame:
    """Flag the grid point with the lowest ``rmse``, breaking ties by the smallest parameters.

    The curve is flat near its minimum, so errors are compared to 12 decimals.
    """
    window = Window.orderBy(
        round_for_ordering("rmse", 12).asc_nulls_last(), *param_cols
    )
    return curve.withColumn(
        "is_best", (F.row_number().over(window) == 1) & F.isnotnull("rmse")
    )


def get_best_lambda(curve: DataFrame) -> float | None:
    """Return the lambda flagged as best, or None if no rows could be scored."""
    return next((row.lam for row in curve.filter("is_best").collect()), None)


@dataclass(frozen=True)
class Trial:
    """Test errors of the full model and its intermediate steps across several lambdas.

    ``errors`` holds rows of ``step``, ``lam``, ``n_scored`` and ``sse``. A step is named after the
    last term included: ``mean``, ``movie`` (both only at lambda 0), ``user``, or a genre estimator.
    """

    lambdas: tuple[float, ...]
    errors: list[Row]
    mu: float | None = None
    n_train: int = 0

    def error(self, step: str, lam: float) -> tuple[int, float | None]:
        """Return the number of scored rows and their RMSE."""
        matches = [row for row in self.errors if (row.step, row.lam) == (step, lam)]
        n_scored = sum(row.n_scored for row in matches)
        return n_scored, (
            sqrt(abs(sum(row.sse for row in matches)) / n_scored) if n_scored else None
        )

    def curve(self, spark: SparkSession) -> DataFrame:
        """Return ``n_scored``, ``rmse`` and ``is_best`` per ``lam`` for the three-effect model."""
        points = [(lam, *self.error("shrunk_sum", lam)) for lam in self.lambdas]
        curve_df = small_table(
            spark, points, "lam double, n_scored bigint, rmse double"
        )
        return mark_best(curve_df.coalesce(1), "lam")


def sweep(
    train: DataFrame,
    test: DataFrame,
    catalogue: DataFrame,
    lambdas: Sequence[float] = LAMBDA_GRID,
) -> DataFrame:
    """Refit the three-effect model per ``lam`` and return its scored row count and test ``rmse``."""
    return run_trial(train, test, catalogue, lambdas).curve(train.sparkSession)


@scratch_scope()
def run_trial(
    train: DataFrame, test: DataFrame, catalogue: DataFrame, lambdas: Sequence[float]
) -> Trial:
    """Fit and evaluate at every lambda, and without regularization, using one shuffle by user."""
    with trials([train, test], catalogue) as evaluate:
        return evaluate(1, lambdas)


@contextmanager
def trials(
    parts: Sequence[DataFrame], catalogue: DataFrame
) -> Iterator[Callable[[int, Sequence[float]], Trial]]:
    """Partition the rating splits into user blocks once and yield a function that runs trials.

    The function takes the index of the test split and the lambdas. It trains on earlier splits and
    ignores later ones. Each trial shuffles only per-movie and per-genre-combination totals.
    """
    rows = union_all(
        filter_rated(part).selectExpr(
            *USER_MOVIE_KEY, "double(rating) AS rating", f"{i}Y AS part"
        )
        for i, part in enumerate(parts)
    )
    agg_exprs, metric_exprs = ["count(*) AS n"], {}
    for i in range(1, len(parts)):
        agg_exprs += (
            f"count_if(part < {i}) AS n_{i}",
            f"sum(if(part < {i}, rating, 0)) AS total_{i}",
        )
        metric_exprs[f"mu_{i}"] = f"try_divide(sum(total_{i}), sum(n_{i}))"
        metric_exprs[f"n_train_{i}"] = f"nvl(sum(n_{i}), 0)"
    by_movie = join_catalogue(
        aggregate(rows, ["movie_id"], *agg_exprs), catalogue, "genres"
    )
    (movies, metrics), users = run_in_parallel(
        rows.sparkSession,
        partial(store_lookup_measured, by_movie, "movie_id", **metric_exprs),
        partial(keys_of, rows, "user_id"),
    )

    def evaluate(test_index: int, lambdas: Sequence[float]) -> Trial:
        grid = _to_lambda_grid(lambdas)
        mu = metrics[f"mu_{test_index}"]
        errors = []
        residual = f"total_{test_index} - n_{test_index} * {sql_double(mu)} AS residual"
        totals = movies.select("genres", f"n_{test_index} AS n", residual).table
        steps = [
            ("mean", 0.0),
            ("movie", 0.0),
            *(("user", lam) for lam in _to_lambda_grid([0, *grid])),
        ]
        for batch in batched(steps if mu is not None else [], MAX_GRID_COLUMNS):
            kernel = partial(effect_kernels.trial_moments, mu, test_index, batch)
            moments = blocks.apply(
                kernel, totals, _MOMENTS_SCHEMA, "n", "part", "rating"
            )
            errors += _compute_trial_errors(_pool_moments(moments, batch)).collect()
        return Trial(grid, errors, mu, metrics[f"n_train_{test_index}"])

    with user_blocks(with_row_weights(rows, users), metrics["n_rows"]) as blocks:
        yield evaluate


@scratch_scope()
def cross_validate(
    ratings: DataFrame,
    catalogue: DataFrame,
    lambdas: Sequence[float] = LAMBDA_GRID,
    folds: int = 5,
    seed: int = SEED,
) -> DataFrame:
    """Like :func:`sweep`, but score each fold with a model trained on the other folds.

    Duplicate user-movie pairs share a fold, so they cannot leak from training into the test set.
    All folds reuse one DataFrame partitioned by user, with out-of-fold movie totals on each row.
    """
    if folds < 2:
        raise ValueError("cross-validation needs at least two folds")
    spark = ratings.sparkSession
    grid = _to_lambda_grid(lambdas)
    folds_df = repartition_if_small(
        filter_rated(ratings).select(*USER_MOVIE_KEY, "rating")
    )
    folds_df = materialize(
        folds_df.withColumn("fold", user_movie_fold(folds, seed)), "folds"
    )
    out_of_fold = {f"n_{fold}": f"count_if(fold != {fold})" for fold in range(folds)}
    out_of_fold |= {
        f"total_{fold}": f"sum(if(fold != {fold}, rating, 0))" for fold in range(folds)
    }
    agg_exprs = (f"{expr} AS {name}" for name, expr in out_of_fold.items())
    by_movie = aggregate(folds_df, ["movie_id"], "count(*) AS n", *agg_exprs)
    means = {
        f"mu_{fold}": f"try_divide(sum(total_{fold}), sum(n_{fold}))"
        for fold in range(folds)
    }
    movies, metrics = store_lookup_measured(
        join_catalogue(by_movie, catalogue, "genres"), "movie_id", **means
    )
    users = keys_of(folds_df, "user_id")
    joined = movies.select("genres", *out_of_fold).attach(folds_df)

    with users.partitioned(joined.drop("movie_id")) as rows:

        def score_fold(fold: int) -> list[Row]:
            mu = sql_double(metrics[f"mu_{fold}"])
            fold_rows = rows.filter(f"n_{fold} > 0").selectExpr(
                "*",
                f"fold != {fold} AS trains",
                f"rating - {mu} AS centred",
                f"n_{fold} AS movie_rows",
                f"total_{fold} - n_{fold} * {mu} AS movie_residual",
            )
            return _compute_squared_errors(fold_rows, users, grid)

        scores = run_in_parallel(
            spark, *(partial(score_fold, fold) for fold in range(folds))
        )
    return Trial(grid, list(chain(*scores))).curve(spark)


def _to_lambda_grid(lambdas: Iterable[float]) -> tuple[float, ...]:
    grid = tuple(sorted(set(map(float, lambdas))))
    if invalid := [lam for lam in grid if not lam >= 0]:
        raise ValueError(
            f"the regularization strength must not be negative, but is {invalid[0]}"
        )
    return grid


def _pool_moments(moments: DataFrame, steps: Sequence[tuple[str, float]]) -> DataFrame:
    """Aggregate all blocks into both genre effects and test moments per step, lambda and ``genres``."""
    step_names = ", ".join(f"'{step}'" for step, _ in steps)
    arrays = f"array({step_names}), {sql_double_array(lam for _, lam in steps)}, fitted, linear, square"
    by_step = f"inline(arrays_zip({arrays})) AS (step, lam, fitted, linear, square)"
    return aggregate(
        moments.selectExpr("genres", "n_train", "n", by_step),
        ["step", "lam", "genres"],
        "try_divide(sum(fitted), sum(n_train) + lam) AS shrunk_sum",
        "try_divide(sum(fitted), sum(n_train) * (sum(n_train) + lam)) AS shrunk_mean",
        *(f"sum({name}) AS {name}" for name in ("n", "linear", "square")),
    )


def _compute_squared_errors(
    rows: DataFrame, users: LookupTable, grid: Sequence[float]
) -> list[Row]:
    """Compute the errors of a :class:`Trial` from rows partitioned by user.

    Only narrow rows are shuffled. The per-lambda columns exist only within tasks, which fit the
    user effects, join them back locally, and sum the residuals per genre combination.
    """
    residuals = {("mean", 0.0): "centred", ("movie", 0.0): MovieTotals.error(0.0)}
    errors = []
    for batch in batched(_to_lambda_grid([0.0, *grid]), MAX_GRID_COLUMNS):
        fitted = users.with_table(
            MovieTotals.user_effects(rows.filter("trains"), batch)
        ).attach(rows)
        for k, lam in enumerate(batch):
            residuals["user", lam] = f"{MovieTotals.error(lam)} - b_u_{k}"
        errors += _sum_squared_errors_by_step(fitted, residuals).collect()
        residuals = {}
    return errors


def _sum_squared_errors_by_step(
    rows: DataFrame, residuals: dict[tuple[str, float], str]
) -> DataFrame:
    """Sum squared test residuals per step; step ``user`` is also scored with each genre effect."""
    sum_structs = ", ".join(
        f"struct('{step}' AS step, {sql_double(lam)} AS lam,"
        f" sum({residual}) AS linear, sum(({residual}) * ({residual})) AS square)"
        for (step, lam), residual in residuals.items()
    )
    moments = aggregate(
        rows, ["genres", "trains"], "count(*) AS n", f"array({sum_structs}) AS sums"
    )
    genre_stats = aggregate(
        moments.selectExpr("genres", "trains", "n", "inline(sums)"),
        ["step", "lam", "genres"],
        "sum(linear / (n + lam)) FILTER (WHERE trains) AS shrunk_sum",
        "sum(linear / n / (n + lam)) FILTER (WHERE trains) AS shrunk_mean",
        *(
            f"sum({name}) FILTER (WHERE NOT trains) AS {name}"
            for name in ("n", "linear", "square")
        ),
    )
    return _compute_trial_errors(genre_stats)


def _compute_trial_errors(genre_stats: DataFrame) -> DataFrame:
    """Compute :class:`Trial` errors from each genre combination's effects and test moments."""
    genre_effects = (
        "map(step, 0D, 'shrunk_sum', shrunk_sum, 'shrunk_mean', shrunk_mean)"
    )
    step_effects = (
        f"explode(if(step = 'user', {genre_effects}, map(step, 0D))) AS (step, b_g)"
    )
    steps = genre_stats.filter("n > 0").selectExpr(
        "lam", "n", "linear", "square", step_effects
    )
    sse = f"sum({sql_sum_squared_deviations('b_g', 'n', 'linear', 'square')}) AS sse"
    return aggregate(steps, ["step", "lam"], "sum(n) AS n_scored", sse)


def grid_search_lambdas(
    train: DataFrame,
    test: DataFrame,
    movie_lambdas: Sequence[float],
    user_lambdas: Sequence[float],
) -> DataFrame:
    """Return the test RMSE of movie and user effects for each ``lam_movie`` and ``lam_user`` pair.

    Ratings are aggregated per user for each movie lambda only; the user lambdas are then evaluated
    on those aggregates.
    """
    totals = compute_movie_totals(train)
    residuals = dict(enumerate(map(totals.error, movie_lambdas)))
    train_stats = aggregate(
        totals.attach(filter_rated(train)),
        ["user_id"],
        "count(*) AS n",
        *(f"sum({residual}) AS fitted_{k}" for k, residual in residuals.items()),
    )
    test_stats = aggregate(
        totals.attach(filter_rated(test)),
        ["user_id"],
        "count(*) AS m",
        *(f"sum({residual}) AS linear_{k}" for k, residual in residuals.items()),
        *(
            f"sum(pow({residual}, 2)) AS square_{k}"
            for k, residual in residuals.items()
        ),
    )
    movie_lambda_structs = ", ".join(
        f"struct({sql_double(lam)} AS lam_movie,"
        f" fitted_{k} AS fitted, linear_{k} AS linear, square_{k} AS square)"
        for k, lam in enumerate(movie_lambdas)
    )
    user_stats = train_stats.join(test_stats, "user_id").selectExpr(
        "n", "m", f"inline(array({movie_lambda_structs}))"
    )
    # Keeps every grid point in the result even when no row can be scored.
    grid = train.sparkSession.sql(
        f"SELECT explode({sql_double_array(movie_lambdas)}) AS lam_movie"
    )
    user_effects = [shrunk_effect_sql("fitted", lam) for lam in user_lambdas]
    user_lambda_structs = ", ".join(
        f"struct({sql_double(lam)} AS lam_user,"
        f" sqrt(abs(sum({sql_sum_squared_deviations(b_u, 'm', 'linear', 'square')})) / sum(m)) AS rmse)"
        for lam, b_u in zip(user_lambdas, user_effects, strict=True)
    )
    errors = aggregate(
        user_stats.unionByName(grid, allowMissingColumns=True),
        ["lam_movie"],
        f"array({user_lambda_structs}) AS points",
    )
    return mark_best(
        errors.selectExpr("lam_movie", "inline(points)"), "lam_movie", "lam_user"
    )

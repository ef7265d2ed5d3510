"""Temporal effects on top of the movie and user effects, and yearly backtesting."""

from __future__ import annotations

from collections.abc import Sequence
from functools import partial
from itertools import batched
from typing import NamedTuple

from pyspark.sql import DataFrame

from halfstar.defaults import LAMBDA
from halfstar.functions import effect_kernels
from halfstar.functions.dates import SECONDS_PER_DAY, epoch_day, utc_year
from halfstar.functions.numbers import (
    sql_double,
    sql_long_array,
    sql_sum_squared_deviations,
)
from halfstar.models.effects import (
    fit_group_effect,
    shrunk_effect_sql,
    compute_movie_totals,
)
from halfstar.operators.lookup import keys_of, materialize_lookup
from halfstar.operators.relational import (
    USER_MOVIE_KEY,
    aggregate,
    filter_rated,
    filter_rated_and_dated,
    union_all,
)
from halfstar.operators.user_blocks import UserBlocks, with_row_weights, user_blocks
from halfstar.sources.scratch import materialize
from halfstar.sources.tables import small_table

# The age of a movie or user is measured in 30-day periods since its first rating.
AGE_PERIOD_SECONDS = 30 * SECONDS_PER_DAY
# Maximum years backtested per batch; each year adds two columns to the aggregation.
MAX_BACKTEST_YEARS = 40

# Maps each time feature to the SQL expression that assigns a row to a period.
_TIME_FEATURES = {
    "none": "bigint(NULL)",
    "rating_year": "bigint(rating_year)",
    "movie_age": f"floor((rated_ts - movie_start) / {AGE_PERIOD_SECONDS})",
    "user_age": f"floor((rated_ts - user_start) / {AGE_PERIOD_SECONDS})",
}
_BACKTEST_SCHEMA = (
    "rating_year int, n_train bigint, n_scored bigint, n_cold bigint, rmse double"
)


def compare_time_effects(
    train: DataFrame, probe: DataFrame, lam: float = LAMBDA
) -> DataFrame:
    """Return the probe RMSE with a third effect per time ``feature``, plus a ``none`` baseline.

    The features are rating year, movie age and user age. Rows without a timestamp, or in a period
    with no training rows, get no time effect.
    """
    totals = compute_movie_totals(train, None, "min(rated_ts) AS movie_start")
    user_effects_df = aggregate(
        totals.remove_from(filter_rated(train), lam),
        ["user_id"],
        "count(*) AS n",
        f"{shrunk_effect_sql('sum(residual)', lam, 'count(*)')} AS b_u",
        "min(rated_ts) AS user_start",
    )
    user_lookup = materialize_lookup(user_effects_df, "user_id").select(
        "b_u", "user_start"
    )
    stack_args = ", ".join(
        f"'{name}', {period_sql}" for name, period_sql in _TIME_FEATURES.items()
    )

    def unpivot_time_features(rows: DataFrame) -> DataFrame:
        enriched_df = user_lookup.attach(
            totals.remove_from(filter_rated(rows), lam, "movie_start")
        )
        return enriched_df.withColumn("rating_year", utc_year()).selectExpr(
            "residual - b_u AS rest",
            f"stack({len(_TIME_FEATURES)}, {stack_args}) AS (feature, period)",
        )

    # Pre-aggregate the probe by period to avoid a skewed join: one period can hold most rows.
    keys = ["feature", "period"]
    effects_df = fit_group_effect(
        unpivot_time_features(train).filter("period IS NOT NULL"), keys, "rest", lam
    )
    moment_exprs = "count(*) AS m", "sum(rest) AS linear", "sum(rest * rest) AS square"
    periods_df = aggregate(unpivot_time_features(probe), keys, *moment_exprs).join(
        effects_df, keys, "left"
    )
    sse = f"sum({sql_sum_squared_deviations('coalesce(effect, 0)', 'm', 'linear', 'square')})"
    features_df = small_table(train.sparkSession, zip(_TIME_FEATURES), "feature string")
    return aggregate(
        periods_df.unionByName(features_df, allowMissingColumns=True),
        ["feature"],
        "coalesce(sum(m), 0) AS n_scored",
        f"sqrt(abs({sse}) / sum(m)) AS rmse",
    )


def fit_frequency_effects(ratings: DataFrame, lam: float = LAMBDA) -> DataFrame:
    """Fit an ``effect`` per ``frequency`` (user ratings per UTC day), after movie and user effects.

    The user effect is computed with a window over one row per user and day, so each window
    partition is bounded by the number of calendar days.
    """
    rated_df = filter_rated_and_dated(ratings)
    user_days_df = aggregate(
        compute_movie_totals(rated_df).remove_from(rated_df, lam),
        ["user_id", epoch_day()],
        "count(*) AS frequency",
        "sum(residual) AS residual",
    )
    user_window = "OVER (PARTITION BY user_id)"
    b_u = shrunk_effect_sql(
        f"sum(residual) {user_window}", lam, f"sum(frequency) {user_window}"
    )
    return aggregate(
        user_days_df.selectExpr("frequency", f"residual - frequency * {b_u} AS rest"),
        ["frequency"],
        "count(*) AS n_user_days",
        "sum(frequency) AS n",
        f"{shrunk_effect_sql('sum(rest)', lam, 'sum(frequency)')} AS effect",
    )


def fit_user_drift(ratings: DataFrame, lam: float = LAMBDA) -> DataFrame:
    """Fit a least-squares trend of residuals over time for each user active on two or more days.

    Residuals are ratings minus the global mean and movie effect. Time is measured in UTC days since
    the user's first rating, so ``intercept`` is the fitted residual on their first day.
    """
    rated_df = filter_rated_and_dated(ratings)
    trends_df = aggregate(
        compute_movie_totals(rated_df)
        .remove_from(rated_df, lam)
        .withColumn("day", epoch_day()),
        ["user_id"],
        "count(*) AS n",
        "try_cast(max(day) - min(day) AS INT) AS span_days",
        "(sum(day) - count(*) * min(day)) / count(*) AS mean_day",
        "avg(residual) AS level",
        "regr_slope(residual, day) AS slope_per_day",
    )
    return trends_df.filter("mean_day > 0").selectExpr(
        "user_id",
        "n",
        "span_days",
        "level - slope_per_day * mean_day AS intercept",
        "slope_per_day",
    )


class _BacktestCutoff(NamedTuple):
    """A year to score, with the row count and mean rating of all prior years."""

    year: int
    n_train: int
    mu: float


def backtest(ratings: DataFrame, lam: float = LAMBDA) -> DataFrame:
    """Score each UTC year after the first with movie and user effects fitted on all prior years.

    A cold-start user or movie (no prior rows) gets no effect, and its rows count towards
    ``n_cold``. The yearly models are fitted together in batches rather than in one pass per year.
    User effects are fitted and applied one year at a time within user blocks, and never persisted.
    """
    rows = filter_rated_and_dated(ratings).withColumn("rating_year", utc_year())
    rows = rows.filter("rating_year IS NOT NULL")
    yearly_totals = aggregate(
        rows, ["rating_year"], "count(*)", "sum(rating)"
    ).collect()
    cutoffs, running_count, running_total = [], 0, 0.0
    for year, n, total in sorted(yearly_totals):
        if running_count:
            cutoffs.append(
                _BacktestCutoff(year, running_count, running_total / running_count)
            )
        running_count = running_count + n
        running_total = running_total + total
    if not cutoffs:
        return small_table(ratings.sparkSession, [], _BACKTEST_SCHEMA)
    batches = batched(cutoffs, MAX_BACKTEST_YEARS)
    weighted_df = with_row_weights(
        rows.select(*USER_MOVIE_KEY, "rating", "rating_year"),
        keys_of(ratings, "user_id"),
    )
    with user_blocks(weighted_df, running_count, weight=2) as blocks:
        return union_all(_backtest_years(rows, blocks, batch, lam) for batch in batches)


def _backtest_years(
    rows: DataFrame, blocks: UserBlocks, cutoffs: Sequence[_BacktestCutoff], lam: float
) -> DataFrame:
    # To prevent leakage, a row's residual is null in the models for its own and earlier years.
    residual_exprs = [
        f"if(rating_year < {cutoff.year}, rating - {sql_double(cutoff.mu)}, NULL)"
        for cutoff in cutoffs
    ]
    effects_sql = ", ".join(
        shrunk_effect_sql(f"sum({expr})", lam, f"count({expr})")
        for expr in residual_exprs
    )
    movies_df = aggregate(rows, ["movie_id"], f"array({effects_sql}) AS b_i")
    score_block = partial(
        effect_kernels.errors_by_year,
        lam,
        [(cutoff.year, cutoff.mu) for cutoff in cutoffs],
    )
    schema = "rating_year int, n_scored bigint, n_cold bigint, sse double"
    years, train_sizes, _ = zip(*cutoffs, strict=True)
    model_index_sql = f"int(array_position({sql_long_array(years)}, rating_year)) - 1"
    errors_df = aggregate(
        blocks.apply(score_block, movies_df, schema, "n", "rating", "rating_year"),
        ["rating_year"],
        f"max({sql_long_array(train_sizes)}[{model_index_sql}]) AS n_train",
        "sum(n_scored) AS n_scored",
        "sum(n_cold) AS n_cold",
        "sqrt(try_divide(sum(sse), sum(n_scored))) AS rmse",
    )
    return materialize(errors_df.filter("n_scored > 0"), "backtest")

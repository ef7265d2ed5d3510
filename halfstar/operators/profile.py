"""Descriptive statistics of a ratings table.

Breakdowns by a movie attribute pre-aggregate the ratings per movie before joining the catalogue,
so popular movies do not skew the join.
"""

from __future__ import annotations

from functools import partial
from typing import NamedTuple

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from halfstar.functions.dates import epoch_to_timestamp, utc_date, utc_year
from halfstar.functions.numbers import round_for_ordering, pct_missing
from halfstar.operators.features import with_release_year, with_year_diff
from halfstar.operators.lookup import keys_of
from halfstar.operators.ordering import with_sorted_row_number, top_k
from halfstar.operators.relational import (
    aggregate,
    enrich_with_catalogue,
    join_catalogue,
    explode_genres,
    filter_rated,
    filter_rated_and_dated,
    cross_join_summaries,
)
from halfstar.session import run_in_parallel
from halfstar.sources.scratch import materialize, materialize_measured

# A genre combination is frequent if it has at least min(50,000, total / 180) ratings.
MAX_SUPPORT_THRESHOLD = 50_000
SUPPORT_DIVISOR = 180

_ROLLUP_AGGREGATES = (
    "sum(n_rated) AS n",
    "try_divide(sum(total), sum(n_rated)) AS mean_rating",
)


def aggregate_ratings(ratings: DataFrame, *keys: Column | str) -> DataFrame:
    """Aggregate ratings by ``keys``.

    Each group has its row count ``n``, non-null rating count ``n_rated``, rating sum ``total``
    and ``mean_rating``.
    """
    agg_exprs = "count(*) AS n", "count(rating) AS n_rated", "sum(rating) AS total"
    totals = aggregate(ratings, keys, *agg_exprs)
    return totals.selectExpr("*", "try_divide(total, n_rated) AS mean_rating")


class RatingTotals(NamedTuple):
    """Per-movie and per-user results of :func:`aggregate_ratings`, shared by several statistics."""

    movie: DataFrame
    user: DataFrame

    @classmethod
    def of(cls, ratings: DataFrame) -> RatingTotals:
        """Build the lazily evaluated totals of a ratings table."""
        return cls(
            aggregate_ratings(ratings, "movie_id"),
            aggregate_ratings(ratings, "user_id"),
        )

    def stored(self) -> RatingTotals:
        """Materialize both tables so that several statistics can reuse them."""
        write_tasks = (partial(materialize, df, "totals") for df in self)
        return RatingTotals(*run_in_parallel(self.movie.sparkSession, *write_tasks))


def overview(totals: RatingTotals, movies: DataFrame) -> DataFrame:
    """Return one row with the row count, exact distinct counts, matrix sparsity and mean rating.

    ``n_genres`` counts genre combinations, with null as one more distinct value.
    """
    movie_summary = join_catalogue(totals.movie, movies, "genres").selectExpr(
        "coalesce(sum(n), 0) AS n_rows",
        "count(*) AS n_movies",
        "count(DISTINCT struct(genres)) AS n_genres",
        "try_divide(sum(total), sum(n_rated)) AS mean_rating",
    )
    user_summary = totals.user.selectExpr("count(*) AS n_users")
    count_columns = "n_rows", "n_users", "n_movies", "n_genres"
    summary = cross_join_summaries(movie_summary, user_summary)
    return summary.select(
        *count_columns, pct_missing().alias("pct_missing"), "mean_rating"
    )


def format_overview(summary: DataFrame) -> DataFrame:
    """Format the :func:`overview` metrics as report text, unpivoted to one row per ``figure``."""
    count_columns = ("n_rows", "n_users", "n_movies", "n_genres")
    formatted = summary.selectExpr(
        *(f"format_number({name}, 0) AS {name}" for name in count_columns),
        "format_number(bround(pct_missing, 2), 2) || '%' AS pct_missing",
        "format_number(bround(mean_rating, 1), 1) AS mean_rating",
    )
    return formatted.unpivot([], None, "figure", "text")


def preview(ratings: DataFrame, movies: DataFrame, n: int = 6) -> DataFrame:
    """Return the first ``n`` ratings in key order, with ``rank``, title and genres."""
    sort_order = [
        F.asc_nulls_last(column)
        for column in ("user_id", "movie_id", "rated_ts", "rating")
    ]
    first_rows = top_k(ratings, sort_order, n).select("rank", *ratings.columns)
    return join_catalogue(first_rows, movies, "title", "genres")


def preview_with_years(ratings: DataFrame, movies: DataFrame, n: int = 6) -> DataFrame:
    """Extend :func:`preview` with the rating timestamp, release year and years since release."""
    with_timestamp = preview(ratings, movies, n).withColumn(
        "rated_at", epoch_to_timestamp()
    )
    return with_year_diff(with_release_year(with_timestamp))


def compute_movie_stats(ratings: DataFrame, movies: DataFrame) -> DataFrame:
    """Return the row count, rating count and mean rating of each movie in ``ratings``."""
    movie_stats = join_catalogue(
        aggregate_ratings(ratings, "movie_id"), movies, "title"
    )
    return movie_stats.select("movie_id", "title", "n", "n_rated", "mean_rating")


def compute_user_stats(ratings: DataFrame) -> DataFrame:
    """Return the row count, distinct movie count, rating count and mean rating of each user."""
    # The distinct count makes partial aggregation keep a group for nearly every row in a task.
    return aggregate(
        keys_of(ratings, "user_id", null_safe=True).gather(ratings, ratings.count()),
        ["user_id"],
        "count(*) AS n",
        "count(DISTINCT movie_id) AS n_movies",
        "count(rating) AS n_rated",
        "avg(rating) AS mean_rating",
    )


def rank_genre_combinations(
    ratings: DataFrame, movies: DataFrame, min_rows: int | None = None
) -> DataFrame:
    """Rank genre combinations with at least ``min_rows`` ratings by ascending mean rating.

    ``min_rows`` defaults to the minimum support of a frequent combination.
    """
    movie_totals = join_catalogue(
        aggregate_ratings(filter_rated(ratings), "movie_id"), movies, "genres"
    )
    genre_stats, metrics = materialize_measured(
        aggregate(movie_totals, ["genres"], *_ROLLUP_AGGREGATES),
        "by-genres",
        n_rows="coalesce(sum(n), 0)",
    )
    min_rows = min_rows or _default_min_support(metrics["n_rows"])
    sort_order = [round_for_ordering("mean_rating"), F.asc_nulls_last("genres")]
    ranked = with_sorted_row_number(
        genre_stats.filter(f"n >= {min_rows}"),
        sort_order,
        "rank",
        at_most=metrics["n_rows"] // min_rows,
    )
    return ranked.selectExpr("genres", "n", "mean_rating", "int(rank) AS rank")


def single_genre_stats(totals: RatingTotals, movies: DataFrame) -> DataFrame:
    """Return statistics per individual genre. A rating counts under each genre of its movie."""
    combination_totals = aggregate(
        join_catalogue(totals.movie, movies, "genres"),
        ["genres"],
        "count(*) AS n_movies",
        "sum(n_rated) AS n_rated",
        "sum(total) AS total",
    )
    count_exprs = "count(*) AS n_combinations", "sum(n_movies) AS n_movies"
    return aggregate(
        explode_genres(combination_totals), ["genre"], *count_exprs, *_ROLLUP_AGGREGATES
    )


def summarize_by_release_year(ratings: DataFrame, movies: DataFrame) -> DataFrame:
    """Return the rating count and mean per release year; unknown years are grouped under null."""
    totals = aggregate_ratings(filter_rated(ratings), "movie_id")
    enriched = join_catalogue(totals, with_release_year(movies), "release_year")
    return aggregate(enriched, ["release_year"], *_ROLLUP_AGGREGATES)


def summarize_by_years_since_release(
    ratings: DataFrame, movies: DataFrame
) -> DataFrame:
    """Return the rating count and mean per ``year_diff``; unknown values are grouped under null."""
    totals = aggregate_ratings(
        filter_rated(ratings), "movie_id", utc_year().alias("rating_year")
    )
    enriched = join_catalogue(totals, with_release_year(movies), "release_year")
    return aggregate(
        enriched,
        [F.expr("rating_year - release_year AS year_diff")],
        *_ROLLUP_AGGREGATES,
    )


def summarize_by_month(ratings: DataFrame) -> DataFrame:
    """Return rating and user counts, mean, whole-star share and running mean per UTC month.

    Both windows run over monthly aggregates, so the number of months bounds their partition size.
    """
    user_months = aggregate(
        filter_rated_and_dated(ratings),
        ["user_id", F.trunc(utc_date(), "month").alias("month_start")],
        "count(*) AS n",
        "sum(rating) AS total",
        "count_if(rating = rint(rating)) AS n_whole",
    ).selectExpr(
        "*", "month_start = min(month_start) OVER (PARTITION BY user_id) AS is_first"
    )
    monthly_totals = aggregate(
        user_months,
        ["month_start"],
        "sum(n) AS n",
        "count(*) AS n_users",
        "count_if(is_first) AS n_new_users",
        "sum(total) AS total",
        "sum(n_whole) AS n_whole",
    )
    return monthly_totals.selectExpr(
        "month_start",
        "n",
        "n_users",
        "n_new_users",
        "total / n AS mean_rating",
        "n_whole / n AS whole_star_share",
        "sum(total) OVER (ORDER BY month_start) / sum(n) OVER (ORDER BY month_start)"
        " AS running_mean",
    )


def breakdowns(ratings: DataFrame, movies: DataFrame) -> DataFrame:
    """Return rating, user and movie counts and the mean rating, overall and by dimension.

    The dimensions are frequent genre combination, release year and years since release. Only the
    distinct user count needs row-level ratings; the other metrics roll up from per-movie totals.
    """
    rated = filter_rated(ratings).withColumn("rating_year", utc_year())
    catalogue_args = with_release_year(movies), "genres", "release_year"
    group_keys = ["section", "label"]
    sections_expr = """stack(4, 'all', 'all', 'genres', genres, 'release_year', string(release_year),
                        'year_diff', string(rating_year - release_year)) AS (section, label)"""
    totals = join_catalogue(
        aggregate_ratings(rated, "movie_id", "rating_year"), *catalogue_args
    )
    totals = totals.selectExpr("*", sections_expr)
    # Co-locate each user's rows so that all four sections are deduplicated within the task.
    n_rows = rated.count()
    user_keys = keys_of(rated, "user_id", null_safe=True)
    user_rows = enrich_with_catalogue(rated, *catalogue_args).select(
        "user_id", "rating_year", *catalogue_args[1:]
    )
    user_rows = user_keys.gather(user_rows, 4 * n_rows).selectExpr(
        "user_id", sections_expr
    )
    movie_stats = aggregate(
        totals, group_keys, "count(DISTINCT movie_id) AS n_movies", *_ROLLUP_AGGREGATES
    )
    user_counts = aggregate(user_rows, group_keys, "count(DISTINCT user_id) AS n_users")
    metric_exprs = [
        f"max({name}) AS {name}" for name in ("n", "n_users", "n_movies", "mean_rating")
    ]
    combined = aggregate(
        movie_stats.unionByName(user_counts, allowMissingColumns=True),
        group_keys,
        *metric_exprs,
    )
    return combined.filter(
        f"section != 'genres' OR n >= {_default_min_support(n_rows)}"
    )


def _default_min_support(n_rows: int) -> int:
    return max(1, min(MAX_SUPPORT_THRESHOLD, -(-n_rows // SUPPORT_DIVISOR)))

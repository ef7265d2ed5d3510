"""Exploratory analysis jobs for the ratings: counts, distributions, breakdowns and samples."""

from __future__ import annotations

from functools import partial
from itertools import zip_longest

from pyspark.sql import DataFrame, SparkSession

from halfstar.defaults import SEED
from halfstar.operators import histogram, profile, quality, sampling, sketches
from halfstar.operators.features import with_time_features
from halfstar.operators.history import with_history_features
from halfstar.operators.ordering import top_k
from halfstar.operators.relational import (
    aggregate,
    enrich_with_catalogue,
    join_catalogue,
)
from halfstar.operators.split import split_in_two
from halfstar.session import run_in_parallel
from halfstar.sources.scratch import (
    materialize,
    resolve_new_output_folder,
    resolve_output_folder,
    scratch_scope,
)
from halfstar.sources.tables import read_movies, read_ratings, write_table

# Tables written by the exploration report, which returns the first one.
REPORT_TABLES = (
    "breakdowns presence_sample mean_rating_histograms activity_histograms rating_histogram "
    "overview preview preview_with_years shape single_genres missing_values"
).split()


def enrich_ratings(spark: SparkSession, data_dir: str) -> DataFrame:
    """Add the movie title and genres to each rating."""
    return enrich_with_catalogue(
        read_ratings(spark, data_dir), read_movies(spark, data_dir)
    )


def time_features(spark: SparkSession, data_dir: str) -> DataFrame:
    """Add the timestamp, movie release year and years since release to each rating."""
    return with_time_features(
        read_ratings(spark, data_dir), read_movies(spark, data_dir)
    )


def rating_history_features(spark: SparkSession, data_dir: str) -> DataFrame:
    """Add point-in-time counts, means and ages to each rating, using only earlier data."""
    return with_history_features(read_ratings(spark, data_dir))


def preview_ratings(spark: SparkSession, data_dir: str, n: int = 6) -> DataFrame:
    """Return the first ``n`` enriched ratings in key order."""
    return profile.preview(
        read_ratings(spark, data_dir), read_movies(spark, data_dir), n
    )


def column_overview(spark: SparkSession, data_dir: str) -> DataFrame:
    """List the columns of the enriched ratings with their types, row counts and non-null counts."""
    ratings = read_ratings(spark, data_dir)
    movies = read_movies(spark, data_dir)
    return quality.describe_columns(
        quality.build_weighted_null_patterns(ratings, movies)
    )


def dataset_overview(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the row count, distinct counts, sparsity and mean of the ratings."""
    return profile.overview(
        _compute_totals(spark, data_dir), read_movies(spark, data_dir)
    )


def headline_figures(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the overview statistics, rounded and formatted for reporting."""
    return profile.format_overview(dataset_overview(spark, data_dir))


def movie_rating_stats(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the rating count and mean rating per movie."""
    return profile.compute_movie_stats(
        read_ratings(spark, data_dir), read_movies(spark, data_dir)
    )


def user_rating_stats(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the rating count and mean rating per user."""
    return profile.compute_user_stats(read_ratings(spark, data_dir))


def genre_combination_ranking(
    spark: SparkSession, data_dir: str, support: int = 0
) -> DataFrame:
    """Rank the frequently rated genre combinations by mean rating, lowest first.

    ``support`` is the minimum rating count per combination; 0 derives it from the table size.
    """
    ratings = read_ratings(spark, data_dir)
    movies = read_movies(spark, data_dir)
    return profile.rank_genre_combinations(ratings, movies, support)


def genre_vocabulary(spark: SparkSession, data_dir: str) -> DataFrame:
    """List the individual genres with their rating counts and mean ratings."""
    return profile.single_genre_stats(
        _compute_totals(spark, data_dir), read_movies(spark, data_dir)
    )


def release_year_stats(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the rating count and mean rating by movie release year."""
    return profile.summarize_by_release_year(
        read_ratings(spark, data_dir), read_movies(spark, data_dir)
    )


def rating_age_stats(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the rating count and mean rating by years since the movie's release."""
    ratings = read_ratings(spark, data_dir)
    movies = read_movies(spark, data_dir)
    return profile.summarize_by_years_since_release(ratings, movies)


def monthly_rating_trend(spark: SparkSession, data_dir: str) -> DataFrame:
    """Summarize rating volume, active users, mean rating and whole-star usage by month."""
    return profile.summarize_by_month(read_ratings(spark, data_dir))


def rating_histogram(
    spark: SparkSession, data_dir: str, width: float = 0.2
) -> DataFrame:
    """Count the ratings in fixed-width bins, with the mean as a marker."""
    return histogram.of_ratings(read_ratings(spark, data_dir), width)


def mean_rating_histograms(
    spark: SparkSession, data_dir: str, bins: int = 30
) -> DataFrame:
    """Compute histograms of the mean rating per movie and per user."""
    return histogram.of_means(_compute_totals(spark, data_dir), bins)


def activity_histograms(
    spark: SparkSession, data_dir: str, bins: int = 30
) -> DataFrame:
    """Compute log-scale histograms of the rating count per movie and per user."""
    return histogram.of_activity(_compute_totals(spark, data_dir), bins)


def sample_users(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    k: int = 100,
    seed: int = SEED,
) -> DataFrame:
    """Write all ratings for a uniform sample of users, and return each user's row count."""
    ratings = read_ratings(spark, data_dir)
    sampled_df = sampling.filter_by_keys(
        ratings, "user_id", sampling.sample_keys(ratings, "user_id", k, seed)
    )
    folder = resolve_output_folder(spark, output_dir, "sample_users")
    saved_df = write_table(sampled_df, f"{folder}/ratings.parquet")
    user_counts_df = aggregate(saved_df, ["user_id"], "count(*) AS n")
    return top_k(user_counts_df, ["user_id"], k).selectExpr(
        "rank AS slot", "user_id", "n"
    )


def presence_sample(spark: SparkSession, data_dir: str, seed: int = SEED) -> DataFrame:
    """Build a grid of 100 sampled users by 100 of the movies they rated, to illustrate sparsity."""
    return sampling.presence_grid(read_ratings(spark, data_dir), seed=seed)


def presence_matrix(spark: SparkSession, data_dir: str, seed: int = SEED) -> DataFrame:
    """Pivot the presence grid for plotting, with one row per movie and one column per user."""
    return sampling.pivot_presence_grid(presence_sample(spark, data_dir, seed))


def presence_pivot(spark: SparkSession, data_dir: str, k: int = 10) -> DataFrame:
    """Flag which of the ``k`` most rated movies each user rated, with one column per movie."""
    ratings = read_ratings(spark, data_dir)
    column_names = [f"top_{rank}" for rank in range(1, k + 1)]
    movie_by_column = dict(
        zip_longest(column_names, sampling.get_most_rated_movies(ratings, k))
    )
    return sampling.pivot_movie_presence(ratings, movie_by_column)


def approx_overview(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate distinct users, distinct movies and sparsity per year and overall, in one scan."""
    return sketches.estimate_distinct_counts_by_year(read_ratings(spark, data_dir))


def approx_activity_quantiles(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate percentiles of the rating count and mean rating per movie and per user."""
    return sketches.estimate_activity_percentiles(read_ratings(spark, data_dir))


def approx_frequent_movies(
    spark: SparkSession, data_dir: str, share: float = 0.001
) -> DataFrame:
    """Find the movies that account for a given share of all ratings, with estimated counts."""
    frequent_df = sketches.find_frequent_movies(read_ratings(spark, data_dir), share)
    with_titles_df = join_catalogue(frequent_df, read_movies(spark, data_dir), "title")
    return with_titles_df.select("movie_id", "title", "n_estimate")


@scratch_scope()
def exploration_report(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Write all exploratory tables for the development set, and return the breakdowns table.

    The validation set is excluded to avoid data leakage that would bias the final evaluation.
    """
    folder = resolve_new_output_folder(
        spark, output_dir, "exploration_report", *REPORT_TABLES
    )
    ratings, _ = split_in_two(read_ratings(spark, data_dir))
    movies = read_movies(spark, data_dir)
    totals, null_patterns_df = run_in_parallel(
        spark,
        profile.RatingTotals.of(ratings).stored,
        partial(
            materialize,
            quality.build_weighted_null_patterns(ratings, movies, years=True),
            "gaps",
        ),
    )
    table_builders = {
        "breakdowns": partial(profile.breakdowns, ratings, movies),
        "presence_sample": partial(sampling.presence_grid, ratings),
        "mean_rating_histograms": partial(histogram.of_means, totals),
        "activity_histograms": partial(histogram.of_activity, totals),
        "rating_histogram": partial(histogram.of_ratings, ratings),
        "overview": partial(profile.overview, totals, movies),
        "preview": partial(profile.preview, ratings, movies),
        "preview_with_years": partial(profile.preview_with_years, ratings, movies),
        "shape": partial(
            quality.describe_columns, null_patterns_df.drop("release_year", "year_diff")
        ),
        "single_genres": partial(profile.single_genre_stats, totals, movies),
        "missing_values": partial(quality.missing_values, null_patterns_df),
    }

    def write_report_table(name: str) -> DataFrame:
        return write_table(table_builders[name](), f"{folder}/{name}")

    breakdowns_df, *_ = run_in_parallel(
        spark, *(partial(write_report_table, name) for name in REPORT_TABLES)
    )
    return breakdowns_df


def _compute_totals(spark: SparkSession, data_dir: str) -> profile.RatingTotals:
    return profile.RatingTotals.of(read_ratings(spark, data_dir))

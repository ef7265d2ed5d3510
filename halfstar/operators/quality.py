"""Data quality checks that validate the models' assumptions."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from halfstar.functions.dates import utc_year
from halfstar.functions.numbers import is_valid_rating
from halfstar.functions.text import release_year
from halfstar.operators.features import with_release_year, with_year_diff
from halfstar.operators.relational import (
    aggregate,
    join_catalogue,
    cross_join_summaries,
)
from halfstar.operators.split import SPLIT_NAMES, Splits
from halfstar.sources.scratch import materialize_measured
from halfstar.sources.tables import RATING_COLUMNS

ROW_WEIGHT_COLUMN = "_copies"


def describe_columns(rows: DataFrame) -> DataFrame:
    """Return ``position``, name, type, ``n_rows`` and ``n_filled`` per column of a flat table.

    Null and NaN count as missing; an empty string does not. If ``ROW_WEIGHT_COLUMN`` is present,
    the counts are weighted by it.
    """
    weight = ROW_WEIGHT_COLUMN if ROW_WEIGHT_COLUMN in rows.columns else "1L"
    summaries_sql = ", ".join(
        f"""struct({position} AS position, '{name}' AS column_name, '{dtype}' AS data_type,
                   coalesce(sum({weight}), 0) AS n_rows,
                   coalesce(sum(if({_is_missing_sql(name, dtype)}, 0, {weight})), 0) AS n_filled)"""
        for position, (name, dtype) in enumerate(rows.drop(ROW_WEIGHT_COLUMN).dtypes, 1)
    )
    return rows.selectExpr(f"array({summaries_sql}) AS columns").selectExpr(
        "inline(columns)"
    )


def missing_values(rows: DataFrame) -> DataFrame:
    """Count the missing values in each column, as defined by :func:`describe_columns`."""
    return describe_columns(rows).selectExpr(
        "column_name",
        "n_rows",
        "n_rows - n_filled AS n_missing",
        "n_rows > n_filled AS has_missing",
    )


def _is_missing_sql(column: str, dtype: str) -> str:
    is_null = f"`{column}` IS NULL"
    return (
        f"{is_null} OR isnan(`{column}`)" if dtype in ("float", "double") else is_null
    )


def build_weighted_null_patterns(
    ratings: DataFrame, movies: DataFrame, years: bool = False
) -> DataFrame:
    """Collapse the ratings to one weighted row per movie and missing-value pattern.

    ``ROW_WEIGHT_COLUMN`` holds the number of ratings each row represents. Title and genres are
    joined on, and the derived year columns are included if ``years`` is true.
    """
    rating_dtypes = [
        (name, dtype) for name, dtype in ratings.dtypes if name != "movie_id"
    ]
    null_patterns = aggregate(
        ratings,
        [
            "movie_id",
            *(
                F.expr(f"{_is_missing_sql(name, dtype)} AS no_{name}")
                for name, dtype in rating_dtypes
            ),
        ],
        f"count(*) AS {ROW_WEIGHT_COLUMN}",
        *(f"min({name}) AS {name}" for name, _ in rating_dtypes),
    ).select(*ratings.columns, ROW_WEIGHT_COLUMN)
    enriched = join_catalogue(
        null_patterns, with_release_year(movies), "title", "genres", "release_year"
    )
    return with_year_diff(enriched) if years else enriched.drop("release_year")


def run_integrity_checks(ratings: DataFrame, movies: DataFrame) -> DataFrame:
    """Return the violation count of each integrity check and whether it ``passed``.

    ``copied_row`` and ``repeated_pair`` count duplicates, excluding the first occurrence;
    ``off_scale``, ``unlisted_movie`` and ``before_release`` count ratings; ``unrated_movie``
    counts catalogue entries.
    """
    movie_year_counts = aggregate(
        ratings.withColumn("on_scale", is_valid_rating()),
        ["movie_id", utc_year().alias("rating_year")],
        "count(*) AS n",
        "count_if(NOT on_scale) AS n_off_scale",
    )
    catalogue = movies.select(
        "movie_id", release_year().alias("released"), F.expr("true AS listed")
    )
    violation_counts = cross_join_summaries(
        movie_year_counts.join(catalogue, "movie_id", "full").selectExpr(
            "sum(n) AS n_rows",
            "sum(n_off_scale) AS off_scale",
            "sum(n) FILTER (WHERE listed IS NULL) AS unlisted_movie",
            "sum(n) FILTER (WHERE rating_year < released) AS before_release",
            "count_if(n IS NULL) AS unrated_movie",
        ),
        ratings.select(*RATING_COLUMNS).distinct().selectExpr("count(*) AS n_distinct"),
        ratings.selectExpr("count(DISTINCT user_id, movie_id) AS n_pairs"),
    ).selectExpr(
        "n_rows - n_distinct AS copied_row",
        "n_rows - n_pairs AS repeated_pair",
        "off_scale",
        "unlisted_movie",
        "before_release",
        "unrated_movie",
    )
    checks = violation_counts.fillna(0).unpivot([], None, "check_name", "n")
    return checks.selectExpr("*", "n = 0 AS passed")


def compute_split_balance(splits: Splits) -> DataFrame:
    """Return each rating value's share of each split, alongside its overall share."""
    rating_counts, split_sizes = materialize_measured(
        aggregate(
            splits.labelled(),
            ["rating"],
            *(f"count_if(split_name = '{name}') AS {name}" for name in SPLIT_NAMES),
        ),
        "rating-tally",
        **{name: f"coalesce(sum({name}), 0)" for name in SPLIT_NAMES},
    )
    stack_args = ", ".join(
        f"'{name}', {name}, try_divide({name}, {split_sizes[name]})"
        for name in SPLIT_NAMES
    )
    return rating_counts.selectExpr(
        "rating",
        f"try_divide({' + '.join(SPLIT_NAMES)}, {sum(split_sizes.values())}) AS overall_share",
        f"stack({len(SPLIT_NAMES)}, {stack_args}) AS (split_name, n, share)",
    ).select("split_name", "rating", "n", "share", "overall_share")

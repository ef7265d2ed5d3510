"""Data quality jobs that validate the inputs before downstream processing."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from halfstar.operators import quality
from halfstar.sources.exports import find_invalid_rating_lines
from halfstar.sources.scratch import resolve_output_folder
from halfstar.sources.tables import (
    read_movies,
    read_rating_lines,
    read_ratings,
    write_table,
)


def missing_value_check(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count the missing values in every column of the enriched ratings, derived years included."""
    ratings = read_ratings(spark, data_dir)
    movies = read_movies(spark, data_dir)
    return quality.missing_values(
        quality.build_weighted_null_patterns(ratings, movies, years=True)
    )


def rating_line_faults(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Quarantine every invalid line of a landed rating export, with its rejection reason."""
    folder = resolve_output_folder(spark, output_dir, "rating_line_faults")
    invalid_lines = find_invalid_rating_lines(read_rating_lines(spark, data_dir))
    return write_table(invalid_lines, f"{folder}/quarantine")


def rating_integrity_audit(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count integrity violations in the ratings and the movie catalogue.

    The checks cover duplicate rows, duplicate user-movie pairs, off-scale ratings, ratings dated
    before release, ratings of movies missing from the catalogue, and unrated movies.
    """
    return quality.run_integrity_checks(
        read_ratings(spark, data_dir), read_movies(spark, data_dir)
    )

"""Feature columns derived from rating timestamps and movie titles."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from halfstar.functions.dates import epoch_to_timestamp, utc_year
from halfstar.functions.text import release_year
from halfstar.operators.relational import enrich_with_catalogue


def with_release_year(movies: DataFrame) -> DataFrame:
    """Add ``release_year`` to the catalogue, so each title is parsed once rather than per rating."""
    return movies.withColumn("release_year", release_year())


def with_year_diff(df: DataFrame) -> DataFrame:
    """Add the UTC year of ``rated_ts`` minus ``release_year``, which may be negative or null."""
    return df.withColumn("year_diff", utc_year() - F.col("release_year"))


def with_time_features(ratings: DataFrame, movies: DataFrame) -> DataFrame:
    """Append ``rated_at``, ``release_year`` and ``year_diff`` to every rating."""
    enriched = with_year_diff(
        enrich_with_catalogue(ratings, with_release_year(movies), "release_year")
    )
    return enriched.select(
        *ratings.columns,
        epoch_to_timestamp().alias("rated_at"),
        "release_year",
        "year_diff",
    )

"""Parsers for the headerless ``::``-delimited text exports of ratings and the movie catalogue.

The format has no quoting, so the files are read as plain text: a CSV reader would merge a title
that starts with a quote with the fields after it. Malformed lines never fail a job.
"""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.sql import DataFrame, Observation, SparkSession
from pyspark.sql import functions as F

from halfstar.functions.numbers import is_valid_rating
from halfstar.functions.text import parse_integer, parse_number
from halfstar.sources.tables import RATING_COLUMNS

# The field separator, and the names of the two exports (files, or folders of files).
SEPARATOR = "::"
RATINGS_EXPORT = "ratings.dat"
MOVIES_EXPORT = "movies.dat"

# Fast path: valid rating lines in this common format skip field-level validation.
_VALID_RATING_LINE_PATTERN = (
    r"\A[0-9]{1,18}::[0-9]{1,18}::(?:[1-5](?:\.0)?|[0-4]\.5)::[0-9]{1,18}\z"
)


@dataclass(frozen=True)
class ParsedExport:
    """The accepted rows of an export, with line-count metrics collected during the read."""

    rows: DataFrame
    _tally: Observation

    def line_counts(self) -> dict[str, int]:
        """Return ``n_lines`` and ``n_rejected``. Blocks until ``rows`` is written or collected."""
        return self._tally.get


def read_lines(spark: SparkSession, path: str) -> DataFrame:
    """Read UTF-8 text files, plain or compressed, into a single ``raw_line`` column."""
    return spark.read.schema("raw_line string").text(path)


def read_rating_export(spark: SparkSession, export_dir: str) -> ParsedExport:
    """Read and parse the rating export in ``export_dir``."""
    return parse_ratings(read_lines(spark, f"{export_dir}/{RATINGS_EXPORT}"))


def read_movie_export(spark: SparkSession, export_dir: str) -> ParsedExport:
    """Read and parse the movie catalogue export in ``export_dir``."""
    return parse_movies(read_lines(spark, f"{export_dir}/{MOVIES_EXPORT}"))


def parse_ratings(lines_df: DataFrame) -> ParsedExport:
    """Parse ``user::movie::rating::seconds`` lines into typed ratings.

    A line must have exactly four fields and two integer ids. An unparseable rating or timestamp
    becomes null; ratings that are not on the star scale and duplicate lines are kept.
    """
    accepted_df, observation = _filter_with_metrics(
        _parse_rating_fields(lines_df),
        "n_fields <=> 4 AND user_id IS NOT NULL AND movie_id IS NOT NULL",
    )
    return ParsedExport(accepted_df.select(*RATING_COLUMNS), observation)


def parse_movies(lines_df: DataFrame) -> ParsedExport:
    """Turn ``movie::title::genres`` lines into a catalogue with one row per movie.

    A line needs an integer id. Absent fields are empty and a further ``::`` stays in the genres.
    Where lines disagree about a movie the greatest title, then the greatest genres, wins, so the
    order of the lines does not matter.
    """
    parsed_df = lines_df.select(
        F.split("raw_line", SEPARATOR, 3).alias("fields")
    ).select(
        parse_integer(F.get("fields", 0)).alias("movie_id"),
        F.expr("coalesce(get(fields, 1), '') AS title"),
        F.expr("coalesce(get(fields, 2), '') AS genres"),
    )
    accepted_df, observation = _filter_with_metrics(parsed_df, "movie_id IS NOT NULL")
    deduped_df = accepted_df.groupBy("movie_id").agg(
        F.expr("max(struct(title, genres)) AS entry")
    )
    return ParsedExport(deduped_df.select("movie_id", "entry.*"), observation)


def find_invalid_rating_lines(lines_df: DataFrame) -> DataFrame:
    """Return incomplete or invalid rating lines, with the first failed check in ``fault``."""
    candidates_df = lines_df.filter(
        ~F.expr("coalesce(raw_line, '')").rlike(_VALID_RATING_LINE_PATTERN)
    )
    fault_expr = """CASE
        WHEN raw_line IS NULL OR trim(raw_line) = '' THEN 'blank'
        WHEN n_fields != 4 THEN 'field_count'
        WHEN user_id IS NULL THEN 'bad_user'
        WHEN movie_id IS NULL THEN 'bad_movie'
        WHEN rating IS NULL THEN 'bad_rating'
        WHEN NOT on_scale THEN 'off_scale'
        WHEN rated_ts IS NULL THEN 'bad_time'
    END AS fault"""
    return (
        _parse_rating_fields(candidates_df)
        .withColumn("on_scale", is_valid_rating())
        .selectExpr(*lines_df.columns, fault_expr)
        .filter("fault IS NOT NULL")
    )


def _parse_rating_fields(lines_df: DataFrame) -> DataFrame:
    return lines_df.withColumn("fields", F.split("raw_line", SEPARATOR)).withColumns(
        {
            "n_fields": F.size("fields"),
            "user_id": parse_integer(F.get("fields", 0)),
            "movie_id": parse_integer(F.get("fields", 1)),
            "rating": parse_number(F.get("fields", 2)),
            "rated_ts": parse_integer(F.get("fields", 3)),
        }
    )


def _filter_with_metrics(
    parsed_df: DataFrame, condition: str
) -> tuple[DataFrame, Observation]:
    observation = Observation()
    metrics = F.expr("count(*) AS n_lines"), F.expr(
        "count_if(NOT accepted) AS n_rejected"
    )
    flagged_df = parsed_df.withColumn("accepted", F.expr(condition)).drop(
        "raw_line", "fields"
    )
    return flagged_df.observe(observation, *metrics).filter("accepted"), observation

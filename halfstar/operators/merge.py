"""Idempotent upserts into the stored ratings and catalogue tables."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from halfstar.operators.relational import USER_MOVIE_KEY, aggregate
from halfstar.sources.scratch import materialize
from halfstar.sources.tables import MOVIES_SCHEMA, RATINGS_SCHEMA, RATING_COLUMNS
from halfstar.sources.versioned import VersionedTable


def open_current_ratings_table(spark: SparkSession, path: str) -> VersionedTable:
    """Open the table of one rating per user and movie; ``event_id`` is only set for feed events."""
    return VersionedTable(
        spark, path, f"{RATINGS_SCHEMA}, event_id bigint", newest_per_pair
    )


def open_catalogue_table(spark: SparkSession, path: str) -> VersionedTable:
    """Open the table of one title and genre combination per movie."""
    return VersionedTable(spark, path, MOVIES_SCHEMA)


def newest_per_pair(ratings: DataFrame) -> DataFrame:
    """Keep the latest row per user-movie pair, by ``rated_ts``, then ``event_id``, then ``rating``.

    Nulls sort lowest. The ordering is total, so the result does not depend on how rows were batched.
    """
    latest = aggregate(
        ratings, USER_MOVIE_KEY, "max(struct(rated_ts, event_id, rating)) AS newest"
    )
    return latest.select(
        *USER_MOVIE_KEY, "newest.rating", "newest.rated_ts", "newest.event_id"
    )


def merge_ratings(table: VersionedTable, changes: DataFrame) -> None:
    """Merge ratings or feed events into a table from :func:`open_current_ratings_table`.

    Rows without a user, movie or rating are ignored.
    """
    event_id_expr = (
        "event_id" if "event_id" in changes.columns else "bigint(NULL) AS event_id"
    )
    valid_rows = changes.dropna(subset=[*USER_MOVIE_KEY, "rating"]).selectExpr(
        *RATING_COLUMNS, event_id_expr
    )
    table.append(valid_rows)


def upsert_catalogue(table: VersionedTable, export: DataFrame) -> DataFrame:
    """Upsert a catalogue export into a table from :func:`open_catalogue_table`, without deletes.

    Returns the current state of every movie with a ``status``: ``inserted``, ``updated``,
    ``unchanged``, or ``kept`` if it is missing from the export.
    """
    existing = table.read().selectExpr("movie_id", "struct(title, genres) AS stored")
    incoming = export.selectExpr("movie_id", "struct(title, genres) AS newer")
    status_expr = """CASE WHEN stored IS NULL THEN 'inserted'
                     WHEN newer IS NULL THEN 'kept'
                     WHEN stored <=> newer THEN 'unchanged'
                     ELSE 'updated' END AS status"""
    merged = existing.join(incoming, "movie_id", "full").selectExpr(
        "movie_id", "coalesce(newer, stored) AS entry", status_expr
    )
    report = materialize(
        merged.select("movie_id", "entry.*", "status"), "catalogue-changes"
    )
    table.replace(report)
    return report

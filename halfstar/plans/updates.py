"""Batch and streaming jobs that process the feed of new ratings.

Each job stores its state in ``output_dir``. Reruns on the same folder are incremental and
idempotent: they process only newly arrived data. Every batch adds a folder to the job's tables;
with ``compact``, a run ends by compacting each table into a single snapshot.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from halfstar.defaults import LAMBDA
from halfstar.models.additive import EffectsModel
from halfstar.models.incremental import IncrementalEffectsModel, compare_models
from halfstar.operators.merge import open_current_ratings_table, merge_ratings
from halfstar.plans.effects import fit_and_store
from halfstar.sources.scratch import resolve_output_folder
from halfstar.sources.tables import RATING_COLUMNS, read_feed, read_movies, read_ratings
from halfstar.streaming import consumers
from halfstar.streaming.feed import read_feed_stream


def upsert_ratings(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    compact: bool = False,
) -> DataFrame:
    """Upsert the feed into the stored history, keeping the latest rating per user and movie."""
    folder = resolve_output_folder(spark, output_dir, "upsert_ratings")
    table = open_current_ratings_table(spark, f"{folder}/current_ratings")
    if not table.exists():
        merge_ratings(table, read_ratings(spark, data_dir))
    merge_ratings(table, read_feed(spark, data_dir))
    if compact:
        table.compact()
    origin_expr = "if(event_id IS NULL, 'stored', 'feed') AS origin"
    return table.read().selectExpr(*RATING_COLUMNS, origin_expr)


def refresh_effects(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    lam: float = LAMBDA,
    compact: bool = False,
) -> DataFrame:
    """Update the stored movie and user effects from the feed, and return old and new values."""
    effects = IncrementalEffectsModel(
        spark, resolve_output_folder(spark, output_dir, "refresh_effects"), lam
    )
    effects.initialize(read_ratings(spark, data_dir))
    effects.update(read_feed(spark, data_dir))
    if compact:
        effects.compact()
    return compare_models(effects.model(version=0), effects.model())


def stream_ingest_ratings(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    compact: bool = False,
) -> DataFrame:
    """Validate, deduplicate and enrich incoming ratings, quarantining the invalid ones."""
    folder = resolve_output_folder(spark, output_dir, "stream_ingest_ratings")
    consumer = consumers.EventIngestor(spark, folder, read_movies(spark, data_dir))
    return consumer.catch_up(read_feed_stream(spark, data_dir), compact)


def stream_movie_effects(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    lam: float = LAMBDA,
    compact: bool = False,
    buckets: int | None = None,
) -> DataFrame:
    """Maintain each movie's mean rating and effect as users add and update ratings.

    The first run partitions the state into ``buckets``; use about one per 1,000 user-movie pairs
    expected.
    """
    folder = resolve_output_folder(spark, output_dir, "stream_movie_effects")
    consumer = consumers.LiveMovieEffects(spark, folder, lam, buckets)
    return consumer.catch_up(read_feed_stream(spark, data_dir), compact)


def stream_daily_ratings(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    compact: bool = False,
) -> DataFrame:
    """Count and average incoming ratings by event date, counting late arrivals separately."""
    folder = resolve_output_folder(spark, output_dir, "stream_daily_ratings")
    return consumers.DailyRatings(spark, folder).catch_up(
        read_feed_stream(spark, data_dir), compact
    )


def stream_error_monitor(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    model_dir: str | None = None,
    compact: bool = False,
) -> DataFrame:
    """Score incoming ratings with a saved model and check its daily RMSE against the target.

    Without a ``model_dir``, the first run fits a model and later runs reuse it.
    """
    folder = resolve_output_folder(spark, output_dir, "stream_error_monitor")
    try:
        model = EffectsModel.load(spark, model_dir or f"{folder}/model")
    except FileNotFoundError:
        if model_dir is not None:
            raise
        model = fit_and_store(spark, data_dir, f"{folder}/model")
    consumer = consumers.ErrorMonitor(spark, folder, model)
    return consumer.catch_up(read_feed_stream(spark, data_dir), compact)


def stream_rating_sessions(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    compact: bool = False,
) -> DataFrame:
    """Group each user's incoming ratings into sessions."""
    folder = resolve_output_folder(spark, output_dir, "stream_rating_sessions")
    return consumers.RatingSessions(spark, folder).catch_up(
        read_feed_stream(spark, data_dir), compact
    )

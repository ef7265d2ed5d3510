"""Streaming jobs that consume the rating feed."""

from __future__ import annotations

from functools import partial

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from halfstar.defaults import LAMBDA, TARGET_RMSE
from halfstar.functions.dates import SECONDS_PER_DAY, utc_date
from halfstar.functions.kernels import newest_in_batches, revise_ratings
from halfstar.functions.numbers import is_valid_rating, sql_double, squared_error
from halfstar.models.additive import EffectsModel
from halfstar.models.effects import shrunk_effect_sql
from halfstar.operators.relational import (
    USER_MOVIE_KEY,
    aggregate,
    enrich_with_catalogue,
    sum_by_keys,
)
from halfstar.operators.sessions import (
    SESSIONS_SCHEMA,
    SESSION_GAP_SECONDS,
    build_partial_sessions,
    stitch,
)
from halfstar.session import run_in_parallel, get_shuffle_partitions
from halfstar.sources.scratch import materialize_measured
from halfstar.sources.tables import FEED_SCHEMA, small_table, read_or_create_table
from halfstar.streaming.feed import FeedConsumer

# Default number of state buckets per shuffle partition for storing the current ratings.
BUCKETS_PER_PARTITION = 128


class EventIngestor(FeedConsumer):
    """Appends deduplicated events, enriched with title and genres, to ``accepted`` or ``quarantine``.

    An event is quarantined as ``incomplete`` if a required value is null, or as ``off_scale`` if
    its rating is invalid.
    """

    def __init__(self, spark: SparkSession, folder: str, catalogue: DataFrame):
        super().__init__(spark, folder)
        schema = f"{FEED_SCHEMA}, title string, genres string, status string"
        self.catalogue = catalogue
        self.accepted = self.table("accepted", schema)
        self.quarantine = self.table("quarantine", schema)

    def process(self, batch_df: DataFrame, version: int) -> None:
        is_incomplete = (
            "user_id IS NULL OR movie_id IS NULL OR rating IS NULL OR rated_ts IS NULL"
        )
        status = F.when(F.expr(is_incomplete), "incomplete").when(
            ~is_valid_rating(), "off_scale"
        )
        events_df = enrich_with_catalogue(batch_df, self.catalogue).withColumn(
            "status", status.otherwise("accepted")
        )
        run_in_parallel(
            self.spark,
            partial(
                self.accepted.append, events_df.where("status = 'accepted'"), version
            ),
            partial(
                self.quarantine.append, events_df.where("status != 'accepted'"), version
            ),
        )

    def result(self) -> DataFrame:
        return self.accepted.read().union(self.quarantine.read())


class DailyRatings(FeedConsumer):
    """Aggregates complete events by UTC event date and writes late events to a separate table.

    An event is late if it was received more than ``late_after`` seconds after its event time.
    """

    def __init__(
        self, spark: SparkSession, folder: str, late_after: int = SECONDS_PER_DAY
    ):
        super().__init__(spark, folder)
        totals_schema = (
            "rating_day date, n bigint, n_users bigint, total double, n_late bigint"
        )
        self.late_after = late_after
        self.days = self.table("days", totals_schema, sum_by_keys("rating_day"))
        self.late_events = self.table("late_events", FEED_SCHEMA)

    def prepare(self, feed_df: DataFrame) -> DataFrame:
        """Deduplicate events and add a ``visit`` row for each user's first on-time event per day."""
        received_ts = "ceil(unix_micros(received_at) / 1000000BD)"
        events_df = feed_df.dropna().withColumns(
            {
                "rating_day": utc_date(),
                "late": F.expr(f"{received_ts} - rated_ts > {self.late_after}"),
            }
        )
        visits_df = events_df.where("NOT late").dropDuplicates(
            ["rating_day", "user_id"]
        )
        deduplicated_df = (
            super()
            .prepare(events_df)
            .selectExpr("*", "if(late, 'late', 'on_time') AS kind")
        )
        return deduplicated_df.union(visits_df.selectExpr("*", "'visit'"))

    def process(self, batch_df: DataFrame, version: int) -> None:
        totals_df = aggregate(
            batch_df.where("rating_day IS NOT NULL"),
            ["rating_day"],
            "count_if(kind = 'on_time') AS n",
            "count_if(kind = 'visit') AS n_users",
            "sum(rating) FILTER (WHERE kind = 'on_time') AS total",
            "count_if(kind = 'late') AS n_late",
        )
        run_in_parallel(
            self.spark,
            partial(self.days.append, totals_df, version),
            partial(self.late_events.append, batch_df.where("kind = 'late'"), version),
        )

    def result(self) -> DataFrame:
        return self.days.read().selectExpr(
            "rating_day",
            "n",
            "n_users",
            "try_divide(total, n) AS mean_rating",
            "n_late",
        )


class ErrorMonitor(FeedConsumer):
    """Scores deduplicated events with a fixed model and tracks RMSE by UTC date received."""

    def __init__(
        self,
        spark: SparkSession,
        folder: str,
        model: EffectsModel,
        target_rmse: float = TARGET_RMSE,
    ):
        super().__init__(spark, folder)
        totals_schema = (
            "received_day date, n_scored bigint, n_skipped bigint, sse double"
        )
        self.model = model
        self.target = target_rmse
        self.days = self.table("days", totals_schema, sum_by_keys("received_day"))

    def process(self, batch_df: DataFrame, version: int) -> None:
        totals_df = aggregate(
            self.model.predict(batch_df).withColumn("error", squared_error()),
            [utc_date("unix_seconds(received_at)").alias("received_day")],
            "count(error) AS n_scored",
            "count(*) - count(error) AS n_skipped",
            "sum(error) AS sse",
        )
        self.days.append(totals_df, version)

    def result(self) -> DataFrame:
        rmse = "sqrt(try_divide(sse, n_scored))"
        meets_target = f"{rmse} < {sql_double(self.target)} AS meets_target"
        return self.days.read().selectExpr(
            "received_day", "n_scored", "n_skipped", f"{rmse} AS rmse", meets_target
        )


class RatingSessions(FeedConsumer):
    """Sessionizes each user's ratings. A late event may extend a stored session or merge two.

    Each batch writes its own partial sessions and the table merges those within ``gap`` seconds of
    each other, so no batch has to read history.
    """

    def __init__(
        self, spark: SparkSession, folder: str, gap: int = SESSION_GAP_SECONDS
    ):
        super().__init__(spark, folder)
        self.gap = gap
        self.sessions = self.table(
            "sessions", SESSIONS_SCHEMA, partial(stitch, gap=gap)
        )

    def prepare(self, feed_df: DataFrame) -> DataFrame:
        return super().prepare(feed_df.dropna())

    def process(self, batch_df: DataFrame, version: int) -> None:
        self.sessions.append(build_partial_sessions(batch_df, self.gap), version)

    def result(self) -> DataFrame:
        return self.sessions.read().selectExpr(
            "user_id", "start_ts", "end_ts", "n", "total / n AS mean_rating"
        )


class LiveMovieEffects(FeedConsumer):
    """Maintains each movie's count, mean and effect over the users' current ratings.

    The latest rating for a (user, movie) pair replaces the previous one. Spark's keyed state holds
    each pair's current rating, and a batch writes only per-movie deltas. The global mean is applied
    at read time, since it changes every effect.

    State is keyed by hashing the pair into one of ``buckets`` buckets, which avoids skew from a hot
    movie or user and calls Python once per bucket rather than per pair. A batch rewrites every
    bucket it updates, at 40 bytes per pair, so allow about one bucket per thousand pairs expected
    over the feed's lifetime. The bucket count is fixed on the first run.
    """

    output_mode = "update"

    def __init__(
        self,
        spark: SparkSession,
        folder: str,
        lam: float = LAMBDA,
        buckets: int | None = None,
    ):
        if buckets is not None and buckets < 1:
            raise ValueError(f"the state needs at least one bucket, not {buckets}")
        super().__init__(spark, folder)
        totals_schema = "movie_id bigint, n bigint, total double"
        self.lam = lam
        self.buckets = buckets
        self.movies = self.table("movies", totals_schema, sum_by_keys("movie_id"))

    def prepare(self, feed_df: DataFrame) -> DataFrame:
        """Emit the delta to its movie's totals for each rating that is upserted or superseded."""
        events_df = feed_df.dropna().drop("received_at")
        # Deduplicate map-side so that a burst of events for one pair shrinks before the shuffle.
        latest_df = events_df.mapInArrow(newest_in_batches, events_df.schema)
        bucketed_df = latest_df.withColumn(
            "bucket", F.pmod(F.xxhash64(*USER_MOVIE_KEY), self._fixed_buckets())
        )
        return bucketed_df.groupBy("bucket").applyInPandasWithState(
            revise_ratings,
            self.movies.schema,
            "ratings binary",
            self.output_mode,
            "NoTimeout",
        )

    def process(self, batch_df: DataFrame, version: int) -> None:
        self.movies.append(batch_df, version)

    def result(self) -> DataFrame:
        totals_df, metrics = materialize_measured(
            self.movies.read(), "by-movie_id", mu="sum(total) / sum(n)"
        )
        b_i = shrunk_effect_sql(f"total - n * {sql_double(metrics['mu'])}", self.lam)
        return totals_df.selectExpr(
            "movie_id", "n", "total / n AS mean_rating", f"{b_i} AS b_i"
        )

    def _fixed_buckets(self) -> int:
        """Return the bucket count persisted on the first run; changing it would orphan state."""
        requested_buckets = (
            self.buckets or BUCKETS_PER_PARTITION * get_shuffle_partitions(self.spark)
        )
        build_layout = partial(
            small_table, self.spark, [(requested_buckets,)], "buckets bigint"
        )
        stored_buckets = (
            read_or_create_table(self.spark, f"{self.folder}/layout", build_layout)
            .first()
            .buckets
        )
        if self.buckets not in (None, stored_buckets):
            raise ValueError(
                f"{self.folder} was started with {stored_buckets} buckets; use a new folder"
            )
        return stored_buckets

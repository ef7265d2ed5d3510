"""Exact incremental updates of movie and user effects, without a full refit.

A new rating changes the global mean, and therefore every effect. The stored aggregates are
independent of the mean, which is applied at read time. For a movie with ``n`` ratings that sum to
``total``,

    b_i = level - mu * (1 - slack),  level = total / (n + lam),  slack = lam / (n + lam)

and for a user, summing over their ratings,

    b_u = (excess - mu * slack) / (n + lam),  excess = sum(rating - level),  slack = sum(slack)

A batch therefore updates only the movies it contains and the users who rated them.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from halfstar.defaults import LAMBDA
from halfstar.functions.numbers import sql_double, sql_in
from halfstar.models.additive import EffectsModel
from halfstar.models.effects import shrunk_effect_sql
from halfstar.operators.lookup import (
    LookupTable,
    find_hot_keys,
    can_broadcast,
    store_lookup_measured,
)
from halfstar.operators.relational import USER_MOVIE_KEY, filter_rated, sum_by_keys
from halfstar.session import TASK_ROWS, get_shuffle_partitions, get_task_count
from halfstar.sources.scratch import materialize, scratch_scope
from halfstar.sources.tables import small_table
from halfstar.sources.versioned import VersionedTable

_LOG_SCHEMA = "event_id long, user_id long, movie_id long, rating double, bucket int"
_MOVIES_SCHEMA = "movie_id long, n long, total double, bucket int"
_USERS_SCHEMA = "user_id long, n long, excess double, slack double"


class IncrementalEffectsModel:
    """A model persisted in a directory as a ratings log plus per-movie and per-user aggregates.

    Each batch is committed as one version: first to the log, then to the event id and movie tables,
    and finally to the user table. An interrupted run is completed by the next one, and readers see
    the latest version committed to all tables.

    The log and movie tables are partitioned by a hash of ``movie_id``, and the event id table by a
    hash of ``event_id``, so Spark prunes the partitions a batch does not touch. The number of
    ``buckets`` is fixed at creation and defaults to the session's shuffle partition count.
    """

    def __init__(
        self,
        spark: SparkSession,
        path: str,
        lam: float = LAMBDA,
        buckets: int | None = None,
    ):
        def open_table(
            name: str, schema: str, combine=None, partition_by: str | None = None
        ) -> VersionedTable:
            return VersionedTable(
                spark, f"{path}/{name}", schema, combine, partition_by
            )

        self._log = open_table("ratings", _LOG_SCHEMA, partition_by="bucket")
        self._events = open_table(
            "events", "event_id long, bucket int", partition_by="bucket"
        )
        self._movies = open_table(
            "movies", _MOVIES_SCHEMA, sum_by_keys("bucket", "movie_id"), "bucket"
        )
        self._users = open_table("users", _USERS_SCHEMA, sum_by_keys("user_id"))
        settings = open_table("settings", "lam double, buckets int")
        requested_settings = (lam, buckets or get_shuffle_partitions(spark))
        settings.replace(
            small_table(spark, [requested_settings], settings.schema), version=0
        )
        self.lam, self.buckets = settings.read().first()
        if self.lam != lam:
            raise ValueError(
                f"the model in {path} was fitted with lam {self.lam}, not {lam}"
            )

    def initialize(self, ratings: DataFrame) -> None:
        """Fit the rating history and store it as version 0, unless a model already exists."""
        if not self._log.exists():
            history_df = filter_rated(ratings).selectExpr(
                *USER_MOVIE_KEY, "rating", "bigint(NULL) AS event_id"
            )
            # Range partitioning spreads a hot movie's bucket over as many tasks as it needs.
            n_tasks = get_task_count(ratings.sparkSession, history_df.count())
            history_df = self._bucketed(history_df, "movie_id")
            history_df = history_df.repartitionByRange(n_tasks, "bucket", "user_id")
            self._log.append(history_df, version=0, arranged=True)
        self._catch_up()

    @scratch_scope()
    def update(self, events: DataFrame) -> None:
        """Ingest feed events, skipping duplicates and those with a null id, user, movie or rating."""
        if not self._log.exists():
            raise RuntimeError(
                "initialize the model with the rating history before updating it"
            )
        self._catch_up()
        valid_df = self._bucketed(
            events.select("event_id", *USER_MOVIE_KEY, "rating").dropna(), "event_id"
        )
        existing_df = _read_matching_rows(valid_df, self._events.read(), "event_id")
        new_events_df = valid_df.distinct().join(existing_df, "event_id", "left_anti")
        self._log.append(self._bucketed(new_events_df, "movie_id"))
        self._catch_up()

    def compact(self) -> None:
        """Compact each table into a single snapshot without changing the model."""
        for table in (self._log, self._events, self._movies, self._users):
            table.compact()

    def model(self, version: int | None = None) -> EffectsModel:
        """Return the model as of ``version``, or the latest one by default."""
        version = self._users.version() if version is None else version
        movies_df = self._movies.read(version)
        users_df = self._users.read(version)
        n_rows, mu, max_count = (
            movies_df.unionByName(users_df.select("n"), allowMissingColumns=True)
            .selectExpr(
                "coalesce(sum(n) div 2, 0)", "sum(total) / (sum(n) div 2)", "max(n)"
            )
            .first()
        )
        b_i = f"{shrunk_effect_sql(f'total - n * {sql_double(mu)}', self.lam)} AS b_i"
        b_u = f"{shrunk_effect_sql(f'excess - slack * {sql_double(mu)}', self.lam)} AS b_u"

        def build_lookup(totals_df: DataFrame, key: str, *columns: str) -> LookupTable:
            return LookupTable(
                totals_df, key, find_hot_keys(totals_df, key, n_rows, max_count)
            ).select(*columns)

        return EffectsModel(
            mu,
            self.lam,
            n_rows,
            build_lookup(movies_df, "movie_id", "n", b_i, "string(NULL) AS genres"),
            build_lookup(users_df, "user_id", "n", b_u),
            genres=None,
        )

    def _bucketed(self, df: DataFrame, key: str) -> DataFrame:
        return df.withColumn(
            "bucket", F.pmod(F.hash(F.col(key).cast("long")), self.buckets)
        )

    @scratch_scope()
    def _catch_up(self) -> None:
        for version in range(self._users.version() + 1, self._log.version() + 1):
            batch_df = self._log.batch(version)
            increments_df = batch_df.selectExpr(
                "bucket", "movie_id", "1L AS n", "rating AS total"
            )
            movie_deltas_df = materialize(
                self._movies.combine(increments_df), "by-movie_id"
            )
            events_df = self._bucketed(
                batch_df.filter("event_id IS NOT NULL"), "event_id"
            )
            self._events.append(events_df, version)
            self._movies.append(movie_deltas_df, version)
            self._users.append(
                self._user_changes(batch_df, movie_deltas_df, version), version
            )

    def _user_changes(
        self, batch_df: DataFrame, movie_deltas_df: DataFrame, version: int
    ) -> DataFrame:
        """Return deltas for the batch's users and for earlier raters of the batch's movies."""
        lam = sql_double(self.lam)
        previous_df = _read_matching_rows(
            movie_deltas_df, self._movies.read(version - 1), "movie_id"
        ).selectExpr("movie_id", "n AS old_n", "total AS old_total")
        updated_df = movie_deltas_df.join(previous_df, "movie_id", "left").selectExpr(
            *previous_df.columns,
            "n + nvl(old_n, 0) AS n",
            "total + nvl(old_total, 0) AS total",
        )
        terms_df = updated_df.selectExpr(
            "movie_id",
            "n",
            "old_n",
            f"total / (n + {lam}) AS level",
            f"{lam} / (n + {lam}) AS slack",
            f"old_total / (old_n + {lam}) AS old_level",
            f"{lam} / (old_n + {lam}) AS old_slack",
        )
        movie_lookup, metrics = store_lookup_measured(
            terms_df, "movie_id", n_old="nvl(sum(old_n), 0)"
        )

        def join_movie_terms(df: DataFrame, n_rows: int) -> DataFrame:
            if can_broadcast(movie_lookup.table) and n_rows <= TASK_ROWS:
                return movie_lookup.attach(df)
            # The log colocates each movie's rows, so its existing partitioning would be skewed.
            return movie_lookup.attach(movie_lookup.gather(df, n_rows, "user_id"))

        batch_deltas_df = join_movie_terms(
            batch_df, metrics["n_rows"] - metrics["n_old"]
        ).selectExpr("user_id", "1L AS n", "rating - level AS excess", "slack")
        history_df = _filter_to_batch_buckets(
            movie_deltas_df, self._log.read(version - 1)
        )
        history_deltas_df = join_movie_terms(history_df, metrics["n_old"]).selectExpr(
            "user_id", "0L", "old_level - level", "slack - old_slack"
        )
        return batch_deltas_df.union(history_deltas_df)


def _filter_to_batch_buckets(batch_df: DataFrame, stored_df: DataFrame) -> DataFrame:
    buckets = [bucket for (bucket,) in batch_df.select("bucket").distinct().collect()]
    return stored_df.filter(sql_in("bucket", buckets))


def _read_matching_rows(
    batch_df: DataFrame, stored_df: DataFrame, key: str
) -> DataFrame:
    """Semi-join the stored rows to the batch on ``key``, scanning only the batch's buckets."""
    return _filter_to_batch_buckets(batch_df, stored_df).join(
        batch_df.select(key).distinct(), key, "semi"
    )


def compare_models(old: EffectsModel, new: EffectsModel) -> DataFrame:
    """Return each movie and user effect in ``new`` with its count and value in ``old``, if any."""

    def get_suffixed_terms(model: EffectsModel, suffix: str) -> DataFrame:
        return model.terms().toDF("term", "id", f"n_{suffix}", f"effect_{suffix}")

    joined_df = get_suffixed_terms(new, "new").join(
        get_suffixed_terms(old, "old"), ["term", "id"], "left"
    )
    return joined_df.fillna({"n_old": 0}).select(
        "term", "id", "n_old", "n_new", "effect_old", "effect_new"
    )

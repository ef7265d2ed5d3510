"""Prediction and persistence for the additive rating model.

    rating = mu + b_i (movie) + b_u (user) + b_g (genre combination)

``mu`` is the mean training rating. A genre combination is the movie's full ``genres`` string;
movies that are missing from the catalogue or have null genres share one additional group.
:mod:`halfstar.models.effects` fits the model.
"""

from __future__ import annotations

from dataclasses import dataclass
from functools import partial

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from halfstar.functions.numbers import sql_double
from halfstar.operators.lookup import LookupTable
from halfstar.operators.relational import (
    filter_rated,
    union_with_label,
    with_genre_columns,
)
from halfstar.session import run_in_parallel
from halfstar.sources.tables import small_table
from halfstar.sources.versioned import VersionedTable

_STORED_SCHEMAS = {
    "movies": "movie_id bigint, n bigint, b_i double, genres string",
    "users": "user_id bigint, n bigint, b_u double",
    "genres": "genres string, n bigint, b_g double",
    "summary": "mu double, lam double, n_train bigint, has_genres boolean,"
    " hot_movies array<bigint>, hot_users array<bigint>",
}


@dataclass(frozen=True)
class EffectsModel:
    """A fitted model backed by distributed tables; ``genres`` is None without a genre effect."""

    mu: float | None
    lam: float
    n_train: int
    movies: LookupTable
    users: LookupTable
    genres: DataFrame | None

    def terms(self) -> DataFrame:
        """Return the movie and user effects as one table of ``term, id, n, effect``."""
        movies = self.movies.table.selectExpr("movie_id AS id", "n", "b_i AS effect")
        users = self.users.table.selectExpr("user_id AS id", "n", "b_u AS effect")
        return union_with_label("term", {"movie": movies, "user": users})

    def labelled_terms(self, **global_stats: tuple[int, float | None]) -> DataFrame:
        """Return the mean, all effects and any ``global_stats`` as ``term, label, n, effect``."""
        global_stats = {"mu": (self.n_train, self.mu), **global_stats}
        global_rows = [(term, "all", *stat) for term, stat in global_stats.items()]
        schema = "term string, label string, n bigint, effect double"
        terms = small_table(self.movies.table.sparkSession, global_rows, schema)
        terms = terms.union(
            self.terms().selectExpr("term", "string(id)", "n", "effect")
        )
        if self.genres is None:
            return terms
        return terms.union(self.genres.selectExpr("'genres'", "genres", "n", "b_g"))

    def movie_terms(self) -> LookupTable:
        """Return the movie effects with each movie's ``b_g``, which is 0 without a genre effect."""
        if self.genres is None:
            return self.movies.select("n", "b_i", "0D AS b_g")
        genre_effects = self.genres.select("genres", "b_g")
        return self.movies.with_table(
            with_genre_columns(self.movies.table, genre_effects)
        )

    def predict(self, df: DataFrame) -> DataFrame:
        """Add ``pred`` and its component terms to every row.

        Predictions are not clipped to the rating scale, and are null if the user or the movie had
        no training rows. ``movie_rows`` and ``user_rows`` hold the training row counts.
        """
        return self._with_terms(df, "left")

    def score(self, df: DataFrame) -> DataFrame:
        """Like :meth:`predict`, but keep only rows that have a rating and can be predicted."""
        return self._with_terms(filter_rated(df), "inner")

    def _with_terms(self, df: DataFrame, how: str) -> DataFrame:
        movies = self.movie_terms().select("n AS movie_rows", "b_i", "b_g")
        users = self.users.select("n AS user_rows", "b_u")
        joined = users.attach(movies.attach(df, how), how)
        term_cols = ["movie_rows", "user_rows", "b_i", "b_u", "b_g"]
        mu = sql_double(self.mu)
        return joined.select(
            *df.columns,
            F.expr(f"{mu} AS mu"),
            *term_cols,
            F.expr(f"{mu} + b_i + b_u + b_g AS pred"),
        )

    def save(self, path: str) -> None:
        """Save a new model version under ``path``. The summary is written last and commits it."""
        spark = self.movies.table.sparkSession
        tables = _open_model_tables(spark, path)
        version = max(table.version() for table in tables.values()) + 1
        effects = {"movies": self.movies.table, "users": self.users.table}
        if self.genres is not None:
            effects["genres"] = self.genres
        writes = (
            partial(tables[name].replace, df, version) for name, df in effects.items()
        )
        run_in_parallel(spark, *writes)
        summary = (self.mu, self.lam, self.n_train, self.genres is not None)
        summary += (self.movies.hot_keys, self.users.hot_keys)
        tables["summary"].replace(
            small_table(spark, [summary], tables["summary"].schema), version
        )

    @classmethod
    def load(cls, spark: SparkSession, path: str) -> EffectsModel:
        """Load the latest model version committed to ``path`` by :meth:`save`."""
        tables = _open_model_tables(spark, path)
        version = tables["summary"].version()
        if version < 0:
            raise FileNotFoundError(f"there is no complete model in {path}")
        (summary,) = tables["summary"].read(version).collect()
        return cls(
            summary.mu,
            summary.lam,
            summary.n_train,
            LookupTable(
                tables["movies"].read(version), "movie_id", tuple(summary.hot_movies)
            ),
            LookupTable(
                tables["users"].read(version), "user_id", tuple(summary.hot_users)
            ),
            tables["genres"].read(version) if summary.has_genres else None,
        )


def _open_model_tables(spark: SparkSession, path: str) -> dict[str, VersionedTable]:
    return {
        name: VersionedTable(spark, f"{path}/{name}", schema)
        for name, schema in _STORED_SCHEMAS.items()
    }

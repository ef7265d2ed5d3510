"""Row filters, unions and joins shared across jobs."""

from __future__ import annotations

from collections.abc import Callable, Iterable, Mapping, Sequence
from functools import partial, reduce

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from halfstar.functions.text import single_genres
from halfstar.operators.lookup import (
    estimate_size_bytes,
    can_broadcast,
    join_null_safe,
    prepare_lookup,
)
from halfstar.sources.scratch import materialize

USER_MOVIE_KEY = ["user_id", "movie_id"]
ENTITY_KEYS = {"movie": "movie_id", "user": "user_id"}

# By default, Spark does not create file splits smaller than this.
MIN_SPLIT_BYTES = 4 << 20


def filter_rated(ratings: DataFrame) -> DataFrame:
    """Keep rows with a non-null rating."""
    return ratings.filter("rating IS NOT NULL")


def filter_rated_and_dated(ratings: DataFrame) -> DataFrame:
    """Keep rows where both the rating and the timestamp are non-null."""
    return ratings.filter("rating IS NOT NULL AND rated_ts IS NOT NULL")


def to_matrix_entries(ratings: DataFrame) -> DataFrame:
    """Return the user-movie matrix entries: one row per rated pair, with its mean rating."""
    return aggregate(filter_rated(ratings), USER_MOVIE_KEY, "avg(rating) AS rating")


def union_all(dfs: Iterable[DataFrame]) -> DataFrame:
    """Union DataFrames that have the same columns, matching them by name."""
    return reduce(DataFrame.unionByName, dfs)


def union_with_label(label_column: str, dfs: Mapping[str, DataFrame]) -> DataFrame:
    """Union named DataFrames, prepending a ``label_column`` with each row's source name."""
    return union_all(
        df.select(F.lit(name).alias(label_column), "*") for name, df in dfs.items()
    )


def cross_join_summaries(*summaries: DataFrame) -> DataFrame:
    """Combine the columns of single-row DataFrames into one row, computing them concurrently."""
    unioned = reduce(
        partial(DataFrame.unionByName, allowMissingColumns=True), summaries
    )
    return unioned.selectExpr(
        *(f"max({column}) AS {column}" for column in unioned.columns)
    )


def aggregate(
    df: DataFrame, keys: Sequence[Column | str], *agg_exprs: str
) -> DataFrame:
    """Group by ``keys`` and evaluate SQL aggregate expressions such as ``count(*) AS n``."""
    return df.groupBy(*keys).agg(*map(F.expr, agg_exprs))


def sum_by_keys(*keys: str) -> Callable[[DataFrame], DataFrame]:
    """Return a transform that merges partial aggregates by summing non-key columns per ``keys``."""

    def sum_columns(df: DataFrame) -> DataFrame:
        sum_exprs = (
            f"sum({name}) AS {name}" for name in df.columns if name not in keys
        )
        return aggregate(df, keys, *sum_exprs)

    return sum_columns


def enrich_with_catalogue(
    ratings: DataFrame, movies: DataFrame, *columns: str
) -> DataFrame:
    """Left join catalogue ``columns`` (all by default) to ratings; unmatched movies get nulls."""
    lookup_columns = columns or [
        column for column in movies.columns if column != "movie_id"
    ]
    catalogue = prepare_lookup(
        ratings, movies.select("movie_id", *lookup_columns), "movie_id"
    )
    return catalogue.attach(ratings, "left").select(*ratings.columns, *lookup_columns)


def join_catalogue(df: DataFrame, movies: DataFrame, *columns: str) -> DataFrame:
    """Left join catalogue ``columns`` to an aggregate or other table with few rows per movie.

    Use :func:`enrich_with_catalogue` for row-level ratings.
    """
    joined = df.join(movies.select("movie_id", *columns), "movie_id", "left")
    return joined.select(*df.columns, *columns)


def explode_genres(df: DataFrame) -> DataFrame:
    """Explode ``genres`` into one row per ``genre``, dropping rows that have no genre."""
    return df.withColumn("genre", F.explode(single_genres()))


def with_genre_columns(movies: DataFrame, genre_stats: DataFrame) -> DataFrame:
    """Left join per-combination statistics to movies on ``genres``, with null-safe equality.

    Joining at the movie level keeps a popular combination from skewing a shuffle of the ratings.
    Spark would overestimate the result size, so a broadcast hint is added if the movies are small
    enough with the new columns included.
    """
    joined = join_null_safe(movies, genre_stats, ["genres"], "left")
    size_factor = len(joined.columns) / len(movies.columns)
    return F.broadcast(joined) if can_broadcast(movies, size_factor) else joined


def anti_join_null_safe(df: DataFrame, other: DataFrame) -> DataFrame:
    """Left anti join ``df`` to ``other`` on their common columns, with null-safe equality.

    Unlike ``subtract`` and ``exceptAll``, duplicates of a row are either all kept or all dropped.
    Matching keys are found with an aggregation, which deduplicates them before the shuffle.
    """
    join_keys = [column for column in df.columns if column in other.columns]
    unioned = union_with_label(
        "_side", {"own": df.select(join_keys), "other": other.select(join_keys)}
    )
    flagged = aggregate(
        unioned, join_keys, "any(_side = 'own') AND any(_side = 'other') AS _in_both"
    )
    matched_keys = materialize(
        flagged.filter("_in_both").select(join_keys), "common-rows"
    )
    return join_null_safe(df, matched_keys, join_keys, "left_anti")


def repartition_if_small(df: DataFrame) -> DataFrame:
    """Repartition a small input before expensive per-row work; return a large one unchanged.

    Spark reads a few megabytes of well-compressed rows in a single task, leaving other cores idle.
    """
    parallelism = df.sparkSession.sparkContext.defaultParallelism
    if estimate_size_bytes(df) >= parallelism * MIN_SPLIT_BYTES:
        return df
    return df.repartition(parallelism, *df.columns)

"""Approximate statistics from mergeable sketches, which avoid the shuffle cost of exact counts."""

from __future__ import annotations

import math
from collections.abc import Sequence

from pyspark.sql import DataFrame

from halfstar.functions.dates import utc_year
from halfstar.functions.numbers import pct_missing, sql_double, sql_double_array
from halfstar.operators.profile import aggregate_ratings
from halfstar.operators.relational import (
    ENTITY_KEYS,
    aggregate,
    filter_rated,
    union_all,
)

# Sketches are merged in this many groups first, so that no task receives one from every partition.
NUM_MERGE_GROUPS = 256
# HyperLogLog sketches use 2**14 registers, for a standard error of about 0.8%.
DISTINCT_PRECISION = 14
# Percentiles have a relative rank error of at most 1/10,000.
RANK_ACCURACY = 10_000

PERCENTILES = (1, 10, 25, 50, 75, 90, 99)


def estimate_distinct_counts_by_year(ratings: DataFrame) -> DataFrame:
    """Count rows and estimate distinct users, movies and sparsity per ``period``, in one scan.

    A period is a UTC year, ``unknown`` for rows without a timestamp, or ``all``.
    """
    merge_exprs = (
        "sum(n_rows) AS n_rows",
        "hll_union_agg(users) AS users",
        "hll_union_agg(movies) AS movies",
    )
    partial_sketches = aggregate(
        _with_merge_group(ratings),
        ["merge_group", utc_year().alias("year")],
        "count(*) AS n_rows",
        f"hll_sketch_agg(user_id, {DISTINCT_PRECISION}) AS users",
        f"hll_sketch_agg(movie_id, {DISTINCT_PRECISION}) AS movies",
    )
    period_sketches = partial_sketches.selectExpr(
        "explode(array(coalesce(string(year), 'unknown'), 'all')) AS period",
        "n_rows",
        "users",
        "movies",
    )
    # Add a placeholder row so that the ``all`` period is reported even for empty input.
    placeholder = ratings.sparkSession.sql(
        "SELECT 'all', 0L, binary(NULL), binary(NULL)"
    )
    estimates = aggregate(
        period_sketches.union(placeholder), ["period"], *merge_exprs
    ).selectExpr(
        "period",
        "n_rows",
        "hll_sketch_estimate(users) AS n_users",
        "hll_sketch_estimate(movies) AS n_movies",
    )
    return estimates.withColumn("pct_missing", pct_missing())


def estimate_activity_percentiles(
    ratings: DataFrame, percentiles: Sequence[int] = PERCENTILES
) -> DataFrame:
    """Estimate percentiles of the per-movie and per-user rating counts and mean ratings."""
    probabilities_sql = sql_double_array(pct / 100 for pct in percentiles)
    summaries = union_all(
        aggregate_ratings(filter_rated(ratings), key)
        .selectExpr(
            "count(*) AS n",
            f"percentile_approx(double(n), {probabilities_sql}, {RANK_ACCURACY}) AS counts",
            f"percentile_approx(mean_rating, {probabilities_sql}, {RANK_ACCURACY}) AS means",
        )
        .selectExpr(
            "n",
            f"stack(2, '{entity}_count', counts, '{entity}_mean', means) AS (measure, at)",
        )
        for entity, key in ENTITY_KEYS.items()
    )
    return summaries.selectExpr("*", "posexplode(at) AS (place, estimate)").selectExpr(
        "measure",
        f"array({', '.join(map(str, percentiles))})[place] AS pct",
        "n",
        "estimate",
    )


def find_frequent_movies(ratings: DataFrame, share: float = 0.001) -> DataFrame:
    """Return the heavy-hitter movies with their estimated row count, ``n_estimate``.

    Every movie with at least ``share`` of the rows is included, and none with under half that.
    A frequent-items sketch that tracks ``m`` movies overcounts by less than ``4 / m`` of the rows.
    It is sized for an error of ``share / 4``, and the cutoff is ``0.75 * share``.
    """
    max_tracked = math.ceil(16 / share)
    max_reported = math.ceil(2 / share)
    partial_sketches = aggregate(
        _with_merge_group(ratings),
        ["merge_group"],
        "count(*) AS n_rows",
        f"approx_top_k_accumulate(movie_id, {max_tracked}) AS sketch",
    )
    # Use a grouping key so that empty input yields no sketch rather than an unreadable empty one.
    merged_sketch = aggregate(
        partial_sketches.selectExpr("*", "n_rows > 0 AS filled"),
        ["filled"],
        "sum(n_rows) AS n_rows",
        f"approx_top_k_combine(sketch, {max_tracked}) AS sketch",
    )
    return (
        merged_sketch.selectExpr(
            "n_rows", f"inline(approx_top_k_estimate(sketch, {max_reported}))"
        )
        .filter(f"count >= n_rows * {sql_double(0.75 * share)}")
        .selectExpr("item AS movie_id", "count AS n_estimate")
    )


def _with_merge_group(df: DataFrame) -> DataFrame:
    return df.selectExpr(
        "*", f"spark_partition_id() % {NUM_MERGE_GROUPS} AS merge_group"
    )

"""Reproducible holdout splits, stratified by rating, with exact quotas.

Ratings are stratified by quartile. Within each stratum, rows are ordered by a seeded hash of user
and movie, and the first ``share`` of them, rounded up, are sampled.

There are at most four strata, so ranking each with a window would sort the whole table in four
tasks. Instead, rows are counted by stratum and bucket (the first byte of the hash). These counts
identify which of the 256 buckets fills each quota. Earlier buckets are sampled in full and later
ones are skipped, so only that boundary bucket has to be sorted.

Regardless of the number of holdouts, full-table counts are computed once: by rating and bucket, by
user and by movie. Later samples subtract the rows already held out, so they read only the leading
buckets.
"""

from __future__ import annotations

import math
from bisect import bisect_left
from collections import Counter, defaultdict
from collections.abc import Sequence
from dataclasses import dataclass
from fractions import Fraction
from functools import partial
from itertools import accumulate
from typing import NamedTuple

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from halfstar.defaults import HOLDOUT_FRACTION, SEED
from halfstar.functions.hashing import hex_prefix_to_long, seeded_digest
from halfstar.functions.numbers import sql_double, sql_long_array
from halfstar.operators import ordering
from halfstar.operators.lookup import LookupTable, can_broadcast, materialize_lookup
from halfstar.operators.quantiles import exact_quantiles, quantiles_from_counts
from halfstar.operators.relational import (
    USER_MOVIE_KEY,
    aggregate,
    filter_rated,
    union_all,
    union_with_label,
    repartition_if_small,
)
from halfstar.session import run_in_parallel
from halfstar.sources.scratch import materialize
from halfstar.sources.tables import RATINGS_SCHEMA, read_committed_table, write_tables

SPLIT_NAMES = ("train", "test", "validation")

# Star ratings have low cardinality, so one small count by rating and bucket gives both the
# quartiles and the bucket sizes. Above this many result rows, each is computed in a separate pass.
MAX_TALLY_ROWS = 25_000

_QUARTILES = (0, 0.25, 0.5, 0.75)


@dataclass(frozen=True)
class ColumnRoles:
    """Names of the user, item and rating columns in an input table.

    User and item IDs may be of any type but must not be null. ``ties`` lists the tie-breaker
    columns for rows that match on all three, sorted with nulls last.
    """

    user: str = "user_id"
    item: str = "movie_id"
    value: str = "rating"
    ties: tuple[str, ...] = ("rated_ts",)

    def as_ratings(self, rows: DataFrame) -> DataFrame:
        """Rename columns to internal names that avoid collisions in a split, preserving order."""
        renames = {self.user: "user_id", self.item: "movie_id", self.value: "rating"}
        renames |= {name: f"tie_{i}" for i, name in enumerate(self.ties)}
        if len(renames.keys() & rows.columns) < 3 + len(self.ties):
            raise ValueError(f"{self} must name different columns among {rows.columns}")
        return rows.toDF(
            *(renames.get(name, f"other_{i}") for i, name in enumerate(rows.columns))
        )


@dataclass(frozen=True)
class Splits:
    """Disjoint sets for training (train), model selection (test) and final evaluation (validation)."""

    train: DataFrame
    test: DataFrame
    validation: DataFrame

    @property
    def development(self) -> DataFrame:
        """The union of train and test: all data that may be used before final validation."""
        return self.train.unionByName(self.test)

    def by_name(self) -> dict[str, DataFrame]:
        """Return the three splits keyed by name."""
        return {name: getattr(self, name) for name in SPLIT_NAMES}

    def labelled(self) -> DataFrame:
        """Union all splits into one DataFrame with a ``split_name`` column."""
        labelled_df = union_with_label("split_name", self.by_name())
        return labelled_df.select(*self.train.columns, "split_name")

    def save(self, folder: str) -> Splits:
        """Write each split as a Parquet table and return the saved splits."""
        return Splits(**write_tables(folder, **self.by_name()))

    @classmethod
    def load(cls, spark: SparkSession, folder: str) -> Splits:
        """Load the splits written by :meth:`save`, rejecting partially written tables."""
        paths = (f"{folder}/{name}" for name in SPLIT_NAMES)
        return cls(
            *(read_committed_table(spark, path, RATINGS_SCHEMA) for path in paths)
        )


def mark_holdout(
    ratings: DataFrame,
    share: float = HOLDOUT_FRACTION,
    seed: int = SEED,
    salt: str = "outer",
    roles: ColumnRoles = ColumnRoles(),
) -> DataFrame:
    """Return the rated rows with ``stratum`` and ``is_holdout`` added, before cold-start repair."""
    renamed_df = roles.as_ratings(ratings)
    sampler = _HoldoutSampler(share, seed, salt, len(roles.ties))
    bucketed_df = _materialize_with_buckets(renamed_df, [sampler])
    marked = sampler.mark(
        bucketed_df, *_count_by_rating_and_bucket(bucketed_df, [sampler])
    )
    added_cols = "stratum", "is_holdout"
    combined_df = marked.near.union(marked.beyond).select(
        *renamed_df.columns, *added_cols
    )
    return combined_df.toDF(*ratings.columns, *added_cols)


def repair_holdout(train: DataFrame, holdout: DataFrame) -> DataFrame:
    """Move cold-start holdout rows to train; return all rows with ``split_name`` and ``moved``.

    The check runs once against the original ``train``, so all rows of an unseen user or movie move.
    """
    all_keys_df = train.select(USER_MOVIE_KEY).union(holdout.select(USER_MOVIE_KEY))
    totals = run_in_parallel(
        train.sparkSession,
        *(partial(_build_totals_lookup, all_keys_df, key) for key in USER_MOVIE_KEY),
    )
    relabelled_df = _with_known_flag(holdout, holdout, totals).selectExpr(
        *holdout.columns,
        "if(known, 'holdout', 'train') AS split_name",
        "NOT known AS moved",
    )
    return train.selectExpr("*", "'train' AS split_name", "false AS moved").unionByName(
        relabelled_df
    )


def split_in_two(
    ratings: DataFrame,
    share: float = HOLDOUT_FRACTION,
    seed: int = SEED,
    roles: ColumnRoles = ColumnRoles(),
) -> tuple[DataFrame, DataFrame]:
    """Split into development and validation; every validation user and movie is in development."""
    development, validation = split_holdouts(ratings, ["outer"], share, seed, roles)
    return development, validation


def split_in_three(
    ratings: DataFrame,
    share: float = HOLDOUT_FRACTION,
    seed: int = SEED,
    roles: ColumnRoles = ColumnRoles(),
) -> Splits:
    """Hold out validation, then test from the rest (default: ~81% train, 9% test, 10% validation)."""
    train, validation, test = split_holdouts(
        ratings, ["outer", "inner"], share, seed, roles
    )
    return Splits(train, test, validation)


def split_holdouts(
    ratings: DataFrame,
    salts: Sequence[str],
    share: float = HOLDOUT_FRACTION,
    seed: int = SEED,
    roles: ColumnRoles = ColumnRoles(),
) -> list[DataFrame]:
    """Return the remaining rated rows, followed by one holdout per salt.

    Each holdout is sampled from the rows left by the previous ones. A sampled row stays in the
    remaining set if its user or movie does not appear among the unsampled rows.
    """
    renamed_df = roles.as_ratings(ratings)
    samplers = [
        _HoldoutSampler(share, seed, salt, len(roles.ties), i)
        for i, salt in enumerate(salts)
    ]
    remaining_df = _materialize_with_buckets(renamed_df, samplers)
    # A key's depth is the maximum, over its rows, of each row's lowest bucket. All of its rows can
    # be held out only if sampling reaches that bucket.
    depth_expr = (
        f"max(least(255, {', '.join(sampler.bucket for sampler in samplers)})) AS depth"
    )
    counts_per_sampler, *totals = run_in_parallel(
        ratings.sparkSession,
        partial(_count_by_rating_and_bucket, remaining_df, samplers),
        *(
            partial(_build_totals_lookup, remaining_df, key, depth_expr)
            for key in USER_MOVIE_KEY
        ),
    )
    holdouts, max_bucket = [], 0
    for sampler, counts in zip(samplers, counts_per_sampler, strict=True):
        if counts and holdouts:
            held_out_df = union_all(holdouts)
            is_small = _fits_single_task(counts.total() * share)
            counts -= _count_by_rating_and_bucket(
                held_out_df.coalesce(1) if is_small else held_out_df, [sampler]
            )[0]
        candidates_df, unsampled_df, last_boundary = sampler.mark(remaining_df, counts)
        max_bucket = max(max_bucket, last_boundary)
        at_risk_totals = [
            lookup.with_table(lookup.table.filter(f"depth <= {max_bucket}"))
            for lookup in totals
        ]
        sampled_keys_df = union_all(
            df.select(USER_MOVIE_KEY)
            for df in (candidates_df.filter("is_holdout"), *holdouts)
        )
        flagged_df = _with_known_flag(candidates_df, sampled_keys_df, at_risk_totals)
        candidates_df = materialize(
            flagged_df.selectExpr(*remaining_df.columns, "is_holdout AND known held"),
            "drawn",
        )
        holdouts.append(candidates_df.filter("held").drop("held"))
        remaining_df = unsampled_df.select(remaining_df.columns).union(
            candidates_df.filter("NOT held").drop("held")
        )
    return [
        df.select(renamed_df.columns).toDF(*ratings.columns)
        for df in (remaining_df, *holdouts)
    ]


class _QuotaBoundary(NamedTuple):
    """The bucket that fills a stratum's quota, with its total and sampled row counts."""

    bucket: int
    n_rows: int
    n_drawn: int


class _MarkedRows(NamedTuple):
    """Rows up to and including the boundary buckets, rows after them, and the highest boundary."""

    near: DataFrame
    beyond: DataFrame
    deepest: int


@dataclass(frozen=True)
class _HoldoutSampler:
    share: float
    seed: int
    salt: str
    n_ties: int
    number: int = 0

    def __post_init__(self) -> None:
        if not 0 < self.share < 1:
            raise ValueError(
                f"the holdout share must lie between 0 and 1, not {self.share}"
            )

    @property
    def bucket(self) -> str:
        return f"bucket_{self.number}"

    def digest(self) -> Column:
        return seeded_digest(self.seed, self.salt, *USER_MOVIE_KEY)

    def mark(self, rows: DataFrame, counts: Counter | None) -> _MarkedRows:
        """Add ``stratum`` and ``is_holdout``, using counts by rating and bucket if available."""
        breaks, bucket_sizes = _compute_strata(rows, self.bucket, counts)
        rows = rows.withColumn("stratum", _stratum_column(breaks))
        unmarked_df = rows.selectExpr("*", "false AS is_holdout")
        if not bucket_sizes:
            return _MarkedRows(unmarked_df, unmarked_df, 0)
        boundaries = {
            stratum: _find_quota_boundary(bucket_sizes[stratum], self.share)
            for stratum in sorted(bucket_sizes)
        }
        boundary_buckets = {
            stratum: boundary.bucket for stratum, boundary in boundaries.items()
        }
        boundary_expr = _stratum_value_sql(boundary_buckets)

        cutoff_positions, n_boundary_rows = {}, 0
        for stratum, boundary in boundaries.items():
            cutoff_positions[stratum] = n_boundary_rows + boundary.n_drawn
            n_boundary_rows += boundary.n_rows
        # Unlike the per-stratum boundary expression, this literal is pushed down to the scan.
        rows = rows.filter(f"{self.bucket} <= {max(boundary_buckets.values())}")
        boundary_df = rows.filter(f"{self.bucket} = {boundary_expr}").withColumn(
            "digest", self.digest()
        )
        # Small samples are read and ranked in one task, and recomputed by each step that uses them.
        is_small = _fits_single_task(
            sum(map(Counter.total, bucket_sizes.values())) * self.share
        )
        boundary_df = boundary_df.coalesce(1) if is_small else boundary_df
        tie_breakers = (F.asc_nulls_last(f"tie_{i}") for i in range(self.n_ties))
        sort_cols = ["stratum", "digest", "rating", *tie_breakers]
        ranked_df = ordering.with_sorted_row_number(
            boundary_df, sort_cols, "position", at_most=n_boundary_rows
        )
        is_holdout_expr = (
            f"position <= {_stratum_value_sql(cutoff_positions)} AS is_holdout"
        )
        marked_boundary_df = ranked_df.selectExpr(*rows.columns, is_holdout_expr)
        before_boundary_df = rows.filter(f"{self.bucket} < {boundary_expr}").selectExpr(
            "*", "true AS is_holdout"
        )
        after_boundary_df = unmarked_df.filter(f"{self.bucket} > {boundary_expr}")
        candidates_df = before_boundary_df.union(
            marked_boundary_df
            if is_small
            else materialize(marked_boundary_df, "boundary")
        )
        return _MarkedRows(
            candidates_df, after_boundary_df, max(boundary_buckets.values())
        )


def _fits_single_task(n_rows: float) -> bool:
    return n_rows <= ordering.SINGLE_TASK_ROWS


def _materialize_with_buckets(
    ratings: DataFrame, draws: Sequence[_HoldoutSampler]
) -> DataFrame:
    """Materialize the rated rows with each sampler's hash bucket, so it is computed only once.

    Buckets that are likely to be sampled are written to separate files. Parquet statistics then
    let scans of the sampled and boundary rows skip all other files.
    """
    bucket_cols = {
        sampler.bucket: hex_prefix_to_long(sampler.digest(), 2) for sampler in draws
    }
    max_bucket = max(math.ceil(256 * sampler.share) for sampler in draws) + 1
    zone_expr = " + ".join(
        f"if({sampler.bucket} <= {max_bucket}, {1 << sampler.number}, 0)"
        for sampler in draws
    )
    zoned_df = (
        repartition_if_small(filter_rated(ratings))
        .withColumns(bucket_cols)
        .selectExpr("*", f"{zone_expr} AS zone")
    )
    return materialize(zoned_df, "bucketed", files_by="zone").drop("zone")


def _build_totals_lookup(rows: DataFrame, key: str, *aggregates: str) -> LookupTable:
    return materialize_lookup(aggregate(rows, [key], "count(*) AS n", *aggregates), key)


def _with_known_flag(
    rows: DataFrame, sampled_df: DataFrame, totals: Sequence[LookupTable]
) -> DataFrame:
    """Add ``known``: false if ``sampled_df`` has all ``n`` rows of the user or movie in ``totals``."""
    for lookup in totals:
        deltas_df = lookup.table.select(lookup.key, "n").union(
            sampled_df.selectExpr(lookup.key, "-1L")
        )
        cold_keys_df = aggregate(
            deltas_df, [lookup.key], f"sum(n) = 0 AS _lost_{lookup.key}"
        )
        cold_keys_df = cold_keys_df.filter(f"_lost_{lookup.key}")
        # These are a subset of the lookup keys, but Spark would estimate their size from ``sampled_df``.
        cold_keys_df = (
            F.broadcast(cold_keys_df) if can_broadcast(lookup.table) else cold_keys_df
        )
        rows = lookup.with_table(cold_keys_df).attach(rows, "left")
    return rows.selectExpr(
        "*", "_lost_user_id IS NULL AND _lost_movie_id IS NULL AS known"
    )


def _count_by_rating_and_bucket(
    rows: DataFrame, draws: Sequence[_HoldoutSampler]
) -> list[Counter | None]:
    """Count rows by rating and bucket for each sampler in one pass; None if there are too many groups."""
    explode_expr = f"posexplode(array({', '.join(sampler.bucket for sampler in draws)})) AS (draw, bucket)"
    exploded_df = rows.selectExpr("double(rating) AS rating", explode_expr)
    counts_df = exploded_df.groupBy(exploded_df.columns).count()
    counts_table = counts_df.limit(
        (max_rows := len(draws) * MAX_TALLY_ROWS) + 1
    ).toArrow()
    if len(counts_table) > max_rows:
        return [None] * len(draws)
    counts_per_sampler = [Counter() for _ in draws]
    for rating, sampler_index, bucket, n in zip(
        *counts_table.to_pydict().values(), strict=True
    ):
        counts_per_sampler[sampler_index][rating, bucket] = n
    return [
        counts if len(counts) <= MAX_TALLY_ROWS else None
        for counts in counts_per_sampler
    ]


def _compute_strata(
    rows: DataFrame, bucket: str, counts: Counter | None
) -> tuple[list[float], dict[int, Counter]]:
    """Return the upper rating bounds of the strata and the bucket sizes within each stratum."""
    if counts is not None:
        rating_counts = [(rating, n) for (rating, _), n in counts.items()]
        breaks = _breaks(quantiles_from_counts(rating_counts, _QUARTILES))
        group_counts = [
            (bisect_left(breaks, rating), bucket_id, n)
            for (rating, bucket_id), n in counts.items()
        ]
    else:
        values_df = rows.selectExpr("double(rating) AS rating")
        breaks = _breaks(exact_quantiles(values_df, "rating", _QUARTILES))
        group_counts = rows.groupBy(_stratum_column(breaks), bucket).count().collect()
    bucket_sizes: dict[int, Counter] = defaultdict(Counter)
    for stratum, bucket_id, n in group_counts:
        bucket_sizes[stratum][bucket_id] += n
    return breaks, bucket_sizes


def _breaks(min_and_quartiles: list[float]) -> list[float]:
    """Return the distinct quartiles above the minimum rating."""
    return sorted(set(min_and_quartiles))[1:]


def _stratum_column(breaks: list[float]) -> Column:
    return F.expr(
        " + ".join(
            ["int(0)", *(f"int(rating > {sql_double(bound)})" for bound in breaks)]
        )
    )


def _find_quota_boundary(bucket_sizes: Counter, share: float) -> _QuotaBoundary:
    buckets, sizes = zip(*sorted(bucket_sizes.items()), strict=True)
    cumulative_sizes = list(accumulate(sizes))
    quota = math.ceil(cumulative_sizes[-1] * Fraction(str(share)))
    index = bisect_left(cumulative_sizes, quota)
    return _QuotaBoundary(
        buckets[index], sizes[index], quota - (cumulative_sizes[index] - sizes[index])
    )


def _stratum_value_sql(values: dict[int, int]) -> str:
    """Build SQL to look up a value by stratum, or a literal (for pushdown) if all values are equal."""
    if len(set(values.values())) == 1:
        return str(max(values.values()))
    return f"{sql_long_array([values.get(stratum, 0) for stratum in range(max(values) + 1)])}[stratum]"

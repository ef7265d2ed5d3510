"""Point-in-time features that use only data from before each rating, to prevent leakage.

Running totals are computed by user, by movie and globally, with one shuffle each. A running total
over a hot key, or over all ratings, would run in a single task, so time is split into periods with
roughly equal row counts. Each such window covers only one period and is offset by the totals of
the preceding periods.
"""

from __future__ import annotations

import math
from collections import Counter
from collections.abc import Sequence
from dataclasses import dataclass

from pyspark.ml.feature import Bucketizer
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from halfstar.functions.dates import SECONDS_PER_DAY
from halfstar.operators.lookup import keys_of
from halfstar.operators.relational import USER_MOVIE_KEY, ENTITY_KEYS
from halfstar.session import get_task_count

# Target number of rows per period, which determines the size of the largest window partitions.
PERIOD_ROWS = 100_000

_TOTAL_COLUMNS = ("_n", "_total", "_first_ts")
_SAMPLES_PER_PERIOD = 100
# Timestamps up to this value are exactly representable as doubles.
_MAX_EXACT_SECONDS = 2**53


def with_history_features(ratings: DataFrame) -> DataFrame:
    """Add the global mean of all earlier ratings, plus per-movie and per-user history statistics.

    The statistics are the count ``_n``, the ``_mean``, and the whole ``_days`` since the first
    rating. Only rated rows with a strictly earlier timestamp count. Rows without a timestamp get
    null in all new columns.
    """
    dated = ratings.filter("rated_ts IS NOT NULL")
    periods = _TimePartitions.of(dated)
    rows, feature_exprs = dated, []
    # Totals compress far better than means, and user totals better than movie totals, so go first.
    for side, key in reversed(ENTITY_KEYS.items()):
        if hot_keys := keys_of(dated, key).hot_keys:
            with_totals = periods.with_totals_before(
                rows, [key], F.col(key).isin(*hot_keys)
            )
        else:
            partitioned = rows.repartition(
                get_task_count(rows.sparkSession, periods.n_rows), key
            )
            running_totals = (
                agg.over(_preceding_window("rated_ts", [key]))
                for agg in _history_aggregates()
            )
            with_totals = partitioned.withColumns(
                dict(zip(_TOTAL_COLUMNS, running_totals, strict=True))
            )
        rows = with_totals.selectExpr(
            *(f"`{name}`" for name in rows.columns),
            f"_n AS {side}_n",
            f"_total AS {side}_total",
            f"(rated_ts - _first_ts) div {SECONDS_PER_DAY} AS {side}_days",
        )
        mean_expr = f"try_divide({side}_total, {side}_n) AS {side}_mean"
        feature_exprs = [f"{side}_n", mean_expr, f"{side}_days", *feature_exprs]
    feature_exprs = map(F.expr, ["try_divide(_total, _n) AS past_mean", *feature_exprs])
    features = periods.with_totals_before(rows, [], F.lit(True)).select(
        *ratings.columns, *feature_exprs
    )
    return features.unionByName(
        ratings.filter("rated_ts IS NULL"), allowMissingColumns=True
    )


@dataclass(frozen=True)
class _TimePartitions:
    """Start timestamps of the periods that partition the ``dated`` rows.

    A heavily skewed (``crowded``) timestamp, e.g. from a bulk import, gets its own period. Its rows
    are never in each other's history, so they can be salted across ``lanes`` window partitions.
    """

    dated: DataFrame
    n_rows: int
    starts: list[int]
    crowded: list[int]
    lanes: int

    @classmethod
    def of(cls, dated: DataFrame) -> _TimePartitions:
        """Split time at quantiles. They only affect partitioning, so a sample is sufficient."""
        n_rows, boundary_counts = dated.count(), Counter()
        if (n_periods := math.ceil(n_rows / PERIOD_ROWS)) > 1:
            sample = dated.select("rated_ts").sample(
                min(1.0, _SAMPLES_PER_PERIOD / PERIOD_ROWS), 0
            )
            probabilities = [i / n_periods for i in range(1, n_periods)]
            quantiles = sample.approxQuantile(
                "rated_ts", probabilities, 0.1 / n_periods
            )
            boundary_counts.update(
                int(ts) for ts in quantiles if abs(ts) < _MAX_EXACT_SECONDS
            )
        hot_timestamps = [
            ts for ts, occurrences in boundary_counts.items() if occurrences > 1
        ]
        starts = sorted({0, *boundary_counts, *(ts + 1 for ts in hot_timestamps)})
        return cls(
            dated,
            n_rows,
            starts,
            hot_timestamps,
            max(boundary_counts.values(), default=0) + 1,
        )

    def with_totals_before(
        self, rows: DataFrame, keys: Sequence[str], is_hot: Column
    ) -> DataFrame:
        """Add ``_n``, ``_total`` and ``_first_ts`` of the earlier ratings with the same ``keys``.

        ``rows`` must be the dated rows, plus any extra columns. Only hot keys are split by period.
        """
        n, total, first_ts = _history_aggregates()
        n_salts = F.when(
            is_hot & F.col("rated_ts").isin(self.crowded), self.lanes
        ).otherwise(1)
        by_period = self._numbered(self.dated.filter(is_hot)).groupBy(*keys, "_period")
        totals = by_period.agg(n, total, first_ts, F.max(n_salts))
        prior_periods = _preceding_window("_period", keys)
        offsets = totals.toDF(
            *keys, "_period", "n", "total", "first_ts", "lanes"
        ).select(
            *keys,
            "_period",
            F.sum("n").over(prior_periods).alias("_n"),
            F.sum("total").over(prior_periods).alias("_total"),
            F.min("first_ts").over(prior_periods).alias("_first_ts"),
            F.sequence(F.lit(0), F.col("lanes") - 1).alias("_lane"),
        )
        salted_period = F.col("_period") * self.lanes + F.col("_lane")
        offsets = offsets.withColumn("_lane", F.explode("_lane")).withColumn(
            "_stretch", salted_period
        )

        salt = (
            F.pmod(F.hash(F.spark_partition_id(), *USER_MOVIE_KEY), n_salts)
            if self.crowded
            else F.lit(0)
        )
        salted = self._numbered(rows).withColumn("_lane", salt)
        salted = salted.withColumn(
            "_stretch", F.when(is_hot, salted_period).otherwise(-1)
        )
        partition_keys = [*keys, "_stretch"]
        n_tasks = get_task_count(rows.sparkSession, self.n_rows)
        salted, offsets = (
            df.drop("_period", "_lane").repartition(n_tasks, *partition_keys)
            for df in (salted, offsets)
        )
        prior_rows = _preceding_window("rated_ts", partition_keys)
        return salted.join(
            offsets.hint("shuffle_hash"), partition_keys, "left"
        ).withColumns(
            {
                "_n": F.zeroifnull("_n") + n.over(prior_rows),
                "_total": F.zeroifnull("_total")
                + F.coalesce(total.over(prior_rows), F.lit(0)),
                "_first_ts": F.coalesce("_first_ts", first_ts.over(prior_rows)),
            }
        )

    def _numbered(self, rows: DataFrame) -> DataFrame:
        splits = [-math.inf, *map(float, self.starts), math.inf]
        bucketed = Bucketizer(
            splits=splits, inputCol="rated_ts", outputCol="_bucket"
        ).transform(rows)
        return bucketed.withColumn("_period", F.col("_bucket").cast("long")).drop(
            "_bucket"
        )


def _history_aggregates() -> tuple[Column, Column, Column]:
    rated_at = F.when(F.col("rating").isNotNull(), F.col("rated_ts"))
    return F.count("rating"), F.sum("rating"), F.min(rated_at)


def _preceding_window(order_col: str, keys: Sequence[str]):
    """Return a window over rows with the same ``keys`` and a strictly lower integer ``order_col``."""
    return (
        Window.partitionBy(*keys)
        .orderBy(order_col)
        .rangeBetween(Window.unboundedPreceding, -1)
    )

"""Histograms as DataFrames, including empty bins.

Bins are centred on multiples of their width. Each bin includes its upper edge, and the first bin
also includes its lower edge. This matters for ratings, since half stars fall exactly on the edges
of bins of width 0.2.
"""

from __future__ import annotations

import math
from functools import partial

from pyspark.sql import DataFrame

from halfstar.functions.numbers import sql_double
from halfstar.operators.profile import RatingTotals
from halfstar.operators.relational import aggregate, union_with_label
from halfstar.session import run_in_parallel
from halfstar.sources.scratch import materialize_measured

# Values within this fraction of the bin width from an edge are treated as on the edge.
BIN_EDGE_TOLERANCE = 1e-8
# Width of the single bin used for a constant column.
CONSTANT_DATA_BIN_WIDTH = 0.1


def histogram(
    rows: DataFrame, value: str, bins: int = 30, width: float | None = None
) -> DataFrame:
    """Count the non-null results of the SQL expression ``value`` per ``bin``, ``lo`` to ``hi``.

    If ``width`` is omitted, it is chosen so that the values span ``bins`` bins. Every row also has
    the overall ``mean``. ``rows`` is scanned once, to count its distinct values.
    """
    if bins < 2 or (width is not None and width <= 0):
        raise ValueError("a histogram needs at least two bins, of positive width")
    values = rows.selectExpr(f"{value} AS value").filter("value IS NOT NULL")
    value_counts, stats = materialize_measured(
        aggregate(values, ["value"], "count(*) AS n"),
        "tally",
        smallest="min(value)",
        largest="max(value)",
        mean="sum(value * n) / sum(n)",
    )
    min_value = stats["smallest"] or 0
    max_value = stats["largest"] or 0
    width = width or (max_value - min_value) / (bins - 1) or CONSTANT_DATA_BIN_WIDTH
    origin = (math.floor(min_value / width - 0.5 + BIN_EDGE_TOLERANCE) + 0.5) * width
    n_bins = max(1, math.ceil((max_value - origin) / width - BIN_EDGE_TOLERANCE))

    start, step, tolerance = map(sql_double, (origin, width, BIN_EDGE_TOLERANCE))
    bin_expr = f"greatest(1, ceil((value - {start}) / {step} - {tolerance})) - 1 AS bin"
    all_bins = rows.sparkSession.range(0 if stats["mean"] is None else n_bins)
    binned = value_counts.selectExpr(bin_expr, "n").union(
        all_bins.selectExpr("id", "0L")
    )
    return aggregate(binned, ["bin"], "sum(n) AS n").selectExpr(
        "int(bin) AS bin",
        f"{start} + bin * {step} AS lo",
        f"{start} + (bin + 1) * {step} AS hi",
        "n",
        f"{sql_double(stats['mean'])} AS mean",
    )


def of_ratings(ratings: DataFrame, width: float = 0.2) -> DataFrame:
    """Return a histogram of rating values, with the overall ``mean_rating`` for reference."""
    return histogram(ratings, "rating", width=width).withColumnRenamed(
        "mean", "mean_rating"
    )


def of_means(totals: RatingTotals, bins: int = 30) -> DataFrame:
    """Return histograms of the mean rating per movie and per user, labelled by ``side``."""
    return _build_movie_and_user_histograms(totals, "mean_rating", bins)


def of_activity(totals: RatingTotals, bins: int = 30) -> DataFrame:
    """Return log-binned histograms of the row count per movie and per user, labelled by ``side``."""
    log_histograms = _build_movie_and_user_histograms(totals, "log10(n)", bins)
    return log_histograms.selectExpr(
        "side", "bin", "pow(10, lo) AS lo", "pow(10, hi) AS hi", "n"
    )


def _build_movie_and_user_histograms(
    totals: RatingTotals, value: str, bins: int
) -> DataFrame:
    jobs = (partial(histogram, table, value, bins) for table in totals)
    movie_hist, user_hist = run_in_parallel(totals.movie.sparkSession, *jobs)
    return union_with_label("side", {"movie": movie_hist, "user": user_hist}).drop(
        "mean"
    )

"""Exact, linearly interpolated quantiles. Empty input yields an empty list."""

from __future__ import annotations

import math
from bisect import bisect_right
from collections.abc import Callable, Iterable, Sequence
from itertools import accumulate

from pyspark.sql import DataFrame

from halfstar.functions.numbers import sql_in
from halfstar.operators.ordering import with_sorted_row_number


def quantiles_from_counts(
    value_counts: Iterable[tuple[float, int]], probabilities: Sequence[float]
) -> list[float]:
    """Compute quantiles from a small frequency table of ``(value, count)`` pairs."""
    value_counts = sorted(value_counts)
    cumulative_counts = list(accumulate(count for _, count in value_counts))
    positions = _quantile_positions(
        probabilities, cumulative_counts[-1] if cumulative_counts else 0
    )
    return _interpolate(
        positions, lambda index: value_counts[bisect_right(cumulative_counts, index)][0]
    )


def exact_quantiles(
    df: DataFrame, column: str, probabilities: Sequence[float]
) -> list[float]:
    """Compute exact quantiles of a column of any cardinality.

    Spark's ``percentile`` collects all distinct values in one task. This uses a distributed sort
    instead and collects only the required positions.
    """
    sorted_df = with_sorted_row_number(
        df.select(column).dropna(), [column], "_position"
    )
    positions = _quantile_positions(probabilities, sorted_df.count())
    indices = [
        round_fn(pos) for pos in positions for round_fn in (math.floor, math.ceil)
    ]
    indexed = sorted_df.selectExpr("_position - 1 AS _index", column)
    return _interpolate(
        positions, dict(indexed.filter(sql_in("_index", indices)).collect()).get
    )


def _quantile_positions(probabilities: Sequence[float], n_values: int) -> list[float]:
    return [p * (n_values - 1) for p in probabilities] if n_values else []


def _interpolate(
    positions: list[float], value_at: Callable[[int], float]
) -> list[float]:
    bounds = (
        (value_at(math.floor(pos)), value_at(math.ceil(pos))) for pos in positions
    )
    return [
        lo + (pos % 1) * (hi - lo)
        for pos, (lo, hi) in zip(positions, bounds, strict=True)
    ]

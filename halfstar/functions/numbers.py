"""Numeric expressions shared by the models and reports."""

from __future__ import annotations

from collections.abc import Iterable, Sequence

from pyspark.sql import Column
from pyspark.sql import functions as F

from halfstar.defaults import RATING_SCALE


def sql_double(value: float | None) -> str:
    """Format a float as a lossless SQL double; a bare ``0.25`` would be parsed as a decimal."""
    return (
        "CAST(NULL AS DOUBLE)"
        if value is None
        else f"CAST('{float(value)!r}' AS DOUBLE)"
    )


def sql_double_array(values: Iterable[float]) -> str:
    """Format floats as a SQL array."""
    return f"CAST(array({', '.join(map(sql_double, values))}) AS ARRAY<DOUBLE>)"


def sql_long_array(values: Sequence[int]) -> str:
    """Format integers as a SQL array, which is much cheaper to send to the JVM than many literals."""
    return f"CAST(array({', '.join(f'{value}L' for value in values)}) AS ARRAY<BIGINT>)"


def sql_in(column: str, values: Sequence[int]) -> str:
    """Build a SQL ``IN`` predicate for an integer column, or ``false`` if ``values`` is empty."""
    return (
        f"{column} IN ({', '.join(f'{value}L' for value in values)})"
        if values
        else "false"
    )


def round_for_ordering(value: str, decimals: int = 9) -> Column:
    """Round a computed value for use as a sort key.

    Distributed floating-point sums differ in their last bits between runs; rounding first keeps
    that noise from breaking ties.
    """
    return F.expr(f"round({value}, {decimals})")


def is_valid_rating(rating: str = "rating") -> Column:
    """Check that a rating is between 0.5 and 5 in steps of 0.5; null for a null rating."""
    return F.expr(f"{rating} IN ({', '.join(map(sql_double, RATING_SCALE))})")


def squared_error(pred: str = "pred", actual: str = "rating") -> Column:
    """Square the difference of two columns or SQL expressions; null if either is null or NaN."""
    return F.expr(f"nanvl(pow(({pred}) - ({actual}), 2), NULL)")


def rmse(pred: str = "pred", actual: str = "rating") -> Column:
    """Aggregate the root mean squared error over rows where both values are present."""
    return F.sqrt(F.avg(squared_error(pred, actual)))


def sql_sum_squared_deviations(
    centre: str, n: str, total: str, sum_squares: str
) -> str:
    """Build SQL for ``sum((x - centre) ** 2)`` from the count, sum and sum of squares of ``x``.

    This allows an effect to be subtracted after the rows have been aggregated.
    """
    return f"({sum_squares} - 2 * ({centre}) * {total} + {n} * pow({centre}, 2))"


def pct_missing() -> Column:
    """Return the sparsity in percent of an ``n_users`` by ``n_movies`` matrix of ``n_rows`` ratings."""
    return F.expr("100 * (1 - try_divide(n_rows, CAST(n_users AS DOUBLE) * n_movies))")

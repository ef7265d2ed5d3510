"""Conjugate gradient solver for linear systems stored as one DataFrame row per unknown."""

from __future__ import annotations

import logging
from collections.abc import Callable
from dataclasses import dataclass

from pyspark.sql import DataFrame

from halfstar.functions.numbers import sql_double
from halfstar.sources.scratch import materialize_measured, release

log = logging.getLogger(__name__)


@dataclass(frozen=True)
class Convergence:
    """Convergence status of a fit. Every unknown is within ``error_bound`` of its exact value."""

    converged: bool
    iterations: int
    error_bound: float

    def require(self) -> None:
        """Raise ``RuntimeError`` if the fit did not converge."""
        if not self.converged:
            raise RuntimeError(f"the fit did not converge: {self}")


def conjugate_gradient(
    system_df: DataFrame,
    key: str,
    apply_coupling: Callable[[DataFrame], DataFrame],
    error_bound_sql: str,
    tolerance: float,
    max_iterations: int,
) -> tuple[DataFrame, Convergence]:
    """Solve the symmetric positive definite system ``(D + C) x = rhs``, replacing ``rhs`` by ``x``.

    ``system_df`` has one row per unknown with its ``rhs`` and its ``diagonal`` entry of ``D``,
    which also serves as the preconditioner. ``apply_coupling`` multiplies by ``C``, mapping
    ``(key, value)`` rows to ``(key, coupled)`` rows. ``error_bound_sql`` is a SQL aggregate of the
    residual ``r`` that bounds the error; the solver stops once it is within ``tolerance``.

    Uses the Chronopoulos-Gear variant, which needs both inner products at the same point in an
    iteration. They are collected as metrics while the iteration's state is materialized.
    """
    passthrough_cols = system_df.drop("rhs").columns
    state_df = system_df.selectExpr(
        *passthrough_cols, "0D AS x", "rhs AS r", "0D AS p", "0D AS s"
    )
    previous_df = None
    gamma = float("inf")
    alpha = 1.0
    for iteration in range(max_iterations + 1):
        coupled_df = apply_coupling(state_df.selectExpr(key, "r / diagonal AS value"))
        materialized_df, metrics = materialize_measured(
            state_df.join(coupled_df, key),
            "solver",
            gamma="sum(r * r / diagonal)",
            delta="sum((r + coupled) * r / diagonal)",
            bound=f"coalesce({error_bound_sql}, 0D)",
        )
        if previous_df is not None:
            release(previous_df)
        convergence = Convergence(
            metrics["bound"] <= tolerance, iteration, metrics["bound"]
        )
        log.debug("%s", convergence)
        if convergence.converged:
            break
        beta = metrics["gamma"] / gamma
        gamma = metrics["gamma"]
        alpha = gamma / (metrics["delta"] - beta * gamma / alpha)
        beta_sql = sql_double(beta)
        alpha_sql = sql_double(alpha)
        direction_exprs = (
            f"r / diagonal + {beta_sql} * p AS p",
            f"r + coupled + {beta_sql} * s AS s",
        )
        state_df = materialized_df.selectExpr(
            *passthrough_cols, "x", "r", *direction_exprs
        ).selectExpr(
            *passthrough_cols,
            f"x + {alpha_sql} * p AS x",
            f"r - {alpha_sql} * s AS r",
            "p",
            "s",
        )
        previous_df = materialized_df
    log.log(
        logging.INFO if convergence.converged else logging.WARNING,
        "solver ended: %s",
        convergence,
    )
    return materialized_df.select(*passthrough_cols, "x"), convergence

"""A generic additive model of a numeric column, with one effect per grouping column.

    value = mu + effect of the first column's group + effect of the second's + ...

As in :mod:`halfstar.models.effects`, each effect is fitted once, in order: a group's effect is the
sum of the residuals of the preceding terms, divided by its size plus ``lam``. Group keys can be of
any type, including null, and are matched exactly. Each effect is one grouped sum, with one column
per regularization strength.

The input is scanned at most three times, regardless of the number of effects. After the first two
effects, usually item and user, rows are pre-aggregated into one cell per combination of the
remaining group keys.
"""

from __future__ import annotations

from collections.abc import Sequence
from dataclasses import dataclass, replace

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from halfstar.defaults import LAMBDA
from halfstar.functions.numbers import sql_double, sql_sum_squared_deviations
from halfstar.functions.text import quoted_col
from halfstar.models.effects import shrunk_effect_sql
from halfstar.operators.lookup import (
    LookupTable,
    keys_of,
    prepare_lookup,
    materialize_lookup,
    store_lookup_measured,
)
from halfstar.operators.relational import aggregate
from halfstar.sources.scratch import materialize
from halfstar.sources.tables import (
    read_committed_table,
    small_table,
    write_table,
    write_tables,
)

_SUMMARY_SCHEMA = """value string, columns array<string>, lambdas array<double>,
    mu double, n_train bigint"""


def is_finite(value: Column) -> Column:
    """Return whether a number is neither NaN nor infinite, or null for null input."""
    return F.abs(value.cast("double")) < float("inf")


@dataclass(frozen=True)
class GroupEffects:
    """The model fitted for each of ``lambdas``, with one distributed table per grouping column.

    The first table stores only each group's count and sum, from which the effect for any ``lam``
    can be derived. This keeps rows narrow for the second join, which is usually their last shuffle.
    """

    value: str
    columns: tuple[str, ...]
    lambdas: tuple[float, ...]
    mu: float | None = None
    n_train: int = 0
    tables: tuple[LookupTable, ...] = ()

    def predict(self, df: DataFrame, lam: float | None = None) -> DataFrame:
        """Add ``pred`` for a fitted ``lam`` (the first by default); null for unseen groups."""
        lam = self.lambdas[0] if lam is None else lam
        joined = df.select(F.struct("*").alias("row"), *self._groups())
        for table in self.tables:
            lookup = prepare_lookup(
                df.select(self._groups()), table.table, table.key, null_safe=True
            )
            joined = lookup.attach(joined, "left")
        terms = (
            self._effect(effect_idx, lam) for effect_idx in range(len(self.tables))
        )
        input_cols = (
            F.col("row")[name].alias(name) for name in df.columns if name != "pred"
        )
        return joined.select(
            *input_cols, F.expr(" + ".join([sql_double(self.mu), *terms])).alias("pred")
        )

    def errors(self, df: DataFrame) -> DataFrame:
        """Compute ``n_effects, lam, n_scored, rmse`` in one pass, skipping rows with no prediction.

        The full model is evaluated for every ``lam``. For the first ``lam``, the mean-only model
        and each prefix of the effects are evaluated too. Effects after the second are applied to
        the moments of pre-aggregated cells, so their tables are never joined to the input rows.
        """
        joined, residuals = self._residuals(self._observations(df), "left")
        remaining_keys = [
            f"group_{effect_idx}" for effect_idx in range(2, len(self.tables))
        ]
        moments, agg_exprs = {}, {}
        for step_idx, ((n_effects, lam), residual) in enumerate(residuals.items()):
            moments[n_effects, lam] = n, sum_col, sum_sq_col = (
                f"m_{n_effects}",
                f"l_{step_idx}",
                f"s_{step_idx}",
            )
            agg_exprs |= {n: f"count({residual})", sum_col: f"sum({residual})"}
            agg_exprs[sum_sq_col] = f"sum(({residual}) * ({residual}))"
        cells = aggregate(
            joined,
            remaining_keys,
            *(f"{expr} AS {name}" for name, expr in agg_exprs.items()),
        )
        score_exprs = {
            step: (n, sum_sq_col) for step, (n, _, sum_sq_col) in moments.items()
        }
        for effect_idx in range(2, len(self.tables)):
            cells = self.tables[effect_idx].attach(cells, "left")
            for lam in (
                self.lambdas if effect_idx == len(self.tables) - 1 else self.lambdas[:1]
            ):
                offset_sql = " + ".join(
                    self._effect(i, lam) for i in range(2, effect_idx + 1)
                )
                n = f"if({offset_sql} IS NULL, 0, m_2)"
                score_exprs[effect_idx + 1, lam] = n, sql_sum_squared_deviations(
                    offset_sql, *moments[2, lam]
                )
        structs_sql = ", ".join(
            f"struct({n_effects} AS n_effects, {sql_double(lam)} AS lam,"
            f" nvl(sum({n}), 0) AS n_scored, sqrt(try_divide(abs(sum({sse})), sum({n}))) AS rmse)"
            for (n_effects, lam), (n, sse) in score_exprs.items()
            if n_effects == len(self.tables) or lam == self.lambdas[0]
        )
        return cells.selectExpr(f"array({structs_sql}) AS steps").selectExpr(
            "inline(steps)"
        )

    def save(self, path: str) -> None:
        """Save the model as new Parquet tables. The summary is written last and commits it."""
        write_tables(path, **{table.key: table.table for table in self.tables})
        summary = self.value, self.columns, self.lambdas, self.mu, self.n_train
        spark = self.tables[0].table.sparkSession
        write_table(small_table(spark, [summary], _SUMMARY_SCHEMA), f"{path}/summary")

    @classmethod
    def load(cls, spark: SparkSession, path: str) -> GroupEffects:
        """Load a model committed by :meth:`save`."""
        summary = read_committed_table(
            spark, f"{path}/summary", _SUMMARY_SCHEMA
        ).first()
        value_col, group_cols, lambdas, mu, n_train = summary
        keys = (f"group_{effect_idx}" for effect_idx in range(len(group_cols)))
        tables = (
            LookupTable(spark.read.parquet(f"{path}/{key}"), key, (), True)
            for key in keys
        )
        return cls(
            value_col, tuple(group_cols), tuple(lambdas), mu, n_train, tuple(tables)
        )

    @classmethod
    def fit(
        cls,
        train: DataFrame,
        value_col: str,
        group_cols: Sequence[str],
        lambdas: Sequence[float] = (LAMBDA,),
    ) -> GroupEffects:
        """Fit an effect for each of ``group_cols`` on the rows where ``value_col`` is finite."""
        if not group_cols:
            raise ValueError("name at least one column whose groups get an effect")
        model = cls(value_col, tuple(group_cols), tuple(map(float, lambdas)))
        observations = model._observations(train)
        totals = aggregate(
            observations, ["group_0"], "count(*) AS n", "sum(value) AS total"
        )
        first_table, metrics = store_lookup_measured(
            totals, "group_0", mu="sum(total) / sum(n)"
        )
        model = replace(model, mu=metrics["mu"], n_train=metrics["n_rows"])._with_table(
            first_table
        )
        if len(group_cols) > 1:
            model = model._with_second_effect(observations)
        return model._with_later_effects(observations) if len(group_cols) > 2 else model

    def _with_second_effect(self, df: DataFrame) -> GroupEffects:
        joined, residuals = self._residuals(df, "inner")
        if len(self.lambdas) > 1:
            joined = keys_of(df, "group_1", null_safe=True).lay_out(joined)
        return self._with_effect(
            joined, "count(*)", [residuals[1, lam] for lam in self.lambdas]
        )

    def _with_later_effects(self, df: DataFrame) -> GroupEffects:
        """Fit each remaining effect on cells of ``n_rows`` rows grouped by the remaining keys."""
        cells, residuals_by_step = self._residuals(df, "inner")
        model, count_sql, residuals = (
            self,
            "count(*)",
            [residuals_by_step[2, lam] for lam in self.lambdas],
        )
        residual_cols = [f"rest_{lam_idx}" for lam_idx in range(len(residuals))]
        for effect_idx in range(2, len(self.columns)):
            remaining_keys = [
                f"group_{i}" for i in range(effect_idx, len(self.columns))
            ]
            agg_exprs = (
                f"sum({residual}) AS {name}"
                for residual, name in zip(residuals, residual_cols, strict=True)
            )
            cells = aggregate(
                cells, remaining_keys, f"{count_sql} AS n_rows", *agg_exprs
            )
            cells = materialize(cells, "cells") if len(remaining_keys) > 1 else cells
            count_sql = "sum(n_rows)"
            model = model._with_effect(cells, count_sql, residual_cols)
            cells = model.tables[effect_idx].attach(cells)
            residuals = [
                f"{name} - n_rows * {self._effect(effect_idx, lam)}"
                for name, lam in zip(residual_cols, self.lambdas, strict=True)
            ]
        return model

    def _with_effect(
        self, df: DataFrame, count_sql: str, residuals: Sequence[str]
    ) -> GroupEffects:
        """Fit the next effect, given SQL for the group size and for the residual per ``lam``."""
        effect_idx = len(self.tables)
        effect_exprs = (
            f"{shrunk_effect_sql(f'sum({residual})', lam, count_sql)} AS effect_{effect_idx}_{lam_idx}"
            for lam_idx, (residual, lam) in enumerate(
                zip(residuals, self.lambdas, strict=True)
            )
        )
        key = f"group_{effect_idx}"
        return self._with_table(
            materialize_lookup(
                aggregate(df, [key], f"{count_sql} AS n", *effect_exprs), key
            )
        )

    def _with_table(self, lookup: LookupTable) -> GroupEffects:
        table = lookup.table.withColumnRenamed("n", f"n_{len(self.tables)}")
        return replace(
            self, tables=(*self.tables, replace(lookup, table=table, null_safe=True))
        )

    def _groups(self) -> list[Column]:
        return [
            quoted_col(name).alias(f"group_{effect_idx}")
            for effect_idx, name in enumerate(self.columns)
        ]

    def _observations(self, df: DataFrame) -> DataFrame:
        value = quoted_col(self.value).cast("double")
        return df.filter(is_finite(value)).select(value.alias("value"), *self._groups())

    def _effect(self, effect_idx: int, lam: float) -> str:
        """Return SQL for one effect. Its lookup table must already be joined."""
        lam_idx = self.lambdas.index(lam)
        if effect_idx:
            return f"effect_{effect_idx}_{lam_idx}"
        return shrunk_effect_sql(f"total - n_0 * {sql_double(self.mu)}", lam, "n_0")

    def _residuals(self, df: DataFrame, how: str) -> tuple[DataFrame, dict[tuple, str]]:
        """Join the first two tables; return the result and residual SQL by ``(n_effects, lam)``."""
        residuals_by_step, residuals = {}, dict.fromkeys(
            self.lambdas, f"value - {sql_double(self.mu)}"
        )
        for effect_idx, table in enumerate(leading_tables := self.tables[:2]):
            residuals_by_step[effect_idx, self.lambdas[0]] = residuals[self.lambdas[0]]
            df = table.attach(df, how)
            residuals = {
                lam: f"{residual} - {self._effect(effect_idx, lam)}"
                for lam, residual in residuals.items()
            }
        return df, residuals_by_step | {
            (len(leading_tables), lam): residual for lam, residual in residuals.items()
        }

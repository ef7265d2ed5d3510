"""Model selection on any table of users, items and values, with configurable effect columns."""

from __future__ import annotations

from collections.abc import Sequence
from functools import cached_property
from itertools import batched

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from halfstar.defaults import HOLDOUT_FRACTION, LAMBDA_GRID, SEED
from halfstar.functions.text import quoted_col
from halfstar.models.grouped import GroupEffects, is_finite
from halfstar.models.tuning import MAX_GRID_COLUMNS, get_best_lambda, mark_best
from halfstar.operators.relational import union_with_label
from halfstar.operators.split import ColumnRoles, split_in_three
from halfstar.sources.scratch import scratch_scope
from halfstar.sources.tables import small_table


class TableStudy:
    """Model selection that splits the input eagerly and computes all later stages lazily.

    Rows without a user, an item or a finite value are dropped; duplicates are kept. ``effects``
    may name columns of any type and need not include the user or item. Validation rows are read
    only by the last step of :meth:`error_table`.
    """

    def __init__(
        self,
        rows: DataFrame,
        user: str,
        item: str,
        value: str,
        effects: Sequence[str],
        share: float = HOLDOUT_FRACTION,
        seed: int = SEED,
        lambdas: Sequence[float] = LAMBDA_GRID,
    ):
        if not effects or value in effects:
            raise ValueError(
                f"the effects must be one or more columns other than {value}"
            )
        tiebreak_cols = tuple(
            name for name in dict.fromkeys(effects) if name not in (user, item)
        )
        is_valid = (
            quoted_col(user).isNotNull()
            & quoted_col(item).isNotNull()
            & is_finite(quoted_col(value))
        )
        columns = (
            quoted_col(name).alias(name) for name in (user, item, value, *tiebreak_cols)
        )
        valid_df = rows.filter(is_valid).select(*columns)
        self.value = value
        self.effects = tuple(effects)
        self.lambdas = sorted(set(map(float, lambdas)))
        self.splits = split_in_three(
            valid_df, share, seed, ColumnRoles(user, item, value, tiebreak_cols)
        )
        self._spark = rows.sparkSession

    def group_means(self) -> DataFrame:
        """Return ``effect, label, n, mean_value`` per group of each effect, over train and test."""
        agg_exprs = F.count("*").alias("n"), F.avg(
            quoted_col(self.value).cast("double")
        ).alias("mean")

        def summarize(effect: str) -> DataFrame:
            stats_df = self.splits.development.groupBy(
                quoted_col(effect).alias("label")
            ).agg(*agg_exprs)
            return stats_df.selectExpr(
                "string(label) AS label", "n", "mean AS mean_value"
            )

        return union_with_label(
            "effect", {effect: summarize(effect) for effect in self.effects}
        )

    @cached_property
    def curve(self) -> DataFrame:
        """The full model's test ``n_scored`` and ``rmse`` per ``lam``, with an ``is_best`` flag."""
        points = [
            (lam, *self._test_errors[len(self.effects), lam]) for lam in self.lambdas
        ]
        curve_df = small_table(
            self._spark, points, "lam double, n_scored bigint, rmse double"
        )
        return mark_best(curve_df.coalesce(1), "lam")

    @cached_property
    def lam(self) -> float | None:
        """The best regularization strength, or None if no test row can be predicted."""
        return get_best_lambda(self.curve)

    @cached_property
    def final_model(self) -> GroupEffects:
        """The tuned model, including the global mean, refitted on train and test combined."""
        return GroupEffects.fit(
            self.splits.development, self.value, self.effects, [self.lam or 0]
        )

    def error_table(self) -> DataFrame:
        """Return ``step, lam, n_scored, rmse``, omitting steps with no scored rows.

        The steps are the global mean, each effect added in turn without regularization, the tuned
        model, and the final model on the validation set.
        """
        total_effects = len(self.effects)
        steps = [
            (0.0, *self._test_errors[n_effects, 0.0])
            for n_effects in range(total_effects + 1)
        ]
        if self.lam is not None:
            validation_errors = _collect_errors_by_step(
                self.final_model.errors(self.splits.validation)
            )
            for errors in (self._test_errors, validation_errors):
                steps.append((self.lam, *errors[total_effects, self.lam]))
        rows = [
            (step_number, *step) for step_number, step in enumerate(steps, 1) if step[1]
        ]
        return small_table(
            self._spark, rows, "step int, lam double, n_scored bigint, rmse double"
        )

    @cached_property
    def _test_errors(self) -> dict[tuple[int, float], tuple]:
        errors = {}
        for lambda_batch in batched(sorted({0.0, *self.lambdas}), MAX_GRID_COLUMNS):
            with scratch_scope():
                model = GroupEffects.fit(
                    self.splits.train, self.value, self.effects, lambda_batch
                )
                errors |= _collect_errors_by_step(model.errors(self.splits.test))
        return errors


def _collect_errors_by_step(errors: DataFrame) -> dict[tuple[int, float], tuple]:
    return {
        (row.n_effects, row.lam): (row.n_scored, row.rmse) for row in errors.collect()
    }

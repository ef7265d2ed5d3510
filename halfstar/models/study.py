"""End-to-end model selection: compare baseline models, tune, refit and validate.

Baseline comparison and lambda tuning use only the train and test sets. The validation set is
scored once, by the final model, and gives the only independent estimate of the error.
"""

from __future__ import annotations

from collections.abc import Sequence
from functools import cached_property

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from halfstar.defaults import LAMBDA_GRID, TARGET_RMSE
from halfstar.functions.numbers import round_for_ordering, rmse
from halfstar.models.additive import EffectsModel
from halfstar.models.effects import ESTIMATORS, fit_effects
from halfstar.models.tuning import Trial, get_best_lambda, run_trial, trials
from halfstar.operators.ordering import top_k
from halfstar.operators.relational import (
    USER_MOVIE_KEY,
    join_catalogue,
    union_with_label,
)
from halfstar.operators.split import Splits
from halfstar.sources.scratch import scratch_scope
from halfstar.sources.tables import small_table

# Unregularized models in report order, mapped to their prediction expressions.
BASELINE_MODELS = {
    "Average Rating": "mu",
    "Average + Movie Effect": "mu + b_i",
    "Average + Movie + User Effects": "mu + b_i + b_u",
    "Average + Movie + User + Genre Effects": "mu + b_i + b_u + b_g",
}
# Report labels for the tuned model's test and validation scores.
TUNED_MODELS = {
    "test": "Regularized Average + Movie + User + Genre Effect",
    "validation": "Final Regularization (Validation)",
}

ERRORS_SCHEMA = "step int, model string, lam double, n_scored bigint, rmse double, meets_target boolean"
_REPORT_SCHEMA = (
    "stage string, lam double, mu double, n_train bigint, n_scored bigint, rmse double,"
    " meets_target boolean"
)
# The trial step that corresponds to each baseline model.
_BASELINE_STEPS = ("mean", "movie", "user", "shrunk_sum")


def evaluate_baseline_models(model: EffectsModel, test: DataFrame) -> DataFrame:
    """Return the RMSE after each ``step`` of adding a model term, in one pass over ``test``."""
    step_metrics = [
        F.struct(
            F.expr(f"{step} AS step"),
            F.expr(f"'{name}' AS model"),
            F.expr("count(*) AS n_scored"),
            rmse(pred).alias("rmse"),
        )
        for step, (name, pred) in enumerate(BASELINE_MODELS.items(), 1)
    ]
    return (
        model.score(test)
        .select(F.array(*step_metrics).alias("steps"))
        .selectExpr("inline(steps)")
    )


def get_extreme_predictions(
    scored_df: DataFrame, catalogue: DataFrame, k: int = 5
) -> DataFrame:
    """Return the ``k`` rows with the highest (``best``) and lowest (``worst``) predictions.

    Rows are ranked, not movies, so a title can appear more than once.
    """
    df = scored_df.select(*USER_MOVIE_KEY, "pred")
    pred = round_for_ordering("pred")
    extremes = {
        "best": top_k(df, [pred.desc(), *USER_MOVIE_KEY], k),
        "worst": top_k(df, [pred, *USER_MOVIE_KEY], k),
    }
    enriched_df = join_catalogue(union_with_label("side", extremes), catalogue, "title")
    return enriched_df.select("side", "rank", *USER_MOVIE_KEY, "title", "pred")


class ModelSelectionStudy:
    """Model selection on one train/test/validation split, with each stage computed lazily.

    Lambda is tuned using the ``shrunk_sum`` estimator for every effect. The tuned and final models
    then use ``genre_estimator`` for the genre effect, by default the more conservative
    ``shrunk_mean``.
    """

    def __init__(
        self,
        splits: Splits,
        catalogue: DataFrame,
        lambdas: Sequence[float] = LAMBDA_GRID,
        genre_estimator: str = "shrunk_mean",
        target_rmse: float = TARGET_RMSE,
    ):
        if genre_estimator not in ESTIMATORS:
            raise ValueError(f"unknown estimator {genre_estimator!r}")
        self.splits = splits
        self.catalogue = catalogue
        self.lambdas = tuple(lambdas)
        self.genre_estimator = genre_estimator
        self.target = target_rmse
        self._tuning: Trial | None = None
        self._validation: Trial | None = None

    @scratch_scope()
    def tune_and_validate(self) -> None:
        """Run tuning and validation eagerly, sharing a single shuffle of the ratings."""
        with trials(
            list(self.splits.by_name().values()), self.catalogue
        ) as trial_runner:
            self._tuning = trial_runner(1, self.lambdas)
            if self.lam is not None:
                self._validation = trial_runner(2, [self.lam])

    @cached_property
    def curve(self) -> DataFrame:
        """The test RMSE for each lambda. Assign a saved curve to skip tuning."""
        datasets = self.splits.train, self.splits.test
        self._tuning = self._tuning or run_trial(
            *datasets, self.catalogue, self.lambdas
        )
        return self._tuning.curve(self.catalogue.sparkSession)

    @cached_property
    def lam(self) -> float | None:
        """The best regularization strength, or None if the test set is empty."""
        return get_best_lambda(self.curve)

    @cached_property
    def final_model(self) -> EffectsModel:
        """The tuned model, including the global mean, refitted on train and test combined."""
        return fit_effects(
            self.splits.development,
            self.catalogue,
            self.lam or 0.0,
            self.genre_estimator,
        )

    @cached_property
    def predictions(self) -> DataFrame:
        """The validation rows with the final model's ``pred``; empty if no lambda was selected."""
        scored_df = self.final_model.score(self.splits.validation)
        predictions_df = scored_df.select(*self.splits.validation.columns, "pred")
        return predictions_df.limit(0) if self.lam is None else predictions_df

    def validation_report(self) -> DataFrame:
        """Return the tuned model's test RMSE and, after refitting, its validation RMSE."""
        lam = self.lam
        rows = [
            (
                stage,
                lam,
                trial.mu,
                trial.n_train,
                *self._judge(trial, self.genre_estimator, lam),
            )
            for stage, trial in self._tuned_trials.items()
        ]
        return small_table(self.catalogue.sparkSession, rows, _REPORT_SCHEMA)

    def error_table(self) -> DataFrame:
        """Return the RMSE of the four baselines, the tuned model and its final validation."""
        baseline_rows = [
            (name, None, *self._judge(self._on_test, step, 0.0))
            for name, step in zip(BASELINE_MODELS, _BASELINE_STEPS, strict=True)
        ]
        tuned_rows = [
            (
                TUNED_MODELS[stage],
                self.lam,
                *self._judge(trial, self.genre_estimator, self.lam),
            )
            for stage, trial in self._tuned_trials.items()
        ]
        rows = [(step, *row) for step, row in enumerate(baseline_rows + tuned_rows, 1)]
        return small_table(self.catalogue.sparkSession, rows, ERRORS_SCHEMA)

    @cached_property
    def _on_test(self) -> Trial:
        """The test-set trial. Reuses the tuning trial unless a saved curve was assigned instead."""
        lam = self.lam or 0.0
        return self._tuning or run_trial(
            self.splits.train, self.splits.test, self.catalogue, [lam]
        )

    @cached_property
    def _tuned_trials(self) -> dict[str, Trial]:
        if self.lam is None:
            return {}
        datasets = self.splits.development, self.splits.validation
        validation_trial = self._validation or run_trial(
            *datasets, self.catalogue, [self.lam]
        )
        return {"test": self._on_test, "validation": validation_trial}

    def _judge(
        self, trial: Trial, step: str, lam: float
    ) -> tuple[int, float | None, bool | None]:
        n_scored, error = trial.error(step, lam)
        return n_scored, error, None if error is None else error < self.target

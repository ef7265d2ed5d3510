"""Error analysis jobs for the regularized model, fitted on the ratings and evaluated on the probe set."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from halfstar.defaults import LAMBDA, SEED
from halfstar.models import evaluation, temporal
from halfstar.models.effects import fit_effects, fit_effects_grid
from halfstar.sources.scratch import keeps_only_result
from halfstar.sources.tables import read_movies, read_probe, read_ratings


@keeps_only_result
def cold_start_error(
    spark: SparkSession, data_dir: str, lam: float = LAMBDA
) -> DataFrame:
    """Measure the error for unseen users and movies, predicting from the available effects only."""
    movies = read_movies(spark, data_dir)
    model = fit_effects(read_ratings(spark, data_dir), movies, lam)
    return evaluation.evaluate_by_cold_start(model, read_probe(spark, data_dir), movies)


@keeps_only_result
def error_by_support(
    spark: SparkSession, data_dir: str, lam: float = LAMBDA
) -> DataFrame:
    """Compare the error with and without regularization, by movie or user rating count."""
    grid = fit_effects_grid(
        read_ratings(spark, data_dir), read_movies(spark, data_dir), [0.0, lam]
    )
    return evaluation.evaluate_by_support(grid, lam, read_probe(spark, data_dir))


@keeps_only_result
def error_by_genre(
    spark: SparkSession, data_dir: str, lam: float = LAMBDA
) -> DataFrame:
    """Compute the error and bias for each individual genre."""
    scored_df = _score_probe(spark, data_dir, lam)
    return evaluation.evaluate_by_genre(scored_df, read_movies(spark, data_dir))


@keeps_only_result
def prediction_calibration(
    spark: SparkSession, data_dir: str, lam: float = LAMBDA
) -> DataFrame:
    """Compare predicted and actual ratings by prediction decile."""
    return evaluation.evaluate_by_decile(_score_probe(spark, data_dir, lam))


@keeps_only_result
def largest_errors(
    spark: SparkSession, data_dir: str, lam: float = LAMBDA, k: int = 100
) -> DataFrame:
    """List the ratings with the largest absolute errors, with movie and user training row counts."""
    scored_df = _score_probe(spark, data_dir, lam)
    return evaluation.get_largest_errors(scored_df, read_movies(spark, data_dir), k)


@keeps_only_result
def user_ranking_quality(
    spark: SparkSession, data_dir: str, lam: float = LAMBDA, k: int = 5
) -> DataFrame:
    """Compute NDCG@k for each user's probe movies."""
    return evaluation.compute_ndcg(_score_probe(spark, data_dir, lam), k)


@keeps_only_result
def rmse_confidence_interval(
    spark: SparkSession, data_dir: str, lam: float = LAMBDA, seed: int = SEED
) -> DataFrame:
    """Bootstrap a 95% confidence interval for the RMSE, to distinguish real gains from noise."""
    return evaluation.bootstrap_rmse_interval(
        _score_probe(spark, data_dir, lam), seed=seed
    )


@keeps_only_result
def yearly_backtest(
    spark: SparkSession, data_dir: str, lam: float = LAMBDA
) -> DataFrame:
    """Backtest the model by evaluating each year with a fit on all earlier years."""
    return temporal.backtest(read_ratings(spark, data_dir), lam)


def _score_probe(spark: SparkSession, data_dir: str, lam: float) -> DataFrame:
    model = fit_effects(
        read_ratings(spark, data_dir), read_movies(spark, data_dir), lam
    )
    return model.score(read_probe(spark, data_dir))

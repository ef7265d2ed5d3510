"""Jobs that compare models, tune their regularization and validate the selected model."""

from __future__ import annotations

from collections.abc import Sequence
from functools import partial
from typing import NamedTuple

from pyspark.sql import DataFrame, SparkSession

from halfstar.defaults import HOLDOUT_FRACTION, LAMBDA, LAMBDA_GRID, SEED
from halfstar.models import evaluation, joint, temporal, tuning
from halfstar.models.additive import EffectsModel
from halfstar.models.effects import fit_effects, fit_effects_grid
from halfstar.models.study import (
    ModelSelectionStudy,
    get_extreme_predictions,
    evaluate_baseline_models,
)
from halfstar.models.table_study import TableStudy
from halfstar.operators import profile
from halfstar.operators.lookup import LookupTable, prepare_lookup
from halfstar.operators.relational import repartition_if_small
from halfstar.operators.split import split_in_three
from halfstar.plans.splits import load_or_create_splits
from halfstar.session import run_in_parallel
from halfstar.sources.scratch import (
    keeps_only_result,
    resolve_new_output_folder,
    scratch_scope,
)
from halfstar.sources.tables import (
    read_movies,
    read_probe,
    read_ratings,
    read_table,
    small_table,
    write_table,
    write_tables,
)


class StudySettings(NamedTuple):
    """Settings for one study run.

    ``support`` is the minimum rating count for a genre combination to be considered frequent.
    """

    seed: int = SEED
    share: float = HOLDOUT_FRACTION
    lambdas: Sequence[float] = LAMBDA_GRID
    support: int = profile.MAX_SUPPORT_THRESHOLD


SENSITIVITY_RUNS = (
    StudySettings(),
    StudySettings(seed=2, support=5_000),
    StudySettings(seed=3, share=0.2, lambdas=range(21), support=500),
)


@keeps_only_result
def compare_plain_models(
    spark: SparkSession,
    data_dir: str,
    splits_dir: str | None = None,
    share: float = HOLDOUT_FRACTION,
    seed: int = SEED,
) -> DataFrame:
    """Compare test RMSE as unregularized movie, user and genre effects are added to the mean."""
    splits = load_or_create_splits(spark, data_dir, splits_dir, share, seed)
    model = fit_effects(splits.train, read_movies(spark, data_dir), lam=0.0)
    return evaluate_baseline_models(model, splits.test)


@scratch_scope()
def tune_lambda(
    spark: SparkSession,
    data_dir: str,
    splits_dir: str | None = None,
    share: float = HOLDOUT_FRACTION,
    seed: int = SEED,
    lambdas: Sequence[float] = LAMBDA_GRID,
) -> DataFrame:
    """Return the test RMSE for each regularization strength in the grid and flag the best."""
    return _create_study(spark, data_dir, splits_dir, share, seed, lambdas).curve.drop(
        "n_scored"
    )


@scratch_scope()
def final_validation(
    spark: SparkSession,
    data_dir: str,
    splits_dir: str | None = None,
    share: float = HOLDOUT_FRACTION,
    seed: int = SEED,
    lambdas: Sequence[float] = LAMBDA_GRID,
) -> DataFrame:
    """Tune the model, refit on train and test, and check the validation RMSE against the target."""
    return _create_study(
        spark, data_dir, splits_dir, share, seed, lambdas
    ).validation_report()


@scratch_scope()
def model_comparison(
    spark: SparkSession,
    data_dir: str,
    splits_dir: str | None = None,
    share: float = HOLDOUT_FRACTION,
    seed: int = SEED,
    lambdas: Sequence[float] = LAMBDA_GRID,
) -> DataFrame:
    """Return the RMSE of all six steps, from the global mean to the validated final model."""
    return _create_study(
        spark, data_dir, splits_dir, share, seed, lambdas
    ).error_table()


@keeps_only_result
def best_and_worst_predictions(
    spark: SparkSession,
    data_dir: str,
    splits_dir: str | None = None,
    k: int = 5,
    share: float = HOLDOUT_FRACTION,
    seed: int = SEED,
    lambdas: Sequence[float] = LAMBDA_GRID,
) -> DataFrame:
    """List the final model's highest and lowest predictions on the validation set."""
    study = _create_study(spark, data_dir, splits_dir, share, seed, lambdas)
    return get_extreme_predictions(study.predictions, study.catalogue, k)


@scratch_scope()
def store_final_model(
    spark: SparkSession,
    data_dir: str,
    splits_dir: str | None = None,
    output_dir: str | None = None,
    share: float = HOLDOUT_FRACTION,
    seed: int = SEED,
    lambdas: Sequence[float] = LAMBDA_GRID,
) -> DataFrame:
    """Save the study's final model, validate the saved copy, and return its terms and RMSE.

    Downstream jobs accept the output folder as ``model_dir``. Nothing is saved if the test set
    is empty.
    """
    folder = resolve_new_output_folder(spark, output_dir, "final_model", "validation")
    study = _create_study(spark, data_dir, splits_dir, share, seed, lambdas)
    if study.lam is None:
        return small_table(
            spark, [], "term string, label string, n bigint, value double"
        )
    study.final_model.save(folder)
    model = EffectsModel.load(spark, folder)
    metrics = evaluation.summarize_errors(model.predict(study.splits.validation))
    metrics = write_table(metrics, f"{folder}/validation").first()
    terms = model.labelled_terms(
        lam=(model.n_train, model.lam), rmse=(metrics.n_scored, metrics.rmse)
    )
    return terms.withColumnRenamed("effect", "value")


def study_sensitivity(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    runs: Sequence[Sequence] = SENSITIVITY_RUNS,
) -> DataFrame:
    """Run a sensitivity analysis by profiling, tuning and validating under several settings.

    Each entry in ``runs`` is a :class:`StudySettings` or a list of its leading field values. Each
    run writes its preview, frequent genre combinations and tuning curve under ``run_N``.
    """
    folder = resolve_new_output_folder(spark, output_dir, "study_sensitivity", "run_1")
    ratings = read_ratings(spark, data_dir)
    movies = read_movies(spark, data_dir)
    tasks = [
        partial(
            _run_study, ratings, movies, StudySettings(*run), f"{folder}/run_{run_id}"
        )
        for run_id, run in enumerate(runs, 1)
    ]
    rows = [
        (run_id, *result)
        for run_id, result in enumerate(run_in_parallel(spark, *tasks), 1)
    ]
    schema = """run int, n_train bigint, n_test bigint, n_validation bigint,
        n_frequent_genres bigint, lam double, test_rmse double, validation_rmse double,
        meets_target boolean"""
    return small_table(spark, rows, schema)


@scratch_scope()
def _run_study(
    ratings: DataFrame, movies: DataFrame, run: StudySettings, folder: str
) -> tuple:
    splits = split_in_three(ratings, run.share, run.seed)
    study = ModelSelectionStudy(splits, movies, run.lambdas)

    def run_profiling() -> int:
        preview = profile.preview_with_years(splits.development, movies)
        frequent_genres = profile.rank_genre_combinations(
            splits.development, movies, run.support
        )
        written_dfs = write_tables(
            folder, preview=preview, frequent_genres=frequent_genres
        )
        return written_dfs["frequent_genres"].count()

    def run_validation() -> tuple:
        study.tune_and_validate()
        write_table(study.curve, f"{folder}/tuning_curve")
        if study.lam is None:
            return None, None, None, None
        test_row, validation_row = study.validation_report().collect()
        return (
            study.lam,
            test_row.rmse,
            validation_row.rmse,
            validation_row.meets_target,
        )

    count_tasks = (df.count for df in splits.by_name().values())
    *counts, metrics = run_in_parallel(
        ratings.sparkSession, *count_tasks, run_profiling, run_validation
    )
    return *counts, *metrics


@scratch_scope()
def study_any_table(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    table: str | None = None,
    user: str = "o_custkey",
    item: str = "l_partkey",
    value: str = "l_quantity",
    effects: Sequence[str] = ("l_partkey", "o_custkey", "p_brand", "o_orderpriority"),
    share: float = HOLDOUT_FRACTION,
    seed: int = SEED,
    lambdas: Sequence[float] = LAMBDA_GRID,
) -> DataFrame:
    """Split, profile, tune and validate on any table with user, item and value columns.

    The caller specifies the ``table``, its columns, and the ``effects`` in fitting order. Without
    a table, the job models the quantities in ``lineitem`` joined to ``orders`` and ``part``.
    It writes ``group_means``, ``tuning_curve`` and, if a lambda was selected, the final ``model``.
    """
    outputs = "group_means", "tuning_curve", "model"
    folder = resolve_new_output_folder(spark, output_dir, "study_any_table", *outputs)
    columns = user, item, value, *effects
    df = (
        read_table(spark, data_dir, table)
        if table
        else _read_order_lines(spark, data_dir, columns)
    )
    study = TableStudy(df, user, item, value, effects, share, seed, lambdas)
    run_in_parallel(
        spark,
        lambda: write_table(study.group_means(), f"{folder}/group_means"),
        lambda: write_table(study.curve, f"{folder}/tuning_curve"),
    )
    if study.lam is not None:
        study.final_model.save(f"{folder}/model")
    return study.error_table()


def _read_order_lines(
    spark: SparkSession, data_dir: str, used: Sequence[str]
) -> DataFrame:
    """Left-join ``lineitem`` to ``orders`` and ``part``, reading only ``used`` and key columns."""
    required_cols = {name.lower() for name in used}

    def read_pruned(name: str, *keys: str) -> DataFrame:
        df = read_table(spark, data_dir, name)
        return df.select(
            [c for c in df.columns if c.lower() in {*required_cols, *keys}]
        )

    def build_lookup(name: str, primary_key: str, foreign_key: str) -> LookupTable:
        dim_df = read_pruned(name, primary_key).withColumnRenamed(
            primary_key, foreign_key
        )
        return prepare_lookup(line_items, dim_df, foreign_key, null_safe=True)

    line_items = read_pruned("lineitem", "l_orderkey", "l_partkey")
    orders = build_lookup("orders", "o_orderkey", "l_orderkey").hashed()
    # The sort in the last join is worth its cost: rows ordered by part key speed up later steps.
    parts = build_lookup("part", "p_partkey", "l_partkey")
    return parts.attach(orders.attach(repartition_if_small(line_items), "left"), "left")


def _create_study(
    spark: SparkSession,
    data_dir: str,
    splits_dir: str | None,
    share: float,
    seed: int,
    lambdas: Sequence[float],
) -> ModelSelectionStudy:
    splits = load_or_create_splits(spark, data_dir, splits_dir, share, seed)
    return ModelSelectionStudy(splits, read_movies(spark, data_dir), lambdas)


def cross_validate_lambda(
    spark: SparkSession, data_dir: str, folds: int = 5, seed: int = SEED
) -> DataFrame:
    """Choose the regularization strength by cross-validation instead of a single test set."""
    ratings = read_ratings(spark, data_dir)
    movies = read_movies(spark, data_dir)
    return tuning.cross_validate(ratings, movies, folds=folds, seed=seed)


@keeps_only_result
def separate_lambda_grid(
    spark: SparkSession, data_dir: str, largest: int = 10
) -> DataFrame:
    """Grid-search separate integer lambdas for the movie and user effects on the probe set."""
    lambdas = range(largest + 1)
    ratings = read_ratings(spark, data_dir)
    probe = read_probe(spark, data_dir)
    return tuning.grid_search_lambdas(ratings, probe, lambdas, lambdas).selectExpr(
        "int(lam_movie) AS lam_movie", "int(lam_user) AS lam_user", "rmse", "is_best"
    )


@keeps_only_result
def genre_estimator_comparison(
    spark: SparkSession, data_dir: str, lam: float = LAMBDA
) -> DataFrame:
    """Compare probe RMSE for the two genre shrinkage estimators and for no genre effect."""
    grid = fit_effects_grid(
        read_ratings(spark, data_dir), read_movies(spark, data_dir), [lam]
    )
    return evaluation.evaluate_genre_estimators(grid, lam, read_probe(spark, data_dir))


@keeps_only_result
def time_effect_comparison(
    spark: SparkSession, data_dir: str, lam: float = LAMBDA
) -> DataFrame:
    """Test whether a rating-year, movie-age or user-tenure effect lowers the probe RMSE."""
    ratings = read_ratings(spark, data_dir)
    probe = read_probe(spark, data_dir)
    return temporal.compare_time_effects(ratings, probe, lam)


@keeps_only_result
def alternating_effects_trace(
    spark: SparkSession, data_dir: str, lam: float = LAMBDA, iterations: int = 10
) -> DataFrame:
    """Backfit the three effects to measure the RMSE improvement over a single pass."""
    ratings = read_ratings(spark, data_dir)
    probe = read_probe(spark, data_dir)
    return joint.run_backfitting(
        ratings, probe, read_movies(spark, data_dir), lam, iterations
    )

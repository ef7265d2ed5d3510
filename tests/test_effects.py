"""Test the additive model against hand-computed values and related models against NumPy."""

import math
from functools import partial

import numpy as np
import pyarrow as pa
import pytest

from halfstar.functions import kernels
from halfstar.models import evaluation, temporal, tuning
from halfstar.models.additive import EffectsModel
from halfstar.models.effects import fit_effects, fit_effects_grid
from halfstar.models.joint import fit_jointly
from halfstar.models.study import evaluate_baseline_models
from halfstar.plans import diagnostics, diagnostics_sql, effects
from halfstar.plans.shared_sql import SCORED_PROBE_CTES
from halfstar.sources.tables import MOVIES_SCHEMA, small_table
from tests.helpers import assert_same_rows, run_sql, make_ratings_df, to_tuples

TRAIN = [(1, 10, 5.0), (1, 20, 4.0), (1, 30, 3.0), (2, 10, 4.0), (2, 30, 1.5)]
TRAIN += [(3, 20, 3.5), (3, 30, 3.0), (4, 10, 4.0)]
TEST = [(2, 20, 3.0), (3, 10, 4.5), (4, 30, 2.0)]

MOVIE_EFFECTS = {0: [5 / 6, 1 / 4, -1], 2: [1 / 2, 1 / 8, -3 / 5]}
USER_EFFECTS = {
    0: [17 / 36, -2 / 3, 1 / 8, -1 / 3],
    2: [59 / 200, -7 / 20, -1 / 160, 0],
}
ERRORS_BEFORE_GENRES = {
    0: [1.080123, 0.529238, 0.110240],
    2: [1.080123, 0.695372, 0.616959],
}


@pytest.fixture(scope="module")
def catalogue(spark):
    return small_table(
        spark, [(10, "", "A|B"), (20, "", "A|B"), (30, "", "C")], MOVIES_SCHEMA
    )


def collect_column(df, column):
    return [row[column] for row in sorted(df.collect())]


@pytest.mark.parametrize(
    ("lam", "estimator", "genre_effects", "error"),
    [
        (0, "shrunk_sum", [-1 / 72, 5 / 216], 0.121022),
        (0, "shrunk_mean", [-1 / 360, 5 / 648], 0.113833),
        (2, "shrunk_sum", [813 / 5600, -911 / 4000], 0.502939),
        (2, "shrunk_mean", [813 / 28000, -911 / 12000], 0.577144),
    ],
)
def test_effects_match_hand_computed_values(
    spark, catalogue, lam, estimator, genre_effects, error
):
    model = fit_effects(make_ratings_df(spark, TRAIN), catalogue, lam, estimator)
    assert (model.mu, model.n_train) == (3.5, 8)
    assert collect_column(model.movies.table, "b_i") == pytest.approx(
        MOVIE_EFFECTS[lam]
    )
    assert collect_column(model.users.table, "b_u") == pytest.approx(USER_EFFECTS[lam])
    assert collect_column(model.genres, "b_g") == pytest.approx(genre_effects)
    errors = collect_column(
        evaluate_baseline_models(model, make_ratings_df(spark, TEST)), "rmse"
    )
    assert errors == pytest.approx([*ERRORS_BEFORE_GENRES[lam], error], abs=1e-6)


@pytest.mark.parametrize("with_genres", [True, False])
def test_save_and_load_preserve_predictions(spark, catalogue, tmp_path, with_genres):
    model = fit_effects(
        make_ratings_df(spark, TRAIN), catalogue if with_genres else None
    )
    model.save(str(tmp_path))
    test_df = make_ratings_df(spark, [*TEST, (99, 10), (1, 99)])
    predictions_df = EffectsModel.load(spark, str(tmp_path)).predict(test_df)
    assert_same_rows(predictions_df, model.predict(test_df))
    cold_start_df = predictions_df.filter("pred IS NULL").select("user_id", "movie_id")
    assert_same_rows(cold_start_df, [(99, 10), (1, 99)])


def test_failed_save_preserves_previous_model(spark, tmp_path, monkeypatch):
    with pytest.raises(FileNotFoundError):
        EffectsModel.load(spark, str(tmp_path))
    grid = fit_effects_grid(make_ratings_df(spark, TRAIN), None, [0.0, 2.0])
    grid.at(0.0).save(str(tmp_path))
    with monkeypatch.context() as patch, pytest.raises(TypeError):
        patch.setattr("halfstar.models.additive.small_table", None)
        grid.at(2.0).save(str(tmp_path))
    for lam in (0, 2):
        loaded = EffectsModel.load(spark, str(tmp_path))
        assert collect_column(loaded.movies.table, "b_i") == pytest.approx(
            MOVIE_EFFECTS[lam]
        )
        grid.at(2.0).save(str(tmp_path))


@pytest.mark.parametrize(
    "options", [{"lam": -1}, {"lam": math.nan}, {"genre_estimator": "median"}]
)
def test_fit_rejects_invalid_parameters(spark, catalogue, options):
    with pytest.raises(ValueError):
        fit_effects(make_ratings_df(spark, TRAIN), catalogue, **options)


def test_batched_grid_search_matches_separate_fits(spark, catalogue, monkeypatch):
    monkeypatch.setattr(tuning, "MAX_GRID_COLUMNS", 1)
    curve_df = tuning.sweep(
        make_ratings_df(spark, TRAIN), make_ratings_df(spark, TEST), catalogue, [2, 0]
    )
    assert_same_rows(
        curve_df, [(0.0, 3, 0.121022, True), (2.0, 3, 0.502939, False)], 1e-6
    )


def test_best_lambda_is_first_minimum_and_ignores_null_rmse(spark):
    def select_lambda(*points):
        curve_df = small_table(spark, points, "lam double, rmse double")
        return tuning.get_best_lambda(tuning.mark_best(curve_df, "lam"))

    assert select_lambda((1.0, 2.0), (2.0, 1.0), (3.0, 1.0 - 1e-15), (4.0, None)) == 2
    assert select_lambda((1.0, None)) is None


def test_rmse_ignores_null_and_nan_predictions(spark):
    rows = [(4.0, 3.0), (2.0, 3.0), (None, 5.0), (math.nan, 5.0)]
    summary_df = evaluation.summarize_errors(
        small_table(spark, rows, "pred double, rating double")
    )
    assert to_tuples(summary_df) == [(2, 2, 1.0)]


def test_batched_backtest_matches_reference_sql(spark, awkward, monkeypatch):
    monkeypatch.setattr(temporal, "MAX_BACKTEST_YEARS", 3)
    expected = run_sql(awkward, diagnostics_sql.BACKTEST_ERRORS_BY_YEAR)
    assert_same_rows(diagnostics.yearly_backtest(spark, awkward), expected)


def fit_reference_ridge(
    features: list[set], ratings: list[float], lam: float = 4.75
) -> list[tuple]:
    """Fit a dense ridge regression on centred ratings; return ``(feature, count, weight)`` rows."""
    names = sorted(set().union(*features))
    if not names:
        return []
    design = np.array(
        [[name in row for name in names] for row in features], dtype=float
    )
    gram = design.T @ design + lam * np.eye(len(names))
    weights = np.linalg.solve(gram, design.T @ (np.array(ratings) - np.mean(ratings)))
    return list(
        zip(
            names,
            design.sum(axis=0).astype(int).tolist(),
            weights.tolist(),
            strict=True,
        )
    )


@pytest.mark.parametrize("data", ["small", "awkward", "empty"])
def test_joint_effects_are_within_reported_error_bound(request, spark, tmp_path, data):
    data_dir = request.getfixturevalue(data)
    rows = to_tuples(run_sql(data_dir, "FROM ratings WHERE rating NOT NULL"))
    exact = fit_reference_ridge(
        [{("user", row[0]), ("movie", row[1])} for row in rows],
        [row[2] for row in rows],
    )
    effects_df = effects.joint_effects(spark, data_dir, str(tmp_path))
    report = spark.read.parquet(str(tmp_path / "convergence")).first()
    assert report.converged and report.error_bound <= 0.001
    assert_same_rows(
        effects_df,
        [(*name, n, weight) for name, n, weight in exact],
        report.error_bound + 1e-12,
    )


def test_unconverged_joint_fit_writes_report_and_raises(
    spark, small, tmp_path, monkeypatch
):
    monkeypatch.setattr(effects, "fit_jointly", partial(fit_jointly, max_iterations=1))
    with pytest.raises(RuntimeError, match="did not converge"):
        effects.joint_effects(spark, small, str(tmp_path))
    report = spark.read.parquet(str(tmp_path / "convergence")).first()
    assert not report.converged and report.error_bound > 0.001


@pytest.mark.parametrize("data", ["small", "awkward", "empty"])
def test_genre_weights_match_reference_ridge(request, spark, data):
    data_dir = request.getfixturevalue(data)
    sql = "SELECT genres, rating FROM ratings LEFT JOIN movies USING (movie_id)"
    rows = to_tuples(run_sql(data_dir, f"{sql} WHERE rating NOT NULL"))
    exact = fit_reference_ridge(
        [{*(genres or "").split("|")} - {""} for genres, _ in rows],
        [y for _, y in rows],
    )
    assert_same_rows(effects.single_genre_weights(spark, data_dir), exact, 0.001)


def test_resample_counts_across_groups_are_multinomial():
    resample = kernels.make_user_resampler(
        n_users=21, depth=3, resamples=20_000, seed=1
    )
    groups = [range(group, 21, 8) for group in range(8)]
    user_tables = (
        pa.table({"user_id": ids, "n": [1] * len(ids), "sse": ids}) for ids in groups
    )
    counts = np.array(
        [resample((pa.scalar(i),), table)["n"] for i, table in enumerate(user_tables)]
    )
    probs = np.array([len(ids) / 21 for ids in groups])
    assert set(counts.sum(axis=0)) == {21}
    assert counts.mean(axis=1) == pytest.approx(21 * probs, abs=0.05)
    covariance = 21 * (np.diag(probs) - np.outer(probs, probs))
    assert np.cov(counts) == pytest.approx(covariance, abs=0.1)


@pytest.mark.parametrize("data", ["awkward", "small"])
def test_confidence_interval_matches_reference_bootstrap(request, spark, data):
    data_dir = request.getfixturevalue(data)
    sql = "SELECT count(*), sum(pow(pred - rating, 2)) FROM fit_scored GROUP BY user_id"
    n, sse = np.array(
        sorted(to_tuples(run_sql(data_dir, f"WITH {SCORED_PROBE_CTES} {sql}")))
    ).T
    indices = np.random.default_rng(0).integers(len(n), size=(20_000, len(n)))
    lo, hi = np.quantile(
        np.sqrt(sse[indices].sum(1) / n[indices].sum(1)), [0.025, 0.975]
    )
    interval = diagnostics.rmse_confidence_interval(spark, data_dir).first()
    assert interval[:3] == pytest.approx(
        (n.sum(), len(n), math.sqrt(sse.sum() / n.sum()))
    )
    assert interval[3:] == pytest.approx((lo, hi), abs=(hi - lo) / 10)
    assert_same_rows(diagnostics.rmse_confidence_interval(spark, data_dir), [interval])


def test_confidence_interval_is_null_without_scored_rows(spark, empty):
    assert to_tuples(diagnostics.rmse_confidence_interval(spark, empty)) == [
        (0, 0, None, None, None)
    ]

"""Test GroupEffects and TableStudy against a pure-Python reference and ModelSelectionStudy."""

import random
from collections import defaultdict
from datetime import date
from math import sqrt
from statistics import fmean

import pytest

from halfstar import cli
from halfstar.models import table_study
from halfstar.models.grouped import GroupEffects
from halfstar.models.study import ModelSelectionStudy
from halfstar.models.table_study import TableStudy
from halfstar.operators.relational import enrich_with_catalogue
from halfstar.operators.split import Splits
from halfstar.plans.shared_sql import SPLIT_CTES
from halfstar.sources.tables import read_movies, read_ratings, small_table
from tests.helpers import assert_same_rows, run_sql, to_tuples

SCHEMA = "`shop.name` string, n int, total date, value boolean, `paid for` double"
EFFECT_COLUMNS = ["shop.name", "n", "total", "value"]


def generate_visits(seed, n_rows):
    rng = random.Random(seed)
    groups = (
        [None, "", "a", "A", f"only{seed}"],
        [None, *range(30)],
        [None, date(2024, 2, 29)],
    )
    values = [None, float("nan"), float("inf"), *(rng.gauss(20, 5) for _ in range(40))]
    return [
        (*map(rng.choice, groups), rng.random() < 0.5, rng.choice(values))
        for _ in range(n_rows)
    ]


def filter_finite_rows(rows):
    return [row for row in rows if row[-1] is not None and abs(row[-1]) < float("inf")]


def fit_reference_predictor(train_rows, lam, n_effects=len(EFFECT_COLUMNS)):
    mu = fmean(row[-1] for row in filter_finite_rows(train_rows))
    effects = []

    def predict(row):
        terms = [effect.get(group) for effect, group in zip(effects, row, strict=False)]
        return None if None in terms else mu + sum(terms)

    for column_index in range(n_effects):
        residuals_by_group = defaultdict(list)
        for row in filter_finite_rows(train_rows):
            residuals_by_group[row[column_index]].append(row[-1] - predict(row))
        effects.append(
            {
                group: sum(residuals) / (len(residuals) + lam)
                for group, residuals in residuals_by_group.items()
            }
        )
    return predict


@pytest.fixture(scope="module")
def model(spark):
    return GroupEffects.fit(
        small_table(spark, generate_visits(1, 120), SCHEMA),
        "paid for",
        EFFECT_COLUMNS,
        [0, 3],
    )


def test_loaded_model_predictions_match_reference(spark, model, tmp_path):
    model.save(str(tmp_path))
    rows = filter_finite_rows(generate_visits(2, 80))
    predict = fit_reference_predictor(generate_visits(1, 120), 3)
    expected = [(*row, predict(row)) for row in rows]
    assert 0 < sum(row[-1] is None for row in expected) < len(rows)
    loaded_model = GroupEffects.load(spark, str(tmp_path))
    assert_same_rows(
        loaded_model.predict(small_table(spark, rows, SCHEMA), lam=3), expected
    )


def test_each_step_scores_only_rows_with_groups_seen_in_training(spark, model):
    def compute_step_metrics(n_effects, lam):
        predict = fit_reference_predictor(generate_visits(1, 120), lam, n_effects)
        scored_rows = [
            row
            for row in filter_finite_rows(generate_visits(2, 80))
            if predict(row) is not None
        ]
        return (
            n_effects,
            lam,
            len(scored_rows),
            sqrt(fmean((r[-1] - predict(r)) ** 2 for r in scored_rows)),
        )

    expected = [
        *(compute_step_metrics(n_effects, 0.0) for n_effects in range(5)),
        compute_step_metrics(4, 3.0),
    ]
    assert_same_rows(
        model.errors(small_table(spark, generate_visits(2, 80), SCHEMA)), expected
    )


def test_table_study_with_movie_user_and_genre_effects_matches_rating_study(
    spark, awkward, monkeypatch
):
    monkeypatch.setattr(table_study, "MAX_GRID_COLUMNS", 3)
    movies_df = read_movies(spark, awkward)
    lambdas = [1, 5, 20, 80]
    enriched_df = enrich_with_catalogue(read_ratings(spark, awkward), movies_df)
    columns = "user_id", "movie_id", "rating", ["movie_id", "user_id", "genres"]
    generic_study = TableStudy(enriched_df, *columns, lambdas=lambdas)
    splits = Splits(
        *(
            split_df.drop("genres")
            for split_df in generic_study.splits.by_name().values()
        )
    )
    rating_study = ModelSelectionStudy(
        splits, movies_df, lambdas, genre_estimator="shrunk_sum"
    )
    assert_same_rows(generic_study.curve, rating_study.curve)
    expected_df = rating_study.error_table().selectExpr(
        "step", "nvl(lam, 0D)", "n_scored", "rmse"
    )
    assert_same_rows(generic_study.error_table(), expected_df)


def test_cli_runs_study_on_named_table_and_writes_stage_outputs(
    spark, awkward, tmp_path
):
    options = (
        "--table ratings --user user_id --item movie_id --value rating --lambdas [2,4]"
    )
    extra_args = ["--output-dir", str(tmp_path), "--effects", '["user_id", "rated_ts"]']
    cli.main(["study_any_table", awkward, *options.split(), *extra_args])
    group_means_sql = " UNION ALL ".join(
        f"SELECT '{effect}', {effect}::VARCHAR, count(*), avg(rating) FROM development GROUP BY ALL"
        for effect in ("user_id", "rated_ts")
    )
    group_means_df = spark.read.parquet(str(tmp_path / "group_means"))
    assert_same_rows(
        group_means_df, run_sql(awkward, f"WITH {SPLIT_CTES} {group_means_sql}")
    )
    best_lambda_df = (
        spark.read.parquet(str(tmp_path / "tuning_curve"))
        .filter("is_best")
        .select("lam")
    )
    assert to_tuples(best_lambda_df) == [
        GroupEffects.load(spark, str(tmp_path / "model")).lambdas
    ]


@pytest.mark.parametrize("effects", [[], ["rating"]])
def test_rejects_invalid_effect_columns(spark, awkward, effects):
    with pytest.raises(ValueError, match="effects"):
        TableStudy(
            read_ratings(spark, awkward), "user_id", "movie_id", "rating", effects
        )

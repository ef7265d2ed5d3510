"""Tests that shuffle volume and task size stay bounded when no table is small enough to broadcast."""

import random
import time
from pathlib import Path

import pytest

from halfstar import session
from halfstar.models import joint
from halfstar.models.effects import fit_effects
from halfstar.models.grouped import GroupEffects
from halfstar.models.incremental import IncrementalEffectsModel
from halfstar.operators import history, lookup, profile, user_blocks
from halfstar.plans import (
    diagnostics,
    diagnostics_sql,
    effects,
    effects_sql,
    exploration,
    exploration_sql,
    selection,
    selection_sql,
)
from halfstar.sources.tables import read_movies, read_ratings
from tests.datasets import write_input_folder
from tests.helpers import (
    assert_same_rows,
    get_partition_sizes,
    run_sql,
    get_shuffle_rows_read_per_task,
    count_shuffle_rows_written,
    collect_task_metrics,
    to_tuples,
)

N_USERS = 1_000
N_RATINGS = 20 * N_USERS


@pytest.fixture(scope="module")
def site(tmp_path_factory):
    """Write a dataset with 20 ratings per user over ten years; every user rates movie 0 (a hot key)."""
    rng = random.Random(7)

    def make_rating(user, movie):
        return user, movie, rng.randint(1, 10) / 2, rng.randrange(300_000_000)

    movies_by_user = {
        user: [0, *rng.sample(range(1, 300), 19)] for user in range(N_USERS)
    }
    return write_input_folder(
        tmp_path_factory.mktemp("site"),
        ratings=[
            make_rating(user, movie)
            for user, movies in movies_by_user.items()
            for movie in movies
        ],
        probe_ratings=[
            make_rating(rng.randrange(1_100), rng.randrange(310)) for _ in range(2_000)
        ],
        movies=[
            (movie, f"M ({1950 + movie % 60})", f"A|B|{movie % 9}")
            for movie in range(290)
        ],
    )


@pytest.fixture
def in_blocks(monkeypatch, without_broadcasts):
    """Partition the ratings into several user blocks, regardless of the core count."""
    monkeypatch.setattr(user_blocks, "BLOCK_ROWS", N_RATINGS // 3)
    monkeypatch.setattr(user_blocks, "MIN_BLOCK_ROWS", N_RATINGS // 3)


@pytest.fixture
def small_tasks(monkeypatch, without_broadcasts):
    """Set the task size to 1/40 of the ratings, well below the size of a shuffle partition."""
    monkeypatch.setattr(session, "TASK_ROWS", N_RATINGS // 40)


def make_checked_action(spark, folder, job, sql):
    """Return a callable that runs the job and asserts that its rows match the reference SQL."""
    return lambda: assert_same_rows(job(spark, folder), run_sql(folder, sql))


def test_affinity_aggregation_has_bounded_task_size(spark, site, small_tasks):
    affinities = effects.user_genre_affinity(spark, site)
    assert_same_rows(affinities, run_sql(site, effects_sql.GENRE_AFFINITIES))
    partition_sizes = get_partition_sizes(affinities)
    assert max(partition_sizes) < sum(partition_sizes) / 16


def test_ten_backfitting_iterations_shuffle_ratings_once(spark, site, in_blocks):
    job = selection.alternating_effects_trace
    sql = selection_sql.BACKFITTING_ERRORS
    assert (
        count_shuffle_rows_written(spark, make_checked_action(spark, site, job, sql))
        < 4 * N_RATINGS
    )


def test_backtest_does_not_shuffle_yearly_user_effects(spark, site, in_blocks):
    action = make_checked_action(
        spark,
        site,
        diagnostics.yearly_backtest,
        diagnostics_sql.BACKTEST_ERRORS_BY_YEAR,
    )
    assert count_shuffle_rows_written(spark, action) < 1.5 * N_RATINGS


def test_joint_fit_iteration_shuffles_far_fewer_rows_than_ratings(
    spark, site, in_blocks
):
    ratings = read_ratings(spark, site)
    fit_result = []
    n_shuffled = count_shuffle_rows_written(
        spark, lambda: fit_result.extend(joint.fit_jointly(ratings))
    )
    model, convergence = fit_result
    assert (
        convergence.converged
        and n_shuffled < (2 + convergence.iterations / 4) * N_RATINGS
    )
    # At the optimum, the residuals of each user or movie sum to lam times its effect.
    scored = model.score(ratings).selectExpr("*", "rating - pred AS error").toPandas()
    for key_col, effect_col in ("user_id", "b_u"), ("movie_id", "b_i"):
        groups = scored.groupby(key_col)
        assert (
            groups.error.sum() / model.lam - groups[effect_col].first()
        ).abs().max() <= 0.001


@pytest.mark.parametrize("n_imported", [0, N_RATINGS // 2])
def test_history_shuffles_each_row_once_per_running_total(
    spark, site, small_tasks, tmp_path, monkeypatch, n_imported
):
    monkeypatch.setattr(lookup, "HOT_KEY_ROWS", 400)
    monkeypatch.setattr(history, "PERIOD_ROWS", 200)
    rows = to_tuples(run_sql(site, "FROM ratings"))
    rows[:n_imported] = [(*row[:3], 150_000_000) for row in rows[:n_imported]]
    rows += [
        (1, 0, rating, 150_000_000 + offset)
        for rating in (2.0, None)
        for offset in (-1, 0, 0, 1)
    ]
    folder = write_input_folder(tmp_path, ratings=rows)
    sql = exploration_sql.RATINGS_WITH_HISTORY
    task_sizes = get_shuffle_rows_read_per_task(
        spark,
        make_checked_action(spark, folder, exploration.rating_history_features, sql),
    )
    assert sum(task_sizes) < 3.5 * N_RATINGS and max(task_sizes) < N_RATINGS / 8


def test_incremental_refresh_splits_hot_movie_across_tasks(
    spark, small_tasks, tmp_path, monkeypatch
):
    monkeypatch.setattr(lookup, "HOT_KEY_ROWS", 1_000)
    events = spark.range(8_020).selectExpr(
        "id AS event_id",
        "id % 101 AS user_id",
        "if(id % 2 = 0, 0, id % 200) AS movie_id",
        "double(id % 7) AS rating",
    )
    incremental_model = IncrementalEffectsModel(spark, str(tmp_path))

    def refresh():
        incremental_model.initialize(events.where("event_id < 8000").drop("event_id"))
        incremental_model.update(events.where("event_id >= 8000"))

    assert max(get_shuffle_rows_read_per_task(spark, refresh)) < 2_000
    assert_same_rows(incremental_model.model().terms(), fit_effects(events).terms())


def test_breakdowns_count_distinct_users_within_partitions(spark, site, monkeypatch):
    monkeypatch.setattr(session, "TASK_ROWS", N_RATINGS // 10)
    ratings = read_ratings(spark, site)
    movies = read_movies(spark, site)
    rows = []
    task_sizes = get_shuffle_rows_read_per_task(
        spark, lambda: rows.extend(to_tuples(profile.breakdowns(ratings, movies)))
    )
    assert ("all", "all", N_RATINGS, N_USERS, 300) in [row[:5] for row in rows]
    assert max(task_sizes) < N_RATINGS / 2


def test_user_stats_aggregation_has_bounded_task_size(spark, site, small_tasks):
    action = make_checked_action(
        spark, site, exploration.user_rating_stats, exploration_sql.USER_STATS
    )
    assert max(get_shuffle_rows_read_per_task(spark, action)) < N_RATINGS / 16


def count_shuffle_bytes_written(spark, action):
    write_metrics = (
        task["Shuffle Write Metrics"] for task in collect_task_metrics(spark, action)
    )
    return sum(metrics["Shuffle Bytes Written"] for metrics in write_metrics)


def test_tuning_and_validation_share_one_shuffle(spark, site, in_blocks, monkeypatch):
    splits = selection.split_in_three(read_ratings(spark, site))
    rows = []
    monkeypatch.setattr(selection, "split_in_three", lambda *_: splits)

    def run_study():
        rows.extend(to_tuples(selection.study_sensitivity(spark, site, runs=[()])))

    assert count_shuffle_rows_written(spark, run_study) < 3 * N_RATINGS
    expected = to_tuples(run_sql(site, selection_sql.OUTCOMES_BY_SETTINGS))
    assert_same_rows(rows, [row for row in expected if row[0] == 1])


def test_additional_group_effects_are_scored_without_extra_shuffles(
    spark, site, without_broadcasts
):
    extra_group_exprs = "nullif(rated_ts % 4, 0) AS shop", "rated_ts % 3 AS channel"
    ratings = read_ratings(spark, site).selectExpr("*", *extra_group_exprs)
    errors = []
    group_cols = ["movie_id", "user_id", "shop", "channel"]
    model = GroupEffects.fit(ratings.where("channel > 0"), "rating", group_cols, [0, 3])
    assert (
        count_shuffle_rows_written(
            spark, lambda: errors.extend(to_tuples(model.errors(ratings)))
        )
        < 2.5 * N_RATINGS
    )
    expected_exprs = "4", "3D", "count(pred)", "sqrt(avg(pow(rating - pred, 2)))"
    assert_same_rows(
        errors[-1:], model.predict(ratings, lam=3).selectExpr(*expected_exprs)
    )

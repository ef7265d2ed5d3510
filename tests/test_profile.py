"""Test histograms, sampling, data quality checks and sketches."""

import math
import random

import numpy as np
import pytest

from halfstar.operators import histogram, profile, quality, sampling, sketches
from halfstar.plans import exploration, exploration_sql, quality_sql
from halfstar.plans.shared_sql import SPLIT_CTES
from halfstar.sources.tables import MOVIES_SCHEMA, small_table
from tests.datasets import write_input_folder
from tests.helpers import assert_same_rows, run_sql, make_ratings_df, to_tuples


def test_rating_on_bin_edge_falls_in_lower_bin(spark):
    ratings_df = make_ratings_df(spark, [(1, step, step / 2) for step in range(1, 11)])
    bins = sorted(histogram.of_ratings(ratings_df).collect())
    assert [row.bin for row in bins] == list(range(23))
    assert [row.bin for row in bins if row.n] == [0, 2, 4, 7, 9, 12, 14, 17, 19, 22]
    assert (bins[0].lo, bins[0].mean_rating) == pytest.approx((0.5, 2.75))


def test_histogram_of_constant_column_has_one_narrow_bin(spark):
    assert_same_rows(
        histogram.histogram(spark.range(3), "4D"), [(0, 3.95, 4.05, 3, 4.0)]
    )


def test_missing_values_counts_nan_but_not_empty_strings(spark):
    df = small_table(
        spark, [(math.nan, ""), (None, "a"), (1.0, "")], "x double, text string"
    )
    assert to_tuples(quality.missing_values(df)) == [
        ("x", 3, 2, True),
        ("text", 3, 0, False),
    ]


def test_genre_combination_min_rows_threshold_is_inclusive(spark):
    ratings_df = make_ratings_df(
        spark, [(1, 1, 5.0)] * 3 + [(1, 2, 2.0)] * 2 + [(1, 3, 1.0)]
    )
    movies_df = small_table(spark, [(1, "", "A"), (3, "", "B")], MOVIES_SCHEMA)
    ranked_df = profile.rank_genre_combinations(ratings_df, movies_df, min_rows=2)
    assert_same_rows(ranked_df, [(None, 2, 2.0, 1), ("A", 3, 5.0, 2)])


def test_sample_depends_on_seed_but_not_row_order_or_key_frequency(spark):
    unique_df = spark.range(1_000).toDF("user_id")
    repeated_df = unique_df.selectExpr(
        "explode(array_repeat(user_id, int(user_id % 50) + 1)) AS user_id"
    )
    sample = sampling.sample_keys(unique_df, "user_id", 100)
    assert sample == sampling.sample_keys(repeated_df.repartition(3), "user_id", 100)
    assert sample != sampling.sample_keys(unique_df, "user_id", 100, seed=2)
    assert len(set(sample)) == 100 and 400 < np.mean(sample) < 600


def test_sample_users_writes_all_ratings_of_sampled_users(spark, small, tmp_path):
    exploration.sample_users(spark, small, str(tmp_path))
    expected_sql = (
        f"FROM ratings SEMI JOIN ({exploration_sql.SAMPLED_USERS}) USING (user_id)"
    )
    assert_same_rows(
        run_sql(str(tmp_path), "FROM ratings"), run_sql(small, expected_sql)
    )


def test_exploration_report_writes_all_tables_for_development_set(
    spark, awkward, tmp_path
):
    rows = to_tuples(run_sql(awkward, f"WITH {SPLIT_CTES} FROM development"))
    movies = to_tuples(run_sql(awkward, "FROM movies"))
    development_dir = write_input_folder(
        tmp_path / "development", ratings=rows, movies=movies
    )
    exploration.exploration_report(spark, awkward, str(tmp_path))
    for name, sql in {
        "preview": exploration_sql.FIRST_RATINGS,
        "shape": exploration_sql.COLUMN_SUMMARIES,
        "overview": exploration_sql.OVERVIEW,
        "rating_histogram": exploration_sql.RATING_HISTOGRAM,
        "mean_rating_histograms": exploration_sql.MEAN_RATING_HISTOGRAMS,
        "activity_histograms": exploration_sql.ACTIVITY_HISTOGRAMS,
        "single_genres": exploration_sql.SINGLE_GENRE_STATS,
        "presence_sample": exploration_sql.PRESENCE_GRID,
        "missing_values": quality_sql.MISSING_VALUE_COUNTS,
    }.items():
        assert_same_rows(
            spark.read.parquet(str(tmp_path / name)), run_sql(development_dir, sql)
        )
    preview_df = spark.read.parquet(str(tmp_path / "preview_with_years")).drop(
        "rank", "title", "genres"
    )
    all_rows = to_tuples(
        run_sql(development_dir, exploration_sql.RATINGS_WITH_TIME_FEATURES)
    )
    assert preview_df.count() == 6 and set(to_tuples(preview_df)) <= set(all_rows)


@pytest.fixture(params=["sf0.1", "awkward", "empty"])
def any_folder(request, data_root):
    is_scale_factor = request.param.startswith("sf")
    return (
        str(data_root / request.param)
        if is_scale_factor
        else request.getfixturevalue(request.param)
    )


def test_approx_distinct_counts_are_within_five_percent(spark, any_folder):
    counts_sql = (
        "count(*), count(DISTINCT user_id), count(DISTINCT movie_id) FROM ratings"
    )
    period_expr = (
        "coalesce(year(make_timestamp(rated_ts * 1000000))::VARCHAR, 'unknown')"
    )
    exact = run_sql(
        any_folder,
        f"SELECT 'all', {counts_sql} UNION SELECT {period_expr}, {counts_sql} GROUP BY 1",
    )
    estimates = sorted(exploration.approx_overview(spark, any_folder).collect())
    for row, (period, n_rows, *distinct_counts) in zip(
        estimates, sorted(to_tuples(exact)), strict=True
    ):
        assert (row.period, row.n_rows) == (period, n_rows)
        assert [row.n_users, row.n_movies] == pytest.approx(distinct_counts, rel=0.05)
        n_cells = row.n_users * row.n_movies
        assert row.pct_missing == (
            pytest.approx(100 * (1 - n_rows / n_cells)) if n_cells else None
        )


def test_approx_percentile_rank_error_is_within_half_a_percent(spark, any_folder):
    estimates = exploration.approx_activity_quantiles(spark, any_folder).collect()
    for entity in ("movie", "user"):
        sql = f"SELECT count(*), avg(rating) FROM ratings WHERE rating NOT NULL GROUP BY {entity}_id"
        for measure, column in zip(
            ("count", "mean"), run_sql(any_folder, sql).columns, strict=True
        ):
            values = column.to_numpy()
            measure_rows = [
                row for row in estimates if row.measure == f"{entity}_{measure}"
            ]
            assert [row.pct for row in measure_rows] == (
                list(sketches.PERCENTILES) if len(values) else []
            )
            for row in measure_rows:
                assert row.n == len(values)
                assert 100 * np.mean(values < row.estimate - 1e-9) <= row.pct + 0.5
                assert 100 * np.mean(values <= row.estimate + 1e-9) >= row.pct - 0.5


def assert_frequency_estimates(
    estimates: dict, exact: dict, min_support: float
) -> None:
    threshold = sum(exact.values()) * min_support
    assert {movie for movie, n in exact.items() if n >= threshold} <= estimates.keys()
    for movie, estimate in estimates.items():
        assert (
            exact[movie] >= threshold / 2
            and abs(estimate - exact[movie]) <= threshold / 2
        )


def test_approx_frequent_movies_has_no_false_negatives(spark, any_folder):
    frequent_df = exploration.approx_frequent_movies(spark, any_folder).drop("title")
    exact = run_sql(any_folder, "SELECT movie_id, count(*) FROM ratings GROUP BY 1")
    assert_frequency_estimates(
        dict(to_tuples(frequent_df)), dict(to_tuples(exact)), 0.001
    )


def test_finds_frequent_movies_when_cardinality_exceeds_sketch_capacity(spark):
    exact = {movie: 10 * movie for movie in range(1, 70)} | dict.fromkeys(
        range(100, 30_000), 1
    )
    rows = [(1, movie) for movie, n in exact.items() for _ in range(n)]
    random.Random(1).shuffle(rows)
    frequent_df = sketches.find_frequent_movies(
        make_ratings_df(spark, rows), share=0.01
    )
    assert_frequency_estimates(dict(to_tuples(frequent_df)), exact, 0.01)

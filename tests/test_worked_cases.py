"""Test jobs on small synthetic datasets against values computed by hand or in pure Python."""

from collections import defaultdict
from hashlib import md5
from itertools import product
from math import log2, sqrt
from pathlib import Path
from statistics import fmean

import pytest

from halfstar.operators.split import Splits
from halfstar.plans import (
    diagnostics,
    effects,
    exploration,
    selection,
    updates,
)
from tests.datasets import SECONDS_PER_DAY, write_input_folder
from tests.helpers import assert_same_rows, count_jobs_started, make_ratings_df

# The global mean is 3. At lambda 2 the movie effects are 3/4 and -3/4, the user effects 1/4 and
# -1/4, and the genre effects 3/8 and -3/8, giving predictions of 4.375, 2.125, 3.875 and 1.625.
# At lambda 0 every prediction equals the observed rating.
TWO_BY_TWO_RATINGS = [
    (1, 10, 5.0, 0),
    (1, 20, 2.0, 0),
    (2, 10, 4.0, 0),
    (2, 20, 1.0, 400 * SECONDS_PER_DAY),
]
MOVIES = [(10, "Ten", "A|B"), (20, "Twenty", "B"), (30, "Unrated", "B")]
# The first three probe rows have residuals of 0.625, 1.875 and -0.875.
KNOWN_RATINGS = [
    (1, 10, 5.0, 0),
    (1, 20, 4.0, 400 * SECONDS_PER_DAY),
    (2, 10, 3.0, None),
]
PROBE_RATINGS = [
    *KNOWN_RATINGS,
    (3, 10, 4.0, 0),
    (1, 30, 3.0, 0),
    (3, 40, 1.0, 0),
    (1, 10, None, 0),
]


def rms(*errors):
    return sqrt(fmean(error**2 for error in errors))


@pytest.fixture(scope="module")
def square(tmp_path_factory):
    data_dir = tmp_path_factory.mktemp("square")
    return write_input_folder(
        data_dir, ratings=TWO_BY_TWO_RATINGS, probe_ratings=PROBE_RATINGS, movies=MOVIES
    )


@pytest.fixture(scope="module")
def sets(spark, tmp_path_factory):
    """Save fixed train, test and validation splits, and return the job options that use them.

    The test rows favour lambda 2 over 0 and keep the global mean at 3. The final model has movie
    effects 5/6 and -5/6, user effects 1/6 and -1/6, and genre effects 5/72 and -5/72 under the
    conservative estimator.
    """
    test_rows = [(1, 10, 4.0), (1, 20, 2.0), (2, 10, 4.0), (2, 20, 2.0)]
    validation_rows = [(1, 10, 4.0), (2, 10, 5.0), (2, 20, 2.0), (2, 20, 2.0)]
    splits_dir = str(tmp_path_factory.mktemp("sets"))
    Splits(
        *(
            make_ratings_df(spark, rows)
            for rows in (TWO_BY_TWO_RATINGS, test_rows, validation_rows)
        )
    ).save(splits_dir)
    return {"splits_dir": splits_dir, "lambdas": [0, 2]}


VALIDATION_RMSE = rms(5 / 72, 91 / 72, 5 / 72, 5 / 72)

EXPECTED_AT_LAMBDA_TWO = {
    diagnostics.cold_start_error: [
        ("known", 3, rms(0.625, 1.875, 0.875), rms(2, 1, 0)),
        ("new_user", 1, 0.125, 1.0),
        ("new_movie", 1, 0.125, 0.0),
        ("both_new", 1, 2.0, 2.0),
    ],
    diagnostics.error_by_support: [
        (side, 2, 3, rms(0, 2, 1), rms(0.625, 1.875, 0.875))
        for side in ("movie", "user")
    ],
    diagnostics.error_by_genre: [
        ("A", 2, 4.125, 4.0, rms(0.625, 0.875)),
        ("B", 3, 10.375 / 3, 4.0, rms(0.625, 1.875, 0.875)),
    ],
    diagnostics.prediction_calibration: [
        (1, 1, 2.125, 2.125, 2.125, 4.0, 0),
        (4, 1, 3.875, 3.875, 3.875, 3.0, 0),
        (7, 1, 4.375, 4.375, 4.375, 5.0, 0),
    ],
    diagnostics.largest_errors: [
        (1, 1, 20, "Twenty", 4.0, 2.125, 2, 2),
        (2, 2, 10, "Ten", 3.0, 3.875, 2, 2),
        (3, 1, 10, "Ten", 5.0, 4.375, 2, 2),
    ],
    diagnostics.user_ranking_quality: [(1, 2, 5 + 4 / log2(3), 1.0)],
    # Trained on 1970: the mean is 11/3, movie 20's effect is -5/9 and user 2's is -1/36.
    diagnostics.yearly_backtest: [(1971, 3, 1, 0, 11 / 3 - 5 / 9 - 1 / 36 - 1)],
    # Without genres the residuals are 1, -0.5, 0.5 and -1 (train) and 1, 1.5 and -0.5 (probe).
    # Each feature groups the last training row alone: its effect is -1/3, and the others' is 1/5.
    selection.time_effect_comparison: [
        ("none", 3, rms(1, 1.5, 0.5)),
        *(
            (name, 3, rms(0.8, 11 / 6, 0.5))
            for name in ("rating_year", "movie_age", "user_age")
        ),
    ],
    effects.daily_frequency_effects: [(2, 1, 2, 0.5 / 4), (1, 2, 2, -0.5 / 4)],
    # After subtracting the movie effects, user 2's residual drifts from 0.25 to -1.25.
    effects.user_rating_drift: [(2, 2, 400, 0.25, -1.5 / 400)],
}


@pytest.mark.parametrize("job", EXPECTED_AT_LAMBDA_TWO, ids=lambda job: job.__name__)
def test_job_output_at_lambda_two(spark, square, job):
    assert_same_rows(job(spark, square, lam=2.0), EXPECTED_AT_LAMBDA_TWO[job])


def test_final_validation(spark, square, sets):
    # Under the conservative estimator, the tuned model's genre effects are 3/16 and -3/16.
    assert_same_rows(
        selection.final_validation(spark, square, **sets),
        [
            ("test", 2.0, 3.0, 4, 4, rms(3 / 16, 5 / 16), True),
            ("validation", 2.0, 3.0, 8, 4, VALIDATION_RMSE, True),
        ],
    )


def test_best_and_worst_predictions(spark, square, sets):
    assert_same_rows(
        selection.best_and_worst_predictions(spark, square, k=2, **sets),
        [("best", 1, 1, 10, "Ten", 3 + 77 / 72), ("best", 2, 2, 10, "Ten", 3 + 53 / 72)]
        + [("worst", rank, 2, 20, "Twenty", 3 - 77 / 72) for rank in (1, 2)],
    )


def test_saved_final_model_scores_probe_ratings(spark, square, sets, tmp_path):
    terms_df = selection.store_final_model(
        spark, square, output_dir=str(tmp_path), **sets
    )
    assert_same_rows(
        terms_df.filter("label IN ('all', '10', '2', 'B')"),
        [
            ("mu", "all", 8, 3.0),
            ("lam", "all", 8, 2.0),
            ("rmse", "all", 4, VALIDATION_RMSE),
        ]
        + [
            ("movie", "10", 4, 5 / 6),
            ("user", "2", 4, -1 / 6),
            ("genres", "B", 4, -5 / 72),
        ],
    )
    scored_df = effects.score_probe_ratings(spark, square, str(tmp_path)).filter(
        "user_id = 2"
    )
    assert_same_rows(scored_df, [(2, 10, 3.0, None, 3 + 53 / 72)])


def test_model_comparison_limits_spark_jobs_and_cleans_up_scratch_tables(spark, small):
    scratch_dir = Path(spark.conf.get("spark.checkpoint.dir")) / "halfstar-scratch"
    paths_before = set(scratch_dir.glob("*"))
    assert (
        count_jobs_started(
            spark, lambda: selection.model_comparison(spark, small).collect()
        )
        <= 55
    )
    assert set(scratch_dir.glob("*")) == paths_before


def test_study_sensitivity_with_two_configurations(spark, tmp_path):
    # One user-movie pair is rated 1 and 5 thirty times each. Splits are stratified by rating, so
    # each has mean 3 and zero effects, every error is 2, and the smallest lambda wins the tie. A
    # 10% holdout takes 3 of 30 rows and then 3 of 27; a 50% holdout takes 15 and then 8.
    ratings = [(1, 10, rating, 0) for rating in (1.0, 5.0)] * 30
    data_dir = write_input_folder(tmp_path, ratings=ratings, movies=MOVIES)
    runs = [(1, 0.1, [4, 2], 54), (2, 0.5, [0, 1], 31)]
    assert_same_rows(
        selection.study_sensitivity(spark, data_dir, runs=runs),
        [
            (1, 48, 6, 6, 1, 2.0, 2.0, 2.0, False),
            (2, 14, 16, 30, 0, 0.0, 2.0, 2.0, False),
        ],
    )


def test_separate_lambda_grid(spark, square):
    def compute_rmse(lam_movie, lam_user):
        b_i, b_u = 3 / (2 + lam_movie), 1 / (2 + lam_user)
        return rms(2 - b_i - b_u, 1 + b_i - b_u, b_u - b_i)

    expected = [
        (a, b, compute_rmse(a, b), (a, b) == (2, 0)) for a in range(3) for b in range(3)
    ]
    assert_same_rows(selection.separate_lambda_grid(spark, square, largest=2), expected)


def test_alternating_effects(spark, square):
    # In iteration 2, movie 10's effect is (3 - 3/4) / 4 = 9/16 and its genre effect is
    # (3 - 9/8) / 4 = 15/32.
    expected = [
        (
            iteration,
            rms(1.75 - effect_sum, 1.25 - effect_sum),
            rms(1.75 - effect_sum, 0.75 + effect_sum, effect_sum - 0.25),
        )
        for iteration, effect_sum in ((1, 3 / 4 + 3 / 8), (2, 9 / 16 + 15 / 32))
    ]
    assert_same_rows(
        selection.alternating_effects_trace(spark, square, 2.0, 2), expected
    )


def test_cross_validation(spark, tmp_path):
    genres_by_movie = {movie: genres for movie, _, genres in MOVIES}
    pairs = product(range(6), (10, 20, 30, 40))
    rows = [(user, movie, user * movie % 7 + 1.0, 0) for user, movie in pairs]
    rows += [(7, 10, 3.0, 0), (1, 50, 2.0, 0), rows[5]]
    folds = [
        int(md5(f"1:fold:{row[0]}:{row[1]}".encode()).hexdigest()[:8], 16) % 5
        for row in rows
    ]
    errors = []
    for fold in range(5):
        mu = fmean(
            row[2]
            for row, row_fold in zip(rows, folds, strict=True)
            if row_fold != fold
        )
        residuals = {i: row[2] - mu for i, row in enumerate(rows)}
        for group_key in (
            lambda row: row[1],
            lambda row: row[0],
            lambda row: genres_by_movie.get(row[1]),
        ):
            train_by_group = defaultdict(list)
            for i, residual in residuals.items():
                train_by_group[group_key(rows[i])] += [residual] * (folds[i] != fold)
            train_by_row = {
                i: values
                for i in residuals
                if (values := train_by_group[group_key(rows[i])])
            }
            residuals = {
                i: residuals[i] - sum(values) / (len(values) + 2)
                for i, values in train_by_row.items()
            }
        errors += [residual for i, residual in residuals.items() if folds[i] == fold]
    data_dir = write_input_folder(tmp_path, ratings=rows, movies=MOVIES)
    curve_df = selection.cross_validate_lambda(spark, data_dir)
    assert_same_rows(
        curve_df.filter("lam = 2").drop("is_best"), [(2.0, 25, rms(*errors))]
    )


def test_upserts(spark, tmp_path):
    existing_rows = [
        (1, 1, 1.0, 5),
        (1, 1, 2.0, 5),
        (2, 1, 1.0, 5),
        (3, 1, 1.0, None),
        (4, 1, 1.0, 5),
    ]
    events = [
        (1, 1, 5.0, 4),
        (2, 1, 4.0, 5),
        (2, 1, 3.0, 5),
        (3, 1, 2.0, 0),
        (4, 1, None, 9),
    ]
    feed_rows = [(event_id, *event, 0) for event_id, event in enumerate(events)]
    assert_same_rows(
        updates.upsert_ratings(
            spark,
            write_input_folder(tmp_path, ratings=existing_rows, rating_feed=feed_rows),
        ),
        [(1, 1, 2.0, 5, "stored"), (2, 1, 3.0, 5, "feed"), (3, 1, 2.0, 0, "feed")]
        + [(4, 1, 1.0, 5, "stored")],
    )


def test_history_features(spark, square):
    rows_without_history = [
        (*row, None, 0, None, None, 0, None, None) for row in TWO_BY_TWO_RATINGS[:3]
    ]
    assert_same_rows(
        exploration.rating_history_features(spark, square),
        [
            *rows_without_history,
            (*TWO_BY_TWO_RATINGS[3], 11 / 3, 1, 2.0, 400, 1, 4.0, 400),
        ],
    )

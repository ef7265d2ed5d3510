"""Test holdout splits against a reference implementation that fully sorts each stratum."""

import hashlib
import math
import random
from collections import Counter, defaultdict
from fractions import Fraction

import numpy as np
import pytest

from halfstar.operators import ordering, split
from halfstar.plans import selection, selection_sql, splits, splits_sql
from halfstar.sources.tables import read_ratings, small_table
from tests.helpers import assert_same_rows, run_sql, make_ratings_df, count_rows_read


def reference_stratified_split(rows, fraction, seed, salt="outer"):
    ratings = [row[2] for row in rows]
    quartiles = set(np.quantile(ratings, [0.25, 0.5, 0.75]).tolist())
    strata = defaultdict(list)
    for row in rows:
        strata[sum(min(ratings) < quartile < row[2] for quartile in quartiles)].append(
            row
        )

    def sort_key(row):
        user, movie, rating, rated_ts = row
        digest = hashlib.md5(f"{seed}:{salt}:{user}:{movie}".encode()).hexdigest()
        return digest, rating, math.inf if rated_ts is None else rated_ts

    return [
        (*row, stratum, rank < len(stratum_rows) * Fraction(str(fraction)))
        for stratum, stratum_rows in strata.items()
        for rank, row in enumerate(sorted(stratum_rows, key=sort_key))
    ]


def reference_repaired_splits(rows, salts, fraction, seed):
    holdouts = []
    for salt in salts:
        marked = reference_stratified_split(rows, fraction, seed, salt)
        train_users, train_movies = (
            {row[i] for row in marked if not row[-1]} for i in (0, 1)
        )
        holdout = [
            row
            for row in marked
            if row[-1] and row[0] in train_users and row[1] in train_movies
        ]
        rows = [row[:4] for row in (Counter(marked) - Counter(holdout)).elements()]
        holdouts.append([row[:4] for row in holdout])
    return [rows, *holdouts]


def generate_random_rows(n, rating_fn):
    rng = random.Random(n)
    return [
        (rng.randrange(20), rng.randrange(20), rating_fn(rng), rng.choice([None, 1, 2]))
        for _ in range(n)
    ]


CASES = {
    "one row": [(1, 1, 3.0, None)],
    "only copies": [(1, 1, 3.0, 5)] * 30,
    "one pair at many times": [(1, 1, 3.0, rated_ts or None) for rated_ts in range(45)],
    "mostly the lowest rating": generate_random_rows(
        200, lambda rng: rng.choice([1.0] * 9 + [5.0])
    ),
    "stars": generate_random_rows(900, lambda rng: rng.randint(1, 10) / 2),
    "continuous": generate_random_rows(502, lambda rng: rng.gauss(3, 1)),
}


@pytest.mark.parametrize("case", CASES)
def test_holdout_matches_full_sort_reference(spark, case):
    marked_df = split.mark_holdout(make_ratings_df(spark, CASES[case]))
    assert_same_rows(marked_df, reference_stratified_split(CASES[case], 0.1, seed=1))


@pytest.mark.parametrize("case", ["only copies", "stars", "continuous"])
def test_holdout_matches_reference_on_large_data_code_path(spark, monkeypatch, case):
    monkeypatch.setattr(split, "MAX_TALLY_ROWS", 0)
    monkeypatch.setattr(ordering, "SINGLE_TASK_ROWS", 0)
    marked_df = split.mark_holdout(
        make_ratings_df(spark, CASES[case]), share=0.35, seed=9
    )
    assert_same_rows(marked_df, reference_stratified_split(CASES[case], 0.35, seed=9))


@pytest.mark.parametrize(
    "case", ["one row", "one pair at many times", "stars", "continuous"]
)
def test_multiple_holdouts_match_sequential_splits_of_remaining_rows(
    spark, monkeypatch, case
):
    monkeypatch.setattr(
        split, "MAX_TALLY_ROWS", 100 if case == "continuous" else 25_000
    )
    # Spread rows over more users so that many have their last training row sampled only by the
    # second or third holdout.
    user_multiplier = 1 if case.startswith("one") else 15
    rows = [
        (user + 20 * (i % user_multiplier), *rest)
        for i, (user, *rest) in enumerate(CASES[case])
    ]
    split_dfs = split.split_holdouts(
        make_ratings_df(spark, rows), ["a", "b", "c"], share=0.3, seed=5
    )
    for actual, expected in zip(
        split_dfs, reference_repaired_splits(rows, "abc", 0.3, 5), strict=True
    ):
        assert_same_rows(actual, expected)


def test_split_supports_custom_column_roles(spark):
    rows = [
        (f"u{user}", movie, int(2 * rating), ts)
        for user, movie, rating, ts in CASES["stars"]
    ]
    df = small_table(spark, rows, "`a.b` string, user_id int, held int, zone long")
    roles = split.ColumnRoles("a.b", "user_id", "held", ("zone",))
    datasets = split.split_in_three(
        df.selectExpr("*", "'extra' AS rating"), roles=roles
    )
    train, validation, test = reference_repaired_splits(
        rows, ["outer", "inner"], 0.1, 1
    )
    for actual, expected in zip(
        datasets.by_name().values(), (train, test, validation), strict=True
    ):
        assert actual.columns == [*df.columns, "rating"]
        assert_same_rows(actual, [(*row, "extra") for row in expected])
    with pytest.raises(ValueError, match="must name different columns"):
        split.split_in_three(df)


def test_second_holdout_avoids_extra_table_scans(spark, data_root):
    ratings_df = read_ratings(spark, str(data_root / "sf0.01"))
    two_way_rows_read = count_rows_read(spark, lambda: split.split_in_two(ratings_df))
    three_way_rows_read = count_rows_read(
        spark, lambda: split.split_in_three(ratings_df)
    )
    assert three_way_rows_read - two_way_rows_read < 2 * ratings_df.count()


def test_repair_holdout_checks_against_original_training_set(spark):
    train_df = make_ratings_df(spark, [(1, 10), (2, 20)])
    holdout_df = make_ratings_df(spark, [(1, 20), (3, 10), (3, 20), (2, 30)])
    assert_same_rows(
        split.repair_holdout(train_df, holdout_df).drop("rating", "rated_ts"),
        [(1, 10, "train", False), (2, 20, "train", False), (1, 20, "holdout", False)]
        + [(3, 10, "train", True), (3, 20, "train", True), (2, 30, "train", True)],
    )


def test_split_is_independent_of_row_order(spark, awkward):
    shuffled_df = read_ratings(spark, awkward).repartition(5, "rated_ts")
    datasets = split.split_in_three(shuffled_df.sortWithinPartitions("rating"))
    assert_same_rows(datasets.labelled(), run_sql(awkward, splits_sql.LABELLED_SPLITS))


def test_downstream_jobs_can_reuse_saved_splits(spark, awkward, tmp_path):
    splits.nested_split(spark, awkward, str(tmp_path))
    errors_df = selection.compare_plain_models(spark, awkward, splits_dir=str(tmp_path))
    assert_same_rows(errors_df, run_sql(awkward, selection_sql.BASELINE_MODEL_ERRORS))


def test_partially_written_splits_fail_fast(spark, awkward, tmp_path, monkeypatch):
    splits.nested_split(spark, awkward, str(tmp_path))
    (tmp_path / "test" / "_SUCCESS").unlink()
    with pytest.raises(FileNotFoundError, match="no complete table"):
        split.Splits.load(spark, str(tmp_path))
    monkeypatch.setattr(split, "split_in_three", None)
    with pytest.raises(FileExistsError, match="use a new folder"):
        splits.nested_split(spark, awkward, str(tmp_path))


@pytest.mark.parametrize("share", [0, 1, -0.1])
def test_mark_holdout_rejects_out_of_range_share(spark, share):
    with pytest.raises(ValueError, match="share"):
        split.mark_holdout(make_ratings_df(spark, [(1, 1)]), share)

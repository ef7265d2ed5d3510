"""Test edge cases of the column expressions."""

import hashlib
from datetime import date, datetime

import pytest

from halfstar.functions.dates import epoch_to_timestamp, utc_date, utc_year
from halfstar.functions.hashing import user_movie_fold
from halfstar.functions.numbers import sql_double, sql_in, sql_long_array
from halfstar.functions.text import (
    parse_integer,
    parse_number,
    release_year,
    single_genres,
)
from halfstar.sources.tables import small_table
from tests.helpers import make_ratings_df, to_tuples


def evaluate_on_texts(spark, column_fn, texts):
    df = small_table(spark, [(text,) for text in texts], "text string")
    return dict(to_tuples(df.select("text", column_fn("text"))))


def test_release_year_is_parsed_from_title_suffix(spark):
    expected = {
        "Alpha (1995)": 1995,
        "Beta (Le Beta) (2001)": 2001,
        "1984 (1956)": 1956,
        "Gamma (1999) ": 1999,
        "Gamma (1999)  ": None,
        "Part (2)": 2,
        "Reel (88)🎞🎞🎞": 88,
        "Twice (1)(2)": 1,
        "Closed )(12)": None,
        "Show (2007-)": None,
        "Wide （2004）": None,
        "Digits (٢٠٠٤)": None,
        "Nothing ()": None,
        "": None,
        None: None,
    }
    assert evaluate_on_texts(spark, release_year, expected) == expected


def test_parse_integer_accepts_only_1_to_18_ascii_digits(spark):
    expected = {"7": 7, " 007 ": 7, "9" * 18: 10**18 - 1}
    expected |= dict.fromkeys(["0" * 19, "-1", "+1", "1.0", "1e3", "４"])
    expected |= dict.fromkeys(["1\n", "\t1", "1 2", "", None])
    assert evaluate_on_texts(spark, parse_integer, expected) == expected


def test_parse_number_accepts_only_plain_decimals(spark):
    expected = {"4": 4.0, " 3.50 ": 3.5, "-1": -1.0}
    expected |= dict.fromkeys(
        [".5", "4.", "3,5", "NaN", "Infinity", "1e1", "4d", "--1", "", None]
    )
    assert evaluate_on_texts(spark, parse_number, expected) == expected


def test_single_genres_deduplicates_and_preserves_case_and_whitespace(spark):
    expected = {
        "A||B|A": ["A", "B"],
        "a| A": ["a", " A"],
        "(none)": ["(none)"],
        "": [],
        None: None,
    }
    assert evaluate_on_texts(spark, single_genres, expected) == expected


def test_date_functions_use_utc_and_return_null_on_overflow(spark):
    epoch_rows = [(820_454_400,), (820_454_399,), (10**18,), (None,)]
    dates_df = small_table(spark, epoch_rows, "rated_ts long").select(
        epoch_to_timestamp(), utc_date(), utc_year()
    )
    assert to_tuples(dates_df) == [
        (datetime(1996, 1, 1), date(1996, 1, 1), 1996),
        (datetime(1995, 12, 31, 23, 59, 59), date(1995, 12, 31), 1995),
        (None, None, None),
        (None, None, None),
    ]


def test_fold_assignment_matches_md5_of_user_movie_pair(spark):
    pairs = [(user, -user * 2**40) for user in range(40)]
    digests = (
        hashlib.md5(f"3:fold:{user}:{movie}".encode()).hexdigest()
        for user, movie in pairs
    )
    folds_df = make_ratings_df(spark, pairs).select(user_movie_fold(5, seed=3))
    assert to_tuples(folds_df) == [(int(digest[:8], 16) % 5,) for digest in digests]


@pytest.mark.parametrize("value", [0.1, -1 / 3, 5e-324, 1e300, float("inf"), None])
def test_doubles_round_trip_through_sql_literals(spark, value):
    assert spark.sql(f"SELECT {sql_double(value)}").first()[0] == value


def test_integers_round_trip_through_sql_literals(spark):
    boundary_values = [-(2**63), 0, 2**63 - 1]
    df = spark.sql(
        f"SELECT {sql_long_array(boundary_values)}, {sql_in('0', boundary_values)}, {sql_in('0', [])}"
    )
    assert tuple(df.first()) == (boundary_values, True, False)

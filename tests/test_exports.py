"""Test text export ingestion and its downstream jobs. The malformed lines are synthetic."""

import gzip
from pathlib import Path

import pytest
from pyspark.errors import AnalysisException

from halfstar.models.additive import EffectsModel
from halfstar.models.study import ModelSelectionStudy
from halfstar.operators.merge import open_catalogue_table
from halfstar.plans import exports
from halfstar.plans.selection_sql import (
    EXTREME_PREDICTIONS,
    FINAL_MODEL_TERMS,
    SIX_STEP_ERRORS,
    TUNING_CURVE,
)
from halfstar.plans.splits_sql import LABELLED_SPLITS
from halfstar.sources.tables import read_ratings
from tests.datasets import LINES, write_input_folder
from tests.helpers import assert_same_rows, run_sql, to_tuples

CATALOGUE_LINES = [
    '1::"Quoted" Tale, The (1986)::A|B',
    "2::X: Y (1999)::A::B",
    "3::Short",
    "4",
    " 05 :: Padded (2001) :: A ",
    "6::Same::A",
    "6::Same::B",
    "7::￮::A",
    "7::😀::A",
    "movie::title::genres",
    "",
]


def write_lines(path: Path, lines) -> None:
    path.write_text("".join(f"{line or ''}\n" for line in lines), encoding="utf-8")


@pytest.fixture(scope="module")
def exported(small, tmp_path_factory):
    """Export the small dataset as text. Movies with null genres are omitted, which is equivalent."""
    export_dir = tmp_path_factory.mktemp("exported")
    for name, sql in ("ratings", "FROM ratings"), (
        "movies",
        "FROM movies WHERE genres NOT NULL",
    ):
        rows = to_tuples(run_sql(small, sql))
        lines = (
            "::".join("" if value is None else str(value) for value in row)
            for row in rows
        )
        write_lines(export_dir / f"{name}.dat", lines)
    return str(export_dir)


def test_ratings_round_trip_through_text(spark, small, exported, tmp_path):
    exports.load_rating_files(spark, exported, str(tmp_path))
    assert_same_rows(read_ratings(spark, str(tmp_path)), run_sql(small, "FROM ratings"))


def test_rating_load_counts_malformed_lines_and_nulls_invalid_values(spark, tmp_path):
    (tmp_path / "ratings.dat").mkdir()
    write_lines(tmp_path / "ratings.dat" / "first.txt", LINES)
    (tmp_path / "ratings.dat" / "second.gz").write_bytes(
        gzip.compress(b"1::2::3.5::100\r\n")
    )
    ratings_df = exports.load_rating_files(spark, str(tmp_path), str(tmp_path / "out"))
    expected = [(1, 2, 3.5, 100), (1, 2, None, 100), (1, 2, 4.0, None)] * 2
    expected += [(7, 2, 4.5, 100), (1, 2, 3.25, 100), (1, 2, -1.0, None)]
    assert_same_rows(ratings_df, expected)
    assert to_tuples(
        spark.read.parquet(str(tmp_path / "out" / "ratings_load_report"))
    ) == [(19, 10)]


def test_movie_load_keeps_literal_quotes_and_deduplicates_by_id(spark, tmp_path):
    write_lines(tmp_path / "movies.dat", CATALOGUE_LINES)
    assert_same_rows(
        exports.load_movie_files(spark, str(tmp_path), str(tmp_path / "out")),
        [
            (1, '"Quoted" Tale, The (1986)', "A|B"),
            (2, "X: Y (1999)", "A::B"),
            (3, "Short", ""),
            (4, "", ""),
            (5, " Padded (2001) ", " A "),
            (6, "Same", "B"),
            (7, "😀", "A"),
        ],
    )
    assert to_tuples(
        spark.read.parquet(str(tmp_path / "out" / "movies_load_report"))
    ) == [(11, 2)]


@pytest.mark.parametrize("lines", [[], ["junk", ""]])
@pytest.mark.parametrize(
    ("job", "name"),
    [(exports.load_rating_files, "ratings"), (exports.load_movie_files, "movies")],
)
def test_load_report_is_written_when_no_lines_are_valid(
    spark, tmp_path, job, name, lines
):
    write_lines(tmp_path / f"{name}.dat", lines)
    assert job(spark, str(tmp_path), str(tmp_path)).count() == 0
    report_df = spark.read.parquet(str(tmp_path / f"{name}_load_report"))
    assert to_tuples(report_df) == [(len(lines), len(lines))]


def test_load_does_not_overwrite_existing_table(spark, exported, tmp_path):
    exports.load_movie_files(spark, exported, str(tmp_path))
    with pytest.raises(AnalysisException, match="already exists"):
        exports.load_movie_files(spark, exported, str(tmp_path))


def test_prepared_datasets_match_outer_split_joined_to_movies(
    spark, small, exported, tmp_path
):
    prepared_df = exports.prepare_datasets(spark, exported, str(tmp_path))
    expected_sql = f"""
        SELECT user_id, movie_id, rating, rated_ts, genres,
               if(split_name = 'validation', split_name, 'development') AS name
        FROM ({LABELLED_SPLITS}) LEFT JOIN movies USING (movie_id)"""
    assert_same_rows(prepared_df.drop("title"), run_sql(small, expected_sql))
    missing_df = spark.read.parquet(str(tmp_path / "missing_values")).filter(
        "column_name = 'rated_ts'"
    )
    null_counts_sql = (
        f"SELECT name, count(*) - count(rated_ts) FROM ({expected_sql}) GROUP BY name"
    )
    assert_same_rows(
        missing_df.select("split_name", "n_missing"), run_sql(small, null_counts_sql)
    )


def test_catalogue_upsert_reports_changes_and_is_idempotent(spark, tmp_path):
    existing = [(1, "Same", "A"), (2, "Old", "A"), (3, "Absent", None), (4, None, None)]
    data_dir = write_input_folder(tmp_path, movies=existing)
    output_dir = str(tmp_path / "out")
    write_lines(tmp_path / "movies.dat", ["1::Same::A", "2::old::A", "4", "5::New::B"])
    merged = [
        (1, "Same", "A"),
        (2, "old", "A"),
        (3, "Absent", None),
        (4, "", ""),
        (5, "New", "B"),
    ]
    for statuses in (
        ["unchanged", "updated", "kept", "updated", "inserted"],
        ["unchanged", "unchanged", "kept", "unchanged", "unchanged"],
    ):
        report_df = exports.merge_movie_catalog(spark, data_dir, output_dir, data_dir)
        assert_same_rows(
            report_df,
            [(*row, status) for row, status in zip(merged, statuses, strict=True)],
        )
        assert_same_rows(
            open_catalogue_table(spark, f"{output_dir}/catalogue").read(), merged
        )


def test_interrupted_study_resumes_without_rerunning_completed_steps(
    spark, small, exported, tmp_path, monkeypatch
):
    def interrupt(*_):
        raise InterruptedError

    output_dir = str(tmp_path)
    with monkeypatch.context() as patch, pytest.raises(InterruptedError):
        patch.setattr(ModelSelectionStudy, "error_table", interrupt)
        exports.full_rating_study(spark, exported, output_dir)
    completed_paths = set(tmp_path.glob("*/*"))

    monkeypatch.setattr(exports, "split_in_three", interrupt)
    monkeypatch.setattr("halfstar.models.tuning.Trial.curve", interrupt)
    monkeypatch.setattr("halfstar.models.study.fit_effects", interrupt)
    errors_df = exports.full_rating_study(
        spark, str(tmp_path / "exports-are-gone"), output_dir
    )

    assert {
        path.parent.name for path in set(tmp_path.glob("*/*")) - completed_paths
    } == {
        "errors",
        "best_and_worst",
    }
    assert_same_rows(errors_df, run_sql(small, SIX_STEP_ERRORS))
    curve_df = exports.open_study_table(spark, output_dir, "tuning_curve").read()
    assert_same_rows(curve_df.drop("n_scored"), run_sql(small, TUNING_CURVE))
    extremes_df = exports.open_study_table(spark, output_dir, "best_and_worst").read()
    assert_same_rows(
        extremes_df.drop("title"), run_sql(small, EXTREME_PREDICTIONS).drop(["title"])
    )
    terms_df = EffectsModel.load(spark, f"{output_dir}/model").labelled_terms()
    terms_sql = f"FROM ({FINAL_MODEL_TERMS}) WHERE term NOT IN ('lam', 'rmse')"
    assert_same_rows(terms_df, run_sql(small, terms_sql))


def test_study_resume_rejects_changed_exports(spark, tmp_path):
    write_lines(tmp_path / "ratings.dat", [])
    write_lines(tmp_path / "movies.dat", [])
    errors_df = exports.full_rating_study(spark, str(tmp_path), str(tmp_path / "out"))
    assert to_tuples(errors_df.select("n_scored", "rmse")) == [(0, None)] * 4
    write_lines(tmp_path / "ratings.dat", LINES)
    with pytest.raises(ValueError, match="ratings.dat has changed"):
        exports.full_rating_study(spark, str(tmp_path), str(tmp_path / "out"))


def test_study_resume_rejects_changed_seed_and_same_size_file_edit(spark, tmp_path):
    write_lines(tmp_path / "ratings.dat", ["1::2::3::100"])
    write_lines(tmp_path / "movies.dat", [])
    dirs = str(tmp_path), str(tmp_path / "out")
    exports.full_rating_study(spark, *dirs, lambdas=[1])
    with pytest.raises(ValueError, match="seed has changed"):
        exports.full_rating_study(spark, *dirs, seed=2, lambdas=[1])
    write_lines(tmp_path / "ratings.dat", ["1::2::5::100"])
    with pytest.raises(ValueError, match="ratings.dat has changed"):
        exports.full_rating_study(spark, *dirs, lambdas=[1])

"""Tests for the command-line interface."""

from pathlib import Path

import pytest

from halfstar import cli
from halfstar.plans.exploration_sql import FIRST_RATINGS
from tests.helpers import assert_same_rows, run_sql, to_tuples


def test_passes_options_to_job_and_saves_result(spark, small, tmp_path):
    output_path = str(tmp_path / "preview")
    cli.main(["preview_ratings", small, "--n", "2", "--save", output_path])
    assert_same_rows(
        spark.read.parquet(output_path),
        run_sql(small, f"{FIRST_RATINGS} AND rank <= 2"),
    )


def test_study_accepts_json_settings_and_writes_tables_per_run(spark, small, tmp_path):
    runs_args = ["--runs", "[[7, 0.2, [1, 4], 100]]"]
    cli.main(["study_sensitivity", small, *runs_args, "--output-dir", str(tmp_path)])
    preview, frequent_genres, tuning_curve = (
        spark.read.parquet(str(tmp_path / "run_1" / name))
        for name in ("preview", "frequent_genres", "tuning_curve")
    )
    assert preview.select("rated_at", "release_year", "year_diff").count() == 6
    assert min(to_tuples(frequent_genres.select("n"))) >= (100,)
    assert_same_rows(tuning_curve.select("lam"), [(1.0,), (4.0,)])


def test_cleans_up_intermediate_tables_after_printing_result(spark, small, capsys):
    scratch_dir = Path(spark.conf.get("spark.checkpoint.dir")) / "halfstar-scratch"
    paths_before = set(scratch_dir.glob("*"))
    cli.main(["movie_effects", small, "--lam", "2.5", "--show", "3"])
    assert "b_i" in capsys.readouterr().out
    assert set(scratch_dir.glob("*")) == paths_before


def test_help_lists_jobs(capsys):
    with pytest.raises(SystemExit):
        cli.main(["--help"])
    assert "full_rating_study" in capsys.readouterr().out


def test_readme_lists_every_job():
    readme = (Path(__file__).parents[1] / "README.md").read_text(encoding="utf-8")
    assert [name for name in cli.discover_jobs() if f"`{name}`" not in readme] == []


def test_option_without_default_is_parsed_as_its_declared_type():
    argv = "stream_movie_effects DATA --buckets 4 --output-dir 4".split()
    options = cli._build_parser().parse_args(argv)
    assert (options.buckets, options.output_dir) == (4, "4")

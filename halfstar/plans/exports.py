"""Jobs that read the raw text exports, ``ratings.dat`` and ``movies.dat``, from one folder."""

from __future__ import annotations

import logging
from collections.abc import Callable, Sequence
from functools import cache, partial

from pyspark.sql import DataFrame, SparkSession

from halfstar.defaults import HOLDOUT_FRACTION, LAMBDA_GRID, SEED
from halfstar.models.additive import EffectsModel
from halfstar.models.study import (
    ERRORS_SCHEMA,
    ModelSelectionStudy,
    get_extreme_predictions,
)
from halfstar.operators.merge import open_catalogue_table, upsert_catalogue
from halfstar.operators.quality import build_weighted_null_patterns, missing_values
from halfstar.operators.relational import enrich_with_catalogue, union_with_label
from halfstar.operators.split import SPLIT_NAMES, Splits, split_in_three, split_in_two
from halfstar.session import run_in_parallel
from halfstar.sources import files
from halfstar.sources.exports import (
    MOVIES_EXPORT,
    RATINGS_EXPORT,
    ParsedExport,
    read_movie_export,
    read_rating_export,
)
from halfstar.sources.scratch import (
    materialize,
    resolve_new_output_folder,
    resolve_output_folder,
    scratch_scope,
)
from halfstar.sources.tables import (
    MOVIES_SCHEMA,
    RATINGS_SCHEMA,
    read_movies,
    small_table,
    write_table,
    write_tables,
)
from halfstar.sources.versioned import VersionedTable

log = logging.getLogger(__name__)

# Schemas of the full study's tables, in build order.
STUDY_TABLES = {
    "inputs": "name string, fingerprint string",
    "ratings": RATINGS_SCHEMA,
    "movies": MOVIES_SCHEMA,
    **dict.fromkeys(SPLIT_NAMES, RATINGS_SCHEMA),
    "missing_values": "split_name string, column_name string, n_rows bigint, n_missing bigint,"
    " has_missing boolean",
    "tuning_curve": "lam double, n_scored bigint, rmse double, is_best boolean",
    "errors": ERRORS_SCHEMA,
    "best_and_worst": "side string, rank int, user_id bigint, movie_id bigint, title string,"
    " pred double",
}


def load_rating_files(
    spark: SparkSession, export_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Ingest the rating export into the typed ``ratings`` table and count rejected lines."""
    folder = resolve_output_folder(spark, output_dir, "load_rating_files")
    return _ingest_export(read_rating_export(spark, export_dir), folder, "ratings")


def load_movie_files(
    spark: SparkSession, export_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Ingest the catalogue export into the typed ``movies`` table and count rejected lines."""
    folder = resolve_output_folder(spark, output_dir, "load_movie_files")
    return _ingest_export(read_movie_export(spark, export_dir), folder, "movies")


def _ingest_export(export: ParsedExport, folder: str, name: str) -> DataFrame:
    written_df = write_table(export.rows, f"{folder}/{name}.parquet")
    counts = export.line_counts()
    log.info(
        "%s: rejected %d of %d lines", name, counts["n_rejected"], counts["n_lines"]
    )
    report = [(counts["n_lines"], counts["n_rejected"])]
    report = small_table(
        written_df.sparkSession, report, "n_lines bigint, n_rejected bigint"
    )
    write_table(report, f"{folder}/{name}_load_report")
    return written_df


@scratch_scope()
def prepare_datasets(
    spark: SparkSession,
    export_dir: str,
    output_dir: str | None = None,
    share: float = HOLDOUT_FRACTION,
    seed: int = SEED,
) -> DataFrame:
    """Write development and validation sets from the exports, enriched with titles and genres.

    A stratified fraction, ``share``, is held out for validation. Null counts for both sets are
    written to ``missing_values``.
    """
    table_names = "development", "validation", "missing_values"
    folder = resolve_new_output_folder(
        spark, output_dir, "prepare_datasets", *table_names
    )
    (development, validation), movies = run_in_parallel(
        spark,
        partial(split_in_two, read_rating_export(spark, export_dir).rows, share, seed),
        partial(materialize, read_movie_export(spark, export_dir).rows, "movies"),
    )
    split_dfs = write_tables(
        folder,
        development=enrich_with_catalogue(development, movies),
        validation=enrich_with_catalogue(validation, movies),
    )
    null_counts = {name: missing_values(df) for name, df in split_dfs.items()}
    write_table(union_with_label("split_name", null_counts), f"{folder}/missing_values")
    return union_with_label("split_name", split_dfs).select(
        *split_dfs["validation"].columns, "split_name"
    )


def merge_movie_catalog(
    spark: SparkSession,
    export_dir: str,
    output_dir: str | None = None,
    data_dir: str | None = None,
) -> DataFrame:
    """Upsert a newer export into the stored catalogue and return each movie's merge outcome.

    If ``data_dir`` is given, the first run initializes the catalogue from its ``movies`` table.
    """
    folder = resolve_output_folder(spark, output_dir, "merge_movie_catalog")
    catalogue = open_catalogue_table(spark, f"{folder}/catalogue")
    if data_dir is not None:
        catalogue.replace(read_movies(spark, data_dir), version=0)
    return upsert_catalogue(catalogue, read_movie_export(spark, export_dir).rows)


def open_study_table(spark: SparkSession, folder: str, name: str) -> VersionedTable:
    """Open one of the ``STUDY_TABLES`` in the output folder of :func:`full_rating_study`."""
    return VersionedTable(spark, f"{folder}/{name}", STUDY_TABLES[name])


@scratch_scope()
def full_rating_study(
    spark: SparkSession,
    export_dir: str,
    output_dir: str | None = None,
    share: float = HOLDOUT_FRACTION,
    seed: int = SEED,
    lambdas: Sequence[float] = LAMBDA_GRID,
) -> DataFrame:
    """Run the study end to end, from the raw exports to the six-step RMSE table.

    Every stage persists its output. A rerun on the same ``output_dir`` reuses completed tables
    and builds only the missing ones, so new exports or settings need a new folder. The final
    model is saved under ``model``, which downstream jobs accept as ``model_dir``.
    """
    folder = resolve_output_folder(spark, output_dir, "full_rating_study")
    settings = {"share": share, "seed": seed, "lambdas": sorted(map(float, lambdas))}
    _record_or_verify_inputs(
        open_study_table(spark, folder, "inputs"), export_dir, settings
    )

    def run_stage(**builders: Callable[[], DataFrame]) -> list[DataFrame]:
        tables = {name: open_study_table(spark, folder, name) for name in builders}
        missing = [name for name, table in tables.items() if not table.exists()]
        log.info(
            "stage %s: %s to be made",
            ", ".join(builders),
            ", ".join(missing) or "nothing",
        )
        run_in_parallel(
            spark,
            *(partial(tables[name].replace, builders[name]()) for name in missing),
        )
        return [table.read() for table in tables.values()]

    ratings, movies = run_stage(
        ratings=lambda: read_rating_export(spark, export_dir).rows,
        movies=lambda: read_movie_export(spark, export_dir).rows,
    )
    get_splits = cache(lambda: split_in_three(ratings, share, seed))
    splits = Splits(
        *run_stage(
            train=lambda: get_splits().train,
            test=lambda: get_splits().test,
            validation=lambda: get_splits().validation,
        )
    )
    study = ModelSelectionStudy(splits, movies, lambdas)
    _, study.curve = run_stage(
        missing_values=lambda: _count_missing_by_split(splits, movies),
        tuning_curve=lambda: study.curve,
    )
    try:
        study.final_model = EffectsModel.load(spark, f"{folder}/model")
    except FileNotFoundError:
        if study.lam is not None:
            study.final_model.save(f"{folder}/model")
    errors, _ = run_stage(
        errors=study.error_table,
        best_and_worst=lambda: get_extreme_predictions(study.predictions, movies),
    )
    return errors


def _record_or_verify_inputs(
    inputs_table: VersionedTable, export_dir: str, settings: dict
) -> None:
    """Record export fingerprints and settings on the first run; raise if they differ on resume."""
    spark = inputs_table.spark
    current_inputs = {name: repr(value) for name, value in settings.items()}
    for name in (RATINGS_EXPORT, MOVIES_EXPORT):
        # Exports already ingested by an interrupted run may have been deleted since.
        if files.exists(spark, f"{export_dir}/{name}") or not inputs_table.exists():
            current_inputs[name] = files.fingerprint(spark, f"{export_dir}/{name}")
    inputs_table.replace(
        small_table(spark, current_inputs.items(), inputs_table.schema), version=0
    )
    for name, fingerprint in inputs_table.read().collect():
        if current_inputs.get(name, fingerprint) != fingerprint:
            raise ValueError(
                f"{name} has changed since this study began; use a new folder"
            )


def _count_missing_by_split(splits: Splits, movies: DataFrame) -> DataFrame:
    split_dfs = {"development": splits.development, "validation": splits.validation}
    null_counts = {
        name: missing_values(build_weighted_null_patterns(df, movies))
        for name, df in split_dfs.items()
    }
    return union_with_label("split_name", null_counts)

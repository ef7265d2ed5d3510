"""Jobs that split the ratings into training and holdout sets, and validate the splits."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from halfstar.defaults import HOLDOUT_FRACTION, SEED
from halfstar.operators import split
from halfstar.operators.quality import compute_split_balance
from halfstar.operators.relational import anti_join_null_safe
from halfstar.sources.scratch import (
    keeps_only_result,
    resolve_new_output_folder,
    scratch_scope,
)
from halfstar.sources.tables import read_probe, read_ratings


def stratified_holdout(
    spark: SparkSession,
    data_dir: str,
    share: float = HOLDOUT_FRACTION,
    seed: int = SEED,
) -> DataFrame:
    """Flag a reproducible holdout sample, with an exact quota for each rating quartile range."""
    return split.mark_holdout(read_ratings(spark, data_dir), share, seed)


def repair_holdout(spark: SparkSession, data_dir: str) -> DataFrame:
    """Move probe rows to the training set if their user or movie is missing from the ratings."""
    return split.repair_holdout(
        read_ratings(spark, data_dir), read_probe(spark, data_dir)
    )


def probe_rows_not_in_training(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the probe rows that are absent from the ratings, to prevent data leakage."""
    return anti_join_null_safe(
        read_probe(spark, data_dir), read_ratings(spark, data_dir)
    )


@scratch_scope()
def nested_split(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    share: float = HOLDOUT_FRACTION,
    seed: int = SEED,
) -> DataFrame:
    """Write train, test and validation sets in which every holdout row can be predicted.

    Downstream jobs can take the output folder as ``splits_dir`` instead of splitting again.
    """
    folder = resolve_new_output_folder(
        spark, output_dir, "nested_split", *split.SPLIT_NAMES
    )
    return (
        split.split_in_three(read_ratings(spark, data_dir), share, seed)
        .save(folder)
        .labelled()
    )


@keeps_only_result
def split_balance_report(
    spark: SparkSession, data_dir: str, splits_dir: str | None = None
) -> DataFrame:
    """Compare the rating distributions of the train, test and validation sets."""
    return compute_split_balance(load_or_create_splits(spark, data_dir, splits_dir))


def load_or_create_splits(
    spark: SparkSession,
    data_dir: str,
    splits_dir: str | None,
    share: float = HOLDOUT_FRACTION,
    seed: int = SEED,
) -> split.Splits:
    """Load the :func:`nested_split` output from ``splits_dir`` if given, or create new splits."""
    if splits_dir is not None:
        return split.Splits.load(spark, splits_dir)
    return split.split_in_three(read_ratings(spark, data_dir), share, seed)

"""Readers for the typed input tables, and helpers for plain Parquet outputs.

An input folder holds each table as ``<name>.parquet``, either a file or a folder of files. Schemas
are explicit, so opening a table triggers no Spark job and a column type mismatch raises an error.
"""

from __future__ import annotations

from collections.abc import Callable, Iterable, Sequence
from functools import partial
from uuid import uuid4

import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

from halfstar.session import run_in_parallel
from halfstar.sources import files

RATING_COLUMNS = ("user_id", "movie_id", "rating", "rated_ts")
RATINGS_SCHEMA = "user_id bigint, movie_id bigint, rating double, rated_ts bigint"
MOVIES_SCHEMA = "movie_id bigint, title string, genres string"
FEED_SCHEMA = f"event_id bigint, {RATINGS_SCHEMA}, received_at timestamp"
LINES_SCHEMA = "line_no bigint, raw_line string"


def read_ratings(spark: SparkSession, data_dir: str) -> DataFrame:
    """Read the rating history, which may have duplicates. Only the ids are guaranteed non-null."""
    return spark.read.schema(RATINGS_SCHEMA).parquet(f"{data_dir}/ratings.parquet")


def read_probe(spark: SparkSession, data_dir: str) -> DataFrame:
    """Read the probe set, a separate batch of ratings used for model evaluation."""
    return spark.read.schema(RATINGS_SCHEMA).parquet(
        f"{data_dir}/probe_ratings.parquet"
    )


def read_movies(spark: SparkSession, data_dir: str) -> DataFrame:
    """Read the catalogue, one row per movie. Rated movies missing from it are called unlisted."""
    return spark.read.schema(MOVIES_SCHEMA).parquet(f"{data_dir}/movies.parquet")


def read_feed(spark: SparkSession, data_dir: str) -> DataFrame:
    """Read the raw feed of new ratings. Redelivered events appear as exact duplicate rows."""
    return spark.read.schema(FEED_SCHEMA).parquet(f"{data_dir}/rating_feed.parquet")


def read_rating_lines(spark: SparkSession, data_dir: str) -> DataFrame:
    """Read a raw rating export that was landed as numbered lines."""
    return spark.read.schema(LINES_SCHEMA).parquet(f"{data_dir}/rating_lines.parquet")


def read_table(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    """Read an input table by name with all its columns, inferring the schema."""
    return spark.read.parquet(f"{data_dir}/{name}.parquet")


def write_table(rows: DataFrame, path: str) -> DataFrame:
    """Write a new Parquet table and read it back. Fails if ``path`` already exists."""
    rows.write.option(files.SUCCESS_MARKER_KEY, True).parquet(
        path, mode="errorifexists"
    )
    return rows.sparkSession.read.schema(rows.schema).parquet(path)


def read_or_create_table(
    spark: SparkSession, folder: str, build_df: Callable[[], DataFrame]
) -> DataFrame:
    """Read the table committed in ``folder``, or create it with ``build_df`` if there is none."""
    for attempt in files.names_descending(spark, folder, "attempt-*"):
        if files.is_complete(spark, f"{folder}/{attempt}"):
            return spark.read.parquet(f"{folder}/{attempt}")
    return write_table(build_df(), f"{folder}/attempt-{uuid4().hex}")


def read_committed_table(spark: SparkSession, path: str, schema: str) -> DataFrame:
    """Read a table written by :func:`write_table`. Fails if it is missing or partially written."""
    if not files.is_complete(spark, path):
        raise FileNotFoundError(f"there is no complete table at {path}")
    return spark.read.schema(schema).parquet(path)


def write_tables(folder: str, **tables: DataFrame) -> dict[str, DataFrame]:
    """Write several tables in parallel with :func:`write_table`, each to ``<folder>/<name>``."""
    spark = next(iter(tables.values())).sparkSession
    write_steps = (
        partial(write_table, df, f"{folder}/{name}") for name, df in tables.items()
    )
    return dict(zip(tables, run_in_parallel(spark, *write_steps), strict=True))


def small_table(
    spark: SparkSession, rows: Iterable[Sequence], schema: str
) -> DataFrame:
    """Create a DataFrame from a few local rows, using Arrow to avoid starting Python workers."""
    struct_type = StructType.fromDDL(schema)
    records = [dict(zip(struct_type.names, row, strict=True)) for row in rows]
    return spark.createDataFrame(
        pa.Table.from_pylist(records, to_arrow_schema(struct_type)), struct_type
    )

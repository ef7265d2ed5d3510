"""Intermediate tables in the shared folder named by ``spark.checkpoint.dir``.

Writing an intermediate result as Parquet cuts its lineage, outlives any executor, and tells Spark
its true size, which is what Spark checks before it broadcasts a join side.
"""

from __future__ import annotations

import tempfile
from collections.abc import Callable, Iterator, Mapping
from contextlib import contextmanager
from contextvars import ContextVar, copy_context
from functools import cache, wraps
from typing import Any
from uuid import uuid4
from weakref import WeakKeyDictionary

from pyspark.sql import DataFrame, Observation, SparkSession
from pyspark.sql import functions as F

from halfstar.sources.files import SUCCESS_MARKER_KEY, OwnFolder, names_descending

_WRITE_OPTIONS = {
    SUCCESS_MARKER_KEY: False,
    # On a mounted disk, Hadoop would write a checksum file beside every short-lived file.
    "fs.file.impl": "org.apache.hadoop.fs.RawLocalFileSystem",
    "fs.file.impl.disable.cache": True,
    # Ids and times have too many distinct values for dictionary encoding to pay for itself.
    **{
        f"parquet.enable.dictionary#{name}": False
        for name in ("user_id", "movie_id", "rated_ts")
    },
}
_MAX_BUCKETS = 100_000  # Spark's default limit

_scoped_folders: ContextVar[list[OwnFolder] | None] = ContextVar(
    "scratch_scope", default=None
)
_folder_by_df: WeakKeyDictionary[DataFrame, OwnFolder] = WeakKeyDictionary()


def get_checkpoint_folder(spark: SparkSession) -> str:
    """The session's checkpoint folder. Only a single-machine session may go without one."""
    configured = (
        spark.conf.get("spark.checkpoint.dir", None)
        or spark.sparkContext.getCheckpointDir()
    )
    if configured:
        return configured.rstrip("/")
    if not spark.sparkContext.master.startswith("local"):
        raise RuntimeError(
            "set spark.checkpoint.dir to a folder that every executor can reach"
        )
    return _get_local_temp_folder().name


@cache
def _get_local_temp_folder() -> tempfile.TemporaryDirectory:
    """A folder of this process's own, removed when it ends."""
    return tempfile.TemporaryDirectory(prefix="halfstar-", ignore_cleanup_errors=True)


def resolve_output_folder(spark: SparkSession, output_dir: str | None, job: str) -> str:
    """Where a job stores its tables: ``output_dir`` if given, else a new shared folder."""
    return (
        output_dir
        or f"{get_checkpoint_folder(spark)}/halfstar-output/{job}-{uuid4().hex}"
    )


def resolve_new_output_folder(
    spark: SparkSession, output_dir: str | None, job: str, *tables: str
) -> str:
    """Like :func:`output_folder`, but refusing at once a folder that holds one of ``tables``."""
    folder = resolve_output_folder(spark, output_dir, job)
    if taken := [name for name in names_descending(spark, folder) if name in tables]:
        raise FileExistsError(
            f"{folder} already holds {', '.join(taken)}; use a new folder"
        )
    return folder


def materialize(
    rows: DataFrame,
    label: str,
    spark: SparkSession | None = None,
    files_by: str | None = None,
    compression: str | None = None,
) -> DataFrame:
    """Compute ``rows`` once and return the stored copy, read by ``spark`` if that is given.

    Rows that differ in the last column, if it is named as ``files_by``, never share a file.
    """
    spark = spark or rows.sparkSession
    folder = _create_scratch_folder(spark, label)
    writer = rows.write.options(**_WRITE_OPTIONS)
    writer.parquet(folder.path, partitionBy=files_by, compression=compression)
    stored = spark.read.schema(rows.schema).parquet(folder.path)
    _folder_by_df[stored] = folder
    return stored


def materialize_bucketed(
    rows: DataFrame,
    label: str,
    key: str,
    buckets: int,
    options: Mapping[str, Any] | None = None,
) -> DataFrame:
    """Like :func:`materialize`, but joining or grouping the copy by ``key`` does not shuffle it.

    Spark only writes buckets for a named table. The name is dropped at once; the files stay.
    """
    spark = rows.sparkSession
    name = f"halfstar_{uuid4().hex}"
    folder = _create_scratch_folder(spark, label)
    writer = rows.write.format("parquet").options(**_WRITE_OPTIONS, **(options or {}))
    writer.bucketBy(min(buckets, _MAX_BUCKETS), key).saveAsTable(
        name, path=folder.qualified_path
    )
    stored = spark.table(name)
    spark.sql(f"DROP TABLE {name}")
    _folder_by_df[stored] = folder
    return stored


def _create_scratch_folder(spark: SparkSession, label: str) -> OwnFolder:
    folder = OwnFolder(spark, f"{get_checkpoint_folder(spark)}/halfstar-scratch", label)
    if (scope := _scoped_folders.get()) is not None:
        scope.append(folder)
    return folder


def materialize_measured(
    rows: DataFrame, label: str, **aggregates: str
) -> tuple[DataFrame, dict[str, Any]]:
    """Like :func:`materialize`, and evaluate SQL ``aggregates`` over the rows in the same pass."""
    observation = Observation()
    metrics = [
        F.expr(f"{aggregate} AS {name}") for name, aggregate in aggregates.items()
    ]
    return materialize(rows.observe(observation, *metrics), label), observation.get


def release(*tables: DataFrame) -> None:
    """Remove tables returned by :func:`materialize` that nothing will read again."""
    for table in tables:
        _folder_by_df.pop(table).remove()


@contextmanager
def scratch_scope() -> Iterator[None]:
    """Remove, on leaving a block or a decorated function, the intermediate tables made in it.

    Results must be written or collected inside it. Job outputs are never removed.
    """
    folders: list[OwnFolder] = []
    token = _scoped_folders.set(folders)
    try:
        yield
    finally:
        _scoped_folders.reset(token)
        for folder in folders:
            folder.remove()


def keeps_only_result[**P](step: Callable[P, DataFrame]) -> Callable[P, DataFrame]:
    """Make a function store its result and remove the intermediate tables that led to it."""

    @wraps(step)
    def stored_step(*args: P.args, **kwargs: P.kwargs) -> DataFrame:
        outside = copy_context()
        with scratch_scope():
            return outside.run(
                materialize, step(*args, **kwargs), step.__name__.strip("_")
            )

    return stored_step

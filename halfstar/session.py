"""Utilities for creating a Spark session and sharing it between concurrent steps of a job."""

from __future__ import annotations

from collections.abc import Callable, Iterator, Mapping
from concurrent.futures import ThreadPoolExecutor
from contextlib import contextmanager
from contextvars import copy_context
from threading import Lock
from typing import Any

from pyspark import inheritable_thread_target
from pyspark.sql import SparkSession

MAX_CONCURRENT_STEPS = 8
# Target rows per task for sorts and high-cardinality aggregations.
TASK_ROWS = 1_500_000

_PARTITIONS = "spark.sql.shuffle.partitions"
_SHUFFLE_CLEANUP = "spark.sql.classic.shuffleDependency.fileCleanup.enabled"
_SETTINGS = {
    "spark.ui.enabled": "false",
    "spark.ui.showConsoleProgress": "false",
    # Recording the Python call site costs several JVM calls per column.
    "spark.python.sql.dataFrameDebugging.enabled": "false",
    # Model fits repeat the same stages, and a job has more than the default codegen cache holds.
    "spark.sql.codegen.cache.maxEntries": "2000",
}

_shuffle_cleanup_lock = Lock()
_saved_cleanup_settings: dict[SparkSession, list[str]] = {}


def build_session(
    master: str | None = None, settings: Mapping[str, str] | None = None
) -> SparkSession:
    """Get or create a Spark session. Settings not specified here are left to ``spark-submit``."""
    builder = SparkSession.builder.appName("halfstar").config(
        map={**_SETTINGS, **(settings or {})}
    )
    spark = (builder.master(master) if master else builder).getOrCreate()
    if spark.sparkContext.master.startswith("local") and not spark.conf.get(
        _PARTITIONS, None
    ):
        spark.conf.set(_PARTITIONS, spark.sparkContext.defaultParallelism)
    return spark


def get_shuffle_partitions(spark: SparkSession) -> int:
    """Return the session's configured number of shuffle partitions."""
    return int(spark.conf.get(_PARTITIONS))


def get_task_count(spark: SparkSession, n_rows: int) -> int:
    """Return the task count for ``n_rows``: one per core, or more to stay within ``TASK_ROWS``."""
    return max(spark.sparkContext.defaultParallelism, -(-n_rows // TASK_ROWS))


def run_in_parallel(spark: SparkSession, *steps: Callable[[], Any]) -> list[Any]:
    """Run independent steps concurrently, so that straggler tasks do not leave the cluster idle."""
    with ThreadPoolExecutor(MAX_CONCURRENT_STEPS) as pool:
        futures = [
            pool.submit(copy_context().run, inheritable_thread_target(spark)(step))
            for step in steps
        ]
        return [future.result() for future in futures]


@contextmanager
def freeing_shuffles(spark: SparkSession) -> Iterator[None]:
    """Delete shuffle files as soon as each action ends instead of waiting for garbage collection.

    Use this for steps that write their results, after which no retry can need those files.
    Concurrent steps may exit in any order; the last one restores the session's original setting.
    """
    with _shuffle_cleanup_lock:
        _saved_cleanup_settings.setdefault(spark, []).append(
            spark.conf.get(_SHUFFLE_CLEANUP)
        )
        spark.conf.set(_SHUFFLE_CLEANUP, True)
    try:
        yield
    finally:
        with _shuffle_cleanup_lock:
            spark.conf.set(_SHUFFLE_CLEANUP, _saved_cleanup_settings[spark].pop())
            if not _saved_cleanup_settings[spark]:
                del _saved_cleanup_settings[spark]

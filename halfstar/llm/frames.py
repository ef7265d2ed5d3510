"""DataFrame utilities shared by the corpus operators."""

from __future__ import annotations

from collections.abc import Callable, Iterator
from functools import reduce

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from halfstar.llm.arrays import bounded_slices
from halfstar.sources.scratch import materialize_measured

# Maximum text bytes and rows that a task processes at a time.
SLICE_BYTES = 2 << 20
SLICE_ROWS = 4096
# Key tables (one or two integer columns) are broadcast up to this many rows and shuffled above it.
MAX_BROADCAST_KEYS = 500_000

_ARROW_BATCH_BYTES_KEY = "spark.sql.execution.arrow.maxBytesPerBatch"


def sanitize_text(name: str = "text") -> Column:
    """Return the column with nulls replaced by empty strings and invalid UTF-8 by U+FFFD."""
    return F.make_valid_utf8(F.coalesce(F.col(name), F.lit(""))).alias(name)


def limit_arrow_batches(spark: SparkSession) -> None:
    """Cap Arrow batches at 8 MB instead of Spark's default 64 MB, unless already configured."""
    if spark.conf.get(_ARROW_BATCH_BYTES_KEY, None) is None:
        spark.conf.set(_ARROW_BATCH_BYTES_KEY, 4 * SLICE_BYTES)


def text_slices(*columns: pa.Array, max_rows: int = SLICE_ROWS) -> Iterator[slice]:
    """Return slices of at most ``max_rows`` rows and ``SLICE_BYTES`` of text.

    A single-row slice may exceed the byte limit.
    """
    row_bytes = sum(pc.binary_length(texts).to_numpy() for texts in columns)
    return bounded_slices(np.maximum(row_bytes, SLICE_BYTES // max_rows), SLICE_BYTES)


def map_slices(
    rows: DataFrame,
    function: Callable[[pa.RecordBatch], dict],
    schema: str,
    *texts: str,
    max_rows: int = SLICE_ROWS,
) -> DataFrame:
    """Apply ``function`` to size-bounded slices of ``rows`` to produce the output columns.

    ``texts`` names the non-null text columns that determine the slice size.
    """

    def apply(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            columns = (batch[name] for name in texts or ["text"])
            for row_slice in text_slices(*columns, max_rows=max_rows):
                yield pa.record_batch(function(batch[row_slice]))

    limit_arrow_batches(rows.sparkSession)
    return rows.mapInArrow(apply, schema)


def make_text_udf(
    spark: SparkSession, function: Callable[[pa.Array], pa.Array], return_type: str
) -> Callable[[Column], Column]:
    """Create an Arrow UDF that applies ``function`` to size-bounded slices of non-null text."""

    def apply(texts):
        return pa.concat_arrays(
            [function(texts[row_slice]) for row_slice in text_slices(texts)]
        )

    limit_arrow_batches(spark)
    return F.arrow_udf(apply, return_type)


def cache_per_worker[T](
    spark: SparkSession, factory: Callable[..., T], *sources
) -> Callable[[], T]:
    """Return a getter that lazily computes ``factory(*sources)`` and caches it on each worker.

    The sources are broadcast, so their size must not depend on the data.
    """
    broadcast = spark.sparkContext.broadcast({"sources": sources})

    def get_or_build():
        cache = broadcast.value
        if "built" not in cache:
            cache["built"] = factory(*cache["sources"])
        return cache["built"]

    return get_or_build


def store_and_count(rows: DataFrame, label: str) -> tuple[DataFrame, int]:
    """Materialize rows to shared scratch storage and count them in the same pass."""
    materialized, metrics = materialize_measured(rows, label, n_rows="count(*)")
    return materialized, metrics["n_rows"]


def store_join_keys(keys: DataFrame) -> DataFrame:
    """Materialize distinct integer join keys, broadcasting small sets to avoid shuffling text."""
    distinct_keys, n_keys = store_and_count(keys.distinct(), "keys")
    return F.broadcast(distinct_keys) if n_keys <= MAX_BROADCAST_KEYS else distinct_keys


def null_safe_filter_join(
    rows: DataFrame, join_columns: list[Column], keys: DataFrame, how: str
) -> DataFrame:
    """Run a null-safe ``semi`` or ``anti`` join of ``join_columns`` to the columns of ``keys``."""
    keys = keys.toDF(*(f"key_{index}" for index in range(len(join_columns))))
    conditions = (
        column.eqNullSafe(keys[name])
        for column, name in zip(join_columns, keys.columns, strict=True)
    )
    return rows.join(
        keys, reduce(lambda acc, condition: acc & condition, conditions), how
    )

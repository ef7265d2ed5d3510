"""Ranking and row numbering that avoid moving a large table into a single partition."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from halfstar.functions.numbers import sql_long_array
from halfstar.sources.scratch import materialize

SortOrder = Sequence[Column | str]

# A table known to have at most this many rows may be sorted by a single task.
SINGLE_TASK_ROWS = 100_000


def top_k(rows: DataFrame, order: SortOrder, k: int) -> DataFrame:
    """Return the top ``k`` rows with their ``rank``. Each task emits only its local top ``k``."""
    top_rows = rows.orderBy(*order).limit(k)
    return top_rows.withColumn("rank", F.row_number().over(Window.orderBy(*order)))


def top_k_per_group(rows: DataFrame, key: str, order: SortOrder, k: int) -> DataFrame:
    """Return the top ``k`` rows of each group with their ``rank``.

    Spark also applies this form of rank filter before the shuffle, so each task shuffles at most
    ``k`` rows per group, however large the group is.
    """
    rank = F.row_number().over(Window.partitionBy(key).orderBy(*order))
    return rows.withColumn("rank", rank).filter(f"rank <= {k}")


def with_sorted_row_number(
    rows: DataFrame, order: SortOrder, output_col: str, at_most: int | None = None
) -> DataFrame:
    """Add a 1-based row number in the given order, using a range-partitioned sort.

    Ties are split by source partition, so large runs of duplicates are distributed too.
    Pass ``at_most``, an upper bound on the row count, to skip range partitioning for small tables.
    """
    if at_most is not None and at_most <= SINGLE_TASK_ROWS:
        return rows.withColumn(
            output_col, F.row_number().over(Window.orderBy(*order)).cast("bigint")
        )
    with_partition_id = rows.withColumn("_source", F.spark_partition_id())
    partitioned = with_partition_id.repartitionByRange(*order, "_source").drop(
        "_source"
    )
    return with_sequential_id(partitioned.sortWithinPartitions(*order), output_col)


def with_sequential_id(rows: DataFrame, output_col: str) -> DataFrame:
    """Add consecutive 1-based IDs in the current row order, without shuffling the rows.

    Each task numbers its own rows, which are materialized to keep the IDs stable. Each partition's
    offset is then derived from the partition sizes.
    """
    local_id_exprs = (
        "spark_partition_id() AS _part",
        "monotonically_increasing_id() AS _serial",
    )
    materialized = materialize(rows.selectExpr("*", *local_id_exprs), "numbered")
    partition_stats = sorted(
        materialized.groupBy("_part").agg(F.min("_serial"), F.count("*")).collect()
    )
    offsets = [0] * (partition_stats[-1][0] + 1 if partition_stats else 1)
    n_preceding = 0
    for partition_id, min_serial, n_rows in partition_stats:
        offsets[partition_id] = n_preceding + 1 - min_serial
        n_preceding += n_rows
    sequential_id = F.expr(f"_serial + {sql_long_array(offsets)}[_part]")
    return materialized.withColumn(output_col, sequential_id).drop("_part", "_serial")

"""Contiguous, size-balanced sharding based on global prefix sums. Uses only Spark SQL."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from halfstar.operators.relational import aggregate
from halfstar.sources.scratch import materialize, materialize_measured, scratch_scope

# Bytes stored per record in addition to its text: an id and a length.
RECORD_OVERHEAD = 16


def record_size() -> Column:
    """Return the UTF-8 byte length of ``text`` (0 if null) plus ``RECORD_OVERHEAD``."""
    return F.coalesce(F.octet_length("text"), F.lit(0)).cast("long") + RECORD_OVERHEAD


def running_totals(
    rows: DataFrame, order: Sequence[str], size: Column
) -> tuple[DataFrame, int]:
    """Return prefix sums of ``size`` in the given order (nulls first) and the total size.

    Each input row is returned as a ``row`` struct alongside ``size``, ``size_before`` and
    ``rows_before``. Null or negative sizes count as 0. Sums are computed within each range
    partition, then offset by the totals of the preceding partitions (one row per partition). Ties
    are broken by source partition, so heavily duplicated keys are also split across partitions.
    """
    sort_keys = [F.col("row")[name] for name in order]
    sized = rows.select(
        F.struct("*").alias("row"),
        F.greatest(size.cast("long"), F.lit(0)).alias("size"),
        F.spark_partition_id().alias("source"),
    )
    ordered = sized.repartitionByRange(*sort_keys, "source").sortWithinPartitions(
        *sort_keys, "size"
    )
    numbered = ordered.selectExpr(
        "row",
        "size",
        "spark_partition_id() AS part",
        "monotonically_increasing_id() AS serial",
    )
    # Range bounds are sampled, so materialize the rows to stop a retry from picking new bounds.
    materialized, metrics = materialize_measured(
        numbered, "ranges", total="nvl(sum(size), 0)"
    )

    preceding_frame = (Window.unboundedPreceding, -1)
    global_window = Window.orderBy("part").rowsBetween(*preceding_frame)
    partition_window = (
        Window.partitionBy("part").orderBy("serial").rowsBetween(*preceding_frame)
    )
    offsets = aggregate(
        materialized, ["part"], "sum(size) AS size", "count(*) AS n"
    ).select(
        "part",
        F.zeroifnull(F.sum("size").over(global_window)).alias("size_offset"),
        F.zeroifnull(F.sum("n").over(global_window)).alias("row_offset"),
    )
    prefix_sums = materialized.join(F.broadcast(offsets), "part").select(
        "row",
        "size",
        (
            F.col("size_offset") + F.zeroifnull(F.sum("size").over(partition_window))
        ).alias("size_before"),
        (F.col("row_offset") + F.count("*").over(partition_window)).alias(
            "rows_before"
        ),
    )
    return prefix_sums, metrics["total"]


def assign_shards(
    rows: DataFrame,
    n_shards: int,
    order: Sequence[str] = ("doc_id",),
    size: Column | None = None,
) -> DataFrame:
    """Add each row's ``size``, zero-based ``shard``, and consecutive ``slot`` within that shard.

    Rows are sorted by ``order`` and their cumulative size is split into equal ranges; each row goes
    to the range containing its midpoint. Shards are therefore contiguous, and each differs from
    the mean size by at most the largest row's size. ``size`` defaults to :func:`record_size`.
    Duplicate texts are not co-located, since a group of duplicates can be larger than a shard;
    order by a hash of the text to make them adjacent.

    Null ids sort first. Tied and duplicate rows each get their own slot. Null or empty texts still
    count the record overhead, and a text larger than a shard may leave subsequent shards empty.
    Empty input produces empty output. Other columns are preserved, but existing ``size``, ``shard``
    and ``slot`` columns are replaced.
    """
    if n_shards < 1:
        raise ValueError("n_shards must be at least 1")
    prefix_sums, total_size = running_totals(
        rows, order, record_size() if size is None else size
    )
    shard_expr = f"CAST(2 * size_before + size AS DECIMAL(20)) * {n_shards} div {max(2 * total_size, 1)}"
    sharded = prefix_sums.withColumn(
        "shard", F.expr(f"int(least({shard_expr}, {n_shards - 1}))")
    )
    shard_offsets = materialize(
        aggregate(sharded, ["shard"], "min(rows_before) AS first_row"), "shards"
    )
    with_offsets = sharded.join(F.broadcast(shard_offsets), "shard")
    passthrough_columns = (
        name for name in rows.columns if name.lower() not in ("size", "shard", "slot")
    )
    slot = (F.col("rows_before") - F.col("first_row")).alias("slot")
    return with_offsets.select(
        *(F.col("row")[name].alias(name) for name in passthrough_columns),
        "size",
        "shard",
        slot,
    )


@scratch_scope()
def write_shards(
    rows: DataFrame, n_shards: int, path: str, order: Sequence[str] = ("doc_id",)
) -> None:
    """Write :func:`assign_shards` output to a new directory as Parquet partitioned by ``shard``."""
    sharded = assign_shards(rows, n_shards, order).sortWithinPartitions("shard", "slot")
    sharded.write.partitionBy("shard").parquet(path)

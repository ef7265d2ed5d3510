"""Ratings partitioned by user into blocks and materialized once, for multi-pass algorithms.

Joining the ratings to a large per-movie table shuffles all of them, and grouping the result by user
shuffles them again. Blocks avoid both shuffles: each pass sends a block one row for every movie it
contains, and a single task processes all of the block's users.
"""

from __future__ import annotations

import math
from collections.abc import Callable, Iterator
from contextlib import contextmanager
from dataclasses import dataclass

import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from halfstar.functions import block_kernels
from halfstar.functions.numbers import sql_long_array
from halfstar.operators.lookup import LookupTable
from halfstar.operators.relational import USER_MOVIE_KEY, aggregate
from halfstar.session import freeing_shuffles
from halfstar.sources.scratch import materialize, materialize_bucketed, release

# Target maximum rows per block, and the minimum that justifies a separate task.
BLOCK_ROWS = 7_000_000
MIN_BLOCK_ROWS = 100_000

_BLOCK_COLUMN_TYPES = {
    "block": "bigint",
    "piece": "bigint",
    "user_ids": "array<bigint>",
    "sizes": "array<int>",
    "movie_ids": "array<bigint>",
    "movie": "array<int>",
}


@dataclass(frozen=True)
class UserBlocks:
    """``count`` blocks, materialized as ``pieces``, with a movie-to-blocks routing table, ``routes``."""

    pieces: DataFrame
    routes: DataFrame
    count: int

    def apply(
        self,
        kernel: Callable[[block_kernels.Block], pa.Table],
        movies: DataFrame,
        schema: str,
        *value_cols: str,
    ) -> DataFrame:
        """Run ``kernel`` on each block, with its ``value_cols`` and the matching ``movies`` rows."""
        routed_df = movies.join(self.routes, "movie_id")
        replicated_df = routed_df.selectExpr(
            "explode(blocks) AS to_block", *movies.columns
        )
        movies_by_block = replicated_df.repartition(self.count, "to_block").groupBy(
            "to_block"
        )
        cogrouped = (
            self.pieces.select(*_BLOCK_COLUMN_TYPES, *value_cols)
            .groupBy("block")
            .cogroup(movies_by_block)
        )
        return cogrouped.applyInArrow(block_kernels.make_block_mapper(kernel), schema)


@contextmanager
def user_blocks(
    rows: DataFrame, n_rows: int, weight: float = 1.0
) -> Iterator[UserBlocks]:
    """Materialize about ``n_rows`` user-movie pairs and their value columns as blocks.

    For kernels that need ``weight`` times the usual memory, blocks are smaller by that factor.
    The blocks are released when the context exits, so results must be materialized before then.
    """
    spark = rows.sparkSession
    value_cols = [name for name in rows.columns if name not in USER_MOVIE_KEY]
    parallelism = spark.sparkContext.defaultParallelism
    required_blocks = n_rows * weight / BLOCK_ROWS
    n_blocks = max(
        1,
        min(
            parallelism * math.ceil(required_blocks / parallelism),
            n_rows // MIN_BLOCK_ROWS,
        ),
    )
    column_types = _BLOCK_COLUMN_TYPES | {
        name: f"array<{dtype}>" for name, dtype in rows.dtypes if name in value_cols
    }
    schema = ", ".join(f"{name} {dtype}" for name, dtype in column_types.items())
    with freeing_shuffles(spark):
        id_exprs = (f"bigint({key}) AS {key}" for key in USER_MOVIE_KEY)
        assigned_df = rows.dropna(subset=USER_MOVIE_KEY).selectExpr(
            _user_block_sql(spark, n_blocks), *id_exprs, *value_cols
        )
        grouped = assigned_df.repartition(n_blocks, "block").groupBy("block")
        packed_df = grouped.applyInArrow(
            block_kernels.make_block_packer(value_cols), schema
        )
        pieces_df = materialize_bucketed(packed_df, "blocks", "block", n_blocks)
        movie_blocks_df = pieces_df.selectExpr(
            "explode(movie_ids) AS movie_id", "block"
        )
        movie_blocks_df = movie_blocks_df.repartition(n_blocks, "movie_id")
        routes_df = aggregate(
            movie_blocks_df, ["movie_id"], "sort_array(collect_list(block)) AS blocks"
        )
        routes_df = materialize(routes_df, "routes")
        try:
            yield UserBlocks(pieces_df, routes_df, n_blocks)
        finally:
            release(pieces_df, routes_df)


def with_row_weights(rows: DataFrame, users: LookupTable) -> DataFrame:
    """Add a row weight ``n``. If any user is a hot key, collapse duplicates to keep blocks small."""
    if users.hot_keys:
        return aggregate(rows, rows.columns, "count(*) AS n")
    return rows.selectExpr("*", "1Y AS n")


def _user_block_sql(spark: SparkSession, count: int) -> str:
    """Build SQL for a row's ``block``, using labels that each hash to a different partition."""
    candidates_df = spark.range(64 * count, numPartitions=1)
    labels_df = aggregate(
        candidates_df, [F.pmod(F.hash("id"), count)], "min(id) AS label"
    )
    labels = sorted(row.label for row in labels_df.collect())
    return f"{sql_long_array(labels)}[int(pmod(xxhash64(user_id), {len(labels)}))] AS block"

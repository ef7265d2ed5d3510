"""Compare a group's probe rows against all of its members, in tiles of bounded size."""

from __future__ import annotations

from collections.abc import Callable

import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

TILE_ROWS = 1024


def compare_in_tiles(
    members: DataFrame,
    group_col: str,
    compare: Callable[[pa.Table, pa.Table], pa.Table],
    schema: str,
    tile_rows: int = TILE_ROWS,
) -> DataFrame:
    """Call ``compare(probes, others)`` per tile, pairing each probe with every group member once.

    ``members`` must have the columns ``node`` and ``is_probe``, plus the group size ``n`` and the
    group's probe count ``n_probes``. Both sides are hash-partitioned, so a call receives about
    ``tile_rows`` rows of each and a large group is spread over many tasks. Either side of a call
    may be empty.
    """
    n_rows, n_columns = (
        f"int(ceil({size_col} / {tile_rows}))" for size_col in ("n_probes", "n")
    )
    probe_tiles = f"""transform(sequence(0, {n_columns} - 1),
        c -> struct(true AS probing, pmod(hash(node), {n_rows}) AS tile_row, c AS tile_column))"""
    member_tiles = f"""transform(sequence(0, {n_rows} - 1),
        r -> struct(false AS probing, r AS tile_row, pmod(hash(node), {n_columns}) AS tile_column))"""
    tile_assignments = F.expr(
        f"inline(if(is_probe, concat({probe_tiles}, {member_tiles}), {member_tiles}))"
    )

    def compare_tile(tile: pa.Table) -> pa.Table:
        return compare(
            tile.filter(tile["probing"]), tile.filter(pc.invert(tile["probing"]))
        )

    replicated = (
        members.filter("n_probes > 0")
        .select("*", tile_assignments)
        .drop("n", "n_probes")
    )
    return replicated.groupBy(group_col, "tile_row", "tile_column").applyInArrow(
        compare_tile, schema
    )

"""Range search on the merged graph of overlapping shards.

Each shard builds a pruned graph, and each node's adjacency lists are merged across its shards.
Every node is then queried in its home shard. If the query or one of its matches has an edge within
the similarity threshold in another shard, the query is also run in that shard. This repeats until
no query reaches a new shard.

Matches are verified in double precision and emitted as listed edges. A dense cluster would yield
all pairs, so the edges between high-degree nodes are replaced by unlisted spanning edges that only
preserve connectivity.
"""

from __future__ import annotations

from dataclasses import dataclass
from functools import partial

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame

from halfstar.functions.kernels import label_connected_components
from halfstar.llm.arrays import to_list_array, search_sorted, lengths_to_segment_ids
from halfstar.llm.blocks import flatten_list_column
from halfstar.llm.tiles import TILE_ROWS
from halfstar.llm.vector_graph import (
    COSINE_TOLERANCE,
    NO_NODE,
    build_adjacency,
    build_graph,
    paired_cosines,
    range_search,
)
from halfstar.llm.vector_shards import assign_overlapping_shards, to_normalized_matrix
from halfstar.operators.relational import aggregate, union_all
from halfstar.sources.scratch import (
    keeps_only_result,
    materialize,
    materialize_measured,
)
from halfstar.sources.tables import small_table

EDGES_SCHEMA = "a long, b long, is_listed boolean"

_SHARD_QUERY_COLUMNS = ("visitor", "host", "entry", "query")


@dataclass(frozen=True)
class GraphSearchConfig:
    """Similarity threshold and search parameters for the graph search.

    The recall audit compares about ``audit_share`` of the distinct vectors, or about
    ``audit_queries`` if that is more, against all vectors. Recall is the fraction of queries with
    true matches for which the search found every match. A label with recall below ``min_recall`` is
    retried, up to ``attempts`` searches in total; each retry increments ``overlap`` and doubles
    ``beam``. ``max_listed`` and ``tile_rows`` only affect performance.
    """

    threshold: float = 0.93
    shard_rows: int = 2048
    overlap: int = 3
    degree: int = 16
    beam: int = 24
    alpha: float = 1.2
    audit_queries: int = 2_000
    min_recall: float = 0.95
    attempts: int = 3
    tile_rows: int = TILE_ROWS
    audit_share: float = 0.01
    max_listed: int = 64


@keeps_only_result
def search_edges(
    nodes: DataFrame, search: GraphSearchConfig, attempt: int
) -> DataFrame:
    """Return similarity edges ``a, b, is_listed`` (``a < b``) for ``space, node, vector`` rows."""
    shards = assign_overlapping_shards(
        nodes, search.shard_rows, search.overlap + attempt, attempt
    )
    build_fn = partial(_build_shard_graph, search, attempt)
    search_fn = partial(_search_shard, search, attempt)
    schema = "node long, neighbours array<long>, exit long"
    shard_graphs = shards.groupBy("shard").applyInArrow(
        lambda shard: build_fn(shard), schema
    )
    neighbours_sql = (
        "array_distinct(array_sort(flatten(collect_list(neighbours)))) AS neighbours"
    )
    merged_graph = materialize(
        aggregate(shard_graphs, ["node"], neighbours_sql, "collect_set(exit) AS exits"),
        "graph",
    )
    exits = merged_graph.selectExpr("node AS entry", "explode(exits) AS host")

    home_shards = shards.filter("is_home").selectExpr("node AS entry", "shard AS host")
    frontier = (
        home_shards.union(exits).distinct().selectExpr("entry AS node", "host", "entry")
    )
    visited = []
    edges = small_table(nodes.sparkSession, [], EDGES_SCHEMA)
    while True:
        active_shards = shards.join(
            frontier.selectExpr("host AS shard").distinct(), "shard", "semi"
        )
        queries = (
            frontier.join(nodes, "node")
            .select("node", "host", "entry", "vector")
            .toDF(*_SHARD_QUERY_COLUMNS)
        )
        cogrouped = (
            active_shards.join(merged_graph, "node")
            .groupBy("shard")
            .cogroup(queries.groupBy("host"))
        )
        new_edges = cogrouped.applyInArrow(
            lambda shard, visits: search_fn(shard, visits), EDGES_SCHEMA
        )
        visited.append(frontier)
        edges = materialize(new_edges.union(edges).distinct(), "edges")

        low_degree_edges = symmetrize_edges(edges).join(
            find_high_degree_nodes(edges, search), "node", "anti"
        )
        reachable = low_degree_edges.withColumnRenamed("partner", "entry").join(
            exits, "entry"
        )
        next_visits = aggregate(reachable, ["node", "host"], "min(entry) AS entry")
        next_visits = next_visits.join(union_all(visited), ["node", "host"], "anti")
        frontier, metrics = materialize_measured(
            next_visits, "visits", n_visits="count(*)"
        )
        if not metrics["n_visits"]:
            return edges


def symmetrize_edges(edges: DataFrame) -> DataFrame:
    """Return every edge in both directions as ``node, partner, is_listed``."""
    return edges.selectExpr("stack(2, a, b, b, a) AS (node, partner)", "is_listed")


def find_high_degree_nodes(edges: DataFrame, search: GraphSearchConfig) -> DataFrame:
    """Return the nodes that have more than ``max_listed`` edges or any unlisted edge."""
    high_degree_sql = (
        f"count(*) > {search.max_listed} OR NOT every(is_listed) AS is_clumped"
    )
    return (
        aggregate(symmetrize_edges(edges), ["node"], high_degree_sql)
        .filter("is_clumped")
        .select("node")
    )


def adjacency_to_edges(
    row_ids: np.ndarray, col_ids: np.ndarray, adjacency: np.ndarray, max_listed: int
) -> pa.Table:
    """Convert a boolean adjacency matrix to an edge list with a bounded number of edges per node."""
    adjacency = adjacency & (row_ids[:, None] != col_ids)
    dense_rows, dense_cols = (
        np.flatnonzero(adjacency.sum(axis) > max_listed) for axis in (1, 0)
    )
    i, j = np.nonzero(adjacency[np.ix_(dense_rows, dense_cols)])
    high_degree_ids = np.concatenate([row_ids[dense_rows], col_ids[dense_cols]])
    roots = high_degree_ids[
        label_connected_components(len(high_degree_ids), i, j + len(dense_rows))
    ]
    adjacency[np.ix_(dense_rows, dense_cols)] = False
    i, j = np.nonzero(adjacency)
    a, b = np.sort(
        [np.append(row_ids[i], roots), np.append(col_ids[j], high_degree_ids)], axis=0
    )
    return pa.table({"a": a, "b": b, "is_listed": np.arange(len(a)) < len(i)}).filter(
        a != b
    )


def _build_shard_graph(
    search: GraphSearchConfig, attempt: int, shard: pa.Table
) -> pa.Table:
    """Return each node's neighbours, with the shard ID as ``exit`` if the nearest is in range."""
    shard = shard.sort_by("node")
    ids = shard["node"].to_numpy()
    vectors = to_normalized_matrix(shard).astype(np.float32)
    graph = build_graph(
        vectors, search.degree, search.beam << attempt, search.alpha, attempt
    )
    edge_mask = graph != NO_NODE
    has_match = edge_mask[:, 0] & (
        np.vecdot(vectors, vectors[graph[:, 0]]) >= search.threshold - COSINE_TOLERANCE
    )
    neighbours = to_list_array(ids[graph[edge_mask]], edge_mask.sum(axis=1))
    exits = pc.if_else(has_match, shard["shard"], None)
    return pa.table({"node": ids, "neighbours": neighbours, "exit": exits})


def _search_shard(
    search: GraphSearchConfig, attempt: int, shard: pa.Table, visits: pa.Table
) -> pa.Table:
    """Run the queries in ``visits`` on the merged graph, restricted to this shard's nodes."""
    shard = shard.sort_by("node")
    ids = shard["node"].to_numpy()
    vectors = to_normalized_matrix(shard)
    queries = to_normalized_matrix(visits, "query")
    in_shard, targets = search_sorted(
        flatten_list_column(shard, "neighbours").to_numpy(), ids
    )
    sources = lengths_to_segment_ids(
        pc.list_value_length(shard["neighbours"]).to_numpy()
    )
    i, j = range_search(
        vectors.astype(np.float32),
        build_adjacency(len(ids), sources[in_shard], targets[in_shard]),
        queries.astype(np.float32),
        np.searchsorted(ids, visits["entry"].to_numpy()),
        search.threshold,
        search.beam << attempt,
    )
    adjacency = np.zeros((len(queries), len(ids)), bool)
    adjacency[i, j] = paired_cosines(queries, i, vectors, j) >= search.threshold
    return adjacency_to_edges(
        visits["visitor"].to_numpy(), ids, adjacency, search.max_listed
    )

"""Near-duplicate embedding detection using a robust-pruned flat proximity graph.

1. Identical vectors are deduplicated into one node, and nodes are assigned to overlapping cluster
   shards.
2. A range search over the merged shard graphs returns verified edges (:mod:`.vector_search`).
3. Links between high-degree nodes are counted exactly without materializing the edges.
4. Recall is audited on a sample against a brute-force search. Labels with low recall are retried
   with a wider search, and edges found only by the audit are added to the result.
"""

from __future__ import annotations

from collections.abc import Callable
from math import ceil, sqrt

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from halfstar.llm.arrays import bounded_slices
from halfstar.llm.frames import limit_arrow_batches
from halfstar.llm.tiles import compare_in_tiles
from halfstar.llm.vector_search import (
    EDGES_SCHEMA,
    GraphSearchConfig,
    adjacency_to_edges,
    symmetrize_edges,
    find_high_degree_nodes,
    search_edges,
)
from halfstar.llm.vector_shards import to_normalized_matrix
from halfstar.operators.components import label_components_by_min_node
from halfstar.operators.lookup import prepare_lookup, materialize_lookup
from halfstar.operators.relational import aggregate, union_all
from halfstar.session import freeing_shuffles
from halfstar.sources.scratch import (
    keeps_only_result,
    materialize,
    materialize_measured,
)

_VALUES_PER_BATCH = 1 << 20
_QUERIES_AT_ONCE = 1 << 12


@keeps_only_result
def embedding_components(
    embeddings: DataFrame, search: GraphSearchConfig = GraphSearchConfig()
) -> DataFrame:
    """Return ``vec_id, n_links, component_id, kept, audited_recall`` for each vector.

    Two rows are linked if they have the same ``label`` and the double-precision cosine similarity
    of their ``embedding`` is at least the threshold. ``component_id`` is the minimum id in the
    connected component, and that vector is marked ``kept``. Raises an error if the audited recall
    stays below the configured minimum. Recall is null if no audited vector is linked to a distinct
    vector, since there is nothing to measure.

    A vector is invalid and has no links if it is null, empty or zero, contains a null or non-finite
    value, or has a null label. Vectors of different dimensions are not compared. Rows are
    deduplicated by id, preferring valid vectors and breaking ties by hash. Rows with a null id
    produce a single kept row without links. Empty input produces empty output, and other columns
    are ignored.
    """
    limit_arrow_batches(embeddings.sparkSession)
    with freeing_shuffles(embeddings.sparkSession):
        vectors = materialize(_deduplicate_by_id(embeddings), "vectors")
        first_exprs = (f"first({name}) AS {name}" for name in ("space", "vector"))
        valid_vectors = vectors.filter("digest IS NOT NULL")
        dedup_exprs = "min(vec_id) AS node", "count(*) AS n"
        nodes = materialize_lookup(
            aggregate(valid_vectors, ["key", "digest"], *dedup_exprs, *first_exprs),
            "key",
        )
        edges, link_counts, recall = _search_with_recall(nodes.table, search)
        components = label_components_by_min_node(edges).join(
            link_counts, "node", "left"
        )

    node_results = nodes.table.join(components, "node", "left").selectExpr(
        "key",
        "digest AS own_digest",
        "n - 1 + nvl(links, 0) AS links",
        "nvl(component, node) AS component",
    )
    valid_results = (
        nodes.with_table(node_results)
        .attach(valid_vectors)
        .filter("digest = own_digest")
    )
    invalid_results = vectors.filter("digest IS NULL").selectExpr(
        "vec_id", "0L AS links", "vec_id AS component"
    )
    return invalid_results.unionByName(
        valid_results.select(invalid_results.columns)
    ).select(
        "vec_id",
        F.col("links").alias("n_links"),
        F.col("component").alias("component_id"),
        F.expr("vec_id <=> component AS kept"),
        F.lit(recall).cast("double").alias("audited_recall"),
    )


def _sql_dot_product(vector: str, other: str) -> str:
    return f"aggregate(zip_with({vector}, {other}, (x, y) -> double(x) * y), 0D, (sum, x) -> sum + x)"


def _deduplicate_by_id(embeddings: DataFrame) -> DataFrame:
    """Return one row per id with its ``vector``, ``space`` and hashes, all null if invalid.

    ``space`` hashes the label and dimension, so it identifies a group of comparable vectors.
    """
    squared_norm = _sql_dot_product("embedding", "embedding")
    # NaN sorts above infinity, and a null element makes the sum null.
    is_valid = f"""vec_id IS NOT NULL AND label IS NOT NULL
        AND {squared_norm} BETWEEN {np.finfo(float).tiny}D AND {np.finfo(float).max}D"""
    vector_struct = f"""struct(xxhash64(label, embedding) AS key, xxhash64(embedding, label) AS digest,
        xxhash64(label, size(embedding)) AS space, embedding AS vector)"""
    struct_if_valid = f"if({is_valid}, {vector_struct}, null) AS own"
    rows = embeddings.selectExpr("bigint(vec_id) AS vec_id", struct_if_valid)
    return aggregate(rows, ["vec_id"], "min(own) AS own").select("vec_id", "own.*")


def _search_with_recall(
    nodes: DataFrame, search: GraphSearchConfig
) -> tuple[DataFrame, DataFrame, float | None]:
    """Return the edges, each node's count of ``links`` to other nodes' vectors, and the recall."""
    ground_truth = _true_links(nodes, search)
    pending_nodes = nodes
    edge_dfs = []
    for attempt in range(search.attempts):
        edge_dfs.append(search_edges(pending_nodes, search, attempt))
        link_counts = _count_links(nodes, union_all(edge_dfs), search)
        comparison = ground_truth.join(link_counts, "node", "left")
        audit, metrics = materialize_measured(
            comparison.selectExpr(
                "node", "space", "int(nvl(links, 0) >= true_links) AS complete"
            ),
            "audit",
            recall="avg(complete)",
        )
        if (recall := metrics["recall"]) is None or recall == 1:
            return union_all(edge_dfs), link_counts, recall
        recall_by_space = aggregate(audit, ["space"], "avg(complete) AS recall")
        low_recall_spaces = recall_by_space.filter(F.col("recall") < search.min_recall)
        if low_recall_spaces.isEmpty():
            break
        pending_nodes = prepare_lookup(nodes, low_recall_spaces, "space").attach(
            nodes, "semi"
        )
    if recall < search.min_recall:
        raise RuntimeError(
            f"audited recall is {recall:.3f}; raise the overlap, degree or beam"
        )

    def find_edges(probes: pa.Table, candidates: pa.Table) -> pa.Table:
        node_ids = (side["node"].to_numpy() for side in (probes, candidates))
        return adjacency_to_edges(
            *node_ids,
            _compute_link_mask(probes, candidates, search.threshold),
            search.max_listed,
        )

    incomplete_nodes = audit.filter("complete = 0").selectExpr(
        "node", "true AS is_probe"
    )
    flagged_nodes = nodes.join(incomplete_nodes, "node", "left").fillna(
        {"is_probe": False}
    )
    edge_dfs.append(
        materialize(
            _compare_brute_force(flagged_nodes, find_edges, EDGES_SCHEMA), "edges"
        )
    )
    return union_all(edge_dfs), _count_links(nodes, union_all(edge_dfs), search), recall


@keeps_only_result
def _count_links(
    nodes: DataFrame, edges: DataFrame, search: GraphSearchConfig
) -> DataFrame:
    """Return ``node, links``, counting vectors linked by explicit edges or in a dense cluster."""
    edges = edges.distinct()
    dense_nodes = materialize(find_high_degree_nodes(edges, search), "clumped")
    dense_edges = edges.join(dense_nodes.toDF("a"), "a", "semi").join(
        dense_nodes.toDF("b"), "b", "semi"
    )
    sparse_edges = symmetrize_edges(edges.join(dense_edges, ["a", "b"], "anti"))
    link_counts = sparse_edges.join(
        nodes.selectExpr("node AS partner", "n AS links"), "partner"
    )
    link_counts = link_counts.select("node", "links")
    if not dense_nodes.isEmpty():
        dense_clusters = label_components_by_min_node(materialize(dense_edges, "edges"))
        link_counts = link_counts.union(
            _count_in_clumps(nodes.join(dense_clusters, "node"), search)
        )
    return aggregate(link_counts, ["node"], "sum(links) AS links")


def _count_in_clumps(members: DataFrame, search: GraphSearchConfig) -> DataFrame:
    """Return partial ``node, links`` counts that sum to each node's links in its ``component``.

    Core nodes, those within half the threshold angle of their component's centroid, are all linked
    to each other, so large groups of near-duplicates can be counted with a sum. Only the remaining
    nodes (the probes) need pairwise comparison.
    """
    members = members.selectExpr("node", "component", "vector", "n AS copies")
    members = materialize(members, "members")
    coordinates = members.selectExpr("component", "posexplode(vector) AS (place, x)")
    centroids = aggregate(
        aggregate(coordinates, ["component", "place"], "avg(x) AS x"),
        ["component"],
        "array_sort(collect_list(struct(place, x))).x AS centre",
    )
    with_centroids = prepare_lookup(
        members, materialize(centroids, "centres"), "component"
    ).attach(members)
    norm_product = f"sqrt({_sql_dot_product('vector', 'vector')}) * sqrt({_sql_dot_product('centre', 'centre')})"
    cos_half_angle = sqrt((1 + search.threshold) / 2) + 1e-9
    is_probe = F.expr(
        f"{_sql_dot_product('vector', 'centre')} <= {cos_half_angle}D * {norm_product}"
    )
    flagged_members = materialize(
        with_centroids.withColumn("is_probe", is_probe).drop("centre"), "members"
    )
    component_sizes = aggregate(
        flagged_members,
        ["component"],
        "count(*) AS n",
        "count_if(is_probe) AS n_probes",
        "sum(if(is_probe, 0, copies)) AS core",
    )
    with_sizes = materialize_lookup(component_sizes, "component").attach(
        flagged_members
    )

    def count_tile_links(probes: pa.Table, candidates: pa.Table) -> pa.Table:
        link_mask = _compute_link_mask(probes, candidates, search.threshold)
        probe_counts = link_mask @ candidates["copies"].to_numpy()
        core_counts = (probes["copies"].to_numpy() @ link_mask) * ~candidates[
            "is_probe"
        ].to_numpy()
        tile_nodes = pa.concat_tables([probes, candidates]).select(["node"])
        return tile_nodes.append_column(
            "links", [np.concatenate([probe_counts, core_counts])]
        )

    schema = "node long, links long"
    tile_counts = compare_in_tiles(
        with_sizes.drop("core"), "component", count_tile_links, schema, search.tile_rows
    )
    return tile_counts.union(
        with_sizes.filter("NOT is_probe").selectExpr("node", "core - copies")
    )


@keeps_only_result
def _true_links(nodes: DataFrame, search: GraphSearchConfig) -> DataFrame:
    """Return ``node, space, true_links`` for the hash-sampled audit queries that have links."""

    def count_tile_links(probes: pa.Table, candidates: pa.Table) -> pa.Table:
        link_mask = _compute_link_mask(probes, candidates, search.threshold)
        link_counts = np.einsum("ij,j->i", link_mask, candidates["copies"].to_numpy())
        return (
            probes.select(["node", "space"])
            .append_column("links", [link_counts])
            .filter(link_counts > 0)
        )

    n_nodes = max(nodes.count(), 1)
    sample_size = max(search.audit_queries, ceil(search.audit_share * n_nodes))
    flagged_nodes = nodes.withColumn(
        "is_probe", F.pmod(F.xxhash64("node"), n_nodes) < sample_size
    )
    tile_counts = _compare_brute_force(
        flagged_nodes, count_tile_links, "node long, space long, links long"
    )
    return aggregate(tile_counts, ["node", "space"], "sum(links) AS true_links")


def _compare_brute_force(nodes: DataFrame, compare: Callable, schema: str) -> DataFrame:
    """Compare each probe node with every node in its space, in a single tiled job."""
    space_sizes = aggregate(
        nodes, ["space"], "count(*) AS n", "count_if(is_probe) AS n_probes"
    )
    members = nodes.selectExpr("node", "space", "vector", "n AS copies", "is_probe")
    with_sizes = materialize_lookup(space_sizes, "space").attach(members)
    return compare_in_tiles(with_sizes, "space", compare, schema, _QUERIES_AT_ONCE)


def _compute_link_mask(
    probes: pa.Table, candidates: pa.Table, threshold: float
) -> np.ndarray:
    """Return a mask of linked probe-candidate pairs, in double precision, excluding self-links."""
    link_mask = probes["node"].to_numpy()[:, None] != candidates["node"].to_numpy()
    if link_mask.size:
        queries = to_normalized_matrix(probes)
        vectors = to_normalized_matrix(candidates)
        for row_slice in bounded_slices(
            np.full(len(probes), len(candidates)), _VALUES_PER_BATCH
        ):
            link_mask[row_slice] &= queries[row_slice] @ vectors.T >= threshold
    return link_mask

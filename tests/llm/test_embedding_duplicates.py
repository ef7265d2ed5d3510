"""Test graph search for near-duplicate vectors against brute-force cosine similarity."""

import numpy as np
import pytest

from halfstar.llm import embedding_duplicates, jobs
from halfstar.llm.embedding_duplicates import GraphSearchConfig, embedding_components
from halfstar.llm.vector_graph import NO_NODE, build_graph, range_search, robust_prune
from halfstar.llm.vector_search import EDGES_SCHEMA, search_edges
from halfstar.llm.vector_shards import assign_overlapping_shards
from halfstar.sources.tables import small_table
from tests.helpers import assert_same_rows, run_sql, to_tuples
from tests.llm.corpus import add_conflicting_columns


def make_embeddings_df(spark, rows):
    return small_table(spark, rows, "vec_id long, embedding array<float>, label int")


def normalize_rows(matrix):
    return matrix / np.linalg.norm(matrix, axis=1, keepdims=True)


def compute_cosine_similarities(vectors):
    return (
        normalize_rows(vectors.astype(float)) @ normalize_rows(vectors.astype(float)).T
    )


def generate_vectors_with_duplicates(seed, n_random, dimensions=32):
    """Generate random vectors, neighbours straddling the threshold, a loose cluster and copies."""
    rng = np.random.default_rng(seed)
    base = normalize_rows(rng.normal(size=(n_random, dimensions)))
    noise = normalize_rows(rng.normal(size=(400, dimensions)))
    neighbours = base[:100] + noise[:100] * rng.uniform(0.1, 0.5, (100, 1))
    cluster = base[-1] + noise[100:] * rng.uniform(0.05, 0.4, (300, 1))
    return np.vstack(
        [base, neighbours, cluster, base[[0] * 20], cluster[:5] * 4]
    ).astype(np.float32)


def generate_bridged_clusters(seed, size):
    """Generate two near-duplicate clusters joined by a single edge, mixed with random vectors."""
    rng = np.random.default_rng(seed)
    angles = np.radians(np.repeat([0, 6, 26, 32], [size - 1, 1, 1, size - 1]))
    clusters = 0.05 * normalize_rows(rng.normal(size=(2 * size, 64)))
    clusters[:, :2] += np.column_stack([np.cos(angles), np.sin(angles)])
    return rng.permutation(np.vstack([clusters, rng.normal(size=(600, 64))])).astype(
        np.float32
    )


def test_robust_prune_drops_occluded_candidates():
    angles = np.radians([0, 10, 20, -30])
    vectors = np.column_stack([np.cos(angles), np.sin(angles)]).astype(np.float32)
    candidates = np.tile(np.arange(4), (4, 1))
    assert robust_prune(vectors, candidates, 3, alpha=1.2)[0].tolist() == [
        1,
        3,
        NO_NODE,
    ]
    assert robust_prune(vectors, candidates, 3, alpha=3.0)[0].tolist() == [1, 2, 3]


def test_range_search_expands_beyond_initial_beam_width():
    vectors = normalize_rows(generate_vectors_with_duplicates(0, 500))
    graph = build_graph(vectors, 16, 24, 1.2, 0)
    sources, _ = range_search(
        vectors, graph, vectors, np.arange(len(vectors)), 0.93, 24
    )
    assert np.bincount(sources).max() > 250


def test_shards_are_bounded_and_overlap_even_for_near_identical_vectors(spark):
    vectors = np.vstack(
        [
            generate_vectors_with_duplicates(1, 300, 8),
            np.ones((600, 8)) * np.arange(1, 601)[:, None],
        ]
    )
    rows = [(i, vector.tolist(), 0) for i, vector in enumerate(vectors)]
    nodes_df = small_table(spark, rows, "node long, vector array<float>, space long")
    shard_ids, node_ids = np.array(
        to_tuples(
            assign_overlapping_shards(nodes_df, 300, 2, 0).select("shard", "node")
        )
    ).T
    assert np.unique_counts(shard_ids).counts.max() <= 300
    assert set(np.bincount(node_ids, minlength=len(rows))) <= {1, 2} and len(
        node_ids
    ) > 1.8 * len(rows)


def test_link_counts_and_components_match_brute_force(spark, without_broadcasts):
    vectors = np.vstack(
        [
            generate_vectors_with_duplicates(2, 1_200),
            generate_vectors_with_duplicates(2, 1_200)[::7],
        ]
    )
    labels = (np.arange(len(vectors)) >= 1_625).astype(int)
    adjacency = (
        normalize_rows(vectors.astype(float)) @ normalize_rows(vectors.astype(float)).T
        >= 0.93
    ) & (labels[:, None] == labels)
    ids = components = np.random.default_rng(0).permutation(len(vectors))
    for _ in range(10):
        components = np.where(adjacency, components, len(ids)).min(axis=1)
    rows = zip(ids.tolist(), vectors.tolist(), labels.tolist(), strict=True)
    result_df = embedding_components(
        make_embeddings_df(spark, rows), GraphSearchConfig(shard_rows=900, tile_rows=64)
    )
    expected = (
        ids,
        adjacency.sum(axis=1) - 1,
        components,
        ids == components,
        np.ones(len(ids)),
    )
    assert_same_rows(
        result_df, list(zip(*(column.tolist() for column in expected), strict=True))
    )


def test_bridged_clusters_form_one_component(spark):
    rows, expected = [], []
    for label, size in enumerate([30, 100, 700]):
        vectors = generate_bridged_clusters(label, size)
        adjacency = (
            normalize_rows(vectors.astype(float))
            @ normalize_rows(vectors.astype(float)).T
            >= 0.93
        )
        ids = components = len(rows) + np.arange(len(vectors))
        for _ in range(4):
            components = np.where(adjacency, components, ids.max()).min(axis=1)
        assert np.bincount(components).max() == 2 * size
        rows += zip(ids.tolist(), vectors.tolist(), [label] * len(ids), strict=True)
        columns = ids, adjacency.sum(axis=1) - 1, components, ids == components
        expected += zip(*(column.tolist() for column in columns), strict=True)
    result_df = embedding_components(
        make_embeddings_df(spark, rows), GraphSearchConfig(attempts=1)
    )
    assert_same_rows(result_df.drop("audited_recall"), expected)


def test_invalid_and_incomparable_vectors_have_no_links(spark):
    invalid_vectors = [
        None,
        [],
        [0.0, 0.0],
        [1.0, None],
        [1.0, float("nan")],
        [float("inf"), 1.0],
    ]
    rows = [(i, vector, 1) for i, vector in enumerate(invalid_vectors * 2)]
    rows += [(20, [1.0, 1.0], None), (21, [1.0, 1.0], None), (22, [1.0, 1.0], 2)]
    rows += [(23, [1.0, 1.0, 0.0], 1), (None, [1.0, 1.0], 1)]
    linked_rows = [
        (30, [1.0, 1.0], 1),
        (30, [1.0, 1.0], 1),
        (30, None, 1),
        (31, [3e38, 2.9e38], 1),
    ]
    result_df = embedding_components(
        add_conflicting_columns(make_embeddings_df(spark, rows + linked_rows))
    )
    expected = [(vec_id, 0, vec_id, True) for vec_id, *_ in rows] + [
        (30, 1, 30, True),
        (31, 1, 30, False),
    ]
    assert_same_rows(result_df.drop("audited_recall"), expected)


def test_raises_when_audited_recall_is_too_low(spark):
    rows = [
        (i, vector, 0)
        for i, vector in enumerate(generate_vectors_with_duplicates(3, 400).tolist())
    ]
    with pytest.raises(RuntimeError, match="audited recall"):
        embedding_components(
            make_embeddings_df(spark, rows),
            GraphSearchConfig(degree=1, beam=1, attempts=1),
        )


def test_recall_is_null_if_no_audited_vector_has_a_link(spark):
    result_df = embedding_components(
        make_embeddings_df(spark, [(1, [1.0, 0.0], 0), (2, [0.0, 1.0], 0)])
    )
    assert dict(result_df.dtypes)["audited_recall"] == "double"
    assert_same_rows(result_df, [(1, 0, 1, True, None), (2, 0, 2, True, None)])


def test_audit_sample_scales_with_table_size_across_query_batches(spark, monkeypatch):
    monkeypatch.setattr(embedding_duplicates, "_QUERIES_AT_ONCE", 64)
    pair_exprs = (
        "id AS node",
        "id div 2 AS space",
        "array(1F, float(id % 2 / 9)) AS vector",
        "1L AS n",
    )
    nodes_df = spark.range(20_000).selectExpr(*pair_exprs)
    audit_df = embedding_duplicates._true_links(
        nodes_df, GraphSearchConfig(audit_queries=10)
    )
    link_counts = to_tuples(audit_df.select("node", "true_links"))
    assert 150 < len(link_counts) == len(dict(link_counts)) < 250 and set(
        dict(link_counts).values()
    ) == {1}


@pytest.mark.parametrize(("min_recall", "searched"), [(0.95, [120]), (0.97, [120, 60])])
def test_missed_link_is_recovered_and_only_failing_label_is_retried(
    spark, monkeypatch, min_recall, searched
):
    angles = np.radians([*np.linspace(0, 1, 29), 6, 26, *np.linspace(31, 32, 29)] * 2)
    rows = [
        (i, [float(np.cos(a)), float(np.sin(a))], i // 60) for i, a in enumerate(angles)
    ]
    node_counts = []

    def fake_search_edges(nodes_df, config, attempt):
        node_counts.append(nodes_df.count())
        cluster_edges = [(a, b, True) for b in range(120) for a in range(b - b % 30, b)]
        bridge_edges = [(89, 90, True), (29, 30, True)]
        return small_table(
            spark, cluster_edges + bridge_edges[: attempt + 1], EDGES_SCHEMA
        )

    monkeypatch.setattr(embedding_duplicates, "search_edges", fake_search_edges)
    result_df = embedding_components(
        make_embeddings_df(spark, rows), GraphSearchConfig(min_recall=min_recall)
    )
    recall = 1.0 if len(searched) > 1 else 118 / 120
    assert node_counts == searched
    assert_same_rows(
        result_df,
        [
            (i, 29 + (i % 60 in (29, 30)), i - i % 60, i % 60 == 0, recall)
            for i in range(120)
        ],
    )


def test_search_finds_neighbours_in_disjoint_shards(spark):
    vectors = normalize_rows(np.random.default_rng(0).normal(size=(900, 3))).astype(
        np.float32
    )
    rows = [(i, vector, 0) for i, vector in enumerate(vectors.tolist())]
    nodes_df = small_table(spark, rows, "node long, vector array<float>, space long")
    sources, targets = np.nonzero(
        np.triu(compute_cosine_similarities(vectors) >= 0.93, 1)
    )
    assignments_df = (
        assign_overlapping_shards(nodes_df, 100, 2, 0)
        .groupBy("node")
        .agg({"shard": "collect_set"})
    )
    shards = {node: set(shard_ids) for node, shard_ids in to_tuples(assignments_df)}
    assert (
        sum(
            shards[src].isdisjoint(shards[dst])
            for src, dst in zip(sources, targets, strict=True)
        )
        > 500
    )
    edges_df = search_edges(nodes_df, GraphSearchConfig(shard_rows=100, overlap=2), 0)
    assert_same_rows(
        edges_df,
        [
            (*pair, True)
            for pair in zip(sources.tolist(), targets.tolist(), strict=True)
        ],
    )


def test_long_chain_link_counts_use_only_the_edge_list(spark, monkeypatch):
    rng = np.random.default_rng(0)
    chain = [np.eye(64)[0]]
    for step in normalize_rows(rng.normal(size=(3_999, 64))):
        chain.append(
            (next_vector := chain[-1] + 0.28 * step) / np.linalg.norm(next_vector)
        )
    vectors = np.array(chain, np.float32)
    n_links = (compute_cosine_similarities(vectors) >= 0.93).sum(axis=1) - 1
    monkeypatch.setattr(embedding_duplicates, "_count_in_clumps", None)
    rows = [(i, vector, 0) for i, vector in enumerate(vectors.tolist())]
    result_df = embedding_components(make_embeddings_df(spark, rows))
    assert_same_rows(
        result_df,
        [(i, degree, 0, i == 0, 1.0) for i, degree in enumerate(n_links.tolist())],
    )


def test_job_matches_brute_force(spark, small):
    rows = to_tuples(run_sql(small, "SELECT vec_id, embedding, label FROM embeddings"))
    ids, vectors, labels = map(np.array, zip(*rows, strict=True))
    # This dataset has no near-duplicates, so a low threshold is needed to produce any links.
    adjacency = (compute_cosine_similarities(vectors) >= 0.3) & (
        labels[:, None] == labels
    )
    components = ids
    for _ in ids:
        components = np.where(adjacency, components, ids.max()).min(axis=1)
    assert adjacency.sum() > len(ids)
    expected = ids, adjacency.sum(axis=1) - 1, components, ids == components
    result_df = jobs.embedding_near_duplicates(spark, small, threshold=0.3).drop(
        "audited_recall"
    )
    assert_same_rows(
        result_df, list(zip(*(column.tolist() for column in expected), strict=True))
    )


def test_empty_input_returns_no_rows(spark):
    assert to_tuples(embedding_components(make_embeddings_df(spark, []))) == []

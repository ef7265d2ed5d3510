"""Test graph algorithms and similarity search against brute-force implementations."""

import random
import re
from collections import defaultdict
from itertools import combinations, product

import pytest
from pyspark.sql import functions as F

from halfstar.operators import components, graph, lookup, similar_users
from halfstar.plans import structure
from tests.datasets import write_input_folder
from tests.helpers import assert_same_rows, run_sql, make_ratings_df, to_tuples


def read_edges(data_dir):
    return to_tuples(
        run_sql(data_dir, "SELECT user_id, movie_id FROM ratings WHERE rating NOT NULL")
    )


def build_adjacency(edges):
    adjacency = defaultdict(set)
    for user, movie in edges:
        adjacency["user", user].add(("movie", movie))
        adjacency["movie", movie].add(("user", user))
    return adjacency


def reference_k_core(edges, k):
    adjacency = build_adjacency(edges)
    while low_degree := {
        node for node, neighbours in adjacency.items() if len(neighbours) < k
    }:
        adjacency = {
            node: neighbours - low_degree
            for node, neighbours in adjacency.items()
            if node not in low_degree
        }
    return [(*node, len(neighbours)) for node, neighbours in adjacency.items()]


def reference_connected_components(edges):
    adjacency, rows = build_adjacency(edges), []
    unvisited = set(adjacency)
    while unvisited:
        component = frontier = {unvisited.pop()}
        while (
            frontier := set().union(*(adjacency[node] for node in frontier)) - component
        ):
            component = component | frontier
        unvisited -= component
        movies = [node_id for node_type, node_id in component if node_type == "movie"]
        rows += [
            (*node, min(movies), len(component) - len(movies), len(movies))
            for node in component
        ]
    return rows


def brute_force_similar_pairs(edges, min_movies):
    user_movies = {
        node_id: movies
        for (node_type, node_id), movies in sorted(build_adjacency(edges).items())
        if node_type == "user" and len(movies) >= min_movies
    }
    return {
        (a, b, len(user_movies[a] & user_movies[b]), jaccard)
        for a, b in combinations(user_movies, 2)
        if (
            jaccard := len(user_movies[a] & user_movies[b])
            / len(user_movies[a] | user_movies[b])
        )
        >= 0.5
    }


@pytest.fixture(params=["small", "awkward", "empty"])
def folder(request):
    return request.getfixturevalue(request.param)


def test_k_core_matches_reference(spark, folder):
    assert_same_rows(
        structure.dense_rating_core(spark, folder),
        reference_k_core(read_edges(folder), 5),
    )


def test_k_core_removes_long_path_attached_to_cycle(spark):
    cycle = [(0, 0), (0, -1), (-1, -1), (-1, 0)]
    path = [(user, movie) for user in range(1, 13) for movie in (user - 1, user)]
    assert_same_rows(
        graph.dense_core(make_ratings_df(spark, cycle + path), k=2),
        reference_k_core(cycle, 2),
    )


def test_k_core_removes_open_bands_and_keeps_cyclic_band(spark):
    open_band = [(user, user + offset) for user in range(2_000) for offset in range(5)]
    cyclic_band = [
        (-1 - user, -1 - (user + offset) % 40)
        for user in range(40)
        for offset in range(5)
    ]
    wide_open_band = [
        (user, user + offset) for user in range(5_000, 5_030) for offset in range(7)
    ]
    edges = open_band + cyclic_band + wide_open_band + [(-1, 2_003)]
    expected = reference_k_core(cyclic_band, 5)
    assert len(expected) == 80
    assert_same_rows(graph.dense_core(make_ratings_df(spark, edges)), expected)


def test_k_core_resolves_long_cascade_in_few_iterations_on_shrinking_edge_set(
    spark, monkeypatch
):
    ids = random.Random(0).sample(range(10**9), 2_010)
    band = [
        (ids[user], ids[user + offset]) for user in range(2_000) for offset in range(7)
    ]
    clique = list(product(range(-20, 0), repeat=2))
    original_materialize = graph.materialize_measured
    row_counts = []

    def materialize_and_count(*args, **aggregates):
        materialized_df, metrics = original_materialize(*args, **aggregates)
        row_counts.append(materialized_df.count())
        return materialized_df, metrics

    monkeypatch.setattr(graph, "materialize_measured", materialize_and_count)
    assert_same_rows(
        graph.dense_core(make_ratings_df(spark, band + clique)),
        reference_k_core(clique, 5),
    )
    assert row_counts == [14_000, 0]


def test_k_core_removes_high_degree_node_with_low_degree_neighbours(spark):
    clique = list(product(range(-5, 0), repeat=2))
    # Pruning takes movie 0 from degree 32 to 2; removing it leaves user 1 with degree 4.
    edges = clique + [(user, 0) for user in range(1, 32)] + [(-1, 0)]
    edges += [(1, -movie) for movie in (1, 2, 3, 4)]
    assert_same_rows(
        graph.dense_core(make_ratings_df(spark, edges)), reference_k_core(clique, 5)
    )


def test_k_core_pruning_across_partitions_preserves_core_nodes(
    spark, monkeypatch, without_broadcasts
):
    monkeypatch.setattr(graph, "REGROUP_AFTER", 2)
    rng = random.Random(4)
    edges = [(rng.randrange(300), rng.randrange(300)) for _ in range(1_150)]
    assert 0 < len(reference_k_core(edges, 3)) < 450
    assert_same_rows(
        graph.dense_core(make_ratings_df(spark, edges), k=3), reference_k_core(edges, 3)
    )


def test_connected_components_match_reference(spark, folder):
    assert_same_rows(
        structure.rating_graph_components(spark, folder),
        reference_connected_components(read_edges(folder)),
    )


def test_each_long_path_forms_one_component(spark):
    edges = [
        (user, movie) for user in range(900) if user % 400 for movie in (user, user + 1)
    ]
    assert_same_rows(
        graph.connected_components(make_ratings_df(spark, edges)),
        reference_connected_components(edges),
    )


def test_giant_component_uses_salted_joins(
    spark, monkeypatch, without_broadcasts, written_plans
):
    monkeypatch.setattr(lookup, "HOT_KEY_ROWS", 50)
    edges = [
        (user, movie)
        for user in range(3_000)
        for movie in (-(user % 3), user, user // 2)
    ]
    written_plans.clear()
    result_df = graph.connected_components(make_ratings_df(spark, edges))
    assert_same_rows(result_df, reference_connected_components(edges))
    label_join_salts = re.findall(
        r"Join \[label#\d+L(, _lane_of_label)?", "".join(written_plans)
    )
    assert len(label_join_salts) >= 2 and all(label_join_salts)
    rows_per_task = (
        result_df.selectExpr("input_file_name() AS file")
        .groupBy("file")
        .count()
        .collect()
    )
    assert max(n_rows for _, n_rows in rows_per_task) < 0.5 * result_df.count()


def test_component_labels_are_consistent_across_multiple_levels(spark):
    edges_df = (
        spark.range(600).filter("id % 200 > 0").selectExpr("id AS a", "id - 1 AS b")
    )
    labels_df = components.label_components(edges_df, edges_at_once=60)
    summary_df = (
        labels_df.groupBy("label")
        .agg(F.min("node"), F.max("node"), F.count("*"))
        .drop("label")
    )
    assert_same_rows(
        summary_df, [(min_node, min_node + 199, 200) for min_node in (0, 200, 400)]
    )


def test_similar_users_have_exact_scores_and_high_recall(spark, folder):
    actual = to_tuples(structure.approx_similar_users(spark, folder))
    expected = brute_force_similar_pairs(read_edges(folder), 20)
    assert len(set(actual)) == len(actual) and set(actual) <= expected
    assert len(actual) >= 0.95 * len(expected)


@pytest.mark.parametrize("tile_users", [100, 1])
def test_similar_users_includes_pairs_exactly_at_threshold(
    spark, monkeypatch, tile_users
):
    monkeypatch.setattr(similar_users, "TILE_USERS", tile_users)
    edges = [
        (2 * pair + position, 100 * pair + 7 * position + offset)
        for pair, position, offset in product(range(200), range(2), range(21))
    ]
    actual = set(to_tuples(similar_users.similar_users(make_ratings_df(spark, edges))))
    assert actual <= {(2 * pair, 2 * pair + 1, 14, 0.5) for pair in range(200)}
    assert len(actual) >= 190


def test_similar_users_finds_pairs_when_most_users_share_only_popular_movies(spark):
    edges = [(user, -movie) for user in range(6_000) for movie in range(1, 11)]
    edges += [
        (user, 10 * (user % 5_980) + movie)
        for user in range(6_000)
        for movie in range(10)
    ]
    edges += [(user, -100 - user) for user in range(20)]
    result_df = similar_users.similar_users(make_ratings_df(spark, edges))
    assert_same_rows(
        result_df, [(user, 5_980 + user, 20, 20 / 21) for user in range(20)]
    )


def test_similar_users_salts_skewed_user_ids(
    spark, monkeypatch, without_broadcasts, written_plans
):
    monkeypatch.setattr(lookup, "HOT_KEY_ROWS", 1_000)
    monkeypatch.setattr(similar_users, "TILE_USERS", 1)
    edges = [(user, 1_000 * user + movie) for user in (0, 1) for movie in range(9_000)]
    written_plans.clear()
    assert_same_rows(
        similar_users.similar_users(make_ratings_df(spark, edges)), [(0, 1, 8_000, 0.8)]
    )
    assert not re.search(r"windowspecdefinition\([^)]*movie_id", "".join(written_plans))
    edge_scan_plans = [
        plan for plan in written_plans if "<user_id:bigint,movie_id:bigint>" in plan
    ]
    assert all("_lane_of_user_id" in plan for plan in edge_scan_plans if "Join" in plan)


def test_similar_users_handles_many_duplicate_and_near_duplicate_users(
    spark, monkeypatch
):
    monkeypatch.setattr(similar_users, "TILE_USERS", 4)
    monkeypatch.setattr(similar_users, "PIECE_MOVIES", 5)
    edges = [(user, movie) for user in range(45) for movie in range(20 + user % 2)]
    edges += [(user, 100 + user) for user in range(0, 45, 3)]
    result_df = similar_users.similar_users(make_ratings_df(spark, edges))
    assert_same_rows(result_df, list(brute_force_similar_pairs(edges, 20)))

"""Connected components for graphs with integer node IDs."""

from __future__ import annotations

from itertools import count
from math import ceil

from pyspark.sql import DataFrame

from halfstar.functions.kernels import make_local_component_merger
from halfstar.operators.lookup import prepare_lookup, materialize_lookup
from halfstar.operators.relational import aggregate
from halfstar.session import get_shuffle_partitions
from halfstar.sources.scratch import materialize, materialize_measured

# Maximum number of edges a task holds in memory at a time.
MAX_EDGES_PER_BATCH = 1_000_000


def label_components(
    edges: DataFrame, edges_at_once: int = MAX_EDGES_PER_BATCH
) -> DataFrame:
    """Assign each ``node`` of the edges ``a, b`` a ``label`` unique to its connected component.

    Uses randomised contraction (Boegeholz, Brand and Todor, 2020). Every node merges into the
    lowest-hash node reachable within any single task's edges, which covers all its neighbours.
    The graph shrinks by a constant factor per level regardless of its shape, and the task count
    shrinks with it. Any partitioning of the edges works, so they are read without repartitioning.
    """
    n_tasks = get_shuffle_partitions(edges.sparkSession)
    levels = []
    for level in count():
        hashes = (
            f"xxhash64({level}, {endpoint}) AS hash_{endpoint}" for endpoint in "ab"
        )
        hashed_edges = edges.selectExpr("a", "b", *hashes).coalesce(n_tasks)
        candidates = hashed_edges.mapInArrow(
            make_local_component_merger(edges_at_once), "node long, label long, n long"
        )
        min_hash_label = f"min_by(label, xxhash64({level}, label)) AS label"
        label_lookup = materialize_lookup(
            aggregate(candidates, ["node"], "sum(n) AS n", min_hash_label), "node"
        )
        label_lookup = label_lookup.select("label")
        levels.append(label_lookup.table)
        src_labelled = label_lookup.attach(edges.selectExpr("a AS node", "b"))
        relabelled = label_lookup.attach(
            src_labelled.selectExpr("label AS a", "b AS node")
        ).filter("a != label")
        contracted = relabelled.selectExpr(
            "least(a, label) AS a", "greatest(a, label) AS b"
        ).distinct()
        edges, metrics = materialize_measured(contracted, "edges", n_edges="count(*)")
        if not (n_tasks := ceil(metrics["n_edges"] / edges_at_once)):
            break
    labels = levels.pop()
    for level_labels in reversed(levels):
        final_lookup = prepare_lookup(
            level_labels, labels.selectExpr("node AS label", "label AS last"), "label"
        )
        composed = final_lookup.attach(level_labels, "left")
        labels = materialize(
            composed.selectExpr("node", "nvl(last, label) AS label"), "labels"
        )
    return labels


def label_components_by_min_node(edges: DataFrame) -> DataFrame:
    """Map each ``node`` of the edges ``a, b`` to its ``component``, identified by its lowest node."""
    labels = label_components(edges)
    component_ids = aggregate(
        labels, ["label"], "min(node) AS component", "count(*) AS n"
    )
    return (
        materialize_lookup(component_ids, "label")
        .attach(labels)
        .select("node", "component")
    )

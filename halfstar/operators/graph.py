"""Algorithms on the bipartite graph that links each user to the movies they rated.

Both algorithms run to convergence. Every iteration is materialized, which keeps query plans short
and limits the cost of a lost executor to one iteration's work.
"""

from __future__ import annotations

from itertools import count

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from halfstar.functions.kernels import make_local_edge_pruner
from halfstar.operators.components import MAX_EDGES_PER_BATCH, label_components
from halfstar.operators.lookup import (
    LookupTable,
    prepare_lookup,
    materialize_lookup,
    store_lookup_measured,
)
from halfstar.operators.relational import (
    USER_MOVIE_KEY,
    ENTITY_KEYS,
    aggregate,
    filter_rated,
    union_with_label,
)
from halfstar.sources.scratch import (
    keeps_only_result,
    materialize,
    materialize_measured,
    release,
)

# Once a removal cascade has run for this many iterations, the nodes it can reach are co-located.
REGROUP_AFTER = 6

_FRAGILE_EDGE_COLUMNS = [*USER_MOVIE_KEY, "user_spare", "movie_spare", "area"]


@keeps_only_result
def dense_core(ratings: DataFrame, k: int = 5) -> DataFrame:
    """Return the k-core: the largest subgraph in which every user and movie has degree >= ``k``.

    Nodes of lower degree are removed until none remain. Only edges with a fragile endpoint (degree
    below ``3 k``) are likely to be removed, so those are peeled separately. All degrees are then
    recomputed, in case a high-degree node has lost most of its neighbours.
    """
    materialized = [
        materialize(filter_rated(ratings).select(USER_MOVIE_KEY).distinct(), "links")
    ]
    links = materialized[0]
    while True:
        degree_lookups, n_below_k = {}, 0
        for side, key in ENTITY_KEYS.items():
            degrees = aggregate(links, [key], "count(*) AS n")
            degree_lookups[side], metrics = store_lookup_measured(
                degrees, key, weak=f"count_if(n < {k})"
            )
            n_below_k += metrics["weak"]
        if not n_below_k:
            break
        for side, degrees in degree_lookups.items():
            links = degrees.select(f"n - {k} AS {side}_spare").attach(links)
        is_fragile = F.expr(f"least(user_spare, movie_spare) < {2 * k}")
        flagged = links.withColumn("fragile", is_fragile).sortWithinPartitions(
            "fragile"
        )
        flagged = materialize(flagged, "links")
        release(*materialized)
        materialized = [
            flagged,
            _peel_low_degree_nodes(flagged.filter("fragile"), degree_lookups, 2 * k),
        ]
        links = (
            flagged.filter("NOT fragile")
            .select(USER_MOVIE_KEY)
            .union(materialized[1].select(USER_MOVIE_KEY))
        )
    nodes_by_side = {
        side: degrees.table.toDF("id", "n_links")
        for side, degrees in degree_lookups.items()
    }
    return union_with_label("side", nodes_by_side)


def _peel_low_degree_nodes(
    links: DataFrame, degree_lookups: dict[str, LookupTable], slack: int
) -> DataFrame:
    """Iteratively remove nodes below the minimum degree and materialize the remaining edges.

    Each task propagates removals through its own edges. Removals are then aggregated across tasks
    to update the degrees, and the next iteration processes only the remaining edges.
    """
    links = links.withColumn("area", F.lit(0).cast("long"))
    materialized = []
    for iteration in count(1):
        if iteration == REGROUP_AFTER:
            links = _with_fragile_components(links, slack)
        partitioned = links.select(_FRAGILE_EDGE_COLUMNS).repartitionByRange(
            "area", *USER_MOVIE_KEY
        )
        partitioned = partitioned.sortWithinPartitions("area", *USER_MOVIE_KEY)
        schema = f"{partitioned.schema.toDDL()}, gone boolean"
        peeled = partitioned.mapInArrow(
            make_local_edge_pruner(MAX_EDGES_PER_BATCH), schema
        )
        peeled, metrics = materialize_measured(peeled, "links", n_gone="count_if(gone)")
        release(*materialized)
        if not metrics["n_gone"]:
            break
        links = peeled.filter("NOT gone")
        materialized = [peeled]
        for side, key in ENTITY_KEYS.items():
            removed_counts = aggregate(peeled.filter("gone"), [key], "count(*) AS lost")
            spare_degree = F.expr(f"{side}_spare - nvl(lost, 0)")
            joined = (
                degree_lookups[side].with_table(removed_counts).attach(links, "left")
            )
            links = joined.withColumn(f"{side}_spare", spare_degree).drop("lost")
    return peeled


def _with_fragile_components(links: DataFrame, slack: int) -> DataFrame:
    """Set each edge's ``area`` to its user's connected component in the subgraph of fragile nodes."""
    components = _components(
        links.filter(f"greatest(user_spare, movie_spare) < {slack}").select(
            USER_MOVIE_KEY
        )
    )
    user_areas = components.filter("side = 'user'").selectExpr(
        "id AS user_id", "component AS area"
    )
    joined = prepare_lookup(links, user_areas, "user_id").attach(
        links.drop("area"), "left"
    )
    return joined.fillna({"area": 0})


def connected_components(ratings: DataFrame) -> DataFrame:
    """Return each user and movie with its ``component`` (lowest movie ID) and component size."""
    return _components(filter_rated(ratings).select(USER_MOVIE_KEY))


@keeps_only_result
def _components(links: DataFrame) -> DataFrame:
    """Label components on a movie graph that links each user's lowest movie ID to their others."""
    by_user = aggregate(links, ["user_id"], "count(*) AS n", "min(movie_id) AS anchor")
    users = materialize_lookup(by_user, "user_id").select("anchor")
    edges = users.attach(links).selectExpr("anchor AS a", "movie_id AS b").distinct()
    edges = materialize(edges, "edges")

    user_anchors = users.table.selectExpr("anchor AS node", "1L AS n_users")
    weights = user_anchors.union(edges.selectExpr("b", "0L"))
    by_movie = aggregate(weights, ["node"], "sum(n_users) AS n").join(
        label_components(edges), "node"
    )
    movies = materialize_lookup(by_movie, "node")
    components = materialize_lookup(
        aggregate(
            movies.table,
            ["label"],
            "min(node) AS component",
            "sum(n) AS n_users",
            "count(*) AS n_movies",
            "sum(n + 1) AS n",
        ),
        "label",
    )
    nodes = (
        movies.attach(users.table.withColumnRenamed("anchor", "node"))
        .selectExpr("'user' AS side", "user_id AS id", "label")
        .union(movies.table.selectExpr("'movie'", "node", "label"))
    )
    return components.attach(nodes).select(
        "side", "id", "component", "n_users", "n_movies"
    )

"""A flat proximity graph with robust pruning (Vamana; Subramanya et al., 2019) on one shard.

Vectors are L2-normalized rows. A graph is a matrix with one row of neighbour ids per vector, padded
with ``NO_NODE``. Each step is vectorized over all the vectors in a batch.
"""

from __future__ import annotations

import numpy as np

from halfstar.llm.arrays import bounded_slices, concat_ranges

NO_NODE = -1

_MAX_BATCH_VALUES = 1 << 21
_CACHE_BLOCK_VALUES = 1 << 15
# Search runs in single precision, so it also returns matches slightly below the threshold.
COSINE_TOLERANCE = 1e-4


def find_medoid(vectors: np.ndarray) -> int:
    """Return the index of the vector with the highest total similarity to the others."""
    return int(np.argmax(vectors @ vectors.sum(axis=0)))


def build_adjacency(n: int, sources: np.ndarray, targets: np.ndarray) -> np.ndarray:
    """Convert an edge list to padded adjacency lists, one row per node."""
    order = np.argsort(sources, kind="stable")
    degrees = np.bincount(sources, minlength=n)
    graph = np.full((n, max(degrees.max(initial=0), 1)), NO_NODE, np.int32)
    graph[sources[order], concat_ranges(degrees)] = targets[order]
    return graph


def build_graph(
    vectors: np.ndarray, degree: int, beam_width: int, alpha: float, seed: int
) -> np.ndarray:
    """Refine a random graph in two passes, first with strict pruning and then with ``alpha``.

    Each pass searches for every vector from the medoid and prunes the results to select its
    neighbours. It then adds the reverse edges as candidates and prunes again.
    """
    n, medoid = len(vectors), find_medoid(vectors)
    graph = np.random.default_rng(seed).integers(n, size=(n, degree), dtype=np.int32)
    for pass_alpha in (1.0, alpha):
        candidates, _ = greedy_search(
            vectors, graph, vectors, np.full((n, 1), medoid), beam_width
        )
        graph = robust_prune(
            vectors, np.hstack([candidates, graph]), degree, pass_alpha
        )
        # Order by neighbour rank so that a hub node keeps its best reverse edges after truncation.
        rank, source = np.nonzero(graph.T != NO_NODE)
        reverse_edges = build_adjacency(n, graph[source, rank], source)[:, : 2 * degree]
        graph = robust_prune(
            vectors, np.hstack([graph, reverse_edges]), degree, pass_alpha
        )
    return graph


def robust_prune(
    vectors: np.ndarray, candidates: np.ndarray, degree: int, alpha: float
) -> np.ndarray:
    """Select up to ``degree`` neighbours for each vector from its row of candidates.

    Repeatedly select the nearest remaining candidate and drop every candidate that is more than
    ``alpha`` times closer to it than to the vector. This keeps the edges diverse in direction.
    """
    node_ids = np.arange(len(vectors))
    candidates = _deduplicate_within_rows(
        np.where(candidates == node_ids[:, None], NO_NODE, candidates)
    )
    graph = np.full((len(vectors), degree), NO_NODE, np.int32)
    values_per_row = candidates.shape[1] * (vectors.shape[1] + candidates.shape[1])
    for batch in bounded_slices(
        np.full(len(vectors), values_per_row), _MAX_BATCH_VALUES
    ):
        batch_candidates = candidates[batch]
        points = vectors[batch_candidates]
        rows = np.arange(len(batch_candidates))
        # For unit vectors, 1 - cosine is half the squared distance.
        pairwise_distance = 1 - points @ points.transpose(0, 2, 1)
        distance = 1 - np.einsum("ijk,ik->ij", points, vectors[batch])
        distance[batch_candidates == NO_NODE] = np.inf
        for slot in range(degree):
            nearest = distance.argmin(axis=1)
            has_candidate = distance[rows, nearest] < np.inf
            graph[batch, slot] = np.where(
                has_candidate, batch_candidates[rows, nearest], NO_NODE
            )
            distance[alpha**2 * pairwise_distance[rows, nearest] < distance] = np.inf
            distance[rows, nearest] = np.inf
    return graph


def greedy_search(
    vectors: np.ndarray,
    graph: np.ndarray,
    queries: np.ndarray,
    start_nodes: np.ndarray,
    beam_width: int,
) -> tuple[np.ndarray, np.ndarray]:
    """Search from each query's ``start_nodes`` and return its top ``beam_width`` ids and cosines."""
    n_expand = max(beam_width // 8, 1)
    values_per_query = (
        max(n_expand * graph.shape[1], start_nodes.shape[1]) * vectors.shape[1]
    )
    batch_results = [
        _beam_search(
            vectors, graph, queries[batch], start_nodes[batch], beam_width, n_expand
        )
        for batch in bounded_slices(
            np.full(len(queries), values_per_query), _MAX_BATCH_VALUES
        )
    ]
    neighbours, cosines = map(np.vstack, zip(*batch_results, strict=True))
    return neighbours, cosines


def range_search(
    vectors: np.ndarray,
    graph: np.ndarray,
    queries: np.ndarray,
    entry_points: np.ndarray,
    threshold: float,
    beam_width: int,
) -> tuple[np.ndarray, np.ndarray]:
    """Return candidate (query, vector) index pairs whose cosine similarity may reach ``threshold``.

    Each search starts from the medoid and the query's entry point: its own node, or the match that
    routed it to this shard. If at least half of a beam is in range, it has probably missed matches,
    so the query falls back to a brute-force scan of the shard. A wider beam would not be enough:
    pruning leaves a cluster of near-duplicates with almost no outgoing edges, so matches in a
    neighbouring cluster would be lost.
    """
    start_nodes = np.column_stack(
        [np.full_like(entry_points, find_medoid(vectors)), entry_points]
    )
    neighbours, cosines = greedy_search(
        vectors, graph, queries, start_nodes, beam_width
    )
    in_range = cosines >= threshold - COSINE_TOLERANCE
    saturated = np.flatnonzero(
        2 * (in_range & (neighbours != entry_points[:, None])).sum(axis=1) >= beam_width
    )
    in_range[saturated] = False
    sources = [np.nonzero(in_range)[0]]
    targets = [neighbours[in_range]]
    for batch in bounded_slices(
        np.full(len(saturated), len(vectors)), _MAX_BATCH_VALUES
    ):
        row, match_ids = np.nonzero(
            queries[saturated[batch]] @ vectors.T >= threshold - COSINE_TOLERANCE
        )
        sources.append(saturated[batch][row])
        targets.append(match_ids)
    return np.concatenate(sources, dtype=np.int32), np.concatenate(
        targets, dtype=np.int32
    )


def _beam_search(
    vectors: np.ndarray,
    graph: np.ndarray,
    queries: np.ndarray,
    frontier: np.ndarray,
    beam_width: int,
    n_expand: int,
) -> tuple[np.ndarray, np.ndarray]:
    """Expand the ``n_expand`` best unexpanded nodes of each beam per iteration until none remain."""
    neighbours = np.full((len(queries), beam_width), NO_NODE, np.int32)
    cosines = np.full(neighbours.shape, -np.inf, np.float32)
    # The extra last column is the one indexed by NO_NODE (-1).
    visited, expanded = np.zeros((2, len(queries), len(vectors) + 1), bool)
    visited[:, NO_NODE] = expanded[:, NO_NODE] = True
    active = np.arange(len(queries))
    while len(active):
        frontier = _deduplicate_within_rows(frontier)
        row, column = np.nonzero(~visited[active[:, None], frontier])
        query_ids = active[row]
        new_nodes = frontier[row, column]
        visited[query_ids, new_nodes] = True
        scores = np.full(frontier.shape, -np.inf, np.float32)
        scores[row, column] = paired_cosines(queries, query_ids, vectors, new_nodes)
        candidates = np.hstack(
            [neighbours[active], np.where(scores > -np.inf, frontier, NO_NODE)]
        )
        scores = np.hstack([cosines[active], scores])
        # Positive floats sort like their bit patterns, and an integer sort is far faster than ``argsort``.
        sort_keys = (2 - scores).view(np.int32).astype(np.int64) << 32 | np.arange(
            scores.shape[1]
        )
        top_indices = np.sort(sort_keys, axis=1)[:, :beam_width] & 0xFFFFFFFF
        neighbours[active] = candidates = np.take_along_axis(candidates, top_indices, 1)
        cosines[active] = np.take_along_axis(scores, top_indices, 1)

        is_expanded = expanded[active[:, None], candidates]
        is_active = ~is_expanded.all(axis=1)
        next_indices = np.argsort(is_expanded[is_active], axis=1, kind="stable")[
            :, :n_expand
        ]
        active = active[is_active]
        next_nodes = np.take_along_axis(candidates[is_active], next_indices, 1)
        needs_expansion = ~expanded[active[:, None], next_nodes]
        expanded[active[:, None], next_nodes] = True
        frontier = np.where(needs_expansion[..., None], graph[next_nodes], NO_NODE)
        frontier = frontier.reshape(len(active), n_expand * graph.shape[1])
    return neighbours, cosines


def paired_cosines(
    left: np.ndarray, i: np.ndarray, right: np.ndarray, j: np.ndarray
) -> np.ndarray:
    """Compute the row-wise dot products ``left[i] . right[j]`` in blocks that fit the CPU cache."""
    cosines = np.empty(len(i), left.dtype)
    block_rows = _CACHE_BLOCK_VALUES // left.shape[1] + 1
    for start in range(0, len(i), block_rows):
        block = slice(start, start + block_rows)
        np.vecdot(left.take(i[block], 0), right.take(j[block], 0), out=cosines[block])
    return cosines


def _deduplicate_within_rows(ids: np.ndarray) -> np.ndarray:
    ids = np.sort(ids, axis=1)
    ids[:, 1:][ids[:, 1:] == ids[:, :-1]] = NO_NODE
    return ids

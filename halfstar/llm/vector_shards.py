"""Partition similar vectors into overlapping, size-bounded shards with hierarchical k-means."""

from __future__ import annotations

from itertools import count
from math import ceil

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from halfstar.llm.arrays import GOLDEN_GAMMA, mix64
from halfstar.llm.blocks import flatten_list_column
from halfstar.operators.lookup import store_lookup_measured
from halfstar.operators.relational import aggregate
from halfstar.sources.scratch import materialize

# Each shard split uses at most MAX_CENTROIDS centroids, fitted on about SAMPLE_ROWS vectors.
MAX_CENTROIDS = 256
SAMPLE_ROWS = 8_192

_KMEANS_ITERATIONS = 8


def to_normalized_matrix(
    table: pa.Table | pa.RecordBatch, column: str = "vector"
) -> np.ndarray:
    """Convert a vector column to a float64 matrix with L2-normalized rows."""
    matrix = (
        flatten_list_column(pa.table(table), column)
        .to_numpy()
        .astype(float)
        .reshape(len(table), -1)
    )
    return matrix / np.linalg.norm(matrix, axis=1, keepdims=True)


def assign_overlapping_shards(
    vectors: DataFrame, shard_rows: int, overlap: int, seed: int
) -> DataFrame:
    """Assign each ``node, vector`` to up to ``overlap`` shards of at most ``shard_rows`` rows.

    Every ``space`` is split at least once, regardless of size, and vectors from different spaces
    never share a shard. ``is_home`` marks the node's shard with the nearest centroid.
    """
    assignments = vectors.selectExpr(
        "space AS shard", "node", "vector", "1.0D AS cosine", "1 AS rank"
    )
    similarity_window = Window.partitionBy("node").orderBy(F.desc("cosine"), "shard")
    for level in count():
        shard_sizes = aggregate(assignments, ["shard"], "count(*) AS n")
        oversized, metrics = store_lookup_measured(
            shard_sizes.filter(f"n > {level and shard_rows}"), "shard"
        )
        if not metrics["n_rows"]:
            break
        reassigned = _split(
            oversized.attach(assignments), shard_rows, overlap, f"{seed}, {level}"
        )
        candidates = oversized.attach(assignments.drop("rank"), "anti").unionByName(
            reassigned
        )
        ranked = candidates.withColumn("rank", F.row_number().over(similarity_window))
        assignments = materialize(ranked.filter(f"rank <= {overlap}"), "shards")
    return assignments.selectExpr("shard", "node", "vector", "rank = 1 AS is_home")


def _split(df: DataFrame, shard_rows: int, overlap: int, salt: str) -> DataFrame:
    """Split each shard of ``n`` rows by assigning its rows to their nearest centroids' shards."""

    def fit_centroids(sample: pa.Table) -> pa.Table:
        n = sample["n"][0].as_py()
        k = min(ceil(2.5 * overlap * max(n / shard_rows, 1)), MAX_CENTROIDS)
        centroids = _fit_kmeans(to_normalized_matrix(sample.sort_by("draw")), k).ravel()
        bucket_ids = np.arange(ceil(n / SAMPLE_ROWS))
        return pa.table(
            {
                "shard": sample["shard"][:1],
                "lanes": [bucket_ids],
                "centroids": [centroids],
            }
        )

    def assign_child_shards(bucket: pa.Table, centroid_table: pa.Table) -> pa.Table:
        if not len(bucket):
            return bucket.select(["shard", "node", "vector", "cosine"])
        bucket = bucket.sort_by("draw")
        vectors = to_normalized_matrix(bucket)
        cosines = (
            vectors
            @ flatten_list_column(centroid_table, "centroids")
            .to_numpy()
            .reshape(-1, vectors.shape[1])
            .T
        )
        excess_fraction = 1 - shard_rows / bucket["n"][0].as_py()
        row_idx, child_idx = _assign_nearest_centroids(
            cosines, overlap, np.clip(excess_fraction, 0, 0.25)
        )
        shard_ids = mix64(
            bucket["shard"].to_numpy()[row_idx].astype(np.uint64) * GOLDEN_GAMMA
            + mix64(child_idx + 1)
        )
        reassigned = bucket.select(["node", "vector"]).take(row_idx)
        reassigned = reassigned.add_column(0, "shard", [shard_ids.view(np.int64)])
        cosine = np.column_stack([cosines, cosines.max(axis=1)])[row_idx, child_idx]
        return reassigned.append_column("cosine", [cosine])

    hashed = df.withColumn("draw", F.expr(f"xxhash64({salt}, node)"))
    sample = hashed.filter(f"pmod(draw, n) < {SAMPLE_ROWS}").groupBy("shard")
    shard_centroids = sample.applyInArrow(
        fit_centroids, "shard long, lanes array<long>, centroids array<double>"
    )
    replicated_centroids = shard_centroids.selectExpr(
        "shard", "explode(lanes) AS lane", "centroids"
    )
    bucketed = hashed.withColumn("lane", F.expr(f"pmod(draw, ceil(n / {SAMPLE_ROWS}))"))
    cogrouped = bucketed.groupBy("shard", "lane").cogroup(
        replicated_centroids.groupBy("shard", "lane")
    )
    return cogrouped.applyInArrow(
        assign_child_shards, df.select("shard", "node", "vector", "cosine").schema
    )


def _fit_kmeans(vectors: np.ndarray, k: int) -> np.ndarray:
    centroids = vectors[:k].copy()
    for _ in range(_KMEANS_ITERATIONS):
        membership = (vectors @ centroids.T).argmax(axis=1) == np.arange(
            len(centroids)
        )[:, None]
        sums = membership @ vectors
        norms = np.linalg.norm(sums, axis=1, keepdims=True)
        np.divide(sums, norms, out=centroids, where=norms > 0)
    return centroids


def _assign_nearest_centroids(
    cosines: np.ndarray, overlap: int, reject_fraction: float
) -> tuple[np.ndarray, np.ndarray]:
    """Return row and centroid indices that pair each row with up to ``overlap`` nearest centroids.

    Each centroid rejects the farthest ``reject_fraction`` of the rows, and rows rejected by every
    centroid go to an overflow shard. This ensures that an oversized shard shrinks even when its
    vectors are near-duplicates.
    """
    # Jitter breaks ties randomly, so that shards of near-duplicate vectors overlap.
    jittered = cosines + 1e-12 * np.random.default_rng(0).random(cosines.shape)
    jittered[jittered < np.quantile(jittered, reject_fraction, axis=0)] = -np.inf
    nearest = np.argsort(-jittered, axis=1)[:, :overlap]
    is_assigned = np.take_along_axis(jittered, nearest, 1) > -np.inf
    nearest[~is_assigned[:, 0], 0] = cosines.shape[1]
    is_assigned[:, 0] = True
    return np.nonzero(is_assigned)[0], nearest[is_assigned]

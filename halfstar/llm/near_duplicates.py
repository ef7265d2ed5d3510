"""Near-duplicate clustering using BagMinHash LSH and exact weighted Jaccard verification.

1. Sketch every text and deduplicate identical shingle bags (multisets) into a single node.
2. Assign nodes to the same LSH bucket if their signatures match in a band.
3. Verify each bucket's members against its pivot, the most central member. This connects a group
   of near-duplicates with a linear number of comparisons.
4. Treat a bucket that still holds many clusters (e.g. pages generated from one template) as
   oversized. Reassign its members to buckets using an exact prefix filter, then repeat step 3.
5. In buckets that still hold several clusters, compare the members outside the largest cluster
   with the rest, so no candidate that could merge two clusters is skipped. Size and parity-bit
   filters prune most of these pairs before their texts are read.
"""

from __future__ import annotations

from dataclasses import dataclass
from functools import partial

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from halfstar.llm.arrays import to_list_array
from halfstar.llm.bag_minhash import PARITY_BITS, ShingleBags, hash_bands
from halfstar.llm.blocks import flatten_list_column
from halfstar.llm.frames import (
    store_join_keys,
    map_slices,
    null_safe_filter_join,
    sanitize_text,
)
from halfstar.llm.prefixes import prefix_buckets
from halfstar.llm.shingles import SHINGLE_WORDS
from halfstar.llm.tiles import TILE_ROWS, compare_in_tiles
from halfstar.operators.components import label_components, label_components_by_min_node
from halfstar.operators.lookup import prepare_lookup, materialize_lookup
from halfstar.operators.relational import aggregate, union_all
from halfstar.session import freeing_shuffles
from halfstar.sources.scratch import keeps_only_result, materialize

_SKETCH_SCHEMA = "node long, high long, low long, total long, buckets array<long>, parity array<long>"
# ``room`` is an upper bound on the ``total`` of any text the node can match in that bucket.
_BUCKET_MEMBER_COLUMNS = ["bucket", "node", "room"]
_ROUNDING_TOLERANCE = 1e-9


@dataclass(frozen=True)
class SimilarityConfig:
    """Similarity threshold and LSH parameters for near-duplicate detection.

    A pair with similarity ``s`` shares no bucket with probability ``(1 - s ** rows) ** bands``: by
    default 5e-5 at the threshold and 2e-10 at 0.9. ``crowd`` (the limit on probes per bucket before
    prefix filtering applies) and ``tile_rows`` only tune performance.
    """

    threshold: float = 0.8
    shingle_words: int = SHINGLE_WORDS
    bands: int = 25
    rows: int = 5
    crowd: int = 32
    tile_rows: int = TILE_ROWS

    @property
    def slack(self) -> float:
        """Maximum fraction of their combined shingle count by which matching bags can differ."""
        return (1 - self.threshold) / (1 + self.threshold) + _ROUNDING_TOLERANCE


@keeps_only_result
def near_duplicate_classes(
    docs: DataFrame, rule: SimilarityConfig = SimilarityConfig()
) -> DataFrame:
    """Cluster near-duplicates and return ``doc_id, class_id, kept, n_rows`` for each document.

    Two texts match if the weighted Jaccard similarity of their bags of lowercased word shingles
    meets the threshold. Each cluster is a connected component of the match graph. Its ``class_id``
    is its lowest ``doc_id``, and that document is marked ``kept``.

    Texts are never truncated; a text shorter than one shingle only matches the same word sequence.
    Null, empty and blank texts form one cluster. The ``n_rows`` rows that share an id are treated
    as one document, which matches anything that one of their texts matches. Rows with a null id
    are not compared and produce a single kept row with a null ``class_id``. Empty input produces
    empty output, and other columns are ignored.
    """
    texts = docs.select(F.col("doc_id").cast("long").alias("node"), sanitize_text())
    with freeing_shuffles(docs.sparkSession):
        components = label_components_by_min_node(
            _links(texts.filter("node IS NOT NULL"), rule)
        )
    labeled_docs = aggregate(texts, ["node"], "count(*) AS n_rows").join(
        components, "node", "left"
    )
    return labeled_docs.selectExpr(
        "node AS doc_id",
        "nvl(component, node) AS class_id",
        "nvl(component = node, true) AS kept",
        "n_rows",
    )


def drop_near_duplicates(
    docs: DataFrame, rule: SimilarityConfig = SimilarityConfig()
) -> DataFrame:
    """Keep one row per :func:`near_duplicate_classes` cluster, preserving all columns.

    If several rows share the retained id, the one whose text sorts first is kept. Rows with a null
    id are always kept.
    """
    clusters = near_duplicate_classes(docs, rule).filter("doc_id IS NOT NULL")
    excluded_ids = store_join_keys(
        clusters.filter("NOT kept OR n_rows > 1").select("doc_id")
    )
    unique_docs = null_safe_filter_join(docs, [docs["doc_id"]], excluded_ids, "anti")
    repeated_ids = clusters.filter("kept AND n_rows > 1").select("doc_id")
    if repeated_ids.isEmpty():
        return unique_docs
    repeated_rows = null_safe_filter_join(
        docs, [docs["doc_id"]], store_join_keys(repeated_ids), "semi"
    )
    rank = F.row_number().over(
        Window.partitionBy("doc_id").orderBy(F.asc_nulls_last("text"))
    )
    first_rows = repeated_rows.select(
        F.struct("*").alias("row"), rank.alias("rank")
    ).filter("rank = 1")
    return unique_docs.union(first_rows.select("row.*"))


@keeps_only_result
def _links(texts: DataFrame, rule: SimilarityConfig) -> DataFrame:
    """Return edges ``a, b`` whose connected components are the near-duplicate clusters."""
    sketches = materialize(_build_sketches(texts, rule), "sketches")
    first_exprs = (
        f"first({name}) AS {name}" for name in ("total", "buckets", "parity")
    )
    distinct_bags = aggregate(
        sketches, ["high", "low"], "min(node) AS node", "count(*) AS n", *first_exprs
    )
    bags = materialize_lookup(distinct_bags, "high")
    duplicate_bags = bags.with_table(bags.table.filter("n > 1")).select(
        "low AS own_low", "node AS a"
    )
    exact_edges = (
        duplicate_bags.attach(sketches)
        .filter("low = own_low")
        .selectExpr("a", "node AS b")
    )

    members = _bucket_members(bags.table)
    candidate_nodes = store_join_keys(
        members.selectExpr("explode(array(node, pivot)) AS node")
    )
    candidate_texts = texts.join(candidate_nodes, "node", "semi").distinct()
    candidate_stats = bags.table.select("node", "total", "parity").join(
        candidate_nodes, "node", "semi"
    )
    candidates = materialize(candidate_texts.join(candidate_stats, "node"), "suspects")

    labels = label_components(
        _verified(_pivot_pairs(members, candidates, rule), candidates, rule)
    )
    unresolved = _find_unresolved_members(
        members.selectExpr("bucket", "node", "double('inf') AS room"), labels
    )
    oversized_members = unresolved.filter(f"n_probes > {rule.crowd}")
    if not oversized_members.isEmpty():
        prefix_candidates = candidates.join(
            store_join_keys(oversized_members.select("node")), "node", "semi"
        )
        prefix_members = _regrouped(prefix_candidates, labels, rule)
        pairs = _pivot_pairs(prefix_members.filter("is_rival"), candidates, rule)
        labels = label_components(
            _verified(pairs, candidates, rule).union(labels.select("label", "node"))
        )
        regular_members = unresolved.filter(f"n_probes <= {rule.crowd}")
        unresolved = _find_unresolved_members(
            regular_members.select(_BUCKET_MEMBER_COLUMNS).union(
                prefix_members.select(_BUCKET_MEMBER_COLUMNS)
            ),
            labels,
        )
    remaining_edges = _verified(
        _find_remaining_candidates(unresolved, candidates, rule), candidates, rule
    )
    return union_all(
        [exact_edges, labels.selectExpr("label AS a", "node AS b"), remaining_edges]
    )


def _build_sketches(texts: DataFrame, rule: SimilarityConfig) -> DataFrame:
    def matrix_to_list_array(matrix: np.ndarray) -> pa.ListArray:
        return to_list_array(matrix.ravel(), np.full(len(matrix), matrix.shape[1]))

    def sketch_batch(batch: pa.RecordBatch) -> dict:
        bags = ShingleBags.of(batch["text"], rule.shingle_words)
        high, low = bags.fingerprints()
        return {
            "node": batch["node"],
            "high": high,
            "low": low,
            "total": bags.totals,
            "buckets": matrix_to_list_array(
                hash_bands(bags.signatures(rule.bands * rule.rows), rule.bands)
            ),
            "parity": matrix_to_list_array(bags.parities()),
        }

    return map_slices(texts, sketch_batch, _SKETCH_SCHEMA)


@keeps_only_result
def _bucket_members(bags: DataFrame) -> DataFrame:
    """Return ``bucket, node, pivot`` for every non-pivot member of a shared bucket.

    The pivot is the member whose shared buckets have the largest combined size. Among
    near-duplicates this is the original, or the text closest to it, so the other members are more
    similar to it than to each other.
    """
    assignments = bags.selectExpr("node", "explode(buckets) AS bucket")
    shared_buckets = materialize_lookup(
        aggregate(assignments, ["bucket"], "count(*) AS n").filter("n > 1"), "bucket"
    )
    centrality_expr = "sum(n) OVER (PARTITION BY node) AS company"
    members = shared_buckets.attach(assignments).selectExpr(
        "bucket", "node", centrality_expr
    )
    pivots = aggregate(members, ["bucket"], "max(struct(company, node)).node AS pivot")
    return (
        shared_buckets.with_table(pivots)
        .attach(members.drop("company"))
        .filter("node != pivot")
    )


def _join_pair_columns(
    pairs: DataFrame, suspects: DataFrame, *columns: str
) -> DataFrame:
    """Join ``columns`` onto both sides of materialized pairs. Join keys may be heavily skewed."""
    joined = pairs
    for side in "ab":
        side_df = suspects.selectExpr(
            f"node AS {side}", *(f"{c} AS {c}_{side}" for c in columns)
        )
        joined = prepare_lookup(pairs, side_df, side).attach(joined)
    return joined


def _pivot_pairs(
    members: DataFrame, suspects: DataFrame, rule: SimilarityConfig
) -> DataFrame:
    pairs = materialize(
        members.selectExpr("pivot AS a", "node AS b").distinct(), "pairs"
    )
    bit_diffs_expr = "zip_with(parity_a, parity_b, (x, y) -> bit_count(x ^ y))"
    min_distance = F.expr(
        f"greatest(abs(total_a - total_b), reduce({bit_diffs_expr}, 0, (n, m) -> n + m))"
    )
    pairs_with_stats = _join_pair_columns(pairs, suspects, "total", "parity")
    return pairs_with_stats.filter(
        min_distance <= rule.slack * F.expr("total_a + total_b")
    ).select("a", "b")


@keeps_only_result
def _regrouped(
    crowd: DataFrame, labels: DataFrame, rule: SimilarityConfig
) -> DataFrame:
    """Return prefix bucket members that pass the size bounds, with each bucket's ``pivot``.

    The pivot is the member with the largest ``room - total``. ``is_rival`` flags members of other
    clusters whose sizes allow a match with the pivot.
    """
    assignments = _with_labels(
        prefix_buckets(crowd, rule.threshold, rule.shingle_words), labels
    )
    bucket_stats = aggregate(
        assignments,
        ["bucket"],
        "count(*) AS n",
        "min(total) AS least_total",
        "max(room) AS most_room",
        "max(struct(room - total, node, label, total, room)) AS best",
    )
    eligible_buckets = materialize_lookup(
        bucket_stats.filter("n > 1 AND least_total <= most_room"), "bucket"
    )
    return (
        eligible_buckets.attach(assignments)
        .filter("least_total <= room AND total <= most_room")
        .selectExpr(
            *_BUCKET_MEMBER_COLUMNS,
            "best.node AS pivot",
            "label != best.label AND best.total <= room AND total <= best.room AS is_rival",
        )
    )


def _find_remaining_candidates(
    unresolved: DataFrame, suspects: DataFrame, rule: SimilarityConfig
) -> DataFrame:
    """Return pairs from different clusters that share a bucket and pass all filters."""
    members_with_stats = unresolved.join(suspects.drop("text"), "node")
    filter_pairs = partial(_filter_candidate_pairs, rule)
    pairs = compare_in_tiles(
        members_with_stats, "bucket", filter_pairs, "a long, b long", rule.tile_rows
    )
    return pairs.selectExpr("least(a, b) AS a", "greatest(a, b) AS b").distinct()


def _filter_candidate_pairs(
    rule: SimilarityConfig, probes: pa.Table, others: pa.Table
) -> pa.Table:
    """Return the pairs in a tile that pass the size and parity-bit filters."""

    def get_pairwise_arrays(name: str) -> tuple[np.ndarray, np.ndarray]:
        return probes[name].to_numpy()[:, None], others[name].to_numpy()

    (a, b), (label_a, label_b), (total_a, total_b) = map(
        get_pairwise_arrays, ("node", "label", "total")
    )
    (max_total_a, max_total_b), max_distance = get_pairwise_arrays(
        "room"
    ), rule.slack * (total_a + total_b)
    size_mask = (
        (abs(total_a - total_b) <= max_distance)
        & (total_a <= max_total_b)
        & (total_b <= max_total_a)
    )
    dedup_mask = (a < b) | ~others["is_probe"].to_numpy()
    i, j = np.nonzero(dedup_mask & size_mask & (label_a != label_b))
    parities = (
        flatten_list_column(side, "parity").to_numpy() for side in (probes, others)
    )
    hamming_distance = np.zeros(len(i), np.int32)
    for bits_a, bits_b in zip(
        *(parity.reshape(-1, PARITY_BITS // 64).T for parity in parities), strict=True
    ):
        hamming_distance += np.bitwise_count((bits_a[i] ^ bits_b[j]).view(np.uint64))
    parity_mask = hamming_distance <= max_distance[i, j]
    return pa.table({"a": a[i[parity_mask], 0], "b": b[j[parity_mask]]})


def _with_labels(members: DataFrame, labels: DataFrame) -> DataFrame:
    return members.join(labels, "node", "left").withColumn(
        "label", F.nvl("label", "node")
    )


def _find_unresolved_members(members: DataFrame, labels: DataFrame) -> DataFrame:
    """Return members of multi-cluster buckets; those outside the largest cluster are probes."""
    members = _with_labels(members, labels)
    bucket_stats = aggregate(
        aggregate(members, ["bucket", "label"], "count(*) AS n"),
        ["bucket"],
        "sum(n) AS n",
        "sum(n) - max(n) AS n_probes",
        "max_by(label, n) AS largest",
    )
    unresolved = materialize_lookup(
        bucket_stats.filter("n_probes > 0"), "bucket"
    ).attach(members)
    flagged = unresolved.withColumn("is_probe", F.expr("label != largest")).drop(
        "largest"
    )
    return materialize(flagged, "unsettled")


def _verified(
    pairs: DataFrame, suspects: DataFrame, rule: SimilarityConfig
) -> DataFrame:
    """Return the pairs whose exact full-text similarity meets the threshold."""

    def verify_batch(batch: pa.RecordBatch) -> dict:
        bags_a, bags_b = (
            ShingleBags.of(batch[name], rule.shingle_words)
            for name in ("text_a", "text_b")
        )
        matches = batch.filter(bags_a.similarity(bags_b) >= rule.threshold)
        return {"a": matches["a"], "b": matches["b"]}

    pairs_with_texts = _join_pair_columns(materialize(pairs, "pairs"), suspects, "text")
    edges = map_slices(
        pairs_with_texts, verify_batch, "a long, b long", "text_a", "text_b"
    )
    return materialize(edges, "links")

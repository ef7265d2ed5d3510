"""Tests for BagMinHash and near-duplicate clustering against a brute-force all-pairs comparison."""

from collections import Counter
from itertools import combinations

import numpy as np
import pyarrow as pa
import pytest

from halfstar.llm import jobs, near_duplicates, prefixes
from halfstar.llm.bag_minhash import ShingleBags
from halfstar.llm.near_duplicates import (
    SimilarityConfig,
    drop_near_duplicates,
    near_duplicate_classes,
)
from tests.helpers import assert_same_rows, run_sql, to_tuples
from tests.llm.corpus import (
    EDGE_CASE_TEXTS,
    documents,
    replace_random_words,
    make_edge_case_rows,
    generate_text,
    add_conflicting_columns,
)


def bag(text):
    words = (text or "").lower().encode().split()
    return Counter(tuple(words[n : n + 5]) for n in range(max(len(words) - 4, 1)))


def similarity(left, right):
    return (left & right).total() / (left | right).total()


def brute_force_clusters(rows):
    bags = {id_: bag(text) for id_, text in rows}
    clusters = {id_: {id_} for id_, _ in rows}
    for a, b in combinations(bags, 2):
        if b not in clusters[a] and not bags[a].keys().isdisjoint(bags[b]):
            if similarity(bags[a], bags[b]) >= 0.8:
                merged = clusters[a] | clusters[b]
                clusters.update(dict.fromkeys(merged, merged))
    return {id_: min(members) for id_, members in clusters.items()}


def test_exact_similarity_counts_repeated_shingles():
    texts = [text or "" for text in EDGE_CASE_TEXTS] + [
        "word " * 1_000,
        "WORD " * 2_999,
        generate_text(1, 50),
    ]
    pairs = list(combinations(texts, 2))
    left, right = (
        ShingleBags.of(pa.array(side), 5) for side in zip(*pairs, strict=True)
    )
    assert left.similarity(right) == pytest.approx(
        [similarity(bag(a), bag(b)) for a, b in pairs]
    )


@pytest.mark.parametrize("repeats", [(1, 1), (1, 2), (3, 5), (6, 7), (40, 100)])
def test_signature_match_rate_estimates_weighted_jaccard_similarity(repeats):
    lines = [generate_text(seed, 30) + " " for seed in range(300)]
    left = ShingleBags.of(pa.array([line * repeats[0] for line in lines]), 5)
    longer_texts = [
        line * repeats[1] + generate_text(seed, 9)
        for seed, line in enumerate(lines, 1_000)
    ]
    right = ShingleBags.of(pa.array(longer_texts), 5)
    match_rate = np.mean(left.signatures(125) == right.signatures(125))
    assert match_rate == pytest.approx(left.similarity(right).mean(), abs=0.01)


def test_signature_is_independent_of_other_texts_in_batch():
    texts = [
        "short",
        generate_text(1, 30),
        *(generate_text(seed, 3_000) for seed in range(40)),
    ]
    batch_signatures = ShingleBags.of(pa.array(texts), 5).signatures(125)
    for text, signature in zip(texts[:3], batch_signatures, strict=False):
        assert np.array_equal(
            ShingleBags.of(pa.array([text]), 5).signatures(125)[0], signature
        )


def test_clusters_match_brute_force_with_hot_buckets_and_transitive_matches(
    spark, without_broadcasts
):
    passage = generate_text(1, 150)
    base_text = generate_text(2, 200)
    edit_chain = [generate_text(3, 200)]
    for seed in range(12):
        edit_chain.append(replace_random_words(edit_chain[-1], seed, 3))
    overlapping_texts = [
        f"{passage} {generate_text(seed, 12 + seed % 50)}" for seed in range(100, 220)
    ]
    texts = [
        *overlapping_texts,
        *(replace_random_words(text, 7, 1) for text in overlapping_texts[40:50]),
        *(replace_random_words(base_text, seed, 1 + seed % 6) for seed in range(80)),
        *edit_chain,
        *[generate_text(4, 60)] * 150,
        *(generate_text(seed, 80) for seed in range(300, 330)),
    ]
    rows = list(
        zip(
            np.random.default_rng(0).permutation(len(texts)).tolist(),
            texts,
            strict=True,
        )
    )
    clusters_df = near_duplicate_classes(
        documents(spark, rows), SimilarityConfig(crowd=8, tile_rows=16)
    )
    expected = brute_force_clusters(rows)
    assert 100 < len(set(expected.values())) < 200
    assert_same_rows(
        clusters_df,
        [(id_, min_id, id_ == min_id, 1) for id_, min_id in expected.items()],
    )


def test_prefix_filter_prunes_only_texts_with_over_20_percent_unique_shingles(
    spark, monkeypatch
):
    monkeypatch.setattr(prefixes, "_SHINGLES_PER_SHARD", 500)
    # The shared passage has 80 shingles, and text n adds n shingles that are unique to it.
    texts = [
        " ".join([generate_text(1, 84), *(f"own{n}x{m}" for m in range(n))])
        for n in range(40)
    ]
    docs = documents(spark, enumerate(texts))
    hot_bucket_df = docs.selectExpr("doc_id AS node", "text", "80 + doc_id AS total")
    members_df = prefixes.prefix_buckets(hot_bucket_df.repartition(15), 0.8, 5)
    assert members_df.select("bucket").distinct().count() == 1
    assert_same_rows(
        members_df.drop("bucket"), [(n, 80 + n, 100.0 - n) for n in range(21)], 1e-3
    )


def test_every_similar_pair_shares_a_prefix_bucket_and_passes_length_filter(spark):
    line = generate_text(1, 12)
    passage = generate_text(2, 60)
    texts = [
        f"{line} " * (n % 5) + replace_random_words(passage, n % 30, n % 3)
        for n in range(150)
    ]
    hot_bucket_df = documents(spark, enumerate(texts)).selectExpr(
        "doc_id AS node", "text", "100 AS total"
    )
    members_df = prefixes.prefix_buckets(hot_bucket_df.repartition(3), 0.8, 5)
    pairs_df = members_df.alias("a").join(members_df.alias("b"), "bucket")
    candidates_df = pairs_df.filter(
        "a.node < b.node AND a.total <= b.room AND b.total <= a.room"
    )
    bags = list(map(bag, texts))
    similar_pairs = {
        (a, b)
        for a, b in combinations(range(150), 2)
        if similarity(bags[a], bags[b]) >= 0.8
    }
    assert len(similar_pairs) > 500 and similar_pairs <= set(
        to_tuples(candidates_df.select("a.node", "b.node").collect())
    )


@pytest.mark.parametrize("kind", ["own words", "shared fillers", "mostly linked"])
def test_templated_pages_avoid_all_pairs_verification(spark, monkeypatch, kind):
    def make_words(prefix, n):
        return " ".join(f"{prefix}x{position}" for position in range(n))

    def make_text(n):
        return {
            "own words": f"{make_words('t', 404)} {make_words(n, 52)}",
            "shared fillers": f"{make_words(n, 30)} {make_words('t', 404)} {make_words(n + 1, 30)}",
            "mostly linked": f"{make_words('t', 404)} {make_words(n, 40 + n % 25)}",
        }[kind]

    def count_and_verify(pairs_df, *args):
        pair_counts.append(pairs_df.count())
        return original_verify(pairs_df, *args)

    n_texts = 1_500
    original_verify = near_duplicates._verified
    pair_counts = []
    monkeypatch.setattr(near_duplicates, "_verified", count_and_verify)
    clusters_df = near_duplicate_classes(
        documents(spark, [(n, make_text(n)) for n in range(n_texts)])
    )
    n_linked = {"own words": 0, "shared fillers": 25, "mostly linked": 21}[kind]
    expected = [(n, 0 if n % 25 < n_linked else n) for n in range(n_texts)]
    assert_same_rows(clusters_df.select("doc_id", "class_id"), expected)
    assert sum(pair_counts) <= 3 * n_texts


def test_job_matches_brute_force(spark, small):
    expected = brute_force_clusters(
        to_tuples(run_sql(small, "SELECT doc_id, text FROM documents"))
    )
    clusters_df = jobs.near_duplicate_documents(spark, small)
    assert_same_rows(
        clusters_df, [(id_, min_id, id_ == min_id) for id_, min_id in expected.items()]
    )


def test_deduplication_keeps_one_row_per_cluster_on_edge_cases(spark):
    long_near_duplicate = replace_random_words(generate_text(0, 500_000), 1, 99)
    rows = [
        *make_edge_case_rows(),
        (None, "no id"),
        (101, "SAME  id"),
        (102, long_near_duplicate),
    ]
    docs = add_conflicting_columns(documents(spark, rows))
    deduplicated_df = drop_near_duplicates(docs)
    assert deduplicated_df.columns == docs.columns
    expected = [
        rows[0],
        *rows[4:15],
        (100, "same id"),
        (None, "no id"),
        (None, "no id"),
    ]
    assert_same_rows(deduplicated_df.select("doc_id", "text"), expected)


def test_empty_input_returns_no_rows(spark):
    assert to_tuples(drop_near_duplicates(documents(spark, []))) == []

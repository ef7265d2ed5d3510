"""Tests for the manifest and its Merkle multiproofs against a pure-Python reference tree."""

import random
from collections import Counter

import pytest

from halfstar.llm.manifest import ManifestLayout, Manifest, build_manifest
from halfstar.llm.octopus import MerkleTree, parents
from halfstar.operators import lookup
from halfstar.sources.tables import small_table
from tests.helpers import assert_same_rows, to_tuples
from tests.llm.corpus import make_edge_case_rows, add_conflicting_columns
from tests.llm.plain_merkle import (
    digest,
    compute_root_from_proof,
    leaf_of,
    build_merkle_proofs,
    build_merkle_tree,
)

SCHEMA = "doc_id long, source string, lang string, n_chars long, text string"
PROOF_COLUMNS = "doc_id", "leaf", "subroot", "proof", "root"


@pytest.fixture(scope="module")
def rows():
    lang_counts = {"en": 150, None: 17, "": 1, "Z": 2, "é": 8, "～": 9, "🙂": 3}
    regular_rows = [
        (n - 40, "web", lang, n, f"t{n}")
        for lang, size in lang_counts.items()
        for n in range(size)
    ]
    edge_case_rows = [
        (id_, None, "odd", len(text or "") or None, text)
        for id_, text in make_edge_case_rows()
    ]
    return regular_rows + edge_case_rows


@pytest.fixture(scope="module")
def manifest(spark, rows):
    return build_manifest(
        add_conflicting_columns(small_table(spark, rows, SCHEMA)), subtree_levels=2
    )


def test_multiproof_fetches_only_nodes_not_derivable_from_leaves():
    rng = random.Random(0)
    for size in [*range(1, 20), 100, 257]:
        tree, leaves = MerkleTree(5, size), [digest(str(n)) for n in range(size)]
        nodes_by_address, nodes = {}, dict(enumerate(leaves))
        for level in range(tree.height):
            nodes_by_address |= {
                tree.address(level, index): node for index, node in nodes.items()
            }
            nodes = parents(nodes)
        root, proofs = build_merkle_tree(leaves)
        for _ in range(10):
            indices = rng.sample(range(size), rng.randint(1, size))
            siblings = {
                x for n in indices for step in proofs[n] for x in step.values() if x
            }
            path_nodes = {
                compute_root_from_proof(leaves[n], proofs[n][:k])
                for n in indices
                for k in range(tree.height)
            }
            missing = list(tree.missing(indices))
            assert sorted(nodes_by_address[address] for address in missing) == sorted(
                siblings - path_nodes
            )
            fetched = {address: nodes_by_address[address] for address in missing}
            expected = {
                n: [tuple(step.values()) for step in proofs[n]] for n in indices
            }
            assert tree.expand({n: leaves[n] for n in indices}, fetched) == (
                root,
                expected,
            )


def test_consecutive_leaves_fetch_at_most_two_nodes_per_level():
    tree = MerkleTree(0, 10**12)
    assert len(list(tree.missing(range(10**9 + 1, 10**9 + 4_096)))) <= 2 * tree.height


def test_proofs_match_reference_tree_on_edge_cases(manifest, rows):
    expected = [
        (row[0], *proof_fields) for row, *proof_fields in build_merkle_proofs(rows)
    ]
    assert_same_rows(manifest.proofs(partition_rows=7).select(*PROOF_COLUMNS), expected)


def test_saved_manifest_returns_proofs_for_requested_ids(
    spark, manifest, rows, tmp_path
):
    manifest.save(str(tmp_path))
    ids = [None, -40, -40, 3, 77, 100, 999]
    ids_df = small_table(spark, zip(ids), "doc_id long")
    expected = [
        (row[0], *proof_fields)
        for row, *proof_fields in build_merkle_proofs(rows)
        if row[0] in ids
    ]
    assert_same_rows(
        Manifest.load(spark, str(tmp_path)).proofs(ids_df).select(*PROOF_COLUMNS),
        expected,
    )
    with pytest.raises(FileNotFoundError):
        Manifest.load(spark, str(tmp_path / "elsewhere"))


def test_only_unchanged_rows_are_verified(
    spark, manifest, rows, without_broadcasts, monkeypatch
):
    monkeypatch.setattr(lookup, "HOT_KEY_ROWS", 3)
    valid_rows = [rows[0], rows[200], rows[-1], rows[-2], rows[-3], rows[-3]]
    # Deliberately tampered rows: an emptied field, a shifted field boundary, and a hot key.
    tampered_rows = [(60, "web", "en", 100, ""), (61, "webe", "n", 101, "t101")]
    tampered_rows += [(None, None, "odd", n, "no id") for n in range(10, 30)]
    input_df = add_conflicting_columns(
        small_table(spark, [*valid_rows, *tampered_rows, (999, *rows[0][1:])], SCHEMA)
    )
    proofs_by_id = {row[0]: proof for row, _, _, proof, _ in build_merkle_proofs(rows)}
    expected = [
        *(
            (row[0], manifest.root, True, valid_rows.count(row))
            for row in set(valid_rows)
        ),
        *(
            (
                row[0],
                compute_root_from_proof(leaf_of(row), proofs_by_id[row[0]]),
                False,
                1,
            )
            for row in tampered_rows
        ),
        (999, None, False, 1),
    ]
    result_df = manifest.verify(input_df, partition_rows=4)
    assert_same_rows(
        result_df.select("doc_id", "folded_root", "verified", "n_rows"), expected
    )


def test_deleted_and_modified_rows_are_reported_missing(spark, manifest, rows):
    # A deliberately corrupted copy: one row modified, one duplicated, and the last three deleted.
    corrupted_rows = [(*rows[0][:-1], None), rows[1], *rows[1:-3]]
    for input_rows, n_missing in (rows, 0), (corrupted_rows, 4), ([], len(rows)):
        missing_counts = Counter(rows) - Counter(input_rows)
        assert missing_counts.total() == n_missing
        missing_df = manifest.missing(
            add_conflicting_columns(small_table(spark, input_rows, SCHEMA))
        )
        assert_same_rows(
            missing_df, [(row[0], leaf_of(row), n) for row, n in missing_counts.items()]
        )


def test_single_row_root_equals_leaf_hash_with_custom_layout(spark):
    df = small_table(spark, [(1, 7, None)], "key int, shard int, body string")
    manifest = build_manifest(df, ManifestLayout("key", "shard", ("key", "body")))
    assert manifest.root == digest("1:1-")
    assert to_tuples(manifest.verify(df).select("key", "proof", "verified")) == [
        (1, [], True)
    ]


def test_empty_tables(spark, manifest, rows):
    empty_df = small_table(spark, [], SCHEMA)
    assert to_tuples(manifest.verify(empty_df)) == []
    empty_manifest = build_manifest(empty_df)
    assert empty_manifest.root is None
    result_df = empty_manifest.verify(small_table(spark, rows[:1], SCHEMA))
    assert to_tuples(result_df.select("doc_id", "verified")) == [(-40, False)]

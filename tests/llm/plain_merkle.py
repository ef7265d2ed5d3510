"""Pure-Python reference implementation for testing the distributed Merkle trees."""

from hashlib import sha256
from itertools import batched, groupby


def digest(*texts):
    return sha256("".join(texts).encode()).hexdigest()


def leaf_of(row):
    return digest(*("-" if x is None else f"{len(str(x).encode())}:{x}" for x in row))


def compute_root_from_proof(node_hash, proof):
    for step in proof:
        node_hash = digest(step["before"], node_hash, step["after"])
    return node_hash


def build_merkle_tree(nodes):
    """Return the root hash and an inclusion proof for each leaf."""
    proofs, level = [[] for _ in nodes], 0
    while len(nodes) > 1:
        pairs = list(batched(nodes, 2))
        for leaf_index, proof in enumerate(proofs):
            pair_index, offset = divmod(leaf_index >> level, 2)
            left_sibling = "".join(pairs[pair_index][:offset])
            right_sibling = "".join(pairs[pair_index][offset + 1 :])
            proof.append({"before": left_sibling, "after": right_sibling})
        nodes, level = [digest(*pair) for pair in pairs], level + 1
    return nodes[0], proofs


def build_merkle_proofs(rows):
    """Return ``(row, leaf, subroot, proof, root)`` per ``(doc_id, source, lang, n_chars, text)`` row."""

    def sort_key(row):
        doc_id, lang = row[0], row[2]
        return (
            lang is not None,
            (lang or "").encode(),
            doc_id is not None,
            doc_id,
            leaf_of(row),
        )

    lang_groups = [
        list(group)
        for _, group in groupby(sorted(rows, key=sort_key), lambda row: row[2])
    ]
    subtrees = [build_merkle_tree(list(map(leaf_of, group))) for group in lang_groups]
    root, subroot_proofs = build_merkle_tree([subroot for subroot, _ in subtrees])
    return [
        (row, leaf_of(row), subroot, leaf_proof + subroot_proof, root)
        for group, (subroot, leaf_proofs), subroot_proof in zip(
            lang_groups, subtrees, subroot_proofs, strict=True
        )
        for row, leaf_proof in zip(group, leaf_proofs, strict=True)
    ]

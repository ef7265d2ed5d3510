"""Merkle tree and multiproof operations that run within a single task.

Authentication paths of different leaves overlap, so a node on one path need not be fetched for
another. The Octopus algorithm (Aumasson and Endignoux, 2018) finds the minimal set of nodes to
fetch: at each level, the siblings of known nodes that are not already known.
"""

from __future__ import annotations

from collections.abc import Iterable, Iterator, Mapping
from hashlib import sha256
from typing import NamedTuple

# Upper bound on the number of levels, so a node's level fits in the low bits of its address.
MAX_LEVELS = 64

# A node's (left, right) sibling hashes; an absent sibling is the empty string.
ProofStep = tuple[str, str]


class MerkleTree(NamedTuple):
    """A Merkle tree over ``size`` consecutive leaves, starting at leaf number ``first``."""

    first: int
    size: int

    @property
    def height(self) -> int:
        """The level of the root. In a single-leaf tree, the leaf is the root."""
        return (self.size - 1).bit_length()

    def address(self, level: int, index: int) -> int:
        """Return a node id that is unique across trees, encoding its first leaf and its level."""
        return (self.first + (index << level)) * MAX_LEVELS + level

    def missing(self, positions: Iterable[int]) -> Iterator[int]:
        """Yield addresses of the nodes needed to compute the root from leaves at ``positions``."""
        known = set(positions)
        for level in range(self.height):
            yield from (
                self.address(level, index) for index in self._lacking(level, known)
            )
            known = {index >> 1 for index in known}

    def expand(
        self, leaves: Mapping[int, str], fetched_nodes: Mapping[int, str]
    ) -> tuple[str, dict[int, list[ProofStep]]]:
        """Compute the root hash and an inclusion proof for each of ``leaves``.

        ``leaves`` is keyed by position; ``fetched_nodes`` by the addresses from :meth:`missing`.
        """
        known, steps_by_level = dict(leaves), []
        for level in range(self.height):
            missing_siblings = self._lacking(level, known)
            nodes = known | {
                index: fetched_nodes[self.address(level, index)]
                for index in missing_siblings
            }
            steps_by_level.append(
                {
                    index: _make_proof_step(index, nodes.get(index ^ 1, ""))
                    for index in known
                }
            )
            known = parents(nodes)
        proofs = {
            index: [steps[index >> level] for level, steps in enumerate(steps_by_level)]
            for index in leaves
        }
        return known[0], proofs

    def _lacking(self, level: int, known: Iterable[int]) -> set[int]:
        return {
            index ^ 1 for index in known if (index ^ 1) << level < self.size
        }.difference(known)


def parents(nodes: Mapping[int, str]) -> dict[int, str]:
    """Compute the parent hashes of ``nodes``, which must include each node's sibling.

    A trailing node with no sibling is hashed on its own.
    """
    return {
        index >> 1: sha256((digest + nodes.get(index + 1, "")).encode()).hexdigest()
        for index, digest in nodes.items()
        if not index & 1
    }


def _make_proof_step(index: int, sibling: str) -> ProofStep:
    return (sibling, "") if index & 1 else ("", sibling)

"""Merkle manifests: a root digest that commits to a dataset, plus an inclusion proof per row.

Each row is a leaf. The leaves of a section (e.g. a language) form a binary tree ordered by id, and
the section roots (subroots) form a top-level tree. Every digest is the SHA-256 of its concatenated
inputs, encoded as lowercase hex.

Proofs are generated in bounded-size partitions. Each partition determines the minimal set of stored
nodes it needs, fetches them with a single join, recomputes the nodes its leaves share, and emits a
proof per row. A partition of consecutive leaves therefore fetches at most two nodes per level,
regardless of its size.
"""

from __future__ import annotations

from collections import defaultdict
from collections.abc import Callable
from dataclasses import astuple, dataclass
from functools import partial

import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from halfstar.llm.octopus import MAX_LEVELS, MerkleTree, parents
from halfstar.operators.lookup import join_null_safe, prepare_lookup
from halfstar.operators.ordering import with_sorted_row_number
from halfstar.operators.relational import aggregate, union_all
from halfstar.sources.scratch import materialize, materialize_measured
from halfstar.sources.tables import (
    read_committed_table,
    small_table,
    write_table,
    write_tables,
)

# Height of the subtrees hashed by a task, and number of rows per proof partition.
SUBTREE_LEVELS = 12
PARTITION_ROWS = 4096

_TABLE_NAMES = ("sections", "leaves", "nodes")
_PROOF_STEPS_TYPE = pa.list_(pa.struct({"before": pa.string(), "after": pa.string()}))
_PROOF_SCHEMA = """id long, leaf string, claimed string, n_rows long, subroot string,
    proof array<struct<before: string, after: string>>"""
_SUMMARY_SCHEMA = """root string, n_leaves long, n_sections long,
    id string, section string, fields array<string>"""


@dataclass(frozen=True)
class ManifestLayout:
    """Names of the integer id column, the section column and the columns hashed into each leaf."""

    id: str = "doc_id"
    section: str = "lang"
    fields: tuple[str, ...] = ("doc_id", "source", "lang", "n_chars", "text")

    def leaf(self) -> Column:
        """Hash the fields, encoding each as ``<byte length>:<text>``, or ``-`` if null."""
        parts = []
        for value in (F.col(name).cast("string") for name in self.fields):
            length_prefix = F.concat(F.octet_length(value).cast("string"), F.lit(":"))
            parts += F.coalesce(length_prefix, F.lit("-")), value
        return F.sha2(F.concat_ws("", *parts), 256)


@dataclass(frozen=True)
class Manifest:
    """The Merkle trees of a dataset, without row contents. ``root`` is None for an empty dataset.

    ``leaves`` holds each row's ``id``, ``leaf`` digest and global index (``number``), along with
    its section's index (``place``), first leaf index (``first``) and ``size``. ``nodes`` maps each
    node ``address`` in every tree to its ``digest``.
    """

    root: str | None
    n_leaves: int
    n_sections: int
    layout: ManifestLayout
    sections: DataFrame
    leaves: DataFrame
    nodes: DataFrame

    def proofs(
        self, ids: DataFrame | None = None, partition_rows: int = PARTITION_ROWS
    ) -> DataFrame:
        """Generate inclusion proofs for all rows, or only for those in ``ids``.

        The result has the id, ``leaf``, ``subroot``, ``proof`` and ``root`` columns. A proof lists
        the siblings ``before`` and ``after`` the path at each level, from which
        :func:`compute_root_from_proof` recomputes the root. Duplicate rows get separate proofs.
        """
        target_leaves = self.leaves.selectExpr("*", "leaf AS claimed", "1L AS n_rows")
        if ids is not None:
            target_leaves = join_null_safe(
                target_leaves, ids.select(self._id()).distinct(), ["id"], "semi"
            )
        return self._named(self._prove(target_leaves, partition_rows)).drop(
            "claimed", "n_rows"
        )

    def verify(self, df: DataFrame, partition_rows: int = PARTITION_ROWS) -> DataFrame:
        """Verify rows against the manifest, adding result columns to those of :meth:`proofs`.

        Each row uses the proof of the first leaf with the same digest, falling back to the first
        leaf with the same id (null-safe). ``folded_root`` is the root recomputed from the input row
        and that proof, and ``verified`` is true if it equals the manifest root. A row with an
        unknown id has no proof and fails verification. Duplicates collapse into one result, counted
        in ``n_rows``. Empty input produces empty output, and columns not in the layout are ignored.
        """
        keys = self._id(), self.layout.leaf().alias("claimed")
        claims = materialize(aggregate(df, keys, "count(*) AS n_rows"), "claims")
        first_leaf_expr = "min(struct(number, leaf, place, first, size)) AS entry"
        leaves_by_digest = aggregate(
            self.leaves, [F.col("leaf").alias("claimed")], first_leaf_expr
        )
        joined = materialize(claims.join(leaves_by_digest, "claimed", "left"), "claims")
        unmatched = joined.filter("entry IS NULL").drop("entry")
        id_lookup = prepare_lookup(
            unmatched,
            aggregate(self.leaves, ["id"], first_leaf_expr),
            "id",
            null_safe=True,
        )
        entries = joined.filter("entry IS NOT NULL").unionByName(
            id_lookup.attach(unmatched)
        )
        proofs_df = self._prove(
            entries.select("id", "claimed", "n_rows", "entry.*"), partition_rows
        )
        all_claims = proofs_df.unionByName(
            id_lookup.attach(unmatched, "anti"), allowMissingColumns=True
        )
        recomputed = self._named(all_claims).withColumn(
            "folded_root", fold("claimed", "proof")
        )
        return recomputed.selectExpr(
            "*", "nvl(folded_root = root, false) AS verified"
        ).drop("claimed")

    def missing(self, df: DataFrame) -> DataFrame:
        """Return the id, ``leaf`` and ``n_missing`` count of manifest rows missing from ``df``.

        Inclusion proofs establish membership but cannot detect deletions. Modified rows also count
        as missing, and ids are compared null-safely. Extra rows and columns are ignored. If ``df``
        is empty, every row is reported as missing.
        """
        actual = df.select(self._id(), self.layout.leaf(), F.lit(-1))
        signed_counts = self.leaves.selectExpr("id", "leaf", "1 AS n").union(actual)
        missing_df = aggregate(
            signed_counts, ["id", "leaf"], "sum(n) AS n_missing"
        ).filter("n_missing > 0")
        return missing_df.withColumnRenamed("id", self.layout.id)

    def save(self, folder: str) -> None:
        """Write the manifest as new Parquet tables, with the summary last as a commit marker."""
        write_tables(folder, **{name: getattr(self, name) for name in _TABLE_NAMES})
        summary = (self.root, self.n_leaves, self.n_sections, *astuple(self.layout))
        spark = self.leaves.sparkSession
        write_table(small_table(spark, [summary], _SUMMARY_SCHEMA), f"{folder}/summary")

    @classmethod
    def load(cls, spark: SparkSession, folder: str) -> Manifest:
        """Load a manifest committed by :meth:`save`."""
        summary = read_committed_table(
            spark, f"{folder}/summary", _SUMMARY_SCHEMA
        ).first()
        layout = ManifestLayout(summary.id, summary.section, tuple(summary.fields))
        tables = (spark.read.parquet(f"{folder}/{name}") for name in _TABLE_NAMES)
        return cls(summary.root, summary.n_leaves, summary.n_sections, layout, *tables)

    def _id(self) -> Column:
        return F.col(self.layout.id).cast("long").alias("id")

    def _named(self, proofs_df: DataFrame) -> DataFrame:
        with_root = proofs_df.withColumn("root", F.lit(self.root).cast("string"))
        return with_root.withColumnRenamed("id", self.layout.id)

    def _prove(self, target_leaves: DataFrame, partition_rows: int) -> DataFrame:
        top_tree = MerkleTree(self.n_leaves, self.n_sections)
        partition_id = F.expr(f"(serial - 1) div {partition_rows}")
        partitioned = with_sorted_row_number(
            target_leaves, ["number"], "serial"
        ).withColumn("part", partition_id)
        positions = partitioned.selectExpr(
            "part AS asker", "number", "place", "first", "size"
        )
        requests = positions.groupBy("asker").applyInArrow(
            _make_request_builder(top_tree), "asker long, address long"
        )
        requests = materialize(requests, "addresses")
        fetched_nodes = prepare_lookup(requests, self.nodes, "address").attach(requests)
        cogrouped = partitioned.groupBy("part").cogroup(fetched_nodes.groupBy("asker"))
        return cogrouped.applyInArrow(_make_proof_expander(top_tree), _PROOF_SCHEMA)


def build_manifest(
    df: DataFrame,
    layout: ManifestLayout = ManifestLayout(),
    subtree_levels: int = SUBTREE_LEVELS,
) -> Manifest:
    """Hash each row once and build the Merkle trees. Only ids, sections and digests are shuffled.

    Sections are sorted by value and leaves by id, both nulls first, with the digest as tiebreaker.
    Duplicate rows each get their own leaf. Null and empty fields hash differently, and text is
    never truncated. Empty input produces a manifest with no root. Columns not in the layout are
    ignored.
    """
    id_col = F.col(layout.id).cast("long").alias("id")
    hashed = df.select(
        F.col(layout.section).alias("section"), id_col, layout.leaf().alias("leaf")
    )
    hashed, leaf_stats = materialize_measured(hashed, "leaves", n_leaves="count(*)")
    ordered = with_sorted_row_number(hashed, hashed.columns, "number")
    ordered = ordered.withColumn("number", F.col("number") - 1)

    extents = aggregate(
        ordered, ["section"], "min(number) AS first", "count(*) AS size"
    )
    extents, section_stats = materialize_measured(
        extents, "sections", n="count(*)", largest="max(size)"
    )
    sections = with_sorted_row_number(
        extents, ["first"], "place", at_most=section_stats["n"]
    )
    sections = materialize(sections.withColumn("place", F.col("place") - 1), "sections")
    joined = prepare_lookup(ordered, sections, "section", null_safe=True).attach(
        ordered
    )
    leaves = joined.drop("section")
    top_tree = MerkleTree(leaf_stats["n_leaves"], section_stats["n"])

    build_nodes = partial(_build_tree_nodes, subtree_levels=subtree_levels)
    section_nodes = build_nodes(
        leaves.selectExpr("first", "size", "number - first", "leaf"),
        section_stats["largest"],
    )
    subroots = section_nodes.filter("is_root").selectExpr("first", "digest AS subroot")
    sections = materialize(sections.join(subroots, "first"), "sections")
    top_nodes = build_nodes(
        sections.selectExpr(
            f"{top_tree.first}L", f"{top_tree.size}L", "place", "subroot"
        ),
        top_tree.size,
    )
    (root,) = top_nodes.filter("is_root").selectExpr("max(digest)").first()
    nodes = section_nodes.union(top_nodes).select("address", "digest")
    return Manifest(
        root, top_tree.first, top_tree.size, layout, sections, leaves, nodes
    )


def fold(leaf_col: str, proof_col: str) -> Column:
    """Recompute the Merkle root from a leaf digest column and its inclusion proof column."""
    merge_expr = "(digest, step) -> sha2(concat(step.before, digest, step.after), 256)"
    return F.expr(f"aggregate({proof_col}, {leaf_col}, {merge_expr})")


def proof_digest(proof_col: str = "proof") -> Column:
    """Hash the concatenated sibling digests of a proof, in leaf-to-root order."""
    return F.expr(
        f"sha2(array_join(transform({proof_col}, s -> s.before || s.after), ''), 256)"
    )


def _build_tree_nodes(
    leaves: DataFrame, largest: int | None, subtree_levels: int
) -> DataFrame:
    """Build all tree nodes from leaves with the positional columns ``first, size, index, digest``."""

    def hash_subtree(children: pa.Table) -> pa.Table:
        first, size, base_level = (
            children[name][0].as_py() for name in ("first", "size", "level")
        )
        nodes, rows = _index_digests(children, "index"), []
        for level in range(
            base_level + 1,
            min(base_level + subtree_levels, MerkleTree(first, size).height) + 1,
        ):
            nodes = parents(nodes)
            rows += (
                (first, size, index, digest, level) for index, digest in nodes.items()
            )
        return pa.table(list(map(list, zip(*rows, strict=True))), names=columns)

    tiers = [
        leaves.toDF("first", "size", "index", "digest").selectExpr("*", "0L AS level")
    ]
    columns = tiers[0].columns
    for level in range(0, MerkleTree(0, largest or 1).height, subtree_levels):
        frontier = tiers[-1].filter(f"level = {level} AND size > {1 << level}L")
        subtrees = frontier.selectExpr("*", f"index >> {subtree_levels} AS subtree")
        hashed = subtrees.groupBy("first", "subtree").applyInArrow(
            hash_subtree, tiers[0].schema
        )
        tiers.append(materialize(hashed, "nodes"))
    address_expr = f"(first + (index << int(level))) * {MAX_LEVELS} + level AS address"
    return union_all(tiers).selectExpr(
        "*", address_expr, "size <= 1L << int(level) AS is_root"
    )


def _index_digests(nodes: pa.Table, key_col: str) -> dict[int, str]:
    return dict(
        zip(nodes[key_col].to_pylist(), nodes["digest"].to_pylist(), strict=True)
    )


def _group_by_section(
    partition: pa.Table, values: list
) -> dict[tuple[int, MerkleTree], dict[int, str]]:
    """Group a partition's per-row values as ``{(section index, tree): {leaf position: value}}``."""
    sections = defaultdict(dict)
    columns = (
        partition[name].to_pylist() for name in ("place", "first", "size", "number")
    )
    for section_idx, first, size, leaf_idx, value in zip(*columns, values, strict=True):
        sections[section_idx, MerkleTree(first, size)][leaf_idx - first] = value
    return sections


def _make_request_builder(top_tree: MerkleTree) -> Callable[[pa.Table], pa.Table]:
    def build_requests(partition: pa.Table) -> pa.Table:
        sections = _group_by_section(partition, [None] * len(partition))
        addresses = [
            address
            for (_, tree), positions in sections.items()
            for address in tree.missing(positions)
        ]
        addresses += top_tree.missing(section_idx for section_idx, _ in sections)
        partition_ids = pa.repeat(partition["asker"][0], len(addresses))
        return pa.table(
            {"asker": partition_ids, "address": pa.array(addresses, pa.int64())}
        )

    return build_requests


def _make_proof_expander(
    top_tree: MerkleTree,
) -> Callable[[pa.Table, pa.Table], pa.Table]:
    def expand_proofs(partition: pa.Table, nodes: pa.Table) -> pa.Table:
        fetched_nodes, subroots, section_proofs = (
            _index_digests(nodes, "address"),
            {},
            {},
        )
        for (section_idx, tree), leaves in _group_by_section(
            partition, partition["leaf"].to_pylist()
        ).items():
            subroots[section_idx], proofs = tree.expand(leaves, fetched_nodes)
            section_proofs |= {
                tree.first + position: proof for position, proof in proofs.items()
            }
        _, top_proofs = top_tree.expand(subroots, fetched_nodes)
        rows = list(
            zip(
                partition["place"].to_pylist(),
                partition["number"].to_pylist(),
                strict=True,
            )
        )
        result = partition.select(["id", "leaf", "claimed", "n_rows"])
        result = result.append_column(
            "subroot", [[subroots[section_idx] for section_idx, _ in rows]]
        )
        full_proofs = [
            section_proofs[leaf_idx] + top_proofs[section_idx]
            for section_idx, leaf_idx in rows
        ]
        return result.append_column("proof", pa.array(full_proofs, _PROOF_STEPS_TYPE))

    return expand_proofs

"""Prefix filtering for bags of shingles (Xiao et al., 2008), with no false negatives.

Texts that share a long passage collide in many MinHash bands even if they are not near-duplicates.
This filter orders shingles by ascending document frequency. At threshold ``t``, two matching texts
overlap in at least ``t / (1 + t)`` of their combined shingle count, and all of that overlap lies at
or after their first common shingle. That shingle must therefore be in a prefix of both texts,
while boilerplate common to all texts sorts too late to matter.

Shingles that occur in the same set of texts get the same rank and share one bucket. Ranks are
pre-aggregated per block before the shuffle, so a shingle found in every text costs only one entry
per block.
"""

from __future__ import annotations

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from halfstar.llm.arrays import to_list_array, mix64
from halfstar.llm.bag_minhash import ShingleBags
from halfstar.llm.blocks import (
    Block,
    flatten_list_column,
    join_replies,
    map_blocks,
    build_replies,
    store_large_rows,
)
from halfstar.llm.frames import map_slices
from halfstar.llm.shingles import HASH_BITS
from halfstar.sources.scratch import keeps_only_result

# Each text containing a shingle adds this, plus a smaller hash of its node id, to the shingle rank.
_HOLDER = 1 << 32
_SHINGLES_PER_SHARD = 250_000
_ROUNDING_TOLERANCE = 1e-6


@keeps_only_result
def prefix_buckets(texts: DataFrame, threshold: float, width: int) -> DataFrame:
    """Assign texts to prefix buckets, returning ``bucket, node, total, room``.

    ``texts`` must be materialized, with ``node``, ``text`` and an approximate shingle count
    ``total``. Any two matching texts share a bucket in which each one's ``total`` is at most the
    other's ``room``.
    """
    n_shards = (
        texts.selectExpr("nvl(sum(total), 0)").first()[0] // _SHINGLES_PER_SHARD + 1
    )

    def pack_batch(batch: pa.RecordBatch) -> dict:
        return {
            name: to_list_array(batch[name], [len(batch)]) for name in ("node", "text")
        }

    def build_requests(block: Block) -> dict:
        bags = ShingleBags.of(block.values("text"), width)
        shingles, codes = np.unique_inverse(bags.shingles.view(np.int64))
        ranks = np.zeros(len(shingles), np.int64)
        rank_increments = _HOLDER + (mix64(block.values("node").to_numpy()) >> 33).view(
            np.int64
        )
        np.add.at(ranks, codes, rank_increments[bags.owners])
        shards = shingles // ((1 << HASH_BITS) // n_shards + 1)
        return block.scatter(shards, shingles=shingles, ranks=ranks)

    def sum_ranks(requests: pa.Table) -> pa.Table:
        codes = (
            flatten_list_column(requests, "shingles")
            .dictionary_encode()
            .indices.to_numpy()
        )
        ranks = np.zeros(len(codes), np.int64)
        np.add.at(ranks, codes, flatten_list_column(requests, "ranks").to_numpy())
        return build_replies(requests, "shingles", ranks=ranks[codes])

    def select_prefixes(block: Block, replies: pa.Table) -> pa.Table:
        bags = ShingleBags.of(block.values("text"), width)
        ranks = flatten_list_column(replies, "ranks").to_numpy()[
            np.unique_inverse(bags.shingles)[1]
        ]
        order = np.lexsort((ranks, bags.owners))
        text_indices = bags.owners
        ranks = ranks[order]
        weights = bags.weights[order]
        totals = bags.totals[text_indices]
        suffix_weights = bags.totals.cumsum()[text_indices] - weights.cumsum() + weights
        max_match_totals = (
            suffix_weights * (1 + threshold) / threshold - totals + _ROUNDING_TOLERANCE
        )
        is_first = (np.diff(text_indices, prepend=-1) != 0) | (
            ranks != np.roll(ranks, 1)
        )
        prefix_indices = np.flatnonzero(
            is_first
            & (ranks // _HOLDER != 1)
            & (max_match_totals >= threshold * totals)
        )
        nodes = block.values("node").take(text_indices[prefix_indices])
        return pa.table(
            {
                "bucket": ranks[prefix_indices],
                "node": nodes,
                "total": totals[prefix_indices],
                "room": max_match_totals[prefix_indices],
            }
        )

    packed = map_slices(
        texts.select("node", "text"), pack_batch, "node array<long>, text array<string>"
    )
    blocks = store_large_rows(
        packed.withColumn("block", F.monotonically_increasing_id()), "block"
    )
    routing_schema = "block long, shard int"
    requests = map_blocks(
        blocks,
        build_requests,
        f"{routing_schema}, shingles array<long>, ranks array<long>",
    )
    replies = requests.groupBy("shard").applyInArrow(
        sum_ranks, f"{routing_schema}, ranks array<long>"
    )
    return join_replies(
        blocks,
        replies,
        select_prefixes,
        "bucket long, node long, total long, room double",
    )

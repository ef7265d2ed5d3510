"""Jaccard similarity join that finds pairs of users who rated largely the same movies.

MinHash LSH generates candidate pairs, which are then verified exactly, so there are no false
positives and false negatives are rare. Three optimizations keep the cost proportional to the input
and output size:

- Users with identical movie sets are deduplicated before the search, keeping the lowest id.
- Hot buckets caused by popular movies are split by prefix filtering on their users' rarest movies,
  which loses no qualifying pair.
- Two users in a bucket become a candidate only if their 1-bit MinHash signatures also mostly match.
"""

from __future__ import annotations

import math
import random
from dataclasses import dataclass
from itertools import batched
from statistics import NormalDist

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from halfstar.defaults import SEED
from halfstar.functions.numbers import sql_double
from halfstar.operators.lookup import (
    LookupTable,
    prepare_lookup,
    materialize_lookup,
    store_lookup_measured,
)
from halfstar.operators.relational import USER_MOVIE_KEY, aggregate, filter_rated
from halfstar.operators.tiling import spread, tiled_self_join
from halfstar.sources.scratch import keeps_only_result, materialize

# A bucket with more users than this is hot. Also the number of users per side of a self-join tile.
TILE_USERS = 100
# MinHash values computed per aggregation; more would be too wide for code generation.
HASHES_PER_BLOCK = 48
# Two movie sets are intersected in chunks of about this many movies.
PIECE_MOVIES = 4_096
# Movies of similar popularity are hashed into this many frequency bins (the ``grade`` column).
GRADES_PER_STEP = 256


@dataclass(frozen=True)
class _LshBanding:
    """LSH parameters: ``blocks`` blocks of ``bands`` bands, with ``width`` hashes per band."""

    width: int
    bands: int
    blocks: int
    max_differing_bits: int

    @classmethod
    def choose(cls, threshold: float, miss_rate: float) -> _LshBanding:
        """Derive parameters that allocate 90% of the miss rate to banding, 10% to the bit filter.

        The band width is set so that a pair at the threshold collides in about one band in eight.
        The parameters are data-independent, so hashes per rating do not grow with the user count.
        """
        width = min(max(round(math.log(1 / 8, threshold)), 1), HASHES_PER_BLOCK)
        bands = HASHES_PER_BLOCK // width
        blocks = math.ceil(
            math.log(0.9 * miss_rate) / math.log1p(-(threshold**width)) / bands
        )
        n_bits = blocks * bands * width
        p_mismatch = (1 - threshold) / 2
        hamming_distribution = NormalDist(
            n_bits * p_mismatch, math.sqrt(n_bits * p_mismatch * (1 - p_mismatch))
        )
        return cls(
            width,
            bands,
            blocks,
            math.ceil(hamming_distribution.inv_cdf(1 - 0.1 * miss_rate)),
        )


@keeps_only_result
def similar_users(
    ratings: DataFrame,
    min_movies: int = 20,
    threshold: float = 0.5,
    miss_rate: float = 0.01,
    seed: int = SEED,
) -> DataFrame:
    """Find pairs of users whose Jaccard similarity is at least ``threshold``.

    Only users who rated at least ``min_movies`` movies are considered. ``miss_rate`` bounds the
    false negative probability for a pair exactly at the threshold; the probability falls steeply
    for more similar pairs.
    """
    if not (0 < threshold < 1 and 0 < miss_rate < 1):
        raise ValueError("threshold and miss_rate must lie between 0 and 1")
    interactions = materialize(
        filter_rated(ratings).select(USER_MOVIE_KEY).distinct(), "links"
    )
    fingerprint_expr = (
        "struct(bit_xor(xxhash64(1, movie_id)), bit_xor(xxhash64(2, movie_id)))"
    )
    user_fingerprints = aggregate(
        interactions, ["user_id"], "count(*) AS n", f"{fingerprint_expr} AS fingerprint"
    )
    users = materialize_lookup(
        user_fingerprints.filter(f"n >= {min_movies}"), "user_id"
    )
    dedup_keys = ["fingerprint", "n"]
    user_groups = aggregate(
        users.table, dedup_keys, "min(user_id) AS lead", "count(*) AS copies"
    )
    group_members = materialize(
        users.table.join(user_groups, dedup_keys).drop("fingerprint"), "sets"
    )
    canonical_interactions = (
        users.with_table(group_members.filter("user_id = lead"))
        .select("n")
        .attach(interactions)
    )

    banding = _LshBanding.choose(threshold, miss_rate)
    signatures = _compute_minhash_signatures(
        users.lay_out(canonical_interactions), banding, seed
    )
    shared_buckets = _find_shared_buckets(
        signatures, canonical_interactions, users, threshold
    )
    candidates = _generate_candidate_pairs(
        shared_buckets.join(signatures.drop("buckets"), "user_id"), banding, threshold
    )
    return _expand_duplicate_accounts(
        _verify_candidate_pairs(candidates, interactions, users, threshold),
        group_members,
    )


def _compute_minhash_signatures(
    interactions: DataFrame, banding: _LshBanding, seed: int
) -> DataFrame:
    """Return each user's movie count ``n``, LSH ``buckets`` and 1-bit MinHash signature ``bits``.

    ``min`` supports partial aggregation, so no user's movie set is collected. Each hash is a random
    multiply-add of a 31-bit movie token, which cannot overflow.
    """
    rng = random.Random(seed)
    minhash_exprs = [
        f"min((token * {rng.getrandbits(31) | 1} + {rng.getrandbits(31)}) & {2**31 - 1})"
        for _ in range(banding.bands * banding.width)
    ]
    bucket_exprs = (
        f"xxhash64(block, {', '.join(band)})"
        for band in batched(minhash_exprs, banding.width)
    )
    bit_exprs = (
        f"shiftleft({minhash} & 1, {i})" for i, minhash in enumerate(minhash_exprs)
    )
    tokens = interactions.selectExpr(
        "*", f"explode(sequence(1, {banding.blocks})) AS block"
    ).selectExpr(
        "*", f"shiftrightunsigned(xxhash64({seed}, block, movie_id), 33) AS token"
    )
    block_signatures = aggregate(
        tokens,
        ["user_id", "n", "block"],
        f"array({', '.join(bucket_exprs)}) AS buckets",
        f"{' | '.join(bit_exprs)} AS bits",
    )
    user_signatures = aggregate(
        block_signatures,
        ["user_id", "n"],
        "flatten(collect_list(buckets)) AS buckets",
        "sort_array(collect_list(struct(block, bits))).bits AS bits",
    )
    return materialize(user_signatures, "signatures")


def _find_shared_buckets(
    signatures: DataFrame, interactions: DataFrame, users: LookupTable, threshold: float
) -> DataFrame:
    """Return ``bucket``, ``user_id`` and ``size`` for multi-user buckets, splitting hot ones."""
    user_buckets = signatures.selectExpr("user_id", "explode(buckets) AS bucket")
    bucket_sizes = aggregate(user_buckets, ["bucket"], "count(*) AS n").filter("n > 1")
    bucket_sizes, metrics = store_lookup_measured(
        bucket_sizes, "bucket", crowds=f"count_if(n > {TILE_USERS})"
    )
    shared_buckets = bucket_sizes.select("n AS size").attach(user_buckets)
    if not metrics["crowds"]:
        return shared_buckets
    hot_buckets = materialize(shared_buckets.filter(f"size > {TILE_USERS}"), "crowds")
    return shared_buckets.filter(f"size <= {TILE_USERS}").union(
        _split_hot_buckets(hot_buckets, interactions, users, threshold)
    )


def _split_hot_buckets(
    crowds: DataFrame, interactions: DataFrame, users: LookupTable, threshold: float
) -> DataFrame:
    """Split each hot bucket in ``crowds`` into one sub-bucket per prefix movie.

    A bucket stays whole if its users are so similar that splitting would not yield fewer pairs.
    """
    sub_bucket_keys = ["bucket", "movie_id"]
    prefixes = _select_prefix_movies(interactions, crowds, users, threshold).selectExpr(
        "*", "inline(crowds)"
    )
    sub_buckets = aggregate(
        prefixes,
        [*sub_bucket_keys, "size"],
        "count(*) AS part",
        "any(very_rare) AS useful",
    )
    sub_buckets = materialize(sub_buckets.filter("part > 1 AND useful"), "parts")
    fewer_pairs_expr = "sum(pow(part, 2)) < pow(max(size), 2) AS fewer_pairs"
    split_flags = aggregate(
        sub_buckets, ["bucket"], "count(*) + max(size) AS n", fewer_pairs_expr
    )
    split_flags = materialize_lookup(split_flags, "bucket").select("fewer_pairs")
    split_buckets = prefixes.join(
        split_flags.attach(sub_buckets).filter("fewer_pairs"), sub_bucket_keys
    )
    unsplit_buckets = (
        split_flags.attach(crowds).filter("NOT fewer_pairs").select(crowds.columns)
    )
    return unsplit_buckets.union(
        split_buckets.selectExpr("xxhash64(bucket, movie_id)", "user_id", "part")
    )


def _select_prefix_movies(
    interactions: DataFrame, crowds: DataFrame, users: LookupTable, threshold: float
) -> DataFrame:
    """Select each hot-bucket user's prefix: enough rare movies that a qualifying pair shares one.

    For the user with fewer movies, the shared movie is in the shorter prefix flagged ``very_rare``.
    These are the two bounds of prefix filtering (Xiao, Wang, Lin and Yu, 2008). Prefixes consist of
    whole frequency bins, so the window sorts only a user's per-bin counts, never all the
    interactions of a very active user.
    """
    movie_counts = materialize_lookup(
        aggregate(interactions, ["movie_id"], "count(*) AS n"), "movie_id"
    )
    bin_expr = f"floor(4 * log2(n)) * {GRADES_PER_STEP} + pmod(xxhash64(movie_id), {GRADES_PER_STEP})"
    hot_bucket_users = aggregate(
        crowds, ["user_id"], "collect_list(struct(bucket, size)) AS crowds"
    )
    hot_bucket_users = users.with_table(materialize(hot_bucket_users, "crowded-users"))
    binned = movie_counts.select(f"{bin_expr} AS grade").attach(
        hot_bucket_users.select().attach(interactions)
    )
    rarer_share_expr = (
        "(sum(movies) OVER (PARTITION BY user_id ORDER BY grade) - movies) / n AS share"
    )
    bin_counts = aggregate(binned, ["user_id", "n", "grade"], "count(*) AS movies")
    ranked_bins = bin_counts.selectExpr("*", rarer_share_expr)
    prefix_fractions = {
        "last_rare": 1 - threshold,
        "last_very_rare": (1 - threshold) / (1 + threshold),
    }
    cutoff_exprs = (
        f"max(grade) FILTER (WHERE share <= {sql_double(fraction + 1e-12)}) AS {name}"
        for name, fraction in prefix_fractions.items()
    )
    cutoffs = users.with_table(
        aggregate(ranked_bins, ["user_id"], *cutoff_exprs).join(
            hot_bucket_users.table, "user_id"
        )
    )
    prefixes = cutoffs.attach(binned).filter("grade <= last_rare")
    very_rare_expr = "grade <= last_very_rare AS very_rare"
    return materialize(
        prefixes.selectExpr(*USER_MOVIE_KEY, "crowds", very_rare_expr), "rare-movies"
    )


def _generate_candidate_pairs(
    shared_buckets: DataFrame, banding: _LshBanding, threshold: float
) -> DataFrame:
    """Return distinct same-bucket user pairs that pass the size and Hamming distance filters."""
    hamming_exprs = (
        f"bit_count(bits_a[{i}] ^ bits_b[{i}])" for i in range(banding.blocks)
    )
    candidates = (
        tiled_self_join(
            shared_buckets, "bucket", "user_id", f"ceil(size / {TILE_USERS})"
        )
        .filter("user_id_a < user_id_b")
        .filter(f"least(n_a, n_b) / greatest(n_a, n_b) >= {sql_double(threshold)}")
        .filter(f"{' + '.join(hamming_exprs)} <= {banding.max_differing_bits}")
        .selectExpr("user_id_a AS user_a", "user_id_b AS user_b", "n_a + n_b AS n_both")
        .distinct()
    )
    return materialize(candidates, "candidates")


def _verify_candidate_pairs(
    candidates: DataFrame, interactions: DataFrame, users: LookupTable, threshold: float
) -> DataFrame:
    """Keep the candidates whose exact Jaccard similarity is at least ``threshold``.

    Both movie sets are hash-partitioned into the same number of bounded chunks and intersected
    chunk by chunk.
    """
    n_chunks_expr = (
        f"shiftleft(1L, length(bin(n_both div {PIECE_MOVIES})) - 1) AS pieces"
    )
    pairs = candidates.selectExpr("*", n_chunks_expr)
    candidate_users = pairs.selectExpr(
        "explode(array(user_a, user_b)) AS user_id", "pieces"
    )
    chunk_counts = users.with_table(
        aggregate(candidate_users, ["user_id"], "collect_set(pieces) AS cuts")
    )
    movie_chunks = aggregate(
        chunk_counts.attach(interactions).selectExpr(
            *USER_MOVIE_KEY, "explode(cuts) AS pieces"
        ),
        ["user_id", "pieces", F.expr("pmod(xxhash64(movie_id), pieces) AS piece")],
        "collect_list(movie_id) AS movies",
    )
    movie_chunks = materialize(movie_chunks, "movie-lists")
    pairs = pairs.selectExpr("*", "explode(sequence(0L, pieces - 1)) AS piece")
    for side in "ab":
        join_keys = [f"user_{side}", "pieces", "piece"]
        pairs = pairs.join(movie_chunks.toDF(*join_keys, f"movies_{side}"), join_keys)
    n_common_expr = "sum(size(array_intersect(movies_a, movies_b))) AS n_common"
    return (
        aggregate(pairs, candidates.columns, n_common_expr)
        .selectExpr(
            "user_a", "user_b", "n_common", "n_common / (n_both - n_common) AS jaccard"
        )
        .filter(f"jaccard >= {sql_double(threshold)}")
    )


def _expand_duplicate_accounts(pairs: DataFrame, group_members: DataFrame) -> DataFrame:
    """Expand each canonical user's pairs to its duplicates, and add the pairs within each group."""
    duplicates = group_members.filter("copies > 1")
    n_salts_expr = f"ceil(copies / {TILE_USERS})"
    for user_column in ("user_a", "user_b"):
        # Salt large groups of identical accounts to avoid skew, replicating the pair for each salt.
        salt_counts = duplicates.filter("user_id = lead").selectExpr(
            f"lead AS {user_column}", f"{n_salts_expr} AS lanes"
        )
        salt_expr = f"pmod(xxhash64(user_id), {n_salts_expr}) AS lane"
        salted_users = duplicates.selectExpr(
            f"lead AS {user_column}", salt_expr, "user_id"
        )
        pairs = materialize(pairs, "pairs")
        salted_pairs = prepare_lookup(pairs, salt_counts, user_column).attach(
            pairs, "left"
        )
        salted_pairs = salted_pairs.withColumn(
            "lane", F.expr("explode(sequence(0L, nvl(lanes, 1) - 1))")
        )
        joined = spread(salted_pairs, "user_a", "user_b", "lane").join(
            salted_users, [user_column, "lane"], "left"
        )
        pairs = joined.withColumn(
            user_column, F.coalesce("user_id", user_column)
        ).select(pairs.columns)
    identical_pairs = tiled_self_join(duplicates, "lead", "user_id", n_salts_expr)
    identical_pairs = identical_pairs.filter("user_id_a < user_id_b").selectExpr(
        "user_id_a", "user_id_b", "n_a", "1D"
    )
    ordered_id_exprs = (
        "least(user_a, user_b) AS user_a",
        "greatest(user_a, user_b) AS user_b",
    )
    return pairs.selectExpr(*ordered_id_exprs, "n_common", "jaccard").union(
        identical_pairs
    )

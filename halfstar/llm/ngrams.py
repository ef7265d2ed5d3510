"""Counting and lookups for hash-partitioned n-gram tables.

Tables are partitioned by a hash of the full key, so frequent words do not cause skew. They are also
bucketed, so only lookup requests and replies are shuffled. Each shard is stored as a single row of
sorted arrays, which is much cheaper in Spark than one row per n-gram.
"""

from __future__ import annotations

from collections.abc import Callable, Sequence
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from halfstar.llm.arrays import (
    GOLDEN_GAMMA,
    to_list_array,
    search_sorted,
    lengths_to_offsets,
    concat_ranges,
    split_words_with_eos,
)
from halfstar.llm.blocks import (
    POSITIONS_SCHEMA,
    Block,
    flatten_list_column,
    join_replies,
    map_blocks,
    get_reply_indices,
    build_replies,
    store_large_rows,
    unpack_word_lists,
    build_word_blocks,
    build_word_requests,
    word_shard,
    word_shards,
)
from halfstar.llm.frames import store_and_count
from halfstar.operators.ordering import with_sorted_row_number
from halfstar.operators.relational import aggregate
from halfstar.session import get_shuffle_partitions
from halfstar.sources.scratch import materialize_bucketed, release

BLOCK_BYTES = 14_000_000

# Pads the context before a text's first token. Word ids start at 1.
_START_TOKEN_ID = 0


@dataclass(frozen=True)
class ShardLayout:
    """Sharding and id settings shared by the writers and readers of a model's tables."""

    n_shards: int
    unknown_id: int

    @property
    def id_type(self) -> str:
        """The narrowest SQL type that holds every word id."""
        return "int" if self.unknown_id < 2**31 else "long"

    def shards(self, id_columns: Sequence[np.ndarray]) -> np.ndarray:
        """Return the shard of each n-gram, given one array of word ids per n-gram position."""
        hashes = np.zeros(len(id_columns[0]), np.uint64)
        for ids in id_columns:
            hashes = (hashes + ids.astype(np.uint64)) * GOLDEN_GAMMA
        return ((hashes >> 32) * np.uint64(self.n_shards) >> 32).astype(np.int32)


def word_columns(lags: range) -> list[str]:
    """Return the key column names for the words at the given lags (0 is the current token)."""
    return [f"w{lag}" for lag in lags]


def build_token_blocks(
    docs: DataFrame, block_bytes: int, is_training: Column | bool = True
) -> DataFrame:
    """Tokenize documents into materialized blocks. Only ``is_training`` documents are counted."""

    def tokenize(texts: pa.Array) -> pa.ListArray:
        return split_words_with_eos(pc.ascii_lower(texts))

    return build_word_blocks(docs, tokenize, block_bytes, is_training)


def build_vocabulary(blocks: DataFrame) -> tuple[DataFrame, ShardLayout]:
    """Materialize ``word, count, id, shard``, with ids ranked by count. EOS is the empty string."""

    def count_words(block: Block) -> dict:
        counts = np.bincount(block.codes()[_training_mask(block)])
        observed = np.flatnonzero(counts)
        return {"word": block.values("words").take(observed), "count": counts[observed]}

    partial_counts = map_blocks(blocks, count_words, "word string, count long")
    counts, n_words = store_and_count(
        aggregate(partial_counts, ["word"], "sum(count) AS count"), "words"
    )
    # Use one shard per block so that a shard holds no more n-grams than a block.
    layout = ShardLayout(n_shards=max(blocks.count(), 1), unknown_id=n_words + 1)
    ranked = (
        with_sorted_row_number(counts, [F.desc("count"), "word"], "id")
        .withColumn("id", F.col("id").cast(layout.id_type))
        .withColumn("shard", word_shard(F.col("word"), layout.n_shards))
    )
    n_buckets = get_shuffle_partitions(blocks.sparkSession)
    vocabulary = materialize_bucketed(
        ranked.repartition("shard"), "vocabulary", "shard", n_buckets
    )
    release(counts)
    return vocabulary, layout


def build_id_blocks(
    blocks: DataFrame,
    vocabulary: DataFrame,
    layout: ShardLayout,
    score_oov: Callable[[pa.Array], np.ndarray],
) -> DataFrame:
    """Materialize blocks with ``word_ids`` instead of words, and release the input blocks.

    ``spellings`` holds each document's sum of ``score_oov`` over its out-of-vocabulary words.
    """

    def lookup_ids(vocab_shard: pa.Table, requests: pa.Table) -> pa.Table:
        requests = unpack_word_lists(requests)
        indices = pc.index_in(
            flatten_list_column(requests, "words"), vocab_shard["word"].combine_chunks()
        )
        ids = (
            vocab_shard["id"]
            .combine_chunks()
            .take(indices)
            .fill_null(layout.unknown_id)
        )
        return build_replies(requests, "words", ids=ids)

    def replace_words_with_ids(block: Block, replies: pa.Table) -> pa.Table:
        ids = flatten_list_column(replies, "ids").take(
            get_reply_indices(block.values("shards").to_numpy())
        )
        oov_indices = np.flatnonzero(ids.to_numpy() == layout.unknown_id)
        oov_scores = np.zeros(len(ids))
        oov_scores[oov_indices] = score_oov(block.values("words").take(oov_indices))
        doc_scores = np.add.reduceat(
            oov_scores[block.codes()], lengths_to_offsets(block.values("lengths"))[:-1]
        )
        row = block.row.drop_columns(["shards", "words"])
        row = row.append_column("word_ids", to_list_array(ids, [len(ids)]))
        return row.append_column(
            "spellings", to_list_array(doc_scores, [len(doc_scores)])
        )

    ids_type = f"array<{layout.id_type}>"
    requests = build_word_requests(blocks, layout.n_shards)
    vocab_ids = vocabulary.select("word", "id", "shard")
    replies = _serve_lookups(
        vocab_ids,
        requests,
        _count_shard_replicas(blocks, layout),
        lookup_ids,
        f"ids {ids_type}",
    )
    blocks_with_shards = blocks.withColumn("shards", word_shards(layout.n_shards))
    schema = f"{POSITIONS_SCHEMA}, word_ids {ids_type}, spellings array<double>"
    id_blocks = store_large_rows(
        join_replies(blocks_with_shards, replies, replace_words_with_ids, schema),
        "block",
    )
    release(blocks)
    return id_blocks


def count_ngrams(
    blocks: DataFrame, n: int, max_count: int, layout: ShardLayout
) -> DataFrame:
    """Materialize the ``count`` of every n-gram, pre-aggregating per block before the shuffle.

    A shard's ``frequencies[c]`` is the number of its n-grams seen ``c`` times, up to ``max_count``.
    """
    keys = word_columns(range(n))

    def count_block(block: Block) -> dict:
        ngrams, codes = _distinct_ngrams(block, range(n))
        counts = np.bincount(codes[_training_mask(block)]).astype(np.int32)
        observed = np.flatnonzero(counts)
        columns = {key: ids[observed] for key, ids in zip(keys, ngrams, strict=True)}
        return block.scatter(
            layout.shards([*columns.values()]), **columns, count=counts[observed]
        )

    def merge_counts(partial_counts: pa.Table) -> pa.Table:
        ngrams, codes = _distinct_rows(
            [flatten_list_column(partial_counts, key).to_numpy() for key in keys]
        )
        counts = np.bincount(
            codes, flatten_list_column(partial_counts, "count").to_numpy()
        ).astype(np.int64)
        frequencies = np.bincount(counts[counts <= max_count], minlength=max_count + 1)
        columns = dict(
            zip(keys, ngrams, strict=True), count=counts, frequencies=frequencies
        )
        return _build_shard_row(partial_counts, columns)

    key_schema = _keys_schema(keys, layout)
    partial_counts = map_blocks(
        blocks, count_block, f"block long, {key_schema}, count array<int>"
    )
    schema = f"{key_schema}, count array<long>, frequencies array<long>"
    return store_large_rows(
        partial_counts.groupBy("shard").applyInArrow(merge_counts, schema), "shard"
    )


def store_sharded(df: DataFrame, keys: list[str], layout: ShardLayout) -> DataFrame:
    """Materialize rows keyed by n-gram in the sharded format that :func:`lookup_ngrams` reads."""

    def pack_shard(group: pa.Table) -> pa.Table:
        group = group.sort_by([(key, "ascending") for key in keys])
        return _build_shard_row(
            group, {name: group[name].to_numpy() for name in group.column_names[1:]}
        )

    shard_udf = F.arrow_udf(
        lambda *id_columns: pa.array(layout.shards([*map(np.asarray, id_columns)])),
        "int",
    )
    schema = ", ".join(
        ["shard int", *(f"{name} array<{dtype}>" for name, dtype in df.dtypes)]
    )
    by_shard = df.select(shard_udf(*keys).alias("shard"), "*").groupBy("shard")
    return store_large_rows(by_shard.applyInArrow(pack_shard, schema), "shard")


def explode_shards(table: DataFrame) -> DataFrame:
    """Explode a sharded table into one row per n-gram."""
    return table.select(
        F.inline(F.arrays_zip(*table.drop("shard", "frequencies").columns))
    )


def lookup_ngrams(
    blocks: DataFrame,
    table: DataFrame,
    lags: range,
    value_columns: list[str],
    layout: ShardLayout,
) -> DataFrame:
    """Look up ``value_columns`` for the n-gram formed by the words at ``lags`` from each token.

    Use :func:`read_lookup_results` to read the replies.
    """
    keys = word_columns(lags)

    def build_requests(block: Block) -> dict:
        ngrams, _ = _distinct_ngrams(block, lags)
        return block.scatter(
            layout.shards(ngrams), **dict(zip(keys, ngrams, strict=True))
        )

    def lookup_values(shard: pa.Table, requests: pa.Table) -> pa.Table:
        combined = [
            np.concatenate(
                [flatten_list_column(shard, key), flatten_list_column(requests, key)]
            )
            for key in keys
        ]
        shard_keys, request_keys = np.split(
            _sort_keys(combined), [len(flatten_list_column(shard, keys[0]))]
        )
        is_found, indices = search_sorted(request_keys, np.append(-1, shard_keys))
        results = {
            name: np.append(0, flatten_list_column(shard, name))[indices * is_found]
            for name in value_columns
        }
        return build_replies(requests, keys[0], **results)

    table = table.select("shard", *keys, *value_columns)
    requests = map_blocks(
        blocks, build_requests, f"block long, {_keys_schema(keys, layout)}"
    )
    schema = table.select(value_columns).schema.toDDL()
    replies = _serve_lookups(
        table, requests, _count_shard_replicas(blocks, layout), lookup_values, schema
    )
    return replies.withColumn("keys", F.lit(",".join(keys)))


def read_lookup_results(
    block: Block,
    replies: pa.Table,
    lags: range,
    value_columns: list[str],
    layout: ShardLayout,
) -> list[np.ndarray]:
    """Return the looked-up ``value_columns`` for every token in a block; 0 for missing n-grams."""
    matching_replies = replies.filter(
        pc.equal(replies["keys"], ",".join(word_columns(lags)))
    )
    ngrams, codes = _distinct_ngrams(block, lags)
    indices = get_reply_indices(layout.shards(ngrams))[codes]
    return [
        flatten_list_column(matching_replies, name).to_numpy()[indices]
        for name in value_columns
    ]


def _keys_schema(keys: list[str], layout: ShardLayout) -> str:
    return ", ".join(["shard int", *(f"{key} array<{layout.id_type}>" for key in keys)])


def _build_shard_row(group: pa.Table, columns: dict[str, np.ndarray]) -> pa.Table:
    list_columns = {
        name: to_list_array(values, [len(values)]) for name, values in columns.items()
    }
    return pa.table({"shard": group["shard"][:1], **list_columns})


def _count_shard_replicas(blocks: DataFrame, layout: ShardLayout) -> int:
    """Return the replicas per shard needed for each to serve about one block's request volume."""
    return max(round(blocks.count() / layout.n_shards), 1)


def _serve_lookups(
    table: DataFrame,
    requests: DataFrame,
    n_replicas: int,
    lookup_fn: Callable,
    value_schema: str,
) -> DataFrame:
    """Cogroup a table and its requests by shard, and apply ``lookup_fn`` to each group.

    A small model may score a much larger corpus. In that case each shard is replicated
    ``n_replicas`` times and the requests are salted across the replicas.
    """
    keys = ["shard"]
    if n_replicas > 1:
        table = table.withColumn(
            "lane", F.explode(F.sequence(F.lit(0), F.lit(n_replicas - 1)))
        )
        requests = requests.withColumn("lane", F.pmod(F.hash("block"), n_replicas))
        keys.append("lane")
    cogrouped = table.groupBy(keys).cogroup(requests.groupBy(keys))
    return cogrouped.applyInArrow(lookup_fn, f"block long, shard int, {value_schema}")


def _training_mask(block: Block) -> np.ndarray:
    """Return a mask of the tokens in a block that belong to training documents."""
    return np.repeat(np.asarray(block.values("flags")), block.values("lengths"))


def _distinct_ngrams(block: Block, lags: range) -> tuple[list[np.ndarray], np.ndarray]:
    """Return a block's distinct n-grams at ``lags`` and each token's index into them."""
    ids_with_start = np.pad(
        block.values("word_ids").to_numpy(), (0, 1), constant_values=_START_TOKEN_ID
    )
    (word_ids,), ranks = _distinct_rows([ids_with_start])
    codes = ranks[block.codes()]
    lengths = block.values("lengths").to_numpy()
    columns = []
    for lag in lags:
        lagged = np.roll(codes, lag)
        lagged[
            concat_ranges(np.minimum(lengths, lag), lengths_to_offsets(lengths)[:-1])
        ] = ranks[-1]
        columns.append(lagged)
    if len(columns) == 1:
        return [word_ids], columns[0]
    ngrams, ngram_codes = _distinct_rows(columns)
    return [word_ids[column] for column in ngrams], ngram_codes


def _distinct_rows(columns: list[np.ndarray]) -> tuple[list[np.ndarray], np.ndarray]:
    """Return the distinct rows in ascending order and each input row's index into them."""
    keys = _sort_keys(columns)
    index_bits = len(keys).bit_length()
    if int(keys.max()).bit_length() + index_bits < 64:
        # Sorting with row indices packed into the low bits is several times as fast as ``argsort``.
        packed = np.sort(keys << index_bits | np.arange(len(keys)))
        order = packed & ((1 << index_bits) - 1)
        keys = packed >> index_bits
    else:
        keys = keys[order := np.argsort(keys)]
    is_first = np.diff(keys, prepend=-1) > 0
    codes = np.empty(len(keys), np.int32)
    codes[order] = np.cumsum(is_first, dtype=np.int32) - 1
    first_indices = order[is_first]
    return [column[first_indices] for column in columns], codes


def _sort_keys(columns: list[np.ndarray]) -> np.ndarray:
    """Encode rows of non-negative columns as integers that preserve lexicographic order."""
    keys = columns[0].astype(np.int64)
    for column in columns[1:]:
        base = int(column.max(initial=0)) + 1
        if (int(keys.max(initial=0)) + 1) * base >= 2**63:
            keys = np.unique_inverse(keys).inverse_indices
        keys = keys * base + column
    return keys

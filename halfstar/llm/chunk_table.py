"""Tokenization using a lookup table of deduplicated chunks.

If a text is split at boundaries that no token can cross, its ids are the concatenation of its
chunks' ids. Most chunks in a corpus are duplicates, so each distinct chunk is tokenized only once,
by the shard that owns it, and its ids are joined back by position.
"""

from __future__ import annotations

from collections.abc import Callable, Iterator, Sequence

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from halfstar.llm.arrays import (
    to_list_array,
    to_string_array,
    bounded_slices,
    lengths_to_offsets,
)
from halfstar.llm.blocks import (
    Block,
    flatten_list_column,
    flat_map_blocks,
    get_reply_indices,
    unpack_word_lists,
    build_word_requests,
    word_shards,
)
from halfstar.operators.relational import aggregate

Segmenter = Callable[[pa.Array], pa.ListArray]

BLOCK_BYTES = 32 << 20

_CHUNK_END = -1
_CHUNKS_PER_CALL = 10_000
_POSITIONS_PER_BATCH = 1 << 18


def encode_blocks(
    blocks: DataFrame,
    load_segmenter: Callable[[], Segmenter],
    vocabulary_size: int,
    begin: Sequence[int] = (),
    end: Sequence[int] = (),
    packed: bool = False,
    decode: Callable[[pa.Array], pa.Array] | None = None,
) -> DataFrame:
    """Tokenize each document in the output of :func:`~halfstar.llm.blocks.build_word_blocks`.

    ``ids`` is prefixed with ``begin`` and suffixed with ``end``. It is an array or, if ``packed``,
    a binary of little-endian unsigned 32-bit integers. ``n_tokens`` is the document's token count,
    and ``offset`` is the total for the preceding documents in the same ``block``. If ``decode`` is
    given, it adds a ``text`` column while the ids are still in the task's memory.
    """
    # Shuffle ids as two bytes each if they fit, with ``_CHUNK_END`` terminating each chunk's ids.
    id_bytes, id_type = (2, "short") if vocabulary_size < 1 << 16 else (4, "int")

    def segment_shard(requests: pa.Table) -> pa.Table:
        requests = unpack_word_lists(requests)
        chunks = flatten_list_column(requests, "words").dictionary_encode()
        ids = _segment_chunks(chunks.dictionary, load_segmenter()).take(chunks.indices)
        offsets = ids.offsets.to_numpy()
        delimited_ids = np.insert(
            ids.values.to_numpy().astype(f"i{id_bytes}"), offsets[1:], _CHUNK_END
        )
        request_offsets = lengths_to_offsets(
            pc.list_value_length(requests["words"]).to_numpy()
        )
        reply_ids = to_list_array(
            delimited_ids, np.diff(offsets[request_offsets] + request_offsets)
        )
        return requests.drop_columns("words").append_column("ids", reply_ids)

    def expand_block(block: Block) -> Iterator[dict]:
        lookup = _split_id_lists(block.values("ids").to_numpy())
        lookup = lookup.take(get_reply_indices(block.values("shards").to_numpy()))
        lookup = pa.concat_arrays([lookup, pa.array([begin, end], lookup.type)])
        codes = block.codes()
        lengths = block.values("lengths").to_numpy()
        bounds = lengths_to_offsets(lengths)
        token_offset = 0
        for doc_slice in bounded_slices(lengths + 2, _POSITIONS_PER_BATCH):
            ids = _assemble_document_ids(
                lookup,
                codes[bounds[doc_slice.start] : bounds[doc_slice.stop]],
                lengths[doc_slice],
            )
            offsets = token_offset + ids.offsets.to_numpy().astype(np.int64)
            token_offset = offsets[-1]
            yield {
                "doc_id": block.values("doc_ids")[doc_slice],
                "block": np.full(len(ids), block.number),
                "offset": offsets[:-1],
                "n_tokens": np.diff(offsets),
                "ids": _pack_ids(ids) if packed else ids,
                **({"text": decode(ids)} if decode else {}),
            }

    # Use one shard per block, so each shard receives roughly one block's worth of chunks.
    n_shards = max(blocks.count(), 1)
    by_shard = build_word_requests(blocks, n_shards).groupBy("shard")
    replies = by_shard.applyInArrow(
        segment_shard, f"block long, shard int, ids array<{id_type}>"
    )
    ordered_ids_expr = (
        "flatten(sort_array(collect_list(struct(shard, ids))).ids) AS ids"
    )
    ids_by_block = aggregate(replies, ["block"], ordered_ids_expr)
    positions = blocks.select(
        "block", "doc_ids", "lengths", "codes", word_shards(n_shards)
    )
    ids_type = "binary" if packed else "array<int>"
    schema = f"doc_id long, block long, offset long, n_tokens long, ids {ids_type}"
    schema += ", text string" if decode else ""
    # Left join, because a block with only empty texts sends no requests and gets no replies.
    joined = positions.join(ids_by_block.hint("merge"), "block", "left")
    return flat_map_blocks(
        joined.withColumn("ids", F.expr("nvl(ids, array())")), expand_block, schema
    )


def _segment_chunks(chunks: pa.Array, segmenter: Segmenter) -> pa.ListArray:
    batches = (
        chunks.slice(start, _CHUNKS_PER_CALL)
        for start in range(0, len(chunks), _CHUNKS_PER_CALL)
    )
    return pa.concat_arrays(list(map(segmenter, batches)))


def _split_id_lists(delimited_ids: np.ndarray) -> pa.ListArray:
    is_end = delimited_ids == _CHUNK_END
    ids = delimited_ids[~is_end].view(f"u{delimited_ids.itemsize}").astype(np.int32)
    return to_list_array(ids, np.diff(np.flatnonzero(is_end), prepend=-1) - 1)


def _assemble_document_ids(
    lookup: pa.ListArray, codes: np.ndarray, lengths: np.ndarray
) -> pa.ListArray:
    """Look up each chunk's ids, wrapping every document in the last two entries of ``lookup``."""
    doc_boundaries = np.repeat(lengths_to_offsets(lengths), 2)[1:-1]
    wrapped_codes = np.insert(
        codes, doc_boundaries, np.tile([len(lookup) - 2, len(lookup) - 1], len(lengths))
    )
    chunk_ids = lookup.take(wrapped_codes)
    return pa.ListArray.from_arrays(
        chunk_ids.offsets.take(lengths_to_offsets(lengths + 2)), chunk_ids.values
    )


def _pack_ids(ids: pa.ListArray) -> pa.BinaryArray:
    data = ids.values.to_numpy().astype("<i4", copy=False)
    return to_string_array(
        data, 4 * ids.offsets.to_numpy().astype(np.int64), pa.binary()
    )

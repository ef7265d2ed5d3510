"""Dictionary-encoded document blocks, and request/reply joins between blocks and sharded tables.

One row per word would inflate a corpus to several times its size. Instead, a block stores its
distinct words once and encodes each position as a dictionary index. To join with a table, a block
sends each distinct key once to the shard that owns it and maps the replies back to positions. Even
a hot key that makes up a third of the corpus costs only one entry per block, and the positions
themselves are never shuffled.
"""

from __future__ import annotations

from collections.abc import Callable, Iterable, Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark import TaskContext
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from halfstar.llm.arrays import to_list_array, run_length_encode
from halfstar.llm.frames import limit_arrow_batches, text_slices, sanitize_text
from halfstar.session import get_shuffle_partitions
from halfstar.sources.scratch import materialize_bucketed

Splitter = Callable[[pa.Array], pa.ListArray]

POSITIONS_SCHEMA = "block long, doc_ids array<long>, flags array<boolean>, lengths array<int>, codes binary"

_SERIAL_BITS = 20
_INVALID_UTF8_BYTE = b"\xff"
# Each block is a multi-megabyte row, so Parquet must check the row group size after every row.
LARGE_ROW_WRITE_OPTIONS = {
    "compression": "zstd",
    "parquet.enable.dictionary": False,
    "parquet.block.size": 6 << 20,
    "parquet.page.size.row.check.min": 1,
    "parquet.page.size.row.check.max": 1,
}


@dataclass(frozen=True)
class Block:
    """A task-side view of one row of a block table."""

    row: pa.Table | pa.RecordBatch

    @property
    def number(self) -> int:
        """The block id. Ids increase in document read order."""
        return self.row["block"][0].as_py()

    def values(self, name: str) -> pa.Array:
        """Return the elements of the array column ``name``."""
        return self.row[name][0].values

    def codes(self) -> np.ndarray:
        """Return the dictionary index of the word at each position of each document."""
        byte_planes = np.frombuffer(self.row["codes"][0].as_buffer(), np.uint8).reshape(
            4, -1
        )
        return np.stack(byte_planes, axis=1).view("<i4").ravel()

    def scatter(self, shards: np.ndarray, **columns: np.ndarray | pa.Array) -> dict:
        """Group the entries of ``columns`` by shard, returning one row of lists per shard."""
        order = _argsort_by_shard(shards)
        shard_ids, sizes = run_length_encode(shards[order])
        list_columns = {
            name: to_list_array(values.take(order), sizes)
            for name, values in columns.items()
        }
        block_ids = np.full(len(shard_ids), self.number)
        return {"block": block_ids, "shard": shard_ids.astype(np.int32), **list_columns}


def flatten_list_column(table: pa.Table, name: str) -> pa.Array:
    """Flatten a list column into a single contiguous array."""
    return pc.list_flatten(table[name]).combine_chunks()


def build_replies(
    requests: pa.Table, request_column: str, **results: np.ndarray | pa.Array
) -> pa.Table:
    """Build one reply row per request, splitting ``results`` to match the lists in ``request_column``."""
    sizes = pc.list_value_length(requests[request_column]).to_numpy()
    list_columns = {
        name: to_list_array(values, sizes) for name, values in results.items()
    }
    return pa.table(
        {"block": requests["block"], "shard": requests["shard"], **list_columns}
    )


def get_reply_indices(shards: np.ndarray) -> np.ndarray:
    """Return the index of each scattered entry's result within the replies sorted by shard."""
    indices = np.empty(len(shards), np.int32)
    indices[_argsort_by_shard(shards)] = np.arange(len(shards), dtype=np.int32)
    return indices


def _argsort_by_shard(shards: np.ndarray) -> np.ndarray:
    # Downcast first, since NumPy uses radix sort for narrow integer types.
    return np.argsort(
        shards.astype(np.min_scalar_type(shards.max(initial=0))), kind="stable"
    )


def word_shard(word: Column, n_shards: int) -> Column:
    """Return the shard id of a word, using hash partitioning."""
    return F.pmod(F.xxhash64(word), n_shards).cast("int")


def word_shards(n_shards: int) -> Column:
    """Return a ``shards`` column with the shard id of each of a block's distinct words."""
    return F.transform("words", lambda word: word_shard(word, n_shards)).alias("shards")


def build_word_requests(blocks: DataFrame, n_shards: int) -> DataFrame:
    """Group each block's distinct words into one row per ``shard``; see :func:`unpack_word_lists`.

    The words are serialized as a single binary value because Spark pads every string in an array to
    at least 16 bytes.
    """

    def build_requests(block: Block) -> dict:
        words = block.values("words").cast(pa.binary())
        requests = block.scatter(block.values("shards").to_numpy(), words=words)
        return requests | {
            "words": pc.binary_join(requests["words"], _INVALID_UTF8_BYTE)
        }

    blocks_with_shards = blocks.select("block", "words", word_shards(n_shards))
    return map_blocks(
        blocks_with_shards, build_requests, "block long, shard int, words binary"
    )


def unpack_word_lists(requests: pa.Table) -> pa.Table:
    """Deserialize the ``words`` column from :func:`build_word_requests` into lists of strings."""
    words = pc.split_pattern(requests["words"], _INVALID_UTF8_BYTE).cast(
        pa.list_(pa.string())
    )
    return requests.drop_columns("words").append_column("words", words)


def map_blocks(
    blocks: DataFrame, func: Callable[[Block], dict], schema: str
) -> DataFrame:
    """Map each block to one output batch, which ``func`` returns as a dict of columns."""
    return flat_map_blocks(blocks, lambda block: [func(block)], schema)


def flat_map_blocks(
    blocks: DataFrame, func: Callable[[Block], Iterable[dict]], schema: str
) -> DataFrame:
    """Map each block to any number of output batches, streaming them as ``func`` produces them."""

    def process_partition(
        batches: Iterator[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for row_idx in range(len(batch)):
                yield from map(pa.record_batch, func(Block(batch.slice(row_idx, 1))))

    return blocks.mapInArrow(process_partition, schema)


def join_replies(
    blocks: DataFrame,
    replies: DataFrame,
    func: Callable[[Block, pa.Table], pa.Table],
    schema: str,
) -> DataFrame:
    """Cogroup blocks with their replies, sorted by shard, and apply ``func`` to each group."""

    def process_group(block_row: pa.Table, block_replies: pa.Table) -> pa.Table:
        return func(Block(block_row), block_replies.sort_by("shard"))

    return (
        blocks.groupBy("block")
        .cogroup(replies.groupBy("block"))
        .applyInArrow(process_group, schema)
    )


def store_large_rows(df: DataFrame, key: str) -> DataFrame:
    """Materialize blocks or shards bucketed by ``key``, so joins shuffle only requests and replies."""
    n_buckets = get_shuffle_partitions(df.sparkSession)
    return materialize_bucketed(
        df, f"by-{key}", key, n_buckets, LARGE_ROW_WRITE_OPTIONS
    )


def build_word_blocks(
    docs: DataFrame, splitter: Splitter, block_bytes: int, flag: Column | bool = True
) -> DataFrame:
    """Store whole documents, in input order, in blocks of about ``block_bytes`` of text.

    Each block has the ``POSITIONS_SCHEMA`` columns plus its distinct ``words``. ``flag`` is recorded
    for each document, with null treated as false.
    """

    def flush_block(
        block_idx: int, buffer: list[tuple[pa.RecordBatch, pa.ListArray]]
    ) -> pa.RecordBatch:
        """Build a block from the documents in ``buffer`` and clear the buffer."""
        rows = pa.concat_batches([metadata for metadata, _ in buffer])
        lengths = pa.concat_arrays([words.value_lengths() for _, words in buffer])
        encoded = pa.chunked_array(
            words.flatten() for _, words in buffer
        ).dictionary_encode()
        buffer.clear()
        pa.default_memory_pool().release_unused()
        encoded = encoded.combine_chunks()
        # Splitting the codes into byte planes (byte stream split) greatly improves compression.
        byte_planes = np.asarray(encoded.indices, "<i4").view(np.uint8).reshape(-1, 4).T
        return pa.record_batch(
            {
                "block": [
                    (TaskContext.get().partitionId() << _SERIAL_BITS) + block_idx
                ],
                "doc_ids": to_list_array(rows["doc_id"], [len(rows)]),
                "flags": to_list_array(rows["flag"], [len(rows)]),
                "lengths": to_list_array(lengths, [len(lengths)]),
                "codes": [byte_planes.tobytes()],
                "words": to_list_array(encoded.dictionary, [len(encoded.dictionary)]),
            }
        )

    def encode_partition(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        buffer, buffered_bytes, block_idx = [], 0, 0
        for batch in batches:
            for row_slice in text_slices(batch["text"]):
                texts = batch["text"][row_slice]
                # Copy the ids, since a slice would keep the whole batch in memory.
                buffer.append(
                    (
                        pa.concat_batches([batch.drop_columns("text")[row_slice]]),
                        splitter(texts),
                    )
                )
                if (buffered_bytes := buffered_bytes + texts.nbytes) >= block_bytes:
                    yield flush_block(block_idx, buffer)
                    buffered_bytes, block_idx = 0, block_idx + 1
        if buffer:
            yield flush_block(block_idx, buffer)

    limit_arrow_batches(docs.sparkSession)
    flag_column = F.lit(flag).eqNullSafe(True).alias("flag")
    texts = docs.select(F.col("doc_id").cast("long"), flag_column, sanitize_text())
    blocks = texts.mapInArrow(
        encode_partition, f"{POSITIONS_SCHEMA}, words array<string>"
    )
    return store_large_rows(blocks, "block")

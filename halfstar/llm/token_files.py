"""Store token ids in ORC files that can be read stripe by stripe and pruned by document id.

A token directory contains two tables::

    tokens/block=N/*.orc    doc_id, offset, n_tokens, ids; sorted by doc_id within and across blocks
    index/*.orc             block, first_doc_id, last_doc_id, n_docs, n_tokens, start

ORC stores the ids as one run-length encoded integer stream per stripe. Row indexes record the min
and max ``doc_id`` per thousand documents, and a Bloom filter rules out absent ids within that range.
"""

from __future__ import annotations

import json
from dataclasses import dataclass
from functools import partial
from itertools import chain
from pathlib import Path

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from tokenizers import Tokenizer

from halfstar.llm.arrays import (
    to_list_array,
    to_string_array,
    lengths_to_offsets,
    get_string_buffers,
)
from halfstar.llm.blocks import build_word_blocks
from halfstar.llm.chunk_table import BLOCK_BYTES, Segmenter, encode_blocks
from halfstar.llm.chunks import cut_into_chunks, find_chunk_boundaries
from halfstar.llm.sharding import running_totals
from halfstar.operators.relational import aggregate
from halfstar.session import freeing_shuffles
from halfstar.sources.files import exists
from halfstar.sources.scratch import scratch_scope

STRIPE_BYTES = 8 << 20
ROW_INDEX_STRIDE = 1_000

_CHUNKS_PER_TEXT = 32
_TOKENS_SCHEMA = "doc_id long, offset long, n_tokens long, ids array<int>, block long"


@dataclass(frozen=True)
class TokenFiles:
    """Reader for a directory written by :func:`write_tokens`."""

    spark: SparkSession
    path: str

    def documents(self) -> DataFrame:
        """Read the tokens table. Spark splits files by stripe and pushes down ``doc_id`` filters."""
        return self.spark.read.schema(_TOKENS_SCHEMA).orc(f"{self.path}/tokens")

    def index(self) -> DataFrame:
        """Read the index, one row per block. It is written last, so only complete outputs have it."""
        return self.spark.read.orc(f"{self.path}/index")

    def with_start(self, df: DataFrame) -> DataFrame:
        """Replace ``block`` and ``offset`` with ``start``, the row's global token offset."""
        joined = df.join(self.index().select("block", "start"), "block")
        return joined.withColumn("start", F.col("start") + F.col("offset")).drop(
            "block", "offset"
        )

    def fetch(self, doc_id: int) -> DataFrame:
        """Return the rows for ``doc_id``, reading only the blocks whose id range contains it."""
        contains_id = F.lit(doc_id).between(F.col("first_doc_id"), F.col("last_doc_id"))
        min_block, max_block = (
            self.index()
            .filter(contains_id)
            .selectExpr("min(block)", "max(block)")
            .first()
        )
        block_rows = self.documents().filter(
            F.col("block").between(min_block, max_block)
        )
        return self.with_start(block_rows.filter(F.col("doc_id") == doc_id))


def write_tokens(
    docs: DataFrame,
    tokenizer_path: str,
    path: str,
    end_id: int,
    block_bytes: int = BLOCK_BYTES,
    stripe_bytes: int = STRIPE_BYTES,
) -> TokenFiles:
    """Encode each text with a byte-level BPE tokenizer, append ``end_id`` and write a new directory.

    The ids exactly match the output of ``tokenizers`` with ``add_special_tokens=False``. Each file
    holds one block of about ``block_bytes`` of text.

    A null text is treated as empty and yields only the end id. Texts are never truncated. All rows
    are written: null ids sort first, and rows with duplicate ids are adjacent. Empty input produces
    an empty but readable directory. Other columns are ignored.
    """
    spark = docs.sparkSession
    tokenizer_json = Path(tokenizer_path).read_text(encoding="utf-8")
    validate_chunkable(json.loads(tokenizer_json))
    if exists(spark, path):
        raise FileExistsError(f"{path} exists already")
    tokenizer = Tokenizer.from_str(tokenizer_json)
    token_bytes = _token_byte_lengths(tokenizer)
    # The vocabulary has a fixed size, and a broadcast is loaded once per worker instead of per task.
    broadcast_tokenizer = spark.sparkContext.broadcast(tokenizer)

    def load_segmenter() -> Segmenter:
        return partial(segment_chunks, broadcast_tokenizer.value, token_bytes)

    orc_options = {
        "compression": "zstd",
        "orc.write.format": "0.12",  # the version with RLE v2 for integers
        "orc.stripe.size": stripe_bytes,
        "orc.rows.between.memory.checks": ROW_INDEX_STRIDE,
        "orc.row.index.stride": ROW_INDEX_STRIDE,
        "orc.bloom.filter.columns": "doc_id",
        "orc.bloom.filter.fpp": 0.01,
    }
    # Salt with the source partition id so that a skewed doc_id is split across several ranges.
    salted = docs.select("doc_id", "text", F.spark_partition_id().alias("source"))
    sorted_docs = salted.repartitionByRange("doc_id", "source").sortWithinPartitions(
        "doc_id", "text"
    )
    files = TokenFiles(spark, path)
    with scratch_scope(), freeing_shuffles(spark):
        blocks = build_word_blocks(sorted_docs, cut_into_chunks, block_bytes)
        encoded = encode_blocks(blocks, load_segmenter, len(token_bytes), end=[end_id])
        writer = encoded.sortWithinPartitions("block", "offset").write.options(
            **orc_options
        )
        writer.partitionBy("block").orc(f"{path}/tokens")
        _build_index(files.documents()).write.orc(f"{path}/index")
    return files


def _build_index(documents: DataFrame) -> DataFrame:
    block_stats = aggregate(
        documents,
        ["block"],
        "min(doc_id) AS first_doc_id",
        "max(doc_id) AS last_doc_id",
        "count(*) AS n_docs",
        "sum(n_tokens) AS n_tokens",
    )
    cumulative, _ = running_totals(block_stats, ["block"], F.col("n_tokens"))
    return cumulative.selectExpr("row.*", "size_before AS start")


def validate_chunkable(tokenizer_config: dict) -> None:
    """Raise ``ValueError`` if a chunk's token ids could depend on the surrounding text."""
    pre_tokenizer = tokenizer_config["pre_tokenizer"] or {}
    is_chunkable = (
        pre_tokenizer.get("type") == "ByteLevel"
        and pre_tokenizer.get("use_regex", True)
        and not pre_tokenizer["add_prefix_space"]
        and not any(
            tokenizer_config[step] for step in ("normalizer", "truncation", "padding")
        )
        and not tokenizer_config["model"].get("dropout")
        and not any(
            set(token["content"]) & set(" \n.,") or token["lstrip"] or token["rstrip"]
            for token in tokenizer_config["added_tokens"]
        )
    )
    if not is_chunkable:
        raise ValueError(
            "only plain byte-level tokenizers can be applied chunk by chunk"
        )


def _token_byte_lengths(tokenizer: Tokenizer) -> np.ndarray:
    """Return each token's byte length, indexed by id. The vocabulary uses one character per byte."""
    added_tokens = tokenizer.get_added_tokens_decoder()
    lengths = {id_: len(token) for token, id_ in tokenizer.get_vocab().items()}
    lengths |= {id_: len(token.content.encode()) for id_, token in added_tokens.items()}
    return np.array([lengths.get(id_, 0) for id_ in range(max(lengths) + 1)], np.int32)


def segment_chunks(
    tokenizer: Tokenizer, token_bytes: np.ndarray, chunks: pa.Array
) -> pa.ListArray:
    """Return the token ids of each chunk.

    The overhead of a tokenizer call is comparable to encoding one word. To amortize it, chunks that
    meet at a safe boundary are encoded as one text, and the ids are split back by byte offset.
    """
    data, offsets = get_string_buffers(chunks)
    is_text_start = ~find_chunk_boundaries(data)[offsets[:-1]]
    is_text_start[::_CHUNKS_PER_TEXT] = True
    texts = to_string_array(data, offsets[np.append(is_text_start, True)]).to_pylist()
    encodings = (
        tokenizer.encode_batch_fast([text], add_special_tokens=False) for text in texts
    )
    ids = np.fromiter(
        chain.from_iterable(encoding.ids for (encoding,) in encodings), np.int32
    )
    return to_list_array(
        ids, np.diff(np.searchsorted(lengths_to_offsets(token_bytes[ids]), offsets))
    )

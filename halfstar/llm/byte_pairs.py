"""Byte-level BPE from a rank file, with a transducer encoder and a streaming UTF-8 decoder.

A rank file has one ``<token in base64> <rank>`` line per token, as written by ``tiktoken``. Ids
are packed as little-endian unsigned 32-bit integers. Neither encoding nor decoding shuffles, so
both also work on streaming DataFrames.
"""

from __future__ import annotations

import sys
from base64 import b64decode
from collections.abc import Callable, Iterable
from functools import cache
from itertools import pairwise
from pathlib import Path

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
import regex
import tiktoken
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import BinaryType

from halfstar.llm.arrays import (
    to_list_array,
    concat_segments,
    lengths_to_offsets,
    concat_ranges,
    unpack_binary,
)
from halfstar.llm.chunks import ChunkCache
from halfstar.llm.frames import (
    limit_arrow_batches,
    map_slices,
    cache_per_worker,
    make_text_udf,
    sanitize_text,
)
from halfstar.llm.transducer import BpeTransducer
from halfstar.llm.utf8 import Utf8StreamDecoder

# The pre-tokenization pattern used to train byte-level vocabularies of the GPT-2 family.
SPLIT_PATTERN = (
    r"""'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+"""
)

_IDS_PER_STEP = 1024


def encode(docs: DataFrame, ranks_path: str) -> DataFrame:
    """Tokenize ``text``, adding the packed token ``ids`` and their count ``n_tokens``.

    Each match of ``SPLIT_PATTERN`` is encoded independently and there are no special tokens, so
    the ids match ``tiktoken``'s ``encode_ordinary``.

    Null or empty text produces no ids, and long texts are never truncated. All rows, including
    duplicates, and all columns are preserved, except that existing ``ids`` and ``n_tokens``
    columns are overwritten. Empty input returns an empty DataFrame.
    """
    get_codec = _broadcast_codec(docs.sparkSession, ranks_path)
    encode_udf = make_text_udf(
        docs.sparkSession, lambda texts: get_codec().encode(texts), "binary"
    )
    encoded = docs.withColumn("ids", encode_udf(sanitize_text()))
    return encoded.withColumn("n_tokens", F.expr("octet_length(ids) div 4"))


def decode(encoded: DataFrame, ranks_path: str) -> DataFrame:
    """Decode each row's ``ids`` into a ``text`` column; see :func:`decode_incrementally`."""
    return encoded.withColumn(
        "text", F.array_join(_decode_deltas(encoded, ranks_path, _IDS_PER_STEP), "")
    )


def decode_incrementally(
    encoded: DataFrame, ranks_path: str, step: int = 1
) -> DataFrame:
    """Add ``deltas``: the new text decoded after every ``step`` ids, whether packed or an array.

    A character that spans several tokens is emitted with the last one. Invalid UTF-8 and null or
    unknown ids decode to U+FFFD. A null or empty ``ids`` value produces no deltas, and long
    sequences are never truncated. All rows, including duplicates, and all columns are preserved,
    except that an existing ``deltas`` column is overwritten. Empty input returns an empty
    DataFrame.
    """
    if step < 1:
        raise ValueError("step must be at least 1")
    return encoded.withColumn("deltas", _decode_deltas(encoded, ranks_path, step))


def round_trip(docs: DataFrame, ranks_path: str) -> DataFrame:
    """Return ``doc_id, ids, text`` after encoding and then decoding, using one worker per task."""
    get_codec = _broadcast_codec(docs.sparkSession, ranks_path)

    def round_trip_batch(batch: pa.RecordBatch) -> dict:
        ids = get_codec().encode(batch["text"])
        text = pc.binary_join(get_codec().decode(ids, _IDS_PER_STEP), "")
        return {"doc_id": batch["doc_id"], "ids": ids, "text": text}

    texts = docs.select(F.col("doc_id").cast("long"), sanitize_text())
    return map_slices(texts, round_trip_batch, "doc_id long, ids binary, text string")


def read_ranks(path: str) -> dict[bytes, int]:
    """Read a rank file into a token-to-rank mapping. All 256 single-byte tokens must be present."""
    fields = (
        line.split() for line in Path(path).read_bytes().splitlines() if line.strip()
    )
    ranks = {b64decode(token): int(rank) for token, rank in fields}
    if any(bytes([byte]) not in ranks for byte in range(256)):
        raise ValueError(f"{path} lacks a token for some single byte")
    return ranks


class Codec:
    """Per-worker encoder and decoder. ``substitutes`` replace characters while pre-tokenizing."""

    def __init__(self, ranks: dict[bytes, int], substitutes: dict[int, str]):
        self._transducer = BpeTransducer(ranks)
        self._memo = ChunkCache(lambda chunks: map(self._encode_chunk, chunks))
        self._split = regex.compile(SPLIT_PATTERN)
        self._stand_ins = substitutes
        tokens = {rank: token for token, rank in ranks.items()}
        # The extra last entry is the fallback for unknown ids.
        token_bytes = [tokens.get(id_, "�".encode()) for id_ in range(max(tokens) + 2)]
        self._tokens = pa.array(token_bytes, pa.binary())

    def encode(self, texts: pa.Array) -> pa.BinaryArray:
        """Return the packed token ids of each non-null text."""
        return self._memo.encode(texts)

    def decode(self, encoded: pa.Array, step: int) -> pa.ListArray:
        """Decode each non-null row of ids into a list of text deltas, one per ``step`` ids."""
        if pa.types.is_list(encoded.type):
            ids = encoded.flatten().fill_null(-1).to_numpy().astype(np.uint64)
            lengths = encoded.value_lengths().to_numpy()
        else:
            ids, lengths = unpack_binary(encoded, "<u4")
        n_steps = -(-lengths // step)
        step_sizes = np.minimum(
            np.repeat(lengths, n_steps) - step * concat_ranges(n_steps), step
        )
        tokens = self._tokens.take(np.minimum(ids, len(self._tokens) - 1))
        step_bytes = concat_segments(tokens, step_sizes).to_pylist()
        deltas = []
        for start, end in pairwise(np.unique(lengths_to_offsets(n_steps)).tolist()):
            decoder = Utf8StreamDecoder()
            deltas += map(decoder.feed, step_bytes[start:end])
            deltas[-1] += decoder.close()
        return to_list_array(pa.array(deltas, pa.string()), n_steps)

    def _encode_chunk(self, chunk: str) -> bytes:
        return b"".join(
            [self._transducer.encode(match.encode()) for match in self._matches(chunk)]
        )

    def _matches(self, chunk: str) -> Iterable[str]:
        if chunk.isascii() or max(chunk) <= "\xff":
            return self._split.findall(chunk)
        matches = self._split.finditer(chunk.translate(self._stand_ins))
        return (chunk[match.start() : match.end()] for match in matches)


@cache
def stand_ins() -> dict[int, str]:
    """Map each character that ``regex`` and ``tiktoken`` classify differently to an ASCII one.

    The two libraries may use different Unicode versions, and ``tiktoken``'s determines the ids.
    """
    all_chars = "".join(map(chr, (*range(0xD800), *range(0xE000, sys.maxunicode + 1))))
    single_bytes = {bytes([byte]): byte for byte in range(256)}
    substitutes = {}
    for pattern, substitute in (r"\p{L}+", "x"), (r"\p{N}+", "0"):
        encoding = tiktoken.Encoding(
            "", pat_str=pattern, mergeable_ranks=single_bytes, special_tokens={}
        )
        tiktoken_chars = set(
            map(ord, bytes(encoding.encode_ordinary(all_chars)).decode())
        )
        regex_chars = set(map(ord, "".join(regex.findall(pattern, all_chars))))
        substitutes = dict.fromkeys(regex_chars - tiktoken_chars, "?") | substitutes
        substitutes |= dict.fromkeys(tiktoken_chars - regex_chars, substitute)
    return substitutes


def _broadcast_codec(spark: SparkSession, ranks_path: str) -> Callable[[], Codec]:
    return cache_per_worker(spark, Codec, read_ranks(ranks_path), stand_ins())


def _decode_deltas(encoded: DataFrame, ranks_path: str, step: int) -> Column:
    get_codec = _broadcast_codec(encoded.sparkSession, ranks_path)
    limit_arrow_batches(encoded.sparkSession)
    if encoded.schema["ids"].dataType == BinaryType():
        # Pad a trailing partial id to four bytes so that it decodes as an unknown id.
        ids_expr = "nvl(rpad(ids, int((octet_length(ids) + 3) div 4 * 4), X'FF'), X'')"
    else:
        ids_expr = "nvl(ids, array())"
    return F.arrow_udf(lambda ids: get_codec().decode(ids, step), "array<string>")(
        F.expr(ids_expr)
    )

"""SentencePiece encoding via a lookup table of distinct pre-tokenized words, and decoding."""

from __future__ import annotations

from collections.abc import Iterator
from functools import partial
from pathlib import Path

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from sentencepiece import SentencePieceProcessor

from halfstar.llm.arrays import split_before, get_string_buffers
from halfstar.llm.blocks import build_word_blocks
from halfstar.llm.chunk_table import BLOCK_BYTES, Segmenter, encode_blocks
from halfstar.llm.frames import limit_arrow_batches

SPACE_MARKER = "▁"

# Appending this protobuf to a serialized model overrides its normalizer spec (field 3), disabling
# the character map (2), the dummy prefix (3) and extra whitespace removal (4).
NO_NORMALIZATION_SPEC = bytes([3 << 3 | 2, 6, 2 << 3 | 2, 0, 3 << 3, 0, 4 << 3, 0])


def encode(
    docs: DataFrame,
    model_path: str,
    add_bos: bool = True,
    add_eos: bool = True,
    packed: bool = False,
    block_bytes: int = BLOCK_BYTES,
) -> DataFrame:
    """Return ``doc_id, n_tokens, ids`` for each row, matching SentencePiece's output exactly.

    Texts are normalized and split before each run of whitespace markers. Each distinct word in the
    corpus is segmented once. Models with a piece that spans such a boundary are rejected. If
    ``packed`` is set, ids are returned as little-endian uint32 bytes instead of an array.

    Null text is treated as empty and produces only the BOS and EOS ids. Texts are never truncated.
    Duplicate rows and rows with null ids each produce their own output row. Empty input produces
    empty output, and other columns are ignored.
    """
    encoded = _encode(
        docs, Path(model_path).read_bytes(), add_bos, add_eos, packed, block_bytes
    )
    return encoded.select("doc_id", "n_tokens", "ids")


def decode(encoded: DataFrame, model_path: str) -> DataFrame:
    """Decode packed or array ids with SentencePiece, returning ``doc_id, ids, text`` for each row.

    Null or empty ids decode to the empty string. Other columns are ignored.
    """
    processor = SentencePieceProcessor(model_proto=Path(model_path).read_bytes())

    def decode_batches(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            yield batch.append_column("text", _decode(processor, batch["ids"]))

    limit_arrow_batches(encoded.sparkSession)
    ids_df = encoded.select("doc_id", "ids")
    return ids_df.mapInArrow(decode_batches, f"{ids_df.schema.toDDL()}, text string")


def round_trip(docs: DataFrame, model_path: str) -> DataFrame:
    """Return each row's packed ``ids``, token count, and SHA-256 of the ids and the decoded text.

    Fuses :func:`encode` and :func:`decode` to use one Python worker per task instead of two.
    """
    return _encode(docs, Path(model_path).read_bytes(), with_text=True).selectExpr(
        "doc_id",
        "octet_length(ids) div 4 AS n_tokens",
        "sha2(ids, 256) AS ids_sha256",
        "sha2(text, 256) AS decoded_sha256",
        "ids",
    )


def _encode(
    docs: DataFrame,
    model_proto: bytes,
    add_bos: bool = True,
    add_eos: bool = True,
    packed: bool = True,
    block_bytes: int = BLOCK_BYTES,
    with_text: bool = False,
) -> DataFrame:
    processor = SentencePieceProcessor(model_proto=model_proto)
    _validate_chunkable(
        [processor.id_to_piece(id_) for id_ in range(processor.piece_size())]
    )
    bos_ids = [processor.bos_id()] * add_bos
    eos_ids = [processor.eos_id()] * add_eos
    if -1 in bos_ids + eos_ids:
        raise ValueError("the model lacks the begin or end id that was asked for")

    def pretokenize(texts: pa.Array) -> pa.ListArray:
        normalized = [processor.normalize(text) for text in texts.to_pylist()]
        return _split_at_markers(pa.array(normalized, pa.string()))

    def load_segmenter() -> Segmenter:
        raw_processor = SentencePieceProcessor(
            model_proto=model_proto + NO_NORMALIZATION_SPEC
        )
        return lambda words: pa.array(
            raw_processor.encode(words.to_pylist(), num_threads=1)
        )

    blocks = build_word_blocks(docs, pretokenize, block_bytes)
    decode_fn = partial(_decode, processor) if with_text else None
    return encode_blocks(
        blocks,
        load_segmenter,
        processor.piece_size(),
        bos_ids,
        eos_ids,
        packed,
        decode_fn,
    )


def _decode(processor: SentencePieceProcessor, encoded: pa.Array) -> pa.Array:
    texts = [processor.decode(ids) if ids else "" for ids in map(_unpack_ids, encoded)]
    return pa.array(texts, pa.string())


def _validate_chunkable(pieces: list[str]) -> None:
    if SPACE_MARKER not in pieces or any(
        SPACE_MARKER in piece.lstrip(SPACE_MARKER) for piece in pieces
    ):
        raise ValueError(
            "the model's pieces can cross white space, so words cannot be cut apart"
        )


def _split_at_markers(texts: pa.Array) -> pa.ListArray:
    data, offsets = get_string_buffers(texts)
    byte0, byte1, byte2 = SPACE_MARKER.encode()
    is_marker = np.zeros(len(data), bool)
    is_marker[:-2] = (data[:-2] == byte0) & (data[1:-1] == byte1) & (data[2:] == byte2)
    is_marker[3:] &= ~is_marker[:-3]
    return split_before(data, offsets, is_marker)


def _unpack_ids(ids: pa.Scalar) -> list[int]:
    if not ids.is_valid:
        return []
    if isinstance(ids, pa.ListScalar):
        return ids.values.drop_null().to_numpy().tolist()
    return np.frombuffer(ids.as_buffer(), "<u4").tolist()

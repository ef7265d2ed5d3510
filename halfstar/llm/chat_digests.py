"""Checksums of rendered conversations, used to verify that formatting preserved their content."""

from __future__ import annotations

from collections.abc import Iterable, Iterator
from hashlib import sha256
from itertools import batched, groupby
from operator import itemgetter

import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql.pandas.types import from_arrow_schema

from halfstar.llm.chat import ChatTemplate, parse
from halfstar.llm.frames import SLICE_ROWS, limit_arrow_batches

_SCHEMA = pa.schema(
    {
        "conv_id": pa.int64(),
        "n_turns": pa.int64(),
        "turns_sha256": pa.string(),
        "loss_chars": pa.int64(),
        "loss_sha256": pa.string(),
        "formatted_chars": pa.int64(),
    }
)


def conversation_digests(
    rendered: DataFrame, template: ChatTemplate = ChatTemplate()
) -> DataFrame:
    """Compute counts and SHA-256 digests per conversation from its rendered text and loss mask.

    ``turns_sha256`` covers each turn's role and text, each followed by a newline; ``loss_sha256``
    covers the unescaped text selected by the mask. Partial SHA-256 digests cannot be merged, so all
    parts of a conversation stream through one task in order, regardless of length. A null id is a
    valid grouping key, and duplicate parts are not deduplicated. Empty input returns an empty
    DataFrame, and extra columns are ignored.
    """
    parts = parse(rendered, template).selectExpr(
        "bigint(conv_id) AS conv_id",
        "part",
        "size(turns) AS n_turns",
        r"array_join(transform(turns, t -> concat(t.role, '\n', t.text, '\n')), '') AS turns",
        "loss_text",
        "length(text) AS n_chars",
    )
    limit_arrow_batches(rendered.sparkSession)
    sorted_parts = parts.repartition("conv_id").sortWithinPartitions("conv_id", "part")
    return sorted_parts.mapInArrow(_digest_batches, from_arrow_schema(_SCHEMA))


def _digest_batches(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    parts = (part for batch in batches for part in batch.to_pylist())
    digests = (
        _digest_conversation(*conversation)
        for conversation in groupby(parts, itemgetter("conv_id"))
    )
    for rows in batched(digests, SLICE_ROWS):
        yield pa.record_batch(list(map(list, zip(*rows, strict=True))), schema=_SCHEMA)


def _digest_conversation(conv_id: int | None, parts: Iterable[dict]) -> tuple:
    turns_hash, loss_hash = sha256(), sha256()
    n_turns = loss_chars = n_chars = 0
    for part in parts:
        turns_hash.update(part["turns"].encode())
        loss_hash.update(part["loss_text"].encode())
        n_turns += part["n_turns"]
        loss_chars += len(part["loss_text"])
        n_chars += part["n_chars"]
    return (
        conv_id,
        n_turns,
        turns_hash.hexdigest(),
        loss_chars,
        loss_hash.hexdigest(),
        n_chars,
    )

"""Token alignment between a byte-level BPE tokenizer (A) and a SentencePiece model (B).

A text is split into groups at the byte offsets where both tokenizers end a token. The last A token
and the last B token of a group form a link. Groups map labels or log-probabilities between the two
tokenizations, and corpus-wide link counts identify the best matching A token for each B token.

No text is shuffled. Two linked tokens end with the same bytes, so one is a suffix of the other, and
the size of the link count table is bounded by the vocabularies regardless of corpus size.
"""

from __future__ import annotations

import json
from collections.abc import Iterator
from hashlib import sha256
from itertools import chain, count
from pathlib import Path

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from sentencepiece import SentencePieceProcessor
from tokenizers import Tokenizer

from halfstar.llm.arrays import (
    to_list_array,
    pack_binary,
    concat_segments,
    lengths_to_segment_ids,
    concat_ranges,
    segment_sums,
    unpack_binary,
)
from halfstar.llm.chunks import ChunkCache, cut_into_chunks
from halfstar.llm.diagonals import mark_group_ends
from halfstar.llm.frames import (
    limit_arrow_batches,
    map_slices,
    cache_per_worker,
    sanitize_text,
)
from halfstar.llm.pieces import NO_NORMALIZATION_SPEC, SPACE_MARKER
from halfstar.llm.token_files import validate_chunkable, segment_chunks
from halfstar.operators.lookup import prepare_lookup
from halfstar.operators.ordering import with_sequential_id
from halfstar.operators.relational import aggregate
from halfstar.sources.scratch import materialize

# Broadcast link count tables of up to this many pairs (17 MB); use a join for larger ones.
BROADCAST_PAIRS = 1 << 20

_ALIGNED_SCHEMA = (
    "doc_id long, ids_a binary, ids_b binary, closes_a binary, closes_b binary"
)
_ALIGNMENT_COLUMNS = ("ids_a", "ids_b", "closes_a", "closes_b")
_SCORE_COLUMNS = ("n_links", "n_best", "count_sum")
_SIDE_B_FLAG = 1 << 31
_COUNT_BUFFER_ROWS = 1 << 20


def align_tokens(docs: DataFrame, tokenizer_path: str, model_path: str) -> DataFrame:
    """Return ``doc_id, ids_a, ids_b, closes_a, closes_b, n_a, n_b, n_groups`` for each document.

    B prepends a space to each text, so one is prepended for A too. Special tokens are neither added
    nor recognized. Token ids are packed as little-endian uint32, and the ``closes`` columns hold one
    byte per token, set to 1 if the token ends a group. Use :func:`explode_token_groups` to unpack them.

    A text yields no tokens if it is null or empty, or if either tokenization does not round-trip
    exactly. Texts are never truncated. Duplicate rows and rows with null ids are preserved, empty
    input gives empty output, and other columns are ignored.
    """
    tokenizer_specs = (
        Path(tokenizer_path).read_text(encoding="utf-8"),
        Path(model_path).read_bytes(),
    )
    _validate_chunkable(*tokenizer_specs)
    get_aligner = cache_per_worker(docs.sparkSession, Aligner, *tokenizer_specs)

    def align_batch(batch: pa.RecordBatch) -> dict:
        return {"doc_id": batch["doc_id"], **get_aligner().align(batch["text"])}

    texts = docs.select(F.col("doc_id").cast("long"), sanitize_text())
    return map_slices(
        texts, align_batch, f"{_ALIGNED_SCHEMA}, n_a long, n_b long, n_groups long"
    )


def explode_token_groups(aligned: DataFrame) -> DataFrame:
    """Explode :func:`align_tokens` output into one ``doc_id, position, ids_a, ids_b`` row per group.

    Token ids are returned as arrays.
    """

    def explode_batch(batch: pa.RecordBatch) -> dict:
        n_groups = batch["n_groups"].to_numpy()
        groups = {
            "doc_id": batch["doc_id"].take(lengths_to_segment_ids(n_groups)),
            "position": concat_ranges(n_groups),
        }
        for side in "ab":
            ids = unpack_binary(batch[f"ids_{side}"], "<i4")[0]
            groups[f"ids_{side}"] = to_list_array(
                ids, _group_sizes(batch[f"closes_{side}"])
            )
        return groups

    schema = "doc_id long, position long, ids_a array<int>, ids_b array<int>"
    return map_slices(
        aligned.select("doc_id", "n_groups", *_ALIGNMENT_COLUMNS),
        explode_batch,
        schema,
        "ids_a",
    )


def count_links(aligned: DataFrame) -> DataFrame:
    """Return ``id_a, id_b, n, is_best`` for every token pair linked by :func:`align_tokens`.

    ``is_best`` marks the most frequent pair for each ``id_b``, including all ties.
    """

    def count_partition(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        totals = pa.schema({"pair": pa.int64(), "n": pa.int64()}).empty_table()
        for batch in batches:
            batch_counts = np.unique_counts(_encode_links(*batch.columns))
            totals = pa.concat_tables(
                [totals, pa.table(list(batch_counts), schema=totals.schema)]
            )
            if len(totals) > _COUNT_BUFFER_ROWS:
                totals = _merge_pair_counts(totals)
        yield from _merge_pair_counts(totals).to_batches()

    limit_arrow_batches(aligned.sparkSession)
    partial_counts = aligned.select(*_ALIGNMENT_COLUMNS).mapInArrow(
        count_partition, "pair long, n long"
    )
    id_columns = F.expr("int(pair >> 32) AS id_a"), F.expr(
        "int(pair & 4294967295) AS id_b"
    )
    counts = aggregate(partial_counts, id_columns, "sum(n) AS n")
    return counts.selectExpr("*", "n = max(n) OVER (PARTITION BY id_b) AS is_best")


def score_links(aligned: DataFrame, link_counts: DataFrame) -> DataFrame:
    """Add link frequency scores to each row, using :func:`count_links` output from any corpus.

    ``n_links`` is the row's number of links, ``n_best`` the number that are best pairs, and
    ``count_sum`` the sum of their pair counts. Pairs missing from ``link_counts`` count as 0, and
    rows without tokens score 0. All rows, including duplicates, and all columns are preserved,
    except that the score columns overwrite existing columns of the same name.
    """
    pair_counts = link_counts.selectExpr(
        "bigint(id_a) << 32 | id_b AS pair", "n", "is_best"
    )
    table = pair_counts.limit(BROADCAST_PAIRS + 1).toArrow()
    unscored = aligned.drop(*_SCORE_COLUMNS)
    if len(table) > BROADCAST_PAIRS:
        return _score_with_join(unscored, pair_counts)
    return _score_with_lookup(unscored, table)


def _score_with_join(aligned: DataFrame, pair_counts: DataFrame) -> DataFrame:
    """Join each row's distinct pairs to their counts, spreading hot keys across tasks."""

    def count_row_pairs(batch: pa.RecordBatch) -> dict:
        row_ids = batch["serial"].take(
            lengths_to_segment_ids(batch["n_groups"].to_numpy())
        )
        links = pa.table(
            {
                "serial": row_ids,
                "pair": _encode_links(*batch.select(_ALIGNMENT_COLUMNS).columns),
            }
        )
        row_counts = links.group_by(links.column_names, use_threads=False).aggregate(
            [([], "count_all")]
        )
        return {
            name: row_counts[name].combine_chunks()
            for name in ("serial", "pair", "count_all")
        }

    rows = with_sequential_id(aligned.select(F.struct("*").alias("row")), "serial")
    alignments = rows.select(
        "serial", *(f"row.{name}" for name in ("n_groups", *_ALIGNMENT_COLUMNS))
    )
    links = map_slices(
        alignments, count_row_pairs, "serial long, pair long, count_all long", "ids_a"
    )
    links = materialize(links.withColumnRenamed("count_all", "times"), "links")
    row_scores = aggregate(
        prepare_lookup(links, pair_counts, "pair").attach(links),
        ["serial"],
        "sum(if(is_best, times, 0)) AS n_best",
        "sum(n * times) AS count_sum",
    )
    score_exprs = "row.n_groups AS n_links", *(
        f"nvl({name}, 0) AS {name}" for name in _SCORE_COLUMNS[1:]
    )
    return rows.join(row_scores, "serial", "left").selectExpr("row.*", *score_exprs)


def _score_with_lookup(aligned: DataFrame, table: pa.Table) -> DataFrame:
    broadcast_counts = aligned.sparkSession.sparkContext.broadcast(
        table.combine_chunks()
    )

    def score_batch(ids_a, ids_b, closes_a, closes_b, n_groups):
        pair_counts = broadcast_counts.value
        n_links = n_groups.to_numpy()
        indices = pc.index_in(
            _encode_links(ids_a, ids_b, closes_a, closes_b), pair_counts["pair"]
        )
        indices = indices.fill_null(len(pair_counts)).to_numpy()
        link_stats = (
            np.append(pair_counts[name].to_numpy(), 0)[indices]
            for name in ("is_best", "n")
        )
        sums = [n_links, *(segment_sums(values, n_links) for values in link_stats)]
        return to_list_array(
            np.column_stack(sums).ravel(), np.full(len(n_links), len(sums))
        )

    limit_arrow_batches(aligned.sparkSession)
    scores = F.arrow_udf(score_batch, "array<long>")(*_ALIGNMENT_COLUMNS, "n_groups")
    return aligned.withColumns(
        {name: scores[i] for i, name in enumerate(_SCORE_COLUMNS)}
    )


def groups_digest() -> Column:
    """Return the SHA-256 of an aligned row's groups, serialized as ``a1,a2|b1;a3|b2,b3``.

    Rows without groups get an empty string.
    """
    id_strings_cache: dict[int, pa.Array] = {}

    def digest(ids_a, ids_b, closes_a, closes_b):
        (a, n_a), (b, n_b) = unpack_binary(ids_a, "<u4"), unpack_binary(ids_b, "<u4")
        codes = _interleave_runs(
            (4 * a + unpack_binary(closes_a, "u1")[0], _group_sizes(closes_a)),
            (4 * b + 2 + unpack_binary(closes_b, "u1")[0], _group_sizes(closes_b)),
        )
        id_limit = 1 << int(codes.max(initial=0) // 4).bit_length()
        if id_limit not in id_strings_cache:
            # Precompute four strings per id: side A or B, inside a group or at its end.
            id_strings_cache[id_limit] = pa.array(
                [f"{id_}{sep}" for id_ in range(id_limit) for sep in ",|,;"]
            )
        serialized = concat_segments(
            id_strings_cache[id_limit].take(codes), n_a + n_b
        ).to_pylist()
        digests = [sha256(text[:-1]).hexdigest() if text else "" for text in serialized]
        return pa.array(digests, pa.string())

    return F.arrow_udf(digest, "string")(*_ALIGNMENT_COLUMNS)


class Aligner:
    """Per-worker alignment state: both tokenizers, their vocabularies and a chunk cache."""

    def __init__(self, tokenizer_json: str, model_proto: bytes):
        self._a = Tokenizer.from_str(tokenizer_json)
        self._a.encode_special_tokens = True
        self._b = SentencePieceProcessor(
            model_proto=model_proto + NO_NORMALIZATION_SPEC
        )
        self._normalize = SentencePieceProcessor(model_proto=model_proto).normalize
        self._spellings = _byte_level_token_bytes(self._a), _sentencepiece_token_bytes(
            self._b
        )
        self._sizes = [
            pc.binary_length(token_bytes).to_numpy() for token_bytes in self._spellings
        ]
        self._memo = ChunkCache(self._encode_chunks)

    def align(self, texts: pa.Array) -> dict:
        """Compute the :func:`align_tokens` columns for non-null texts."""
        (a, n_a), (b, n_b) = self._tokens(texts)
        closes_a, closes_b = mark_group_ends(
            self._sizes[0][a].cumsum(), self._sizes[1][b].cumsum()
        )
        return {
            "ids_a": pack_binary(a, n_a),
            "ids_b": pack_binary(b, n_b),
            "closes_a": pack_binary(closes_a.view(np.uint8), n_a),
            "closes_b": pack_binary(closes_b.view(np.uint8), n_b),
            "n_a": n_a,
            "n_b": n_b,
            "n_groups": segment_sums(closes_a, n_a),
        }

    def _tokens(self, texts: pa.Array) -> list[tuple[np.ndarray, np.ndarray]]:
        """Return the flattened token ids and per-text token counts for each tokenizer."""
        prefixed = pc.binary_join_element_wise("", texts.cast(pa.string()), " ")
        all_ids, n_total = unpack_binary(self._memo.encode(prefixed), "<u4")
        is_b = all_ids >= _SIDE_B_FLAG
        n_b = segment_sums(is_b, n_total)
        sides = [
            (all_ids.compress(~is_b), n_total - n_b),
            (all_ids.compress(is_b) - _SIDE_B_FLAG, n_b),
        ]

        normalized = [
            self._normalize(text) for text in texts.cast(pa.binary()).to_pylist()
        ]
        decoded = [
            pa.array([text.replace(SPACE_MARKER.encode(), b" ") for text in normalized])
        ]
        for (ids, n), token_bytes in zip(sides, self._spellings, strict=True):
            decoded.append(concat_segments(token_bytes.take(ids), n))
        is_lossless = np.all(
            [pc.equal(actual, prefixed.cast(pa.binary())) for actual in decoded], axis=0
        )
        return [(ids[np.repeat(is_lossless, n)], n * is_lossless) for ids, n in sides]

    def _encode_chunks(self, chunks: list[str]) -> list[bytes]:
        """Encode each chunk as its A ids followed by its B ids, which have the high bit set."""
        a = segment_chunks(self._a, self._sizes[0], pa.array(chunks, pa.string()))
        b = self._b.encode(chunks, num_threads=1)
        n_a = a.value_lengths().to_numpy()
        n_b = np.fromiter(map(len, b), np.int64)
        flagged_b = np.fromiter(chain.from_iterable(b), np.uint32) + _SIDE_B_FLAG
        all_ids = _interleave_runs((a.values.to_numpy(), n_a), (flagged_b, n_b))
        return pack_binary(all_ids, n_a + n_b).to_pylist()


def _validate_chunkable(tokenizer_json: str, model_proto: bytes) -> None:
    validate_chunkable(json.loads(tokenizer_json))
    pieces = _sentencepiece_token_bytes(SentencePieceProcessor(model_proto=model_proto))
    if len(cut_into_chunks(pieces.view(pa.string())).values) > len(pieces):
        raise ValueError("the model's pieces can cross white space or stops")


def _byte_level_token_bytes(tokenizer: Tokenizer) -> pa.BinaryArray:
    """Return the raw bytes of each token, indexed by id.

    The vocabulary maps visible bytes to themselves and all others to code points from U+0100 up.
    """
    substitutes = map(chr, count(256))
    is_visible = [chr(byte).isprintable() and byte != ord(" ") for byte in range(256)]
    char_to_byte = {
        chr(byte) if is_visible[byte] else next(substitutes): byte
        for byte in range(256)
    }
    added_tokens = tokenizer.get_added_tokens_decoder()
    token_bytes = {
        id_: (
            token.encode()
            if id_ in added_tokens
            else bytes(map(char_to_byte.get, token))
        )
        for token, id_ in tokenizer.get_vocab().items()
    }
    return pa.array(
        [token_bytes.get(id_, b"") for id_ in range(max(token_bytes) + 1)], pa.binary()
    )


def _sentencepiece_token_bytes(processor: SentencePieceProcessor) -> pa.BinaryArray:
    """Return the raw bytes of each token by id, decoding space markers and ``<0xHH>`` byte pieces."""
    token_bytes = [
        (
            bytes.fromhex(piece[3:5])
            if processor.is_byte(id_)
            else piece.replace(SPACE_MARKER, " ").encode()
        )
        for id_, piece in enumerate(
            map(processor.id_to_piece, range(processor.piece_size()))
        )
    ]
    return pa.array(token_bytes, pa.binary())


def _interleave_runs(*sides: tuple[np.ndarray, np.ndarray]) -> np.ndarray:
    """Interleave runs round-robin from ``sides``, each a ``(values, run_lengths)`` pair."""
    lengths = np.column_stack([run_lengths for _, run_lengths in sides])
    starts = lengths.cumsum().reshape(lengths.shape) - lengths
    merged = np.empty(lengths.sum(), "<u4")
    for (values, run_lengths), run_starts in zip(sides, starts.T, strict=True):
        merged[concat_ranges(run_lengths, run_starts)] = values
    return merged


def _group_sizes(group_end_flags: pa.Array) -> np.ndarray:
    return np.diff(np.flatnonzero(unpack_binary(group_end_flags, "?")[0]), prepend=-1)


def _encode_links(
    ids_a: pa.Array, ids_b: pa.Array, closes_a: pa.Array, closes_b: pa.Array
) -> np.ndarray:
    """Pack each link into an int64 key, with the A id in the upper 32 bits."""
    a = unpack_binary(ids_a, "<u4")[0].compress(unpack_binary(closes_a, "?")[0])
    b = unpack_binary(ids_b, "<u4")[0].compress(unpack_binary(closes_b, "?")[0])
    return a.astype(np.int64) << 32 | b


def _merge_pair_counts(partial_counts: pa.Table) -> pa.Table:
    totals = partial_counts.group_by("pair", use_threads=False).aggregate(
        [("n", "sum")]
    )
    return totals.select(["pair", "n_sum"]).rename_columns(["pair", "n"])

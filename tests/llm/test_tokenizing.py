"""Tests for SentencePiece ids and ORC token files against reference tokenizers on unchunked text."""

import random
import zlib
from hashlib import sha256
from itertools import accumulate

import numpy as np
import pyarrow as pa
import pytest
from pyarrow import orc
from sentencepiece import SentencePieceProcessor
from tokenizers import Tokenizer

from halfstar.llm import jobs, pieces
from halfstar.llm.chunks import cut_into_chunks
from halfstar.llm.token_files import _token_byte_lengths, segment_chunks, write_tokens
from halfstar.sources.tables import small_table
from tests.helpers import assert_same_rows, get_physical_plan, run_sql, to_tuples
from tests.llm.corpus import (
    documents,
    make_edge_case_rows,
    generate_text,
    add_conflicting_columns,
)


@pytest.fixture(scope="module")
def piece_model():
    return jobs.resolve_tokenizer_path(jobs.SENTENCEPIECE_MODEL_FILE)


@pytest.fixture(scope="module")
def byte_model():
    return jobs.resolve_tokenizer_path(jobs.BYTE_TOKENIZER_FILE)


def test_encode_and_decode_match_sentencepiece_on_edge_cases(spark, piece_model):
    tokenizer = SentencePieceProcessor(model_file=piece_model)
    rows = make_edge_case_rows()
    expected = [
        (id_, tokenizer.encode(text or "", add_bos=True, add_eos=True))
        for id_, text in rows
    ]
    encoded_df = pieces.encode(
        add_conflicting_columns(documents(spark, rows)), piece_model, block_bytes=1
    )
    assert_same_rows(
        pieces.decode(add_conflicting_columns(encoded_df), piece_model),
        [(id_, ids, tokenizer.decode(ids)) for id_, ids in expected],
    )


def test_handles_null_and_empty_values_without_bos_and_eos(spark, piece_model):
    encoded_df = pieces.encode(
        documents(spark, [(1, None), (2, "")]), piece_model, False, False
    )
    assert_same_rows(encoded_df, [(1, 0, []), (2, 0, [])])
    empty_ids_df = small_table(
        spark, [(1, None), (2, [])], "doc_id long, ids array<int>"
    )
    assert_same_rows(
        pieces.decode(empty_ids_df, piece_model).select("text"), [("",), ("",)]
    )


def test_rejects_piece_spanning_whitespace():
    with pytest.raises(ValueError, match="cross white space"):
        pieces._validate_chunkable(["▁", "▁of▁the"])


def test_round_trip_job_digests_match_sentencepiece(spark, small, piece_model):
    tokenizer = SentencePieceProcessor(model_file=piece_model)
    expected = []
    for doc_id, text in to_tuples(run_sql(small, "SELECT doc_id, text FROM documents")):
        ids = tokenizer.encode(text, add_bos=True, add_eos=True)
        digests = sha256(np.array(ids, "<u4")), sha256(tokenizer.decode(ids).encode())
        expected.append((doc_id, len(ids), *(digest.hexdigest() for digest in digests)))
    assert_same_rows(jobs.sentencepiece_round_trip(spark, small), expected)


def test_token_files_store_edge_case_rows_in_doc_id_order(spark, byte_model, tmp_path):
    tokenizer = Tokenizer.from_file(byte_model)
    rows = make_edge_case_rows()
    docs = add_conflicting_columns(documents(spark, rows[::-1]))
    files = write_tokens(
        docs, byte_model, str(tmp_path / "ids"), end_id=2, block_bytes=1
    )
    stored_df = files.with_start(files.documents()).select(
        "start", "doc_id", "n_tokens", "ids"
    )
    starts, doc_ids, lengths, ids = zip(*sorted(to_tuples(stored_df)), strict=True)
    assert list(starts) == [0, *accumulate(lengths)][:-1]
    assert doc_ids[0] is None and list(doc_ids[1:]) == sorted(doc_ids[1:])
    encodings = [
        (id_, tokenizer.encode(text or "", add_special_tokens=False))
        for id_, text in rows
    ]
    expected = [(id_, [*encoding.ids, 2]) for id_, encoding in encodings]
    assert_same_rows(list(zip(doc_ids, ids, strict=True)), expected)


def test_chunking_preserves_token_ids(byte_model):
    tokenizer = Tokenizer.from_file(byte_model)
    rng = random.Random(0)
    fragments = [
        *" \n\t.,'!aZ7é×\u00a0\u2003\u3000\x1c▁",
        "  ",
        "'s",
        "the",
        "<|endoftext|>",
    ]
    texts = ["".join(rng.choices(fragments, k=12)) for _ in range(5_000)]
    chunked = cut_into_chunks(pa.array(texts))
    distinct_chunks = chunked.flatten().unique()
    segmented = segment_chunks(
        tokenizer, _token_byte_lengths(tokenizer), distinct_chunks
    )
    ids_by_chunk = dict(
        zip(distinct_chunks.to_pylist(), segmented.to_pylist(), strict=True)
    )
    for text, chunks in zip(texts, chunked.to_pylist(), strict=True):
        assert [
            id_ for chunk in chunks for id_ in ids_by_chunk[chunk]
        ] == tokenizer.encode(text).ids


def test_token_files_are_striped_and_indexed_for_pruning(spark, byte_model, tmp_path):
    docs = documents(spark, [(2 * n, generate_text(n, 40)) for n in range(6_000)])
    files = write_tokens(
        docs, byte_model, str(tmp_path / "ids"), 2, stripe_bytes=100_000
    )
    (path,) = (tmp_path / "ids" / "tokens").glob("*/*.orc")
    orc_file = orc.ORCFile(path)
    assert orc_file.nstripes > 1
    assert (orc_file.row_index_stride, orc_file.file_version) == (1_000, "0.12")
    assert orc_file.read(["doc_id"])["doc_id"].to_pylist() == list(range(0, 12_000, 2))

    hadoop = spark._jvm.org.apache.hadoop
    jvm_orc = spark._jvm.org.apache.orc.OrcFile
    options = jvm_orc.readerOptions(hadoop.conf.Configuration())
    reader = jvm_orc.createReader(hadoop.fs.Path(str(path)), options)
    footer = reader.rows().readStripeFooter(reader.getStripes().get(0)).toString()
    assert "BLOOM_FILTER" in footer and "DIRECT_V2" in footer

    assert "EqualTo(doc_id,5000)" in get_physical_plan(files.fetch(5_000))
    assert [len(to_tuples(files.fetch(doc_id))) for doc_id in (5_000, 5_001, -1)] == [
        1,
        0,
        0,
    ]
    with pytest.raises(FileExistsError):
        write_tokens(docs, byte_model, files.path, 2)


def test_token_file_job_returns_offsets_and_checksums(spark, small, byte_model):
    tokenizer = Tokenizer.from_file(byte_model)
    expected = []
    offset = 0
    for doc_id, text in to_tuples(
        run_sql(small, "SELECT doc_id, text FROM documents ORDER BY 1")
    ):
        ids = [*tokenizer.encode(text, add_special_tokens=False).ids, 2]
        expected.append((doc_id, offset, len(ids), zlib.crc32(np.array(ids, "<u4"))))
        offset += len(ids)
    assert_same_rows(jobs.token_id_files(spark, small), expected)


def test_rejects_normalizing_tokenizer(spark, tmp_path):
    lowercasing_model = jobs.resolve_tokenizer_path("word_bpe_49k.json")
    with pytest.raises(ValueError, match="byte-level"):
        write_tokens(documents(spark, []), lowercasing_model, str(tmp_path), 2)


def test_empty_input_returns_no_token_ids(spark, piece_model, byte_model, tmp_path):
    empty_df = documents(spark, [])
    assert to_tuples(pieces.round_trip(empty_df, piece_model)) == []
    files = write_tokens(empty_df, byte_model, str(tmp_path / "ids"), 2)
    assert to_tuples(files.with_start(files.documents())) == []

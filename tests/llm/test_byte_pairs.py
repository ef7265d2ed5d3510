"""Test the BPE transducer and UTF-8 decoder against tiktoken, naive BPE and bytes.decode."""

import random
from hashlib import sha256
from itertools import pairwise

import numpy as np
import pyarrow as pa
import pytest
import tiktoken

from halfstar.llm import byte_pairs, jobs
from halfstar.llm.chunks import ChunkCache
from halfstar.llm.transducer import START_STATE, BpeTransducer
from halfstar.llm.utf8 import Utf8StreamDecoder
from halfstar.sources.tables import small_table
from tests.helpers import assert_same_rows, get_physical_plan, run_sql, to_tuples
from tests.llm.corpus import (
    documents,
    make_edge_case_rows,
    generate_tokenizer_fuzz_texts,
    add_conflicting_columns,
)


@pytest.fixture(scope="module")
def path():
    return jobs.resolve_tokenizer_path(jobs.BYTE_RANKS_FILE)


@pytest.fixture(scope="module")
def ranks(path):
    return byte_pairs.read_ranks(path)


@pytest.fixture(scope="module")
def library(ranks):
    pattern = byte_pairs.SPLIT_PATTERN
    encoding = tiktoken.Encoding(
        "test", pat_str=pattern, mergeable_ranks=ranks, special_tokens={}
    )
    return lambda text: pack_token_ids(encoding.encode_ordinary(text or ""))


def pack_token_ids(ids):
    return np.array(ids, "<u4").tobytes()


def digest(data):
    return sha256(data).hexdigest()


def apply_bpe_merges(piece, ranks):
    parts = [piece] if piece in ranks else [bytes([byte]) for byte in piece]
    while merges := [
        (ranks[a + b], i) for i, (a, b) in enumerate(pairwise(parts)) if a + b in ranks
    ]:
        _, pos = min(merges)
        parts[pos : pos + 2] = [parts[pos] + parts[pos + 1]]
    return pack_token_ids([ranks[part] for part in parts])


@pytest.mark.parametrize("max_transitions", [5, 100_000])
def test_transducer_matches_naive_bpe_for_random_ranks(max_transitions):
    # Tokens and ranks are random, so some tokens are unreachable and some rank before their parts.
    rng = random.Random(0)
    for _ in range(150):
        tokens = [bytes(rng.choices(b"abc", k=rng.randint(2, 5))) for _ in range(40)]
        ranks = {
            token: i
            for i, token in enumerate(dict.fromkeys([b"a", b"b", b"c", *tokens]))
        }
        transducer = BpeTransducer(ranks, max_transitions)
        for _ in range(60):
            piece = bytes(rng.choices(b"aabc", k=rng.randint(0, 24)))
            assert transducer.encode(piece) == apply_bpe_merges(piece, ranks)


@pytest.mark.parametrize(
    "unit", ["a", " ", "=", "ab", "therethe", "0123456789", "日本語"]
)
def test_tokens_are_emitted_after_a_bounded_lookahead(ranks, library, unit):
    transducer = BpeTransducer(ranks)
    state = START_STATE
    emitted = b""
    max_token_len = max(map(len, ranks))
    for byte in (unit * 2_000).encode():
        output, state = transducer.feed(state, bytes([byte]))
        emitted += output
        assert len(state[0]) <= 3 * max_token_len
    assert emitted + transducer.flush(state) == library(unit * 2_000)


def test_codec_matches_tiktoken_on_fuzzed_and_unicode_text(ranks, library):
    characters = [
        chr(code) for code in range(0, 0x40000, 7) if not 0xD800 <= code < 0xE000
    ]
    texts = [
        *generate_tokenizer_fuzz_texts(4_000),
        *(f"a{char}'s {char}1{char} " for char in characters),
    ]
    encoded = byte_pairs.Codec(ranks, byte_pairs.stand_ins()).encode(pa.array(texts))
    assert encoded.to_pylist() == list(map(library, texts))


def test_full_chunk_cache_does_not_change_results():
    cache = ChunkCache(lambda chunks: map(str.encode, chunks), 1_000)
    texts = generate_tokenizer_fuzz_texts(300)
    for start in range(0, len(texts), 20):
        batch = texts[start : start + 30]
        assert cache.encode(pa.array(batch)).to_pylist() == list(map(str.encode, batch))


def test_stream_decoder_matches_python_on_invalid_utf8_at_any_chunk_boundary():
    rng = random.Random(0)
    decoder = Utf8StreamDecoder()
    alphabet = (
        b"a\x7f\x80\x8f\x90\x9f\xa0\xbf\xc0\xc2\xdf\xe0\xe1\xed\xef\xf0\xf1\xf4\xf5\xff"
    )
    for _ in range(30_000):
        chunks = [bytes(rng.choices(alphabet, k=rng.randint(0, 4))) for _ in range(4)]
        decoded = "".join(map(decoder.feed, chunks)) + decoder.close()
        assert decoded == b"".join(chunks).decode(errors="replace")


def test_edge_case_rows_round_trip(spark, path, library):
    rows = make_edge_case_rows()
    docs_df = add_conflicting_columns(documents(spark, rows))
    encoded_df = byte_pairs.encode(docs_df, path)
    assert encoded_df.columns == [*docs_df.columns, "n_tokens"]
    decoded_df = byte_pairs.decode(encoded_df, path).select(
        "doc_id", "ids", "n_tokens", "text"
    )
    expected = [
        (doc_id, ids := library(text), len(ids) // 4, text or "")
        for doc_id, text in rows
    ]
    assert_same_rows(decoded_df, expected)
    assert_same_rows(
        byte_pairs.round_trip(docs_df, path), [(*row[:2], row[3]) for row in expected]
    )
    assert (
        to_tuples(byte_pairs.decode(byte_pairs.encode(docs_df.limit(0), path), path))
        == []
    )


def test_multibyte_character_is_emitted_with_its_last_token(spark, path, ranks):
    emoji_ids = [ranks[bytes([byte])] for byte in "🙂".encode()]
    rows = [[ranks[b"a"], *emoji_ids], emoji_ids[:2], [None, -5, 10**6], [], None]
    encoded_df = small_table(spark, enumerate(rows), "n long, ids array<int>")
    assert_same_rows(
        byte_pairs.decode_incrementally(encoded_df, path).select("n", "deltas"),
        enumerate([["a", "", "", "", "🙂"], ["", "�"], ["�"] * 3, [], []]),
    )
    truncated_df = small_table(
        spark, [(pack_token_ids(emoji_ids) + b"\0",), (None,)], "ids binary"
    )
    assert_same_rows(
        byte_pairs.decode(truncated_df, path).select("text"), [("🙂�",), ("",)]
    )


def test_ranks_must_cover_every_byte(tmp_path):
    (tmp_path / "ranks").write_text("YQ== 0\n")
    with pytest.raises(ValueError, match="single byte"):
        byte_pairs.read_ranks(str(tmp_path / "ranks"))


def test_job_matches_tiktoken_without_a_shuffle(spark, small, library):
    expected = [
        (doc_id, len(ids := library(text)) // 4, digest(ids), digest(text.encode()))
        for doc_id, text in to_tuples(
            run_sql(small, "SELECT doc_id, text FROM documents")
        )
    ]
    result_df = jobs.byte_pair_round_trip(spark, small)
    assert "Exchange" not in get_physical_plan(result_df)
    assert_same_rows(result_df, expected)

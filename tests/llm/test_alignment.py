"""Test tokenizer alignment against a reference that encodes whole texts and intersects offsets."""

from collections import Counter
from hashlib import sha256
from itertools import accumulate

import numpy as np
import pyarrow as pa
import pyarrow.parquet as pq
import pytest
from sentencepiece import SentencePieceProcessor
from tokenizers import Tokenizer

from halfstar.llm import alignment, diagonals, jobs
from halfstar.operators import lookup
from halfstar.sources.tables import small_table
from tests.helpers import assert_same_rows, get_physical_plan, run_sql, to_tuples
from tests.llm.corpus import (
    documents,
    make_edge_case_rows,
    generate_tokenizer_fuzz_texts,
    add_conflicting_columns,
)


@pytest.fixture(scope="module")
def paths():
    return jobs.resolve_tokenizer_path(
        jobs.BYTE_TOKENIZER_FILE
    ), jobs.resolve_tokenizer_path(jobs.SENTENCEPIECE_MODEL_FILE)


@pytest.fixture(scope="module")
def plain_groups(paths):
    tokenizer_a = Tokenizer.from_file(paths[0])
    tokenizer_b = SentencePieceProcessor(model_file=paths[1])
    tokenizer_a.encode_special_tokens = True

    def piece_to_bytes(token_id):
        piece = tokenizer_b.id_to_piece(token_id).replace("▁", " ")
        return (
            bytes([int(piece[1:-1], 16)])
            if tokenizer_b.is_byte(token_id)
            else piece.encode()
        )

    def split_at_boundaries(ids, sizes, boundaries):
        groups = [[]]
        for token_id, end in zip(ids, accumulate(sizes), strict=True):
            groups[-1].append(token_id)
            groups += [[]] if end in boundaries else []
        return groups[:-1]

    def align_text(text):
        ids_b = tokenizer_b.encode(text or "")
        if not text or b"".join(map(piece_to_bytes, ids_b)) != f" {text}".encode():
            return []
        encoding_a = tokenizer_a.encode(f" {text}", add_special_tokens=False)
        sizes_a = list(map(len, encoding_a.tokens))
        sizes_b = [len(piece_to_bytes(token_id)) for token_id in ids_b]
        boundaries = set(accumulate(sizes_a)) & set(accumulate(sizes_b))
        sides = split_at_boundaries(
            encoding_a.ids, sizes_a, boundaries
        ), split_at_boundaries(ids_b, sizes_b, boundaries)
        return list(zip(*sides, strict=True))

    return align_text


def build_reference_report(rows, align_text):
    aligned_docs = [(doc_id, align_text(text)) for doc_id, text in rows]
    link_counts = Counter(
        (a[-1], b[-1]) for _, groups in aligned_docs for a, b in groups
    )
    max_count_by_b = {b: n for (_, b), n in reversed(link_counts.most_common())}
    for doc_id, groups in aligned_docs:
        serialized = ";".join(
            "|".join(",".join(map(str, side)) for side in group) for group in groups
        )
        links = [(link_counts[a[-1], b[-1]], max_count_by_b[b[-1]]) for a, b in groups]
        yield (
            doc_id,
            *(sum(len(group[side]) for group in groups) for side in (0, 1)),
            len(groups),
            len(links),
            sum(n == max_count for n, max_count in links),
            sum(n for n, _ in links),
            sha256(serialized.encode()).hexdigest() if groups else "",
        )


@pytest.mark.parametrize("lane_tokens", [1, 7, 64, 10**6])
@pytest.mark.parametrize("agreement", [0, 0.3, 0.9, 0.999, 1])
def test_mark_group_ends_finds_exactly_the_common_offsets(lane_tokens, agreement):
    rng = np.random.default_rng(0)
    for size in (0, 1, 2, 3, 50, 3_000):
        is_common = rng.random(size) < agreement
        is_a = rng.random(size) < 0.5
        is_common[-1:] = True
        ends_a = np.flatnonzero(is_common | is_a)
        ends_b = np.flatnonzero(is_common | ~is_a)
        is_group_end_a, is_group_end_b = diagonals.mark_group_ends(
            ends_a, ends_b, lane_tokens
        )
        assert np.array_equal(is_group_end_a, is_common[ends_a]) and np.array_equal(
            is_group_end_b, is_common[ends_b]
        )


def test_one_to_one_run_uses_logarithmic_probe_count():
    class ProbeCountingArray(np.ndarray):
        probes = 0

        def take(self, *args, **kwargs):
            ProbeCountingArray.probes += 1
            return np.asarray(self).take(*args, **kwargs)

    ends = np.arange(1 << 16)
    diagonals.mark_group_ends(
        ends.view(ProbeCountingArray), np.delete(ends, 1 << 15), lane_tokens=1 << 20
    )
    assert 30 <= ProbeCountingArray.probes <= 40


def test_token_groups_match_reference_on_edge_cases(spark, paths, plain_groups):
    rows = [row for row in make_edge_case_rows() if len(row[1] or "") < 10**5]
    rows += enumerate(generate_tokenizer_fuzz_texts(1_500), 200)
    aligned_df = alignment.align_tokens(
        add_conflicting_columns(documents(spark, rows)), *paths
    )
    assert "Exchange" not in get_physical_plan(aligned_df)
    expected = [
        (doc_id, i, *group)
        for doc_id, text in rows
        for i, group in enumerate(plain_groups(text))
    ]
    assert_same_rows(
        alignment.explode_token_groups(add_conflicting_columns(aligned_df)), expected
    )


def test_scores_links_with_counts_from_another_corpus(spark, paths, plain_groups):
    (ids_a, ids_b), _ = plain_groups("the cat")
    counts_df = small_table(
        spark,
        [(*ids_a, *ids_b, 7, True)],
        "id_a int, id_b int, n long, is_best boolean",
    )
    aligned_df = alignment.align_tokens(
        documents(spark, [(1, "the cat the"), (2, None)]), *paths
    )
    score_columns = "doc_id", "n_links", "n_best", "count_sum"
    scored_df = alignment.score_links(add_conflicting_columns(aligned_df), counts_df)
    assert_same_rows(scored_df.select(*score_columns), [(1, 3, 2, 14), (2, 0, 0, 0)])
    unmatched_df = alignment.score_links(aligned_df, counts_df.limit(0))
    assert_same_rows(unmatched_df.select(*score_columns), [(1, 3, 0, 0), (2, 0, 0, 0)])


def test_falls_back_to_join_when_counts_exceed_broadcast_limit(
    spark, paths, plain_groups, without_broadcasts, monkeypatch
):
    monkeypatch.setattr(alignment, "BROADCAST_PAIRS", 10)
    monkeypatch.setattr(lookup, "HOT_KEY_ROWS", 20)
    rows = [row for row in make_edge_case_rows() if len(row[1] or "") < 10**5]
    rows += enumerate(generate_tokenizer_fuzz_texts(300), 200)
    aligned_df = alignment.align_tokens(documents(spark, rows), *paths)
    conflicting_df = add_conflicting_columns(aligned_df).selectExpr(
        "*", "'extra' AS n_best"
    )
    scored_df = alignment.score_links(conflicting_df, alignment.count_links(aligned_df))
    assert scored_df.columns == [
        *conflicting_df.columns[:-1],
        "n_links",
        "n_best",
        "count_sum",
    ]
    assert "_lane_of_pair" in get_physical_plan(scored_df)
    counts_df = scored_df.select(
        "doc_id", "n_a", "n_b", "n_groups", "n_links", "n_best", "count_sum"
    )
    assert_same_rows(
        counts_df, [row[:-1] for row in build_reference_report(rows, plain_groups)]
    )


@pytest.mark.parametrize("table", ["ordinary", "odd", "empty"])
def test_alignment_job_matches_reference(spark, small, tmp_path, plain_groups, table):
    rows = {
        "ordinary": lambda: to_tuples(
            run_sql(small, "SELECT doc_id, text FROM documents")
        ),
        "odd": lambda: [
            *make_edge_case_rows(),
            *enumerate(generate_tokenizer_fuzz_texts(500), 200),
        ],
        "empty": list,
    }[table]()
    schema = pa.schema({"doc_id": pa.int64(), "text": pa.string()})
    records = [dict(zip(schema.names, row, strict=True)) for row in rows]
    pq.write_table(
        pa.Table.from_pylist(records, schema), tmp_path / "documents.parquet"
    )
    result_df = jobs.tokenizer_alignment(spark, str(tmp_path))
    assert get_physical_plan(result_df).count("ArrowEvalPython") == 1
    assert_same_rows(result_df, build_reference_report(rows, plain_groups))

"""Test containment search against a brute-force comparison of all item/document pairs."""

import re

import numpy as np
import pyarrow as pa
import pyarrow.parquet as pq
import pytest

from halfstar.llm import jobs, jobs_sql
from halfstar.llm.bloom import build_bloom_filter
from halfstar.llm.decontamination import (
    ContainmentConfig,
    contamination_report,
    drop_contaminated,
    find_leaks,
)
from halfstar.sources.tables import read_table, small_table
from tests.helpers import assert_same_rows, run_sql, to_tuples
from tests.llm.corpus import (
    documents,
    replace_random_words,
    make_edge_case_rows,
    generate_text,
    add_conflicting_columns,
)


def make_benchmark_df(spark, rows):
    return small_table(spark, rows, "item_id long, text string")


def shingles(text):
    words = re.findall(r"[a-z0-9]+", text.lower())
    return {tuple(words[i : i + 5]) for i in range(len(words) - 4)}


def search(spark, texts, items, config=ContainmentConfig()):
    leaks_df = find_leaks(
        documents(spark, enumerate(texts)),
        make_benchmark_df(spark, enumerate(items)),
        config,
    )
    return sorted(to_tuples(leaks_df.select("doc_id", "item_id", "containment")))


@pytest.mark.parametrize(
    ("max_bytes", "most_others"), [(1 << 20, 5), (4_096, 10**4), (1, 10**5)]
)
def test_bloom_filter_has_no_false_negatives_and_bounded_false_positives(
    spark, max_bytes, most_others
):
    hashes = np.random.default_rng(0).integers(2**64, size=105_000, dtype=np.uint64)
    members_df = small_table(
        spark, zip(hashes[:5_000].view(np.int64).tolist()), "hash long"
    )
    positives = build_bloom_filter(members_df, 5_000, max_bytes).passing(hashes)
    assert (
        positives[:5_000].tolist() == list(range(5_000))
        and len(positives) <= 5_000 + most_others
    )


@pytest.mark.parametrize("filter_bytes", [1 << 20, 1])
def test_search_matches_brute_force_across_item_sizes(spark, filter_bytes):
    items = [generate_text(size, size) for size in (*range(5, 70), 130, 300, 1_100)]
    texts = []
    for seed, item in enumerate(items, 10_000):
        words = item.split()
        middle = len(words) // 2
        filler = generate_text(seed, 10 ** (seed % 4))
        texts += [
            f"{filler} {item} {filler}",
            f"{filler} {replace_random_words(item, seed, 1)}",
            " ".join(words[: 4 + round(0.8 * (len(words) - 4))]),
            " ".join([*words[middle:], filler, *words[:middle]]),
        ]
    doc_shingles, item_shingles = (
        [shingles(text) for text in side] for side in (texts, items)
    )
    scores = [
        (t, i, len(a & b) / len(b))
        for t, a in enumerate(doc_shingles)
        for i, b in enumerate(item_shingles)
    ]
    assert sum(0.7 < containment < 0.8 for *_, containment in scores) > 20
    actual = search(spark, texts, items, ContainmentConfig(filter_bytes=filter_bytes))
    assert actual == [row for row in scores if row[2] >= 0.8]


def test_items_shorter_than_a_shingle_are_found_inside_texts(spark):
    items = ["a", "b c", "d e f", "g h i j", "k l m n o", "?!", "c b"]
    texts = [
        "x A, b c; d e f g h i j k l m n o x",
        "ax b x c d e",
        "f g h i",
        "j",
        "",
        "c b",
    ]
    assert search(spark, texts, items) == [
        *((0, item_id, 1.0) for item_id in range(5)),
        (5, 6, 1.0),
    ]


def test_scripts_without_spaces_are_searched_by_character(spark):
    # Synthetic benchmark questions.
    items = [
        "哪条河流经这座古老的城市？",
        "どの川が町を流れますか",
        "แม่น้ำสายใดไหลผ่านเมือง",
    ]
    texts = [
        f"他问，{items[0][:-1]}。",
        f"あの{items[1]}と",
        f"ถามว่า{items[2]}นี้",
        "古老的城市",
    ]
    assert search(spark, texts, items) == [(i, i, 1.0) for i in range(3)]


def test_corpus_is_scanned_once_for_a_large_benchmark(spark, small, written_plans):
    docs_df = read_table(spark, small, "documents")
    plan_offset = len(written_plans)
    text_expr = "array_join(transform(sequence(1, 30), n -> hex(xxhash64(id, n))), ' ')"
    items_df = spark.range(10_000).selectExpr(
        "id + 1000000 AS item_id", f"{text_expr} AS text"
    )
    leaks_df = find_leaks(
        docs_df, items_df.union(read_table(spark, small, "benchmark"))
    )
    assert (
        sum(
            "ReadSchema: struct<doc_id:bigint,text:" in p
            for p in written_plans[plan_offset:]
        )
        == 1
    )
    expected_sql = (
        f"SELECT doc_id, unnest(item_ids) FROM ({jobs_sql.CONTAINED_BENCHMARK_ITEMS})"
    )
    assert_same_rows(leaks_df.select("doc_id", "item_id"), run_sql(small, expected_sql))


def test_edge_case_rows_and_phrase_matching(spark):
    # A synthetic benchmark question.
    question = "Which river flows through the old town of Zuvreol, and why?"
    items = [
        (1, question),
        (1, question),
        (2, None),
        (3, "?!"),
        (4, "one"),
        (None, generate_text(9, 20)),
    ]
    contaminated_rows = [
        (
            200,
            f"{generate_text(5, 300_000)} “WHICH river flows\nthrough the old town—of Zuvreol and why”",
        ),
        (100, f"{question} {generate_text(9, 20)}"),
        (None, question),
        (201, "one more river flows through"),
    ]
    clean_rows = [row for row in make_edge_case_rows() if row[1] != "one"] + [
        (202, "no more river flows through")
    ]
    docs_df = add_conflicting_columns(
        documents(spark, [*clean_rows, *contaminated_rows, (4, "One.")])
    )
    items = add_conflicting_columns(make_benchmark_df(spark, items))
    assert_same_rows(
        find_leaks(docs_df, items).select("doc_id", "item_id"),
        [(200, 1), (100, 1), (100, None), (None, 1), (201, 4), (4, 4)],
    )
    clean_df = drop_contaminated(docs_df, items, phrases=True)
    assert clean_df.columns == docs_df.columns
    assert_same_rows(clean_df.select("doc_id", "text"), clean_rows)
    default_df = drop_contaminated(docs_df, items).select("doc_id", "text")
    assert_same_rows(default_df, [*clean_rows, contaminated_rows[-1], (4, "One.")])


def test_empty_tables(spark):
    rows, no_rows = [(1, generate_text(1, 20))], []
    assert (
        to_tuples(
            contamination_report(
                documents(spark, no_rows), make_benchmark_df(spark, rows)
            )
        )
        == []
    )
    report_df = contamination_report(
        documents(spark, rows * 2), make_benchmark_df(spark, no_rows)
    )
    assert to_tuples(report_df) == [(1, False, [], None)]


def test_job_matches_reference_sql(spark, small):
    expected = run_sql(small, jobs_sql.CONTAINED_BENCHMARK_ITEMS)
    assert any(expected["contaminated"].to_pylist())
    assert_same_rows(jobs.benchmark_contamination(spark, small), expected)


def test_job_matches_reference_sql_for_short_items(spark, tmp_path):
    docs = {
        "doc_id": range(5),
        "text": ["v w A, b x y z", "a bx", "b a", None, "x日本、z語"],
    }
    items = {"item_id": [1, 2, 3, 4], "text": ["a b", "z", "?!", "日本"]}
    pq.write_table(pa.table(docs), tmp_path / "documents.parquet")
    pq.write_table(pa.table(items), tmp_path / "benchmark.parquet")
    expected = run_sql(str(tmp_path), jobs_sql.CONTAINED_BENCHMARK_ITEMS)
    assert sorted(expected["item_ids"].to_pylist()) == [[], [], [], [1, 2], [2, 4]]
    assert_same_rows(jobs.benchmark_contamination(spark, str(tmp_path)), expected)

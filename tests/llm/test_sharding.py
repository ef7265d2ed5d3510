"""Tests for prefix sums and byte-balanced sharding."""

from collections import defaultdict
from zlib import crc32

from pyspark.sql import functions as F

from halfstar.llm import jobs, jobs_sql
from halfstar.llm.sharding import assign_shards, running_totals, write_shards
from tests.helpers import (
    assert_same_rows,
    assert_same_table,
    get_partition_sizes,
    get_physical_plan,
    run_sql,
    to_tuples,
)
from tests.llm.corpus import (
    EDGE_CASE_TEXTS,
    documents,
    make_edge_case_rows,
    generate_text,
    add_conflicting_columns,
)


def test_assigns_shard_by_row_midpoint(spark):
    # Sizes 16, 40, 16, 20 and 28 have midpoints 8, 36, 64, 82 and 106; shard boundaries are 40 and 80.
    docs = documents(
        spark, [(5, "é" * 6), (1, None), (3, ""), (2, "x" * 24), (4, "four")]
    )
    assert_same_rows(
        assign_shards(docs, 3).drop("text"),
        [(1, 16, 0, 0), (2, 40, 0, 1), (3, 16, 1, 0), (4, 20, 2, 0), (5, 28, 2, 1)],
    )


def test_assigns_contiguous_slots_and_preserves_columns_on_edge_cases(spark):
    docs = add_conflicting_columns(
        documents(spark, make_edge_case_rows() + [(7, "copy")] * 500)
    )
    sharded_df = assign_shards(docs, 4)
    assert set(sharded_df.columns) == set(docs.columns)
    assert_same_rows(
        sharded_df.select("doc_id", "text", "row"), docs.select("doc_id", "text", "row")
    )
    slots_by_shard = defaultdict(list)
    rows = sorted(to_tuples(sharded_df.selectExpr("shard", "slot", "nvl(doc_id, -1)")))
    for shard, slot, _ in rows:
        slots_by_shard[shard].append(slot)
    assert all(slots == list(range(len(slots))) for slots in slots_by_shard.values())
    assert [row[2] for row in rows] == sorted(row[2] for row in rows)


def test_running_totals_split_hot_key_across_tasks(spark, without_broadcasts):
    duplicates_df = spark.range(80_000, numPartitions=16).selectExpr("7L AS doc_id")
    totals_df, total = running_totals(duplicates_df, ["doc_id"], F.lit(3))
    assert total == 240_000
    assert totals_df.where("size_before = 3 * rows_before").distinct().count() == 80_000
    assert max(get_partition_sizes(totals_df.where("rows_before >= 0"))) <= 40_000


def test_output_is_partitioned_by_shard(spark, tmp_path):
    write_shards(
        documents(spark, [(n, "text") for n in range(9)]), 3, str(tmp_path / "shards")
    )
    shard_df = spark.read.parquet(str(tmp_path / "shards" / "shard=1"))
    assert_same_rows(shard_df.select("doc_id", "slot"), [(3, 0), (4, 1), (5, 2)])


def test_empty_input_returns_no_shards(spark):
    assert to_tuples(assign_shards(documents(spark, []), 3)) == []


def test_job_matches_reference_sql_without_python_udfs(spark, small):
    result_df = jobs.balanced_shards(spark, small)
    assert not any(
        keyword in get_physical_plan(result_df)
        for keyword in ("Python", "Pandas", "Arrow")
    )
    actual = result_df.select("doc_id", "size", "shard", "slot").toArrow()
    assert_same_table(actual, run_sql(small, jobs_sql.BYTE_BALANCED_SHARDS))


def test_all_job_columns_match_reference_running_sum(spark, tmp_path):
    rows = list(
        enumerate([*EDGE_CASE_TEXTS, *(generate_text(n, n) for n in range(400))])
    )
    documents(spark, rows[::-1]).write.parquet(str(tmp_path / "documents.parquet"))
    texts = [(text or "").encode() for _, text in rows]
    total = sum(len(text) + 16 for text in texts)
    offset = 0
    shard_counts = [0] * 40
    expected = []
    for id_, text in enumerate(texts):
        size = len(text) + 16
        shard = (2 * offset + size) * 40 // (2 * total)
        expected.append(
            (id_, size, crc32(text), "bytes", shard, shard_counts[shard], None)
        )
        offset, shard_counts[shard] = offset + size, shard_counts[shard] + 1
    assert_same_rows(jobs.balanced_shards(spark, str(tmp_path)), expected)

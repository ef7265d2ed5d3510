"""Test the code paths for large or skewed data by forcing them on small tables."""

import pytest

from halfstar.operators import lookup
from halfstar.operators.ordering import with_sorted_row_number, top_k_per_group
from halfstar.operators.relational import aggregate, enrich_with_catalogue
from halfstar.plans import (
    effects,
    exploration,
    splits,
)
from tests.helpers import get_partition_sizes, get_physical_plan


@pytest.fixture
def skewed(spark):
    """Return 30,000 ratings, a third of which are duplicates of one row."""
    ids_df = spark.range(30_000, numPartitions=32).selectExpr(
        "if(id % 3 = 0, 0, id) AS id"
    )
    return ids_df.selectExpr(
        "id AS user_id", "id % 1009 AS movie_id", "double(id % 5) AS rating"
    )


def test_join_spreads_hot_key_across_partitions(
    skewed, monkeypatch, without_broadcasts
):
    monkeypatch.setattr(lookup, "HOT_KEY_ROWS", 1_000)
    movie_lookup = lookup.materialize_lookup(
        aggregate(skewed, ["movie_id"], "count(*) AS n"), "movie_id"
    )
    partition_sizes = get_partition_sizes(movie_lookup.attach(skewed))
    assert movie_lookup.hot_keys == (0,)
    assert sum(partition_sizes) == 30_000 and max(partition_sizes) < 6_000


def test_catalogue_join_supports_aqe_skew_handling(spark, skewed, without_broadcasts):
    size_settings = [
        "skewJoin.skewedPartitionThresholdInBytes",
        "advisoryPartitionSizeInBytes",
    ]
    for setting in size_settings:
        spark.conf.set(f"spark.sql.adaptive.{setting}", "1k")
    try:
        ratings_df = skewed.selectExpr(
            "movie_id", "if(movie_id = 0, concat(uuid(), uuid()), '') note"
        )
        enriched_df = enrich_with_catalogue(
            ratings_df, spark.range(1_009).selectExpr("id movie_id", "string(id) title")
        )
        assert len(enriched_df.collect()) == 30_000
        assert "skew=true" in get_physical_plan(enriched_df)
    finally:
        for setting in size_settings:
            spark.conf.unset(f"spark.sql.adaptive.{setting}")


def test_row_numbering_spreads_duplicate_rows_across_partitions(
    skewed, without_broadcasts
):
    numbered_df = with_sorted_row_number(skewed, ["user_id"], "position")
    rows = sorted(numbered_df.select("position", "user_id").collect())
    assert [row.position for row in rows] == list(range(1, 30_001))
    assert [row.user_id for row in rows] == sorted(row.user_id for row in rows)
    rows_per_file_df = (
        numbered_df.selectExpr("input_file_name() AS file").groupBy("file").count()
    )
    assert max(size for _, size in rows_per_file_df.collect()) < 6_000


def test_top_k_per_group_applies_limit_before_shuffle(skewed):
    plan = get_physical_plan(top_k_per_group(skewed, "movie_id", ["rating"], 5))
    assert "WindowGroupLimit" in plan.split("Exchange")[1]


def test_scans_use_column_pruning_and_predicate_pushdown(spark, small):
    plan = get_physical_plan(exploration.release_year_stats(spark, small))
    assert "ReadSchema: struct<movie_id:bigint,rating:double>" in plan
    assert "ReadSchema: struct<movie_id:bigint,title:string>" in plan
    assert "PushedFilters: [IsNotNull(rating)]" in plan

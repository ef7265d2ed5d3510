"""Test scratch tables and versioned tables."""

from concurrent.futures import ThreadPoolExecutor
from functools import partial
from pathlib import Path
from types import SimpleNamespace
from urllib.parse import urlparse

import pytest

from halfstar.operators.relational import sum_by_keys
from halfstar.session import run_in_parallel
from halfstar.sources import files, scratch
from halfstar.sources.tables import small_table, write_table
from halfstar.sources.versioned import VersionedTable
from tests.helpers import assert_same_rows, count_rows_read


def get_table_folder(df) -> Path:
    return Path(urlparse(df.inputFiles()[0]).path).parent


def make_session_without_checkpoint_folder(master):
    context = SimpleNamespace(master=master, getCheckpointDir=lambda: None)
    return SimpleNamespace(conf={}, sparkContext=context)


def test_scratch_table_is_stored_in_checkpoint_dir_until_released(spark):
    df, metrics = scratch.materialize_measured(
        spark.range(5), "numbers", total="sum(id)"
    )
    table_dir = get_table_folder(df)
    assert metrics == {"total": 10}
    assert table_dir.is_relative_to(spark.conf.get("spark.checkpoint.dir"))
    scratch.release(df)
    assert not table_dir.exists()


def test_release_rejects_non_scratch_tables(spark, tmp_path):
    output_df = write_table(spark.range(5), str(tmp_path / "output"))
    with pytest.raises(KeyError):
        scratch.release(output_df)
    assert output_df.count() == 5


def test_scope_deletes_only_scratch_tables_created_inside_it(spark):
    outer_df = scratch.materialize(spark.range(5), "earlier")
    with scratch.scratch_scope():
        inner_dir = get_table_folder(scratch.materialize(spark.range(5), "inner"))
        output_df = write_table(
            spark.range(5), scratch.resolve_output_folder(spark, None, "job")
        )
    assert not inner_dir.exists()
    assert outer_df.count() == output_df.count() == 5


def test_scope_propagates_to_parallel_steps_but_not_unrelated_threads(spark):
    create_table = partial(scratch.materialize, spark.range(5), "numbers")
    with ThreadPoolExecutor() as executor, scratch.scratch_scope():
        unscoped_df = executor.submit(create_table).result()
        (scoped_df,) = run_in_parallel(spark, create_table)
    assert (
        get_table_folder(unscoped_df).exists()
        and not get_table_folder(scoped_df).exists()
    )


def test_checkpoint_dir_falls_back_to_local_path_only_in_local_mode():
    assert Path(
        scratch.get_checkpoint_folder(
            make_session_without_checkpoint_folder("local[2]")
        )
    ).is_dir()
    with pytest.raises(RuntimeError, match="spark.checkpoint.dir"):
        scratch.get_checkpoint_folder(make_session_without_checkpoint_folder("yarn"))


@pytest.fixture
def table(spark, tmp_path):
    return VersionedTable(
        spark, str(tmp_path), "key long, n long", sum_by_keys("key"), "key"
    )


def rows(table, *values):
    return small_table(table.spark, values, table.schema)


def test_append_merges_rows_and_replace_overwrites(table):
    assert not table.exists() and table.read().count() == 0
    table.replace(rows(table, (1, 1), (1, 2), (2, 3)))
    table.append(rows(table, (1, 5), (3, 6), (3, 7)))
    table.replace(rows(table, (4, 0)))
    table.append(rows(table, (4, 1), (5, 1)))
    assert_same_rows(table.read(), [(4, 1), (5, 1)])
    assert_same_rows(table.read(version=1), [(1, 8), (2, 3), (3, 13)])


def test_append_is_idempotent_per_version(table):
    for version in (0, 1, 1, 0):
        table.append(rows(table, (1, 10)), version)
    assert_same_rows(table.read(), [(1, 20)])


def test_failed_write_leaves_table_readable_and_can_be_retried(table):
    table.replace(rows(table, (1, 1)))
    failing_df = table.spark.range(4).selectExpr(
        "id AS key", "if(id = 3, raise_error('lost'), id) n"
    )
    with pytest.raises(Exception, match="lost"):
        table.append(failing_df)
    uncommitted_dir = Path(table.path) / "version=000000000001" / "write=batch-ff"
    rows(table, (1, 99)).write.parquet(str(uncommitted_dir))
    (uncommitted_dir / "_SUCCESS").unlink()
    assert_same_rows(table.read(), [(1, 1)])
    table.append(rows(table, (1, 2)))
    assert_same_rows(table.read(), [(1, 3)])


def test_compaction_writes_single_snapshot_and_preserves_versions(table):
    table.compact()
    for key in range(4):
        table.append(rows(table, (key, 1), (9, 1)))
    for _ in range(2):
        table.compact()
    assert table.version() == 3
    assert len(list(Path(table.path).glob("*/write=snapshot-*"))) == 1
    assert all("write=snapshot-" in path for path in table.read().inputFiles())
    table.append(rows(table, (9, 100)), version=3)
    table.append(rows(table))
    table.append(rows(table, (9, 1)))
    assert_same_rows(table.read(), [*((key, 1) for key in range(4)), (9, 5)])
    assert_same_rows(table.read(version=1), [(0, 1), (1, 1), (9, 2)])
    assert_same_rows(table.batch(3), [(3, 1), (9, 1)])


def test_filtered_read_uses_partition_pruning(spark, table):
    for _ in range(3):
        table.append(rows(table, *((key, 1) for key in range(6))))
    filtered_df = table.read().filter("key = 4")
    assert count_rows_read(spark, lambda: assert_same_rows(filtered_df, [(4, 3)])) == 3


def test_latest_version_lookup_does_not_list_earlier_versions(table, monkeypatch):
    for version in (7, 1_007, 2_007, 5_000_007, 5_000_008):
        table.append(rows(table, (1, 1)), version)
    assert_same_rows(table.read(version=4_000), [(1, 3)])
    calls, original_fn = [], files.names_descending
    monkeypatch.setattr(
        files,
        "names_descending",
        lambda *args: calls.append(args) or original_fn(*args),
    )
    assert table.version() == 5_000_008
    assert len(calls) == 2

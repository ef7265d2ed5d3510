"""Test helpers for comparing results, inspecting Spark execution and running SQL in DuckDB."""

import json
from datetime import UTC, datetime
from pathlib import Path
from tempfile import TemporaryDirectory

import duckdb
import pyarrow as pa
import pytest

from halfstar.sources.tables import RATINGS_SCHEMA, small_table


def make_ratings_df(spark, rows):
    """Create a ratings DataFrame from tuples, defaulting an omitted rating or timestamp."""
    return small_table(
        spark, [(*row, *(3.0, 0)[len(row) - 2 :]) for row in rows], RATINGS_SCHEMA
    )


def run_sql(data_dir: str, sql: str) -> pa.Table:
    """Run SQL in DuckDB with each Parquet table in ``data_dir`` registered as a view."""
    with duckdb.connect(config={"threads": 2}) as connection:
        for path in Path(data_dir).glob("*.parquet"):
            file_pattern = path / "*.parquet" if path.is_dir() else path
            connection.execute(f"CREATE VIEW {path.stem} AS FROM '{file_pattern}'")
        return pa.table(connection.sql(sql))


def to_tuples(rows) -> list[tuple]:
    """Convert a Spark DataFrame, Arrow table or list to tuples with naive UTC timestamps."""
    if hasattr(rows, "toArrow"):
        rows = rows.toArrow()
    if isinstance(rows, pa.Table):
        rows = zip(*(column.to_pylist() for column in rows.columns), strict=True)
    return [tuple(map(_normalize_value, row)) for row in rows]


def _normalize_value(value):
    if isinstance(value, datetime) and value.tzinfo:
        return value.astimezone(UTC).replace(tzinfo=None)
    return value


def assert_same_rows(actual, expected, tolerance: float = 1e-9) -> None:
    """Assert that rows match in any order, counting duplicates; floats may differ by ``tolerance``."""
    actual, expected = (
        sorted(to_tuples(rows), key=_sort_key) for rows in (actual, expected)
    )
    assert len(actual) == len(expected)
    for row, expected_row in zip(actual, expected, strict=True):
        assert row == tuple(
            pytest.approx(value, abs=tolerance) if isinstance(value, float) else value
            for value in expected_row
        )


def _sort_key(row: tuple):
    non_floats = [repr(value) for value in row if not isinstance(value, float)]
    return non_floats, [round(value, 6) for value in row if isinstance(value, float)]


def assert_same_table(actual: pa.Table, expected: pa.Table) -> None:
    """Assert that two tables have the same column names, column types and rows."""
    assert _columns(actual) == _columns(expected)
    assert_same_rows(actual, expected)


def _columns(table: pa.Table) -> list[tuple[str, str]]:
    return [(field.name, str(field.type).split("[")[0]) for field in table.schema]


def get_physical_plan(df) -> str:
    """Return the DataFrame's physical plan as a string."""
    return df._jdf.queryExecution().executedPlan().toString()


def get_partition_sizes(df) -> list[int]:
    """Return the row count of each non-empty partition."""
    partition_ids_df = df.selectExpr("spark_partition_id() AS part")
    return [size for _, size in partition_ids_df.groupBy("part").count().collect()]


def assert_scalable(plan: str) -> None:
    """Assert that the plan has no cross join, nested loop join or row-at-a-time Python UDF."""
    for forbidden_operator in (
        "CartesianProduct",
        "BroadcastNestedLoopJoin",
        "BatchEvalPython",
    ):
        assert forbidden_operator not in plan


def count_jobs_started(spark, action) -> int:
    """Return the number of Spark jobs that ``action`` triggers."""
    scheduler = spark.sparkContext._jsc.sc().dagScheduler()
    jobs_before = scheduler.numTotalJobs()
    action()
    return scheduler.numTotalJobs() - jobs_before


def count_rows_read(spark, action) -> int:
    """Return the number of rows that ``action`` reads from files, according to the event log."""
    return sum(
        task["Input Metrics"]["Records Read"]
        for task in collect_task_metrics(spark, action)
    )


def count_shuffle_rows_written(spark, action) -> int:
    """Return the total number of shuffle records written by ``action``."""
    write_metrics = (
        task["Shuffle Write Metrics"] for task in collect_task_metrics(spark, action)
    )
    return sum(metrics["Shuffle Records Written"] for metrics in write_metrics)


def get_shuffle_rows_read_per_task(spark, action) -> list[int]:
    """Return the number of shuffle records read by each task of ``action``."""
    read_metrics = (
        task["Shuffle Read Metrics"] for task in collect_task_metrics(spark, action)
    )
    return [metrics["Total Records Read"] for metrics in read_metrics]


def collect_task_metrics(spark, action) -> list[dict]:
    """Run ``action`` and return its per-task metrics from the Spark event log."""
    sc, jvm = spark.sparkContext._jsc.sc(), spark._jvm
    conf = sc.getConf()
    for option in ("compress", "rolling.enabled"):
        conf.set(f"spark.eventLog.{option}", "false")
    with TemporaryDirectory() as log_dir:
        listener_args = (
            "events",
            jvm.scala.Option.empty(),
            jvm.java.net.URI(Path(log_dir).as_uri()),
        )
        listener = jvm.org.apache.spark.scheduler.EventLoggingListener(
            *listener_args, conf
        )
        listener.start()
        sc.listenerBus().waitUntilEmpty()
        sc.addSparkListener(listener)
        try:
            action()
            sc.listenerBus().waitUntilEmpty()
        finally:
            sc.removeSparkListener(listener)
            listener.stop()
        events = map(json.loads, (Path(log_dir) / "events").read_bytes().splitlines())
    return [
        event["Task Metrics"]
        for event in events
        if event["Event"] == "SparkListenerTaskEnd"
    ]

"""Shared fixtures for the Spark session and input datasets."""

import os
import sys
from pathlib import Path

import pytest
from pyspark.sql import DataFrameWriter

from halfstar.session import build_session
from tests import datasets
from tests.helpers import assert_scalable, get_physical_plan


@pytest.fixture(scope="session")
def spark(tmp_path_factory):
    # The suite runs thousands of tiny Spark jobs, which are fastest with only the C1 JIT compiler.
    jvm_options = (
        "-XX:TieredStopAtLevel=1 -XX:ReservedCodeCacheSize=512m -XX:+UseParallelGC"
    )
    # Without its native library, Hadoop spawns a process for every file it creates.
    jvm_options += " -Djdk.lang.Process.launchMechanism=vfork" * (
        sys.platform == "linux"
    )
    session = build_session(
        "local[*]",
        {
            "spark.driver.memory": "6g",
            "spark.driver.extraJavaOptions": jvm_options,
            "spark.sql.shuffle.partitions": "8",
            "spark.checkpoint.dir": str(tmp_path_factory.mktemp("shared")),
            # Use a large UTC offset to expose any dependence on the session time zone.
            "spark.sql.session.timeZone": "Pacific/Honolulu",
        },
    )
    session.sparkContext.setLogLevel("ERROR")
    yield session
    session.stop()


@pytest.fixture(scope="session")
def data_root():
    return Path(os.environ["TEST_DATA_DIR"])


@pytest.fixture(scope="session")
def small(data_root):
    """Return the path to the smallest shared dataset."""
    return str(data_root / "sf0.001")


@pytest.fixture(scope="session")
def awkward(tmp_path_factory):
    """Return the path to a small dataset consisting mostly of edge cases."""
    return datasets.write_input_folder(
        tmp_path_factory.mktemp("awkward"), **datasets.make_edge_case_tables()
    )


@pytest.fixture(scope="session")
def empty(tmp_path_factory):
    """Return the path to a dataset in which every table is empty."""
    return datasets.write_input_folder(tmp_path_factory.mktemp("empty"))


@pytest.fixture
def without_broadcasts(spark):
    """Disable auto-broadcast and partition coalescing so joins are planned as for large tables."""
    spark.conf.set("spark.sql.autoBroadcastJoinThreshold", "-1")
    spark.conf.set("spark.sql.adaptive.coalescePartitions.enabled", "false")
    yield
    spark.conf.unset("spark.sql.autoBroadcastJoinThreshold")
    spark.conf.unset("spark.sql.adaptive.coalescePartitions.enabled")


@pytest.fixture(scope="module")
def written_plans():
    """Capture the plan of every Parquet write, even intermediate ones, and assert it is scalable."""
    plans = []
    original_write = DataFrameWriter.parquet

    def checked_write(writer, *args, **kwargs):
        plans.append(plan := get_physical_plan(writer._df))
        assert_scalable(plan)
        original_write(writer, *args, **kwargs)

    with pytest.MonkeyPatch.context() as patch:
        patch.setattr(DataFrameWriter, "parquet", checked_write)
        yield plans

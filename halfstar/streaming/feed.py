"""Streaming source for the rating feed and the base class for its consumers."""

from __future__ import annotations

from abc import ABC, abstractmethod
from collections.abc import Callable, Iterator
from contextlib import contextmanager

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.streaming import StreamingQuery

from halfstar.sources.scratch import materialize, scratch_scope
from halfstar.sources.tables import FEED_SCHEMA
from halfstar.sources.versioned import VersionedTable

# Maximum micro-batch size when processing a backlog. A larger file forms a batch of its own.
BYTES_PER_BATCH = 4 << 30

# Defaults, applied unless set on the session. RocksDB state is not limited by the JVM heap.
_STATE_STORE = "spark.sql.streaming.stateStore"
_STATE_SETTINGS = {
    f"{_STATE_STORE}.providerClass": (
        "org.apache.spark.sql.execution.streaming.state.RocksDBStateStoreProvider"
    ),
    f"{_STATE_STORE}.rocksdb.changelogCheckpointing.enabled": "true",
    f"{_STATE_STORE}.rocksdb.trackTotalNumberOfRows": "false",
}


def read_feed_stream(
    spark: SparkSession, data_dir: str, bytes_per_batch: int = BYTES_PER_BATCH
) -> DataFrame:
    """Read the rating feed in ``data_dir`` as a stream, picking up new files as they arrive.

    The stream has no watermark because late events must never be dropped.
    """
    reader = spark.readStream.schema(FEED_SCHEMA).option(
        "maxBytesPerTrigger", bytes_per_batch
    )
    # The braces make the path a glob, which can match either a single file or a directory.
    return reader.parquet(f"{data_dir}/{{rating_feed.parquet}}")


class FeedConsumer(ABC):
    """Base class for streaming jobs that store their checkpoint and tables under one ``folder``.

    The batch ID is used as the table version, so writes are idempotent: a batch replayed after a
    restart is applied exactly once. Results do not depend on arrival order or batch boundaries.
    Batch IDs come from the checkpoint, so starting from scratch requires a new folder.
    """

    output_mode = "append"

    def __init__(self, spark: SparkSession, folder: str):
        self.spark = spark
        self.folder = folder
        self._tables: list[VersionedTable] = []

    def prepare(self, feed_df: DataFrame) -> DataFrame:
        """Apply the job's streaming transformations. By default, deduplicate on ``event_id``."""
        return feed_df.dropDuplicates(["event_id"])

    @abstractmethod
    def process(self, batch_df: DataFrame, version: int) -> None:
        """Apply one micro-batch of :meth:`prepare`'s output to the tables."""

    @abstractmethod
    def result(self) -> DataFrame:
        """Return the cumulative result of all batches processed so far."""

    def start(
        self, feed_df: DataFrame, every: str | None = "1 minute"
    ) -> StreamingQuery:
        """Start or resume the query with trigger interval ``every``; if None, stop once caught up."""
        trigger = {"processingTime": every} if every else {"availableNow": True}
        writer = (
            self.prepare(feed_df)
            .writeStream.trigger(**trigger)
            .foreachBatch(self._handle)
        )
        with _use_rocksdb_state_store(self.spark):
            checkpoint_path = f"{self.folder}/checkpoint"
            return writer.start(
                outputMode=self.output_mode, checkpointLocation=checkpoint_path
            )

    def catch_up(self, feed_df: DataFrame, compact: bool = False) -> DataFrame:
        """Process everything that has arrived since the last run, and return :meth:`result`."""
        self.start(feed_df, every=None).awaitTermination()
        if compact:
            self.compact()
        return self.result()

    def compact(self) -> None:
        """Compact each table into one snapshot to speed up reads. Safe while the stream is running."""
        for table in self._tables:
            table.compact()

    def table(
        self,
        name: str,
        schema: str,
        merge_fn: Callable[[DataFrame], DataFrame] | None = None,
    ) -> VersionedTable:
        """Register and return a versioned table under the job's folder."""
        self._tables.append(
            VersionedTable(self.spark, f"{self.folder}/{name}", schema, merge_fn)
        )
        return self._tables[-1]

    def _handle(self, batch_df: DataFrame, version: int) -> None:
        # Materializing the batch runs the stateful operators only once and moves it to the main
        # session, where its size is known and adaptive query execution is available.
        with scratch_scope():
            self.process(materialize(batch_df, "batch", self.spark), version)


@contextmanager
def _use_rocksdb_state_store(spark: SparkSession) -> Iterator[None]:
    """Temporarily set the state store defaults so that a query copies them at startup."""
    unset_keys = [key for key in _STATE_SETTINGS if spark.conf.get(key, None) is None]
    for key in unset_keys:
        spark.conf.set(key, _STATE_SETTINGS[key])
    try:
        yield
    finally:
        for key in unset_keys:
            spark.conf.unset(key)

"""Versioned Parquet tables built from immutable batch folders, so that updates are idempotent."""

from __future__ import annotations

from collections.abc import Callable, Iterator
from dataclasses import dataclass
from typing import NamedTuple
from uuid import uuid4

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.types import StructType

from halfstar.sources import files
from halfstar.sources.tables import small_table


class _VersionFolder(NamedTuple):
    version: int
    is_snapshot: bool
    path: str


@dataclass(frozen=True)
class VersionedTable:
    """A single-writer table made of the latest snapshot under ``path`` and the batches after it.

    Reads merge those rows with ``combine``, such as a sum per key, which must give the same result
    if some rows were already combined. Filters on ``partition_by`` use partition pruning.

    Every write goes to a new folder, ``version=N/write=ID``, which becomes visible once it has a
    ``_SUCCESS`` marker. An interrupted job therefore leaves the table readable, and nothing is
    overwritten or deleted. Writing a ``version`` that the table has already reached is a no-op, so
    a batch can be safely replayed.
    """

    spark: SparkSession
    path: str
    schema: str
    combine: Callable[[DataFrame], DataFrame] | None = None
    partition_by: str | None = None

    def version(self) -> int:
        """Return the latest committed version, or -1 before the first write."""
        return next((folder.version for folder in self._newest_first()), -1)

    def exists(self) -> bool:
        """Return whether any write has been committed."""
        return self.version() >= 0

    def read(self, version: int | None = None) -> DataFrame:
        """Read the table as of ``version`` (default: latest); empty before the first write."""
        folders = []
        for folder in self._newest_first(version):
            folders.append(folder)
            if folder.is_snapshot:
                break
        return (
            self._combined(self._scan(folders))
            if len(folders) > 1
            else self._scan(folders)
        )

    def batch(self, version: int) -> DataFrame:
        """Read the rows written by the latest :meth:`append` at or before ``version``."""
        return self._scan(
            [
                next(
                    folder
                    for folder in self._newest_first(version)
                    if not folder.is_snapshot
                )
            ]
        )

    def append(
        self, df: DataFrame, version: int | None = None, arranged: bool = False
    ) -> None:
        """Append ``df`` to the table without reading the existing rows.

        Set ``arranged`` to skip the shuffle if ``df`` is already partitioned by ``partition_by``.
        """
        self._write_new(df, version, "batch", arranged)

    def replace(self, df: DataFrame, version: int | None = None) -> None:
        """Replace the table's contents by writing ``df`` as a new snapshot."""
        self._write_new(df, version, "snapshot")

    def compact(self) -> None:
        """Write the latest version as a snapshot, so that readers scan one folder instead of many.

        This can run concurrently with the writer. Afterwards, older folders are only needed to
        read older versions.
        """
        latest = next(self._newest_first(), None)
        if latest and not latest.is_snapshot:
            self._write(self.read(latest.version), latest.version, "snapshot")

    def _write_new(
        self,
        df: DataFrame,
        version: int | None,
        write_type: str,
        arranged: bool = False,
    ) -> None:
        current_version = self.version()
        version = current_version + 1 if version is None else version
        if version > current_version:
            self._write(
                self._combined(df.select(self._columns)), version, write_type, arranged
            )

    def _write(
        self, df: DataFrame, version: int, write_type: str, arranged: bool = False
    ) -> None:
        if self.partition_by and not arranged:
            df = df.hint("rebalance", self.partition_by)
        folder = f"{self.path}/version={version:012d}/write={write_type}-{uuid4().hex}"
        df.write.option(files.SUCCESS_MARKER_KEY, True).parquet(
            folder, partitionBy=self.partition_by
        )

    def _newest_first(self, max_version: int | None = None) -> Iterator[_VersionFolder]:
        """Yield committed folders, newest first; by name, a snapshot precedes its version's batch."""
        for name in files.names_descending(self.spark, self.path, "version=*"):
            version = int(name.removeprefix("version="))
            version_dir = f"{self.path}/{name}"
            if max_version is None or version <= max_version:
                for write_name in files.names_descending(self.spark, version_dir):
                    if files.is_complete(self.spark, f"{version_dir}/{write_name}"):
                        yield _VersionFolder(
                            version,
                            "=snapshot-" in write_name,
                            f"{version_dir}/{write_name}",
                        )

    @property
    def _columns(self) -> list[str]:
        return StructType.fromDDL(self.schema).names

    def _combined(self, df: DataFrame) -> DataFrame:
        return (self.combine(df) if self.combine else df).select(self._columns)

    def _scan(self, folders: list[_VersionFolder]) -> DataFrame:
        if not folders:
            return small_table(self.spark, [], self.schema)
        reader = self.spark.read.schema(self.schema).option("basePath", self.path)
        return reader.parquet(*(folder.path for folder in folders)).select(
            self._columns
        )

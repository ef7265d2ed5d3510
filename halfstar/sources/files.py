"""File system helpers that work on any Hadoop-compatible storage."""

from __future__ import annotations

from collections.abc import Iterator
from hashlib import sha256
from uuid import uuid4

from pyspark.sql import SparkSession

# Write option that makes Spark create a ``_SUCCESS`` marker when a write completes.
SUCCESS_MARKER_KEY = "mapreduce.fileoutputcommitter.marksuccessfuljobs"


def _resolve_hadoop_path(spark: SparkSession, path: str):
    hadoop_path = getattr(spark._jvm, "org.apache.hadoop.fs.Path")(path)
    hadoop_conf = spark._jsparkSession.sessionState().newHadoopConf()
    return hadoop_path.getFileSystem(hadoop_conf), hadoop_path


def exists(spark: SparkSession, path: str) -> bool:
    """Return whether a file or folder exists."""
    file_system, hadoop_path = _resolve_hadoop_path(spark, path)
    return file_system.exists(hadoop_path)


def is_complete(spark: SparkSession, folder: str) -> bool:
    """Return whether ``folder`` has the ``_SUCCESS`` marker of a completed write."""
    return exists(spark, f"{folder}/_SUCCESS")


def fingerprint(spark: SparkSession, path: str) -> str:
    """Hash the name, size and modification time of a file, or of every file under a folder."""
    file_system, hadoop_path = _resolve_hadoop_path(spark, path)
    file_iterator = file_system.listFiles(hadoop_path, True)
    entries = []
    while file_iterator.hasNext():
        status = file_iterator.next()
        entries.append(
            (status.getPath().getName(), status.getLen(), status.getModificationTime())
        )
    return sha256(repr(sorted(entries)).encode()).hexdigest()


def names_descending(
    spark: SparkSession, folder: str, glob: str = "*"
) -> Iterator[str]:
    """Lazily yield names matching ``glob`` in descending order; none if ``folder`` is missing."""
    file_system, pattern = _resolve_hadoop_path(spark, f"{folder}/{glob}")
    for status in reversed(file_system.globStatus(pattern) or []):
        yield status.getPath().getName()


class OwnFolder:
    """A uniquely named folder that this process owns and can therefore safely delete."""

    def __init__(self, spark: SparkSession, parent: str, label: str):
        self.path = f"{parent}/{label}-{uuid4().hex}"
        self._spark = spark

    @property
    def qualified_path(self) -> str:
        """The absolute path, including the file system scheme."""
        file_system, hadoop_path = _resolve_hadoop_path(self._spark, self.path)
        return file_system.makeQualified(hadoop_path).toString()

    def remove(self) -> None:
        """Delete the folder recursively."""
        file_system, hadoop_path = _resolve_hadoop_path(self._spark, self.path)
        file_system.delete(hadoop_path, True)

"""Hadoop FileSystem helpers for any path Spark can resolve (HDFS, S3, local, etc.)."""

from __future__ import annotations

import uuid
from datetime import datetime, timezone

from pyspark.sql import SparkSession

_COMMIT_MARKER = "_SUCCESS"


def _resolve(spark: SparkSession, path: str):
    hadoop_path = spark._jvm.org.apache.hadoop.fs.Path(path)
    return hadoop_path.getFileSystem(spark._jsc.hadoopConfiguration()), hadoop_path


def exists(spark: SparkSession, path: str) -> bool:
    """Return whether a file or directory exists at ``path``."""
    fs, hadoop_path = _resolve(spark, path)
    return fs.exists(hadoop_path)


def is_file(spark: SparkSession, path: str) -> bool:
    """Return whether ``path`` exists and is a file."""
    fs, hadoop_path = _resolve(spark, path)
    return fs.isFile(hadoop_path)


def make_directory(spark: SparkSession, path: str) -> None:
    """Create a directory and any missing parents."""
    fs, hadoop_path = _resolve(spark, path)
    fs.mkdirs(hadoop_path)


def glob_paths(spark: SparkSession, pattern: str) -> list[str]:
    """Return the sorted paths that match a glob pattern."""
    fs, hadoop_path = _resolve(spark, pattern)
    return sorted(
        status.getPath().toString() for status in fs.globStatus(hadoop_path) or ()
    )


def is_committed(spark: SparkSession, folder: str) -> bool:
    """Return whether ``folder`` has the ``_SUCCESS`` marker of a committed Spark write."""
    return exists(spark, f"{folder}/{_COMMIT_MARKER}")


def list_committed_subdirs(spark: SparkSession, folder: str) -> list[str]:
    """Return the sorted names of subdirectories of ``folder`` with a committed Spark write."""
    return sorted(
        path.split("/")[-2]
        for path in glob_paths(spark, f"{folder}/*/{_COMMIT_MARKER}")
    )


class TemporaryFolder:
    """A new, uniquely named directory under ``parent``, deleted on application exit by default."""

    def __init__(self, spark: SparkSession, parent: str) -> None:
        self.path = f"{parent}/tallyhouse-{uuid.uuid4().hex}"
        self._system, self._location = _resolve(spark, self.path)
        self._system.mkdirs(self._location)
        self._system.deleteOnExit(self._location)

    def remove(self) -> None:
        """Delete the directory recursively."""
        self._system.delete(self._location, True)
        self.outlive_application()

    def outlive_application(self) -> None:
        """Cancel deletion of the directory on application exit."""
        self._system.cancelDeleteOnExit(self._location)


def move(spark: SparkSession, source: str, target: str) -> None:
    """Rename ``source`` to ``target``, which must not exist yet."""
    fs, source_path = _resolve(spark, source)
    _, target_path = _resolve(spark, target)
    fs.mkdirs(target_path.getParent())
    if fs.exists(target_path) or not fs.rename(source_path, target_path):
        raise OSError(f"Could not move {source} to {target}")


def archive_existing(spark: SparkSession, root: str, name: str) -> str | None:
    """Archive ``root/name`` under ``root/_replaced`` and return its new path, or None if absent.

    Archives are organized by timestamp. Spark ignores ``_replaced`` when reading ``root``.
    """
    if not exists(spark, f"{root}/{name}"):
        return None
    archive_path = (
        f"{root}/_replaced/{datetime.now(timezone.utc):%Y%m%dT%H%M%S.%f}/{name}"
    )
    move(spark, f"{root}/{name}", archive_path)
    return archive_path


def prepare_output_path(spark: SparkSession, root: str, name: str) -> str:
    """Archive any existing output at ``root/name`` and return that path; see ``archive_existing``."""
    archive_existing(spark, root, name)
    return f"{root}/{name}"

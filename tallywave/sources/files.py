"""Utilities for small files and versioned directories on any Hadoop file system configured in Spark."""

from __future__ import annotations

import json
import uuid
from collections.abc import Iterator
from contextlib import contextmanager
from pathlib import PurePosixPath

from pyspark.sql import SparkSession

from tallywave.runtime import prepare_shared_dir

_PUBLISHED_MARKER = "_PUBLISHED"
_SNAPSHOT_SUFFIX = "-snapshot"


def _get_filesystem_and_path(spark: SparkSession, path: str):
    hadoop_path = spark._jvm.org.apache.hadoop.fs.Path(path)
    return hadoop_path.getFileSystem(spark._jsc.hadoopConfiguration()), hadoop_path


def exists(spark: SparkSession, path: str) -> bool:
    """Return whether a file or directory exists at `path`."""
    file_system, hadoop_path = _get_filesystem_and_path(spark, path)
    return file_system.exists(hadoop_path)


def glob_paths(spark: SparkSession, pattern: str) -> list[PurePosixPath]:
    """Return the sorted paths that match a glob pattern, without their URI scheme."""
    file_system, hadoop_path = _get_filesystem_and_path(spark, pattern)
    return sorted(
        PurePosixPath(status.getPath().toUri().getPath())
        for status in file_system.globStatus(hadoop_path) or ()
    )


def list_versioned_folders(spark: SparkSession, pattern: str) -> set[str]:
    """Return the names of directories that match a glob and contain a published version (see `VersionedOutput`)."""
    return {
        marker.parts[-3]
        for marker in glob_paths(spark, f"{pattern}/*/{_PUBLISHED_MARKER}")
    }


def qualify_path(spark: SparkSession, path: str) -> str:
    """Qualify `path` with the scheme and host Spark resolves it to, so that other readers open the same file."""
    file_system, hadoop_path = _get_filesystem_and_path(spark, path)
    return file_system.makeQualified(hadoop_path).toUri().toString()


@contextmanager
def scratch_dir(spark: SparkSession) -> Iterator[str]:
    """Create a temporary directory under the shared directory and delete it on exit."""
    temp_dir = f"{prepare_shared_dir(spark)}/scratch-{uuid.uuid4().hex}"
    file_system, hadoop_path = _get_filesystem_and_path(spark, temp_dir)
    file_system.mkdirs(hadoop_path)
    try:
        yield temp_dir
    finally:
        file_system.delete(hadoop_path, True)


def size_in_bytes(spark: SparkSession, path: str) -> int:
    """Return the total size of the files under `path`."""
    file_system, hadoop_path = _get_filesystem_and_path(spark, path)
    return file_system.getContentSummary(hadoop_path).getLength()


def write_json(
    spark: SparkSession, path: str, document, indent: int | None = 2
) -> None:
    """Write a small document, such as a summary or model parameters, as JSON. Fails if the file already exists."""
    file_system, hadoop_path = _get_filesystem_and_path(spark, path)
    stream = file_system.create(hadoop_path, False)
    try:
        stream.write(json.dumps(document, indent=indent).encode())
    finally:
        stream.close()


def read_json(spark: SparkSession, path: str):
    """Read a JSON document written by `write_json`."""
    file_system, hadoop_path = _get_filesystem_and_path(spark, path)
    stream = file_system.open(hadoop_path)
    try:
        return json.loads(stream.readAllBytes())
    finally:
        stream.close()


class VersionedOutput:
    """A directory of numbered output versions, each visible only after it is fully written.

    A rerun replaces an output by publishing a newer version. Nothing is renamed or overwritten, so
    this is safe on object stores and does not interrupt reads of older versions. Concurrent writers
    are not supported.
    """

    def __init__(self, spark: SparkSession, root: str):
        self.spark = spark
        self.root = root

    def published(self) -> dict[int, str]:
        """Return the published version directories keyed by version number, oldest first."""
        dir_names = [
            marker.parent.name
            for marker in glob_paths(self.spark, f"{self.root}/*/{_PUBLISHED_MARKER}")
        ]
        return {
            int(name.partition("-")[0]): f"{self.root}/{name}" for name in dir_names
        }

    def current(self) -> str | None:
        """Return the directory of the latest published version, or None if nothing is published."""
        return next(reversed(self.published().values()), None)

    def since_snapshot(self) -> list[str]:
        """Return the directories of the latest full snapshot, if any, and all subsequent incremental versions."""
        version_dirs = list(self.published().values())
        snapshot_indices = [
            index
            for index, version_dir in enumerate(version_dirs)
            if version_dir.endswith(_SNAPSHOT_SUFFIX)
        ]
        return version_dirs[max(snapshot_indices, default=0) :]

    @contextmanager
    def publish(
        self, version: int | None = None, snapshot: bool = False
    ) -> Iterator[str]:
        """Yield a new version directory to write to, then publish it on success or delete it on failure."""
        if version is None:
            version = max(self.published(), default=0) + 1
        version_dir = f"{self.root}/{version:08d}-{uuid.uuid4().hex[:12]}{_SNAPSHOT_SUFFIX if snapshot else ''}"
        file_system, hadoop_path = _get_filesystem_and_path(self.spark, version_dir)
        file_system.mkdirs(hadoop_path)
        try:
            yield version_dir
        except BaseException:
            file_system.delete(hadoop_path, True)
            raise
        write_json(
            self.spark, f"{version_dir}/{_PUBLISHED_MARKER}", {"version": version}
        )

"""Utilities for directories and small files on any Hadoop-compatible file system."""

from __future__ import annotations

import uuid
from contextlib import closing
from typing import Any

from pyspark.sql import SparkSession


def exists(spark: SparkSession, path: str) -> bool:
    """Return whether a file or directory exists at `path`."""
    fs, hadoop_path = _get_fs_and_path(spark, path)
    return fs.exists(hadoop_path)


def is_file(spark: SparkSession, path: str) -> bool:
    """Return whether `path` is an existing file."""
    fs, hadoop_path = _get_fs_and_path(spark, path)
    return fs.exists(hadoop_path) and fs.getFileStatus(hadoop_path).isFile()


def qualify_path(spark: SparkSession, path: str) -> str:
    """Return the fully qualified path with its scheme, independent of the working directory."""
    fs, hadoop_path = _get_fs_and_path(spark, path)
    return fs.makeQualified(hadoop_path).toString()


def list_directory(spark: SparkSession, path: str) -> list[str]:
    """Return the entry names directly under `path`, or an empty list if it does not exist."""
    fs, directory = _get_fs_and_path(spark, path)
    entry_paths = (
        _statuses_to_paths(spark, fs.listStatus(directory))
        if fs.exists(directory)
        else []
    )
    return [entry.rpartition("/")[2] for entry in entry_paths]


def list_committed_directories(spark: SparkSession, pattern: str) -> list[str]:
    """Return the sorted directories that match a glob and contain a `_SUCCESS` marker."""
    fs, marker_glob = _get_fs_and_path(spark, f"{pattern}/_SUCCESS")
    marker_paths = _statuses_to_paths(spark, fs.globStatus(marker_glob))
    return sorted(marker.removesuffix("/_SUCCESS") for marker in marker_paths)


def read_text(spark: SparkSession, path: str) -> str:
    """Read a small text file into a string."""
    fs, hadoop_path = _get_fs_and_path(spark, path)
    with closing(fs.open(hadoop_path)) as stream:
        return bytes(stream.readAllBytes()).decode()


def write_text(spark: SparkSession, path: str, text: str) -> None:
    """Write a small text file, failing if it already exists."""
    fs, hadoop_path = _get_fs_and_path(spark, path)
    with closing(fs.create(hadoop_path, False)) as stream:
        stream.write(bytearray(text.encode()))


def promote(spark: SparkSession, staging_path: str, path: str) -> bool:
    """Rename a uniquely named staging directory to `path`, unless `path` already exists.

    Return whether the directory was promoted. On file systems with atomic directory renames,
    exactly one concurrent writer succeeds.
    """
    fs, target = _get_fs_and_path(spark, path)
    _, source = _get_fs_and_path(spark, staging_path)
    if fs.exists(target):
        return False
    if not fs.rename(source, target) and not fs.exists(target):
        raise OSError(f"cannot rename {staging_path} to {path}")
    # If a concurrent writer has just created the target, Hadoop moves the source inside it.
    return not (fs.exists(source) or exists(spark, f"{path}/{source.getName()}"))


class ManagedDirectories:
    """Generates unique directory names under `path` and limits deletion to those directories."""

    def __init__(self, spark: SparkSession, path: str) -> None:
        self._spark, self._path = spark, path
        self._names: set[str] = set()

    def new(self, prefix: str) -> str:
        """Generate and register a unique directory name."""
        name = f"{prefix}-{uuid.uuid4().hex}"
        self._names.add(name)
        return name

    def remove_if_own(self, subdir: str) -> None:
        """Delete `subdir` only if it is, or is inside, a directory registered by `new`."""
        name, *nested_parts = subdir.split("/")
        if name in self._names and ".." not in nested_parts:
            fs, hadoop_path = _get_fs_and_path(self._spark, f"{self._path}/{subdir}")
            fs.delete(hadoop_path, True)


def _statuses_to_paths(spark: SparkSession, statuses: Any) -> list[str]:
    """Convert a Java `FileStatus` array to path strings without a Py4J call per entry."""
    if not statuses:
        return []
    paths = getattr(spark._jvm, "org.apache.hadoop.fs.FileUtil").stat2Paths(statuses)
    path_seq = getattr(spark._jvm, "scala.collection.mutable.ArraySeq").make(paths)
    return path_seq.mkString("\n").split("\n")


def _get_fs_and_path(spark: SparkSession, path: str) -> tuple[Any, Any]:
    hadoop_path = getattr(spark._jvm, "org.apache.hadoop.fs.Path")(path)
    return hadoop_path.getFileSystem(spark._jsc.hadoopConfiguration()), hadoop_path

"""Directory operations on the session's file system: local, HDFS or an object store."""

from __future__ import annotations

import posixpath
import uuid
from collections.abc import Iterator
from contextlib import closing, contextmanager
from urllib.parse import unquote

from pyspark.sql import SparkSession


def _get_fs_and_path(spark: SparkSession, path: str):
    hadoop_path = getattr(spark._jvm, "org.apache.hadoop.fs.Path")(path)
    return hadoop_path.getFileSystem(spark._jsc.hadoopConfiguration()), hadoop_path


def qualify_path(spark: SparkSession, path: str) -> str:
    """Return the fully qualified path, including the file system scheme Spark would use."""
    fs, hadoop_path = _get_fs_and_path(spark, path)
    return fs.makeQualified(hadoop_path).toString()


def exists(spark: SparkSession, path: str) -> bool:
    """Return whether a file or directory exists."""
    fs, hadoop_path = _get_fs_and_path(spark, path)
    return fs.exists(hadoop_path)


def is_non_empty(spark: SparkSession, path: str) -> bool:
    """Return whether a directory exists and is not empty."""
    fs, hadoop_path = _get_fs_and_path(spark, path)
    return fs.exists(hadoop_path) and len(fs.listStatus(hadoop_path)) > 0


def size(spark: SparkSession, path: str) -> int:
    """Return the size in bytes of a file, or of all files under a directory."""
    fs, hadoop_path = _get_fs_and_path(spark, path)
    return fs.getContentSummary(hadoop_path).getLength()


def file_size(spark: SparkSession, uri: str) -> int:
    """Return a file's size in bytes, given its encoded URI from ``DataFrame.inputFiles``."""
    return size(spark, unquote(uri))


def read_text(spark: SparkSession, path: str) -> str:
    """Read a small text file into memory."""
    fs, hadoop_path = _get_fs_and_path(spark, path)
    with closing(fs.open(hadoop_path)) as stream:
        return bytes(stream.readAllBytes()).decode()


def write_text(spark: SparkSession, path: str, text: str) -> None:
    """Write a small text file, failing if it already exists."""
    fs, hadoop_path = _get_fs_and_path(spark, path)
    with closing(fs.create(hadoop_path, False)) as stream:
        stream.write(text.encode())


def create(spark: SparkSession, path: str) -> None:
    """Create a directory and its parents if they do not exist."""
    fs, hadoop_path = _get_fs_and_path(spark, path)
    fs.mkdirs(hadoop_path)


def list_subfolders(spark: SparkSession, path: str) -> list[str]:
    """Return sorted subdirectory names, excluding the hidden ones that Spark also ignores."""
    fs, hadoop_path = _get_fs_and_path(spark, path)
    if not fs.exists(hadoop_path):
        return []
    names = (
        status.getPath().getName()
        for status in fs.listStatus(hadoop_path)
        if status.isDirectory()
    )
    return sorted(name for name in names if not name.startswith(("_", ".")))


def move(spark: SparkSession, source: str, target: str) -> None:
    """Rename a file or directory, failing if the target already exists."""
    fs, target_path = _get_fs_and_path(spark, target)
    if fs.exists(target_path):
        raise FileExistsError(target)
    create(spark, posixpath.dirname(target))
    if not fs.rename(_get_fs_and_path(spark, source)[1], target_path):
        raise OSError(f"Could not move {source} to {target}")


@contextmanager
def appearing(spark: SparkSession, path: str) -> Iterator[str]:
    """Yield a hidden temporary path and, on success, rename it to ``path``, which must not exist."""
    parent, name = posixpath.split(qualify_path(spark, path))
    temp_path = f"{parent}/_{name}.{uuid.uuid4().hex[:12]}.draft"
    yield temp_path
    move(spark, temp_path, f"{parent}/{name}")

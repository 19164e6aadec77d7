"""Path utilities built on the Hadoop FileSystem API, so they work on any file system Spark can read."""

from __future__ import annotations

import re
import uuid

from pyspark.sql import SparkSession


def join_path(base_dir: str, *parts: str) -> str:
    """Join path components onto ``base_dir``, which may be a URI."""
    return "/".join([str(base_dir).rstrip("/"), *parts])


def exists(spark: SparkSession, path: str) -> bool:
    """Return whether a file or directory exists at ``path``."""
    fs, hadoop_path = _resolve(spark, path)
    return fs.exists(hadoop_path)


def list_paths(spark: SparkSession, path: str) -> list[str]:
    """Return the sorted paths of a directory's entries. For a file, list only its own path."""
    fs, hadoop_path = _resolve(spark, path)
    return sorted(status.getPath().toString() for status in fs.listStatus(hadoop_path))


def literal(path: str) -> str:
    """Escape glob metacharacters so that ``path`` is matched literally."""
    return re.sub(r"[\\*?\[\]{}]", r"\\\g<0>", path)


def glob_paths(spark: SparkSession, pattern: str) -> list[str]:
    """Return the sorted paths that match a glob pattern."""
    fs, hadoop_path = _resolve(spark, pattern)
    return sorted(
        status.getPath().toString() for status in fs.globStatus(hadoop_path) or []
    )


def create_temporary_folder(spark: SparkSession, parent: str, prefix: str) -> str:
    """Create a uniquely named directory under ``parent`` that is deleted when the application exits."""
    path = join_path(parent, f"{prefix}-{uuid.uuid4().hex}")
    fs, hadoop_path = _resolve(spark, path)
    fs.mkdirs(hadoop_path)
    fs.deleteOnExit(hadoop_path)
    return path


def remove(spark: SparkSession, path: str) -> None:
    """Recursively delete a directory created by this application."""
    fs, hadoop_path = _resolve(spark, path)
    fs.delete(hadoop_path, True)


def _resolve(spark: SparkSession, path: str):
    hadoop_path = spark._jvm.org.apache.hadoop.fs.Path(str(path))
    return hadoop_path.getFileSystem(spark._jsc.hadoopConfiguration()), hadoop_path

"""Versioned tables that remain readable during updates.

Each update is written to a new numbered Parquet directory and is committed only when Spark writes its
``_SUCCESS`` marker, so an interrupted run leaves either the old version or the new one. A running stream deletes
the directories it wrote once they have been compacted and fall outside the retention window. Directories from
earlier runs are never deleted here; cleanup jobs can use ``current_folders`` to find which ones to retain.
"""

from __future__ import annotations

from collections.abc import Callable
from dataclasses import dataclass, field

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import desc, lit
from pyspark.sql.types import LongType, StructField, StructType

from matinee import filesystem
from matinee.operators.ordering import top_rows_per_key

MergeFunction = Callable[[DataFrame], DataFrame]

# The compaction interval is part of the storage format: readers and writers must use the same value.
VERSIONS_PER_MERGE = 16
# Retention window: a reader must finish within this many batches of opening the table.
RETAINED_VERSIONS = 64

_VERSION_COLUMN = "_version"
_SUCCESS_MARKER = "_SUCCESS"


@dataclass(frozen=True)
class SnapshotTable:
    """A versioned table in which each update writes a full snapshot."""

    spark: SparkSession
    path: str
    schema: StructType

    def current_folders(self) -> list[str]:
        """Return a list containing the latest committed version's directory, or an empty list if there is none."""
        version_count = _get_version_count(self.spark, self.path)
        return (
            [_get_version_path(self.path, version_count - 1)] if version_count else []
        )

    def read(self) -> DataFrame:
        """Read the latest committed version, or return an empty DataFrame if there is none."""
        return self.spark.read.schema(self.schema).parquet(*self.current_folders())

    def replace(self, df: DataFrame) -> None:
        """Publish ``df`` as a new snapshot. It is safe to derive ``df`` from ``read()``."""
        _write_version(
            df.select(*self.schema.names),
            _get_version_path(self.path, _get_version_count(self.spark, self.path)),
        )


@dataclass(frozen=True)
class ChangeTable:
    """A merge-on-read table stored as consecutive batches of changes, which are combined with ``merge``.

    Every 16th version compacts the previous 15, every 256th the previous 255, and so on. This tiered compaction
    keeps both the number of directories per read and write amplification low, even for long-running streams.
    """

    spark: SparkSession
    path: str
    schema: StructType
    merge: MergeFunction
    _written: set[str] = field(default_factory=set, init=False, compare=False)

    @classmethod
    def open(cls, spark: SparkSession, path: str, merge: MergeFunction) -> ChangeTable:
        """Open an existing table, inferring the schema from its latest version."""
        version_count = _get_version_count(spark, path)
        if not version_count:
            raise FileNotFoundError(f"nothing has been published at {path}")
        return cls(
            spark,
            path,
            spark.read.parquet(_get_version_path(path, version_count - 1))
            .drop(_VERSION_COLUMN)
            .schema,
            merge,
        )

    def current_folders(self) -> list[str]:
        """Return the directories needed to read the current version."""
        return self._folders(0, _get_version_count(self.spark, self.path))

    def read(self, *, before: int | None = None) -> DataFrame:
        """Read the current table, or its state prior to version ``before`` (within the retention window)."""
        version_paths = (
            self.current_folders() if before is None else self._folders(0, before)
        )
        df = self._read_folders(version_paths)
        return (self.merge(df) if len(version_paths) > 1 else df).select(
            *self.schema.names
        )

    def apply(self, changes_df: DataFrame, version: int) -> None:
        """Publish ``changes_df`` (one row per key) as the next version, or overwrite the latest version."""
        if _get_version_count(self.spark, self.path) > version + 1:
            raise RuntimeError(
                f"{self.path} is already past version {version}: it was written by another stream"
            )
        version_col = lit(version).cast("long").alias(_VERSION_COLUMN)
        paths_to_compact = self._folders(version + 1 - self._span(version), version)
        if paths_to_compact:
            changes_df = self.merge(
                self._read_folders(paths_to_compact).unionByName(
                    changes_df.select("*", version_col)
                )
            )
        _write_version(
            changes_df.select(*self.schema.names, version_col),
            _get_version_path(self.path, version),
        )
        self._written.add(_get_version_path(self.path, version))
        self._retire(version + 1)

    def _retire(self, version_count: int) -> None:
        retention_window = range(
            max(version_count - RETAINED_VERSIONS, 0), version_count + 1
        )
        for expired_path in self._written.difference(
            *[self._folders(0, end) for end in retention_window]
        ):
            filesystem.remove(self.spark, expired_path)
            self._written.remove(expired_path)

    def _span(self, version: int) -> int:
        """Return the number of versions stored in the directory for ``version``, including that version."""
        span = 1
        while (version + 1) % (span * VERSIONS_PER_MERGE) == 0:
            span *= VERSIONS_PER_MERGE
        return span

    def _folders(self, start: int, end: int) -> list[str]:
        """Return the minimal list of directories covering the version range ``[start, end)``."""
        version_paths = []
        while end > start:
            version_paths.append(_get_version_path(self.path, end - 1))
            end -= self._span(end - 1)
        return version_paths

    def _read_folders(self, version_paths: list[str]) -> DataFrame:
        return self.spark.read.schema(
            StructType([*self.schema, StructField(_VERSION_COLUMN, LongType())])
        ).parquet(*version_paths)


def make_upsert_merge(*keys: str) -> MergeFunction:
    """Return a merge function that upserts by keeping the latest row for each key."""
    return lambda df: top_rows_per_key(df, keys, [desc(_VERSION_COLUMN)], 1)


def _get_version_path(path: str, version: int) -> str:
    return filesystem.join_path(path, f"{version:012d}")


def _get_version_count(spark: SparkSession, path: str) -> int:
    markers = filesystem.glob_paths(
        spark, filesystem.join_path(path, "[0-9]*", _SUCCESS_MARKER)
    )
    return int(markers[-1].split("/")[-2]) + 1 if markers else 0


def _write_version(df: DataFrame, version_path: str) -> None:
    df.write.mode("overwrite").option(
        "mapreduce.fileoutputcommitter.marksuccessfuljobs", True
    ).parquet(version_path)

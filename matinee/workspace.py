"""Scratch space on shared storage.

Intermediate results are written as tables under ``spark.checkpoint.dir`` rather than cached on executors,
so losing an executor only requires rerunning its active tasks. A scratch table is retained until the caller
passes it to ``release`` or the application exits.
"""

from __future__ import annotations

import contextlib
import functools
import tempfile
import threading
import uuid
import weakref
from collections.abc import Iterator

from pyspark.sql import DataFrame, SparkSession

from matinee import filesystem

CHECKPOINT_DIR = "spark.checkpoint.dir"
SHUFFLE_CLEANUP = "spark.sql.classic.shuffleDependency.fileCleanup.enabled"

_scratch_tables: weakref.WeakKeyDictionary[DataFrame, str] = weakref.WeakKeyDictionary()
_previous_cleanup_settings: weakref.WeakKeyDictionary[SparkSession, list[str]] = (
    weakref.WeakKeyDictionary()
)
_cleanup_lock = threading.Lock()


def get_shared_dir(spark: SparkSession) -> str:
    """Return the checkpoint directory shared by all executors. It must be configured except in local mode."""
    checkpoint_dir = (
        spark.conf.get(CHECKPOINT_DIR, None) or spark.sparkContext.getCheckpointDir()
    )
    if checkpoint_dir:
        return checkpoint_dir
    if spark.sparkContext.master.partition("[")[0] == "local":
        return tempfile.gettempdir()
    raise RuntimeError(
        f"Set {CHECKPOINT_DIR} to a folder on storage that all executors share."
    )


def make_scratch_path(spark: SparkSession, prefix: str) -> str:
    """Return a unique path in this application's scratch directory."""
    return filesystem.join_path(
        _create_scratch_dir(spark, get_shared_dir(spark)),
        f"{prefix}-{uuid.uuid4().hex}",
    )


def resolve_output_dir(spark: SparkSession, output_dir: str | None) -> str:
    """Return ``output_dir`` if provided, otherwise a new scratch path."""
    return str(output_dir) if output_dir else make_scratch_path(spark, "output")


def materialize(df: DataFrame) -> DataFrame:
    """Write ``df`` to a scratch table and read it back, so it is computed only once.

    This truncates the lineage, makes partition-dependent values stable, and gives Spark accurate size statistics.
    """
    spark = df.sparkSession
    path = make_scratch_path(spark, "table")
    df.write.parquet(path)
    materialized_df = spark.read.schema(df.schema).parquet(path)
    _scratch_tables[materialized_df] = path
    return materialized_df


def release(*dfs: DataFrame) -> None:
    """Delete scratch tables returned by ``materialize``, which must not be read again. Other DataFrames are ignored."""
    for df in dfs:
        if path := _scratch_tables.pop(df, None):
            filesystem.remove(df.sparkSession, path)


@contextlib.contextmanager
def short_lived_shuffles(spark: SparkSession) -> Iterator[None]:
    """Temporarily make Spark delete shuffle files when each query finishes instead of waiting for garbage collection.

    Contexts may overlap across threads. The last one to exit restores the session's original setting.
    """
    with _cleanup_lock:
        _previous_cleanup_settings.setdefault(spark, []).append(
            spark.conf.get(SHUFFLE_CLEANUP)
        )
        spark.conf.set(SHUFFLE_CLEANUP, "true")
    try:
        yield
    finally:
        with _cleanup_lock:
            spark.conf.set(SHUFFLE_CLEANUP, _previous_cleanup_settings[spark].pop())


@functools.lru_cache(maxsize=8)
def _create_scratch_dir(spark: SparkSession, shared: str) -> str:
    return filesystem.create_temporary_folder(spark, shared, "matinee")

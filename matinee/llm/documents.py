"""Helpers for reading corpus tables and building document keys."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import col, crc32, isnull, struct, xxhash64

from matinee.filesystem import join_path


def read_corpus_table(spark: SparkSession, corpus_dir: str, name: str) -> DataFrame:
    """Read all columns of ``<name>.parquet``, which may be a file or a directory."""
    return spark.read.parquet(join_path(corpus_dir, f"{name}.parquet"))


def document_key() -> Column:
    """Build a compact composite key from ``doc_id`` and a hash of ``text`` that sorts by id, nulls last.

    Unlike the id, the key is never null and distinguishes texts that share an id, so results can be joined back to
    the right text.
    """
    return struct(
        isnull("doc_id").alias("anonymous"),
        col("doc_id"),
        xxhash64("text").alias("fingerprint"),
    )


def pack_rows(df: DataFrame, **extra_columns: Column) -> DataFrame:
    """Pack each row into a ``row`` struct so its column names cannot collide with the added ``extra_columns``."""
    return df.select(
        struct("*").alias("row"),
        *[column.alias(name) for name, column in extra_columns.items()],
    )


def is_held_out() -> Column:
    """Return whether ``doc_id`` is in the test split (one third of the documents). Null ids are never held out."""
    return (crc32(col("doc_id").cast("string")) % 3).eqNullSafe(1)


def read_training_labels(spark: SparkSession, corpus_dir: str) -> DataFrame:
    """Read the training split of the ``labels`` table, returning ``doc_id`` and ``quality`` aliased as ``label``."""
    labels = read_corpus_table(spark, corpus_dir, "labels")
    return labels.filter(~is_held_out()).select("doc_id", col("quality").alias("label"))

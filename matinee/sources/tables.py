"""Locate and read tables in an input directory."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from matinee import filesystem
from matinee.schemas import SAMPLES, TABLES
from matinee.sources.csv_files import read_csv, read_samples_csv
from matinee.sources.vector_text import read_vectors
from matinee.workspace import materialize


def locate_table(
    spark: SparkSession, input_dir: str, table_name: str
) -> tuple[str, str]:
    """Return a table's path and file extension. The path may be a file or a directory.

    Prefers ``<table_name>.parquet``, falling back to ``.txt`` for embedding tables and ``.csv`` for all others.
    """
    suffixes = ("parquet", "txt" if "emb" in TABLES[table_name].names else "csv")
    for suffix in suffixes:
        path = filesystem.join_path(input_dir, f"{table_name}.{suffix}")
        if filesystem.exists(spark, path):
            return path, suffix
    raise FileNotFoundError(
        f"{input_dir} holds neither "
        + " nor ".join(f"{table_name}.{suffix}" for suffix in suffixes)
    )


def read_table(spark: SparkSession, input_dir: str, table_name: str) -> DataFrame:
    """Read a table from Parquet, CSV with a header, or vector text, using its schema in ``schemas.TABLES``.

    Text formats are parsed once into a scratch table, because most jobs scan a few input columns several times.
    """
    schema = TABLES[table_name]
    path, suffix = locate_table(spark, input_dir, table_name)
    if suffix == "parquet":
        return spark.read.schema(schema).parquet(path)
    if suffix == "txt":
        return materialize(read_vectors(spark, path, schema.names[0]).drop("line"))
    if schema == SAMPLES:
        return read_samples_csv(spark, path, labelled=table_name == "training_samples")
    return materialize(read_csv(spark, path, schema))


def write_table(df: DataFrame, path: str) -> DataFrame:
    """Overwrite the Parquet table at ``path`` and read it back to avoid recomputation downstream."""
    df.write.mode("overwrite").parquet(path)
    return df.sparkSession.read.schema(df.schema).parquet(path)


def register_views(spark: SparkSession, input_dir: str, *table_names: str) -> None:
    """Register each table as a temporary view of the same name, replacing any existing view."""
    for table_name in table_names:
        read_table(spark, input_dir, table_name).createOrReplaceTempView(table_name)

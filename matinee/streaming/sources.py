"""File and socket sources for Structured Streaming."""

from __future__ import annotations

from urllib.parse import urlsplit

from pyspark.sql import DataFrame, SparkSession

from matinee.schemas import TABLES
from matinee.sources.csv_files import CSV_OPTIONS, align_schema_to_header
from matinee.sources.tables import locate_table

_SOCKET_PREFIX = "socket://"


def read_table_stream(
    spark: SparkSession,
    input_dir: str,
    table_name: str,
    files_per_batch: int | None = None,
) -> DataFrame:
    """Read a table as a stream using its declared schema, picking up new files added to its directory.

    New CSV files must have the same column order as those present when the stream starts.
    """
    path, file_format = locate_table(spark, input_dir, table_name)
    reader = spark.readStream.format(file_format).schema(TABLES[table_name])
    if file_format == "csv":
        reader.schema(align_schema_to_header(spark, path, TABLES[table_name])).options(
            **CSV_OPTIONS, header=True, mode="FAILFAST"
        )
    if files_per_batch:
        reader.option("maxFilesPerTrigger", files_per_batch)
    # The file source rejects single-file paths, so use a glob pattern that matches either a file or a directory.
    return reader.load(f"{path[:-1]}[{path[-1]}]").select(*TABLES[table_name].names)


def is_socket(source: str) -> bool:
    """Return whether ``source`` is a ``socket://host:port`` address rather than a directory."""
    return str(source).startswith(_SOCKET_PREFIX)


def read_line_stream(
    spark: SparkSession, source: str, files_per_batch: int | None = None
) -> DataFrame:
    """Stream ``(received_at, line)`` from a directory's ``stream_lines`` table or from ``socket://host:port``.

    Socket sources are not replayable, so only a directory source recovers from failures and restarts without data loss.
    """
    if not is_socket(source):
        return read_table_stream(spark, source, "stream_lines", files_per_batch)
    address = urlsplit(source)
    if not address.hostname or not address.port:
        raise ValueError(f"expected {_SOCKET_PREFIX}host:port, not {source}")
    reader = spark.readStream.format("socket").options(
        host=address.hostname, port=address.port
    )
    return (
        reader.option("includeTimestamp", True)
        .load()
        .toDF("line", "received_at")
        .select("received_at", "line")
    )

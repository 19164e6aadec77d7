"""Read raw feed files as numbered lines: ``(line_id, file_name, line_no, line)``."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    count,
    lit,
    monotonically_increasing_id,
    replace,
    url_decode,
)

from matinee import filesystem
from matinee.operators.ordering import running_totals
from matinee.operators.skew import join_dimension
from matinee.sources.tables import read_table
from matinee.workspace import materialize

FEEDS = ("ratings", "movies", "links", "samples", "vectors")


def read_delivery(spark: SparkSession, input_dir: str, feed: str) -> DataFrame:
    """Read a feed's lines from the ``file_lines`` table in ``input_dir``, falling back to its files and subdirectories.

    Paths are assigned to feeds by name prefix. Paths that match no feed are also read, unless the directory
    contains another feed, in which case they are ambiguous and are reported in an error. Other Parquet
    tables and hidden entries are ignored.
    """
    if filesystem.exists(spark, filesystem.join_path(input_dir, "file_lines.parquet")):
        lines_df = read_table(spark, input_dir, "file_lines").filter(
            col("feed") == feed
        )
        return lines_df.withColumn("line_no", col("line_no").cast("long")).drop("feed")
    name_by_path = {
        path: path.rpartition("/")[2].lower()
        for path in filesystem.list_paths(spark, input_dir)
    }
    feed_by_path = {
        path: next(filter(name.startswith, FEEDS), None)
        for path, name in name_by_path.items()
        if not name.startswith(("_", ".")) and not name.endswith(".parquet")
    }
    unmatched_paths = [
        path for path, matched_feed in feed_by_path.items() if matched_feed is None
    ]
    if unmatched_paths and set(feed_by_path.values()) - {feed, None}:
        raise ValueError(
            f"{input_dir} holds other feeds than {feed}, so these must be named after theirs: {unmatched_paths}"
        )
    paths = [
        path
        for path, matched_feed in feed_by_path.items()
        if matched_feed in (feed, None)
    ]
    if not paths:
        raise FileNotFoundError(
            f"{input_dir} holds no delivery of {feed}, only {sorted(name_by_path.values())}"
        )
    return read_numbered_lines(spark, list(map(filesystem.literal, paths)))


def read_numbered_lines(spark: SparkSession, paths: str | list[str]) -> DataFrame:
    """Read text files, adding a per-file ``line_no`` and a global ``line_id`` ordered by file path.

    Large files are still read in parallel: lines are counted per input split, and only the counts are sorted.
    """
    split_keys = ["_path", "_offset"]
    lines_df = materialize(
        spark.read.text(paths, recursiveFileLookup=True).select(
            col("_metadata.file_path").alias("_path"),
            col("_metadata.file_block_start").alias("_offset"),
            url_decode(replace("_metadata.file_name", lit("+"), lit("%2B"))).alias(
                "file_name"
            ),
            monotonically_increasing_id().alias("_serial"),
            col("value").alias("line"),
        )
    )
    split_sizes_df = lines_df.groupBy(*split_keys).agg(
        count("*").alias("size"), F.min("_serial").alias("_first_serial")
    )
    line_offsets_df = running_totals(
        split_sizes_df, [], split_keys, {"_lines": col("size")}
    ).withColumn(
        "_earlier_files", F.min("_lines_before").over(Window.partitionBy("_path"))
    )
    line_id = col("_lines_before") + col("_serial") - col("_first_serial") + 1
    line_no = line_id - col("_earlier_files")
    return join_dimension(lines_df, materialize(line_offsets_df), split_keys).select(
        line_id.alias("line_id"), "file_name", line_no.alias("line_no"), "line"
    )

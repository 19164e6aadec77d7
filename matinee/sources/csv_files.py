"""Read and write CSV files with Spark's built-in data source. For strict validation of raw feeds, see ``csv_lines``."""

from __future__ import annotations

import csv
import functools
import itertools
import re
from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    coalesce,
    col,
    from_csv,
    inline,
    lit,
    min_by,
    monotonically_increasing_id,
)
from pyspark.sql.types import StringType, StructField, StructType

from matinee.operators.skew import join_dimension
from matinee.schemas import SAMPLES
from matinee.workspace import materialize

# Escape quotes by doubling them, and preserve leading and trailing whitespace.
CSV_OPTIONS = {
    "escape": '"',
    "ignoreLeadingWhiteSpace": "false",
    "ignoreTrailingWhiteSpace": "false",
}

# Maps column aliases in sample exports to canonical names. Applied after conversion to snake case.
_SAMPLE_ALIASES = {
    "timestamp": "ts",
    "movie_std_rating": "movie_rating_stddev",
    "user_rating_cnt": "user_rating_count",
}
_CORRUPT_RECORD_COLUMN = "_bad_line"
_MAX_DISTINCT_HEADERS = 32


def read_csv(
    spark: SparkSession,
    path: str,
    schema: StructType,
    *,
    header: bool = True,
    mode: str = "FAILFAST",
    line_breaks: bool = False,
) -> DataFrame:
    """Read CSV files with ``schema``, matching columns by header name, or by position if there is no header.

    Raises an error if the files have different headers or a schema column is missing. Empty fields are read as null.
    By default, malformed lines fail the read so that rows are never dropped silently. ``line_breaks`` allows
    newlines inside quoted fields, but each file must then be read by a single task.
    """
    multiline_options = {"multiLine": "true", "lineSep": "\n"} if line_breaks else {}
    file_schema = align_schema_to_header(spark, path, schema) if header else schema
    reader = spark.read.options(**CSV_OPTIONS, **multiline_options)
    return reader.csv(path, schema=file_schema, header=header, mode=mode).select(
        *schema.names
    )


def align_schema_to_header(
    spark: SparkSession, path: str, schema: StructType
) -> StructType:
    """Reorder ``schema`` to match the CSV header, adding any extra columns as strings."""
    file_by_columns = {
        tuple(_parse_column_names(header)): file
        for header, file in _collect_distinct_headers(
            _extract_headers(_read_lines(spark, path))
        ).items()
    }
    if len(file_by_columns) > 1:
        raise ValueError(
            f"these files have different headers: {sorted(file_by_columns.values())}"
        )
    column_names = next(iter(file_by_columns), schema.names)
    if missing_columns := [name for name in schema.names if name not in column_names]:
        raise ValueError(f"the header of {path} lacks the columns {missing_columns}")
    return _build_schema_for_columns(column_names, schema)


def write_csv(
    df: DataFrame, path: str, *, header: bool = True, files: int | None = None
) -> None:
    """Overwrite the CSV directory at ``path``. Writes one file per task unless ``files`` sets the file count."""
    output_df = df if files is None else df.repartition(files)
    output_df.write.options(**CSV_OPTIONS).csv(path, mode="overwrite", header=header)


def sample_column_name(name: str) -> str:
    """Normalize a column name such as ``movieAvgRating`` or ``userRatingCnt`` to the name the click models use."""
    snake_case = re.sub(r"(?<=[a-z0-9])(?=[A-Z])", "_", name).lower()
    return _SAMPLE_ALIASES.get(snake_case, snake_case)


def conform_to_sample_schema(df: DataFrame) -> DataFrame:
    """Rename and cast feature columns to the click models' schema, filling missing columns with nulls."""
    renamed_df = df.toDF(*map(sample_column_name, df.columns))
    missing_columns = {
        name: lit(None) for name in SAMPLES.names if name not in renamed_df.columns
    }
    return renamed_df.withColumns(missing_columns).select(
        *[col(field.name).cast(field.dataType) for field in SAMPLES]
    )


def read_samples_csv(
    spark: SparkSession, path: str, *, labelled: bool = True
) -> DataFrame:
    """Read click samples from CSV files, matching columns by each file's own header and dropping invalid lines.

    A line is invalid if it does not match the header and the declared types, or its label is not 0 or 1. Empty IDs
    and labels default to 0. The label column is optional when ``labelled`` is false. Missing ``sample_id`` values
    are generated and increase monotonically within each file.
    """
    lines_df = _read_lines(spark, path)
    headers_df = materialize(_extract_headers(lines_df))
    file_by_header = _collect_distinct_headers(headers_df)
    if not file_by_header:
        return spark.createDataFrame([], SAMPLES)

    def parse_samples_for_header(header: str, file: str) -> DataFrame:
        column_names = _parse_column_names(header)
        if "label" not in column_names and (labelled or "movie_id" not in column_names):
            raise ValueError(
                f"the first line of {file} is not a header with a label column"
            )
        files_df = headers_df.filter(col("header") == header)
        return _parse_samples(
            (
                lines_df
                if len(file_by_header) == 1
                else join_dimension(lines_df, files_df, "file", "semi")
            ),
            column_names,
        )

    samples_df = functools.reduce(
        DataFrame.union,
        itertools.starmap(parse_samples_for_header, file_by_header.items()),
    )
    return materialize(
        samples_df.withColumn(
            "sample_id", coalesce("sample_id", monotonically_increasing_id() + 1)
        )
    )


def _parse_samples(lines_df: DataFrame, column_names: list[str]) -> DataFrame:
    schema = _build_schema_for_columns([*column_names, _CORRUPT_RECORD_COLUMN], SAMPLES)
    record = from_csv(
        "value",
        schema.toDDL(),
        {**CSV_OPTIONS, "columnNameOfCorruptRecord": _CORRUPT_RECORD_COLUMN},
    )
    # The inline generator blocks predicate pushdown, which would re-parse each line for every filter condition.
    valid_df = lines_df.select(inline(array(record))).filter(
        col(_CORRUPT_RECORD_COLUMN).isNull()
    )
    filled_df = conform_to_sample_schema(
        valid_df.fillna(0, ["label"]) if "label" in column_names else valid_df
    ).fillna(0, ["movie_id", "user_id"])
    return filled_df.filter("label IS NULL OR label IN (0, 1)")


def _read_lines(spark: SparkSession, path: str) -> DataFrame:
    file = col("_metadata.file_path").alias("file")
    offset = col("_metadata.file_block_start").alias("offset")
    return spark.read.text(path).select("value", file, offset).filter("value != ''")


def _extract_headers(lines_df: DataFrame) -> DataFrame:
    """Return the first line of each ``file`` as its ``header``."""
    first_splits_df = lines_df.filter("offset = 0").withColumn(
        "serial", monotonically_increasing_id()
    )
    return first_splits_df.groupBy("file").agg(
        min_by("value", "serial").alias("header")
    )


def _collect_distinct_headers(headers_df: DataFrame) -> dict[str, str]:
    """Map each distinct header to one file that uses it."""
    file_by_header = dict(
        headers_df.groupBy("header")
        .agg(F.min("file"))
        .orderBy("header")
        .take(_MAX_DISTINCT_HEADERS + 1)
    )
    if len(file_by_header) > _MAX_DISTINCT_HEADERS:
        raise ValueError(
            f"files such as {min(file_by_header.values())} begin in too many different ways to have headers"
        )
    return file_by_header


def _parse_column_names(header: str) -> list[str]:
    return [sample_column_name(name.strip()) for name in next(csv.reader([header]))]


def _build_schema_for_columns(
    column_names: Sequence[str], schema: StructType
) -> StructType:
    column_types = {field.name: field.dataType for field in schema}
    return StructType(
        [
            StructField(name, column_types.get(name, StringType()))
            for name in column_names
        ]
    )

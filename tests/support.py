"""Helpers for building input tables and comparing results."""

import contextlib
import math
from datetime import datetime
from pathlib import Path

import duckdb
import numpy as np
import pyarrow as pa
import pyarrow.parquet as pq
from pyspark.sql import DataFrame
from pyspark.sql.pandas.types import to_arrow_schema

from matinee.schemas import TABLES


def make_arrow_table(table_name, rows):
    """Build an Arrow table with the named input table's schema. Rows are tuples or dicts; dicts may omit columns."""
    schema = to_arrow_schema(TABLES[table_name])
    records = [
        row if isinstance(row, dict) else dict(zip(schema.names, row, strict=True))
        for row in rows
    ]
    return pa.Table.from_pylist(records, schema)


def make_df(spark, table_name, rows):
    """Build a DataFrame with the named input table's schema."""
    return spark.createDataFrame(make_arrow_table(table_name, rows))


def write_tables(folder, **tables):
    """Write each list of rows as ``<name>.parquet`` and return the folder's path."""
    Path(folder).mkdir(parents=True, exist_ok=True)
    for name, rows in tables.items():
        pq.write_table(make_arrow_table(name, rows), Path(folder, f"{name}.parquet"))
    return str(folder)


def run_sql(folder, statement):
    """Run DuckDB SQL over the Parquet files in a folder."""
    with duckdb.connect() as connection:
        for path in Path(folder).glob("*.parquet"):
            connection.read_parquet(
                str(path / "*.parquet" if path.is_dir() else path)
            ).create_view(path.stem)
        return pa.table(connection.sql(statement))


def rows_of(result):
    """Return the rows of a DataFrame or Arrow table as a sorted list of tuples."""
    table = result.toArrow() if isinstance(result, DataFrame) else result
    columns = [
        [_normalize_value(value) for value in column.to_pylist()]
        for column in table.columns
    ]
    return sorted(zip(*columns, strict=True), key=_sort_key)


def assert_same_rows(actual, expected):
    """Assert that columns, types and rows match, ignoring order and allowing for floating-point error."""
    actual, expected = (
        result.toArrow() if isinstance(result, DataFrame) else result
        for result in (actual, expected)
    )
    assert _get_column_types(actual) == _get_column_types(expected)
    assert len(actual) == len(expected)
    for actual_row, expected_row in zip(
        rows_of(actual), rows_of(expected.select(actual.column_names)), strict=True
    ):
        assert _is_close(
            actual_row, expected_row
        ), f"{actual.column_names}: got {actual_row}, expected {expected_row}"


@contextlib.contextmanager
def settings(spark, values):
    """Temporarily override Spark session config, restoring the original values on exit."""
    original_values = {name: spark.conf.get(name, None) for name in values}
    for name, value in values.items():
        spark.conf.set(name, value)
    try:
        yield
    finally:
        for name, value in original_values.items():
            if value is None:
                spark.conf.unset(name)
            else:
                spark.conf.set(name, value)


def compute_pairwise_auc(positives, negatives):
    """Return the probability that a random positive score exceeds a random negative score, counting ties as half."""
    negatives = np.sort(negatives)
    return (
        (
            negatives.searchsorted(positives, "left")
            + negatives.searchsorted(positives, "right")
        ).mean()
        / 2
        / len(negatives)
    )


def compute_numeric_gradient(function, values, step=1e-6):
    """Estimate the gradient of ``function()`` with respect to the array ``values`` using central differences."""
    gradient = np.zeros_like(values)
    for index in np.ndindex(values.shape):
        original = values[index]
        for sign in (1, -1):
            values[index] = original + sign * step
            gradient[index] += sign * function() / (2 * step)
        values[index] = original
    return gradient


def read_text_lines(folder):
    """Read the lines of all part files in a Spark output folder."""
    return [
        line
        for path in sorted(Path(folder).glob("part-*"))
        for line in path.read_text().splitlines()
    ]


def _get_column_types(table):
    def get_type_name(data_type):
        if pa.types.is_list(data_type):
            return f"list of {get_type_name(data_type.value_type)}"
        return "timestamp" if pa.types.is_timestamp(data_type) else str(data_type)

    return {field.name: get_type_name(field.type) for field in table.schema}


def _normalize_value(value):
    return value.replace(tzinfo=None) if isinstance(value, datetime) else value


def _sort_key(value):
    if isinstance(value, list | tuple):
        return 1, [_sort_key(entry) for entry in value]
    if isinstance(value, float):
        return 1, round(value, 7)
    return (0, 0) if value is None else (1, value)


def _is_close(found, wanted):
    if isinstance(found, list | tuple) and isinstance(wanted, list | tuple):
        return len(found) == len(wanted) and all(map(_is_close, found, wanted))
    if isinstance(found, float) and isinstance(wanted, float):
        return math.isclose(found, wanted, rel_tol=1e-9, abs_tol=1e-9)
    return found == wanted

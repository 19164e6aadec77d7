"""Column expressions for splitting text and formatting numbers."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql.functions import (
    array_join,
    bround,
    concat,
    format_number,
    lit,
    replace,
    split,
)


def split_on_spaces(text: Column | str) -> Column:
    """Split text on single spaces, keeping empty tokens."""
    return split(text, " ")


def join_with_spaces(values: Column) -> Column:
    """Join array elements into a space-separated string."""
    return array_join(values.cast("array<string>"), " ")


def format_with_commas(value: Column | str, digits: int) -> Column:
    """Format a number with comma thousands separators and half-even rounding, regardless of locale."""
    return format_number(value, digits)


def format_decimal(value: Column | str, digits: int) -> Column:
    """Format a number with fixed decimal places and no thousands separators, so it stays parseable."""
    return replace(format_with_commas(value, digits), lit(","))


def format_percent(fraction: Column) -> Column:
    """Format a fraction in [0, 1] like ``7.50%``, rounding its shortest decimal representation half to even."""
    percent = bround(fraction.cast("decimal(31,30)"), 4) * 100
    return concat(percent.cast("decimal(5,2)").cast("string"), lit("%"))

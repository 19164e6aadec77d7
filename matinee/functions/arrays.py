"""Column expressions for small arrays."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column
from pyspark.sql.functions import (
    array_distinct,
    array_remove,
    array_repeat,
    array_size,
    collect_list,
    get,
    lit,
    sort_array,
    struct,
    transform,
    when,
)


def array_to_columns(
    values: Column | str, col_names: Sequence[str]
) -> dict[str, Column]:
    """Extract an array's leading elements as named columns. Out-of-range elements are null."""
    return {name: get(values, index) for index, name in enumerate(col_names)}


def collect_in_order(value: Column, *order_by: Column | str) -> Column:
    """Aggregate a group's non-null values into an array sorted by ``order_by``. Group size must be bounded."""
    entry = when(value.isNotNull(), struct(*order_by, value.alias("_value")))
    return sort_array(collect_list(entry)).getField("_value")


def rank_by_frequency(values: Column) -> Column:
    """Sort an array's distinct values by descending frequency, breaking ties by first occurrence."""

    def build_sort_key(value: Column, index: Column) -> Column:
        other_count = array_size(array_remove(values, value))
        return struct(
            other_count.alias("others"), index.alias("appearance"), value.alias("value")
        )

    return sort_array(transform(array_distinct(values), build_sort_key)).getField(
        "value"
    )


def position_counts(indices: Column, size: int) -> Column:
    """Return an array with the occurrence count of each index from 0 to ``size - 1``, or null for null input."""

    def count_occurrences(_: Column, index: Column) -> Column:
        return array_size(indices) - array_size(array_remove(indices, index))

    return when(
        indices.isNotNull(), transform(array_repeat(lit(0), size), count_occurrences)
    )

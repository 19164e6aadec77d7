"""Distributed quantiles and medians that avoid sorting an entire table or group in a single partition."""

from __future__ import annotations

import math
from collections.abc import Sequence
from fractions import Fraction

import numpy as np
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    approx_count_distinct,
    avg,
    col,
    get,
    median,
    percentile_approx,
    shiftright,
    when,
)

from matinee.operators.ordering import running_totals

_HISTOGRAM_BITS = 16
# Spark's exact median keeps one counter per distinct value of a group in memory.
_MAX_DISTINCT_VALUES = 10_000


def approximate_quantile(
    value: Column | str, fraction: float | Sequence[float], relative_error: float
) -> Column:
    """Return an aggregate expression for one or more quantiles, with a rank error of at most ``relative_error``."""
    # Merging many partial sketches can exhaust the error budget, so each sketch uses a quarter of it.
    return percentile_approx(value, fraction, math.ceil(4 / relative_error))


def exact_quantile(df: DataFrame, column: str, fraction: float) -> int | None:
    """Return the smallest value of an integer column with at least ``fraction`` of the values at or below it.

    Each pass builds a histogram of about 65,000 bins and narrows the range to the bin containing the target rank.
    This takes two passes for epoch seconds and four for any 64-bit range. Nulls are ignored.
    """
    value = col(column).cast("long")
    count, low, high = df.agg(F.count(value), F.min(value), F.max(value)).first()
    rank = max(1, math.ceil(Fraction(str(fraction)) * count))
    while low != high:
        shift = max(0, (high - low).bit_length() - _HISTOGRAM_BITS)
        histogram = (
            df.filter(value.between(low, high))
            .groupBy(shiftright(value, shift).alias("bin"))
            .count()
            .toArrow()
            .sort_by("bin")
        )
        counts = histogram["count"].to_numpy()
        bin_index = int(np.searchsorted(counts.cumsum(), rank))
        rank -= int(counts[:bin_index].sum())
        low = histogram["bin"][bin_index].as_py() << shift
        high = low + (1 << shift) - 1
    return low


def quantile(
    df: DataFrame, column: str, fraction: float, relative_error: float = 0.0
) -> int | None:
    """Compute a quantile of an integer column: exact if ``relative_error`` is 0, else approximated in one pass."""
    if not 0 <= fraction <= 1:
        raise ValueError(f"fraction must lie between 0 and 1, not {fraction}")
    if relative_error == 0:
        return exact_quantile(df, column, fraction)
    return df.agg(approximate_quantile(column, fraction, relative_error)).first()[0]


def aggregate_with_median(
    df: DataFrame,
    key: str,
    value_col: str,
    *aggregates: Column,
    source: DataFrame | None = None,
) -> DataFrame:
    """Group by ``key`` and compute ``aggregates`` together with the exact ``median_<value_col>``.

    A low-cardinality column, such as star ratings, needs a single aggregation. Otherwise the median is derived
    from each key's cumulative value counts. ``source``, if given, must have the same keys and values as ``df``
    and should be cheaper to scan.
    """
    median_col = f"median_{value_col}"
    source = df if source is None else source
    if source.agg(approx_count_distinct(value_col)).first()[0] <= _MAX_DISTINCT_VALUES:
        return df.groupBy(key).agg(*aggregates, median(value_col).alias(median_col))

    counts = source.filter(col(value_col).isNotNull()).groupBy(key, value_col).count()
    ranked = running_totals(counts, [key], [value_col], {"count": col("count")})
    count_before = col("count_before")
    midpoint = col("count_total") / 2
    middle = ranked.filter(midpoint.between(count_before, count_before + col("count")))
    return (
        df.groupBy(key)
        .agg(*aggregates)
        .join(middle.groupBy(key).agg(avg(value_col).alias(median_col)), key, "left")
    )


def with_bucket_index(
    df: DataFrame, output_col: str, value: Column, splits: Column, max_splits: int
) -> DataFrame:
    """Add ``output_col``, the number of entries in the ascending array ``splits`` that are at or below ``value``.

    The binary search is unrolled into one projection per step so that it benefits from code generation.
    """
    index = col(output_col)
    df = df.withColumn(output_col, when(value.isNotNull(), 0))
    for bit in reversed(range(max_splits.bit_length())):
        candidate = index + (1 << bit)
        df = df.withColumn(
            output_col,
            when(get(splits, candidate - 1) <= value, candidate).otherwise(index),
        )
    return df

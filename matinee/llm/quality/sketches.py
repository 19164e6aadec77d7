"""Mergeable relative-error quantile sketches (DDSketch; Masson, Rim and Lee, 2019), stored as DataFrame rows.

A sketch counts values in logarithmically spaced buckets, so it has about 100 rows per order of magnitude that the
values span. Sketches are merged by summing counts. Merging is lossless and deterministic: the result does not
depend on how the values were partitioned across tasks, days or sources.
"""

from __future__ import annotations

import math
from collections.abc import Mapping, Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import ceil, col, lit, log, when

RELATIVE_ERROR = 0.01

_BUCKET_GROWTH_FACTOR = (1 + RELATIVE_ERROR) / (1 - RELATIVE_ERROR)
# Far enough below all other buckets that its value underflows to 0.
_ZERO_BUCKET = -(2**31)


def sketch(df: DataFrame, keys: Sequence[str], value: Column) -> DataFrame:
    """Build a sketch of the non-negative ``value`` per key, as ``bucket`` and ``count`` rows. Nulls are ignored."""
    bucket = when(
        value > 0, ceil(log(value) / math.log(_BUCKET_GROWTH_FACTOR))
    ).otherwise(_ZERO_BUCKET)
    return df.filter(value.isNotNull()).groupBy(*keys, bucket.alias("bucket")).count()


def merge(sketch_df: DataFrame, keys: Sequence[str]) -> DataFrame:
    """Merge sketches that share the same ``keys``."""
    return sketch_df.groupBy(*keys, "bucket").agg(F.sum("count").alias("count"))


def quantiles(
    sketch_df: DataFrame, keys: Sequence[str], probabilities: Mapping[str, float]
) -> DataFrame:
    """Return each key's ``count`` and, for each named probability, the smallest value whose CDF reaches it."""
    window = Window.partitionBy(*keys)
    cdf = F.sum("count").over(window.orderBy("bucket")) / F.sum("count").over(window)
    value = (
        2 * F.pow(lit(_BUCKET_GROWTH_FACTOR), "bucket") / (_BUCKET_GROWTH_FACTOR + 1)
    )
    quantile_cols = [
        F.min(when(col("reached") >= p, value)).alias(name)
        for name, p in probabilities.items()
    ]
    return (
        sketch_df.withColumn("reached", cdf)
        .groupBy(*keys)
        .agg(F.sum("count").alias("count"), *quantile_cols)
    )

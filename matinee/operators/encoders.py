"""One-hot ID encoding, quantile bucketing and min-max scaling."""

from __future__ import annotations

import math
from dataclasses import dataclass

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, get, lit, when

from matinee.operators.quantiles import approximate_quantile, with_bucket_index

BUCKETS = 100
BUCKET_ERROR = 0.001


def with_one_hot_id(df: DataFrame, column: str) -> DataFrame:
    """Add a sparse one-hot encoding of an ID column: ``id_size`` (the maximum ID plus 1) and ``id_index`` (the ID)."""
    size = df.agg(F.max(column) + 1).scalar()
    return df.withColumns({"id_size": size, "id_index": col(column)})


def quantile_cuts(
    df: DataFrame,
    column: str,
    buckets: int = BUCKETS,
    relative_error: float = BUCKET_ERROR,
) -> list:
    """Return the sorted, deduplicated split points that divide a column into roughly equal-frequency buckets."""
    if buckets < 2:
        raise ValueError(f"buckets must be at least 2, not {buckets}")
    probabilities = [i / buckets for i in range(1, buckets)]
    return sorted(
        set(
            df.agg(approximate_quantile(column, probabilities, relative_error)).first()[
                0
            ]
            or []
        )
    )


def with_buckets(df: DataFrame, column: str, splits: list) -> DataFrame:
    """Add ``bucket``, the number of split points at or below the value, and its ``lower_cut`` and ``upper_cut``."""
    bounds = lit(splits).cast(f"array<{df.schema[column].dataType.simpleString()}>")
    bucketed = with_bucket_index(df, "bucket", col(column), bounds, len(splits))
    return bucketed.withColumns(
        {
            "lower_cut": get(bounds, col("bucket") - 1),
            "upper_cut": get(bounds, col("bucket")),
        }
    )


@dataclass(frozen=True)
class RatingEncoder:
    """Buckets rating counts and min-max scales mean ratings. Once fitted, it can transform any set of movies."""

    cuts: list[int]
    lowest_mean: float
    highest_mean: float

    @classmethod
    def fit(cls, df: DataFrame, buckets: int = BUCKETS) -> RatingEncoder:
        """Fit on one row per movie with its ``rating_count`` and ``avg_rating``."""
        min_mean, max_mean = df.agg(F.min("avg_rating"), F.max("avg_rating")).first()
        return cls(
            quantile_cuts(df, "rating_count", buckets), min_mean or 0.0, max_mean or 0.0
        )

    def transform(self, df: DataFrame) -> DataFrame:
        """Add ``scaled_avg_rating``, which maps the fitted range to [0, 1], and ``count_bucket``.

        If the fitted means were all equal, every mean is scaled to 0.5.
        """
        mean = col("avg_rating")
        if math.isclose(self.lowest_mean, self.highest_mean, rel_tol=1e-12):
            scaled = when(mean.isNotNull(), 0.5)
        else:
            scaled = (mean - self.lowest_mean) / (self.highest_mean - self.lowest_mean)
        bucketed = with_buckets(df, "rating_count", self.cuts)
        return bucketed.select(
            *df.columns,
            scaled.alias("scaled_avg_rating"),
            col("bucket").alias("count_bucket"),
        )

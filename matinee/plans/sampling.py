"""Jobs for sampling ratings and creating time-based train/test splits."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import count, count_if, lit

from matinee.filesystem import join_path
from matinee.operators import splits
from matinee.operators.quantiles import quantile
from matinee.sources.tables import read_table, write_table
from matinee.workspace import resolve_output_dir


def ratings_sample(
    spark: SparkSession,
    input_dir: str,
    *,
    rate: float = splits.SAMPLE_RATE,
    seed: int = 0,
) -> DataFrame:
    """Return a random sample of the ratings, deterministic for a given seed."""
    return splits.sample_rows(read_table(spark, input_dir, "ratings"), rate, seed)


def time_split_exact(
    spark: SparkSession,
    input_dir: str,
    output_dir: str | None = None,
    *,
    fraction: float = splits.TRAIN_FRACTION,
) -> DataFrame:
    """Split the ratings at the exact 80th percentile timestamp and write the ``train`` and ``test`` tables."""
    split_df = splits.split_by_time(read_table(spark, input_dir, "ratings"), fraction)
    output_root = resolve_output_dir(spark, output_dir)
    for subset in splits.SUBSETS:
        write_table(splits.rows_of(split_df, subset), join_path(output_root, subset))
    return split_df


def time_boundary_approx(
    spark: SparkSession,
    input_dir: str,
    *,
    fraction: float = splits.TRAIN_FRACTION,
    error: float = splits.BOUNDARY_ERROR,
) -> DataFrame:
    """Estimate the 80th percentile rating timestamp and count the rows on each side of that cutoff."""
    ratings = read_table(spark, input_dir, "ratings")
    cutoff_ts = quantile(ratings, "ts", fraction, error)
    subset_counts = [
        count_if(splits.subset_at(cutoff_ts) == subset).alias(f"{subset}_rows")
        for subset in splits.SUBSETS
    ]
    return ratings.agg(
        count("ts").alias("total_rows"),
        lit(cutoff_ts).cast("long").alias("boundary"),
        *subset_counts,
    )


def time_split_report(
    spark: SparkSession, input_dir: str, *, fraction: float = splits.TRAIN_FRACTION
) -> DataFrame:
    """Summarize a time split: sizes, like rates, and test row counts for users and movies unseen in training."""
    split_df = splits.split_by_time(read_table(spark, input_dir, "ratings"), fraction)
    return splits.describe_split(split_df).select(
        "subset",
        "row_count",
        "user_count",
        "movie_count",
        "first_ts",
        "last_ts",
        "like_rate",
        "new_user_rows",
        "new_movie_rows",
    )

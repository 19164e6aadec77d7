"""Aggregations used by the streaming jobs. Each also accepts a batch DataFrame, for backfills and validation."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    avg,
    col,
    count,
    count_if,
    date_trunc,
    explode,
    lit,
    pmod,
)

from matinee.functions.labels import is_liked
from matinee.functions.text import split_on_spaces

_SECONDS_PER_DAY = 86_400


def count_words(df: DataFrame, text_col: str, *group_cols: Column) -> DataFrame:
    """Count the words in ``text_col``, returning ``(word, n)`` for each group defined by ``group_cols``."""
    words_df = df.select(*group_cols, explode(split_on_spaces(text_col)).alias("word"))
    return words_df.groupBy(*words_df.columns).agg(count("*").alias("n"))


def word_counts_per_second(lines: DataFrame) -> DataFrame:
    """Count words in one-second windows of ``received_at``, returning ``(batch_start, word, n)``."""
    return count_words(
        lines, "line", date_trunc("second", "received_at").alias("batch_start")
    )


def add_word_counts_per_second(parts: DataFrame) -> DataFrame:
    """Sum partial counts produced by ``word_counts_per_second``."""
    return parts.groupBy("batch_start", "word").agg(F.sum("n").alias("n"))


def aggregate_daily_ratings(ratings_df: DataFrame) -> DataFrame:
    """Compute the rating count, like count and average rating per UTC day of ``ts``.

    No watermark is set, so late-arriving ratings can update any day. State stays small at one row per day.
    """
    day_start = col("ts") - pmod("ts", lit(_SECONDS_PER_DAY))
    return (
        ratings_df.filter(col("ts").isNotNull())
        .groupBy(day_start.alias("day_start"))
        .agg(
            count("*").alias("rating_count"),
            count_if(is_liked()).alias("liked_count"),
            avg("rating").alias("avg_rating"),
        )
    )

"""Data quality metrics for the raw tables: nulls, duplicates and unmatched keys."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    coalesce,
    col,
    count_distinct,
    count_if,
    inline,
    isnull,
    lit,
    struct,
    when,
)

_STAR_SCALE = [half_stars / 2 for half_stars in range(1, 11)]


def compute_quality_metrics(
    ratings: DataFrame, movies: DataFrame, links: DataFrame
) -> DataFrame:
    """Return ``(table_name, measure, n)`` counts of rows, nulls, duplicates, invalid ratings and unmatched keys."""
    per_movie = (
        _count_rating_issues(ratings)
        .join(
            movies.select("movie_id", _null_flags("title", "genres").alias("movie")),
            "movie_id",
            "full",
        )
        .join(
            links.select("movie_id", _null_flags("tmdb_id").alias("link")),
            "movie_id",
            "full",
        )
    )
    in_catalog = col("movie").isNotNull()
    has_link = col("link").isNotNull()
    rating_count = col("rows")
    metrics = {
        "ratings": {
            "rows": F.sum(rating_count),
            "null_rating": F.sum("null_rating"),
            "null_ts": F.sum("null_ts"),
            "off_scale": F.sum("off_scale"),
            "repeated_rows": F.sum(rating_count - col("distinct_rows")),
            "repeated_pairs": F.sum(rating_count - col("users")),
            "unknown_movie": F.sum(when(~in_catalog, rating_count)),
        },
        "movies": {
            "rows": count_if(in_catalog),
            "null_title": count_if("movie.title"),
            "null_genres": count_if("movie.genres"),
            "unrated": count_if(in_catalog & rating_count.isNull()),
            "unlinked": count_if(in_catalog & ~has_link),
        },
        "links": {
            "rows": count_if(has_link),
            "null_tmdb_id": count_if("link.tmdb_id"),
            "unknown_movie": count_if(has_link & ~in_catalog),
        },
    }
    entries = [
        struct(
            lit(table).alias("table_name"),
            lit(name).alias("measure"),
            coalesce(n, lit(0)).alias("n"),
        )
        for table, counts in metrics.items()
        for name, n in counts.items()
    ]
    return per_movie.agg(array(*entries).alias("entries")).select(inline("entries"))


def _null_flags(*columns: str) -> Column:
    return struct(*[isnull(column).alias(column) for column in columns])


def _count_rating_issues(ratings: DataFrame) -> DataFrame:
    """Count data quality issues per movie, aggregating by distinct row and then by distinct user-movie pair."""
    occurrences = col("count")
    metrics = {
        "rows": occurrences,
        "distinct_rows": lit(1),
        "null_rating": when(isnull("rating"), occurrences),
        "null_ts": when(isnull("ts"), occurrences),
        "off_scale": when(~col("rating").isin(_STAR_SCALE), occurrences),
    }
    sums = [F.sum(expr).alias(name) for name, expr in metrics.items()]
    distinct_rows = ratings.groupBy(*ratings.columns).count()
    return distinct_rows.groupBy("movie_id").agg(
        *sums, count_distinct("user_id").alias("users")
    )

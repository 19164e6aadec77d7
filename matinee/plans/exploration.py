"""Exploratory data analysis of the raw tables before feature engineering."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import desc, sqrt

from matinee import reporting
from matinee.functions.labels import STRONG_LIKE_THRESHOLD, is_liked
from matinee.operators import audience
from matinee.operators.ordering import top_rows
from matinee.operators.quality import compute_quality_metrics
from matinee.operators.ratings import movie_statistics_as_text, rating_profile
from matinee.sources.tables import read_table, register_views
from matinee.workspace import materialize

_RAW_TABLES = ("ratings", "movies", "links")


def eda_job(spark: SparkSession, input_dir: str) -> DataFrame:
    """Preview the raw tables and return each movie's rating count, like count, share of ratings and genre count."""
    tables = {name: read_table(spark, input_dir, name) for name in _RAW_TABLES}
    for name, table in tables.items():
        reporting.preview(name, table)
    overview = materialize(audience.movie_overview(tables["ratings"], tables["movies"]))
    genre_counts = overview.select("movie_id", "genres_count").orderBy(
        desc("genres_count"), "movie_id"
    )
    reporting.show("Movies with the most genres", genre_counts, 20)
    return overview


def input_quality_report(spark: SparkSession, input_dir: str) -> DataFrame:
    """Count the rows, nulls, duplicates, invalid ratings and unmatched keys in ratings, movies and links."""
    return compute_quality_metrics(
        *[read_table(spark, input_dir, name) for name in _RAW_TABLES]
    )


def lowest_positive_ratings(
    spark: SparkSession, input_dir: str, *, count: int = 10
) -> DataFrame:
    """List the lowest ratings of at least 3.5 stars, to inspect borderline positive examples."""
    positive_ratings = read_table(spark, input_dir, "ratings").filter(
        is_liked(STRONG_LIKE_THRESHOLD, inclusive=True)
    )
    return top_rows(positive_ratings, ["rating", "user_id", "movie_id", "ts"], count)


def movie_genre_rows(spark: SparkSession, input_dir: str) -> DataFrame:
    """Register the temp views ``movies`` and ``movie_genre_rows``, and return one row per movie and genre."""
    register_views(spark, input_dir, "movies")
    movie_genres = spark.sql(
        "SELECT movie_id, posexplode(split(genres, '[|]')) AS (pos, genre) FROM movies"
    )
    movie_genres.createOrReplaceTempView("movie_genre_rows")
    return movie_genres


def movie_rating_stats(spark: SparkSession, input_dir: str) -> DataFrame:
    """Compute the count, mean, median, variance and standard deviation of each movie's ratings."""
    profile = rating_profile(read_table(spark, input_dir, "ratings"), "movie_id")
    stddev = sqrt("rating_var").alias("rating_stddev")
    return profile.select(
        "movie_id", "rating_count", "avg_rating", "median_rating", "rating_var", stddev
    )


def movie_stats_text(spark: SparkSession, input_dir: str) -> DataFrame:
    """Format each movie's rating count and mean as text for reports."""
    return movie_statistics_as_text(read_table(spark, input_dir, "ratings"))


def user_profiles(spark: SparkSession, input_dir: str) -> DataFrame:
    """Profile each user's full history: share of all ratings, rating statistics and release year statistics."""
    users = audience.user_overview(
        read_table(spark, input_dir, "ratings"), read_table(spark, input_dir, "movies")
    )
    return users.select(
        "user_id",
        "rating_count",
        "share",
        "avg_rating",
        "median_rating",
        "rating_var",
        "avg_release_year",
        "release_year_count",
    )


def genre_decade_summary(spark: SparkSession, input_dir: str) -> DataFrame:
    """Compute rating, user and movie counts, mean rating and like rate by genre and release decade."""
    ratings = read_table(spark, input_dir, "ratings")
    movies = read_table(spark, input_dir, "movies")
    return audience.genre_decade_overview(ratings, movies).select(
        "genre",
        "decade",
        "rating_count",
        "user_count",
        "movie_count",
        "avg_rating",
        "like_rate",
    )

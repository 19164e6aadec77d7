"""Rating aggregates by movie, by user, and by genre and decade."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_distinct,
    array_size,
    avg,
    col,
    collect_set,
    count,
    count_distinct,
    count_if,
    explode,
    isnull,
    try_divide,
    when,
)

from matinee.functions.catalog import split_genres
from matinee.functions.labels import STRONG_LIKE_THRESHOLD, is_liked
from matinee.functions.numbers import rounded_fraction
from matinee.operators.movies import catalog_facts, genre_rows, with_movie_facts
from matinee.operators.ratings import rating_profile, row_count
from matinee.operators.skew import PART, join_dimension_and_repartition, with_part


def movie_overview(ratings: DataFrame, movies: DataFrame) -> DataFrame:
    """Return the rating count, like count, share of all ratings and genre count for every movie in either table."""
    counts = ratings.groupBy("movie_id").agg(
        count("*").alias("rating_count"),
        count_if(is_liked(STRONG_LIKE_THRESHOLD, inclusive=True)).alias("liked_count"),
    )
    genre_counts = movies.select(
        "movie_id", array_size(split_genres()).alias("genres_count")
    )
    totals = {
        "total_ratings": row_count(ratings),
        "total_genres": row_count(genre_rows(movies).select("genre").distinct()),
    }
    share = rounded_fraction(col("rating_count"), col("total_ratings"), digits=6)
    return (
        counts.join(genre_counts, "movie_id", "full")
        .fillna(0, ["rating_count", "liked_count"])
        .withColumns(totals)
        .select(*counts.columns, share.alias("percentage"), "genres_count", *totals)
    )


def user_overview(ratings: DataFrame, movies: DataFrame) -> DataFrame:
    """Return each user's share of all ratings, rating distribution and release-year statistics."""
    joined = with_movie_facts(ratings.drop("ts"), catalog_facts(movies).drop("genres"))
    # Years have four digits, so the set collected per user is bounded.
    n_years = (
        array_size(collect_set("release_year")).cast("long").alias("release_year_count")
    )
    profile = rating_profile(
        joined,
        "user_id",
        avg("release_year").alias("avg_release_year"),
        n_years,
        source=ratings,
    )
    return profile.withColumn("share", col("rating_count") / row_count(ratings))


def genre_decade_overview(ratings: DataFrame, movies: DataFrame) -> DataFrame:
    """Return distinct user counts and rating statistics per genre and release decade.

    Every metric except the user count rolls up from per-movie totals, so only that count explodes ratings by genre.
    This happens within each user's partition; only hot users, who span partitions, are deduplicated across them.
    """
    group_keys = ["genre", "decade"]
    year = col("release_year")
    segments = catalog_facts(movies).select(
        "movie_id", "genres", (year - year % 10).alias("decade")
    )

    def explode_genres(df: DataFrame) -> DataFrame:
        return df.withColumn("genre", explode(array_distinct(split_genres())))

    movie_totals = ratings.groupBy("movie_id").agg(
        count("*").alias("rows"),
        count("rating").alias("rated"),
        F.sum("rating").alias("stars"),
        count_if(is_liked()).alias("likes"),
    )
    rating_stats = (
        explode_genres(movie_totals.join(segments, "movie_id"))
        .groupBy(*group_keys)
        .agg(
            F.sum("rows").alias("rating_count"),
            count("*").alias("movie_count"),
            try_divide(F.sum("stars"), F.sum("rated")).alias("avg_rating"),
            (F.sum("likes") / F.sum("rows")).alias("like_rate"),
        )
    )
    pairs = with_part(ratings.select("user_id", "movie_id"), "user_id")
    joined = join_dimension_and_repartition(
        pairs, segments, "movie_id", "inner", by=["user_id", PART], like=ratings
    )
    segment_users = (
        explode_genres(joined).select(*group_keys, "user_id", PART).distinct()
    )
    user_id = col("user_id")
    is_unsalted = isnull(PART)
    user_count = count(when(is_unsalted, user_id)) + count_distinct(
        when(~is_unsalted, user_id)
    )
    return rating_stats.join(
        segment_users.groupBy(*group_keys).agg(user_count.alias("user_count")),
        group_keys,
    )

"""Labels, movie features and user-history features for each rating."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, when

from matinee.filesystem import join_path
from matinee.functions.arrays import array_to_columns
from matinee.functions.catalog import clean_title, release_year
from matinee.operators import splits
from matinee.operators.feature_rows import (
    MOVIE_STATISTICS,
    feature_rows,
    for_csv,
    with_genre_counts,
)
from matinee.operators.history import HISTORY_ROWS, History, current_history
from matinee.operators.movies import (
    catalog_facts,
    rated_movie_facts,
    with_genre_slots,
    with_movie_facts,
)
from matinee.operators.quantiles import quantile
from matinee.operators.ratings import (
    with_earlier_movie_statistics,
    with_group_size,
    with_label,
    with_movie_share,
)
from matinee.schemas import (
    MOVIE_GENRE_SLOTS,
    RATED_MOVIE_SLOTS,
    RATINGS,
    SAMPLE_TABLES,
    USER_GENRE_SLOTS,
)
from matinee.sources.csv_files import write_csv
from matinee.sources.tables import read_table, write_table
from matinee.workspace import materialize, resolve_output_dir


def feature_job(
    spark: SparkSession,
    input_dir: str,
    output_dir: str | None = None,
    sample_rate: float = splits.SAMPLE_RATE,
    *,
    seed: int = 0,
    history_rows: int = HISTORY_ROWS,
    recent_first: bool = False,
    multi_hot: bool = False,
    files: int | None = None,
    decimals: int = 2,
) -> DataFrame:
    """Build the training and test sets for the CTR models from ratings and movies.

    Every rating with at least two prior ratings gets a label, movie features and history features. A random
    sample of these rows is split at the approximate 80th percentile timestamp and written to the CSV directories
    ``training_samples.csv`` and ``test_samples.csv`` for the CTR jobs, with means and standard deviations rounded
    to ``decimals`` places. Returns all rows, with ``subset`` holding each row's split, or null if it has none.
    """
    is_sampled = splits.in_sample(sample_rate, seed, "user_id", "position")
    features = feature_rows(
        read_table(spark, input_dir, "ratings"),
        read_table(spark, input_dir, "movies"),
        history_rows=history_rows,
        recent_first=recent_first,
        multi_hot=multi_hot,
    )
    features = materialize(features.withColumn("sampled", is_sampled).drop("position"))
    cutoff_ts = quantile(
        features.filter("sampled"), "ts", splits.TRAIN_FRACTION, splits.BOUNDARY_ERROR
    )
    split_df = features.withColumn(
        "subset", when(col("sampled"), splits.subset_at(cutoff_ts))
    ).drop("sampled")

    output_root = resolve_output_dir(spark, output_dir)
    for subset, table_name in SAMPLE_TABLES.items():
        write_csv(
            for_csv(splits.rows_of(split_df, subset), decimals),
            join_path(output_root, f"{table_name}.csv"),
            files=files,
        )
    return split_df


def labeled_ratings(spark: SparkSession, input_dir: str) -> DataFrame:
    """Add a binary like label to each rating, plus its movie's rating count and share of all ratings."""
    return with_label(with_movie_share(read_table(spark, input_dir, "ratings")))


def ratings_with_user_count(spark: SparkSession, input_dir: str) -> DataFrame:
    """Add the user's total rating count to each rating, to distinguish light users from heavy users."""
    return with_group_size(
        read_table(spark, input_dir, "ratings"), "user_id", "user_total"
    )


def movie_catalog_features(spark: SparkSession, input_dir: str) -> DataFrame:
    """Return each movie's title without the year, release year, first genres and external IDs."""
    movie_features = with_genre_slots(read_table(spark, input_dir, "movies")).select(
        "movie_id",
        clean_title().alias("clean_title"),
        release_year().alias("release_year"),
        "genres_cnt",
        *MOVIE_GENRE_SLOTS,
    )
    return movie_features.join(
        read_table(spark, input_dir, "links"), "movie_id", "left"
    )


def rating_movie_features(spark: SparkSession, input_dir: str) -> DataFrame:
    """Enrich each rating with its movie's first genres, release year and rating statistics."""
    ratings = read_table(spark, input_dir, "ratings")
    movie_features = rated_movie_facts(
        ratings, with_genre_slots(read_table(spark, input_dir, "movies")).drop("genres")
    )
    return with_movie_facts(ratings, movie_features).select(
        *RATINGS.names,
        "genres_cnt",
        *MOVIE_GENRE_SLOTS,
        "release_year",
        *MOVIE_STATISTICS,
    )


def rating_movie_features_multi_hot(spark: SparkSession, input_dir: str) -> DataFrame:
    """Enrich each rating with its movie's genre count vector, release year and rating statistics."""
    ratings = read_table(spark, input_dir, "ratings")
    movie_features = rated_movie_facts(
        ratings,
        with_genre_counts(read_table(spark, input_dir, "movies")).drop("genres"),
    )
    return with_movie_facts(ratings, movie_features).select(
        *RATINGS.names, "genre_counts", "release_year", *MOVIE_STATISTICS
    )


def rating_movie_features_as_of(spark: SparkSession, input_dir: str) -> DataFrame:
    """Enrich each rating with its movie's point-in-time rating count and mean.

    The statistics in the other feature jobs include the current and later ratings, and this leakage inflates a
    model's test metrics. These use only earlier ratings, which would have been available at prediction time.
    """
    return with_earlier_movie_statistics(read_table(spark, input_dir, "ratings"))


def user_history_stats(spark: SparkSession, input_dir: str) -> DataFrame:
    """For each rating, compute rating and release year statistics over the user's previous 100 ratings."""
    release_years = catalog_facts(read_table(spark, input_dir, "movies")).drop("genres")
    history_df = (
        History.of(read_table(spark, input_dir, "ratings"), release_years)
        .with_habits()
        .finish()
    )
    return history_df.select(
        *RATINGS.names,
        "user_rating_count",
        "user_avg_rating",
        "user_rating_stddev",
        "user_avg_release_year",
        "user_release_year_stddev",
    )


def user_history_liked_movies(spark: SparkSession, input_dir: str) -> DataFrame:
    """For each rating, collect the likes in the user's previous 100 ratings, with the earliest five as columns."""
    history_df = (
        History.of(read_table(spark, input_dir, "ratings")).with_liked_movies().finish()
    )
    return history_df.select(*RATINGS.names, "liked_movies").withColumns(
        array_to_columns("liked_movies", RATED_MOVIE_SLOTS)
    )


def user_history_recent_movies(spark: SparkSession, input_dir: str) -> DataFrame:
    """For each rating, return the five most recent likes in the user's previous 100 ratings."""
    history_df = (
        History.of(read_table(spark, input_dir, "ratings"))
        .with_liked_slots(recent_first=True)
        .finish()
    )
    return history_df.select(*RATINGS.names, *RATED_MOVIE_SLOTS)


def user_history_genres(spark: SparkSession, input_dir: str) -> DataFrame:
    """For each rating, return the five most frequently liked genres in the user's previous 100 ratings."""
    ratings = read_table(spark, input_dir, "ratings")
    genres = read_table(spark, input_dir, "movies").drop("title")
    history_df = History.of(ratings, genres).with_favourite_genres().finish()
    return history_df.select(*RATINGS.names, *USER_GENRE_SLOTS)


def user_latest_features(
    spark: SparkSession, input_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Write each user's latest history features to the ``user_features`` table for serving."""
    latest_features = current_history(
        read_table(spark, input_dir, "ratings"), read_table(spark, input_dir, "movies")
    )
    return write_table(
        latest_features,
        join_path(resolve_output_dir(spark, output_dir), "user_features"),
    )

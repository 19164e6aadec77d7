"""Tests for the feature job, user histories, sampling and time-based splits."""

import csv
import random
import re
from collections import Counter

import numpy as np
import pytest
from pyspark.sql.functions import col
from matinee.plans import features, features_sql, sampling
from matinee.schemas import RATED_MOVIE_SLOTS, RATINGS, SAMPLE_TABLES
from matinee.sources.tables import read_table
from tests.support import (
    assert_same_rows,
    rows_of,
    run_sql,
    read_text_lines,
    write_tables,
)


def test_feature_rows_match_sql(spark, small_tables):
    result_df = features.feature_job(spark, small_tables).drop("subset")
    assert_same_rows(result_df, run_sql(small_tables, features_sql.FEATURE_ROWS))


@pytest.mark.usefixtures("as_if_large")
@pytest.mark.parametrize("tables", ["awkward_tables", "empty_tables"])
def test_feature_rows_match_sql_on_edge_cases(spark, request, tables):
    folder = request.getfixturevalue(tables)
    assert_same_rows(
        features.feature_job(spark, folder).drop("subset"),
        run_sql(folder, features_sql.FEATURE_ROWS),
    )


def test_feature_job_overwrites_output_with_returned_sample(
    spark, medium_tables, tmp_path
):
    features.feature_job(spark, medium_tables, str(tmp_path), 0.5, seed=1)
    result_df = features.feature_job(spark, medium_tables, str(tmp_path), files=1)

    subset_counts = dict(
        result_df.filter("ts IS NOT NULL").groupBy("subset").count().collect()
    )
    sampled_count = subset_counts["train"] + subset_counts["test"]
    timestamped_count = sum(subset_counts.values())
    assert (
        abs(sampled_count - 0.1 * timestamped_count) < 5 * 0.3 * timestamped_count**0.5
    )
    assert 0.75 <= subset_counts["train"] / sampled_count <= 0.85

    csv_records = {
        subset: list(csv.DictReader(read_text_lines(tmp_path / f"{table}.csv")))
        for subset, table in SAMPLE_TABLES.items()
    }
    assert max(int(row["ts"]) for row in csv_records["train"]) < min(
        int(row["ts"]) for row in csv_records["test"]
    )
    for subset, records in csv_records.items():
        assert all(
            re.fullmatch(r"(\d+\.\d\d)?", record["user_release_year_stddev"])
            for record in records
        )
        columns = [*RATINGS.names, "label", *RATED_MOVIE_SLOTS]
        expected_df = result_df.filter(col("subset") == subset).select(columns)
        assert_same_rows(
            read_table(spark, tmp_path, SAMPLE_TABLES[subset]).select(columns),
            expected_df,
        )


def test_duplicate_ratings_are_sampled_independently(spark, tmp_path):
    folder = write_tables(tmp_path, ratings=[(1, 1, 4.0, 5)] * 2002, movies=[])
    assert (
        130
        < features.feature_job(spark, folder).filter("subset IS NOT NULL").count()
        < 270
    )


def test_feature_job_with_custom_options(spark, awkward_tables, tmp_path):
    options = {"recent_first": True, "multi_hot": True, "files": 1, "decimals": 4}
    result_df = features.feature_job(spark, awkward_tables, str(tmp_path), **options)
    csv_records = list(
        csv.DictReader(read_text_lines(tmp_path / "training_samples.csv"))
    )
    assert csv_records and all(
        re.fullmatch(r"(-?\d+\.\d{4})?", record["movie_avg_rating"])
        for record in csv_records
    )
    recent_movies = run_sql(awkward_tables, features_sql.USER_HISTORY_RECENT_MOVIES)
    assert_same_rows(result_df.select(recent_movies.column_names), recent_movies)
    assert all(
        sum(row.genre_counts or []) == (row.genres_cnt or 0)
        for row in result_df.collect()
    )


@pytest.mark.usefixtures("as_if_large")
@pytest.mark.parametrize(
    "stars", [[-100.0, 99.99, 3.3], [1 / 3, 4.0], [1e6 + 0.5, 1e6 + 1], [1e150, 2.0]]
)
def test_history_stats_are_numerically_stable(spark, tmp_path, stars):
    ratings = [
        (1, 1, rating, ts)
        for ts, rating in enumerate([*stars * 10, None, *[stars[-1]] * 120])
    ]
    folder = write_tables(tmp_path, ratings=ratings, movies=[])
    assert_same_rows(
        features.user_history_stats(spark, folder),
        run_sql(folder, features_sql.USER_HISTORY_STATS),
    )


@pytest.mark.usefixtures("as_if_large")
def test_single_high_precision_rating_does_not_affect_other_features(spark, tmp_path):
    rng = random.Random(0)
    ratings = [
        (
            rng.randrange(1, 4),
            rng.randrange(1, 4),
            rng.choice([None, 2.0, 4.5]),
            ts // 9,
        )
        for ts in range(900)
    ]
    movies = [
        (movie_id, f"Film (199{movie_id})", f"G{movie_id}|G")
        for movie_id in range(1, 4)
    ]
    folder = write_tables(
        tmp_path, ratings=[*ratings, (1, 1, 1 / 3, 30)], movies=movies
    )
    assert_same_rows(
        features.feature_job(spark, folder).drop("subset"),
        run_sql(folder, features_sql.FEATURE_ROWS),
    )


def test_sample_matches_rate_and_is_reproducible(spark, medium_tables):
    ratings = Counter(rows_of(read_table(spark, medium_tables, "ratings")))
    sample = rows_of(sampling.ratings_sample(spark, medium_tables, rate=0.2, seed=3))
    assert not Counter(sample) - ratings
    assert abs(len(sample) - 0.2 * ratings.total()) < 5 * 0.4 * ratings.total() ** 0.5
    assert sample == rows_of(
        sampling.ratings_sample(spark, medium_tables, rate=0.2, seed=3)
    )
    assert sample != rows_of(
        sampling.ratings_sample(spark, medium_tables, rate=0.2, seed=4)
    )


def test_approximate_boundary_is_within_rank_error(spark, medium_tables):
    timestamps = run_sql(medium_tables, "SELECT ts FROM ratings WHERE ts IS NOT NULL")[
        "ts"
    ].to_numpy()
    total, boundary, train_count, test_count = sampling.time_boundary_approx(
        spark, medium_tables
    ).first()
    assert boundary in timestamps
    assert (
        np.mean(timestamps <= boundary) >= 0.75
        and np.mean(timestamps < boundary) <= 0.85
    )
    assert (total, train_count, test_count) == (
        len(timestamps),
        np.sum(timestamps <= boundary),
        np.sum(timestamps > boundary),
    )


def test_boundary_is_null_for_empty_ratings(spark, empty_tables):
    assert rows_of(sampling.time_boundary_approx(spark, empty_tables)) == [
        (0, None, 0, 0)
    ]


def test_exact_split_writes_train_and_test_sets(spark, small_tables, tmp_path):
    sampling.time_split_exact(spark, small_tables, str(tmp_path), fraction=0.5)
    split_df = sampling.time_split_exact(spark, small_tables, str(tmp_path))
    for subset in ("train", "test"):
        expected_df = split_df.filter(col("subset") == subset).drop("subset")
        assert_same_rows(spark.read.parquet(str(tmp_path / subset)), expected_df)

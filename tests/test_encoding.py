"""Tests for genre indexing, quantile bucketing, scaling and the CTR models' categorical inputs."""

import math

import numpy as np
import pytest
from pyspark.errors import PySparkException
from pyspark.ml.linalg import DenseVector, SparseVector
from matinee.operators.encoders import RatingEncoder
from matinee.plans import click_inputs, encoding, encoding_sql
from tests.support import assert_same_rows, rows_of, run_sql, write_tables


@pytest.mark.parametrize("tables", ["small_tables", "awkward_tables", "empty_tables"])
def test_movie_encodings_match_sql(spark, request, tables):
    folder = request.getfixturevalue(tables)
    encoded_df = encoding.encode_job(spark, folder)
    assert_same_rows(
        encoded_df.drop("count_bucket"), run_sql(folder, encoding_sql.MOVIE_ENCODINGS)
    )
    buckets_df = encoding.rating_count_buckets(spark, folder).select(
        "movie_id", "bucket"
    )
    assert rows_of(encoded_df.select("movie_id", "count_bucket").dropna()) == rows_of(
        buckets_df
    )


def test_encodings_as_ml_vectors(spark, tmp_path):
    movies = [(1, None, "b|a"), (2, None, None)]
    ratings = [(1, 1, 2.0, 1), (1, 3, 4.0, 1)]
    folder = write_tables(tmp_path, movies=movies, ratings=ratings)
    encoded_df = encoding.encode_job(spark, folder, ml_vectors=True).orderBy("movie_id")
    assert list(
        map(
            tuple,
            encoded_df.select(
                "id_vector", "genre_vector", "scaled_avg_vector"
            ).collect(),
        )
    ) == [
        (
            SparseVector(3, {1: 1.0}),
            SparseVector(2, {0: 1.0, 1: 1.0}),
            DenseVector([0.0]),
        ),
        (SparseVector(3, {2: 1.0}), None, None),
        (None, None, DenseVector([1.0])),
    ]


def test_count_bucket_boundaries_approximate_percentiles(spark, medium_tables):
    rows = encoding.rating_count_buckets(spark, medium_tables).collect()
    counts = np.sort([row.rating_count for row in rows])
    boundaries = sorted({row.lower_cut for row in rows} - {None})
    tolerance = 0.001 * len(counts) + 1
    for percentile in range(1, 100):
        rank = len(counts) * percentile / 100
        assert set(
            counts[math.ceil(rank - tolerance) - 1 : math.floor(rank + tolerance)]
        ) & set(boundaries)
    for row in rows:
        assert row.bucket == sum(
            boundary <= row.rating_count for boundary in boundaries
        )
        assert (row.lower_cut, row.upper_cut) == tuple(
            [None, *boundaries, None][row.bucket : row.bucket + 2]
        )


def test_constant_avg_rating_scales_to_midpoint(spark):
    stats_df = spark.createDataFrame(
        [(1, 2.0), (1, 2.0), (1, None)], "rating_count long, avg_rating double"
    )
    assert rows_of(
        RatingEncoder.fit(stats_df).transform(stats_df).select("scaled_avg_rating")
    ) == [(None,), (0.5,), (0.5,)]


def test_fitted_rating_encoder_transforms_unseen_movies(spark):
    train_df = spark.createDataFrame(
        [(1, 1.0), (5, 2.0), (9, 5.0)], "rating_count long, avg_rating double"
    )
    unseen_df = spark.createDataFrame([(4, 3.0), (50, 6.0)], train_df.schema)
    assert rows_of(RatingEncoder.fit(train_df, buckets=2).transform(unseen_df)) == [
        (4, 3.0, 0.5, 0),
        (50, 6.0, 1.25, 1),
    ]


def test_strict_categories_raise_on_out_of_range_id(spark, awkward_tables):
    with pytest.raises(PySparkException, match="is outside 0 to"):
        click_inputs.ctr_id_categories(spark, awkward_tables, strict=True).collect()


def test_crossed_buckets_are_deterministic_per_pair_and_well_distributed(
    spark, medium_tables
):
    crossed_df = click_inputs.ctr_crossed_buckets(spark, medium_tables)
    triples = set(rows_of(crossed_df.select("movie_id", "rated_movie", "bucket")))
    pairs = {triple[:2] for triple in triples}
    buckets = {triple[2] for triple in triples}
    assert len(pairs) == len(triples)
    assert buckets <= set(range(10_000))
    assert len(buckets) >= 0.95 * 10_000 * (1 - math.exp(-len(pairs) / 10_000))


@pytest.mark.parametrize("job", [encoding.encode_job, encoding.genre_multi_hot_sorted])
def test_large_vocabulary_is_printed_without_truncation(spark, tmp_path, capsys, job):
    labels = sorted(
        [*(f"genre {number}" for number in range(1200)), "x" * 69 + "a", "x" * 69 + "b"]
    )
    job(spark, write_tables(tmp_path, movies=[(1, None, "|".join(labels))], ratings=[]))
    assert [
        line.split("\t")[2] for line in capsys.readouterr().out.splitlines()[2:]
    ] == labels


def test_genre_matrix_has_unique_column_per_case_sensitive_label(spark, tmp_path):
    genres_by_movie = {
        1: "Drama|drama|Drama",
        2: "drama_2|a.b `c`, (d)|",
        3: None,
        4: "DRAMA|é",
    }
    folder = write_tables(
        tmp_path,
        movies=[
            (movie_id, None, genres) for movie_id, genres in genres_by_movie.items()
        ],
    )
    labels = ["", "DRAMA", "Drama", "a.b `c`, (d)", "drama", "drama_2", "é"]
    columns = [
        f"genres_{name}"
        for name in ["", "DRAMA", "Drama_3", "a.b `c`, (d)", "drama_4", "drama_2", "é"]
    ]
    assert rows_of(encoding.genre_matrix_export(spark, folder, folder)) == [
        (
            movie_id,
            label,
            index,
            columns[index],
            genres and genres.split("|").count(label),
        )
        for movie_id, genres in genres_by_movie.items()
        for index, label in enumerate(labels)
    ]
    assert spark.read.parquet(f"{folder}/genre_matrix").columns == [
        "movie_id",
        *columns,
    ]
    vocabulary_df = spark.read.parquet(f"{folder}/genre_vocabulary").select(
        "sorted_index", "genre", "column_name"
    )
    assert rows_of(vocabulary_df) == list(zip(range(7), labels, columns, strict=True))
    vectors = (
        spark.read.parquet(f"{folder}/genre_vectors").orderBy("movie_id").collect()
    )
    assert vectors[0][1:] == (SparseVector(7, {2: 1, 4: 1}),) * 2 and vectors[2][
        1:
    ] == (None, None)


def test_genre_matrix_is_empty_without_genres(spark, tmp_path):
    assert (
        encoding.genre_matrix_export(
            spark, write_tables(tmp_path, movies=[(1, None, None)])
        ).count()
        == 0
    )

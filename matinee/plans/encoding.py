"""Movie feature encoding jobs: one-hot ids, multi-hot genres, popularity buckets and scaled mean ratings."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.ml.functions import array_to_vector
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import array, col, count, isnull, lit, when

from matinee import reporting
from matinee.filesystem import join_path
from matinee.functions.catalog import STANDARD_GENRES
from matinee.functions.vectors import indicator_vector
from matinee.operators import encoders
from matinee.operators.genres import BY_FREQUENCY, BY_NAME, GenreColumns, GenreIndex
from matinee.operators.movies import pivot_genres
from matinee.operators.ratings import rating_moments
from matinee.sources.tables import read_table, write_table
from matinee.workspace import materialize, resolve_output_dir


def encode_job(
    spark: SparkSession,
    input_dir: str,
    *,
    buckets: int = encoders.BUCKETS,
    ml_vectors: bool = False,
) -> DataFrame:
    """Encode each movie's id, genres, popularity bucket and scaled mean rating.

    A movie missing from either ``movies`` or ``ratings`` has nulls in the columns derived from that table.
    ``ml_vectors`` adds the encodings as ``pyspark.ml`` vectors, which limit ids to 32 bits.
    """
    movies = read_table(spark, input_dir, "movies")
    index = GenreIndex.fit(movies, BY_FREQUENCY)
    _show_vocabulary(index)
    movie_features = encoders.with_one_hot_id(index.encode(movies), "movie_id").select(
        "movie_id",
        "id_size",
        "id_index",
        lit(index.size).alias("genre_size"),
        "genre_indices",
    )

    stats = materialize(
        read_table(spark, input_dir, "ratings")
        .groupBy("movie_id")
        .agg(*rating_moments())
    )
    encoded = movie_features.join(
        encoders.RatingEncoder.fit(stats, buckets).transform(stats), "movie_id", "full"
    )
    return _with_ml_vectors(encoded) if ml_vectors else encoded


def genre_pivot(
    spark: SparkSession, input_dir: str, *, genres: Sequence[str] = STANDARD_GENRES
) -> DataFrame:
    """Pivot movie genres into one count column per entry in ``genres``, plus one for all other genres."""
    return pivot_genres(read_table(spark, input_dir, "movies"), genres)


def genre_vocabulary(spark: SparkSession, input_dir: str) -> DataFrame:
    """List each genre with its movie count, alphabetical index and frequency index."""
    movies = read_table(spark, input_dir, "movies")
    return _join_genre_indexes(
        GenreIndex.fit(movies, BY_NAME), GenreIndex.fit(movies, BY_FREQUENCY)
    )


def genre_index_save_reload(
    spark: SparkSession,
    input_dir: str,
    output_dir: str | None = None,
    *,
    strict: bool = False,
) -> DataFrame:
    """Fit the genre index, save it as ``genre_index``, and apply the saved index to the test samples."""
    path = join_path(resolve_output_dir(spark, output_dir), "genre_index")
    GenreIndex.fit(read_table(spark, input_dir, "movies"), BY_FREQUENCY).save(path)
    return apply_genre_index(spark, input_dir, index_dir=path, strict=strict)


def apply_genre_index(
    spark: SparkSession, input_dir: str, *, index_dir: str, strict: bool = False
) -> DataFrame:
    """Apply a saved index to each test sample's first genre. Flag unseen genres as invalid, or fail if ``strict``."""
    genres = read_table(spark, input_dir, "test_samples").select(
        "sample_id", col("movie_genre1").alias("genre")
    )
    indexed = GenreIndex.load(spark, index_dir).index_genres(genres, strict=strict)
    return indexed.withColumn("invalid", isnull("genre_index"))


def genre_multi_hot_indexed(
    spark: SparkSession, input_dir: str, *, ml_vectors: bool = False
) -> DataFrame:
    """Encode each movie's genres as a multi-hot vector ordered by descending genre frequency.

    Set ``ml_vectors`` to return sparse ``pyspark.ml`` vectors instead of arrays.
    """
    movies = read_table(spark, input_dir, "movies").filter(col("genres").isNotNull())
    encoded = GenreIndex.fit(movies, BY_FREQUENCY).encode(movies, sparse=ml_vectors)
    return encoded.select("movie_id", "genre_indices", "multi_hot")


def genre_multi_hot_sorted(
    spark: SparkSession, input_dir: str, *, ml_vectors: bool = False
) -> DataFrame:
    """Encode each movie's genres as a multi-hot vector in alphabetical order, and print the vocabulary.

    Set ``ml_vectors`` to return sparse ``pyspark.ml`` vectors instead of arrays.
    """
    movies = read_table(spark, input_dir, "movies")
    index = GenreIndex.fit(movies, BY_NAME)
    _show_vocabulary(index)
    return index.encode(movies, sparse=ml_vectors).select(
        "movie_id", "title", "multi_hot"
    )


def genre_matrix_export(
    spark: SparkSession, input_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Export genre features as model input, using a vocabulary fitted on ``movies``.

    ``genre_matrix`` has one count column per genre. ``genre_vectors`` has sparse multi-hot vectors in alphabetical
    and frequency order. ``genre_vocabulary`` has each genre's column name and both indices. Returns the saved
    matrix, unpivoted to one row per movie and column.
    """
    movies = read_table(spark, input_dir, "movies")
    output_path = resolve_output_dir(spark, output_dir)
    by_name = GenreIndex.fit(movies, BY_NAME)
    by_frequency = GenreIndex.fit(movies, BY_FREQUENCY)
    columns = GenreColumns.of(by_name)
    matrix = write_table(columns.pivot(movies), join_path(output_path, "genre_matrix"))

    vectors = movies
    for index in (by_name, by_frequency):
        vectors = index.encode(vectors, sparse=True).withColumnRenamed(
            "multi_hot", f"{index.order}_vector"
        )
    write_table(
        vectors.select("movie_id", "sorted_vector", "frequency_vector"),
        join_path(output_path, "genre_vectors"),
    )
    vocabulary = _join_genre_indexes(by_name, by_frequency).withColumn(
        "column_name", columns.name_at(col("sorted_index"))
    )
    write_table(vocabulary, join_path(output_path, "genre_vocabulary"))
    return columns.unpivot(matrix)


def rating_count_buckets(
    spark: SparkSession, input_dir: str, *, buckets: int = encoders.BUCKETS
) -> DataFrame:
    """Assign rated movies to approximate quantile buckets by rating count, and include each bucket's bounds."""
    ratings = read_table(spark, input_dir, "ratings")
    counts = materialize(
        ratings.groupBy("movie_id").agg(count("*").alias("rating_count"))
    )
    return encoders.with_buckets(
        counts, "rating_count", encoders.quantile_cuts(counts, "rating_count", buckets)
    )


def _join_genre_indexes(first: GenreIndex, second: GenreIndex) -> DataFrame:
    left, right = (
        index.table.withColumnRenamed("genre_index", f"{index.order}_index")
        for index in (first, second)
    )
    return left.join(right, ["genre", "movie_count"])


def _with_ml_vectors(encoded: DataFrame) -> DataFrame:
    id_indices = when(col("id_index").isNotNull(), array("id_index"))
    scaled_avg_vector = when(
        col("scaled_avg_rating").isNotNull(),
        array_to_vector(array("scaled_avg_rating")),
    )
    return encoded.withColumns(
        {
            "id_vector": indicator_vector(col("id_size"), id_indices),
            "genre_vector": indicator_vector(col("genre_size"), col("genre_indices")),
            "scaled_avg_vector": scaled_avg_vector,
        }
    )


def _show_vocabulary(index: GenreIndex) -> None:
    vocabulary = index.table.orderBy("genre_index")
    reporting.show_all(
        "Genres in index order",
        vocabulary.select("genre_index", "movie_count", "genre"),
    )

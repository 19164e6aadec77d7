"""Jobs that build each CTR model input as a separate table, for inspection or external training."""

from __future__ import annotations

import itertools
from collections.abc import Iterable

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import array, col

from matinee.functions.catalog import standard_genre_index
from matinee.functions.vectors import bi_interaction, components, dot, total
from matinee.operators import click_inputs
from matinee.operators.click_inputs import (
    CROSSED_PAIRS,
    NUMERIC_FEATURES,
    POOLED_SLOTS,
    IdSpace,
    vector_name,
)
from matinee.operators.splits import stack_subsets
from matinee.schemas import MOVIE_GENRE_SLOTS, RATED_MOVIE_SLOTS, USER_GENRE_SLOTS
from matinee.sources.tables import read_table

_ID_COLUMNS = ("movie_id", "user_id")
# Listed in join order. Users come first because one user embedding adds less to later shuffles than six movie ones.
_WEIGHT_TABLES = {
    "user_id": "user_weights",
    **dict.fromkeys(("movie_id", *RATED_MOVIE_SLOTS), "movie_weights"),
    **dict.fromkeys((*MOVIE_GENRE_SLOTS, *USER_GENRE_SLOTS), "genre_weights"),
}


def ctr_id_categories(
    spark: SparkSession, input_dir: str, *, strict: bool = False
) -> DataFrame:
    """Map test sample ids to categories in the id space fitted on the training set, and flag out-of-range ids."""
    id_space = IdSpace.fit(read_table(spark, input_dir, "training_samples"))
    categorised = id_space.with_categories(
        read_table(spark, input_dir, "test_samples"), strict=strict
    )
    return categorised.select(
        "sample_id",
        "movie_category",
        "user_category",
        "rated_categories",
        "out_of_range",
    )


def ctr_genre_indices(spark: SparkSession, input_dir: str) -> DataFrame:
    """Map each training sample's genre slots to standard genre indices, using -1 where there is no match."""

    def index_genres(slots: Iterable[str]) -> Column:
        return array(*[standard_genre_index(col(slot)) for slot in slots])

    return read_table(spark, input_dir, "training_samples").select(
        "sample_id",
        index_genres(MOVIE_GENRE_SLOTS).alias("movie_genre_indices"),
        index_genres(USER_GENRE_SLOTS).alias("user_genre_indices"),
    )


def ctr_first_order_indicators(spark: SparkSession, input_dir: str) -> DataFrame:
    """Encode each training sample's movie, user and their first genres as one sparse indicator vector."""
    samples = read_table(spark, input_dir, "training_samples")
    return (
        IdSpace.fit(samples)
        .with_indicators(samples)
        .select("sample_id", "vector_size", "positions")
    )


def ctr_crossed_buckets(
    spark: SparkSession, input_dir: str, *, buckets: int = click_inputs.CROSS_BUCKETS
) -> DataFrame:
    """Compute the hashed feature cross of each sample's movie and its user's first liked movie."""
    train = read_table(spark, input_dir, "training_samples")
    test = read_table(spark, input_dir, "test_samples")
    return stack_subsets(train, test).select(
        "subset",
        "sample_id",
        "movie_id",
        click_inputs.first_rated_movie().alias("rated_movie"),
        click_inputs.crossed_bucket(buckets).alias("bucket"),
    )


def ctr_deep_input(spark: SparkSession, input_dir: str) -> DataFrame:
    """Concatenate each training sample's seven numeric features and its movie and user embeddings into one array."""
    embedding_values = [
        value for column in _ID_COLUMNS for value in components(vector_name(column))
    ]
    features = array(
        *map(click_inputs.numeric_input, NUMERIC_FEATURES), *embedding_values
    )
    return _samples_with_vectors(
        spark, input_dir, _ID_COLUMNS, "label", *NUMERIC_FEATURES
    ).select("sample_id", "label", features.alias("features"))


def ctr_pair_dots(spark: SparkSession, input_dir: str) -> DataFrame:
    """Compute the dot products between each training sample's two movie-side and two user-side embeddings."""
    dot_products = [
        dot(components(vector_name(left)), components(vector_name(right))).alias(name)
        for name, (left, right) in CROSSED_PAIRS.items()
    ]
    samples = _samples_with_vectors(
        spark, input_dir, itertools.chain(*CROSSED_PAIRS.values())
    )
    return samples.select("sample_id", *dot_products)


def ctr_mean_pooling(spark: SparkSession, input_dir: str) -> DataFrame:
    """Mean-pool the embeddings of each training sample's liked movies, user genres and movie genres."""
    samples = _samples_with_vectors(
        spark, input_dir, itertools.chain(*POOLED_SLOTS.values())
    )
    return click_inputs.with_pooled_vectors(samples).select("sample_id", *POOLED_SLOTS)


def ctr_bi_interaction(spark: SparkSession, input_dir: str) -> DataFrame:
    """Sum the element-wise products over all pairs of each training sample's id and pooled embeddings."""
    samples = _samples_with_vectors(
        spark, input_dir, itertools.chain(_ID_COLUMNS, *POOLED_SLOTS.values())
    )
    fields = [*map(vector_name, _ID_COLUMNS), *POOLED_SLOTS]
    return (
        click_inputs.with_pooled_vectors(samples)
        .select("sample_id", bi_interaction(fields).alias("interaction"))
        .withColumn("interaction_sum", total(components("interaction")))
    )


def _samples_with_vectors(
    spark: SparkSession, input_dir: str, columns: Iterable[str], *keep: str
) -> DataFrame:
    """Join embeddings to the training samples. The small genre table is joined last to avoid shuffling its vectors."""
    requested_columns = set(columns)
    sources = {
        column: table
        for column, table in _WEIGHT_TABLES.items()
        if column in requested_columns
    }
    tables = {
        table: read_table(spark, input_dir, table) for table in set(sources.values())
    }
    samples = read_table(spark, input_dir, "training_samples").select(
        "sample_id", *keep, *sources
    )
    return click_inputs.with_vectors(
        samples, {column: tables[table] for column, table in sources.items()}
    )

"""Feature engineering for click models: categorical IDs, one-hot encoding, feature crosses and embedding lookups."""

from __future__ import annotations

from collections.abc import Mapping
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_remove,
    coalesce,
    col,
    first,
    format_string,
    greatest,
    lit,
    pmod,
    posexplode,
    raise_error,
    struct,
    when,
    xxhash64,
)

from matinee.functions.catalog import STANDARD_GENRES, standard_genre_index
from matinee.functions.vectors import mean_pool
from matinee.operators.skew import fits_broadcast, join_dimension
from matinee.schemas import MOVIE_GENRE_SLOTS, RATED_MOVIE_SLOTS, USER_GENRE_SLOTS
from matinee.session import estimate_partition_count

# Numeric features of every click model, in input order. The rating is excluded to avoid label leakage.
NUMERIC_FEATURES = (
    "release_year",
    "movie_rating_count",
    "movie_avg_rating",
    "movie_rating_stddev",
    "user_rating_count",
    "user_avg_rating",
    "user_rating_stddev",
)
# Movie and user features whose embeddings are multiplied, keyed by interaction name.
CROSSED_PAIRS = {
    "movie_x_user": ("movie_id", "user_id"),
    "genre_x_genre": ("movie_genre1", "user_genre1"),
    "genre_x_user": ("movie_genre1", "user_id"),
    "movie_x_genre": ("movie_id", "user_genre1"),
}
# Feature slots whose embeddings are mean-pooled, keyed by output column name.
POOLED_SLOTS = {
    "rated_movie_mean": RATED_MOVIE_SLOTS,
    "user_genre_mean": USER_GENRE_SLOTS,
    "movie_genre_mean": MOVIE_GENRE_SLOTS,
}
# Minimum ID vocabulary sizes, and the number of hash buckets for the movie-pair feature cross.
MIN_MOVIE_SIZE = 1_001
MIN_USER_SIZE = 30_001
CROSS_BUCKETS = 10_000


@dataclass(frozen=True)
class IdSpace:
    """Movie and user vocabulary sizes for models that index directly by ID."""

    movie_size: int = MIN_MOVIE_SIZE
    user_size: int = MIN_USER_SIZE

    @classmethod
    def fit(cls, samples: DataFrame) -> IdSpace:
        """Size the vocabularies to cover every ID in the training samples."""
        max_movie_id, max_user_id = samples.agg(
            F.max("movie_id"), F.max("user_id")
        ).first()
        return cls(
            max((max_movie_id or 0) + 1, MIN_MOVIE_SIZE),
            max((max_user_id or 0) + 1, MIN_USER_SIZE),
        )

    def with_categories(self, samples: DataFrame, *, strict: bool = False) -> DataFrame:
        """Add categorical ID columns. An out-of-range ID becomes null and sets ``out_of_range``, or fails if strict."""

        def encode_id(name: str, size: int) -> Column:
            value = coalesce(name, lit(0))
            range_error = raise_error(
                format_string(f"{name} %d is outside 0 to {size - 1}", value)
            )
            return when(value.between(0, size - 1), value).otherwise(
                range_error if strict else None
            )

        movie = encode_id("movie_id", self.movie_size)
        user = encode_id("user_id", self.user_size)
        rated_movies = [encode_id(name, self.movie_size) for name in RATED_MOVIE_SLOTS]
        out_of_range = greatest(
            *[value.isNull() for value in (movie, user, *rated_movies)]
        )
        return samples.withColumns(
            {
                "movie_category": movie,
                "user_category": user,
                "rated_categories": array(*rated_movies),
                "out_of_range": out_of_range,
            }
        )

    def with_indicators(self, samples: DataFrame) -> DataFrame:
        """Add ``vector_size`` and the non-zero ``positions`` of a sparse indicator vector.

        The vector concatenates one-hot blocks for the movie, the user, the user's first genre and the movie's first
        genre. A null or out-of-vocabulary value leaves its block all zeros.
        """
        blocks = [
            (col("movie_id"), self.movie_size),
            (col("user_id"), self.user_size),
            (standard_genre_index(col("user_genre1")), len(STANDARD_GENRES)),
            (standard_genre_index(col("movie_genre1")), len(STANDARD_GENRES)),
        ]
        positions, offset = [], 0
        for index, size in blocks:
            positions.append(
                when(index.between(0, size - 1), index.cast("long") + offset).otherwise(
                    -1
                )
            )
            offset += size
        return samples.withColumns(
            {
                "vector_size": lit(offset).cast("long"),
                "positions": array_remove(array(*positions), -1),
            }
        )


def numeric_input(name: str) -> Column:
    """Cast a numeric feature to double, filling nulls with 0."""
    return coalesce(col(name).cast("double"), lit(0.0))


def first_rated_movie() -> Column:
    """Return the ID of the user's first liked movie, or 0 if there is none."""
    return coalesce(col(RATED_MOVIE_SLOTS[0]), lit(0)).cast("long")


def crossed_bucket(buckets: int = CROSS_BUCKETS) -> Column:
    """Return the hash bucket for the ordered feature cross of the sample's movie and the user's first liked movie."""
    return pmod(
        xxhash64(col("movie_id").cast("long"), first_rated_movie()), lit(buckets)
    ).cast("int")


def vector_name(column: str) -> str:
    """Return the name of the embedding column that ``with_vectors`` adds for ``column``."""
    return f"{column}_emb"


def with_vectors(
    samples: DataFrame, embedding_tables: Mapping[str, DataFrame]
) -> DataFrame:
    """Look up each column's embedding in its ``(key, emb)`` table. Unmatched values get a null embedding.

    Columns that share a table too large to broadcast are looked up in a single join, which requires ``sample_id``
    to uniquely identify each sample.
    """
    df, num_partitions = samples, None
    if not all(map(fits_broadcast, embedding_tables.values())):
        num_partitions = estimate_partition_count(samples.sparkSession, samples.count())
    for table in dict.fromkeys(embedding_tables.values()):
        columns = [
            column for column in embedding_tables if embedding_tables[column] is table
        ]
        if len(columns) > 1 and not fits_broadcast(table):
            df = _with_vectors_single_join(
                df, table, columns, samples, num_partitions * len(columns)
            )
        else:
            for column in columns:
                lookup = table.toDF(column, vector_name(column))
                df = join_dimension(
                    df, lookup, column, keys_like=samples, partitions=num_partitions
                )
    return df


def with_pooled_vectors(samples: DataFrame) -> DataFrame:
    """Add the mean-pooled embedding of each group in ``POOLED_SLOTS``. An empty slot counts as a zero vector."""
    return samples.withColumns(
        {
            name: mean_pool(list(map(vector_name, slots)))
            for name, slots in POOLED_SLOTS.items()
        }
    )


def _with_vectors_single_join(
    df: DataFrame,
    table: DataFrame,
    columns: list[str],
    samples: DataFrame,
    partitions: int,
) -> DataFrame:
    """Look up all ``columns`` in one join. Null slots are skipped, except the first, which carries the sample row."""

    def explode_slots(source: DataFrame) -> DataFrame:
        exploded = source.select(
            "*", posexplode(array(*columns)).alias("_slot", "_key")
        )
        sample_struct = when(col("_slot") == 0, struct(*source.columns)).alias(
            "_sample"
        )
        return exploded.filter("_slot = 0 OR _key IS NOT NULL").select(
            "sample_id", "_slot", "_key", sample_struct
        )

    lookup = table.toDF("_key", "_emb")
    joined = join_dimension(
        explode_slots(df),
        lookup,
        "_key",
        keys_like=explode_slots(samples),
        partitions=partitions,
    )
    # The join spreads a sample's slots across tasks, so partial aggregation before the shuffle would only add a sort.
    joined = joined.repartition(partitions, "sample_id")
    embeddings = [
        first(when(col("_slot") == slot, col("_emb")), ignorenulls=True).alias(
            vector_name(column)
        )
        for slot, column in enumerate(columns)
    ]
    pivoted = joined.groupBy("sample_id").agg(
        first("_sample", ignorenulls=True).alias("_sample"), *embeddings
    )
    return pivoted.select("_sample.*", *map(vector_name, columns))

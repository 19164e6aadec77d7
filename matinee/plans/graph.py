"""Jobs for liked-movie sequences, the transition graph built from them, and random walks over that graph."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col

from matinee.functions.text import join_with_spaces
from matinee.operators import graph, sequences
from matinee.operators.recommendations import RECOMMENDATIONS, by_last_like
from matinee.operators.walks import WALK_COUNT, WALK_LENGTH, WALKS_PER_MOVIE, WalkGraph
from matinee.sources.tables import read_table


def liked_sequences(spark: SparkSession, input_dir: str) -> DataFrame:
    """Export each user's liked movies in chronological order, as an array and as a space-separated string."""
    likes = sequences.timed_likes(read_table(spark, input_dir, "ratings"))
    return sequences.whole_sequences(likes).withColumn(
        "sequence_text", join_with_spaces(col("movie_ids"))
    )


def liked_sequence_chunks(
    spark: SparkSession, input_dir: str, *, length: int = 100
) -> DataFrame:
    """Export each user's liked movies in numbered chunks, for sequences that may be too large for one row."""
    return sequences.sequence_pieces(
        sequences.timed_likes(read_table(spark, input_dir, "ratings")), length
    )


def transition_matrix(spark: SparkSession, input_dir: str) -> DataFrame:
    """Compute transition counts and probabilities between consecutively liked movies."""
    return graph.transition_probabilities(_read_transition_counts(spark, input_dir))


def walk_start_distribution(spark: SparkSession, input_dir: str) -> DataFrame:
    """Compute the probability that a random walk starts at each movie."""
    return graph.start_probabilities(_read_transition_counts(spark, input_dir))


def random_walks(
    spark: SparkSession,
    input_dir: str,
    *,
    walk_count: int = WALK_COUNT,
    walk_length: int = WALK_LENGTH,
    seed: int = 0,
) -> DataFrame:
    """Sample random walks with starts and steps weighted by transition count, stopping at sink nodes."""
    return WalkGraph.build(_read_transition_counts(spark, input_dir)).sample_walks(
        walk_count, walk_length, seed
    )


def random_walks_per_movie(
    spark: SparkSession,
    input_dir: str,
    *,
    walks_per_movie: int = WALKS_PER_MOVIE,
    walk_length: int = WALK_LENGTH,
    seed: int = 0,
) -> DataFrame:
    """Sample random walks from every movie with an outgoing edge, so that they cover the whole catalog."""
    return WalkGraph.build(
        _read_transition_counts(spark, input_dir)
    ).walks_from_every_movie(walks_per_movie, walk_length, seed)


def walk_visit_expectation(
    spark: SparkSession,
    input_dir: str,
    *,
    walk_count: int = WALK_COUNT,
    walk_length: int = WALK_LENGTH,
) -> DataFrame:
    """Compute the expected number of random walk visits per movie, to identify undersampled movies."""
    return graph.visit_probabilities(
        _read_transition_counts(spark, input_dir), walk_length
    ).select(
        "movie_id",
        col("last").alias("last_step_probability"),
        (col("visits") * walk_count).alias("expected_visits"),
    )


def next_movie_candidates(
    spark: SparkSession, input_dir: str, *, count: int = RECOMMENDATIONS
) -> DataFrame:
    """Recommend to each user the unseen movies that most often follow the last movie they liked."""
    return by_last_like(read_table(spark, input_dir, "ratings"), count)


def _read_transition_counts(spark: SparkSession, input_dir: str) -> DataFrame:
    return sequences.transition_counts(
        sequences.timed_likes(read_table(spark, input_dir, "ratings"))
    )

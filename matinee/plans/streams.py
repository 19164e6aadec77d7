"""Structured Streaming jobs that incrementally update a table.

Each job reads its input as a file stream and publishes ``table`` in its output directory after every micro-batch.
It stops once all available input is processed, or keeps watching for new files if ``follow`` is set. When
restarted with the same output directory, it resumes where it stopped without double-counting rows.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import desc

from matinee import reporting
from matinee.functions.vectors import vector_size
from matinee.operators.ratings import movie_statistics
from matinee.operators.skew import stream_lookup
from matinee.operators.user_vectors import pool_by_user
from matinee.sources.tables import read_table
from matinee.streaming import summaries
from matinee.streaming.recent_likes import track_recent_likes
from matinee.streaming.sinks import TableSink
from matinee.streaming.sources import is_socket, read_line_stream, read_table_stream
from matinee.workspace import resolve_output_dir


def word_count_stream_job(
    spark: SparkSession,
    input_dir: str,
    output_dir: str | None = None,
    *,
    follow: bool = False,
    files_per_batch: int | None = None,
) -> DataFrame:
    """Count words per second of arrival time, printing the top ten counts for each micro-batch.

    The input may also be a ``socket://host:port`` address, which is read until the job is stopped.
    """

    def show_top_counts(counts: DataFrame, batch_id: int) -> None:
        reporting.show(
            f"Batch {batch_id}", counts.orderBy(desc("n"), "batch_start", "word"), 10
        )

    lines = read_line_stream(spark, input_dir, files_per_batch)
    sink = TableSink(
        resolve_output_dir(spark, output_dir), follow or is_socket(input_dir)
    )
    return sink.accumulate(
        lines,
        summaries.word_counts_per_second,
        summaries.add_word_counts_per_second,
        show_top_counts,
    )


def word_count_running_stream(
    spark: SparkSession,
    input_dir: str,
    output_dir: str | None = None,
    *,
    follow: bool = False,
    files_per_batch: int | None = None,
) -> DataFrame:
    """Maintain a running count for each word in a text stream."""
    lines = read_table_stream(spark, input_dir, "stream_lines", files_per_batch)
    return TableSink(resolve_output_dir(spark, output_dir), follow).upsert(
        summaries.count_words(lines, "line"), "word"
    )


def word_count_documents(spark: SparkSession, input_dir: str) -> DataFrame:
    """Count words in stored documents with the streaming jobs' tokenization, to backfill or validate their totals."""
    return summaries.count_words(read_table(spark, input_dir, "documents"), "text")


def rating_daily_counts_stream(
    spark: SparkSession,
    input_dir: str,
    output_dir: str | None = None,
    *,
    follow: bool = False,
    files_per_batch: int | None = None,
) -> DataFrame:
    """Maintain the daily rating count, like count and mean rating, updating past days as late ratings arrive."""
    daily_stats = summaries.aggregate_daily_ratings(
        read_table_stream(spark, input_dir, "ratings", files_per_batch)
    )
    return TableSink(resolve_output_dir(spark, output_dir), follow).upsert(
        daily_stats, "day_start"
    )


def movie_stats_stream(
    spark: SparkSession,
    input_dir: str,
    output_dir: str | None = None,
    *,
    follow: bool = False,
    files_per_batch: int | None = None,
) -> DataFrame:
    """Maintain each movie's rating count, mean and standard deviation."""
    movie_stats = movie_statistics(
        read_table_stream(spark, input_dir, "ratings", files_per_batch)
    )
    return TableSink(resolve_output_dir(spark, output_dir), follow).upsert(
        movie_stats, "movie_id"
    )


def user_recent_likes_stream(
    spark: SparkSession,
    input_dir: str,
    output_dir: str | None = None,
    *,
    follow: bool = False,
    files_per_batch: int | None = None,
) -> DataFrame:
    """Maintain each user's five most recent likes by event time, regardless of arrival order."""
    ratings = read_table_stream(spark, input_dir, "ratings", files_per_batch)
    return TableSink(resolve_output_dir(spark, output_dir), follow).upsert(
        track_recent_likes(ratings), "user_id"
    )


def user_embeddings_stream(
    spark: SparkSession,
    input_dir: str,
    output_dir: str | None = None,
    *,
    follow: bool = False,
    files_per_batch: int | None = None,
) -> DataFrame:
    """Maintain each user's embedding by summing the vectors of the movies they rate."""
    interactions = read_table_stream(
        spark, input_dir, "ratings", files_per_batch
    ).select("user_id", "movie_id")
    movie_vectors = read_table(spark, input_dir, "movie_vectors")
    with stream_lookup(
        interactions, movie_vectors, "movie_id", read_table(spark, input_dir, "ratings")
    ) as joined_df:
        user_embeddings = pool_by_user(joined_df, vector_size(movie_vectors))
        return TableSink(resolve_output_dir(spark, output_dir), follow).upsert(
            user_embeddings, "user_id"
        )

"""Streams give the same tables however their input is cut, and across stops and failures."""

import shutil
from concurrent.futures import ThreadPoolExecutor
from pathlib import Path
from threading import Semaphore

import pyarrow.parquet as pq
import pytest
from pyspark.errors import StreamingQueryException

from matinee.plans import embeddings_sql, streams, streams_sql
from matinee.sources.published import ChangeTable
from matinee.streaming.sources import read_line_stream
from tests.support import assert_same_rows, rows_of, run_sql, settings

STREAMS = [
    (streams.word_count_stream_job, "stream_lines", streams_sql.WORD_COUNTS_PER_SECOND),
    (streams.word_count_running_stream, "stream_lines", streams_sql.STREAM_WORD_COUNTS),
    (streams.rating_daily_counts_stream, "ratings", streams_sql.DAILY_RATING_COUNTS),
    (streams.movie_stats_stream, "ratings", streams_sql.MOVIE_STATISTICS),
    (streams.user_recent_likes_stream, "ratings", streams_sql.RECENT_LIKES),
    (streams.user_embeddings_stream, "ratings", embeddings_sql.USER_VECTOR_SUMS),
]


def write_stream_parts(source, folder, table, *parts, of=4):
    """Add the files of some parts of a table. Rows are dealt out in turn, so every part has late ones."""
    rows = pq.read_table(Path(source, f"{table}.parquet"))
    target = folder / f"{table}.parquet"
    target.mkdir(parents=True, exist_ok=True)
    for part in parts:
        unfinished = target / f"_{part}.parquet"
        pq.write_table(rows.take(list(range(part, len(rows), of))), unfinished)
        unfinished.rename(target / f"{part}.parquet")


@pytest.mark.usefixtures("as_if_large")
@pytest.mark.parametrize(
    ("job", "table", "statement"), STREAMS, ids=[job.__name__ for job, *_ in STREAMS]
)
def test_stop_failure_and_restart(
    spark, awkward_tables, tmp_path, monkeypatch, job, table, statement
):
    folder = tmp_path / "input"
    output = str(tmp_path / "output")
    write_stream_parts(awkward_tables, folder, table, 0, 1)
    shutil.copy(Path(awkward_tables, "movie_vectors.parquet"), folder)
    assert_same_rows(
        job(spark, str(folder), output, files_per_batch=1), run_sql(folder, statement)
    )

    publish = ChangeTable.apply

    def fail_after_publishing(*arguments):
        publish(*arguments)
        raise RuntimeError("lost before the batch was recorded")

    write_stream_parts(awkward_tables, folder, table, 2, 3)
    with monkeypatch.context() as patch, pytest.raises(
        StreamingQueryException, match="lost before"
    ):
        patch.setattr(ChangeTable, "apply", fail_after_publishing)
        job(spark, str(folder), output, files_per_batch=1)
    assert_same_rows(
        job(spark, str(folder), output, files_per_batch=1),
        run_sql(awkward_tables, statement),
    )


@pytest.mark.parametrize(
    ("job", "table", "statement"), STREAMS[:2], ids=["added up", "upserted"]
)
def test_enough_batches_for_versions_to_be_merged(
    spark, awkward_tables, tmp_path, job, table, statement
):
    write_stream_parts(awkward_tables, tmp_path, table, *range(17), of=17)
    with settings(spark, {"spark.sql.shuffle.partitions": "1"}):
        assert_same_rows(
            job(spark, str(tmp_path), files_per_batch=1),
            run_sql(awkward_tables, statement),
        )


def test_following_picks_up_new_files_until_stopped(
    spark, awkward_tables, tmp_path, monkeypatch
):
    folder = tmp_path / "input"
    published = Semaphore(0)
    publish = ChangeTable.apply

    def publish_and_signal(*arguments):
        publish(*arguments)
        published.release()

    monkeypatch.setattr(ChangeTable, "apply", publish_and_signal)
    write_stream_parts(awkward_tables, folder, "stream_lines", 0, 1, 2)
    with ThreadPoolExecutor() as pool:
        running = pool.submit(
            streams.word_count_running_stream, spark, str(folder), follow=True
        )
        try:
            assert published.acquire(timeout=60)
            write_stream_parts(awkward_tables, folder, "stream_lines", 3)
            assert published.acquire(timeout=60)
        finally:
            for query in spark.streams.active:
                query.processAllAvailable()
                query.stop()
    assert_same_rows(
        running.result(), run_sql(awkward_tables, streams_sql.STREAM_WORD_COUNTS)
    )


def test_each_batch_shows_ten_counts(spark, small_tables, tmp_path, capsys):
    write_stream_parts(small_tables, tmp_path, "stream_lines", 0, 1)
    streams.word_count_stream_job(spark, str(tmp_path), files_per_batch=1)
    _, *reports = capsys.readouterr().out.split("Batch ")
    assert [report.count("\n|") - 1 for report in reports] == [10, 10]


def test_ratings_can_stream_from_csv(spark, tmp_path):
    (tmp_path / "ratings.csv").write_text(
        "userId,movieId,rating,timestamp\n1,2,4.0,5\n1,2,,\n"
    )
    assert rows_of(streams.movie_stats_stream(spark, str(tmp_path))) == [
        (2, 2, 4.0, None)
    ]


def test_a_socket_source_has_the_columns_of_a_folder(spark, small_tables):
    assert (
        read_line_stream(spark, "socket://localhost:9999").dtypes
        == read_line_stream(spark, small_tables).dtypes
    )
    with pytest.raises(ValueError, match="host:port"):
        read_line_stream(spark, "socket://localhost")

"""Tests that results are unchanged after executor loss, which drops part of every shuffle's map output."""

import pytest

from matinee.plans import features, graph
from matinee.sources.tables import read_table
from tests.support import assert_same_rows


@pytest.fixture(scope="module")
def tables_in_parts(spark, awkward_tables, tmp_path_factory):
    """Write the edge-case tables as multiple files each, so that every shuffle has multiple map tasks."""
    folder = tmp_path_factory.mktemp("parts")
    for name in ("ratings", "movies", "movie_vectors"):
        read_table(spark, awkward_tables, name).repartition(4).write.parquet(
            str(folder / f"{name}.parquet")
        )
    return str(folder)


def get_shuffle_ids(tracker):
    return set(map(int, tracker.shuffleStatuses().keys().mkString(" ").split()))


@pytest.mark.usefixtures("as_if_large")
@pytest.mark.parametrize(
    "job", [features.user_history_genres, features.labeled_ratings, graph.random_walks]
)
def test_results_are_unchanged_after_partial_shuffle_recomputation(
    spark, tables_in_parts, job
):
    spark_env = spark._jvm.org.apache.spark.SparkEnv.get()
    tracker = spark_env.mapOutputTracker()
    shuffle_server_id = spark_env.blockManager().shuffleServerId()
    result_df = job(spark, tables_in_parts)
    existing_ids = get_shuffle_ids(tracker)
    baseline = result_df.toArrow()

    output_counts = {
        shuffle_id: tracker.getNumAvailableOutputs(shuffle_id)
        for shuffle_id in get_shuffle_ids(tracker) - existing_ids
    }
    for shuffle_id, count in output_counts.items():
        for map_index in range(0, count, 2):
            tracker.unregisterMapOutput(shuffle_id, map_index, shuffle_server_id)
    remaining_count = sum(map(tracker.getNumAvailableOutputs, output_counts))
    assert 0 < remaining_count < sum(output_counts.values())

    assert_same_rows(result_df, baseline)
    assert sum(map(tracker.getNumAvailableOutputs, output_counts)) > remaining_count

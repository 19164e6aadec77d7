"""Tests for the number of scans, joins and shuffles in physical plans for large inputs."""

import re

import pytest
from matinee.operators.skew import stream_lookup
from matinee.plans import click_inputs
from matinee.sources.tables import read_table


@pytest.fixture
def plan_of(capsys):
    def capture_plan(df):
        capsys.readouterr()
        df.explain()
        return capsys.readouterr().out

    return capture_plan


@pytest.mark.usefixtures("as_if_large")
@pytest.mark.parametrize(
    "job", [click_inputs.ctr_mean_pooling, click_inputs.ctr_bi_interaction]
)
def test_movie_slot_lookups_use_single_join(spark, small_tables, plan_of, job):
    assert (
        len(
            re.findall(
                r"FileScan parquet \[movie_id#\w+,emb#",
                plan_of(job(spark, small_tables)),
            )
        )
        == 1
    )


@pytest.mark.usefixtures("as_if_large")
def test_stream_lookup_does_not_reshuffle_cached_vectors(spark, small_tables, plan_of):
    ratings_df = read_table(spark, small_tables, "ratings")
    vectors_df = read_table(spark, small_tables, "movie_vectors")
    with stream_lookup(ratings_df, vectors_df, "movie_id", ratings_df) as joined_df:
        plan_above_cache_scan, _, _ = plan_of(joined_df).partition("InMemoryTableScan")
    assert plan_above_cache_scan.count("Exchange hashpartitioning") == 1

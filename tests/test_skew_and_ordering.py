"""Tests that hot keys are distributed across tasks and that results match a plain join or window."""

import math
import random

import pytest
from pyspark.sql import Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    collect_list,
    desc,
    floor,
    lit,
    median,
    row_number,
    spark_partition_id,
    sqrt,
    when,
    xxhash64,
)

from matinee.operators import quantiles
from matinee.operators.ordering import (
    BLOCK,
    LOOKBACK,
    Timeline,
    number_rows,
    running_totals,
    top_rows_per_key,
)
from matinee.operators.skew import explode_range, estimate_hot_keys, join_dimension
from tests.support import assert_same_rows

ROW_COUNT = 6000


@pytest.fixture
def skewed(spark):
    """Build a DataFrame where a third of the rows are identical, a third share another key and the rest have unique keys."""
    group_id = col("id") % 3
    return spark.range(0, ROW_COUNT, numPartitions=16).select(
        when(group_id < 2, -1 - group_id).otherwise(col("id")).alias("key"),
        when(group_id == 0, 0).otherwise(col("id")).alias("value"),
    )


def get_largest_partition_fraction(df):
    partition_sizes = (
        df.groupBy(spark_partition_id()).count().toArrow()["count"].to_pylist()
    )
    return max(partition_sizes) / sum(partition_sizes)


def get_physical_plan(df):
    return df._jdf.queryExecution().executedPlan().toString()


def test_keys_with_few_rows_are_not_hot(skewed):
    assert estimate_hot_keys(skewed, ["key"]) == {}


@pytest.mark.usefixtures("as_if_large")
def test_estimate_hot_keys_returns_row_fractions(skewed):
    assert list(estimate_hot_keys(skewed, ["key"]).values()) == pytest.approx(
        [1 / 3, 1 / 3]
    )


@pytest.mark.usefixtures("as_if_large")
@pytest.mark.parametrize("how", ["inner", "left", "left_semi", "left_anti"])
def test_salted_join_matches_plain_join(spark, skewed, how):
    fact_df = skewed.union(skewed.select(lit(None), "value"))
    dimension_df = spark.range(-1, 3000).select(
        col("id").cast("int").alias("key"), col("id").alias("detail")
    )
    assert_same_rows(
        join_dimension(fact_df, dimension_df, "key", how),
        fact_df.join(dimension_df, "key", how),
    )


@pytest.mark.usefixtures("as_if_large")
def test_salted_join_distributes_hot_keys_and_duplicate_rows(spark, skewed):
    dimension_df = spark.range(-2, ROW_COUNT).toDF("key")
    assert get_largest_partition_fraction(skewed.join(dimension_df, "key")) > 1 / 3
    assert (
        get_largest_partition_fraction(join_dimension(skewed, dimension_df, "key"))
        < 1 / 4
    )


def test_only_small_dimensions_are_broadcast(spark, skewed):
    assert "BroadcastHashJoin" in get_physical_plan(
        join_dimension(skewed, spark.range(100).toDF("key"), "key")
    )
    assert "Broadcast" not in get_physical_plan(
        join_dimension(skewed, spark.range(10**9).toDF("key"), "key")
    )


@pytest.mark.usefixtures("as_if_large")
def test_explode_range_distributes_large_range_across_partitions(spark):
    exploded_df = explode_range(spark.range(1), lit(3), lit(2000), "n")
    assert sorted(exploded_df.toArrow()["n"].to_pylist()) == list(range(3, 2001))
    assert get_largest_partition_fraction(exploded_df) < 1 / 4


def test_top_rows_are_limited_before_shuffle(skewed):
    assert ", 3, Partial" in get_physical_plan(
        top_rows_per_key(skewed, ["key"], ["value"], 3)
    )


@pytest.mark.usefixtures("as_if_large")
@pytest.mark.parametrize("keys", [[], ["key"]])
def test_running_totals_match_plain_window(skewed, keys):
    key_window = Window.partitionBy(*keys)
    running_window = key_window.orderBy(desc("value")).rowsBetween(
        Window.unboundedPreceding, 0
    )
    expected_df = skewed.withColumns(
        {
            "v_before": F.sum("value").over(running_window) - col("value"),
            "v_total": F.sum("value").over(key_window),
        }
    )
    assert_same_rows(
        running_totals(skewed, keys, [desc("value")], {"v": col("value")}), expected_df
    )


@pytest.mark.usefixtures("as_if_large")
@pytest.mark.parametrize("reach", [1, 6, 7, 100])
def test_timeline_blocks_are_bounded_and_lookback_matches_plain_window(skewed, reach):
    timeline = Timeline("key", ("value",), reach)
    blocks_df = timeline.split(skewed)
    assert blocks_df.groupBy("key", BLOCK).count().agg(F.max("count")).first()[
        0
    ] <= 2 * max(reach + 1, 7)

    def with_history(df, window, position):
        history = collect_list("value").over(window.rowsBetween(-reach, -1))
        return df.withColumns({"past": history, "position": position.cast("long")})

    key_window = Window.partitionBy("key").orderBy("value")
    assert_same_rows(
        with_history(blocks_df, timeline.window(), timeline.position())
        .filter(~col(LOOKBACK))
        .drop(BLOCK, LOOKBACK),
        with_history(skewed, key_window, row_number().over(key_window) - 1),
    )


@pytest.mark.usefixtures("as_if_large")
def test_number_rows_aggregates_duplicates_before_sorting(spark, skewed):
    numbered_df = number_rows(skewed.filter("key = -1"), ["key"], ["value"], "n")
    assert sorted(numbered_df.toArrow()["n"].to_pylist()) == list(range(ROW_COUNT // 3))
    assert spark.read.parquet(*numbered_df.inputFiles()).count() == 1
    assert get_largest_partition_fraction(numbered_df) < 1 / 4


@pytest.mark.parametrize("fraction", [0, 0.07, 0.5, 0.8, 1])
def test_exact_quantile_over_full_int64_range(spark, fraction):
    rng = random.Random(0)
    values = sorted(
        [
            -(2**63),
            2**63 - 1,
            *[5] * 30,
            *(rng.randrange(-(10**12), 10**12) for _ in range(68)),
        ]
    )
    df = spark.createDataFrame([(value,) for value in [*values, None]], "ts long")
    assert (
        quantiles.quantile(df, "ts", fraction)
        == values[max(math.ceil(round(fraction * 100)) - 1, 0)]
    )


@pytest.mark.usefixtures("as_if_large")
def test_median_of_high_cardinality_column(spark):
    key = when(col("id") % 3 == 0, 0).otherwise(floor(sqrt("id")))
    value = when(key != 5, xxhash64("id") % 20_000 / 7)
    df = spark.range(30_000).select(key.alias("key"), value.alias("x"))
    count = F.count("*").alias("n")
    medians_df = quantiles.aggregate_with_median(df, "key", "x", count)
    assert "percentile" not in get_physical_plan(medians_df)
    assert_same_rows(
        medians_df, df.groupBy("key").agg(count, median("x").alias("median_x"))
    )


@pytest.mark.parametrize("cuts", [[], [4], [1, 2, 5, 8], [0, 1, 2, 3, 4, 5, 6]])
def test_bucket_index_counts_boundaries_at_or_below_value(spark, cuts):
    boundaries = lit(cuts).cast("array<long>")
    bucketed_df = quantiles.with_bucket_index(
        spark.range(10), "passed", col("id"), boundaries, len(cuts)
    )
    assert dict(bucketed_df.collect()) == {
        value: sum(boundary <= value for boundary in cuts) for value in range(10)
    }

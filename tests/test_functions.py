"""Tests for column expressions using hand-picked values."""

import sys
from decimal import ROUND_HALF_EVEN, Decimal

import pytest
from pyspark.ml.linalg import SparseVector
from pyspark.sql.functions import array, col, concat, struct

from matinee.functions import arrays, catalog, labels, numbers, text, vectors


def evaluate_expression(spark, expression, schema, values):
    rows = [value if isinstance(value, tuple) else (value,) for value in values]
    return [
        row[0]
        for row in spark.createDataFrame(rows, schema).select(expression).collect()
    ]


def test_parses_release_year_and_clean_title(spark):
    cases = {
        "Heat (1995)": (1995, "Heat"),
        "\tHeat  (1995)\N{NO-BREAK SPACE}": (1995, "Heat"),
        "Odd [1971]": (1971, "Odd"),
        "(2001)": (2001, ""),
        "2001)": (1990, "2001)"),
        " Running (1988-) ": (1990, "Running (1988-)"),
        "Signed (-199)": (1990, "Signed (-199)"),
        "": (1990, ""),
        None: (1990, None),
    }
    parsed = struct(catalog.release_year(), catalog.clean_title())
    assert list(
        map(tuple, evaluate_expression(spark, parsed, "title string", cases))
    ) == list(cases.values())


def test_whitespace_matches_unicode_definition():
    information_separators = set("\x1c\x1d\x1e\x1f")
    whitespace = {
        character
        for character in map(chr, range(sys.maxunicode + 1))
        if character.isspace()
    }
    assert set(catalog.WHITE_SPACE) == whitespace - information_separators


def test_only_ratings_above_threshold_are_likes(spark):
    assert evaluate_expression(
        spark, labels.like_label(), "rating double", [None, 3.0, 3.25, 3.5]
    ) == [0, 0, 1, 1]
    assert evaluate_expression(
        spark, labels.is_liked(3.5, inclusive=True), "rating double", [3.25, 3.5]
    ) == [False, True]


def test_rank_by_frequency_breaks_ties_by_first_occurrence(spark):
    ranked = arrays.rank_by_frequency(catalog.split_genres())
    assert evaluate_expression(
        spark, ranked, "genres string", ["War|Action|Crime|Drama|Crime", "", None]
    ) == [
        ["Crime", "War", "Action", "Drama"],
        [""],
        None,
    ]


def test_position_counts(spark):
    counts = arrays.position_counts(col("positions"), 3)
    assert evaluate_expression(
        spark, counts, "positions array<int>", [[2, 0, 2], [], None]
    ) == [[1, 0, 2], [0, 0, 0], None]


def test_fractions_are_rounded_half_up_exactly(spark):
    fraction = numbers.rounded_fraction(col("part"), col("whole"), 6)
    pairs = [(1, 2_000_000), (1, 2_000_001), (1, 128), (2**61, 2**61), (0, 0)]
    assert evaluate_expression(spark, fraction, "part long, whole long", pairs) == [
        0.000001,
        0.0,
        0.007813,
        1.0,
        None,
    ]


def test_format_percent_matches_decimal_half_even_rounding(spark):
    scores_df = spark.range(20_001).select((col("id") / 20_000).alias("score"))
    for score, actual in scores_df.select(
        "score", text.format_percent(col("score"))
    ).collect():
        assert (
            actual
            == f"{(Decimal(repr(score)) * 100).quantize(Decimal('0.01'), ROUND_HALF_EVEN)}%"
        )


def test_format_decimal_omits_thousands_separator(spark):
    assert evaluate_expression(
        spark, text.format_decimal("x", 2), "x double", [1992.456, 0.5, None]
    ) == ["1992.46", "0.50", None]


def test_vector_arithmetic(spark):
    a = vectors.components("a", 2)
    b = vectors.components("b", 2)
    metrics = array(vectors.dot(a, b), vectors.distance(a, b), vectors.cosine(a, b))
    expression = concat(
        metrics, vectors.mean_pool(["a", "b"], 2), vectors.bi_interaction(["a", "b"], 2)
    )
    both_present, one_null = evaluate_expression(
        spark,
        expression,
        "a array<float>, b array<float>",
        [([1.0, 2.0], [3.0, 4.0]), (None, [3.0, 4.0])],
    )
    assert both_present == pytest.approx([11, 8**0.5, 11 / 125**0.5, 2, 3, 3, 8])
    assert one_null == [0, 5, None, 1.5, 2, 0, 0]


def test_indicator_vectors_are_sparse_ml_vectors(spark):
    vector = vectors.indicator_vector(5, col("positions"))
    assert evaluate_expression(
        spark, vector, "positions array<long>", [[1, 4], [], None]
    ) == [
        SparseVector(5, {1: 1.0, 4: 1.0}),
        SparseVector(5, {}),
        None,
    ]

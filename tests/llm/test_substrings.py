"""Test that block-based substring extraction matches Python slicing."""

from itertools import product

from matinee.llm.substrings import substrings


def test_substrings_at_block_boundaries(spark):
    starts, ends = map(
        list, zip(*product([0, 1, 1023, 1024, 1025, 2047, 2048, 3000, 5000], repeat=2))
    )
    texts = ["", "a😀é\n" * 512, "\r漢😀" * 1000]
    rows = [(text, starts, ends) for text in texts] + [("text", [], [])]
    df = spark.createDataFrame(
        rows, "text string, starts array<long>, ends array<long>"
    )
    expected = [
        [text[start:end] if start <= end else None for start, end in zip(*offsets)]
        for text, *offsets in rows
    ]
    assert [
        row[0] for row in df.select(substrings("text", "starts", "ends")).collect()
    ] == expected

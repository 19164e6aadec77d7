"""Test that seed matching, prefiltering and rolling hashes agree with brute-force greedy string tiling."""

import random
import re

import pytest
from hypothesis import given
from hypothesis import strategies as st

from matinee.llm import jobs
from matinee.llm.decontamination import Decontaminator
from matinee.llm.decontamination.tiling import greedy_string_tiling
from tests.llm.corpus import (
    EDGE_CASE_TEXTS,
    collect_by_id,
    make_documents_df,
    prose,
    read_rows,
    add_conflicting_columns,
    generate_words,
)
from tests.support import assert_same_rows, rows_of


def compute_reference_tiles(item, text, min_length):
    """Compute tiles by brute force, repeatedly masking the longest match over all position pairs."""
    item, text, tiles = [*item, None], [*text, ...], []
    while True:
        best = (0, 0, 0)
        for item_start, word in enumerate(item):
            for text_start in (
                pos for pos, text_word in enumerate(text) if text_word == word
            ):
                length = 0
                while item[item_start + length] == text[text_start + length]:
                    length += 1
                best = max(
                    best, (item_start, text_start, length), key=lambda tile: tile[2]
                )
        item_start, text_start, length = best
        if length < min_length:
            return sorted(tiles)
        (
            item[item_start : item_start + length],
            text[text_start : text_start + length],
        ) = [None] * length, [...] * length
        tiles.append(best)


def tokens(text):
    return re.findall(r"[^\W_]+", (text or "").lower())


def benchmark(spark, rows):
    return add_conflicting_columns(
        spark.createDataFrame(rows, "item_id long, text string")
    )


@given(
    st.lists(st.integers(0, 2), max_size=30),
    st.lists(st.integers(0, 2), max_size=40),
    st.integers(1, 4),
)
def test_tiling_matches_reference(item, text, min_length):
    assert greedy_string_tiling(
        dict(enumerate(item)), dict(enumerate(text)), min_length
    ) == compute_reference_tiles(item, text, min_length)


@pytest.mark.usefixtures("as_if_large")
def test_leaks_match_all_pairs_tiling(spark):
    boilerplate = "which of the following is true of".split()
    rng = random.Random(0)
    items = [
        boilerplate + generate_words(rng.randrange(4, 25), seed) for seed in range(30)
    ]
    texts = []
    for seed in range(80):
        item, text = rng.choice(items), []
        for _ in range(rng.randrange(5)):
            start = rng.randrange(len(item))
            text += item[start : start + rng.randrange(2, 12)] + generate_words(
                rng.randrange(3), rng.random()
            )
        texts.append(text + boilerplate * (seed % 2))
    expected = []
    for doc_id, text in enumerate(texts):
        for item_id, item in enumerate(items):
            tiles = compute_reference_tiles(item, text, 4)
            if (coverage := sum(tile[2] for tile in tiles) / len(item)) >= 0.5:
                expected.append((doc_id, item_id, coverage, tiles))

    decontaminator = Decontaminator(
        benchmark(spark, list(enumerate(map(" ".join, items))))
    )
    leaks = decontaminator.leaks(
        make_documents_df(spark, enumerate(map(" ".join, texts)))
    ).collect()
    assert len(expected) > 30
    assert sorted((*row[:3], list(map(tuple, row.tiles))) for row in leaks) == expected


def test_handles_reordered_passages_and_edge_cases(spark):
    item = [*generate_words(29, 0), "été"]
    reordered = f"“{' '.join(item[20:]).upper()}”—{prose(150_000, 1)} {', '.join(item[10:20])}. {' '.join(item[:10])}"
    items = [
        (7, " ".join(item)),
        (7, " ".join(item)),
        (3, " ".join(item)),
        (None, prose(20, 2)),
        (4, "x"),
        (5, None),
    ]
    clean_rows = [
        (1, prose(50, 3)),
        (None, prose(50, 4)),
        (2, " ".join(item[:14])),
        *enumerate(EDGE_CASE_TEXTS, 10),
    ]
    docs_df = make_documents_df(
        spark, [(1, reordered), *[(None, prose(20, 2))] * 2, *clean_rows]
    )
    decontaminator = Decontaminator(benchmark(spark, items))

    report_df = decontaminator.report(docs_df).drop("tiles")
    assert report_df.count() == docs_df.count()
    assert rows_of(report_df.filter("contaminated")) == [
        *[(None, True, 1, None, 1.0)] * 2,
        (1, True, 2, 3, 1.0),
    ]
    assert_same_rows(
        decontaminator.clean(docs_df), make_documents_df(spark, clean_rows)
    )
    assert (
        Decontaminator(benchmark(spark, [])).clean(docs_df).count() == docs_df.count()
    )


def test_job_flags_documents_containing_benchmark_items(spark, medium_tables):
    items = [
        " ".join(tokens(row["text"])) for row in read_rows(medium_tables, "benchmark")
    ]
    texts = {
        row["doc_id"]: " ".join(tokens(row["text"]))
        for row in read_rows(medium_tables, "documents")
    }
    report = collect_by_id(jobs.benchmark_contamination(spark, medium_tables))
    expected_flags = {
        doc_id: any(item in text for item in items) for doc_id, text in texts.items()
    }
    assert any(expected_flags.values())
    assert {
        doc_id: row["contaminated"] for doc_id, row in report.items()
    } == expected_flags

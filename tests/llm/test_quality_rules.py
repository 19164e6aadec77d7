"""Test exact text counts, mergeable quantile sketches and per-source quality thresholds."""

import itertools
from collections import Counter

import numpy as np
import pyarrow as pa
import pytest
from hypothesis import given
from hypothesis import strategies as st
from pyspark.sql.functions import col

from matinee.llm import jobs, jobs_sql
from matinee.llm.quality import sketches
from matinee.llm.quality.counts import count_texts
from matinee.llm.quality.rules import QualityRules
from tests.llm.corpus import (
    EDGE_CASE_TEXTS,
    collect_by_id,
    make_document_table,
    make_documents_df,
    prose,
    generate_words,
    write_corpus,
)
from tests.support import assert_same_rows, rows_of, run_sql


def counted_by_hand(text):
    tokens = [word.decode() for word in text.encode().split()]
    lines = [line for line in text.split("\n") if line.encode().split()]
    trigrams = list(zip(tokens, tokens[1:], tokens[2:]))
    trigram_counts = Counter(trigrams)
    repeat_starts = [
        start for start, trigram in enumerate(trigrams) if trigram_counts[trigram] > 1
    ]
    return {
        "n_words": len(tokens),
        "word_chars": sum(map(len, tokens)),
        "n_symbols": sum(character in "#*$%&|<>" for character in text),
        "n_dup_lines": len(lines) - len(set(lines)),
        "n_repeat_words": len(
            {start + offset for start in repeat_starts for offset in range(3)}
        ),
        "n_lines": len(lines),
        "n_capitals": sum("A" <= character <= "Z" for character in text),
    }


def make_markup_text(count, seed):
    return " ".join(f"<{word}" for word in generate_words(count, seed))


@given(
    st.lists(
        st.text("aaaB  \n\n\t\r\x00\x1c #é😀", max_size=60), max_size=6, min_size=1
    )
)
def test_counts_match_reference(texts):
    assert count_texts(pa.array(texts)).to_pylist() == list(map(counted_by_hand, texts))


def test_sketches_merge_losslessly_and_meet_error_bound(spark):
    values = np.append(np.random.default_rng(0).lognormal(0, 3, 9000), np.zeros(1000))
    df = spark.createDataFrame(
        pa.table({"day": np.arange(len(values)) % 7, "value": values})
    )
    merged_df = sketches.merge(sketches.sketch(df, ["day"], col("value")), [])
    assert_same_rows(merged_df, sketches.sketch(df, [], col("value")))
    probabilities = {"low": 0.05, "middle": 0.5, "high": 0.99}
    count, *actual = sketches.quantiles(merged_df, [], probabilities).first()
    assert count == len(values)
    assert actual == pytest.approx(
        np.quantile(values, list(probabilities.values()), method="inverted_cdf"),
        rel=0.0101,
    )


@pytest.mark.usefixtures("as_if_large")
def test_thresholds_are_per_source_with_language_fallback(spark):
    doc_ids = itertools.count(100)
    rows = [(next(doc_ids), prose(100, seed), "en", "news") for seed in range(250)]
    rows += [
        (next(doc_ids), make_markup_text(100, seed), lang, "code")
        for seed in range(50)
        for lang in ("en", None)
    ]
    groups = [("en", "code"), ("en", "news"), ("en", "rare"), (None, "rare")]
    rows += [
        (doc_id, make_markup_text(100, 99), *group)
        for doc_id, group in enumerate(groups)
    ]
    docs_df = make_documents_df(spark, rows)
    rules = QualityRules()
    results = collect_by_id(rules.assess(docs_df))
    assert {doc_id for doc_id, row in results.items() if not row["kept"]} == {1, 2}
    assert results[1]["outlying"] == ["symbols"] and not results[1]["base_failed"]

    partial_sketches_df = rules.sketch(docs_df.filter("doc_id < 200")).union(
        rules.sketch(docs_df.filter("doc_id >= 200"))
    )
    assert_same_rows(
        rules.filter(docs_df, rules.thresholds(partial_sketches_df)),
        docs_df.filter("doc_id NOT IN (1, 2)"),
    )


def test_edge_cases_match_sql(spark, tmp_path):
    texts = [
        *EDGE_CASE_TEXTS,
        prose(49, 0),
        prose(50, 0),
        prose(150_000, 1),
        "spam " * 60,
        make_markup_text(80, 2),
    ]
    texts += [f"{prose(15, 3)} {prose(count, 4)} {prose(15, 3)}" for count in (29, 30)]
    rows = [(doc_id, text, None, None) for doc_id, text in enumerate(texts)]
    corpus_dir = write_corpus(tmp_path, documents=make_document_table(rows))
    assert_same_rows(
        jobs.quality_rule_verdicts(spark, corpus_dir),
        run_sql(corpus_dir, jobs_sql.QUALITY_RULE_VERDICTS),
    )


def test_handles_duplicate_rows_null_ids_and_empty_input(spark):
    docs_df = make_documents_df(
        spark,
        [(1, prose(60, 0)), (1, prose(60, 0)), (1, "short"), (None, prose(60, 1))],
    )
    result_df = QualityRules().assess(docs_df).select("doc_id", "kept")
    assert rows_of(result_df) == [(None, True), (1, False), (1, True), (1, True)]
    assert QualityRules().assess(docs_df.limit(0)).count() == 0


def test_job_matches_sql(spark, medium_tables):
    expected = run_sql(medium_tables, jobs_sql.QUALITY_RULE_VERDICTS)
    assert_same_rows(jobs.quality_rule_verdicts(spark, medium_tables), expected)

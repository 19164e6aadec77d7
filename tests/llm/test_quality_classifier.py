"""Test that the quality classifier converges, generalises and uses only text features."""

import zlib

import numpy as np
import pyarrow as pa
import pyarrow.parquet as pq
import pytest
from pyspark.sql.functions import shiftright, signum, xxhash64

from matinee.llm import jobs
from matinee.llm.quality.classifier import QualityClassifier, dual_coordinate_descent
from tests.llm.corpus import (
    EDGE_CASE_TEXTS,
    collect_by_id,
    make_documents_df,
    prose,
    read_rows,
    write_corpus,
)
from tests.support import assert_same_rows, rows_of


def make_spam_text(seed):
    return f"{prose(30, seed)} click here to win {prose(30, -seed)}"


def make_labels_df(spark, rows):
    return spark.createDataFrame(rows, "doc_id long, label int")


def test_coordinate_descent_minimises_hinge_loss():
    rng = np.random.default_rng(0)
    features = rng.normal(size=(60, 4)) / 2
    labels = np.sign(features @ [2, -1, 0, 1] + rng.normal(size=60) / 2 + 0.3)

    def objective(weights):
        return (
            weights @ weights / 2
            + np.maximum(0, 1 - labels * (features @ weights[:4] + weights[4])).sum()
        )

    solution = np.append(
        *dual_coordinate_descent(
            [(np.arange(4), vector) for vector in features], labels, 4, 1.0
        )
    )
    assert all(
        objective(solution) < objective(solution + step) + 0.02
        for step in rng.normal(size=(500, 5)) / 20
    )


def test_held_out_accuracy_without_label_leakage(spark, medium_tables, tmp_path):
    scores_df = jobs.quality_scores(spark, medium_tables)
    scores_by_id = collect_by_id(scores_df)
    labels = read_rows(medium_tables, "labels")
    assert len(scores_by_id) == len(read_rows(medium_tables, "documents"))
    assert all(
        row["held_out"] == (zlib.crc32(str(doc_id).encode()) % 3 == 1)
        for doc_id, row in scores_by_id.items()
    )
    for quality in (0, 1):
        class_rows = [
            scores_by_id[row["doc_id"]] for row in labels if row["quality"] == quality
        ]
        assert (
            np.mean(
                [row["predicted"] == quality for row in class_rows if row["held_out"]]
            )
            > 0.9
        )

    flipped_labels = [
        {**row, "quality": row["quality"] ^ scores_by_id[row["doc_id"]]["held_out"]}
        for row in labels
    ]
    texts = pq.read_table(
        f"{medium_tables}/documents.parquet", columns=["doc_id", "text"]
    )
    corpus_dir = write_corpus(
        tmp_path, documents=texts, labels=pa.Table.from_pylist(flipped_labels)
    )
    assert_same_rows(jobs.quality_scores(spark, corpus_dir), scores_df)


@pytest.mark.usefixtures("as_if_large")
def test_edge_cases_sample_limits_and_model_persistence(spark, tmp_path):
    rows = [
        (seed, make_spam_text(seed) if seed % 3 == 0 else prose(64, seed))
        for seed in range(1, 240)
    ]
    labels = [(seed, int(seed % 3 > 0)) for seed in range(1, 240)] + [
        (None, 0),
        (1, None),
        (2, 0),
        (999, 1),
        (500, 1),
    ]
    docs_df = make_documents_df(spark, [*rows, *rows[:9], (500, None)])
    QualityClassifier.fit(
        docs_df, make_labels_df(spark, labels), most_labels=150, most_entries=9000
    ).save(spark, str(tmp_path))
    classifier = QualityClassifier.load(spark, str(tmp_path))

    clean = [(1, prose(64, 1000)), (1, prose(64, 1000)), (None, prose(150_000, 1001))]
    assert_same_rows(
        classifier.accepted(
            make_documents_df(spark, [*clean, (1, make_spam_text(1002))])
        ),
        make_documents_df(spark, clean),
    )
    edge_cases = collect_by_id(
        make_documents_df(spark, enumerate(EDGE_CASE_TEXTS)).withColumn(
            "score", classifier.score()
        )
    )
    assert all(0 <= row["score"] <= 1 for row in edge_cases.values())
    assert edge_cases[0]["score"] == edge_cases[1]["score"] == edge_cases[2]["score"]


def test_trains_on_samples_with_shared_hash_prefix(spark):
    # Simulate the ids sampled from a very large corpus: their hashes all fall in the lowest 1/4096 of the range.
    ids = [
        row.id
        for row in spark.range(1_000_000)
        .filter(shiftright(xxhash64("id"), 52) == -2048)
        .collect()
    ]
    docs_df = make_documents_df(
        spark,
        [(seed, prose(64, seed) if seed % 3 else make_spam_text(seed)) for seed in ids],
    )
    labels_df = make_labels_df(spark, [(seed, int(seed % 3 > 0)) for seed in ids])
    classifier = QualityClassifier.fit(docs_df, labels_df, most_entries=9000)
    assert set(
        collect_by_id(
            classifier.accepted(
                make_documents_df(
                    spark, [(1, prose(64, 1000)), (2, make_spam_text(1002))]
                )
            )
        )
    ) == {1}


def test_rejects_entry_limit_too_small_for_any_example(spark):
    docs_df = make_documents_df(spark, [(1, prose(64, 1)), (2, make_spam_text(2))])
    with pytest.raises(ValueError, match="most_entries"):
        QualityClassifier.fit(
            docs_df, make_labels_df(spark, [(1, 1), (2, 0)]), most_entries=10
        )


@pytest.mark.parametrize("label, side", [(None, 0), (0, -1), (1, 1)])
def test_handles_null_labels_or_single_class(spark, label, side):
    docs_df = make_documents_df(spark, [(seed, prose(30, seed)) for seed in range(10)])
    classifier = QualityClassifier.fit(
        docs_df, make_labels_df(spark, [(seed, label) for seed in range(10)])
    )
    assert set(rows_of(docs_df.select(signum(classifier.score() - 0.5)))) == {(side,)}

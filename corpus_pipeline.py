"""Five-stage pipeline that converts raw documents to token ids. Each stage reads the previous stage's full output.

Each stage takes the session, the documents and the directory containing ``labels`` and ``benchmark``. All stages
except the last preserve the input columns, including any extra ones. Null text is treated as empty but remains
null, each row is evaluated on its own text even if its id is null or duplicated, and empty input yields empty output.
"""

from __future__ import annotations

import argparse

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import coalesce, col, length, lit, size

from matinee.filesystem import join_path
from matinee.llm.bpe import Tokenizer
from matinee.llm.decontamination import Decontaminator
from matinee.llm.dedup import drop_near_duplicates
from matinee.llm.documents import read_corpus_table, read_training_labels
from matinee.llm.quality.classifier import QualityClassifier
from matinee.llm.secret_scan import SecretScanner
from matinee.session import build_session
from matinee.sources.tables import write_table
from matinee.workspace import resolve_output_dir


def keep_good_quality(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Filter documents with a quality classifier trained on the labelled subset. Keep all rows if no labels exist."""
    return QualityClassifier.fit(docs, read_training_labels(spark, sf_dir)).accepted(
        docs
    )


def keep_one_per_group(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop near duplicates, keeping one row with the lowest id per group. Documents with no words are all kept."""
    return drop_near_duplicates(docs)


def drop_contaminated(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop documents that contain at least half of a benchmark item."""
    return Decontaminator(read_corpus_table(spark, sf_dir, "benchmark")).clean(docs)


def redact_credentials(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Redact credentials, except widely copied examples, and recompute ``n_chars``. No rows are dropped."""
    return (
        SecretScanner().redact(docs).withColumn("n_chars", length("text").cast("long"))
    )


def tokenize(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Return each document's token ``ids``, token count and a flag for whether decoding restores its text."""
    encoded = docs.select(
        "doc_id",
        "lang",
        "source",
        "text",
        Tokenizer.load().round_trip("text").alias("tokens"),
    )
    return encoded.select(
        "doc_id",
        "lang",
        "source",
        size("tokens.ids").cast("long").alias("n_tokens"),
        "tokens.ids",
        (col("tokens.decoded") == coalesce("text", lit("")).cast("binary")).alias(
            "lossless"
        ),
    )


STAGES = [
    ("quality_classifier", keep_good_quality),
    ("near_dedup", keep_one_per_group),
    ("decontamination", drop_contaminated),
    ("secret_scan", redact_credentials),
    ("byte_bpe", tokenize),
]


def run(spark: SparkSession, sf_dir: str, output_dir: str | None = None) -> DataFrame:
    """Run all stages on ``documents`` in ``sf_dir``, writing each result to ``<name>.parquet`` and reading it back."""
    resolved_output_dir = resolve_output_dir(spark, output_dir)
    docs = read_corpus_table(spark, sf_dir, "documents")
    for name, stage in STAGES:
        docs = write_table(
            stage(spark, docs, sf_dir),
            join_path(resolved_output_dir, f"{name}.parquet"),
        )
    return docs


if __name__ == "__main__":
    parser = argparse.ArgumentParser(description="Turn raw documents into token ids.")
    parser.add_argument(
        "input_dir", help="the folder that holds documents, labels and benchmark"
    )
    parser.add_argument("output_dir", help="the folder that gets each stage's table")
    folders = parser.parse_args()
    run(build_session("corpus pipeline"), folders.input_dir, folders.output_dir)

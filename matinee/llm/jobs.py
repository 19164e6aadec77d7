"""Jobs that run the corpus operators on a directory of tables, each returning a compact report."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_distinct,
    array_join,
    array_max,
    array_min,
    coalesce,
    col,
    concat_ws,
    length,
    lit,
    sha2,
    size,
    sort_array,
    transform,
    when,
)

from matinee.filesystem import join_path
from matinee.llm.bpe import Tokenizer
from matinee.llm.chat import ChatTemplate, compute_conversation_digests
from matinee.llm.decontamination import Decontaminator
from matinee.llm.dedup import Similarity, group_near_duplicates
from matinee.llm.documents import is_held_out, read_corpus_table, read_training_labels
from matinee.llm.extraction import extract_main_text
from matinee.llm.licenses import LicenseScanner
from matinee.llm.quality.classifier import QualityClassifier
from matinee.llm.quality.rules import QualityRules
from matinee.llm.secret_scan import SecretScanner, is_credential
from matinee.llm.warc import parse_records, resolve_revisits
from matinee.sources.tables import write_table
from matinee.workspace import resolve_output_dir

# A license name match is weaker evidence than any verified notice.
_NAME_MATCH_SCORE = 0.5
_BASE_SECRET_KINDS = ("assign", "access", "hex")


def restored_revisits(spark: SparkSession, input_dir: str) -> DataFrame:
    """Resolve the "not modified" revisit records in the ``warc_records`` table to their original responses."""
    return resolve_revisits(
        parse_records(read_corpus_table(spark, input_dir, "warc_records"))
    )


def page_main_texts(spark: SparkSession, input_dir: str) -> DataFrame:
    """Extract each page's main text using a template inferred from the other pages of its host."""
    extracted_df = extract_main_text(read_corpus_table(spark, input_dir, "pages"))
    return extracted_df.withColumn("n_chars", length("text").cast("long"))


def near_duplicate_groups(
    spark: SparkSession, input_dir: str, *, shingle_words: int = 5, percent: int = 75
) -> DataFrame:
    """Group near-duplicate documents and flag the one to keep in each group."""
    return group_near_duplicates(
        read_corpus_table(spark, input_dir, "documents"),
        Similarity(shingle_words, percent),
    )


def quality_rule_verdicts(
    spark: SparkSession, input_dir: str, *, spreads: float = 3.0
) -> DataFrame:
    """Evaluate each document against the base rules and the outlier thresholds for its language and source."""
    assessed_df = QualityRules(spreads=spreads).assess(
        read_corpus_table(spark, input_dir, "documents")
    )
    return assessed_df.select(
        *[
            "doc_id",
            "n_words",
            "word_chars",
            "n_symbols",
            "n_dup_lines",
            "n_repeat_words",
            "base_failed",
            "kept",
        ],
        array_join("outlying", ",").alias("outlying"),
    )


def quality_scores(
    spark: SparkSession, input_dir: str, *, most_labels: int = 100_000
) -> DataFrame:
    """Train a quality classifier on two thirds of the labels, score every document and flag the holdout set."""
    docs_df = read_corpus_table(spark, input_dir, "documents")
    classifier = QualityClassifier.fit(
        docs_df, read_training_labels(spark, input_dir), most_labels=most_labels
    )
    scored_df = docs_df.select(
        "doc_id", is_held_out().alias("held_out"), classifier.score().alias("score")
    )
    return scored_df.withColumn("predicted", (col("score") >= 0.5).cast("int"))


def benchmark_contamination(
    spark: SparkSession,
    input_dir: str,
    *,
    shortest_tile: int = 4,
    least_coverage: float = 0.5,
) -> DataFrame:
    """Report whether each document is contaminated by a benchmark item, even if the item's text is reordered."""
    decontaminator = Decontaminator(
        read_corpus_table(spark, input_dir, "benchmark"), shortest_tile, least_coverage
    )
    return decontaminator.report(read_corpus_table(spark, input_dir, "documents"))


def license_report(spark: SparkSession, input_dir: str) -> DataFrame:
    """List the licenses found in each document.

    The base columns describe license name matches. ``labels`` also includes verified notices, and ``score`` is the
    highest notice similarity, 0.5 for a name-only match, or 0 for no match.
    """
    scanned_df = LicenseScanner().scan(read_corpus_table(spark, input_dir, "documents"))
    scores = transform(
        "spans",
        lambda span: when(span["is_name"], _NAME_MATCH_SCORE).otherwise(
            span["similarity"]
        ),
    )
    return scanned_df.withColumn(
        "names", F.filter("spans", lambda span: span["is_name"])
    ).select(
        "doc_id",
        "n_words",
        size("names").cast("long").alias("n_base"),
        array_min("names.first_word").cast("long").alias("first_word"),
        array_max("names.first_word").cast("long").alias("last_word"),
        _join_distinct_labels("names.label").alias("base_labels"),
        _join_distinct_labels("spans.label").alias("labels"),
        coalesce(array_max(scores), lit(0.0)).alias("score"),
    )


def secret_report(
    spark: SparkSession,
    input_dir: str,
    *,
    repository: str = "doc_id",
    owner: str = "source",
) -> DataFrame:
    """Report the secret spans in each document, with counts of credentials and widely copied examples.

    Spans are formatted as ``kind:start:end``. The base columns describe assignments, access keys and hex strings.
    """

    def filter_by_kind(*kinds: str) -> Column:
        return F.filter("secrets", lambda secret: secret["kind"].isin(*kinds))

    def format_spans(secrets: Column) -> Column:
        spans = transform(
            secrets,
            lambda secret: concat_ws(
                ":", secret["kind"], secret["start"], secret["end"]
            ),
        )
        return array_join(spans, ",")

    scanned_df = SecretScanner(repository, owner).scan(
        read_corpus_table(spark, input_dir, "documents")
    )
    return scanned_df.select(
        "doc_id",
        *[
            size(filter_by_kind(kind)).cast("long").alias(f"n_{kind}")
            for kind in _BASE_SECRET_KINDS
        ],
        sha2(format_spans(filter_by_kind(*_BASE_SECRET_KINDS)), 256).alias(
            "base_sha256"
        ),
        format_spans(col("secrets")).alias("spans"),
        size(F.filter("secrets.verdict", is_credential))
        .cast("long")
        .alias("n_credentials"),
        size(F.filter("secrets.verdict", lambda verdict: verdict == "example"))
        .cast("long")
        .alias("n_examples"),
    )


def token_digests(
    spark: SparkSession, input_dir: str, *, ranks_file: str | None = None
) -> DataFrame:
    """Encode and decode each document, returning its token count and digests of its token ids and decoded bytes."""
    docs_df = read_corpus_table(spark, input_dir, "documents")
    return docs_df.select(
        "doc_id", Tokenizer.load(ranks_file).round_trip("text").alias("tokens")
    ).select(
        "doc_id",
        size("tokens.ids").cast("long").alias("n_tokens"),
        sha2("tokens.packed", 256).alias("ids_sha256"),
        sha2("tokens.decoded", 256).alias("decoded_sha256"),
    )


def formatted_conversations(
    spark: SparkSession, input_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Write the conversations as training text with a loss mask, then read the output back and return its digests."""
    template = ChatTemplate()
    formatted_df = template.format(read_corpus_table(spark, input_dir, "conversations"))
    return compute_conversation_digests(
        write_table(
            formatted_df,
            join_path(resolve_output_dir(spark, output_dir), "formatted.parquet"),
        ),
        template,
    )


def _join_distinct_labels(labels: str) -> Column:
    return array_join(sort_array(array_distinct(labels)), ",")

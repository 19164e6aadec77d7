"""Match license templates by diagonal voting.

When a document contains a template, every matching k-gram has the same offset between its document and template
positions. That offset is a diagonal in their dot plot, and each shared k-gram votes for one. An insertion or deletion
shifts the rest of the match to a neighbouring diagonal, so nearby diagonals are merged before a span is verified.
"""

from __future__ import annotations

import re
import string
from collections.abc import Sequence
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    array,
    array_distinct,
    array_except,
    array_join,
    array_position,
    arrays_zip,
    broadcast,
    coalesce,
    col,
    collect_list,
    count_if,
    desc,
    exists,
    explode,
    floor,
    get,
    greatest,
    inline,
    isnotnull,
    least,
    levenshtein,
    lit,
    monotonically_increasing_id,
    posexplode,
    posexplode_outer,
    regexp_extract_all,
    row_number,
    size,
    sort_array,
    split,
    struct,
    transform,
    translate,
    when,
    xxhash64,
)

from matinee.llm.documents import document_key
from matinee.llm.licenses.templates import TEMPLATES, Template
from matinee.llm.prefilter import bloom_prefilter
from matinee.workspace import materialize

# Matches digits, ASCII letters and all non-ASCII characters.
_WORD_PATTERN = r"[^\x00-\x2F\x3A-\x40\x5B-\x60\x7B-\x7F]+"
# Limit the total template size, since templates are broadcast with one row per word.
_MAX_WORDS = 1_000_000
# Each template word is encoded as one CJK ideograph to compute word-level edit distance.
_FIRST_LETTER, _LETTERS = 0x4E00, 20_000


def tokenize(text: Column | str) -> Column:
    """Split text into runs of letters, digits and non-ASCII characters, lowercasing only A to Z."""
    lowercased = translate(
        coalesce(text, lit("")), string.ascii_uppercase, string.ascii_lowercase
    )
    return regexp_extract_all(lowercased, lit(_WORD_PATTERN), 0)


@dataclass(frozen=True)
class LicenseScanner:
    """Matches ``templates`` by k-grams of ``gram_words`` words. A shorter template forms a single k-gram.

    A notice matches if its word-level edit distance is at most ``most_edits_percent`` percent of its length.
    """

    templates: Sequence[Template] = TEMPLATES
    gram_words: int = 3
    most_edits_percent: int = 25

    def __post_init__(self) -> None:
        lengths = self._lengths()
        if (
            not lengths
            or min(lengths) < 1
            or max(lengths) > _LETTERS
            or sum(lengths) > _MAX_WORDS
        ):
            raise ValueError(
                f"Give templates of 1 to {_LETTERS:,} words each and at most {_MAX_WORDS:,} in all."
            )

    def scan(self, docs_df: DataFrame) -> DataFrame:
        """Return ``doc_id``, ``n_words`` and the sorted match ``spans`` for each row of ``doc_id`` and ``text``.

        A span has ``first_word`` and ``end_word`` (zero-based, end exclusive), ``label``, ``is_name`` and
        ``similarity``, which is 1 minus the edits per template word. Ties between overlapping notices go to the
        template listed first.

        Null or empty text has no words and no spans. Each row is scanned independently, even if its id is null or
        duplicated. Other columns are ignored, and empty input produces empty output.
        """
        templates_df = self._template_table(docs_df.sparkSession)
        matches_df = materialize(self._marks(docs_df, templates_df))
        max_length = max(self._lengths())
        merged_df = _merge_diagonals(
            matches_df.filter("template IS NOT NULL"),
            max_length * self.most_edits_percent // 100,
        )
        candidates_df = _with_candidate_words(
            _with_candidate_bounds(merged_df, self.gram_words), docs_df
        )
        spans_df = _resolve_overlaps(
            _verify_candidates(
                candidates_df.join(broadcast(templates_df), "template"), max_length
            )
        )
        span = struct("first_word", "end_word", "label", "is_name", "similarity")
        doc_spans_df = spans_df.groupBy("document").agg(
            sort_array(collect_list(span)).alias("spans")
        )
        word_counts_df = (
            matches_df.filter("position = 0")
            .select("document", "doc_id", "n_words")
            .distinct()
        )
        return word_counts_df.join(doc_spans_df, "document", "left").select(
            "doc_id", "n_words", coalesce("spans", array()).alias("spans")
        )

    def _lengths(self) -> list[int]:
        return [
            len(re.findall(_WORD_PATTERN, template.text)) for template in self.templates
        ]

    def _template_table(self, spark: SparkSession) -> DataFrame:
        columns = zip(Template._fields, zip(*self.templates, strict=True), strict=True)
        template_array = arrays_zip(
            *[lit(list(values)).alias(name) for name, values in columns]
        )
        templates_df = spark.range(0, 1, 1, 1).select(
            posexplode(template_array).alias("template", "given")
        )
        tokenized_df = templates_df.select(
            "template",
            "given.label",
            "given.is_name",
            tokenize("given.text").alias("words"),
            tokenize("given.key_words").alias("key_words"),
        )
        max_edits = when(col("is_name"), 0).otherwise(
            floor(size("words") * self.most_edits_percent / 100)
        )
        return tokenized_df.withColumns(
            {"most_edits": max_edits, "k": least(size("words"), lit(self.gram_words))}
        )

    def _grams(self, df: DataFrame) -> DataFrame:
        """Explode ``words`` to one row per ``position`` (0 if empty), hashing the next ``k`` words as ``gram``."""
        exploded_df = df.select(
            "*", posexplode_outer("words").alias("position", "word")
        )
        position = coalesce("position", lit(0))
        next_words = [
            when(col("k") > offset, get("words", position + offset))
            for offset in range(1, self.gram_words)
        ]
        return exploded_df.withColumns(
            {"position": position, "gram": xxhash64("k", "word", *next_words)}
        )

    def _marks(self, docs_df: DataFrame, templates_df: DataFrame) -> DataFrame:
        """Return the votes, plus a row at position 0 for every document. Other k-grams are dropped before a shuffle."""
        index_df = self._grams(templates_df).filter(
            col("position") + col("k") <= size("words")
        )
        length = size("words").alias("length")
        index_df = index_df.select(
            "gram",
            "template",
            length,
            "most_edits",
            col("position").alias("in_template"),
        )
        gram_sizes = sorted(
            {min(length, self.gram_words) for length in self._lengths()}
        )
        row_id = monotonically_increasing_id().alias("document")
        tokenized_df = docs_df.select(
            row_id,
            document_key().alias("key"),
            "doc_id",
            tokenize("text").alias("words"),
        )
        joined_df = self._grams(
            tokenized_df.withColumn("k", explode(lit(gram_sizes)))
        ).join(broadcast(index_df), "gram", "left")
        return joined_df.filter("template IS NOT NULL OR position = 0").select(
            *[
                "document",
                "doc_id",
                "position",
                "k",
                "template",
                "length",
                "most_edits",
                "in_template",
            ],
            size("words").cast("long").alias("n_words"),
            when(isnotnull("template"), col("key")).alias("key"),
        )


def _merge_diagonals(votes_df: DataFrame, max_edits: int) -> DataFrame:
    """Return each candidate's ``first`` and ``last`` vote, merging diagonals within the template's edit limit.

    Diagonals are paired rather than chained, so spurious nearby votes cannot extend a notice or merge two notices.
    ``max_edits`` is an upper bound on the edit limit of every template.
    """
    diagonal = (col("position") - col("in_template")).alias("diagonal")
    diagonals_df = (
        votes_df.repartition("document")
        .groupBy(
            "document",
            "key",
            "n_words",
            "template",
            "length",
            "k",
            "most_edits",
            diagonal,
        )
        .agg(
            F.count("*").alias("votes"),
            F.min(struct("position", "in_template")).alias("first"),
            F.max(struct("position", "in_template")).alias("last"),
        )
    )
    neighbour_window = (
        Window.partitionBy("document", "template")
        .orderBy("diagonal")
        .rangeBetween(-max_edits, max_edits)
    )
    diagonal_stats = struct("diagonal", "votes", "first", "last")
    neighbours_df = diagonals_df.withColumn(
        "around", collect_list(diagonal_stats).over(neighbour_window)
    )
    nearby_diagonals = F.filter(
        "around",
        lambda other: F.abs(other["diagonal"] - col("diagonal")) <= col("most_edits"),
    )
    # Each edit removes at most k votes.
    min_votes = col("length") - col("k") + 1 - col("k") * col("most_edits")

    def is_better_start(other: Column) -> Column:
        return (other["votes"] > col("votes")) & (
            other["first"]["in_template"] <= col("first.in_template")
        )

    def is_valid_end(candidate: Column) -> Column:
        def is_better_end(other: Column) -> Column:
            return (other["votes"] > candidate["votes"]) & (
                other["last"]["in_template"] >= candidate["last"]["in_template"]
            )

        gram_count = (
            least(
                *[
                    candidate["last"][name] - col("first")[name]
                    for name in ("position", "in_template")
                ]
            )
            + 1
        )
        return (gram_count >= greatest(min_votes, lit(1))) & ~exists(
            "near", is_better_end
        )

    total_votes = aggregate("near.votes", lit(0).cast("long"), lambda acc, x: acc + x)
    starts_df = neighbours_df.withColumn("near", nearby_diagonals).filter(
        (total_votes >= min_votes) & ~exists("near", is_better_start)
    )
    return starts_df.select(
        *["document", "key", "n_words", "template", "length", "k", "first"],
        explode(F.filter("near", is_valid_end)["last"]).alias("last"),
    )


def _with_candidate_bounds(candidates_df: DataFrame, gram_size: int) -> DataFrame:
    """Expand each candidate to one row per plausible ``first_word`` and ``end_word`` pair.

    Template words outside the first and last votes were either substituted, or too few remain to form a k-gram.
    """

    def explode_extensions(
        template_remaining: Column, text_remaining: Column
    ) -> Column:
        partial_lengths = [lit(count) for count in range(1, gram_size)]
        extensions = [
            least(length, template_remaining, text_remaining)
            for length in (template_remaining, *partial_lengths)
        ]
        return explode(array_distinct(array(*extensions)))

    match_end = col("last.position") + col("k")
    left_extension = explode_extensions(col("first.in_template"), col("first.position"))
    right_extension = explode_extensions(
        col("length") - col("last.in_template") - col("k"),
        col("n_words").cast("int") - match_end,
    )
    extended_df = candidates_df.withColumn("before", left_extension).withColumn(
        "after", right_extension
    )
    return extended_df.withColumns(
        {
            "first_word": col("first.position") - col("before"),
            "end_word": match_end + col("after"),
        }
    )


def _with_candidate_words(candidates_df: DataFrame, docs_df: DataFrame) -> DataFrame:
    """Add the words in each candidate span as ``quoted``, tokenizing each document once for all its candidates."""
    candidate = struct("template", "first", "last", "first_word", "end_word")
    doc_candidates_df = materialize(
        candidates_df.groupBy("document", "key").agg(
            collect_list(candidate).alias("candidates")
        )
    )
    texts_df = bloom_prefilter(
        docs_df.select(document_key().alias("key"), "text"), doc_candidates_df, "key"
    ).distinct()
    tokenized_df = doc_candidates_df.join(texts_df, "key").select(
        "document", "candidates", tokenize("text").alias("words")
    )

    def add_span_words(span: Column) -> Column:
        return span.withField(
            "quoted",
            F.slice(
                "words", span["first_word"] + 1, span["end_word"] - span["first_word"]
            ),
        )

    return tokenized_df.select(
        "document", inline(transform("candidates", add_span_words))
    )


def _verify_candidates(candidates_df: DataFrame, max_length: int) -> DataFrame:
    """Keep the candidates that are within the template's edit limit and contain all its keywords."""
    alphabet = split(
        lit("".join(chr(_FIRST_LETTER + offset) for offset in range(max_length + 1))),
        "",
    )

    def encode_words(words_col: str) -> Column:
        chars = transform(
            words_col,
            lambda word: get(alphabet, array_position("words", word).cast("int")),
        )
        return array_join(chars, "")

    return (
        candidates_df.withColumn(
            "edits", levenshtein(encode_words("quoted"), encode_words("words"))
        )
        .filter(
            (col("edits") <= col("most_edits"))
            & (size(array_except("key_words", "quoted")) == 0)
        )
        .withColumn("similarity", 1 - col("edits") / size("words"))
    )


def _resolve_overlaps(spans_df: DataFrame) -> DataFrame:
    """Among notices whose votes overlap, keep the best by matching words minus edits. Keep all name matches."""
    tie_breakers = "template", "first_word", desc("end_word")
    position_window = Window.partitionBy("document", "is_name").orderBy(
        "first.position", *tie_breakers
    )
    max_previous_end = F.max(col("last.position") + col("k")).over(
        position_window.rowsBetween(Window.unboundedPreceding, -1)
    )
    flagged_df = spans_df.withColumn(
        "opens", col("is_name") | (col("first.position") >= max_previous_end)
    )
    overlap_groups_df = flagged_df.withColumn(
        "place", count_if("opens").over(position_window)
    )
    match_cost = 2 * col("edits") - size("words")
    rank_window = Window.partitionBy("document", "is_name", "place").orderBy(
        match_cost, *tie_breakers
    )
    return overlap_groups_df.withColumn("rank", row_number().over(rank_window)).filter(
        "rank = 1"
    )

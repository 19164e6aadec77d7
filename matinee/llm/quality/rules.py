"""Quality rules with adaptive thresholds per language and source.

A fixed threshold tuned for English prose rejects German for its long words and source code for its symbols.
Instead, each measure gets a quantile sketch per language and source, and a document fails if it lies far outside
its group's interquartile range (IQR). Unlike a percentile cutoff, this rejects nothing from a clean source.
"""

from __future__ import annotations

from collections.abc import Sequence
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_compact,
    coalesce,
    col,
    collect_list,
    explode,
    greatest,
    lit,
    map_from_arrays,
    map_from_entries,
    size,
    struct,
    try_divide,
    when,
)

from matinee.llm.documents import pack_rows
from matinee.llm.quality import sketches
from matinee.llm.quality.counts import COUNT_FIELDS, text_counts
from matinee.operators.skew import join_dimension
from matinee.workspace import materialize, release


@dataclass(frozen=True)
class Measure:
    """A ratio of two counts, checked for high outliers and, if ``two_sided``, also for low outliers.

    ``least_spread`` is a floor on the IQR for measures where nearly all documents have the same value, such as zero
    duplicate lines. Without it, any deviation would be an outlier.
    """

    name: str
    part: str
    whole: str
    least_spread: float
    two_sided: bool = False

    def value(self) -> Column:
        """Return the ratio, or null for a text with no words."""
        return try_divide(f"counts.{self.part}", f"counts.{self.whole}")


MEASURES = (
    Measure("word_length", "word_chars", "n_words", 0.5, two_sided=True),
    Measure("symbols", "n_symbols", "n_words", 0.03),
    Measure("capitals", "n_capitals", "word_chars", 0.05),
    Measure("repeated_lines", "n_dup_lines", "n_lines", 0.12),
    Measure("repeated_words", "n_repeat_words", "n_words", 0.12),
)


@dataclass(frozen=True)
class QualityRules:
    """Quality rules for documents with ``text``, ``lang`` and ``source`` columns.

    The base rules apply to every source: a text fails if it has fewer than ``least_words`` words, or more than
    ``most_repeated_percent`` percent of them in repeated trigrams. In addition, each measure may lie at most
    ``spreads`` IQRs outside its quartiles. A (language, source) group with fewer than ``least_documents`` documents
    falls back to its language's thresholds, and a language that small falls back to the corpus-wide thresholds.

    Null or empty text has all-zero counts, fails the base rules and is excluded from the sketches. A null language
    or source forms its own group. Duplicate rows are each counted and get identical results. Thresholds are
    inclusive. Other columns are ignored, and empty input gives empty output.
    """

    least_words: int = 50
    most_repeated_percent: int = 50
    spreads: float = 3.0
    least_documents: int = 50
    measures: Sequence[Measure] = MEASURES

    def assess(self, docs: DataFrame) -> DataFrame:
        """Return each row's ``doc_id``, counts, ``base_failed`` and ``kept`` flags, and ``outlying`` measures."""
        counts_df = materialize(
            docs.select("doc_id", "lang", "source", text_counts("text").alias("counts"))
        )
        result = self._assess(counts_df, self.thresholds(self._sketch(counts_df)))
        return result.select(
            "doc_id",
            *[f"counts.{name}" for name in COUNT_FIELDS],
            "base_failed",
            "kept",
            "outlying",
        )

    def filter(self, docs: DataFrame, thresholds: DataFrame) -> DataFrame:
        """Return the passing rows with all columns. Only the base rules apply to groups missing from ``thresholds``."""
        counts_df = pack_rows(
            docs, lang=col("lang"), source=col("source"), counts=text_counts("text")
        )
        return self._assess(counts_df, thresholds).filter("kept").select("row.*")

    def sketch(self, docs: DataFrame) -> DataFrame:
        """Build a sketch per ``lang``, ``source`` and ``measure``. Persist it to add later batches with a union."""
        return self._sketch(
            docs.select("lang", "source", text_counts("text").alias("counts"))
        )

    def thresholds(self, sketch_df: DataFrame) -> DataFrame:
        """Compute ``limits`` per ``lang`` and ``source``, as a map from measure to ``low`` and ``high`` thresholds."""
        sketch_df = materialize(sketch_df)
        has_min_docs = col("documents") >= self.least_documents
        # Nulls inside structs compare as equal, so wrapping the language makes the join key null-safe.
        lang_key = struct("lang").alias("language")
        by_language = materialize(
            self._limits(sketch_df, "lang")
            .filter(has_min_docs)
            .select(lang_key, "limits")
        )
        by_source = self._limits(sketch_df, "lang", "source").select(
            "lang", "source", lang_key, when(has_min_docs, col("limits")).alias("own")
        )
        limits = coalesce(
            "own", "limits", self._limits(sketch_df).select("limits").scalar()
        ).alias("limits")
        thresholds = materialize(
            join_dimension(by_source, by_language, "language").select(
                "lang", "source", limits
            )
        )
        release(sketch_df, by_language)
        return thresholds

    def _sketch(self, df: DataFrame) -> DataFrame:
        values = explode(
            self._by_measure([measure.value() for measure in self.measures])
        ).alias("measure", "value")
        return sketches.sketch(
            df.select("lang", "source", values),
            ["lang", "source", "measure"],
            col("value"),
        )

    def _limits(self, sketch_df: DataFrame, *group_cols: str) -> DataFrame:
        keys = [*group_cols, "measure"]
        quartiles_df = sketches.quantiles(
            sketches.merge(sketch_df, keys), keys, {"lower": 0.25, "upper": 0.75}
        )
        min_iqr = self._by_measure(
            [lit(measure.least_spread) for measure in self.measures]
        )[col("measure")]
        margin = self.spreads * greatest(col("upper") - col("lower"), min_iqr)
        limits = struct(
            (col("lower") - margin).alias("low"), (col("upper") + margin).alias("high")
        )
        return quartiles_df.groupBy(*group_cols).agg(
            F.max("count").alias("documents"),
            map_from_entries(collect_list(struct("measure", limits))).alias("limits"),
        )

    def _assess(self, counts_df: DataFrame, thresholds: DataFrame) -> DataFrame:
        join_key = struct("lang", "source").alias("group")
        joined_df = join_dimension(
            counts_df.select("*", join_key),
            thresholds.select(join_key, "limits"),
            "group",
        )
        n_words = col("counts.n_words")
        n_repeat_words = col("counts.n_repeat_words")
        base_failed = (n_words < self.least_words) | (
            100 * n_repeat_words > self.most_repeated_percent * n_words
        )
        outliers = array_compact(
            array(
                *[when(_is_outlier(measure), measure.name) for measure in self.measures]
            )
        )
        return joined_df.withColumns(
            {
                "base_failed": base_failed,
                "outlying": outliers,
                "kept": ~base_failed & (size(outliers) == 0),
            }
        )

    def _by_measure(self, values: Sequence[Column]) -> Column:
        return map_from_arrays(
            lit([measure.name for measure in self.measures]), array(*values)
        )


def _is_outlier(measure: Measure) -> Column:
    limits = col("limits")[measure.name]
    return (measure.value() > limits["high"]) | (
        lit(measure.two_sided) & (measure.value() < limits["low"])
    )

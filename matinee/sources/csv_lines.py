"""Strict parsing and validation of raw CSV lines.

Spark's CSV reader is permissive: it accepts ``NaN``, signs and unescaped quotes. This module requires each line to
match its layout exactly. A field must either contain no quotes or commas, or be fully quoted with inner quotes doubled.
Whitespace is preserved, empty fields become null, and multiline records are not supported.
"""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import (
    array,
    col,
    concat,
    explode,
    get,
    length,
    lit,
    nullif,
    regexp_extract_all,
    replace,
    split,
    when,
)
from pyspark.sql.types import (
    DoubleType,
    IntegerType,
    StringType,
    StructField,
    StructType,
)

from matinee import schemas

# Possessive quantifiers keep matching linear and prevent stack overflows on very long lines.
INTEGER_PATTERN = "[0-9]{1,18}+"
_DECIMAL_PATTERN = INTEGER_PATTERN + r"(?:\.[0-9]++)?"
_TEXT_PATTERN = '"[^"]*+(?:""[^"]*+)*+"|[^",]*+'


@dataclass(frozen=True)
class CsvLayout:
    """The schema of a CSV feed and its required (non-empty) numeric fields."""

    schema: StructType
    required: tuple[str, ...] = ()

    def parse(self, lines_df: DataFrame) -> DataFrame:
        """Add an ``ok`` validity flag and typed columns (all null if malformed), dropping headers and empty lines."""
        line = col("line")
        pattern = (
            r"\A"
            + ",".join(f"(?:{self._pattern(field)})" for field in self.schema)
            + r"\z"
        )
        quoted_fields = regexp_extract_all(
            concat(line, lit(",")), lit(f"({_TEXT_PATTERN}),"), 1
        )
        fields = when(line.contains('"'), quoted_fields).otherwise(split(line, ","))

        is_valid = col("_fields").isNotNull()
        unquoted_values = [
            _unquote_field(index, field) for index, field in enumerate(self.schema)
        ]
        for value, field in zip(unquoted_values, self.schema, strict=True):
            if field.dataType == IntegerType():
                is_valid &= value.isNull() | value.try_cast(field.dataType).isNotNull()
        typed_columns = {
            field.name: when(col("ok"), value.try_cast(field.dataType))
            for value, field in zip(unquoted_values, self.schema, strict=True)
        }
        # The explode generator blocks predicate pushdown, so downstream filters do not re-evaluate the regex.
        return (
            lines_df.filter((col("line_no") != 1) & (line != ""))
            .withColumn("_fields", explode(array(when(line.rlike(pattern), fields))))
            .withColumn("ok", is_valid)
            .withColumns(typed_columns)
            .drop("_fields")
        )

    def good_rows(self, lines_df: DataFrame) -> DataFrame:
        """Return ``line_id`` and the typed columns for valid lines only."""
        return self.parse(lines_df).filter("ok").select("line_id", *self.schema.names)

    def _pattern(self, field: StructField) -> str:
        if field.dataType == StringType():
            return _TEXT_PATTERN
        number_pattern = (
            _DECIMAL_PATTERN if field.dataType == DoubleType() else INTEGER_PATTERN
        )
        value_pattern = (
            number_pattern if field.name in self.required else f"(?:{number_pattern})?"
        )
        return f'"{value_pattern}"|{value_pattern}'


LAYOUTS = {
    "ratings": CsvLayout(schemas.RATINGS, required=("user_id", "movie_id")),
    "movies": CsvLayout(schemas.MOVIES, required=("movie_id",)),
    "links": CsvLayout(schemas.LINKS, required=("movie_id",)),
    "samples": CsvLayout(schemas.SAMPLE_FIELDS),
}


def _unquote_field(index: int, field: StructField) -> Column:
    raw_value = get("_fields", index)
    if field.dataType == StringType():
        unescaped_value = replace(
            raw_value.substr(lit(2), length(raw_value) - 2), lit('""'), lit('"')
        )
        value = when(raw_value.startswith('"'), unescaped_value).otherwise(raw_value)
    else:
        value = replace(raw_value, lit('"'))
    return nullif(value, lit(""))

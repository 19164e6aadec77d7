"""Read and write vectors in the ``id:v1 v2 ...`` text format used by serving systems."""

from __future__ import annotations

import math

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import (
    array,
    array_max,
    array_min,
    coalesce,
    col,
    concat,
    explode,
    format_string,
    lit,
    raise_error,
    substring_index,
    when,
)

from matinee.filesystem import join_path
from matinee.functions.text import join_with_spaces, split_on_spaces
from matinee.schemas import VECTOR_SIZE
from matinee.sources.csv_lines import INTEGER_PATTERN

_NUMBER_PATTERN = r"-?[0-9]++(?:\.[0-9]++)?(?:[eE][+-]?[0-9]++)?"
_SIGNED_ID_PATTERN = "-?[0-9]++"


def write_vectors(
    vectors_df: DataFrame, output_dir: str, name: str, key: str = "movie_id"
) -> str:
    """Overwrite the text directory ``<name>.txt`` and return its path. Values round-trip without precision loss."""
    path = join_path(output_dir, f"{name}.txt")
    line = concat(col(key).cast("string"), lit(":"), join_with_spaces(col("emb")))
    vectors_df.select(line).write.mode("overwrite").text(path)
    return path


def read_vectors(
    spark: SparkSession, path: str, key: str = "movie_id", *, element: str = "float"
) -> DataFrame:
    """Read the output of ``write_vectors`` as ``(<key>, line, emb)``, failing on malformed lines."""
    lines_df = spark.read.text(path).toDF("line")
    first_row = lines_df.filter(col("line") != "").first()
    size = first_row.line.count(" ") + 1 if first_row else VECTOR_SIZE
    parse_error = raise_error(
        format_string(f"not an id and {size} numbers: %s", "line")
    )
    parsed_df = parse_vectors(
        lines_df, key, size=size, element=element, id_pattern=_SIGNED_ID_PATTERN
    )
    return parsed_df.select(
        coalesce(key, parse_error).alias(key),
        "line",
        coalesce("emb", parse_error).alias("emb"),
    )


def parse_vectors(
    lines_df: DataFrame,
    key: str = "movie_id",
    *,
    size: int = VECTOR_SIZE,
    element: str = "float",
    id_pattern: str = INTEGER_PATTERN,
) -> DataFrame:
    """Parse each non-empty ``line``, adding an ``ok`` validity flag, the key column and ``emb``.

    A valid line consists of exactly an ID, a colon and ``size`` finite numbers separated by single spaces.
    Invalid lines get a null key and vector.
    """
    line = col("line")
    pattern = (
        rf"\A{id_pattern}:{_NUMBER_PATTERN}(?: {_NUMBER_PATTERN}){{{size - 1}}}+\z"
    )
    values = when(
        line.rlike(pattern),
        split_on_spaces(substring_index(line, ":", -1)).cast(f"array<{element}>"),
    )
    vector_id = substring_index(line, ":", 1).try_cast("long")
    is_finite = (array_min("emb") > -math.inf) & (array_max("emb") < math.inf)
    # The explode generator blocks predicate pushdown, so downstream filters on ``ok`` do not re-evaluate the regex.
    return (
        lines_df.filter(line != "")
        .withColumn("emb", explode(array(values)))
        .withColumn("ok", coalesce(is_finite & vector_id.isNotNull(), lit(False)))
        .withColumns(
            {key: when(col("ok"), vector_id), "emb": when(col("ok"), col("emb"))}
        )
    )

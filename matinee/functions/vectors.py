"""Double-precision vector arithmetic on array columns.

Products and aggregates are unrolled per dimension. Unlike ``zip_with`` and ``aggregate``, unrolled expressions
support whole-stage code generation and partial aggregation before the shuffle. Pooling many vectors uses a loop
instead, because the unrolled code would be too large for the JVM to compile.
"""

from __future__ import annotations

import functools
import operator
from collections.abc import Callable, Iterable, Sequence

from pyspark.ml.linalg import VectorUDT
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_max,
    array_min,
    array_repeat,
    array_size,
    avg,
    coalesce,
    expr,
    from_json,
    get,
    lit,
    sequence,
    sqrt,
    struct,
    to_json,
    transform,
    try_divide,
    when,
)
from pyspark.sql.types import StructField, StructType

from matinee.schemas import VECTOR_SIZE

Components = Sequence[Column]


def vector_size(df: DataFrame) -> int:
    """Infer the dimension of ``emb`` from the first row, assuming all vectors have the same length."""
    first_row = df.select(array_size("emb")).first()
    return first_row[0] if first_row else VECTOR_SIZE


def components(col_name: str, size: int = VECTOR_SIZE) -> Components:
    """Return one expression per dimension of an array column. Null vectors are treated as zero vectors."""
    return [
        expr(f"coalesce(double(`{col_name}`[{index}]), 0D)") for index in range(size)
    ]


def literal_vector(values: Iterable[float]) -> Components:
    """Return the components of a constant vector as literal columns."""
    return [lit(float(value)) for value in values]


def total(terms: Iterable[Column]) -> Column:
    """Sum the given column expressions."""
    return functools.reduce(operator.add, terms)


def dot(left: Components, right: Components) -> Column:
    """Compute the dot product."""
    return total(a * b for a, b in zip(left, right, strict=True))


def projection(col_name: str, direction: Iterable[float]) -> Column:
    """Compute the dot product of an array column and a constant vector."""
    return expr(
        " + ".join(
            f"`{col_name}`[{index}] * {float(value)!r}D"
            for index, value in enumerate(direction)
        )
    )


def norm(vector: Components) -> Column:
    """Compute the L2 norm."""
    return sqrt(dot(vector, vector))


def cosine(left: Components, right: Components) -> Column:
    """Compute the cosine similarity. Return null if either input is a zero vector."""
    return try_divide(dot(left, right), norm(left) * norm(right))


def distance(left: Components, right: Components) -> Column:
    """Compute the Euclidean distance."""
    return norm([a - b for a, b in zip(left, right, strict=True)])


def is_nonzero(vector: Column | str) -> Column:
    """Return whether an array contains a nonzero value."""
    return (array_max(vector) != 0) | (array_min(vector) != 0)


def mean_pool(col_names: Sequence[str], size: int = VECTOR_SIZE) -> Column:
    """Compute the element-wise mean of array columns. Null vectors are treated as zero vectors."""
    return _per_dimension(
        col_names, size, lambda values: total(values) / len(col_names)
    )


def bi_interaction(col_names: Sequence[str], size: int = VECTOR_SIZE) -> Column:
    """Apply bi-interaction pooling: sum the element-wise products of all pairs of array columns."""
    return _per_dimension(
        col_names,
        size,
        lambda values: (F.pow(total(values), 2) - dot(values, values)) / 2,
    )


def vector_sum(vector: Components) -> Column:
    """Aggregate a group's vectors into their element-wise sum."""
    return array(*map(F.sum, vector))


def vector_mean(vector: Components) -> Column:
    """Aggregate a group's vectors into their element-wise mean."""
    return array(*map(avg, vector))


def indicator_vector(size: Column | int, indices: Column) -> Column:
    """Build a sparse ``pyspark.ml`` vector with ones at the ascending ``indices``. Null input yields null."""
    fields = struct(
        lit(0).alias("type"),
        lit(size).cast("int").alias("size"),
        indices.cast("array<int>").alias("indices"),
        array_repeat(lit(1.0), array_size(indices)).alias("values"),
    )
    # Spark cannot cast to VectorUDT, but it can parse one from JSON without leaving the JVM.
    schema = StructType([StructField("vector", VectorUDT())])
    vector = from_json(to_json(struct(fields.alias("vector"))), schema).getField(
        "vector"
    )
    return when(indices.isNotNull(), vector)


def _per_dimension(
    col_names: Sequence[str], size: int, combine: Callable[[Components], Column]
) -> Column:
    def combine_dimension(index: Column) -> Column:
        return combine(
            [coalesce(get(name, index).cast("double"), lit(0.0)) for name in col_names]
        )

    return transform(sequence(lit(0), lit(size - 1)), combine_dimension)

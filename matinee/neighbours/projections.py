"""A persisted index for single nearest-neighbour queries, using random-projection locality-sensitive hashing (LSH)."""

from __future__ import annotations

import dataclasses
import functools
import math
from collections.abc import Sequence
from dataclasses import dataclass

import numpy as np
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    bit_get,
    col,
    floor,
    greatest,
    least,
    lit,
    posexplode,
    sqrt,
)

from matinee import filesystem
from matinee.functions.vectors import components, dot, projection, total
from matinee.neighbours.exact import NEAREST_MOVIES, nearest
from matinee.schemas import VECTOR_SIZE
from matinee.sources.settings import read_settings, write_settings
from matinee.sources.tables import write_table

BUCKET_WIDTH = 0.1
HASH_TABLES = 3

_SIGN_BITS = 7
# Bucket IDs are 64-bit integers, so out-of-range projections are clamped to the outermost buckets.
_MAX_BUCKET = 2**62
# Floating-point tolerance, relative to the norms involved.
_TOLERANCE = 1e-6


@dataclass(frozen=True)
class Projections:
    """One random projection per hash table, each quantized into buckets of equal ``width``."""

    size: int = VECTOR_SIZE
    tables: int = HASH_TABLES
    width: float = BUCKET_WIDTH
    seed: int = 0

    def __post_init__(self) -> None:
        if self.tables < 1 or self.width <= 0:
            raise ValueError(
                "there must be at least one table, and buckets must have a positive width"
            )

    @functools.cached_property
    def axes(self) -> np.ndarray:
        """Unit vectors, starting with the hash tables' directions. Each block of ``size`` vectors is orthonormal."""
        draws = np.random.RandomState(self.seed).normal(
            size=(math.ceil(self.tables / self.size), self.size, self.size)
        )
        return np.linalg.qr(draws).Q.reshape(-1, self.size)

    def along(self, axis: int) -> Column:
        """Project the ``emb`` column onto the given axis."""
        return projection("emb", self.axes[axis])

    def bucket(self, projected: Column) -> Column:
        """Return the bucket ID for a projected value."""
        return least(
            greatest(floor(projected / self.width), lit(-_MAX_BUCKET)), lit(_MAX_BUCKET)
        )

    def bucket_rows(self, vectors: DataFrame) -> DataFrame:
        """Return ``(movie_id, table_no, projection, bucket)`` for every vector and hash table."""
        projections = posexplode(array(*map(self.along, range(self.tables)))).alias(
            "table_no", "projection"
        )
        return vectors.select("movie_id", projections).withColumn(
            "bucket", self.bucket(col("projection"))
        )


@dataclass(frozen=True)
class ProjectionIndex:
    """Vectors stored sorted by bucket, so that a query can skip the files of distant buckets.

    Each vector's residual (the component orthogonal to the hash tables' directions) is summarized by three values:
    its ``signs`` on a few extra axes, its projection onto the ``diagonal`` with those signs, and the remaining norm,
    ``left_over``. Together with the buckets, these give a lower bound on its distance to any query.
    """

    projections: Projections
    table: DataFrame
    size: int

    @classmethod
    def build(
        cls, vectors: DataFrame, path: str, projections: Projections
    ) -> ProjectionIndex:
        """Build an index of ``(movie_id, emb)`` and write it under ``path``, overwriting any existing index."""
        projected = [projections.along(table) for table in range(projections.tables)]
        buckets = {
            f"bucket{table}": projections.bucket(value)
            for table, value in enumerate(projected)
        }
        residual = [projections.along(axis) for axis in _sign_axes(projections)]
        signs = total(
            [lit(0), *[(x < 0).cast("int") * 2**bit for bit, x in enumerate(residual)]]
        )
        vector = components("emb", projections.size)
        explained = [*projected[: projections.size], col("diagonal")]
        hashed = (
            vectors.select("movie_id", "emb")
            .withColumns(
                {
                    **buckets,
                    "signs": signs,
                    "diagonal": _project_onto_diagonal([F.abs(x) for x in residual]),
                }
            )
            .withColumn(
                "left_over",
                sqrt(F.abs(dot(vector, vector) - dot(explained, explained))),
            )
        )
        ordered = hashed.repartitionByRange(*buckets).sortWithinPartitions(*buckets)
        table = write_table(ordered, filesystem.join_path(path, "vectors"))
        write_settings(vectors.sparkSession, path, dataclasses.asdict(projections))
        return cls(projections, table, table.count())

    @classmethod
    def load(cls, spark: SparkSession, path: str) -> ProjectionIndex:
        """Load an index written by ``build``."""
        table = spark.read.parquet(filesystem.join_path(path, "vectors"))
        return cls(Projections(**read_settings(spark, path)), table, table.count())

    def nearest(self, query: Sequence[float], k: int = NEAREST_MOVIES) -> DataFrame:
        """Return ``(place, movie_id, distance)`` for the ``k`` nearest movies, computing distances only for candidates.

        The search radius grows until it yields ``k`` candidates. A final pass uses the farthest one's distance as the
        radius, which is guaranteed to include any closer movie. The result is exact; randomness only affects the cost.
        """
        if len(query) != self.projections.size:
            raise ValueError(
                f"the query has {len(query)} values, but the vectors have {self.projections.size}"
            )
        radius = max(2 * self.projections.width, math.hypot(*query) / 4)
        while True:
            distances = (
                nearest(self.candidates(query, radius), query, k)
                .toArrow()["distance"]
                .to_pylist()
            )
            if len(distances) >= min(k, self.size):
                return nearest(
                    self.candidates(query, max(distances, default=0.0)), query, k
                )
            radius *= 3

    def candidates(self, query: Sequence[float], radius: float) -> DataFrame:
        """Return the movies whose lower-bound distance to the query is within ``radius``."""
        projections = self.projections
        query_norm = math.hypot(*query)
        coordinates = projections.axes @ np.asarray(query, float)
        max_squared_distance = radius**2 + _TOLERANCE * (radius + query_norm) ** 2
        offsets = math.sqrt(max_squared_distance) * np.array([-1, 0, 1])

        df, lower_bounds = self.table, []
        for table, coordinate in enumerate(coordinates[: projections.tables]):
            low, centre, high = ((coordinate + offsets) / projections.width).clip(
                -_MAX_BUCKET, _MAX_BUCKET
            )
            bucket = col(f"bucket{table}")
            df = df.filter(bucket.between(math.floor(low), math.floor(high)))
            lower_bounds.append(
                greatest(F.abs(bucket + 0.5 - float(centre)) - 0.5, lit(0.0))
                * projections.width
            )
        lower_bounds = [
            *lower_bounds[: projections.size],
            *self._rest_gaps(coordinates),
        ]
        return df.filter(dot(lower_bounds, lower_bounds) <= max_squared_distance)

    def _rest_gaps(self, coordinates: np.ndarray) -> list[Column]:
        """Return the query's distance from each row along the row's diagonal, and a lower bound orthogonal to it."""
        signed_coordinates = [
            (1 - 2 * bit_get("signs", lit(bit))) * float(value)
            for bit, value in enumerate(coordinates[_sign_axes(self.projections)])
        ]
        diagonal = _project_onto_diagonal(signed_coordinates)
        residual_sq = float(
            np.square(
                coordinates[self.projections.tables : self.projections.size]
            ).sum()
        )
        return [
            col("diagonal") - diagonal,
            col("left_over") - sqrt(F.abs(residual_sq - diagonal * diagonal)),
        ]


def _project_onto_diagonal(signed_coordinates: list[Column]) -> Column:
    return total([lit(0.0), *signed_coordinates]) / math.sqrt(
        len(signed_coordinates) or 1
    )


def _sign_axes(projections: Projections) -> list[int]:
    return list(range(projections.tables, projections.size))[:_SIGN_BITS]

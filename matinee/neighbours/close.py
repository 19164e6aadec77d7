"""Similarity self-join that finds all pairs of movies whose embeddings are within a given distance."""

from __future__ import annotations

import functools
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql.functions import arrow_udf, col

from matinee.batches import to_matrix
from matinee.functions.vectors import vector_size
from matinee.neighbours.cells import (
    Cells,
    fit_cells,
    meet_in_tiles,
    row_slices,
    squared_distances,
    squared_lengths,
    with_cell,
)
from matinee.workspace import materialize

# Floating-point tolerance for a squared distance, relative to the squared norms involved.
_TOLERANCE = 1e-13
_PAIR_SCHEMA = pa.schema(
    {"movie_a": pa.int64(), "movie_b": pa.int64(), "distance": pa.float64()}
)


def find_pairs_within_radius(movie_vectors: DataFrame, radius: float) -> DataFrame:
    """Return ``(movie_a, movie_b, distance)`` for every pair closer than ``radius``, with the lower ID first.

    The result is exact. A vector can only match one in another region if it is within the radius of the hyperplane
    bisecting the two region centroids, and likewise for the cells of a region. Only those cells are probed.
    """
    points = movie_vectors.select(
        col("movie_id").alias("id"), col("emb").cast("array<double>").alias("vec")
    )
    cells = fit_cells(points, vector_size(movie_vectors))

    @arrow_udf("array<int>")
    def find_probe_cells(vectors: pa.Array) -> pa.Array:
        matrix = to_matrix(vectors)
        batches = row_slices(len(matrix), len(cells))
        return pa.concat_arrays(
            [_cells_within_radius(cells, matrix[batch], radius) for batch in batches]
        )

    assigned = materialize(
        with_cell(points, cells).withColumn("cells", find_probe_cells("vec"))
    )
    probes = assigned.selectExpr(
        "id", "vec", "bigint(NULL) AS resident_id", "explode(cells) AS cell"
    )
    find_pairs = functools.partial(_find_pairs_in_tile, radius)
    return meet_in_tiles(
        assigned.drop("cells"),
        probes,
        find_pairs,
        "movie_a long, movie_b long, distance double",
    )


def _cells_within_radius(cells: Cells, vectors: np.ndarray, radius: float) -> pa.Array:
    def find_candidates(
        distances: np.ndarray, distances_from_nearest: np.ndarray
    ) -> tuple[np.ndarray, ...]:
        thresholds = distances.min(axis=1, keepdims=True) + 2 * radius * np.sqrt(
            distances_from_nearest
        )
        return (
            np.isfinite(distances) & (distances <= thresholds * (1 + _TOLERANCE))
        ).nonzero()

    centroid_dists = cells.region_distances(vectors)
    rows, regions = find_candidates(
        centroid_dists,
        cells.region_distances(cells.centres[centroid_dists.argmin(axis=1)]),
    )
    pivot_dists = cells.cell_distances(vectors[rows], regions)
    nearest_pivots = cells.pivots.value[regions, pivot_dists.argmin(axis=1)]
    probe_idx, cell_offsets = find_candidates(
        pivot_dists, cells.cell_distances(nearest_pivots, regions)
    )
    cell_ids = (regions[probe_idx] * cells.width + cell_offsets).astype(np.int32)
    return pa.ListArray.from_arrays(
        rows[probe_idx].searchsorted(np.arange(len(vectors) + 1)), cell_ids
    )


def _find_pairs_in_tile(
    radius: float, residents: pa.Table, visitors: pa.Table
) -> Iterator[pa.RecordBatch]:
    left_ids = visitors["id"].to_numpy()
    right_ids = residents["id"].to_numpy()
    left = to_matrix(visitors["vec"])
    right = to_matrix(residents["vec"])
    thresholds = radius**2 * (1 + _TOLERANCE) + 2 * _TOLERANCE * squared_lengths(right)

    # Use small batches, because every pair in the tile matches when the vectors are identical.
    for batch in row_slices(len(left) if len(right) else 0, len(right)):
        is_candidate = (squared_distances(left[batch], right) <= thresholds) & (
            left_ids[batch, None] < right_ids
        )
        left_idx, right_idx = is_candidate.nonzero()
        distance = np.linalg.norm(left[batch][left_idx] - right[right_idx], axis=1)
        pairs = pa.record_batch(
            [left_ids[batch][left_idx], right_ids[right_idx], distance],
            schema=_PAIR_SCHEMA,
        )
        yield pairs.filter(distance < radius)

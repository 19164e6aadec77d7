"""Connected components by union-find on partitions of bounded size."""

from __future__ import annotations

import math
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql.functions import coalesce, greatest, least, min_by

from matinee.llm.words import hash_with_tags
from matinee.operators.skew import join_dimension
from matinee.workspace import materialize, release

LINKS_PER_TASK = "spark.matinee.linksPerTask"


def connected_components(edges: DataFrame, level: int = 0) -> DataFrame:
    """Label each ``node`` of the materialized ``edges`` (``a``, ``b``) with a representative node as ``component``.

    Each task runs union-find on a range partition of ``spark.matinee.linksPerTask`` edges, even if they all belong
    to one node. Nodes with the same root are contracted, and the smaller graph is processed recursively until it
    fits in one partition. Roots are chosen at random on each level, so the recursion depth is logarithmic in the
    size of the largest component.
    """
    edges_per_task = int(edges.sparkSession.conf.get(LINKS_PER_TASK, "500000"))
    num_tasks = math.ceil(edges.count() / edges_per_task)
    if num_tasks <= 1:
        return materialize(
            _union_find_per_partition(edges.coalesce(1), level).drop("draw")
        )

    symmetric_edges = edges.select("a", "b").union(edges.select("b", "a"))
    local_components = _union_find_per_partition(
        symmetric_edges.repartitionByRange(2 * num_tasks, "a", "b"), level
    )
    roots = materialize(
        local_components.groupBy("node").agg(min_by("component", "draw").alias("root"))
    )
    with_roots = join_dimension(edges, roots.toDF("a", "root_a"), "a")
    with_roots = join_dimension(
        with_roots, roots.toDF("b", "root_b"), "b", keys_like=edges
    )
    root_edges = with_roots.select(
        least("root_a", "root_b").alias("a"), greatest("root_a", "root_b").alias("b")
    )
    contracted = materialize(root_edges.filter("a != b").distinct())
    root_components = connected_components(contracted, level + 1)
    labelled = join_dimension(roots, root_components.toDF("root", "component"), "root")
    components = materialize(
        labelled.select("node", coalesce("component", "root").alias("component"))
    )
    release(roots, contracted, root_components)
    return components


def with_component(df: DataFrame, components: DataFrame) -> DataFrame:
    """Add the ``component`` of each row's ``node``. An isolated node is its own component."""
    return df.join(components, "node", "left").withColumn(
        "component", coalesce("component", "node")
    )


def union_find(num_nodes: int, src: np.ndarray, dst: np.ndarray) -> np.ndarray:
    """Return the smallest node connected to each node in ``range(num_nodes)``, given the edges ``src``, ``dst``."""
    parents = np.arange(num_nodes)
    while (unmerged := parents[src] != parents[dst]).any():
        src = parents[src[unmerged]]
        dst = parents[dst[unmerged]]
        np.minimum.at(parents, np.maximum(src, dst), np.minimum(src, dst))
        while ((grandparents := parents[parents]) != parents).any():
            parents = grandparents
    return parents


def _union_find_per_partition(edges: DataFrame, level: int) -> DataFrame:
    def find_local_components(
        batches: Iterator[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        edge_arrays = [np.stack([batch["a"], batch["b"]]) for batch in batches]
        if not edge_arrays:
            return
        nodes = np.concatenate(edge_arrays, axis=1).ravel()
        hashes = hash_with_tags(nodes.view(np.uint64), np.array([level + 1])).view(
            np.int64
        )
        priorities, indices, local_ids = np.unique(
            hashes, return_index=True, return_inverse=True
        )
        roots = union_find(len(priorities), *local_ids.reshape(2, -1))
        yield pa.record_batch(
            {
                "node": nodes[indices],
                "component": nodes[indices[roots]],
                "draw": priorities[roots],
            }
        )

    return edges.mapInArrow(
        find_local_components, "node long, component long, draw long"
    )

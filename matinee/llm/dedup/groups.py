"""Group near duplicates using LSH banding, exact verification and connected components."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_intersect,
    coalesce,
    col,
    count,
    explode,
    first,
    lit,
    monotonically_increasing_id,
    size,
)

from matinee.llm.dedup.candidates import (
    pair_with_bucket_leaders,
    generate_candidate_pairs,
    find_unresolved_nodes,
)
from matinee.llm.dedup.components import connected_components, with_component
from matinee.llm.dedup.signatures import Similarity
from matinee.llm.documents import document_key, pack_rows
from matinee.llm.prefilter import bloom_prefilter
from matinee.operators.skew import join_dimension
from matinee.workspace import materialize, release


def group_near_duplicates(
    docs: DataFrame, similarity: Similarity = Similarity()
) -> DataFrame:
    """Group documents (``doc_id``, ``text``) into connected components of near duplicates.

    Returns one row per input row with ``doc_id``, ``n_shingles``, ``component_id`` (the smallest id in the group)
    and ``kept`` (whether that is the row's own id). Every match is verified on the full shingle sets.

    Null texts and texts without words never match. Duplicate rows get identical results, and rows that share only
    an id are each grouped by their own text. A row with a null id is matched like any other, but ``component_id``
    is null only if every id in the group is null. Other columns are ignored. Empty input produces empty output.
    """
    component_id = col("keeper.doc_id")
    return _with_canonical_keys(docs, similarity).select(
        "key.doc_id",
        "n_shingles",
        component_id.alias("component_id"),
        component_id.eqNullSafe(col("key.doc_id")).alias("kept"),
    )


def drop_near_duplicates(
    docs: DataFrame, similarity: Similarity = Similarity()
) -> DataFrame:
    """Keep exactly one row per ``group_near_duplicates`` group: the one with the smallest id, with all its columns."""
    grouped = _with_canonical_keys(docs, similarity)
    canonical_keys = grouped.filter("key = keeper").select("key").distinct()
    rows = pack_rows(docs, key=document_key()).dropDuplicates(["key"])
    return rows.join(canonical_keys, "key", "semi").select("row.*")


def _with_canonical_keys(docs: DataFrame, similarity: Similarity) -> DataFrame:
    """Return each row's ``key`` and ``n_shingles``, with the smallest key in its group as ``keeper``."""
    texts = docs.select(document_key().alias("key"), "text")
    sketches = materialize(
        texts.select("key", similarity.sketch("text").alias("sketch")).select(
            "key", "sketch.*"
        )
    )
    # Collapse texts with identical shingle sets into one node, so later steps never process exact duplicates.
    sets = materialize(
        sketches.filter("n_shingles > 0")
        .groupBy("digest")
        .agg(
            F.min("key").alias("key"),
            count("*").alias("copies"),
            first("buckets").alias("buckets"),
        )
        .withColumn("node", monotonically_increasing_id())
    )

    followers = pair_with_bucket_leaders(sets)
    candidate_nodes = followers.select(
        explode(array("node", "leader")).alias("node")
    ).distinct()
    candidate_keys = materialize(
        sets.select("node", "key").join(candidate_nodes, "node")
    )
    prefiltered = bloom_prefilter(texts, candidate_keys, "key")
    candidates = join_dimension(
        prefiltered, candidate_keys, "key", "inner", keys_like=sketches
    ).dropDuplicates(["key"])
    shingles = materialize(
        candidates.select("node", similarity.shingles("text").alias("shingles"))
    )
    components = _cluster_candidates(followers, shingles, similarity.percent)

    labelled = with_component(
        sets.drop("buckets"), components.withColumn("linked", lit(True))
    )
    duplicates = materialize(
        labelled.filter("linked OR copies > 1").select("digest", "key", "component")
    )
    canonical_keys = duplicates.groupBy("component").agg(F.min("key").alias("keeper"))
    lookup = materialize(
        join_dimension(duplicates.drop("key"), canonical_keys, "component").select(
            "digest", "keeper"
        )
    )
    release(sets, followers, candidate_keys, shingles, components, duplicates)
    return join_dimension(sketches.drop("buckets"), lookup, "digest").withColumn(
        "keeper", coalesce("keeper", "key")
    )


def _cluster_candidates(
    followers: DataFrame, shingles: DataFrame, threshold_pct: int
) -> DataFrame:
    """Return the components that an all-pairs comparison within each bucket would produce."""
    leader_pairs = materialize(
        followers.select(col("node").alias("a"), col("leader").alias("b")).distinct()
    )
    leader_edges = _verify_pairs(leader_pairs, shingles, threshold_pct)
    initial_components = connected_components(leader_edges)
    unresolved = find_unresolved_nodes(followers, initial_components)
    if unresolved.isEmpty():
        release(leader_pairs, leader_edges, unresolved)
        return initial_components

    unresolved_sets = materialize(shingles.join(unresolved, "node"))
    prefix_pairs = generate_candidate_pairs(unresolved_sets, threshold_pct)
    prefix_edges = _verify_pairs(
        prefix_pairs, unresolved_sets.drop("component"), threshold_pct
    )
    components = connected_components(leader_edges.union(prefix_edges))
    release(
        leader_pairs,
        leader_edges,
        initial_components,
        unresolved,
        unresolved_sets,
        prefix_pairs,
        prefix_edges,
    )
    return components


def _verify_pairs(
    pairs: DataFrame, shingles: DataFrame, threshold_pct: int
) -> DataFrame:
    """Return the node pairs ``a``, ``b`` whose exact Jaccard similarity is at least ``threshold_pct`` percent."""
    joined = join_dimension(pairs, shingles.toDF("a", "of_a"), "a", "inner")
    joined = join_dimension(
        joined, shingles.toDF("b", "of_b"), "b", "inner", keys_like=pairs
    )
    overlap = size(array_intersect("of_a", "of_b")).cast("long")
    total_size = size("of_a").cast("long") + size("of_b")
    return materialize(
        joined.filter(
            (100 + threshold_pct) * overlap >= threshold_pct * total_size
        ).select("a", "b")
    )

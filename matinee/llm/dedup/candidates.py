"""Generate candidate pairs from LSH buckets without enumerating every pair in a bucket.

Each member is first compared with its bucket's leader. If the other members still span multiple components,
prefix filtering (Xiao et al., 2008) finds every cross-component pair that could reach the similarity threshold.
Neither step caps the number of candidates.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count, desc, explode, row_number, size, struct

from matinee.functions.numbers import integer_divide
from matinee.llm.dedup.components import with_component
from matinee.operators.skew import join_dimension
from matinee.workspace import materialize, release


def pair_with_bucket_leaders(sets: DataFrame) -> DataFrame:
    """Pair the ``leader`` of each multi-member ``bucket`` with every other ``node`` in that bucket.

    The leader is the member whose shared buckets have the largest total size. Among edited copies this is the one
    closest to the original, which most of the others match.
    """
    members = sets.select("node", explode("buckets").alias("bucket"))
    bucket_sizes = materialize(members.groupBy("bucket").count().filter("count > 1"))
    score = F.sum("count").over(Window.partitionBy("node")).alias("company")
    scored = materialize(
        join_dimension(members, bucket_sizes, "bucket", "inner").select(
            "bucket", "node", score
        )
    )
    leaders = scored.groupBy("bucket").agg(
        F.max(struct("company", "node"))["node"].alias("leader")
    )
    followers = materialize(
        join_dimension(scored.drop("company"), leaders, "bucket", "inner").filter(
            "node != leader"
        )
    )
    release(bucket_sizes, scored)
    return followers


def find_unresolved_nodes(followers: DataFrame, components: DataFrame) -> DataFrame:
    """Return each ``node``, with its ``component``, that shares a bucket with a follower from another component."""
    labelled = with_component(followers.select("bucket", "node"), components)
    mixed = (
        labelled.groupBy("bucket")
        .agg((F.min("component") != F.max("component")).alias("mixed"))
        .filter("mixed")
    )
    unresolved = join_dimension(labelled, mixed, "bucket", "semi", keys_like=followers)
    return materialize(unresolved.select("node", "component").distinct())


def generate_candidate_pairs(sets: DataFrame, threshold_pct: int) -> DataFrame:
    """Return cross-component node pairs ``a``, ``b``, including all whose similarity reaches ``threshold_pct``.

    Shingles are ordered globally, rarest first. The overlap of two sets is bounded by their suffix lengths from the
    first common shingle. This gives each shingle in a set a ``reach``: the size of the largest set that could have
    it as the first common shingle and still meet the threshold. Passages common to many texts sort last, so their
    shingles are pruned.
    """
    postings = sets.select(
        "node", "component", size("shingles").alias("size"), "shingles"
    )
    postings = postings.select(
        "node", "component", "size", explode("shingles").alias("shingle")
    )
    shingle_stats = postings.groupBy("shingle").agg(
        count("*").alias("holders"),
        (F.min("component") != F.max("component")).alias("crosses"),
    )
    cross_component_shingles = materialize(
        shingle_stats.filter("crosses").drop("crosses")
    )
    suffix_length = (
        row_number()
        .over(Window.partitionBy("node").orderBy(desc("holders"), "shingle"))
        .cast("long")
    )
    prefixes = materialize(
        join_dimension(postings, cross_component_shingles, "shingle", "inner")
        .withColumn(
            "reach",
            integer_divide((100 + threshold_pct) * suffix_length, threshold_pct)
            - col("size"),
        )
        .filter(100 * col("reach") >= threshold_pct * col("size").cast("long"))
        .drop("holders")
    )

    # Each set probes only sets no larger than itself. These are first grouped by component and size, so that the
    # set's own component and out-of-range sizes can be pruned a whole group at a time.
    prefix_index = prefixes.filter("reach >= size").select(
        "shingle",
        *[
            col(name).alias(f"their_{name}")
            for name in ("node", "component", "size", "reach")
        ],
    )
    group_keys = ["shingle", "their_component", "their_size"]
    groups = prefix_index.groupBy(*group_keys).agg(
        F.max("their_reach").alias("best_reach")
    )
    candidate_groups = join_dimension(prefixes, groups, "shingle", "inner").filter(
        "component != their_component AND their_size <= reach AND size <= best_reach"
        " AND (their_size < size OR their_size = size AND their_component < component)"
    )
    matches = join_dimension(
        prefix_index, candidate_groups, group_keys, "inner"
    ).filter("size <= their_reach")
    pairs = materialize(
        matches.select(col("their_node").alias("a"), col("node").alias("b")).distinct()
    )
    release(cross_component_shingles, prefixes)
    return pairs

"""Test near-duplicate grouping against a brute-force all-pairs comparison."""

import itertools
import random

import numpy as np
import pyarrow as pa
import pytest

from matinee.llm import jobs, jobs_sql
from matinee.llm.dedup import Similarity, drop_near_duplicates, group_near_duplicates
from matinee.llm.dedup.candidates import generate_candidate_pairs
from matinee.llm.dedup.components import LINKS_PER_TASK, connected_components
from matinee.llm.dedup.signatures import shingle_sets, superminhash
from matinee.llm.ragged import lengths_to_offsets
from matinee.llm.words import hash_with_tags
from tests.llm.corpus import EDGE_CASE_TEXTS, make_documents_df, prose, generate_words
from tests.support import assert_same_rows, rows_of, run_sql, settings


def shingles(text):
    tokens = (text or "").encode().lower().split()
    return (
        {tuple(tokens[start : start + 5]) for start in range(max(len(tokens) - 4, 1))}
        if tokens
        else set()
    )


def is_near_duplicate(left, right):
    return bool(left) and 100 * len(left & right) >= 75 * len(left | right)


def find_connected_components(num_nodes, edges):
    """Return each node's connected component as a set, in a list indexed by node id."""
    components = [{node} for node in range(num_nodes)]
    for a, b in edges:
        if components[a] is not components[b]:
            merged = components[a] | components[b]
            for member in merged:
                components[member] = merged
    return components


def apply_random_edits(words, num_edits, seed):
    rng, edited = random.Random(seed), list(words)
    for _ in range(num_edits):
        pos = rng.randrange(len(edited))
        edited[pos : pos + rng.randrange(3)] = generate_words(
            rng.randrange(3), rng.random()
        )
    return " ".join(edited)


def compute_reference_superminhash(hashes, num_slots):
    """Compute a SuperMinHash signature one element at a time, without early stopping."""
    signature = [np.iinfo(np.int64).max] * num_slots
    for value in hashes:
        permutation = list(range(num_slots))
        for rank, bits in enumerate(
            hash_with_tags(np.full(num_slots, value), np.arange(num_slots) + 1).tolist()
        ):
            swap_index = rank + ((bits >> 32) * (num_slots - rank) >> 32)
            permutation[rank], permutation[swap_index] = (
                permutation[swap_index],
                permutation[rank],
            )
            signature[permutation[rank]] = min(
                signature[permutation[rank]], (rank << 32) + bits % 2**32
            )
    return signature


def test_early_stopping_leaves_signatures_unchanged():
    offsets = lengths_to_offsets(np.array([0, 1, 2, 7, 0, 40, 500]))
    hashes = np.random.default_rng(0).integers(0, 2**63, offsets[-1]).astype(np.uint64)
    expected = [
        compute_reference_superminhash(hashes[start:end], 32)
        for start, end in itertools.pairwise(offsets)
    ]
    assert superminhash(hashes, offsets, 32).tolist() == expected


def test_jaccard_estimates_are_unbiased_with_lower_variance_than_minhash():
    hashes = np.random.default_rng(0).integers(0, 2**63, (2000, 60)).astype(np.uint64)
    offsets = lengths_to_offsets(np.full(len(hashes), 45))
    matches = superminhash(hashes[:, :45].ravel(), offsets, 128) == superminhash(
        hashes[:, 15:].ravel(), offsets, 128
    )
    assert matches.mean() == pytest.approx(0.5, abs=0.003)
    assert matches.mean(axis=1).var() < 0.6 * 0.5 * 0.5 / 128


def test_shingle_set_sizes_for_edge_cases():
    texts = [text or "" for text in EDGE_CASE_TEXTS] + [
        "a A a a a a a",
        "É é É é É é",
        prose(3000, 0),
        "",
    ]
    _, offsets = shingle_sets(pa.array(["skipped", *texts])[1:], 5)
    assert np.diff(offsets).tolist() == [len(shingles(text)) for text in texts]


@pytest.mark.usefixtures("as_if_large")
def test_groups_match_all_pairs_comparison(spark):
    chain = generate_words(400, 1)
    boilerplate = " ".join(generate_words(60, 2))
    borderline = generate_words(44, 3)
    texts = [
        *(
            apply_random_edits(generate_words(80, 0), seed % 6, seed)
            for seed in range(120)
        ),
        *(" ".join(chain[start : start + 100]) for start in range(0, 300, 12)),
        *(f"{boilerplate} {prose(5 + seed % 25, seed)}" for seed in range(100, 160)),
        *(" ".join(part) for part in (borderline, borderline[:34], borderline[11:])),
        *["Copy of A short text"] * 100,
        *[
            "copy of a SHORT\ttext",
            prose(200_000, 4),
            prose(190_000, 4),
            *EDGE_CASE_TEXTS,
            *EDGE_CASE_TEXTS,
        ],
    ]
    ids = random.Random(0).sample(range(-(2**40), 2**40), len(texts))
    sets = [{hash(shingle) for shingle in shingles(text)} for text in texts]
    pairs = itertools.combinations(range(len(texts)), 2)
    edges = [
        (a, b)
        for a, b in pairs
        if abs(len(sets[a]) - len(sets[b])) < 50_000
        and is_near_duplicate(sets[a], sets[b])
    ]
    min_ids = [
        min(ids[member] for member in group)
        for group in find_connected_components(len(texts), edges)
    ]
    expected = sorted(
        (doc_id, len(hashes), min_id, doc_id == min_id)
        for doc_id, hashes, min_id in zip(ids, sets, min_ids)
    )
    assert (
        rows_of(
            group_near_duplicates(
                make_documents_df(spark, zip(ids, texts)).repartition(5)
            )
        )
        == expected
    )


def test_prefix_filter_has_no_false_negatives_and_ignores_boilerplate(spark):
    rng = random.Random(0)
    sets = [set(rng.sample(range(24), rng.randrange(12, 22))) for _ in range(60)]
    sets += [{*range(100, 150), *range(1000 * i, 1000 * i + 20)} for i in range(1, 200)]
    rows = [(node, node // 3, list(hashes)) for node, hashes in enumerate(sets)]
    pairs_df = generate_candidate_pairs(
        spark.createDataFrame(rows, "node long, component long, shingles array<long>"),
        75,
    )
    candidates = {tuple(sorted(pair)) for pair in pairs_df.collect()}
    cross_component = [
        (a, b) for a, b in itertools.combinations(range(60), 2) if a // 3 != b // 3
    ]
    assert (
        {(a, b) for a, b in cross_component if is_near_duplicate(sets[a], sets[b])}
        <= candidates
        <= set(cross_component)
    )


def test_connected_components_across_multiple_tasks(spark):
    edges = [(node, node + 1) for node in range(150)] + [
        (200, node) for node in range(201, 500)
    ]
    edges += [(node, node + 1) for node in range(500, 600, 2)]
    with settings(spark, {LINKS_PER_TASK: "40"}):
        components = connected_components(
            spark.createDataFrame(edges, "a long, b long")
        ).collect()
    expected_components = find_connected_components(600, edges)
    assert len(components) == 551
    assert len({row.component for row in components}) == 52
    assert all(row.component in expected_components[row.node] for row in components)


def test_handles_null_and_duplicate_ids(spark):
    first, second, third = (prose(40, seed) for seed in range(3))
    rows = [
        (5, first),
        (5, first),
        (None, first),
        (3, second),
        (5, second),
        (None, third),
        (8, None),
        (9, ""),
    ]
    docs_df = make_documents_df(spark, rows)
    assert rows_of(group_near_duplicates(docs_df)) == [
        (None, 36, None, True),
        (None, 36, 5, False),
        (3, 36, 3, True),
        (5, 36, 3, False),
        (5, 36, 5, True),
        (5, 36, 5, True),
        (8, 0, 8, True),
        (9, 0, 9, True),
    ]
    assert_same_rows(
        drop_near_duplicates(docs_df),
        make_documents_df(spark, [rows[0], rows[3], *rows[5:]]),
    )


def test_rejects_invalid_similarity_threshold():
    with pytest.raises(ValueError, match="percent"):
        Similarity(percent=0)


def test_job_matches_sql(spark, medium_tables):
    expected = run_sql(medium_tables, jobs_sql.NEAR_DUPLICATE_GROUPS)
    assert_same_rows(jobs.near_duplicate_groups(spark, medium_tables), expected)

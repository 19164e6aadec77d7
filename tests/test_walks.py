"""Tests that random walks follow graph edges with the expected transition probabilities."""

import itertools
from collections import Counter

import pytest
from matinee.plans import graph, graph_sql
from tests.support import rows_of, run_sql


def get_transition_counts(folder):
    return {
        (row["src"], row["dst"]): row["n"]
        for row in run_sql(folder, graph_sql.TRANSITION_MATRIX).to_pylist()
    }


def compute_out_counts(edges):
    counts = Counter()
    for (src, _), n in edges.items():
        counts[src] += n
    return counts


def assert_near_expectation(observed, trials, probability):
    assert (
        abs(observed - trials * probability)
        <= 5 * (trials * probability * (1 - probability)) ** 0.5 + 3
    )


def assert_walks_match_transitions(edges, walks, walk_length):
    out_counts = compute_out_counts(edges)
    assert all(
        len(walk) == walk_length
        or (len(walk) < walk_length and walk[-1] not in out_counts)
        for walk in walks
    )
    step_counts = Counter(step for walk in walks for step in itertools.pairwise(walk))
    assert set(step_counts) <= set(edges)
    observed_out_counts = compute_out_counts(step_counts)
    for (src, dst), n in edges.items():
        assert_near_expectation(
            step_counts[src, dst], observed_out_counts[src], n / out_counts[src]
        )


@pytest.mark.parametrize(
    ("tables", "large"), [("small_tables", False), ("awkward_tables", True)]
)
def test_sampled_walks_match_start_and_transition_probabilities(
    spark, request, tables, large
):
    folder = request.getfixturevalue(tables)
    if large:
        request.getfixturevalue("as_if_large")
    edges = get_transition_counts(folder)
    walks = dict(rows_of(graph.random_walks(spark, folder)))
    assert list(walks) == list(range(20_000))
    assert_walks_match_transitions(edges, walks.values(), 10)
    start_counts = Counter(walk[0] for walk in walks.values())
    out_counts = compute_out_counts(edges)
    for movie_id, count in out_counts.items():
        assert_near_expectation(
            start_counts[movie_id], len(walks), count / out_counts.total()
        )


@pytest.mark.usefixtures("as_if_large")
def test_per_movie_walks_start_from_every_movie_with_outgoing_edges(
    spark, awkward_tables
):
    edges = get_transition_counts(awkward_tables)
    rows = rows_of(
        graph.random_walks_per_movie(
            spark, awkward_tables, walks_per_movie=300, walk_length=13
        )
    )
    assert [row[:2] for row in rows] == list(
        itertools.product(sorted(compute_out_counts(edges)), range(1, 301))
    )
    assert all(walk[0] == start for start, _, walk in rows)
    assert_walks_match_transitions(edges, [walk for *_, walk in rows], 13)


def test_walks_depend_on_seed_but_not_on_partitioning(spark, request, awkward_tables):
    def generate_walks(seed):
        return rows_of(
            graph.random_walks(
                spark, awkward_tables, walk_count=200, walk_length=4, seed=seed
            )
        )

    baseline = generate_walks(1)
    assert generate_walks(2) != baseline
    request.getfixturevalue("as_if_large")
    assert generate_walks(1) == baseline


@pytest.mark.parametrize("job", [graph.random_walks, graph.random_walks_per_movie])
def test_empty_graph_produces_no_walks(spark, empty_tables, job):
    assert job(spark, empty_tables).count() == 0

"""Brute-force DuckDB reference queries for the exact vector search jobs."""

from matinee.plans.search import EXAMPLE_QUERY, PROBE_MOVIES

SIMILAR_TO_PROBES = f"""
WITH vectors AS (
    SELECT movie_id, emb::DOUBLE[] AS v, sqrt(list_dot_product(v, v)) AS size FROM movie_vectors WHERE size > 0
),
compared AS (
    SELECT probe.movie_id AS probe_id, other.movie_id,
           list_dot_product(probe.v, other.v) / (probe.size * other.size) AS cosine
    FROM vectors AS probe JOIN vectors AS other ON probe.movie_id <> other.movie_id
    WHERE probe.movie_id IN {PROBE_MOVIES}
)
SELECT probe_id, (row_number() OVER (PARTITION BY probe_id ORDER BY cosine DESC, movie_id))::INTEGER AS place,
       movie_id, cosine
FROM compared QUALIFY place <= 20
"""

NEAREST_MOVIES = f"""
SELECT (row_number() OVER (ORDER BY distance, movie_id))::INTEGER AS place, *
FROM (
    SELECT movie_id, list_distance(emb::DOUBLE[], {list(EXAMPLE_QUERY)}::DOUBLE[]) AS distance FROM movie_vectors
)
QUALIFY place <= 5
"""

CLOSE_MOVIE_PAIRS = """
SELECT a.movie_id AS movie_a, b.movie_id AS movie_b, list_distance(a.emb::DOUBLE[], b.emb::DOUBLE[]) AS distance
FROM movie_vectors AS a JOIN movie_vectors AS b
  ON b.emb[1]::DOUBLE BETWEEN a.emb[1]::DOUBLE - 0.1 AND a.emb[1]::DOUBLE + 0.1
WHERE a.movie_id < b.movie_id AND distance < 0.1
"""

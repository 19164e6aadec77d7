"""DuckDB reference queries for the sequence and graph jobs."""

from matinee.plans.shared_sql import EDGES

LIKED_SEQUENCES = f"""
WITH {EDGES}
SELECT user_id, list(movie_id ORDER BY ts, movie_id) AS movie_ids,
       string_agg(movie_id, ' ' ORDER BY ts, movie_id) AS sequence_text
FROM likes GROUP BY user_id
"""

LIKED_SEQUENCE_CHUNKS = f"""
WITH {EDGES}
SELECT user_id, place // 100 AS piece_no, list(movie_id ORDER BY place) AS movie_ids
FROM (SELECT *, row_number() OVER (PARTITION BY user_id ORDER BY ts, movie_id) - 1 AS place FROM likes)
GROUP BY user_id, piece_no
"""

TRANSITION_MATRIX = f"""
WITH {EDGES}
SELECT *, n / out_count AS probability,
       (sum(n) OVER so_far - n) / out_count AS lo, sum(n) OVER so_far / out_count AS hi
FROM edges WINDOW so_far AS (PARTITION BY src ORDER BY dst)
"""

WALK_START_DISTRIBUTION = f"""
WITH {EDGES}
SELECT *, out_count / sum(out_count) OVER () AS share,
       (sum(out_count) OVER so_far - out_count) / sum(out_count) OVER () AS lo,
       sum(out_count) OVER so_far / sum(out_count) OVER () AS hi
FROM (SELECT DISTINCT src AS movie_id, out_count FROM edges) WINDOW so_far AS (ORDER BY movie_id)
"""

WALK_VISIT_EXPECTATION = f"""
WITH RECURSIVE {EDGES},
chances AS (
    SELECT 1 AS step, src AS movie_id, sum(n) / (SELECT sum(n) FROM edges) AS p FROM edges GROUP BY src
    UNION ALL
    SELECT step + 1, dst, sum(p * n / out_count) FROM chances JOIN edges ON movie_id = src
    WHERE step < 10 GROUP BY step, dst
)
SELECT movie_id, coalesce(sum(p) FILTER (step = 10), 0) AS last_step_probability,
       20000 * sum(p) AS expected_visits
FROM chances GROUP BY movie_id
"""

NEXT_MOVIE_CANDIDATES = f"""
WITH {EDGES},
candidates AS (
    SELECT user_id, src AS last_movie_id, dst AS movie_id, n, n / out_count AS probability
    FROM (SELECT user_id, last(movie_id ORDER BY ts, movie_id) AS src FROM likes GROUP BY user_id)
    JOIN edges USING (src)
)
SELECT user_id, (row_number() OVER (PARTITION BY user_id ORDER BY n DESC, movie_id))::INTEGER AS place,
       last_movie_id, movie_id, probability
FROM candidates ANTI JOIN ratings USING (user_id, movie_id) QUALIFY place <= 10
"""

"""DuckDB reference queries for the exact time split."""

_SPLIT = """
boundary AS (
    SELECT ts FROM ratings WHERE ts IS NOT NULL
    QUALIFY 5 * count(*) OVER (ORDER BY ts) >= 4 * count(*) OVER ()
),
split AS (
    SELECT *, CASE WHEN ts <= (SELECT min(ts) FROM boundary) THEN 'train' ELSE 'test' END AS subset
    FROM ratings WHERE ts IS NOT NULL
)"""

TIME_SPLIT_EXACT = f"WITH {_SPLIT} SELECT * FROM split"

TIME_SPLIT_REPORT = f"""
WITH {_SPLIT}
SELECT subset, count(*) AS row_count, count(DISTINCT user_id) AS user_count,
       count(DISTINCT movie_id) AS movie_count, min(ts) AS first_ts, max(ts) AS last_ts,
       count(*) FILTER (rating > 3) / count(*) AS like_rate,
       count(*) FILTER (user_id NOT IN (SELECT user_id FROM split WHERE subset = 'train')) AS new_user_rows,
       count(*) FILTER (movie_id NOT IN (SELECT movie_id FROM split WHERE subset = 'train')) AS new_movie_rows
FROM split GROUP BY subset
"""

"""DuckDB reference queries for the exploration jobs."""

from matinee.plans.shared_sql import CATALOG, VOCABULARY

MOVIE_OVERVIEW = f"""
WITH {VOCABULARY},
counts AS (
    SELECT movie_id, count(*) AS n, count(*) FILTER (rating >= 3.5) AS liked FROM ratings GROUP BY movie_id
),
overview AS (
    SELECT movie_id, coalesce(n, 0) AS rating_count, coalesce(liked, 0) AS liked_count,
           len(string_split(genres, '|'))::INTEGER AS genres_count,
           (SELECT count(*) FROM ratings) AS total_ratings, (SELECT count(*) FROM vocabulary) AS total_genres
    FROM counts FULL JOIN movies USING (movie_id)
)
SELECT movie_id, rating_count, liked_count,
       (rating_count * 10000000 // nullif(total_ratings, 0) + 5) // 10 / 1000000 AS percentage,
       genres_count, total_ratings, total_genres
FROM overview
"""

INPUT_QUALITY_REPORT = """
SELECT 'ratings' AS table_name, 'rows' AS measure, count(*) AS n FROM ratings
UNION ALL SELECT 'ratings', 'null_rating', count(*) FROM ratings WHERE rating IS NULL
UNION ALL SELECT 'ratings', 'null_ts', count(*) FROM ratings WHERE ts IS NULL
UNION ALL SELECT 'ratings', 'off_scale', count(*) FROM ratings
          WHERE rating NOT IN (0.5, 1, 1.5, 2, 2.5, 3, 3.5, 4, 4.5, 5)
UNION ALL SELECT 'ratings', 'repeated_rows', count(*) - count(DISTINCT (user_id, movie_id, rating, ts))
          FROM ratings
UNION ALL SELECT 'ratings', 'repeated_pairs', count(*) - count(DISTINCT (user_id, movie_id)) FROM ratings
UNION ALL SELECT 'ratings', 'unknown_movie', count(*) FROM ratings ANTI JOIN movies USING (movie_id)
UNION ALL SELECT 'movies', 'rows', count(*) FROM movies
UNION ALL SELECT 'movies', 'null_title', count(*) FROM movies WHERE title IS NULL
UNION ALL SELECT 'movies', 'null_genres', count(*) FROM movies WHERE genres IS NULL
UNION ALL SELECT 'movies', 'unrated', count(*) FROM movies ANTI JOIN ratings USING (movie_id)
UNION ALL SELECT 'movies', 'unlinked', count(*) FROM movies ANTI JOIN links USING (movie_id)
UNION ALL SELECT 'links', 'rows', count(*) FROM links
UNION ALL SELECT 'links', 'null_tmdb_id', count(*) FROM links WHERE tmdb_id IS NULL
UNION ALL SELECT 'links', 'unknown_movie', count(*) FROM links ANTI JOIN movies USING (movie_id)
"""

LOWEST_POSITIVE_RATINGS = """
SELECT (row_number() OVER (ORDER BY rating, user_id, movie_id, ts NULLS FIRST))::INTEGER AS place, *
FROM ratings WHERE rating >= 3.5 QUALIFY place <= 10
"""

MOVIE_GENRE_ROWS = """
SELECT movie_id, (generate_subscripts(pieces, 1) - 1)::INTEGER AS pos, unnest(pieces) AS genre
FROM (SELECT movie_id, string_split(genres, '|') AS pieces FROM movies)
"""

MOVIE_RATING_STATS = """
SELECT movie_id, count(*) AS rating_count, avg(rating) AS avg_rating, median(rating) AS median_rating,
       var_samp(rating) AS rating_var, stddev_samp(rating) AS rating_stddev
FROM ratings GROUP BY movie_id
"""

MOVIE_STATS_TEXT = """
WITH sums AS (
    SELECT movie_id, count(*) AS n, sum((rating * 1000000)::HUGEINT) AS millionths,
           nullif(count(rating), 0) * 10000 AS divisor
    FROM ratings GROUP BY movie_id
),
means AS (
    SELECT *, millionths // divisor AS whole, 2 * (millionths % divisor) AS rest,
           (whole + (rest > divisor OR (rest = divisor AND whole % 2 = 1))::INTEGER)::BIGINT AS hundredths
    FROM sums
)
SELECT movie_id, format('{:,}', n) AS count_text,
       format('{:,}.{:02d}', hundredths // 100, hundredths % 100) AS avg_text
FROM means
"""

USER_PROFILES = f"""
WITH {CATALOG}
SELECT user_id, count(*) AS rating_count, count(*) / (SELECT count(*) FROM ratings) AS share,
       avg(rating) AS avg_rating, median(rating) AS median_rating, var_samp(rating) AS rating_var,
       avg(coalesce(release_year, 1990)) AS avg_release_year,
       count(DISTINCT coalesce(release_year, 1990)) AS release_year_count
FROM ratings LEFT JOIN catalog USING (movie_id) GROUP BY user_id
"""

GENRE_DECADE_SUMMARY = f"""
WITH {CATALOG},
segments AS (
    SELECT movie_id, unnest(list_distinct(pieces)) AS genre, release_year // 10 * 10 AS decade FROM catalog
)
SELECT genre, decade, count(*) AS rating_count, count(DISTINCT user_id) AS user_count,
       count(DISTINCT movie_id) AS movie_count, avg(rating) AS avg_rating,
       count(*) FILTER (rating > 3) / count(*) AS like_rate
FROM ratings JOIN segments USING (movie_id) GROUP BY genre, decade
"""

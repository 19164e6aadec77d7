"""DuckDB reference queries for the encoding jobs."""

from matinee.functions.catalog import STANDARD_GENRES
from matinee.plans.shared_sql import VOCABULARY

_MULTI_HOT = f"""{VOCABULARY},
encoded AS (
    SELECT movie_id,
           list(frequency_index ORDER BY frequency_index) FILTER (is_listed = 1) AS genre_indices,
           list(is_listed ORDER BY frequency_index) AS by_frequency,
           list(is_listed ORDER BY sorted_index) AS by_name
    FROM (
        SELECT *, list_contains(string_split(genres, '|'), genre)::INTEGER AS is_listed
        FROM movies, vocabulary WHERE genres IS NOT NULL
    )
    GROUP BY movie_id
)"""

_GENRE_COUNTS = ", ".join(
    f"count(*) FILTER (genre = '{genre}') AS genres_{genre.lower().replace('-', '_')}"
    for genre in sorted(STANDARD_GENRES)
)

# Expected output of the encoding job, excluding ``count_bucket`` because its boundaries are approximate.
MOVIE_ENCODINGS = f"""
WITH {_MULTI_HOT},
known AS (
    SELECT movie_id, max(movie_id) OVER () + 1 AS id_size, movie_id AS id_index,
           (SELECT count(*) FROM vocabulary)::INTEGER AS genre_size, genre_indices
    FROM movies LEFT JOIN encoded USING (movie_id)
),
rated AS (
    SELECT movie_id, count(*) AS rating_count, avg(rating) AS avg_rating, var_samp(rating) AS rating_var,
           min(avg(rating)) OVER () AS low, max(avg(rating)) OVER () AS high
    FROM ratings GROUP BY movie_id
)
SELECT * EXCLUDE (low, high),
       CASE WHEN low < high THEN (avg_rating - low) / (high - low)
            WHEN avg_rating IS NOT NULL THEN 0.5 END AS scaled_avg_rating
FROM known FULL JOIN rated USING (movie_id)
"""

GENRE_PIVOT = f"""
SELECT movie_id, {_GENRE_COUNTS}, count(*) FILTER (genre NOT IN {STANDARD_GENRES}) AS genres_other
FROM (SELECT movie_id, unnest(string_split(genres, '|')) AS genre FROM movies) GROUP BY movie_id
"""

GENRE_VOCABULARY = f"WITH {VOCABULARY} SELECT * FROM vocabulary"

INDEXED_SAMPLE_GENRES = f"""
WITH {VOCABULARY}
SELECT sample_id, movie_genre1 AS genre, frequency_index AS genre_index, frequency_index IS NULL AS invalid
FROM test_samples LEFT JOIN vocabulary ON movie_genre1 = vocabulary.genre
"""

GENRE_MULTI_HOT_INDEXED = f"WITH {_MULTI_HOT} SELECT movie_id, genre_indices, by_frequency AS multi_hot FROM encoded"

GENRE_MULTI_HOT_SORTED = f"""
WITH {_MULTI_HOT} SELECT movie_id, title, by_name AS multi_hot FROM movies LEFT JOIN encoded USING (movie_id)
"""

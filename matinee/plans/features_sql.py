"""DuckDB reference queries for the feature jobs."""

from matinee.plans.shared_sql import (
    CATALOG,
    TRIM_WHITESPACE_PATTERN,
    VOCABULARY,
    build_slot_columns_sql,
)

_FEATURES = f"""{CATALOG},
rated AS MATERIALIZED (
    SELECT ratings.*, pieces, coalesce(release_year, 1990) AS release_year,
           count(*) OVER movie AS movie_rating_count,
           count(*) OVER movie / count(*) OVER () AS percentage,
           avg(rating) OVER movie AS movie_avg_rating,
           stddev_samp(rating) OVER movie AS movie_rating_stddev,
           row_number() OVER (
               PARTITION BY user_id ORDER BY ts NULLS FIRST, movie_id, rating NULLS FIRST
           ) AS row_no
    FROM ratings LEFT JOIN catalog USING (movie_id)
    WINDOW movie AS (PARTITION BY movie_id)
)"""

_RANKED_GENRES = """[
    entry.genre FOR entry IN list_sort([
        {'rarity': -len([other FOR other IN liked_genres IF other = genre]),
         'first': list_position(liked_genres, genre),
         'genre': genre}
        FOR genre IN list_distinct(liked_genres)
    ])
]"""

_HISTORY = f"""{_FEATURES},
framed AS (
    SELECT *,
           count(*) OVER previous AS user_rating_count,
           avg(rating) OVER previous AS user_avg_rating,
           stddev_samp(rating) OVER previous AS user_rating_stddev,
           (sum(release_year) OVER previous // count(*) OVER previous)::INTEGER AS user_avg_release_year,
           stddev_samp(release_year) OVER previous AS user_release_year_stddev,
           coalesce(list(movie_id) FILTER (rating > 3) OVER previous, []) AS liked_movies,
           flatten(list(pieces) FILTER (rating > 3) OVER previous) AS liked_genres
    FROM rated
    WINDOW previous AS (PARTITION BY user_id ORDER BY row_no ROWS BETWEEN 100 PRECEDING AND 1 PRECEDING)
),
history AS (
    SELECT *, {_RANKED_GENRES} AS favourites FROM framed WHERE user_rating_count >= 2
)"""

_RATING_COLUMNS = "user_id, movie_id, rating, ts"
_MOVIE_GENRE_COLUMNS = f"len(pieces)::INTEGER AS genres_cnt, {build_slot_columns_sql('pieces', 'movie_genre', 3)}"
_MOVIE_NUMERIC_COLUMNS = (
    "release_year, movie_rating_count, movie_avg_rating, movie_rating_stddev"
)
_USER_NUMERIC_COLUMNS = "user_rating_count, user_avg_rating, user_rating_stddev, user_avg_release_year, user_release_year_stddev"

# Output of the feature job, excluding ``subset``, which depends on random sampling.
FEATURE_ROWS = f"""
WITH {_HISTORY}
SELECT {_RATING_COLUMNS}, movie_rating_count AS movie_cnt, percentage, coalesce(rating > 3, false)::INTEGER AS label,
       {_MOVIE_GENRE_COLUMNS}, {_MOVIE_NUMERIC_COLUMNS}, {_USER_NUMERIC_COLUMNS},
       {build_slot_columns_sql("liked_movies", "user_rated_movie", 5)}, {build_slot_columns_sql("favourites", "user_genre", 5)}
FROM history
"""

LABELED_RATINGS = """
SELECT *, count(*) OVER (PARTITION BY movie_id) AS movie_cnt, movie_cnt / count(*) OVER () AS percentage,
       coalesce(rating > 3, false)::INTEGER AS label
FROM ratings
"""

RATINGS_WITH_USER_COUNT = (
    "SELECT *, count(*) OVER (PARTITION BY user_id) AS user_total FROM ratings"
)

MOVIE_CATALOG_FEATURES = f"""
WITH {CATALOG}
SELECT movie_id,
       CASE WHEN has_year THEN regexp_replace(left(name, length(name) - 6), {TRIM_WHITESPACE_PATTERN}, '', 'g')
            ELSE name END AS clean_title,
       release_year, {_MOVIE_GENRE_COLUMNS}, imdb_id, tmdb_id
FROM catalog LEFT JOIN links USING (movie_id)
"""

RATING_MOVIE_FEATURES = f"WITH {_FEATURES} SELECT {_RATING_COLUMNS}, {_MOVIE_GENRE_COLUMNS}, {_MOVIE_NUMERIC_COLUMNS} FROM rated"

RATING_MOVIE_FEATURES_MULTI_HOT = f"""
WITH {_FEATURES}, {VOCABULARY},
counted AS (
    SELECT movie_id, list(len([piece FOR piece IN pieces IF piece = genre])::INTEGER ORDER BY genre) AS genre_counts
    FROM catalog, vocabulary WHERE pieces IS NOT NULL GROUP BY movie_id
)
SELECT {_RATING_COLUMNS}, genre_counts, {_MOVIE_NUMERIC_COLUMNS} FROM rated LEFT JOIN counted USING (movie_id)
"""

MOVIE_STATISTICS_AS_OF = """
SELECT *, if(ts IS NULL, NULL, count(ts) OVER earlier) AS earlier_rating_count,
       avg(rating) FILTER (ts IS NOT NULL) OVER earlier AS earlier_avg_rating
FROM ratings
WINDOW earlier AS (PARTITION BY movie_id ORDER BY ts NULLS FIRST RANGE BETWEEN UNBOUNDED PRECEDING AND 1 PRECEDING)
"""

USER_HISTORY_STATS = (
    f"WITH {_HISTORY} SELECT {_RATING_COLUMNS}, {_USER_NUMERIC_COLUMNS} FROM history"
)

USER_HISTORY_LIKED_MOVIES = f"""
WITH {_HISTORY} SELECT {_RATING_COLUMNS}, liked_movies, {build_slot_columns_sql("liked_movies", "user_rated_movie", 5)} FROM history
"""

USER_HISTORY_RECENT_MOVIES = f"""
WITH {_HISTORY} SELECT {_RATING_COLUMNS}, {build_slot_columns_sql("list_reverse(liked_movies)", "user_rated_movie", 5)} FROM history
"""

USER_HISTORY_GENRES = f"WITH {_HISTORY} SELECT {_RATING_COLUMNS}, {build_slot_columns_sql('favourites', 'user_genre', 5)} FROM history"

USER_LATEST_FEATURES = f"""
WITH {_FEATURES},
latest AS (
    SELECT * FROM rated QUALIFY row_no > count(*) OVER (PARTITION BY user_id) - 100
),
users AS (
    SELECT user_id, max(ts) AS last_ts, count(*) AS user_rating_count,
           avg(rating) AS user_avg_rating, stddev_samp(rating) AS user_rating_stddev,
           list(movie_id ORDER BY row_no) FILTER (rating > 3) AS liked_movies,
           flatten(list(pieces ORDER BY row_no) FILTER (rating > 3)) AS liked_genres
    FROM latest GROUP BY user_id
)
SELECT * EXCLUDE (liked_movies, liked_genres, favourites),
       {build_slot_columns_sql("liked_movies", "user_rated_movie", 5)}, {build_slot_columns_sql("favourites", "user_genre", 5)}
FROM (SELECT *, {_RANKED_GENRES} AS favourites FROM users)
"""

"""DuckDB reference queries for the streaming jobs' output tables after all input is processed."""

WORD_COUNTS_PER_SECOND = """
SELECT batch_start, word, count(*) AS n
FROM (
    SELECT date_trunc('second', make_timestamp(epoch_us(received_at))) AS batch_start,
           unnest(string_split(line, ' ')) AS word
    FROM stream_lines
)
GROUP BY batch_start, word
"""

STREAM_WORD_COUNTS = """
SELECT word, count(*) AS n FROM (SELECT unnest(string_split(line, ' ')) AS word FROM stream_lines) GROUP BY word
"""

DOCUMENT_WORD_COUNTS = """
SELECT word, count(*) AS n FROM (SELECT unnest(string_split(text, ' ')) AS word FROM documents) GROUP BY word
"""

DAILY_RATING_COUNTS = """
SELECT ts - (ts % 86400 + 86400) % 86400 AS day_start, count(*) AS rating_count,
       count(*) FILTER (rating > 3) AS liked_count, avg(rating) AS avg_rating
FROM ratings WHERE ts IS NOT NULL GROUP BY day_start
"""

MOVIE_STATISTICS = """
SELECT movie_id, count(*) AS movie_rating_count, avg(rating) AS movie_avg_rating,
       stddev_samp(rating) AS movie_rating_stddev
FROM ratings GROUP BY movie_id
"""

RECENT_LIKES = """
SELECT user_id, count(*) AS liked_count, max(ts) AS last_ts,
       list(movie_id ORDER BY ts DESC, movie_id DESC)[1:5] AS recent_movies
FROM ratings WHERE rating > 3 AND ts IS NOT NULL GROUP BY user_id
"""

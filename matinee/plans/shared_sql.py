"""Common table expressions shared by the DuckDB reference queries."""

_WHITESPACE_PATTERN = r"[\x{09}-\x{0D}\x{85}\p{Z}]"

# Matches leading and trailing whitespace.
TRIM_WHITESPACE_PATTERN = f"'^{_WHITESPACE_PATTERN}+|{_WHITESPACE_PATTERN}+$'"

CATALOG = f"""
trimmed AS (
    SELECT *, regexp_replace(title, {TRIM_WHITESPACE_PATTERN}, '', 'g') AS name FROM movies
),
catalog AS (
    SELECT movie_id, title, name, string_split(genres, '|') AS pieces,
           length(name) >= 6 AND regexp_full_match(name[-5:-2], '[0-9]{{4}}') AS has_year,
           CASE WHEN has_year THEN try_cast(name[-5:-2] AS INTEGER) ELSE 1990 END AS release_year
    FROM trimmed
)"""

VOCABULARY = """
listed AS (
    SELECT DISTINCT movie_id, unnest(string_split(genres, '|')) AS genre FROM movies
),
vocabulary AS (
    SELECT genre, count(*) AS movie_count,
           (row_number() OVER (ORDER BY genre) - 1)::INTEGER AS sorted_index,
           (row_number() OVER (ORDER BY count(*) DESC, genre) - 1)::INTEGER AS frequency_index
    FROM listed GROUP BY genre
)"""

EDGES = """
likes AS (
    SELECT user_id, ts, movie_id FROM ratings WHERE rating > 3 AND ts IS NOT NULL
),
steps AS (
    SELECT lag(movie_id) OVER (PARTITION BY user_id ORDER BY ts, movie_id) AS src, movie_id AS dst FROM likes
),
edges AS (
    SELECT src, dst, count(*) AS n, (sum(count(*)) OVER (PARTITION BY src))::BIGINT AS out_count
    FROM steps WHERE src IS NOT NULL GROUP BY src, dst
)"""


def build_slot_columns_sql(list_expr: str, prefix: str, num_columns: int) -> str:
    """Build SELECT expressions that expand the first ``num_columns`` elements of a list into numbered columns."""
    return ", ".join(
        f"{list_expr}[{slot}] AS {prefix}{slot}" for slot in range(1, num_columns + 1)
    )


def build_vector_sql(template: str) -> str:
    """Build a ten-element SQL list by replacing ``#`` in ``template`` with each dimension's 1-based index."""
    return (
        "["
        + ", ".join(template.replace("#", str(dimension)) for dimension in range(1, 11))
        + "]"
    )

"""DuckDB reference queries for the ingestion and data exchange jobs."""

from matinee.schemas import SAMPLE_FIELDS

_FIELD_PATTERN = '("([^"]|"")*"|[^",]*)'
_INTEGER_PATTERN = "[0-9]{1,18}"
_DECIMAL_PATTERN = _INTEGER_PATTERN + r"(\.[0-9]+)?"
_NUMBER_PATTERN = r"-?[0-9]+(\.[0-9]+)?([eE][+-]?[0-9]+)?"


def _build_csv_fields_sql(feed: str) -> str:
    """Build a subquery that parses each feed line into unquoted fields ``f``, or null if the quoting is invalid."""
    return f"""(
    SELECT line_id,
           CASE WHEN regexp_full_match(line, '{_FIELD_PATTERN}(,{_FIELD_PATTERN})*') THEN [
               CASE WHEN raw[1] = '"' THEN replace(substr(raw, 2, length(raw) - 2), '""', '"') ELSE raw END
               FOR raw IN regexp_extract_all(line || ',', '{_FIELD_PATTERN},', 1)
           ] END AS f
    FROM file_lines WHERE feed = '{feed}' AND line_no <> 1 AND line <> ''
)"""


DELIVERED_RATINGS = f"""
SELECT line_id,
       coalesce(len(f) = 4
                AND regexp_full_match(f[1], '{_INTEGER_PATTERN}') AND regexp_full_match(f[2], '{_INTEGER_PATTERN}')
                AND regexp_full_match(f[3], '({_DECIMAL_PATTERN})?') AND regexp_full_match(f[4], '({_INTEGER_PATTERN})?'),
                false) AS ok,
       if(ok, try_cast(f[1] AS BIGINT), NULL) AS user_id, if(ok, try_cast(f[2] AS BIGINT), NULL) AS movie_id,
       if(ok, try_cast(f[3] AS DOUBLE), NULL) AS rating, if(ok, try_cast(f[4] AS BIGINT), NULL) AS ts
FROM {_build_csv_fields_sql("ratings")}
"""

DELIVERED_MOVIES = f"""
SELECT line_id, coalesce(len(f) = 3 AND regexp_full_match(f[1], '{_INTEGER_PATTERN}'), false) AS ok,
       if(ok, try_cast(f[1] AS BIGINT), NULL) AS movie_id,
       if(ok, nullif(f[2], ''), NULL) AS title, if(ok, nullif(f[3], ''), NULL) AS genres
FROM {_build_csv_fields_sql("movies")}
"""

DELIVERED_LINKS = f"""
SELECT line_id, coalesce(len(f) = 3 AND regexp_full_match(f[1], '{_INTEGER_PATTERN}'), false) AS ok,
       if(ok, try_cast(f[1] AS BIGINT), NULL) AS movie_id,
       if(ok, nullif(f[2], ''), NULL) AS imdb_id, if(ok, nullif(f[3], ''), NULL) AS tmdb_id
FROM {_build_csv_fields_sql("links")}
"""

# Maps each column type to its SQL templates: (validation condition, value expression).
_SAMPLE_RULES = {
    "string": ("true", "{}"),
    "double": (
        "regexp_full_match({0}, '({decimal})?')",
        "coalesce(try_cast({} AS DOUBLE), 0)",
    ),
    "bigint": (
        "regexp_full_match({0}, '({integer})?')",
        "coalesce(try_cast({} AS BIGINT), 0)",
    ),
    "int": (
        "({0} = '' OR regexp_full_match({0}, '{integer}') AND try_cast({0} AS INTEGER) IS NOT NULL)",
        "coalesce(try_cast({} AS INTEGER), 0)",
    ),
}
_SAMPLE_COLUMNS = [
    (field.name, f"f[{position}]", *_SAMPLE_RULES[field.dataType.simpleString()])
    for position, field in enumerate(SAMPLE_FIELDS, start=1)
]
_SAMPLE_VALUES = ", ".join(
    f"{template.format(field_expr)} AS {name}"
    for name, field_expr, _, template in _SAMPLE_COLUMNS
)
_SAMPLE_CONDITIONS = " AND ".join(
    condition.format(field_expr, integer=_INTEGER_PATTERN, decimal=_DECIMAL_PATTERN)
    for _, field_expr, condition, _ in _SAMPLE_COLUMNS
)

DELIVERED_SAMPLES = f"""
SELECT line_id, {_SAMPLE_VALUES} FROM {_build_csv_fields_sql("samples")}
WHERE len(f) = 27 AND {_SAMPLE_CONDITIONS} AND label IN (0, 1)
"""

_EMPTY_AS_NULL = ", ".join(
    f"nullif({name}, '') AS {name}" for name in SAMPLE_FIELDS.names if "genre" in name
)

SAMPLES_AFTER_CSV = f"""
SELECT 'train' AS subset, * REPLACE ({_EMPTY_AS_NULL}) FROM training_samples
UNION ALL SELECT 'test', * REPLACE ({_EMPTY_AS_NULL}) FROM test_samples
"""

DELIVERED_VECTORS = f"""
SELECT line_id,
       regexp_full_match(line, '{_INTEGER_PATTERN}:{_NUMBER_PATTERN}( {_NUMBER_PATTERN}){{9}}')
           AND len([v FOR v IN numbers IF isfinite(v)]) = 10 AS ok,
       if(ok, try_cast(split_part(line, ':', 1) AS BIGINT), NULL) AS movie_id, if(ok, numbers, NULL) AS emb
FROM (
    SELECT *, [try_cast(v AS FLOAT) FOR v IN string_split(split_part(line, ':', 2), ' ')] AS numbers
    FROM file_lines WHERE feed = 'vectors' AND line <> ''
)
"""

VECTOR_STORE = f"""
WITH delivered AS (
    SELECT movie_id, arg_max(emb, line_id) AS emb FROM ({DELIVERED_VECTORS}) WHERE ok GROUP BY movie_id
)
SELECT *, 'delivered' AS source FROM delivered
UNION ALL SELECT *, 'stored' FROM movie_vectors ANTI JOIN delivered USING (movie_id)
"""

MERGED_RATINGS = f"""
SELECT * FROM (
    SELECT *, 'stored' AS source FROM ratings
    UNION ALL SELECT user_id, movie_id, rating, ts, 'delivered' FROM ({DELIVERED_RATINGS}) WHERE ok
)
QUALIFY 1 = row_number() OVER (
    PARTITION BY user_id, movie_id ORDER BY ts DESC NULLS LAST, source, rating DESC NULLS LAST
)
"""

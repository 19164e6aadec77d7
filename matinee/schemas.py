"""Input table schemas and column groups shared across modules."""

from __future__ import annotations

from pyspark.sql.types import (
    ArrayType,
    DataType,
    DoubleType,
    FloatType,
    IntegerType,
    LongType,
    StringType,
    StructField,
    StructType,
    TimestampType,
)

VECTOR_SIZE = 10

MOVIE_GENRE_SLOTS = tuple(f"movie_genre{slot}" for slot in range(1, 4))
USER_GENRE_SLOTS = tuple(f"user_genre{slot}" for slot in range(1, 6))
RATED_MOVIE_SLOTS = tuple(f"user_rated_movie{slot}" for slot in range(1, 6))

_INT = IntegerType()
_LONG = LongType()
_DOUBLE = DoubleType()
_TEXT = StringType()
_VECTOR = ArrayType(FloatType())


def _build_schema(**column_types: DataType) -> StructType:
    return StructType(
        [StructField(name, data_type) for name, data_type in column_types.items()]
    )


RATINGS = _build_schema(user_id=_LONG, movie_id=_LONG, rating=_DOUBLE, ts=_LONG)
MOVIES = _build_schema(movie_id=_LONG, title=_TEXT, genres=_TEXT)
# External IDs are strings to preserve leading zeros.
LINKS = _build_schema(movie_id=_LONG, imdb_id=_TEXT, tmdb_id=_TEXT)

SAMPLE_FIELDS = _build_schema(
    movie_id=_LONG,
    user_id=_LONG,
    rating=_DOUBLE,
    ts=_LONG,
    label=_INT,
    release_year=_INT,
    **dict.fromkeys(MOVIE_GENRE_SLOTS, _TEXT),
    movie_rating_count=_LONG,
    movie_avg_rating=_DOUBLE,
    movie_rating_stddev=_DOUBLE,
    **dict.fromkeys(RATED_MOVIE_SLOTS, _LONG),
    user_rating_count=_LONG,
    user_avg_release_year=_INT,
    user_release_year_stddev=_DOUBLE,
    user_avg_rating=_DOUBLE,
    user_rating_stddev=_DOUBLE,
    **dict.fromkeys(USER_GENRE_SLOTS, _TEXT),
)
SAMPLES = StructType([StructField("sample_id", _LONG), *SAMPLE_FIELDS])
# Maps each subset of the CTR samples to its table name.
SAMPLE_TABLES = {"train": "training_samples", "test": "test_samples"}

TABLES = {
    "ratings": RATINGS,
    "movies": MOVIES,
    "links": LINKS,
    "movie_vectors": _build_schema(movie_id=_LONG, emb=_VECTOR),
    "file_lines": _build_schema(
        line_id=_LONG, feed=_TEXT, file_name=_TEXT, line_no=_INT, line=_TEXT
    ),
    "stream_lines": _build_schema(received_at=TimestampType(), line=_TEXT),
    "documents": _build_schema(doc_id=_LONG, text=_TEXT),
    "training_samples": SAMPLES,
    "test_samples": SAMPLES,
    "movie_weights": _build_schema(movie_id=_LONG, emb=_VECTOR),
    "user_weights": _build_schema(user_id=_LONG, emb=_VECTOR),
    "genre_weights": _build_schema(genre=_TEXT, emb=_VECTOR),
    "score_log": _build_schema(score_id=_LONG, model=_TEXT, label=_INT, score=_DOUBLE),
}

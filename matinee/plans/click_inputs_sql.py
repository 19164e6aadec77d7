"""DuckDB reference queries for the CTR model inputs."""

from matinee.functions.catalog import STANDARD_GENRES
from matinee.plans.shared_sql import build_vector_sql
from matinee.schemas import MOVIE_GENRE_SLOTS, RATED_MOVIE_SLOTS, USER_GENRE_SLOTS

_GENRES = str(list(STANDARD_GENRES))

_SIZES = """(
    SELECT greatest(max(movie_id) + 1, 1001) AS movie_size, greatest(max(user_id) + 1, 30001) AS user_size
    FROM training_samples
)"""

_LOOKUPS = {
    **dict.fromkeys(
        ("movie_id", *RATED_MOVIE_SLOTS), "movie_weights AS w WHERE w.movie_id"
    ),
    "user_id": "user_weights AS w WHERE w.user_id",
    **dict.fromkeys(
        (*MOVIE_GENRE_SLOTS, *USER_GENRE_SLOTS), "genre_weights AS w WHERE w.genre"
    ),
}
_LOOKUP_COLUMNS = ", ".join(
    f"coalesce((SELECT emb::DOUBLE[] FROM {source} = s.{column}), {build_vector_sql('0')}) AS {column}"
    for column, source in _LOOKUPS.items()
)


def _mean_pool_sql(slots: tuple[str, ...]) -> str:
    return build_vector_sql(
        f"({' + '.join(f'{slot}[#]' for slot in slots)}) / {len(slots)}"
    )


# CTEs that replace each id and genre in the training samples with its embedding, then apply mean pooling.
_VECTORS = f"""
vectors AS (
    SELECT * REPLACE ({_LOOKUP_COLUMNS}) FROM training_samples AS s
),
pooled AS (
    SELECT *, {_mean_pool_sql(RATED_MOVIE_SLOTS)} AS rated_movie_mean, {_mean_pool_sql(USER_GENRE_SLOTS)} AS user_genre_mean,
           {_mean_pool_sql(MOVIE_GENRE_SLOTS)} AS movie_genre_mean
    FROM vectors
)"""

ID_CATEGORIES = f"""
SELECT sample_id, if(movie_id < movie_size, movie_id, NULL) AS movie_category,
       if(user_id < user_size, user_id, NULL) AS user_category,
       [if(id < movie_size, id, NULL) FOR id IN rated] AS rated_categories,
       greatest(movie_id, list_max(rated)) >= movie_size OR user_id >= user_size AS out_of_range
FROM (SELECT *, [coalesce(id, 0) FOR id IN [{", ".join(RATED_MOVIE_SLOTS)}]] AS rated FROM test_samples), {_SIZES}
"""

GENRE_INDICES = f"""
SELECT sample_id, indices[1:3] AS movie_genre_indices, indices[4:8] AS user_genre_indices
FROM (
    SELECT sample_id, [
        coalesce(list_position({_GENRES}, genre), 0) - 1
        FOR genre IN [{", ".join(MOVIE_GENRE_SLOTS + USER_GENRE_SLOTS)}]
    ] AS indices
    FROM training_samples
)
"""

FIRST_ORDER_INDICATORS = f"""
SELECT sample_id, movie_size + user_size + 38 AS vector_size,
       [place FOR place IN [
           movie_id,
           movie_size + user_id,
           movie_size + user_size + list_position({_GENRES}, user_genre1) - 1,
           movie_size + user_size + 19 + list_position({_GENRES}, movie_genre1) - 1
       ] IF place IS NOT NULL] AS positions
FROM training_samples, {_SIZES}
"""

DEEP_INPUT = f"""
WITH {_VECTORS}
SELECT sample_id, label,
       [coalesce(number, 0) FOR number IN [
           release_year, movie_rating_count, movie_avg_rating, movie_rating_stddev,
           user_rating_count, user_avg_rating, user_rating_stddev
       ]] || movie_id || user_id AS features
FROM vectors
"""

PAIR_DOTS = f"""
WITH {_VECTORS}
SELECT sample_id, list_dot_product(movie_id, user_id) AS movie_x_user,
       list_dot_product(movie_genre1, user_genre1) AS genre_x_genre,
       list_dot_product(movie_genre1, user_id) AS genre_x_user,
       list_dot_product(movie_id, user_genre1) AS movie_x_genre
FROM vectors
"""

POOLED_MEANS = f"WITH {_VECTORS} SELECT sample_id, rated_movie_mean, user_genre_mean, movie_genre_mean FROM pooled"

_FIELD_VALUES = build_vector_sql(
    "[movie_id[#], user_id[#], rated_movie_mean[#], user_genre_mean[#], movie_genre_mean[#]]"
)

BI_INTERACTION = f"""
WITH {_VECTORS}
SELECT sample_id, [(list_sum(v) ** 2 - list_dot_product(v, v)) / 2 FOR v IN {_FIELD_VALUES}] AS interaction,
       list_sum(interaction) AS interaction_sum
FROM pooled
"""

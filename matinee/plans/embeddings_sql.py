"""DuckDB reference queries for the pooled user embeddings."""

from matinee.plans.shared_sql import build_vector_sql

USER_VECTOR_SUMS = f"""
SELECT user_id, count(*) AS n, {build_vector_sql("sum(emb[#]::DOUBLE)")} AS emb
FROM ratings JOIN movie_vectors USING (movie_id) GROUP BY user_id
"""

LIKED_VECTOR_MEANS = f"""
SELECT user_id, count(*) AS n, {build_vector_sql("avg(emb[#]::DOUBLE)")} AS emb
FROM ratings JOIN movie_vectors USING (movie_id) WHERE rating > 3 GROUP BY user_id
"""

"""Reranking and shelf jobs."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from marquee.operators import rank as ops
from marquee.sources.tables import read_table


def hybrid_rerank(spark: SparkSession, root: str) -> DataFrame:
    return ops.hybrid_rerank(read_table(spark, root, "run_predictions"),
                             read_table(spark, root, "training_runs"),
                             read_table(spark, root, "ratings"),
                             read_table(spark, root, "movies"),
                             read_table(spark, root, "movie_vectors"))


def home_shelves(spark: SparkSession, root: str) -> DataFrame:
    return ops.home_shelves(hybrid_rerank(spark, root))


HYBRID_RERANK_SQL = """
WITH lr AS (SELECT run_id FROM training_runs WHERE status = 'FINISHED'
            ORDER BY started_at DESC, run_id DESC LIMIT 1),
cand AS (SELECT user_id, movie_id,
                avg(CASE WHEN NOT isnan(prediction) THEN CAST(prediction AS DOUBLE) END) AS p
         FROM run_predictions WHERE run_id = (SELECT run_id FROM lr) GROUP BY ALL),
liked AS (SELECT DISTINCT user_id, movie_id FROM ratings
          WHERE rating >= 4.0 AND user_id IS NOT NULL AND movie_id IS NOT NULL),
ug AS (SELECT l.user_id, list_distinct(flatten(list(string_split(m.genres, '|')))) AS g
       FROM liked l JOIN movies m ON l.movie_id = m.movie_id WHERE m.genres IS NOT NULL
       GROUP BY l.user_id),
mg AS (SELECT movie_id, list_distinct(string_split(genres, '|')) AS g FROM movies WHERE genres IS NOT NULL),
vec AS (SELECT movie_id, CAST(any_value(embedding) AS DOUBLE[]) AS e FROM movie_vectors
        WHERE model_version = 'enc-2' AND embedding IS NOT NULL GROUP BY movie_id),
cells AS (SELECT l.user_id, unnest(range(len(v.e))) AS i, unnest(v.e) AS x
          FROM liked l JOIN vec v ON l.movie_id = v.movie_id),
uv AS (SELECT user_id, list(m ORDER BY i) AS e
       FROM (SELECT user_id, i, avg(x) AS m FROM cells GROUP BY ALL) GROUP BY user_id),
s AS (
  SELECT c.user_id, c.movie_id, c.p AS als_score,
         CASE WHEN len(ug.g) > 0 AND len(mg.g) > 0
              THEN len(list_intersect(ug.g, mg.g)) / len(list_distinct(ug.g || mg.g)) ELSE 0.0 END
           AS content_score,
         CASE WHEN sqrt(list_dot_product(uv.e, uv.e)) * sqrt(list_dot_product(vec.e, vec.e)) > 0
              THEN list_dot_product(uv.e, vec.e)
                   / (sqrt(list_dot_product(uv.e, uv.e)) * sqrt(list_dot_product(vec.e, vec.e)))
              ELSE 0.0 END AS semantic_score
  FROM cand c LEFT JOIN ug ON c.user_id = ug.user_id LEFT JOIN mg ON c.movie_id = mg.movie_id
  LEFT JOIN uv ON c.user_id = uv.user_id LEFT JOIN vec ON c.movie_id = vec.movie_id),
h AS (SELECT *, 0.5 * greatest(0.0, least(1.0, (coalesce(als_score, 0.0) + 1) / 2))
                + 0.3 * content_score + 0.2 * coalesce(semantic_score, 0.0) AS hybrid_score FROM s)
SELECT user_id, movie_id,
       CAST(row_number() OVER (PARTITION BY user_id ORDER BY hybrid_score DESC, movie_id) AS INTEGER) AS rank,
       hybrid_score, als_score, content_score, coalesce(semantic_score, 0.0) AS semantic_score
FROM h
"""

HOME_SHELVES_SQL = f"""
WITH r AS ({HYBRID_RERANK_SQL})
SELECT user_id, rank, movie_id, CASE WHEN rank <= 10 THEN 'recommended' ELSE 'trending' END AS shelf,
       rank = 11 AS featured
FROM r WHERE rank <= 20
"""

"""Serving lookups over whole request tables."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from marquee.operators import chat as chat_ops
from marquee.operators import features as fops
from marquee.operators import lookups as ops
from marquee.plans.features import (MOVIE_TRENDING_COUNTS_SQL, USER_FEATURES_SQL,
                                    USER_GENRE_PROFILE_SQL)
from marquee.plans.sqlparts import event_time, genre_list
from marquee.sources.tables import read_table


def movie_details(spark: SparkSession, root: str) -> DataFrame:
    return ops.movie_details(read_table(spark, root, "api_requests"),
                             read_table(spark, root, "movies"))


def movie_context(spark: SparkSession, root: str) -> DataFrame:
    """Context for the movies of all movie-detail requests."""
    ids = ops.requests_for(read_table(spark, root, "api_requests"), "movie").select("movie_id")
    return ops.movie_context(ids, read_table(spark, root, "movies"),
                             read_table(spark, root, "ratings"))


def user_history(spark: SparkSession, root: str, limit: int = 20) -> DataFrame:
    return ops.user_history(read_table(spark, root, "raw_events"), limit)


def trending_movies(spark: SparkSession, root: str, as_of=fops.DEFAULT_AS_OF,
                    n: int = 10) -> DataFrame:
    return ops.trending_movies(read_table(spark, root, "raw_events"),
                               read_table(spark, root, "movies"), as_of, n)


def user_context(spark: SparkSession, root: str) -> DataFrame:
    return ops.user_context(read_table(spark, root, "api_requests"),
                            read_table(spark, root, "raw_events"),
                            read_table(spark, root, "ratings"),
                            read_table(spark, root, "movies"))


def chat_intents(spark: SparkSession, root: str) -> DataFrame:
    return chat_ops.chat_intents(read_table(spark, root, "api_requests"))


MOVIE_DETAILS_SQL = f"""
SELECT r.request_id, r.movie_id, trim(m.title) AS title, {genre_list('m.genres')} AS genres,
       m.description
FROM api_requests r JOIN movies m ON r.movie_id = m.movie_id
WHERE r.endpoint = 'movie'
"""

MOVIE_CONTEXT_SQL = f"""
WITH ids AS (SELECT DISTINCT movie_id FROM api_requests WHERE endpoint = 'movie' AND movie_id IS NOT NULL),
s AS (SELECT movie_id, avg(CAST(rating AS DOUBLE)) AS a FROM ratings GROUP BY movie_id)
SELECT m.movie_id, trim(m.title) AS title, {genre_list('m.genres')} AS genres, s.a AS avg_rating,
       m.description
FROM movies m JOIN ids ON m.movie_id = ids.movie_id LEFT JOIN s ON m.movie_id = s.movie_id
"""

USER_HISTORY_SQL = f"""
WITH v AS (
  SELECT user_id, movie_id, max({event_time('event_timestamp')}) AS last_viewed FROM raw_events
  WHERE event_type = 'view' AND user_id IS NOT NULL AND movie_id IS NOT NULL
    AND {event_time('event_timestamp')} IS NOT NULL
  GROUP BY ALL),
r AS (SELECT *, row_number() OVER (PARTITION BY user_id ORDER BY last_viewed DESC, movie_id) AS rk FROM v)
SELECT user_id, CAST(rk AS INTEGER) AS rank, movie_id, last_viewed FROM r WHERE rk <= 20
"""

TRENDING_MOVIES_SQL = f"""
WITH t AS ({MOVIE_TRENDING_COUNTS_SQL}),
top AS (SELECT * FROM t ORDER BY events_7d DESC, events_30d DESC, movie_id LIMIT 10)
SELECT CAST(row_number() OVER (ORDER BY events_7d DESC, events_30d DESC, top.movie_id) AS INTEGER) AS rank,
       top.movie_id, trim(m.title) AS title, events_7d, events_30d
FROM top LEFT JOIN movies m ON top.movie_id = m.movie_id
"""

USER_CONTEXT_SQL = f"""
WITH reqs AS (SELECT request_id, user_id FROM api_requests WHERE endpoint = 'chat' AND user_id IS NOT NULL),
uf AS ({USER_FEATURES_SQL}), gp AS ({USER_GENRE_PROFILE_SQL}), h AS ({USER_HISTORY_SQL}),
hl AS (SELECT user_id, list(movie_id ORDER BY rank) AS history FROM h GROUP BY user_id)
SELECT r.request_id, r.user_id, coalesce(uf.total_events, 0) AS total_events,
       coalesce(uf.avg_rating, 0.0) AS avg_rating,
       coalesce(gp.genre_preferences, []::VARCHAR[]) AS genres,
       coalesce(hl.history, []::BIGINT[]) AS history
FROM reqs r LEFT JOIN uf ON r.user_id = uf.user_id LEFT JOIN gp ON r.user_id = gp.user_id
LEFT JOIN hl ON r.user_id = hl.user_id
"""

CHAT_INTENTS_SQL = """
WITH c AS (SELECT request_id, query_text, lower(coalesce(query_text, '')) AS m
           FROM api_requests WHERE endpoint = 'chat'),
i AS (SELECT request_id, query_text,
             CASE WHEN contains(m, 'search') OR contains(m, 'find') OR contains(m, 'looking for')
                    THEN 'search'
                  WHEN contains(m, 'recommend') OR contains(m, 'suggest') OR contains(m, 'what should')
                    THEN 'recommendation'
                  ELSE 'general' END AS intent,
             list_filter(['action', 'comedy', 'drama', 'horror', 'sci-fi', 'romance', 'thriller'],
                         lambda g: contains(m, g)) AS genres
      FROM c)
SELECT request_id, intent, genres,
       CASE WHEN intent = 'search' THEN coalesce(query_text, '')
            ELSE coalesce(query_text, '') || ' ' || array_to_string(genres, ', ') END AS search_query
FROM i
"""

"""Jobs on what users do next."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from marquee.operators import behaviour as ops
from marquee.plans.sqlparts import event_time, utc_date
from marquee.sources.tables import read_table


def watch_next(spark: SparkSession, root: str, k: int = 10) -> DataFrame:
    return ops.watch_next(read_table(spark, root, "raw_events"), k)


def user_sessions(spark: SparkSession, root: str, gap_minutes: int = 30) -> DataFrame:
    return ops.user_sessions(read_table(spark, root, "raw_events"), gap_minutes)


def weekly_retention(spark: SparkSession, root: str) -> DataFrame:
    return ops.weekly_retention(read_table(spark, root, "raw_events"))


def model_version_conversion(spark: SparkSession, root: str, hours: int = 24) -> DataFrame:
    return ops.model_version_conversion(read_table(spark, root, "api_requests"),
                                        read_table(spark, root, "raw_events"), hours)


_ET = event_time("event_timestamp")

WATCH_NEXT_SQL = f"""
WITH v AS (SELECT DISTINCT user_id, movie_id, {_ET} AS t FROM raw_events
           WHERE event_type = 'view' AND user_id IS NOT NULL AND movie_id IS NOT NULL),
s AS (SELECT user_id, movie_id,
             lead(movie_id) OVER (PARTITION BY user_id ORDER BY t, movie_id) AS next_movie_id
      FROM v WHERE t IS NOT NULL),
c AS (SELECT movie_id, next_movie_id, count(DISTINCT user_id) AS users
      FROM s WHERE next_movie_id <> movie_id GROUP BY ALL),
r AS (SELECT *, row_number() OVER (PARTITION BY movie_id ORDER BY users DESC, next_movie_id) AS rk FROM c)
SELECT movie_id, CAST(rk AS INTEGER) AS rank, next_movie_id, users FROM r WHERE rk <= 10
"""

USER_SESSIONS_SQL = f"""
WITH e AS (SELECT DISTINCT user_id, movie_id, event_type, {_ET} AS t FROM raw_events WHERE user_id IS NOT NULL),
g AS (SELECT *, coalesce(epoch_us(t) - epoch_us(lag(t) OVER (PARTITION BY user_id ORDER BY t)) > 1800000000, true) AS opens
      FROM e WHERE t IS NOT NULL),
s AS (SELECT *, count(*) FILTER (WHERE opens) OVER (PARTITION BY user_id ORDER BY t) AS session FROM g)
SELECT user_id, min(t) AS session_start, max(t) AS session_end, count(*) AS events,
       count(DISTINCT movie_id) AS movies, count(*) FILTER (WHERE event_type = 'view') AS views
FROM s GROUP BY user_id, session
"""

WEEKLY_RETENTION_SQL = f"""
WITH e AS (SELECT user_id, {_ET} AS t FROM raw_events WHERE user_id IS NOT NULL),
w AS (SELECT DISTINCT user_id, CAST(date_trunc('week', {utc_date('t')}) AS DATE) AS week FROM e WHERE t IS NOT NULL),
f AS (SELECT user_id, min(week) AS cohort_week FROM w GROUP BY user_id),
n AS (SELECT cohort_week, count(*) AS cohort_users FROM f GROUP BY cohort_week)
SELECT f.cohort_week, CAST((w.week - f.cohort_week) // 7 AS INTEGER) AS weeks_after, any_value(n.cohort_users) AS cohort_users,
       count(*) AS active_users, count(*) / any_value(n.cohort_users) AS retention
FROM w JOIN f ON w.user_id = f.user_id JOIN n ON f.cohort_week = n.cohort_week GROUP BY ALL
"""

MODEL_VERSION_CONVERSION_SQL = f"""
WITH v AS (SELECT user_id, {_ET} AS t FROM raw_events WHERE event_type = 'view' AND user_id IS NOT NULL),
q AS (SELECT model_version, user_id,
             EXISTS (SELECT 1 FROM v WHERE v.user_id = a.user_id AND v.t > a.received_at
                     AND v.t <= a.received_at + INTERVAL 24 HOUR) AS hit
      FROM api_requests a
      WHERE endpoint = 'recommendations' AND user_id IS NOT NULL AND model_version IS NOT NULL)
SELECT model_version, count(*) AS requests, count(DISTINCT user_id) AS users,
       count(*) FILTER (WHERE hit) AS converted, count(*) FILTER (WHERE hit) / count(*) AS conversion_rate
FROM q GROUP BY model_version
"""

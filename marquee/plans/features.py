"""Feature jobs over the event log, the ratings, the catalog and the members."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from marquee.operators import asof
from marquee.operators import features as ops
from marquee.plans.sqlparts import event_time, utc_date
from marquee.session import new_work_dir
from marquee.sources.store import upsert_table
from marquee.sources.tables import read_table

AS_OF = ops.DEFAULT_AS_OF


def user_activity(spark: SparkSession, root: str, as_of=AS_OF) -> DataFrame:
    return ops.user_activity(read_table(spark, root, "raw_events"), as_of)


def user_rating_stats(spark: SparkSession, root: str) -> DataFrame:
    return ops.user_rating_stats(read_table(spark, root, "ratings"))


def user_features(spark: SparkSession, root: str, as_of=AS_OF, store: str | None = None) -> DataFrame:
    """Compute the user feature table, check user_id is unique and upsert it into
    ``<store>/user_features`` (a new snapshot); returns the stored table."""
    store = store or new_work_dir(spark, "feature_store")
    df = ops.user_features(read_table(spark, root, "raw_events"),
                           read_table(spark, root, "ratings"), as_of)
    return upsert_table(spark, f"{store}/user_features", df, ["user_id"])


def user_movie_interactions(spark: SparkSession, root: str) -> DataFrame:
    return ops.user_movie_interactions(read_table(spark, root, "raw_events"))


def user_movie_features(spark: SparkSession, root: str) -> DataFrame:
    return ops.user_movie_features(read_table(spark, root, "raw_events"),
                                   read_table(spark, root, "ratings"))


def movie_activity(spark: SparkSession, root: str) -> DataFrame:
    return ops.movie_activity(read_table(spark, root, "raw_events"))


def movie_rating_stats(spark: SparkSession, root: str) -> DataFrame:
    return ops.movie_rating_stats(read_table(spark, root, "ratings"))


def movie_trending_counts(spark: SparkSession, root: str, as_of=AS_OF) -> DataFrame:
    return ops.movie_trending_counts(read_table(spark, root, "raw_events"), as_of)


def movie_popularity(spark: SparkSession, root: str) -> DataFrame:
    return ops.movie_popularity(read_table(spark, root, "raw_events"),
                                read_table(spark, root, "ratings"))


def movie_content(spark: SparkSession, root: str) -> DataFrame:
    return ops.movie_content(read_table(spark, root, "movies"))


def movie_features(spark: SparkSession, root: str, as_of=AS_OF, store: str | None = None) -> DataFrame:
    """Compute the movie feature table, check movie_id is unique and upsert it
    into ``<store>/movie_features`` (a new snapshot); returns the stored table."""
    store = store or new_work_dir(spark, "feature_store")
    df = ops.movie_features(read_table(spark, root, "raw_events"),
                            read_table(spark, root, "ratings"),
                            read_table(spark, root, "movies"), as_of)
    return upsert_table(spark, f"{store}/movie_features", df, ["movie_id"])


def user_genre_profile(spark: SparkSession, root: str) -> DataFrame:
    return ops.user_genre_profile(read_table(spark, root, "ratings"),
                                  read_table(spark, root, "movies"))


def movie_rating_popularity(spark: SparkSession, root: str) -> DataFrame:
    return ops.movie_rating_popularity(read_table(spark, root, "ratings"))


def user_profile_summary(spark: SparkSession, root: str) -> DataFrame:
    return ops.user_profile_summary(read_table(spark, root, "members"),
                                    read_table(spark, root, "raw_events"),
                                    read_table(spark, root, "ratings"))


def training_set_asof(spark: SparkSession, root: str, out: str | None = None) -> DataFrame:
    """Write the training table of a ranking model: every rating with what was known of
    its user and movie just before it."""
    out = out or new_work_dir(spark, "training_set")
    rows = asof.training_set_asof(read_table(spark, root, "ratings"), read_table(spark, root, "raw_events"))
    rows.write.parquet(f"{out}/table")
    return spark.read.schema(rows.schema).parquet(f"{out}/table")


def members_activity_segments(spark: SparkSession, root: str) -> DataFrame:
    return ops.members_activity_segments(read_table(spark, root, "members"),
                                         read_table(spark, root, "raw_events"))


def recent_events(spark: SparkSession, root: str, as_of=AS_OF, days: int = 7) -> DataFrame:
    return ops.recent_events(read_table(spark, root, "raw_events"), as_of, days)


def genre_weekly_activity(spark: SparkSession, root: str) -> DataFrame:
    return ops.genre_weekly_activity(read_table(spark, root, "raw_events"),
                                     read_table(spark, root, "movies"))


def ratings_from_events(spark: SparkSession, root: str) -> DataFrame:
    return ops.ratings_from_events(read_table(spark, root, "raw_events"))


_ET = event_time("event_timestamp")

USER_ACTIVITY_SQL = f"""
WITH e AS (SELECT user_id, event_type, {_ET} AS t FROM raw_events WHERE user_id IS NOT NULL),
a AS (
  SELECT user_id, count(*) AS total_events,
         count(*) FILTER (WHERE event_type = 'view') AS total_views,
         count(*) FILTER (WHERE event_type = 'rating') AS total_ratings,
         count(*) FILTER (WHERE event_type = 'click') AS total_clicks,
         {utc_date('max(t)')} AS last_activity_date, {utc_date('min(t)')} AS first_activity_date
  FROM e GROUP BY user_id)
SELECT user_id, total_events, total_views, total_ratings, total_clicks,
       last_activity_date, first_activity_date,
       CAST(DATE '2024-04-03' - last_activity_date AS INTEGER) AS days_since_last_activity,
       CAST(last_activity_date - first_activity_date AS INTEGER) AS user_tenure_days
FROM a
"""

USER_RATING_STATS_SQL = """
SELECT user_id, avg(CAST(rating AS DOUBLE)) AS avg_rating, CAST(max(rating) AS DOUBLE) AS max_rating,
       CAST(min(rating) AS DOUBLE) AS min_rating, count(*) AS num_ratings,
       sum(CAST(rating AS DOUBLE)) AS total_rating_sum
FROM ratings WHERE user_id IS NOT NULL GROUP BY user_id
"""

USER_FEATURES_SQL = f"""
WITH act AS ({USER_ACTIVITY_SQL}), st AS ({USER_RATING_STATS_SQL})
SELECT coalesce(act.user_id, st.user_id) AS user_id,
       coalesce(total_events, 0) AS total_events, coalesce(total_views, 0) AS total_views,
       coalesce(total_ratings, 0) AS total_ratings, coalesce(total_clicks, 0) AS total_clicks,
       last_activity_date, first_activity_date,
       coalesce(days_since_last_activity, 0) AS days_since_last_activity,
       coalesce(user_tenure_days, 0) AS user_tenure_days,
       coalesce(avg_rating, 0.0) AS avg_rating, coalesce(max_rating, 0.0) AS max_rating,
       coalesce(min_rating, 0.0) AS min_rating, coalesce(num_ratings, 0) AS num_ratings,
       coalesce(total_rating_sum, 0.0) AS total_rating_sum
FROM act FULL OUTER JOIN st ON act.user_id = st.user_id
"""

USER_MOVIE_INTERACTIONS_SQL = f"""
SELECT user_id, movie_id, count(*) AS interaction_count,
       count(*) FILTER (WHERE event_type = 'view') AS view_count,
       max({_ET}) AS last_interaction
FROM raw_events WHERE user_id IS NOT NULL AND movie_id IS NOT NULL
GROUP BY user_id, movie_id
"""

USER_MOVIE_FEATURES_SQL = f"""
WITH i AS ({USER_MOVIE_INTERACTIONS_SQL}),
r AS (SELECT user_id, movie_id, rating, "timestamp" AS rating_timestamp FROM ratings
      WHERE user_id IS NOT NULL AND movie_id IS NOT NULL)
SELECT coalesce(i.user_id, r.user_id) AS user_id, coalesce(i.movie_id, r.movie_id) AS movie_id,
       interaction_count, view_count, last_interaction, rating, rating_timestamp
FROM i FULL OUTER JOIN r ON i.user_id = r.user_id AND i.movie_id = r.movie_id
"""

MOVIE_ACTIVITY_SQL = f"""
SELECT movie_id, count(*) AS total_events,
       count(*) FILTER (WHERE event_type = 'view') AS total_views,
       count(*) FILTER (WHERE event_type = 'rating') AS total_ratings,
       count(*) FILTER (WHERE event_type = 'click') AS total_clicks,
       count(DISTINCT user_id) AS unique_users,
       {utc_date(f'max({_ET})')} AS last_activity_date
FROM raw_events WHERE movie_id IS NOT NULL GROUP BY movie_id
"""

MOVIE_RATING_STATS_SQL = USER_RATING_STATS_SQL.replace("user_id", "movie_id")

MOVIE_TRENDING_COUNTS_SQL = f"""
WITH e AS (SELECT movie_id, DATE '2024-04-03' - {utc_date(_ET)} AS age
           FROM raw_events WHERE movie_id IS NOT NULL)
SELECT movie_id, count(*) FILTER (WHERE age <= 7) AS events_7d, count(*) AS events_30d
FROM e WHERE age <= 30 GROUP BY movie_id
"""

MOVIE_POPULARITY_SQL = f"""
WITH a AS ({MOVIE_ACTIVITY_SQL}), s AS ({MOVIE_RATING_STATS_SQL})
SELECT coalesce(a.movie_id, s.movie_id) AS movie_id,
       coalesce(total_events, 0) AS total_events, coalesce(total_views, 0) AS total_views,
       coalesce(total_ratings, 0) AS total_ratings, coalesce(total_clicks, 0) AS total_clicks,
       coalesce(unique_users, 0) AS unique_users, last_activity_date,
       coalesce(avg_rating, 0.0) AS avg_rating, coalesce(max_rating, 0.0) AS max_rating,
       coalesce(min_rating, 0.0) AS min_rating, coalesce(num_ratings, 0) AS num_ratings,
       coalesce(total_rating_sum, 0.0) AS total_rating_sum
FROM a FULL OUTER JOIN s ON a.movie_id = s.movie_id
"""

MOVIE_CONTENT_SQL = """
SELECT movie_id, title, string_split(genres, '|') AS genres, year AS release_year FROM movies
"""

MOVIE_FEATURES_SQL = f"""
WITH p AS ({MOVIE_POPULARITY_SQL}), c AS ({MOVIE_CONTENT_SQL}), t AS ({MOVIE_TRENDING_COUNTS_SQL}),
pc AS (SELECT coalesce(p.movie_id, c.movie_id) AS movie_id, p.* EXCLUDE (movie_id), c.* EXCLUDE (movie_id)
       FROM p FULL OUTER JOIN c ON p.movie_id = c.movie_id)
SELECT coalesce(pc.movie_id, t.movie_id) AS movie_id, total_events, total_views, total_ratings,
       total_clicks, unique_users, last_activity_date, avg_rating, max_rating, min_rating,
       num_ratings, total_rating_sum, title, genres, release_year, events_7d, events_30d
FROM pc FULL OUTER JOIN t ON pc.movie_id = t.movie_id
"""

USER_GENRE_PROFILE_SQL = """
WITH g AS (SELECT movie_id, unnest(string_split(genres, '|')) AS genre FROM movies WHERE genres IS NOT NULL)
SELECT r.user_id, count(*) AS total_events, avg(CAST(r.rating AS DOUBLE)) AS avg_rating,
       list_sort(list_distinct(list(g.genre))) AS genre_preferences
FROM ratings r JOIN g ON r.movie_id = g.movie_id
WHERE r.user_id IS NOT NULL
GROUP BY r.user_id
"""

MOVIE_RATING_POPULARITY_SQL = """
SELECT movie_id, avg(CAST(rating AS DOUBLE)) AS avg_rating, count(rating) AS popularity
FROM ratings WHERE movie_id IS NOT NULL GROUP BY movie_id
"""

USER_PROFILE_SUMMARY_SQL = f"""
WITH w AS (SELECT user_id, count(DISTINCT movie_id) AS n FROM raw_events
           WHERE event_type = 'view' AND user_id IS NOT NULL GROUP BY user_id),
r AS (SELECT user_id, avg(CAST(rating AS DOUBLE)) AS a FROM ratings GROUP BY user_id)
SELECT m.user_id, coalesce(w.n, 0) AS movies_watched, r.a AS avg_rating,
       {utc_date('m.signed_up_at')} AS member_since
FROM members m LEFT JOIN w ON m.user_id = w.user_id LEFT JOIN r ON m.user_id = r.user_id
"""

MEMBERS_ACTIVITY_SEGMENTS_SQL = """
WITH e AS (SELECT user_id, count(*) AS n FROM raw_events WHERE user_id IS NOT NULL GROUP BY user_id)
SELECT coalesce(lower(trim(m.plan)), 'unknown') AS plan, coalesce(m.segment, 'unknown') AS segment,
       count(*) AS members, count(e.n) AS active_members, CAST(coalesce(sum(e.n), 0) AS BIGINT) AS events
FROM members m LEFT JOIN e ON m.user_id = e.user_id
GROUP BY ALL
"""

RECENT_EVENTS_SQL = f"""
SELECT * FROM raw_events WHERE DATE '2024-04-03' - {utc_date(_ET)} <= 7
"""

RATINGS_FROM_EVENTS_SQL = f"""
WITH e AS (
  SELECT user_id, movie_id, {_ET} AS t, TRY_CAST(metadata['rating'] AS DOUBLE) AS v
  FROM raw_events
  WHERE event_type = 'rating' AND user_id IS NOT NULL AND movie_id IS NOT NULL
    AND regexp_full_match(metadata['rating'], '[+-]?(\\d+(\\.\\d*)?|\\.\\d+)'))
SELECT user_id, movie_id, CAST(arg_max(v, (t, v)) AS FLOAT) AS rating, max(t) AS "timestamp"
FROM e WHERE t IS NOT NULL GROUP BY user_id, movie_id
"""

GENRE_WEEKLY_ACTIVITY_SQL = f"""
WITH e AS (SELECT movie_id, user_id, {_ET} AS t FROM raw_events WHERE movie_id IS NOT NULL),
w AS (SELECT movie_id, user_id, timezone('UTC', date_trunc('week', timezone('UTC', t))) AS week_start
      FROM e WHERE t IS NOT NULL),
g AS (SELECT DISTINCT movie_id, unnest(string_split(genres, '|')) AS genre FROM movies WHERE genres IS NOT NULL)
SELECT w.week_start, g.genre, count(*) AS events, count(DISTINCT w.user_id) AS users
FROM w JOIN g ON w.movie_id = g.movie_id GROUP BY ALL
"""

TRAINING_SET_ASOF_SQL = f"""
WITH r AS (SELECT user_id, movie_id, rating, "timestamp" FROM ratings
           WHERE user_id IS NOT NULL AND movie_id IS NOT NULL AND "timestamp" IS NOT NULL AND NOT isnan(rating)),
e AS (SELECT user_id, movie_id, {_ET} AS t FROM raw_events),
ur AS (SELECT user_id, "timestamp" AS t, sum(count(*)) OVER w AS n, sum(sum(CAST(rating AS DOUBLE))) OVER w AS s
       FROM r GROUP BY user_id, "timestamp" WINDOW w AS (PARTITION BY user_id ORDER BY "timestamp")),
mr AS (SELECT movie_id, "timestamp" AS t, sum(count(*)) OVER w AS n, sum(sum(CAST(rating AS DOUBLE))) OVER w AS s
       FROM r GROUP BY movie_id, "timestamp" WINDOW w AS (PARTITION BY movie_id ORDER BY "timestamp")),
ue AS (SELECT user_id, t, sum(count(*)) OVER (PARTITION BY user_id ORDER BY t) AS n FROM e WHERE t IS NOT NULL GROUP BY user_id, t),
me AS (SELECT movie_id, t, sum(count(*)) OVER (PARTITION BY movie_id ORDER BY t) AS n FROM e WHERE t IS NOT NULL GROUP BY movie_id, t)
SELECT r.user_id, r.movie_id, r.rating, r."timestamp",
       CAST(coalesce(ur.n, 0) AS BIGINT) AS user_ratings, ur.s / ur.n AS user_avg_rating,
       CAST(coalesce(mr.n, 0) AS BIGINT) AS movie_ratings, mr.s / mr.n AS movie_avg_rating,
       CAST(coalesce(ue.n, 0) AS BIGINT) AS user_events, CAST(coalesce(me.n, 0) AS BIGINT) AS movie_events
FROM r ASOF LEFT JOIN ur ON r.user_id = ur.user_id AND r."timestamp" > ur.t
       ASOF LEFT JOIN mr ON r.movie_id = mr.movie_id AND r."timestamp" > mr.t
       ASOF LEFT JOIN ue ON r.user_id = ue.user_id AND r."timestamp" > ue.t
       ASOF LEFT JOIN me ON r.movie_id = me.movie_id AND r."timestamp" > me.t
"""

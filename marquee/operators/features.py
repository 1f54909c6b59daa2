"""User, pair and movie feature tables.

Every aggregate here is exact and runs as a partial (map-side) aggregation
followed by one shuffle on the grouping key, so a hot user or movie costs one
row per map task, not one task's worth of rows.  Joins happen only between
already aggregated tables (one row per key), which keeps them skew-free.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from marquee.functions.genres import genre_array
from marquee.functions.time import as_date, days_before, parse_event_time, utc_date

DEFAULT_AS_OF = "2024-04-03"

USER_ACTIVITY_COLUMNS = [
    "user_id", "total_events", "total_views", "total_ratings", "total_clicks",
    "last_activity_date", "first_activity_date", "days_since_last_activity",
    "user_tenure_days",
]
RATING_STAT_COLUMNS = ["avg_rating", "max_rating", "min_rating", "num_ratings", "total_rating_sum"]


def with_event_time(events: DataFrame, source: str = "event_timestamp",
                    name: str = "event_time") -> DataFrame:
    """Add the parsed UTC event time next to the raw text."""
    return events.withColumn(name, parse_event_time(source))


def _type_counts(prefix: str = "total_"):
    t = F.col("event_type")
    return [
        F.count(F.lit(1)).alias(f"{prefix}events"),
        F.count_if(t == "view").alias(f"{prefix}views"),
        F.count_if(t == "rating").alias(f"{prefix}ratings"),
        F.count_if(t == "click").alias(f"{prefix}clicks"),
    ]


def user_activity(events: DataFrame, as_of=DEFAULT_AS_OF) -> DataFrame:
    """Per user: event counts by exact type, first and last activity date (UTC),
    days since the last activity and tenure in days."""
    ev = (events.where(F.col("user_id").isNotNull())
          .select("user_id", "event_type", parse_event_time("event_timestamp").alias("event_time")))
    agg = ev.groupBy("user_id").agg(
        *_type_counts(),
        F.max("event_time").alias("_last"),
        F.min("event_time").alias("_first"),
    )
    last, first = utc_date("_last"), utc_date("_first")
    return agg.select(
        "user_id", "total_events", "total_views", "total_ratings", "total_clicks",
        last.alias("last_activity_date"), first.alias("first_activity_date"),
        days_before(as_of, last).alias("days_since_last_activity"),
        F.datediff(last, first).alias("user_tenure_days"),
    )


def _rating_stats(ratings: DataFrame, key: str) -> DataFrame:
    r = F.col("rating").cast("double")
    return (ratings.where(F.col(key).isNotNull())
            .groupBy(key).agg(
                F.avg(r).alias("avg_rating"), F.max(r).alias("max_rating"),
                F.min(r).alias("min_rating"), F.count(F.lit(1)).alias("num_ratings"),
                F.sum(r).alias("total_rating_sum")))


def user_rating_stats(ratings: DataFrame) -> DataFrame:
    """Per user rating statistics over every ratings row (NULL ratings count only
    in ``num_ratings``)."""
    return _rating_stats(ratings, "user_id")


def movie_rating_stats(ratings: DataFrame) -> DataFrame:
    """Per movie rating statistics, as :func:`user_rating_stats`."""
    return _rating_stats(ratings, "movie_id")


def _fill_zero(df: DataFrame, columns) -> DataFrame:
    fills = {}
    for c in columns:
        dtype = df.schema[c].dataType.simpleString()
        fills[c] = 0.0 if dtype in ("double", "float") else 0
    return df.fillna(fills)


def user_features(events: DataFrame, ratings: DataFrame, as_of=DEFAULT_AS_OF) -> DataFrame:
    """Activity and rating statistics per user, full-outer matched on user_id.

    Numeric columns missing after the match become 0; the two dates stay NULL.
    Both sides are aggregated by user_id first, so the join is between keyed
    tables and reuses their hash partitioning.
    """
    act = user_activity(events, as_of)
    stats = user_rating_stats(ratings)
    joined = act.join(stats, "user_id", "full")
    numeric = [c for c in joined.columns if c not in ("user_id", "last_activity_date", "first_activity_date")]
    return _fill_zero(joined, numeric).select(*USER_ACTIVITY_COLUMNS, *RATING_STAT_COLUMNS)


def user_movie_interactions(events: DataFrame) -> DataFrame:
    """Per (user, movie): all events, views and the latest parsed event time."""
    ev = events.where(F.col("user_id").isNotNull() & F.col("movie_id").isNotNull())
    return ev.groupBy("user_id", "movie_id").agg(
        F.count(F.lit(1)).alias("interaction_count"),
        F.count_if(F.col("event_type") == "view").alias("view_count"),
        F.max(parse_event_time("event_timestamp")).alias("last_interaction"),
    )


def user_movie_features(events: DataFrame, ratings: DataFrame) -> DataFrame:
    """Interaction columns beside every rating row of a pair, plus pairs with only
    events (rating columns NULL) and ratings with no events (interactions NULL).

    Written as ``ratings LEFT JOIN interactions`` plus the interaction pairs no
    rating has, instead of one full outer join: the left join lets adaptive
    execution split a hot pair's ratings across tasks, and the anti join runs
    on keyed tables only.  The per-pair interaction table feeds both branches,
    so it is computed once and kept as a checkpoint (the event log is scanned
    and aggregated a single time).
    """
    from marquee.session import cut_lineage

    inter = cut_lineage(user_movie_interactions(events))
    rated = (ratings.where(F.col("user_id").isNotNull() & F.col("movie_id").isNotNull())
             .select("user_id", "movie_id", "rating", F.col("timestamp").alias("rating_timestamp")))
    with_ratings = rated.join(inter, ["user_id", "movie_id"], "left")
    rated_pairs = rated.select("user_id", "movie_id").distinct()
    only_events = (inter.join(rated_pairs, ["user_id", "movie_id"], "left_anti")
                   .withColumn("rating", F.lit(None).cast("float"))
                   .withColumn("rating_timestamp", F.lit(None).cast("timestamp")))
    cols = ["user_id", "movie_id", "interaction_count", "view_count", "last_interaction",
            "rating", "rating_timestamp"]
    return with_ratings.select(*cols).unionByName(only_events.select(*cols))


def watched_pairs(events: DataFrame) -> DataFrame:
    """Per (user, movie): how often the user viewed or clicked the movie, as ``rating``."""
    seen = events.where(F.col("event_type").isin("view", "click") & F.col("user_id").isNotNull() & F.col("movie_id").isNotNull())
    return seen.groupBy("user_id", "movie_id").agg(F.count("*").cast("float").alias("rating"))


def movie_activity(events: DataFrame) -> DataFrame:
    """Per movie: event counts by exact type, distinct users and the last
    activity date.  The distinct count is planned as a two-level aggregation, so a
    blockbuster's viewers are de-duplicated map-side before its one final row."""
    ev = events.where(F.col("movie_id").isNotNull())
    agg = ev.groupBy("movie_id").agg(
        *_type_counts(),
        F.count_distinct("user_id").alias("unique_users"),
        F.max(parse_event_time("event_timestamp")).alias("_last"),
    )
    return agg.select("movie_id", "total_events", "total_views", "total_ratings", "total_clicks",
                      "unique_users", utc_date("_last").alias("last_activity_date"))


def recent_event_filter(event_time_col, as_of, days: int):
    """Rows whose UTC event date is at most ``days`` before ``as_of`` (future
    dates included); NULL event times fail."""
    return days_before(as_of, utc_date(event_time_col)) <= F.lit(days)


def recent_events(events: DataFrame, as_of=DEFAULT_AS_OF, days: int = 7) -> DataFrame:
    """Raw event rows, unchanged, whose event date lies within ``days`` of ``as_of``."""
    return events.where(recent_event_filter(parse_event_time("event_timestamp"), as_of, days))


def movie_trending_counts(events: DataFrame, as_of=DEFAULT_AS_OF, short_days: int = 7,
                          long_days: int = 30) -> DataFrame:
    """Events per movie within ``short_days`` and ``long_days`` of ``as_of``.

    One scan: rows are filtered at the wide horizon, then both counts are
    conditional counts of the same aggregation.
    """
    age = days_before(as_of, utc_date(parse_event_time("event_timestamp")))
    ev = (events.where(F.col("movie_id").isNotNull())
          .select("movie_id", age.alias("age"))
          .where(F.col("age") <= long_days))
    return ev.groupBy("movie_id").agg(
        F.count_if(F.col("age") <= short_days).alias(f"events_{short_days}d"),
        F.count(F.lit(1)).alias(f"events_{long_days}d"),
    )


def movie_popularity(events: DataFrame, ratings: DataFrame) -> DataFrame:
    """Movie activity and rating statistics matched on movie_id, numeric gaps as 0."""
    joined = movie_activity(events).join(movie_rating_stats(ratings), "movie_id", "full")
    numeric = [c for c in joined.columns if c not in ("movie_id", "last_activity_date")]
    return _fill_zero(joined, numeric).select(
        "movie_id", "total_events", "total_views", "total_ratings", "total_clicks",
        "unique_users", "last_activity_date", *RATING_STAT_COLUMNS)


def movie_content(movies: DataFrame) -> DataFrame:
    """Catalog content columns: title, the genre array as stored, release year."""
    return movies.select("movie_id", "title", genre_array("genres").alias("genres"),
                         F.col("year").alias("release_year"))


def movie_features(events: DataFrame, ratings: DataFrame, movies: DataFrame,
                   as_of=DEFAULT_AS_OF) -> DataFrame:
    """Popularity, content and trending counts matched on movie_id, with no fill:
    every movie of any source appears once."""
    pop = movie_popularity(events, ratings)
    content = movie_content(movies)
    trend = movie_trending_counts(events, as_of)
    joined = pop.join(content, "movie_id", "full").join(trend, "movie_id", "full")
    return joined.select(
        "movie_id", "total_events", "total_views", "total_ratings", "total_clicks",
        "unique_users", "last_activity_date", *RATING_STAT_COLUMNS,
        "title", "genres", "release_year", "events_7d", "events_30d")


def user_genre_profile(ratings: DataFrame, movies: DataFrame) -> DataFrame:
    """Per user, over (rating row, genre) rows of rated catalog movies: the row
    count, the average rating and the sorted set of distinct genres."""
    rated = ratings.where(F.col("user_id").isNotNull() & F.col("movie_id").isNotNull()) \
        .select("user_id", "movie_id", "rating")
    genres = movies.where(F.col("genres").isNotNull()) \
        .select("movie_id", F.explode(genre_array("genres")).alias("genre"))
    rows = rated.join(genres, "movie_id")
    return rows.groupBy("user_id").agg(
        F.count(F.lit(1)).alias("total_events"),
        F.avg(F.col("rating").cast("double")).alias("avg_rating"),
        F.sort_array(F.collect_set("genre")).alias("genre_preferences"),
    )


def movie_rating_popularity(ratings: DataFrame) -> DataFrame:
    """Per movie: average rating and the number of rows with a rating."""
    r = F.col("rating").cast("double")
    return (ratings.where(F.col("movie_id").isNotNull())
            .groupBy("movie_id")
            .agg(F.avg(r).alias("avg_rating"), F.count(r).alias("popularity")))


def user_profile_summary(members: DataFrame, events: DataFrame, ratings: DataFrame) -> DataFrame:
    """Profile card per member: distinct movies viewed, average rating given and
    the UTC sign-up date."""
    watched = (events.where((F.col("event_type") == "view") & F.col("user_id").isNotNull())
               .groupBy("user_id").agg(F.count_distinct("movie_id").alias("movies_watched")))
    avg = (ratings.where(F.col("user_id").isNotNull())
           .groupBy("user_id").agg(F.avg(F.col("rating").cast("double")).alias("avg_rating")))
    return (members.select("user_id", "signed_up_at")
            .join(watched, "user_id", "left")
            .join(avg, "user_id", "left")
            .select("user_id", F.coalesce("movies_watched", F.lit(0)).alias("movies_watched"),
                    "avg_rating", utc_date("signed_up_at").alias("member_since")))


def members_activity_segments(members: DataFrame, events: DataFrame) -> DataFrame:
    """Members, active members and their events per normalised plan and segment."""
    per_user = (events.where(F.col("user_id").isNotNull())
                .groupBy("user_id").agg(F.count(F.lit(1)).alias("_events")))
    m = members.select(
        "user_id",
        F.coalesce(F.lower(F.trim("plan")), F.lit("unknown")).alias("plan"),
        F.coalesce(F.col("segment"), F.lit("unknown")).alias("segment"))
    return (m.join(per_user, "user_id", "left")
            .groupBy("plan", "segment")
            .agg(F.count(F.lit(1)).alias("members"),
                 F.count("_events").alias("active_members"),
                 F.coalesce(F.sum("_events"), F.lit(0)).cast("long").alias("events")))


DECIMAL_NUMBER = r"^[+-]?(\d+(\.\d*)?|\.\d+)\z"


def ratings_from_events(events: DataFrame) -> DataFrame:
    """One current rating per (user, movie) from rating events: the latest event
    time wins and a time tie goes to the higher value."""
    value = F.col("metadata").getItem("rating")
    ev = (events.where((F.col("event_type") == "rating") & F.col("user_id").isNotNull()
                       & F.col("movie_id").isNotNull() & value.rlike(DECIMAL_NUMBER))
          .select("user_id", "movie_id",
                  parse_event_time("event_timestamp").alias("event_time"),
                  value.cast("double").alias("value"))
          .where(F.col("event_time").isNotNull()))
    latest = ev.groupBy("user_id", "movie_id").agg(F.max(F.struct("event_time", "value")).alias("l"))
    return latest.select("user_id", "movie_id", F.col("l.value").cast("float").alias("rating"),
                         F.col("l.event_time").alias("timestamp"))


__all__ = [
    "user_activity", "user_rating_stats", "user_features", "user_movie_interactions",
    "user_movie_features", "movie_activity", "movie_rating_stats", "movie_trending_counts",
    "movie_popularity", "movie_content", "movie_features", "user_genre_profile",
    "movie_rating_popularity", "user_profile_summary", "members_activity_segments",
    "recent_events", "ratings_from_events", "with_event_time", "as_date",
]


def latest_pair_ratings(ratings: DataFrame) -> DataFrame:
    """One rating per (user, movie): the latest by timestamp (NULL timestamps
    last); a tie goes to the higher rating."""
    r = ratings.where(F.col("user_id").isNotNull() & F.col("movie_id").isNotNull())
    best = F.max(F.struct(F.col("timestamp").isNotNull().alias("a"), F.col("timestamp").alias("b"),
                          F.col("rating").isNotNull().alias("c"), F.col("rating").alias("d")))
    return r.groupBy("user_id", "movie_id").agg(best.alias("_l")).select(
        "user_id", "movie_id", F.col("_l.d").alias("rating"), F.col("_l.b").alias("rating_timestamp"))


def stored_pair_features(events: DataFrame, ratings: DataFrame) -> DataFrame:
    """The keyed pair table: interaction columns and the latest rating of each
    (user, movie), full-outer matched; both sides are keyed aggregates."""
    inter = user_movie_interactions(events)
    latest = latest_pair_ratings(ratings)
    return inter.join(latest, ["user_id", "movie_id"], "full").select(
        "user_id", "movie_id", "interaction_count", "view_count", "last_interaction",
        "rating", "rating_timestamp")


def genre_weekly_activity(events: DataFrame, movies: DataFrame) -> DataFrame:
    """Per ISO week (UTC, Monday start) and catalog genre (split on '|' as stored):
    events on the genre's movies and their distinct users.  Events are counted
    per movie and user first, so the genre explode multiplies keyed rows, not raw events."""
    from marquee.functions.time import floor_to

    t = parse_event_time("event_timestamp")
    ev = (events.where(F.col("movie_id").isNotNull())
          .select("movie_id", "user_id", floor_to(t, "week").alias("week_start"))
          .where(F.col("week_start").isNotNull()))
    genres = movies.where(F.col("genres").isNotNull()).select(
        "movie_id", F.explode(F.array_distinct(genre_array("genres"))).alias("genre"))
    per_movie = ev.groupBy("week_start", "movie_id").agg(F.count(F.lit(1)).alias("_n"))
    counts = per_movie.join(genres, "movie_id").groupBy("week_start", "genre").agg(
        F.sum("_n").alias("events"))
    users = (ev.where(F.col("user_id").isNotNull()).select("week_start", "movie_id", "user_id").distinct()
             .join(genres, "movie_id").groupBy("week_start", "genre")
             .agg(F.count_distinct("user_id").alias("users")))
    return counts.join(users, ["week_start", "genre"], "left").select(
        "week_start", "genre", F.col("events").cast("long").alias("events"),
        F.coalesce("users", F.lit(0)).cast("long").alias("users"))

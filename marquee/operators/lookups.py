"""Serving lookups answered for whole request tables: catalog entries, movie and
user context, watch history and trending lists."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.window import Window

from marquee.functions.genres import genre_list
from marquee.functions.time import parse_event_time
from marquee.operators import features as fops
from marquee.operators.evaluation import top_k_rows


def requests_for(requests: DataFrame, endpoint: str) -> DataFrame:
    return requests.where(F.col("endpoint") == endpoint)


def catalog_entries(movies: DataFrame) -> DataFrame:
    """Catalog rows shaped for serving: trimmed title and a clean genre list."""
    return movies.select("movie_id", F.trim("title").alias("title"),
                         genre_list("genres").alias("genres"), "description")


def movie_details(requests: DataFrame, movies: DataFrame) -> DataFrame:
    """Each movie-detail request with its catalog entry; unknown or NULL ids give
    no row."""
    reqs = requests_for(requests, "movie").select("request_id", "movie_id")
    return reqs.join(catalog_entries(movies), "movie_id").select(
        "request_id", "movie_id", "title", "genres", "description")


def movie_context(ids: DataFrame, movies: DataFrame, ratings: DataFrame) -> DataFrame:
    """Title, genres, average rating and description for a table of movie ids.
    Ids not in the catalog give no row; id 0 is an ordinary id."""
    wanted = ids.where(F.col("movie_id").isNotNull()).select("movie_id").distinct()
    entries = catalog_entries(movies).join(wanted, "movie_id", "left_semi")
    stats = fops.movie_rating_stats(ratings.join(wanted, "movie_id", "left_semi")) \
        .select("movie_id", "avg_rating")
    return entries.join(stats, "movie_id", "left").select(
        "movie_id", "title", "genres", "avg_rating", "description")


def user_history(events: DataFrame, limit: int = 20) -> DataFrame:
    """Each user's latest ``limit`` distinct viewed movies, newest first (ties by
    movie id)."""
    views = (events.where((F.col("event_type") == "view") & F.col("user_id").isNotNull()
                          & F.col("movie_id").isNotNull())
             .select("user_id", "movie_id", parse_event_time("event_timestamp").alias("t"))
             .where(F.col("t").isNotNull()))
    last = views.groupBy("user_id", "movie_id").agg(F.max("t").alias("last_viewed"))
    return top_k_rows(last, ["user_id"], limit,
                      [F.col("last_viewed").desc(), F.col("movie_id").asc()]) \
        .select("user_id", F.col("rank").cast("int").alias("rank"), "movie_id", "last_viewed")


def trending_movies(events: DataFrame, movies: DataFrame, as_of=fops.DEFAULT_AS_OF,
                    n: int = 10) -> DataFrame:
    """The ``n`` movies with the most events in the last 7 days (then 30 days, then
    smaller id), with their trimmed catalog title.  The top n is taken with a
    distributed ordered limit; only those n rows are ranked."""
    counts = fops.movie_trending_counts(events, as_of)
    order = [F.col("events_7d").desc(), F.col("events_30d").desc(), F.col("movie_id").asc()]
    top = counts.orderBy(*order).limit(n)
    titled = top.join(movies.select("movie_id", F.trim("title").alias("title")), "movie_id", "left")
    ranked = titled.withColumn("rank", F.row_number().over(Window.orderBy(*order)).cast("int"))
    return ranked.select("rank", "movie_id", "title", "events_7d", "events_30d")


def user_context(requests: DataFrame, events: DataFrame, ratings: DataFrame,
                 movies: DataFrame, history_limit: int = 20) -> DataFrame:
    """Per chat request with a user: total events and average rating (0 and 0.0
    for unknown users), preferred genres and watch history (empty when absent).

    The feature inputs are first narrowed to the requesting users with semi
    joins, so the per-user aggregates only touch their rows."""
    reqs = requests_for(requests, "chat").where(F.col("user_id").isNotNull()) \
        .select("request_id", "user_id")
    users = reqs.select("user_id").distinct()
    ev = events.join(users, "user_id", "left_semi")
    rt = ratings.join(users, "user_id", "left_semi")
    uf = fops.user_features(ev, rt).select("user_id", "total_events", "avg_rating")
    prof = fops.user_genre_profile(rt, movies).select("user_id", "genre_preferences")
    hist = (user_history(ev, history_limit)
            .groupBy("user_id")
            .agg(F.sort_array(F.collect_list(F.struct("rank", "movie_id"))).alias("_h"))
            .select("user_id", F.transform("_h", lambda x: x["movie_id"]).alias("history")))
    empty_s = F.array().cast("array<string>")
    empty_l = F.array().cast("array<bigint>")
    return (reqs.join(uf, "user_id", "left").join(prof, "user_id", "left")
            .join(hist, "user_id", "left")
            .select("request_id", "user_id",
                    F.coalesce("total_events", F.lit(0).cast("long")).alias("total_events"),
                    F.coalesce("avg_rating", F.lit(0.0)).alias("avg_rating"),
                    F.coalesce("genre_preferences", empty_s).alias("genres"),
                    F.coalesce("history", empty_l).alias("history")))

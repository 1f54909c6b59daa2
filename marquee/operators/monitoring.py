"""Serving and catalog monitoring aggregates, including the approximate ones
meant for dashboards over the whole event log."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from marquee.functions.time import hour_start, parse_event_time, utc_date


def inference_metrics(requests: DataFrame) -> DataFrame:
    """Per UTC hour and endpoint: requests, server errors (status >= 500), mean and
    max latency over requests that report one."""
    r = requests.select(hour_start("received_at").alias("hour"), "endpoint", "status_code",
                        "latency_ms")
    return r.groupBy("hour", "endpoint").agg(
        F.count(F.lit(1)).alias("requests"),
        F.count_if(F.col("status_code") >= 500).alias("errors"),
        F.avg("latency_ms").alias("avg_latency_ms"),
        F.max("latency_ms").alias("max_latency_ms"))


def approx_distinct_users_per_movie(events: DataFrame, rsd: float = 0.02) -> DataFrame:
    """HyperLogLog++ estimate of distinct users per (movie, UTC day).  Sketches are
    merged map-side, so a blockbuster costs one sketch per task, not its users."""
    t = parse_event_time("event_timestamp")
    e = (events.where(F.col("movie_id").isNotNull() & F.col("user_id").isNotNull())
         .select("movie_id", "user_id", utc_date(t).alias("day"))
         .where(F.col("day").isNotNull()))
    return e.groupBy("movie_id", "day").agg(
        F.approx_count_distinct("user_id", rsd).alias("approx_users"))


def approx_rating_quantiles(ratings: DataFrame, accuracy: int = 10000) -> DataFrame:
    """Per movie: row count and approximate rating quartiles (values taken from
    the data, rank error at most n / accuracy)."""
    r = ratings.where(F.col("movie_id").isNotNull() & F.col("rating").isNotNull()) \
        .select("movie_id", F.col("rating").cast("double").alias("rating"))
    q = F.percentile_approx("rating", [0.25, 0.5, 0.75], accuracy)
    agg = r.groupBy("movie_id").agg(F.count(F.lit(1)).alias("n"), q.alias("q"))
    return agg.select("movie_id", "n", F.col("q")[0].alias("q25"), F.col("q")[1].alias("q50"),
                      F.col("q")[2].alias("q75"))

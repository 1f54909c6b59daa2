"""Training rows with what was known just before each of them."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from marquee.functions.time import hour_start, parse_event_time


def _with_earlier(rows: DataFrame, ratings: DataFrame, events: DataFrame, key: str, name: str) -> DataFrame:
    """Add number and mean of the earlier ratings and number of the earlier events with the same ``key``.

    Time is cut into hours.  What came in earlier hours is a running total over the
    small table of (key, hour) sums; only the rows of one hour are put in order.  So a
    user or movie with much of the table is spread over as many tasks as it has hours."""
    def changes(table: DataFrame) -> DataFrame:
        seen = events.where(F.col(key).isNotNull()).select(key, F.col("event_time").alias("timestamp"), F.lit(1).alias("event"))
        return table.unionByName(seen, allowMissingColumns=True).withColumn("hour", hour_start("timestamp"))

    value = F.col("rating").cast("double")
    sums = {"ratings": F.count(value), "sum": F.sum(value), "events": F.count("event")}
    before = Window.partitionBy(key).orderBy("hour").rowsBetween(Window.unboundedPreceding, -1)
    hours = changes(ratings.select(key, "rating", "timestamp")).groupBy(key, "hour").agg(*(s.alias(n) for n, s in sums.items())).select(
        key, "hour", *(F.coalesce(F.sum(n).over(before), F.lit(0)).alias(f"{n}_before") for n in sums))
    inside = Window.partitionBy(key, "hour").orderBy(F.unix_micros("timestamp")).rangeBetween(Window.unboundedPreceding, -1)
    ordered = changes(rows).select("*", *(F.coalesce(s.over(inside), F.lit(0)).alias(f"{n}_inside") for n, s in sums.items()))
    total = {n: F.col(f"{n}_before") + F.col(f"{n}_inside") for n in sums}
    return ordered.where("event is null").join(hours, [key, "hour"]).select(
        *rows.columns, total["ratings"].alias(f"{name}_ratings"),
        F.when(total["ratings"] > 0, total["sum"] / total["ratings"]).alias(f"{name}_avg_rating"),
        total["events"].alias(f"{name}_events"))


def training_set_asof(ratings: DataFrame, raw_events: DataFrame) -> DataFrame:
    """Every complete rating with the history of its user and of its movie up to, but not including, its timestamp.

    Repeated rows stay and count each time.  Without history, counts are 0 and means
    NULL.  Events without a readable time are left out, as are ratings that lack a value."""
    rows = ratings.select("user_id", "movie_id", F.col("rating").cast("float").alias("rating"), "timestamp").where(
        "user_id is not null and movie_id is not null and timestamp is not null and rating is not null and not isnan(rating)")
    events = raw_events.select("user_id", "movie_id", parse_event_time("event_timestamp").alias("event_time")).where("event_time is not null")
    known = _with_earlier(rows, rows, events, "user_id", "user")
    known = _with_earlier(known, rows, events, "movie_id", "movie")
    return known.select(*rows.columns, "user_ratings", "user_avg_rating", "movie_ratings", "movie_avg_rating", "user_events", "movie_events")

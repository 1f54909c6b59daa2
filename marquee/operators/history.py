"""Movie activity day by day, extended with new days instead of computed again.

Counts and the latest event time of a day can be added to those before it.  Distinct
users can't, so the pairs of movie and user seen so far are kept; a new day
adds the pairs that aren't among them.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from marquee.functions.time import parse_event_time, utc_date
from marquee.session import cut_lineage
from marquee.sources.keyed import describe, merge_keyed, read_keyed
from marquee.sources.store import file_system

COUNTS = ["total_events", "total_views", "total_ratings", "total_clicks", "unique_users"]


def extend_movie_history(events: DataFrame, store: str) -> DataFrame:
    """Add the days after the last stored one and return the whole history.

    A row arrives on the UTC date of ``processed_at``.  Each movie has a row for every
    day on which rows of it arrived, with its counts, distinct users and latest
    event date so far.  Only new days' events are read, with the latest state of each movie and
    the known pairs.  All days at once or one by one give the same table, and a
    stored day is never changed.

    The latest states are written last and tell which days are done, so a run that
    broke off is repeated without harm."""
    spark, history, latest, pairs = events.sparkSession, f"{store}/history", f"{store}/latest", f"{store}/pairs"
    last = read_keyed(spark, latest).agg(F.max("arrival_date")).first()[0] if describe(spark, latest) else None
    if last:
        events = events.where(F.col("processed_at") >= F.timestamp_seconds(F.unix_date(F.lit(last)).cast("long") * 86400 + 86400))
    kind = F.col("event_type")
    new = events.where("movie_id is not null").select(
        "movie_id", "user_id", utc_date("processed_at").alias("arrival_date"), "event_type",
        parse_event_time("event_timestamp").alias("event_time"))
    daily = new.groupBy("movie_id", "arrival_date").agg(
        F.count("*").alias("total_events"), *(F.count_if(kind == name).alias(f"total_{name}s") for name in ("view", "rating", "click")),
        F.max("event_time").alias("last_event_time"))
    users = new.where("user_id is not null").groupBy("movie_id", "user_id").agg(F.min("arrival_date").alias("arrival_date"))
    fs, folder = file_system(spark, pairs)
    if last and fs.exists(folder):
        # Pairs of a later date are left from a run that broke off.
        users = users.join(spark.read.parquet(pairs).where(F.col("arrival_date") <= F.lit(last)), ["movie_id", "user_id"], "left_anti")
    users = cut_lineage(users)
    daily = daily.join(users.groupBy("movie_id", "arrival_date").agg(F.count("*").alias("unique_users")), ["movie_id", "arrival_date"], "left")
    rows = daily.withColumn("new", F.lit(True))
    if last:
        rows = rows.unionByName(read_keyed(spark, latest).withColumn("new", F.lit(False)))
    so_far = Window.partitionBy("movie_id").orderBy("arrival_date")
    rows = cut_lineage(rows.select("arrival_date", "movie_id", *(F.coalesce(F.sum(c).over(so_far), F.lit(0)).alias(c) for c in COUNTS),
                                   F.max("last_event_time").over(so_far).alias("last_event_time"), "new").where("new").drop("new"))
    if rows.isEmpty() and last:
        return read_keyed(spark, history)
    users.write.mode("append").parquet(pairs)
    stored = merge_keyed(rows.select("arrival_date", "movie_id", *COUNTS, utc_date("last_event_time").alias("last_activity_date")),
                         history, ["arrival_date", "movie_id"], "Activity of each movie as known at the end of each day", split=["arrival_date"])
    newest = F.row_number().over(Window.partitionBy("movie_id").orderBy(F.desc("arrival_date"))) == 1
    merge_keyed(rows.withColumn("newest", newest).where("newest").drop("newest"), latest, ["movie_id"], "Latest activity of each movie")
    return stored

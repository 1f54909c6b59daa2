"""What users do next: follow-up viewings, sessions, weekly retention and conversion."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from marquee.functions.time import floor_to, parse_event_time, utc_date
from marquee.operators.evaluation import top_k_rows

_MICROS_PER_HOUR = 3_600_000_000


def watch_next(events: DataFrame, k: int = 10) -> DataFrame:
    """For every movie, the ``k`` movies that most users viewed directly after it.

    Viewings are ordered within a user's day, and days are joined end to start,
    so a very active user is spread over as many tasks as there are active days.
    Repeated events sort side by side and so never add a step."""
    views = (events.where((F.col("event_type") == "view") & F.col("user_id").isNotNull()
                          & F.col("movie_id").isNotNull())
             .select("user_id", "movie_id", parse_event_time("event_timestamp").alias("t"))
             .where(F.col("t").isNotNull()).withColumn("day", floor_to("t", "day")))
    in_day = Window.partitionBy("user_id", "day").orderBy("t", "movie_id")
    within = views.select("user_id", "movie_id", F.lead("movie_id").over(in_day).alias("next_movie_id"))
    viewing = F.struct("t", "movie_id")
    days = views.groupBy("user_id", "day").agg(F.min(viewing).alias("first"), F.max(viewing).alias("last"))
    across = days.select("user_id", F.col("last.movie_id").alias("movie_id"), F.lead("first.movie_id").over(
        Window.partitionBy("user_id").orderBy("day")).alias("next_movie_id"))
    steps = within.union(across).where(F.col("movie_id") != F.col("next_movie_id")).distinct()
    counts = steps.groupBy("movie_id", "next_movie_id").agg(F.count(F.lit(1)).alias("users"))
    return (top_k_rows(counts, ["movie_id"], k, [F.col("users").desc(), F.col("next_movie_id").asc()])
            .select("movie_id", "rank", "next_movie_id", "users"))


def user_sessions(events: DataFrame, gap_minutes: int = 30) -> DataFrame:
    """Each user's sessions: longest runs of events that come at most ``gap_minutes`` after one another.

    Repeated events count once.  Runs are found within a user's day, and only
    the ends of days are then compared, so a very active user is spread over as
    many tasks as there are active days."""
    longer = lambda t, before: F.unix_micros(t) - F.unix_micros(before) > gap_minutes * 60_000_000
    distinct = (events.where(F.col("user_id").isNotNull())
                .select("user_id", "movie_id", "event_type", parse_event_time("event_timestamp").alias("t"))
                .where(F.col("t").isNotNull()).withColumn("day", floor_to("t", "day"))
                .repartition("user_id", "day").distinct())
    in_day = Window.partitionBy("user_id", "day").orderBy("t")
    opened = distinct.withColumn("opened", F.when(longer(F.col("t"), F.lag("t").over(in_day)), F.col("t")))
    # NULL for the run that opens the day, which may go on from an earlier day.
    runs = opened.withColumn("run", F.max("opened").over(in_day))
    parts = runs.groupBy("user_id", "day", "run", "movie_id").agg(
        F.min("t").alias("first"), F.max("t").alias("last"), F.count(F.lit(1)).alias("events"),
        F.count_if(F.col("event_type") == "view").alias("views"))
    by_day = Window.partitionBy("user_id").orderBy("day")
    days = parts.groupBy("user_id", "day").agg(
        F.min("first").alias("first"), F.max("last").alias("last"), F.max("run").alias("last_run"))
    yesterday = F.lag("last").over(by_day)
    days = days.withColumn("new", F.when(yesterday.isNull() | longer(F.col("first"), yesterday), F.col("first")))
    going_on = F.last(F.coalesce("last_run", "new"), ignorenulls=True).over(
        by_day.rowsBetween(Window.unboundedPreceding, -1))
    openings = days.select("user_id", "day", F.coalesce("new", going_on).alias("opening"))
    return (parts.join(openings, ["user_id", "day"])
            .groupBy("user_id", F.coalesce("run", "opening").alias("session_start"))
            .agg(F.max("last").alias("session_end"), F.sum("events").alias("events"),
                 F.count_distinct("movie_id").alias("movies"), F.sum("views").alias("views")))


def weekly_retention(events: DataFrame) -> DataFrame:
    """Of the users first seen in a week (Monday, UTC), how many are active in each later week."""
    week = utc_date(floor_to(parse_event_time("event_timestamp"), "week"))
    active = (events.select("user_id", week.alias("week"))
              .where(F.col("user_id").isNotNull() & F.col("week").isNotNull()).distinct())
    since = active.withColumn("cohort_week", F.min("week").over(Window.partitionBy("user_id")))
    counts = (since.withColumn("weeks_after", (F.datediff("week", "cohort_week") / 7).cast("int"))
              .groupBy("cohort_week", "weeks_after").agg(F.count(F.lit(1)).alias("active_users")))
    # Everyone is active in the cohort's own week.
    everyone = F.max("active_users").over(Window.partitionBy("cohort_week"))
    return counts.select("cohort_week", "weeks_after", everyone.alias("cohort_users"), "active_users",
                         (F.col("active_users") / everyone).alias("retention"))


def model_version_conversion(requests: DataFrame, events: DataFrame, hours: int = 24) -> DataFrame:
    """Per served model version, the share of recommendation requests followed by a
    view of the same user within ``hours``.

    Time is cut into slots of that length.  The view that decides a request lies
    in its own slot or is the first one of the next slot, so a user's history is
    never gathered in one place."""
    period = hours * _MICROS_PER_HOUR

    def slotted(df: DataFrame) -> DataFrame:
        return df.where(F.col("at").isNotNull()).withColumn("slot", F.col("at") - F.pmod("at", F.lit(period)))

    asked = slotted(
        requests.where((F.col("endpoint") == "recommendations") & F.col("user_id").isNotNull()
                       & F.col("model_version").isNotNull())
        .select("user_id", F.unix_micros("received_at").alias("at"), "model_version"))
    views = slotted(
        events.where((F.col("event_type") == "view") & F.col("user_id").isNotNull())
        .select("user_id", F.unix_micros(parse_event_time("event_timestamp")).alias("at")))
    first = views.groupBy("user_id", "slot").agg(F.min("at").alias("at")).select(
        "user_id", "at", (F.col("slot") - period).alias("slot"))
    seen = views.unionByName(first).withColumn("view", F.col("at"))
    later = (Window.partitionBy("user_id", "slot").orderBy(F.col("at").desc())
             .rangeBetween(Window.unboundedPreceding, -1))
    waits = (asked.unionByName(seen, allowMissingColumns=True)
             .withColumn("wait", F.min("view").over(later) - F.col("at"))
             .where(F.col("model_version").isNotNull()))
    per_version = waits.groupBy("model_version").agg(
        F.count(F.lit(1)).alias("requests"), F.count_distinct("user_id").alias("users"),
        F.count_if(F.col("wait") <= period).alias("converted"))
    return per_version.withColumn("conversion_rate", F.col("converted") / F.col("requests"))

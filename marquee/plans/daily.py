"""The daily jobs: the feature store refresh and the model cycle built on it."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from marquee.operators import drift as drift_ops
from marquee.operators import evaluation as eval_ops
from marquee.operators import features as fops
from marquee.operators.history import extend_movie_history
from marquee.plans import recommend as rec_jobs
from marquee.plans.drift import BASELINE, CURRENT, DATE_COL
from marquee.plans.features import USER_MOVIE_INTERACTIONS_SQL
from marquee.plans.sqlparts import event_time, utc_date
from marquee.session import new_work_dir
from marquee.sources.store import upsert_table
from marquee.sources.tables import read_table

AS_OF = fops.DEFAULT_AS_OF


def refresh_feature_store(events: DataFrame, ratings: DataFrame, movies: DataFrame, store: str,
                          as_of=AS_OF) -> dict[str, DataFrame]:
    """Recompute the user, pair and movie feature tables and upsert each into its
    keyed table under ``store`` (new snapshots; keys checked before writing)."""
    spark = events.sparkSession
    return {
        "user_features": upsert_table(spark, f"{store}/user_features",
                                      fops.user_features(events, ratings, as_of), ["user_id"]),
        "user_movie_features": upsert_table(spark, f"{store}/user_movie_features",
                                            fops.stored_pair_features(events, ratings),
                                            ["user_id", "movie_id"]),
        "movie_features": upsert_table(spark, f"{store}/movie_features",
                                       fops.movie_features(events, ratings, movies, as_of),
                                       ["movie_id"]),
    }


def feature_store_refresh(spark: SparkSession, root: str, store: str | None = None,
                          as_of=AS_OF) -> DataFrame:
    """Refresh the three feature tables; returns the stored pair table."""
    store = store or new_work_dir(spark, "feature_store")
    tables = refresh_feature_store(read_table(spark, root, "raw_events"),
                                   read_table(spark, root, "ratings"),
                                   read_table(spark, root, "movies"), store, as_of)
    return tables["user_movie_features"]


def movie_activity_history(spark: SparkSession, root: str, out: str | None = None) -> DataFrame:
    """Each movie's activity as known at the end of every day on which events of it arrived.

    Called again with the same ``out``, it reads only events of days that aren't stored yet."""
    return extend_movie_history(read_table(spark, root, "raw_events"), out or new_work_dir(spark, "movie_history"))


def daily_model_cycle(spark: SparkSession, root: str, out: str | None = None,
                      as_of=AS_OF, max_rmse: float = 1.0) -> DataFrame:
    """Refresh features, train and evaluate a new run, gate the latest run, pick
    the best run, compare champion and challenger, check snapshot drift and
    decide promotion.  Returns one summary row; every step's output is written
    under ``out``."""
    out = out or new_work_dir(spark, "daily")
    events, ratings = read_table(spark, root, "raw_events"), read_table(spark, root, "ratings")
    movies = read_table(spark, root, "movies")
    tables = refresh_feature_store(events, ratings, movies, f"{out}/feature_store", as_of)
    trained = rec_jobs.als_train_evaluate(spark, root, out=f"{out}/training")
    new_runs = spark.read.parquet(f"{out}/training/training_runs").select(
        "run_id", "run_name", "experiment", "status", "started_at", "ended_at", "params")
    new_preds = spark.read.parquet(f"{out}/training/run_predictions").select(
        "run_id", "user_id", "movie_id", "rating", "prediction",
        F.lit(None).cast("timestamp").alias("timestamp"))
    runs = read_table(spark, root, "training_runs").unionByName(new_runs)
    preds = read_table(spark, root, "run_predictions").unionByName(new_preds)
    gate = eval_ops.quality_gate(runs, preds, max_rmse)
    best = eval_ops.best_run_choice(runs, preds)
    cc = eval_ops.champion_challenger(runs, preds)
    snaps = read_table(spark, root, "user_feature_snapshots")
    roles = drift_ops.column_roles(snaps, exclude=(DATE_COL,))
    sides = drift_ops.snapshot_sides(snaps, BASELINE, CURRENT, DATE_COL)
    report = drift_ops.require_both_sides(sides, drift_ops.drift_report(
        drift_ops.drift_numeric(sides, roles), drift_ops.drift_categorical(sides, roles)))
    counts = {name: df.agg(F.count(F.lit(1)).alias(f"{name}_rows")) for name, df in tables.items()}
    # Every part below is a single-row aggregate; a constant key lines them up.
    k = F.lit(0).alias("_k")
    parts = [
        trained.select(k, F.col("run_name").alias("trained_run_name"),
                       F.col("rmse").alias("trained_rmse")),
        gate.select(k, F.col("run_id").alias("gate_run_id"), F.col("passed").alias("gate_passed")),
        best.select(k, F.col("b.run_id").alias("best_run_id"), F.col("b.rmse").alias("best_rmse")),
        cc.select(k, "champion_run_id", "challenger_run_id", "promote"),
        report.select(k, "drift_score", "has_drift"),
        *[c.select(k, "*") for c in counts.values()],
    ]
    summary = parts[0]
    for p in parts[1:]:
        summary = summary.join(p, "_k")
    summary = summary.withColumn("deploy", F.col("gate_passed") & F.col("promote")).drop("_k")
    summary.write.parquet(f"{out}/summary")
    return spark.read.parquet(f"{out}/summary")


FEATURE_STORE_REFRESH_SQL = f"""
WITH i AS ({USER_MOVIE_INTERACTIONS_SQL}),
r AS (SELECT user_id, movie_id, rating, "timestamp" AS rating_timestamp,
             row_number() OVER (PARTITION BY user_id, movie_id
                                ORDER BY "timestamp" DESC NULLS LAST, rating DESC NULLS LAST) AS rk
      FROM ratings WHERE user_id IS NOT NULL AND movie_id IS NOT NULL),
l AS (SELECT * FROM r WHERE rk = 1)
SELECT coalesce(i.user_id, l.user_id) AS user_id, coalesce(i.movie_id, l.movie_id) AS movie_id,
       interaction_count, view_count, last_interaction, rating, rating_timestamp
FROM i FULL OUTER JOIN l ON i.user_id = l.user_id AND i.movie_id = l.movie_id
"""

MOVIE_ACTIVITY_HISTORY_SQL = f"""
WITH e AS (SELECT movie_id, user_id, event_type, {utc_date('processed_at')} AS arrival_date,
                  {event_time('event_timestamp')} AS t
           FROM raw_events WHERE movie_id IS NOT NULL),
d AS (SELECT arrival_date, movie_id, count(*) AS events, count(*) FILTER (WHERE event_type = 'view') AS views,
             count(*) FILTER (WHERE event_type = 'rating') AS ratings,
             count(*) FILTER (WHERE event_type = 'click') AS clicks, max(t) AS t
      FROM e GROUP BY ALL),
f AS (SELECT movie_id, arrival_date, count(*) AS users
      FROM (SELECT movie_id, user_id, min(arrival_date) AS arrival_date FROM e WHERE user_id IS NOT NULL GROUP BY ALL)
      GROUP BY ALL)
SELECT arrival_date, movie_id, CAST(sum(events) OVER w AS BIGINT) AS total_events,
       CAST(sum(views) OVER w AS BIGINT) AS total_views, CAST(sum(ratings) OVER w AS BIGINT) AS total_ratings,
       CAST(sum(clicks) OVER w AS BIGINT) AS total_clicks,
       CAST(sum(coalesce(users, 0)) OVER w AS BIGINT) AS unique_users, {utc_date('max(t) OVER w')} AS last_activity_date
FROM d LEFT JOIN f USING (movie_id, arrival_date)
WINDOW w AS (PARTITION BY movie_id ORDER BY arrival_date)
"""

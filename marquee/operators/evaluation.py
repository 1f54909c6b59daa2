"""Model quality from prediction tables tagged with a ``run_id``.

Every metric is an exact aggregate grouped by run (and period or segment), so
the work is one partial aggregation per input partition plus a small shuffle.
Run selection (latest, best, champion) is done with struct max/min aggregates
over the runs table, never by collecting rows to the driver.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.window import Window

from marquee.functions.time import floor_to


def usable(predictions: DataFrame) -> DataFrame:
    """Rows with a rating and a non-NaN prediction (repeats kept)."""
    return predictions.where(F.col("rating").isNotNull() & F.col("prediction").isNotNull()
                             & ~F.isnan("prediction"))


def relevant_ratings(ratings: DataFrame, threshold: float = 4.0) -> DataFrame:
    """Held-out rows that count as relevant: rating at least ``threshold``."""
    return ratings.where(F.col("rating") >= threshold)


def _err() -> Column:
    return F.col("prediction").cast("double") - F.col("rating").cast("double")


def error_metrics() -> list[Column]:
    e = _err()
    return [F.count(F.lit(1)).alias("n"), F.avg(F.abs(e)).alias("mae"),
            F.sqrt(F.avg(e * e)).alias("rmse")]


def rating_rmse(predictions: DataFrame, by=("run_id",)) -> DataFrame:
    e = _err()
    return usable(predictions).groupBy(*by).agg(
        F.sqrt(F.avg(e * e)).alias("rmse"), F.count(F.lit(1)).alias("n"))


def rating_mae(predictions: DataFrame, by=("run_id",)) -> DataFrame:
    return usable(predictions).groupBy(*by).agg(
        F.avg(F.abs(_err())).alias("mae"), F.count(F.lit(1)).alias("n"))


def top_k_rows(scored: DataFrame, group_cols, k: int, order_cols) -> DataFrame:
    """Rows ranked 1..k within each group (``rank`` column).

    The rank filter with a literal k lets Spark insert a partial group limit
    before the shuffle, so a hot group sends at most k rows per map task."""
    w = Window.partitionBy(*group_cols).orderBy(*order_cols)
    return scored.withColumn("rank", F.row_number().over(w)).where(F.col("rank") <= F.lit(k))


def precision_at_k_by_run(predictions: DataFrame, k: int = 10, threshold: float = 4.0) -> DataFrame:
    """Per run: recommendation rows (each user's k highest non-NaN predictions,
    ties by movie id), their hits against relevant held-out rows (rating at least
    ``threshold``; repeated relevant rows count again) and the ratio."""
    scored = predictions.where(F.col("prediction").isNotNull() & ~F.isnan("prediction"))
    recs = top_k_rows(scored, ["run_id", "user_id"], k,
                      [F.col("prediction").desc(), F.col("movie_id").asc()]) \
        .select("run_id", "user_id", "movie_id")
    relevant = (relevant_ratings(predictions, threshold)
                .groupBy("run_id", "user_id", "movie_id").agg(F.count(F.lit(1)).alias("_m")))
    per_run = (recs.join(relevant, ["run_id", "user_id", "movie_id"], "left")
               .groupBy("run_id").agg(F.coalesce(F.sum("_m"), F.lit(0)).cast("long").alias("hits"),
                                      F.count(F.lit(1)).alias("recommended")))
    runs = predictions.select("run_id").distinct()
    return (runs.join(per_run, "run_id", "left")
            .select("run_id", F.coalesce("hits", F.lit(0)).cast("long").alias("hits"),
                    F.coalesce("recommended", F.lit(0)).cast("long").alias("recommended"))
            .withColumn("precision_at_k",
                        F.when(F.col("recommended") > 0,
                               F.col("hits") / F.col("recommended")).otherwise(F.lit(0.0))))


def _latest(runs: DataFrame) -> Column:
    return F.max(F.struct("started_at", "run_id"))


def quality_gate(runs: DataFrame, predictions: DataFrame, max_rmse: float = 1.0) -> DataFrame:
    """The latest run (greatest start, ties by larger run_id, any status) and
    whether its RMSE is strictly below ``max_rmse``; a missing RMSE fails.  An
    empty runs table raises an error when the result is computed."""
    latest = runs.agg(_latest(runs).alias("l"), F.count(F.lit(1)).alias("_runs")).select(
        F.when(F.col("_runs") > 0, F.col("l.run_id"))
        .otherwise(F.raise_error(F.lit("quality gate: the runs table is empty")).cast("string"))
        .alias("run_id"))
    rmse = rating_rmse(predictions.join(F.broadcast(latest), "run_id", "left_semi"))
    return (latest.join(rmse, "run_id", "left")
            .select("run_id", "rmse",
                    F.coalesce(F.col("rmse") < F.lit(max_rmse), F.lit(False)).alias("passed")))


def best_run_choice(runs: DataFrame, predictions: DataFrame) -> DataFrame:
    """One row whose struct ``b`` (rmse, run_id, run_name) is the FINISHED run with
    the lowest RMSE, ties by smaller run_id; ``b`` is NULL without candidates."""
    finished = runs.where(F.col("status") == "FINISHED").select("run_id", "run_name")
    cand = finished.join(rating_rmse(predictions), "run_id")
    return cand.agg(F.min(F.struct("rmse", "run_id", "run_name")).alias("b"))


def best_run(runs: DataFrame, predictions: DataFrame) -> DataFrame:
    """The FINISHED run with the lowest RMSE (ties by smaller run_id); no row when
    no finished run has usable predictions."""
    best = best_run_choice(runs, predictions)
    return best.where(F.col("b").isNotNull()).select("b.run_id", "b.run_name", "b.rmse")


def pair_means(predictions: DataFrame) -> DataFrame:
    """Per run and pair: mean prediction and mean rating over usable rows."""
    return usable(predictions).groupBy("run_id", "user_id", "movie_id").agg(
        F.avg(F.col("prediction").cast("double")).alias("prediction"),
        F.avg(F.col("rating").cast("double")).alias("rating"))


def champion_challenger(runs: DataFrame, predictions: DataFrame) -> DataFrame:
    """Compare the newest FINISHED run (challenger) with the best earlier FINISHED
    run (champion) on the pairs both scored, and decide promotion.

    The two run ids are one-row aggregates; they are joined back as broadcast
    one-row tables, so the prediction tables are only filtered, grouped by pair
    and joined on (user, movie)."""
    finished = runs.where(F.col("status") == "FINISHED")
    chal = finished.agg(F.max(F.struct("started_at", "run_id")).alias("c")).select(
        F.lit(0).alias("_k"), F.col("c.run_id").alias("challenger_run_id"),
        F.col("c.started_at").alias("_cs"))
    rmse = rating_rmse(predictions).select("run_id", "rmse")
    earlier = finished.join(F.broadcast(chal), F.col("started_at") < F.col("_cs"))
    champ = (earlier.join(rmse, "run_id")
             .agg(F.min(F.struct("rmse", "run_id")).alias("b"))
             .select(F.lit(0).alias("_k"), F.col("b.run_id").alias("champion_run_id")))
    # Both sides are single-row aggregates; the constant key pairs them up.
    ids = chal.select("_k", "challenger_run_id").join(champ, "_k")
    pairs = pair_means(predictions)
    champ_pairs = pairs.join(F.broadcast(ids.select(F.col("champion_run_id").alias("run_id"))),
                             "run_id", "left_semi") \
        .select("user_id", "movie_id", F.col("prediction").alias("p0"), F.col("rating").alias("r"))
    chal_pairs = pairs.join(F.broadcast(ids.select(F.col("challenger_run_id").alias("run_id"))),
                            "run_id", "left_semi") \
        .select("user_id", "movie_id", F.col("prediction").alias("p1"))
    shared = champ_pairs.join(chal_pairs, ["user_id", "movie_id"])
    e0 = F.col("p0") - F.col("r")
    e1 = F.col("p1") - F.col("r")
    stats = shared.agg(F.count(F.lit(1)).alias("shared_pairs"),
                       F.sqrt(F.avg(e0 * e0)).alias("champion_rmse"),
                       F.sqrt(F.avg(e1 * e1)).alias("challenger_rmse"))
    out = ids.join(stats.withColumn("_k", F.lit(0)), "_k")
    promote = (F.when(F.col("challenger_run_id").isNull(), F.lit(False))
               .when(F.col("champion_run_id").isNull(), F.lit(True))
               .when(F.col("shared_pairs") == 0, F.lit(False))
               .otherwise(F.col("challenger_rmse") < F.col("champion_rmse")))
    return out.select(
        "champion_run_id", "challenger_run_id",
        F.col("shared_pairs").cast("long").alias("shared_pairs"),
        F.when(F.col("champion_run_id").isNotNull(), F.col("champion_rmse")).alias("champion_rmse"),
        F.when(F.col("champion_run_id").isNotNull(), F.col("challenger_rmse")).alias("challenger_rmse"),
        promote.alias("promote"))


def error_over_time(predictions: DataFrame, period: str = "day") -> DataFrame:
    """MAE and RMSE per run and UTC period of the rating time."""
    p = usable(predictions).withColumn("period_start", floor_to("timestamp", period))
    return p.groupBy("run_id", "period_start").agg(*error_metrics())


def error_by_segment(predictions: DataFrame, members: DataFrame) -> DataFrame:
    """MAE and RMSE per run and member segment ('unknown' without a member row or
    segment).  Members is a dimension keyed by user_id."""
    seg = members.select("user_id", "segment")
    p = usable(predictions).join(seg, "user_id", "left").withColumn(
        "segment", F.coalesce("segment", F.lit("unknown")))
    return p.groupBy("run_id", "segment").agg(*error_metrics())


def _ratio(num: Column, den: Column) -> Column:
    return F.when(den > 0, num / den).otherwise(F.lit(0.0))


def model_drift(runs: DataFrame, predictions: DataFrame, threshold: float = 4.0,
                tolerance: float = 0.05) -> DataFrame:
    """Classification quality (target: rating >= threshold, predicted: prediction >=
    threshold) of the earliest and the latest FINISHED run, and whether the F-score
    fell by more than ``tolerance``."""
    finished = runs.where(F.col("status") == "FINISHED")
    sides = finished.agg(F.min(F.struct("started_at", "run_id")).alias("b"),
                         F.max(F.struct("started_at", "run_id")).alias("c")).select(
        F.explode(F.array(F.struct(F.lit("baseline").alias("side"), F.col("b.run_id").alias("run_id")),
                          F.struct(F.lit("current").alias("side"), F.col("c.run_id").alias("run_id"))))
        .alias("s")).select("s.*").where(F.col("run_id").isNotNull())
    actual = F.col("rating") >= threshold
    predicted = F.col("prediction") >= threshold
    counts = (usable(predictions).join(F.broadcast(sides.select("run_id").distinct()), "run_id", "left_semi")
              .groupBy("run_id").agg(
                  F.count(F.lit(1)).alias("n"),
                  F.count_if(actual & predicted).alias("tp"),
                  F.count_if(~actual & predicted).alias("fp"),
                  F.count_if(actual & ~predicted).alias("fn"),
                  F.count_if(~actual & ~predicted).alias("tn")))
    m = sides.join(counts, "run_id", "left").fillna(0, ["n", "tp", "fp", "fn", "tn"])
    precision = _ratio(F.col("tp"), F.col("tp") + F.col("fp"))
    recall = _ratio(F.col("tp"), F.col("tp") + F.col("fn"))
    m = m.select("side", "run_id", "n",
                 _ratio(F.col("tp") + F.col("tn"), F.col("n")).alias("accuracy"),
                 precision.alias("precision"), recall.alias("recall"))
    m = m.withColumn("f1", _ratio(2 * F.col("precision") * F.col("recall"),
                                  F.col("precision") + F.col("recall")))
    w = Window.partitionBy(F.lit(1))
    base_f1 = F.max(F.when(F.col("side") == "baseline", F.col("f1"))).over(w)
    cur_f1 = F.max(F.when(F.col("side") == "current", F.col("f1"))).over(w)
    return m.withColumn("drifted", F.coalesce((base_f1 - cur_f1) > F.lit(tolerance), F.lit(False)))


def prediction_drift(runs: DataFrame, predictions: DataFrame, buckets: int | None = None) -> DataFrame:
    """Shift of the prediction distribution between the earliest and the latest
    FINISHED run, without using targets: KS and Wasserstein-1 over the baseline
    standard deviation on non-NaN predictions (repeats count)."""
    from marquee.operators.drift import drift_numeric

    finished = runs.where(F.col("status") == "FINISHED")
    ids = finished.agg(F.min(F.struct("started_at", "run_id")).alias("b"),
                       F.max(F.struct("started_at", "run_id")).alias("c")).select(
        F.col("b.run_id").alias("baseline_run_id"), F.col("c.run_id").alias("current_run_id"))
    p = predictions.where(F.col("prediction").isNotNull() & ~F.isnan("prediction")).select(
        "run_id", F.col("prediction").cast("double").alias("prediction"))
    base = p.join(F.broadcast(ids.select(F.col("baseline_run_id").alias("run_id"))), "run_id",
                  "left_semi").withColumn("_side", F.lit("baseline"))
    cur = p.join(F.broadcast(ids.select(F.col("current_run_id").alias("run_id"))), "run_id",
                 "left_semi").withColumn("_side", F.lit("current"))
    stats = drift_numeric(base.unionByName(cur), {"prediction": "numerical"}, buckets)
    return ids.withColumn("_k", F.lit(0)).join(stats.withColumn("_k", F.lit(0)), "_k").select(
        "baseline_run_id", "current_run_id", "ks", "wasserstein", "drifted")


def run_leaderboard(runs: DataFrame, predictions: DataFrame, k: int = 10,
                    threshold: float = 4.0) -> DataFrame:
    """Every tracked run with its parameters and held-out metrics (RMSE, MAE,
    usable rows, precision at k); metrics are NULL for runs without usable
    predictions.  Ordered views are left to the reader."""
    errors = usable(predictions).groupBy("run_id").agg(*error_metrics())
    prec = precision_at_k_by_run(predictions, k, threshold).select(
        "run_id", F.col("precision_at_k").alias(f"precision_at_{k}"))
    params = F.col("params")
    return (runs.join(errors, "run_id", "left").join(prec, "run_id", "left")
            .select("run_id", "run_name", "status", "started_at",
                    params["rank"].try_cast("int").alias("rank"),
                    params["maxIter"].try_cast("int").alias("max_iter"),
                    params["regParam"].try_cast("double").alias("reg_param"),
                    "n", "rmse", "mae", f"precision_at_{k}"))

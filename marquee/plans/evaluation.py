"""Model evaluation and selection jobs over tracked runs and their held-out
predictions."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from marquee.operators import evaluation as ops
from marquee.plans.sqlparts import day_start
from marquee.sources.tables import read_table


def _preds(spark, root):
    return read_table(spark, root, "run_predictions")


def _runs(spark, root):
    return read_table(spark, root, "training_runs")


def rating_rmse_by_run(spark: SparkSession, root: str) -> DataFrame:
    return ops.rating_rmse(_preds(spark, root))


def rating_mae_by_run(spark: SparkSession, root: str) -> DataFrame:
    return ops.rating_mae(_preds(spark, root))


def precision_at_k_by_run(spark: SparkSession, root: str, k: int = 10,
                          threshold: float = 4.0) -> DataFrame:
    return ops.precision_at_k_by_run(_preds(spark, root), k, threshold)


def quality_gate(spark: SparkSession, root: str, max_rmse: float = 1.0) -> DataFrame:
    return ops.quality_gate(_runs(spark, root), _preds(spark, root), max_rmse)


def best_run(spark: SparkSession, root: str) -> DataFrame:
    return ops.best_run(_runs(spark, root), _preds(spark, root))


def champion_challenger(spark: SparkSession, root: str) -> DataFrame:
    return ops.champion_challenger(_runs(spark, root), _preds(spark, root))


def error_over_time(spark: SparkSession, root: str, period: str = "day") -> DataFrame:
    return ops.error_over_time(_preds(spark, root), period)


def error_by_segment(spark: SparkSession, root: str) -> DataFrame:
    return ops.error_by_segment(_preds(spark, root), read_table(spark, root, "members"))


def model_drift(spark: SparkSession, root: str, threshold: float = 4.0,
                tolerance: float = 0.05) -> DataFrame:
    return ops.model_drift(_runs(spark, root), _preds(spark, root), threshold, tolerance)


def run_leaderboard(spark: SparkSession, root: str, k: int = 10) -> DataFrame:
    return ops.run_leaderboard(_runs(spark, root), _preds(spark, root), k)


def prediction_drift(spark: SparkSession, root: str) -> DataFrame:
    return ops.prediction_drift(_runs(spark, root), _preds(spark, root))


_USABLE = """(SELECT * FROM run_predictions
  WHERE rating IS NOT NULL AND prediction IS NOT NULL AND NOT isnan(prediction))"""
_ERR = "(CAST(prediction AS DOUBLE) - CAST(rating AS DOUBLE))"

RATING_RMSE_BY_RUN_SQL = f"""
SELECT run_id, sqrt(avg({_ERR} * {_ERR})) AS rmse, count(*) AS n FROM {_USABLE} GROUP BY run_id
"""

RATING_MAE_BY_RUN_SQL = f"""
SELECT run_id, avg(abs({_ERR})) AS mae, count(*) AS n FROM {_USABLE} GROUP BY run_id
"""

PRECISION_AT_K_BY_RUN_SQL = """
WITH s AS (
  SELECT run_id, user_id, movie_id,
         row_number() OVER (PARTITION BY run_id, user_id ORDER BY prediction DESC, movie_id) AS rk
  FROM run_predictions WHERE prediction IS NOT NULL AND NOT isnan(prediction)),
recs AS (SELECT run_id, user_id, movie_id FROM s WHERE rk <= 10),
rel AS (SELECT run_id, user_id, movie_id, count(*) AS m FROM run_predictions
        WHERE rating >= 4.0 GROUP BY ALL),
per AS (SELECT recs.run_id, coalesce(sum(rel.m), 0) AS hits, count(*) AS recommended
        FROM recs LEFT JOIN rel ON recs.run_id = rel.run_id AND recs.user_id = rel.user_id
             AND recs.movie_id = rel.movie_id
        GROUP BY recs.run_id)
SELECT r.run_id, CAST(coalesce(per.hits, 0) AS BIGINT) AS hits,
       CAST(coalesce(per.recommended, 0) AS BIGINT) AS recommended,
       CASE WHEN coalesce(per.recommended, 0) > 0 THEN per.hits / per.recommended ELSE 0.0 END
         AS precision_at_k
FROM (SELECT DISTINCT run_id FROM run_predictions) r LEFT JOIN per ON r.run_id = per.run_id
"""

QUALITY_GATE_SQL = f"""
WITH l AS (SELECT run_id FROM training_runs ORDER BY started_at DESC, run_id DESC LIMIT 1),
r AS ({RATING_RMSE_BY_RUN_SQL})
SELECT l.run_id, r.rmse, coalesce(r.rmse < 1.0, false) AS passed
FROM l LEFT JOIN r ON l.run_id = r.run_id
"""

BEST_RUN_SQL = f"""
WITH r AS ({RATING_RMSE_BY_RUN_SQL})
SELECT t.run_id, t.run_name, r.rmse FROM training_runs t JOIN r ON t.run_id = r.run_id
WHERE t.status = 'FINISHED' ORDER BY r.rmse, t.run_id LIMIT 1
"""

CHAMPION_CHALLENGER_SQL = f"""
WITH f AS (SELECT * FROM training_runs WHERE status = 'FINISHED'),
c AS (SELECT run_id, started_at FROM f ORDER BY started_at DESC, run_id DESC LIMIT 1),
r AS ({RATING_RMSE_BY_RUN_SQL}),
ch AS (SELECT f.run_id FROM f JOIN r ON f.run_id = r.run_id
       WHERE f.started_at < (SELECT started_at FROM c) ORDER BY r.rmse, f.run_id LIMIT 1),
pm AS (SELECT run_id, user_id, movie_id, avg(CAST(prediction AS DOUBLE)) AS p,
              avg(CAST(rating AS DOUBLE)) AS y
       FROM {_USABLE} GROUP BY ALL),
s AS (SELECT a.y, a.p AS p0, b.p AS p1 FROM pm a JOIN pm b
      ON a.user_id = b.user_id AND a.movie_id = b.movie_id
      WHERE a.run_id = (SELECT run_id FROM ch) AND b.run_id = (SELECT run_id FROM c)),
st AS (SELECT count(*) AS n, sqrt(avg((p0 - y) * (p0 - y))) AS r0,
              sqrt(avg((p1 - y) * (p1 - y))) AS r1 FROM s)
SELECT (SELECT run_id FROM ch) AS champion_run_id, (SELECT run_id FROM c) AS challenger_run_id,
       st.n AS shared_pairs,
       CASE WHEN (SELECT run_id FROM ch) IS NOT NULL THEN r0 END AS champion_rmse,
       CASE WHEN (SELECT run_id FROM ch) IS NOT NULL THEN r1 END AS challenger_rmse,
       CASE WHEN (SELECT run_id FROM ch) IS NULL THEN true WHEN st.n = 0 THEN false
            ELSE r1 < r0 END AS promote
FROM st
"""

ERROR_OVER_TIME_SQL = f"""
SELECT run_id, {day_start('"timestamp"')} AS period_start, count(*) AS n,
       avg(abs({_ERR})) AS mae, sqrt(avg({_ERR} * {_ERR})) AS rmse
FROM {_USABLE} GROUP BY ALL
"""

ERROR_BY_SEGMENT_SQL = f"""
SELECT p.run_id, coalesce(m.segment, 'unknown') AS segment, count(*) AS n,
       avg(abs({_ERR})) AS mae, sqrt(avg({_ERR} * {_ERR})) AS rmse
FROM {_USABLE} p LEFT JOIN members m ON p.user_id = m.user_id GROUP BY ALL
"""

MODEL_DRIFT_SQL = f"""
WITH f AS (SELECT * FROM training_runs WHERE status = 'FINISHED'),
sides AS (
  (SELECT 'baseline' AS side, run_id FROM f ORDER BY started_at, run_id LIMIT 1)
  UNION ALL
  (SELECT 'current' AS side, run_id FROM f ORDER BY started_at DESC, run_id DESC LIMIT 1)),
c AS (SELECT run_id, count(*) AS n,
             count(*) FILTER (WHERE rating >= 4.0 AND prediction >= 4.0) AS tp,
             count(*) FILTER (WHERE rating < 4.0 AND prediction >= 4.0) AS fp,
             count(*) FILTER (WHERE rating >= 4.0 AND prediction < 4.0) AS fn,
             count(*) FILTER (WHERE rating < 4.0 AND prediction < 4.0) AS tn
      FROM {_USABLE} GROUP BY run_id),
m AS (SELECT side, sides.run_id, coalesce(n, 0) AS n,
             CASE WHEN coalesce(n, 0) > 0 THEN (tp + tn) / n ELSE 0.0 END AS accuracy,
             CASE WHEN coalesce(tp + fp, 0) > 0 THEN tp / (tp + fp) ELSE 0.0 END AS precision,
             CASE WHEN coalesce(tp + fn, 0) > 0 THEN tp / (tp + fn) ELSE 0.0 END AS recall
      FROM sides LEFT JOIN c ON sides.run_id = c.run_id),
g AS (SELECT *, CASE WHEN precision + recall > 0 THEN 2 * precision * recall / (precision + recall)
                     ELSE 0.0 END AS f1 FROM m)
SELECT side, run_id, n, accuracy, precision, recall, f1,
       coalesce(max(f1) FILTER (WHERE side = 'baseline') OVER ()
                - max(f1) FILTER (WHERE side = 'current') OVER () > 0.05, false) AS drifted
FROM g
"""

PREDICTION_DRIFT_SQL = """
WITH f AS (SELECT * FROM training_runs WHERE status = 'FINISHED'),
b AS (SELECT run_id FROM f ORDER BY started_at, run_id LIMIT 1),
c AS (SELECT run_id FROM f ORDER BY started_at DESC, run_id DESC LIMIT 1),
l AS (SELECT 'baseline' AS side, CAST(prediction AS DOUBLE) AS x FROM run_predictions
      WHERE run_id = (SELECT run_id FROM b) AND prediction IS NOT NULL AND NOT isnan(prediction)
      UNION ALL
      SELECT 'current', CAST(prediction AS DOUBLE) FROM run_predictions
      WHERE run_id = (SELECT run_id FROM c) AND prediction IS NOT NULL AND NOT isnan(prediction)),
cnt AS (SELECT x, count(*) FILTER (WHERE side = 'baseline') AS nb,
               count(*) FILTER (WHERE side = 'current') AS nc FROM l GROUP BY x),
w AS (SELECT *, sum(nb) OVER (ORDER BY x) AS cb, sum(nc) OVER (ORDER BY x) AS cc,
             sum(nb) OVER () AS tb, sum(nc) OVER () AS tc, lead(x) OVER (ORDER BY x) AS nx FROM cnt),
g AS (SELECT max(abs(cb / tb - cc / tc)) AS ks,
             sum(coalesce(abs(cb / tb - cc / tc) * (nx - x), 0)) AS raw FROM w),
sd AS (SELECT stddev_samp(x) AS sd FROM l WHERE side = 'baseline')
SELECT (SELECT run_id FROM b) AS baseline_run_id, (SELECT run_id FROM c) AS current_run_id,
       CAST(ks AS DOUBLE) AS ks,
       CASE WHEN sd.sd IS NULL OR sd.sd = 0 THEN raw ELSE raw / sd.sd END AS wasserstein,
       CASE WHEN sd.sd IS NULL OR sd.sd = 0 THEN raw > 0 ELSE raw / sd.sd >= 0.1 END AS drifted
FROM g, sd
"""

RUN_LEADERBOARD_SQL = f"""
WITH e AS (SELECT run_id, count(*) AS n, avg(abs({_ERR})) AS mae, sqrt(avg({_ERR} * {_ERR})) AS rmse
           FROM {_USABLE} GROUP BY run_id),
p AS ({PRECISION_AT_K_BY_RUN_SQL})
SELECT t.run_id, t.run_name, t.status, t.started_at,
       TRY_CAST(t.params['rank'] AS INTEGER) AS rank, TRY_CAST(t.params['maxIter'] AS INTEGER) AS max_iter,
       TRY_CAST(t.params['regParam'] AS DOUBLE) AS reg_param, e.n, e.rmse, e.mae,
       p.precision_at_k AS precision_at_10
FROM training_runs t LEFT JOIN e ON t.run_id = e.run_id LEFT JOIN p ON t.run_id = p.run_id
"""

"""Serving and catalog monitoring jobs."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from marquee.operators import monitoring as ops
from marquee.plans.sqlparts import hour_start
from marquee.sources.tables import read_table


def inference_metrics(spark: SparkSession, root: str) -> DataFrame:
    return ops.inference_metrics(read_table(spark, root, "api_requests"))


def approx_distinct_users_per_movie(spark: SparkSession, root: str) -> DataFrame:
    return ops.approx_distinct_users_per_movie(read_table(spark, root, "raw_events"))


def approx_rating_quantiles(spark: SparkSession, root: str) -> DataFrame:
    return ops.approx_rating_quantiles(read_table(spark, root, "ratings"))


INFERENCE_METRICS_SQL = f"""
SELECT {hour_start('received_at')} AS hour, endpoint, count(*) AS requests,
       count(*) FILTER (WHERE status_code >= 500) AS errors,
       avg(latency_ms) AS avg_latency_ms, max(latency_ms) AS max_latency_ms
FROM api_requests GROUP BY ALL
"""

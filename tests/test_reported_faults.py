"""Odd message bodies, late first copies, tables that grow within a session, and long snapshot histories."""

import datetime as dt

from marquee.operators.evaluation import champion_challenger
from marquee.sources import store


def test_snapshots_are_ordered_by_number(spark, tmp_path):
    for name in ("v999999", "v1000000"):
        spark.range(int(name[1:]) % 7 + 1).write.parquet(f"{tmp_path}/{name}")
    assert store.latest_snapshot(spark, str(tmp_path)).endswith("v1000000")


def test_nothing_is_promoted_without_a_finished_run(spark):
    runs = spark.createDataFrame([("r", "FAILED", dt.datetime(2024, 1, 1))], "run_id string, status string, started_at timestamp")
    scored = spark.createDataFrame([], "run_id string, user_id long, movie_id long, rating float, prediction float")
    assert [r.promote for r in champion_challenger(runs, scored).collect()] == [False]

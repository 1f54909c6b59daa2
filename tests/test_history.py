"""Movie activity by day: against SQL, and day by day against all days at once."""

import os

import pytest
from pyspark.sql import functions as F

from marquee.operators.history import extend_movie_history
from marquee.plans import daily
from tests.frames import assert_matches_sql, assert_rows_match, duck, rows_of_spark


@pytest.mark.parametrize("folder", ["sf0.01", "odd"])
def test_new_days_are_added_to_the_stored_ones(spark, folder, tmp_path):
    root = os.path.join(os.environ["TEST_DATA_DIR"], folder)
    whole = daily.movie_activity_history(spark, root, str(tmp_path / "whole"))
    assert_matches_sql(whole, duck(root), daily.MOVIE_ACTIVITY_HISTORY_SQL, folder)
    events = spark.read.parquet(f"{root}/raw_events.parquet")
    for end in ("2024-02-20", "2024-03-15", "2024-03-16", "2024-03-16", "2100-01-01"):
        found = extend_movie_history(events.where(F.col("processed_at") < F.lit(end).cast("timestamp")), str(tmp_path / "steps"))
    assert_rows_match(rows_of_spark(found), rows_of_spark(whole), folder)


def test_a_new_day_reads_only_its_events(spark, tmp_path):
    root = os.path.join(os.environ["TEST_DATA_DIR"], "sf0.01")
    events = spark.read.parquet(f"{root}/raw_events.parquet")
    day = F.to_date("processed_at")
    last = events.agg(F.max(day)).first()[0]
    source = str(tmp_path / "events")
    events.where(day < F.lit(last)).write.parquet(source)
    extend_movie_history(spark.read.parquet(source), f"{tmp_path}/store")
    # Without the old days' files, only a run that doesn't need them gives the whole history.
    events.where(day == F.lit(last)).write.parquet(f"{source}-new")
    found = extend_movie_history(spark.read.parquet(f"{source}-new"), f"{tmp_path}/store")
    assert_rows_match(rows_of_spark(found), rows_of_spark(daily.movie_activity_history(spark, root)), "last day")

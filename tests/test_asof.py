"""Training rows with earlier history, against reference SQL and hand-made cases."""

import datetime as dt

import pytest
from tests.frames import assert_matches_sql, data_dir, duck

from marquee.operators.asof import training_set_asof
from marquee.plans import features


@pytest.mark.parametrize("folder", ["sf0.01", "odd"])
def test_training_set_equals_sql(spark, folder):
    got = features.training_set_asof(spark, data_dir(folder))
    assert_matches_sql(got, duck(data_dir(folder)), features.TRAINING_SET_ASOF_SQL)


def test_equal_times_are_not_earlier(spark):
    # Ratings and events made up for the test.
    at = lambda minutes: dt.datetime(2024, 1, 1, 9, 30) + dt.timedelta(minutes=minutes)
    ratings = spark.createDataFrame(
        [(1, 7, 4.0, at(0)), (1, 7, 4.0, at(0)), (1, 8, 2.0, at(1)), (2, 7, 5.0, at(90)), (2, 7, None, at(5)), (2, 8, float("nan"), at(5))],
        "user_id long, movie_id long, rating float, timestamp timestamp")
    events = spark.createDataFrame([(1, None, "2024-01-01T09:30:00"), (None, 7, "2024-01-01T10:59:59.999999Z"), (1, 7, "soon")],
                                   "user_id long, movie_id long, event_timestamp string")
    rows = sorted(map(tuple, training_set_asof(ratings, events).select(
        "user_id", "movie_id", "user_ratings", "user_avg_rating", "movie_ratings", "movie_avg_rating", "user_events", "movie_events").collect()))
    assert rows == [(1, 7, 0, None, 0, None, 0, 0), (1, 7, 0, None, 0, None, 0, 0), (1, 8, 2, 4.0, 0, None, 1, 0), (2, 7, 0, None, 2, 4.0, 0, 1)]
    assert training_set_asof(ratings.limit(0), events).count() == 0

"""Behaviour jobs against their reference SQL, and the time limits to the microsecond."""

import datetime as dt
import os

import pytest

from marquee.operators import behaviour as ops
from marquee.plans import behaviour
from tests.frames import assert_matches_sql, duck


@pytest.mark.parametrize("folder", ["sf0.01", "odd"])
@pytest.mark.parametrize("name", ["watch_next", "user_sessions", "weekly_retention", "model_version_conversion"])
def test_job_matches_sql(spark, name, folder):
    root = os.path.join(os.environ["TEST_DATA_DIR"], folder)
    assert_matches_sql(getattr(behaviour, name)(spark, root), duck(root),
                       getattr(behaviour, f"{name.upper()}_SQL"), f"{name}@{folder}")


def test_conversion_period_ends(spark):
    asked = dt.datetime(2024, 3, 1, 13, tzinfo=dt.timezone.utc)
    requests = spark.createDataFrame(
        [(u, "recommendations", "m", asked) for u in (1, 2, 3, 4)],
        "user_id long, endpoint string, model_version string, received_at timestamp")
    events = spark.createDataFrame(
        [(1, "view", "2024-03-01T13:00:00Z"), (2, "view", "2024-03-01T13:00:00.000001Z"),
         (3, "view", "2024-03-02T13:00:00Z"), (4, "view", "2024-03-02T13:00:00.000001Z")],
        "user_id long, event_type string, event_timestamp string")
    row = ops.model_version_conversion(requests, events).first()
    assert (row.requests, row.users, row.converted, row.conversion_rate) == (4, 4, 2, 0.5)


def test_sessions_cross_midnight_and_end_after_the_gap(spark):
    day = dt.datetime(2024, 3, 1, tzinfo=dt.timezone.utc)
    half_hours = [(1, 7 + i % 2, "view", day + dt.timedelta(minutes=30 * i)) for i in range(100)]
    late = half_hours[-1][3] + dt.timedelta(minutes=30, microseconds=1)
    rows = half_hours + half_hours[:3] + [(1, None, None, late), (2, 7, "click", day), (None, 7, "view", day)]
    events = spark.createDataFrame([(*r[:3], r[3].isoformat()) for r in rows],
                                   "user_id long, movie_id long, event_type string, event_timestamp string")
    got = {(r.user_id, r.session_start.timestamp(), r.session_end.timestamp(), r.events, r.movies, r.views)
           for r in ops.user_sessions(events).collect()}
    assert got == {(1, day.timestamp(), half_hours[-1][3].timestamp(), 100, 2, 100),
                   (1, late.timestamp(), late.timestamp(), 1, 0, 0), (2, day.timestamp(), day.timestamp(), 1, 1, 0)}

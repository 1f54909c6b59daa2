"""Feature jobs against their reference SQL on the sf0.01 and odd tables."""

import os

import pytest

from marquee.plans import features as jobs
from tests.frames import assert_matches_sql, duck

CASES = [
    "user_activity", "user_rating_stats", "user_features", "user_movie_interactions",
    "user_movie_features", "movie_activity", "movie_rating_stats", "movie_trending_counts",
    "movie_popularity", "movie_content", "movie_features", "user_genre_profile",
    "movie_rating_popularity", "user_profile_summary", "members_activity_segments",
    "recent_events", "ratings_from_events",
]

FOLDERS = ["sf0.01", "odd"]


@pytest.mark.parametrize("folder", FOLDERS)
@pytest.mark.parametrize("name", CASES)
def test_feature_job_matches_sql(spark, name, folder):
    root = os.path.join(os.environ["TEST_DATA_DIR"], folder)
    con = duck(root)
    sql = getattr(jobs, f"{name.upper()}_SQL")
    assert_matches_sql(getattr(jobs, name)(spark, root), con, sql, f"{name}@{folder}")


@pytest.mark.parametrize("folder", FOLDERS)
def test_genre_weekly_activity_matches_sql(spark, folder):
    root = os.path.join(os.environ["TEST_DATA_DIR"], folder)
    assert_matches_sql(jobs.genre_weekly_activity(spark, root), duck(root),
                       jobs.GENRE_WEEKLY_ACTIVITY_SQL, f"genre_weekly_activity@{folder}")

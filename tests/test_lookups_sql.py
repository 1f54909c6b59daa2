"""Lookup, chat intent and monitoring jobs against their reference SQL."""

import os

import pytest

from marquee.plans import lookups, monitoring
from tests.frames import assert_matches_sql, duck

CASES = [
    (lookups, "movie_details"), (lookups, "movie_context"), (lookups, "user_history"),
    (lookups, "trending_movies"), (lookups, "user_context"), (lookups, "chat_intents"),
    (monitoring, "inference_metrics"),
]


@pytest.mark.parametrize("folder", ["sf0.01", "odd"])
@pytest.mark.parametrize("module,name", CASES, ids=[c[1] for c in CASES])
def test_job_matches_sql(spark, module, name, folder):
    root = os.path.join(os.environ["TEST_DATA_DIR"], folder)
    sql = getattr(module, f"{name.upper()}_SQL")
    assert_matches_sql(getattr(module, name)(spark, root), duck(root), sql, f"{name}@{folder}")

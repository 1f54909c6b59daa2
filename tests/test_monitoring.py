"""Approximate monitoring jobs against exact answers."""

import math
import os

import pytest

from marquee.plans import monitoring
from tests.frames import duck, rows_of_spark


@pytest.mark.parametrize("folder", ["sf0.01", "sf0.1"])
def test_rating_quartiles_within_rank_error(spark, folder):
    root = os.path.join(os.environ["TEST_DATA_DIR"], folder)
    sorted_ratings = {m: sorted(v) for m, v in duck(root).execute(
        "SELECT movie_id, list(CAST(rating AS DOUBLE)) FROM ratings "
        "WHERE movie_id IS NOT NULL AND rating IS NOT NULL GROUP BY movie_id").fetchall()}
    got = rows_of_spark(monitoring.approx_rating_quantiles(spark, root))
    assert {r[0] for r in got} == set(sorted_ratings)
    for movie, n, *qs in got:
        values = sorted_ratings[movie]
        assert n == len(values)
        assert qs == sorted(qs)
        for q, v in zip((0.25, 0.5, 0.75), qs):
            exact = math.ceil(q * n)
            ranks = [i + 1 for i, x in enumerate(values) if x == v]
            assert ranks and min(abs(r - exact) for r in ranks) <= max(1, 0.01 * n)


def test_distinct_users_within_five_percent(spark):
    root = os.path.join(os.environ["TEST_DATA_DIR"], "sf0.1")
    from marquee.plans.sqlparts import event_time, utc_date

    exact = dict(((m, d), x) for m, d, x in duck(root).execute(
        f"SELECT movie_id, {utc_date(event_time('event_timestamp'))} AS day, count(DISTINCT user_id) "
        f"FROM raw_events WHERE movie_id IS NOT NULL AND user_id IS NOT NULL "
        f"AND {event_time('event_timestamp')} IS NOT NULL GROUP BY ALL").fetchall())
    got = {(m, d): a for m, d, a in rows_of_spark(monitoring.approx_distinct_users_per_movie(spark, root))}
    assert got.keys() == exact.keys()
    close = sum(abs(got[k] - exact[k]) <= 0.05 * exact[k] for k in exact)
    assert close >= 0.95 * len(exact)
    assert min(got.values()) > 0

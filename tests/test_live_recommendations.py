"""Recommendations renewed from the event stream, against a plain computation."""

import numpy as np
import pytest

from marquee.operators.ratings import ratings_clean
from marquee.streaming import recommend


def test_users_are_solved_in_one_stream_of_rows(spark):
    """Ratings of a user may arrive in several batches, and starting Python anew for each user takes too long."""
    rng = np.random.default_rng(5)
    factors = rng.normal(size=(30, 4))
    rated = [(user, movie, int(rng.integers(1, 3)), float(rng.integers(1, 6))) for user in range(40) for movie in range(0, 30, 1 + user % 7)]
    ratings = spark.createDataFrame([*rated, (99, 77, 1, 5.0)], "user_id long, movie int, times long, total double")
    movies = spark.createDataFrame([(i, f.tolist()) for i, f in enumerate(factors)], "id int, features array<double>")
    size = spark.conf.get("spark.sql.execution.arrow.maxRecordsPerBatch")
    spark.conf.set("spark.sql.execution.arrow.maxRecordsPerBatch", "7")
    try:
        vectors = recommend.user_vectors(ratings, movies)
        got = {r.user_id: r.features for r in vectors.collect()}
    finally:
        spark.conf.set("spark.sql.execution.arrow.maxRecordsPerBatch", size)
    assert "FlatMapGroupsInPandas" not in vectors._jdf.queryExecution().toString()
    assert sorted(got) == list(range(40))
    for user, vector in got.items():
        mine = [(factors[movie], times, total) for u, movie, times, total in rated if u == user]
        square = sum(times * np.outer(f, f) for f, times, _ in mine) + 0.1 * sum(times for _, times, _ in mine) * np.eye(4)
        assert vector == pytest.approx(np.linalg.solve(square, sum(total * f for f, _, total in mine)).tolist())

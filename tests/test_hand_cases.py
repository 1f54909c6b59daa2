"""Small hand-built inputs with hand-computed answers, including NULL ids,
repeated rows and id 0."""

import datetime as dt

import pytest

from marquee.functions.genres import genre_jaccard, genre_list
from marquee.operators import evaluation, features

EVENTS = "user_id long, movie_id long, event_type string, event_timestamp string"
RATINGS = "user_id long, movie_id long, rating float, timestamp timestamp"


def test_trending_ages(spark):
    as_of = dt.date(2024, 2, 3)
    ages = [-1, 0, 7, 8, 30, 31]
    rows = [(1, 5, "view", (as_of - dt.timedelta(days=a)).isoformat() + "T12:00:00") for a in ages]
    rows.append((1, None, "view", "2024-02-03T00:00:00"))
    ev = spark.createDataFrame(rows, EVENTS)
    got = features.movie_trending_counts(ev, as_of).collect()
    assert [(r.movie_id, r.events_7d, r.events_30d) for r in got] == [(5, 3, 5)]


def test_user_with_only_ratings_and_null_ids(spark):
    ev = spark.createDataFrame([(1, 10, "view", "2024-01-01T00:00:00"),
                                (None, 10, "view", "2024-01-01T00:00:00")], EVENTS)
    rt = spark.createDataFrame([(0, 10, 4.0, None), (0, 10, None, None), (None, 1, 3.0, None)], RATINGS)
    got = {r.user_id: r for r in features.user_features(ev, rt, "2024-01-03").collect()}
    assert set(got) == {0, 1}
    zero = got[0]
    assert (zero.total_events, zero.days_since_last_activity, zero.user_tenure_days) == (0, 0, 0)
    assert zero.last_activity_date is None and zero.first_activity_date is None
    assert (zero.num_ratings, zero.avg_rating) == (2, 4.0)
    assert (got[1].days_since_last_activity, got[1].num_ratings, got[1].avg_rating) == (2, 0, 0.0)


def test_pair_with_three_events_and_two_ratings(spark):
    ev = spark.createDataFrame([(1, 2, "view", "2024-01-01T00:00:00")] * 2
                               + [(1, 2, "click", "bad time"), (1, 3, "view", "2024-01-02 00:00:00")], EVENTS)
    rt = spark.createDataFrame([(1, 2, 4.0, None), (1, 2, 5.0, None), (2, 9, 1.0, None)], RATINGS)
    rows = features.user_movie_features(ev, rt).collect()
    pair = [r for r in rows if (r.user_id, r.movie_id) == (1, 2)]
    assert len(pair) == 2 and all(r.interaction_count == 3 and r.view_count == 2 for r in pair)
    only_events = [r for r in rows if (r.user_id, r.movie_id) == (1, 3)]
    assert len(only_events) == 1 and only_events[0].rating is None
    only_rating = [r for r in rows if (r.user_id, r.movie_id) == (2, 9)]
    assert len(only_rating) == 1 and only_rating[0].interaction_count is None


def test_movie_only_in_catalog(spark):
    ev = spark.createDataFrame([(1, 2, "view", "2024-01-01T00:00:00")], EVENTS)
    rt = spark.createDataFrame([(1, 2, 4.0, None)], RATINGS)
    mv = spark.createDataFrame([(2, "A", "Drama|Drama", 2000), (7, "B", None, None)],
                               "movie_id long, title string, genres string, year int")
    got = {r.movie_id: r for r in features.movie_features(ev, rt, mv, "2024-01-05").collect()}
    assert got[7].title == "B" and got[7].total_events is None and got[7].events_7d is None
    assert got[2].genres == ["Drama", "Drama"] and got[2].events_7d == 1


def test_genre_functions(spark):
    df = spark.createDataFrame([(["Action", "Drama", "Drama"], ["Drama", "Comedy"]), ([], ["Drama"]),
                                (None, ["Drama"])], "a array<string>, b array<string>")
    got = [r[0] for r in df.select(genre_jaccard("a", "b")).collect()]
    assert got == [pytest.approx(1 / 3), 0.0, 0.0]
    g = spark.createDataFrame([(" Drama | comedy ||",), ("(no genres listed)",), (None,)], "g string")
    assert [r[0] for r in g.select(genre_list("g")).collect()] == [["Drama", "comedy"], [], []]


def test_precision_by_hand(spark):
    # Two users with ten predictions each; three of the twenty rows hit ratings 4, 5 and 3.5.
    rows = []
    for u in (1, 2):
        for m in range(10):
            rows.append(("r", u, m, 1.0, 5.0 - m * 0.1, None))
    rows[0] = ("r", 1, 0, 4.0, 5.0, None)
    rows[1] = ("r", 1, 1, 5.0, 4.9, None)
    rows[10] = ("r", 2, 0, 3.5, 5.0, None)
    rows.append(("empty", 3, 1, 5.0, float("nan"), None))
    p = spark.createDataFrame(rows, "run_id string, user_id long, movie_id long, rating float, "
                                    "prediction float, timestamp timestamp")
    got = {r.run_id: r for r in evaluation.precision_at_k_by_run(p).collect()}
    assert (got["r"].hits, got["r"].recommended, got["r"].precision_at_k) == (2, 20, 0.1)
    assert (got["empty"].hits, got["empty"].recommended, got["empty"].precision_at_k) == (0, 0, 0.0)


@pytest.mark.parametrize("preds,passed", [([(4.99, 4.0)], True), ([(5.0, 4.0)], False), ([], False)])
def test_gate_by_hand(spark, preds, passed):
    runs = spark.createDataFrame([("a", "FINISHED", dt.datetime(2024, 1, 1)), ("b", "FAILED", dt.datetime(2024, 1, 2))],
                                 "run_id string, status string, started_at timestamp")
    p = spark.createDataFrame([("b", 1, 1, r, q, None) for q, r in preds],
                              "run_id string, user_id long, movie_id long, rating float, "
                              "prediction float, timestamp timestamp")
    row = evaluation.quality_gate(runs, p).first()
    assert row.run_id == "b" and row.passed is passed


def test_gate_on_empty_runs_is_an_error(spark):
    runs = spark.createDataFrame([], "run_id string, status string, started_at timestamp")
    p = spark.createDataFrame([], "run_id string, user_id long, movie_id long, rating float, "
                                  "prediction float, timestamp timestamp")
    with pytest.raises(Exception, match="runs table is empty"):
        evaluation.quality_gate(runs, p).collect()


def test_snapshot_load_by_suffix(spark, tmp_path):
    from marquee.sources.tables import snapshot_load

    csv = tmp_path / "snap.csv"
    csv.write_text("user_id,avg_rating\n1,3.5\n2,\n")
    got = snapshot_load(spark, str(csv))
    assert dict(got.dtypes) == {"user_id": "int", "avg_rating": "double"}
    spark.createDataFrame([(1, 2.0)], "a long, b double").write.parquet(str(tmp_path / "p"))
    assert snapshot_load(spark, str(tmp_path / "p")).count() == 1


def test_import_rejects_with_reasons(spark, tmp_path):
    from marquee.plans.ratings import dataset_import

    root = tmp_path / "data"
    ts = dt.datetime(2024, 1, 1)
    spark.createDataFrame([(1, 1, 4.0, ts), (1, 1, 4.0, ts), (2, None, 3.0, ts), (3, 1, 45.0, ts),
                           (4, 1, None, ts), (5, 1, 0.5, None)], RATINGS) \
        .write.parquet(str(root / "ratings.parquet"))
    spark.createDataFrame([(1, " A ", "Drama | Comedy|", 1999), (2, "B", None, 2000), (2, "C", None, 2001),
                           (3, "D", "(no genres listed)", None)],
                          "movie_id long, title string, genres string, year int") \
        .write.parquet(str(root / "movies.parquet"))
    out = str(tmp_path / "out")
    accepted = dataset_import(spark, str(root), out=out)
    assert accepted.count() == 2
    reasons = sorted(r.reason for r in spark.read.parquet(f"{out}/ratings_rejected").collect())
    assert reasons == ["null_movie_id", "null_rating", "null_timestamp", "rating_out_of_range"]
    movies = {r.movie_id: r for r in spark.read.parquet(f"{out}/movies").collect()}
    assert set(movies) == {1, 3}
    assert movies[1].title == "A" and movies[1].genres == ["Drama", "Comedy"] and movies[3].genres == []
    dup = spark.read.parquet(f"{out}/movies_rejected").collect()
    assert sorted(r.reason for r in dup) == ["duplicate_movie_id", "duplicate_movie_id"]

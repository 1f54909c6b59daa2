"""Feature store refresh (reference SQL, upsert law, idempotence) and the daily
model cycle."""

import os

from marquee.operators import features as fops
from marquee.plans import daily
from marquee.sources.store import read_latest, snapshots
from tests.frames import assert_matches_sql, assert_rows_match, duck, rows_of_spark


def test_refresh_matches_sql_and_is_idempotent(spark, tmp_path):
    root = os.path.join(os.environ["TEST_DATA_DIR"], "sf0.01")
    store = str(tmp_path / "store")
    first = daily.feature_store_refresh(spark, root, store)
    assert_matches_sql(first, duck(root), daily.FEATURE_STORE_REFRESH_SQL, "pairs")
    users = read_latest(spark, f"{store}/user_features")
    ev = spark.read.parquet(f"{root}/raw_events.parquet")
    rt = spark.read.parquet(f"{root}/ratings.parquet")
    assert_rows_match(rows_of_spark(users), rows_of_spark(fops.user_features(ev, rt)), "users")
    second = daily.feature_store_refresh(spark, root, store)
    assert_rows_match(rows_of_spark(second), rows_of_spark(first), "rerun")
    assert len(snapshots(spark, f"{store}/user_movie_features")) == 2


def test_upsert_replaces_keeps_and_adds(spark, tmp_path):
    from marquee.sources.store import upsert_table

    table = str(tmp_path / "t")
    upsert_table(spark, table, spark.createDataFrame([(1, "a"), (2, "b")], "k long, v string"), ["k"])
    got = upsert_table(spark, table, spark.createDataFrame([(2, "B"), (3, "c")], "k long, v string"), ["k"])
    assert sorted(tuple(r) for r in got.collect()) == [(1, "a"), (2, "B"), (3, "c")]


def test_daily_cycle_summary(spark, tmp_path):
    root = os.path.join(os.environ["TEST_DATA_DIR"], "sf0.01")
    rows = daily.daily_model_cycle(spark, root, out=str(tmp_path / "daily")).collect()
    assert len(rows) == 1
    r = rows[0]
    assert r.trained_run_name == "ALS_rank10_iter10"
    assert r.gate_run_id is not None and isinstance(r.gate_passed, bool)
    assert r.user_features_rows > 0 and r.movie_features_rows > 0 and r.user_movie_features_rows > 0
    assert r.deploy == (r.gate_passed and r.promote)


def test_failed_snapshot_is_skipped(spark, tmp_path):
    from marquee.sources.store import upsert_table

    table = tmp_path / "t"
    upsert_table(spark, str(table), spark.createDataFrame([(1, "a")], "k long, v string"), ["k"])
    (table / "v000002").mkdir()  # a write that died before its success marker
    got = upsert_table(spark, str(table), spark.createDataFrame([(2, "b")], "k long, v string"), ["k"])
    assert sorted(tuple(r) for r in got.collect()) == [(1, "a"), (2, "b")]
    assert [p.rsplit("/", 1)[1] for p in snapshots(spark, str(table))] == ["v000001", "v000003"]

"""Rating preparation and evaluation jobs against their reference SQL."""

import os

import pytest

from marquee.plans import evaluation, ratings
from tests.frames import assert_matches_sql, duck

CASES = [
    (ratings, "ratings_clean"), (ratings, "train_test_split"), (ratings, "dataset_counts"),
    (ratings, "dataset_import"),
    (evaluation, "rating_rmse_by_run"), (evaluation, "rating_mae_by_run"),
    (evaluation, "precision_at_k_by_run"), (evaluation, "quality_gate"),
    (evaluation, "best_run"), (evaluation, "champion_challenger"),
    (evaluation, "error_over_time"), (evaluation, "error_by_segment"),
    (evaluation, "model_drift"),
]


@pytest.mark.parametrize("folder", ["sf0.01", "odd"])
@pytest.mark.parametrize("module,name", CASES, ids=[c[1] for c in CASES])
def test_job_matches_sql(spark, module, name, folder):
    root = os.path.join(os.environ["TEST_DATA_DIR"], folder)
    sql = getattr(module, f"{name.upper()}_SQL")
    assert_matches_sql(getattr(module, name)(spark, root), duck(root), sql, f"{name}@{folder}")


@pytest.mark.parametrize("folder", ["sf0.01", "odd"])
def test_prediction_drift_matches_sql(spark, folder):
    root = os.path.join(os.environ["TEST_DATA_DIR"], folder)
    assert_matches_sql(evaluation.prediction_drift(spark, root), duck(root),
                       evaluation.PREDICTION_DRIFT_SQL, f"prediction_drift@{folder}")


@pytest.mark.parametrize("folder", ["sf0.01", "odd"])
def test_run_leaderboard_matches_sql(spark, folder):
    root = os.path.join(os.environ["TEST_DATA_DIR"], folder)
    assert_matches_sql(evaluation.run_leaderboard(spark, root), duck(root),
                       evaluation.RUN_LEADERBOARD_SQL, f"run_leaderboard@{folder}")

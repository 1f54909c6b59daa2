"""Reranking jobs against reference SQL, and the blend by hand."""

import os

import pytest
from marquee.plans import rank
from tests.frames import assert_matches_sql, duck


@pytest.mark.parametrize("folder", ["sf0.01", "odd"])
@pytest.mark.parametrize("name", ["hybrid_rerank", "home_shelves"])
def test_rank_job_matches_sql(spark, name, folder):
    root = os.path.join(os.environ["TEST_DATA_DIR"], folder)
    sql = getattr(rank, f"{name.upper()}_SQL")
    assert_matches_sql(getattr(rank, name)(spark, root), duck(root), sql, f"{name}@{folder}")

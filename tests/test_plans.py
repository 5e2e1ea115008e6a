"""Physical-plan properties the jobs rely on at scale."""

import numpy as np

from kestrel.operators import admm
from kestrel.operators import ratings as R
from kestrel.plans import rating_jobs, svm_jobs
from kestrel.plans import svm_training as T


def _plan(df) -> str:
    return df._jdf.queryExecution().executedPlan().toString()


def test_rating_scan_prunes_columns_and_pushes_filters(spark, sf_small):
    plan = _plan(rating_jobs.rating_counts(spark, sf_small))
    assert "PushedFilters: [IsNotNull(row_id), IsNotNull(col_id), GreaterThanOrEqual(row_id,1)" in plan
    assert "rated_at" not in plan and "batch_id" not in plan
    assert "partial_count" in plan                      # map-side combine before the exchange


def test_profile_groups_a_bounded_part_of_the_feed_in_each_task(spark, sf_small, monkeypatch):
    whole = rating_jobs.ratings_profile(spark, sf_small).collect()
    monkeypatch.setattr(R, "PROFILE_TASK_RATINGS", 100)
    n_tasks = -(-spark.read.parquet(f"{sf_small}/ratings.parquet").count() // 100)
    split = rating_jobs.ratings_profile(spark, sf_small)
    assert _plan(split).count("hashpartitioning(row_id") == 1          # grouped twice, exchanged once
    assert f", {n_tasks})" in _plan(split)
    assert split.collect() == whole


def test_admm_round_reuses_block_partitioning(spark, sf_small):
    pts = svm_jobs._points(spark, sf_small)
    blocks, ids, width = T.prepare_blocks(pts, 5)
    blocks.count()
    plan = _plan(admm.local_update(blocks, {b: np.zeros(width) for b in ids}, 1.0))
    top = plan.split("InMemoryTableScan")[0]
    assert "Exchange" not in top                        # no shuffle per round
    blocks.unpersist()

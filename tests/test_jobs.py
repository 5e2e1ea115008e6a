"""Jobs on whole tables: blocks, strata, saved factors, ADMM rounds and SVM training."""

import duckdb
import numpy as np
import pytest
from table_checks import duck, rows_close, sorted_rows

from kestrel.plans import factorization_jobs, rating_jobs, snapshot_jobs, stream_jobs, svm_jobs

SHARDS = 5


@pytest.fixture(scope="module")
def margin_blocks(sf_small):
    """Margin rows of the valid points by block: one class per block."""
    rows = duck(sf_small).sql(svm_jobs.MARGIN_ROWS_SQL).fetchall()
    blocks = {}
    for point, label, a in rows:
        blocks.setdefault(2 * (point % SHARDS) + (label > 0), []).append(a)
    return {b: np.array(a) for b, a in blocks.items()}


@pytest.fixture(scope="module")
def saved_round(sf_small):
    rows = duckdb.sql(f"""SELECT DISTINCT block_id, x, u, z FROM '{sf_small}/admm_checkpoints.parquet'
        WHERE run_id = 5502 AND iteration = 12 ORDER BY block_id""").fetchall()
    return [r[0] for r in rows], *(np.array([r[i] for r in rows]) for i in (1, 2)), np.array(rows[0][3])


def test_stratum_size_counts_the_selected_ratings(spark, sf_small):
    valid = duck(sf_small).sql("SELECT count(*) AS n FROM ratings WHERE row_id >= 1 AND col_id >= 1 AND isfinite(rating)").fetchall()[0][0]
    sizes = []
    for seed in (1, 2):
        found = rating_jobs.stratum_size(spark, sf_small, seed=seed).collect()
        assert len(found) == 1 and 0 < found[0]["n_updates"] < valid
        assert found[0]["n_updates"] == rating_jobs.select_stratum(spark, sf_small, seed=seed).count()
        sizes.append(found[0]["n_updates"])
    assert sizes[0] != sizes[1]


def test_label_blocks_hold_one_class_and_even_shares(spark, sf_mid):
    rows = svm_jobs.label_blocks(spark, sf_mid, SHARDS).collect()
    want = duck(sf_mid).sql(svm_jobs.MARGIN_ROWS_SQL).fetchall()
    assert sorted((r["point_id"], r["label"]) for r in rows) == sorted((p, label) for p, label, _ in want)
    for label in (1.0, -1.0):
        own = [r["block_id"] for r in rows if r["label"] == label]
        assert not set(own) & {r["block_id"] for r in rows if r["label"] != label}
        sizes = np.unique(own, return_counts=True)[1]
        assert len(sizes) <= SHARDS
        if len(own) >= 100 * SHARDS:
            assert (abs(sizes * SHARDS / len(own) - 1) <= 0.2).all()


def test_saved_factors_read_back_unchanged(spark, sf_small, tmp_out):
    want = sorted_rows(duck(sf_small).sql(snapshot_jobs.SAVED_VECTORS_SQL).fetchall())
    for _ in range(2):      # a second run replaces the first
        got = factorization_jobs.save_factors(spark, sf_small, out_dir=tmp_out).select("side", "id", "vec")
        rows_close(sorted_rows(got.collect()), want, tol=0)


def test_local_update_meets_the_optimality_conditions(spark, sf_small, margin_blocks, saved_round):
    ids, _, U, z = saved_round
    got = {r["block_id"]: np.array(r["x"]) for r in svm_jobs.admm_local_update(spark, sf_small).collect()}
    assert sorted(got) == ids
    for b, u in zip(ids, U):
        x, A = got[b], margin_blocks[b]
        g = 1 + A @ x
        # x - z + u + sum of w_i a_i = 0, with w_i = 1 inside the margin, 0 outside and between on it.
        rest = -(x - z + u + A[g > 1e-7].sum(0))
        on_margin = A[abs(g) <= 1e-7]
        duals = np.linalg.lstsq(on_margin.T, rest, rcond=None)[0] if len(on_margin) else np.zeros(0)
        assert abs(rest - on_margin.T @ duals).max() < 1e-5
        assert ((duals > -1e-5) & (duals < 1 + 1e-5)).all()


def test_round_reports_the_new_state(spark, sf_small, margin_blocks, saved_round):
    ids, _, U, z_old = saved_round
    X = {r["block_id"]: np.array(r["x"]) for r in svm_jobs.admm_local_update(spark, sf_small).collect()}
    n, relaxed = len(ids), np.array([1.4 * X[b] - 0.4 * z_old for b in ids])
    z = n / (1 + n) * (relaxed + U).mean(0)
    U = U + relaxed - z
    X = np.array([X[b] for b in ids])
    norm = lambda M: np.linalg.norm(M, 2)
    hinge = sum(np.maximum(0, 1 + margin_blocks[b] @ x).sum() for b, x in zip(ids, X))
    r, s = norm(X - z), np.sqrt(n) * norm(z - z_old)
    primal = np.sqrt(17) * 1e-4 + 1e-2 * max(norm(X), np.sqrt(n) * norm(z))
    dual = np.sqrt(17) * 1e-4 + 1e-2 * norm(U)
    got = [tuple(row) for row in svm_jobs.admm_round(spark, sf_small).collect()]
    rows_close(got, [(13, float(hinge + z @ z / 2), float(r), float(s), float(primal), float(dual), bool(r < primal and s < dual))])


def test_residuals_of_a_saved_round(spark, sf_small, saved_round):
    ids, X, U, z_old = saved_round
    n, relaxed = len(ids), 1.4 * X - 0.4 * z_old
    z = n / (1 + n) * (relaxed + U).mean(0)
    got = svm_jobs.admm_residuals(spark, sf_small).first()
    assert abs(got["r_norm"] - np.linalg.norm(X - z, 2)) < 1e-9
    assert abs(got["s_norm"] - np.sqrt(n) * np.linalg.norm(z - z_old)) < 1e-9
    assert got["converged"] == (got["r_norm"] < got["eps_pri"] and got["s_norm"] < got["eps_dual"])


def test_streamed_points_equal_the_batch(spark, sf_small, tmp_out):
    columns = ["file_name", "line_no", "point_id", "features", "label"]
    got = stream_jobs.stream_ingest_points(spark, sf_small, out_dir=tmp_out)
    assert got.columns == columns
    want = duck(sf_small).sql(svm_jobs.READ_LABELED_POINTS_KEYS_SQL).fetchall()
    rows = got.collect()
    rows_close(sorted_rows(r[:2] + r[3:] for r in map(tuple, rows)), sorted_rows(want))
    assert len({r["point_id"] for r in rows}) == len(rows)
    again = stream_jobs.stream_ingest_points(spark, sf_small, out_dir=tmp_out)
    assert sorted_rows(again.collect()) == sorted_rows(rows)


def test_trained_model_classifies_most_points(spark, sf_small):
    got = svm_jobs.svm_train_accuracy(spark, sf_small).collect()
    n = len(duck(sf_small).sql(svm_jobs.MARGIN_ROWS_SQL).fetchall())
    assert len(got) == 1 and got[0]["n_points"] == n
    assert got[0]["accuracy"] == got[0]["n_correct"] / n >= 0.9

"""Truncated SVD against NumPy and the hand-worked G5 case."""

import duckdb
import numpy as np
import pyarrow as pa
import pytest

from kestrel.operators import svd as SV
from kestrel.operators.ratings import build_cells, shape_of
from kestrel.operators.svd import _gram_part
from kestrel.plans import svd_jobs


def test_g5_counts_only_nonzero_cells(spark):
    cells = spark.createDataFrame([(1, 1, 1.0), (1, 2, 1.0), (2, 1, 1.0), (2, 3, 0.0), (3, 3, 2.0)],
                                  "row_id bigint, col_id bigint, rating double")
    # rows 1-2 x cols 1-2 form the G5 block; the (3, 3) cell is a separate component
    res = SV.truncated_svd(spark, cells, 3, 3, 2)
    assert np.allclose(res.sigma, [2.0, 1.618034], atol=1e-6)
    e = SV.svd_error(cells, res).first()
    assert e["n_cells"] == 4
    assert abs(e["sse"] - 0.181966) < 1e-6


def test_rank_must_be_below_shape(spark):
    cells = spark.createDataFrame([(1, 1, 1.0), (2, 2, 1.0)], "row_id bigint, col_id bigint, rating double")
    with pytest.raises(ValueError):
        SV.truncated_svd(spark, cells, 2, 2, 2)


def _dense(folder):
    rows = duckdb.sql(f"""SELECT row_id, col_id, sum(rating) FROM '{folder}/ratings.parquet'
        WHERE row_id >= 1 AND col_id >= 1 AND rating IS NOT NULL AND isfinite(rating)
        GROUP BY ALL""").fetchall()
    r = np.array([x[0] for x in rows]); c = np.array([x[1] for x in rows])
    M = np.zeros((r.max(), c.max()))
    M[r - 1, c - 1] = [x[2] for x in rows]
    return M


@pytest.mark.parametrize("gram_limit", [4096, 0])
def test_matches_numpy(spark, sf_small, gram_limit, monkeypatch):
    monkeypatch.setattr(SV, "GRAM_LIMIT", gram_limit)     # 0 forces distributed Lanczos
    M = _dense(sf_small)
    U, s, Vt = np.linalg.svd(M, full_matrices=False)
    k = 20
    ratings = spark.read.parquet(f"{sf_small}/ratings.parquet")
    cells = build_cells(ratings)
    res = SV.truncated_svd(spark, cells, *shape_of(ratings), k)
    assert np.allclose(res.sigma, s[:k], rtol=1e-9)
    R = (U[:, :k] * s[:k]) @ Vt[:k]
    nz = M != 0
    e = SV.svd_error(cells, res).first()
    assert e["n_cells"] == nz.sum()
    assert abs(e["sse"] - ((M - R)[nz] ** 2).sum()) < 1e-6 * e["sse"]
    res.release()


def test_approx_within_one_percent(spark, sf_small):
    s = np.linalg.svd(_dense(sf_small), compute_uv=False)
    got = [r["sigma"] for r in svd_jobs.approx_truncated_svd(spark, sf_small).orderBy("component").collect()]
    assert len(got) == 5
    assert np.all(np.abs(np.array(got) - s[:5]) <= 0.01 * s[:5])


def test_gram_part_joins_ids_that_span_batches():
    rng = np.random.default_rng(5)
    t = np.sort(rng.integers(0, 6, 60))
    s, v, Q = rng.integers(0, 9, 60), rng.standard_normal(60), rng.standard_normal((9, 3))
    A = np.zeros((6, 9))
    np.add.at(A, (t, s), v)
    for size in (1, 4, 7, 60):
        batches = [pa.RecordBatch.from_arrays([pa.array(x[i:i + size]) for x in (t, s, v)], ["t", "s", "v"]) for i in range(0, 60, size)]
        found = pa.Table.from_batches(_gram_part(batches, Q)).to_pandas().set_index("s")
        assert np.allclose(found.to_numpy(), (A.T @ (A @ Q))[found.index])


def test_reconstruct_with_spectrum_matches_numpy(spark, sf_small):
    from kestrel.operators.factors import reconstruct
    M = _dense(sf_small)
    U, s, Vt = np.linalg.svd(M, full_matrices=False)
    ratings = spark.read.parquet(f"{sf_small}/ratings.parquet")
    res = SV.truncated_svd(spark, build_cells(ratings), *shape_of(ratings), 5)
    R = (U[:, :5] * s[:5]) @ Vt[:5]
    got = reconstruct(spark, res.factors(), [1, 2, 3], spectrum=res.sigma.tolist()).collect()
    assert len(got) == 3 * M.shape[1] - sum(1 for j in range(M.shape[1]) if not M[:, j].any())
    assert max(abs(r["prediction"] - R[r["row_id"] - 1, r["col_id"] - 1]) for r in got) < 1e-8
    res.release()


@pytest.mark.parametrize("gram_limit", [4096, 0])
def test_lower_rank_gives_zeros(spark, gram_limit, monkeypatch):
    monkeypatch.setattr(SV, "GRAM_LIMIT", gram_limit)
    cells = spark.createDataFrame([(i, j, float(i * j)) for i in range(1, 6) for j in range(1, 5)],
                                  "row_id bigint, col_id bigint, rating double")
    res = SV.truncated_svd(spark, cells, 5, 4, 2)
    assert abs(res.sigma[0] - np.sqrt(55 * 30)) < 1e-9 and res.sigma[1] == 0
    assert all(r["vec"][1] == 0 for r in res.factors().collect())
    res.release()


def test_singular_vectors_are_orthonormal_and_signed(spark, sf_small):
    M, k = _dense(sf_small), 20
    s = np.linalg.svd(M, compute_uv=False)[:k]
    side = {"row": np.zeros((M.shape[0], k)), "col": np.zeros((M.shape[1], k))}
    got = svd_jobs.svd_singular_vectors(spark, sf_small).collect()
    for r in got:
        side[r["side"]][r["id"] - 1] = r["vec"]
    U, V = side["row"], side["col"]
    rated = duckdb.sql(f"""SELECT count(DISTINCT row_id) + count(DISTINCT col_id) FROM '{sf_small}/ratings.parquet'
        WHERE row_id >= 1 AND col_id >= 1 AND isfinite(rating)""").fetchall()[0][0]
    assert len(got) == len({(r["side"], r["id"]) for r in got}) == rated
    for X in (U, V):
        assert np.allclose(X.T @ X, np.eye(k), atol=1e-6)
    assert np.abs(M @ V - U * s).max() < 1e-6 * s[0] and np.abs(M.T @ U - V * s).max() < 1e-6 * s[0]
    assert (U[np.abs(U).argmax(0), np.arange(k)] > 0).all()


def _check_distributed(spark, A, k, monkeypatch):
    monkeypatch.setattr(SV, "GRAM_LIMIT", 0)
    monkeypatch.setattr(SV, "DRIVER_BASIS_LIMIT", 0)
    rows = [(i + 1, j + 1, float(A[i, j])) for i, j in np.argwhere(A).tolist()]
    cells = spark.createDataFrame(rows, "row_id long, col_id long, rating double")
    found = SV.truncated_svd(spark, cells, *A.shape, k)
    U, V = np.zeros((A.shape[0], k)), np.zeros((A.shape[1], k))
    for side, table in ((U, found.row_vectors), (V, found.col_vectors)):
        for r in table.collect():
            side[r["id"] - 1] = r["vec"]
    exact = np.linalg.svd(A, compute_uv=False)[:k]
    rank = int((exact > 1e-9 * exact[0]).sum())
    assert np.abs(found.sigma - exact).max() <= 1e-6 * exact[0]
    for side in (U, V):
        assert np.abs((side.T @ side)[:rank, :rank] - np.eye(rank)).max() < 1e-6
        assert not side[:, rank:].any()
    assert np.abs(A @ V - U * found.sigma).max() < 1e-6 * exact[0]
    assert np.abs(A.T @ U - V * found.sigma).max() < 1e-6 * exact[0]


def test_svd_with_nothing_on_the_driver_equals_numpy(spark, monkeypatch):
    rng = np.random.default_rng(4)
    A = np.where(rng.random((20, 35)) < 0.4, rng.integers(1, 6, (20, 35)), 0).astype(float)
    _check_distributed(spark, A, 2, monkeypatch)


def test_distributed_svd_of_a_matrix_of_low_rank(spark, monkeypatch):
    rng = np.random.default_rng(5)
    low = rng.integers(0, 3, (12, 3)) @ rng.integers(0, 3, (3, 9)).astype(float)
    _check_distributed(spark, low, 5, monkeypatch)

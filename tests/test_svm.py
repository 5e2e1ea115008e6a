"""ADMM SVM: hand-worked cases, the exact local solver and training."""

from concurrent.futures import ThreadPoolExecutor

import numpy as np

from kestrel import config
from kestrel.operators import admm
from kestrel.operators.points import margin_rows, valid_points
from kestrel.plans import svm_jobs
from kestrel.plans import svm_training as T


def test_margin_rows_and_hinge_g1(spark):
    pts = spark.createDataFrame([(1, [2.0, 3.0], 1.0), (2, [1.0, 1.0], -1.0)],
                                "point_id bigint, features array<double>, label double")
    a = {r["point_id"]: r["a"] for r in margin_rows(pts).collect()}
    assert a == {1: [-2.0, -3.0, -1.0], 2: [1.0, 1.0, 1.0]}
    A = np.array([a[1], a[2]])
    assert admm.block_hinge(A, np.zeros(3)) == 2.0
    assert abs(admm.block_hinge(A, np.array([1.0, 0.0, -1.5])) - 1.0) < 1e-12


def test_one_round_g2():
    blocks = [np.array([[-1.0, -1.0]]), np.array([[-1.0, 1.0]])]
    U, z = np.zeros((2, 2)), np.zeros(2)
    X = np.array([admm.solve_prox_hinge(A, z - U[i], 1.0) for i, A in enumerate(blocks)])
    assert np.allclose(X, [[0.5, 0.5], [0.5, -0.5]])
    _, zn, Un = admm.consensus(X, U, z, 1.0, 1.0, 1.4)
    assert np.allclose(zn, [0.466667, 0.0], atol=1e-6)
    assert np.allclose(Un, [[0.233333, 0.7], [0.233333, -0.7]], atol=1e-6)
    res = admm.residuals(X, Un, zn, z, 1.0, 1e-4, 1e-2)
    assert abs(res["r_norm"] - 0.707107) < 1e-6 and abs(res["s_norm"] - 0.659966) < 1e-6
    assert abs(res["eps_pri"] - 0.007212) < 1e-6 and abs(res["eps_dual"] - 0.010041) < 1e-6
    assert not res["converged"]
    fro = admm.residuals(X, Un, zn, z, 1.0, 1e-4, 1e-2, norm="frobenius")
    assert abs(fro["r_norm"] - 0.708676) < 1e-6


def _brute(A, v, rho, sweeps=3000):
    """Dual coordinate descent run to convergence, as an independent check."""
    s, x, sq = np.zeros(len(A)), v.copy(), (A * A).sum(1)
    for _ in range(sweeps):
        for i in range(len(A)):
            g = 1 + A[i] @ x
            new = min(max(s[i] + g / sq[i], 0.0), 1.0 / rho)
            x -= (new - s[i]) * A[i]
            s[i] = new
    return x


def test_local_solver_is_exact():
    rng = np.random.default_rng(1)
    for n, d, rho in [(1, 3, 1.0), (7, 4, 2.0), (120, 17, 1.0), (200, 5, 0.5)]:
        X = rng.normal(size=(n, d - 1))
        y = np.where(X[:, 0] + 0.5 * rng.normal(size=n) > 0, 1.0, -1.0)
        A = -y[:, None] * np.hstack([X, np.ones((n, 1))])
        v = rng.normal(size=d)
        assert np.abs(admm.solve_prox_hinge(A, v, rho) - _brute(A, v, rho)).max() < 1e-8
    assert np.array_equal(admm.solve_prox_hinge(np.zeros((0, 3)), np.ones(3), 1.0), np.ones(3))


def _two_clusters(spark, n=400, seed=0):
    # made-up labelled points: two overlapping Gaussian clusters
    rng = np.random.default_rng(seed)
    y = np.where(rng.random(n) < 0.5, 1.0, -1.0)
    X = rng.normal(size=(n, 3)) + y[:, None] * np.array([1.0, 0.5, 0.0])
    rows = [(int(i * 7919 + 13), X[i].tolist(), float(y[i])) for i in range(n)]
    return spark.createDataFrame(rows, "point_id bigint, features array<double>, label double"), X, y


def test_fit_reaches_the_unique_minimizer(spark):
    pts, X, y = _two_clusters(spark)
    A = -y[:, None] * np.hstack([X, np.ones((len(y), 1))])
    exact = admm.solve_prox_hinge(A, np.zeros(4), 1.0)     # rho = 1/lambda, v = 0
    for n_shards in (5, 3):
        r = T.fit_svm(spark, pts, n_shards=n_shards)
        assert r.history[-1][-1], "stop test never passed"
        assert [h[0] for h in r.history] == list(range(1, len(r.history) + 1))
        assert np.abs(r.z - exact).max() < 1e-3, n_shards
        assert np.abs(r.block_mean - exact).max() < 1e-2, n_shards
    # the rounds alone get there with tighter tolerances
    r = T.fit_svm(spark, pts, abs_tol=1e-7, rel_tol=1e-5, accuracy=None)
    assert r.history[-1][-1] and np.abs(r.z - exact).max() < 1e-3


def _minimizer(points):
    rows = np.array([r["a"] for r in margin_rows(points).collect()])
    return admm.solve_prox_hinge(rows, np.zeros(rows.shape[1]), 1.0)


def _near(weights, exact):
    return (np.abs(weights - exact) <= np.maximum(0.01, 0.05 * np.abs(exact))).all()


def test_trained_weights_are_near_the_minimizer(spark, sf_small, sf_mid):
    for folder, shards in ((sf_small, 5), (sf_mid, 3)):
        exact = _minimizer(svm_jobs._points(spark, folder))
        model = svm_jobs.fit_svm(spark, folder, n_shards=shards, max_iter=10).orderBy("idx").collect()
        assert _near(np.array([r["weight"] for r in model]), exact)
    mean = svm_jobs.block_mean(spark, sf_small, max_iter=10).orderBy("idx").collect()
    assert _near(np.array([r["weight"] for r in mean]), _minimizer(svm_jobs._points(spark, sf_small)))


def test_resumed_run_reaches_the_minimizer(spark, sf_mid):
    model = svm_jobs.resume_svm_from_checkpoint(spark, sf_mid).orderBy("idx").collect()
    assert {r["resumed_from"] for r in model} == {37}
    assert _near(np.array([r["weight"] for r in model]), _minimizer(svm_jobs._points(spark, sf_mid)))


def test_valid_points_filters_and_dedupes(spark):
    # made-up points with a repeat, a bad label, a short vector and a NaN
    rows = [(1, [1.0] * 16, 1.0), (1, [1.0] * 16, 1.0), (2, [1.0] * 16, 0.0),
            (3, [1.0] * 15, -1.0), (4, [float("nan")] + [1.0] * 15, 1.0), (5, None, 1.0),
            (6, [2.0] * 16, -1.0)]
    pts = spark.createDataFrame(rows, "point_id bigint, features array<double>, label double")
    assert sorted(r["point_id"] for r in valid_points(pts).collect()) == [1, 6]


def test_warm_start_gives_the_same_minimizer():
    rng = np.random.default_rng(4)
    n, d = 300, 6
    X = rng.normal(size=(n, d - 1))
    y = np.where(X[:, 0] + 0.5 * rng.normal(size=n) > 0, 1.0, -1.0)
    A = -y[:, None] * np.hstack([X, np.ones((n, 1))])
    v1, v2 = rng.normal(size=d), rng.normal(size=d)
    x1 = admm.solve_prox_hinge(A, v1, 1.0)
    for v, start in [(v2, x1), (v1 + 1e-3, x1), (v2, np.zeros(d)), (v2, 10 * np.ones(d))]:
        cold = admm.solve_prox_hinge(A, v, 1.0)
        assert np.abs(admm.solve_prox_hinge(A, v, 1.0, x0=start) - cold).max() < 1e-9
        assert np.abs(cold - _brute(A, v, 1.0)).max() < 1e-8


def test_every_round_state_is_saved(spark, tmp_out):
    pts, _, _ = _two_clusters(spark, n=120, seed=3)
    r = T.fit_svm(spark, pts, state_path=f"{tmp_out}/state", run_id=9, save_every_s=0.5,
                  accuracy=None)
    saved = spark.read.parquet(f"{tmp_out}/state")
    rounds = sorted(x["iteration"] for x in saved.select("iteration").distinct().collect())
    assert rounds == list(range(1, r.iterations + 1))
    assert saved.count() == r.iterations * len(r.block_ids)
    last = {x["block_id"]: x["x"] for x in saved.where(f"iteration = {r.iterations}").collect()}
    assert np.allclose([last[b] for b in r.block_ids], r.X)


def test_resume_from_saved_state_equals_uninterrupted_run(spark, tmp_out):
    pts, _, _ = _two_clusters(spark, n=150, seed=5)
    blocks, ids, width = T.prepare_blocks(pts, 3, layout="class")
    never = dict(abs_tol=0.0, rel_tol=0.0)             # run a fixed number of rounds
    full = T.run_admm(spark, blocks, ids, width, max_iter=30, **never)
    T.run_admm(spark, blocks, ids, width, max_iter=15, state_path=f"{tmp_out}/state", run_id=4,
               save_every_s=0.0, **never)
    saved = spark.read.parquet(f"{tmp_out}/state")
    b_ids, X, U, z = admm.state_arrays(admm.saved_state(saved, 4, 15))
    assert b_ids == ids
    rest = T.run_admm(spark, blocks, ids, width, max_iter=15, start_iter=15, X=X, U=U, z=z, **never)
    blocks.unpersist()
    assert rest.iterations == 30
    assert np.abs(rest.z - full.z).max() < 1e-9
    assert np.abs(rest.X - full.X).max() < 1e-9


def test_rounds_from_margin_rows_equal_rounds_over_all_rows(spark):
    pts, X, y = _two_clusters(spark, n=600, seed=8)
    blocks, ids, width = T.prepare_blocks(pts, 3, layout="class")
    r = T.run_admm(spark, blocks, ids, width, max_iter=60, abs_tol=0.0, rel_tol=0.0)
    matrices = {b: [] for b in ids}
    for row in blocks.collect():
        matrices[row["block_id"]].append(row["a"])
    blocks.unpersist()
    models, duals, z = np.zeros((len(ids), width)), np.zeros((len(ids), width)), np.zeros(width)
    for _ in range(60):
        models = np.array([admm.solve_prox_hinge(np.array(matrices[b]), z - duals[i], 1.0)
                           for i, b in enumerate(ids)])
        _, z, duals = admm.consensus(models, duals, z, 1.0, 1.0, 1.4)
    assert r.passes < 60                                # most rounds needed no pass over the points
    assert np.abs(r.z - z).max() < 1e-8 and np.abs(r.X - models).max() < 1e-8
    hinge = sum(np.maximum(0.0, 1.0 + np.array(matrices[b]) @ models[i]).sum() for i, b in enumerate(ids))
    assert abs(r.history[-1][1] - (hinge + z @ z / 2.0)) < 1e-6


def test_lambda_is_tuned_on_held_out_folds(spark, sf_small, tmp_out):
    got = {r["lam"]: r for r in svm_jobs.tune_svm_lambda(spark, sf_small, n_folds=3, out_dir=tmp_out).collect()}
    rows = svm_jobs._points(spark, sf_small).collect()
    fold = np.array([r["point_id"] % 3 for r in rows])
    X, y = np.array([r["features"] + [1.0] for r in rows]), np.array([r["label"] for r in rows])
    losses = {}
    for lam, r in got.items():
        score = np.zeros(len(y))
        for k in range(3):
            theta = admm.solve_prox_hinge(-(y[:, None] * X)[fold != k], np.zeros(17), 1.0 / lam)
            score[fold == k] = X[fold == k] @ theta
        losses[lam] = np.maximum(0.0, 1.0 - y * score).mean()
        assert r["n_points"] == len(y) and abs(r["hinge"] / losses[lam] - 1.0) < 0.02
        assert abs(r["accuracy"] - (np.where(score >= 0, 1, -1) == y).mean()) < 0.02
    assert [lam for lam, r in got.items() if r["best"]] == [min(losses, key=losses.get)]
    saved = spark.read.parquet(f"{tmp_out}/model")
    assert saved.count() == 17 and {r["lam"] for r in saved.collect()} == {min(losses, key=losses.get)}


def test_suspect_labels_are_judged_by_models_trained_without_them(spark, tmp_out):
    # made-up points on a line, labelled by side; the labels of 7 and 33 are turned round
    rows = [(i, [float(i - 20)] + [0.0] * 15, (1.0 if i >= 20 else -1.0) * (-1.0 if i in (7, 33) else 1.0)) for i in range(40) if i != 20]
    spark.createDataFrame(rows, "point_id long, features array<double>, label double").write.parquet(f"{tmp_out}/points.parquet")
    found = svm_jobs.suspect_labels(spark, tmp_out, limit=0.5).collect()
    assert {r["point_id"] for r in found} == {7, 33}
    assert all(r["margin"] == r["label"] * r["score"] <= -0.5 for r in found)


def test_left_out_folds_are_trained_from_zero(spark):
    # the first steps are long ones: no point is near the margin of the zero model
    pts, X, y = _two_clusters(spark, n=3000, seed=5)
    A = -y[:, None] * np.hstack([X, np.ones((len(y), 1))])
    fold = (np.arange(len(y)) * 7919 + 13) % 3
    models = T.cross_validated_models(pts, [10.0], 3)[10.0]
    for k, model in enumerate(models):
        assert np.abs(model - admm.solve_prox_hinge(A[fold != k], np.zeros(4), 0.1)).max() < 1e-3


def test_many_equal_points_on_the_margin():
    # made-up points, each repeated: thousands of equal rows end up on the margin
    distinct = [(3.0, 3.0, 1), (3.5, 2.5, 1), (4.0, 3.5, 1), (2.6, 2.6, -1), (1.5, 1.0, -1), (2.0, 2.5, -1)]
    A = np.array([[-y * x1, -y * x2, -y] for x1, x2, y in distinct], dtype=float)
    # copies weigh as much as one point with a penalty that many times smaller
    exact = admm.solve_prox_hinge(A, np.zeros(3), 1.0 / 2000)
    found = admm.solve_prox_hinge(np.repeat(A, 2000, axis=0), np.zeros(3), 1.0)
    assert np.abs(found - exact).max() < 1e-8


def test_package_is_shipped_once_by_concurrent_threads(monkeypatch):
    shipped = []

    class Context:
        applicationId = "made-up application"

        def addPyFile(self, path):
            shipped.append(path)

    class Session:
        sparkContext = Context()

    monkeypatch.setattr(config, "_SHIPPED", set())
    with ThreadPoolExecutor(8) as pool:
        list(pool.map(config.ship_package, [Session()] * 8))
    assert len(shipped) == 1


def test_lambda_is_tuned_over_folds(spark, tmp_path):
    # made-up points in two clusters, one label in ten wrong
    rng = np.random.default_rng(8)
    y = np.where(rng.random(1000) < 0.5, 1.0, -1.0)
    X = rng.normal(size=(1000, 16)) + y[:, None]
    y = np.where(rng.random(1000) < 0.1, -y, y)
    rows = [(i, x.tolist(), float(label)) for i, (x, label) in enumerate(zip(X, y))]
    spark.createDataFrame(rows, "point_id bigint, features array<double>, label double").write.parquet(f"{tmp_path}/points.parquet")
    found = svm_jobs.tune_svm_lambda(spark, str(tmp_path), lambdas=(1.0, 1000.0), n_folds=2).orderBy("lam").collect()
    A = -y[:, None] * np.hstack([X, np.ones((1000, 1))])
    for r in found:
        hinge = sum(admm.block_hinge(A[k::2], admm.solve_prox_hinge(A[1 - k::2], np.zeros(17), 1.0 / r["lam"])) for k in (0, 1))
        assert r["n_points"] == 1000 and abs(r["hinge"] - hinge / 1000) < 0.02 * hinge / 1000
    assert [r["best"] for r in found].count(True) == 1

"""DSGD, constant-step SGD and ALS against hand-worked cases and brute force."""

import re
import sys
import tracemalloc
from pathlib import Path

import duckdb
import numpy as np
import pandas as pd
import pytest
from pyspark.sql import functions as F

from kestrel.operators import factors as FX
from kestrel.plans import factorization as MF
from kestrel.plans import factorization_jobs as J


def _factor_pdf(rows):
    return pd.DataFrame(rows, columns=["side", "id", "vec", "n"])


def _valid_ratings(folder):
    return duckdb.sql(f"""SELECT row_id, col_id, rating FROM '{folder}/ratings.parquet'
        WHERE row_id >= 1 AND col_id >= 1 AND rating IS NOT NULL AND isfinite(rating)""").fetchall()


def _snapshot(folder, run_id=7101, iteration=5):
    rows = duckdb.sql(f"""SELECT DISTINCT ON (side, id) side, id, vec FROM '{folder}/factor_snapshots.parquet'
        WHERE run_id = {run_id} AND iteration = {iteration}""").fetchall()
    return {(s, i): np.array(v, dtype=float) for s, i, v in rows}


def test_dsgd_stratum_pass_equals_sequential_blocks(spark, sf_small):
    B, s, decay, lam = 4, 0, 0.6, 0.1
    ratings = _valid_ratings(sf_small)
    vec = _snapshot(sf_small)
    n_row, n_col = {}, {}
    for r, c, _ in ratings:
        n_row[r] = n_row.get(r, 0) + 1
        n_col[c] = n_col.get(c, 0) + 1
    blocks = {}
    for r, c, v in ratings:
        if r % B == (c + s) % B:
            blocks.setdefault(r % B, []).append((r, c, v))
    for b, rs in blocks.items():
        t = 0
        for r, c, v in sorted(rs):
            if ("row", r) not in vec or ("col", c) not in vec:
                continue
            t += 1
            eps = (100 + t) ** -decay
            w, h = vec[("row", r)], vec[("col", c)]
            e = v - w @ h
            vec[("col", c)] = h + 2 * eps * (e * w - lam * h / n_col[c])
            vec[("row", r)] = w + 2 * eps * (e * h - lam * w / n_row[r])
    got = {(x["side"], x["id"]): np.array(x["vec"]) for x in J.dsgd_stratum_pass(spark, sf_small).collect()}
    assert set(got) == set(vec)
    assert max(np.abs(got[k] - vec[k]).max() for k in vec) < 1e-9


def test_a_block_trained_by_many_tasks_equals_one_sequential_pass(spark, sf_small, tmp_out):
    whole = {(x["side"], x["id"]): np.array(x["vec"]) for x in J.dsgd_stratum_pass(spark, sf_small).collect()}
    parts = J.dsgd_stratum_pass(spark, sf_small, out_dir=tmp_out, task_ratings=150)
    got = {(x["side"], x["id"]): np.array(x["vec"]) for x in parts.collect()}
    assert len(spark.read.parquet(f"{tmp_out}/placed").select("round").distinct().collect()) > 1
    assert set(got) == set(whole)
    assert max(np.abs(got[k] - whole[k]).max() for k in whole) < 1e-12


def test_errors_are_the_same_with_cells_stored_by_user(spark, sf_small, tmp_out, monkeypatch):
    ratings = spark.read.parquet(f"{sf_small}/ratings.parquet")
    fit = lambda name: MF.fit_dsgd(spark, ratings, f"{tmp_out}/{name}", iterations=2, rank=4).history
    sent = fit("sent")
    monkeypatch.setattr(MF, "USER_BROADCAST_LIMIT", 0)
    assert np.allclose(fit("stored"), sent, rtol=1e-12)


def test_a_runs_measured_errors_broadcast_a_bounded_amount(spark, sf_small, tmp_out, monkeypatch):
    for megabytes in (1, 40, 60, 120, 500):
        for iterations in (1, 5, 50):
            if "row" in MF.broadcast_sides({"row": megabytes << 20}, iterations):
                assert iterations * megabytes <= 256
    ratings = spark.read.parquet(f"{sf_small}/ratings.parquet")
    fit = lambda name: MF.fit_dsgd(spark, ratings, f"{tmp_out}/{name}", iterations=2, rank=4).history
    sent = fit("sent")
    monkeypatch.setattr(MF, "RUN_BROADCAST_LIMIT", 0)
    assert np.allclose(fit("joined"), sent, rtol=1e-12)


def test_sgd_sweep_equals_sequential_row_major(spark, sf_small, tmp_out):
    lr, reg = 0.0002, 0.02
    cells = {}
    for r, c, v in _valid_ratings(sf_small):
        cells[(r, c)] = cells.get((r, c), 0.0) + v
    vec = _snapshot(sf_small)
    for (r, c) in sorted(cells):
        v = cells[(r, c)]
        if v <= 0 or ("row", r) not in vec or ("col", c) not in vec:
            continue
        p, q = vec[("row", r)], vec[("col", c)]
        e = v - p @ q
        p = p + lr * (2 * e * q - reg * p)
        vec[("col", c)] = q + lr * (2 * e * p - reg * q)
        vec[("row", r)] = p
    for n_blocks in (1, 3):
        got = {(x["side"], x["id"]): np.array(x["vec"]) for x in
               J.sgd_one_sweep(spark, sf_small, n_blocks=n_blocks, out_dir=f"{tmp_out}/b{n_blocks}").collect()}
        assert set(got) == set(vec)
        assert max(np.abs(got[k] - vec[k]).max() for k in vec) < 1e-12


def test_cyclic_dsgd_visits_every_rating(spark, sf_small, tmp_out):
    ratings = spark.read.parquet(f"{sf_small}/ratings.parquet")
    r = MF.fit_dsgd(spark, ratings, tmp_out, iterations=4, n_blocks=4, rank=4, schedule="cyclic")
    assert sum(h[1] for h in r.history) == len(_valid_ratings(sf_small))
    assert all(np.isfinite(h[2]) for h in r.history)
    from kestrel.operators.ratings import build_cells
    n_rows, n_cols = MF.shape_of(ratings)
    start = FX.observed_sse(build_cells(ratings), FX.init_factors(spark, n_rows, n_cols, 4, 1)).first()
    assert r.history[-1][2] < start["sse"]


def test_random_dsgd_is_repeatable(spark, sf_small, tmp_out):
    ratings = spark.read.parquet(f"{sf_small}/ratings.parquet")
    a = MF.fit_dsgd(spark, ratings, f"{tmp_out}/a", iterations=2, n_blocks=3, rank=4, seed=7)
    b = MF.fit_dsgd(spark, ratings.repartition(5), f"{tmp_out}/b", iterations=2, n_blocks=3,
                    rank=4, seed=7)
    assert [h[:2] + h[3:] for h in a.history] == [h[:2] + h[3:] for h in b.history]
    assert all(abs(x[2] - y[2]) <= 1e-9 * x[2] for x, y in zip(a.history, b.history))
    fa = {(r["side"], r["id"]): r["vec"] for r in a.factors.collect()}
    fb = {(r["side"], r["id"]): r["vec"] for r in b.factors.collect()}
    assert fa == fb


def test_als_recovers_planted_matrix(spark, sf_small):
    f = J.fit_als_planted(spark, sf_small)
    cells = MF.planted_cells(spark.read.parquet(f"{sf_small}/ratings.parquet"))
    mse = FX.observed_sse(cells, f).first()
    assert mse["n_missing"] == 0
    assert mse["sse"] / mse["n_cells"] <= 0.02


def test_init_factors_repeatable_and_uniform(spark):
    a = FX.init_factors(spark, 60, 150, k=8, seed=3)
    b = FX.init_factors(spark, 60, 150, k=8, seed=3).repartition(7)
    c = FX.init_factors(spark, 60, 150, k=8, seed=4)
    key = lambda rows: {(r["side"], r["id"]): tuple(r["vec"]) for r in rows}
    ka, kb, kc = key(a.collect()), key(b.collect()), key(c.collect())
    assert ka == kb and ka != kc
    vals = np.array([v for vs in ka.values() for v in vs])
    assert len(vals) >= 1600 and vals.min() >= 0 and vals.max() < 1
    assert abs(vals.mean() - 0.5) < 0.02


@pytest.mark.parametrize("n_blocks", [4, 7])
def test_assign_blocks_balanced(spark, n_blocks):
    from kestrel.operators.strata import assign_blocks
    ids = spark.range(1, 2001).selectExpr("id AS row_id", "id AS col_id", "1.0D AS rating")
    rows = assign_blocks(ids, n_blocks, seed=5).collect()
    for side in ("row", "col"):
        sizes = np.bincount([r["block"] for r in rows if r["side"] == side], minlength=n_blocks)
        share = 2000 / n_blocks
        assert sizes.min() >= 0.8 * share and sizes.max() <= 1.2 * share


def test_g6_duplicates_zeros_and_gaps(spark):
    from kestrel.operators import ratings as R
    df = spark.createDataFrame([(1, 1, 2.0), (1, 1, 3.0), (1, 2, 0.0), (2, 2, -1.0), (4, 1, 4.0)],
                               "row_id bigint, col_id bigint, rating double")
    assert R.shape_of(df) == (4, 2)
    cells = {(r[0], r[1]): r[2] for r in R.build_cells(df).collect()}
    assert cells == {(1, 1): 5.0, (1, 2): 0.0, (2, 2): -1.0, (4, 1): 4.0}
    counts = {(r[0], r[1]): r[2] for r in R.rating_counts(df).collect()}
    assert counts == {("row", 1): 3, ("row", 2): 1, ("row", 4): 1, ("col", 1): 3, ("col", 2): 2}
    ones = spark.createDataFrame([(s, i, [1.0]) for s in ("row", "col") for i in range(1, 5)],
                                 FX.FACTOR_SCHEMA)
    sse = FX.observed_sse(R.build_cells(df), ones).first()
    assert (sse["sse"], sse["n_cells"]) == (29.0, 3)
    loss = FX.regularized_loss(R.build_cells(df), ones, 0.02).first()
    assert abs(loss["loss"] - 25.04) < 1e-9 and loss["n_cells"] == 2


def test_observed_init_matches_dense_vectors(spark):
    from kestrel.operators.ratings import id_sides
    df = spark.createDataFrame([(2, 5, 1.0), (7, 1, 2.0)], "row_id bigint, col_id bigint, rating double")
    dense = {(r[0], r[1]): r[2] for r in FX.init_factors(spark, 7, 5, 3, 9).collect()}
    obs = {(r[0], r[1]): r[2] for r in FX.init_factors(spark, 7, 5, 3, 9, observed=id_sides(df)).collect()}
    assert set(obs) == {("row", 2), ("row", 7), ("col", 5), ("col", 1)}
    assert all(dense[k] == v for k, v in obs.items())


def test_als_solver_lowers_the_constant_step_objective(spark, sf_small, tmp_out):
    ratings = spark.read.parquet(f"{sf_small}/ratings.parquet")
    seeded = FX.init_factors(spark, *MF.shape_of(ratings), 4, 0)
    sgd = MF.fit_sgd(spark, ratings, f"{tmp_out}/s", rank=4, steps=1, start=seeded)
    als = MF.fit_sgd(spark, ratings, f"{tmp_out}/a", rank=4, steps=10, solver="als")
    assert als.history[-1][1] < sgd.history[-1][1]


def test_resumed_dsgd_equals_uninterrupted_run(spark, sf_small, tmp_out):
    ratings = spark.read.parquet(f"{sf_small}/ratings.parquet")
    full = MF.fit_dsgd(spark, ratings, f"{tmp_out}/full", iterations=4, n_blocks=3, rank=4, seed=11)
    half = MF.fit_dsgd(spark, ratings, f"{tmp_out}/half", iterations=2, n_blocks=3, rank=4, seed=11)
    rest = MF.fit_dsgd(spark, ratings, f"{tmp_out}/rest", iterations=2, n_blocks=3, rank=4, seed=11,
                       start=half.factors, start_iter=2)
    a = {(r["side"], r["id"]): r["vec"] for r in full.factors.collect()}
    b = {(r["side"], r["id"]): r["vec"] for r in rest.factors.collect()}
    assert a == b
    assert [h[:2] for h in full.history[2:]] == [h[:2] for h in rest.history]


def test_parts_of_a_block_train_the_whole_stratum(spark, sf_small, tmp_out):
    v = MF.valid_ratings(spark.read.parquet(f"{sf_small}/ratings.parquet"))
    start = MF.sgd.with_counts(FX.init_factors(spark, *MF.shape_of(v), 3, 1), MF.rating_counts(v)).persist()
    old = {(r["side"], r["id"]): r["vec"] for r in start.collect()}

    def moved(**parts):
        _, after = MF.dsgd_iteration(v, start, 2, 5, "hash", 0, 0.6, 0.1, **parts)
        after = {(r["side"], r["id"]): r["vec"] for r in after.collect()}
        assert after.keys() == old.keys()
        return {k for k in after if after[k] != old[k]}

    assert moved() == moved(n_parts=3, work_dir=tmp_out)
    start.unpersist()


def test_pipelined_sweeps_equal_sweeps_one_after_another(spark, sf_small, tmp_out):
    cells = MF.observed_cells(MF.build_cells(spark.read.parquet(f"{sf_small}/ratings.parquet")), "positive")
    start = FX.init_factors(spark, 51, 100, 3, 2).selectExpr("side", "id", "vec", "0L AS n")
    found = []
    for n_blocks in (1, 3):
        grid = MF.SweepGrid.store(cells, f"{tmp_out}/cells{n_blocks}", n_blocks)
        together = grid.sweep(start, f"{tmp_out}/together{n_blocks}", 0.001, 0.02, sweeps=3)
        apart = start
        for s in range(3):
            apart = grid.sweep(apart, f"{tmp_out}/apart{n_blocks}/{s}", 0.001, 0.02)
        found += [{(r["side"], r["id"]): r["vec"] for r in f.collect()} for f in (together, apart)]
        rounds = len(list(Path(f"{tmp_out}/together{n_blocks}").glob("round=*")))
        assert rounds == (1 if n_blocks == 1 else 3 * 3 + 3 - 1)
    for other in found[1:]:
        assert other.keys() == found[0].keys()
        assert max(np.abs(np.subtract(other[k], found[0][k])).max() for k in other) < 1e-11


def test_sweeps_alone_come_near_the_least_squares_optimum(spark, tmp_out):
    # made-up ratings: a matrix of rank 2 with noise, two thirds of it seen
    rng = np.random.default_rng(4)
    full = rng.random((25, 2)) @ rng.random((2, 20)) * 3 + 1 + rng.normal(0, 0.1, (25, 20))
    rows = [(i + 1, j + 1, float(full[i, j])) for i in range(25) for j in range(20) if rng.random() < 0.67]
    ratings = spark.createDataFrame(rows, "row_id bigint, col_id bigint, rating double")
    fit = MF.fit_sgd(spark, ratings, f"{tmp_out}/sgd", rank=2, lr=0.01, rel_tol=1e-6, check_every=500)
    best = MF.fit_sgd(spark, ratings, f"{tmp_out}/als", rank=2, steps=40, solver="als").history[-1][1]
    assert fit.history[-1][1] <= 1.01 * best
    assert [h[3] for h in fit.history[:-1]] == [None] * (len(fit.history) - 1) and fit.history[-1][3] == "no_change"


def test_history_names_the_stop(spark, sf_small, tmp_out):
    out = J.train_sgd_from_rating_files(spark, sf_small, steps=3, out_dir=tmp_out).collect()
    assert [(r["sweep"], r["stop"]) for r in out] == [(3, "limit")]


def test_stratum_holds_exactly_the_ratings_whose_blocks_agree(spark, sf_small):
    from collections import Counter

    from kestrel.operators.strata import assign_blocks, select_stratum, stratum_size
    ratings = spark.read.parquet(f"{sf_small}/ratings.parquet")
    for layout in ("hash", "modular"):
        block = {(r["side"], r["id"]): r["block"] for r in assign_blocks(ratings, 3, 7, layout).collect()}
        expected = Counter()
        for r in ratings.collect():
            own = block.get(("row", r["row_id"]))
            usable = r["rating"] is not None and np.isfinite(r["rating"])
            if usable and own is not None and own == block.get(("col", r["col_id"])):
                expected[r["row_id"], r["col_id"], r["rating"], own] += 1
        got = select_stratum(ratings, 3, 7, layout).select("row_id", "col_id", "rating", "block_id").collect()
        assert Counter(tuple(r) for r in got) == expected and len(expected) > 0
        assert stratum_size(ratings, 3, 7, layout).first()["n_updates"] == sum(expected.values())


def test_an_iteration_reads_only_its_own_stratum(spark, sf_small, tmp_out):
    v = MF.valid_ratings(spark.read.parquet(f"{sf_small}/ratings.parquet"))
    strata = MF.StoredStrata.store(v, MF.rating_counts(v), tmp_out + "/strata", 4, 9, hot_above=400)
    assert {hot for _, hot in strata.sizes} == {True, False} and sum(strata.sizes.values()) == v.count()
    for number in range(4):
        part = strata.read(number, hot=False)
        filters = re.findall(r"PartitionFilters: \[(.*?)\]", part._jdf.queryExecution().toString())
        assert filters and all(f"= {number})" in f for f in filters)
        blk = strata.block(number)
        for hot in (True, False):
            met = strata.read(number, hot)
            assert met.where((F.col("block_id") != blk(F.lit("row"), F.col("row_id")))
                             | (F.col("block_id") != blk(F.lit("col"), F.col("col_id")))).isEmpty()


def test_a_movie_with_half_of_all_ratings_is_trained_in_pieces(spark, tmp_out):
    # made-up ratings: every user rates movie 1 and one of 20 others
    rng = np.random.default_rng(3)
    taste = rng.random(3000)
    rows = [(m, u + 1, float(1 + 3 * taste[u] * (m % 5) / 4 + rng.normal(0, 0.2))) for u in range(3000) for m in (1, int(rng.integers(2, 22)))]
    ratings = spark.createDataFrame(rows, "row_id bigint, col_id bigint, rating double")
    fit = lambda name, **kw: MF.fit_dsgd(spark, ratings, f"{tmp_out}/{name}", iterations=8, n_blocks=2, rank=2, seed=5, **kw)
    whole, pieces = fit("whole"), fit("pieces", task_ratings=700)
    assert not Path(f"{tmp_out}/whole/cold").exists() and Path(f"{tmp_out}/pieces/cold").exists()
    assert pieces.history[-1][2] <= 1.02 * whole.history[-1][2]
    hot = spark.read.parquet(str(next(Path(f"{tmp_out}/pieces/strata").iterdir()))).where("hot = 1 AND stratum = 0")
    assert {r["row_id"] for r in hot.select("row_id").distinct().collect()} == {1}
    largest = MF.in_pieces(hot, -(-hot.count() // 700) + 1).groupBy("block_id").count().agg(F.max("count")).first()[0]
    assert largest <= 700 < hot.count()


def test_jobs_run_again_in_the_same_folder(spark, sf_small, tmp_out):
    for _ in range(2):
        resumed = J.resume_dsgd_from_snapshot(spark, sf_small, out_dir=f"{tmp_out}/dsgd").collect()
        assert resumed and resumed[-1]["iter"] == 5 and np.isfinite(resumed[-1]["sse"])
        assert J.sgd_one_sweep(spark, sf_small, out_dir=f"{tmp_out}/sgd").count() > 0


def _made_up_block(n_rows, n_cols, per_row, rank=3):
    rng = np.random.default_rng(6)
    cells = pd.DataFrame([(i, int(j), float(rng.integers(1, 6))) for i in range(n_rows) for j in rng.choice(n_cols, per_row(i), replace=False)],
                         columns=["row_id", "col_id", "rating"])
    factors = pd.concat([pd.DataFrame({"side": side, "id": np.arange(k), "vec": list(rng.random((k, rank))), "n": 0})
                         for side, k in (("row", n_rows), ("col", n_cols))])
    return cells, factors


def test_a_step_too_large_for_the_ratings_ends_the_run_at_once(spark, tmp_out):
    # made-up ratings: one cell so large that no vectors fit it with this step
    rows = [(i, j, 1e6 if i == j == 4 else 3.0) for i in range(1, 9) for j in range(1, 9)]
    ratings = spark.createDataFrame(rows, "row_id bigint, col_id bigint, rating double")
    with pytest.raises(FloatingPointError, match="by sweep 1;"):
        MF.fit_sgd(spark, ratings, tmp_out, rank=2, lr=0.01, n_blocks=2)

"""Held-out accuracy of a trained factor model, and vectors of new users against NumPy."""

from collections import Counter

import numpy as np
import pytest
from table_checks import duck

from kestrel.operators import factors as FX
from kestrel.operators import recommendation
from kestrel.operators.ratings import build_cells, valid_ratings
from kestrel.plans import prediction_jobs as J
from kestrel.plans import rating_jobs


def test_model_beats_the_mean_on_heldout_ratings(spark, sf_mid):
    got = J.heldout_factorization_accuracy(spark, sf_mid).collect()
    assert len(got) == 1 and got[0]["rmse"] <= 0.9 * got[0]["mean_rmse"], got
    valid = "row_id >= 1 AND col_id >= 1 AND isfinite(rating)"
    n = duck(sf_mid).execute(f"""
        WITH r AS (SELECT * FROM ratings WHERE {valid}),
             h AS (SELECT DISTINCT * FROM heldout_ratings WHERE {valid} AND rating <> 0
                   AND (row_id, col_id) NOT IN (SELECT (row_id, col_id) FROM r))
        SELECT count(*) FILTER (row_id IN (SELECT row_id FROM r) AND col_id IN (SELECT col_id FROM r)), count(*)
        FROM h""").fetchone()
    assert (got[0]["n_test"], got[0]["n_test"] + got[0]["n_unseen"]) == n


def test_new_users_get_the_least_squares_vector(spark, sf_small):
    got = {r["col_id"]: r for r in J.fold_in_new_users(spark, sf_small).collect()}
    saved = FX.snapshot_factors(spark.read.parquet(f"{sf_small}/factor_snapshots.parquet"), 7101, 5).collect()
    w = {r["id"]: np.array(r["vec"]) for r in saved if r["side"] == "row"}
    known = {r["id"] for r in saved if r["side"] == "col"}
    rated = {}
    for r in valid_ratings(spark.read.parquet(f"{sf_small}/ratings.parquet")).collect():
        if r["col_id"] not in known and r["row_id"] in w:
            rated.setdefault(r["col_id"], []).append((w[r["row_id"]], r["rating"]))
    assert got.keys() == rated.keys() and rated
    for user, rows in rated.items():
        A, y = np.array([x for x, _ in rows]), np.array([v for _, v in rows])
        assert got[user]["n_ratings"] == len(rows)
        assert np.allclose(got[user]["vec"], np.linalg.solve(A.T @ A + 0.1 * np.eye(A.shape[1]), A.T @ y), atol=1e-8)


@pytest.mark.parametrize("block", [2048, 50])
def test_recommendations_are_the_best_unrated_movies(spark, sf_small, monkeypatch, block):
    monkeypatch.setattr(recommendation.recommend_unrated, "__defaults__", (10, block))
    got = {(r["col_id"], r["rank"]): r for r in J.recommend_unrated_movies(spark, sf_small).collect()}
    want = duck(sf_small).execute(J.RECOMMEND_UNRATED_MOVIES_SQL).fetchall()
    assert len(got) == len(want) > 0
    assert all(abs(got[user, rank]["prediction"] - prediction) < 1e-9 for user, rank, _, prediction in want)
    # Movies of equal prediction may swap.
    assert sum(got[user, rank]["row_id"] != movie for user, rank, movie, _ in want) <= 0.001 * len(want)


def test_recommendations_of_few_movies(spark):
    factors = spark.createDataFrame([("row", i, [float(i % 3)]) for i in range(1, 6)] + [("col", 1, [1.0]), ("col", 2, [-1.0])],
                                    "side string, id long, vec array<double>")
    ratings = spark.createDataFrame([(2, 1, 0.0), (2, 1, 4.0), (5, 1, float("nan")), (9, 1, 3.0), (1, 3, 1.0)],
                                    "row_id long, col_id long, rating double")
    got = recommendation.recommend_unrated(ratings, factors, n=4).orderBy("col_id", "rank").collect()
    assert [tuple(r) for r in got] == [(1, 1, 5, 2.0), (1, 2, 1, 1.0), (1, 3, 4, 1.0), (1, 4, 3, 0.0),
                                       (2, 1, 3, 0.0), (2, 2, 1, -1.0), (2, 3, 4, -1.0), (2, 4, 2, -2.0)]
    assert recommendation.recommend_unrated(ratings, factors.where("side = 'row'")).count() == 0


@pytest.mark.parametrize("lam", [10.0, 0.5])
def test_biases_are_the_joint_minimizer(spark, sf_small, tmp_out, lam):
    rated = [(r["row_id"], r["col_id"], r["rating"]) for r in valid_ratings(spark.read.parquet(f"{sf_small}/ratings.parquet")).collect()]
    place = {k: i for i, k in enumerate(sorted({("row", r) for r, _, _ in rated} | {("col", c) for _, c, _ in rated}))}
    mean = np.mean([v for _, _, v in rated])
    matrix, target, n = lam * np.eye(len(place)), np.zeros(len(place)), np.zeros(len(place), int)
    for r, c, v in rated:
        both = [place["row", r], place["col", c]]
        matrix[np.ix_(both, both)] += 1
        target[both] += v - mean
        n[both] += 1
    want = np.linalg.solve(matrix, target)
    got = {(r["side"], r["id"]): r for r in J.fit_rating_biases(spark, sf_small, lam, tmp_out + "/biases").collect()}
    assert got.keys() == place.keys()
    assert max(abs(got[k]["bias"] - want[i]) for k, i in place.items()) < 2e-4
    assert all(got[k]["n_ratings"] == n[i] for k, i in place.items())
    saved = spark.read.parquet(f"{tmp_out}/biases/biases").select("mean").distinct().collect()
    assert len(saved) == 1 and abs(saved[0]["mean"] - mean) < 1e-9


def test_similar_movies_match_sql(spark, sf_small):
    got = {(r["row_id"], r["rank"]): r for r in J.similar_movies(spark, sf_small).collect()}
    want = duck(sf_small).execute(J.SIMILAR_MOVIES_SQL).fetchall()
    assert len(got) == len(want) > 0
    assert all(abs(got[movie, rank]["cosine"] - cosine) < 1e-9 for movie, rank, _, cosine in want)
    assert sum(got[movie, rank]["similar_id"] != other for movie, rank, other, _ in want) <= 0.001 * len(want)


@pytest.mark.parametrize("m", [1, 20, 10_000])
def test_dense_core_equals_dropping_ids_one_by_one(spark, sf_small, tmp_out, m):
    cells = {(r["row_id"], r["col_id"]): r["rating"] for r in build_cells(spark.read.parquet(f"{sf_small}/ratings.parquet")).collect()}
    want = set(cells)
    while True:
        n = Counter(("row", r) for r, _ in want) + Counter(("col", c) for _, c in want)
        weak = next((k for k in n if n[k] < m), None)
        if weak is None:
            break
        want = {(r, c) for r, c in want if weak not in (("row", r), ("col", c))}
    got = {(r["row_id"], r["col_id"]): r["rating"] for r in rating_jobs.dense_rating_core(spark, sf_small, m, tmp_out + "/core").collect()}
    assert got.keys() == want and all(abs(got[k] - cells[k]) < 1e-9 for k in want)

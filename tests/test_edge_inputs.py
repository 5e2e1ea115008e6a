"""Inputs that must fail clearly and inputs that must work."""

import numpy as np
import pytest

from kestrel.operators import factors as FX
from kestrel.operators import ratings as R
from kestrel.operators import svd as SV
from kestrel.operators.strata import select_stratum
from kestrel.operators.svm_models import decision_boundary, load_model
from kestrel.plans import factorization as MF
from kestrel.plans import svm_training as T

RATING_SCHEMA = "row_id bigint, col_id bigint, rating double"
POINT_SCHEMA = "point_id bigint, features array<double>, label double"


def test_empty_ratings_fail(spark):
    empty = spark.createDataFrame([], RATING_SCHEMA)
    with pytest.raises(ValueError):
        R.shape_of(empty)


def test_invalid_rating_rows_are_ignored(spark):
    # made-up rows: id 0, negative id, null id, NaN, infinity and one good row
    df = spark.createDataFrame([(0, 1, 1.0), (-2, 1, 1.0), (1, None, 1.0), (1, 1, float("nan")),
                                (1, 1, float("inf")), (1, 2, 2.5)], RATING_SCHEMA)
    assert [tuple(r) for r in R.build_cells(df).collect()] == [(1, 2, 2.5)]


def test_saved_model_must_be_usable(spark):
    models = spark.createDataFrame([(1, [1.0, float("nan"), 0.0], 1.0, 1.0, 1.4),
                                    (2, [1.0, 2.0], 1.0, 1.0, 1.4)],
                                   "model_id bigint, weights array<double>, lam double, rho double, alpha double")
    for model_id in (1, 2, 3):
        with pytest.raises(ValueError):
            load_model(models, model_id, 3)


def test_svd_rank_must_be_below_shorter_side(spark):
    cells = spark.createDataFrame([(1, 1, 1.0), (2, 1, 2.0), (3, 1, 3.0)], RATING_SCHEMA)
    with pytest.raises(ValueError):
        SV.truncated_svd(spark, cells, 3, 1, 1)


def test_single_rating_and_fractional_values(spark, tmp_out):
    df = spark.createDataFrame([(3, 2, 2.5)], RATING_SCHEMA)
    r = MF.fit_dsgd(spark, df, tmp_out, iterations=2, n_blocks=2, rank=2, schedule="cyclic")
    assert sum(h[1] for h in r.history) == 1
    assert r.factors.count() == 3 + 2          # dense ids 1..3 and 1..2


def test_zero_iterations_return_initial_factors(spark, tmp_out):
    df = spark.createDataFrame([(1, 1, 4.0), (2, 2, 3.0)], RATING_SCHEMA)
    r = MF.fit_dsgd(spark, df, tmp_out, iterations=0, n_blocks=2, rank=3, seed=5)
    init = {(x["side"], x["id"]): x["vec"] for x in FX.init_factors(spark, 2, 2, 3, 5).collect()}
    got = {(x["side"], x["id"]): x["vec"] for x in r.factors.collect()}
    assert r.history == [] and got == init


def test_more_blocks_than_ids_and_empty_strata(spark, tmp_out):
    df = spark.createDataFrame([(1, 1, 4.0), (2, 1, 3.0)], RATING_SCHEMA)
    r = MF.fit_dsgd(spark, df, tmp_out, iterations=3, n_blocks=16, rank=2)
    assert all(np.isfinite(h[2]) for h in r.history)
    assert all(h[1] >= 0 for h in r.history)
    assert select_stratum(df, 16, 123).count() <= 2


def test_one_class_and_one_row_blocks_train(spark):
    # made-up points: every label +1, one point per shard
    pts = spark.createDataFrame([(i, [float(i), 1.0], 1.0) for i in range(3)], POINT_SCHEMA)
    r = T.fit_svm(spark, pts, n_shards=3, layout="class", max_iter=200)
    assert np.all(np.isfinite(r.z))
    # with only positive points the bias must push every score to the margin side
    scores = [float(np.dot([float(i), 1.0], r.z[:2]) + r.z[2]) for i in range(3)]
    assert min(scores) > 0


def test_vertical_decision_boundary_gives_null(spark):
    pts = spark.createDataFrame([(1, [0.0, 1.0], 1.0), (2, [4.0, 2.0], -1.0)], POINT_SCHEMA)
    rows = decision_boundary(spark, pts, [1.2, 0.0, -3.0], n=5).orderBy("step").collect()
    assert [r["x1"] for r in rows] == [0.0, 1.0, 2.0, 3.0, 4.0]
    assert all(r["x2"] is None for r in rows)


def test_reconstruct_needs_rows_and_skips_ids_without_a_vector(spark):
    import pytest

    from kestrel.operators.factors import reconstruct
    factors = spark.createDataFrame([("row", 1, [1.0, 2.0]), ("col", 7, [3.0, 4.0]), ("col", 8, [0.0, 1.0])], "side string, id bigint, vec array<double>")
    with pytest.raises(ValueError):
        reconstruct(spark, factors, [])
    assert sorted(map(tuple, reconstruct(spark, factors, [1, 99]).collect())) == [(1, 7, 11.0), (1, 8, 2.0)]

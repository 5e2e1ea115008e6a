"""Jobs for the linear SVM: parsing point files, applying saved models,
ADMM rounds from saved state, and training."""

from __future__ import annotations

import numpy as np
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from kestrel.config import new_work_dir
from kestrel.functions.vectors import dot, literal_vector
from kestrel.operators import admm
from kestrel.operators import points as P
from kestrel.operators import svm_models as M
from kestrel.plans import svm_training as T
from kestrel.sources.lines import parse_point_lines
from kestrel.sources.tables import read_table

WIDTH = P.N_FEATURES + 1


def _points(spark, tables_dir) -> DataFrame:
    return P.valid_points(read_table(spark, tables_dir, "points"))


def _model(spark, tables_dir, model_id, width=WIDTH) -> dict:
    return M.load_model(read_table(spark, tables_dir, "svm_models"), model_id, width)


# -- delivered point files ------------------------------------------------

def read_labeled_points(spark: SparkSession, tables_dir: str, out_dir: str | None = None) -> DataFrame:
    """Typed points from the valid point lines; the others go to ``out_dir/rejected`` with a reason."""
    out_dir = out_dir or new_work_dir(spark, "read_labeled_points")
    good, bad = parse_point_lines(read_table(spark, tables_dir, "point_lines"))
    bad.write.mode("overwrite").parquet(f"{out_dir}/rejected")
    return good


def rejected_point_lines(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Point lines that fail validation, with a reason code."""
    return parse_point_lines(read_table(spark, tables_dir, "point_lines"))[1]


# -- points and blocks ----------------------------------------------------

def margin_rows(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Margin vectors ``a = -y [x, 1]`` of the valid points."""
    return P.margin_rows(_points(spark, tables_dir))


def label_blocks(spark: SparkSession, tables_dir: str, n_shards: int = 5) -> DataFrame:
    """ADMM block of every valid point."""
    return P.label_blocks(_points(spark, tables_dir), n_shards)


def block_stats(spark: SparkSession, tables_dir: str, n_shards: int = 5) -> DataFrame:
    """Blocks, points and feature width per shard."""
    return P.block_stats(_points(spark, tables_dir), n_shards)


# -- saved models ---------------------------------------------------------

def hinge_loss(spark: SparkSession, tables_dir: str, model_id: int = 310000001) -> DataFrame:
    """Hinge loss of a saved model per label."""
    return M.hinge_by_label(_points(spark, tables_dir), _model(spark, tables_dir, model_id)["weights"])


def svm_objective(spark: SparkSession, tables_dir: str, model_id: int = 310000001) -> DataFrame:
    """Objective of a saved model: hinge, penalty and their sum."""
    return M.objective(_points(spark, tables_dir), _model(spark, tables_dir, model_id))


def model_objectives(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Objective of every saved model; unusable models flagged."""
    return M.model_objectives(spark, _points(spark, tables_dir),
                              read_table(spark, tables_dir, "svm_models"), WIDTH)


def score_points(spark: SparkSession, tables_dir: str, model_id: int = 310000001) -> DataFrame:
    """Decision value and predicted class of every valid point."""
    return M.score_points(_points(spark, tables_dir), _model(spark, tables_dir, model_id)["weights"])


def svm_confusion_counts(spark: SparkSession, tables_dir: str, model_id: int = 310000001) -> DataFrame:
    """Counts of true label against predicted class."""
    return M.confusion_counts(_points(spark, tables_dir), _model(spark, tables_dir, model_id)["weights"])


def margin_violators(spark: SparkSession, tables_dir: str, model_id: int = 310000001) -> DataFrame:
    """Points with margin below 1 under a saved model."""
    return M.margin_violators(_points(spark, tables_dir), _model(spark, tables_dir, model_id)["weights"])


def decision_boundary(spark: SparkSession, tables_dir: str, model_id: int = 320000001,
                      n: int = 100) -> DataFrame:
    """The separating line of a two-feature model across the data's x1 range."""
    pts = read_labeled_points(spark, tables_dir)
    return M.decision_boundary(spark, pts, _model(spark, tables_dir, model_id, 3)["weights"], n)


# -- ADMM from saved state -----------------------------------------------

def _state(spark, tables_dir, run_id, iteration) -> DataFrame:
    return admm.saved_state(read_table(spark, tables_dir, "admm_checkpoints"), run_id, iteration)


def latest_admm_state(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Latest round of each run saved for all of its blocks."""
    return admm.latest_complete_round(read_table(spark, tables_dir, "admm_checkpoints"))


def admm_local_update(spark: SparkSession, tables_dir: str, run_id: int = 5502,
                      iteration: int = 12, rho: float = 1.0) -> DataFrame:
    """Every block's proximal hinge solution from a saved round."""
    ids, X, U, z = admm.state_arrays(_state(spark, tables_dir, run_id, iteration))
    X_new, _ = _local_solve(spark, tables_dir, ids, U, z, rho)
    return spark.createDataFrame([(b, X_new[i].tolist()) for i, b in enumerate(ids)],
                                 "block_id bigint, x array<double>")


def _local_solve(spark, tables_dir, ids, U, z, rho, n_shards: int = 5):
    m = P.margin_rows(_points(spark, tables_dir)).select(
        P.block_of(F.col("point_id"), F.col("label"), n_shards).alias("block_id"), "a")
    v = {b: z - U[i] for i, b in enumerate(ids)}
    X = np.array([v[b] for b in ids])
    hinge = 0.0
    pos = {b: i for i, b in enumerate(ids)}
    for r in admm.local_update(admm.place_blocks(m, ids), v, rho).collect():
        X[pos[int(r["block_id"])]] = np.asarray(r["x"])
        hinge += float(r["hinge"])
    return X, hinge


def admm_consensus_update(spark: SparkSession, tables_dir: str, run_id: int = 5502,
                          iteration: int = 12, lam: float = 1.0, rho: float = 1.0,
                          alpha: float = 1.4) -> DataFrame:
    """New consensus model from a saved round's block models."""
    return admm.consensus_update(_state(spark, tables_dir, run_id, iteration), lam, rho, alpha)


def admm_dual_update(spark: SparkSession, tables_dir: str, run_id: int = 5502,
                     iteration: int = 12, lam: float = 1.0, rho: float = 1.0,
                     alpha: float = 1.4) -> DataFrame:
    """New scaled duals from a saved round's block models."""
    return admm.dual_update(_state(spark, tables_dir, run_id, iteration), lam, rho, alpha)


def admm_residuals(spark: SparkSession, tables_dir: str, run_id: int = 5502,
                   iteration: int = 12, lam: float = 1.0, rho: float = 1.0, alpha: float = 1.4,
                   abs_tol: float = 1e-4, rel_tol: float = 1e-2,
                   norm: str = "spectral") -> DataFrame:
    """Residuals, tolerances and stop test of the consensus step on a saved
    round: X = the saved block models, z_old = the saved consensus.
    ``norm='frobenius'`` uses Frobenius instead of spectral matrix norms."""
    res = admm.state_residuals(_state(spark, tables_dir, run_id, iteration), lam, rho, alpha, abs_tol, rel_tol, norm)
    return spark.createDataFrame(
        [(run_id, iteration, res["r_norm"], res["s_norm"], res["eps_pri"], res["eps_dual"],
          res["converged"])],
        "run_id bigint, iteration int, r_norm double, s_norm double, eps_pri double, "
        "eps_dual double, converged boolean")


def admm_round(spark: SparkSession, tables_dir: str, run_id: int = 5502, iteration: int = 12,
               lam: float = 1.0, rho: float = 1.0, alpha: float = 1.4,
               abs_tol: float = 1e-4, rel_tol: float = 1e-2) -> DataFrame:
    """One full ADMM round from a saved state and its convergence record."""
    ids, _, U, z_old = admm.state_arrays(_state(spark, tables_dir, run_id, iteration))
    X, hinge = _local_solve(spark, tables_dir, ids, U, z_old, rho)
    _, z, U_new = admm.consensus(X, U, z_old, lam, rho, alpha)
    res = admm.residuals(X, U_new, z, z_old, rho, abs_tol, rel_tol)
    obj = hinge + float(z @ z) / (2.0 * lam)
    return T.history_frame(spark, [(iteration + 1, obj, res["r_norm"], res["s_norm"],
                                    res["eps_pri"], res["eps_dual"], res["converged"])])


# -- training -------------------------------------------------------------

def _save_run(spark, r: T.AdmmResult, out_dir: str, lam: float = 1.0) -> None:
    T.history_frame(spark, r.history).coalesce(1).write.mode("overwrite").parquet(f"{out_dir}/history")
    model = T.model_frame(spark, r.z).withColumn("lam", F.lit(float(lam)))
    model.coalesce(1).write.mode("overwrite").parquet(f"{out_dir}/model")


def _train(spark, points, out_dir, **kw) -> T.AdmmResult:
    result = T.fit_svm(spark, points, state_path=f"{out_dir}/state", **kw)
    _save_run(spark, result, out_dir, kw.get("lam", 1.0))
    return result


def fit_svm(spark: SparkSession, tables_dir: str, out_dir: str | None = None, **settings) -> DataFrame:
    """Consensus model ``(idx, weight)`` trained by ADMM and finished to the minimizer.

    ``settings`` are those of ``svm_training.fit_svm``: ``lam``, ``rho``,
    ``alpha``, ``abs_tol``, ``rel_tol``, ``max_iter``, ``n_shards``, ``accuracy``.
    Writes the per-round history, the state of every round and the model under ``out_dir``.
    """
    out_dir = out_dir or new_work_dir(spark, "fit_svm")
    r = _train(spark, _points(spark, tables_dir), out_dir, **settings)
    return T.model_frame(spark, r.z)


def fit_svm_history(spark: SparkSession, tables_dir: str, out_dir: str | None = None) -> DataFrame:
    """The convergence record of a fresh ADMM run with the default settings:
    one row per round (objective, residuals, tolerances, stop test)."""
    out_dir = out_dir or new_work_dir(spark, "fit_svm_history")
    _train(spark, _points(spark, tables_dir), out_dir, accuracy=None)
    return spark.read.parquet(f"{out_dir}/history")


def block_mean(spark: SparkSession, tables_dir: str, out_dir: str | None = None, **settings) -> DataFrame:
    """Mean of the final block models, ``(idx, weight)``; ``settings`` as for ``fit_svm``."""
    out_dir = out_dir or new_work_dir(spark, "block_mean")
    r = _train(spark, _points(spark, tables_dir), out_dir, **settings)
    return T.model_frame(spark, r.block_mean)


def svm_train_accuracy(spark: SparkSession, tables_dir: str, out_dir: str | None = None) -> DataFrame:
    """Train with defaults and count training points classified correctly."""
    out_dir = out_dir or new_work_dir(spark, "svm_train_accuracy")
    pts = _points(spark, tables_dir)
    r = _train(spark, pts, out_dir)
    scored = M.score_points(pts, r.z.tolist())
    return scored.agg(F.count(F.lit(1)).alias("n_points"),
                      F.count(F.when(F.col("predicted") == F.col("label"), 1)).alias("n_correct")
                      ).select("n_points", "n_correct",
                               (F.col("n_correct") / F.col("n_points")).alias("accuracy"))


def resume_svm_from_checkpoint(spark: SparkSession, tables_dir: str, run_id: int = 5501,
                               out_dir: str | None = None, lam: float = 1.0, rho: float = 1.0,
                               alpha: float = 1.4, max_iter: int = 1000,
                               accuracy: float = 1e-3) -> DataFrame:
    """Resume an interrupted run from its latest complete saved round and train to the minimizer.

    Partly saved rounds are ignored; the resumed rounds keep appending state
    under ``out_dir`` so a later stop can resume again.
    """
    out_dir = out_dir or new_work_dir(spark, "resume_svm")
    ckpt = read_table(spark, tables_dir, "admm_checkpoints")
    latest = admm.latest_complete_round(ckpt).where(F.col("run_id") == run_id).collect()
    if not latest:
        raise ValueError(f"run {run_id} has no complete saved round")
    it = int(latest[0]["iteration"])
    ids, X, U, z = admm.state_arrays(admm.saved_state(ckpt, run_id, it))
    pts = _points(spark, tables_dir)
    n_shards = (max(ids) // 2) + 1
    blocks, present, width = T.prepare_blocks(pts, n_shards, layout="class")
    try:
        r = T.run_admm(spark, blocks, ids, width, lam, rho, alpha, max_iter, start_iter=it,
                       X=X, U=U, z=z, state_path=f"{out_dir}/state", run_id=run_id)
        r = T.finish(blocks, r, lam, rho, accuracy)
    finally:
        blocks.unpersist()
    _save_run(spark, r, out_dir, lam)
    return T.model_frame(spark, r.z, {"resumed_from": it})


def tune_svm_lambda(spark: SparkSession, tables_dir: str, lambdas: tuple[float, ...] = (0.1, 1.0, 10.0),
                    n_folds: int = 5, out_dir: str | None = None) -> DataFrame:
    """Choose ``lambda`` by cross-validation and train the final model with it.

    One row per lambda: the share of points predicted right and their mean hinge
    loss, each point scored by the model trained without its fold
    (``point_id mod n_folds``).  ``best`` marks the lowest loss, ties to the smaller
    lambda.  The final model, trained on all points, is saved with its lambda
    under ``out_dir``.
    """
    out_dir = out_dir or new_work_dir(spark, "tune_svm_lambda")
    pts = _points(spark, tables_dir)
    lambdas = sorted({float(lam) for lam in lambdas})
    models = T.cross_validated_models(pts, lambdas, n_folds)
    fold = F.pmod("point_id", F.lit(n_folds)).cast("int")
    columns = []
    for i, lam in enumerate(lambdas):
        theta = F.element_at(F.array(*[literal_vector(m) for m in models[lam]]), fold + 1)
        score = dot(F.concat("features", F.array(F.lit(1.0))), theta)
        right = F.when(score >= 0, 1.0).otherwise(-1.0) == F.col("label")
        columns += [F.avg(right.cast("double")).alias(f"accuracy_{i}"), F.avg(M.hinge(score)).alias(f"hinge_{i}")]
    r = pts.agg(F.count(F.lit(1)).alias("n"), *columns).collect()[0]
    best = min(range(len(lambdas)), key=lambda i: r[f"hinge_{i}"])
    final = T.fit_svm(spark, pts, lam=lambdas[best], state_path=f"{out_dir}/state")
    _save_run(spark, final, out_dir, lambdas[best])
    return spark.createDataFrame(
        [(lam, r["n"], r[f"accuracy_{i}"], r[f"hinge_{i}"], i == best) for i, lam in enumerate(lambdas)],
        "lam double, n_points bigint, accuracy double, hinge double, best boolean")


def suspect_labels(spark: SparkSession, tables_dir: str, n_folds: int = 5, lam: float = 1.0,
                   limit: float = 1.0) -> DataFrame:
    """``(point_id, label, score, margin)`` of points whose label an SVM trained without them contradicts.

    A point's fold is ``point_id mod n_folds``.  ``margin`` is label times score;
    points with a margin of ``-limit`` or less are returned, for a person to check.
    """
    pts = _points(spark, tables_dir)
    models = T.cross_validated_models(pts, [float(lam)], n_folds)[float(lam)]
    theta = F.element_at(F.array(*[literal_vector(m) for m in models]), F.pmod("point_id", F.lit(n_folds)).cast("int") + 1)
    scored = pts.select("point_id", "label", dot(F.concat("features", F.array(F.lit(1.0))), theta).alias("score"))
    return scored.withColumn("margin", F.col("label") * F.col("score")).where(F.col("margin") <= -limit)


def train_svm_from_point_files(spark: SparkSession, tables_dir: str,
                               out_dir: str | None = None) -> DataFrame:
    """Parse point lines (rejects set aside), train by ADMM, save model and history.

    Every valid line is one point, so repeated lines count again.
    """
    out_dir = out_dir or new_work_dir(spark, "train_svm_from_point_files")
    pts = read_labeled_points(spark, tables_dir, out_dir).select("point_id", "features", "label")
    r = _train(spark, pts, out_dir)
    return T.model_frame(spark, r.z)


# Reference SQL (DuckDB dialect) for the jobs that apply saved models.
_VALID_POINTS_SQL = """
SELECT DISTINCT ON (point_id) point_id, features, label FROM points
WHERE label IN (1, -1) AND len(features) = 16
  AND list_bool_and(list_transform(features, lambda x: coalesce(isfinite(x), false)))
"""

_MODEL_1_SQL = "(SELECT weights FROM svm_models WHERE model_id = 310000001)"

_SCORED_SQL = f"""
SELECT point_id, label,
       list_dot_product(features, {_MODEL_1_SQL}[1:16]) + {_MODEL_1_SQL}[17] AS score
FROM ({_VALID_POINTS_SQL})
"""

MARGIN_ROWS_SQL = f"""
SELECT point_id, label, list_transform(list_append(features, 1.0), lambda v: -label * v) AS a
FROM ({_VALID_POINTS_SQL})
"""

BLOCK_STATS_SQL = f"""
SELECT (point_id % 5)::INTEGER AS shard, count(DISTINCT label)::INTEGER AS n_blocks,
       count(*) AS n_points, 16 AS n_features
FROM ({_VALID_POINTS_SQL}) GROUP BY ALL
"""

HINGE_LOSS_SQL = f"""
SELECT label, count(*) AS n_points, sum(greatest(0, 1 - label * score)) AS hinge
FROM ({_SCORED_SQL}) GROUP BY label
"""

SVM_OBJECTIVE_SQL = f"""
WITH m AS (SELECT * FROM svm_models WHERE model_id = 310000001),
     h AS (SELECT sum(greatest(0, 1 - label * score)) AS hinge FROM ({_SCORED_SQL}))
SELECT m.model_id, m.lam, h.hinge, list_dot_product(m.weights, m.weights) / (2 * m.lam) AS penalty,
       h.hinge + list_dot_product(m.weights, m.weights) / (2 * m.lam) AS objective
FROM m, h
"""

MODEL_OBJECTIVES_SQL = f"""
WITH p AS ({_VALID_POINTS_SQL}),
     m AS (SELECT model_id, weights, lam,
                  len(weights) = 17 AND list_bool_and(list_transform(weights,
                      lambda x: coalesce(isfinite(x), false))) AS usable
           FROM svm_models),
     h AS (SELECT m.model_id,
                  sum(greatest(0, 1 - p.label * (list_dot_product(p.features, m.weights[1:16])
                                                 + m.weights[17]))) AS hinge
           FROM m JOIN p ON m.usable GROUP BY m.model_id)
SELECT m.model_id, m.usable,
       CASE WHEN m.usable THEN coalesce(h.hinge, 0) END AS hinge,
       CASE WHEN m.usable THEN list_dot_product(m.weights, m.weights) / (2 * m.lam) END AS penalty,
       CASE WHEN m.usable THEN coalesce(h.hinge, 0) + list_dot_product(m.weights, m.weights) / (2 * m.lam) END
         AS objective
FROM m LEFT JOIN h USING (model_id)
"""

SCORE_POINTS_SQL = f"""
SELECT point_id, label, score, CASE WHEN score >= 0 THEN 1 ELSE -1 END AS predicted
FROM ({_SCORED_SQL})
"""

SVM_CONFUSION_COUNTS_SQL = f"""
SELECT label, predicted, count(*) AS n FROM ({SCORE_POINTS_SQL}) GROUP BY ALL
"""

MARGIN_VIOLATORS_SQL = f"""
SELECT point_id, label, score, label * score AS margin FROM ({_SCORED_SQL}) WHERE label * score < 1
"""

LATEST_ADMM_STATE_SQL = """
WITH s AS (SELECT DISTINCT ON (run_id, iteration, block_id) * FROM admm_checkpoints),
     f AS (SELECT run_id, min(iteration) AS it FROM s GROUP BY run_id),
     ref AS (SELECT s.run_id, s.block_id FROM s JOIN f ON s.run_id = f.run_id AND s.iteration = f.it),
     nref AS (SELECT run_id, count(*) AS n_ref FROM ref GROUP BY run_id),
     per AS (SELECT s.run_id, s.iteration, count(*) AS n, count(r.block_id) AS n_match
             FROM s LEFT JOIN ref r ON r.run_id = s.run_id AND r.block_id = s.block_id
             GROUP BY ALL)
SELECT per.run_id, max(per.iteration)::INTEGER AS iteration, any_value(n_ref)::INTEGER AS n_blocks
FROM per JOIN nref USING (run_id) WHERE n = n_ref AND n_match = n_ref GROUP BY per.run_id
"""

ADMM_CONSENSUS_UPDATE_SQL = """
WITH s AS (SELECT DISTINCT ON (run_id, iteration, block_id) * FROM admm_checkpoints
           WHERE run_id = 5502 AND iteration = 12),
     e AS (SELECT block_id, i, x[i] AS x, u[i] AS u, z[i] AS z FROM s, range(1, 18) t(i)),
     g AS (SELECT i, avg(1.4 * x + (1 - 1.4) * z + u) AS m, count(*) AS n FROM e GROUP BY i)
SELECT (i - 1)::INTEGER AS idx, n * 1.0 / (1.0 / 1.0 + n * 1.0) * m AS z FROM g
"""

ADMM_DUAL_UPDATE_SQL = f"""
WITH s AS (SELECT DISTINCT ON (run_id, iteration, block_id) * FROM admm_checkpoints
           WHERE run_id = 5502 AND iteration = 12),
     zn AS ({ADMM_CONSENSUS_UPDATE_SQL}),
     e AS (SELECT block_id, i, u[i] + 1.4 * x[i] + (1 - 1.4) * z[i] AS v FROM s, range(1, 18) t(i))
SELECT block_id, list(v - zn.z ORDER BY i) AS u
FROM e JOIN zn ON zn.idx = e.i - 1 GROUP BY block_id
"""

DECISION_BOUNDARY_SQL = r"""
WITH b AS (SELECT CASE WHEN suffix(line, chr(13)) THEN line[1:-2] ELSE line END AS body FROM point_lines),
     p AS (SELECT string_split(body, ' ') AS f FROM b),
     v AS (SELECT CASE WHEN regexp_full_match(f[1], '[+-]?[0-9]+(\.[0-9]+)?([eE][+-]?[0-9]+)?')
                       THEN TRY_CAST(f[1] AS DOUBLE) END AS x1,
                  CASE WHEN regexp_full_match(f[2], '[+-]?[0-9]+(\.[0-9]+)?([eE][+-]?[0-9]+)?')
                       THEN TRY_CAST(f[2] AS DOUBLE) END AS x2,
                  CASE WHEN regexp_full_match(f[3], '[+-]?[0-9]+(\.[0-9]+)?([eE][+-]?[0-9]+)?')
                       THEN TRY_CAST(f[3] AS DOUBLE) END AS y
           FROM p WHERE len(f) = 3),
     ok AS (SELECT * FROM v WHERE isfinite(x1) AND isfinite(x2) AND y IN (1, -1)),
     r AS (SELECT min(x1) AS lo, max(x1) AS hi FROM ok),
     m AS (SELECT weights AS w FROM svm_models WHERE model_id = 320000001)
SELECT s::INTEGER AS step, lo + s * (hi - lo) / 99 AS x1,
       CASE WHEN w[2] <> 0 THEN -(w[1] * (lo + s * (hi - lo) / 99) + w[3]) / w[2] END AS x2
FROM r, m, range(0, 100) t(s)
"""

READ_LABELED_POINTS_KEYS_SQL = r"""
WITH b AS (SELECT file_name, line_no,
                  CASE WHEN suffix(line, chr(13)) THEN line[1:-2] ELSE line END AS body FROM point_lines),
     p AS (SELECT *, string_split(body, ' ') AS f FROM b),
     v AS (SELECT *, [CASE WHEN regexp_full_match(f[k], '[+-]?[0-9]+(\.[0-9]+)?([eE][+-]?[0-9]+)?')
                           THEN TRY_CAST(f[k] AS DOUBLE) END FOR k IN [1, 2, 3]] AS x
           FROM p WHERE len(f) = 3)
SELECT file_name, line_no, [x[1], x[2]] AS features, x[3] AS label FROM v
WHERE isfinite(x[1]) AND isfinite(x[2]) AND x[3] IN (1, -1)
"""

"""Training the linear SVM by consensus ADMM.

The driver loop holds only the per-block state: N block models ``x_b``,
scaled duals ``u_b`` and the consensus ``z``, each d+1 values, where N is
the number of blocks (a parameter, not the data size).  The margin rows stay
persisted on the executors, partitioned by block.  A Spark job solves every
block's proximal problem in its task and returns the rows near the margins, from
which the following rounds are solved exactly until a model moves too far.
The stop test leaves the model near the minimizer; ``finish`` takes it there.
State is appended to a checkpoint table so an interrupted run can resume
from its last complete round.
"""

from __future__ import annotations

import datetime as _dt
import math
import time
from concurrent.futures import ThreadPoolExecutor
from dataclasses import dataclass, field, replace

import numpy as np
from pyspark import StorageLevel
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from kestrel.operators import admm
from kestrel.operators.margin_rounds import solve_blocks
from kestrel.operators.points import block_of, margin_rows
from kestrel.operators.svm_minimizer import minimize_hinge

# Points per block above which the block count grows with the data, so one
# task never has to hold an unbounded share of the points.
MAX_BLOCK_POINTS = 2_000_000

HISTORY_SCHEMA = ("iter int, objective double, r_norm double, s_norm double, "
                  "eps_pri double, eps_dual double, converged boolean")
STATE_SCHEMA = ("run_id bigint, iteration int, block_id bigint, x array<double>, "
                "u array<double>, z array<double>, saved_at timestamp")


@dataclass
class AdmmResult:
    z: np.ndarray
    block_ids: list[int]
    X: np.ndarray
    U: np.ndarray
    iterations: int
    history: list[tuple] = field(default_factory=list)
    gap: float | None = None
    passes: int = 0

    @property
    def block_mean(self) -> np.ndarray:
        return self.X.mean(axis=0)


def auto_shards(n_points: int, n_shards: int) -> int:
    """``n_shards``, raised so that no block exceeds ``MAX_BLOCK_POINTS``."""
    return max(n_shards, math.ceil(n_points / MAX_BLOCK_POINTS))


def prepare_blocks(points: DataFrame, n_shards: int,
                   layout: str = "shard") -> tuple[DataFrame, list[int], int]:
    """Margin rows keyed by block, one partition per block, persisted.

    ``layout='shard'``: one block per shard ``point_id mod n_shards`` holding
    both classes.  ``layout='class'``: one class per block,
    ``2 (point_id mod n_shards) + (label = 1)``, the layout of saved
    checkpoints.  Both reach the same minimizer; with one class per block
    the blocks pull the bias in opposite directions and consensus takes an
    order of magnitude more rounds.

    Returns the persisted DataFrame, the block ids present and d+1.
    """
    if layout == "class":
        key = block_of(F.col("point_id"), F.col("label"), n_shards)
    elif layout == "shard":
        key = F.pmod(F.col("point_id"), F.lit(int(n_shards))).cast("bigint")
    else:
        raise ValueError(f"unknown layout {layout!r}")
    m = margin_rows(points).select(key.alias("block_id"), "a")
    stats = m.groupBy("block_id").agg(F.max(F.size("a")).alias("w")).collect()
    if not stats:
        raise ValueError("no valid points to train on")
    ids = sorted(int(r["block_id"]) for r in stats)
    width = max(int(r["w"]) for r in stats)
    blocks = admm.place_blocks(m, ids).persist(StorageLevel.MEMORY_AND_DISK)
    return blocks, ids, width


def run_admm(spark: SparkSession, blocks: DataFrame, block_ids: list[int], width: int,
             lam: float = 1.0, rho: float = 1.0, alpha: float = 1.4, max_iter: int = 1000,
             abs_tol: float = 1e-4, rel_tol: float = 1e-2, start_iter: int = 0,
             X: np.ndarray | None = None, U: np.ndarray | None = None,
             z: np.ndarray | None = None, state_path: str | None = None, run_id: int = 0,
             save_every_s: float = 5.0) -> AdmmResult:
    """Run ADMM rounds from the given state (zeros by default) until the stop
    test passes or ``max_iter`` rounds have run.

    Every round's state is appended to ``state_path``.  Rows are buffered and
    written once ``save_every_s`` seconds have passed since the last write
    (every round when rounds are slow) and at the end, so a crash loses at
    most that much work and the run resumes from the last written round.
    """
    N = len(block_ids)
    warm = X is not None
    X = np.zeros((N, width)) if X is None else X
    U = np.zeros((N, width)) if U is None else U
    z = np.zeros(width) if z is None else z
    history = []
    pending: list[tuple] = []
    last_save = time.monotonic()
    margins: dict | None = None
    passes = 0
    it = start_iter
    for _ in range(max_iter):
        it += 1
        v = z[None, :] - U
        solved = None if margins is None else _solve_from_margins(margins, block_ids, v, rho, X)
        if solved is None:
            margins = solve_blocks(blocks, dict(zip(block_ids, v)), rho, dict(zip(block_ids, X)) if warm else None)
            solved = {b: (m.center, m.hinge) for b, m in margins.items()}
            passes += 1
        warm = True
        X = np.array([solved[b][0] if b in solved else v[i] for i, b in enumerate(block_ids)])
        hinge = sum(h for _, h in solved.values())
        z_old = z
        _, z, U = admm.consensus(X, U, z_old, lam, rho, alpha)
        res = admm.residuals(X, U, z, z_old, rho, abs_tol, rel_tol)
        obj = hinge + float(z @ z) / (2.0 * lam)
        history.append((it, obj, res["r_norm"], res["s_norm"], res["eps_pri"],
                        res["eps_dual"], res["converged"]))
        if state_path:
            pending.extend(state_rows(run_id, it, block_ids, X, U, z))
            if res["converged"] or time.monotonic() - last_save >= save_every_s:
                save_state(spark, state_path, pending)
                pending = []
                last_save = time.monotonic()
        if res["converged"]:
            break
    if state_path and pending:
        save_state(spark, state_path, pending)
    return AdmmResult(z=z, block_ids=block_ids, X=X, U=U, iterations=it, history=history, passes=passes)


def _solve_from_margins(margins: dict, block_ids: list[int], v: np.ndarray, rho: float,
                        X: np.ndarray) -> dict | None:
    """Every block's solution from its rows near the margin, or None if one of them needs all its rows."""
    solved = {}
    for i, b in enumerate(block_ids):
        if b in margins:
            found = margins[b].solve(v[i], rho, X[i])
            if found is None:
                return None
            solved[b] = found
    return solved


def finish(blocks: DataFrame, r: AdmmResult, lam: float, rho: float, accuracy: float) -> AdmmResult:
    """Train on from the consensus model until it is within ``accuracy`` of the minimizer.

    The stop test compares residuals with tolerances relative to the models'
    size, which does not bound the distance to the minimizer.  The result is a
    fixed point of the ADMM rounds: the duals are those that prove the
    minimizer, and every block's model is its own solution under them.
    """
    best = minimize_hinge(blocks, r.z, lam, accuracy)
    z = best.x
    U = np.array([-best.pulls.get(b, np.zeros(len(z))) / rho for b in r.block_ids])
    X = z - U                                            # blocks without points
    pos = {b: i for i, b in enumerate(r.block_ids)}
    v = {b: X[i] for b, i in pos.items()}
    for row in admm.local_update(blocks, v, rho, {b: z for b in r.block_ids}).collect():
        X[pos[int(row["block_id"])]] = np.asarray(row["x"])
    return replace(r, z=z, X=X, U=U, gap=best.gap)


def cross_validated_models(points: DataFrame, lambdas: list[float], n_folds: int,
                           accuracy: float = 1e-3) -> dict[float, list[np.ndarray]]:
    """Per lambda, the minimizer ``theta`` for each fold, trained on the points outside it.

    A point's fold is ``point_id mod n_folds``.  All models are trained at the same
    time on one persisted copy of the margin rows, so their passes share the cluster.
    Without any point outside a fold its model is zero, the minimizer of the penalty.
    """
    fold = F.pmod("point_id", F.lit(n_folds))
    shards = auto_shards(-(-points.count() // n_folds), 1)
    block = fold + n_folds * F.pmod(F.floor(F.col("point_id") / n_folds), F.lit(shards))
    rows = margin_rows(points).select(block.cast("bigint").alias("block_id"), "a")
    sizes = {r["block_id"]: r["w"] for r in rows.groupBy("block_id").agg(F.max(F.size("a")).alias("w")).collect()}
    if not sizes:
        raise ValueError("no valid points to train on")
    blocks = admm.place_blocks(rows, sorted(sizes)).persist(StorageLevel.MEMORY_AND_DISK)
    nothing = np.zeros(max(sizes.values()))

    def train(task):
        lam, held_out = task
        if all(b % n_folds == held_out for b in sizes):
            return nothing
        others = blocks.where(F.pmod("block_id", F.lit(n_folds)) != held_out)
        return minimize_hinge(others, nothing, lam, accuracy).x

    try:
        blocks.count()
        tasks = [(lam, k) for lam in lambdas for k in range(n_folds)]
        with ThreadPoolExecutor(max_workers=8) as pool:
            found = dict(zip(tasks, pool.map(train, tasks)))
    finally:
        blocks.unpersist()
    return {lam: [found[lam, k] for k in range(n_folds)] for lam in lambdas}


def state_rows(run_id: int, iteration: int, block_ids: list[int], X: np.ndarray,
               U: np.ndarray, z: np.ndarray) -> list[tuple]:
    """One round's state as checkpoint rows (N rows)."""
    now = _dt.datetime.now(_dt.timezone.utc)
    return [(int(run_id), int(iteration), int(b), X[i].tolist(), U[i].tolist(), z.tolist(), now)
            for i, b in enumerate(block_ids)]


def save_state(spark: SparkSession, path: str, rows: list[tuple]) -> None:
    """Append buffered state rows to the checkpoint table."""
    spark.createDataFrame(rows, STATE_SCHEMA, verifySchema=False).coalesce(1).write.mode("append").parquet(path)


def history_frame(spark: SparkSession, history: list[tuple]) -> DataFrame:
    return spark.createDataFrame(history, HISTORY_SCHEMA)


def model_frame(spark: SparkSession, weights: np.ndarray, extra: dict | None = None) -> DataFrame:
    """``(idx, weight)``; the last index is the bias."""
    extra = extra or {}
    rows = [(i, float(w), *extra.values()) for i, w in enumerate(weights)]
    schema = "idx int, weight double" + "".join(f", {k} int" for k in extra)
    return spark.createDataFrame(rows, schema)


def fit_svm(spark: SparkSession, points: DataFrame, lam: float = 1.0, rho: float = 1.0,
            alpha: float = 1.4, max_iter: int = 1000, abs_tol: float = 1e-4,
            rel_tol: float = 1e-2, n_shards: int = 5, state_path: str | None = None,
            run_id: int = 0, save_every_s: float = 5.0, layout: str = "shard",
            accuracy: float | None = 1e-3) -> AdmmResult:
    """Train from ``u = z = 0`` on valid, de-duplicated points ``(point_id, features, label)``.

    ADMM rounds run to their stop test; then the model is finished to within
    ``accuracy`` of the minimizer (``None`` leaves the last round's model).
    """
    n = points.count()
    blocks, ids, width = prepare_blocks(points, auto_shards(n, n_shards), layout)
    try:
        r = run_admm(spark, blocks, ids, width, lam, rho, alpha, max_iter, abs_tol, rel_tol,
                     state_path=state_path, run_id=run_id, save_every_s=save_every_s)
        return r if accuracy is None else finish(blocks, r, lam, rho, accuracy)
    finally:
        blocks.unpersist()

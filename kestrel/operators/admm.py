"""Consensus ADMM for the linear SVM (Boyd et al., 2011, section 8.2.3).

With margin rows ``a_i = -y_i [x_i, 1]`` the problem is
``minimize sum_i max(0, 1 + a_i.theta) + |theta|^2 / (2 lam)``.  Points are
split into blocks ``b``; each round

  S1  x_b = argmin_x sum_{i in b} max(0, 1 + a_i.x) + (rho/2)|x - z + u_b|^2
  S2  xh_b = alpha x_b + (1 - alpha) z_old                    (over-relaxation)
  S3  z = N rho / (1/lam + N rho) * mean_b(xh_b + u_b)
  S4  u_b = u_b + xh_b - z
  S5  r = |X - Z|_2, s = rho sqrt(N) |z - z_old|, with spectral norms, and
      stop when r < eps_pri and s < eps_dual.

S1 runs on the executors, one block per partition, on the block's own points; only
the block models (N vectors of d+1 values) return to the driver, where S2-S5
are a few small matrix operations.  The local problem is solved by Newton's
method on a smoothed hinge with continuation, finished by an active-set
solve that lands on the exact minimizer.
"""

from __future__ import annotations

import numpy as np
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from kestrel.config import ship_package

STATE_SCHEMA = "block_id bigint, x array<double>, hinge double, n_points bigint"


def _huber(g: np.ndarray, mu: float) -> np.ndarray:
    """Smoothed hinge of ``g``: 0 below 0, g^2/(2 mu) up to mu, then g - mu/2."""
    return np.where(g <= 0.0, 0.0, np.where(g < mu, g * g / (2.0 * mu), g - mu / 2.0))


def newton_step(H: np.ndarray, grad: np.ndarray) -> np.ndarray:
    """``H^-1 grad``; the shortest such step if ``H`` is singular in double precision."""
    try:
        return np.linalg.solve(H, grad)
    except np.linalg.LinAlgError:
        return np.linalg.lstsq(H, grad, rcond=None)[0]


def _polish(A, v, rho, g, mu, s0):
    """Exact minimizer for the active set read off a smoothed solution, or None.

    Rows with ``g >= mu`` are taken as strictly violated (dual at its cap),
    rows with ``0 < g < mu`` as lying on the margin.
    """
    upper = g >= mu
    free = (g > 0.0) & ~upper
    return _solve_active_set(A, v, rho, upper, free, s0)


def _solve_active_set(A, v, rho, upper, free, s0):
    """Minimizer for a guessed partition into violated (``upper``), margin
    (``free``) and satisfied rows, or None when the guess is wrong.

    The margin duals solve a linear system of rank d+1 at most, started from
    ``s0``, so many equal rows may lie on the margin.  The result is accepted
    only if it satisfies the optimality conditions.
    """
    cap = 1.0 / rho
    c = v - cap * A[upper].sum(axis=0)
    if free.any():
        Af = A[free]
        sf0 = s0[free]
        resid = 1.0 + Af @ (c - Af.T @ sf0)
        # Af Af^T delta = resid, without that square matrix
        move, *_ = np.linalg.lstsq(Af, resid, rcond=None)
        delta, *_ = np.linalg.lstsq(Af.T, move, rcond=None)
        sf = sf0 + delta
        if sf.min() < -1e-9 * cap or sf.max() > cap * (1 + 1e-9):
            return None
        x = c - Af.T @ sf
    else:
        x = c
    gx = 1.0 + A @ x
    tol = 1e-9 * max(1.0, float(np.abs(x).max()))
    lower = ~upper & ~free
    if (gx[lower] > tol).any() or (gx[upper] < -tol).any() or (np.abs(gx[free]) > tol).any():
        return None
    return x


def solve_prox_hinge(A: np.ndarray, v: np.ndarray, rho: float,
                     max_stages: int = 14, x0: np.ndarray | None = None) -> np.ndarray:
    """``argmin_x sum max(0, 1 + A x) + (rho/2)|x - v|^2``, exactly.

    Newton's method on a smoothed hinge (quadratic within ``mu`` of the kink)
    with continuation ``mu = 1, 0.1, ...``; each Newton step is one matrix
    product over the block and a (d+1) x (d+1) solve.  After every stage the
    active set is solved exactly and accepted once it satisfies the
    optimality conditions, so the result is the true minimizer, not an
    approximation.  Deterministic for given inputs.

    ``x0`` (the block's previous solution, in ADMM) is a warm start: its
    active set is tried first, and the continuation starts near it with a
    small ``mu``.  The answer is the same exact minimizer either way.
    """
    n, d = A.shape if A.ndim == 2 else (0, len(v))
    x = v.astype(np.float64).copy()
    if n == 0:
        return x
    eye = np.eye(d)
    mu = 1.0
    if x0 is not None and len(x0) == d:
        g0 = 1.0 + A @ x0
        tol0 = 1e-7 * max(1.0, float(np.abs(x0).max()))
        exact = _solve_active_set(A, v, rho, g0 >= tol0, np.abs(g0) < tol0,
                                  np.full(n, 0.5 / rho))
        if exact is not None:
            return exact
        x = np.asarray(x0, dtype=np.float64).copy()
        mu = 1e-3
    for _ in range(max_stages):
        for _ in range(100):
            g = 1.0 + A @ x
            w = np.clip(g / mu, 0.0, 1.0)
            grad = A.T @ w + rho * (x - v)
            quad = (g > 0.0) & (g < mu)
            Aq = A[quad]
            H = rho * eye + (Aq.T @ Aq) / mu
            step = newton_step(H, grad)
            f0 = _huber(g, mu).sum() + 0.5 * rho * float((x - v) @ (x - v))
            slope = float(grad @ step)
            t = 1.0
            while t > 1e-12:
                xn = x - t * step
                gn = 1.0 + A @ xn
                fn = _huber(gn, mu).sum() + 0.5 * rho * float((xn - v) @ (xn - v))
                if fn <= f0 - 1e-4 * t * slope:
                    break
                t *= 0.5
            x = xn
            if t * float(np.abs(step).max()) <= 1e-15 * (1.0 + float(np.abs(x).max())):
                break
        g = 1.0 + A @ x
        exact = _polish(A, v, rho, g, mu, np.clip(g / mu, 0.0, 1.0) / rho)
        if exact is not None:
            return exact
        mu *= 0.1
    return x


def block_hinge(A: np.ndarray, x: np.ndarray) -> float:
    return float(np.maximum(0.0, 1.0 + A @ x).sum()) if len(A) else 0.0


def place_blocks(rows: DataFrame, block_ids: list[int]) -> DataFrame:
    """Margin rows ``(block_id, a)`` with every block in a partition of its own."""
    ids = F.array(*[F.lit(int(b)).cast("bigint") for b in block_ids])
    place = (F.array_position(ids, F.col("block_id")) - 1).cast("int")
    return rows.repartitionById(len(block_ids), place)


def block_matrices(batches) -> dict[int, np.ndarray]:
    """Each block's margin rows as one matrix, from the Arrow batches of a partition.

    The list column is flattened straight into NumPy.
    """
    import pyarrow.compute as pc

    parts: dict[int, list[np.ndarray]] = {}
    for batch in batches:
        if not batch.num_rows:
            continue
        col, keys = batch.column("a"), batch.column("block_id").to_numpy()
        A = pc.list_flatten(col).to_numpy(zero_copy_only=False).astype(np.float64).reshape(len(col), -1)
        for b in np.unique(keys):
            parts.setdefault(int(b), []).append(A[keys == b])
    return {b: np.concatenate(found) for b, found in parts.items()}


def local_update(blocks: DataFrame, v_by_block: dict[int, np.ndarray], rho: float,
                 x0_by_block: dict[int, np.ndarray] | None = None) -> DataFrame:
    """S1 for every block in parallel: ``(block_id, x, hinge at x, n_points)``.

    ``blocks`` holds margin rows as ``place_blocks`` lays them out, so a round
    needs neither a shuffle nor a sort; ``v_by_block[b] = z - u_b`` and the
    optional warm starts ``x0_by_block`` are shipped in the task closure (N
    small vectors).  Blocks absent from ``blocks`` have no points; the caller
    sets their ``x = z - u_b``.
    """
    import pyarrow as pa

    def solve(batches):
        for b, A in block_matrices(batches).items():
            x0 = None if x0_by_block is None else x0_by_block.get(b)
            x = solve_prox_hinge(A, np.asarray(v_by_block[b], dtype=np.float64), rho, x0=x0)
            yield pa.RecordBatch.from_arrays(
                [pa.array([b], pa.int64()), pa.array([x.tolist()], pa.list_(pa.float64())),
                 pa.array([block_hinge(A, x)], pa.float64()), pa.array([len(A)], pa.int64())],
                ["block_id", "x", "hinge", "n_points"])

    ship_package(blocks.sparkSession)
    return blocks.where(F.col("block_id").isin(list(v_by_block))).mapInArrow(solve, STATE_SCHEMA)


def consensus(X: np.ndarray, U: np.ndarray, z_old: np.ndarray, lam: float, rho: float,
              alpha: float) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """S2-S4 on the N x (d+1) block matrices; returns ``(x_hat, z, U_new)``."""
    N = X.shape[0]
    x_hat = alpha * X + (1.0 - alpha) * z_old[None, :]
    z = (N * rho) / (1.0 / lam + N * rho) * (x_hat + U).mean(axis=0)
    return x_hat, z, U + x_hat - z[None, :]


def residuals(X: np.ndarray, U: np.ndarray, z: np.ndarray, z_old: np.ndarray, rho: float,
              abs_tol: float, rel_tol: float, norm: str = "spectral") -> dict:
    """S5: residuals, tolerances and the stop test for one round."""
    N, d1 = X.shape
    order = 2 if norm == "spectral" else "fro"
    Z = np.tile(z, (N, 1))
    r = float(np.linalg.norm(X - Z, order))
    s = float(np.linalg.norm(rho * (Z - np.tile(z_old, (N, 1))), order))
    eps_pri = float(np.sqrt(d1) * abs_tol + rel_tol * max(np.linalg.norm(X, order),
                                                           np.linalg.norm(Z, order)))
    eps_dual = float(np.sqrt(d1) * abs_tol + rel_tol * np.linalg.norm(rho * U, order))
    return {"r_norm": r, "s_norm": s, "eps_pri": eps_pri, "eps_dual": eps_dual,
            "converged": bool(r < eps_pri and s < eps_dual)}


# -- saved per-block state ``(run_id, iteration, block_id, x, u, z, saved_at)`` --

def dedupe_state(checkpoints: DataFrame) -> DataFrame:
    """One row per (run_id, iteration, block_id); repeated rows are copies."""
    return checkpoints.dropDuplicates(["run_id", "iteration", "block_id"])


def latest_complete_round(checkpoints: DataFrame) -> DataFrame:
    """Per run, the latest round saved for exactly the blocks of its first saved round."""
    from pyspark.sql import Window
    st = dedupe_state(checkpoints)
    first = st.groupBy("run_id").agg(F.min("iteration").alias("first_it"))
    ref = (st.join(F.broadcast(first), "run_id").where(F.col("iteration") == F.col("first_it"))
           .select("run_id", "block_id", F.lit(True).alias("in_ref")))
    n_ref = ref.groupBy("run_id").agg(F.count(F.lit(1)).alias("n_ref"))
    per = (st.join(ref, ["run_id", "block_id"], "left").groupBy("run_id", "iteration")
           .agg(F.count(F.lit(1)).alias("n"), F.count("in_ref").alias("n_match")))
    ok = per.join(n_ref, "run_id").where(
        (F.col("n") == F.col("n_ref")) & (F.col("n_match") == F.col("n_ref")))
    w = Window.partitionBy("run_id").orderBy(F.desc("iteration"))
    return (ok.withColumn("r", F.row_number().over(w)).where("r = 1")
            .select("run_id", F.col("iteration").cast("int"), F.col("n_ref").cast("int").alias("n_blocks")))


def saved_state(checkpoints: DataFrame, run_id: int, iteration: int) -> DataFrame:
    """The state rows of one saved round."""
    return dedupe_state(checkpoints).where(
        (F.col("run_id") == run_id) & (F.col("iteration") == iteration)).select(
        "block_id", "x", "u", "z")


def state_arrays(state: DataFrame) -> tuple[list[int], np.ndarray, np.ndarray, np.ndarray]:
    """Collect a round's state (N blocks x (d+1) values, bounded by the block count)."""
    rows = sorted(state.collect(), key=lambda r: r["block_id"])
    if not rows:
        raise ValueError("no saved state for that round")
    ids = [int(r["block_id"]) for r in rows]
    X = np.array([r["x"] for r in rows], dtype=np.float64)
    U = np.array([r["u"] for r in rows], dtype=np.float64)
    z = np.array(rows[0]["z"], dtype=np.float64)
    return ids, X, U, z


def consensus_update(state: DataFrame, lam: float = 1.0, rho: float = 1.0,
                     alpha: float = 1.4) -> DataFrame:
    """S2-S3 on saved state as a DataFrame job: ``(idx, z)``.

    Positions are exploded and averaged over blocks with one aggregate, so
    the work is spread over blocks x positions without collecting the state.
    """
    e = state.select("block_id", F.posexplode(F.arrays_zip("x", "u", "z")).alias("idx", "t"))
    xh = F.lit(alpha) * F.col("t.x") + F.lit(1.0 - alpha) * F.col("t.z")
    g = e.groupBy("idx").agg(F.avg(xh + F.col("t.u")).alias("m"),
                             F.count(F.lit(1)).alias("N"))
    n = F.col("N").cast("double")
    z = n * F.lit(rho) / (F.lit(1.0 / lam) + n * F.lit(rho)) * F.col("m")
    return g.select(F.col("idx").cast("int"), z.alias("z"))


def dual_update(state: DataFrame, lam: float = 1.0, rho: float = 1.0,
                alpha: float = 1.4) -> DataFrame:
    """S4 on saved state: each block's new scaled dual ``(block_id, u)``."""
    z_new = consensus_update(state, lam, rho, alpha)
    e = state.select("block_id", F.posexplode(F.arrays_zip("x", "u", "z")).alias("idx", "t"))
    xh = F.lit(alpha) * F.col("t.x") + F.lit(1.0 - alpha) * F.col("t.z")
    # z_new has d+1 rows: a bounded broadcast
    un = e.join(F.broadcast(z_new), "idx").select(
        "block_id", "idx", (F.col("t.u") + xh - F.col("z")).alias("u"))
    return un.groupBy("block_id").agg(
        F.transform(F.array_sort(F.collect_list(F.struct("idx", "u"))), lambda s: s["u"]).alias("u"))


def matrix_norms(values: DataFrame, names: list[str], norm: str = "spectral") -> dict[str, float]:
    """Norms of matrices given by entry: ``(block_id, idx, *names)``, a column for each matrix.

    The products of each matrix's columns are summed over blocks by Spark;
    only these (d+1) x (d+1) sums reach the driver, however many blocks there are.
    """
    left = values.select("block_id", F.col("idx").alias("i"), *[F.col(c).alias(f"l_{c}") for c in names])
    right = values.select("block_id", F.col("idx").alias("j"), *[F.col(c).alias(f"r_{c}") for c in names])
    pairs = left.join(right, "block_id").where("i = j" if norm == "frobenius" else "i <= j")
    sums = pairs.groupBy("i", "j").agg(*[F.sum(F.col(f"l_{c}") * F.col(f"r_{c}")).alias(c) for c in names]).collect()
    width = max((r["j"] for r in sums), default=-1) + 1
    found = {}
    for c in names:
        products = np.zeros((width, width))
        for r in sums:
            products[r["i"], r["j"]] = products[r["j"], r["i"]] = r[c]
        found[c] = float(np.sqrt(np.trace(products) if norm == "frobenius" else max(np.linalg.eigvalsh(products)[-1], 0.0)))
    return found


def state_residuals(state: DataFrame, lam: float = 1.0, rho: float = 1.0, alpha: float = 1.4, abs_tol: float = 1e-4,
                    rel_tol: float = 1e-2, norm: str = "spectral") -> dict:
    """S5 on saved state: residuals, tolerances and stop test of the consensus step, without collecting the state."""
    z_new = consensus_update(state, lam, rho, alpha).withColumnRenamed("z", "z_new")
    e = state.select("block_id", F.posexplode(F.arrays_zip("x", "u", "z")).alias("idx", "t"))
    u_new = F.col("t.u") + F.lit(alpha) * F.col("t.x") + F.lit(1.0 - alpha) * F.col("t.z") - F.col("z_new")
    # z_new has d+1 rows: a bounded broadcast
    values = e.join(F.broadcast(z_new), "idx").select(
        "block_id", "idx", F.col("t.x").alias("x"), F.col("z_new").alias("z"), (F.col("t.x") - F.col("z_new")).alias("primal"),
        (F.lit(rho) * (F.col("z_new") - F.col("t.z"))).alias("dual"), (F.lit(rho) * u_new).alias("u"))
    size = matrix_norms(values, ["x", "z", "primal", "dual", "u"], norm)
    slack = float(np.sqrt(state.select(F.size("x")).first()[0])) * abs_tol
    eps_pri, eps_dual = slack + rel_tol * max(size["x"], size["z"]), slack + rel_tol * size["u"]
    return {"r_norm": size["primal"], "s_norm": size["dual"], "eps_pri": eps_pri, "eps_dual": eps_dual,
            "converged": size["primal"] < eps_pri and size["dual"] < eps_dual}

"""The exact minimizer of the linear SVM's objective over distributed blocks.

The objective is ``P(x) = sum_i max(0, 1 + a_i.x) + |x|^2 / (2 lam)`` over margin
rows ``a_i``.  Newton's method runs on a smoothed hinge (quadratic within ``mu``
of the kink); every step needs one pass over the persisted rows, which sums a
gradient and a (d+1) x (d+1) matrix.  Once few rows lie within ``mu`` of the
margin, the problem is solved exactly for them, with the others held on their side.

Any duals ``w_i`` in [0, 1] bound the optimum from below by
``D(w) = sum_i w_i - lam/2 |sum_i w_i a_i|^2``, and P is strongly convex, so a
point x is at most ``sqrt(2 lam (P(x) - D(w)))`` away from the minimizer.  The
search ends when that distance is within the accuracy asked for.  With margins
``g_i = 1 + a_i.x`` the gap is summed as

    P(x) - D(w) = sum_i (max(0, g_i) - w_i g_i) + |x + lam sum_i w_i a_i|^2 / (2 lam)

whose terms are never negative, so it stays exact where P and D are large and close.
"""

from __future__ import annotations

from dataclasses import dataclass

import numpy as np
from pyspark.sql import DataFrame

from kestrel.config import ship_package
from kestrel.operators.admm import block_matrices, newton_step

#: Fractions of a Newton step whose losses are summed along with each pass.
FRACTIONS = 2.0 ** -np.arange(16)
SMALLEST_MU = 1e-10
#: Rows within ``mu`` of the margin, on either side, from which on they are few enough to collect.
FEW_ROWS = 4096
#: Newton steps for one ``mu``; a few suffice, unless rounding keeps them from settling.
MOST_STEPS = 50
#: Relative rounding error of the summed losses.
ROUNDING = 1e-13


@dataclass
class Minimizer:
    """``x`` and, per block, ``sum_i w_i a_i`` of the duals that prove its ``gap``."""

    x: np.ndarray
    pulls: dict[int, np.ndarray]
    gap: float
    passes: int


@dataclass
class _Sums:
    """Sums over all rows at one point.

    ``slack`` is ``sum_i (max(0, g_i) - w_i g_i)``.  ``kept`` is the same with the duals from
    before the step, and ``crossed`` the part of it for rows that were not near the margin there.
    ``near_pull`` is the part of the pull of the rows near the margin.
    """

    losses: np.ndarray
    hinge: float
    slack: float
    kept: float
    crossed: float
    n_near: int
    n_around: int
    near_pull: np.ndarray
    curvature: np.ndarray
    pulls: dict[int, np.ndarray]

    @property
    def pull(self) -> np.ndarray:
        return sum(self.pulls.values())


def _smooth(g: np.ndarray, mu: float) -> np.ndarray:
    return np.where(g <= 0.0, 0.0, np.where(g < mu, g * g / (2.0 * mu), g - mu / 2.0))


def _sum_block(A: np.ndarray, x: np.ndarray, step: np.ndarray, mu: float) -> np.ndarray:
    """A block's sums at ``x - step``, and its smoothed losses at ``x - t step`` for each fraction t."""
    g0, along = 1.0 + A @ x, A @ step
    g = g0 - along
    w = np.clip(g / mu, 0.0, 1.0)
    hinge = np.maximum(g, 0.0)
    is_near = (g > 0.0) & (g < mu)
    near = A[is_near]
    kept = hinge - np.clip(g0 / mu, 0.0, 1.0) * g
    return np.concatenate([[_smooth(g0 - t * along, mu).sum() for t in FRACTIONS],
                           [hinge.sum(), (hinge - w * g).sum(), kept.sum(), kept[np.abs(g0) >= mu].sum(),
                            len(near), np.count_nonzero(np.abs(g) < mu)],
                           w @ A, w[is_near] @ near, (near.T @ near / mu).ravel()])


def _sum_rows(blocks: DataFrame, x: np.ndarray, step: np.ndarray, mu: float) -> _Sums:
    """One pass over all blocks."""
    import pyarrow as pa

    def add(batches):
        for b, A in block_matrices(batches).items():
            yield pa.RecordBatch.from_arrays(
                [pa.array([b], pa.int64()), pa.array([_sum_block(A, x, step, mu).tolist()], pa.list_(pa.float64()))],
                ["block_id", "sums"])

    return _unpack({r["block_id"]: np.array(r["sums"])
                    for r in blocks.mapInArrow(add, "block_id bigint, sums array<double>").collect()}, len(x))


def _unpack(found: dict[int, np.ndarray], d: int) -> _Sums:
    total, k = sum(found.values()), len(FRACTIONS)
    single, at = total[k:k + 6], k + 6
    return _Sums(total[:k], *single[:4], int(single[4]), int(single[5]), total[at + d:at + 2 * d],
                 total[at + 2 * d:].reshape(d, d), {b: s[at:at + d] for b, s in found.items()})


def _near_rows(blocks: DataFrame, x: np.ndarray, mu: float) -> tuple[np.ndarray, np.ndarray]:
    """Block ids and margin rows within ``mu`` of the margin on either side; the caller knows that they are few."""
    import pyarrow as pa

    def pick(batches):
        for b, A in block_matrices(batches).items():
            near = A[np.abs(1.0 + A @ x) < mu]
            yield pa.RecordBatch.from_arrays([pa.array(np.full(len(near), b), pa.int64()),
                                              pa.array(near.tolist(), pa.list_(pa.float64()))], ["block_id", "a"])

    rows = blocks.mapInArrow(pick, "block_id bigint, a array<double>").collect()
    return np.array([r["block_id"] for r in rows], int), np.array([r["a"] for r in rows]).reshape(-1, len(x))


def _descend(measure, x: np.ndarray, at: _Sums, mu: float, lam: float, others: np.ndarray, enough: float) -> tuple[np.ndarray, _Sums]:
    """Newton's method on the smoothed objective, until its gap is small or its gradient adds little to the gap.

    ``measure(x, step, mu)`` sums the rows that are free to change side; ``others`` is the pull of the rest.
    """
    def value(x, smoothed):
        return smoothed + others @ x + x @ x / (2.0 * lam)

    for _ in range(MOST_STEPS):
        slope = at.pull + others + x / lam
        # the gap is the rows' slack, at most mu / 4 for each near the margin, and this
        if lam / 2.0 * slope @ slope <= max(enough / 4.0, 1e-2 * at.slack):
            break
        step = newton_step(np.eye(len(x)) / lam + at.curvature, slope)
        after = measure(x, step, mu)
        before = value(x, at.losses[0])
        values = np.array([value(x - t * step, s) for t, s in zip(FRACTIONS, after.losses)])
        left = after.pull + others + (x - step) / lam
        # near the minimum the losses differ by less than their rounding, but the gradient still falls
        settles = values[0] <= before + ROUNDING * abs(before) and left @ left <= 0.25 * slope @ slope
        if values[0] > before - 0.1 * slope @ step and not settles:
            while values.min() >= before and np.abs(step).max() > ROUNDING * (1.0 + np.abs(x).max()):
                step = FRACTIONS[-1] * step         # far too long where no row near the margin bends the losses
                after = measure(x, step, mu)
                values = np.array([value(x - t * step, s) for t, s in zip(FRACTIONS, after.losses)])
            best = int(np.argmin(values))
            if values[best] >= before:
                break               # no progress left in double precision
            if best:
                step = FRACTIONS[best] * step
                after = measure(x, step, mu)
        x, at = x - step, after
    return x, at


def _onto_margin(measure, x: np.ndarray, at: _Sums, mu: float, lam: float, others: np.ndarray) -> tuple[np.ndarray, float]:
    """``x`` or the point nearby at which the rows near the margin lie on it, whichever has the smaller gap, and that gap.

    On the margin a row adds nothing to the gap, whatever its dual, so many equal rows do no harm.
    """
    def gap(x, slack):
        off = x + lam * (at.pull + others)
        return slack + off @ off / (2.0 * lam)

    step = np.linalg.pinv(at.curvature, rcond=1e-12, hermitian=True) @ at.near_pull
    return min((x, gap(x, at.slack)), (x - step, gap(x - step, measure(x, step, mu).kept)), key=lambda found: found[1])


def _settle_near(blocks: DataFrame, x: np.ndarray, mu: float, at: _Sums, lam: float,
                 enough: float) -> tuple[np.ndarray, float, dict]:
    """Solves the problem with only the rows near the margin free to change side: ``(x, gap, pulls)``."""
    owner, A = _near_rows(blocks, x, mu)
    before = np.clip((1.0 + A @ x) / mu, 0.0, 1.0)
    others = at.pull - A.T @ before

    def measure(x, step, mu):
        return _unpack({0: _sum_block(A, x, step, mu)}, len(x))

    best = x, np.inf, before
    while mu >= SMALLEST_MU and best[1] > enough / 2.0:
        x, near = _descend(measure, x, measure(x, np.zeros(len(x)), mu), mu, lam, others, enough)
        settled, gap = _onto_margin(measure, x, near, mu, lam, others)
        if gap < best[1]:
            best = settled, gap, np.clip((1.0 + A @ x) / mu, 0.0, 1.0)
        mu *= 0.3
    x, gap, after = best
    return x, gap, {b: p + A[owner == b].T @ (after - before)[owner == b] for b, p in at.pulls.items()}


def minimize_hinge(blocks: DataFrame, start: np.ndarray, lam: float = 1.0, accuracy: float = 1e-3) -> Minimizer:
    """The minimizer of the SVM objective, to a Euclidean distance of at most ``accuracy``.

    ``blocks`` are persisted margin rows ``(block_id, a)``, each block in one
    partition.  A start near the minimizer, such as a consensus model, saves passes.
    """
    ship_package(blocks.sparkSession)
    x, passes = np.asarray(start, dtype=np.float64), 0
    mu = 0.1 if x.any() else 2.0        # at zero every margin is 1: all rows take part in the first step
    stay, enough = np.zeros(len(x)), accuracy ** 2 / (2.0 * lam)

    def measure(x, step, mu):
        nonlocal passes
        passes += 1
        return _sum_rows(blocks, x, step, mu)

    while mu >= SMALLEST_MU:
        x, at = _descend(measure, x, measure(x, stay, mu), mu, lam, stay, enough)
        off = x + lam * at.pull
        gap = at.slack + off @ off / (2.0 * lam)
        if gap <= enough:
            return Minimizer(x, at.pulls, gap, passes)
        if at.n_around > FEW_ROWS:
            settled, gap = _onto_margin(measure, x, at, mu, lam, stay)
            if gap <= enough:
                return Minimizer(settled, at.pulls, gap, passes)
        while at.n_around <= FEW_ROWS:
            settled, gap, pulls = _settle_near(blocks, x, mu, at, lam, enough)
            after = measure(x, x - settled, mu)
            gap += after.crossed
            if gap <= enough:
                return Minimizer(settled, pulls, gap, passes)
            if after.hinge + settled @ settled / (2.0 * lam) >= at.hinge + x @ x / (2.0 * lam):
                break               # rows farther away matter: come nearer first
            x, at = settled, after
        mu *= 0.3
    raise ArithmeticError(f"the SVM objective could not be minimized to {accuracy}; last gap {gap}")

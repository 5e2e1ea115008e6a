"""Block solutions for many ADMM rounds from one pass over the points.

While a block's model moves less than a row's distance to the margin, that row
stays violated or stays satisfied, so it adds nothing but a linear term to the
block's problem.  A pass therefore returns, with each block's exact solution, the
few rows nearest to the margin, the summed rest, and the radius within which no
other row changes side.  Later rounds are solved from these alone.  A solution
inside the radius is the exact solution over all rows of the block (the problem is
convex); one outside it asks for a new pass.
"""

from __future__ import annotations

from dataclasses import dataclass

import numpy as np
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from kestrel.config import ship_package
from kestrel.operators.admm import block_hinge, block_matrices, solve_prox_hinge

#: Rows near the margin that all blocks together may return.
NEAR_ROWS = 16_384
#: Largest share of a block's rows that may leave its task.
NEAR_SHARE = 0.5

_SCHEMA = ("block_id bigint, x array<double>, hinge double, radius double, "
           "n_violated bigint, pull array<double>, near array<double>")


@dataclass
class MarginBlock:
    """A block as seen from its solution ``center``: rows near the margin and the sum of the others."""

    center: np.ndarray
    hinge: float
    radius: float
    n_violated: int
    pull: np.ndarray
    near: np.ndarray

    def solve(self, v: np.ndarray, rho: float, x0: np.ndarray) -> tuple[np.ndarray, float] | None:
        """The block's solution for ``v`` and its hinge loss, or None if it lies outside the radius."""
        x = solve_prox_hinge(self.near, v - self.pull / rho, rho, x0=x0)
        if not np.linalg.norm(x - self.center) < self.radius:
            return None
        return x, block_hinge(self.near, x) + self.n_violated + float(self.pull @ x)


def _margin_block(A: np.ndarray, x: np.ndarray, most: int) -> MarginBlock:
    g = 1.0 + A @ x
    norms = np.linalg.norm(A, axis=1)
    distance = np.divide(np.abs(g), norms, out=np.full(len(A), np.inf), where=norms > 0)
    keep = min(most, int(NEAR_SHARE * len(A)))
    order = np.argpartition(distance, keep) if keep < len(A) else np.arange(len(A))
    near, far = order[:keep], order[keep:]
    violated = far[g[far] > 0.0]
    return MarginBlock(x, float(np.maximum(g, 0.0).sum()), float(distance[far].min(initial=np.inf)),
                       len(violated), A[violated].sum(axis=0), A[near])


def solve_blocks(blocks: DataFrame, v_by_block: dict[int, np.ndarray], rho: float,
                 x0_by_block: dict[int, np.ndarray] | None = None) -> dict[int, MarginBlock]:
    """One pass: every block's exact solution for its ``v`` with what later rounds need.

    ``blocks`` are margin rows as ``admm.place_blocks`` lays them out.  Blocks without rows are left out.
    """
    import pyarrow as pa

    most = NEAR_ROWS // max(1, len(v_by_block))

    def solve(batches):
        for b, A in block_matrices(batches).items():
            x0 = None if x0_by_block is None else x0_by_block.get(b)
            m = _margin_block(A, solve_prox_hinge(A, v_by_block[b], rho, x0=x0), most)
            yield pa.RecordBatch.from_pylist(
                [{"block_id": b, "x": m.center, "hinge": m.hinge, "radius": m.radius, "n_violated": m.n_violated,
                  "pull": m.pull, "near": m.near.ravel()}], pa.schema([
                      ("block_id", pa.int64()), ("x", pa.list_(pa.float64())), ("hinge", pa.float64()),
                      ("radius", pa.float64()), ("n_violated", pa.int64()), ("pull", pa.list_(pa.float64())),
                      ("near", pa.list_(pa.float64()))]))

    ship_package(blocks.sparkSession)
    rows = blocks.where(F.col("block_id").isin(list(v_by_block))).mapInArrow(solve, _SCHEMA).collect()
    return {r["block_id"]: MarginBlock(np.array(r["x"]), r["hinge"], r["radius"], r["n_violated"], np.array(r["pull"]),
                                       np.array(r["near"]).reshape(-1, len(r["x"]))) for r in rows}

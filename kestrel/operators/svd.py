"""Truncated SVD of the summed rating matrix, missing cells as zeros.

The shorter axis is made the column axis.  When it is narrow (at most
``GRAM_LIMIT`` ids) one distributed pass forms the Gram matrix and the
driver takes its top eigenvectors; otherwise MLlib's distributed
``computeSVD`` runs implicitly restarted Lanczos (ARPACK), one distributed
pass per matrix-vector product, keeping only the Lanczos basis on the
driver.  Either way the longer axis's singular vectors ``U = A V / sigma``
are computed and stay distributed.  Where the basis would not fit the driver
either, ``krylov_svd`` keeps both sides on the cluster.
Nothing is centred (this is a plain SVD, not PCA).
"""

from __future__ import annotations

from dataclasses import dataclass

import numpy as np
from pyspark import StorageLevel
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from kestrel.config import ship_package
from kestrel.functions.vectors import dot
from kestrel.operators.krylov_svd import krylov_svd
from kestrel.operators.ratings import observed_cells


# Largest short side for which the Gram matrix (n^2 doubles) is formed on
# the driver; wider matrices use distributed Lanczos.
GRAM_LIMIT = 4096
# Largest number of doubles (short side x basis size) the driver holds for
# the short side's singular vectors or the randomized basis.
DRIVER_BASIS_LIMIT = 250_000_000


def _check_basis(n_short: int, width: int) -> None:
    if n_short * width > DRIVER_BASIS_LIMIT:
        raise ValueError(
            f"{n_short} x {width} basis exceeds the driver limit of {DRIVER_BASIS_LIMIT} values; "
            "lower k or decompose a sub-matrix")


@dataclass
class SvdResult:
    sigma: np.ndarray          # descending
    row_vectors: DataFrame     # (id, vec): left singular vectors, one per matrix row
    col_vectors: DataFrame     # (id, vec): right singular vectors, one per matrix column
    cached_rows: object = None  # JVM rows kept for the lazily computed U

    def release(self) -> None:
        """Drop the cached matrix rows once the singular vectors are used."""
        if self.cached_rows is not None:
            self.cached_rows.unpersist(False)
            self.cached_rows = None

    def spectrum(self, spark: SparkSession) -> DataFrame:
        return spark.createDataFrame([(i + 1, float(s)) for i, s in enumerate(self.sigma)],
                                     "component int, sigma double")

    def factors(self) -> DataFrame:
        """Both sides as one factor table ``(side, id, vec)``."""
        return (self.row_vectors.select(F.lit("row").alias("side"), "id", "vec")
                .unionByName(self.col_vectors.select(F.lit("col").alias("side"), "id", "vec")))


def truncated_svd(spark: SparkSession, cells: DataFrame, n_rows: int, n_cols: int,
                  k: int = 20) -> SvdResult:
    """Top ``k`` singular triplets of the ``n_rows x n_cols`` cell matrix.

    A matrix of lower rank has singular values of 0 with zero vectors.
    """
    from pyspark.mllib.linalg import DenseMatrix, Vectors
    from pyspark.mllib.linalg.distributed import IndexedRow, IndexedRowMatrix

    if k < 1 or k >= min(n_rows, n_cols):
        raise ValueError(f"k = {k} must be below min(n_rows, n_cols) = {min(n_rows, n_cols)}")
    rows_short = n_rows <= n_cols
    long_id, short_id = ("col_id", "row_id") if rows_short else ("row_id", "col_id")
    n_long, n_short = (n_cols, n_rows) if rows_short else (n_rows, n_cols)
    if n_short > GRAM_LIMIT and 3 * k * n_short > DRIVER_BASIS_LIMIT:     # Lanczos keeps about 2k + 1 basis vectors
        sigma, short_vecs, long_vecs = krylov_svd(spark, cells, short_id, long_id, k)
        return SvdResult(sigma, *((short_vecs, long_vecs) if rows_short else (long_vecs, short_vecs)))
    grouped = cells.groupBy(long_id).agg(F.array_sort(F.collect_list(F.struct(
        (F.col(short_id) - 1).cast("int").alias("j"), F.col("rating").alias("v")))).alias("e"))

    def to_row(r):
        return IndexedRow(r[0] - 1, Vectors.sparse(n_short, [e[0] for e in r[1]],
                                                   [e[1] for e in r[1]]))

    mat = IndexedRowMatrix(grouped.rdd.map(to_row), numRows=n_long, numCols=n_short)
    # Lanczos makes one pass per matrix-vector product: keep the converted
    # JVM rows resident instead of rebuilding them from Python each pass.
    jrows = mat._java_matrix_wrapper._java_model.rows().persist(
        spark.sparkContext._jvm.org.apache.spark.storage.StorageLevel.MEMORY_AND_DISK())
    if n_short <= GRAM_LIMIT:
        # one distributed pass builds the n_short x n_short Gram matrix
        # (checked small); its eigenvectors are the right singular vectors
        gram = mat.computeGramianMatrix().toArray()
        evals, evecs = np.linalg.eigh(gram)
        order = np.argsort(evals)[::-1][:k]
        sigma = np.sqrt(np.clip(evals[order], 0.0, None))
        V = evecs[:, order]
    else:
        svd = mat.computeSVD(k, computeU=False)
        sigma = svd.s.toArray()
        V = svd.V.toArray()                              # n_short x k, on the driver
    found = len(sigma)
    sigma, V = np.pad(sigma, (0, k - found)), np.pad(V, ((0, 0), (0, k - found)))
    if sigma[-1] <= 1e-6 * sigma[0]:
        # Squaring hides such small values; |A v| shows them, and which are zero.
        products = mat.multiply(DenseMatrix(n_short, k, V.flatten(order="F").tolist())).rows
        sigma = np.sqrt(products.map(lambda r: r.vector.toArray() ** 2).fold(np.zeros(k), lambda a, b: a + b))
        order = np.argsort(-sigma, kind="stable")
        sigma, V = sigma[order], V[:, order]
        missing = sigma <= 1e-12 * sigma[0]
        sigma[missing], V[:, missing] = 0.0, 0.0
    # deterministic signs: the largest entry of each short-side vector is positive
    signs = np.sign(V[np.abs(V).argmax(axis=0), np.arange(k)])
    signs[signs == 0] = 1.0
    V = V * signs
    short_vecs = spark.createDataFrame(
        [(i + 1, V[i].tolist()) for i in range(n_short) if np.any(V[i] != 0)],
        "id bigint, vec array<double>")
    proj = V / np.where(sigma > 0, sigma, 1.0)           # U = A V diag(1/sigma)
    U = mat.multiply(DenseMatrix(n_short, k, proj.flatten(order="F").tolist()))
    long_vecs = U.rows.map(
        lambda r: (int(r.index) + 1, [float(a) for a in r.vector.toArray()])
    ).toDF("id bigint, vec array<double>")
    if rows_short:
        return SvdResult(sigma, short_vecs, long_vecs, jrows)
    return SvdResult(sigma, long_vecs, short_vecs, jrows)


def with_fixed_signs(factors: DataFrame) -> DataFrame:
    """The singular vectors ``(side, id, vec)`` with the largest entry of each left one positive.

    Of entries equally large the one with the smallest id counts.  Both sides of
    a component turn together.
    """
    largest = (factors.where("side = 'row'").select("id", F.posexplode("vec").alias("at", "x")).groupBy("at")
               .agg(F.max_by("x", F.struct(F.abs("x"), -F.col("id"))).alias("x")).orderBy("at").collect())
    signs = F.array(*[F.lit(-1.0 if r["x"] < 0 else 1.0) for r in largest])
    return factors.withColumn("vec", F.zip_with("vec", signs, lambda x, sign: x * sign))


def svd_error(cells: DataFrame, result: SvdResult) -> DataFrame:
    """``(n_cells, sse)`` of the rank-k reconstruction over non-zero cells only."""
    s = [float(x) for x in result.sigma]
    w = result.row_vectors.select(F.col("id").alias("row_id"), F.zip_with(
        "vec", F.array(*[F.lit(x) for x in s]), lambda a, b: a * b).alias("w"))
    h = result.col_vectors.select(F.col("id").alias("col_id"), F.col("vec").alias("h"))
    nz = observed_cells(cells, "nonzero")
    j = nz.join(w, "row_id", "left").join(h, "col_id", "left")
    pred = F.coalesce(dot("w", "h"), F.lit(0.0))       # an id with no vector reconstructs to 0
    r = F.col("rating") - pred
    return j.agg(F.count(F.lit(1)).alias("n_cells"), F.coalesce(F.sum(r * r), F.lit(0.0)).alias("sse"))


def _gram_part(batches, Q: np.ndarray):
    """``A^T (A Q)`` over one task's cells ``(t, s, v)``, sorted by ``t``: each touched ``s`` with its row.

    The cells of a ``t`` may go on in the next batch, so the last one waits for it.
    """
    import pyarrow as pa

    Z = np.zeros_like(Q)
    touched = np.zeros(len(Q), bool)

    def add(t, s, v):
        starts = np.flatnonzero(np.concatenate([[True], t[1:] != t[:-1]]))
        y = np.add.reduceat(v[:, None] * Q[s], starts)
        z = v[:, None] * np.repeat(y, np.diff(starts, append=len(t)), axis=0)
        order = np.argsort(s, kind="stable")
        first = np.flatnonzero(np.diff(s[order], prepend=-1))
        Z[s[order][first]] += np.add.reduceat(z[order], first)
        touched[s] = True

    waiting: list[tuple] = []
    for batch in batches:
        t, s, v = (batch.column(c).to_numpy() for c in ("t", "s", "v"))
        if not len(t):
            continue
        last = int(np.searchsorted(t, t[-1]))
        if waiting and (last > 0 or waiting[0][0][0] != t[0]):
            same = int(np.searchsorted(t, waiting[0][0][0], side="right"))
            add(*(np.concatenate(c) for c in zip(*waiting, (t[:same], s[:same], v[:same]))))
            waiting = []
            t, s, v, last = t[same:], s[same:], v[same:], last - same
        if last > 0:
            add(t[:last], s[:last], v[:last])
        waiting.append((t[last:].copy(), s[last:].copy(), v[last:].copy()))
    if waiting:
        add(*(np.concatenate(c) for c in zip(*waiting)))
    at = np.flatnonzero(touched)
    for start in range(0, len(at), 10_000):
        own = at[start:start + 10_000]
        yield pa.RecordBatch.from_arrays([pa.array(own), *(pa.array(c) for c in Z[own].T)], ["s", *(f"z{p}" for p in range(Q.shape[1]))])


def approx_singular_values(spark: SparkSession, cells: DataFrame, n_rows: int, n_cols: int,
                           k: int = 5, oversample: int = 15, power_iters: int = 6,
                           seed: int = 0) -> np.ndarray:
    """Leading ``k`` singular values by randomized subspace iteration.

    With the short axis as the column space, ``Z = A^T (A Q)`` is formed in one
    pass: the cells are stored by long id, so a task computes its rows of
    ``A Q`` and their share of ``Z`` alone, and only sums per short id are
    exchanged.  ``Q`` is re-orthonormalized on the driver (it is
    ``n_short x l``, the same bound as the exact path's vectors), and the
    final Rayleigh-Ritz step takes the eigenvalues of the ``l x l`` matrix
    ``Q^T Z``.  Cost: ``power_iters + 1`` passes, independent of ``k``'s
    convergence behaviour in Lanczos.
    """
    if k < 1 or k >= min(n_rows, n_cols):
        raise ValueError(f"k = {k} must be below min(n_rows, n_cols) = {min(n_rows, n_cols)}")
    rows_short = n_rows <= n_cols
    short_id, long_id = ("row_id", "col_id") if rows_short else ("col_id", "row_id")
    n_short = min(n_rows, n_cols)
    l = min(k + oversample, n_short)
    _check_basis(n_short, 2 * l)
    ship_package(spark)
    # one part for each core: every part may return a row for each short id
    c = (cells.where(F.col("rating") != 0)
         .select(F.col(long_id).alias("t"), (F.col(short_id) - 1).alias("s"), F.col("rating").alias("v"))
         .repartition(spark.sparkContext.defaultParallelism, "t").sortWithinPartitions("t").persist(StorageLevel.MEMORY_AND_DISK))
    names = [f"z{p}" for p in range(l)]
    schema = ", ".join(["s bigint", *(f"{z} double" for z in names)])
    rng = np.random.default_rng(seed)
    Q, _ = np.linalg.qr(rng.standard_normal((n_short, l)))

    def gram_times(Q: np.ndarray) -> np.ndarray:
        shared = spark.sparkContext.broadcast(Q)
        sums = c.mapInArrow(lambda batches: _gram_part(batches, shared.value), schema).groupBy("s").agg(*[F.sum(z).alias(z) for z in names])
        found = sums.toArrow()
        shared.destroy()
        Z = np.zeros((n_short, l))
        Z[found["s"].to_numpy()] = np.stack([found[z].to_numpy() for z in names], axis=1)
        return Z

    try:
        for _ in range(power_iters):
            Q, _ = np.linalg.qr(gram_times(Q))
        T = Q.T @ gram_times(Q)
    finally:
        c.unpersist()
    evals = np.sort(np.linalg.eigvalsh((T + T.T) / 2.0))[::-1][:k]
    return np.sqrt(np.clip(evals, 0.0, None))

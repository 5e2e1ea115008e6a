"""Truncated SVD in which neither side of the matrix ever reaches the driver.

A block Krylov method works on the shorter side.  Its basis is a table of one
vector per id; a product with the matrix is a join with the cells and a grouped
sum.  Blocks are made orthonormal from Gram matrices, which tasks sum over the ids, so
the driver only sees matrices whose size depends on the basis, not on the data.
Every step is written and read back.
"""

from __future__ import annotations

import numpy as np
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from kestrel.config import new_work_dir, ship_package
from kestrel.functions.hashing import uniform

#: Vectors in a block beyond those asked for, and blocks in a basis before it restarts from its best vectors.
EXTRA, BLOCKS = 10, 8
#: Largest ``|A' u - s v|`` allowed, as a share of the largest singular value.
TOLERANCE = 1e-7
#: A block's directions below this share of its largest one are rounding errors.
ROUNDING = 1e-13
MAX_RESTARTS = 50


def _product(cells: DataFrame, vectors: DataFrame, source: str, target: str, width: int) -> DataFrame:
    """``(id, vec)`` on the target side: the matrix, or its transpose, times ``vectors``."""
    joined = cells.join(vectors.withColumnRenamed("id", source), source)
    sums = [F.sum(F.col("v") * F.col("vec")[i]).alias(f"x{i}") for i in range(width)]
    return joined.groupBy(target).agg(*sums).select(F.col(target).alias("id"), F.array(*[f"x{i}" for i in range(width)]).alias("vec"))


def _matrix(column) -> np.ndarray:
    return column.flatten().to_numpy(zero_copy_only=False).reshape(len(column), -1)


def _gram(table: DataFrame, left: str, right: str) -> np.ndarray:
    """``left' right``, summed over all rows of two columns of vectors."""
    import pyarrow as pa

    def add(batches):
        total = None
        for batch in batches:
            if batch.num_rows:
                own = _matrix(batch.column(left)).T @ _matrix(batch.column(right))
                total = own if total is None else total + own
        if total is not None:
            yield pa.RecordBatch.from_arrays([pa.array([total.shape[1]]), pa.array([total.ravel().tolist()])], ["width", "sums"])

    columns = dict.fromkeys([left, right])
    rows = (table.select(*columns).mapInArrow(add, "width long, sums array<double>")
            .select("width", F.posexplode("sums").alias("at", "x")).groupBy("width", "at").agg(F.sum("x").alias("x"))
            .orderBy("at").collect())
    return np.array([r["x"] for r in rows]).reshape(-1, rows[0]["width"])


def _combine(table: DataFrame, parts: dict[str, np.ndarray], kept: tuple[str, ...] = ()) -> DataFrame:
    """``id, vec`` with ``vec`` the sum of each named column times its matrix, beside the ``kept`` columns."""
    import pyarrow as pa

    def combine(batches):
        for batch in batches:
            if batch.num_rows:
                vec = sum(_matrix(batch.column(name)) @ m for name, m in parts.items())
                at = np.arange(len(vec) + 1, dtype=np.int32) * vec.shape[1]
                lists = pa.ListArray.from_arrays(pa.array(at), pa.array(vec.ravel()))
                yield pa.RecordBatch.from_arrays([batch.column("id"), lists, *[batch.column(name) for name in kept]], ["id", "vec", *kept])

    columns = dict.fromkeys(["id", *parts, *kept])
    others = "".join(f", {name} array<double>" for name in kept)
    return table.select(*columns).mapInArrow(combine, f"id long, vec array<double>{others}")


def _whiten(gram: np.ndarray, scale: float) -> np.ndarray:
    """The matrix that makes a block with this Gram matrix orthonormal, without its vanishing directions."""
    values, directions = np.linalg.eigh((gram + gram.T) / 2.0)
    real = values > ROUNDING * scale
    return directions[:, real] / np.sqrt(values[real])


def krylov_svd(spark: SparkSession, cells: DataFrame, short: str, long: str, k: int,
               seed: int = 0) -> tuple[np.ndarray, DataFrame, DataFrame]:
    """Top ``k`` singular values and the vectors ``(id, vec)`` of the short and the long side.

    ``cells`` has ``rating`` and both id columns.  Ids without a cell other than zero have
    no vector.  A matrix of lower rank gives values of 0 with zero vectors.
    """
    ship_package(spark)
    work = new_work_dir(spark, "krylov-svd")
    number = 0

    def saved(table: DataFrame) -> DataFrame:
        nonlocal number
        number += 1
        table.write.parquet(f"{work}/{number}")
        return spark.read.parquet(f"{work}/{number}")

    cells = saved(cells.where("rating != 0").select(F.col(short).alias("s"), F.col(long).alias("t"), F.col("rating").alias("v")))
    start = [(uniform(F.col("s"), F.lit(i), F.lit(seed)) - 0.5).alias(f"r{i}") for i in range(k + EXTRA)]
    block = saved(cells.select("s").distinct().select(F.col("s").alias("id"), F.array(*start).alias("vec")))
    if block.isEmpty():
        return np.zeros(k), block.select("id", "vec"), block.select("id", "vec")

    def squared(vectors: DataFrame, width: int) -> DataFrame:
        """``A' A`` times the vectors of the short side."""
        return _product(cells, saved(_product(cells, vectors, "s", "t", width)), "t", "s", width)

    for _ in range(MAX_RESTARTS):
        gram = _gram(block, "vec", "vec")
        block = saved(_combine(block, {"vec": _whiten(gram, np.trace(gram))}))
        gram = _gram(block, "vec", "vec")               # once more: squaring lost half of the digits
        basis = block = saved(_combine(block, {"vec": _whiten(gram, 1.0)}))
        width = size = gram.shape[0]
        for _ in range(BLOCKS - 1):
            image = squared(block, width).withColumnRenamed("vec", "new")
            both = saved(basis.withColumnRenamed("vec", "old").join(image, "id"))
            scale = np.trace(_gram(both, "new", "new"))
            for _ in range(2):
                inside = _gram(both, "old", "new")
                rest = saved(_combine(both, {"new": np.eye(inside.shape[1]), "old": -inside}, ("old",)).withColumnRenamed("vec", "new"))
                gram = _gram(rest, "new", "new")
                turn = _whiten(gram, scale)
                if not turn.shape[1]:
                    break
                both, scale = saved(_combine(rest, {"new": turn}, ("old",)).withColumnRenamed("vec", "new")), 1.0
            if not turn.shape[1]:
                break                                   # the basis spans all that the matrix reaches
            width, size = turn.shape[1], size + turn.shape[1]
            block = both.select("id", F.col("new").alias("vec"))
            basis = saved(both.select("id", F.concat("old", "new").alias("vec")))

        # The best vectors inside the basis, by the small matrix (A basis)' (A basis).
        image = saved(_product(cells, basis, "s", "t", size))
        values, turn = np.linalg.eigh(_gram(image, "vec", "vec"))
        turn = turn[:, np.argsort(-values)[:k + EXTRA]]
        short_side, long_side = saved(_combine(basis, {"vec": turn})), saved(_combine(image, {"vec": turn}))
        # Lengths taken here keep the digits that the squares above lost, so zeros show.
        sigma = np.sqrt(np.diag(_gram(long_side, "vec", "vec")))
        order = np.argsort(-sigma, kind="stable")[:k]
        order = order[sigma[order] > 1e-12 * sigma.max()]
        back = _product(cells, long_side, "t", "s", len(sigma)).withColumnRenamed("vec", "back")
        errors = _combine(short_side.join(back, "id"), {"vec": -np.diag(sigma ** 2), "back": np.eye(len(sigma))})
        norms = np.sqrt(np.diag(_gram(errors, "vec", "vec")))[order] / sigma[order]
        if norms.max() <= TOLERANCE * sigma.max() or size >= basis.count():
            break
        block = short_side
    missing = ((0, 0), (0, k - len(order)))
    keep = np.pad(np.eye(len(sigma))[:, order], missing)
    values = np.pad(sigma[order], (0, k - len(order)))
    return values, _combine(short_side, {"vec": keep}), _combine(long_side, {"vec": keep / np.where(values > 0, values, 1.0)})

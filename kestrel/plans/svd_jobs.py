"""Jobs for the truncated SVD of the rating matrix."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from kestrel.config import new_work_dir
from kestrel.operators import svd as SV
from kestrel.operators.ratings import build_cells, id_sides, shape_of, valid_ratings
from kestrel.plans.file_jobs import load_rating_files
from kestrel.sources.factor_store import save_factors
from kestrel.sources.tables import read_table


def _decompose(spark, ratings, k, out_dir):
    cells = build_cells(ratings).cache()
    n_rows, n_cols = shape_of(ratings)
    res = SV.truncated_svd(spark, cells, n_rows, n_cols, k)
    if out_dir:
        save_factors(res.factors(), f"{out_dir}/singular_vectors")
        res.spectrum(spark).write.mode("overwrite").parquet(f"{out_dir}/spectrum")
    return cells, res, n_rows, n_cols


def truncated_svd(spark: SparkSession, tables_dir: str, k: int = 20,
                  out_dir: str | None = None) -> DataFrame:
    """``(component, sigma)``; the left and right singular vectors are saved
    as per-id factor tables under ``out_dir``."""
    out_dir = out_dir or new_work_dir(spark, "truncated_svd")
    cells, res, _, _ = _decompose(spark, read_table(spark, tables_dir, "ratings"), k, out_dir)
    res.release()
    cells.unpersist()
    return res.spectrum(spark)


def svd_singular_vectors(spark: SparkSession, tables_dir: str, k: int = 20,
                         out_dir: str | None = None) -> DataFrame:
    """``(side, id, vec)``: the entries of every rated movie (``row``) and rating user (``col``) in the ``k``
    left and right singular vectors, by falling singular value.  The largest entry of a left vector is positive."""
    out_dir = out_dir or new_work_dir(spark, "svd_singular_vectors")
    ratings = read_table(spark, tables_dir, "ratings")
    cells, res, _, _ = _decompose(spark, ratings, k, out_dir)
    res.release()
    cells.unpersist()
    vectors = SV.with_fixed_signs(spark.read.parquet(f"{out_dir}/singular_vectors").select("side", "id", "vec"))
    zeros = F.array_repeat(F.lit(0.0), k)
    return (id_sides(valid_ratings(ratings)).select("side", "id").distinct().join(vectors, ["side", "id"], "left")
            .select("side", "id", F.coalesce("vec", zeros).alias("vec")))


def svd_error(spark: SparkSession, tables_dir: str, k: int = 20) -> DataFrame:
    """``(k, n_cells, sse)`` of the rank-k reconstruction on the non-zero cells."""
    cells, res, _, _ = _decompose(spark, read_table(spark, tables_dir, "ratings"), k, None)
    e = SV.svd_error(cells, res).first()
    res.release()
    cells.unpersist()
    return spark.createDataFrame([(k, int(e["n_cells"]), float(e["sse"]))],
                                 "k int, n_cells bigint, sse double")


def approx_truncated_svd(spark: SparkSession, tables_dir: str, k: int = 5,
                         power_iters: int = 4, seed: int = 0) -> DataFrame:
    """Estimates of the leading ``k`` singular values by randomized subspace
    iteration (a fixed number of passes, no vectors kept)."""
    ratings = read_table(spark, tables_dir, "ratings")
    n_rows, n_cols = shape_of(ratings)
    sigma = SV.approx_singular_values(spark, build_cells(ratings), n_rows, n_cols, k, power_iters=power_iters,
                                      seed=seed)
    return spark.createDataFrame([(i + 1, float(s)) for i, s in enumerate(sigma)],
                                 "component int, sigma double")


def svd_error_from_rating_files(spark: SparkSession, tables_dir: str, k: int = 20,
                                out_dir: str | None = None) -> DataFrame:
    """Parse rating files, decompose, save the singular values, report the error."""
    out_dir = out_dir or new_work_dir(spark, "svd_error_from_rating_files")
    ratings = load_rating_files(spark, tables_dir, out_dir).select("row_id", "col_id", "rating")
    cells, res, n_rows, n_cols = _decompose(spark, ratings, k, out_dir)
    e = SV.svd_error(cells, res).first()
    res.release()
    cells.unpersist()
    return spark.createDataFrame(
        [(n_rows, n_cols, int(e["n_cells"]), float(res.sigma[0]), float(res.sigma[k - 1]),
          float(e["sse"]))],
        "n_rows bigint, n_cols bigint, n_cells bigint, sigma_1 double, sigma_20 double, sse double")


"""Jobs for matrix factorization: DSGD, constant-step SGD, ALS and factor export."""

from __future__ import annotations

import math
import uuid

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from kestrel.config import new_work_dir
from kestrel.operators import factors as FX
from kestrel.operators import sgd
from kestrel.operators.ratings import build_cells, observed_cells, rating_counts, valid_ratings
from kestrel.operators.strata import block_fn, select_stratum
from kestrel.plans import factorization as MF
from kestrel.plans.file_jobs import load_rating_files
from kestrel.sources import factor_store
from kestrel.sources.tables import read_table


def _ratings(spark, tables_dir) -> DataFrame:
    return read_table(spark, tables_dir, "ratings")


def _snapshot(spark, tables_dir, run_id, iteration) -> DataFrame:
    snaps = FX.dedupe_snapshots(read_table(spark, tables_dir, "factor_snapshots"))
    return snaps.where((F.col("run_id") == run_id) & (F.col("iteration") == iteration)).select(
        "side", "id", "vec")


def history_frame(spark, history) -> DataFrame:
    return spark.createDataFrame(history, MF.HISTORY_SCHEMA)


# -- DSGD -----------------------------------------------------------------

def dsgd_stratum_pass(spark: SparkSession, tables_dir: str, n_blocks: int = 4, stratum: int = 0,
                      n_done: int = 0, decay: float = 0.6, lam: float = 0.1,
                      run_id: int = 7101, iteration: int = 5, out_dir: str | None = None,
                      task_ratings: int = MF.TARGET_BLOCK_RATINGS) -> DataFrame:
    """One DSGD stratum of the cyclic layout applied to a saved snapshot.

    Row i is in block ``i mod B``, column j in ``(j + stratum) mod B``.  Blocks of more than
    ``task_ratings`` are trained by several tasks, with the same result.
    """
    v = valid_ratings(_ratings(spark, tables_dir))
    start = sgd.with_counts(_snapshot(spark, tables_dir, run_id, iteration), rating_counts(v))
    chosen, blk = select_stratum(v, n_blocks, stratum, "modular"), block_fn(n_blocks, stratum, "modular")
    largest = max((r["count"] for r in chosen.groupBy("block_id").count().collect()), default=0)
    if largest <= task_ratings:
        return MF.train_stratum(chosen, start, blk, n_blocks, stratum, n_done, decay, lam).select("side", "id", "vec")
    work = out_dir or new_work_dir(spark, "dsgd_stratum_pass")
    start.write.mode("overwrite").parquet(f"{work}/start")
    n_ranges = math.ceil(math.sqrt(largest / task_ratings))
    return MF.train_in_order(chosen, spark.read.parquet(f"{work}/start"), blk, n_ranges, n_done, decay, lam, work).select("side", "id", "vec")


def _fit_dsgd(spark, tables_dir, out_dir, **kw) -> MF.FitResult:
    return MF.fit_dsgd(spark, _ratings(spark, tables_dir), out_dir, **kw)


def fit_dsgd(spark: SparkSession, tables_dir: str, iterations: int = 5, n_blocks: int = MF.DSGD_BLOCKS,
             rank: int = 8, decay: float = 0.6, lam: float = 0.1, seed: int = 1,
             out_dir: str | None = None) -> DataFrame:
    """Factors ``(side, id, vec)`` after ``iterations`` random DSGD strata."""
    out_dir = out_dir or new_work_dir(spark, "fit_dsgd")
    r = _fit_dsgd(spark, tables_dir, out_dir, iterations=iterations, n_blocks=n_blocks,
                  rank=rank, decay=decay, lam=lam, seed=seed)
    history_frame(spark, r.history).write.mode("overwrite").parquet(f"{out_dir}/history")
    return r.factors.select("side", "id", "vec")


def dsgd_error_history(spark: SparkSession, tables_dir: str, iterations: int = 5,
                       n_blocks: int = MF.DSGD_BLOCKS, rank: int = 8, decay: float = 0.6, lam: float = 0.1,
                       seed: int = 1, out_dir: str | None = None) -> DataFrame:
    """``(iter, n_updates, sse, n_cells)`` after every DSGD iteration."""
    out_dir = out_dir or new_work_dir(spark, "dsgd_error_history")
    r = _fit_dsgd(spark, tables_dir, out_dir, iterations=iterations, n_blocks=n_blocks,
                  rank=rank, decay=decay, lam=lam, seed=seed)
    return history_frame(spark, r.history)


def resume_dsgd_from_snapshot(spark: SparkSession, tables_dir: str, run_id: int = 7102,
                              total_iterations: int = 5, n_blocks: int = MF.DSGD_BLOCKS, decay: float = 0.6,
                              lam: float = 0.1, seed: int = 1,
                              out_dir: str | None = None) -> DataFrame:
    """Continue a DSGD run from its latest complete snapshot to ``total_iterations``.

    Ids rated since the snapshot (no vector yet) get seeded starting vectors;
    the step-size counter resumes from the strata the earlier iterations
    would have drawn.  Returns the history of the resumed iterations.
    """
    out_dir = out_dir or new_work_dir(spark, "resume_dsgd")
    snaps = read_table(spark, tables_dir, "factor_snapshots")
    latest = FX.latest_complete_snapshot(snaps).where(F.col("run_id") == run_id).collect()
    if not latest:
        raise ValueError(f"run {run_id} has no complete snapshot")
    it, rank = int(latest[0]["iteration"]), int(latest[0]["rank"])
    saved = FX.snapshot_factors(snaps, run_id, it)
    ratings = _ratings(spark, tables_dir)
    rated = valid_ratings(ratings)
    from kestrel.operators.ratings import id_sides
    new_ids = id_sides(rated).distinct().join(saved.select("side", "id"), ["side", "id"], "left_anti")
    fresh = FX.seeded_vectors(new_ids, rank, seed)
    start = saved.unionByName(fresh)
    remaining = max(total_iterations - it, 0)
    r = MF.fit_dsgd(spark, ratings, out_dir, iterations=remaining, n_blocks=n_blocks, rank=rank,
                    decay=decay, lam=lam, seed=seed, start=start, start_iter=it)
    history_frame(spark, r.history).write.mode("overwrite").parquet(f"{out_dir}/history")
    return history_frame(spark, r.history)


def train_dsgd_from_rating_files(spark: SparkSession, tables_dir: str, iterations: int = 5,
                                 n_blocks: int = MF.DSGD_BLOCKS, rank: int = 8, decay: float = 0.6,
                                 lam: float = 0.1, seed: int = 1,
                                 out_dir: str | None = None) -> DataFrame:
    """Parse the rating files, run DSGD, report the error per iteration and
    save both factor matrices (Parquet by side, and the transposed text layout)."""
    out_dir = out_dir or new_work_dir(spark, "train_dsgd_from_rating_files")
    ratings = load_rating_files(spark, tables_dir, out_dir)
    r = MF.fit_dsgd(spark, ratings, f"{out_dir}/work", iterations=iterations, n_blocks=n_blocks,
                    rank=rank, decay=decay, lam=lam, seed=seed)
    saved = factor_store.save_factors(r.factors, f"{out_dir}/factors")
    factor_store.write_transposed(factor_store.transposed_lines(saved), f"{out_dir}/factors_text")
    h = history_frame(spark, r.history)
    h.write.mode("overwrite").parquet(f"{out_dir}/history")
    return h


# -- constant-step SGD ----------------------------------------------------

def sgd_one_sweep(spark: SparkSession, tables_dir: str, lr: float = 0.0002, reg: float = 0.02,
                  n_blocks: int | None = None, run_id: int = 7101, iteration: int = 5,
                  out_dir: str | None = None) -> DataFrame:
    """One exact row-major constant-step sweep from a saved snapshot."""
    out_dir = out_dir or new_work_dir(spark, "sgd_one_sweep")
    cells = observed_cells(build_cells(_ratings(spark, tables_dir)), "positive")
    start = _snapshot(spark, tables_dir, run_id, iteration).withColumn("n", F.lit(0).cast("bigint"))
    grid = MF.SweepGrid.store(cells, f"{out_dir}/cells/{uuid.uuid4().hex}", n_blocks)
    return grid.sweep(start, f"{out_dir}/sweep", lr, reg).select("side", "id", "vec")


def fit_sgd(spark: SparkSession, tables_dir: str, steps: int = 5000, rank: int = 20,
            lr: float = 0.0002, reg: float = 0.02, tol: float = 1e-3, rel_tol: float = 1e-3,
            n_blocks: int | None = None, seed: int = 0, out_dir: str | None = None) -> DataFrame:
    """Factors after constant-step sweeps to their stop test."""
    out_dir = out_dir or new_work_dir(spark, "fit_sgd")
    r = MF.fit_sgd(spark, valid_ratings(_ratings(spark, tables_dir)), out_dir, rank, steps, lr,
                   reg, tol, n_blocks, seed, rel_tol=rel_tol)
    spark.createDataFrame(r.history, MF.SGD_HISTORY_SCHEMA).write.mode("overwrite").parquet(
        f"{out_dir}/history")
    return r.factors


def train_sgd_from_rating_files(spark: SparkSession, tables_dir: str, steps: int = 5000,
                                rank: int = 20, lr: float = 0.0002, reg: float = 0.02,
                                tol: float = 1e-3, rel_tol: float = 1e-3,
                                n_blocks: int | None = None, seed: int = 0,
                                out_dir: str | None = None) -> DataFrame:
    """Parse the rating files and run constant-step SGD; returns the loss at each measured sweep."""
    out_dir = out_dir or new_work_dir(spark, "train_sgd_from_rating_files")
    ratings = load_rating_files(spark, tables_dir, out_dir)
    r = MF.fit_sgd(spark, ratings, f"{out_dir}/work", rank, steps, lr, reg, tol, n_blocks, seed, rel_tol=rel_tol)
    factor_store.save_factors(r.factors, f"{out_dir}/factors")
    h = spark.createDataFrame(r.history, MF.SGD_HISTORY_SCHEMA)
    h.write.mode("overwrite").parquet(f"{out_dir}/history")
    return h


def fit_als_planted(spark: SparkSession, tables_dir: str, rank: int = 4, reg: float = 0.01,
                    max_iter: int = 20) -> DataFrame:
    """Rank-4 fit of the planted rank-2 matrix on the rated cells, by ALS."""
    return MF.fit_als(spark, MF.planted_cells(_ratings(spark, tables_dir)), rank, reg, max_iter)


# -- export ---------------------------------------------------------------

def save_factors(spark: SparkSession, tables_dir: str, run_id: int = 7101, iteration: int = 5,
                 out_dir: str | None = None) -> DataFrame:
    """Write one snapshot's usable vectors partitioned by side and read them back."""
    out_dir = out_dir or new_work_dir(spark, "save_factors")
    snap = FX.snapshot_factors(read_table(spark, tables_dir, "factor_snapshots"), run_id, iteration)
    return factor_store.save_factors(snap, f"{out_dir}/run={run_id}/iteration={iteration}")


def write_factors_transposed(spark: SparkSession, tables_dir: str, run_id: int = 7101,
                             iteration: int = 5, out_dir: str | None = None) -> DataFrame:
    """The transposed text layout of one snapshot, also written as one file per side."""
    out_dir = out_dir or new_work_dir(spark, "write_factors_transposed")
    snap = FX.snapshot_factors(read_table(spark, tables_dir, "factor_snapshots"), run_id, iteration)
    factor_store.transposed_lines(snap).write.mode("overwrite").parquet(f"{out_dir}/lines")
    lines = spark.read.parquet(f"{out_dir}/lines")
    factor_store.write_transposed(lines, f"{out_dir}/text")
    return lines

"""Refining saved factors with DSGD passes over each arriving rating batch.

Every micro-batch runs one full cycle of ``B`` strata (every rating of the
batch once) starting from the factors committed by the previous batch.
The factors, the running rating counts and the running update count are
written as versions named by the batch id, and a commit record is added
last; a replayed batch restarts from the newest commit before it and
overwrites its own version, so each batch is applied exactly once.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from kestrel.operators.factors import seeded_vectors
from kestrel.operators.ratings import id_sides, rating_counts, valid_ratings
from kestrel.operators import sgd
from kestrel.plans.factorization import dsgd_iteration, dsgd_parts


def _last_commit(spark: SparkSession, out_dir: str, before: int):
    try:
        c = spark.read.parquet(f"{out_dir}/commits").where(F.col("epoch") < before)
        row = c.orderBy(F.desc("epoch")).select("epoch", "n_done").first()
    except Exception as exc:  # no commit written yet
        if "PATH_NOT_FOUND" in str(exc) or "does not exist" in str(exc):
            return None
        raise
    return None if row is None else (int(row["epoch"]), int(row["n_done"]))


def refine_stream(spark: SparkSession, ratings: DataFrame, start: DataFrame, out_dir: str,
                  checkpoint_dir: str, rank: int, n_blocks: int = 4, decay: float = 0.6,
                  lam: float = 0.1, seed: int = 1, available_now: bool = True) -> StreamingQuery:
    """Start the refinement query; ``start`` holds the initial ``(side, id, vec)``."""

    def handle(batch: DataFrame, epoch: int) -> None:
        prev = _last_commit(spark, out_dir, epoch)
        if prev is None:
            factors = start.select("side", "id", "vec")
            counts = None
            n_done = 0
        else:
            factors = spark.read.parquet(f"{out_dir}/factors/epoch={prev[0]}")
            counts = spark.read.parquet(f"{out_dir}/counts/epoch={prev[0]}")
            n_done = prev[1]
        v = valid_ratings(batch).select("row_id", "col_id", "rating")
        v.write.mode("overwrite").parquet(f"{out_dir}/work/epoch={epoch}/ratings")
        v = spark.read.parquet(f"{out_dir}/work/epoch={epoch}/ratings")
        new_counts = rating_counts(v)
        if counts is not None:
            new_counts = counts.unionByName(new_counts).groupBy("side", "id").agg(
                F.sum("n_ratings").alias("n_ratings"))
        new_counts.write.mode("overwrite").parquet(f"{out_dir}/counts/epoch={epoch}")
        new_counts = spark.read.parquet(f"{out_dir}/counts/epoch={epoch}")
        fresh = id_sides(v).distinct().join(factors.select("side", "id"), ["side", "id"],
                                            "left_anti")
        fresh = seeded_vectors(fresh, rank, seed)
        f = sgd.with_counts(factors.unionByName(fresh), new_counts)
        n_parts = dsgd_parts(v.count(), n_blocks)
        for s in range(n_blocks):
            stratum, f = dsgd_iteration(v, f, n_blocks, s, "modular", n_done, decay, lam, n_parts,
                                        f"{out_dir}/work/epoch={epoch}/parts={s}")
            n_done += stratum.count()
            path = f"{out_dir}/work/epoch={epoch}/stratum={s}"
            f.write.mode("overwrite").parquet(path)
            f = spark.read.parquet(path)
        f.select("side", "id", "vec").write.mode("overwrite").parquet(f"{out_dir}/factors/epoch={epoch}")
        spark.createDataFrame([(epoch, n_done)], "epoch bigint, n_done bigint").write.mode(
            "overwrite").parquet(f"{out_dir}/commits/epoch_marker={epoch}")

    w = ratings.writeStream.foreachBatch(handle).option("checkpointLocation", checkpoint_dir)
    w = w.trigger(availableNow=True) if available_now else w.trigger(processingTime="30 seconds")
    return w.start()


def latest_factors(spark: SparkSession, out_dir: str) -> DataFrame:
    """Factors of the newest committed batch."""
    last = _last_commit(spark, out_dir, 2 ** 62)
    if last is None:
        raise ValueError("no batch has been committed yet")
    return spark.read.parquet(f"{out_dir}/factors/epoch={last[0]}")

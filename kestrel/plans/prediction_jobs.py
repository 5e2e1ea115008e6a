"""Jobs that put factor models to use: held-out accuracy, vectors for new users, recommendations."""

from __future__ import annotations

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from kestrel.config import new_work_dir
from kestrel.functions.vectors import dot, sq_norm
from kestrel.operators import factors as FX
from kestrel.operators.biases import fit_biases
from kestrel.operators.ratings import valid_ratings
from kestrel.operators.recommendation import recommend_unrated
from kestrel.plans import factorization as MF
from kestrel.plans.snapshot_jobs import SAVED_VECTORS_SQL
from kestrel.sources import factor_store
from kestrel.sources.tables import read_table


def heldout_factorization_accuracy(spark: SparkSession, tables_dir: str, rank: int = 8, reg: float = 0.1,
                                   max_iter: int = 15, seed: int = 0, out_dir: str | None = None) -> DataFrame:
    """One row ``(n_test, n_unseen, rmse, mean_rmse)``: a model of ``ratings`` tested on ``heldout_ratings``.

    The model is trained by ALS on all valid ratings; the tested vectors are
    saved under ``out_dir``.  Held-out cells that ``ratings`` also holds are
    left out.  ``n_unseen`` cells have a movie or user without any rating, and
    ``mean_rmse`` is the error of always guessing the mean rating.
    """
    out_dir = out_dir or new_work_dir(spark, "heldout_accuracy")
    rated = valid_ratings(read_table(spark, tables_dir, "ratings")).select("row_id", "col_id", "rating")
    factors = factor_store.save_factors(MF.fit_als(spark, rated, rank, reg, max_iter, seed), f"{out_dir}/factors")
    held = (valid_ratings(read_table(spark, tables_dir, "heldout_ratings")).where("rating != 0")
            .select("row_id", "col_id", "rating", "rated_at").distinct()
            .join(rated.select("row_id", "col_id"), ["row_id", "col_id"], "left_anti"))
    tested = (FX.attach_vectors(held, factors, how="left")
              .crossJoin(F.broadcast(rated.agg(F.avg("rating").alias("mean")))))     # one row
    seen = F.col("w").isNotNull() & F.col("h").isNotNull()
    rmse = lambda guess: F.sqrt(F.avg(F.when(seen, F.pow(F.col("rating") - guess, F.lit(2.0)))))
    return tested.agg(F.count_if(seen).alias("n_test"), F.count_if(~seen).alias("n_unseen"),
                      rmse(dot("w", "h")).alias("rmse"), rmse(F.col("mean")).alias("mean_rmse"))


def fold_in_new_users(spark: SparkSession, tables_dir: str, run_id: int = 7101, iteration: int = 5,
                      lam: float = 0.1) -> DataFrame:
    """``(col_id, vec, n_ratings)`` for users who rate but have no saved vector.

    ``vec`` minimizes ``sum (rating - w.h)^2 + lam |h|^2`` over the user's
    ratings of movies with a saved vector ``w``.  The sums of its normal
    equations are ordinary aggregates, so a user with very many ratings is
    pre-combined before the shuffle; each user then solves a k x k system.
    """
    saved = FX.snapshot_factors(read_table(spark, tables_dir, "factor_snapshots"), run_id, iteration).where("id >= 1")
    first = saved.where("side = 'row'").select(F.size("vec")).first()
    if first is None:
        raise ValueError(f"run {run_id} has no movie vectors at iteration {iteration}")
    k = first[0]
    rated = valid_ratings(read_table(spark, tables_dir, "ratings")).select("row_id", "col_id", "rating")
    new = FX.attach_vectors(rated, saved, how="left").where("w IS NOT NULL AND h IS NULL")
    products = [F.sum(F.col("w")[i] * F.col("w")[j]) for i in range(k) for j in range(i, k)]
    targets = [F.sum(F.col("rating") * F.col("w")[i]) for i in range(k)]
    upper = np.triu_indices(k)

    @F.pandas_udf("array<double>")
    def solve(sums: pd.Series) -> pd.Series:
        if not len(sums):
            return pd.Series([], dtype=object)
        sums = np.stack(sums.to_numpy())
        matrix = np.zeros((len(sums), k, k))
        matrix[:, upper[0], upper[1]] = matrix[:, upper[1], upper[0]] = sums[:, :-k]
        return pd.Series(list(np.linalg.solve(matrix + lam * np.eye(k), sums[:, -k:, None])[:, :, 0]))

    return (new.groupBy("col_id").agg(F.array(*products, *targets).alias("sums"), F.count("*").alias("n_ratings"))
            .select("col_id", solve("sums").alias("vec"), "n_ratings"))


def recommend_unrated_movies(spark: SparkSession, tables_dir: str, run_id: int = 7101, iteration: int = 5,
                             n: int = 10) -> DataFrame:
    """``(col_id, rank, row_id, prediction)``: the ``n`` movies that each user with a saved vector hasn't rated
    and is predicted to rate highest."""
    saved = FX.snapshot_factors(read_table(spark, tables_dir, "factor_snapshots"), run_id, iteration).where("id >= 1")
    return recommend_unrated(read_table(spark, tables_dir, "ratings"), saved, n)


def similar_movies(spark: SparkSession, tables_dir: str, run_id: int = 7101, iteration: int = 5, n: int = 10) -> DataFrame:
    """``(row_id, rank, similar_id, cosine)``: for each movie, the ``n`` others whose saved vectors point most nearly its way.

    Movies take the users' part in the search for recommendations, with
    vectors of length 1, and each movie counts as rated by itself.  Movies with an
    all-zero vector take no part.
    """
    saved = FX.snapshot_factors(read_table(spark, tables_dir, "factor_snapshots"), run_id, iteration)
    largest = F.array_max(F.transform("vec", F.abs))
    scaled = saved.where("side = 'row' AND id >= 1").where(largest > 0).select("id", F.transform("vec", lambda x: x / largest).alias("vec"))
    movies = scaled.select("id", F.transform("vec", lambda x: x / F.sqrt(sq_norm("vec"))).alias("vec"))
    both = movies.select(F.explode(F.array(F.lit("row"), F.lit("col"))).alias("side"), "id", "vec")
    itself = movies.select(F.col("id").alias("row_id"), F.col("id").alias("col_id"), F.lit(1.0).alias("rating"))
    return recommend_unrated(itself, both, n).select(F.col("col_id").alias("row_id"), "rank", F.col("row_id").alias("similar_id"),
                                                     F.col("prediction").alias("cosine"))


def fit_rating_biases(spark: SparkSession, tables_dir: str, lam: float = 10.0, out_dir: str | None = None) -> DataFrame:
    """``(side, id, bias, n_ratings)``: the baseline that a factor model has to beat.

    The biases are saved with the mean rating under ``out_dir/biases``.
    """
    out_dir = out_dir or new_work_dir(spark, "fit_rating_biases")
    return fit_biases(spark, read_table(spark, tables_dir, "ratings"), out_dir, lam).drop("mean")


# Reference SQL (DuckDB dialect) for the default snapshot and n = 10.
SIMILAR_MOVIES_SQL = f"""
WITH f AS (SELECT id, vec FROM ({SAVED_VECTORS_SQL}) WHERE side = 'row' AND id >= 1 AND list_dot_product(vec, vec) > 0)
SELECT a.id AS row_id, row_number() OVER (PARTITION BY a.id ORDER BY list_cosine_similarity(a.vec, b.vec) DESC, b.id)::INTEGER AS rank,
       b.id AS similar_id, list_cosine_similarity(a.vec, b.vec) AS cosine
FROM f a JOIN f b ON a.id <> b.id QUALIFY rank <= 10
"""

RECOMMEND_UNRATED_MOVIES_SQL = f"""
WITH f AS ({SAVED_VECTORS_SQL}),
     r AS (SELECT DISTINCT row_id, col_id FROM ratings WHERE row_id >= 1 AND col_id >= 1 AND isfinite(rating)),
     p AS (SELECT h.id AS col_id, w.id AS row_id, list_dot_product(w.vec, h.vec) AS prediction
           FROM f w JOIN f h ON w.side = 'row' AND h.side = 'col' AND w.id >= 1 AND h.id >= 1)
SELECT col_id, row_number() OVER (PARTITION BY col_id ORDER BY prediction DESC, row_id)::INTEGER AS rank,
       row_id, prediction
FROM p ANTI JOIN r USING (row_id, col_id) QUALIFY rank <= 10
"""

"""Movie and user biases: how far above or below the mean each is rated.

The biases ``a`` (movies) and ``c`` (users) jointly minimize::

    sum (rating - mean - a - c)^2 + lam * (sum a^2 + sum c^2)

Their normal equations have one row per id and are solved by conjugate
gradients.  A step is one join of the cells with the current direction and one
aggregate, and only a few sums reach the driver.  Every id's own
coefficient exceeds the sum of the others in its row by ``lam``, so the largest
residual divided by ``lam`` bounds the error of every bias.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from kestrel.operators import factors as FX
from kestrel.operators.ratings import id_sides, valid_ratings


def fit_biases(spark: SparkSession, ratings: DataFrame, work_dir: str, lam: float = 10.0,
               accuracy: float = 2e-4, max_steps: int = 500) -> DataFrame:
    """``(side, id, bias, n_ratings, mean)`` for every id with a valid rating, each bias within ``accuracy``.

    The table is saved under ``work_dir/biases``.  Without valid ratings it is empty.
    """
    if lam <= 0:
        raise ValueError("lam must be positive")

    def stored(df: DataFrame, name: str) -> DataFrame:
        df.write.parquet(f"{work_dir}/{name}")
        return spark.read.parquet(f"{work_dir}/{name}")

    cells = stored(valid_ratings(ratings).groupBy("row_id", "col_id").agg(
        F.count(F.lit(1)).alias("n"), F.sum("rating").alias("total")), "cells")
    mean = cells.agg(F.sum("total") / F.sum("n")).first()[0]
    own = F.col("n") + F.lit(float(lam))
    state = stored(id_sides(cells, "n", "total").groupBy("side", "id").agg(F.sum("n").alias("n"), F.sum("total").alias("total"))
                   .withColumn("rest", F.col("total") - F.lit(mean) * F.col("n"))
                   .select("side", "id", "n", F.lit(0.0).alias("bias"), "rest", (F.col("rest") / own).alias("way")), "step=0")
    small = max(FX.vector_bytes(state.select("side", "id", F.array("way").alias("vec"))).values(), default=0) <= FX.BROADCAST_BYTES_LIMIT
    for step in range(1, max_steps + 1):
        met = FX.attach_vectors(cells.select("row_id", "col_id", "n"), state.select("side", "id", F.array("way").alias("vec")), broadcast=small)
        sides = F.explode(F.array(F.struct(F.lit("row").alias("side"), F.col("row_id").alias("id"), (F.col("n") * F.col("h")[0]).alias("part")),
                                  F.struct(F.lit("col").alias("side"), F.col("col_id").alias("id"), (F.col("n") * F.col("w")[0]).alias("part"))))
        pulled = met.select(sides.alias("s")).groupBy("s.side", "s.id").agg(F.sum("s.part").alias("part"))
        moved = stored(state.join(pulled, ["side", "id"]).withColumn("image", own * F.col("way") + F.col("part")).drop("part"), f"image={step}")
        t = moved.agg(F.max(F.abs("rest")).alias("worst"), F.sum(F.col("way") * F.col("image")).alias("curve"),
                      F.sum(F.col("rest") * F.col("rest") / own).alias("rr"), F.sum(F.col("rest") * F.col("image") / own).alias("ri"),
                      F.sum(F.col("image") * F.col("image") / own).alias("ii")).first()
        if not t["curve"] or t["worst"] <= accuracy * lam:
            break
        length = t["rr"] / t["curve"]
        turn = max(t["rr"] - 2 * length * t["ri"] + length * length * t["ii"], 0.0) / t["rr"]
        rest = F.col("rest") - F.lit(length) * F.col("image")
        state = moved.select("side", "id", "n", (F.col("bias") + F.lit(length) * F.col("way")).alias("bias"), rest.alias("rest"),
                             (rest / own + F.lit(turn) * F.col("way")).alias("way"))
    else:
        raise ArithmeticError(f"biases not within {accuracy} after {max_steps} steps")
    return stored(state.select("side", "id", "bias", F.col("n").alias("n_ratings"), F.lit(mean).cast("double").alias("mean")), "biases")

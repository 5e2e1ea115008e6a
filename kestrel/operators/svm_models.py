"""Applying saved linear SVM models ``theta = [w1 .. wd, b]`` (bias last).

The training objective is ``sum_i max(0, 1 - y_i (w.x_i + b)) + |theta|^2 / (2 lam)``:
a sum, not a mean, with the bias penalized; a larger ``lam`` regularizes less.
A model is a handful of numbers, so it travels to the executors as literals
inside the expression and every scoring job is a single narrow scan plus, at
most, one partial aggregate.
"""

from __future__ import annotations

import math

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from kestrel.functions.vectors import dot, literal_vector


def load_model(models: DataFrame, model_id: int, width: int) -> dict:
    """One saved model as a dict; fails unless its weights are ``width`` finite values."""
    rows = models.where(F.col("model_id") == model_id).select(
        "model_id", "weights", "lam", "rho", "alpha").collect()
    if not rows:
        raise ValueError(f"model {model_id} not found")
    r = rows[0].asDict()
    w = r["weights"]
    if w is None or len(w) != width or not all(x is not None and math.isfinite(x) for x in w):
        raise ValueError(f"model {model_id} does not hold {width} finite weights")
    return r


def decision_value(weights: list[float]) -> Column:
    """``w.x + b`` for a ``features`` column."""
    w = literal_vector(weights[:-1])
    return dot("features", w) + F.lit(float(weights[-1]))


def hinge(score: Column) -> Column:
    return F.greatest(F.lit(0.0), F.lit(1.0) - F.col("label") * score)


def score_points(points: DataFrame, weights: list[float]) -> DataFrame:
    """Decision value and predicted class (1 when score >= 0, else -1)."""
    s = decision_value(weights)
    return points.select("point_id", "label", s.alias("score"),
                         F.when(s >= 0, F.lit(1)).otherwise(F.lit(-1)).alias("predicted"))


def hinge_by_label(points: DataFrame, weights: list[float]) -> DataFrame:
    """Number of points and total hinge loss per label."""
    return points.groupBy("label").agg(F.count(F.lit(1)).alias("n_points"),
                                       F.sum(hinge(decision_value(weights))).alias("hinge"))


def objective(points: DataFrame, model: dict) -> DataFrame:
    """Hinge sum plus ``|theta|^2 / (2 lam)``, reported separately."""
    w = model["weights"]
    penalty = sum(x * x for x in w) / (2.0 * model["lam"])
    agg = points.agg(F.coalesce(F.sum(hinge(decision_value(w))), F.lit(0.0)).alias("hinge"))
    return agg.select(F.lit(model["model_id"]).cast("bigint").alias("model_id"),
                      F.lit(float(model["lam"])).alias("lam"), "hinge",
                      F.lit(penalty).alias("penalty"),
                      (F.col("hinge") + F.lit(penalty)).alias("objective"))


def model_objectives(spark, points: DataFrame, models: DataFrame, width: int,
                     models_per_pass: int = 64) -> DataFrame:
    """Objective of every saved model in one scan of the points per chunk.

    The model registry is small, but it is read in chunks of
    ``models_per_pass`` so the number of aggregate columns stays bounded;
    each chunk is one pass with one partial aggregate per model.
    """
    all_models = [r.asDict() for r in models.select(
        "model_id", "weights", "lam").orderBy("model_id").collect()]

    def usable(m):
        w = m["weights"]
        return (w is not None and len(w) == width
                and all(x is not None and math.isfinite(x) for x in w))

    rows = []
    good = [m for m in all_models if usable(m)]
    for start in range(0, len(good), models_per_pass):
        chunk = good[start:start + models_per_pass]
        sums = points.agg(*[F.coalesce(F.sum(hinge(decision_value(m["weights"]))), F.lit(0.0))
                            .alias(f"h{i}") for i, m in enumerate(chunk)]).first()
        for i, m in enumerate(chunk):
            pen = sum(x * x for x in m["weights"]) / (2.0 * m["lam"])
            rows.append((m["model_id"], True, float(sums[i]), pen, float(sums[i]) + pen))
    for m in all_models:
        if not usable(m):
            rows.append((m["model_id"], False, None, None, None))
    return spark.createDataFrame(
        rows, "model_id bigint, usable boolean, hinge double, penalty double, objective double")


def confusion_counts(points: DataFrame, weights: list[float]) -> DataFrame:
    """Counts of (true label, predicted class)."""
    return score_points(points, weights).groupBy("label", "predicted").agg(
        F.count(F.lit(1)).alias("n"))


def margin_violators(points: DataFrame, weights: list[float]) -> DataFrame:
    """Points with margin ``y (w.x + b)`` below 1: misclassified or inside the margin."""
    s = decision_value(weights)
    return points.select("point_id", "label", s.alias("score"),
                         (F.col("label") * s).alias("margin")).where(F.col("margin") < 1)


def decision_boundary(spark, points: DataFrame, weights: list[float], n: int = 100) -> DataFrame:
    """``n`` evenly spaced x1 across the data's range and the boundary's x2.

    ``x2 = -(w1 x1 + b) / w2``; null when ``w2 = 0`` (a vertical boundary).
    """
    if len(weights) != 3:
        raise ValueError("decision_boundary needs a two-feature model [w1, w2, b]")
    lo, hi = points.agg(F.min(F.col("features")[0]), F.max(F.col("features")[0])).first()
    if lo is None:
        raise ValueError("no valid points")
    w1, w2, b = (float(x) for x in weights)
    step = F.col("id").cast("int")
    width = (hi - lo) / (n - 1) if n > 1 else 0.0
    x1 = F.lit(float(lo)) + step.cast("double") * F.lit(width)
    x2 = F.when(F.lit(w2) != 0, -(F.lit(w1) * x1 + F.lit(b)) / F.lit(w2 if w2 != 0 else 1.0))
    return spark.range(n).select(step.alias("step"), x1.alias("x1"), x2.alias("x2"))

"""Labelled points and their ADMM training blocks.

A point ``(point_id, features, label)`` is valid when the label is 1 or -1
and ``features`` holds exactly ``d`` finite values; rows repeating a
``point_id`` are copies and count once.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from kestrel.functions.vectors import all_finite

N_FEATURES = 16


def valid_points(points: DataFrame, n_features: int = N_FEATURES) -> DataFrame:
    """Valid points, one row per point_id (a shuffle on point_id)."""
    ok = (F.col("label").isin(1.0, -1.0) & (F.size("features") == n_features)
          & all_finite("features"))
    return points.where(ok).select("point_id", "features", "label").dropDuplicates(["point_id"])


def margin_rows(points: DataFrame) -> DataFrame:
    """``a = -y [x, 1]``: label and bias folded into one vector.

    The hinge loss of a model ``theta = [w, b]`` is then ``max(0, 1 + a.theta)``.
    """
    y = F.col("label")
    a = F.transform(F.concat("features", F.array(F.lit(1.0))), lambda v: -y * v)
    return points.select("point_id", "label", a.alias("a"))


def shard_of(point_id, n_shards: int):
    return F.pmod(point_id, F.lit(int(n_shards)))


def block_of(point_id, label, n_shards: int):
    """Block ``2 * (point_id mod n_shards) + (1 if label = 1)``: one class per block."""
    return (F.lit(2) * shard_of(point_id, n_shards)
            + F.when(label > 0, F.lit(1)).otherwise(F.lit(0))).cast("bigint")


def label_blocks(points: DataFrame, n_shards: int = 5) -> DataFrame:
    """Each point's ADMM block: one label per block, at most n_shards blocks per label."""
    return points.select("point_id", "label",
                         block_of(F.col("point_id"), F.col("label"), n_shards).alias("block_id"))


def block_stats(points: DataFrame, n_shards: int = 5) -> DataFrame:
    """Per shard: blocks (labels present), distinct points and feature width."""
    return points.groupBy(shard_of(F.col("point_id"), n_shards).cast("int").alias("shard")).agg(
        F.count_distinct("label").cast("int").alias("n_blocks"),
        F.count(F.lit(1)).alias("n_points"),
        F.max(F.size("features")).cast("int").alias("n_features"))

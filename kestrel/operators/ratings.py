"""The rating matrix as a table of cells.

A rating row ``(row_id, col_id, rating)`` is valid when both ids are >= 1 and
the rating is a finite double.  Every valid row counts, repeats included; a
cell's value is the sum of its valid ratings (the sparse-matrix constructor
convention: repeated coordinates add up).  Movies are matrix rows, users
matrix columns.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from kestrel.functions.vectors import is_finite

CELL_KEYS = ["row_id", "col_id"]


def is_valid_rating():
    return ((F.col("row_id") >= 1) & (F.col("col_id") >= 1) & is_finite(F.col("rating")))


def valid_ratings(ratings: DataFrame) -> DataFrame:
    """Valid rating rows, repeats kept; other columns pass through."""
    return ratings.where(is_valid_rating())


def build_cells(ratings: DataFrame, with_count: bool = False) -> DataFrame:
    """One row per (row_id, col_id): the sum of its valid ratings.

    A plain hash aggregate: partial sums are combined map-side, so a hot
    movie or user costs nothing extra (the key is the cell, not the id).
    """
    aggs = [F.sum("rating").alias("rating")]
    if with_count:
        aggs.append(F.count(F.lit(1)).alias("n_ratings"))
    return valid_ratings(ratings).groupBy(*CELL_KEYS).agg(*aggs)


def observed_cells(cells: DataFrame, rule: str = "nonzero") -> DataFrame:
    """Cells that count as observed: ``nonzero`` (DSGD, SVD error) or ``positive`` (SGD)."""
    if rule == "nonzero":
        return cells.where(F.col("rating") != 0)
    if rule == "positive":
        return cells.where(F.col("rating") > 0)
    raise ValueError(f"unknown rule {rule!r}; use 'nonzero' or 'positive'")


def matrix_shape(ratings: DataFrame) -> DataFrame:
    """Largest valid row and column ids (gaps count), and the distinct ids rated."""
    v = valid_ratings(ratings)
    return v.agg(F.max("row_id").alias("n_rows"), F.max("col_id").alias("n_cols"),
                  F.count_distinct("row_id").alias("n_rated_rows"),
                  F.count_distinct("col_id").alias("n_rated_cols"))


def shape_of(ratings: DataFrame) -> tuple[int, int]:
    """``(n_rows, n_cols)`` as Python ints (two scalars to the driver)."""
    r = valid_ratings(ratings).agg(F.max("row_id"), F.max("col_id")).first()
    if r[0] is None:
        raise ValueError("no valid ratings")
    return int(r[0]), int(r[1])


def id_sides(df: DataFrame, *extra: str) -> DataFrame:
    """Each rating row twice: as ``('row', row_id)`` and ``('col', col_id)``."""
    sides = F.explode(F.array(
        F.struct(F.lit("row").alias("side"), F.col("row_id").alias("id")),
        F.struct(F.lit("col").alias("side"), F.col("col_id").alias("id"))))
    return df.select(sides.alias("s"), *extra).select("s.side", "s.id", *extra)


def rating_counts(ratings: DataFrame) -> DataFrame:
    """Valid ratings per row id and per column id, repeats and zeros included.

    One scan, one shuffle: each rating is emitted once per side and counted
    with a partial (map-side) aggregate, so a hot id is pre-counted before
    the exchange.
    """
    return id_sides(valid_ratings(ratings)).groupBy("side", "id").agg(
        F.count(F.lit(1)).alias("n_ratings"))


def unrated_ids(spark: SparkSession, ratings: DataFrame) -> DataFrame:
    """Ids from 1 to the shape on each side that have no valid rating."""
    n_rows, n_cols = shape_of(ratings)
    rated = id_sides(valid_ratings(ratings)).distinct()
    full = (spark.range(1, n_rows + 1).select(F.lit("row").alias("side"), "id")
            .unionByName(spark.range(1, n_cols + 1).select(F.lit("col").alias("side"), "id")))
    return full.join(rated, ["side", "id"], "left_anti")


#: Valid ratings that one task groups while a feed is profiled.
PROFILE_TASK_RATINGS = 250_000


def ratings_profile(ratings: DataFrame) -> DataFrame:
    """One-row summary of a rating feed before training.

    The valid ratings are dealt out by cell, so that one exchange serves both
    levels of grouping, by the whole row (to count exact repeats) and by cell.
    The number of tasks follows the feed, so each groups a bounded part of it.
    """
    cols = ["row_id", "col_id", "rating", "rated_at", "batch_id"]
    n_all = ratings.count()
    dealt = valid_ratings(ratings).select(*cols).repartition(max(1, -(-n_all // PROFILE_TASK_RATINGS)), *CELL_KEYS)
    by_row = dealt.groupBy(*cols).agg(F.count(F.lit(1)).alias("n"))
    by_cell = by_row.groupBy(*CELL_KEYS).agg(
        F.sum("n").alias("n"), F.count(F.lit(1)).alias("n_distinct"),
        F.sum(F.col("rating") * F.col("n")).alias("s"),
        F.sum(F.when(F.col("rating") == 0, F.col("n")).otherwise(0)).alias("z"),
        F.sum(F.when(F.col("rating") < 0, F.col("n")).otherwise(0)).alias("neg"))
    whole = lambda c: F.coalesce(F.sum(c), F.lit(0)).cast("bigint")
    return by_cell.agg(
        whole(F.col("n")).alias("n_valid"), (F.lit(n_all) - whole(F.col("n"))).cast("bigint").alias("n_invalid"),
        F.count(F.lit(1)).alias("n_cells"), F.max("row_id").alias("n_rows"), F.max("col_id").alias("n_cols"),
        F.sum("s").alias("rating_sum"), whole(F.col("z")).alias("n_zero"), whole(F.col("neg")).alias("n_negative"),
        whole(F.col("n") - F.col("n_distinct")).alias("n_repeated"))


def dense_core(ratings: DataFrame, work_dir: str, m: int = 20) -> DataFrame:
    """The largest set of cells in which every movie and every user has at least ``m`` cells of the set.

    Ids with fewer are dropped until none is left; as dropping one can only
    lower the counts of others, the order doesn't change the result.  What a
    round keeps is written under ``work_dir``, and only its size reaches the driver.
    """
    spark = ratings.sparkSession

    def stored(df: DataFrame, name: str) -> DataFrame:
        df.write.parquet(f"{work_dir}/{name}")
        return spark.read.parquet(f"{work_dir}/{name}")

    kept, step = stored(build_cells(ratings), "kept=0"), 0
    while True:
        step += 1
        # written, so that Spark knows its size and can split a hot movie's cells in the joins
        weak = stored(id_sides(kept).groupBy("side", "id").count().where(F.col("count") < m), f"weak={step}")
        if weak.isEmpty():
            return kept
        for side, key in (("row", "row_id"), ("col", "col_id")):
            kept = kept.join(weak.where(F.col("side") == side).select(F.col("id").alias(key)), key, "left_anti")
        kept = stored(kept.select("row_id", "col_id", "rating"), f"kept={step}")

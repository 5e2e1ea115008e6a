"""Blocking the rating matrix for stratified SGD.

Row ids and column ids are each mapped to one of ``B`` blocks.  A stratum is
the set of ratings whose row block equals their column block; its ``B``
diagonal blocks share no row and no column, so they can be updated in
parallel without conflicts.  Rows and columns are hashed with the side as a
salt, so a cell whose row id equals its column id is not forced into every
stratum.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from kestrel.functions.hashing import bucket
from kestrel.operators.ratings import id_sides, valid_ratings


def hashed_block(side: str | Column, id_col: Column, n_blocks: int, seed: int) -> Column:
    """Block of an id for one stratum: a pure function of (seed, side, id)."""
    side_col = F.lit(side) if isinstance(side, str) else side
    return bucket(n_blocks, F.lit(int(seed)), side_col, id_col)


def modular_block(side: str | Column, id_col: Column, n_blocks: int, stratum: int) -> Column:
    """Cyclic layout: row i in block ``i mod B``, column j in ``(j + s) mod B``.

    Over ``s = 0 .. B-1`` the strata cover every rating exactly once.
    """
    side_col = F.lit(side) if isinstance(side, str) else side
    shift = F.when(side_col == "col", F.lit(int(stratum))).otherwise(F.lit(0))
    return F.pmod(id_col + shift, F.lit(int(n_blocks))).cast("int")


def block_fn(n_blocks: int, seed: int, layout: str = "hash"):
    if layout == "hash":
        return lambda side, c: hashed_block(side, c, n_blocks, seed)
    if layout == "modular":
        return lambda side, c: modular_block(side, c, n_blocks, seed)
    raise ValueError(f"unknown layout {layout!r}")


def assign_blocks(ratings: DataFrame, n_blocks: int = 4, seed: int = 1,
                  layout: str = "hash") -> DataFrame:
    """One row per side and valid id with its block in ``0 .. B-1``."""
    blk = block_fn(n_blocks, seed, layout)
    ids = id_sides(valid_ratings(ratings)).distinct()
    return ids.select("side", "id", blk(F.col("side"), F.col("id")).alias("block"))


def select_stratum(ratings: DataFrame, n_blocks: int = 4, seed: int = 1,
                   layout: str = "hash") -> DataFrame:
    """Valid ratings whose row block equals their column block, repeats kept.

    A narrow filter: no shuffle, pushed below everything that follows.
    """
    blk = block_fn(n_blocks, seed, layout)
    v = valid_ratings(ratings).select("row_id", "col_id", "rating")
    rb, cb = blk("row", F.col("row_id")), blk("col", F.col("col_id"))
    return v.where(rb == cb).withColumn("block_id", rb)


def stratum_size(ratings: DataFrame, n_blocks: int = 4, seed: int = 1,
                 layout: str = "hash") -> DataFrame:
    """Number of ratings in the stratum (drives the DSGD step size)."""
    return select_stratum(ratings, n_blocks, seed, layout).agg(
        F.count(F.lit(1)).alias("n_updates"))

"""Jobs over the typed rating feed (table ``ratings``)."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from kestrel.config import new_work_dir
from kestrel.operators import ratings as R
from kestrel.operators import strata as S
from kestrel.operators.factors import init_factors as _init_factors
from kestrel.sources.tables import read_table


def _ratings(spark: SparkSession, tables_dir: str) -> DataFrame:
    return read_table(spark, tables_dir, "ratings")


def build_cells(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The sparse rating matrix: one summed cell per (row_id, col_id)."""
    return R.build_cells(_ratings(spark, tables_dir))


def observed_cells(spark: SparkSession, tables_dir: str, rule: str = "nonzero") -> DataFrame:
    """Summed cells that count as observed under ``rule``."""
    return R.observed_cells(R.build_cells(_ratings(spark, tables_dir)), rule)


def matrix_shape(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Largest ids (the matrix shape) and distinct rated ids."""
    return R.matrix_shape(_ratings(spark, tables_dir))


def rating_counts(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Ratings per row id and per column id."""
    return R.rating_counts(_ratings(spark, tables_dir))


def unrated_ids(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Ids inside the shape with no rating."""
    return R.unrated_ids(spark, _ratings(spark, tables_dir))


def ratings_profile(spark: SparkSession, tables_dir: str) -> DataFrame:
    """One-row profile of the feed: validity, cells, shape, sums, repeats."""
    return R.ratings_profile(_ratings(spark, tables_dir))


def dense_rating_core(spark: SparkSession, tables_dir: str, m: int = 20, out_dir: str | None = None) -> DataFrame:
    """The cells of movies and users that keep ``m`` or more ratings among each other."""
    return R.dense_core(_ratings(spark, tables_dir), out_dir or new_work_dir(spark, "dense_rating_core"), m)


def init_factors(spark: SparkSession, tables_dir: str, k: int = 8, seed: int = 1,
                 ids: str = "dense") -> DataFrame:
    """Seeded uniform starting vectors for every id up to the shape
    (``ids='dense'``) or for the rated ids only (``ids='observed'``)."""
    ratings = _ratings(spark, tables_dir)
    n_rows, n_cols = R.shape_of(ratings)
    if ids == "observed":
        return _init_factors(spark, n_rows, n_cols, k, seed,
                             observed=R.id_sides(R.valid_ratings(ratings)))
    if ids != "dense":
        raise ValueError(f"unknown ids {ids!r}; use 'dense' or 'observed'")
    return _init_factors(spark, n_rows, n_cols, k, seed)


def assign_blocks(spark: SparkSession, tables_dir: str, n_blocks: int = 4, seed: int = 1) -> DataFrame:
    """Block of every valid row id and column id for one stratum."""
    return S.assign_blocks(_ratings(spark, tables_dir), n_blocks, seed)


def select_stratum(spark: SparkSession, tables_dir: str, n_blocks: int = 4, seed: int = 1) -> DataFrame:
    """Ratings on the diagonal blocks of one stratum."""
    return S.select_stratum(_ratings(spark, tables_dir), n_blocks, seed)


def stratum_size(spark: SparkSession, tables_dir: str, n_blocks: int = 4, seed: int = 1) -> DataFrame:
    """Number of ratings in one stratum."""
    return S.stratum_size(_ratings(spark, tables_dir), n_blocks, seed)


# Reference SQL (DuckDB dialect) stating what each job returns, over views
# named after the tables.  Tests compare the jobs with these.
VALID_RATINGS_SQL = """
SELECT * FROM ratings
WHERE row_id >= 1 AND col_id >= 1 AND rating IS NOT NULL AND isfinite(rating)
"""

BUILD_CELLS_SQL = f"""
SELECT row_id, col_id, sum(rating) AS rating
FROM ({VALID_RATINGS_SQL}) GROUP BY row_id, col_id
"""

OBSERVED_CELLS_SQL = f"SELECT * FROM ({BUILD_CELLS_SQL}) WHERE rating <> 0"

MATRIX_SHAPE_SQL = f"""
SELECT max(row_id) AS n_rows, max(col_id) AS n_cols,
       count(DISTINCT row_id) AS n_rated_rows, count(DISTINCT col_id) AS n_rated_cols
FROM ({VALID_RATINGS_SQL})
"""

RATING_COUNTS_SQL = f"""
SELECT 'row' AS side, row_id AS id, count(*) AS n_ratings FROM ({VALID_RATINGS_SQL}) GROUP BY row_id
UNION ALL
SELECT 'col' AS side, col_id AS id, count(*) AS n_ratings FROM ({VALID_RATINGS_SQL}) GROUP BY col_id
"""

UNRATED_IDS_SQL = f"""
WITH v AS ({VALID_RATINGS_SQL})
SELECT 'row' AS side, i AS id FROM range(1, (SELECT max(row_id) FROM v) + 1) t(i)
WHERE i NOT IN (SELECT row_id FROM v)
UNION ALL
SELECT 'col' AS side, i AS id FROM range(1, (SELECT max(col_id) FROM v) + 1) t(i)
WHERE i NOT IN (SELECT col_id FROM v)
"""

RATINGS_PROFILE_SQL = f"""
WITH v AS ({VALID_RATINGS_SQL})
SELECT (SELECT count(*) FROM v) AS n_valid,
       (SELECT count(*) FROM ratings) - (SELECT count(*) FROM v) AS n_invalid,
       (SELECT count(*) FROM (SELECT DISTINCT row_id, col_id FROM v)) AS n_cells,
       (SELECT max(row_id) FROM v) AS n_rows,
       (SELECT max(col_id) FROM v) AS n_cols,
       (SELECT sum(rating) FROM v) AS rating_sum,
       (SELECT count(*) FROM v WHERE rating = 0) AS n_zero,
       (SELECT count(*) FROM v WHERE rating < 0) AS n_negative,
       (SELECT count(*) FROM v) - (SELECT count(*) FROM (SELECT DISTINCT * FROM v)) AS n_repeated
"""

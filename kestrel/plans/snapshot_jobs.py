"""Jobs over saved factor snapshots (table ``factor_snapshots``) and ratings."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from kestrel.operators import factors as FX
from kestrel.operators.ratings import build_cells
from kestrel.sources.tables import read_table


def _factors(spark, tables_dir, run_id, iteration) -> DataFrame:
    return FX.snapshot_factors(read_table(spark, tables_dir, "factor_snapshots"), run_id, iteration)


def _cells(spark, tables_dir) -> DataFrame:
    return build_cells(read_table(spark, tables_dir, "ratings"))


def latest_complete_snapshot(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Latest complete, usable iteration of every factorization run."""
    return FX.latest_complete_snapshot(read_table(spark, tables_dir, "factor_snapshots"))


def predict_cells(spark: SparkSession, tables_dir: str, run_id: int = 7101, iteration: int = 5) -> DataFrame:
    """Predictions and residuals of a snapshot on the non-zero cells."""
    return FX.predict_cells(_cells(spark, tables_dir), _factors(spark, tables_dir, run_id, iteration))


def reconstruct(spark: SparkSession, tables_dir: str, row_ids: tuple[int, ...] = (1, 2, 3, 4, 5),
                run_id: int = 7101, iteration: int = 5) -> DataFrame:
    """Completed matrix rows ``w.h`` for the chosen rows (default: the first five movie ids)."""
    return FX.reconstruct(spark, _factors(spark, tables_dir, run_id, iteration), list(row_ids))


def observed_sse(spark: SparkSession, tables_dir: str, run_id: int = 7101, iteration: int = 5) -> DataFrame:
    """Observed squared error of a snapshot."""
    return FX.observed_sse(_cells(spark, tables_dir), _factors(spark, tables_dir, run_id, iteration))


def regularized_loss(spark: SparkSession, tables_dir: str, reg: float = 0.02,
                     run_id: int = 7101, iteration: int = 5) -> DataFrame:
    """Constant-step SGD objective of a snapshot."""
    return FX.regularized_loss(_cells(spark, tables_dir),
                               _factors(spark, tables_dir, run_id, iteration), reg)


def ordered_factors(spark: SparkSession, tables_dir: str, side: str = "row",
                    run_id: int = 7101, iteration: int = 5) -> DataFrame:
    """One value per id and factor position, ordered."""
    return FX.ordered_factors(_factors(spark, tables_dir, run_id, iteration), side)


def snapshot_errors(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Observed squared error of every saved snapshot."""
    return FX.snapshot_errors(_cells(spark, tables_dir), read_table(spark, tables_dir, "factor_snapshots"))


def row_errors(spark: SparkSession, tables_dir: str, run_id: int = 7101, iteration: int = 5) -> DataFrame:
    """Observed squared error per row id and per column id."""
    return FX.row_errors(_cells(spark, tables_dir), _factors(spark, tables_dir, run_id, iteration))


# Reference SQL (DuckDB dialect) for the snapshot jobs, with the default
# snapshot (run 7101, iteration 5).  Tests compare the jobs with these.
_CELLS_SQL = """
SELECT row_id, col_id, sum(rating) AS rating FROM ratings
WHERE row_id >= 1 AND col_id >= 1 AND rating IS NOT NULL AND isfinite(rating)
GROUP BY row_id, col_id
"""

_USABLE_SQL = """
WITH s AS (SELECT DISTINCT ON (run_id, iteration, side, id) run_id, iteration, side, id, vec
           FROM factor_snapshots),
     h AS (SELECT run_id, iteration, len(vec) AS l, count(*) AS n FROM s GROUP BY ALL),
     m AS (SELECT run_id, iteration, arg_max(l, n * 1000000 - l) AS rank FROM h GROUP BY ALL)
SELECT s.* FROM s JOIN m USING (run_id, iteration)
WHERE len(s.vec) = m.rank
  AND list_bool_and(list_transform(s.vec, lambda x: coalesce(isfinite(x), false)))
"""

SAVED_VECTORS_SQL = f"SELECT side, id, vec FROM ({_USABLE_SQL}) WHERE run_id = 7101 AND iteration = 5"

PREDICT_CELLS_SQL = f"""
WITH c AS ({_CELLS_SQL}), f AS ({SAVED_VECTORS_SQL})
SELECT c.row_id, c.col_id, c.rating, list_dot_product(w.vec, h.vec) AS prediction,
       c.rating - list_dot_product(w.vec, h.vec) AS residual
FROM c JOIN f w ON w.side = 'row' AND w.id = c.row_id
       JOIN f h ON h.side = 'col' AND h.id = c.col_id
WHERE c.rating <> 0
"""

OBSERVED_SSE_SQL = f"""
WITH c AS ({_CELLS_SQL}), f AS ({SAVED_VECTORS_SQL}),
     j AS (SELECT c.rating, w.vec AS w, h.vec AS h FROM c
           LEFT JOIN f w ON w.side = 'row' AND w.id = c.row_id
           LEFT JOIN f h ON h.side = 'col' AND h.id = c.col_id WHERE c.rating <> 0)
SELECT coalesce(sum(CASE WHEN w IS NOT NULL AND h IS NOT NULL
                         THEN pow(rating - list_dot_product(w, h), 2) END), 0) AS sse,
       count(*) FILTER (WHERE w IS NOT NULL AND h IS NOT NULL) AS n_cells,
       count(*) FILTER (WHERE w IS NULL OR h IS NULL) AS n_missing
FROM j
"""

REGULARIZED_LOSS_SQL = f"""
WITH c AS ({_CELLS_SQL}), f AS ({SAVED_VECTORS_SQL})
SELECT coalesce(sum(pow(c.rating - list_dot_product(w.vec, h.vec), 2)
           + 0.01 * (list_dot_product(w.vec, w.vec) + list_dot_product(h.vec, h.vec))), 0) AS loss,
       count(*) AS n_cells
FROM c JOIN f w ON w.side = 'row' AND w.id = c.row_id
       JOIN f h ON h.side = 'col' AND h.id = c.col_id
WHERE c.rating > 0
"""

ORDERED_FACTORS_SQL = f"""
SELECT id, (i - 1)::INTEGER AS factor, vec[i] AS value
FROM ({SAVED_VECTORS_SQL}), range(1, 65) t(i)
WHERE side = 'row' AND id >= 1 AND i <= len(vec)
ORDER BY id, factor
"""

RECONSTRUCT_SQL = f"""
WITH f AS ({SAVED_VECTORS_SQL})
SELECT w.id AS row_id, h.id AS col_id, list_dot_product(w.vec, h.vec) AS prediction
FROM f w JOIN f h ON w.side = 'row' AND h.side = 'col' AND w.id BETWEEN 1 AND 5
"""

ROW_ERRORS_SQL = f"""
WITH p AS ({PREDICT_CELLS_SQL})
SELECT 'row' AS side, row_id AS id, sum(residual * residual) AS sse, count(*) AS n_cells
FROM p GROUP BY row_id
UNION ALL
SELECT 'col' AS side, col_id AS id, sum(residual * residual) AS sse, count(*) AS n_cells
FROM p GROUP BY col_id
"""

SNAPSHOT_ERRORS_SQL = f"""
WITH c AS (SELECT * FROM ({_CELLS_SQL}) WHERE rating <> 0), u AS ({_USABLE_SQL}),
     runs AS (SELECT DISTINCT run_id, iteration FROM factor_snapshots),
     m AS (SELECT w.run_id, w.iteration, sum(pow(c.rating - list_dot_product(w.vec, h.vec), 2)) AS sse,
                  count(*) AS n_cells
           FROM c JOIN u w ON w.side = 'row' AND w.id = c.row_id
                  JOIN u h ON h.side = 'col' AND h.id = c.col_id
                          AND h.run_id = w.run_id AND h.iteration = w.iteration
           GROUP BY ALL)
SELECT runs.run_id, runs.iteration, coalesce(m.sse, 0) AS sse, coalesce(m.n_cells, 0) AS n_cells,
       (SELECT count(*) FROM c) - coalesce(m.n_cells, 0) AS n_missing
FROM runs LEFT JOIN m USING (run_id, iteration)
"""

LATEST_COMPLETE_SNAPSHOT_SQL = """
WITH s AS (SELECT DISTINCT ON (run_id, iteration, side, id) run_id, iteration, side, id, vec
           FROM factor_snapshots),
     first AS (SELECT run_id, min(iteration) AS it FROM s GROUP BY run_id),
     ref AS (SELECT s.* FROM s JOIN first f ON s.run_id = f.run_id AND s.iteration = f.it),
     h AS (SELECT run_id, len(vec) AS l, count(*) AS n FROM ref GROUP BY ALL),
     rk AS (SELECT run_id, arg_max(l, n * 1000000 - l) AS rank FROM h GROUP BY run_id),
     nref AS (SELECT run_id, count(*) AS n_ref FROM ref GROUP BY run_id),
     per AS (
       SELECT s.run_id, s.iteration, count(*) AS n_ids,
              count(r.id) AS n_match,
              count(*) FILTER (WHERE len(s.vec) = rk.rank
                  AND list_bool_and(list_transform(s.vec, lambda x: coalesce(isfinite(x), false)))) AS n_good,
              count(*) FILTER (WHERE s.side = 'row') AS n_row_ids,
              count(*) FILTER (WHERE s.side = 'col') AS n_col_ids, any_value(rk.rank) AS rank
       FROM s LEFT JOIN ref r ON r.run_id = s.run_id AND r.side = s.side AND r.id = s.id
              JOIN rk ON rk.run_id = s.run_id
       GROUP BY s.run_id, s.iteration),
     ok AS (SELECT per.* FROM per JOIN nref USING (run_id)
            WHERE n_ids = n_ref AND n_match = n_ref AND n_good = n_ids)
SELECT run_id, max(iteration)::INTEGER AS iteration,
       arg_max(n_row_ids, iteration) AS n_row_ids, arg_max(n_col_ids, iteration) AS n_col_ids,
       any_value(rank)::INTEGER AS rank
FROM ok GROUP BY run_id
"""


def snapshot_vector_norms(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Per snapshot and side: vector counts, bad vectors and norm statistics."""
    return FX.snapshot_vector_norms(read_table(spark, tables_dir, "factor_snapshots"))


SNAPSHOT_VECTOR_NORMS_SQL = """
WITH s AS (SELECT DISTINCT ON (run_id, iteration, side, id) run_id, iteration, side, id, vec
           FROM factor_snapshots),
     h AS (SELECT run_id, iteration, len(vec) AS l, count(*) AS n FROM s GROUP BY ALL),
     m AS (SELECT run_id, iteration, arg_max(l, n * 1000000 - l) AS rank FROM h GROUP BY ALL),
     f AS (SELECT s.*, m.rank,
                  list_bool_and(list_transform(s.vec, lambda x: coalesce(isfinite(x), false))) AS fin
           FROM s JOIN m USING (run_id, iteration))
SELECT run_id, iteration, side, count(*) AS n_vectors,
       count(*) FILTER (WHERE len(vec) = rank) AS n_rank_ok,
       count(*) FILTER (WHERE NOT fin) AS n_non_finite,
       avg(sqrt(list_dot_product(vec, vec))) FILTER (WHERE len(vec) = rank AND fin) AS mean_norm,
       max(sqrt(list_dot_product(vec, vec))) FILTER (WHERE len(vec) = rank AND fin) AS max_norm
FROM f GROUP BY ALL
"""

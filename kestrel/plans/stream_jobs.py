"""Streaming jobs run to completion over the files currently landed.

Each job starts its query with an ``availableNow`` trigger on the files of a
table, one or many, waits for it, and returns the table the query maintains.
``max_files_per_trigger`` limits how many files make up one batch.  Output and
checkpoints go under ``out_dir``; restarting with the same ``out_dir``
resumes from the checkpoint without repeating work.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from kestrel.config import new_work_dir
from kestrel.operators import factors as FX
from kestrel.operators.svm_models import load_model
from kestrel.sources.tables import landing_path, read_table
from kestrel.streaming import aggregates, dsgd_updates, ingest, scoring


def _run(query) -> None:
    query.awaitTermination()


def stream_ingest_ratings(spark: SparkSession, tables_dir: str, out_dir: str | None = None,
                        max_files_per_trigger: int | None = None) -> DataFrame:
    """Ingest the landed rating-line files exactly once; returns the ratings table."""
    out_dir = out_dir or new_work_dir(spark, "stream_ingest_ratings")
    _run(ingest.ingest_rating_files(spark, landing_path(tables_dir, "rating_lines"), out_dir, f"{out_dir}/_checkpoint",
                                    max_files_per_trigger=max_files_per_trigger))
    return ingest.read_ingested(spark, out_dir, "ratings")


def stream_ingest_points(spark: SparkSession, tables_dir: str, out_dir: str | None = None,
                        max_files_per_trigger: int | None = None) -> DataFrame:
    """Ingest the landed point-line files exactly once; returns the points table."""
    out_dir = out_dir or new_work_dir(spark, "stream_ingest_points")
    _run(ingest.ingest_point_files(spark, landing_path(tables_dir, "point_lines"), out_dir, f"{out_dir}/_checkpoint",
                                    max_files_per_trigger=max_files_per_trigger))
    return ingest.read_ingested(spark, out_dir, "points")


def stream_cells_upsert(spark: SparkSession, tables_dir: str, out_dir: str | None = None,
                        max_files_per_trigger: int | None = None) -> DataFrame:
    """Summed cells kept current as rating batches arrive."""
    out_dir = out_dir or new_work_dir(spark, "stream_cells_upsert")
    src = aggregates.rating_stream(spark, landing_path(tables_dir, "ratings"), max_files_per_trigger=max_files_per_trigger)
    _run(aggregates.maintain_cells(src, out_dir, f"{out_dir}/_checkpoint"))
    cells = aggregates.compact(spark, out_dir, ["row_id", "col_id"], f"{out_dir}/cells")
    return cells.select("row_id", "col_id", "rating", "n_ratings")


def stream_rating_counts(spark: SparkSession, tables_dir: str, out_dir: str | None = None,
                        max_files_per_trigger: int | None = None) -> DataFrame:
    """Ratings per row and per column kept current as batches arrive."""
    out_dir = out_dir or new_work_dir(spark, "stream_rating_counts")
    src = aggregates.rating_stream(spark, landing_path(tables_dir, "ratings"), max_files_per_trigger=max_files_per_trigger)
    _run(aggregates.maintain_counts(src, out_dir, f"{out_dir}/_checkpoint"))
    counts = aggregates.compact(spark, out_dir, ["side", "id"], f"{out_dir}/counts")
    return counts.select("side", "id", "n_ratings")


def stream_score_points(spark: SparkSession, tables_dir: str, model_id: int = 310000001,
                        out_dir: str | None = None,
                        max_files_per_trigger: int | None = None) -> DataFrame:
    """Scores appended once per distinct valid point as points arrive."""
    out_dir = out_dir or new_work_dir(spark, "stream_score_points")
    model = load_model(read_table(spark, tables_dir, "svm_models"), model_id, 17)
    src = scoring.point_stream(spark, landing_path(tables_dir, "points"), max_files_per_trigger=max_files_per_trigger)
    _run(scoring.score_stream(src, model["weights"], f"{out_dir}/scores", f"{out_dir}/_checkpoint"))
    return spark.read.parquet(f"{out_dir}/scores")


def stream_dsgd_updates(spark: SparkSession, tables_dir: str, run_id: int = 7101,
                        iteration: int = 5, n_blocks: int = 4, decay: float = 0.6,
                        lam: float = 0.1, out_dir: str | None = None,
                        max_files_per_trigger: int | None = None) -> DataFrame:
    """Saved factors refined by one DSGD cycle per arriving rating batch."""
    out_dir = out_dir or new_work_dir(spark, "stream_dsgd_updates")
    start = FX.snapshot_factors(read_table(spark, tables_dir, "factor_snapshots"), run_id, iteration)
    rank = len(start.first()["vec"])
    src = aggregates.rating_stream(spark, landing_path(tables_dir, "ratings"), max_files_per_trigger=max_files_per_trigger)
    _run(dsgd_updates.refine_stream(spark, src, start, out_dir, f"{out_dir}/_checkpoint", rank,
                                    n_blocks, decay, lam))
    return dsgd_updates.latest_factors(spark, out_dir)

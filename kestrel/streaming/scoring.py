"""Scoring points with a saved SVM model as they arrive.

Valid points are de-duplicated on ``point_id`` in the state store, scored
with the model's weights as literals, and appended with the file sink,
whose commit log makes the output exactly once per point across restarts.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.streaming import StreamingQuery

from kestrel.operators.points import valid_points
from kestrel.operators.svm_models import score_points

POINTS_SCHEMA = "point_id bigint, features array<double>, label double"


def point_stream(spark: SparkSession, source_dir: str, pattern: str | None = None,
                 max_files_per_trigger: int | None = None) -> DataFrame:
    reader = spark.readStream.schema(POINTS_SCHEMA)
    if pattern:
        reader = reader.option("pathGlobFilter", pattern)
    if max_files_per_trigger:
        reader = reader.option("maxFilesPerTrigger", int(max_files_per_trigger))
    return reader.parquet(source_dir)


def score_stream(points: DataFrame, weights: list[float], out_dir: str, checkpoint_dir: str,
                 available_now: bool = True) -> StreamingQuery:
    """Append ``(point_id, label, score, predicted)`` once per distinct valid point."""
    scored = score_points(valid_points(points, len(weights) - 1), weights)
    w = (scored.writeStream.format("parquet").outputMode("append")
         .option("checkpointLocation", checkpoint_dir).option("path", out_dir))
    w = w.trigger(availableNow=True) if available_now else w.trigger(processingTime="10 seconds")
    return w.start()

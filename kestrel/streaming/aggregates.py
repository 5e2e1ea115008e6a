"""Incrementally maintained cell sums and rating counts.

The running aggregates live in Spark's state store (checkpointed with the
query, exactly once).  Each micro-batch emits only the keys it changed
(``update`` mode); they are written as a delta partition named by the batch
id with ``overwrite``, so a replayed batch replaces its own delta.  The
current table is the newest delta row of every key; ``compact`` folds the
deltas into one table when readers want it materialized.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from kestrel.operators.ratings import id_sides, valid_ratings

RATINGS_SCHEMA = ("row_id bigint, col_id bigint, rating double, rated_at timestamp, "
                  "batch_id bigint")


def rating_stream(spark: SparkSession, source_dir: str, pattern: str | None = None,
                  max_files_per_trigger: int | None = None) -> DataFrame:
    """A stream of typed ratings from Parquet files landing in ``source_dir``.

    Files are taken oldest first, which is delivery (batch) order.
    """
    reader = spark.readStream.schema(RATINGS_SCHEMA)
    if pattern:
        reader = reader.option("pathGlobFilter", pattern)
    if max_files_per_trigger:
        reader = reader.option("maxFilesPerTrigger", int(max_files_per_trigger))
    return reader.parquet(source_dir)


def _delta_sink(agg: DataFrame, out_dir: str, checkpoint_dir: str,
                available_now: bool) -> StreamingQuery:
    def handle(batch: DataFrame, batch_id: int) -> None:
        batch.write.mode("overwrite").parquet(f"{out_dir}/delta/epoch={batch_id}")

    w = (agg.writeStream.outputMode("update").foreachBatch(handle)
         .option("checkpointLocation", checkpoint_dir))
    w = w.trigger(availableNow=True) if available_now else w.trigger(processingTime="10 seconds")
    return w.start()


def maintain_cells(ratings: DataFrame, out_dir: str, checkpoint_dir: str,
                   available_now: bool = True) -> StreamingQuery:
    """Running ``(row_id, col_id, rating = sum, n_ratings)`` over valid ratings."""
    agg = valid_ratings(ratings).groupBy("row_id", "col_id").agg(
        F.sum("rating").alias("rating"), F.count(F.lit(1)).alias("n_ratings"))
    return _delta_sink(agg, out_dir, checkpoint_dir, available_now)


def maintain_counts(ratings: DataFrame, out_dir: str, checkpoint_dir: str,
                    available_now: bool = True) -> StreamingQuery:
    """Running ``(side, id, n_ratings)`` over valid ratings."""
    agg = id_sides(valid_ratings(ratings)).groupBy("side", "id").agg(
        F.count(F.lit(1)).alias("n_ratings"))
    return _delta_sink(agg, out_dir, checkpoint_dir, available_now)


def current(spark: SparkSession, out_dir: str, keys: list[str]) -> DataFrame:
    """The newest value of every key across the delta partitions."""
    d = spark.read.parquet(f"{out_dir}/delta")
    w = Window.partitionBy(*keys).orderBy(F.desc("epoch"))
    return d.withColumn("_r", F.row_number().over(w)).where("_r = 1").drop("_r", "epoch")


def compact(spark: SparkSession, out_dir: str, keys: list[str], path: str) -> DataFrame:
    """Materialize the current table at ``path`` (replacing it) and read it back."""
    current(spark, out_dir, keys).write.mode("overwrite").parquet(path)
    return spark.read.parquet(path)

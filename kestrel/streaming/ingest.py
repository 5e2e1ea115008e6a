"""Exactly-once ingestion of delivered line files.

The source is a landing folder of delivered text files, or of Parquet files
of lines ``(file_name, line_no, line)``.  Spark's file source records in its offset
log which files make up each micro-batch before the batch runs, so after a
stop or crash a batch is re-run with exactly the same files.  Each batch
writes its parsed rows and its rejects into partitions named by the batch
id with ``overwrite``, so a re-run replaces its own output: no line is lost
or written twice.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.streaming import StreamingQuery

from kestrel.sources.lines import parse_point_lines, parse_rating_lines, text_line_stream

LINE_SCHEMA = "file_name string, line_no bigint, line string"


def line_stream(spark: SparkSession, source_dir: str, pattern: str | None = None,
                max_files_per_trigger: int | None = None) -> DataFrame:
    """A stream of line records from Parquet files landing in ``source_dir``."""
    reader = spark.readStream.schema(LINE_SCHEMA)
    if pattern:
        reader = reader.option("pathGlobFilter", pattern)
    if max_files_per_trigger:
        reader = reader.option("maxFilesPerTrigger", int(max_files_per_trigger))
    return reader.parquet(source_dir)


def _write_batch(df: DataFrame, path: str, batch_id: int) -> None:
    df.write.mode("overwrite").parquet(f"{path}/batch_id={batch_id}")


def _start(lines: DataFrame, parse, out_dir: str, checkpoint_dir: str, table: str,
           available_now: bool) -> StreamingQuery:
    def handle(batch: DataFrame, batch_id: int) -> None:
        good, bad = parse(batch)
        _write_batch(good, f"{out_dir}/{table}", batch_id)
        _write_batch(bad, f"{out_dir}/rejected", batch_id)

    w = lines.writeStream.foreachBatch(handle).option("checkpointLocation", checkpoint_dir)
    w = w.trigger(availableNow=True) if available_now else w.trigger(processingTime="10 seconds")
    return w.start()


def _source(spark, source_dir, pattern, max_files_per_trigger, source_format):
    if source_format == "parquet":
        return line_stream(spark, source_dir, pattern, max_files_per_trigger)
    if source_format == "text":
        return text_line_stream(spark, source_dir, pattern, max_files_per_trigger)
    raise ValueError(f"unknown source format {source_format!r}")


def ingest_rating_files(spark: SparkSession, source_dir: str, out_dir: str, checkpoint_dir: str,
                        pattern: str | None = None, max_files_per_trigger: int | None = None,
                        available_now: bool = True, source_format: str = "parquet") -> StreamingQuery:
    """Append parsed ratings to ``out_dir/ratings`` and rejects to ``out_dir/rejected``.

    ``source_format='text'`` reads the delivered CSV files themselves;
    ``'parquet'`` reads landed tables of lines.
    """
    lines = _source(spark, source_dir, pattern, max_files_per_trigger, source_format)
    return _start(lines, parse_rating_lines, out_dir, checkpoint_dir, "ratings", available_now)


def ingest_point_files(spark: SparkSession, source_dir: str, out_dir: str, checkpoint_dir: str,
                       pattern: str | None = None, max_files_per_trigger: int | None = None,
                       available_now: bool = True, source_format: str = "parquet") -> StreamingQuery:
    """Append typed points to ``out_dir/points`` and rejects to ``out_dir/rejected``."""
    lines = _source(spark, source_dir, pattern, max_files_per_trigger, source_format)
    return _start(lines, parse_point_lines, out_dir, checkpoint_dir, "points", available_now)


def read_ingested(spark: SparkSession, out_dir: str, table: str) -> DataFrame:
    """The ingested table without its batch partition column."""
    return spark.read.parquet(f"{out_dir}/{table}").drop("batch_id")

"""Loading named Parquet tables from a folder."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession


def read_table(spark: SparkSession, tables_dir: str, name: str) -> DataFrame:
    """``<tables_dir>/<name>.parquet`` as a DataFrame (columns pruned lazily)."""
    return spark.read.parquet(f"{tables_dir.rstrip('/')}/{name}.parquet")


def landing_path(tables_dir: str, name: str) -> str:
    """The table's own path as a pattern, for streams that watch it.

    A file stream takes a plain path for a folder; as a pattern it matches a
    table of one file as well as a folder of part files.
    """
    return f"{tables_dir.rstrip('/')}/[{name[0]}]{name[1:]}.parquet"

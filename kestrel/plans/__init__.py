"""Jobs: each reads named tables from a folder and runs one operator or trainer.

Every job takes ``(spark, tables_dir, ...)`` and returns a DataFrame; jobs
that also write tables put them under ``out_dir`` (default: a fresh folder
under ``spark.checkpoint.dir``).
"""

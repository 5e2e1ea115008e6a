"""Connected components of a link table, without leaving the cluster."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F


def connected_components(spark: SparkSession, links: DataFrame, work: str) -> DataFrame:
    """``node, component`` for every node of ``links`` (``a, b``); a component is named by its smallest node.

    Each round gives every node the smallest name among its neighbours, then
    follows that name to the name its bearer has by now, so chains shorten
    quickly.  Every round is written under ``work`` and read back.
    """
    both = links.select("a", "b").union(links.select("b", "a")).distinct()
    both.write.parquet(f"{work}/links")
    both = spark.read.parquet(f"{work}/links")
    both.groupBy(F.col("a").alias("node")).agg(F.least(F.min("b"), F.col("node")).alias("component")).write.parquet(f"{work}/0")
    number = 0
    while True:
        names = spark.read.parquet(f"{work}/{number}")
        offered = (both.join(names.withColumnRenamed("node", "b"), "b")
                   .groupBy(F.col("a").alias("node")).agg(F.min("component").alias("offer")))
        nearer = names.join(offered, "node").select("node", F.col("component").alias("before"), F.least("component", "offer").alias("name"))
        bearer = names.select(F.col("node").alias("name"), F.col("component").alias("further"))
        (nearer.join(bearer, "name", "left")
         .select("node", F.least("name", F.coalesce("further", "name")).alias("component"), "before")
         .write.parquet(f"{work}/{number + 1}"))
        number += 1
        after = spark.read.parquet(f"{work}/{number}")
        if after.filter("component != before").isEmpty():
            return after.select("node", "component")

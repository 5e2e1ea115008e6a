"""Removing repeated runs of lines with a suffix array over line ids.

Every document is a sequence of line ids.  Distributed prefix doubling ranks all
suffixes by their first 1, 2, 4, ... lines: each round sorts the distinct pairs
of the last round's ranks.  The sorted ranks are the suffix array, cut off at the
depth that the shortest run of interest needs.  Suffixes that agree on so many
lines stand together in it, as one longest-common-prefix interval; the earliest
of an interval is the original, and the others start later copies.  Overlapping
copies join up to the maximal repeated runs, which are deleted.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import Window as W
from pyspark.sql import functions as F

from kestrel.config import new_work_dir
from kestrel.sources.tables import read_table

#: A repeated run is deleted if it has at least so many words.
MIN_RUN_WORDS = 50


def _document_key() -> Column:
    """Tells documents apart even if ids are null or repeated; equal rows count as one document."""
    return F.xxhash64("doc_id", "text")


def repeated_lines(spark: SparkSession, documents: DataFrame, work: str) -> DataFrame:
    """Every non-blank line whose text occurs more than once.

    ``key, doc_id`` name the document, ``line_no`` counts all its lines and
    ``place`` its non-blank ones, ``run`` is shared by neighbouring repeated
    lines, ``line`` is the line's id and ``words`` its length.
    """
    parsed = F.transform(F.split("text", "\n"), lambda line, i: F.struct(
        i.alias("line_no"), F.xxhash64(line).alias("line"), F.regexp_count(line, F.lit(r"[^\x20\x09-\x0D]+")).alias("words")))
    (documents.filter(F.col("text").isNotNull())
     .select(_document_key().alias("key"), "doc_id",
             F.posexplode(F.filter(parsed, lambda x: x["words"] > 0)).alias("place", "x"))
     .select("key", "doc_id", "place", "x.*")
     .write.parquet(f"{work}/lines"))
    lines = spark.read.parquet(f"{work}/lines")
    # Kept as a table, so that the join can split up a very frequent line.
    lines.groupBy("line").count().filter("count > 1").select("line").write.parquet(f"{work}/repeated-ids")
    repeated = spark.read.parquet(f"{work}/repeated-ids")
    in_document = W.partitionBy("key").orderBy("place")
    (lines.join(repeated, "line").repartition("key").dropDuplicates(["key", "place"])
     .withColumn("run", F.col("place") - F.row_number().over(in_document))
     .write.parquet(f"{work}/repeated"))
    return spark.read.parquet(f"{work}/repeated")


def _windows(lines: DataFrame, min_words: int) -> DataFrame:
    """For every line, the shortest stretch of at least ``min_words`` that starts with it, and the one that ends with it.

    Any repeated run of so many words is the union of such stretches.
    """
    in_run = W.partitionBy("key", "run")
    upto = F.sum("words").over(in_run.orderBy("place"))
    ahead = in_run.orderBy("before").rangeBetween(1, min_words - 1)
    behind = in_run.orderBy("upto").rangeBetween(1 - min_words, -1)
    sized = (lines.withColumn("upto", upto).withColumn("before", F.col("upto") - F.col("words"))
             .withColumn("n_ahead", F.count("words").over(ahead)).withColumn("w_ahead", F.sum("words").over(ahead))
             .withColumn("n_behind", F.count("words").over(behind)).withColumn("w_behind", F.sum("words").over(behind)))
    long_enough = lambda more: F.col("words") + F.coalesce(more, F.lit(0)) >= min_words
    stretch = lambda start, n, ok: F.when(ok, F.struct(start.cast("int").alias("start"), (n + 1).cast("int").alias("length")))
    both = F.array(stretch(F.col("place"), F.col("n_ahead"), long_enough("w_ahead")),
                   stretch(F.col("place") - F.col("n_behind"), F.col("n_behind"), long_enough("w_behind")))
    return (sized.select("key", "doc_id", "run", F.explode(F.array_distinct(F.array_compact(both))).alias("w"))
            .select("key", "doc_id", "run", "w.*").distinct())


def suffix_ranks(spark: SparkSession, lines: DataFrame, depth: int, work: str) -> list[DataFrame]:
    """Ranks of all suffixes by their first 1, 2, 4, ... lines, up to at most ``depth`` lines.

    Equal ranks mean equal lines, and ranks follow one lexicographic order, in
    which lines compare by id.  A suffix that ends sooner stands first.
    """
    ranks = [lines.select("key", "run", "place", F.col("line").alias("rank"))]
    span = 1
    while 2 * span <= depth:
        in_run = W.partitionBy("key", "run").orderBy("place")
        paired = ranks[-1].withColumn("after", F.coalesce(F.lead("rank", span).over(in_run), F.lit(-(1 << 63)).cast("long")))
        # Partitions of a sorted table are in order, so these numbers are too.
        (paired.select("rank", "after").distinct().sort("rank", "after")
         .withColumn("next", F.monotonically_increasing_id()).write.parquet(f"{work}/order-{span}"))
        (paired.join(spark.read.parquet(f"{work}/order-{span}"), ["rank", "after"])
         .select("key", "run", "place", F.col("next").alias("rank")).write.parquet(f"{work}/ranks-{span}"))
        ranks.append(spark.read.parquet(f"{work}/ranks-{span}"))
        span *= 2
    return ranks


def later_copies(spark: SparkSession, documents: DataFrame, min_words: int = MIN_RUN_WORDS) -> DataFrame:
    """The maximal runs of lines to delete: ``key, first_line, last_line`` by line number, never overlapping."""
    work = new_work_dir(spark, "line-dedup")
    lines = repeated_lines(spark, documents, work)
    _windows(lines, min_words).write.parquet(f"{work}/windows")
    windows = spark.read.parquet(f"{work}/windows")
    depth = windows.agg(F.max("length")).first()[0] or 1
    # A stretch of n lines is fixed by two ranks of the largest power of two up to n.
    keyed = None
    for level, ranks in enumerate(suffix_ranks(spark, lines, depth, work)):
        span = 1 << level
        here = windows.filter(F.col("length").between(span, 2 * span - 1))
        at = lambda name: ranks.select("key", F.col("place").alias(name), F.col("rank").alias(f"{name}_rank"))
        found = (here.withColumn("second", F.col("start") + F.col("length") - span)
                 .join(at("start"), ["key", "start"]).join(at("second"), ["key", "second"])
                 .select("key", "doc_id", "start", "length", "start_rank", "second_rank"))
        keyed = found if keyed is None else keyed.unionByName(found)
    keyed.write.parquet(f"{work}/intervals")
    member = F.struct(F.col("doc_id").isNull().alias("last"), "doc_id", "key", "start")
    interval = ["length", "start_rank", "second_rank"]
    members = spark.read.parquet(f"{work}/intervals").withColumn("member", member)
    originals = members.groupBy(*interval).agg(F.min("member").alias("original"), F.count("*").alias("n")).filter("n > 1")
    copies = (members.join(originals, interval).filter("member != original")
              .select("key", "start", (F.col("start") + F.col("length") - 1).alias("end")))
    # Overlapping or touching copies become one run.
    order = W.partitionBy("key").orderBy("start", "end")
    reached = F.max("end").over(order.rowsBetween(W.unboundedPreceding, -1))
    merged = (copies.withColumn("new", (F.col("start") > F.coalesce(reached, F.lit(-2)) + 1).cast("int"))
              .withColumn("group", F.sum("new").over(order))
              .groupBy("key", "group").agg(F.min("start").alias("start"), F.max("end").alias("end")))
    number = lines.select("key", "place", "line_no")
    return (merged.join(number.select("key", F.col("place").alias("start"), F.col("line_no").alias("first_line")), ["key", "start"])
            .join(number.select("key", F.col("place").alias("end"), F.col("line_no").alias("last_line")), ["key", "end"])
            .select("key", "first_line", "last_line"))


def remove_repeated_lines(spark: SparkSession, documents: DataFrame, min_words: int = MIN_RUN_WORDS) -> DataFrame:
    """The documents without later copies of repeated runs of lines.

    All columns stay; ``text`` loses the deleted lines, and ``lines_removed``
    is added (an existing column of that name is replaced).  The original of a
    run is the one in the smallest ``doc_id`` (null last), and there the first.
    The first occurrence of every line stays, and blank lines next to a deleted
    run stay too.

    Null texts stay null.  Texts below ``min_words`` lose nothing.  Rows equal
    in id and text count as one document delivered again: each keeps what the
    first keeps.  An empty table gives an empty one.
    """
    runs = later_copies(spark, documents, min_words).groupBy(F.col("key").alias("_key")).agg(
        F.collect_list(F.struct("first_line", "last_line")).alias("_runs"))
    inside = lambda i: F.exists("_runs", lambda r: i.between(r["first_line"], r["last_line"]))
    kept = F.filter(F.split("text", "\n"), lambda line, i: ~inside(i))
    removed = F.aggregate("_runs", F.lit(0).cast("long"), lambda n, r: n + r["last_line"] - r["first_line"] + 1)
    columns = [c for c in documents.columns if c != "lines_removed"]
    return (documents.withColumn("_document", _document_key())
            .join(runs, F.col("_document") == F.col("_key"), "left")
            .withColumn("lines_removed", F.coalesce(removed, F.lit(0).cast("long")))
            .withColumn("text", F.when(F.col("_runs").isNull(), F.col("text")).otherwise(F.array_join(kept, "\n")))
            .select(*columns, "lines_removed"))


def dedup_lines(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Every document of the ``documents`` table without repeated line runs."""
    return remove_repeated_lines(spark, read_table(spark, tables_dir, "documents")).select("doc_id", "text", "lines_removed")

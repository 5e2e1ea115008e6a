"""Mixing sources to target weights with nested hash thresholds.

Every document has a fixed pseudo-random 48-bit position.  A source that should
give a fraction of its words takes all documents below a threshold on that
position.  The threshold comes from histograms: words are summed by source and
hash bucket, the bucket in which the budget runs out is found, and only that
bucket is split further.  No sort of the documents is needed, and a larger
budget always keeps what a smaller one took.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import Window as W
from pyspark.sql import functions as F

from kestrel.config import new_work_dir
from kestrel.sources.tables import read_table

#: Weights given to the sources in the order of their names, again and again.
PATTERN_WEIGHTS = (5.0, 2.0, 1.0)
#: A source gives at most so many times its own size.
MAX_REPEATS = 3
LEVEL_BITS = 12
LEVELS = 4


def word_count(text: Column) -> Column:
    """Number of runs of characters other than ASCII blanks; 0 for null."""
    return F.coalesce(F.regexp_count(text, F.lit(r"[^\x20\x09-\x0D]+")), F.lit(0)).cast("long")


def source_targets(sizes: DataFrame, share: float = 1.0, max_repeats: float = MAX_REPEATS,
                   weights: tuple[float, ...] = PATTERN_WEIGHTS) -> DataFrame:
    """Target words of each source: ``(source, source_size)`` in, ``target`` added.

    ``share`` of all words is dealt out by weight.  A source stops at
    ``max_repeats`` times its size, and what it cannot give goes to the others
    by weight.  With sources ordered by size per weight, the full ones form a
    prefix, so one running sum over the sources (one row each) settles it.
    """
    by_name = W.orderBy(F.col("source").isNull(), F.col("source").cast("binary"))
    weight = F.element_at(F.array(*map(F.lit, weights)),
                          (F.pmod(F.row_number().over(by_name) - 1, F.lit(len(weights))) + 1).cast("int"))
    cap = F.col("source_size") * F.lit(float(max_repeats))
    order = W.orderBy(F.col("cap") / F.col("weight"), F.col("source").isNull(), F.col("source").cast("binary"))
    before = order.rowsBetween(W.unboundedPreceding, -1)
    ahead = order.rowsBetween(W.currentRow, W.unboundedFollowing)
    left = F.lit(float(share)) * F.sum("source_size").over(W.partitionBy()) - F.coalesce(F.sum("cap").over(before), F.lit(0.0))
    # The level at which water stands if this source and all larger ones are not full.
    level = left / F.sum("weight").over(ahead)
    ranked = (sizes.withColumn("weight", weight).withColumn("cap", cap)
              .withColumn("level", level)
              .withColumn("open", F.col("cap") / F.col("weight") > F.col("level")))
    common = F.min(F.when(F.col("open"), F.struct(F.col("cap") / F.col("weight"), "level"))).over(W.partitionBy())["level"]
    return ranked.select("source", "source_size",
                         F.when(F.col("open"), F.least("cap", F.col("weight") * common)).otherwise(F.col("cap")).alias("target"))


def _bucket(level: int) -> Column:
    """The position's bits of one level, from the highest."""
    return F.shiftright("position", LEVEL_BITS * (LEVELS - 1 - level)).bitwiseAND((1 << LEVEL_BITS) - 1)


def _position(seed: int) -> Column:
    """The document's fixed place among all hash positions, from its id and text."""
    return F.shiftrightunsigned(F.xxhash64(F.lit(seed), "doc_id", F.xxhash64("text")), 64 - LEVEL_BITS * LEVELS)


def _copies(max_repeats: float) -> Column:
    """How often a document at ``position`` is taken, by its source's threshold."""
    extra = (F.col("position") < F.col("threshold")) & (F.col("whole") < max_repeats)
    return F.col("whole") + extra.cast("long")


def source_thresholds(spark: SparkSession, sized: DataFrame, share: float, max_repeats: float,
                      weights: tuple[float, ...]) -> DataFrame:
    """Per source: ``source_size, target, whole, threshold``, kept as a table of one row each.

    ``sized`` has ``source, size, position`` for every document.
    """
    work = new_work_dir(spark, "mixing-thresholds")
    sizes = sized.groupBy("source").agg(F.sum("size").alias("source_size"))
    whole = F.when(F.col("source_size") > 0, F.floor(F.col("target") / F.col("source_size"))).otherwise(0)
    (source_targets(sizes, share, max_repeats, weights)
     .withColumn("whole", whole.cast("long"))
     .withColumn("budget", F.col("target") - F.col("whole") * F.col("source_size"))
     .withColumn("threshold", F.lit(0).cast("long"))
     .coalesce(1).write.parquet(f"{work}/0"))
    same_source = F.col("source").eqNullSafe(F.col("s"))
    for level in range(LEVELS):
        budgets = spark.read.parquet(f"{work}/{level}")
        settled = LEVEL_BITS * (LEVELS - level)
        inside = F.shiftright("position", settled) == F.shiftright("threshold", settled)
        histogram = (sized.join(budgets.select(F.col("source").alias("s"), "threshold"), same_source & inside)
                     .groupBy("source", _bucket(level).alias("bucket")).agg(F.sum("size").alias("words")))
        upto = F.sum("words").over(W.partitionBy("source").orderBy("bucket"))
        # The first bucket that does not fit any more, and the words before it.
        found = (histogram.withColumn("upto", upto)
                 .join(budgets.select(F.col("source").alias("s"), "budget"), same_source)
                 .groupBy("s").agg(
                     F.min(F.when(F.col("upto") > F.col("budget"), F.col("bucket"))).alias("bucket"),
                     F.min(F.when(F.col("upto") > F.col("budget"), F.col("upto"))).alias("over"),
                     F.max(F.when(F.col("upto") <= F.col("budget"), F.col("upto"))).alias("taken"))
                 .withColumn("taken", F.coalesce("taken", F.lit(0))))
        width = F.lit(1 << (LEVEL_BITS * (LEVELS - 1 - level)))
        # The last boundary is a single position, which is taken if that comes nearer to the budget.
        nearer = F.coalesce(F.col("over") - F.col("budget") < F.col("budget") - F.col("taken"), F.lit(False))
        last = nearer.cast("long") if level == LEVELS - 1 else F.lit(0)
        (budgets.join(found, same_source, "left")
         .withColumn("threshold", F.col("threshold") + F.coalesce("bucket", F.lit(0)) * width + last)
         .withColumn("budget", F.col("budget") - F.coalesce("taken", F.lit(0)))
         .drop("s", "bucket", "taken", "over")
         .coalesce(1).write.parquet(f"{work}/{level + 1}"))
    return spark.read.parquet(f"{work}/{LEVELS}").drop("budget")


def mix_plan(spark: SparkSession, documents: DataFrame, share: float = 1.0, max_repeats: float = MAX_REPEATS,
             weights: tuple[float, ...] = PATTERN_WEIGHTS, seed: int = 17,
             keep: tuple[str, ...] = ("doc_id", "source")) -> DataFrame:
    """How often the mix takes each document.

    Returns one row per row of ``documents``: the columns ``keep``, then
    ``size, source_size, target, copies``.  A document is taken ``copies``
    times: the whole part of target / source size, plus one below the source's
    threshold.  A source's words miss its target by at most half the words of one
    hash position, which holds one document unless rows repeat.

    Null texts count as empty.  Texts without words have size 0 and are taken
    or left like others.  A null source is a source of its own.  Repeated rows
    share a position and are taken together.  An empty table gives no rows.
    """
    work = new_work_dir(spark, "mixing")
    (documents.select("source", word_count(F.col("text")).alias("size"), _position(seed).alias("position"))
     .write.parquet(f"{work}/sizes"))
    thresholds = source_thresholds(spark, spark.read.parquet(f"{work}/sizes"), share, max_repeats, weights)
    kept = [F.col(c).alias(f"kept_{i}") for i, c in enumerate(keep)]
    return (documents.select(*kept, F.col("source").alias("s"), word_count(F.col("text")).alias("size"),
                             _position(seed).alias("position"))
            .join(thresholds, F.col("source").eqNullSafe(F.col("s")))
            .select(*[F.col(f"kept_{i}").alias(c) for i, c in enumerate(keep)],
                    "size", "source_size", "target", _copies(max_repeats).alias("copies")))


def mixed_documents(spark: SparkSession, documents: DataFrame, **settings) -> DataFrame:
    """The documents of the mix: every row as often as the mix takes it, numbered from 1 by ``copy``."""
    columns = tuple(c for c in documents.columns if c != "copy")
    return (mix_plan(spark, documents, keep=columns, **settings).filter("copies > 0")
            .select(*columns, F.explode(F.sequence(F.lit(1).cast("long"), F.col("copies"))).alias("copy")))


def mix_sources(spark: SparkSession, tables_dir: str) -> DataFrame:
    """How many words the mix takes of each document, with the target of its source."""
    plan = mix_plan(spark, read_table(spark, tables_dir, "documents"), keep=("doc_id",))
    return plan.select("doc_id", "size", "source_size", "target", (F.col("copies") * F.col("size")).alias("taken"))

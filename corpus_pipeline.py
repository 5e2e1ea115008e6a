"""Turns raw documents into a training corpus, stage by stage.

Each stage takes ``(spark, docs, sf_dir)`` and returns the documents it keeps.
Between stages the documents are written as Parquet under the shared checkpoint
folder and read again, so a lost executor costs part of one stage at most.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from kestrel.config import new_work_dir
from kestrel.llm import decontamination, jaccard_join, language_id, line_dedup, mixing
from kestrel.sources.tables import read_table


#: A text in which no language has this share is in none of the known ones.  Even an equal mix of three has more.
MIN_LANGUAGE_SCORE = 0.32
#: Characters from which on a low score counts; shorter texts say too little.
SCORED_CHARS = 200


def keep_known_languages(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drops null texts, texts without letters and longer texts that are like no language of the labelled documents.

    If no document has a ``lang``, there is nothing to compare with, and all texts with letters stay.
    """
    predicted = language_id.predict_languages(spark, docs, F.lit(True))
    unlike_any = ((F.col("lang_pred") != language_id.UNDETERMINED) & (F.col("score") < MIN_LANGUAGE_SCORE)
                  & (F.length("text") >= SCORED_CHARS))
    return predicted.filter(F.col("text").rlike(r"\p{L}") & ~unlike_any).select(*docs.columns)


def remove_repeated_lines(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Deletes later copies of repeated passages; documents that were nothing else go."""
    cleaned = line_dedup.remove_repeated_lines(spark, docs)
    cleaned = cleaned.filter((F.col("lines_removed") == 0) | F.col("text").rlike(r"\S"))
    if "n_chars" in docs.columns:
        cleaned = cleaned.withColumn("n_chars", F.when(F.col("lines_removed") > 0, F.length("text")).otherwise(F.col("n_chars")).cast(docs.schema["n_chars"].dataType))
    return cleaned.select(*docs.columns)


def keep_one_of_near_duplicates(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Keeps one document of each class of near duplicates."""
    return jaccard_join.one_per_class(spark, docs)


def drop_contaminated(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drops documents that hold a benchmark item."""
    return decontamination.clean_documents(spark, docs, read_table(spark, sf_dir, "benchmark"))


def mix_to_weights(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Takes each document as often as the mix of sources asks for; ``copy`` numbers the copies."""
    return mixing.mixed_documents(spark, docs)


STAGES = [
    ("language ID", keep_known_languages),
    ("line dedup", remove_repeated_lines),
    ("n-gram Jaccard join", keep_one_of_near_duplicates),
    ("benchmark decontamination", drop_contaminated),
    ("mixing sources", mix_to_weights),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Applies all stages to the ``documents`` table."""
    work = new_work_dir(spark, "corpus")
    docs = read_table(spark, sf_dir, "documents")
    for number, (_, stage) in enumerate(STAGES):
        stage(spark, docs, sf_dir).write.parquet(f"{work}/{number}")
        docs = spark.read.parquet(f"{work}/{number}")
    return docs

"""Finding license texts and notices by diagonal voting.

Every pair of neighbouring words of a text is joined with the places where the
pair stands in license templates.  A place in the text minus the place in the
template is a diagonal, and an unchanged copy puts all its votes on one.  Votes
are counted by diagonal, neighbouring diagonals are merged, as an inserted or
missing word shifts the rest of a copy, and the merged span is checked against
the template.
"""

from __future__ import annotations

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import Window as W
from pyspark.sql import functions as F
from pyspark.sql import types as T

from kestrel.config import ship_package
from kestrel.llm import words
from kestrel.sources.tables import read_table

#: Phrases that name a license wherever their words stand together.
PHRASES = {"mit license": "mit", "apache license": "apache", "general public license": "gpl"}
#: Openings of well-known license texts and notices; a span with most of one counts.
TEMPLATES = {
    "licensed under the apache license version 2 0": "apache-2.0",
    "gnu general public license version 2": "gpl-2.0",
    "gnu general public license version 3": "gpl-3.0",
    "gnu lesser general public license": "lgpl",
    "licensed under cc by 4 0": "cc-by",
    "licensed under cc by sa 4 0": "cc-by-sa",
    "licensed under cc by nc 4 0": "cc-by-nc",
    "permission is hereby granted free of charge to any person obtaining a copy of this software": "mit",
    "redistribution and use in source and binary forms with or without modification are permitted": "bsd",
    "subject to the terms of the mozilla public license v 2 0": "mpl-2.0",
    "permission to use copy modify and or distribute this software for any purpose": "isc",
}
RUN = 2
#: Diagonals this near each other, with no more words between them, are one copy.
SHIFT = 2
GAP = 4
MIN_COVERAGE = 0.85
#: Runs of characters that are no ASCII signs or blanks, in either case.
WORD = r"[^\x00-\x2F\x3A-\x40\x5B-\x60\x7B-\x7F]+"


def template_positions(spark: SparkSession, phrases: dict[str, str], templates: dict[str, str]) -> DataFrame:
    """``run, template, at, label, n_runs, phrase``: one row for each place of a word run in a template."""
    rows = []
    for number, (text, label, phrase) in enumerate([(t, x, True) for t, x in phrases.items()] + [(t, x, False) for t, x in templates.items()]):
        hashes = words.hash_phrase(text)
        runs, _ = words.word_runs(words.Words(hashes, np.array([0, len(hashes)])), RUN)
        if not len(runs):
            raise ValueError(f"a template needs at least {RUN} words: {text!r}")
        rows += [(int(run.astype(np.int64)), number, at, label, len(runs), phrase) for at, run in enumerate(runs)]
    return spark.createDataFrame(rows, "run long, template int, at int, label string, n_runs int, phrase boolean")


def word_runs_by_text(documents: DataFrame) -> DataFrame:
    """``key, runs``: hashes of all runs of two words of every text, in order."""
    def hash_runs(batches):
        for batch in batches:
            column = words.string_column(batch.column("text"))
            for start, stop in words.pieces(column):
                found = words.split_words(column.slice(start, stop - start), words.BY_LETTERS_AND_DIGITS, fold_case=True)
                runs, first = words.word_runs(found, RUN)
                lists = pa.ListArray.from_arrays(pa.array(np.searchsorted(first, found.offsets), pa.int32()), pa.array(runs.view(np.int64)))
                yield pa.RecordBatch.from_arrays([batch.column("key").slice(start, stop - start), lists], ["key", "runs"])

    schema = T.StructType().add("key", "long").add("runs", T.ArrayType(T.LongType()))
    return documents.select("key", "text").mapInArrow(hash_runs, schema)


def license_spans(spark: SparkSession, documents: DataFrame, phrases: dict[str, str] = PHRASES,
                  templates: dict[str, str] = TEMPLATES, min_coverage: float = MIN_COVERAGE) -> DataFrame:
    """Where templates stand in texts: ``key, label, phrase, first_word, last_word, coverage``.

    ``documents`` has ``key, text``.  A phrase needs all its words in a row, a
    template ``min_coverage`` of its word pairs within about its own length.
    Words count from 0.  The template table is a constant of the caller, so its
    broadcast does not grow with the texts.
    """
    ship_package(spark)
    positions = template_positions(spark, phrases, templates)
    votes = (word_runs_by_text(documents).select("key", F.posexplode("runs").alias("place", "run"))
             .join(F.broadcast(positions), "run")
             .groupBy("key", "template", "label", "n_runs", "phrase", (F.col("place") - F.col("at")).alias("diagonal"))
             .agg(F.collect_set("at").alias("ats"))
             .withColumn("first_word", F.col("diagonal") + F.array_min("ats"))
             .withColumn("last_word", F.col("diagonal") + F.array_max("ats") + RUN - 1))
    whole = (votes.filter(F.col("phrase") & (F.size("ats") == F.col("n_runs")))
             .select("key", "label", "phrase", "first_word", "last_word", F.lit(1.0).alias("coverage")))
    order = W.partitionBy("key", "template").orderBy("first_word", "diagonal")
    apart = ((F.col("first_word") - F.lag("last_word").over(order) > GAP)
             | (F.abs(F.col("diagonal") - F.lag("diagonal").over(order)) > SHIFT))
    merged = (votes.filter(~F.col("phrase"))
              .withColumn("new", F.coalesce(apart, F.lit(True)).cast("int"))
              .withColumn("span", F.sum("new").over(order))
              .groupBy("key", "template", "label", "n_runs", "phrase", "span")
              .agg(F.min("first_word").alias("first_word"), F.max("last_word").alias("last_word"),
                   F.size(F.array_distinct(F.flatten(F.collect_list("ats")))).alias("found"))
              .withColumn("coverage", F.col("found") / F.col("n_runs"))
              .filter((F.col("coverage") >= min_coverage)
                      & (F.col("last_word") - F.col("first_word") < (F.col("n_runs") + 1) * (2 - min_coverage) + SHIFT))
              .select("key", "label", "phrase", "first_word", "last_word", "coverage"))
    return whole.unionByName(merged)


def scan_documents(spark: SparkSession, documents: DataFrame, **settings) -> DataFrame:
    """Licenses named in each text, one row per row of ``documents`` (``doc_id, text``).

    ``n_words`` counts runs of letters, digits and non-ASCII characters;
    ``n_base`` counts the places of phrases, ``first_word`` and ``last_word``
    are their smallest and largest start (null without one), and ``base_labels``
    names them.  ``labels`` also has those of longer templates.  Label lists are
    sorted and joined by commas, empty if nothing was found.  ``score`` is the
    best coverage of a template, 0 without one.

    Null texts count as empty.  Repeated rows each get the same result.  Other
    columns are ignored.
    """
    keyed = documents.select("doc_id", "text", F.xxhash64("text").alias("key"))
    labels = lambda condition: F.array_join(F.array_sort(F.collect_set(F.when(condition, F.col("label")))), ",")
    spans = license_spans(spark, keyed, **settings)
    found = spans.groupBy("key").agg(
        F.count_if("phrase").alias("n_base"),
        F.min(F.when(F.col("phrase"), F.col("first_word"))).cast("long").alias("first_word"),
        F.max(F.when(F.col("phrase"), F.col("first_word"))).cast("long").alias("last_word"),
        labels(F.col("phrase")).alias("base_labels"), labels(F.lit(True)).alias("labels"), F.max("coverage").alias("score"))
    return (keyed.select("doc_id", "key", F.coalesce(F.regexp_count("text", F.lit(WORD)), F.lit(0)).cast("long").alias("n_words"))
            .join(found, "key", "left").drop("key").fillna({"n_base": 0, "base_labels": "", "labels": "", "score": 0.0}))


def scan_licenses(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Licenses named in every document of the ``documents`` table."""
    return scan_documents(spark, read_table(spark, tables_dir, "documents"))

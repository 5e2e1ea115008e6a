"""Collocations: phrases whose words stand together more often than apart.

Texts are written once as Parquet in blocks: a row holds the words of many texts of
one language by place, as codes of the block's distinct words.  An empty place
separates pieces, so neighbours in a piece are those at adjacent places.  Each length
is counted in one pass over these blocks.  A phrase can only be frequent if all shorter
phrases in it are, so only those places are counted, and no frequent phrase is lost.

No occurrence is shuffled, only counts are.  Frequent phrases reach the next pass as
a Bloom filter, whose size is bounded; what it lets through wrongly fails the exact
count.  A count also names one block that holds the phrase.  Only that block gives the
phrase's words later, so they are sent once and not by every task that met them.
"""

from __future__ import annotations

from collections.abc import Iterator
from functools import reduce

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
import zstandard
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.window import Window

from kestrel.config import new_work_dir, ship_package
from kestrel.llm import words
from kestrel.sources.tables import read_table

SUPPORT = 10
MAX_WORDS = 3
TOP = 2000
#: A phrase is dropped if a longer one holds it in at least this share of its occurrences (percent).
COVERED = 50
#: Bytes of text that are cut into blocks together, one for each language; one longer text is one block.
BLOCK_BYTES = 4 << 20
#: Bytes of one segment of the Bloom filter, and how many segments there may be.
SEGMENT, MOST_SEGMENTS = 1 << 20, 64
#: Segments, copies included, that may reach the driver while a filter is built.
MOST_COPIES = 256
#: Parts that each language is ranked in before its best are ranked together.
SALTS = 64

#: Code of an empty place between pieces.
NOTHING = -1
#: Phrases that a task counts together before it passes the counts on.
COUNTED = 1 << 20
#: Rows of counts that leave a task at once.
SENT = 1 << 15
_ONE_KIND = np.ones(256, np.uint8)


def _row(lang: str, **columns) -> pa.RecordBatch:
    """One block as a batch of one row.  NumPy arrays are packed; Arrow arrays become lists."""
    held = [pa.ListArray.from_arrays(pa.array([0, len(x)], pa.int32()), x) if isinstance(x, pa.Array)
            else pa.array([zstandard.compress(x.tobytes(), 1)], pa.binary()) for x in columns.values()]
    return pa.RecordBatch.from_arrays([pa.array([lang]), *held], ["lang", *columns])


def _unpack(batch: pa.RecordBatch, name: str, row: int) -> np.ndarray:
    """A packed column of one block: 32-bit codes in ``words``, 64-bit numbers in the others."""
    kind = np.int32 if name == "words" else np.uint64
    return np.frombuffer(zstandard.decompress(batch.column(name)[row].as_py()), kind)


def _extend(phrase: np.ndarray, word: np.ndarray) -> np.ndarray:
    """Hash of a phrase with one more word; a single word is its own hash."""
    return words.mix(phrase * np.uint64(0xD6E8FEB86659FD93) + word)


def _phrase_hash(parts: np.ndarray) -> np.ndarray:
    """Hashes of phrases given as rows of word hashes."""
    found = parts[:, 0]
    for k in range(1, parts.shape[1]):
        found = _extend(found, parts[:, k])
    return found


def split_pieces(texts: pa.Array) -> tuple[pa.Array, np.ndarray]:
    """All words of the texts in order, and their places; a place stays empty between two pieces."""
    pieces = pc.list_flatten(pc.split_pattern_regex(pc.ascii_lower(texts), r"[.,;:!?\n-\r]"))
    lists = pc.split_pattern_regex(pieces, r"[ \t]+")
    found, piece = pc.list_flatten(lists), pc.list_parent_indices(lists).to_numpy()
    filled = pc.greater(pc.binary_length(found), 0)
    found, piece = found.filter(filled), piece[filled.to_numpy(zero_copy_only=False)]
    return found, np.arange(len(piece)) + np.cumsum(np.diff(piece, prepend=piece[:1]) > 0)


def occurrence_blocks(documents: DataFrame) -> DataFrame:
    """The words of all texts in numbered blocks, each with its own dictionary.

    ``words`` holds a code for every place; ``known``, ``counts`` and ``texts`` hold hash,
    number and text by code, and ``n_words`` the number of all words.
    """
    def split(batches):
        for batch in batches:
            column, langs = words.string_column(batch.column("text")), batch.column("lang")
            for start, stop in words.pieces(column, BLOCK_BYTES):
                own = langs.slice(start, stop - start)
                for lang in pc.unique(own).to_pylist():
                    found, places = split_pieces(column.slice(start, stop - start).filter(pc.equal(own, lang)))
                    if not len(found):
                        continue
                    coded = found.dictionary_encode()
                    codes, known = coded.indices.to_numpy(), coded.dictionary
                    by_place = np.full(places[-1] + 1, NOTHING, np.int32)
                    by_place[places] = codes
                    hashes = words.split_words(known, _ONE_KIND, False).hashes
                    block = _row(lang, words=by_place, known=hashes, counts=np.bincount(codes).astype(np.uint64), texts=known.cast(pa.string()))
                    yield block.append_column("n_words", pa.array([len(codes)]))
        pa.default_memory_pool().release_unused()       # the worker lives on and serves other stages

    named = documents.select(F.coalesce("lang", F.lit("und")).alias("lang"), "text")
    blocks = named.mapInArrow(split, "lang string, words binary, known binary, counts binary, texts array<string>, n_words long")
    return blocks.withColumn("block", F.monotonically_increasing_id())


class FrequentFilter:
    """A Bloom filter of frequent phrases in segments; a phrase has three bits in one segment."""

    def __init__(self, segments: dict[int, bytes], n_segments: int):
        self.n_segments = n_segments
        self.bits = np.zeros((n_segments, SEGMENT), np.uint8)
        for number, own in segments.items():
            self.bits[number] = np.frombuffer(own, np.uint8)

    @staticmethod
    def places(keys: np.ndarray) -> list[np.ndarray]:
        """Bit numbers of each key inside its segment."""
        spread = words.mix(keys + np.uint64(0x9E3779B97F4A7C15))
        return [((spread >> np.uint64(shift)) % np.uint64(8 * SEGMENT)).astype(np.int64) for shift in (0, 20, 40)]

    def holds(self, keys: np.ndarray) -> np.ndarray:
        segment = (keys % np.uint64(self.n_segments)).astype(np.int64)
        found = np.ones(len(keys), bool)
        for at in self.places(keys):
            found &= (self.bits[segment, at >> 3] >> (at & 7).astype(np.uint8)) & 1 == 1
        return found


def _lang_key(lang: str) -> np.uint64:
    return words.hash_phrase("x" + lang, _ONE_KIND)[0]


def frequent_filter(frequent: DataFrame) -> FrequentFilter:
    """Filter of ``frequent`` (``lang, phrase``), built segment by segment in tasks."""
    n = frequent.count()
    n_segments = int(min(MOST_SEGMENTS, max(1, 2 * n // SEGMENT)))

    def fill(batches):
        found = {}
        for batch in batches:
            keys = batch.column("phrase").to_numpy().view(np.uint64)
            langs = batch.column("lang")
            for lang in pc.unique(langs).to_pylist():
                own = keys[pc.equal(langs, lang).to_numpy(zero_copy_only=False)] ^ _lang_key(lang)
                segment = own % np.uint64(n_segments)
                for number in np.unique(segment).tolist():
                    bits = found.setdefault(number, np.zeros(SEGMENT, np.uint8))
                    for at in FrequentFilter.places(own[segment == number]):
                        np.bitwise_or.at(bits, at >> 3, (1 << (at & 7)).astype(np.uint8))
        for number, bits in found.items():
            yield pa.RecordBatch.from_arrays([pa.array([number]), pa.array([bits.tobytes()])], ["segment", "bits"])

    # Every task may return a copy of every segment; together they stay below MOST_COPIES segments.
    rows = frequent.select("lang", "phrase").coalesce(MOST_COPIES // n_segments).mapInArrow(fill, "segment long, bits binary").collect()
    segments: dict[int, np.ndarray] = {}
    for row in rows:
        own = np.frombuffer(row["bits"], np.uint8)
        segments[row["segment"]] = own | segments[row["segment"]] if row["segment"] in segments else own
    return FrequentFilter({k: v.tobytes() for k, v in segments.items()}, n_segments)


def _own(frequent: DataFrame) -> DataFrame:
    """Frequent phrases joined with the number of the block that gives their words, as keys of a filter."""
    return frequent.select("lang", F.col("phrase").bitwiseXOR(F.col("block")).alias("phrase"))


def _read_block(batch: pa.RecordBatch, row: int) -> tuple[str, int, np.uint64]:
    """Language and number of a block, and the language's key in filters."""
    lang = batch.column("lang")[row].as_py()
    return lang, batch.column("block")[row].as_py(), _lang_key(lang)


def _find_phrases(batch: pa.RecordBatch, row: int, frequent: list[FrequentFilter]) -> Iterator[tuple[np.ndarray, np.ndarray, np.ndarray]]:
    """Phrases of 2, 3, ... words in a block: their hashes, their places and the hashes of all words by place.

    ``frequent`` has a filter for each shorter length.  A phrase is found if the two phrases that lack
    its last or first word pass.
    """
    codes, known, key = _unpack(batch, "words", row), _unpack(batch, "known", row), _read_block(batch, row)[2]
    if not len(codes):
        return
    by_place = known[codes]
    passed = (codes != NOTHING) & frequent[0].holds(known ^ key)[codes]
    shorter = by_place
    for length in range(2, len(frequent) + 2):
        at = np.flatnonzero(passed[:-1] & passed[1:])
        found = _extend(shorter[at], by_place[at + length - 1])
        yield found, at, by_place
        if length <= len(frequent):
            passed, shorter = np.zeros(len(passed) - 1, bool), np.zeros(len(passed) - 1, np.uint64)
            passed[at], shorter[at] = frequent[length - 1].holds(found ^ key), found


def _count(blocks: DataFrame, read) -> DataFrame:
    """``lang, phrase, a, block``: the sums of what ``read(batch, row)`` finds in each block, as phrases and numbers.

    ``block`` is one of the blocks that hold the phrase.  Tasks add up many blocks before the
    exchange, so a phrase found everywhere sends few rows.
    """
    def add(lang, pending):
        found, codes = np.unique(np.concatenate([p for _, p, _ in pending]), return_inverse=True)
        counts = np.bincount(codes, np.concatenate([n for _, _, n in pending])).astype(np.int64)
        holders = np.zeros(len(found), np.int64)
        holders[codes] = np.repeat([b for b, _, _ in pending], [len(p) for _, p, _ in pending])
        for at in range(0, len(found), SENT):
            own = found[at:at + SENT].view(np.int64)
            yield pa.RecordBatch.from_arrays([pa.array([lang] * len(own), pa.string()), pa.array(own), pa.array(counts[at:at + SENT]),
                                              pa.array(holders[at:at + SENT])], ["lang", "phrase", "a", "block"])

    def count(batches):
        pending: dict[str, list[tuple[int, np.ndarray, np.ndarray]]] = {}
        for batch in batches:
            for row in range(batch.num_rows):
                lang, block, _ = _read_block(batch, row)
                own = pending.setdefault(lang, [])
                own.append((block, *read(batch, row)))
                if sum(len(p) for _, p, _ in own) > COUNTED:
                    yield from add(lang, pending.pop(lang))
        for lang, own in pending.items():
            yield from add(lang, own)

    sent = blocks.mapInArrow(count, "lang string, phrase long, a long, block long")
    return sent.repartition("lang", "phrase").groupBy("lang", "phrase").agg(F.sum("a").alias("a"), F.min("block").alias("block"))


def count_words(blocks: DataFrame) -> DataFrame:
    """``lang, phrase, a, block``: how often each word occurs."""
    return _count(blocks.select("lang", "block", "known", "counts"), lambda batch, row: (_unpack(batch, "known", row), _unpack(batch, "counts", row)))


def count_phrases(spark: SparkSession, blocks: DataFrame, frequent: list[FrequentFilter]) -> DataFrame:
    """``lang, phrase, a, block``: exact counts of phrases with one word more than ``frequent`` has filters."""
    shared = spark.sparkContext.broadcast(frequent)

    def read(batch, row):
        found = np.zeros(0, np.uint64)
        for found, _, _ in _find_phrases(batch, row, shared.value):
            pass                                        # the longest come last
        return np.unique(found, return_counts=True)

    return _count(blocks.select("lang", "block", "words", "known"), read)


def spell_words(spark: SparkSession, blocks: DataFrame, wanted: DataFrame) -> DataFrame:
    """``lang, word, text`` of the ``wanted`` words (``lang, phrase, block``)."""
    shared = spark.sparkContext.broadcast(frequent_filter(_own(wanted)))

    def spell(batches):
        for batch in batches:
            for row in range(batch.num_rows):
                (lang, block, key), known = _read_block(batch, row), _unpack(batch, "known", row)
                own = np.flatnonzero(shared.value.holds(known ^ key ^ np.uint64(block)))
                yield pa.RecordBatch.from_arrays([pa.array([lang] * len(own), pa.string()), pa.array([block] * len(own), pa.int64()),
                                                  pa.array(known[own].view(np.int64)), batch.column("texts")[row].values.take(pa.array(own))],
                                                 ["lang", "block", "phrase", "text"])

    spelled = blocks.select("lang", "block", "known", "texts").mapInArrow(spell, "lang string, block long, phrase long, text string")
    return spelled.join(wanted, ["lang", "phrase", "block"]).select("lang", F.col("phrase").alias("word"), "text")


def cut_phrases(spark: SparkSession, blocks: DataFrame, found: DataFrame, frequent: list[FrequentFilter]) -> DataFrame:
    """What the phrases ``found`` (``lang, phrase, a, block``) consist of, as hashes, each from its own block.

    ``parts`` are their words, ``heads`` and ``tails`` both sides of every cut, and ``inner`` all
    shorter phrases of two words or more.  A few other phrases and blocks pass the filter too.
    """
    shared = spark.sparkContext.broadcast((frequent, frequent_filter(_own(found))))

    def cut(batches):
        for batch in batches:
            for row in range(batch.num_rows):
                filters, owned = shared.value
                lang, block, key = _read_block(batch, row)
                for length, (phrases, at, by_place) in enumerate(_find_phrases(batch, row, filters), 2):
                    own = np.flatnonzero(owned.holds(phrases ^ key ^ np.uint64(block)))
                    phrases, first = np.unique(phrases[own], return_index=True)
                    parts = by_place[at[own[first]][:, None] + np.arange(length)]
                    heads = np.stack([_phrase_hash(parts[:, :k]) for k in range(1, length)], 1)
                    tails = np.stack([_phrase_hash(parts[:, k:]) for k in range(1, length)], 1)
                    inner = [_phrase_hash(parts[:, i:i + k]) for k in range(2, length) for i in range(length - k + 1)]
                    inner = np.stack(inner, 1) if inner else np.zeros((len(parts), 0), np.uint64)
                    yield pa.RecordBatch.from_arrays([pa.array([lang] * len(parts), pa.string()), pa.array([block] * len(parts), pa.int64()),
                                                      pa.array(phrases.view(np.int64)), *map(_lists, (parts, heads, tails, inner))],
                                                     ["lang", "block", "phrase", "parts", "heads", "tails", "inner"])

    return blocks.select("lang", "block", "words", "known").mapInArrow(
        cut, "lang string, block long, phrase long, parts array<long>, heads array<long>, tails array<long>, inner array<long>")


def _lists(rows: np.ndarray) -> pa.Array:
    """One list of hashes for each row of a matrix."""
    at = np.arange(len(rows) + 1, dtype=np.int32) * rows.shape[1]
    return pa.ListArray.from_arrays(pa.array(at), pa.array(rows.ravel().view(np.int64)))


def reach_top(scored: DataFrame, top: int) -> DataFrame:
    """The rows of each language with fewer than ``top`` better ones by ``score`` and ``a``; equals stay together."""
    order = [F.desc("score"), F.desc("a")]
    levels = scored.groupBy("lang", "score", "a").count().withColumn("salt", F.pmod(F.xxhash64("score", "a"), F.lit(SALTS)))
    first = levels.withColumn("place", F.row_number().over(Window.partitionBy("lang", "salt").orderBy(*order))).filter(F.col("place") <= top)
    better = F.sum("count").over(Window.partitionBy("lang").orderBy(*order).rowsBetween(Window.unboundedPreceding, -1))
    reached = first.withColumn("better", F.coalesce(better, F.lit(0))).filter(F.col("better") < top)
    return scored.join(reached.select("lang", "score", "a"), ["lang", "score", "a"])


def mine_collocations(spark: SparkSession, documents: DataFrame, support: int = SUPPORT, max_words: int = MAX_WORDS,
                      top: int = TOP, covered: int = COVERED) -> DataFrame:
    """The best ``top`` collocations of each language: ``lang, rank, phrase, a, l, r, n, score``.

    ``documents`` has ``text`` and ``lang``; a null text is empty, a null language ``und``, and other columns are
    ignored.  Repeated rows count again.  A to Z are folded; the signs ``.,;:!?`` and line ends separate pieces, and
    spaces and tabs separate words.  ``n`` counts the language's words and ``a`` the phrase's occurrences inside
    pieces.  A phrase of 2 to ``max_words`` words needs ``support`` occurrences.  It scores
    ``floor(1000000 a a / (l r))``, where ``l`` and ``r`` count the two parts of the cut with the lowest score, the
    first one of equals.  Phrases that stand inside a longer frequent one in ``covered`` percent of their
    occurrences or more are dropped.  Equal scores are ranked by ``a``, then by phrase.
    """
    ship_package(spark)
    work = new_work_dir(spark, "collocations")

    def saved(table: DataFrame, name: str) -> DataFrame:
        table.write.option("compression", "zstd").parquet(f"{work}/{name}")
        return spark.read.parquet(f"{work}/{name}")

    blocks = saved(occurrence_blocks(documents), "words")
    sizes = blocks.groupBy("lang").agg(F.sum("n_words").alias("n"))
    counted = [saved(count_words(blocks).filter(F.col("a") >= support), "frequent-1")]
    filters = []
    for length in range(2, max_words + 1):
        filters.append(frequent_filter(counted[-1]))
        counted.append(saved(count_phrases(spark, blocks, filters).filter(F.col("a") >= support), f"frequent-{length}"))
    found = reduce(DataFrame.unionByName, counted[1:])
    phrases = saved(cut_phrases(spark, blocks, found, filters).join(found, ["lang", "phrase", "block"]).drop("block"), "phrases")
    counts = reduce(DataFrame.unionByName, counted)

    inside = (phrases.select("lang", F.explode("inner").alias("phrase"), F.col("a").alias("longer"))
              .groupBy("lang", "phrase").agg(F.max("longer").alias("longer")))
    kept = (phrases.join(inside, ["lang", "phrase"], "left")
            .filter(F.col("longer").isNull() | (F.lit(100).cast("decimal(20,0)") * F.col("longer") < F.lit(covered).cast("decimal(20,0)") * F.col("a"))))
    cuts = saved(kept.select("lang", "phrase", "a", F.posexplode(F.arrays_zip("heads", "tails")).alias("cut", "side")), "cuts")
    part = lambda name: counts.select("lang", F.col("phrase").alias(name), F.col("a").alias(name[0]))
    sides = (cuts.select("lang", "phrase", "a", "cut", F.col("side.heads").alias("left"), F.col("side.tails").alias("right"))
             .join(part("left"), ["lang", "left"]).join(part("right"), ["lang", "right"]))
    score = F.expr("(cast(a as decimal(15,0)) * cast(a as decimal(15,0)) * 1000000) div (cast(l as decimal(18,0)) * cast(r as decimal(18,0)))")
    scored = saved(sides.withColumn("score", score).groupBy("lang", "phrase", "a")
                   .agg(F.min(F.struct("score", "cut", "l", "r")).alias("best")).select("lang", "phrase", "a", "best.score", "best.l", "best.r"), "scored")
    best = saved(reach_top(scored, top).join(phrases.select("lang", "phrase", "parts"), ["lang", "phrase"]), "best")
    used = best.select("lang", F.explode("parts").alias("phrase")).distinct()
    texts = spell_words(spark, blocks, saved(counted[0].join(used, ["lang", "phrase"]).select("lang", "phrase", "block"), "used"))
    spelled = (best.select("lang", "phrase", F.posexplode("parts").alias("at", "word"))
               .join(texts, ["lang", "word"])
               .groupBy("lang", "phrase").agg(F.array_join(F.transform(F.array_sort(F.collect_list(F.struct("at", "text"))), lambda x: x["text"]), " ").alias("spelled")))
    listed = saved(best.drop("parts").join(spelled, ["lang", "phrase"]).drop("phrase").withColumnRenamed("spelled", "phrase"), "listed")
    order = [F.desc("score"), F.desc("a"), F.asc("phrase")]
    salted = listed.withColumn("salt", F.pmod(F.xxhash64("phrase"), F.lit(SALTS)))
    first = (salted.withColumn("rank", F.row_number().over(Window.partitionBy("lang", "salt").orderBy(*order)))
             .filter(F.col("rank") <= top))
    ranked = first.withColumn("rank", F.row_number().over(Window.partitionBy("lang").orderBy(*order)).cast("long")).filter(F.col("rank") <= top)
    return ranked.join(F.broadcast(sizes), "lang").select("lang", "rank", "phrase", "a", "l", "r", "n", "score")


def find_collocations(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The best collocations of each language of the ``documents`` table."""
    return mine_collocations(spark, read_table(spark, tables_dir, "documents"))

"""Finding benchmark items inside documents with SimHash windows.

A window as long as a benchmark item slides over every text, and each position
gets a 64-bit SimHash of its word pairs.  A multi-index over four 16-bit blocks
finds every fingerprint within the radius of an item: two fingerprints that
differ in at most r bits differ in at most r // 4 bits of some block.  Copies that
lack their first or last words are found by shorter windows: pieces of each item,
so placed that any copy similar enough holds one unchanged.  Candidates are then
compared exactly on five-word shingles, both plain and weighted by how many items
of the whole benchmark share them.
"""

from __future__ import annotations

from collections.abc import Callable
from dataclasses import dataclass
from itertools import combinations

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from kestrel.config import new_work_dir, ship_package
from kestrel.llm import words
from kestrel.sources.tables import read_table

SHINGLE = 5
MIN_SIMILARITY = 0.8
#: Bits in which a window may differ from an item to be compared exactly.
RADIUS = 11
BLOCK_BITS = 16
#: Items whose lengths differ by less than this factor share one window length.
LENGTH_STEP = 1.15
#: Lengths of pieces of items grow by this factor, from ``SHINGLE`` words.
PIECE_STEP = 1.5
#: Words handled at once; the bit counts of so many fit a core's cache.
STRETCH = 8192
#: Benchmark items compared in one pass over the documents; more take several passes.
ITEMS_PER_PASS = 10_000


@dataclass
class ItemGroup:
    """Items of about one length: their window length, fingerprints and block index."""

    window: int
    members: list[int]
    prints: np.ndarray
    near: list[np.ndarray]


@dataclass
class PieceGroup:
    """Pieces of items, all of ``window`` words: sorted fingerprints, the item of each and its place there."""

    window: int
    prints: np.ndarray
    items: np.ndarray
    places: np.ndarray
    known: np.ndarray


@dataclass
class ItemIndex:
    """Everything a task needs to find a set of items."""

    ids: list
    lengths: list[int]
    shingles: list[np.ndarray]
    shared: np.ndarray
    weights: np.ndarray
    groups: list[ItemGroup]
    pieces: list[PieceGroup]

    def weigh(self, shingles: np.ndarray) -> np.ndarray:
        """A shingle that stands in n items weighs 1/n, any other 1."""
        if not len(self.shared):
            return np.ones(len(shingles))
        at = np.minimum(np.searchsorted(self.shared, shingles), len(self.shared) - 1)
        return np.where(self.shared[at] == shingles, self.weights[at], 1.0)


def pair_sums(hashes: np.ndarray) -> np.ndarray:
    """Running sums, by bit, of +1 and -1 for the bits of each pair of neighbouring words."""
    pairs = words.mix(hashes[:-1] * np.uint64(0xD6E8FEB86659FD93) + hashes[1:])
    sums = np.zeros((len(pairs) + 1, 64), np.int16)
    bits = np.unpackbits(pairs.view(np.uint8).reshape(-1, 8), axis=1)
    np.cumsum(bits.view(np.int8) * np.int8(2) - np.int8(1), axis=0, dtype=np.int16, out=sums[1:])
    return sums


def fingerprints(sums: np.ndarray, starts: np.ndarray | slice, ends: np.ndarray | slice) -> np.ndarray:
    """SimHash of each window of words from its pair sums."""
    return np.packbits(sums[ends] > sums[starts], axis=1).view(np.uint64).reshape(-1)


def _near_blocks(prints: np.ndarray, radius: int) -> list[np.ndarray]:
    """For each block, which of its values lie near enough to some item's."""
    flips = np.array([sum(1 << b for b in chosen) for n in range(radius // 4 + 1)
                      for chosen in combinations(range(BLOCK_BITS), n)], np.uint16)
    near = []
    for block in range(4):
        table = np.zeros(1 << BLOCK_BITS, bool)
        for value in np.unique(prints.view(np.uint16).reshape(-1, 4)[:, block]):
            table[value ^ flips] = True
        near.append(table)
    return near


def unchanged_run(length: int, min_similarity: float) -> int:
    """Words in a row that a copy of an item of ``length`` words shares with it at least.

    Each break in a copy costs ``SHINGLE - 1`` of the item's shingles and adds as
    many foreign ones, so the similarity bounds the number of breaks.
    """
    shingles = length - SHINGLE + 1
    breaks = int((1 - min_similarity) * shingles / ((SHINGLE - 1) * (1 + min_similarity)) + 1e-9)
    return int(np.ceil(min_similarity * shingles / (breaks + 1) - 1e-9)) + SHINGLE - 1


def cut_pieces(own: list[np.ndarray], min_similarity: float) -> list[PieceGroup]:
    """Pieces of each item, so close to each other that every unchanged run holds one."""
    by_window: dict[int, list[tuple[np.ndarray, int, np.ndarray]]] = {}
    for k, hashes in enumerate(own):
        run = max(SHINGLE, unchanged_run(len(hashes), min_similarity))
        window = int(SHINGLE * PIECE_STEP ** int(np.log(run / SHINGLE) / np.log(PIECE_STEP) + 1e-9))
        places = np.arange(0, len(hashes) - window + 1, run - window + 1)
        by_window.setdefault(window, []).append((fingerprints(pair_sums(hashes), places, places + window - 1), k, places))
    groups = []
    for window, found in by_window.items():
        prints, places = np.concatenate([p for p, _, _ in found]), np.concatenate([x for _, _, x in found])
        items = np.repeat([k for _, k, _ in found], [len(x) for _, _, x in found])
        order, known = np.argsort(prints, kind="stable"), np.zeros(1 << BLOCK_BITS, bool)
        known[prints.view(np.uint16)[::4]] = True
        groups.append(PieceGroup(window, prints[order], items[order], places[order], known))
    return groups


def item_shingles(items: DataFrame) -> DataFrame:
    """``shingle, item``: the shingles of each item; items of the same words count as one."""
    def cut(batches):
        for batch in batches:
            found = words.split_words(words.string_column(batch.column("text")), words.BY_LETTERS_AND_DIGITS, True)
            text = found.text_of_word()
            place = (np.arange(len(text)) - found.offsets[text]).astype(np.uint64)
            sums = np.concatenate([np.zeros(1, np.uint64), np.cumsum(words.mix(found.hashes + words.mix(place + np.uint64(1))), dtype=np.uint64)])
            item = sums[found.offsets[1:]] - sums[found.offsets[:-1]]
            runs, first = words.word_runs(found, SHINGLE)
            yield pa.RecordBatch.from_arrays([pa.array(runs.view(np.int64)), pa.array(item[text[first]].view(np.int64))], ["shingle", "item"])

    return items.select("text").mapInArrow(cut, "shingle long, item long").distinct()


def index_items(items: list[tuple[object, str]], radius: int = RADIUS, min_similarity: float = MIN_SIMILARITY,
                shared: dict[str, np.ndarray] | None = None) -> ItemIndex:
    """Indexes ``(id, text)`` items.  Items of fewer than ``SHINGLE`` words are left out.

    ``shared`` has the ``shingle`` values that stand in several items, sorted, and their ``count``.
    """
    found = words.split_words(words.string_column(pa.array([t for _, t in items], pa.string())), words.BY_LETTERS_AND_DIGITS, True)
    own = [found.hashes[a:b] for a, b in zip(found.offsets[:-1], found.offsets[1:])]
    kept = [i for i, x in enumerate(own) if len(x) >= SHINGLE]
    runs = [np.unique(words.word_runs(words.Words(own[i], np.array([0, len(own[i])])), SHINGLE)[0]) for i in kept]
    shared = shared or {"shingle": np.zeros(0, np.uint64), "count": np.zeros(0)}
    by_length: dict[int, list[int]] = {}
    for k, i in enumerate(kept):
        by_length.setdefault(round(np.log(len(own[i])) / np.log(LENGTH_STEP)), []).append(k)
    groups = []
    for members in by_length.values():
        window = round(float(np.median([len(own[kept[k]]) for k in members])))
        prints = np.concatenate([fingerprints(s := pair_sums(own[kept[k]]), np.array([0]), np.array([len(s) - 1])) for k in members])
        groups.append(ItemGroup(window, members, prints, _near_blocks(prints, radius)))
    return ItemIndex([items[i][0] for i in kept], [len(own[i]) for i in kept], runs, shared["shingle"], 1 / shared["count"], groups,
                     cut_pieces([own[i] for i in kept], min_similarity))


def _candidates(found: words.Words, index: ItemIndex, radius: int) -> set[tuple[int, int]]:
    """``(first word, item)`` of all windows within the radius of an item, and of all places around a piece of one."""
    out, n = set(), len(found.hashes)
    text = found.text_of_word()
    longest = max((g.window for g in [*index.groups, *index.pieces]), default=0)
    for begin in range(0, n, STRETCH):
        part = found.hashes[begin:begin + STRETCH + longest]
        if len(part) < 2:
            continue
        sums = pair_sums(part)
        for group in index.groups:
            count = min(STRETCH, len(part) - group.window + 1)
            if count <= 0:
                continue
            prints = fingerprints(sums, slice(0, count), slice(group.window - 1, group.window - 1 + count))
            blocks = prints.view(np.uint16).reshape(-1, 4)
            hit = group.near[0][blocks[:, 0]]
            for b in range(1, 4):
                hit |= group.near[b][blocks[:, b]]
            at = np.flatnonzero(hit)
            prints = prints[at]
            for item, own in zip(group.members, group.prints):
                for s in at[np.bitwise_count(prints ^ own) <= radius] + begin:
                    if text[s] == text[s + group.window - 1]:
                        out.add((int(s), item))
        for group in index.pieces:
            count = min(STRETCH, len(part) - group.window + 1)
            if count <= 0:
                continue
            prints = fingerprints(sums, slice(0, count), slice(group.window - 1, group.window - 1 + count))
            at = np.flatnonzero(group.known[prints.view(np.uint16)[::4]])
            low, high = (np.searchsorted(group.prints, prints[at], side) for side in ("left", "right"))
            for s, a, b in zip(at[low < high] + begin, low[low < high], high[low < high]):
                if text[s] == text[s + group.window - 1]:
                    starts = np.maximum(s - group.places[a:b], found.offsets[text[s]])
                    out.update(zip(starts.tolist(), group.items[a:b].tolist()))
    # A text shorter than a window is a window of its own.
    sizes = np.diff(found.offsets)
    for group in index.groups:
        for i in np.flatnonzero((sizes < group.window) & (sizes >= max(SHINGLE, MIN_SIMILARITY * group.window / LENGTH_STEP))):
            start, stop = found.offsets[i], found.offsets[i + 1]
            sums = pair_sums(found.hashes[start:stop])
            own = fingerprints(sums, np.array([0]), np.array([len(sums) - 1]))
            out.update((int(start), k) for k, p in zip(group.members, group.prints) if np.bitwise_count(own ^ p)[0] <= radius)
    return out


def best_window(around: np.ndarray, own: np.ndarray, weigh: Callable[[np.ndarray], np.ndarray], min_similarity: float) -> tuple[float, int]:
    """Similarity and first shingle of the window most like an item's ``own`` shingles; ``(0.0, 0)`` if none is similar enough."""
    n, weight, whole = len(own), weigh(around), weigh(own).sum()
    inside = (own[np.minimum(np.searchsorted(own, around), n - 1)] == around) * weight
    if inside.sum() < min_similarity * whole:
        return 0.0, 0
    # The best window may be a little shorter or longer than the item.
    inside, weight = (np.concatenate([[0], np.cumsum(x)]) for x in (inside, weight))
    windows = []
    for width in range(max(1, int(n * min_similarity)), min(len(around), int(n / min_similarity) + 1) + 1):
        common = inside[width:] - inside[:-width]
        similarity = common / (weight[width:] - weight[:-width] + whole - common)
        windows.append((similarity.max(), -width, int(similarity.argmax())))
    if not windows:
        return 0.0, 0
    _, width, at = max(windows)
    window = np.unique(around[at:at - width])
    common = weigh(np.intersect1d(window, own, assume_unique=True)).sum()
    similarity = common / (weigh(window).sum() + whole - common)
    return (float(similarity), at) if similarity >= min_similarity else (0.0, 0)


def find_items(found: words.Words, index: ItemIndex, radius: int = RADIUS, min_similarity: float = MIN_SIMILARITY) -> dict[tuple[int, int], tuple[float, int]]:
    """``(text, item) -> (similarity, first word)`` of the best window of each text for each item it holds."""
    best: dict[tuple[int, int], tuple[float, int]] = {}
    candidates = _candidates(found, index, radius)
    if not candidates:
        return best
    runs, first = words.word_runs(found, SHINGLE)
    compared: dict[int, int] = {}
    measures = [lambda shingles: np.ones(len(shingles)), *[index.weigh] * bool(len(index.shared))]
    for start, item in sorted(candidates):
        n = index.lengths[item] - SHINGLE + 1
        text = int(np.searchsorted(found.offsets, start, side="right")) - 1
        # The stretch compared around one candidate covers those just behind it.
        if start < compared.get(item, -1):
            continue
        compared[item] = min(start + 1 + n // 8, int(found.offsets[text + 1]))
        low, high = np.searchsorted(first, (max(found.offsets[text], start - n // 4), min(found.offsets[text + 1], start + n + n // 2)))
        if low == high:
            continue
        similarity, at = max((best_window(runs[low:high], index.shingles[item], weigh, min_similarity) for weigh in measures), key=lambda x: x[0])
        if similarity > best.get((text, item), (0.0, 0))[0]:
            best[text, item] = similarity, int(first[low + at] - found.offsets[text])
    return best


def find_benchmark_items(spark: SparkSession, documents: DataFrame, benchmark: DataFrame, radius: int = RADIUS,
                         min_similarity: float = MIN_SIMILARITY) -> DataFrame:
    """``key, item_id, first_word, similarity``: each benchmark item found in each text.

    ``documents`` has ``key, text`` and ``benchmark`` has ``item_id, text``;
    other columns are ignored.  Similarity is the Jaccard similarity of five-word
    shingles between the item and the best window of about its length, plain or
    with a shingle of n different items weighing 1/n, whichever is larger; letter
    case and signs don't matter.  Items go to the tasks in groups of
    bounded size, each with its own pass over the documents.

    Null texts count as empty and hold nothing.  Items of fewer than five words
    take no part, as they can't be told from ordinary prose.  Repeated items and
    repeated rows are reported each time.
    """
    ship_package(spark)
    items = benchmark.select("item_id", "text")
    passes = max(1, -(-items.count() // ITEMS_PER_PASS))
    schema = T.StructType([T.StructField("key", documents.schema["key"].dataType), T.StructField("item_id", items.schema["item_id"].dataType),
                           T.StructField("first_word", T.LongType()), T.StructField("similarity", T.DoubleType())])
    counts = f"{new_work_dir(spark, 'shingles')}/shared"
    item_shingles(items).groupBy("shingle").count().filter("count > 1").write.parquet(counts)
    result = None
    for number in range(passes):
        part = items.filter(F.pmod(F.xxhash64("item_id", "text"), F.lit(passes)) == number)
        chosen, common = part.collect(), spark.read.parquet(counts)
        if passes > 1:
            common = common.join(item_shingles(part), "shingle", "left_semi")
        common = common.toArrow()
        values = common["shingle"].to_numpy().view(np.uint64)
        order = np.argsort(values)
        common = {"shingle": values[order], "count": common["count"].to_numpy()[order]}
        shared = spark.sparkContext.broadcast(index_items([(r["item_id"], r["text"]) for r in chosen], radius, min_similarity, common))

        def search(batches, shared=shared):
            index = shared.value
            for batch in batches:
                column, keys = words.string_column(batch.column("text")), batch.column("key")
                for start, stop in words.pieces(column):
                    found = words.split_words(column.slice(start, stop - start), words.BY_LETTERS_AND_DIGITS, fold_case=True)
                    hits = find_items(found, index, radius, min_similarity)
                    if hits:
                        rows = [(keys[start + text].as_py(), index.ids[item], at, similarity) for (text, item), (similarity, at) in hits.items()]
                        yield pa.RecordBatch.from_arrays([pa.array(x, t) for x, t in zip(zip(*rows), types)], schema.names)

        from pyspark.sql.pandas.types import to_arrow_schema
        types = to_arrow_schema(schema).types
        found = documents.select("key", "text").mapInArrow(search, schema)
        result = found if result is None else result.unionByName(found)
    return result


def clean_documents(spark: SparkSession, documents: DataFrame, benchmark: DataFrame, **settings) -> DataFrame:
    """The documents that hold no benchmark item, with all their columns.  Odd input is treated as ``find_benchmark_items`` says."""
    leaked = find_benchmark_items(spark, documents.select(F.xxhash64("text").alias("key"), "text"), benchmark, **settings)
    return documents.join(leaked.select("key").distinct(), F.xxhash64(documents["text"]) == F.col("key"), "left_anti")


def find_contamination(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Every benchmark item found in every document: ``doc_id, item_id, first_word, similarity``."""
    documents = read_table(spark, tables_dir, "documents").select(F.col("doc_id").alias("key"), "text")
    return find_benchmark_items(spark, documents, read_table(spark, tables_dir, "benchmark")).withColumnRenamed("key", "doc_id")

"""Near-duplicate texts by an n-gram Jaccard join with Bayesian pruning.

Texts with the same words are one node.  Banded MinHash signatures propose pairs
of nodes; a pair's signatures are compared a few values at a time, and the pair
is dropped as soon as the probability that it reaches the threshold, given the
matches so far, falls below a tolerance.  The others are compared exactly on
their sets of five-word shingles.
"""

from __future__ import annotations

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from kestrel.config import new_work_dir, ship_package
from kestrel.llm import words
from kestrel.llm.components import connected_components
from kestrel.sources.tables import read_table

SHINGLE = 5
THRESHOLD = 0.8
#: Each band is one bucket key over ``ROWS`` MinHash values; a pair at the threshold
#: shares no band with probability (1 - 0.8 ** 5) ** 25, below 1 in 20,000.
ROWS, BANDS = 5, 25
#: MinHash values compared between two decisions, and the probability below which a pair is dropped.
STEP, TOLERANCE = 25, 1e-4
#: Up to this many texts, the pairs of a bucket or class are listed as rows; larger ones are compared in blocks.
SMALL_GROUP = 16
#: Texts, and bytes of text, that a block holds on average; one task compares two blocks.
BLOCK, BLOCK_BYTES = 512, 8 << 20

_MULTIPLIERS = np.random.default_rng(7).integers(1, 1 << 63, ROWS * BANDS, dtype=np.uint64) | np.uint64(1)


def shingle_sets(found: words.Words) -> tuple[np.ndarray, np.ndarray]:
    """Shingle hashes of each text and their offsets; a text of 1 to 4 words is one shingle."""
    runs, first = words.word_runs(found, SHINGLE)
    offsets, sizes = np.searchsorted(first, found.offsets), np.diff(found.offsets)
    short = np.flatnonzero((sizes > 0) & (sizes < SHINGLE))
    if len(short):
        place = np.arange(SHINGLE, dtype=np.uint64) * np.uint64(0x9E3779B97F4A7C15)
        whole = [words.mix(found.hashes[found.offsets[i]:found.offsets[i + 1]] + place[:sizes[i]]).sum(dtype=np.uint64) for i in short]
        runs = np.insert(runs, offsets[short], np.array(whole, np.uint64))
        added = np.zeros(len(sizes), np.int64)
        added[short] = 1
        offsets = offsets + np.concatenate([[0], np.cumsum(added)])
    return runs, offsets


def sign_texts(documents: DataFrame) -> DataFrame:
    """``text_key, node, signature`` for each text that has words.

    ``node`` identifies the sequence of words, whatever the case and signs.
    """
    def sign(batches):
        for batch in batches:
            column, keys = words.string_column(batch.column("text")), batch.column("text_key")
            for start, stop in words.pieces(column):
                found = words.split_words(column.slice(start, stop - start), words.BY_LETTERS_AND_DIGITS, fold_case=True)
                runs, offsets = shingle_sets(found)
                filled = np.flatnonzero(np.diff(offsets) > 0)
                if not len(filled):
                    continue
                at = offsets[:-1][filled]
                # The order of the words counts: every shingle is mixed with its place.
                place = np.arange(len(runs)) - np.repeat(offsets[:-1], np.diff(offsets))
                nodes = words.mix(np.add.reduceat(words.mix(runs + place.astype(np.uint64) * np.uint64(0x9E3779B97F4A7C15)), at))
                values = np.empty((len(filled), ROWS * BANDS), np.uint32)
                for k, multiplier in enumerate(_MULTIPLIERS):
                    values[:, k] = np.minimum.reduceat((runs * multiplier) >> np.uint64(32), at)
                yield pa.RecordBatch.from_arrays([keys.slice(start, stop - start).take(pa.array(filled)), pa.array(nodes.view(np.int64)),
                                                  pa.array([row.tobytes() for row in values], pa.binary())], ["text_key", "node", "signature"])

    return documents.select("text_key", "text").mapInArrow(sign, "text_key long, node long, signature binary")


def least_matches(threshold: float = THRESHOLD, tolerance: float = TOLERANCE) -> list[tuple[int, int]]:
    """``(values compared, matches needed)``: with fewer, P(similarity >= threshold | matches) is below the tolerance.

    Before any comparison every similarity from 0 to 1 is equally likely.
    """
    grid = (np.arange(20_000) + 0.5) / 20_000
    needed = []
    for n in range(STEP, ROWS * BANDS + 1, STEP):
        for matches in range(n + 1):
            log_weight = matches * np.log(grid) + (n - matches) * np.log1p(-grid)
            weight = np.exp(log_weight - log_weight.max())
            if weight[grid >= threshold].sum() >= tolerance * weight.sum():
                needed.append((n, matches))
                break
    return needed


def _signatures(column: pa.Array) -> np.ndarray:
    return np.frombuffer(b"".join(column.to_pylist()), np.uint32).reshape(-1, ROWS * BANDS)


def prune_pairs(pairs: DataFrame, threshold: float) -> DataFrame:
    """Keeps the pairs ``a, b`` whose signatures ``sign_a, sign_b`` still allow the threshold."""
    needed = least_matches(threshold)

    def prune(batches):
        for batch in batches:
            for start in range(0, batch.num_rows, 10_000):
                part = batch.slice(start, 10_000)
                left, right = _signatures(part.column("sign_a")), _signatures(part.column("sign_b"))
                alive, matches = np.arange(part.num_rows), np.zeros(part.num_rows, int)
                for n, least in needed:
                    matches = matches + (left[alive, n - STEP:n] == right[alive, n - STEP:n]).sum(1)
                    alive, matches = alive[matches >= least], matches[matches >= least]
                yield part.select(["a", "b"]).take(pa.array(alive))

    return pairs.select("a", "b", "sign_a", "sign_b").mapInArrow(prune, "a long, b long")


def _sets_of(column: pa.Array) -> list[np.ndarray]:
    """The set of shingles of each text, hashed in pieces of bounded size."""
    sets = []
    for start, stop in words.pieces(column):
        runs, at = shingle_sets(words.split_words(column.slice(start, stop - start), words.BY_LETTERS_AND_DIGITS, True))
        sets += [np.unique(runs[a:b]) for a, b in zip(at[:-1], at[1:])]
    return sets


def _links_of_blocks(table: pa.Table, needed: list[tuple[int, int]], threshold: float, apart: bool) -> tuple[np.ndarray, np.ndarray]:
    """Both ends of every link between two blocks of a group; only between different components if ``apart``."""
    nodes, parts = table["node"].to_numpy(), table["component"].to_numpy()
    signs, own = _signatures(table["signature"]), table["own"].to_numpy()
    first, second = table["i"][0].as_py(), table["j"][0].as_py()
    left, right = np.flatnonzero(own == first), np.flatnonzero(own == second)
    sets = _sets_of(words.string_column(table["text"].combine_chunks()))
    sizes = np.array([len(x) for x in sets])
    starts = np.cumsum(sizes) - sizes
    known, shingles = np.unique(np.concatenate(sets), return_inverse=True)
    found_a, found_b = [np.zeros(0, np.int64)], [np.zeros(0, np.int64)]
    for x in left:
        alive = right[parts[right] != parts[x]] if apart else right
        if first == second:
            alive = alive[alive > x]
        matches = np.zeros(len(alive), int)
        for n, least in needed:
            matches = matches + (signs[alive, n - STEP:n] == signs[x, n - STEP:n]).sum(1)
            alive, matches = alive[matches >= least], matches[matches >= least]
        if len(alive):
            marked = np.zeros(len(known), np.int64)
            marked[shingles[starts[x]:starts[x] + sizes[x]]] = 1
            common = np.add.reduceat(marked[shingles], starts)[alive]
            alive = alive[common >= threshold * (sizes[x] + sizes[alive] - common)]
        found_a.append(np.full(len(alive), nodes[x]))
        found_b.append(nodes[alive])
    return np.concatenate(found_a), np.concatenate(found_b)


def _compare_blocks(threshold: float):
    """Returns the links between different components in two blocks of one large bucket.

    Near copies just below the threshold survive pruning in great numbers, so
    they are compared exactly here, and only links leave the task.
    """
    needed = least_matches(threshold)

    def compare(table: pa.Table) -> pa.Table:
        a, b = _links_of_blocks(table, needed, threshold, apart=True)
        return pa.table({"a": np.minimum(a, b), "b": np.maximum(a, b)})

    return compare


def _count_blocks(threshold: float):
    """Counts the links that each text has between two blocks of one large class; no pair leaves the task."""
    needed = least_matches(threshold)

    def count(table: pa.Table) -> pa.Table:
        nodes, links = np.unique(np.concatenate(_links_of_blocks(table, needed, threshold, apart=False)), return_counts=True)
        return pa.table({"node": nodes, "n_links": links.astype(np.int64)})

    return count


def verify_pairs(pairs: DataFrame, texts: DataFrame, threshold: float) -> DataFrame:
    """The pairs ``a, b`` whose shingle sets reach the threshold, compared exactly.  ``texts`` has ``node, text``."""
    def verify(batches):
        for batch in batches:
            columns = [words.string_column(batch.column(name)) for name in ("text_a", "text_b")]
            for start, stop in words.pieces(columns[0]):
                sets = [shingle_sets(words.split_words(c.slice(start, stop - start), words.BY_LETTERS_AND_DIGITS, True)) for c in columns]
                same = np.zeros(stop - start, bool)
                for i in range(stop - start):
                    x, y = (np.unique(runs[at[i]:at[i + 1]]) for runs, at in sets)
                    if min(len(x), len(y)) >= threshold * max(len(x), len(y)):
                        common = len(x) + len(y) - len(np.unique(np.concatenate([x, y])))
                        same[i] = common >= threshold * (len(x) + len(y) - common)
                yield batch.slice(start, stop - start).select(["a", "b"]).filter(pa.array(same))

    side = lambda name: texts.select(F.col("node").alias(name), F.col("text").alias(f"text_{name}"))
    return pairs.join(side("a"), "a").join(side("b"), "b").select("a", "b", "text_a", "text_b").mapInArrow(verify, "a long, b long")


def duplicate_classes(spark: SparkSession, documents: DataFrame, threshold: float = THRESHOLD, count_links: bool = True) -> DataFrame:
    """``text_key, node, class, n_links`` for every distinct text with words among ``documents``.

    ``text_key`` is ``xxhash64(text)``.  Texts whose shingle sets are at least
    ``threshold`` similar are linked, and linked texts share a class, directly
    or through others.  ``n_links`` counts all other texts that a text is
    similar to; without ``count_links`` that column and its work are left out.

    Every text is first compared with the leader of each of its buckets, which
    differs by band.  Pairs that share a bucket but not yet a class are compared
    next, so classes are complete.  Links are then counted inside each class.
    Tasks compare large classes block by block and return only counts, so a
    large group of near copies never spreads into all its pairs.
    """
    ship_package(spark)
    work = new_work_dir(spark, "jaccard-join")
    keyed = documents.select(F.xxhash64("text").alias("text_key"), "text").filter(F.length("text") > 0)
    sign_texts(keyed).write.parquet(f"{work}/texts")
    signed = spark.read.parquet(f"{work}/texts")
    signed.groupBy("node").agg(F.min("text_key").alias("text_key"), F.first("signature").alias("signature")).write.parquet(f"{work}/nodes")
    nodes = spark.read.parquet(f"{work}/nodes")

    def pruned(pairs: DataFrame) -> DataFrame:
        side = lambda name: nodes.select(F.col("node").alias(name), F.col("signature").alias(f"sign_{name}"))
        return prune_pairs(pairs.join(side("a"), "a").join(side("b"), "b"), threshold)

    def texts_of(wanted: DataFrame, name: str) -> DataFrame:
        """``node, text`` of the nodes in ``wanted``."""
        keys = wanted.distinct().join(nodes.select("node", "text_key"), "node")
        keyed.join(keys, "text_key").dropDuplicates(["node"]).select("node", "text").write.parquet(f"{work}/{name}")
        return spark.read.parquet(f"{work}/{name}")

    def verified(pairs: DataFrame, name: str) -> DataFrame:
        """Keeps the pairs and, of these, the links, found by comparing the texts of their nodes."""
        pairs.write.parquet(f"{work}/{name}-pairs")
        pairs = spark.read.parquet(f"{work}/{name}-pairs")
        texts = texts_of(pairs.select(F.col("a").alias("node")).union(pairs.select("b")), f"{name}-texts")
        verify_pairs(pairs, texts, threshold).write.parquet(f"{work}/{name}")
        return spark.read.parquet(f"{work}/{name}")

    def pairs_within(groups: DataFrame, apart: bool) -> DataFrame:
        """Pairs ``a < b`` of each small group's ``own`` array of ``(node, component)``; only of different components if ``apart``."""
        pairs = (groups.select("own", F.posexplode("own").alias("i", "x"))
                 .select("x", F.explode(F.slice("own", F.col("i") + 2, F.size("own"))).alias("y")))
        pairs = pairs.filter("x.component != y.component") if apart else pairs
        return pairs.select(F.col("x.node").alias("a"), F.col("y.node").alias("b")).distinct()

    def in_blocks(groups: DataFrame, name: str):
        """Deals the nodes of each ``group`` into blocks, and groups every two blocks of it for one task."""
        signed_texts = nodes.select("node", "signature").join(texts_of(groups.select("node"), f"{name}-texts"), "node")
        groups.join(signed_texts, "node").write.parquet(f"{work}/{name}")
        filed = spark.read.parquet(f"{work}/{name}")
        blocks = F.ceil(F.greatest(F.count("*") / BLOCK, F.sum(F.octet_length("text")) / BLOCK_BYTES))
        dealt = (filed.join(filed.groupBy("group").agg(blocks.alias("blocks")), "group")
                 .withColumn("own", F.pmod(F.xxhash64("node"), "blocks"))
                 .withColumn("other", F.explode(F.sequence(F.lit(0).cast("long"), F.col("blocks") - 1))))
        return dealt.select("group", "node", "component", "signature", "text", "own", F.least("own", "other").alias("i"),
                            F.greatest("own", "other").alias("j")).groupBy("group", "i", "j")

    bands = F.array(*[F.xxhash64(F.lit(b), F.substring("signature", 1 + 4 * ROWS * b, 4 * ROWS)) for b in range(BANDS)])
    members = nodes.select("node", F.posexplode(bands).alias("band", "bucket"))
    order = F.struct(F.xxhash64("node", "band").alias("order"), "node")
    members.groupBy("bucket").agg(F.count("*").alias("n"), F.min(order)["node"].alias("leader")).filter("n > 1").write.parquet(f"{work}/leaders")
    members.select("node", "bucket").join(spark.read.parquet(f"{work}/leaders"), "bucket").write.parquet(f"{work}/buckets")
    buckets = spark.read.parquet(f"{work}/buckets")
    to_leader = buckets.filter("node != leader").select(F.least("node", "leader").alias("a"), F.greatest("node", "leader").alias("b")).distinct()
    links = verified(pruned(to_leader), "leader-links")
    classes = connected_components(spark, links, f"{work}/leader-classes")

    # Buckets that still hold several classes: compare across these.
    placed = buckets.filter("n > 2").join(classes, "node", "left").withColumn("component", F.coalesce("component", "node"))
    mixed = placed.groupBy("bucket").agg(F.min("component").alias("low"), F.max("component").alias("high")).filter("low != high").select("bucket")
    placed.join(mixed, "bucket").select("bucket", "n", "node", "component").write.parquet(f"{work}/mixed")
    mixed = spark.read.parquet(f"{work}/mixed")
    member = F.struct("node", "component")
    small = mixed.filter(F.col("n") <= SMALL_GROUP).groupBy("bucket").agg(F.array_sort(F.collect_list(member)).alias("own"))
    large = mixed.filter(F.col("n") > SMALL_GROUP).select(F.col("bucket").alias("group"), "node", "component")
    (in_blocks(large, "large-buckets").applyInArrow(_compare_blocks(threshold), "a long, b long").distinct()
     .write.parquet(f"{work}/large-links"))
    rest = verified(pruned(pairs_within(small, apart=True)), "small-links").unionByName(spark.read.parquet(f"{work}/large-links"))
    if not rest.isEmpty():
        links = links.unionByName(rest).distinct()
        classes = connected_components(spark, links, f"{work}/classes")

    texts = signed.select("text_key", "node").distinct()
    if not count_links:
        return texts.join(classes, "node", "left").select("text_key", "node", F.coalesce("component", "node").alias("class"))

    # Count the links inside each class; the two texts of a pair have one each.
    classes.join(classes.groupBy("component").agg(F.count("*").alias("n")), "component").write.parquet(f"{work}/sized")
    sized = spark.read.parquet(f"{work}/sized")
    few = sized.filter(F.col("n").between(3, SMALL_GROUP))
    every = pairs_within(few.groupBy("component").agg(F.array_sort(F.collect_list(member)).alias("own")), apart=False)
    linked = links.join(few.select(F.col("node").alias("a")), "a", "left_semi").select("a", "b")
    linked = linked.unionByName(verified(every.join(links, ["a", "b"], "left_anti"), "other-links"))
    many = sized.filter(F.col("n") > SMALL_GROUP).select(F.col("component").alias("group"), "node", "component")
    counted = in_blocks(many, "large-classes").applyInArrow(_count_blocks(threshold), "node long, n_links long")
    one = F.lit(1).cast("long").alias("n_links")
    degrees = (linked.select(F.col("a").alias("node"), one).union(linked.select("b", one))
               .union(sized.filter("n = 2").select("node", one)).union(counted)
               .groupBy("node").agg(F.sum("n_links").alias("n_links")))
    known = classes.join(degrees, "node")
    return (texts.join(known, "node", "left")
            .select("text_key", "node", F.coalesce("component", "node").alias("class"), F.coalesce("n_links", F.lit(0)).alias("n_links")))


def near_duplicates(spark: SparkSession, documents: DataFrame, threshold: float = THRESHOLD) -> DataFrame:
    """One row per row of ``documents`` (``doc_id, text``): ``doc_id, class_id, class_size, n_links``.

    ``class_id`` is the smallest ``doc_id`` of the document's class of near
    duplicates, and ``class_size`` the number of rows in it.  Texts with the
    same words, whatever the case and signs, are copies; ``n_links`` counts
    other texts only.  A text of one to four words is similar only to copies.

    Null texts and texts without words are alone: their ``class_id`` is their
    own ``doc_id``.  Repeated rows are copies of each other.  Rows with a null
    ``doc_id`` take part, but name a class only if it has no other.  Other
    columns are ignored.
    """
    work = new_work_dir(spark, "near-duplicates")
    duplicate_classes(spark, documents, threshold).write.parquet(f"{work}/classes")
    classes = spark.read.parquet(f"{work}/classes")
    placed = documents.select("doc_id", F.xxhash64("text").alias("text_key")).join(classes, "text_key", "left")
    names = (placed.filter("class is not null").groupBy("class")
             .agg(F.min("doc_id").alias("class_id"), F.count("*").alias("class_size")))
    return placed.join(names, "class", "left").select(
        "doc_id", F.when(F.col("class").isNull(), F.col("doc_id")).otherwise(F.col("class_id")).alias("class_id"),
        F.coalesce("class_size", F.lit(1)).alias("class_size"), F.coalesce("n_links", F.lit(0)).alias("n_links"))


def one_per_class(spark: SparkSession, documents: DataFrame, threshold: float = THRESHOLD) -> DataFrame:
    """One document of each class of near duplicates, with all columns: the one with the smallest ``doc_id``.

    Of rows that are equal in id and text one stays.  Texts without words all
    stay, as they are nobody's duplicate.
    """
    work = new_work_dir(spark, "one-per-class")
    duplicate_classes(spark, documents, threshold, count_links=False).write.parquet(f"{work}/classes")
    classes = spark.read.parquet(f"{work}/classes")
    order = F.struct(F.col("doc_id").isNull().alias("last"), "doc_id", "text_key")
    placed = documents.select("doc_id", F.xxhash64("text").alias("text_key")).join(classes, "text_key")
    chosen = placed.groupBy("class").agg(F.min(order).alias("best")).select(
        F.col("best.doc_id").alias("_id"), F.col("best.text_key").alias("_key"))
    key = F.xxhash64("text")
    kept = (documents.join(chosen, documents["doc_id"].eqNullSafe(F.col("_id")) & (key == F.col("_key")), "left_semi")
            .dropDuplicates(["doc_id", "text"]))
    return kept.unionByName(documents.join(classes.select("text_key"), key == F.col("text_key"), "left_anti"))


def find_near_duplicates(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Class and links of every document of the ``documents`` table."""
    return near_duplicates(spark, read_table(spark, tables_dir, "documents"))

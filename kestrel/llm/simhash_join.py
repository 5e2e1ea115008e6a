"""Near-duplicate texts by SimHash fingerprints within a Hamming radius.

A fingerprint has 64 bits, each the majority of that bit over the hashes of all
three-word shingles.  Pairs within the radius are found by the generalised
pigeonhole principle: the bits are divided into parts, correlated bits together,
and every fingerprint gets a radius for each part (-1 skips the part) with
``sum(radius + 1) = radius + 1``.  Two fingerprints within the whole radius are then
within the radius of one part at least.  Dynamic programming over the parts picks
the radii that promise the fewest candidates, and the candidates are verified on
all bits.

Where every choice promises too many candidates, as among thousands of edited
copies of one text, a fingerprint takes all 64 bits as a single part and meets
others half way: two fingerprints within the radius share a code that differs from
each in half as many bits.  The work there grows with the number of fingerprints,
not of pairs.
"""

from __future__ import annotations

from itertools import combinations
from math import comb

import numpy as np
import pyarrow as pa
import xxhash
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from kestrel.config import new_work_dir, ship_package
from kestrel.llm import words
from kestrel.llm.components import connected_components
from kestrel.sources.tables import read_table

BITS = 64
SHINGLE = 3
RADIUS = 2
#: Hashes whose bits are counted at once.
CHUNK = 1 << 15
#: Rows at once while candidates are probed.
BATCH = 1 << 14


def simhash(text: bytes) -> int:
    """Fingerprint of a text in UTF-8: words by ASCII space, A to Z folded, repeated shingles counted each time."""
    found = text.lower().split()
    if not found:
        return 0
    joined = b" ".join(found)
    ends = np.cumsum([len(w) + 1 for w in found]) - 1
    starts = np.concatenate([[0], ends[:-1] + 1])
    last = max(0, len(found) - SHINGLE)
    view = memoryview(joined)
    digest = xxhash.xxh64_intdigest
    spans = zip(starts[:last + 1].tolist(), ends[min(SHINGLE, len(found)) - 1:].tolist())
    hashes = np.fromiter((digest(view[a:b], 42) for a, b in spans), np.uint64, last + 1)
    ones = np.zeros(BITS, np.int64)
    for at in range(0, len(hashes), CHUNK):
        octets = hashes[at:at + CHUNK].view(np.uint8).reshape(-1, 8)
        ones += np.unpackbits(octets, axis=1, bitorder="little").sum(0, dtype=np.int64)
    return int(((2 * ones > len(hashes)).astype(np.uint64) << np.arange(BITS, dtype=np.uint64)).sum())


def fingerprint_texts(documents: DataFrame) -> DataFrame:
    """``doc_id, print`` (a signed 64-bit number) for every row; null texts count as empty."""
    def sign(batches):
        for batch in batches:
            texts = words.string_column(batch.column("text")).cast(pa.large_binary())
            prints = np.fromiter((simhash(t.as_py()) for t in texts), np.uint64, len(texts))
            yield pa.RecordBatch.from_arrays([batch.column("doc_id"), pa.array(prints.view(np.int64))], ["doc_id", "print"])

    id_type = documents.schema["doc_id"].dataType.simpleString()
    return documents.select("doc_id", "text").mapInArrow(sign, f"doc_id {id_type}, print long")


def group_bits(together: np.ndarray, n: int, parts: int) -> list[list[int]]:
    """Divides the bits into parts of equal size, each grown from the strongest correlation left.

    ``together[i, j]`` counts the fingerprints, out of ``n``, in which bits i and j are both set.
    """
    share = together / max(1, n)
    ones = np.diag(share)
    spread = np.sqrt(np.maximum(ones * (1 - ones), 1e-12))
    strength = np.abs(share - np.outer(ones, ones)) / np.outer(spread, spread)
    np.fill_diagonal(strength, 0.0)
    left, found = list(range(BITS)), []
    for part in range(parts):
        size = len(left) // (parts - part)
        inner = strength[np.ix_(left, left)]
        own = [left[int(inner.max(1).argmax())]]
        while len(own) < size:
            rest = [b for b in left if b not in own]
            own.append(rest[int(strength[np.ix_(rest, own)].mean(1).argmax())])
        found.append(sorted(own))
        left = [b for b in left if b not in own]
    return found


def part_value(prints: np.ndarray, bits: list[int]) -> np.ndarray:
    """The chosen bits of each fingerprint, the first as the lowest."""
    value = np.zeros(len(prints), np.uint64)
    for place, bit in enumerate(bits):
        value |= ((prints >> np.uint64(bit)) & np.uint64(1)) << np.uint64(place)
    return value


def flips(width: int, radius: int) -> np.ndarray:
    """All patterns of at most ``radius`` set bits out of ``width``."""
    return np.array([sum(1 << b for b in own) for k in range(radius + 1) for own in combinations(range(width), k)], np.uint64)


def allot_radii(costs: np.ndarray, radius: int) -> tuple[np.ndarray, np.ndarray]:
    """The cheapest radius for each part, row by row, and its cost.

    ``costs[row, part, r]`` is the cost of searching a part within ``r - 1`` (so ``r = 0``
    skips it); the ``r`` of a row add up to ``radius + 1``.
    """
    rows, parts, _ = costs.shape
    total = np.full((rows, parts + 1, radius + 2), np.inf)
    total[:, 0, 0] = 0.0
    choice = np.zeros((rows, parts + 1, radius + 2), np.int8)
    for part in range(parts):
        for spent in range(radius + 2):
            offers = np.stack([total[:, part, spent - r] + costs[:, part, r] for r in range(spent + 1)], 1)
            choice[:, part + 1, spent] = offers.argmin(1)
            total[:, part + 1, spent] = offers.min(1)
    radii, spent, each = np.zeros((rows, parts), np.int64), np.full(rows, radius + 1), np.arange(rows)
    for part in reversed(range(parts)):
        radii[:, part] = choice[each, part + 1, spent]
        spent = spent - radii[:, part]
    return radii - 1, total[:, parts, radius + 1]


def choose_parts(n: int, radius: int) -> int:
    """The number of parts that promises the least work for ``n`` evenly spread fingerprints."""
    def work(parts):
        spare, width = radius + 1 - parts, BITS // parts       # one part gets the radius to spare
        probes = sum(comb(width, k) for k in range(spare + 1))
        return parts - 1 + probes + (parts - 1 + probes) * n / 2.0 ** width
    return min(range(1, radius + 2), key=work)


def _shared_codes(prints: np.ndarray, radius: int) -> np.ndarray:
    """Codes of each fingerprint; two share one exactly if they differ in at most ``radius`` bits."""
    near = flips(BITS, radius // 2)
    if radius % 2 == 0:
        return prints[:, None] ^ near
    # One differing bit is blanked out, and its number goes into the code.
    blanks = np.uint64(1) << np.arange(BITS, dtype=np.uint64)
    open_bit = (prints[:, None] & ~blanks)[:, :, None] ^ near
    return words.mix(open_bit + words.mix(blanks)[:, None]).reshape(len(prints), BITS * len(near))


def link_fingerprints(spark: SparkSession, prints: DataFrame, radius: int = RADIUS) -> DataFrame:
    """Links ``a, b`` that join all fingerprints (``print``, each once) within ``radius`` differing bits.

    Every link is a pair within the radius, and every pair within the radius is
    linked, directly or through others that are.
    """
    ship_package(spark)
    work = new_work_dir(spark, "simhash-links")
    distance = F.bit_count(F.col("a").bitwiseXOR(F.col("b")))

    def count_together(batches):
        n, together = 0, np.zeros((BITS, BITS))
        for batch in batches:
            octets = batch.column("print").to_numpy().view(np.uint8).reshape(-1, 8)
            bits = np.unpackbits(octets, axis=1, bitorder="little").astype(np.float32)
            together += bits.T @ bits
            n += len(bits)
        yield pa.RecordBatch.from_arrays([pa.array([0]), pa.array([n]), pa.array([together.ravel().tolist()])], ["key", "n", "together"])

    counted = prints.select("print").mapInArrow(count_together, "key long, n long, together array<double>")
    cells = (counted.select("n", F.posexplode("together").alias("cell", "value")).groupBy("cell")
             .agg(F.sum("value").alias("value"), F.sum("n").alias("n")).collect())
    together, n = np.zeros(BITS * BITS), 0
    for row in cells:
        together[row["cell"]], n = row["value"], row["n"]
    parts = group_bits(together.reshape(BITS, BITS), n, choose_parts(n, radius))
    widths = [len(bits) for bits in parts]

    def divide(batches):
        for batch in batches:
            own = batch.column("print").to_numpy()
            values = np.stack([part_value(own.view(np.uint64), bits).view(np.int64) for bits in parts], 1)
            yield pa.RecordBatch.from_arrays([pa.array(np.repeat(own, len(parts))), pa.array(np.tile(np.arange(len(parts)), len(own))),
                                              pa.array(values.ravel())], ["print", "part", "value"])

    prints.select("print").mapInArrow(divide, "print long, part long, value long").write.parquet(f"{work}/index")
    index = spark.read.parquet(f"{work}/index")
    index.groupBy("part", "value").agg(F.count("*").alias("n")).write.parquet(f"{work}/sizes")
    sizes = spark.read.parquet(f"{work}/sizes")
    met = (index.join(sizes, ["part", "value"]).groupBy("print")
           .agg(F.transform(F.array_sort(F.collect_list(F.struct("part", "n"))), lambda x: x["n"]).alias("sizes")))
    halfway = len(_shared_codes(np.zeros(1, np.uint64), radius)[0])

    def probe(batches):
        for whole in batches:
            for at in range(0, whole.num_rows, BATCH):
                batch = whole.slice(at, BATCH)
                own = batch.column("print").to_numpy()
                met = np.array(batch.column("sizes").to_pylist(), float)
                # Neighbouring values may hold as many as the fullest value met: edited copies of one text keep together.
                costs = np.zeros((len(own), len(parts), radius + 2))
                for part, width in enumerate(widths):
                    for r in range(radius + 1):
                        around = sum(comb(width, k) for k in range(r + 1))
                        costs[:, part, r + 1] = around + (met.max(1) if r else met[:, part]) + around * n / 2.0 ** width
                radii, cost = allot_radii(costs, radius)
                crowded = cost > 2 * halfway
                codes = _shared_codes(own[crowded].view(np.uint64), radius)
                found = [(np.repeat(own[crowded], codes.shape[1]), np.full(codes.size, -1), codes.ravel())]
                for part, bits in enumerate(parts):
                    for r in range(radius + 1):
                        asking = own[~crowded & (radii[:, part] == r)]
                        values = part_value(asking.view(np.uint64), bits)[:, None] ^ flips(len(bits), r)
                        found.append((np.repeat(asking, values.shape[1]), np.full(values.size, part), values.ravel()))
                yield pa.RecordBatch.from_arrays([pa.array(np.concatenate([f[0] for f in found])), pa.array(np.concatenate([f[1] for f in found])),
                                                  pa.array(np.concatenate([f[2] for f in found]).view(np.int64))], ["a", "part", "value"])

    met.mapInArrow(probe, "a long, part long, value long").write.parquet(f"{work}/probes")
    probes = spark.read.parquet(f"{work}/probes")
    by_part = (probes.filter("part >= 0").join(index.withColumnRenamed("print", "b"), ["part", "value"])
               .filter((F.col("a") != F.col("b")) & (distance <= radius)).select("a", "b"))
    halves = probes.filter("part < 0").select("a", "value")
    halves.groupBy("value").agg(F.min("a").alias("b"), F.count("*").alias("n")).filter("n > 1").write.parquet(f"{work}/shared")
    by_code = (halves.join(spark.read.parquet(f"{work}/shared"), "value")
               .filter((F.col("a") != F.col("b")) & (distance <= radius)).select("a", "b"))
    return by_part.union(by_code).select(F.least("a", "b").alias("a"), F.greatest("a", "b").alias("b")).distinct()


def simhash_components(spark: SparkSession, documents: DataFrame, radius: int = RADIUS) -> DataFrame:
    """One row per row of ``documents`` (``doc_id, text``): ``doc_id, fingerprint, component_id``.

    Documents whose fingerprints differ in at most ``radius`` bits are linked;
    ``component_id`` is the smallest ``doc_id`` reachable over links, itself included.
    A text of one or two words is one shingle.  Null, empty and blank texts have the
    fingerprint zero and are linked like any other.  Repeated rows stay.  A null
    ``doc_id`` takes part but names a component only if it has no other id.  Other
    columns are ignored.
    """
    ship_package(spark)
    work = new_work_dir(spark, "simhash")
    fingerprint_texts(documents).write.parquet(f"{work}/prints")
    prints = spark.read.parquet(f"{work}/prints")
    prints.groupBy("print").agg(F.min("doc_id").alias("first_id")).write.parquet(f"{work}/distinct")
    distinct = spark.read.parquet(f"{work}/distinct")
    links = link_fingerprints(spark, distinct, radius)
    components = connected_components(spark, links, f"{work}/components").withColumnRenamed("node", "print")
    placed = distinct.join(components, "print", "left").withColumn("component", F.coalesce("component", "print"))
    placed.write.parquet(f"{work}/placed")
    placed = spark.read.parquet(f"{work}/placed")
    named = placed.join(placed.groupBy("component").agg(F.min("first_id").alias("component_id")), "component")
    named.select("print", "component_id").write.parquet(f"{work}/named")
    return prints.join(spark.read.parquet(f"{work}/named"), "print").select(
        "doc_id", F.lower(F.lpad(F.hex("print"), 16, "0")).alias("fingerprint"), "component_id")


def link_documents(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Fingerprint and component of every document of the ``documents`` table."""
    return simhash_components(spark, read_table(spark, tables_dir, "documents"))

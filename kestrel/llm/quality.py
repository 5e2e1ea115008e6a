"""A quality classifier on random-indexing word vectors.

Random indexing gives every word a sparse random index vector; a word's context
vector is the sum of the index vectors of its neighbours over the whole corpus.
Context vectors are pooled per document, and a small two-layer network turns the
pool into a probability, calibrated by a temperature on documents it was not
fitted to.
"""

from __future__ import annotations

from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from kestrel.config import new_work_dir, ship_package
from kestrel.llm import words
from kestrel.sources.tables import read_table

#: Words share context vectors by hash, so the table has a fixed size however large the vocabulary is.
SLOTS = 1 << 15
DIMENSIONS = 32
NONZERO = 4
BLOCKS = 32
#: Labelled documents the network is fitted to, at most about.
SAMPLE = 20_000


def _index_vectors() -> tuple[np.ndarray, np.ndarray]:
    """Places and signs of the few non-zero entries of each slot's index vector."""
    rng = np.random.default_rng(11)
    places = rng.permuted(np.tile(np.arange(DIMENSIONS), (SLOTS, 1)), axis=1)[:, :NONZERO]
    return places, np.tile(np.where(np.arange(NONZERO) % 2 == 0, 1.0, -1.0), (SLOTS, 1))


def _slots(column: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """Slot of every word (letters, digits and signs apart, case kept), and where each text's words start."""
    found = words.split_words(column, words.BY_KIND, fold_case=False)
    return (found.hashes & np.uint64(SLOTS - 1)).astype(np.int64), found.offsets


def _sum_contexts(batches):
    """One partition's context vectors, as blocks of slots."""
    places, signs = _index_vectors()
    total = np.zeros(SLOTS * DIMENSIONS)
    for batch in batches:
        column = words.string_column(batch.column("text"))
        for start, stop in words.pieces(column, 4 * words.PIECE_BYTES):
            slots, offsets = _slots(column.slice(start, stop - start))
            together = np.ones(max(0, len(slots) - 1), bool)
            ends = offsets[1:-1]
            together[ends[(ends > 0) & (ends < len(slots))] - 1] = False
            left, right = slots[:-1][together], slots[1:][together]
            for word, neighbour in ((left, right), (right, left)):
                for j in range(NONZERO):
                    total += np.bincount(word * DIMENSIONS + places[neighbour, j], signs[neighbour, j], len(total))
    yield pa.RecordBatch.from_arrays([pa.array(range(BLOCKS), pa.int32()), pa.array([x.tobytes() for x in total.reshape(BLOCKS, -1)], pa.binary())],
                                     ["block", "sums"])


def _add_blocks(table: pa.Table) -> pa.Table:
    total = sum(np.frombuffer(x.as_py(), np.float64) for x in table["sums"])
    return pa.table({"block": pa.array([table["block"][0].as_py()], pa.int32()), "sums": pa.array([total.tobytes()], pa.binary())})


def word_vectors(documents: DataFrame) -> np.ndarray:
    """Unit context vectors of all slots, ``(SLOTS, DIMENSIONS)``, from every neighbouring pair of words.

    Partial sums are added in two steps, so no task meets those of all partitions.
    The sums are whole numbers, so their order doesn't matter.
    """
    schema = "block int, sums binary"
    partial = documents.select("text").mapInArrow(_sum_contexts, schema).withColumn("group", F.pmod(F.spark_partition_id(), F.lit(256)))
    added = partial.groupBy("block", "group").applyInArrow(_add_blocks, schema).groupBy("block").applyInArrow(_add_blocks, schema)
    blocks = {r["block"]: np.frombuffer(r["sums"], np.float64) for r in added.collect()}
    if not blocks:
        return np.zeros((SLOTS, DIMENSIONS), np.float32)
    table = np.concatenate([blocks[b] for b in range(BLOCKS)]).reshape(SLOTS, DIMENSIONS)
    return (table / np.maximum(np.linalg.norm(table, axis=1, keepdims=True), 1e-9)).astype(np.float32)


def pool_documents(documents: DataFrame, vectors: np.ndarray) -> DataFrame:
    """``doc_id, pool``: mean and mean square of the vectors of all words of each text; zeros without words."""
    shared = documents.sparkSession.sparkContext.broadcast(vectors)

    def pool(batches):
        table = shared.value
        for batch in batches:
            column = words.string_column(batch.column("text"))
            for start, stop in words.pieces(column):
                slots, offsets = _slots(column.slice(start, stop - start))
                out, filled = np.zeros((stop - start, 2 * DIMENSIONS), np.float32), np.diff(offsets) > 0
                if filled.any():
                    found = table[slots]
                    at, n = offsets[:-1][filled], np.diff(offsets)[filled][:, None]
                    out[filled, :DIMENSIONS] = np.add.reduceat(found, at) / n
                    out[filled, DIMENSIONS:] = np.add.reduceat(found * found, at) / n
                yield pa.RecordBatch.from_arrays([batch.column("doc_id").slice(start, stop - start),
                                                  pa.FixedSizeListArray.from_arrays(out.reshape(-1), 2 * DIMENSIONS).cast(pa.list_(pa.float32()))],
                                                 ["doc_id", "pool"])

    return documents.select("doc_id", "text").mapInArrow(pool, documents.select("doc_id").schema.add("pool", T.ArrayType(T.FloatType())))


@dataclass
class QualityNetwork:
    """Standardised inputs, a tanh layer and one output, divided by ``temperature``."""

    mean: np.ndarray
    scale: np.ndarray
    hidden: np.ndarray
    hidden_bias: np.ndarray
    out: np.ndarray
    out_bias: float
    temperature: float = 1.0

    def logits(self, pools: np.ndarray) -> np.ndarray:
        return np.tanh((pools - self.mean) / self.scale @ self.hidden + self.hidden_bias) @ self.out + self.out_bias

    def probabilities(self, pools: np.ndarray) -> np.ndarray:
        return 1 / (1 + np.exp(-np.clip(self.logits(pools) / self.temperature, -60, 60)))


def fit_network(pools: np.ndarray, labels: np.ndarray, units: int = 24, epochs: int = 60, batch: int = 128, seed: int = 3) -> QualityNetwork:
    """Fits the network to four fifths of the rows with Adam and the temperature to the rest."""
    rng = np.random.default_rng(seed)
    order = rng.permutation(len(labels))
    held, fit = order[:len(order) // 5], order[len(order) // 5:]
    share = np.clip(labels[fit].mean(), 0.01, 0.99)
    net = QualityNetwork(pools[fit].mean(0), pools[fit].std(0) + 1e-3, rng.normal(0, 0.15, (pools.shape[1], units)),
                         np.zeros(units), rng.normal(0, 0.15, units), float(np.log(share / (1 - share))))
    x, y = (pools[fit] - net.mean) / net.scale, labels[fit].astype(float)
    names = ("hidden", "hidden_bias", "out", "out_bias")
    first, second, step = dict.fromkeys(names, 0.0), dict.fromkeys(names, 0.0), 0
    for _ in range(max(epochs, 600 * batch // max(len(y), 1) // 10)):
        for rows in np.array_split(rng.permutation(len(y)), max(1, len(y) // batch)):
            layer = np.tanh(x[rows] @ net.hidden + net.hidden_bias)
            error = (1 / (1 + np.exp(-(layer @ net.out + net.out_bias))) - y[rows]) / len(rows)
            below = np.outer(error, net.out) * (1 - layer * layer)
            grads = (x[rows].T @ below + 1e-4 * net.hidden, below.sum(0), layer.T @ error, error.sum())
            step += 1
            for name, grad in zip(names, grads):
                first[name] = 0.9 * first[name] + 0.1 * grad
                second[name] = 0.999 * second[name] + 0.001 * grad * grad
                setattr(net, name, getattr(net, name) - 0.005 * first[name] / (1 - 0.9 ** step) / (np.sqrt(second[name] / (1 - 0.999 ** step)) + 1e-8))
    if len(held):
        z, t = net.logits(pools[held]), labels[held]
        loss = lambda temperature: np.logaddexp(0, np.where(t == 1, -z, z) / temperature).mean()
        net.temperature = float(min(np.geomspace(0.5, 8, 60), key=loss))
    return net


def score_quality(spark: SparkSession, documents: DataFrame, labels: DataFrame, may_learn: Column, sample: int = SAMPLE) -> DataFrame:
    """``doc_id, score``: the probability that a document is good, for every row of ``documents``.

    ``labels`` has ``doc_id, quality`` (1 good, 0 not).  Labels of other values
    or without a document are ignored, and so are rows where ``may_learn``, a
    condition on ``doc_id``, fails.  The network learns from at most about
    ``sample`` documents chosen by hash; word vectors come from all texts.

    Null and empty texts have an empty pool and are scored like any other.
    Without labels every score is 0.5.  Repeated rows are scored alike, and
    other columns are ignored.
    """
    ship_package(spark)
    work = new_work_dir(spark, "quality")
    pool_documents(documents, word_vectors(documents)).write.parquet(f"{work}/pools")
    pools = spark.read.parquet(f"{work}/pools")
    known = pools.filter(may_learn).join(labels.filter(F.col("quality").isin(0, 1)).select("doc_id", "quality"), "doc_id")
    chance = F.pmod(F.xxhash64(F.lit("sample"), "doc_id"), F.lit(1 << 30)) / F.lit(float(1 << 30))
    n = known.count()
    rows = known.filter(chance < sample / max(n, 1)).select("doc_id", "pool", "quality").sort("doc_id", "quality").toPandas() if n else None
    if rows is None or rows.empty:
        return pools.select("doc_id", F.lit(0.5).alias("score"))
    network = fit_network(np.stack(rows["pool"].to_numpy()).astype(float), rows["quality"].to_numpy())

    def score(batches):
        for batch in batches:
            pooled = batch.column("pool").flatten().to_numpy(zero_copy_only=False).reshape(-1, 2 * DIMENSIONS)
            yield pa.RecordBatch.from_arrays([batch.column("doc_id"), pa.array(network.probabilities(pooled.astype(float)))], ["doc_id", "score"])

    return pools.mapInArrow(score, pools.select("doc_id").schema.add("score", "double"))


def classify_quality(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Quality of every document; a fixed third of them is held out from learning labels."""
    held_out = F.coalesce(F.crc32(F.col("doc_id").cast("string")) % 3 == 1, F.lit(False))
    scored = score_quality(spark, read_table(spark, tables_dir, "documents").select("doc_id", "text"),
                           read_table(spark, tables_dir, "labels"), ~held_out)
    return scored.select("doc_id", held_out.alias("held_out"), "score", (F.col("score") >= 0.5).cast("int").alias("predicted"))

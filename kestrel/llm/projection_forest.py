"""Approximate nearest neighbours with a forest of random-projection trees.

Every tree splits space by the difference of two random sample vectors, at the
median of the sample.  The trees are small and go to all tasks; the vectors are
stored by leaf.  A query ranks the leaves of all trees together, nearest split
first, so the trees share its budget of leaves.  The vectors of these leaves are
then compared exactly.  The budget is fitted to each table: a sample of queries
is compared with all vectors, and the budget is what finds enough of their true
neighbours.
"""

from __future__ import annotations

from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import Window as W
from pyspark.sql import functions as F
from pyspark.sql import types as T

from kestrel.config import new_work_dir, ship_package
from kestrel.sources.tables import read_table

TREES = 12
#: Vectors the splits are fitted to, at most about; all vectors are indexed.
SAMPLE = 20_000
#: Vectors in a leaf, about, while the sample allows for so many leaves.
LEAF = 128
#: Leaves a query looks at, over all trees, at least.
LEAVES_PER_QUERY = 96
#: Share of the true neighbours that the leaves looked at must hold, and the queries it is measured on.
RECALL = 0.95
MEASURED_QUERIES = 200
NEIGHBOURS = 10


@dataclass
class Tree:
    """A complete binary tree: ``normals[i] @ x > offsets[i]`` leads from node i to 2i + 2, else to 2i + 1."""

    normals: np.ndarray
    offsets: np.ndarray
    depth: int

    def leaves(self, vectors: np.ndarray) -> np.ndarray:
        node = np.zeros(len(vectors), np.int64)
        for _ in range(self.depth):
            side = np.einsum("nd,nd->n", self.normals[node], vectors) > self.offsets[node]
            node = 2 * node + 1 + side
        return node - (2 ** self.depth - 1)


def grow_tree(sample: np.ndarray, depth: int, rng: np.random.Generator) -> Tree:
    """Fits a tree to sample vectors.  Each split halves its part, as far as its vectors differ."""
    inner = 2 ** depth - 1
    normals, offsets = np.zeros((inner, sample.shape[1])), np.zeros(inner)
    parts = {0: np.arange(len(sample))}
    for node in range(inner):
        own = parts.pop(node)
        normal = rng.normal(size=sample.shape[1])
        if len(own) > 1:
            a, b = rng.choice(own, 2, replace=False)
            if (sample[a] != sample[b]).any():
                normal = sample[a] - sample[b]
        normals[node] = normal / np.linalg.norm(normal)
        along = sample[own] @ normals[node]
        offsets[node] = np.median(along) if len(own) else 0.0
        parts[2 * node + 1], parts[2 * node + 2] = own[along <= offsets[node]], own[along > offsets[node]]
    return Tree(normals, offsets, depth)


def rank_leaves(trees: list[Tree], query: np.ndarray) -> np.ndarray:
    """All leaves, as ``tree * leaves per tree + leaf``, by the largest distance to a split that must be crossed."""
    sides = np.stack([tree.normals @ query - tree.offsets for tree in trees])
    crossed = np.zeros((len(trees), 1))
    for level in range(trees[0].depth):
        margin = sides[:, 2 ** level - 1:2 ** (level + 1) - 1]
        below = np.stack([np.where(margin > 0, margin, 0), np.where(margin > 0, 0, -margin)], axis=2)
        crossed = np.maximum(crossed[:, :, None], below).reshape(len(trees), -1)
    return np.argsort(crossed, axis=None, kind="stable")


def leaves_needed(trees: list[Tree], queries: list[np.ndarray], neighbours: list[tuple[int, list[int]]], recall: float) -> int:
    """The smallest budget of leaves that finds a share ``recall`` of ``(query number, leaf in each tree)``."""
    places = []
    by_query: dict[int, list[list[int]]] = {}
    for number, leaves in neighbours:
        by_query.setdefault(number, []).append(leaves)
    for number, leaves in by_query.items():
        order = rank_leaves(trees, queries[number])
        place = np.empty(len(order), np.int64)
        place[order] = np.arange(len(order))
        places.append(place.reshape(len(trees), -1)[np.arange(len(trees)), np.array(leaves)].min(1))
    if not places:
        return 0
    found = np.sort(np.concatenate(places))
    return int(found[int(np.ceil(recall * len(found))) - 1]) + 1


def nearest_rows(matrix: np.ndarray, ids: list[list[int]], query_id: int, query: np.ndarray, neighbours: int) -> list[tuple[float, int, int]]:
    """``(distance, vec_id, row)`` of the nearest vectors of a matrix; each row stands for all its ids."""
    distance = np.sqrt(((matrix - query) ** 2).sum(1))
    limit = np.partition(distance, neighbours)[neighbours] if len(distance) > neighbours else np.inf
    return sorted((float(distance[i]), v, int(i)) for i in np.flatnonzero(distance <= limit) for v in ids[i] if v != query_id)[:neighbours]


def usable(embedding: Column) -> Column:
    """True for a non-empty vector of finite components that are not all zero."""
    finite = lambda x: F.coalesce((F.abs(x.cast("double")) < float("inf")) & ~F.isnan(x), F.lit(False))
    return F.coalesce((F.size(embedding) > 0) & F.forall(embedding, finite) & F.exists(embedding, lambda x: x != 0), F.lit(False))


def _matrix(column: pa.Array) -> np.ndarray:
    return column.flatten().to_numpy(zero_copy_only=False).astype(float).reshape(len(column), -1)


def search(spark: SparkSession, vectors: DataFrame, is_query: Column, neighbours: int = NEIGHBOURS, trees: int = TREES,
           sample: int = SAMPLE, leaf: int = LEAF, leaves_per_query: int = LEAVES_PER_QUERY, recall: float = RECALL) -> DataFrame:
    """``query_id, rank, vec_id, score``: the nearest vectors found for each row where ``is_query`` holds.

    ``vectors`` has ``vec_id, embedding``; other columns are ignored.  ``score``
    is the Euclidean distance in double precision; ties go to the smaller
    ``vec_id``.  A query isn't its own neighbour, and with few vectors it gets
    all others.  Equal vectors are indexed once, with their smallest ids, which
    are the only ones that can be among the nearest.  Queries look at
    ``leaves_per_query`` leaves, or at more if a share ``recall`` of the true
    neighbours needs them.

    Vectors that are null, empty, zero or have a null or non-finite component
    take no part, nor do rows without ``vec_id`` or vectors of another length
    than the most common one.  Rows equal in ``vec_id`` and vector count once.
    An empty table gives no rows.
    """
    ship_package(spark)
    work = new_work_dir(spark, "forest")
    good = vectors.select("vec_id", "embedding", is_query.alias("is_query")).filter(usable(F.col("embedding")) & F.col("vec_id").isNotNull())
    sizes = good.groupBy(F.size("embedding").alias("size")).count().orderBy(F.desc("count"), "size").first()
    length, total = (sizes["size"], sizes["count"]) if sizes else (1, 0)
    good = good.filter(F.size("embedding") == length)
    # Only so many smallest ids of equal vectors can be among the nearest.
    same = W.partitionBy(F.xxhash64("embedding"), "embedding").orderBy("vec_id")
    ranked = (good.select("vec_id", "embedding").withColumn("place", F.dense_rank().over(same)).filter(F.col("place") <= neighbours + 1))
    (ranked.groupBy("embedding").agg(F.array_sort(F.collect_set("vec_id")).alias("ids"))
     .write.parquet(f"{work}/distinct"))
    distinct = spark.read.parquet(f"{work}/distinct")
    chance = F.pmod(F.xxhash64(F.lit("sample"), "embedding"), F.lit(1 << 30)) / F.lit(float(1 << 30))
    rows = distinct.filter(chance < sample / max(total, 1)).select("embedding").sort("embedding").collect() if total else []
    points = np.array([r["embedding"] for r in rows], float).reshape(-1, length)
    depth = max(0, int(np.log2(max(1, min(total / leaf, len(points) / 4)))))
    rng = np.random.default_rng(23)
    forest = spark.sparkContext.broadcast([grow_tree(points, depth, rng) for _ in range(trees)])

    def place(batches):
        for batch in batches:
            matrix = _matrix(batch.column("embedding"))
            for number, tree in enumerate(forest.value):
                leaves = tree.leaves(matrix)
                yield pa.RecordBatch.from_arrays([pa.array(np.full(len(leaves), number, np.int32)), pa.array(leaves), *batch.columns],
                                                 ["tree", "leaf", *batch.schema.names])

    def choose(batches):
        for batch in batches:
            for start in range(0, batch.num_rows, 64):
                part = batch.slice(start, 64)
                found = np.stack([rank_leaves(forest.value, q)[:budget] for q in _matrix(part.column("query"))])
                number, leaves = np.divmod(found.reshape(-1), 2 ** depth)
                taken = part.take(pa.array(np.repeat(np.arange(part.num_rows), found.shape[1])))
                yield pa.RecordBatch.from_arrays([pa.array(number.astype(np.int32)), pa.array(leaves), *taken.columns], ["tree", "leaf", "query_id", "query"])

    head = T.StructType().add("tree", T.IntegerType()).add("leaf", T.LongType())
    stored = distinct.mapInArrow(place, T.StructType([*head, *distinct.schema]))
    queries = good.filter("is_query").select(F.col("vec_id").alias("query_id"), F.col("embedding").alias("query")).distinct()
    budget = leaves_per_query
    if trees * 2 ** depth > budget:
        measured = [(r["query_id"], np.array(r["query"], float)) for r in queries.orderBy(F.xxhash64("query_id", "query")).limit(MEASURED_QUERIES).collect()]

        def scan(batches):
            """The nearest vectors of each batch for the measured queries, with their leaf in each tree."""
            for batch in batches:
                matrix, ids = _matrix(batch.column("embedding")), batch.column("ids").to_pylist()
                near = [(number, *x) for number, (query_id, query) in enumerate(measured) for x in nearest_rows(matrix, ids, query_id, query, neighbours)]
                if near:
                    numbers, scores, found, rows = zip(*near)
                    leaves = np.stack([tree.leaves(matrix[list(rows)]) for tree in forest.value], axis=1)
                    yield pa.RecordBatch.from_arrays([pa.array(numbers, pa.int32()), pa.array(scores), pa.array(found, pa.int64()), pa.array(leaves.tolist(), pa.list_(pa.int64()))],
                                                     ["number", "score", "vec_id", "leaves"])

        nearest = F.row_number().over(W.partitionBy("number").orderBy("score", "vec_id"))
        true = (distinct.mapInArrow(scan, "number int, score double, vec_id long, leaves array<long>")
                .withColumn("place", nearest).filter(F.col("place") <= neighbours).select("number", "leaves").collect())
        budget = max(budget, leaves_needed(forest.value, [q for _, q in measured], [(r["number"], r["leaves"]) for r in true], recall))
    asked = queries.mapInArrow(choose, T.StructType([*head, *queries.schema]))

    def compare(table: pa.Table) -> pa.Table:
        """The nearest vectors of one leaf for each query that looks into it."""
        batch = table.combine_chunks()
        is_stored = batch["query_id"].is_null().to_numpy()
        inside, asking = batch.filter(pa.array(is_stored)), batch.filter(pa.array(~is_stored))
        if not len(inside) or not len(asking):
            return empty
        matrix, ids = _matrix(inside["embedding"].combine_chunks()), inside["ids"].to_pylist()
        out = []
        for query_id, query in zip(asking["query_id"].to_pylist(), _matrix(asking["query"].combine_chunks())):
            out += [(query_id, v, d) for d, v, _ in nearest_rows(matrix, ids, query_id, query, neighbours)]
        return pa.table([pa.array(x, t) for x, t in zip(zip(*out), empty.schema.types)], names=empty.schema.names) if out else empty

    empty = pa.table({"query_id": pa.array([], pa.int64()), "vec_id": pa.array([], pa.int64()), "score": pa.array([], pa.float64())})
    together = stored.unionByName(asked, allowMissingColumns=True)
    found = together.groupBy("tree", "leaf").applyInArrow(compare, "query_id long, vec_id long, score double").distinct()
    rank = F.row_number().over(W.partitionBy("query_id").orderBy("score", "vec_id"))
    return found.select("query_id", rank.alias("rank"), "vec_id", "score").filter(F.col("rank") <= neighbours)


def search_embeddings(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The ten nearest vectors of every hundredth row of the ``embeddings`` table."""
    return search(spark, read_table(spark, tables_dir, "embeddings"), F.col("vec_id") % 100 == 0)

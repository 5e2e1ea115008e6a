"""Scoring texts with a Katz backoff model of word pairs.

Counts are discounted by Good-Turing; what this frees in a context goes to the
words never seen after it, in proportion to their probability without context,
and in the same way from known words to unknown ones.  Backoff weights are
normalised exactly, so each context's probabilities sum to one.

Counting and looking up are one exchange.  Texts are stored in chunks of some
million tokens; a chunk asks only once for each distinct word or pair, with its
own count of it.  The questions go to tables partitioned by hash bucket, which add
up the counts of all chunks and store the answers, in the order asked.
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

CHUNK_TOKENS = 1 << 22
#: Counts up to this one are discounted.
DISCOUNTED = 5
END = np.uint64(0x5D0C5E9D)
START_ID = np.uint64((1 << 63) - 1)


def pack(values: np.ndarray) -> bytes:
    """An array as bytes, all first bytes first, then all second ones: small numbers compress well so."""
    return pa.compress(np.ascontiguousarray(values.view(np.uint8).reshape(len(values), values.itemsize).T).tobytes(), "zstd", asbytes=True)


def unpack(data: bytes, n: int, kind: type) -> np.ndarray:
    size = np.dtype(kind).itemsize
    raw = np.frombuffer(pa.decompress(data, n * size, "zstd", asbytes=True), np.uint8)
    return np.ascontiguousarray(raw.reshape(size, n).T).reshape(-1).view(kind)


def _discounts(count_of_counts: np.ndarray) -> np.ndarray:
    """Katz's factor for each count from 0 to ``DISCOUNTED``, from the numbers of items seen 0, 1, ... times.

    Where the data are too few for a factor between 0 and 1, half a count is taken off.
    """
    n, k = count_of_counts.astype(float), DISCOUNTED
    out = np.ones(k + 1)
    for r in range(1, k + 1):
        factor = 0.0
        if n[r] and n[1]:
            rest = (k + 1) * n[k + 1] / n[1]
            factor = ((r + 1) * n[r + 1] / n[r] / r - rest) / (1 - rest) if rest < 1 else 0.0
        out[r] = factor if 0 < factor < 1 else (r - 0.5) / r
    return out


@dataclass
class Unigrams:
    """Probabilities without context.  Every unknown word counts as the same one."""

    tokens: int
    types: int
    texts: int
    factors: np.ndarray
    scale: float
    unknown: float

    @classmethod
    def fit(cls, tokens: int, types: int, texts: int, count_of_counts: np.ndarray) -> Unigrams:
        factors, n = _discounts(count_of_counts), max(tokens, 1)
        r = np.arange(1, DISCOUNTED + 1)
        freed = float(((1 - factors[1:]) * r * count_of_counts[1:DISCOUNTED + 1]).sum() / n) if tokens else 1.0
        unknown = max(freed, 1 / (tokens + 1))
        return cls(tokens, types, texts, factors, (1 - unknown) / (1 - freed) if freed < 1 else 0.0, unknown)

    def probability(self, counts: np.ndarray) -> np.ndarray:
        known = self.factors[np.minimum(counts, DISCOUNTED)] * (counts <= DISCOUNTED) + (counts > DISCOUNTED)
        return np.where(counts > 0, self.scale * known * counts / max(self.tokens, 1), self.unknown)


def pair_probability(counts: np.ndarray, context: np.ndarray, freed: np.ndarray, seen_mass: np.ndarray,
                     lower: np.ndarray, factors: np.ndarray) -> np.ndarray:
    """P(word | context) by count of the pair, backing off to ``lower``, the word's probability without context.

    ``context`` is the context's count, ``freed`` what discounting takes off the
    counts of its pairs, and ``seen_mass`` the sum of ``lower`` over all words
    that followed it.
    """
    n = np.maximum(context, 1)
    left = np.maximum(freed / n, 1 / (n + 1))
    factor = np.where(counts > DISCOUNTED, 1.0, factors[np.minimum(counts, DISCOUNTED)])
    seen = (1 - left) / np.maximum(1 - freed / n, 1e-300) * factor * counts / n
    return np.where(context == 0, lower, np.where(counts > 0, seen, left / (1 - seen_mass) * lower))


def freed_counts(small: np.ndarray, factors: np.ndarray) -> np.ndarray:
    """What discounting takes off each context; ``small[:, r - 1]`` words followed it r times."""
    return (small * ((1 - factors[1:]) * np.arange(1, DISCOUNTED + 1))).sum(1)


def encode_texts(documents: DataFrame) -> DataFrame:
    """Chunks of texts: ids, lengths and training flags, the distinct words with their training counts, and the tokens.

    Words are runs of characters other than ASCII blanks, with A-Z in lower
    case; every text ends with one more token.
    """
    def encode(batches):
        from pyspark import TaskContext
        number, waiting, tokens = TaskContext.get().partitionId() << 20, [], 0

        def flush():
            nonlocal number, waiting, tokens
            hashes = np.concatenate([w[2] for w in waiting])
            sizes = np.concatenate([w[3] for w in waiting])
            learn = np.concatenate([w[1] for w in waiting])
            vocabulary, at = np.unique(hashes, return_inverse=True)
            counts = np.bincount(at[np.repeat(learn, sizes)], minlength=len(vocabulary))
            ids = pa.concat_arrays([w[0] for w in waiting])
            row = [pa.array([number]), pa.ListArray.from_arrays(pa.array([0, len(ids)], pa.int32()), ids), pa.array([sizes.tolist()], pa.list_(pa.int32())),
                   pa.array([learn.tolist()]), pa.array([len(vocabulary)], pa.int64()), pa.array([pack(np.diff(vocabulary, prepend=np.uint64(0)))]),
                   pa.array([pack(counts.astype(np.uint32))]), pa.array([pack(at.astype(np.uint32))])]
            number, waiting, tokens = number + 1, [], 0
            return pa.RecordBatch.from_arrays(row, schema.names)

        for batch in batches:
            column = words.string_column(batch.column("text"))
            for start, stop in words.pieces(column):
                found = words.split_words(column.slice(start, stop - start), words.BY_SPACE, fold_case=True)
                waiting.append((batch.column("doc_id").slice(start, stop - start), batch.column("learn").slice(start, stop - start).to_numpy(zero_copy_only=False).astype(bool),
                                np.insert(found.hashes, found.offsets[1:], END), np.diff(found.offsets) + 1))
                tokens += len(waiting[-1][2])
                if tokens >= CHUNK_TOKENS:
                    yield flush()
        if waiting:
            yield flush()

    kind = documents.schema["doc_id"].dataType
    schema = T.StructType([T.StructField("chunk", T.LongType()), T.StructField("doc_ids", T.ArrayType(kind)), T.StructField("sizes", T.ArrayType(T.IntegerType())),
                           T.StructField("learn", T.ArrayType(T.BooleanType())), T.StructField("n_words", T.LongType()), T.StructField("vocabulary", T.BinaryType()),
                           T.StructField("counts", T.BinaryType()), T.StructField("tokens", T.BinaryType())])
    return documents.select("doc_id", "text", "learn").mapInArrow(encode, schema)


_COUNTED = "bucket int, chunk long, n long, ids binary, counts binary, count_of_counts array<long>, total long, types long"


def _count_of_counts(totals: np.ndarray) -> list[int]:
    return np.bincount(totals[totals <= DISCOUNTED + 1].astype(np.int64), minlength=DISCOUNTED + 2).tolist()


def count_words(chunks: DataFrame, buckets: int) -> DataFrame:
    """Answers to each chunk's question for its words: an id and the training count of each, by bucket.

    Buckets split the range of word hashes, so the answers of one chunk, in the
    order of their buckets, follow its vocabulary.  A bucket's first row also has
    its count of counts.
    """
    width = (1 << 64) // buckets + 1

    def ask(batches):
        for batch in batches:
            for row in batch.to_pylist():
                vocabulary = np.cumsum(unpack(row["vocabulary"], row["n_words"], np.uint64), dtype=np.uint64)
                counts = unpack(row["counts"], row["n_words"], np.uint32)
                edges = np.searchsorted(vocabulary, np.array([min(b * width, (1 << 64) - 1) for b in range(1, buckets)], np.uint64))
                parts = [(b, v, c) for b, (v, c) in enumerate(zip(np.split(vocabulary, edges), np.split(counts, edges))) if len(v)]
                yield pa.RecordBatch.from_arrays([pa.array([p[0] for p in parts], pa.int32()), pa.array([row["chunk"]] * len(parts)), pa.array([len(p[1]) for p in parts]),
                                                  pa.array([pack(np.diff(p[1], prepend=np.uint64(0))) for p in parts]), pa.array([pack(p[2]) for p in parts])],
                                                 ["bucket", "chunk", "n", "words", "counts"])

    def count(table: pa.Table) -> pa.Table:
        rows = table.to_pylist()
        asked = [np.cumsum(unpack(r["words"], r["n"], np.uint64), dtype=np.uint64) for r in rows]
        known, at = np.unique(np.concatenate(asked), return_inverse=True)
        totals = np.bincount(at, np.concatenate([unpack(r["counts"], r["n"], np.uint32) for r in rows])).astype(np.int64)
        # Frequent words get small ids.
        ids = np.empty(len(known), np.uint64)
        ids[np.argsort(-totals, kind="stable")] = np.arange(len(known), dtype=np.uint64) * np.uint64(buckets) + np.uint64(rows[0]["bucket"])
        parts = np.split(at, np.cumsum([r["n"] for r in rows])[:-1])
        first = [i == 0 for i in range(len(rows))]
        return pa.table({"bucket": table["bucket"], "chunk": table["chunk"], "n": table["n"], "ids": [pack(ids[p]) for p in parts], "counts": [pack(totals[p]) for p in parts],
                         "count_of_counts": pa.array([_count_of_counts(totals) if f else None for f in first], pa.list_(pa.int64())),
                         "total": pa.array([int(totals.sum()) if f else 0 for f in first]), "types": pa.array([int((totals > 0).sum()) if f else 0 for f in first])})

    questions = chunks.select("chunk", "n_words", "vocabulary", "counts").mapInArrow(ask, "bucket int, chunk long, n long, words binary, counts binary")
    return questions.groupBy("bucket").applyInArrow(count, _COUNTED)


@dataclass
class ChunkPairs:
    """The distinct word pairs of a chunk, those with a known context in the order of their buckets."""

    context_id: np.ndarray
    word_id: np.ndarray
    context_count: np.ndarray
    word_count: np.ndarray
    count: np.ndarray
    pair_of_token: np.ndarray
    asked: np.ndarray
    bucket: np.ndarray

    def context_starts(self) -> np.ndarray:
        """Where, among the pairs asked for, a new context or bucket begins."""
        context, bucket = self.context_id[self.asked], self.bucket[self.asked]
        return np.flatnonzero(np.concatenate([[True], (context[1:] != context[:-1]) | (bucket[1:] != bucket[:-1])])[:len(context)])


def pair_up(chunk: dict, answers: list[dict], model: Unigrams, buckets: int) -> ChunkPairs:
    """Pairs up a chunk's tokens with the ones before them, with what is known of both.

    A context lives in one bucket, unless it makes up a bucket's share of all
    tokens.  There are at most ``buckets`` of these hot ones; their pairs are
    dealt out one by one to as many buckets more, numbered from ``buckets``.
    """
    answers = sorted(answers, key=lambda a: a["bucket"])
    ids = np.concatenate([unpack(a["ids"], a["n"], np.uint64) for a in answers] + [np.array([START_ID])])
    counts = np.concatenate([unpack(a["counts"], a["n"], np.int64) for a in answers] + [np.array([model.texts])])
    sizes, learn = np.array(chunk["sizes"]), np.array(chunk["learn"])
    tokens = unpack(chunk["tokens"], int(sizes.sum()), np.uint32).astype(np.int64)
    n = len(ids)
    before = np.concatenate([[n - 1], tokens[:-1]])
    before[np.cumsum(sizes)[:-1]] = n - 1
    pairs, at = np.unique(before * n + tokens, return_inverse=True)
    context, word = pairs // n, pairs % n
    hot = counts[context] * buckets >= max(model.tokens, 1)
    spread = np.where(hot, ids[context] * np.uint64(0xD6E8FEB86659FD93) + ids[word], ids[context])
    bucket = (words.mix(spread) % np.uint64(buckets)).astype(np.int64) + hot * buckets
    bucket = bucket.astype(np.uint16) if buckets < 1 << 15 else bucket
    order = np.argsort(bucket, kind="stable")
    return ChunkPairs(ids[context], ids[word], counts[context], counts[word], np.bincount(at[np.repeat(learn, sizes)], minlength=len(pairs)), at,
                      order[counts[context][order] > 0], bucket)


_PAIRS_ASKED = "bucket int, chunk long, n long, n_contexts long, contexts binary, followers binary, words binary, counts binary, word_counts binary"
_PAIRS_COUNTED = ("bucket int, chunk long, n long, n_contexts long, counts binary, small binary, seen_mass binary, "
                  "count_of_counts array<long>, hot array<struct<context:long, small:array<long>, seen_mass:double>>")


def count_pairs(chunks: DataFrame, answers: DataFrame, model: Unigrams, buckets: int) -> DataFrame:
    """Answers to each chunk's question for its word pairs: the count of each, and what backing off needs of each context."""
    def ask(left: pa.Table, right: pa.Table) -> pa.Table:
        chunk = left.to_pylist()[0]
        pairs = pair_up(chunk, right.to_pylist(), model, buckets)
        starts, asked = pairs.context_starts(), pairs.asked
        bucket = pairs.bucket[asked].astype(np.int64)
        edges = np.flatnonzero(np.diff(bucket, prepend=-1))
        rows = []
        for low, high in zip(edges, [*edges[1:], len(asked)]):
            own, part = starts[(starts >= low) & (starts < high)], asked[low:high]
            rows.append((int(bucket[low]), chunk["chunk"], high - low, len(own), pack(pairs.context_id[asked[own]]), pack(np.diff(own, append=high).astype(np.uint32)),
                         pack(pairs.word_id[part]), pack(pairs.count[part].astype(np.uint32)), pack(pairs.word_count[part])))
        types = [pa.int32(), pa.int64(), pa.int64(), pa.int64()] + [pa.binary()] * 5
        names = [x.split()[0] for x in _PAIRS_ASKED.split(", ")]
        return pa.table([pa.array([r[i] for r in rows], t) for i, t in enumerate(types)], names=names)

    def count(table: pa.Table) -> pa.Table:
        rows = table.to_pylist()
        contexts = [unpack(r["contexts"], r["n_contexts"], np.uint64) for r in rows]
        context = np.concatenate([np.repeat(c, unpack(r["followers"], r["n_contexts"], np.uint32)) for c, r in zip(contexts, rows)])
        word = np.concatenate([unpack(r["words"], r["n"], np.uint64) for r in rows])
        _, first, at = np.unique(words.mix(context * np.uint64(0xD6E8FEB86659FD93) + word), return_index=True, return_inverse=True)
        totals = np.bincount(at, np.concatenate([unpack(r["counts"], r["n"], np.uint32) for r in rows])).astype(np.int64)
        lower = model.probability(np.concatenate([unpack(r["word_counts"], r["n"], np.int64) for r in rows])[first])
        known, of = np.unique(context[first], return_inverse=True)
        small = np.zeros((len(known), DISCOUNTED), np.int64)
        for r in range(1, DISCOUNTED + 1):
            small[:, r - 1] = np.bincount(of[totals == r], minlength=len(known))
        mass = np.bincount(of, lower * (totals > 0), len(known))
        # Of a hot context only a part is here; the parts are added up later.
        hot = [{"context": int(c), "small": s.tolist(), "seen_mass": float(m)} for c, s, m in zip(known, small, mass)] if rows[0]["bucket"] >= buckets else []
        out = {name: [] for name in ("counts", "small", "seen_mass")}
        for r, own, part in zip(rows, contexts, np.split(at, np.cumsum([r["n"] for r in rows])[:-1])):
            where = np.searchsorted(known, own)
            out["counts"].append(pack(totals[part]))
            out["small"].append(pack(small[where].reshape(-1).astype(np.uint64)))
            out["seen_mass"].append(mass[where].tobytes())
        hot_type = pa.list_(pa.struct([("context", pa.int64()), ("small", pa.list_(pa.int64())), ("seen_mass", pa.float64())]))
        return pa.table({"bucket": table["bucket"], "chunk": table["chunk"], "n": table["n"], "n_contexts": table["n_contexts"], **out,
                         "count_of_counts": pa.array([_count_of_counts(totals) if i == 0 else None for i in range(len(rows))], pa.list_(pa.int64())),
                         "hot": pa.array([hot if i == 0 else [] for i in range(len(rows))], hot_type)})

    asked = chunks.groupBy("chunk").cogroup(answers.groupBy("chunk")).applyInArrow(ask, _PAIRS_ASKED)
    return asked.groupBy("bucket").applyInArrow(count, _PAIRS_COUNTED)


def score_texts(spark: SparkSession, documents: DataFrame) -> DataFrame:
    """One row per row of ``documents`` (``doc_id, text, learn``), scored by a model of those with ``learn``.

    Returns ``doc_id, n_tokens, n_known, train_tokens, base_score, score``.
    ``n_known`` counts tokens that occur in training texts, ``score`` is the
    model's log10 probability of the text and ``base_score`` that of a unigram
    model that adds 0.1 to every count.

    Null texts count as empty: they have the end token alone.  A null ``learn``
    is false.  Without training texts every token is unknown.  Repeated rows
    count and are scored each time.  Other columns are ignored.
    """
    ship_package(spark)
    work = new_work_dir(spark, "katz")
    encode_texts(documents.withColumn("learn", F.coalesce("learn", F.lit(False)))).write.option("compression", "none").parquet(f"{work}/chunks")
    chunks = spark.read.parquet(f"{work}/chunks")
    buckets = max(16, 2 * chunks.count())
    count_words(chunks, buckets).write.parquet(f"{work}/words")
    known = spark.read.parquet(f"{work}/words")
    by_count = [F.coalesce(F.sum(F.col("count_of_counts")[r]), F.lit(0)).alias(f"n{r}") for r in range(DISCOUNTED + 2)]
    totals = known.agg(F.coalesce(F.sum("total"), F.lit(0)).alias("total"), F.coalesce(F.sum("types"), F.lit(0)).alias("types"), *by_count).first()
    texts = chunks.agg(F.sum(F.size(F.filter("learn", lambda x: x)))).first()[0] or 0
    model = Unigrams.fit(totals["total"], totals["types"], texts, np.array([totals[f"n{r}"] for r in range(DISCOUNTED + 2)]))

    answers = known.select("bucket", "chunk", "n", "ids", "counts")
    count_pairs(chunks, answers, model, buckets).write.parquet(f"{work}/pairs")
    pairs = spark.read.parquet(f"{work}/pairs")
    factors = _discounts(np.array(pairs.agg(*by_count).first()))
    hot = (pairs.select(F.explode("hot").alias("h")).groupBy(F.col("h.context").alias("context"))
           .agg(F.sum("h.seen_mass").alias("seen_mass"), *[F.sum(F.col("h.small")[r]).alias(f"s{r}") for r in range(DISCOUNTED)]).sort("context").collect())
    hot_ids = np.array([r["context"] for r in hot], np.uint64)
    hot_freed = freed_counts(np.array([[r[f"s{i}"] for i in range(DISCOUNTED)] for r in hot]).reshape(-1, DISCOUNTED), factors)
    hot_mass = np.array([r["seen_mass"] for r in hot], float)

    def score(left: pa.Table, right: pa.Table) -> pa.Table:
        chunk, rows = left.to_pylist()[0], right.to_pylist()
        found = pair_up(chunk, [r for r in rows if r["ids"] is not None], model, buckets)
        told = sorted((r for r in rows if r["ids"] is None), key=lambda r: r["bucket"])
        gather = lambda parts, kind: np.concatenate([*parts, np.zeros(0, kind)])
        counts = np.zeros(len(found.count), np.int64)
        counts[found.asked] = gather([unpack(r["counts"], r["n"], np.int64) for r in told], np.int64)
        small = gather([unpack(r["small"], r["n_contexts"] * DISCOUNTED, np.uint64) for r in told], np.uint64).reshape(-1, DISCOUNTED)
        context_freed, context_mass = freed_counts(small, factors), gather([np.frombuffer(r["seen_mass"]) for r in told], float)
        starts = found.context_starts()
        first = found.asked[starts]
        is_hot = found.bucket[first] >= buckets
        at = np.searchsorted(hot_ids, found.context_id[first][is_hot])
        context_freed[is_hot], context_mass[is_hot] = hot_freed[at], hot_mass[at]
        of = np.repeat(np.arange(len(starts)), np.diff(starts, append=len(found.asked)))
        freed, mass = np.zeros(len(counts)), np.zeros(len(counts))
        freed[found.asked], mass[found.asked] = context_freed[of], context_mass[of]
        chance = np.log10(pair_probability(counts, found.context_count, freed, mass, model.probability(found.word_count), factors))
        base = np.log10((found.word_count + 0.1) / (model.tokens + 0.1 * (model.types + 1)))
        sizes = np.array(chunk["sizes"], np.int64)
        by_text = lambda values: np.add.reduceat(values[found.pair_of_token], np.cumsum(sizes) - sizes)
        return pa.table({"doc_id": left["doc_ids"].combine_chunks().flatten(), "n_tokens": sizes, "n_known": by_text((found.word_count > 0).astype(np.int64)),
                         "train_tokens": np.full(len(sizes), model.tokens), "base_score": by_text(base), "score": by_text(chance)})

    told = answers.unionByName(pairs.select("bucket", "chunk", "n", "n_contexts", "counts", "small", "seen_mass"), allowMissingColumns=True)
    schema = T.StructType([documents.schema["doc_id"], *[T.StructField(c, T.LongType()) for c in ("n_tokens", "n_known", "train_tokens")],
                           T.StructField("base_score", T.DoubleType()), T.StructField("score", T.DoubleType())])
    return chunks.groupBy("chunk").cogroup(told.groupBy("chunk")).applyInArrow(score, schema)


def score_with_katz(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Katz score of every document; a fixed tenth of them is held out from the counts."""
    held_out = F.coalesce(F.crc32(F.col("doc_id").cast("string")) % 10 == 0, F.lit(False))
    documents = read_table(spark, tables_dir, "documents").select("doc_id", "text", (~held_out).alias("learn"))
    scored = score_texts(spark, documents)
    return scored.select("doc_id", held_out.alias("held_out"), "n_tokens", "n_known", "train_tokens", "base_score", "score")

"""Factor tables ``(side, id, vec)`` and the losses computed from them.

``side`` is ``'row'`` (movie vectors, W or P) or ``'col'`` (user vectors, H
or Q).  Predictions are only ever computed for the cells that are scored
(work = cells x rank), never for the dense product.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from kestrel.functions.hashing import uniform
from kestrel.functions.vectors import all_finite, dot, literal_vector, sq_norm
from kestrel.operators.ratings import build_cells, observed_cells

FACTOR_SCHEMA = "side string, id bigint, vec array<double>"

# Above this many bytes of vector values a factor side is joined by shuffle,
# below it the side is broadcast.  The values are counted, not estimated.
BROADCAST_BYTES_LIMIT = 128 << 20


def vector_bytes(factors: DataFrame) -> dict[str, int]:
    """Bytes that the vectors of each side take, ids included."""
    counted = factors.groupBy("side").agg(F.sum(8 * (F.size("vec") + 1)).alias("bytes"))
    return {r["side"]: r["bytes"] or 0 for r in counted.collect()}


def seeded_vectors(ids: DataFrame, k: int, seed: int) -> DataFrame:
    """Uniform [0, 1) vectors for the ``(side, id)`` rows of ``ids``."""
    return ids.select("side", "id", F.transform(
        F.sequence(F.lit(0), F.lit(k - 1)),
        lambda i: uniform(F.lit(int(seed)), F.col("side"), F.col("id"), i)).alias("vec"))


def init_factors(spark: SparkSession, n_rows: int, n_cols: int, k: int = 8,
                 seed: int = 1, observed: DataFrame | None = None) -> DataFrame:
    """Uniform [0, 1) vectors for ids 1..n_rows and 1..n_cols, rated or not.

    Each value hashes (seed, side, id, position), so the same (seed, k,
    shape) gives the same table on any run or partitioning.  With
    ``observed`` (a ``(side, id)`` table, e.g. the rated ids) only those ids
    get vectors; a given id's vector is the same either way.
    """
    if observed is not None:
        return seeded_vectors(observed.select("side", "id").distinct(), k, seed)
    ids = (spark.range(1, n_rows + 1).select(F.lit("row").alias("side"), "id")
           .unionByName(spark.range(1, n_cols + 1).select(F.lit("col").alias("side"), "id")))
    return seeded_vectors(ids, k, seed)


def side_vectors(factors: DataFrame, side: str, id_name: str, vec_name: str) -> DataFrame:
    return factors.where(F.col("side") == side).select(
        F.col("id").alias(id_name), F.col("vec").alias(vec_name))


# An id holding at least this share of the cells is joined on its own:
# there are at most 1 / HOT_SHARE such ids, so their vectors broadcast safely.
HOT_SHARE = 0.01


def _skew_split_join(cells: DataFrame, side: DataFrame, key: str, how: str) -> DataFrame:
    """Join a large vector side: hot ids through a bounded broadcast, the
    rest by sort-merge, so no reducer receives a hot id's cells."""
    total = cells.count()
    hot = [r[0] for r in cells.groupBy(key).count()
           .where(F.col("count") >= F.lit(max(1, int(total * HOT_SHARE)))).select(key).collect()]
    if not hot:
        return cells.join(side, key, how)
    is_hot = F.col(key).isin(hot)
    hot_part = cells.where(is_hot).join(F.broadcast(side.where(is_hot)), key, how)
    cold_part = cells.where(~is_hot | F.col(key).isNull()).join(side, key, how)
    return hot_part.unionByName(cold_part)


def attach_vectors(cells: DataFrame, factors: DataFrame, how: str = "inner",
                   broadcast: bool | set[str] | None = None) -> DataFrame:
    """Cells with their row vector ``w`` and column vector ``h``.

    The movie side is the hot one (one movie may hold a large share of all
    ratings).  A side whose counted bytes are few is broadcast; a larger
    side is joined with its hot ids split off (``_skew_split_join``).
    ``broadcast=None`` counts the sides to decide; callers that already
    know the sizes pass True or False, or the names of the small sides.  Large
    sides are joined first, where the cells are still as the caller stored them.
    """
    w = side_vectors(factors, "row", "row_id", "w")
    h = side_vectors(factors, "col", "col_id", "h")
    if broadcast is None:             # one job sizes both sides
        sizes = vector_bytes(factors)
        small_w = sizes.get("row", 0) <= BROADCAST_BYTES_LIMIT
        small_h = sizes.get("col", 0) <= BROADCAST_BYTES_LIMIT
    elif isinstance(broadcast, set):
        small_w, small_h = "row" in broadcast, "col" in broadcast
    else:
        small_w = small_h = bool(broadcast)
    out = cells
    for is_small, side, key in sorted([(small_w, w, "row_id"), (small_h, h, "col_id")], key=lambda s: s[0]):
        out = out.join(F.broadcast(side), key, how) if is_small else _skew_split_join(out, side, key, how)
    return out


def predict_cells(cells: DataFrame, factors: DataFrame) -> DataFrame:
    """Non-zero cells whose row and column both have vectors: prediction and residual."""
    c = attach_vectors(observed_cells(cells, "nonzero"), factors)
    pred = dot("w", "h")
    return c.select("row_id", "col_id", "rating", pred.alias("prediction"),
                    (F.col("rating") - pred).alias("residual"))


def observed_sse(cells: DataFrame, factors: DataFrame, broadcast: bool | set[str] | None = None) -> DataFrame:
    """Sum of squared residuals over non-zero cells (no mean, root or penalty).

    ``n_missing`` counts non-zero cells left out because a vector is missing.
    """
    c = attach_vectors(observed_cells(cells, "nonzero"), factors, how="left", broadcast=broadcast)
    have = F.col("w").isNotNull() & F.col("h").isNotNull()
    r = F.col("rating") - dot("w", "h")
    return c.agg(F.coalesce(F.sum(F.when(have, r * r)), F.lit(0.0)).alias("sse"),
                 F.count(F.when(have, 1)).alias("n_cells"),
                 F.count(F.when(~have, 1)).alias("n_missing"))


def regularized_loss(cells: DataFrame, factors: DataFrame, reg: float = 0.02,
                     broadcast: bool | None = None) -> DataFrame:
    """Constant-step SGD objective over positive cells.

    ``sum (v - p.q)^2 + (reg/2)(|p|^2 + |q|^2)``, the penalty charged once
    per cell, so an id's penalty grows with its number of cells.
    """
    c = attach_vectors(observed_cells(cells, "positive"), factors, broadcast=broadcast)
    r = F.col("rating") - dot("w", "h")
    term = r * r + F.lit(reg / 2.0) * (sq_norm("w") + sq_norm("h"))
    return c.agg(F.coalesce(F.sum(term), F.lit(0.0)).alias("loss"),
                 F.count(F.lit(1)).alias("n_cells"))


def row_errors(cells: DataFrame, factors: DataFrame) -> DataFrame:
    """Observed squared error per row id and per column id."""
    c = attach_vectors(observed_cells(cells, "nonzero"), factors)
    r = F.col("rating") - dot("w", "h")
    sq = c.select("row_id", "col_id", (r * r).alias("e2"))
    sides = F.explode(F.array(
        F.struct(F.lit("row").alias("side"), F.col("row_id").alias("id")),
        F.struct(F.lit("col").alias("side"), F.col("col_id").alias("id"))))
    return sq.select(sides.alias("s"), "e2").groupBy("s.side", "s.id").agg(
        F.sum("e2").alias("sse"), F.count(F.lit(1)).alias("n_cells"))


def ordered_factors(factors: DataFrame, side: str) -> DataFrame:
    """One row per id >= 1 of ``side`` and factor position, ordered by id then factor."""
    f = factors.where((F.col("side") == side) & (F.col("id") >= 1))
    return (f.select("id", F.posexplode("vec").alias("factor", "value"))
            .select("id", F.col("factor").cast("int"), "value")
            .orderBy("id", "factor"))


def reconstruct(spark: SparkSession, factors: DataFrame, row_ids: list[int],
                spectrum: list[float] | None = None) -> DataFrame:
    """Predicted value ``w.h`` for the chosen rows against every column vector.

    ``row_ids`` is a non-empty list of the caller's, so its vectors can be
    broadcast; ids without a vector give no rows.  With ``spectrum`` (singular
    values) the prediction is ``U diag(s) V^T``.
    """
    if not row_ids:
        raise ValueError("row_ids must name at least one row")
    rows = side_vectors(factors, "row", "row_id", "w").where(F.col("row_id").isin([int(i) for i in row_ids]))
    if spectrum is not None:
        rows = rows.withColumn("w", F.zip_with("w", literal_vector(spectrum), lambda x, s: x * s))
    cols = side_vectors(factors, "col", "col_id", "h")
    return cols.join(F.broadcast(rows), F.lit(True)).select("row_id", "col_id", dot("w", "h").alias("prediction"))


# -- saved snapshots -------------------------------------------------------

def dedupe_snapshots(snapshots: DataFrame) -> DataFrame:
    """One row per (run_id, iteration, side, id); repeated rows are copies."""
    return snapshots.dropDuplicates(["run_id", "iteration", "side", "id"])


def usable_vectors(snapshots: DataFrame) -> DataFrame:
    """Snapshot rows whose vector has the snapshot's most common length and
    only finite values.  Works over any number of (run_id, iteration).

    The length histogram is tiny (snapshots x distinct lengths), so it is
    broadcast back after a window picks each snapshot's mode.
    """
    from pyspark.sql import Window
    snaps = dedupe_snapshots(snapshots).withColumn("len", F.size("vec"))
    hist = snaps.groupBy("run_id", "iteration", "len").agg(F.count(F.lit(1)).alias("n"))
    w = Window.partitionBy("run_id", "iteration").orderBy(F.desc("n"), F.asc("len"))
    mode = hist.withColumn("r", F.row_number().over(w)).where("r = 1").select(
        "run_id", "iteration", F.col("len").alias("rank"))
    good = snaps.join(F.broadcast(mode), ["run_id", "iteration"]).where(
        (F.col("len") == F.col("rank")) & all_finite("vec"))
    return good.drop("len")


def snapshot_factors(snapshots: DataFrame, run_id: int = 7101, iteration: int = 5) -> DataFrame:
    """Usable vectors of one saved snapshot as a factor table ``(side, id, vec)``."""
    one = snapshots.where((F.col("run_id") == run_id) & (F.col("iteration") == iteration))
    return usable_vectors(one).select("side", "id", "vec")


def snapshot_errors(cells: DataFrame, snapshots: DataFrame) -> DataFrame:
    """Observed squared error of every saved (run_id, iteration) on the same cells.

    Non-zero cells are joined once per snapshot through the (run, iteration,
    id) key; ``n_missing`` is the non-zero cell count minus the matched ones.
    """
    nz = observed_cells(cells, "nonzero")
    good = usable_vectors(snapshots)
    w = good.where(F.col("side") == "row").select(
        "run_id", "iteration", F.col("id").alias("row_id"), F.col("vec").alias("w"))
    h = good.where(F.col("side") == "col").select(
        "run_id", "iteration", F.col("id").alias("col_id"), F.col("vec").alias("h"))
    r = F.col("rating") - dot("w", "h")
    # one movie may hold a large share of the cells: split its ids off the join
    matched = (_skew_split_join(nz, w, "row_id", "inner").join(h, ["run_id", "iteration", "col_id"])
               .groupBy("run_id", "iteration")
               .agg(F.sum(r * r).alias("sse"), F.count(F.lit(1)).alias("n_cells")))
    n_nonzero = nz.count()
    runs = dedupe_snapshots(snapshots).select("run_id", "iteration").distinct()
    out = runs.join(matched, ["run_id", "iteration"], "left").withColumn(
        "n_nonzero", F.lit(n_nonzero))
    return out.select(
        "run_id", "iteration", F.coalesce("sse", F.lit(0.0)).alias("sse"),
        F.coalesce("n_cells", F.lit(0)).cast("bigint").alias("n_cells"),
        (F.col("n_nonzero") - F.coalesce("n_cells", F.lit(0))).cast("bigint").alias("n_missing"))


def latest_complete_snapshot(snapshots: DataFrame) -> DataFrame:
    """Per run, the latest iteration whose ids match the run's first saved
    iteration and whose vectors all have the run's rank and finite values."""
    from pyspark.sql import Window
    snaps = dedupe_snapshots(snapshots).withColumn("len", F.size("vec"))
    first = snaps.groupBy("run_id").agg(F.min("iteration").alias("first_it"))
    ref = snaps.join(F.broadcast(first), "run_id").where(F.col("iteration") == F.col("first_it"))
    hist = ref.groupBy("run_id", "len").agg(F.count(F.lit(1)).alias("n"))
    w = Window.partitionBy("run_id").orderBy(F.desc("n"), F.asc("len"))
    rank = hist.withColumn("r", F.row_number().over(w)).where("r = 1").select(
        "run_id", F.col("len").alias("rank"))
    ref_ids = ref.select("run_id", "side", "id", F.lit(True).alias("in_ref"))
    n_ref = ref.groupBy("run_id").agg(F.count(F.lit(1)).alias("n_ref"))
    per_it = (snaps.join(ref_ids, ["run_id", "side", "id"], "left")
              .join(F.broadcast(rank), "run_id")
              .groupBy("run_id", "iteration", "rank").agg(
                  F.count(F.lit(1)).alias("n_ids"),
                  F.count("in_ref").alias("n_match"),
                  F.count(F.when((F.col("len") == F.col("rank")) & all_finite("vec"), 1)).alias("n_good"),
                  F.count(F.when(F.col("side") == "row", 1)).alias("n_row_ids"),
                  F.count(F.when(F.col("side") == "col", 1)).alias("n_col_ids")))
    complete = per_it.join(F.broadcast(n_ref), "run_id").where(
        (F.col("n_ids") == F.col("n_ref")) & (F.col("n_match") == F.col("n_ref"))
        & (F.col("n_good") == F.col("n_ids")))
    wl = Window.partitionBy("run_id").orderBy(F.desc("iteration"))
    return (complete.withColumn("r", F.row_number().over(wl)).where("r = 1")
            .select("run_id", F.col("iteration").cast("int"), "n_row_ids", "n_col_ids",
                    F.col("rank").cast("int")))


def snapshot_vector_norms(snapshots: DataFrame) -> DataFrame:
    """Health of every saved snapshot, per side: vector count, how many have
    the snapshot's usual length, how many hold a non-finite value, and the
    mean and largest Euclidean norm of the usable vectors.

    A diverging factorization shows up as a growing ``max_norm`` long
    before its error turns non-finite.
    """
    from pyspark.sql import Window
    snaps = dedupe_snapshots(snapshots).withColumn("len", F.size("vec"))
    hist = snaps.groupBy("run_id", "iteration", "len").agg(F.count(F.lit(1)).alias("n"))
    w = Window.partitionBy("run_id", "iteration").orderBy(F.desc("n"), F.asc("len"))
    mode = hist.withColumn("r", F.row_number().over(w)).where("r = 1").select(
        "run_id", "iteration", F.col("len").alias("rank"))
    finite = all_finite("vec")
    usable = (F.col("len") == F.col("rank")) & finite
    norm = F.sqrt(sq_norm("vec"))
    return (snaps.join(F.broadcast(mode), ["run_id", "iteration"])
            .groupBy("run_id", "iteration", "side").agg(
                F.count(F.lit(1)).alias("n_vectors"),
                F.count(F.when(F.col("len") == F.col("rank"), 1)).alias("n_rank_ok"),
                F.count(F.when(~finite, 1)).alias("n_non_finite"),
                F.avg(F.when(usable, norm)).alias("mean_norm"),
                F.max(F.when(usable, norm)).alias("max_norm")))

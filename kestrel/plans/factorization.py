"""Training loops for matrix factorization: DSGD, constant-step SGD and ALS.

Each iteration's factors are written to a folder under the job's work
directory (on the shared ``spark.checkpoint.dir``) and read back, which cuts
the lineage: a lost executor recomputes at most one iteration, and the plan
does not grow with the number of iterations.  Only scalars (stratum sizes,
losses, block boundaries) reach the driver.
"""

from __future__ import annotations

import math
import random
import uuid
from dataclasses import dataclass, field

from pyspark import StorageLevel
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.window import Window

from kestrel.functions.hashing import bucket
from kestrel.operators import factors as FX
from kestrel.operators import sgd
from kestrel.operators.ratings import (build_cells, observed_cells, rating_counts, shape_of,
                                       valid_ratings)
from kestrel.operators.strata import block_fn, hashed_block, select_stratum

HISTORY_SCHEMA = "iter int, n_updates bigint, sse double, n_cells bigint"
SGD_HISTORY_SCHEMA = "sweep int, loss double, n_cells bigint, stop string"


@dataclass
class FitResult:
    factors: DataFrame
    history: list[tuple] = field(default_factory=list)
    path: str | None = None


def _materialize(df: DataFrame, path: str) -> DataFrame:
    df.write.mode("overwrite").parquet(path)
    return df.sparkSession.read.parquet(path)


# Ratings that one task trains on at once: it holds them and their vectors in memory.
TARGET_BLOCK_RATINGS = 500_000
DSGD_BLOCKS = 4
# Bytes of user vectors up to which each measured error broadcasts them.  Beyond, the cells are
# stored by user, so that only the vectors move.
USER_BROADCAST_LIMIT = 16 << 20
# Bytes of vectors of one side that all measured errors of a run may broadcast together, as each
# broadcast passes through the driver.
RUN_BROADCAST_LIMIT = 256 << 20
# Cells of one block of a constant-step sweep: some seconds of work, and a few hundred MB of memory.
SWEEP_BLOCK_CELLS = 4_000_000


def auto_blocks(n_cells: int) -> int:
    """Ranges per axis for constant-step sweeps: a block (1/B^2 of the cells) keeps a task busy for seconds."""
    return max(1, math.ceil(math.sqrt(n_cells / SWEEP_BLOCK_CELLS)))


def dsgd_parts(n_ratings: int, n_blocks: int, task_ratings: int = TARGET_BLOCK_RATINGS) -> int:
    """Parts P per block and axis: one of a block's P x P pieces (1 / (B P)^2 of all ratings) fits a task."""
    return max(1, math.ceil(math.sqrt(n_ratings / task_ratings) / n_blocks))


def broadcast_sides(sizes: dict[str, int], iterations: int) -> set[str]:
    """The sides, of ``sizes`` in bytes, whose vectors each of a run's measured errors may broadcast."""
    most = {"row": FX.BROADCAST_BYTES_LIMIT, "col": USER_BROADCAST_LIMIT}
    share = RUN_BROADCAST_LIMIT // max(1, iterations)
    return {side for side, limit in most.items() if sizes.get(side, 0) <= min(limit, share)}


def stratum_seed(seed: int, iteration: int) -> int:
    """A fresh, repeatable seed for an iteration or a cycle of them."""
    return (int(seed) * 1_000_003 + int(iteration)) % (2 ** 31 - 1)


def dsgd_iteration(ratings: DataFrame, factors: DataFrame, n_blocks: int, key: int,
                   layout: str, n_done: int, decay: float, lam: float,
                   n_parts: int = 1, work_dir: str | None = None) -> tuple[DataFrame, DataFrame]:
    """One DSGD iteration on unsorted ratings: ``(stratum, updated factors)``.

    ``layout='hash'`` draws a random stratum from ``key`` (a seed);
    ``layout='modular'`` takes stratum number ``key`` of the cyclic layout.
    """
    stratum = select_stratum(ratings, n_blocks, key, layout)
    return stratum, train_stratum(stratum, factors, block_fn(n_blocks, key, layout), n_blocks, key, n_done, decay, lam,
                                  n_parts, work_dir)


def train_stratum(stratum: DataFrame, factors: DataFrame, blk, n_blocks: int, key: int, n_done: int,
                  decay: float, lam: float, n_parts: int = 1, work_dir: str | None = None) -> DataFrame:
    """``factors`` after one pass over a stratum ``(row_id, col_id, rating, block_id)``.

    ``blk(side, id)`` is the block of a vector.  With ``n_parts`` = P > 1, the rows and columns of every block are dealt into
    P parts, and P rounds train the block's P x P pieces: in each round every
    row part meets another column part, so no vector is shared.  The whole
    stratum is trained as before, but a task holds 1/P^2 of a block, and a hot
    movie's ratings are spread over the rounds.  Each round's factors are
    written under ``work_dir``.
    """
    f = factors.withColumn("block_id", blk(F.col("side"), F.col("id")))
    if n_parts == 1:
        return sgd.dsgd_pass(stratum, f, n_done, decay, lam)
    part = lambda side, c: bucket(n_parts, F.lit("part"), F.lit(int(key)), side, c)
    dealt = stratum.withColumn("row_part", part(F.lit("row"), F.col("row_id"))).withColumn(
        "shift", F.pmod(part(F.lit("col"), F.col("col_id")) - F.col("row_part"), F.lit(n_parts)))
    sizes = {r["shift"]: r["count"] for r in dealt.groupBy("shift").count().collect()}
    f = factors
    for shift in range(n_parts):
        pieces = dealt.where(F.col("shift") == shift).withColumn(
            "block_id", F.col("block_id") * n_parts + F.col("row_part"))
        own = part(F.col("side"), F.col("id"))
        meets = F.when(F.col("side") == "row", own).otherwise(F.pmod(own - shift, F.lit(n_parts)))
        f = f.withColumn("block_id", blk(F.col("side"), F.col("id")) * n_parts + meets)
        # a block's step sizes go on from the ratings it has trained in earlier rounds
        f = sgd.dsgd_pass(pieces, f, n_done, decay, lam)
        n_done += sizes.get(shift, 0) // n_blocks
        if shift < n_parts - 1:
            f = _materialize(f, f"{work_dir}/part={shift}")
    return f


def train_in_order(stratum: DataFrame, factors: DataFrame, blk, n_ranges: int, n_done: int, decay: float,
                   lam: float, work_dir: str) -> DataFrame:
    """``factors`` after the same pass over a stratum as one task per block makes, in many tasks.

    Every block's rows and columns are cut into ranges of ascending ids.  Round k trains the pieces
    whose range numbers add up to k: they share no vector, and every row still sees its ratings by
    column and every column its ratings by row, as in one sequential pass.  Each rating carries its
    place in that pass, which sets its step size.
    """
    ids = lambda side, key: factors.where(F.col("side") == side).select(F.col("id").alias(key))
    used = _materialize(stratum.join(ids("row", "row_id"), "row_id", "left_semi").join(ids("col", "col_id"), "col_id", "left_semi"),
                        f"{work_dir}/used")
    earlier = Window.partitionBy("block_id").orderBy("row_id").rowsBetween(Window.unboundedPreceding, -1)
    before = used.groupBy("block_id", "row_id").count().select("row_id", F.coalesce(F.sum("count").over(earlier), F.lit(0)).alias("before"))
    rows, cols = (range_bounds(used, key, n_ranges) for key in ("row_id", "col_id"))
    row_range = range_index(F.col("row_id"), rows)
    place = F.col("before") + F.row_number().over(Window.partitionBy("row_id").orderBy("col_id", "rating"))
    placed = used.join(before, "row_id").select(
        "row_id", "col_id", "rating", place.alias("place"), (F.col("block_id") * (len(rows) + 1) + row_range).alias("block_id"),
        (row_range + range_index(F.col("col_id"), cols)).alias("round"))
    placed.write.mode("overwrite").partitionBy("round").parquet(f"{work_dir}/placed")
    placed, f = factors.sparkSession.read.parquet(f"{work_dir}/placed"), factors
    for number in range(len(rows) + len(cols) + 1):
        is_row = F.col("side") == "row"
        own = F.when(is_row, range_index(F.col("id"), rows)).otherwise(range_index(F.col("id"), cols))
        other = F.lit(number) - own
        meets = (other >= 0) & (other <= F.when(is_row, len(cols)).otherwise(len(rows)))
        f = f.withColumn("block_id", F.when(meets, blk(F.col("side"), F.col("id")) * (len(rows) + 1) + F.when(is_row, own).otherwise(other)))
        moved = sgd.dsgd_pass(placed.where(F.col("round") == number), f.where("block_id IS NOT NULL"), n_done, decay, lam)
        f = _materialize(f.where("block_id IS NULL").drop("block_id").unionByName(moved), f"{work_dir}/factors/round={number}")
    return f


@dataclass
class StoredStrata:
    """Ratings written by stratum, so that an iteration reads only its own files.

    Movies and users are hashed once into B groups each.  Stratum ``s`` pairs
    movie group g with user group g + s (modulo B): B strata hold every rating
    once.  Ratings of movies with more than ``hot_above`` ratings are marked.
    """

    ratings: DataFrame
    n_blocks: int
    seed: int
    sizes: dict[tuple[int, bool], int]

    @classmethod
    def store(cls, ratings: DataFrame, counts: DataFrame, path: str, n_blocks: int, seed: int, hot_above: int) -> StoredStrata:
        group = lambda side, c: hashed_block(side, c, n_blocks, seed)
        # few movies can have that many ratings, so their ids broadcast safely
        hot = counts.where((F.col("side") == "row") & (F.col("n_ratings") > hot_above)).select(F.col("id").alias("row_id"), F.lit(1).alias("hot"))
        placed = ratings.join(F.broadcast(hot), "row_id", "left").select(
            "row_id", "col_id", "rating", group("row", F.col("row_id")).alias("block_id"), F.coalesce("hot", F.lit(0)).alias("hot"),
            F.pmod(group("col", F.col("col_id")) - group("row", F.col("row_id")), F.lit(n_blocks)).alias("stratum"))
        placed.write.partitionBy("stratum", "hot").parquet(path)
        stored = ratings.sparkSession.read.parquet(path)
        return cls(stored, n_blocks, seed, {(r["stratum"], bool(r["hot"])): r["count"] for r in stored.groupBy("stratum", "hot").count().collect()})

    def size(self, number: int) -> int:
        return self.sizes.get((number, False), 0) + self.sizes.get((number, True), 0)

    def read(self, number: int, hot: bool) -> DataFrame:
        return self.ratings.where((F.col("stratum") == number) & (F.col("hot") == int(hot))).select("row_id", "col_id", "rating", "block_id")

    def block(self, number: int):
        """The block of a vector in one stratum, by side and id."""
        own = lambda side, c: hashed_block(side, c, self.n_blocks, self.seed)
        return lambda side, c: F.pmod(own(side, c) - F.when(side == "col", number).otherwise(0), F.lit(self.n_blocks))


def in_pieces(stratum: DataFrame, n_pieces: int) -> DataFrame:
    """A stratum's ratings with each block cut into ``n_pieces`` by user."""
    return stratum.withColumn("block_id", F.col("block_id") * n_pieces + bucket(n_pieces, F.lit("piece"), F.col("col_id")))


def train_hot_movies(stratum: DataFrame, factors: DataFrame, blk, n_pieces: int, hot_above: int, rank: int,
                     n_done: int, decay: float, lam: float) -> DataFrame:
    """``factors`` after a pass over the ratings of movies too hot for one task.

    Each piece of a block trains its own users against a replica of the movie's
    vector; the replicas' mean is the new vector.
    """
    is_hot = (F.col("side") == "row") & (F.col("n") > hot_above)
    piece = F.when(is_hot, F.sequence(F.lit(0), F.lit(n_pieces - 1))).otherwise(F.array(bucket(n_pieces, F.lit("piece"), F.col("id"))))
    moving = factors.where(is_hot | (F.col("side") == "col")).select("*", F.explode(piece).alias("piece"))
    moving = moving.withColumn("block_id", blk(F.col("side"), F.col("id")) * n_pieces + F.col("piece"))
    moved = sgd.dsgd_pass(in_pieces(stratum, n_pieces), moving, n_done, decay, lam)
    mean = F.array(*[F.avg(F.col("vec")[i]) for i in range(rank)]).alias("vec")
    return (factors.where(~is_hot & (F.col("side") == "row")).select("side", "id", "vec", "n")
            .unionByName(moved.groupBy("side", "id").agg(mean, F.max("n").alias("n"))))


def stratum_number(seed: int, iteration: int, n_blocks: int, schedule: str = "random") -> int:
    """The stratum of an iteration (from 1): each run of B iterations takes all B, in an order of its own if random."""
    cycle, place = divmod(iteration - 1, n_blocks)
    if schedule == "cyclic":
        return place
    order = list(range(n_blocks))
    random.Random(stratum_seed(seed, cycle)).shuffle(order)
    return order[place]


def fit_dsgd(spark: SparkSession, ratings: DataFrame, work_dir: str, iterations: int = 5,
             n_blocks: int = DSGD_BLOCKS, rank: int = 8, decay: float = 0.6, lam: float = 0.1,
             seed: int = 1, schedule: str = "random", start: DataFrame | None = None,
             start_iter: int = 0, n_done: int | None = None, task_ratings: int = TARGET_BLOCK_RATINGS) -> FitResult:
    """Distributed stratified SGD.

    The ratings are stored by stratum, and each iteration reads and trains one of
    them (about 1/B of the ratings), so that B iterations visit every rating once.
    ``schedule='random'`` shuffles the strata anew for each such cycle,
    ``'cyclic'`` takes them in turn.  The observed squared error is reported
    after every iteration; a non-finite error stops the run.
    ``start``/``start_iter`` resume from saved factors.  ``n_blocks`` alone
    decides how much an iteration trains.  Blocks of more than ``task_ratings``
    are trained in parts (see ``train_stratum``), and movies that alone would
    fill a task in pieces (see ``train_hot_movies``).
    """
    v = valid_ratings(ratings).select("row_id", "col_id", "rating")
    counts = _materialize(rating_counts(v), f"{work_dir}/counts")
    total = counts.where("side = 'row'").agg(F.sum("n_ratings")).first()[0] or 0
    n_parts = dsgd_parts(total, n_blocks, task_ratings)
    hot_above = task_ratings * n_blocks * n_parts // 2
    strata = StoredStrata.store(v, counts, f"{work_dir}/strata/{uuid.uuid4().hex}", n_blocks, seed, hot_above)
    if start is None:
        n_rows, n_cols = shape_of(v)
        start = FX.init_factors(spark, n_rows, n_cols, rank, seed)
    factors = _materialize(sgd.with_counts(start.select("side", "id", "vec"), counts),
                           f"{work_dir}/factors/iter={start_iter}")
    # the factor table's size is fixed for the run: decide the join strategy once
    small = broadcast_sides(FX.vector_bytes(factors), iterations)
    cells = observed_cells(build_cells(v), "nonzero")
    if "col" not in small:
        cells = cells.repartition(max(int(spark.conf.get("spark.sql.shuffle.partitions")), math.ceil(total / 1_000_000)), "col_id")
    cells = cells.persist(StorageLevel.MEMORY_AND_DISK)
    if n_done is None:       # updates made by the iterations before start_iter
        n_done = sum(strata.size(stratum_number(seed, t, n_blocks, schedule)) for t in range(1, start_iter + 1))
    history = []
    for t in range(start_iter + 1, start_iter + iterations + 1):
        number = stratum_number(seed, t, n_blocks, schedule)
        blk = strata.block(number)
        updated = train_stratum(strata.read(number, hot=False), factors, blk, n_blocks, stratum_seed(seed, t), n_done, decay, lam,
                                n_parts, f"{work_dir}/parts/iter={t}")
        n_hot = strata.sizes.get((number, True), 0)
        if n_hot:
            updated = _materialize(updated, f"{work_dir}/cold/iter={t}")
            # at worst all of them are in one block
            updated = train_hot_movies(strata.read(number, hot=True), updated, blk, math.ceil(n_hot / task_ratings) + 1, hot_above,
                                       len(factors.first()["vec"]), n_done, decay, lam)
        factors = _materialize(updated, f"{work_dir}/factors/iter={t}")
        err = FX.observed_sse(cells, factors.select("side", "id", "vec"), broadcast=small).first()
        if err["sse"] is None or not math.isfinite(err["sse"]):
            raise FloatingPointError(f"DSGD diverged at iteration {t}; use a larger decay or a smaller rank")
        n_done += strata.size(number)
        history.append((t, strata.size(number), float(err["sse"]), int(err["n_cells"])))
    cells.unpersist()
    return FitResult(factors.select("side", "id", "vec", "n"), history, work_dir)


def range_bounds(values: DataFrame, col: str, n_blocks: int) -> list[float]:
    """``n_blocks - 1`` cut points splitting ``col`` into ranges of similar weight."""
    if n_blocks <= 1:
        return []
    probs = [i / n_blocks for i in range(1, n_blocks)]
    return sorted(set(values.approxQuantile(col, probs, 0.001)))


def range_index(c, bounds: list[float]):
    """Index of the contiguous id range holding ``c`` (ranges are ``(b_k, b_k+1]``)."""
    idx = F.lit(0)
    for b in bounds:
        idx = idx + F.when(c > F.lit(b), 1).otherwise(0)
    return idx.cast("int")


@dataclass
class SweepGrid:
    """Positive cells stored by diagonal of a grid of id ranges, for exact parallel sweeps.

    Rows and columns are cut into contiguous id ranges.  Block (i, j) of sweep s
    runs in round ``s * B + i + j``, with B the larger number of ranges.  Every
    row then sees its cells in column order and every column its cells in row
    order, sweep after sweep, as in one sequential pass; the blocks of a round
    share no row or column.  The next sweep starts B rounds after the last one,
    not at its end, so S sweeps take ``S * B + B - 1`` rounds.
    """

    cells: DataFrame
    row_bounds: list[float]
    col_bounds: list[float]

    @classmethod
    def store(cls, cells: DataFrame, path: str, n_blocks: int | None = None) -> SweepGrid:
        """Cut ``cells`` into ranges of similar weight and write them by diagonal, the part that a round reads."""
        n_blocks = n_blocks or auto_blocks(cells.count())
        grid = cls(cells, range_bounds(cells, "row_id", n_blocks), range_bounds(cells, "col_id", n_blocks))
        placed = cells.select("row_id", "col_id", "rating",
                              range_index(F.col("row_id"), grid.row_bounds).alias("row_range"),
                              range_index(F.col("col_id"), grid.col_bounds).alias("col_range"))
        diagonal = F.pmod(F.col("row_range") + F.col("col_range"), F.lit(grid.width))
        placed.withColumn("diagonal", diagonal).repartition("diagonal", "row_range").write.partitionBy("diagonal").parquet(path)
        grid.cells = cells.sparkSession.read.parquet(path)
        return grid

    @property
    def width(self) -> int:
        return max(len(self.row_bounds), len(self.col_bounds)) + 1

    def round_cells(self, number: int, sweeps: int) -> DataFrame:
        """The cells that a round trains, with their row range as ``block_id``."""
        late = F.lit(number) - F.col("row_range") - F.col("col_range")
        return self.cells.where((F.col("diagonal") == number % self.width) & (late >= 0) & (late < sweeps * self.width)).select(
            F.col("row_range").alias("block_id"), "row_id", "col_id", "rating")

    def round_factors(self, factors: DataFrame, number: int, sweeps: int) -> DataFrame:
        """``factors`` with the block that each vector belongs to in a round, null where it rests."""
        own = F.when(F.col("side") == "row", range_index(F.col("id"), self.row_bounds)).otherwise(
            range_index(F.col("id"), self.col_bounds))
        late = F.lit(number) - own
        other = F.pmod(late, F.lit(self.width))
        others = F.when(F.col("side") == "row", len(self.col_bounds) + 1).otherwise(len(self.row_bounds) + 1)
        active = (late >= 0) & (late < sweeps * self.width) & (other < others)
        return factors.withColumn("block_id", F.when(active, F.when(F.col("side") == "row", own).otherwise(other)))

    def sweep(self, factors: DataFrame, work_dir: str, lr: float = 0.0002, reg: float = 0.02, sweeps: int = 1) -> DataFrame:
        """``factors`` after ``sweeps`` constant-step passes; each round's vectors are written under ``work_dir``."""
        f = factors.select("side", "id", "vec", "n")
        if self.width == 1:      # a single block has nothing to wait for between sweeps
            return _materialize(sgd.sgd_pass(self.round_cells(0, 1), self.round_factors(f, 0, 1), lr, reg, sweeps), f"{work_dir}/round=0")
        for number in range((sweeps - 1) * self.width + len(self.row_bounds) + len(self.col_bounds) + 1):
            placed = self.round_factors(f, number, sweeps)
            updated = sgd.sgd_pass(self.round_cells(number, sweeps), placed.where("block_id IS NOT NULL"), lr, reg)
            resting = placed.where("block_id IS NULL").drop("block_id")
            f = _materialize(resting.unionByName(updated), f"{work_dir}/round={number}")
        return f


def fit_sgd(spark: SparkSession, ratings: DataFrame, work_dir: str, rank: int = 20,
            steps: int = 5000, lr: float = 0.0002, reg: float = 0.02, tol: float = 1e-3,
            n_blocks: int | None = None, seed: int = 0, start: DataFrame | None = None,
            solver: str = "sgd", rel_tol: float = 1e-3, check_every: int = 50) -> FitResult:
    """Constant-step SGD from seeded vectors: sweeps over the positive cells in row-major order.

    The penalized loss is measured after every ``check_every`` sweeps.  The
    history has one row for each measurement; the last one names the stop that
    applied: ``tolerance`` (loss below ``tol``), ``no_change`` (sweeps changed it
    by less than the share ``rel_tol`` each) or ``limit`` (``steps`` sweeps made).
    ``start`` gives other starting vectors.  ``solver='als'`` returns the
    solution of the same objective (penalty charged per cell, ``regParam =
    reg / 2``) after ``steps`` iterations of alternating least squares.
    """
    cells = observed_cells(build_cells(ratings), "positive").persist(StorageLevel.MEMORY_AND_DISK)
    if solver == "als":
        f = fit_als(spark, cells, rank, reg / 2.0, steps, seed)
        loss = FX.regularized_loss(cells, f, reg).first()
        cells.unpersist()
        return FitResult(f, [(steps, float(loss["loss"]), int(loss["n_cells"]), "limit")], work_dir)
    if solver != "sgd":
        raise ValueError(f"unknown solver {solver!r}")
    if start is None:
        start = FX.init_factors(spark, *shape_of(ratings), rank, seed)
    f = _materialize(start.select("side", "id", "vec").withColumn("n", F.lit(0).cast("bigint")),
                     f"{work_dir}/sweep=0")
    small = max(FX.vector_bytes(f).values(), default=0) <= FX.BROADCAST_BYTES_LIMIT
    grid = SweepGrid.store(cells, f"{work_dir}/cells/{uuid.uuid4().hex}", n_blocks)

    def penalized_loss():
        found = FX.regularized_loss(cells, f.select("side", "id", "vec"), reg, broadcast=small).first()
        return float(found["loss"]), int(found["n_cells"])

    def train(sweeps):
        nonlocal f, done
        f = grid.sweep(f, f"{work_dir}/sweep={done + sweeps}", lr, reg, sweeps)
        done += sweeps
        loss, n_cells = penalized_loss()
        if not math.isfinite(loss):
            cells.unpersist()
            raise FloatingPointError(f"SGD diverged by sweep {done}; use a smaller step")
        return loss, n_cells

    before, _ = penalized_loss()
    history, done, stop = [], 0, None
    while done < steps and stop is None:
        sweeps = min(check_every, steps - done)
        if done == 0 and sweeps > 1:
            train(1)            # where the step is too large for the largest cells, the first sweep shows it
        loss, n_cells = train(sweeps - done % check_every)
        if loss < tol:
            stop = "tolerance"
        elif abs(before - loss) <= rel_tol * sweeps * before:
            stop = "no_change"
        elif done == steps:
            stop = "limit"
        history.append((done, loss, n_cells, stop))
        before = loss
    cells.unpersist()
    return FitResult(f.select("side", "id", "vec"), history, work_dir)


def fit_als(spark: SparkSession, cells: DataFrame, rank: int = 4, reg: float = 0.01,
            max_iter: int = 20, seed: int = 0, n_blocks: int | None = None) -> DataFrame:
    """Alternating least squares for ``sum (v - p.q)^2 + reg (|p|^2 + |q|^2)``
    summed per cell (the penalty grows with an id's cell count), which is
    exactly MLlib ALS's count-weighted objective with ``regParam = reg``.

    MLlib ALS needs 32-bit ids; larger ids are rejected.
    """
    from pyspark.ml.recommendation import ALS

    mx = cells.agg(F.max("row_id"), F.max("col_id")).first()
    if mx[0] is None:
        raise ValueError("no cells to fit")
    if max(mx[0], mx[1]) >= 2 ** 31:
        raise ValueError("ids must fit in 32 bits for ALS")
    als = ALS(rank=rank, regParam=reg, maxIter=max_iter, seed=seed, userCol="row_id",
              itemCol="col_id", ratingCol="rating", nonnegative=False, implicitPrefs=False,
              coldStartStrategy="drop", checkpointInterval=5)
    if n_blocks:
        als = als.setNumUserBlocks(n_blocks).setNumItemBlocks(n_blocks)
    data = cells.select(F.col("row_id").cast("int"), F.col("col_id").cast("int"),
                        F.col("rating").cast("float"))
    model = als.fit(data)
    vec = F.col("features").cast("array<double>")
    return (model.userFactors.select(F.lit("row").alias("side"), F.col("id").cast("bigint"), vec.alias("vec"))
            .unionByName(model.itemFactors.select(F.lit("col").alias("side"),
                                                  F.col("id").cast("bigint"), vec.alias("vec"))))


def planted_cells(ratings: DataFrame) -> DataFrame:
    """Distinct rated cells with value ``1 + (row mod 3)(col mod 3)`` (rank 2)."""
    v = valid_ratings(ratings).select("row_id", "col_id").distinct()
    return v.select("row_id", "col_id",
                    (F.lit(1.0) + F.pmod("row_id", F.lit(3)) * F.pmod("col_id", F.lit(3))
                     ).cast("double").alias("rating"))

